"""Normalize chat records with different layouts into canonical turns, using only DataFrame functions.

Each record is a JSON object. Its nested field paths, such as ``messages[].role``, are hashed into a schema fingerprint
that selects the :class:`Layout` used to extract its turns. New layouts are added declaratively.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    is_variant_null,
    lit,
    map_entries,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
TURNS_PER_PART = 256


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    return try_variant_get(value, f"$.{path}" if path else "$", data_type)


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class FieldsExtractor:
    """Extracts one turn with a fixed role by joining fields with a blank line, or no turn if all are missing."""

    role: str
    paths: Sequence[str]

    def turns(self, record: Column) -> Column:
        texts = array_compact(
            array(*(_get_variant_field(record, path) for path in self.paths))
        )
        turn = _make_turn(lit(self.role), array_join(array_remove(texts, ""), "\n\n"))
        return when(size(texts) > 0, array(turn)).otherwise(array().cast(TURNS_SCHEMA))


@dataclass(frozen=True)
class MessagesExtractor:
    """Extracts one turn per object in the array at ``path``.

    A ``text`` path such as ``content[].text`` concatenates the parts of a nested array.
    """

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> Sequence[str]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, record: Column) -> Column:
        def extract_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            mapped_role = coalesce(
                *(when(role == old, new) for old, new in self.role_names.items()), role
            )
            array_path, is_array, subpath = self.text.partition("[].")
            if not is_array:
                return _make_turn(mapped_role, _get_variant_field(message, self.text))
            texts = transform(
                _get_variant_field(message, array_path, "array<variant>"),
                lambda part: _get_variant_field(part, subpath),
            )
            return _make_turn(mapped_role, array_join(texts, ""))

        return transform(
            _get_variant_field(record, self.path, "array<variant>"), extract_turn
        )


@dataclass(frozen=True)
class Layout:
    """A chat record format, defined by its ordered turn extractors. Records may omit the ``optional`` paths."""

    name: str
    sections: Sequence[FieldsExtractor | MessagesExtractor]
    optional: Sequence[str] = ()

    @property
    def paths(self) -> set[str]:
        return {path for extractor in self.sections for path in extractor.paths}

    def shapes(self) -> Iterator[list[str]]:
        """Yield every valid combination of field paths for this layout."""
        for n_omitted in range(len(self.optional) + 1):
            yield from filter(
                None,
                (
                    sorted(self.paths - set(omitted))
                    for omitted in combinations(self.optional, n_omitted)
                ),
            )


SYSTEM_EXTRACTOR = FieldsExtractor("system", ["system"])
LAYOUTS = (
    Layout(
        "messages",
        [SYSTEM_EXTRACTOR, MessagesExtractor("messages", "role", "content")],
        optional=["system", "messages[].role", "messages[].content"],
    ),
    Layout(
        "message_parts",
        [SYSTEM_EXTRACTOR, MessagesExtractor("messages", "role", "content[].text")],
        optional=["system"],
    ),
    Layout(
        "speakers",
        [
            SYSTEM_EXTRACTOR,
            MessagesExtractor(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
        optional=["system"],
    ),
    Layout(
        "instruction",
        [
            SYSTEM_EXTRACTOR,
            FieldsExtractor("user", ["instruction", "input"]),
            FieldsExtractor("assistant", ["output"]),
        ],
        optional=["system", "input"],
    ),
    Layout(
        "prompt_response",
        [
            SYSTEM_EXTRACTOR,
            FieldsExtractor("user", ["prompt"]),
            FieldsExtractor("assistant", ["response"]),
        ],
        ["system"],
    ),
    Layout(
        "prompt_completion",
        [
            SYSTEM_EXTRACTOR,
            FieldsExtractor("user", ["prompt"]),
            FieldsExtractor("assistant", ["completion"]),
        ],
        ["system"],
    ),
)


def extract_field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's sorted, distinct field paths, traversing up to ``max_depth`` levels of objects and arrays.

    Nulls, empty arrays and empty objects are treated as missing.
    """

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        entries = map_entries(
            _get_variant_field(parent.value, "", "map<string, variant>")
        )
        elements = _get_variant_field(parent.value, "", "array<variant>")
        return coalesce(
            transform(
                entries,
                lambda entry: make_node(
                    concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            transform(
                elements,
                lambda element: make_node(
                    concat_ws("", parent.path, lit("[]")), element
                ),
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = flatten(transform(nodes, expand_node))
    non_null_leaves = F.filter(
        nodes, lambda leaf: leaf.path.isNotNull() & ~is_variant_null(leaf.value)
    )
    return sort_array(array_distinct(non_null_leaves["path"]))


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(paths, "\n"))


def normalize_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Replace the JSON string in ``column`` with its ``fingerprint``, ``layout`` name and ``turns``.

    The fingerprint covers only paths read by some layout, so ids and other extra fields do not affect it. If two
    layouts share a fingerprint, the first takes precedence. A missing message role or text becomes an empty string.
    Null records, invalid JSON and unknown layouts are kept with null ``layout`` and ``turns``. Existing columns with
    the three output names are overwritten and all others are preserved. No shuffle is required.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    passthrough = struct(
        *(
            records[name]
            for name in records.drop("fingerprint", "layout", "turns").columns
        )
    )
    parsed_df = records.select(
        passthrough.alias("row"), try_parse_json(column).alias("record")
    )
    record = col("record")
    hashed_df = parsed_df.withColumn(
        "fingerprint",
        _schema_fingerprint(
            array_intersect(extract_field_paths(record, max_depth), lit(known_paths))
        ),
    )

    def apply_layout(layout: Layout) -> Column:
        is_match = col("fingerprint").isin(
            *(_schema_fingerprint(lit(shape)) for shape in layout.shapes())
        )
        turns = concat(*(extractor.turns(record) for extractor in layout.sections))
        return when(
            is_match, struct(lit(layout.name).alias("layout"), turns.alias("turns"))
        )

    normalized_df = hashed_df.withColumn("found", coalesce(*map(apply_layout, layouts)))
    return normalized_df.select("row.*", "fingerprint", "found.*").drop(column)


def collect_turns(df: DataFrame, part_size: int = TURNS_PER_PART) -> DataFrame:
    """Group ``conv_id``, ``turn``, ``role`` and ``text`` rows into ordered ``turns`` per ``conv_id`` and ``part``.

    Each part spans ``part_size`` turn numbers, so a very long conversation is never collected into one row. Null turn
    numbers go last, in a null part. Ties are broken by role, then text, and duplicates are kept. A null role or text
    becomes an empty string, and a null ``conv_id`` is grouped like any other conversation.
    """
    turn = _make_turn(col("role"), col("text"))
    sorted_turns = sort_array(collect_list(struct("turn", turn.alias("content"))))[
        "content"
    ]
    return df.groupBy("conv_id", floor(col("turn") / part_size).alias("part")).agg(
        sorted_turns.alias("turns")
    )
