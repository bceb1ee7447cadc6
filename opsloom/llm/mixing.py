"""Mix sources to target weights in fixed-length blocks of words, using only DataFrame functions.

1. Compute each source's target: its weighted share, capped at a number of epochs (passes over the source).
2. Concatenate each source's documents in random order and split them into blocks.
3. Sample how many slots of each output shard go to each source.
4. Assign a source's n-th slot the n-th block of a permutation specific to that source and epoch.
5. Join slots to blocks by index.

Planning uses only word counts. Texts are read again, and shuffled once, only for the outputs that contain them.
All randomness is hash-based, so results are deterministic across reruns and task retries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from opsloom.functions.draws import DEFAULT_SEED
from opsloom.functions.permutation import permute_index
from opsloom.llm.documents import pack_rows_with_key, document_key
from opsloom.operators.joins import lookup_join
from opsloom.operators.offsets import with_offsets
from opsloom.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_WHITESPACE_PATTERN = WORD + r"[\x20\x09-\x0D]*"
DRAWS_PER_ROW = 4_096

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a data mixture.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``entries`` has one row per input
    row. ``pieces`` has one row per document span in a slot: ``shard``, ``slot``, ``epoch``, ``entry``,
    ``first_word`` and ``n_words``.
    """

    docs: DataFrame
    sources: DataFrame
    entries: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and target, and the words ``taken`` across all epochs."""
        sampled_words = self.pieces.groupBy("entry").agg(
            F.sum("n_words").alias("taken")
        )
        report = self.entries.join(sampled_words, "entry", "left").fillna({"taken": 0})
        return report.select(
            "identity.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``words`` and the contributing ``doc_ids``."""
        piece = struct("first_word", "n_words", "shard", "slot")
        doc_pieces = self.pieces.groupBy("identity", "entry").agg(
            collect_list(piece).alias("pieces")
        )
        word_slices = _slices(
            WORD, lambda piece, words: struct(piece.shard, piece.slot, words)
        )
        parts = self._with_rows(doc_pieces).select(
            "entry",
            "identity.doc_id",
            "row.source",
            inline(word_slices).alias("shard", "slot", "words"),
        )
        sorted_parts = sort_array(collect_list(struct("entry", "doc_id", "words")))
        blocks = parts.groupBy("shard", "slot", "source").agg(
            sorted_parts.alias("parts")
        )
        return blocks.select(
            "shard",
            "slot",
            "source",
            flatten("parts.words").alias("words"),
            col("parts.doc_id").alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture as input rows, one for each epoch in which a document is sampled.

        If an epoch includes only part of a document, ``text`` contains just the sampled words.
        """
        doc_pieces = self.pieces.groupBy("identity", "entry", "epoch").agg(
            (F.sum("n_words") == F.max("size")).alias("whole"),
            sort_array(collect_list(struct("first_word", "n_words"))).alias("pieces"),
        )
        excerpt = array_join(
            flatten(_slices(WORD_AND_WHITESPACE_PATTERN, lambda _, words: words)), ""
        )
        text = when(col("whole"), col("row.text")).otherwise(excerpt)
        return (
            self._with_rows(doc_pieces)
            .select(col("row").withField("text", text).alias("row"))
            .select("row.*")
        )

    def _with_rows(self, doc_pieces: DataFrame) -> DataFrame:
        return doc_pieces.join(
            pack_rows_with_key(self.docs, "source").dropDuplicates(["identity"]),
            "identity",
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1_024,
    shard_blocks: int = 4_096,
    seed: int = DEFAULT_SEED,
) -> Mixture:
    """Plan a mixture of ``docs`` (``doc_id``, ``source``, ``text``) with ``budget`` times their total word count.

    ``weights`` maps sources to weights, defaulting to 0, or is a sequence that is cycled over the sources in
    code-point order. No source is read more than ``max_epochs`` times; any shortfall is redistributed among the
    others by weight. Each source contributes exactly its target, rounded to whole words. As a result, the last
    block of an epoch and a source's final block may be partial; all others have ``block_words`` words.

    Null is treated as a regular source and sorts last. Null, empty and blank texts have size 0 and are never
    sampled. A long text spans multiple blocks. Duplicate rows, and rows with null or duplicate ids, are counted
    separately. Other columns do not affect the plan, and empty input gives an empty mixture.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or min(values) < 0
        or budget < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and positive epochs and lengths"
        )
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = docs.select(
        document_key("source"),
        struct("source").alias("origin"),
        word_count.alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    sources = materialize(
        _with_quotas(
            _compute_source_targets(doc_sizes, weights, budget, max_epochs), block_words
        ),
        "sources",
    )

    sort_keys = [
        asc_nulls_last("origin.source"),
        xxhash64(lit(seed), "identity"),
        "identity",
    ]
    packed = with_offsets(
        doc_sizes, sort_keys, {"entry": lit(1), "offset": col("size")}
    )
    source_stats = sources.select(
        "origin", "source_no", "source_size", "target", "words_before"
    )
    entries = lookup_join(packed, source_stats, ["origin"], "inner")
    entries = materialize(
        entries.withColumn("offset", col("offset") - col("words_before")), "entries"
    )

    counts = sample_source_counts(sources, shard_blocks, seed)
    slots = _assign_slots(counts, sources, block_words, seed)
    return Mixture(docs, sources, entries, _build_pieces(entries, slots, block_words))


def _div(dividend: Column | str, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _exclusive_cumsum(column: str, window) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            col("source_no") % len(weights)
        ]
    cases = (
        when(col("origin.source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count with the water-filling algorithm.

    Sources are exhausted in order of supply per unit weight. For each source, assuming all earlier ones are exhausted
    gives a level: the remaining words per unit of remaining weight. Iterative redistribution ends at the highest level.
    """
    global_window = Window.partitionBy()
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no",
            row_number().over(Window.orderBy(asc_nulls_last("origin.source"))) - 1,
        )
        .withColumns(
            {"weight": _weight(weights), "supply": col("source_size") * max_epochs}
        )
    )
    exhaustion_window = Window.orderBy(
        try_divide("supply", "weight").asc_nulls_last(), "source_no"
    )
    remaining_words = F.sum("source_size").over(global_window) * float(
        budget
    ) - _exclusive_cumsum("supply", exhaustion_window)
    remaining_weight = F.sum("weight").over(
        exhaustion_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return (
        sources.withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", least(col("supply").cast("double"), col("weight") * level)
        )
        .drop("level", "supply")
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add the number of ``words`` to sample, the ``blocks`` per epoch and the required ``quota`` of slots."""

    def count_blocks(word_count: Column) -> Column:
        return _div(word_count + (block_words - 1), block_words)

    size = greatest("source_size", lit(1))
    source_window = Window.orderBy("source_no")
    return (
        sources.withColumns(
            {
                "words": F.round("target").cast("long"),
                "blocks": count_blocks(col("source_size")),
            }
        )
        .withColumn(
            "quota",
            _div("words", size) * col("blocks") + count_blocks(col("words") % size),
        )
        .withColumn("words_before", _exclusive_cumsum("source_size", source_window))
        .withColumn("quota_before", _exclusive_cumsum("quota", source_window))
        .withColumn("all_slots", F.sum("quota").over(Window.partitionBy()))
    )


def sample_source_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the ``count`` of slots for each ``shard`` and ``source_no``.

    These are multinomial counts, conditioned on each source's quota so that sampling never misses a target or exceeds
    the epoch limit. This is equivalent to permuting all slot indices and splitting them into shards.
    """
    end = col("quota_before") + col("quota")
    range_starts = explode(sequence("quota_before", end - 1, lit(DRAWS_PER_ROW)))
    slot_ranges = sources.filter("quota > 0").select(
        "source_no", "all_slots", end.alias("end"), range_starts.alias("first")
    )
    slot_indices = explode(
        sequence("first", least(col("first") + DRAWS_PER_ROW, "end") - 1)
    )
    num_partitions = sources.sparkSession.sparkContext.defaultParallelism
    shard = _div(
        permute_index(col("lot"), col("all_slots"), lit(f"{seed}:lots")), shard_blocks
    )
    return (
        slot_ranges.repartition(num_partitions)
        .withColumn("lot", slot_indices)
        .groupBy(shard.alias("shard"), "source_no")
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a source, ``epoch``, ``block`` and word capacity (``room``) to each ``shard`` and ``slot``."""
    shard_window = Window.partitionBy("shard")
    counts = counts.withColumn(
        "first_draw",
        _exclusive_cumsum("count", Window.partitionBy("source_no").orderBy("shard")),
    )
    # Each small count row explodes into many slots, so the partitions must not be coalesced by size.
    counts = counts.repartition(
        counts.sparkSession.sparkContext.defaultParallelism, "shard"
    ).withColumns(
        {
            "first_slot": _exclusive_cumsum("count", shard_window.orderBy("source_no")),
            "slots": F.sum("count").over(shard_window),
        }
    )
    source_stats = sources.select("source_no", "source_size", "words", "blocks")
    draws = lookup_join(counts, source_stats, ["source_no"], "inner").withColumn(
        "nth", explode(sequence(lit(0), col("count") - 1))
    )
    draw_index = col("first_draw") + col("nth")
    epoch = _div(draw_index, col("blocks"))
    position = draw_index % col("blocks")
    # Keep the partial block last in every epoch, so the words already sampled can be derived from the draw index.
    full_blocks = _div("source_size", block_words)
    permuted_block = permute_index(
        position, full_blocks, lit(f"{seed}:blocks"), col("source_no"), epoch
    )
    slot = permute_index(
        col("first_slot") + col("nth"), col("slots"), lit(f"{seed}:slots"), col("shard")
    )
    remaining_words = col("words") - epoch * col("source_size") - position * block_words
    return draws.select(
        "shard",
        slot.alias("slot"),
        "source_no",
        epoch.alias("epoch"),
        when(position < full_blocks, permuted_block).otherwise(position).alias("block"),
        least(remaining_words, lit(block_words)).alias("room"),
    )


def _build_pieces(entries: DataFrame, slots: DataFrame, block_words: int) -> DataFrame:
    doc_start = col("offset")
    doc_end = col("offset") + col("size")
    block = explode(
        sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    ).alias("block")
    blocks = entries.filter("size > 0").select(
        "entry", "identity", "size", "offset", "source_no", block
    )
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    piece_end = least(doc_end, block_start + col("room"))
    return (
        blocks.join(slots, ["source_no", "block"])
        .withColumns(
            {"first_word": piece_start - doc_start, "n_words": piece_end - piece_start}
        )
        .filter("n_words > 0")
        .select(
            "shard",
            "slot",
            "epoch",
            "entry",
            "identity",
            "size",
            "first_word",
            "n_words",
        )
    )


def _slices(pattern: str, combine: Callable[[Column, Column], Column]) -> Column:
    """Apply ``combine`` to each of a row's ``pieces`` and the slice of words it covers."""

    def slice_words(words: Column) -> Column:
        return transform(
            "pieces",
            lambda piece: combine(
                piece, F.slice(words, piece.first_word + 1, piece.n_words)
            ),
        )

    # Wrap the words in a single-element array so the text is tokenised once per row rather than once per piece.
    return transform(
        array(regexp_extract_all("row.text", lit(pattern), 0)), slice_words
    )[0]
