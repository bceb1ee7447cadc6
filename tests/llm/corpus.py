"""Synthetic texts and helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.support import get_physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "de": ["sch", "ung", "keit", "ein", "über", "ß", "ge", "pf"],
    "en": ["th", "ing", "wh", "ly", "ed", "ea", "sh", "ou"],
    "fr": ["eau", "é", "oi", "ç", "ment", "aux", "è", "que"],
    "ru": ["ов", "ст", "ни", "я", "жи", "пр", "ко", "ы"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "  MIXED Case\tand  runs of\r\n\n space ",
    "Ünïcödé İstanbul ΣΟΦΟΣ ﬁn e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} 日本語 の 文 🙂 🙂",
    "no\xa0break\xa0 \N{EM SPACE} wide\N{IDEOGRAPHIC SPACE}\nspaces \x85 \x1c \x00 ▁ ▁▁ piece▁ marks",
    "<s> </s> <unk> <|endoftext|> a<|startoftext|>b [INST] it's we'll, isn't. 'Tis...",
    "12345 67.89 -- !!!",
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, a duplicate row, and duplicate, null and negative ids."""
    duplicate = (50, generate_text(1, 40))
    id_edge_cases = [
        (50, generate_text(2, 30)),
        (None, generate_text(3, 20)),
        (None, None),
        (-7, generate_text(4, 25)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, generate_text(0, long_text_words)),
        duplicate,
        duplicate,
        *id_edge_cases,
    ]


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus a non-comparable map column."""
    extra_columns = {
        name: lit("extra") for name in ("row", "identity", "count", "found", *names)
    }
    return df.withColumns({**extra_columns, "tags": create_map(lit("a"), lit(1))})


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "Arrow")
    )
