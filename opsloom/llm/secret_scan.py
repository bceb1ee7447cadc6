"""Detect credentials in text using regex patterns and token efficiency.

A vocabulary trained on natural text encodes words and names in few tokens, but needs almost one token per character
for a random string. This detects keys in formats that no pattern covers.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from opsloom.operators.sizing import repartition_for_parallelism

SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"

MAX_CHARACTERS_PER_TOKEN = 2.0
# Stricter threshold, because long uppercase compound words can drop to two characters per token.
MAX_LETTERS_PER_TOKEN = 1.95
# Shorter strings have too few tokens to distinguish a key from a name.
MIN_KEY_LENGTH = 16
CHARACTERS_PER_CHUNK = 1_024
# Pre-tokenization pattern that byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Rule:
    """A regex rule that finds leftmost non-overlapping matches, skipping those whose ``group`` is too short."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield ``(row, value, start, end)`` for each match, prefiltering texts with Arrow's faster regex engine."""
        pattern = re.compile(self.pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self.pattern)
        ).to_pylist():
            for match in pattern.finditer(texts[row].as_py()):
                if len(match[self.group]) >= self.min_length:
                    yield row, match[0], *match.span()


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RANDOM_KIND = "random"

_PLAIN_PART = r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"
WORDS_AND_NUMBERS_PATTERN = rf"[+/_-]*(?:{_PLAIN_PART}(?:[+/_-]+|=*$))*=*"
# Allowlist of formats that look random but are not secrets.
KNOWN_FORMAT_PATTERNS = {
    "hexadecimal digest": r"(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    "integrity digest": r"(?:md5|sha1|sha256|sha384|sha512)-.*",
    "name with a UUID": r"(?:.*[/_-])?(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})(?:[/_-].*)?",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "object id": r"[0-9a-f]{24}",
}


def secret_spans(
    text: Column,
    ranks_file: str,
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
    max_letters_per_token: float = MAX_LETTERS_PER_TOKEN,
    min_key_length: int = MIN_KEY_LENGTH,
) -> Column:
    """Return the secrets in a text as ``kind``, ``start`` and ``end`` (exclusive), with offsets in code points.

    A base rule's span covers the full match, so an assignment span runs from the name to the end of the value.

    Spans are sorted by start, then in ``BASE_RULES`` order, with ``random`` last. A candidate is a run of at least
    ``min_key_length`` letters, digits and ``+/_-``. It is flagged as ``random`` if no base span covers it, it matches
    none of the ``KNOWN_FORMAT_PATTERNS``, and it averages fewer than ``max_characters_per_token`` when encoded with
    the tiktoken vocabulary in ``ranks_file``.

    A candidate made of numbers and lowercase, uppercase or capitalized words, such as a path or constant, is scored
    per word instead: some word of at least ``min_key_length`` letters must fall below ``max_letters_per_token``.
    """
    if min_key_length < 1:
        raise ValueError(f"min_key_length must be positive, got {min_key_length}")
    ranks_data = Path(ranks_file).read_bytes()
    candidate_rule = Rule(RANDOM_KIND, rf"[A-Za-z0-9+/_-]{{{min_key_length},}}={{0,2}}")

    @arrow_udf(SPANS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_data.splitlines())
        }
        encoding = tiktoken.Encoding(
            "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        allowlist_re = re.compile("|".join(KNOWN_FORMAT_PATTERNS.values()))
        words_re = re.compile(WORDS_AND_NUMBERS_PATTERN)
        long_word_re = re.compile(rf"[A-Za-z]{{{min_key_length},}}")

        def characters_per_token(value: str) -> float:
            chunks = (
                value[start : start + CHARACTERS_PER_CHUNK]
                for start in range(0, len(value), CHARACTERS_PER_CHUNK)
            )
            return len(value) / sum(
                len(encoding.encode_ordinary(chunk)) for chunk in chunks
            )

        def looks_random(value: str) -> bool:
            if words_re.fullmatch(value):
                return any(
                    characters_per_token(word) < max_letters_per_token
                    for word in long_word_re.findall(value)
                )
            return characters_per_token(value) < max_characters_per_token

        for texts in batches:
            spans_by_row = [[] for _ in range(len(texts))]
            for rule in (*BASE_RULES, candidate_rule):
                for row, value, start, end in rule.spans(texts):
                    if rule is not candidate_rule or (
                        not allowlist_re.fullmatch(value) and looks_random(value)
                    ):
                        spans_by_row[row].append((rule.kind, start, end))
            yield pa.array(
                [list(_sort_and_filter_spans(spans)) for spans in spans_by_row],
                pa.list_(SPAN_ARROW_TYPE),
            )

    return scan(text)


def _sort_and_filter_spans(
    spans: list[tuple[str, int, int]],
) -> Iterator[tuple[str, int, int]]:
    max_end = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != RANDOM_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def scan_secrets(
    docs: DataFrame,
    ranks_file: str,
    max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
    max_letters_per_token: float = MAX_LETTERS_PER_TOKEN,
    min_key_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Add or replace a ``secrets`` column containing the :func:`secret_spans` of each row's full text.

    Null and empty texts get an empty list. Rows are scanned independently and never shuffled, so ids, duplicates and
    other columns do not affect the result. Empty input returns no rows.
    """
    spans = secret_spans(
        col("text"),
        ranks_file,
        max_characters_per_token,
        max_letters_per_token,
        min_key_length,
    )
    return repartition_for_parallelism(docs).withColumn("secrets", spans)
