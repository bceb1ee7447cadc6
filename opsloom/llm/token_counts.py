"""Compute exact token counts without materializing each document's token ids.

Subword pieces are counted once per distinct pre-token in the corpus, then joined to each document's pre-token
frequencies. The most frequent pre-tokens, which would be the hot keys of that join, are broadcast and joined map-side.
Only the rare ones are shuffled.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    posexplode_outer,
    sequence,
    struct,
    when,
    zeroifnull,
)

from opsloom.llm.documents import document_key
from opsloom.llm.pretokens import Vocabulary, in_slices
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.sources.scratch import materialize

BROADCAST_PRETOKENS = 500_000
BROADCAST_PRETOKEN_BYTES = 64

FREQUENCIES_SCHEMA = """
    identity struct<doc_id: bigint, content: bigint>, n_bytes bigint, common_pieces bigint,
    rare array<struct<pretoken: string, frequency: bigint>>"""


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_pretokens: int = BROADCAST_PRETOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, excluding special tokens.

    Null and empty texts count as 0. Texts are never truncated. Duplicate rows and rows with null or duplicate ids are
    all preserved. Other columns are ignored, and empty input returns no rows. ``broadcast_pretokens`` caps the number
    of pre-tokens broadcast and has no effect on the counts.
    """
    vocabulary = Vocabulary.read(tokenizer_file)
    texts = repartition_for_parallelism(docs.select(document_key(), "text"))
    piece_counts = materialize(count_pretoken_pieces(texts, vocabulary), "piece-counts")
    is_common = _is_common(piece_counts, broadcast_pretokens)
    common_counts = (
        piece_counts.filter(is_common).select("pretoken", "pieces").toArrow()
    )
    frequencies = _compute_pretoken_frequencies(texts, vocabulary, common_counts)

    # Attach document-level values only to the first exploded row, so they are counted once.
    doc_stats = when(
        coalesce("place", lit(0)) == 0, struct("n_bytes", "common_pieces")
    ).alias("once")
    rare = frequencies.select(
        "*", posexplode_outer("rare").alias("place", "one")
    ).select("identity", doc_stats, "one.*")
    joined = rare.join(
        piece_counts.filter(~is_common).select("pretoken", "pieces"), "pretoken", "left"
    )
    totals = joined.groupBy("identity").agg(
        (
            F.sum("once.common_pieces")
            + zeroifnull(F.sum(col("frequency") * col("pieces")))
        ).alias("sum"),
        F.max("once.n_bytes").alias("n_bytes"),
        count("once").alias("copies"),
    )
    with_duplicates = totals.withColumn("copy", explode(sequence(lit(1), "copies")))
    return with_duplicates.select(
        "identity.doc_id", "n_bytes", expr("sum div copies").alias("n_tokens")
    )


def count_pretoken_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pretoken`` with its number of ``occurrences`` and of subword ``pieces``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.load()
        for batch in chain.from_iterable(map(in_slices, batches)):
            pretokens, counts = (
                encoder.cut(batch["text"]).flatten().value_counts().flatten()
            )
            yield pa.record_batch(
                {"pretoken": pretokens.cast(batch["text"].type), "occurrences": counts}
            )

    @arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = vocabulary.load()
        for pretokens in batches:
            yield encoder.encode(pretokens).value_lengths()

    partial_counts = docs.select("text").mapInArrow(
        count_occurrences, "pretoken string, occurrences bigint"
    )
    total_counts = partial_counts.groupBy("pretoken").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return total_counts.withColumn("pieces", count_pieces("pretoken"))


def _is_common(piece_counts: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` of the most frequent short pre-tokens."""
    is_short = octet_length("pretoken") <= BROADCAST_PRETOKEN_BYTES
    band = floor(4 * log2("occurrences"))
    histogram = piece_counts.filter(is_short).groupBy(band.alias("band")).count()
    histogram = histogram.withColumn(
        "so_far", F.sum("count").over(Window.orderBy(desc("band")))
    )
    min_band = histogram.filter(col("so_far") <= limit).agg(F.min("band")).first()[0]
    return lit(False) if min_band is None else is_short & (band >= min_band)


def _compute_pretoken_frequencies(
    texts: DataFrame, vocabulary: Vocabulary, common_counts: pa.Table
) -> DataFrame:
    """Compute each document's total piece count for common pre-tokens and the frequency of each rare pre-token."""
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(common_counts)

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.load()
        common_pretokens = (
            broadcast_counts.value["pretoken"].cast(pa.large_string()).combine_chunks()
        )
        for batch in chain.from_iterable(map(in_slices, batches)):
            texts = batch["text"]
            distinct, codes, frequency, offsets = _count_per_list(encoder.cut(texts))
            piece_counts = broadcast_counts.value["pieces"].take(
                pc.index_in(distinct, common_pretokens)
            )
            is_rare = piece_counts.is_null().to_numpy()[codes]
            rare = pa.StructArray.from_arrays(
                [distinct.take(codes[is_rare]).cast(texts.type), frequency[is_rare]],
                ["pretoken", "frequency"],
            )
            columns = {
                "identity": batch["identity"],
                "n_bytes": pc.binary_length(texts).fill_null(0).cast(pa.int64()),
                "common_pieces": _sum_per_list(
                    piece_counts.fill_null(0).to_numpy()[codes] * frequency, offsets
                ),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(np.flatnonzero(is_rare), offsets), rare
                ),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(count_frequencies, FREQUENCIES_SCHEMA)


def _count_per_list(
    lists: pa.LargeListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct values, per-list dictionary indices and frequencies, and list offsets."""
    encoded = lists.flatten().dictionary_encode()
    pairs = lists.value_parent_indices().to_numpy() << 32 | encoded.indices.to_numpy()
    pairs, frequency = np.unique(pairs, return_counts=True)
    return (
        encoded.dictionary,
        pairs & 0xFFFFFFFF,
        frequency,
        np.searchsorted(pairs, np.arange(len(lists) + 1) << 32),
    )


def _sum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``offsets``."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])
