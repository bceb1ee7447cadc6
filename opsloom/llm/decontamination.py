"""Detect documents that contain a benchmark item, even if its passages are reordered or interrupted.

Documents and items are joined on seeds: hashes of word n-grams of length ``min_match``. Pairs whose shared seeds could
cover enough of the item are verified with greedy string tiling (:mod:`opsloom.llm.tiling`), which gives the final
coverage. Candidate generation introduces no false negatives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    bit_or,
    call_function,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from opsloom.llm.documents import pack_rows_with_key, document_key
from opsloom.llm.tiling import RunningHash, greedy_tiles, words_of
from opsloom.operators.joins import lookup_join, many_to_many_join
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A bitmap of the benchmark's seeds (at most 16 MB) filters out nearly all non-matching seeds before the shuffle.
MAX_BITMAP_BITS = 27
# An n-gram found in more items than this is treated as boilerplate, such as the wording of a question template.
COMMON_NGRAM_ITEM_THRESHOLD = 8

TILE_ARROW_TYPE = pa.struct(
    [("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())]
)
TILES_SCHEMA = "array<struct<item_word: int, doc_word: int, n_words: int>>"


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the distinct document-item pairs whose ``tiles`` cover at least ``min_coverage`` of the item."""
    return _compute_overlaps(docs, benchmark, min_match, min_coverage)[1].select(
        "identity.doc_id", "item_id", "coverage", "tiles"
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag, matched item count and highest-coverage item.

    ``benchmark`` has ``item_id`` and ``text``. Items are deduplicated by text, keeping the smallest id, and ties
    in coverage go to the smaller id. A clean document has ``n_items`` and ``coverage`` 0, and a null ``item_id``.

    Texts are never truncated. A document or item that is null or has fewer than ``min_match`` words matches nothing.
    Duplicate rows, and rows with null or duplicate ids, are each evaluated on their own text. Other columns are
    ignored. If the benchmark is empty, all documents are clean. If ``docs`` is empty, so is the result.
    """
    doc_keys, overlaps = _compute_overlaps(docs, benchmark, min_match, min_coverage)
    match_stats = overlaps.groupBy("identity").agg(
        count("*").alias("n_items"),
        F.min(struct(-col("coverage"), "item_id"))["item_id"].alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    flagged = doc_keys.join(match_stats, "identity", "left").fillna(
        {"n_items": 0, "coverage": 0.0}
    )
    contaminated = (col("n_items") > 0).alias("contaminated")
    return flagged.select(
        "identity.doc_id", contaminated, "n_items", "item_id", "coverage"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, preserving all columns."""
    _, overlaps = _compute_overlaps(docs, benchmark, min_match, min_coverage)
    contaminated_keys = materialize(
        overlaps.select("identity").distinct(), "contaminated"
    )
    return (
        pack_rows_with_key(docs)
        .join(contaminated_keys, "identity", "left_anti")
        .select("row.*")
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> tuple[DataFrame, DataFrame]:
    """Return the key of every row in ``docs``, and the document-item pairs that reach ``min_coverage``."""
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = materialize(_prepare_benchmark_items(benchmark, min_match), "items")
    item_seeds = materialize(
        _build_item_seeds(items, min_match, min_coverage), "item-seeds"
    )
    doc_seeds = materialize(
        _build_document_seeds(docs, item_seeds, min_match), "document-seeds"
    )

    shared_seeds = many_to_many_join(
        doc_seeds.select("identity", explode("seeds").alias("seed")),
        item_seeds,
        ["seed"],
    )
    # collect_set bounds each pair's state by the item's seed count, however often the document row is duplicated.
    max_covered_words = size(array_distinct(flatten(collect_set("places")))) + F.max(
        "presumed"
    )
    bounds = shared_seeds.groupBy("identity", "item").agg(
        (max_covered_words / F.max("item_words")).alias("bound")
    )
    candidates = materialize(
        bounds.filter(col("bound") >= min_coverage).drop("bound"), "candidates"
    )

    @arrow_udf(TILES_SCHEMA)
    def compute_tiles(item_texts: pa.Array, doc_texts: pa.Array) -> pa.Array:
        pairs = zip(
            map(words_of, item_texts.to_pylist()), map(words_of, doc_texts.to_pylist())
        )
        return pa.array(
            [greedy_tiles(item, doc, min_match) for item, doc in pairs],
            pa.list_(TILE_ARROW_TYPE),
        )

    candidate_docs = docs.select(document_key(), "text").join(candidates, "identity")
    pairs = candidate_docs.join(
        items.select("item", "item_id", "item_words", "item_text"), "item"
    )
    # Mark the UDF nondeterministic, or the filter below would be pushed down and evaluate it twice per pair.
    tiled = pairs.withColumn(
        "tiles", compute_tiles.asNondeterministic()("item_text", "text")
    )
    covered_words = aggregate(
        "tiles.n_words", lit(0), lambda total, length: total + length
    )
    overlaps = tiled.select(
        "identity",
        "item",
        "item_id",
        (covered_words / col("item_words")).alias("coverage"),
        "tiles",
    )
    return (
        doc_seeds.select("identity"),
        overlaps.filter(col("coverage") >= min_coverage).distinct(),
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    @arrow_udf("array<bigint>")
    def extract_seeds(texts: pa.Array) -> pa.Array:
        seeds = [
            RunningHash(words_of(text)).windows(min_match) for text in texts.to_pylist()
        ]
        return pa.array(seeds, pa.list_(pa.int64()))

    distinct_items = benchmark.groupBy(col("text").alias("item_text")).agg(
        F.min("item_id").alias("item_id")
    )
    items_with_seeds = distinct_items.withColumns(
        {"item": xxhash64("item_text"), "seeds": extract_seeds("item_text")}
    )
    return items_with_seeds.withColumn("item_words", size("seeds") + (min_match - 1))


def _build_item_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the item seeds to join on, each with the word positions (``places``) it covers.

    Common n-grams would cause a large join fan-out. If they cannot reach ``min_coverage`` of an item on their own, they
    are excluded from the join and their words are assumed to match (counted in ``presumed``).
    """
    seeds = items.select(
        "item", "item_words", posexplode("seeds").alias("place", "seed")
    )
    seeds = seeds.withColumn(
        "places", sequence("place", col("place") + (min_match - 1))
    )
    common_seeds = (
        seeds.groupBy("seed")
        .agg((count_distinct("item") > COMMON_NGRAM_ITEM_THRESHOLD).alias("stock"))
        .filter("stock")
    )
    seeds = lookup_join(seeds, materialize(common_seeds, "stock-phrases"), ["seed"])
    common_word_count = size(array_distinct(flatten(collect_list("places"))))
    assumed_matches = (
        seeds.filter("stock")
        .groupBy("item", "item_words")
        .agg(common_word_count.alias("presumed"))
    )
    assumed_matches = assumed_matches.filter(
        col("presumed") / col("item_words") < min_coverage
    ).drop("item_words")
    join_seeds = seeds.join(assumed_matches, "item", "left").filter(
        col("stock").isNull() | col("presumed").isNull()
    )
    return join_seeds.select("seed", "item", "item_words", "places", "presumed").fillna(
        {"presumed": 0}
    )


def _build_document_seeds(
    docs: DataFrame, item_seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return each row's ``identity`` and distinct ``seeds``, prefiltered by a bitmap that allows false positives."""
    index_bits = min(math.ceil(math.log2(item_seeds.count() + 1)) + 10, MAX_BITMAP_BITS)
    bit_index = shiftrightunsigned("seed", 64 - index_bits)
    mask = bit_or(
        call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    )
    word_masks = (
        item_seeds.groupBy(shiftright(bit_index, 6).alias("word"))
        .agg(mask.alias("mask"))
        .toArrow()
    )
    bitmap_words = np.zeros(2 ** (index_bits - 6), np.int64)
    bitmap_words[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    bitmap = docs.sparkSession.sparkContext.broadcast(bitmap_words)

    def iter_candidate_seeds(texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts.to_pylist():
            seeds = RunningHash(words_of(text)).windows(min_match)
            bit_indices = (seeds >> (64 - index_bits)) & (2**index_bits - 1)
            yield np.unique(
                seeds[(bitmap.value[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1]
            )

    @arrow_udf("array<bigint>")
    def extract_candidate_seeds(texts: pa.Array) -> pa.Array:
        return pa.array(list(iter_candidate_seeds(texts)), pa.list_(pa.int64()))

    return repartition_for_parallelism(docs.select("doc_id", "text")).select(
        document_key(), extract_candidate_seeds("text").alias("seeds")
    )
