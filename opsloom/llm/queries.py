"""Queries that apply the corpus operators, with their production settings, to the tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from opsloom.llm import secret_scan, token_files
from opsloom.llm.decontamination import flag_contaminated
from opsloom.llm.graph_search import search_graph
from opsloom.llm.language_id import fit_language_identifier
from opsloom.llm.mixing import mix_sources
from opsloom.llm.neighbour_graph import build_graph
from opsloom.llm.pretokens import tokenizer_path
from opsloom.llm.sharding import build_directory
from opsloom.llm.simhash import find_near_duplicate_groups
from opsloom.llm.token_counts import count_tokens
from opsloom.sources.scratch import create_scratch_folder
from opsloom.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4_096
SCANNING_VOCABULARY = "byte_bpe_50k.tiktoken"

QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a weighted mix of 1.5 times the corpus size."""
    return mix_sources(
        read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS
    ).report()


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_file_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    path = f"{create_scratch_folder(spark, 'token-files')}/corpus"
    docs_df = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs_df, path, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    digests_df = token_files.read_token_ids(spark, path, packed=True).withColumns(
        {"n_tokens": expr("octet_length(ids) div 4"), "ids_crc32": crc32("ids")}
    )
    offsets_df = token_files.read_index(spark, path).select("segment", "place", "start")
    return digests_df.join(offsets_df, ["segment", "place"]).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs_df = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", coalesce(is_held_out, lit(False))
    )
    identifier = fit_language_identifier(docs_df.filter("not held_out"))
    return identifier.identify(docs_df.select("doc_id", "held_out", "text")).drop(
        "text"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item."""
    return flag_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts_df = count_tokens(
        read_table(spark, sf_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def graph_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors_df = read_table(spark, sf_dir, "embeddings")
    queries_df = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0).select(
        col("vec_id").alias("query_id"), "embedding"
    )
    return search_graph(
        build_graph(vectors_df), queries_df, NUM_NEIGHBOURS, skip_own_id=True
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of base-rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    docs_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.scan_secrets(
        docs_df, tokenizer_path(SCANNING_VOCABULARY)
    ).select(
        "doc_id",
        *map(count_secrets, base_kinds),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as size-limited shards and return each document's shard assignment."""
    docs_df = read_table(spark, sf_dir, "documents")
    sharded_df = build_directory(docs_df).write(
        docs_df, f"{create_scratch_folder(spark, 'shards')}/corpus"
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return sharded_df.select(
        "doc_id", n_bytes, "shard", "local_depth", "shard_bytes", "oversized"
    )
