"""Build training token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve their input columns. Each operator documents how it handles nulls, duplicates and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from opsloom.llm.decontamination import drop_contaminated
from opsloom.llm.language_id import fit_language_identifier
from opsloom.llm.mixing import mix_sources
from opsloom.llm.pretokens import tokenizer_path
from opsloom.llm.queries import (
    END_OF_DOCUMENT_ID,
    MAX_EPOCHS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    TRAINING_TOKENIZER,
)
from opsloom.llm.simhash import drop_near_duplicates
from opsloom.llm.token_files import encode_documents, write_segments
from opsloom.session import build_session
from opsloom.sources.scratch import materialize
from opsloom.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages labelled in ``docs``."""
    return fit_language_identifier(docs).keep_identified(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster: the document with the smallest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, input_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Resample documents by source weight. Each appears up to twice and is truncated if an epoch ends inside it."""
    mixed = mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS).documents()
    return (
        mixed.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize every row. Once written as Parquet, the corpus can be read by :mod:`opsloom.llm.token_files`."""
    return encode_documents(
        docs, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    options = parser.parse_args()
    write_segments(run(build_session(), options.input), options.output)


if __name__ == "__main__":
    main()
