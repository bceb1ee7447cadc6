"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from opsloom.llm import token_files
from opsloom.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, add_conflicting_columns
from tests.llm.test_tokens import load_reference_encoder


def write_benchmark(spark, data_dir, texts):
    benchmark_df = spark.createDataFrame(
        list(enumerate(texts)), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_processes_previous_stage_output(spark, documents, tmp_path):
    languages = ["de", "en", "fr"]
    sources = ["a", "b", None]
    benchmark_text = generate_text(999, 30)
    clean = [
        (
            n,
            generate_text(n, 100 + 5 * n, languages[n % 3]),
            languages[n % 3],
            sources[n % 5 % 3],
        )
        for n in range(90)
    ]
    non_alphabetic = [
        (100, None, "en", "a"),
        (101, "", None, None),
        (102, "12 34 !!", "en", "b"),
    ]
    duplicates = [
        clean[0],
        (110, clean[1][1].upper(), "en", "b"),
        (111, clean[1][1].replace(" ", "\n"), None, "a"),
    ]
    contaminated = [(120, f"{generate_text(120, 200)} {benchmark_text}", "en", "a")]
    write_benchmark(spark, tmp_path, [benchmark_text])
    docs = add_conflicting_columns(
        documents(clean + non_alphabetic + duplicates + contaminated),
        "score",
        "fingerprint",
        "size",
    )
    *filters, (_, mix), (_, encode) = corpus_pipeline.STAGES

    for (name, stage), expected in zip(
        filters,
        [clean + duplicates + contaminated, clean + contaminated, clean],
        strict=True,
    ):
        filtered_df = materialize(stage(spark, docs, str(tmp_path)), name)
        assert filtered_df.dtypes == docs.dtypes and Counter(
            row[:4] for row in filtered_df.collect()
        ) == Counter(expected)
        docs = filtered_df

    mixed_df = materialize(mix(spark, docs, str(tmp_path)), "mixed")
    rows = mixed_df.collect()
    assert (
        mixed_df.dtypes == docs.dtypes
        and max(Counter(row.doc_id for row in rows).values()) == 2
    )
    assert (
        abs(
            sum(len(row.text.split()) for row in rows)
            - 1.5 * sum(len(row[1].split()) for row in clean)
        )
        < 2
    )

    encode(spark, mixed_df, str(tmp_path)).write.parquet(
        path := str(tmp_path / "tokens")
    )
    reference_encode = load_reference_encoder(corpus_pipeline.TRAINING_TOKENIZER)
    stored = token_files.read_token_ids(spark, path).collect()
    expected = [(row.doc_id, [*reference_encode(row.text), 2]) for row in rows]
    assert sorted((row.doc_id, row.ids) for row in stored) == sorted(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], f"{DOCUMENTS_SCHEMA}, n_chars bigint").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
