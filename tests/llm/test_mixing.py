"""Test source mixing against an iterative budget reallocation, and check that its three outputs are consistent."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from opsloom.llm import queries
from opsloom.llm.mixing import mix_sources
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    force_large_input_plans,
    assert_same_rows,
    shuffle_rows,
    fetch_sql_rows,
)


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while pending_sources := [source for source in sizes if source not in targets]:
        words_per_weight = remaining_budget / (
            sum(weights[source] for source in pending_sources) or 1
        )
        caps = {source: max_epochs * sizes[source] for source in pending_sources}
        capped_targets = {
            source: cap
            for source, cap in caps.items()
            if words_per_weight * weights[source] > cap
        }
        targets |= capped_targets or {
            source: words_per_weight * weights[source] for source in pending_sources
        }
        remaining_budget -= sum(capped_targets.values())
    return targets


def check_report(report, rows, weights=None, budget=1.5, max_epochs=2):
    assert_same_rows(
        [(row.doc_id, row.source, row.size) for row in report],
        [(doc_id, source, len(split_words(text))) for doc_id, text, _, source in rows],
    )
    sizes, sampled_words = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = compute_expected_targets(sizes, weights, budget, max_epochs)
    for row in report:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            0 <= row.taken <= max_epochs * row.size
            and abs(sampled_words[row.source] - row.target) <= 0.5 + 1e-6
        )


def test_sample_corpus_mix_meets_targets(spark, sf_dir):
    report = queries.source_mix(spark, sf_dir)
    assert_no_python_udfs(report)
    check_report(
        report.collect(),
        fetch_sql_rows(sf_dir, "SELECT doc_id, text, lang, source FROM documents"),
    )


def test_edge_case_mix_is_deterministic_and_consistent_across_outputs(spark, documents):
    sources = ["a", None, "É", "B", "🙂", "Ａ"]
    rows = [
        (doc_id, text, None, sources[i % 6])
        for i, (doc_id, text) in enumerate(make_edge_case_rows(3_000))
    ]
    rows += [
        (100 + n, generate_text(n, 10 + n), None, sources[n % 2]) for n in range(40)
    ] + [(99, None, None, "wordless")]
    docs = add_conflicting_columns(
        documents(rows), "size", "entry", "offset", "epoch", "pieces"
    )
    mix = mix_sources(docs, (5, 2, 1), 1.5, block_words=16, shard_blocks=32)
    report = mix.report().collect()
    check_report(report, rows)
    with force_large_input_plans(spark):
        assert_same_rows(
            mix_sources(
                shuffle_rows(docs), (5, 2, 1), 1.5, block_words=16, shard_blocks=32
            ).report(),
            report,
        )

    blocks, mixed_docs = mix.blocks().collect(), mix.documents()
    assert mixed_docs.columns == docs.columns
    mixed_docs = mixed_docs.collect()
    sampled_words = Counter()
    for row in report:
        sampled_words[row.doc_id] += row.taken
    assert (
        Counter(row.doc_id for row in mixed_docs for _ in split_words(row.text))
        == +sampled_words
    )
    assert Counter(
        (row.source, word) for row in blocks for word in row.words
    ) == Counter(
        (row.source, word) for row in mixed_docs for word in split_words(row.text)
    )
    assert sorted(32 * row.shard + row.slot for row in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(Counter(row.source for row in blocks if len(row.words) != 16).values()) <= 3
    )


def test_shards_sample_sources_proportionally_and_shuffle_blocks(documents):
    rows = [
        (n, " ".join(map(str, range(8_000))), None, source)
        for n, source in enumerate(["a", "b", "unnamed"])
    ]
    mix = mix_sources(
        documents(rows), {"a": 3, "b": 1}, budget=1 / 3, block_words=2, shard_blocks=400
    )
    check_report(
        mix.report().collect(), rows, {"a": 3, "b": 1, "unnamed": 0}, budget=1 / 3
    )
    blocks = (
        mix.blocks()
        .select("shard", "source", col("words")[0].cast("int").alias("first"))
        .collect()
    )
    counts = Counter(row.shard for row in blocks if row.source == "a").values()
    assert (
        len(counts) == 10
        and len(set(counts)) > 3
        and all(abs(count - 300) < 40 for count in counts)
    )
    quartile_counts = Counter(row.first // 2_000 for row in blocks if row.source == "b")
    assert all(abs(quartile_counts[quartile] - 250) < 60 for quartile in range(4))


def test_oversized_budget_is_capped_at_epoch_limit(documents):
    report = mix_sources(
        documents([(1, "a b c", None, "x"), (2, "d", None, "y")]), [1], budget=9
    ).report()
    assert_same_rows(
        report.select("doc_id", "target", "taken"), [(1, 6.0, 6), (2, 2.0, 2)]
    )


def test_empty_input_returns_empty_mix(documents):
    mix = mix_sources(documents([]), [1])
    assert mix.report().count() == mix.documents().count() == 0


def test_rejects_negative_weights(documents):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(documents([]), [1, -1])
