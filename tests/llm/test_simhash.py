"""Test SimHash fingerprints, vantage-point tree search and connected components against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash

from opsloom.llm import queries, vantage_tree
from opsloom.llm.components import connected_components, reduce_to_star_edges
from opsloom.llm.simhash import (
    FINGERPRINT_BATCH_SIZE,
    find_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import make_edge_case_rows, generate_text, add_conflicting_columns
from tests.support import (
    force_large_input_plans,
    assert_same_rows,
    settings,
    fetch_sql_rows,
)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_close_pairs_brute_force(fingerprints, radius):
    fingerprints = np.array(sorted(set(fingerprints)))
    rows, columns = np.nonzero(
        np.triu(
            np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
            <= radius,
            1,
        )
    )
    return list(zip(fingerprints[rows].tolist(), fingerprints[columns].tolist()))


def find_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, frozenset(merged))
    return components


def compute_reference_groups(rows):
    doc_fingerprints = [
        (doc_id, np.uint64(compute_reference_fingerprint(text)).view(np.int64).item())
        for doc_id, text in rows
    ]
    components = find_connected_components(
        find_close_pairs_brute_force([fp for _, fp in doc_fingerprints], 2)
    )

    def get_group_id(fingerprint):
        component = components.get(fingerprint, {fingerprint})
        return min(
            (
                doc_id
                for doc_id, fp in doc_fingerprints
                if fp in component and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, fp, get_group_id(fp)) for doc_id, fp in doc_fingerprints]


def make_clustered_fingerprints(count):
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(count // 3)]
    while len(fingerprints) < count:
        flip_mask = (
            (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ rng.getrandbits(1)
        )
        fingerprints.append(rng.choice(fingerprints[-50:]) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_sample_corpus_groups_match_brute_force(spark, sf_dir):
    expected = compute_reference_groups(
        fetch_sql_rows(sf_dir, "SELECT doc_id, text FROM documents")
    )
    assert sum(doc_id != group_id for doc_id, _, group_id in expected) > 50
    expected_hex = [
        (doc_id, f"{fp % 2**64:016x}", group_id) for doc_id, fp, group_id in expected
    ]
    assert_same_rows(queries.simhash_groups(spark, sf_dir), expected_hex)


def test_deduplicates_edge_cases_and_large_near_duplicate_group(spark, documents):
    original = generate_text(9, 1_500)
    rows = [
        *make_edge_case_rows(70_000),
        *((100 + n, f"{original} {generate_text(n, n % 7)}") for n in range(80)),
    ]
    docs = add_conflicting_columns(documents(rows), "fingerprint", "root", "first")
    expected = compute_reference_groups(rows)
    with force_large_input_plans(spark):
        assert_same_rows(find_near_duplicate_groups(docs), expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    components = find_connected_components(
        find_close_pairs_brute_force([fp for _, fp, _ in expected], 2)
    )
    group_ids = {components.get(fp, fp): group_id for _, fp, group_id in expected}
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(group_id,) for group_id in group_ids.values()],
    )


def test_empty_table_has_no_groups(documents):
    assert find_near_duplicate_groups(documents([])).count() == 0


@pytest.mark.parametrize("reach", [0, 1, 2, 5])
def test_tree_finds_each_pair_within_radius_once(reach):
    fingerprints = make_clustered_fingerprints(3_000)
    actual = np.concatenate(
        list(vantage_tree.find_pairs_within_radius(fingerprints, [], reach))
    )
    assert sorted(map(tuple, np.sort(actual).tolist())) == find_close_pairs_brute_force(
        fingerprints, reach
    )


def test_query_batches_are_consumed_lazily():
    fingerprints = make_clustered_fingerprints(3_000)
    indexed_points = fingerprints[::2]
    query_points = fingerprints[1::2]
    pending_batches = np.array_split(query_points, 10)
    actual = []
    pending_counts = set()
    for pairs in vantage_tree.find_pairs_within_radius(
        indexed_points, (pending_batches.pop() for _ in range(10)), 2
    ):
        actual += map(tuple, np.sort(pairs).tolist())
        pending_counts.add(len(pending_batches))
    assert sorted(actual) == sorted(
        set(find_close_pairs_brute_force(fingerprints, 2))
        - set(find_close_pairs_brute_force(query_points, 2))
    )
    assert pending_counts == set(range(11))
    assert not list(
        vantage_tree.find_pairs_within_radius(fingerprints[:0], [query_points], 2)
    )


def test_tree_prunes_most_comparisons():
    fingerprints = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50_000)
    leaves = vantage_tree.route_to_leaves(
        vantage_tree.grow(fingerprints, 64), fingerprints, fingerprints[:0], 2
    )
    assert (
        sum(
            len(points) * (len(points) / 2 + len(probes))
            for _, points, probes in leaves
        )
        < 0.05 * len(fingerprints) ** 2 / 2
    )


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_finds_pairs_across_shard_boundaries(spark, batch_rows):
    fingerprints = make_clustered_fingerprints(4_000).tolist()
    df = spark.createDataFrame(
        [(fp,) for fp in [*fingerprints, *fingerprints[:9], None]], "fingerprint bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        assert_same_rows(
            find_similar_fingerprints(df, shard_size=100),
            find_close_pairs_brute_force(fingerprints, 2),
        )


def test_finds_known_pairs_when_input_exceeds_batch_size(spark):
    originals_df = spark.range(3 * FINGERPRINT_BATCH_SIZE).selectExpr(
        "id", "xxhash64(id) AS a"
    )
    pairs_df = originals_df.selectExpr(
        "a", "a ^ shiftleft(1L, int(id % 64)) ^ shiftleft(1L, int((id + 7) % 64)) AS b"
    )
    actual = find_similar_fingerprints(
        pairs_df.selectExpr("explode(array(a, b)) AS fingerprint")
    ).toArrow()
    expected = pairs_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").toArrow()
    assert actual.sort_by("a").columns == expected.sort_by("a").columns


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(120)] + [(999, n) for n in range(500, 600)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(130)]
    expected = set(
        find_connected_components(edge for edge in edges if edge[0] != edge[1]).values()
    )
    roots = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    assert {
        frozenset(node for node, node_root in roots if node_root == root)
        for _, root in roots
    } == expected
    assert (
        set(
            find_connected_components(
                reduce_to_star_edges([np.array(edges)]).tolist()
            ).values()
        )
        == expected
    )
