"""Tests for the isolation forest and call anomaly detector against a reference implementation."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from opsloom.models.isolation_forest import ForestSettings, IsolationForest
from opsloom.plans.calls import detector, jobs, queries
from opsloom.plans.calls.equivalent_sql import SPLIT_NAME
from opsloom.sources.tables import read_table
from tests.odd_tables import CALLS, make_call
from tests.support import assert_same_rows, connect, shuffle_rows

SMALL_FOREST_SETTINGS = ForestSettings(trees=10)


def average_path_length(size: int) -> float:
    return (
        size - 1
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649015329) - 2 * (size - 1) / size
    )


def compute_reference_scores(
    train_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Score rows with 200 recursively built trees, independent of the library's code and random numbers."""
    rng = random.Random(7)
    path_length_sums = np.zeros(len(features))

    def accumulate_path_lengths(
        sample: np.ndarray, indices: np.ndarray, depth: int
    ) -> None:
        splittable_columns = [
            column for column in range(sample.shape[1]) if np.ptp(sample[:, column])
        ]
        if depth == 8 or not splittable_columns:
            path_length_sums[indices] += depth + average_path_length(len(sample))
            return
        column = rng.choice(splittable_columns)
        split_value = rng.uniform(sample[:, column].min(), sample[:, column].max())
        for compare in (np.less_equal, np.greater):
            accumulate_path_lengths(
                sample[compare(sample[:, column], split_value)],
                indices[compare(features[indices, column], split_value)],
                depth + 1,
            )

    for _ in range(200):
        accumulate_path_lengths(
            train_features[rng.sample(range(len(train_features)), 256)],
            np.arange(len(features)),
            0,
        )
    return 2 ** (-path_length_sums / 200 / average_path_length(256))


@pytest.fixture(scope="module")
def plain(sf_dir):
    """Return calls with no missing features, adding the reference ``score`` and its ``margin`` over the threshold."""
    time_features_sql = (
        "hour(call_start_ts) AS hour_of_day, dayofweek(call_start_ts) AS day_of_week"
    )
    calls_pdf = (
        connect(sf_dir)
        .sql(f"SELECT *, {time_features_sql}, {SPLIT_NAME} AS split FROM calls")
        .df()
    )
    calls_pdf = calls_pdf.dropna(subset=list(detector.FEATURES)).set_index("call_id")
    features = calls_pdf[list(detector.FEATURES)].to_numpy(float)
    train_mask = (calls_pdf.split == "TRAIN").to_numpy()
    scores = compute_reference_scores(features[train_mask], features)
    return calls_pdf.assign(
        score=scores, margin=scores - np.quantile(scores[train_mask], 0.9)
    )


def assert_matches_reference_forest(actual, expected) -> None:
    actual = actual.toPandas().set_index("call_id").sort_index()
    expected = expected.sort_index()
    assert list(actual.index) == list(expected.index)
    assert np.corrcoef(actual.anomaly_score, expected.margin)[0, 1] >= 0.9
    assert np.abs(actual.anomaly_score - expected.margin).mean() <= 0.02
    assert (actual.pred_is_anomaly == (actual.anomaly_score > 0)).all()


def test_scores_match_node_table_traversal(spark):
    points = [(n, float(n % 7), float(n * n % 31), 5.0) for n in range(90)]
    train_df = spark.createDataFrame(
        points, "id int, a double, b double, constant double"
    )
    forest = IsolationForest.fit(
        train_df, "id", ["a", "b", "constant"], SMALL_FOREST_SETTINGS
    )
    nodes = {
        (node.tree_id, node.node_id): node
        for node in forest.node_table(spark).collect()
    }

    def compute_path_length(row, node) -> float:
        if node.feature is None:
            return node.depth + average_path_length(node.n_rows)
        return compute_path_length(
            row,
            nodes[
                node.tree_id, 2 * node.node_id + (row[node.feature] > node.split_value)
            ],
        )

    boundary_points = [
        (100 + tree, *[nodes[tree, 1].split_value] * 2, 0.0) for tree in range(10)
    ]
    test_df = train_df.union(
        spark.createDataFrame(
            [*boundary_points, (200, -1e300, math.inf, 5.0)], train_df.schema
        )
    )
    expected_scores = {
        row.id: 2
        ** (
            -np.mean([compute_path_length(row, nodes[tree, 1]) for tree in range(10)])
            / average_path_length(90)
        )
        for row in test_df.collect()
    }
    assert forest.threshold == pytest.approx(
        np.quantile([expected_scores[n] for n in range(90)], 0.9)
    )
    assert_same_rows(
        forest.with_isolation_score(test_df).select("id", "isolation_score"),
        expected_scores.items(),
    )
    assert "constant" not in {node.feature for node in nodes.values()}


@pytest.mark.parametrize("count", [1, 2, 300])
def test_identical_rows_produce_no_splits_or_anomalies(spark, count):
    df = spark.range(count).withColumn("x", lit(1.0))
    forest = IsolationForest.fit(df, "id", ["x"], SMALL_FOREST_SETTINGS)
    assert forest.nodes.num_rows == 10 and forest.threshold == pytest.approx(0.5)
    assert_same_rows(
        forest.score(df).select("pred_is_anomaly", "anomaly_score").distinct(),
        [(0, 0.0)],
    )


def test_trees_are_well_formed(spark, sf_dir):
    nodes = queries.isolation_forest_fit(spark, sf_dir).collect()
    children_by_parent = defaultdict(list)
    for node in nodes:
        children_by_parent[node.tree_id, node.parent_id].append(node)
    assert [
        [(root.depth, root.n_rows) for root in children_by_parent[tree, None]]
        for tree in range(200)
    ] == [[(0, 256)]] * 200
    for node in nodes:
        children = children_by_parent[node.tree_id, node.node_id]
        if node.depth == 8 or node.n_rows == 1:
            assert (children, node.feature, node.split_value) == ([], None, None)
        else:
            assert (
                node.feature in detector.FEATURES
                and [child.depth for child in children] == [node.depth + 1] * 2
            )
            assert (
                all(child.n_rows for child in children)
                and sum(child.n_rows for child in children) == node.n_rows
            )


def test_fit_ignores_row_order_labels_and_calls_after_training_period(spark, sf_dir):
    calls_df = read_table(spark, sf_dir, "calls")
    modified_df = (
        shuffle_rows(calls_df)
        .where("call_start_ts < '2024-09-15'")
        .withColumn("is_anomaly", lit(1))
    )
    first_model, second_model = (
        detector.fit_detector(df, settings=SMALL_FOREST_SETTINGS)
        for df in (calls_df, modified_df)
    )
    assert (
        first_model.nodes.equals(second_model.nodes)
        and first_model.threshold == second_model.threshold
    )
    assert not detector.fit_detector(
        calls_df, settings=ForestSettings(trees=10, seed=1)
    ).nodes.equals(first_model.nodes)


def test_fit_requires_training_call_with_complete_features(table_of):
    calls_df = table_of(
        "calls",
        [
            make_call(1, "2024-01-01", None),
            make_call(2, "2024-12-01"),
            make_call(3, None),
        ],
    )
    assert detector.count_calls(calls_df) == (0, 2)
    with pytest.raises(ValueError, match="no training rows"):
        detector.fit_detector(calls_df)


def test_precomputed_training_count_produces_same_model(spark, sf_dir, plain):
    calls_df = read_table(spark, sf_dir, "calls")
    counts = detector.count_calls(calls_df)
    assert counts == ((plain.split == "TRAIN").sum(), calls_df.count() - len(plain))
    model_with_count = detector.fit_detector(
        calls_df, settings=SMALL_FOREST_SETTINGS, training_calls=counts.training
    )
    assert model_with_count.nodes.equals(
        detector.fit_detector(calls_df, settings=SMALL_FOREST_SETTINGS).nodes
    )


def test_production_scores_match_reference_forest(spark, sf_dir, plain):
    assert_matches_reference_forest(
        queries.call_scoring_job(spark, sf_dir), plain[plain.split == "PROD"]
    )


def test_reloaded_model_produces_identical_scores(spark, sf_dir, plain):
    comparison_df = queries.detector_save_and_reload(spark, sf_dir)
    assert_matches_reference_forest(comparison_df, plain)
    assert comparison_df.where(
        "NOT (anomaly_score <=> reloaded_score AND pred_is_anomaly <=> reloaded_pred)"
    ).isEmpty()


def test_save_overwrites_existing_model(spark, warehouse):
    df = spark.range(50).selectExpr("id", "id % 7 AS a", "id % 5 AS b")
    for features in (["a"], ["b", "a"]):
        forest = IsolationForest.fit(df, "id", features, SMALL_FOREST_SETTINGS)
        forest.save(warehouse.output("model"))
    assert IsolationForest.load(warehouse.output("model")) == forest


def test_evaluation_metrics_match_reference_forest(spark, sf_dir, plain):
    test_pdf = plain[(plain.split == "TEST") & plain.is_anomaly.isin([0, 1])]
    positives, negatives = (
        test_pdf.margin[test_pdf.is_anomaly == label].to_numpy() for label in (1, 0)
    )
    normal, anomalous = sorted(
        queries.call_detector_evaluation(spark, sf_dir).collect()
    )
    assert (normal.support, anomalous.support) == (len(negatives), len(positives))
    assert normal.predicted + anomalous.predicted == len(test_pdf)
    assert (
        normal.accuracy
        == anomalous.accuracy
        == (normal.correct + anomalous.correct) / len(test_pdf)
    )
    assert anomalous.roc_auc == pytest.approx(
        (positives[:, None] > negatives).mean(), abs=0.08
    )
    assert anomalous.f1 == pytest.approx(
        2 * (positives > 0).sum() / (len(positives) + (test_pdf.margin > 0).sum()),
        abs=0.12,
    )


def test_contamination_sweep_flags_expected_fraction_of_training_calls(
    spark, sf_dir, plain
):
    train_scores = plain.score[plain.split == "TRAIN"]
    test_labels = plain.is_anomaly[plain.split == "TEST"]
    sweep_rows = sorted(queries.contamination_sweep(spark, sf_dir).collect())
    assert [row.contamination_pct for row in sweep_rows] == [1, 5, 10, 15, 20]
    for row in sweep_rows:
        assert row.threshold == pytest.approx(
            np.percentile(train_scores, 100 - row.contamination_pct), abs=0.03
        )
        assert row.train_flagged == pytest.approx(
            len(train_scores) * row.contamination_pct / 100, abs=1
        )
        assert (row.train_rows, row.test_rows, row.test_positives) == (
            len(train_scores),
            test_labels.count(),
            test_labels.sum(),
        )
    for column in ("test_flagged", "true_positives"):
        assert [row[column] for row in sweep_rows] == sorted(
            row[column] for row in sweep_rows
        )


def test_end_to_end_summary_matches_stored_scores(spark, sf_dir, plain):
    scores = (
        queries.call_scoring_job(spark, sf_dir)
        .toPandas()
        .set_index("call_id")
        .anomaly_score
    )
    calls_pdf = (
        plain.join(scores, how="inner")
        .sort_index()
        .sort_values("anomaly_score", ascending=False, kind="stable")
    )
    expected = []
    for (month, agent), group in calls_pdf.groupby(
        [calls_pdf.call_start_ts.dt.strftime("%Y-%m"), calls_pdf.agent_id.fillna(-1)]
    ):
        group_scores = group.anomaly_score
        flagged_ids = group.index[group.anomaly_score > 0].tolist()
        counts = (len(group), int((group.is_anomaly == 1).sum()), len(flagged_ids))
        expected.append(
            (
                month,
                None if agent < 0 else int(agent),
                *counts,
                group_scores.mean(),
                group_scores.max(),
                flagged_ids[:10],
            )
        )
    assert_same_rows(queries.call_anomalies_end_to_end(spark, sf_dir), expected)


def test_anomaly_job_is_idempotent_and_registers_views(spark, table_of, warehouse):
    first_run, second_run = (
        jobs.detect_call_anomalies(
            table_of("calls", CALLS), warehouse, settings=SMALL_FOREST_SETTINGS
        )
        for _ in range(2)
    )
    for view_name, view_df in first_run.items():
        assert_same_rows(spark.sql(f"SELECT * FROM {view_name}"), view_df)
    assert len(second_run) == 5
    assert (
        second_run["anomaly_base_view"].count()
        == warehouse.table(jobs.SCORES_TABLE).read().count()
        == 13
    )
    assert [
        row.support
        for row in warehouse.table(jobs.DETECTOR_METRICS_TABLE).read().collect()
    ] == [1, 1]


def test_explained_calls_match_flagged_calls(spark, sf_dir):
    rows = queries.explained_call_anomalies(spark, sf_dir).collect()
    flagged_df = (
        queries.call_scoring_job(spark, sf_dir)
        .where("pred_is_anomaly = 1")
        .select("call_id", "anomaly_score")
    )
    assert_same_rows([(row.call_id, row.anomaly_score) for row in rows], flagged_df)
    assert all(
        row.anomaly_explanation.startswith(f"Call {row.call_id} ") for row in rows
    )
