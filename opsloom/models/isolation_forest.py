"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by fewer random splits are more anomalous.

Spark samples for all trees in one scan and builds the trees in parallel. Model size depends only on the
settings (about 1 MB by default), so scoring requires no shuffle and supports streaming DataFrames.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, lit, sequence

from opsloom.functions.draws import DEFAULT_SEED, KeyedRandom
from opsloom.functions.numeric import flag
from opsloom.models.isolation_trees import NODE_COLUMNS, TreeScorer, grow_tree
from opsloom.operators.quantiles import Distribution
from opsloom.operators.sizing import repartition_for_parallelism
from opsloom.sources.scratch import cached
from opsloom.sources.warehouse import VersionedOutput


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``contamination`` is the fraction of training rows flagged as anomalies."""

    trees: int = 200
    sample_size: int = 256
    contamination: float = 0.10
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest. Rows with a null feature are dropped during both fitting and scoring."""

    features: tuple[str, ...]
    nodes: pa.Table
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        complete_row_count: int | None = None,
    ) -> "IsolationForest":
        """Build the trees with :meth:`grow` and calibrate the threshold. The result is independent of row order."""
        forest = cls.grow(df, key, features, settings, complete_row_count)
        with cached(
            forest.with_isolation_score(df).select("isolation_score")
        ) as scores_df:
            [threshold] = compute_score_thresholds(scores_df, [settings.contamination])
        return replace(forest, threshold=threshold)

    @classmethod
    def grow(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        settings: ForestSettings = ForestSettings(),
        complete_row_count: int | None = None,
    ) -> "IsolationForest":
        """Build the trees without calibrating the threshold. ``key`` is a unique column used for sampling.

        Pass ``complete_row_count``, the number of rows with no null features, to skip the scan that counts them.
        """
        features = tuple(features)

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree_id"][0].as_py()
            sample = candidates.sort_by("ticket").slice(0, settings.sample_size)
            matrix = _as_matrix([sample[name] for name in features])
            return grow_tree(
                tree_id,
                matrix,
                features,
                np.random.default_rng([settings.seed, tree_id]),
            )

        complete_df = df.dropna(subset=list(features))
        row_count = (
            complete_df.count() if complete_row_count is None else complete_row_count
        )
        candidates_df = _sample_tree_candidates(
            complete_df, row_count, key, features, settings
        )
        num_partitions = min(
            settings.trees, df.sparkSession.sparkContext.defaultParallelism
        )
        nodes_df = (
            candidates_df.repartition(num_partitions, "tree_id")
            .groupBy("tree_id")
            .applyInArrow(fit_tree, NODE_COLUMNS)
        )
        return cls(features, _collect_sorted_nodes(nodes_df))

    def with_isolation_score(self, df: DataFrame) -> DataFrame:
        """Add ``isolation_score``, ranging from 0 to 1; higher scores are more anomalous."""
        complete_df = repartition_for_parallelism(df.dropna(subset=list(self.features)))
        return complete_df.withColumn("isolation_score", self.isolation_score())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (isolation score minus threshold) and flag positive scores as anomalies."""
        margin = col("isolation_score") - self.threshold
        columns = {"pred_is_anomaly": flag(margin > 0), "anomaly_score": margin}
        return (
            self.with_isolation_score(df).withColumns(columns).drop("isolation_score")
        )

    def isolation_score(self) -> Column:
        """Return the isolation score expression. All features must be non-null."""
        scorer = TreeScorer(self.nodes, self.features)

        @arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            return pa.array(scorer.scores(_as_matrix(columns)))

        return isolation_score(*self.features)

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per node. ``feature`` is null for leaves, and ``n_rows`` is the node's sample count."""
        return spark.createDataFrame(self.nodes, NODE_COLUMNS)

    def save(
        self, output: VersionedOutput, extra_metadata: Mapping | None = None
    ) -> DataFrame:
        """Save the trees, feature order and threshold, replacing any previous model. Return the saved nodes."""
        metadata = {
            **(extra_metadata or {}),
            "features": self.features,
            "threshold": self.threshold,
        }
        model_path = output.publish(
            self.node_table(output.spark).write.parquet, metadata
        )
        return output.spark.read.schema(NODE_COLUMNS).parquet(model_path)

    @classmethod
    def load(cls, output: VersionedOutput) -> "IsolationForest":
        model_path = output.current()
        metadata = output.details(model_path)
        nodes = _collect_sorted_nodes(
            output.spark.read.schema(NODE_COLUMNS).parquet(model_path)
        )
        return cls(tuple(metadata["features"]), nodes, metadata["threshold"])


def compute_score_thresholds(
    scores_df: DataFrame, contaminations: Sequence[float]
) -> list[float]:
    """Return the exact ``1 - contamination`` quantile of ``isolation_score`` for each contamination rate."""
    return Distribution(scores_df, col("isolation_score"), 0.0, 1.0).quantiles(
        [1 - c for c in contaminations]
    )


def _as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(np.float64)


def _collect_sorted_nodes(nodes_df: DataFrame) -> pa.Table:
    return nodes_df.toArrow().sort_by(
        [("tree_id", "ascending"), ("node_id", "ascending")]
    )


def _sample_tree_candidates(
    df: DataFrame,
    row_count: int,
    key: str,
    features: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Oversample candidate rows for each tree, adding a random sort key, ``ticket``, for the final selection.

    The input is first downsampled to a pool of about ``trees * sample_size`` rows. Each tree samples only
    from that pool, so the cost after the scan does not grow with the input size.
    """
    if row_count == 0:
        raise ValueError(
            "Cannot fit an isolation forest: there are no training rows with all features"
        )
    # Oversample by more than eight standard deviations so that every tree has enough candidates.
    candidates_per_tree = (
        settings.sample_size + 10 * math.sqrt(settings.sample_size) + 40
    )
    pool_size = min(
        row_count, max(candidates_per_tree, settings.trees * settings.sample_size)
    )
    pool_df = df.filter(
        KeyedRandom(key, seed=settings.seed).chance("pool", pool_size / row_count)
    )
    exploded_df = pool_df.select(
        key,
        *features,
        explode(sequence(lit(0), lit(settings.trees - 1))).alias("tree_id")
    )
    sort_key = KeyedRandom(key, "tree_id", seed=settings.seed).uniform("tree")
    return exploded_df.filter(sort_key < candidates_per_tree / pool_size).select(
        "tree_id", sort_key.alias("ticket"), *features
    )
