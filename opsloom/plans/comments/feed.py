"""Publish the comment change feed from snapshot exports and monitor its consumption."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_first,
    lit,
    row_number,
    struct,
    when,
)

from opsloom.functions.calendar import timestamp_ntz_literal
from opsloom.operators.changes import DELETE, is_new_row, diff_snapshots
from opsloom.operators.offsets import with_offsets
from opsloom.operators.ranking import top_per_group
from opsloom.operators.running import running_aggregates
from opsloom.sources.filesystem import SharedPath
from opsloom.sources.schemas import SCHEMAS
from opsloom.sources.scratch import materialize

VECTORIZER_TASK = "VECTORIZER_TASK"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
IDS_PER_EXPORT = 10**13


def publish_changes(
    old_snapshot: DataFrame,
    new_snapshot: DataFrame,
    feed_path: str,
    export_number: int,
    changed_at: datetime | None = None,
) -> DataFrame:
    """Append the diff between two snapshots to ``feed_path`` and return this export's changes, read from the feed.

    ``export_number`` must increase with each export. Each change gets a unique ``change_id`` greater than those of
    earlier exports, with an update's delete ordered before its insert. Reruns are idempotent: they compute the same
    IDs and append only the missing changes, which completes a partially published export.
    """
    spark = old_snapshot.sparkSession
    first_id = export_number * IDS_PER_EXPORT
    snapshot_diff = materialize(
        diff_snapshots(old_snapshot, new_snapshot, "o_orderkey"), "changes"
    )
    numbered_diff = with_offsets(
        snapshot_diff, ["o_orderkey", "change_action"], {"change_id": lit(1)}
    )
    changes = numbered_diff.withColumns(
        {
            "change_id": col("change_id") + first_id,
            "changed_at": timestamp_ntz_literal(changed_at or datetime.now()),
        }
    )

    def read_published_changes() -> DataFrame:
        feed_df = spark.read.schema(SCHEMAS["comment_changes"]).parquet(feed_path)
        return feed_df.filter(
            col("change_id").between(first_id, first_id + IDS_PER_EXPORT - 1)
        )

    SharedPath(spark, feed_path).make_folder()
    changes.join(read_published_changes(), "change_id", "left_anti").write.mode(
        "append"
    ).parquet(feed_path)
    return read_published_changes()


def get_pending_changes(
    changes: DataFrame, runs: DataFrame, task_name: str = VECTORIZER_TASK
) -> DataFrame:
    """Return changes after the scheduled time of the task's last successful run, with a ``will_embed`` flag.

    This requires only the scheduler log but, unlike ``Vectorizer.backlog``, treats late-arriving changes as consumed.
    """
    successful_runs = runs.filter(
        (col("task_name") == task_name) & (col("run_state") == SUCCEEDED)
    )
    min_timestamp = lit("0000-01-01").cast("timestamp_ntz")
    watermark = successful_runs.agg(
        coalesce(F.max("scheduled_time"), min_timestamp)
    ).scalar()
    return changes.filter(col("changed_at") > watermark).withColumn(
        "will_embed", is_new_row()
    )


def get_run_history(runs: DataFrame, n: int = 10) -> DataFrame:
    """Return each task's latest ``n`` runs; ``list_position`` ranks unfinished runs first, then by latest completion."""
    recent_runs = top_per_group(
        runs, ["task_name"], [desc("scheduled_time"), desc("run_id")], n, "_recency"
    )
    task_window = Window.partitionBy("task_name").orderBy(
        desc_nulls_first("completed_time"), desc("run_id")
    )
    position = row_number().over(task_window).alias("list_position")
    return recent_runs.select(
        "run_id", "task_name", position, *runs.drop("run_id", "task_name").columns
    )


def find_stale_entries(changes: DataFrame) -> DataFrame:
    """Return inserted comments that were later updated or deleted, each with the first such change.

    A running aggregate over each text's history in descending order propagates the next delete to the
    preceding inserts, which avoids joining inserts to deletes.
    """
    keys = ["o_orderkey", "o_comment"]
    is_delete = col("change_action") == DELETE
    events = changes.filter(col("o_orderkey").isNotNull() & (is_new_row() | is_delete))
    aggregations = {
        "removal": (
            F.min,
            when(is_delete, struct("change_id", "changed_at", "is_update")),
        )
    }
    history = running_aggregates(
        events, keys, "change_id", aggregations, descending=True, points=events
    )
    next_delete = col("removal_before")
    return history.filter(col("removal").isNull() & next_delete.isNotNull()).select(
        "change_id",
        *keys,
        next_delete["change_id"].alias("removed_by"),
        next_delete["changed_at"].alias("stale_since"),
        when(next_delete["is_update"], "updated").otherwise("deleted").alias("reason"),
    )
