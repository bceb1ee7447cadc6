"""Streaming anomaly scoring for incoming calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from opsloom.models.isolation_forest import IsolationForest
from opsloom.plans.calls.detector import score_production
from opsloom.plans.calls.jobs import DETECTOR_MODEL, SCORES_TABLE
from opsloom.plans.calls.splits import PROD, SplitDates
from opsloom.sources.warehouse import Warehouse
from opsloom.streaming.seen import SeenIdStore
from opsloom.streaming.sinks import process_batches

SEEN_IDS = "seen_call_ids"


def start_call_scoring(
    calls: DataFrame,
    warehouse: Warehouse,
    split_dates: SplitDates = SplitDates(),
    every: str | None = None,
) -> StreamingQuery:
    """Score production calls with the warehouse's saved detector and append those not yet in the scores table.

    If the batch job replaces that table, the stream reprocesses all calls on its next start.
    """
    detector = IsolationForest.load(warehouse.output(DETECTOR_MODEL))
    scores_table = warehouse.table(SCORES_TABLE)
    checkpoint_name = warehouse.feeding(SCORES_TABLE, SCORES_TABLE)
    seen_ids = SeenIdStore(
        warehouse.path(f"{SEEN_IDS}/{checkpoint_name}"), "call_id", "call_start_ts"
    )

    def score_batch(batch_df: DataFrame, batch_id: str) -> None:
        prod_calls = split_dates.select(batch_df, PROD)
        new_calls = seen_ids.unseen(prod_calls, batch_id).dropDuplicates(["call_id"])
        if scores_table.exists():
            call_dates = prod_calls.agg(
                collect_set(col("call_start_ts").cast("date"))
            ).first()[0]
            new_calls = new_calls.join(
                scores_table.read_base().filter(col("call_date").isin(call_dates)),
                "call_id",
                "left_anti",
            )
        scores_table.append(
            score_production(new_calls, detector, split_dates), batch_id
        )
        seen_ids.note(prod_calls, batch_id)

    return process_batches(calls, score_batch, warehouse, checkpoint_name, every)
