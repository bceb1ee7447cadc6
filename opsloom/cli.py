"""The command line: run a batch job or a stream over a folder of input tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from opsloom.models.lexical import GlossaryTranslator, LexiconSentiment
from opsloom.models.summary import ExtractiveSummarizer
from opsloom.operators.shares import compute_class_distribution
from opsloom.plans.calls import jobs as call_jobs
from opsloom.plans.calls.splits import SplitDates
from opsloom.plans.calls.views import BASE_VIEW, build_monthly_overview
from opsloom.plans.comments.enrichment import score_sentiment, summarise_and_translate
from opsloom.plans.comments.retrieval import (
    answer_from_nearest,
    create_question_df,
    search_text,
)
from opsloom.plans.comments.store import VECTOR_STORE, build_store
from opsloom.plans.dashboards import compute_monthly_totals, restore_views
from opsloom.plans.shipments.forecasting import run_forecast
from opsloom.plans.warranty.bronze import (
    FLEET_TABLES,
    compute_control_totals,
    land_files,
)
from opsloom.plans.warranty.gold import VEHICLE_360
from opsloom.plans.warranty.jobs import STAGES, run_warranty
from opsloom.session import build_session
from opsloom.sources.tables import read_table, stream_table
from opsloom.sources.warehouse import Warehouse
from opsloom.streaming import fleet, telemetry
from opsloom.streaming.calls import start_call_scoring
from opsloom.streaming.pipelines import run_comment_store, run_fleet_layers
from opsloom.streaming.vectorizer import Vectorizer, start_answering

Options = argparse.Namespace


def calls(options: Options, warehouse: Warehouse) -> DataFrame:
    """Score the calls for anomalies, explain the flagged ones and show the monthly overview."""
    dates = SplitDates(options.test_from, options.production_from)
    views = call_jobs.detect_call_anomalies(
        read_table(warehouse.spark, options.input, "calls"), warehouse, dates
    )
    call_jobs.store_explanations(views[BASE_VIEW], warehouse)
    return build_monthly_overview(views[BASE_VIEW]).orderBy("is_total", "year_month")


def land(options: Options, warehouse: Warehouse) -> DataFrame:
    """Land the fleet's CSV and JSON files unchanged as bronze tables and show their control totals."""
    return compute_control_totals(land_files(options.input, warehouse))


def layers(options: Options, warehouse: Warehouse) -> DataFrame:
    """Carry the fleet's files and live feed through bronze and silver, and show the gold view's monthly totals."""
    messages = stream_table(warehouse.spark, options.input, "telemetry_messages")
    gold = run_fleet_layers(options.input, messages, warehouse, options.run_time)
    return compute_monthly_totals({VEHICLE_360: gold}).orderBy("year_month")


def warranty(options: Options, warehouse: Warehouse) -> DataFrame:
    """Cleanse the fleet's CSV files, train the failure classifier, write its reports and show the risk per supplier."""
    return run_warranty(
        options.input,
        warehouse,
        options.run_time,
        start_at=options.start_at,
        single_line=options.single_line,
    )


def totals(options: Options, warehouse: Warehouse) -> DataFrame:
    """Restore the dashboard views from the warehouse and show their monthly control totals."""
    return compute_monthly_totals(restore_views(warehouse)).orderBy(
        "view_name", "year_month"
    )


def forecast(options: Options, warehouse: Warehouse) -> DataFrame:
    """Fit the daily shipped quantity and show its forecast."""
    return run_forecast(
        read_table(warehouse.spark, options.input, "shipment_lines"),
        warehouse,
        options.days,
    )


def enrich(options: Options, warehouse: Warehouse) -> DataFrame:
    """Store the comments' sentiment and the long ones' French summaries, and show the sentiment balance."""
    texts, lexicon = (
        read_table(warehouse.spark, options.input, name)
        for name in ("order_comments", "lexicon")
    )
    summaries = summarise_and_translate(
        texts, ExtractiveSummarizer("o_orderkey"), GlossaryTranslator(lexicon)
    )
    warehouse.table("comment_summaries").replace(summaries)
    scored = warehouse.table("comment_sentiment").replace(
        score_sentiment(texts, LexiconSentiment(lexicon))
    )
    return compute_class_distribution(scored, "sentiment_label")


def embed(options: Options, warehouse: Warehouse) -> DataFrame:
    """Build the vector store from the order comments and show its size."""
    return (
        build_store(
            read_table(warehouse.spark, options.input, "order_comments"), warehouse
        )
        .groupBy()
        .count()
    )


def comments(options: Options, warehouse: Warehouse) -> DataFrame:
    """Build the vector store, add the new orders of the later export and show an answer about each."""
    exports = (
        read_table(warehouse.spark, options.input, name)
        for name in ("order_comments", "order_comments_later")
    )
    return run_comment_store(*exports, warehouse).select("o_orderkey", "ai_response")


def backlog(options: Options, warehouse: Warehouse) -> DataFrame:
    """Show the vectorizer's last run, the changes that it has yet to consume and the size of the store."""
    feed = warehouse.spark, options.input, "comment_changes"
    return Vectorizer(stream_table(*feed), warehouse).status(read_table(*feed))


def search(options: Options, warehouse: Warehouse) -> DataFrame:
    """Show the stored comments nearest to a text."""
    return search_text(
        options.text, warehouse.table(VECTOR_STORE).read(), options.hits
    ).orderBy("hit_rank")


def ask(options: Options, warehouse: Warehouse) -> DataFrame:
    """Answer a question from the stored comments nearest to it."""
    question = create_question_df(warehouse.spark, options.question)
    store = warehouse.table(VECTOR_STORE).read()
    return answer_from_nearest(question, store).select(
        "source_orderkeys", "ai_response"
    )


def _run_vectorizer(
    changes: DataFrame, warehouse: Warehouse, every: str | None
) -> None:
    task = Vectorizer(changes, warehouse)
    if every:
        task.run_every(every)
    else:
        task.run_now()


# Each stream's input table, and the function that starts it.
STREAMS = {
    "ingest": ("telemetry_messages", telemetry.start_ingest),
    "vibration-alerts": ("telemetry_messages", telemetry.start_alerts),
    "readings": ("telemetry_messages", telemetry.start_silver),
    "vehicles": ("vehicles", fleet.start_vehicle_upserts),
    "vehicle-360": ("telemetry_messages", fleet.start_vehicle_360),
    "failure-scores": ("telemetry_messages", fleet.start_failure_scoring),
    "failure-alerts": ("telemetry_messages", fleet.start_failure_alerts),
    "call-scores": ("calls", start_call_scoring),
    "vectorizer": ("comment_changes", _run_vectorizer),
    "answers": ("user_questions", start_answering),
}


def stream(options: Options, warehouse: Warehouse) -> None:
    """Process the new files of an input table, once or on a schedule."""
    table, start = STREAMS[options.name]
    query = start(
        stream_table(warehouse.spark, options.input, table),
        warehouse,
        every=options.every,
    )
    if query is not None:
        query.awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="opsloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, reads_input: bool = True) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        if reads_input:
            options.add_argument(
                "--input", required=True, help="folder of the input tables or files"
            )
        options.add_argument(
            "--warehouse",
            required=True,
            help="folder for tables, models and checkpoints",
        )
        return options

    options = command(calls)
    options.add_argument(
        "--test-from", type=date.fromisoformat, default=SplitDates.test_from
    )
    options.add_argument(
        "--production-from", type=date.fromisoformat, default=SplitDates.production_from
    )
    command(land)
    for options in (command(layers), warranty_options := command(warranty)):
        options.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="drop claims after this; default now",
        )
    warranty_options.add_argument("--start-at", choices=STAGES, default=STAGES[0])
    warranty_options.add_argument(
        "--single-line",
        nargs="*",
        choices=FLEET_TABLES,
        default=(),
        help="files without line breaks in their cells",
    )
    command(totals, reads_input=False)
    command(forecast).add_argument("--days", type=int, default=10)
    command(enrich)
    command(embed)
    command(comments)
    command(backlog)
    options = command(search, reads_input=False)
    options.add_argument("text")
    options.add_argument("--hits", type=int, default=3)
    command(ask, reads_input=False).add_argument("question")
    options = command(stream)
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("opsloom").setLevel(logging.INFO)
    result = options.run(
        options, Warehouse(build_session(options.master), options.warehouse)
    )
    if result is not None:
        result.show(100, truncate=False)
