"""End-to-end CLI tests for the batch jobs and the streaming jobs that depend on them."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from opsloom import cli
from opsloom.plans.comments.retrieval import OFFLINE_ANSWER_MODEL
from opsloom.plans.warranty import bronze
from opsloom.sources.tables import read_table


@pytest.fixture
def run(spark, warehouse, capsys):
    """Run a CLI command against the test warehouse and return its stdout."""

    def run_command(*args):
        cli.main([*args, "--warehouse", warehouse.root])
        return capsys.readouterr().out

    return run_command


def test_calls_command_scores_configured_periods(run, odd_dir, warehouse):
    assert "2024-10" in run(
        "calls", "--input", odd_dir, "--production-from", "2024-10-01"
    )
    assert warehouse.table("call_explanations").exists()
    assert "calltype_month_summary" in run("totals")


def test_fleet_streams_consume_warranty_job_output(
    spark, run, odd_dir, warehouse, tmp_path
):
    tables = {name: read_table(spark, odd_dir, name) for name in bronze.FLEET_TABLES}
    bronze.export_source_files(tables, str(tmp_path), bronze.ALL_CSV)
    options = (
        "--input",
        str(tmp_path),
        "--run-time",
        "2025-12-01",
        "--single-line",
        "vehicles",
    )
    assert (
        "Kelmorra_Fluid" in run("warranty", *options)
        and warehouse.table("risk_map").exists()
    )
    output_tables = {
        "vehicle-360": "gold_live_vehicle_360",
        "failure-scores": "live_failure_risk",
        "failure-alerts": "last_vehicle_risk",
    }
    for stream_name, table_name in output_tables.items():
        run("stream", stream_name, "--input", odd_dir)
        assert warehouse.table(table_name).read().count() > 0


def test_streamed_comment_is_searchable(run, odd_dir):
    run("embed", "--input", odd_dir)
    assert "No key" not in run("search", "no key", "--hits", "1")
    run("stream", "vectorizer", "--input", odd_dir)
    assert "No key" in run("search", "no key", "--hits", "1")
    assert "The stored comments say: No key" in run("ask", "Is there no key?")
    assert "SUCCEEDED" in run("backlog", "--input", odd_dir)
    assert "|12 " in run("comments", "--input", odd_dir)


def test_comments_are_enriched(run, odd_dir, warehouse):
    assert "Negative" in run("enrich", "--input", odd_dir)
    assert warehouse.table("comment_summaries").read().count() == 4


def test_source_files_are_ingested(spark, run, odd_dir, tmp_path):
    bronze.export_source_files(
        {name: read_table(spark, odd_dir, name) for name in bronze.FLEET_TABLES},
        str(tmp_path),
    )
    assert "primary_defect" in run("land", "--input", str(tmp_path))
    read_table(spark, odd_dir, "telemetry_messages").write.parquet(
        f"{tmp_path}/telemetry_messages.parquet"
    )
    assert "2025-11" in run(
        "layers", "--input", str(tmp_path), "--run-time", "2025-12-01"
    )


def test_days_option_sets_forecast_horizon(run, odd_dir):
    output = run("forecast", "--input", odd_dir, "--days", "2")
    assert "2025-07-02" in output and "2025-07-03" not in output


def test_worker_functions_run_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)()(['Context: wet box\\nQuestion: what?']))"
    pickled_func = cloudpickle.dumps(OFFLINE_ANSWER_MODEL.connect)
    result = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_func,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert b"wet box" in result.stdout
