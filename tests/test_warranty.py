"""Tests for warranty job steps and queries with randomized or approximate results."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from opsloom.operators.surrogates import generate_surrogate_ids
from opsloom.plans.warranty import bronze, faults, queries, silver, suppliers
from opsloom.plans.warranty.equivalent_sql import SILVER_CTES
from tests.odd_tables import TABLES, TELEMETRY, write_tables
from tests.support import assert_same_rows, shuffle_rows, fetch_sql_rows

AS_OF = datetime(2025, 12, 1)


@pytest.fixture
def raw(table_of):
    return {name: table_of(name, TABLES[name]) for name in bronze.FLEET_TABLES}


@pytest.fixture
def predictions(spark):
    rows = [
        ("A", 0.7, 0),
        ("A", 0.71, 0),
        ("A", 0.9, 0),
        ("B", 0.95, 1),
        (None, 0.99, 0),
        ("GHOST", 0.1, 0),
    ]
    timestamped_rows = [
        (*row, AS_OF + timedelta(days=day)) for day, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        timestamped_rows,
        "vin string, failure_probability double, has_failed int, snapshot_timestamp timestamp_ntz",
    )


def test_bronze_ingestion_is_idempotent_and_preserves_values(raw, warehouse, tmp_path):
    bronze.export_source_files(raw, str(tmp_path))
    bronze.land_files(str(tmp_path), warehouse)
    bronze_tables = bronze.land_files(str(tmp_path), warehouse)
    assert_same_rows(bronze_tables["telemetry"], TELEMETRY)
    for name in ("vehicles", "warranty_claims"):
        assert_same_rows(
            bronze_tables[name],
            [[value if value != "" else None for value in row] for row in TABLES[name]],
        )


@pytest.mark.parametrize("claims_file", [None, ""])
def test_missing_claims_produce_empty_silver_table_with_same_schema(
    raw, warehouse, tmp_path, claims_file
):
    bronze.export_source_files(raw, str(tmp_path / "first"), bronze.ALL_CSV)
    silver.build_silver(str(tmp_path / "first"), warehouse, AS_OF)
    before = silver.SilverTables.read(warehouse)
    bronze.export_source_files(
        {name: raw[name] for name in ("vehicles", "telemetry")},
        str(tmp_path),
        bronze.ALL_CSV,
    )
    if claims_file is not None:
        (tmp_path / "warranty_claims.csv").write_text(claims_file)

    report_df = silver.build_silver(str(tmp_path), warehouse, AS_OF)
    after = silver.SilverTables.read(warehouse)
    assert ("warranty_claims", 0, 0, 0) in report_df.collect()
    assert (before.warranty_claims.count(), after.warranty_claims.count()) == (6, 0)
    assert after.warranty_claims.dtypes == before.warranty_claims.dtypes
    assert_same_rows(after.telemetry, before.telemetry)


def test_strict_mode_reports_invalid_value_and_accepts_nulls(table_of):
    valid_rows = [TELEMETRY[0], TELEMETRY[-1]]
    assert (
        len(
            silver.cleanse_telemetry(
                table_of("telemetry", valid_rows), strict=True
            ).collect()
        )
        == 2
    )
    with pytest.raises(Exception, match="Invalid value 'ERR' in column vibration_x_g"):
        silver.cleanse_telemetry(
            table_of("telemetry", [("A", "1", "ERR", "1", "[]", None)]), strict=True
        ).collect()


def test_cleanse_claims_drops_future_claims_by_default(table_of):
    dates = [
        (datetime.now() + timedelta(days=days)).date().isoformat() for days in (-2, 2)
    ]
    claims_df = table_of(
        "warranty_claims", [(date, "A", date, None, None, None) for date in dates]
    )
    assert [
        claim.claim_id for claim in silver.cleanse_claims(claims_df).collect()
    ] == dates[:1]


def test_lead_times_and_failure_rates_match_hand_computed_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        vehicles=[
            (index, vin, None, None, "Acme", "North", None, None)
            for index, vin in enumerate("ABCD")
        ],
        telemetry=[
            ("A", None, None, None, codes, f"2025-01-{day}")
            for codes, day in (
                ("[]", "01"),
                ("['P0087']", "03 12:00:00"),
                ("['P0087']", "05"),
                ("['P0087']", "10"),
            )
        ],
        warranty_claims=[
            ("first", "A", "2025-01-02", None, "100", None),
            ("second", "A", "2025-01-10", None, "50.5", None),
            ("other", "B", "2025-01-10", None, "unknown", None),
            ("future", "C", "2026-01-01", None, "999", None),
        ],
    )
    lead_times_df = queries.fault_to_claim_lead_time(spark, data_dir).drop(
        "vin", "claim_date", "first_fault_ts"
    )
    assert_same_rows(
        lead_times_df,
        [("first", 1, 0, None), ("second", 3, 2, 6.5), ("other", 0, 0, None)],
    )
    assert_same_rows(
        queries.supplier_failure_rates(spark, data_dir),
        [("Acme", "North", 4, 2, 0.5, 3, 150.5)],
    )


def test_surrogate_ids_are_unique_and_uniform_at_each_position(spark, any_dir):
    ids = dict(queries.vehicle_surrogate_ids(spark, any_dir).collect())
    assert_same_rows(
        [(vin,) for vin in ids],
        fetch_sql_rows(any_dir, "SELECT DISTINCT vin FROM vehicles WHERE vin NOTNULL"),
    )
    assert len(set(ids.values())) == len(ids) and all(
        map(re.compile(r"1FAHP3[A-Z]{5}\d{6}").fullmatch, ids.values())
    )
    for position, alphabet_size in enumerate([26] * 5 + [10] * 6, 6):
        counts = Counter(value[position] for value in ids.values()).values()
        assert all(
            abs(count - len(ids) / alphabet_size) <= 3 * math.sqrt(len(ids))
            for count in counts
        )


def test_surrogate_ids_can_reach_but_not_exceed_pattern_capacity(spark):
    keys_df = spark.range(260)
    ids = generate_surrogate_ids(keys_df, "id", "?-#").collect()
    assert len({row.surrogate_id for row in ids} - {None}) == 260
    assert_same_rows(
        generate_surrogate_ids(shuffle_rows(keys_df.union(keys_df)), "id", "?-#"), ids
    )
    assert (
        len(
            {
                row.surrogate_id[0]
                for row in generate_surrogate_ids(keys_df, "id", "?" * 20).collect()
            }
        )
        == 26
    )
    with pytest.raises(ValueError, match="too few for 261"):
        generate_surrogate_ids(spark.range(261), "id", "?-#")


def test_vibration_drift_handles_constant_columns_across_partitions(spark):
    column_exprs = [
        "if(id % 2 = 0, 'A', 'B') AS vin",
        "if(id % 2 = 0, 0.1D, id) AS odometer_km",
        "if(id % 2 = 0, id, 0.3D) AS vibration_x_g",
    ]
    readings_df = spark.range(1_001, numPartitions=7).selectExpr(*column_exprs)
    vehicles_df = spark.createDataFrame(
        [("A", "parked"), ("B", "steady")], "vin string, fuel_pump_supplier string"
    )
    expected = [
        ("parked", 501, 500.0, None, None, None),
        ("steady", 500, 0.3, 0.0, 0.3, None),
    ]
    assert_same_rows(
        suppliers.compute_vibration_drift(readings_df, vehicles_df), expected
    )


def test_approx_vehicle_counts_per_code_are_close_to_exact_counts(spark, any_dir):
    expected = fetch_sql_rows(
        any_dir,
        f"""{SILVER_CTES}
        SELECT strftime(snapshot_timestamp, '%Y-%m'), code, count(*), count(DISTINCT vin)
        FROM (SELECT *, unnest(list_distinct(active_dtcs)) AS code FROM readings WHERE snapshot_timestamp NOTNULL)
        GROUP BY ALL""",
    )
    actual = {
        row[:3]: row.approx_vehicles
        for row in queries.fault_code_reach_approx(spark, any_dir).collect()
    }
    assert actual == pytest.approx(
        {row[:3]: row[3] for row in expected}, rel=0.05, abs=2
    )


def test_approx_vehicle_count_ignores_duplicates_at_high_cardinality(spark):
    column_exprs = [
        "string(id) AS vin",
        "array('P0087') AS active_dtcs",
        "timestamp_ntz'2025-01-01' AS snapshot_timestamp",
    ]
    readings_df = spark.range(200_000, numPartitions=1).selectExpr(*column_exprs)
    baseline_estimate, estimate_with_duplicates = (
        faults.estimate_vehicles_per_code(df).first().approx_vehicles
        for df in (readings_df, readings_df.union(readings_df).repartition(5))
    )
    assert (
        baseline_estimate
        == estimate_with_duplicates
        == pytest.approx(200_000, rel=0.05)
    )


def test_mileage_profile_quantiles_are_within_rank_tolerance(spark, any_dir):
    mileage_bands = fetch_sql_rows(
        any_dir,
        f"""{SILVER_CTES}
        SELECT fuel_pump_supplier, (5000 * floor(odometer_km / 5000))::BIGINT,
               list(vibration_x_g ORDER BY vibration_x_g)
        FROM readings JOIN fleet USING (vin) WHERE odometer_km NOTNULL AND vibration_x_g NOTNULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row
        for row in queries.supplier_mileage_profile_approx(spark, any_dir).collect()
    }
    assert len(actual) == len(mileage_bands)
    for *key, values in mileage_bands:
        row, n = actual[tuple(key)], len(values)
        assert row.readings == n
        for probability, estimate in (
            (0.5, row.median_vibration_g),
            (0.95, row.p95_vibration_g),
        ):
            min_rank = max(1, math.floor((probability - 0.01) * n))
            max_rank = min(n, math.ceil((probability + 0.01) * n) + 1)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_sensor_drift_is_injected_per_vehicle_for_one_supplier(spark, any_dir):
    rows = queries.inject_sensor_drift(spark, any_dir).collect()
    expected_sql = f"""{SILVER_CTES}
        SELECT vin, odometer_km, vibration_x_g, fuel_rail_pressure_psi,
               coalesce(fuel_pump_supplier = 'Kelmorra_Fluid', false)
        FROM readings LEFT JOIN fleet USING (vin) WHERE odometer_km + vibration_x_g + fuel_rail_pressure_psi NOTNULL"""
    assert_same_rows([row[:5] for row in rows], fetch_sql_rows(any_dir, expected_sql))
    vins_by_state = defaultdict(set)
    for row in rows:
        drift_factor = row.odometer_km / 10_000 * row.is_drifted
        assert row[6:] == pytest.approx(
            (
                row.vibration_x_g + 1.5 * drift_factor,
                row.fuel_rail_pressure_psi - 200 * drift_factor,
            )
        )
        vins_by_state[row.in_cohort, row.is_drifted].add(row.vin)
    cohort_size = len(vins_by_state[True, True]) + len(vins_by_state[True, False])
    assert (
        not vins_by_state[False, True]
        and not vins_by_state[True, True] & vins_by_state[True, False]
    )
    assert abs(len(vins_by_state[True, True]) - 0.3 * cohort_size) <= 2 * math.sqrt(
        cohort_size
    )


def test_most_faults_get_one_followup_within_two_weeks(spark, any_dir):
    candidates_sql = f"""{SILVER_CTES} SELECT DISTINCT vin, snapshot_timestamp FROM readings
        WHERE list_contains(active_dtcs, 'P0087') AND vin NOTNULL AND snapshot_timestamp NOTNULL"""
    fault_events = set(fetch_sql_rows(any_dir, candidates_sql))
    rows = queries.sample_fault_followups(spark, any_dir).collect()
    assert (
        len({row[:2] for row in rows} & fault_events)
        == len({row.followup_id for row in rows})
        == len(rows)
    )
    assert abs(len(rows) - 0.8 * len(fault_events)) <= 2 * math.sqrt(len(fault_events))
    lag_counts = Counter(
        (row.followup_ts - row.snapshot_timestamp) / timedelta(days=1) for row in rows
    )
    assert set(lag_counts) <= set(range(1, 14))
    assert all(
        abs(lag_counts[days] - len(rows) / 13) <= 2 * math.sqrt(len(rows))
        for days in range(1, 14)
    )
