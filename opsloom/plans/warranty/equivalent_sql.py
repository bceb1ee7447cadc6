"""DuckDB SQL equivalents of the deterministic warranty queries, used as reference implementations in tests."""


def number_in(cell: str) -> str:
    return rf"""CASE WHEN regexp_full_match({cell}, ' *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *')
        AND isfinite(try_cast({cell} AS DOUBLE)) THEN try_cast({cell} AS DOUBLE) END"""


def time_in(cell: str) -> str:
    time_pattern = r"([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
    return rf"""CASE WHEN regexp_full_match({cell}, ' *\d{{4}}-\d\d-\d\d{time_pattern} *') AND trim({cell}) >= '0001'
        THEN try_cast(trim({cell}) AS TIMESTAMP) END"""


def codes_in(cell: str) -> str:
    code_pattern = """(''[A-Za-z0-9]+''|"[A-Za-z0-9]+")"""
    return rf"""CASE WHEN regexp_full_match({cell}, ' *\[ *({code_pattern} *(, *{code_pattern} *)*)?\] *')
        THEN regexp_extract_all({cell}, '[A-Za-z0-9]+') END"""


SILVER_VEHICLES = f"""
SELECT vin, line_no, ({time_in("production_date")})::DATE AS production_date,
       upper(assembly_plant) AS assembly_plant, fuel_pump_supplier, supplier_location, engine_series, model_year
FROM vehicles
WHERE line_no IN (SELECT max(line_no) FROM vehicles GROUP BY vin)
"""

SILVER_TELEMETRY = f"""
SELECT vin, {number_in("odometer_km")} AS odometer_km, {number_in("vibration_x_g")} AS vibration_x_g,
       {number_in("fuel_rail_pressure_psi")} AS fuel_rail_pressure_psi, {codes_in("active_dtcs")} AS active_dtcs,
       {time_in("snapshot_timestamp")} AS snapshot_timestamp
FROM telemetry
"""

SILVER_CLAIMS = f"""
SELECT * FROM (
    SELECT claim_id, vin, {time_in("claim_date")} AS claim_date, primary_defect,
           {number_in("repair_cost")} AS repair_cost, {number_in("labor_hours")} AS labor_hours
    FROM warranty_claims
)
WHERE claim_date <= '2025-12-01'
"""

SILVER_CTES = f"WITH fleet AS ({SILVER_VEHICLES}), readings AS ({SILVER_TELEMETRY}), claims AS ({SILVER_CLAIMS})"

CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, totals.*
    FROM (
        SELECT {{'row_count': count(*),
                'null_count': count(*) - count(nullif(COLUMNS(*)::VARCHAR, '')),
                'char_count': coalesce(sum(length(COLUMNS(*)::VARCHAR)), 0)::BIGINT}} AS "\\0"
        FROM {table}
    ) UNPIVOT (totals FOR column_name IN (COLUMNS(*)))
    """ for table in ("vehicles", "telemetry", "warranty_claims"))

INVALID_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, count(*) AS rows_count
    FROM {table}
    WHERE {column} IS NOT NULL AND {parse(column)} IS NULL
    GROUP BY {column}
    """
    for table, column, parse in (
        ("vehicles", "production_date", time_in),
        ("telemetry", "odometer_km", number_in),
        ("telemetry", "vibration_x_g", number_in),
        ("telemetry", "fuel_rail_pressure_psi", number_in),
        ("telemetry", "active_dtcs", codes_in),
        ("telemetry", "snapshot_timestamp", time_in),
        ("warranty_claims", "claim_date", time_in),
        ("warranty_claims", "repair_cost", number_in),
        ("warranty_claims", "labor_hours", number_in),
    )
)

SILVER_TOTALS = f"""
{SILVER_CTES}, invalid AS ({INVALID_VALUES})
SELECT *, (SELECT coalesce(sum(rows_count), 0)::BIGINT FROM invalid
           WHERE invalid.table_name = totals.table_name AND raw_value <> '') AS invalid_cells
FROM (VALUES ('vehicles', (SELECT count(*) FROM vehicles), (SELECT count(*) FROM fleet)),
             ('telemetry', (SELECT count(*) FROM telemetry), (SELECT count(*) FROM readings)),
             ('warranty_claims', (SELECT count(*) FROM warranty_claims), (SELECT count(*) FROM claims))
     ) totals(table_name, rows_in, rows_out)
"""

TELEMETRY_AS_CSV = f"""
{SILVER_CTES}
SELECT nullif(vin, '') AS vin, odometer_km, vibration_x_g, fuel_rail_pressure_psi,
       replace(replace(to_json(active_dtcs)::VARCHAR, '"', ''''), ',', ', ') AS active_dtcs,
       strftime(snapshot_timestamp, '%Y-%m-%d %H:%M:%S.%f') AS snapshot_timestamp
FROM readings
"""

GOLD_COLUMNS = """
r.vin, snapshot_timestamp AS event_timestamp, vibration_x_g, fuel_rail_pressure_psi, fuel_pump_supplier,
assembly_plant, model_year, (claim_id IS NOT NULL)::INT AS has_failed, repair_cost, primary_defect
"""

VEHICLE_360 = f"""
{SILVER_CTES}
SELECT {GOLD_COLUMNS}
FROM readings r JOIN fleet USING (vin) LEFT JOIN claims ON claims.vin = r.vin AND claim_date > snapshot_timestamp
"""

HAS_FAILED = "coalesce(vin IN (SELECT vin FROM claims), false)"

TRAINING_TABLE = f"""
{SILVER_CTES}
SELECT vin, snapshot_timestamp, odometer_km, vibration_x_g, fuel_rail_pressure_psi, fuel_pump_supplier,
       assembly_plant, engine_series, model_year, {HAS_FAILED}::INT AS has_failed
FROM readings LEFT JOIN fleet USING (vin)
"""

FEATURE_MATRIX = f"""
{SILVER_CTES}, complete AS (
    SELECT *, list_sort(list_distinct(list(DISTINCT fuel_pump_supplier) OVER ())) AS levels
    FROM readings LEFT JOIN fleet USING (vin)
    WHERE vibration_x_g IS NOT NULL AND fuel_rail_pressure_psi IS NOT NULL
)
SELECT vin, snapshot_timestamp,
       [vibration_x_g, fuel_rail_pressure_psi] || [if(name = fuel_pump_supplier, 1, 0)::DOUBLE FOR name IN levels]
           AS features
FROM complete
"""

DERIVED_CODES = f"""
{SILVER_CTES}, derived AS (
    SELECT *, if(fuel_rail_pressure_psi < 1200, ['P0087'], []) || if(vibration_x_g > 4.5, ['P0325'], []) AS codes
    FROM readings
)
SELECT vin, snapshot_timestamp, codes AS derived_codes,
       [code FOR code IN codes IF NOT list_contains(coalesce(active_dtcs, []), code)] AS unreported_codes
FROM derived
"""

LOW_PRESSURE_READINGS = f"""
{SILVER_CTES}
SELECT vin, snapshot_timestamp, odometer_km, fuel_rail_pressure_psi, active_dtcs
FROM readings
WHERE list_contains(active_dtcs, 'P0087')
"""

UNCLAIMED_FAULTS = f"""
{SILVER_CTES}
SELECT vin, count(*) AS fault_readings, min(snapshot_timestamp) AS first_fault_ts,
       max(snapshot_timestamp) AS last_fault_ts
FROM readings
WHERE list_contains(active_dtcs, 'P0087') AND vin IS NOT NULL AND NOT {HAS_FAILED}
GROUP BY vin
"""

CLAIM_LEAD_TIMES = f"""
{SILVER_CTES}
SELECT claim_id, vin, claim_date, readings_before, faults_before, first_fault_ts,
       date_diff('microsecond', first_fault_ts, claim_date) / 86400e6 AS lead_days
FROM claims, LATERAL (
    SELECT count(*) AS readings_before,
           count(*) FILTER (list_contains(active_dtcs, 'P0087')) AS faults_before,
           min(snapshot_timestamp) FILTER (list_contains(active_dtcs, 'P0087')) AS first_fault_ts
    FROM readings
    WHERE readings.vin = claims.vin AND snapshot_timestamp < claim_date
)
"""

VIBRATION_DRIFT = f"""
{SILVER_CTES}
SELECT fuel_pump_supplier, count(*) AS readings, avg(vibration_x_g) AS avg_vibration_g,
       10000 * nullif(regr_slope(vibration_x_g, odometer_km), 'NaN') AS slope_per_10000_km,
       nullif(regr_intercept(vibration_x_g, odometer_km), 'NaN') AS intercept_g,
       nullif(corr(vibration_x_g, odometer_km), 'NaN') AS correlation
FROM readings JOIN fleet USING (vin)
WHERE odometer_km IS NOT NULL AND vibration_x_g IS NOT NULL
GROUP BY fuel_pump_supplier
"""

FAILURE_RATES = f"""
{SILVER_CTES}
SELECT fuel_pump_supplier, supplier_location, count(DISTINCT fleet.vin) AS vehicle_count,
       count(DISTINCT claims.vin) AS failed_vehicles, failed_vehicles / vehicle_count AS failure_rate,
       count(claims.vin) AS claim_rows, coalesce(sum(repair_cost), 0) AS repair_cost_total
FROM fleet LEFT JOIN claims ON claims.vin = fleet.vin
WHERE fleet.vin IS NOT NULL
GROUP BY fuel_pump_supplier, supplier_location
"""
