"""The final output of the streams with a fixed result, restated as DuckDB SQL; the tests compare the two."""

from opsloom.plans.warranty.equivalent_sql import (
    GOLD_COLUMNS,
    SILVER_VEHICLES,
    SILVER_CTES,
    time_in,
)


def _json_string_sql(member: str) -> str:
    return f"(CASE WHEN json_type(content, '{member}') = 'VARCHAR' THEN content ->> '{member}' END)"


def _json_number_sql(member: str) -> str:
    is_number = f"json_type(content, '{member}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_number} THEN (content ->> '{member}')::DOUBLE END AS {member}"
    )


PARSED_MESSAGES = f"""
SELECT message_id, enqueued_at, body, content IS NULL AS is_malformed, {_json_string_sql("vin")} AS vin,
       {time_in(_json_string_sql("snapshot_timestamp"))} AS snapshot_timestamp,
       {_json_number_sql("odometer_km")}, {_json_number_sql("vibration_x_g")}, {_json_number_sql("fuel_rail_pressure_psi")},
       CASE WHEN json_type(content, 'active_dtcs') = 'ARRAY'
             AND list_has_all(['VARCHAR'], json_type(content, '$.active_dtcs[*]'))
            THEN content ->> '$.active_dtcs[*]' END AS active_dtcs
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS content
    FROM telemetry_messages
)
"""

VIBRATION_ALERTS = f"""
SELECT message_id, vin, snapshot_timestamp AS event_timestamp, active_dtcs AS codes
FROM ({PARSED_MESSAGES})
WHERE vibration_x_g > 4.5 AND list_contains(active_dtcs, 'P0325')
"""

DISTINCT_READINGS = f"""
SELECT DISTINCT * EXCLUDE (enqueued_at, body, is_malformed) FROM ({PARSED_MESSAGES}) WHERE NOT is_malformed
"""

CURRENT_VEHICLES = SILVER_VEHICLES

LIVE_VEHICLE_360 = f"""
{SILVER_CTES}
SELECT message_id, {GOLD_COLUMNS}
FROM ({PARSED_MESSAGES}) r JOIN fleet USING (vin)
LEFT JOIN claims ON claims.vin = r.vin AND claim_date > snapshot_timestamp
"""

STORED_AND_LIVE_VEHICLE_360 = f"""
SELECT * REPLACE (nullif(fuel_pump_supplier, '') AS fuel_pump_supplier, nullif(assembly_plant, '') AS assembly_plant,
                  nullif(primary_defect, '') AS primary_defect)
FROM (
    {SILVER_CTES}
    SELECT message_id, {GOLD_COLUMNS}
    FROM (SELECT * FROM readings UNION ALL BY NAME {DISTINCT_READINGS}) r JOIN fleet USING (vin)
    LEFT JOIN (SELECT * REPLACE (nullif(claim_id, '') AS claim_id) FROM claims) claims
           ON claims.vin = r.vin AND claim_date > snapshot_timestamp
    WHERE r.vin <> ''
)
"""

EXTENDED_STORE = r"""
SELECT o_orderkey, is_new, o_comment AS order_text,
       CASE WHEN regexp_matches(o_comment, '[\p{L}\p{N}]') THEN 768 END AS vector_size,
       CASE WHEN is_new THEN 'Context: ' || o_comment || chr(10) || 'Question: What is the issue with order '
                             || o_orderkey || '?' END AS prompt
FROM (
    SELECT *, false AS is_new FROM order_comments
    UNION ALL SELECT *, true FROM order_comments_later ANTI JOIN order_comments USING (o_orderkey)
)
"""
