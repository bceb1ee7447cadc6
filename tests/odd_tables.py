"""Small versions of all input tables, covering boundary values and malformed data.

All rows are synthetic test data, including the deliberately corrupted values and message bodies.
"""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsloom.sources.schemas import SCHEMAS

LONG_CALL_REASON = "ExtremeLongHandleTime"
parse_ts = datetime.fromisoformat

OTHER_SCHEMAS = {
    "embeddings": "vec_id bigint, embedding array<float>",
    "lineitem": "l_shipdate timestamp_ntz, l_quantity double",
}


def make_call(
    call_id: int, start_ts: str | None, handle_time: float | None = 300.0, **overrides
) -> tuple:
    """Build a ``calls`` row, using defaults for unspecified columns."""
    row = {
        "call_id": call_id,
        "call_start_ts": start_ts and parse_ts(start_ts),
        "agent_id": 1,
        "customer_id": 1,
        "channel": "PHONE",
        "call_type": "BILLING",
        "call_handle_type": "STANDARD",
        "agent_tenure_months": 12,
        "handle_time_sec": handle_time,
        "after_call_work_sec": 30,
        "hold_time_sec": 5,
        "km_time_sec": 60.0,
        "km_search_count": 1,
        "km_articles_viewed": 1,
        "is_anomaly": 0,
        "anomaly_reason": "Normal",
    }
    return tuple({**row, **overrides}.values())


def body(
    vin: object = "A",
    time: object = "2025-11-01T00:00:00",
    pressure: object = 2000,
    **overrides,
) -> str:
    """Build a JSON telemetry message body, using defaults for unspecified fields."""
    fields = {
        "vin": vin,
        "snapshot_timestamp": time,
        "odometer_km": 10.5,
        "vibration_x_g": 1,
    }
    return json.dumps(
        {**fields, "fuel_rail_pressure_psi": pressure, "active_dtcs": [], **overrides}
    )


def make_message(message_id: int, payload: str | None) -> tuple:
    return message_id, parse_ts("2025-11-01") + timedelta(seconds=message_id), payload


def make_change(
    change_id: int,
    key: int | None,
    text: str | None,
    action: str = "INSERT",
    is_update: bool = False,
) -> tuple:
    return (
        change_id,
        parse_ts("2025-11-29") + timedelta(minutes=change_id),
        key,
        text,
        action,
        is_update,
    )


CALLS = [
    make_call(1, "2024-02-29 23:59:59.999999", 0.5),
    make_call(2, "2024-03-10 02:30:00", 1.5, km_time_sec=0.0, agent_tenure_months=0),
    make_call(
        3,
        "2024-08-31 23:59:59.999999",
        7200.0,
        is_anomaly=1,
        anomaly_reason=LONG_CALL_REASON,
        agent_tenure_months=60,
    ),
    make_call(
        4,
        "2024-09-01",
        2400.0,
        call_handle_type="ABANDONED",
        agent_tenure_months=100,
        km_time_sec=61.0,
    ),
    make_call(
        5,
        "2024-10-31 23:59:59",
        2400.01,
        is_anomaly=1,
        anomaly_reason=LONG_CALL_REASON,
        agent_tenure_months=-1,
    ),
    make_call(
        6,
        "2024-10-06",
        9000.0,
        is_anomaly=2,
        call_handle_type="abandoned",
        call_type="billing",
    ),
    make_call(
        7, "2024-11-01", 2400.0, call_handle_type="ESCALATED", agent_tenure_months=None
    ),
    make_call(
        8,
        None,
        5000.0,
        agent_id=None,
        call_type=None,
        channel=None,
        is_anomaly=None,
        anomaly_reason=None,
    ),
    make_call(9, "2024-12-01", None, km_time_sec=None, call_handle_type=None),
    make_call(
        10, "2025-01-05", -32.5, agent_id=2, call_type=" BILLING", km_time_sec=-500.0
    ),
    make_call(
        11, "2024-12-31 23:59:59", 4800.0, agent_id=None, after_call_work_sec=None
    ),
    *(
        make_call(
            20 + n,
            "2024-11-03 01:30:00",
            3000.0 + max(n, 3),
            is_anomaly=1,
            anomaly_reason=LONG_CALL_REASON,
        )
        for n in range(12)
    ),
]

VEHICLES = [
    (1, "A", "2023-01-01", "vlma", "Old_Pumps", "North", "V6", 2023),
    (9, "A", "2023-02-30", "évr ", "Kelmorra_Fluid", None, None, 2024),
    (
        2,
        "B",
        " 2024-02-29T10:00:00.5 ",
        None,
        'Brühn, "Fils" & Co',
        "South",
        "T3",
        None,
    ),
    (3, "a", "31/12/2023", "Qrb", None, "South", "T3", 2025),
    (4, None, "", "x", "Nobody", "Nowhere", "T3", 2025),
    (5, None, None, "y", "Nobody", "Nowhere", "T3", 2025),
    (6, "C", "2023-01-01", "#1", "Zeta", "North", "V6", 2023),
    (7, "IDLE", "0000-01-01", "x", "Unused", "North", "V6", 2023),
]

TELEMETRY = [
    ("A", "1000", "4.5", "1200", "[]", "2025-01-01"),
    ("A", " 2.0E3 ", "4.51", "1150", "['P0087', \"P0325\"]", "2025-02-01T00:00:00"),
    ("A", "3000", "+5", "1100", "[ 'P0087' ,'P0087' ]", "2025-03-01 00:00:00.000001"),
    ("A", "3000", "+5", "1100", "[ 'P0087' ,'P0087' ]", "2025-03-01 00:00:00.000001"),
    ("A", "4000", "1", "1400", "['P00870', 'p0087']", "2025-03-09 02:30:00"),
    ("A", "-1", "1", "1190", "['P0087', 'P03", "2025-05-01"),
    ("A", "5000", "1", "1900", None, "2025-05-01"),
    ("A", "6000", "2", "1300", "['P0087']", None),
    ("B", "NaN", "1,02", "1987 psi", "none", "2025-02-30"),
    ("B", "1e999", ".5", "5.", "['P0087',]", "2025-01-01 24:00:00"),
    ("B", "", "1\n", "12d", "['a\"]", "2025-01-01 10:00"),
    ("B", "7", "3", "-20", "['P0087']", "2025-01-01 10:00:00.1234567"),
    ("B", "7", "4", "2500", str([f"U{n}" for n in range(5000)]), "2025-06-01"),
    ("C", "1", "2", "900", "['P0087']", "2025-06-01"),
    ("C", "2", "2", "900", "['P0087']", "2025-07-01"),
    ("a", "1", "9", None, "[]", "2025-06-01"),
    (" A", "1", None, "100", "['P0087']", "no clock"),
    ("GHOST", "1", "1", "100", "['P0087']", "2025-01-01"),
    ("", "1", "1", "2000", "[]", "2025-01-01"),
    (None, "1", "1", "100", "['P0087']", "2025-01-01"),
    (None, "1", None, None, "['B0001']", "2025-01-01"),
    (None, None, None, None, None, None),
]

WARRANTY_CLAIMS = [
    ("c1", "A", "2025-02-01", 'Seal "hiss",\nleft \\ side\r\nsee note', "100.5", "1"),
    ("c1", "A", "2025-02-01", 'Seal "hiss",\nleft \\ side\r\nsee note', "100.5", "1"),
    (None, "A", "2025-04-01 12:00:00", " padded ", "-180.5", "tbd"),
    ("c3", "A", "2025-12-01 00:00:00.000001", "future", "1", "1"),
    ("c4", "B", "2025-12-01 00:00:00", None, "1,040.00", None),
    ("c5", "C", "pending", "", "1", "1"),
    ("c6", "GHOST", "2024-01-01", "unknown vehicle", "1", "1"),
    ("c7", None, "2025-06-01", "no vin", "1", "1"),
    (None, None, None, None, None, None),
]

TELEMETRY_MESSAGES = [
    make_message(1, body(pressure=1200)),
    make_message(
        2,
        body(
            time="2025-11-02",
            pressure=1150,
            vibration_x_g=4.6,
            active_dtcs=["P0420", "P0325"],
        ),
    ),
    make_message(
        2,
        body(
            time="2025-11-02",
            pressure=1150,
            vibration_x_g=4.6,
            active_dtcs=["P0420", "P0325"],
        ),
    ),
    make_message(3, body(time="2025-11-02", vibration_x_g=4.5, active_dtcs=["P0325"])),
    make_message(4, body(time="2025-01-15", vibration_x_g=9, active_dtcs=["p0325"])),
    make_message(
        5, body(time="2025-11-03", pressure=1100, vibration_x_g=9, active_dtcs="P0325")
    ),
    make_message(
        6,
        body(
            time="2025-11-04", pressure=1400, vibration_x_g="9", active_dtcs=["P0325"]
        ),
    ),
    make_message(7, body(time="2025-11-05", pressure=1190, extra={"vin": "B"})),
    make_message(8, body(7, "soon", "1100", vibration_x_g=5, active_dtcs=["P0325"])),
    make_message(
        9, body("B", 20251101, True, odometer_km=[1], active_dtcs=["P0325", 1])
    ),
    make_message(
        10, body("B", pressure=0, odometer_km=None, active_dtcs=["P0325", None])
    ),
    make_message(11, " {} "),
    *(
        make_message(20 + n, payload)
        for n, payload in enumerate(
            [
                None,
                "",
                "PING",
                "null",
                "7",
                f"[{body()}]",
                body()[:-1],
                body() + " x",
                body() * 2,
                "{'vin': 'A'}",
            ]
        )
    ),
    make_message(22, "PING"),
]

# The first comment has leading and trailing whitespace; the second has a newline in place of a space.
ORDER_COMMENTS = [
    (
        1,
        "  Box broken. Nice weather today!  The box was BROKEN, a broken box? Call at 5.30 please.\n",
    ),
    (2, "Happy happy\ncustomer, café OK 👍"),
    (3, None),
    (4, ""),
    (5, " " * 60),
    (6, "?!..."),
    (7, "happy ok ok ok ok"),
    (8, "包み が ぬれて いた。 Box late."),
    (9, "Happy happy\ncustomer, café OK 👍"),
    (10, "Late again. " * 400),
    (11, "box " * 12 + "box"),
]

ORDER_COMMENTS_LATER = [
    (1, ORDER_COMMENTS[0][1].strip()),
    (3, None),
    (4, None),
    (7, "HAPPY ok ok ok ok"),
    (12, None),
]

COMMENT_CHANGES = [
    make_change(1, 100, "Box late"),
    make_change(2, 100, "Box late"),
    make_change(3, 100, "Box late", "DELETE", True),
    make_change(4, 100, "Box very late", "INSERT", True),
    make_change(5, None, "No key"),
    make_change(6, None, "No key", "DELETE"),
    make_change(7, 101, None),
    make_change(8, 101, None, "DELETE"),
    make_change(9, 2, "happy ok ok ok ok"),
    make_change(10, 100, "Box late", "DELETE"),
    make_change(11, 100, "Box late"),
    make_change(12, 7, "box LATE", "DELETE"),
]

TASK_RUNS = [
    (
        1,
        "q1",
        "VECTORIZER_TASK",
        "SUCCEEDED",
        None,
        parse_ts("2025-11-29 00:04"),
        parse_ts("2025-11-29 00:09"),
    ),
    (
        2,
        "q2",
        "VECTORIZER_TASK",
        "FAILED",
        "line one\nline two",
        parse_ts("2025-11-29 00:08"),
        parse_ts("2025-11-29 00:09"),
    ),
    (3, None, "VECTORIZER_TASK", "SCHEDULED", None, parse_ts("2025-11-29 00:20"), None),
    *(
        (
            10 + n,
            "q",
            "vectorizer_task",
            "SUCCEEDED",
            None,
            parse_ts("2025-11-30"),
            parse_ts("2025-11-30"),
        )
        for n in range(12)
    ),
]

SHIPMENT_LINES = [
    (1, 1, date(2025, 6, 1), 5.0),
    (2, 2, date(2025, 6, 1), 5.0),
    (2, 2, date(2025, 6, 1), 5.0),
    (3, 2, date(2025, 6, 8), -3.0),
    (4, None, date(2025, 6, 2), 1.0),
    (5, 3, None, 1.0),
    (6, 3, date(2025, 9, 9), None),
    *(
        (7, 4, date(2025, 6, day), float(day * day % 17))
        for day in (2, 3, 5, 9, 10, 16, 17, 24, 30)
    ),
]

TABLES = {
    "calls": CALLS,
    "vehicles": VEHICLES,
    "telemetry": TELEMETRY,
    "warranty_claims": WARRANTY_CLAIMS,
    "telemetry_messages": TELEMETRY_MESSAGES,
    "order_comments": ORDER_COMMENTS,
    "order_comments_later": ORDER_COMMENTS_LATER,
    "comment_changes": COMMENT_CHANGES,
    "task_runs": TASK_RUNS,
    "shipment_lines": SHIPMENT_LINES,
    "user_questions": [
        (1, 100, "Why is my box late?"),
        (2, 2, "Is the customer happy?"),
        (3, 3, "Anything?"),
        (4, 1, None),
        (5, None, "Why is my box late?"),
        (6, 999, "??"),
        (7, 4, ""),
    ],
    "live_questions": [
        (1, parse_ts("2025-11-29 00:03:59"), "Box very late"),
        (2, parse_ts("2025-11-29 00:04:59"), "No key"),
        (3, parse_ts("2025-11-29 00:05"), "No key"),
        (4, parse_ts("2026-01-01"), None),
    ],
    "lexicon": [
        ("happy", 1.0, "heureux"),
        ("ok", 0.0, None),
        ("broken", -0.5, "cassé"),
        ("late", -0.25, "box"),
        ("box", None, "boîte"),
        ("café", None, "Café"),
        (" ", 1.0, "never a word"),
    ],
    "embeddings": [
        (0, None),
        (1, [float("nan")] + [0.0] * 63),
        (2, [0.0] * 63),
        (3, [0.0] * 63 + [None]),
        (4, [float("-inf")] + [0.0] * 63),
        *(
            (vec_id, [0.1] * 63 + [last])
            for vec_id, last in ((5, 0.0), (9, 1.0), (8, -1.0), (7, 1.0), (6, 3.0))
        ),
    ],
    "lineitem": [
        (parse_ts("1995-01-01 23:59:59"), 1.0),
        (parse_ts("1995-01-01"), -3.0),
        (parse_ts("1995-01-02"), None),
        (parse_ts("1995-01-03"), float("nan")),
        (None, 2.0),
    ],
}


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL({**SCHEMAS, **OTHER_SCHEMAS}[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(data_dir: object, **tables: list[tuple]) -> str:
    """Write each table as a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), f"{data_dir}/{name}.parquet")
    return str(data_dir)
