"""DDL schemas of the raw input tables. Values in the three fleet files arrive as strings."""

SCHEMAS = {
    "calls": """
        call_id bigint, call_start_ts timestamp_ntz, agent_id bigint, customer_id bigint, channel string,
        call_type string, call_handle_type string, agent_tenure_months int, handle_time_sec double,
        after_call_work_sec int, hold_time_sec int, km_time_sec double, km_search_count int,
        km_articles_viewed int, is_anomaly int, anomaly_reason string""",
    "vehicles": """
        line_no bigint, vin string, production_date string, assembly_plant string,
        fuel_pump_supplier string, supplier_location string, engine_series string, model_year int""",
    "telemetry": """
        vin string, odometer_km string, vibration_x_g string, fuel_rail_pressure_psi string,
        active_dtcs string, snapshot_timestamp string""",
    "warranty_claims": """
        claim_id string, vin string, claim_date string, primary_defect string, repair_cost string,
        labor_hours string""",
    "telemetry_messages": "message_id bigint, enqueued_at timestamp_ntz, body string",
    "order_comments": "o_orderkey bigint, o_comment string",
    "order_comments_later": "o_orderkey bigint, o_comment string",
    "comment_changes": """
        change_id bigint, changed_at timestamp_ntz, o_orderkey bigint, o_comment string,
        change_action string, is_update boolean""",
    "task_runs": """
        run_id bigint, query_id string, task_name string, run_state string, error_message string,
        scheduled_time timestamp_ntz, completed_time timestamp_ntz""",
    "shipment_lines": "l_orderkey bigint, l_suppkey bigint, l_shipdate date, l_quantity double",
    "user_questions": "question_id bigint, o_orderkey bigint, question string",
    "live_questions": "question_id bigint, asked_at timestamp_ntz, question string",
    "lexicon": "word string, polarity double, french string",
}
