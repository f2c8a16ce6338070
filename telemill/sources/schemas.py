"""Explicit schemas for the input tables. Schemas are never inferred from the data."""

USER_TYPE = "STRUCT<id: STRING, email: STRING, username: STRING>"

INPUT_SCHEMAS = {
    "projects": """
        project_id BIGINT, project_name STRING, platform STRING, executable_name STRING, link_group STRING,
        enabled_environments ARRAY<STRING>, scrub_pii BOOLEAN, strict_privacy BOOLEAN,
        capture_sql_objects BOOLEAN, capture_sql_statement BOOLEAN, track_breadcrumbs BOOLEAN,
        track_performance BOOLEAN, track_tracing BOOLEAN, propagate_traces BOOLEAN,
        privacy_allowed_fields ARRAY<STRING>, privacy_user_key STRING,
        propagation_targets ARRAY<STRUCT<kind: STRING, target: STRING>>""",
    "error_captures": f"""
        capture_id BIGINT, project_id BIGINT, install_id BIGINT, occurred_at TIMESTAMP, received_at TIMESTAMP,
        environment STRING, release_version STRING, server_name STRING, exception_class STRING, message STRING,
        call_stack ARRAY<STRING>, sql_text STRING, causes ARRAY<STRUCT<sql_text: STRING, message: STRING>>,
        context_json STRING, explicit_user {USER_TYPE}, trace_id STRING""",
    "breadcrumbs": """
        crumb_id BIGINT, project_id BIGINT, install_id BIGINT, recorded_at TIMESTAMP, received_at TIMESTAMP,
        is_clear BOOLEAN, category STRING, severity STRING, message STRING, data_json STRING""",
    "user_switches": f"""
        switch_id BIGINT, project_id BIGINT, install_id BIGINT, switched_at TIMESTAMP, new_user {USER_TYPE}""",
    "report_files": """
        file_id BIGINT, project_id BIGINT, install_id BIGINT, launched_at TIMESTAMP, environment STRING,
        release_version STRING, server_name STRING, file_path STRING, written_at TIMESTAMP, file_text STRING""",
    "timings": """
        install_id BIGINT, project_id BIGINT, recorded_at TIMESTAMP, received_at TIMESTAMP, environment STRING,
        release_version STRING, transaction_name STRING, duration_ms DOUBLE""",
    "metric_captures": """
        install_id BIGINT, project_id BIGINT, recorded_at TIMESTAMP, received_at TIMESTAMP, environment STRING,
        release_version STRING, metric_name STRING, value_text STRING""",
    "host_readings": """
        install_id BIGINT, project_id BIGINT, recorded_at TIMESTAMP, received_at TIMESTAMP, environment STRING,
        server_name STRING, hostname STRING, metric_name STRING, reading DOUBLE""",
    "spans": """
        record_id BIGINT, project_id BIGINT, install_id BIGINT, trace_id STRING, span_id STRING,
        parent_span_id STRING, is_root BOOLEAN, span_name STRING, kind STRING, started_at TIMESTAMP,
        duration_ms DOUBLE, received_at TIMESTAMP, environment STRING, release_version STRING,
        http_method STRING, url STRING, db_system STRING, db_statement STRING, data_json STRING""",
    "change_records": """
        change_id BIGINT, project_id BIGINT, install_id BIGINT, occurred_at TIMESTAMP, received_at TIMESTAMP,
        environment STRING, kind STRING, title STRING, details_json STRING, service STRING, actor STRING,
        url STRING, idempotency_key STRING""",
    "delivery_attempts": """
        attempt_id BIGINT, project_id BIGINT, install_id BIGINT, endpoint STRING, attempted_at TIMESTAMP,
        http_status INT, file_id BIGINT""",
    "request_bodies": """
        request_id BIGINT, project_id BIGINT, received_at TIMESTAMP, endpoint STRING, body_text STRING""",
}

# Maps each telemetry family to its event-time column.
EVENT_TIME_COLUMNS = {
    "error_captures": "occurred_at",
    "breadcrumbs": "recorded_at",
    "timings": "recorded_at",
    "metric_captures": "recorded_at",
    "host_readings": "recorded_at",
    "spans": "started_at",
    "change_records": "occurred_at",
}
