"""Input table schemas as DDL strings. The library never relies on schema inference."""

RAW_LINES = "line_no bigint, batch_day date, source string, line string"

TICKETS = """
    ticket_id string, external_id string, source_channel string, pqrs_type string, priority string,
    current_status string, region string, department_name string, city_name string,
    dane_city_code string, created_at timestamp, radicated_at timestamp, sla_due_at timestamp,
    closed_at timestamp, run_id string"""

TICKET_UPDATES = f"arrival bigint, {TICKETS}"

STATUS_EVENTS = """
    event_id string, arrival bigint, ticket_id string, ts timestamp, status_from string,
    status_to string, actor_role string, reason string, run_id string"""

MESSAGES = """
    message_id string, ticket_id string, ts timestamp, role string, text string, text_len bigint,
    run_id string"""

PREDICTIONS = """
    arrival bigint, ticket_id string, run_id string, model_type string, model_version string,
    predicted_type string, predicted_priority string, score double,
    explanation struct<topic: string, matched_keywords: array<string>, subject: string, text_len: bigint>"""

REQUEST_TEXTS = """
    ticket_id string, subject string, body string, embedding array<float>, true_type string,
    true_priority string"""

RAW_EMAILS = """
    event_id string, schema_version string, ingestion_timestamp string, source string, tenant_id string,
    email struct<
        message_id: string, from_address: string, to_addresses: array<string>,
        cc_addresses: array<string>, subject: string, body: string,
        attachments: array<struct<filename: string, content_type: string, size_bytes: bigint>>,
        received_timestamp: string>"""

MUNICIPALITIES = """
    row_no bigint, codigo_departamento string, codigo_municipio string, nombre_departamento string,
    nombre_municipio string, longitud string, latitud string"""

CITY_WEIGHTS = """
    row_no bigint, dane_department_code string, department_name string, dane_city_code string,
    city_name string, probability string"""

CITY_POPULATION = "dane_city_code string, inhabitants bigint"

ENTITY_NAMES = "row_no bigint, entity string, name string"

ETL_RUNS = """
    run_id string, started_at timestamp, finished_at timestamp, status string, date_min date,
    date_max date, executed_by string"""
