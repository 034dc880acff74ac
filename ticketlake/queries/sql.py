"""DuckDB SQL fragments shared by the reference queries.

These express the business rules as directly as possible and, unlike the Spark code, are not optimized for scale.
"""

AS_OF = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
DAY_MICROS = 86_400_000_000
UUID = "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"
RUNNING = (
    "('RADICATED', 'CLASSIFIED', 'ASSIGNED', 'IN_PROGRESS', 'RESPONDED', 'REOPENED')"
)
SLA_DAYS = (
    "CASE pqrs_type WHEN 'P' THEN 15 WHEN 'R' THEN 8 WHEN 'S' THEN 20 ELSE 10 END"
)
LOCATION_COLUMNS = "region_name, department_name, dane_city_code"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def label(text: str, default: str = "unknown") -> str:
    """Trim a grouping label, falling back to ``default`` if it is null or blank."""
    return f"coalesce(nullif({strip(text)}, ''), '{default}')"


def phrase(text: str) -> str:
    """Normalize text to lowercase, unaccented tokens joined by single spaces; null if there are no tokens."""
    return f"nullif(array_to_string(regexp_extract_all(strip_accents(lower({text})), '[a-z0-9]+'), ' '), '')"


def day(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds elapsed from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def parse_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN TRY_CAST({text} AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(({text}) || 'Z' AS TIMESTAMPTZ) END"""


def rounded_ratio(numerator: str, denominator: str, rounding_mode: str = "even") -> str:
    """Divide two integers and round to two decimal places; null if the denominator is zero."""
    dividend = f"(abs({numerator})::HUGEINT * 100)"
    divisor = f"nullif(({denominator})::HUGEINT, 0)"
    round_up_on_tie = (
        "true" if rounding_mode == "away" else f"({dividend} // {divisor}) % 2 = 1"
    )
    twice_remainder = f"2 * ({dividend} % {divisor})"
    increment = f"({twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {round_up_on_tie}))::INT"
    return (
        f"((sign({numerator}) * ({dividend} // {divisor} + {increment}))::DOUBLE / 100)"
    )


def rounded_mean(value: str) -> str:
    """Average values with two decimal places, rounding half away from zero."""
    return rounded_ratio(
        f"sum(round({value} * 100)::BIGINT)", f"count({value}) * 100", "away"
    )


def date_spine(table: str, step_days: int = 1) -> str:
    """Generate a date spine from the table's minimum to its maximum ``day``."""
    date_series = f"generate_series(min(day), max(day), INTERVAL {step_days} DAY)"
    return f"(SELECT unnest({date_series})::DATE AS day FROM {table})"


def normalize_tickets(relation: str = "tickets") -> str:
    """Normalize ticket labels and derive the creation date (``day``) and closure date (``closed_day``)."""
    city_code = f"left({label('dane_city_code', '00000')}, 5)"
    return f"""(
        SELECT ticket_id, priority, created_at, radicated_at, sla_due_at, closed_at,
               {day("created_at")} AS day, {day("closed_at")} AS closed_day,
               {label("source_channel")} AS channel, {label("pqrs_type", "P")} AS pqrs_type,
               {label("region")} AS region, {label("region")} AS region_name,
               {label("coalesce(nullif(department_name, ''), region)")} AS department_name,
               if(regexp_full_match({city_code}, '[0-9]+'), lpad({city_code}, 5, '0'), {city_code}) AS dane_city_code
        FROM {relation})"""


TICKETS = normalize_tickets()
CREATED_TICKETS = f"(SELECT * FROM {TICKETS} WHERE day IS NOT NULL)"

LATEST_UPDATES = """(
    SELECT * EXCLUDE (arrival) FROM ticket_updates
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY arrival DESC) = 1)"""

CORRECTED_TICKETS = f"""(
    SELECT * FROM {LATEST_UPDATES}
    UNION ALL BY NAME SELECT * FROM tickets ANTI JOIN ticket_updates USING (ticket_id))"""

DISTINCT_EVENTS = """(
    SELECT * FROM status_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1)"""
