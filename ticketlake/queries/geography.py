"""Queries for dimension tables, ticket enrichment and ticket volume by geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlake.operators import geography, maps, territory
from ticketlake.plans import dimensions, places
from ticketlake.plans.layout import Lake
from ticketlake.queries import sql
from ticketlake.queries.defaults import RUN_ID
from ticketlake.session import new_workspace
from ticketlake.sources.store import Store
from ticketlake.sources.tables import read_table, table_path


def read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from the municipalities table in ``data_dir``."""
    return geography.dimension(read_table(spark, data_dir, "municipalities"))


def _build_city_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return territory.city_volume(read_table(spark, data_dir, "tickets"))


def geo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from the municipalities table, export it as CSV and return it."""
    return dimensions.export_geo_dimension(
        spark, table_path(data_dir, "municipalities"), new_workspace(spark)
    )


def _zero_pad_sql(column: str, width: int) -> str:
    code = sql.label(column, "")
    return f"repeat('0', {width} - length({code})) || {code}"


def _parse_degrees_sql(column: str) -> str:
    return rf"TRY_CAST(regexp_extract({sql.strip(column)}, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)"


GEO_DIMENSION_SQL = f"""
    SELECT row_no, CASE
               WHEN code IN ('05', '11', '15', '17', '25', '41', '54', '63', '66', '68', '73') THEN 'Andina'
               WHEN code IN ('08', '13', '20', '23', '44', '47', '70') THEN 'Caribe'
               WHEN code IN ('19', '27', '52', '76') THEN 'Pacifica'
               WHEN code IN ('50', '81', '85', '99') THEN 'Orinoquia'
               WHEN code IN ('18', '86', '91', '94', '95', '97') THEN 'Amazonia'
               WHEN code = '88' THEN 'Insular' ELSE 'Sin_Region' END AS region_name,
           {sql.strip("nombre_departamento")} AS department_name, {sql.strip("nombre_municipio")} AS city_name,
           code AS dane_department_code, {_zero_pad_sql("codigo_municipio", 5)} AS dane_city_code,
           {_parse_degrees_sql("latitud")} AS latitude, {_parse_degrees_sql("longitud")} AS longitude
    FROM (SELECT *, {_zero_pad_sql("codigo_departamento", 2)} AS code FROM municipalities)
    WHERE department_name <> '' AND city_name <> ''"""

_CITIES = f"""(
    SELECT * FROM ({GEO_DIMENSION_SQL})
    QUALIFY row_number() OVER (PARTITION BY dane_city_code ORDER BY row_no DESC) = 1)"""


def enrich_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich tickets with location names from the geography dimension, truncated to the serving column widths."""
    enriched = geography.enrich(
        read_table(spark, data_dir, "tickets"), read_dimension(spark, data_dir)
    )
    return enriched.select(
        "ticket_id",
        "matched",
        "region_name",
        "department_name",
        "city_name",
        "dane_city_code",
    )


ENRICH_GEO_SQL = f"""
    SELECT ticket_id, city.row_no IS NOT NULL AS matched, left(coalesce(city.region_name, region), 50) AS region_name,
           left(coalesce(city.department_name, nullif(tickets.department_name, ''), region), 50) AS department_name,
           left(coalesce(city.city_name, tickets.city_name), 100) AS city_name,
           left(tickets.dane_city_code, 5) AS dane_city_code
    FROM tickets LEFT JOIN {_CITIES} AS city ON city.dane_city_code = {sql.strip("tickets.dane_city_code")}"""


def recover_ticket_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode and write tickets, fuzzy matching by name when the city code is invalid, and record the coverage gain."""
    tickets = read_table(spark, data_dir, "tickets")
    lake = Lake.under(new_workspace(spark))
    geocoded, _ = places.geocode_tickets(
        tickets, read_dimension(spark, data_dir), lake, RUN_ID
    )
    return geocoded.select(
        "ticket_id", "outcome", "dane_city_code", "distance", "candidate_codes"
    )


RECOVER_TICKET_PLACES_SQL = f"""
    WITH places AS MATERIALIZED (
        SELECT dane_city_code AS code, {sql.phrase("department_name")} AS department, {sql.phrase("city_name")} AS name
        FROM ({GEO_DIMENSION_SQL}) WHERE dane_city_code <> '00000'),
    asked AS MATERIALIZED (
        SELECT ticket_id, if(clean.dane_city_code IN (SELECT code FROM places), clean.dane_city_code, NULL) AS valid,
               {sql.phrase("city_name")} AS name,
               {sql.phrase("coalesce(nullif(tickets.department_name, ''), tickets.region)")} AS department
        FROM tickets JOIN {sql.TICKETS} AS clean USING (ticket_id)),
    nearest AS (
        SELECT ticket_id, distance, list_sort(list(DISTINCT code)) AS codes
        FROM (SELECT ticket_id, code, levenshtein(asked.name, places.name)::INT AS distance FROM asked, places
              WHERE valid IS NULL AND distance <= least(2, length(asked.name) / 5)
                AND (asked.department = places.department
                     OR NOT EXISTS (FROM places AS any_place WHERE any_place.department = asked.department)))
        GROUP BY 1, 2 QUALIFY distance = min(distance) OVER (PARTITION BY ticket_id))
    SELECT ticket_id, CASE WHEN valid IS NOT NULL THEN 'valid' WHEN codes IS NULL THEN 'unplaced'
                           WHEN len(codes) = 1 THEN 'recovered' ELSE 'ambiguous' END AS outcome,
           if(len(codes) = 1, codes[1], valid) AS dane_city_code, distance, coalesce(codes, []) AS candidate_codes
    FROM asked LEFT JOIN nearest USING (ticket_id)"""


def enrich_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the dimension tables, reset them to their baseline values and join their attributes onto the tickets."""
    store = Store(spark, new_workspace(spark))
    dimensions.seed_dimensions(store)
    dimensions.reset_to_baseline(store)
    return dimensions.with_dimension_attributes(
        read_table(spark, data_dir, "tickets"), store
    ).select(
        "ticket_id",
        "pqrs_name",
        "sla_days",
        "priority_level",
        "response_hours",
        "is_terminal",
        "known_channel",
    )


ENRICH_DIMENSIONS_SQL = """
    SELECT ticket_id, pqrs_name, sla_days, priority_level, response_hours,
           CASE WHEN current_status IN ('CLOSED', 'ARCHIVED') THEN true
                WHEN current_status IN ('RECEIVED', 'RADICATED', 'CLASSIFIED', 'ASSIGNED', 'IN_PROGRESS', 'ON_HOLD',
                                        'RESPONDED', 'REOPENED') THEN false END AS is_terminal,
           coalesce(source_channel IN ('email', 'webform', 'chat', 'call', 'other_digital'), false) AS known_channel
    FROM tickets
    LEFT JOIN (VALUES ('P', 'Petición', 15), ('Q', 'Queja', 10), ('R', 'Reclamo', 8), ('S', 'Sugerencia', 20))
        AS types (pqrs_type, pqrs_name, sla_days) USING (pqrs_type)
    LEFT JOIN (VALUES ('baja', 1, 72), ('media', 2, 48), ('alta', 3, 24))
        AS priorities (priority, priority_level, response_hours) USING (priority)"""


def volume_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily, weekly and monthly volume from national to city level, with each area's national share."""
    return territory.drilldown(
        _build_city_volume(spark, data_dir), read_dimension(spark, data_dir)
    )


VOLUME_DRILLDOWN_SQL = f"""
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, geo_level, area, count(*) AS tickets_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY grain, period_start, geo_level) AS national_share_pct
    FROM (SELECT day, unnest(['national', 'region', 'department', 'city']) AS geo_level,
                 coalesce(unnest(['all', city.region_name, city.department_name, ticket.dane_city_code]), 'unknown')
                     AS area
          FROM {sql.CREATED_TICKETS} AS ticket
          LEFT JOIN {_CITIES} AS city ON city.dane_city_code = nullif(ticket.dane_city_code, '00000')),
         (VALUES ('day'), ('week'), ('month')) AS grains (grain)
    GROUP BY 1, 2, 3, 4"""


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by ticket volume for each day."""
    return territory.top_municipalities(_build_city_volume(spark, data_dir))


TOP_MUNICIPALITIES_SQL = f"""
    SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, dane_city_code))::INT AS ranking,
           dane_city_code, count(*) AS tickets_count
    FROM {sql.CREATED_TICKETS} WHERE dane_city_code <> '00000' GROUP BY day, dane_city_code QUALIFY ranking <= 10"""


def municipality_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one map point per municipality, with its ticket volume, backlog and SLA compliance."""
    return maps.municipalities(
        read_table(spark, data_dir, "tickets"), read_dimension(spark, data_dir)
    )


MUNICIPALITY_MAP_SQL = f"""
    SELECT dane_city_code, city.department_name, city_name, latitude, longitude, count(*) AS tickets_count,
           count(*) FILTER (closed_at IS NULL) AS backlog_count,
           {sql.rounded_ratio("100 * count(*) FILTER (closed_at <= sla_due_at)", "count(closed_at)")} AS within_sla_pct,
           count(*) FILTER (closed_at > sla_due_at) AS overdue_count
    FROM {_CITIES} AS city JOIN {sql.TICKETS} USING (dane_city_code)
    WHERE dane_city_code <> '00000' AND latitude + longitude IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5"""


def tickets_per_100k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly tickets per 100,000 inhabitants for each municipality and department."""
    return territory.volume_per_100k(
        _build_city_volume(spark, data_dir),
        read_table(spark, data_dir, "city_population"),
    )


_AREA_COLUMNS = "unnest(['city', 'department']) AS geo_level, unnest([dane_city_code, dane_city_code[1:2]]) AS area_code"

TICKETS_PER_100K_SQL = f"""
    SELECT *, 1e5 * tickets_count / inhabitants AS tickets_per_100k
    FROM (SELECT date_trunc('month', day)::DATE AS month_start, geo_level, area_code, count(*) AS tickets_count
          FROM (SELECT day, {_AREA_COLUMNS} FROM {sql.CREATED_TICKETS}) GROUP BY ALL)
    LEFT JOIN (SELECT geo_level, area_code, sum(inhabitants)::BIGINT AS inhabitants
               FROM (SELECT inhabitants, {_AREA_COLUMNS} FROM city_population WHERE inhabitants > 0) GROUP BY ALL)
    USING (geo_level, area_code)"""
