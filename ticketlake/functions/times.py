"""Column expressions for timestamps, UTC dates and business days."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_ISO_DATETIME_PATTERN = (
    r"^(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d))"
)


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a timestamp literal, defaulting to the current time. Naive datetimes are treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def parse_iso_timestamp(text: Column | str, *, offset_required: bool = False) -> Column:
    """Parse a full ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because a plain cast would also accept text such as ``2026``.
    """
    if offset_required:
        return F.try_to_timestamp(
            F.regexp_extract(text, rf"{_ISO_DATETIME_PATTERN}\z", 1)
        )
    # The appended Z acts as the default offset and is ignored if the text already has one.
    return F.try_to_timestamp(
        F.regexp_extract(F.concat(text, F.lit("Z")), rf"{_ISO_DATETIME_PATTERN}Z?\z", 1)
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``, or return ``unknown`` if it is null."""
    return F.coalesce(F.date_format(date_col, "yyyy-MM"), F.lit("unknown"))


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def explode_periods(date_col: Column) -> Column:
    """Explode a date into ``grain`` and ``period_start`` rows for its day, week and month."""
    period_starts = {
        "day": date_col,
        "week": week_start(date_col),
        "month": F.trunc(date_col, "month"),
    }
    rows = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return F.inline(F.array(*rows))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``. Divide by ``SECOND``, ``HOUR`` or ``DAY`` to convert."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_days(micros: Column) -> Column:
    """Convert a duration in microseconds to whole 24-hour days, truncating toward zero."""
    return F.call_function("div", micros, F.lit(DAY)).cast("int")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of UTC calendar days between two timestamps."""
    return F.datediff(to_utc_date(end), to_utc_date(start))


def add_weekdays(timestamp: Column | str, num_weekdays: Column) -> Column:
    """Add business days (Monday to Friday), preserving the time of day. Holidays are not taken into account."""
    weekday = F.weekday(to_utc_date(timestamp))
    # A weekend start counts from the previous Friday; each weekend crossed then adds two days.
    offset_from_monday = F.least(weekday, F.lit(4)) + num_weekdays
    calendar_days = F.when(
        num_weekdays > 0,
        offset_from_monday + 2 * F.floor(offset_from_monday / 5) - weekday,
    ).otherwise(0)
    return F.timestamp_micros(F.unix_micros(timestamp) + calendar_days * DAY)
