"""Number parsing, ratios, and two-decimal rounding with exact tie-breaking."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

RoundingMode = Literal["even", "away"]

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96

_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)"


def parse_number(text: Column, *, exponent: bool = False) -> Column:
    """Parse a finite decimal number. Return null for decimal commas, ``NaN`` and other invalid input."""
    pattern = _DECIMAL_PATTERN + (r"([eE][+-]?\d+)?\z" if exponent else r"\z")
    number = text.try_cast("double")
    return F.when(text.rlike(pattern) & (F.abs(number) < float("inf")), number)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), part), total)


def rounded_ratio(
    numerator: Column, denominator: Column, rounding_mode: RoundingMode = "even"
) -> Column:
    """Divide two integers and round to two decimals. Return null unless the denominator is positive.

    Uses integer arithmetic because floating-point error would round ties such as 2.675 incorrectly.
    """
    scaled_numerator = F.abs(numerator) * 200 + denominator
    rounded = F.call_function("div", scaled_numerator, denominator * 2)
    if rounding_mode == "even":
        tie_rounded_to_odd = scaled_numerator % (denominator * 4) == denominator * 2
        rounded = rounded - tie_rounded_to_odd.cast("long")
    return F.when(
        denominator > 0, F.when(numerator < 0, -1).otherwise(1) * rounded / 100
    )


def to_hundredths(value: Column) -> Column:
    """Convert a two-decimal value to integer hundredths, so that sums are exact."""
    return F.rint(value * 100).cast("long")


def rounded_mean(value: Column) -> Column:
    """Compute the mean of non-null two-decimal values, rounding half away from zero."""
    return rounded_ratio(F.sum(to_hundredths(value)), F.count(value) * 100, "away")
