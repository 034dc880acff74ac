"""Column expressions for row-level validation, building structs and unpivoting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that fails, or null if all pass."""
    return F.coalesce(*(F.when(~holds(rule), name) for name, rule in rules.items()))


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array with one element per rule: its name if it fails, or null if it passes."""
    return F.array(*(F.when(~holds(rule), name) for name, rule in rules.items()))


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def unpivot_values(
    values: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Generate one row per entry, so that a single scan can feed several groupings."""
    rows = (
        record(**{name_column: F.lit(name), value_column: value})
        for name, value in values.items()
    )
    return F.inline(F.array(*rows))
