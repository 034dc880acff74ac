"""Test each predefined query against its reference SQL on sample, edge-case and empty tables."""

from importlib import import_module
from pkgutil import iter_modules

import pytest

from tests.compare import assert_query_matches_sql, collect_sql_test_cases
from ticketlake import queries

QUERY_MODULES = [
    import_module(f"{queries.__name__}.{module_info.name}")
    for module_info in iter_modules(queries.__path__)
]
ORDERED_QUERIES = {
    "open_tickets",
    "executive_detail",
    "national_series_by_type",
    "type_composition",
}


@pytest.mark.parametrize(("query", "statement"), collect_sql_test_cases(*QUERY_MODULES))
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, query, statement
):
    data_dirs = (sample_dir, awkward_dir, empty_dir)
    assert_query_matches_sql(
        spark, query, statement, data_dirs, ordered=query.__name__ in ORDERED_QUERIES
    )
