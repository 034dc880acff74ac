"""Tests for URL filtering with a Bloom filter cascade, checked against brute force. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.build import index_by_key, values
from tests.compare import assert_same_table
from tests.llm.texts import run_duckdb_sql
from ticketlake.llm import cascade, url_filter
from ticketlake.llm.queries import (
    URL_RULES,
    URL_VERDICTS_SQL,
    read_corpus,
    url_verdicts,
)
from ticketlake.sources.tables import create_local_df

EXPECTED = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "HTTP://A.Example.NET/en/x?q=/de/#f": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://É.org#/fr/": ("É.org", "", None, "allow"),
    "x://example.com/de/\nhttp://b.org/fr/": (
        "example.com",
        "/de/\nhttp://b.org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://best-casino24.org/": ("best-casino24.org", "/", None, "block"),
    "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
    "http://casinos.org/": ("casinos.org", "/", None, "allow"),
    f"http://{'a.' * 50_000}net{'/b' * 50_000}": (
        f"{'a.' * 50_000}net",
        "/b" * 50_000,
        "net/",
        "block",
    ),
}


def pages(spark, urls):
    return create_local_df(spark, "page_id long, url string", enumerate(urls))


def rules(spark, rows=URL_RULES):
    return create_local_df(spark, url_filter.RULES_SCHEMA, rows)


def test_url_verdicts_match_expected_values(spark):
    input_df = pages(spark, EXPECTED).selectExpr(
        "*", "1 AS host", "2 AS verdict", "3 AS hits", "4 AS key", "5 AS shape"
    )
    blocked_words_df = create_local_df(spark, "word string", [("Casino",), (None,)])
    verdicts_df = url_filter.apply_url_rules(
        input_df.union(input_df), rules(spark), blocked_words_df
    )
    assert (
        index_by_key(verdicts_df.distinct(), "url", "host", "path", "rule", "verdict")
        == EXPECTED
    )
    assert values(verdicts_df, "hits", "key", "shape") == [(3, 4, 5)] * 2 * len(
        EXPECTED
    )


@pytest.mark.parametrize(
    "most_keys", [cascade.MAX_KEYS, 700], ids=["one cascade", "several"]
)
def test_large_rule_sets_match_brute_force(spark, monkeypatch, most_keys):
    monkeypatch.setattr(cascade, "MAX_KEYS", most_keys)
    rng = random.Random(0)

    def random_url_parts(num_labels, path_length):
        return (
            ".".join(rng.choices("abcdefgh", k=num_labels)),
            f"/{''.join(rng.choices('xyñ/', k=9))}"[:path_length],
        )

    rule_rows = [
        (
            rng.choice(("allow", "block")),
            *random_url_parts(rng.randint(2, 4), rng.randint(0, 5)),
        )
        for _ in range(1200)
    ]
    urls = [random_url_parts(rng.randint(1, 5), rng.randint(0, 7)) for _ in range(2000)]
    urls += [urls[0]] * 1000

    def match_brute_force(host, path):
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rule_rows
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches)[:1:-1] if matches else (None, "allow")

    verdicts_df = url_filter.apply_url_rules(
        pages(spark, [f"http://{host}{path}" for host, path in urls]),
        rules(spark, rule_rows),
    )
    assert index_by_key(verdicts_df, "page_id", "rule", "verdict") == {
        n: match_brute_force(*url) for n, url in enumerate(urls)
    }


def test_cascade_removes_false_positives_using_few_bytes_per_key(spark):
    universe_df = spark.range(60_000).select(F.col("id").cast("string").alias("key"))
    levels = cascade.build(universe_df.where("key LIKE '%07'"), universe_df)

    def get_accepted_keys(cascade_levels):
        return set(
            values(
                universe_df.where(
                    F.size(cascade.members(cascade_levels, F.array("key"))) > 0
                ),
                "key",
            )
        )

    assert (
        get_accepted_keys(levels)
        == {str(n) for n in range(107, 60_000, 100)}
        < get_accepted_keys(levels[:1])
    )
    assert len(levels) > 2 and sum(len(level.bits) for level in levels) < 3 * 600


def test_handles_empty_tables_and_rejects_invalid_rules(spark):
    assert url_filter.apply_url_rules(pages(spark, []), rules(spark)).isEmpty()
    page_df = pages(spark, ["http://a.net/x"])
    for rule_rows, expected in (
        ([], None),
        ([("block", None, "/")], None),
        ([("allow", "NET", None)], "net"),
    ):
        assert values(
            url_filter.apply_url_rules(page_df, rules(spark, rule_rows)),
            "rule",
            "verdict",
        ) == [(expected, "allow")]
    for invalid_rule in (
        (None, "net", "/"),
        ("deny", "net", "/"),
        ("block", "net", "x"),
    ):
        with pytest.raises(ValueError, match="a rule"):
            url_filter.apply_url_rules(page_df, rules(spark, [invalid_rule]))


def test_query_matches_reference_sql_without_joins_or_python_udfs(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert_same_table(
        verdicts_df.toArrow(),
        run_duckdb_sql(URL_VERDICTS_SQL, pages=read_corpus(spark, sample_dir, "pages")),
    )
    assert not re.search(
        "Join|Python|Arrow|Pandas",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
