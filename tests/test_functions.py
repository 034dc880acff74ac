"""Test column expressions against hand-computed values and plain Python reference implementations."""

import re
import unicodedata
import uuid
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.build import at, evaluate, january_date
from ticketlake.functions import numbers, text, times
from ticketlake.functions.json_value import JsonValue, get_json_object_verbatim


def check(spark, expression, cases, schema="x string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, schema, cases), strict=True))
        == cases
    )


def test_label_trims_all_whitespace_characters_and_preserves_case(spark):
    cases = {
        None: "unknown",
        "": "unknown",
        text.WHITE_SPACE: "unknown",
        "\t Chat\xa0": "Chat",
        "a  b": "a  b",
    }
    check(spark, text.label("x"), cases)


def test_normalize_city_code(spark):
    cases = {
        None: "00000",
        " ": "00000",
        "5001": "05001",
        " 7\t": "00007",
        "1100123": "11001",
        "AB1": "AB1",
        "٥": "٥",
    }
    check(spark, text.normalize_city_code("x"), cases)


def test_zero_pad_never_truncates_and_truncation_counts_code_points(spark):
    check(spark, text.zero_pad(F.col("x"), 2), {"": "00", "5": "05", "123": "123"})
    check(
        spark, text.truncate_to_width("x", 2), {None: None, "é": "é", "🙏🙏🙏": "🙏🙏"}
    )


def test_uuid_validation_and_normalization(spark):
    canonical = "0f8fad5b-d9cb-469f-a165-70867728950e"
    check(
        spark,
        text.is_uuid("x"),
        {
            canonical: True,
            canonical.upper(): True,
            canonical + "\n": False,
            "t1": False,
        },
    )
    variants = (
        canonical.upper(),
        f"{{{canonical}}}",
        f"urn:uuid:{canonical}",
        canonical.replace("-", ""),
    )
    check(
        spark,
        text.normalize_uuid("x"),
        dict.fromkeys(variants, canonical) | {"t1": None, None: None},
    )


def test_deterministic_uuids_are_valid_repeatable_and_distinct(spark):
    first, other, repeated = evaluate(
        spark, text.deterministic_uuid("message", "x"), "x string", ["e1", "E1", "e1"]
    )
    assert first == repeated != other
    assert str(uuid.UUID(first)) == first
    assert uuid.UUID(first).version == 8


@given(
    st.lists(
        st.text("aZ9 ,ñÑáÜçệİßø🙏\n\N{COMBINING ACUTE ACCENT}", max_size=12),
        min_size=40,
        max_size=60,
    )
)
def test_words_match_python_unicode_normalization(spark, texts):
    expected = [re.findall("[a-z0-9]+", text.fold_word(value)) for value in texts]
    assert evaluate(spark, text.words("x"), "x string", texts) == expected


def test_words_are_identical_for_nfc_and_nfd_input(spark):
    variants = [
        unicodedata.normalize(form, "¡INFORMACIÓN del año!") for form in ("NFC", "NFD")
    ]
    check(
        spark,
        text.words("x"),
        dict.fromkeys(variants, ["informacion", "del", "ano"]) | {None: []},
    )


def test_parse_iso_timestamp_accepts_only_full_datetimes(spark):
    valid = {
        "2026-01-01T10:00:00Z": at(1, 10),
        "2026-01-01T10:00:00": at(1, 10),
        "2026-01-01T22:00:00-05:00": at(2, 3),
        "2026-01-01T10:00:00.25+00:00": at(1, 10) + timedelta(seconds=0.25),
    }
    invalid = [
        "2026",
        "2026-01-01",
        "2026-01-01 10:00:00",
        "2026-02-30T10:00:00Z",
        "2026-01-01T10:00:00Z\n",
        "",
        None,
    ]
    invalid += [
        "2026-01-01T10:00:00ZZ",
        "2026-01-01T10:00:00-05:00Z",
        "2026-01-01T24:00:00Z",
    ]
    check(spark, times.parse_iso_timestamp("x"), valid | dict.fromkeys(invalid))
    check(
        spark,
        times.parse_iso_timestamp("x", offset_required=True),
        valid | {"2026-01-01T10:00:00": None},
    )


def test_to_utc_date_rolls_over_at_utc_midnight(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)
    cases = {
        at(2): january_date(2),
        at(2) - timedelta(microseconds=1): january_date(1),
        before_epoch: before_epoch.date(),
        None: None,
    }
    check(spark, times.to_utc_date("x"), cases, "x timestamp")


def test_fractional_whole_and_calendar_day_differences(spark):
    micros = times.micros_between("a", "b")
    days = F.array(
        micros / times.DAY,
        times.whole_days(micros),
        times.calendar_days_between("a", "b"),
    )
    cases = {(at(1, 18), at(3, 6)): [1.5, 1, 2], (at(3, 6), at(1, 18)): [-1.5, -1, -2]}
    check(spark, days, cases, "a timestamp, b timestamp")


def test_add_weekdays_matches_brute_force(spark):
    def add_weekdays_brute_force(start, count):
        candidates = (start + timedelta(days=offset) for offset in range(1, 60))
        return (
            [ts for ts in candidates if ts.weekday() < 5][count - 1]
            if count > 0
            else start
        )

    cases = {
        (at(day, 23), count): add_weekdays_brute_force(at(day, 23), count)
        for day in range(55, 69)
        for count in range(-2, 23)
    }
    check(
        spark,
        times.add_weekdays("start", F.col("count")),
        cases,
        "start timestamp, count int",
    )


@pytest.mark.parametrize(
    ("halves", "mode"), [("even", ROUND_HALF_EVEN), ("away", ROUND_HALF_UP)]
)
def test_rounded_ratio_matches_decimal_arithmetic(spark, halves, mode):
    pairs = [
        (num, denom)
        for num in (*range(-110, 111), 2675, 10**13 + 5)
        for denom in (1, 3, 8, 32, 200, 1000)
    ]
    cases = {
        (num, denom): float((Decimal(num) / denom).quantize(Decimal("0.01"), mode))
        for num, denom in pairs
    }
    check(
        spark,
        numbers.rounded_ratio(F.col("a"), F.col("b"), halves),
        cases | {(1, 0): None},
        "a bigint, b bigint",
    )


def test_parse_number(spark):
    cases = {
        "4.5": 4.5,
        "-74": -74.0,
        "4,5": None,
        "1d": None,
        "NaN": None,
        "1e999": None,
        "": None,
    }
    check(spark, numbers.parse_number(F.col("x")), cases | {"1e2": None})
    check(
        spark, numbers.parse_number(F.col("x"), exponent=True), cases | {"1e2": 100.0}
    )


def test_get_json_object_verbatim_preserves_number_literals_on_every_code_path(spark):
    decimals_df = spark.range(100_000).select(
        F.format_string("%d.%04d", F.expr("id div 10000"), F.col("id") % 10_000)
    )
    prefixes_df = decimals_df.toDF("x").select(
        F.explode(F.array(*(F.substring("x", 1, width) for width in (1, 3, 4, 5, 6))))
    )
    edge_cases = ["-0", "-0.0", "-7", "1E2", "1e-2", "10.10", "12345678.5", "9" * 40]
    literals_df = (
        prefixes_df.distinct()
        .union(spark.range(1).select(F.explode(F.lit(edge_cases))))
        .toDF("x")
    )
    formats = {"%s": "%s", "\t%s\r": "%s", "[%s]": "[%s]", '["a", %s ,1]': '["a",%s,1]'}
    is_preserved = [
        get_json_object_verbatim(
            F.format_string(f'{{"k":{input_format}}}', "x"), "$.k"
        ).eqNullSafe(F.format_string(expected_format, "x"))
        for input_format, expected_format in formats.items()
    ]
    assert literals_df.filter(~F.least(*is_preserved)).take(5) == []


def test_json_value_distinguishes_absent_null_and_wrong_type(spark):
    value = JsonValue(F.parse_json("x"), "$", source="x", source_path="$")["k"]
    accessors = F.array(
        value.is_absent().cast("string"),
        value.string(),
        value.integer().cast("string"),
        value.text(),
    )
    cases = {
        "{}": ["true", None, None, None],
        '{"k": null}': ["false", None, None, None],
        '{"k": "7"}': ["false", "7", None, "7"],
        '{"k": "ñ🙏"}': ["false", "ñ🙏", None, "ñ🙏"],
        '{"k": 7}': ["false", None, "7", "7"],
        '{"k": 7.5}': ["false", None, None, "7.5"],
        '{"k": [7]}': ["false", None, None, "[7]"],
    }
    check(spark, accessors, cases)
