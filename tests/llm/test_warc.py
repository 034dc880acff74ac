"""Tests for writing and reading WARC archives, including corrupt ones."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from tests.build import records, values
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from ticketlake.llm import warc
from ticketlake.sources.tables import create_local_df


def pages(spark, rows):
    return create_local_df(
        spark, "page_id long, url string, html string", rows
    ).coalesce(2)


def make_warc_member(block, **fields):
    default_headers = {"WARC-Type": "resource", "Content-Length": len(block)}
    lines = (
        f"{name.replace('_', '-')}: {value}\r\n"
        for name, value in (default_headers | fields).items()
    )
    return gzip.compress(
        f"WARC/1.0\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"
    )


def test_pages_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        generate_text(1, 150_000),
    ]
    rows = [(n, f"http://site.example/{n}", html) for n, html in enumerate(htmls)]
    input_df = pages(
        spark,
        [
            *rows,
            (-1, "http://x.example/a b\r\nWARC-Type: é", "odd"),
            (-2, None, "none"),
        ],
    )
    output_dir = str(tmp_path / "with space")
    archives = records(
        warc.write_archives(
            input_df.selectExpr("*", "1 AS payload"), output_dir, archive_bytes=1_000
        )
    )
    records_df = warc.read_archives(spark, output_dir)
    rows += [
        (-1, "http://x.example/a%20b%0D%0AWARC-Type:%20%C3%A9", "odd"),
        (-2, "about:blank", "none"),
    ]
    assert sorted(
        values(records_df.selectExpr("page_id", "url", "string(payload)"))
    ) == sorted(rows)
    assert len(archives) > 2 and sum(archive["records"] for archive in archives) == len(
        rows
    )
    for row in records(records_df):
        content = Path(row["archive"].removeprefix("file:")).read_bytes()[
            row["offset"] :
        ]
        assert (
            f"WARC-Page-ID: {row['page_id']}\r\n".encode()
            in gzip.decompress(content).partition(b"\r\n\r\n")[0]
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(input_df, output_dir)


@pytest.mark.parametrize(
    ("least_bytes", "second_empty"), [(0, ("revisit", 1)), (1, ("response", None))]
)
def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, tmp_path, nothing_is_small, least_bytes, second_empty
):
    rows = [
        (2, "u", None),
        (1, "u", ""),
        (4, "u", "é"),
        (3, "u", "é"),
        (3, "u", "é"),
        (None, "u", "é"),
    ]
    warc.write_archives(
        pages(spark, rows), str(tmp_path), revisit_from_bytes=least_bytes
    )
    catalogue_df = warc.catalogue(warc.read_archives(spark, str(tmp_path)))
    empty_digest, text_digest = (
        base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        for text in ("", "é")
    )
    assert sorted(
        values(
            catalogue_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        ),
        key=str,
    ) == [
        (1, 0, empty_digest, "response", None),
        (2, 0, empty_digest, *second_empty),
        *[(3, 2, text_digest, "response", None)] * 2,
        (4, 2, text_digest, "revisit", 3),
        (None, 2, text_digest, "revisit", 3),
    ]


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    # These records are corrupted on purpose for the test.
    random_member = make_warc_member(random.Random(0).randbytes(150_000))
    valid_member = make_warc_member(
        b"fine", WARC_Block_Digest=f"sha256:{hashlib.sha256(b'fine').hexdigest()}"
    )
    corrupt_cases = [
        ("block_digest", make_warc_member(b"abc", WARC_Block_Digest="sha1:AAAA")),
        ("payload_digest", make_warc_member(b"abc", WARC_Payload_Digest="sha1:AAAA")),
        ("length", make_warc_member(b"abc", **{"Content-Length": 2})),
        ("header", gzip.compress(b"no record")),
        ("gzip", b"not gzip"),
        ("gzip", random_member[:70_000] + b"!" + random_member[70_001:]),
        ("gzip", random_member[:100_000]),
        ("too_large", make_warc_member(bytes(2_000_000))),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(content + valid_member for _, content in corrupt_cases)
        + valid_member[:-5]
    )
    actual = values(
        warc.read_archives(spark, str(tmp_path), max_record_bytes=1_000_000),
        "fault",
        "payload",
    )
    assert actual == [
        *(
            row
            for fault, _ in corrupt_cases
            for row in ((fault, None), (None, b"fine"))
        ),
        ("gzip", None),
    ]


def test_oversized_page_is_catalogued_and_deduplicated(spark, tmp_path):
    html = generate_text(1, 50_000) + "x" * 9_000_000
    warc.write_archives(pages(spark, [(1, "u", html), (2, "u", html)]), str(tmp_path))
    catalogue_df = warc.catalogue(
        warc.read_archives(spark, str(tmp_path), max_record_bytes=10_000)
    )
    digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    assert sorted(
        values(
            catalogue_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "refers_to",
            "fault",
        ),
        key=str,
    ) == [
        (1, len(html), digest, None, None),
        (2, len(html), digest, 1, None),
    ]


def test_detects_corruption_in_oversized_records(spark, tmp_path):
    # These records are corrupted on purpose for the test.
    bad_headers = [
        {"WARC_Block_Digest": "sha1:AAAA"},
        {"WARC_Payload_Digest": "md5:00"},
        {"Content-Length": 4_999_999},
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(
            make_warc_member(bytes(5_000_000), **fields)
            for fields in [*bad_headers, {}]
        )
    )
    actual = values(
        warc.read_archives(spark, str(tmp_path), max_record_bytes=10_000),
        "fault",
        "stored_bytes",
    )
    assert actual == [
        ("block_digest", None),
        ("payload_digest", None),
        ("length", None),
        ("too_large", 5_000_000),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert values(warc.write_archives(pages(spark, []), str(tmp_path / "none"))) == []
    assert (
        values(warc.catalogue(warc.read_archives(spark, str(tmp_path / "none")))) == []
    )
