"""Tests for Merkle tree fingerprints against a reference implementation, and for locating edits."""

from hashlib import sha256

import pytest

from tests.build import values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from ticketlake.llm import fingerprints
from ticketlake.sources.tables import create_local_df


def reference_root_hash(text):
    def sha256_hex(value):
        return sha256(value.encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += sha256_hex("p" + paragraph)
        if not paragraph or sha256_hex("p" + paragraph)[0] in "0123":
            sections.append("")
    return sha256_hex(
        "d" + "".join(sha256_hex("s" + section) for section in sections if section)
    )


def compare(spark, *pairs):
    comparison_df = fingerprints.compare(
        create_local_df(spark, "a string, b string", pairs), "a", "b"
    )
    return values(comparison_df, "same", "likeness", "removed", "added")


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "a\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "ab",
        generate_text(1, 3_000),
    ]
    docs = documents(spark, texts).selectExpr("*", "1 AS root", "2 AS fields")
    roots, passthrough_values = zip(
        *values(fingerprints.fingerprint(docs), "root", "fields")
    )
    assert list(roots) == [reference_root_hash(text) for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})
    assert set(passthrough_values) == {2}


def test_similarity_is_fraction_of_characters_in_shared_paragraphs(spark):
    assert compare(
        spark, (None, ""), ("abc", "xyz"), ("abc\nde", "abc\nfghij"), ("k\nz\nz", "k")
    ) == [
        (True, 1, [], []),
        (False, 0, [1], [1]),
        (False, pytest.approx(2 * 4 / (7 + 10)), [2], [2]),
        (False, pytest.approx(2 * 2 / (4 + 2)), [2, 3], []),
    ]


def test_locates_edits_in_very_long_text(spark):
    old = [f"paragraph {n}" for n in range(1, 40_001)]
    new = ["inserted", *old[:99], "changed", *old[100:29_999], *old[30_000:]]
    [(is_same, similarity, removed, added)] = compare(
        spark, ("\n".join(old), "\n".join(new))
    )
    assert (is_same, removed, added) == (False, [100, 30_000], [1, 101])
    assert 0.999 < similarity < 1


def test_fingerprint_avoids_python_udfs_and_shuffles_and_handles_empty_input(spark):
    fingerprints_df = fingerprints.fingerprint(
        spark.range(0).selectExpr("string(id) AS text")
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert fingerprints_df.collect() == []
