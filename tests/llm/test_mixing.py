"""Tests for temperature weights against hand-computed values, and for sampling to the resulting quotas."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.build import records, values
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from ticketlake.llm import mixing, queries
from ticketlake.llm.mixing import MixtureConfig
from ticketlake.sources.tables import create_local_df

# With shares of 0.9 and 0.1, the exponent 0.5 gives weights of 0.75 and 0.25.
SQUARE_ROOT_ENTROPY = -(0.75 * math.log2(0.75) + 0.25 * math.log2(0.25))


@pytest.mark.parametrize(
    ("mixture", "exponent", "quotas"),
    [
        (MixtureConfig(SQUARE_ROOT_ENTROPY), 0.5, [750, 250]),
        (MixtureConfig(1.0, max_epochs=2.5), 0.5, [750, 250]),
        (MixtureConfig(1.0, max_epochs=99, budget_share=2), 0, [1_000, 1_000]),
        (MixtureConfig(0.1), 1, [900, 100]),
    ],
)
def test_exponent_meets_target_entropy_or_max_epochs(spark, mixture, exponent, quotas):
    weights = records(
        mixing.compute_source_weights(
            create_local_df(spark, "source_tokens long", [(900,), (100,)]), mixture
        )
    )
    assert weights[0]["exponent"] == pytest.approx(exponent, abs=1e-6)
    assert [row["quota"] for row in weights] == quotas


def test_schedule_fills_each_quota_block_by_block(spark):
    docs = spark.range(1_000).selectExpr(
        "id AS doc_id", "if(id < 900, 'hot', NULL) AS source"
    )
    mixture = MixtureConfig(SQUARE_ROOT_ENTROPY, block_tokens=80)
    samples = records(mixing.build_schedule(docs, mixture, F.lit(10)))
    hot_samples, small_samples = (
        [sample for sample in samples if sample["document"]["source"] == source]
        for source in ("hot", None)
    )
    assert sorted(sample["token_offset"] for sample in hot_samples) == list(
        range(0, 7_500, 10)
    )
    assert len({sample["document"]["doc_id"] for sample in hot_samples}) == 750
    ordered_ids = [
        sample["document"]["doc_id"]
        for sample in sorted(small_samples, key=lambda sample: sample["token_offset"])
    ]
    assert Counter(Counter(ordered_ids).values()) == {2: 50, 3: 50}
    assert ordered_ids[:100] != ordered_ids[100:200] and sorted(
        ordered_ids[:100]
    ) == sorted(ordered_ids[100:200])
    assert all(0 <= sample["progress"] < 1 for sample in samples)
    assert sorted(samples, key=str) == sorted(
        records(mixing.build_schedule(docs.repartition(5), mixture, F.lit(10))), key=str
    )


def test_schedule_matches_sequential_scan_across_multiple_stripes(spark):
    num_blocks = 2 * mixing.STRIPE_BLOCKS
    docs = spark.range(num_blocks // 2).selectExpr(
        "id AS doc_id", "'web' AS source", "1 + id % 2 * 2 AS tokens"
    )
    hashed_df = docs.selectExpr(
        "*", "xxhash64(0, doc_id) AS draw", f"pmod(draw, {num_blocks}) AS block"
    )
    expected, offset = [], 0
    for epoch in range(2):
        sort_keys_df = hashed_df.selectExpr(
            f"xxhash64(0, '=web', {epoch}, block) AS turn", "draw", "doc_id", "tokens"
        )
        for *_, doc_id, tokens in sorted(values(sort_keys_df)):
            if offset + tokens / 2 <= 1.25 * num_blocks:
                expected.append((offset, doc_id, epoch))
            offset += tokens
    schedule_df = mixing.build_schedule(
        docs, MixtureConfig(budget_share=1.25, block_tokens=1), F.col("tokens")
    )
    assert (
        sorted(values(schedule_df, "token_offset", "document.doc_id", "epoch"))
        == expected
    )


def test_single_epoch_preserves_edge_case_rows(spark, nothing_is_small):
    rows = [
        *EDGE_CASE_TEXTS,
        *[{"doc_id": 1, "text": "again", "source": None}] * 3,
        {"doc_id": None, "source": ""},
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "1 AS weight", "2 AS document", "3 AS block"
    )
    mixed_df = mixing.mix(docs, MixtureConfig(target_entropy=0))
    assert sorted(values(mixed_df), key=str) == sorted(values(docs), key=str)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_temperature_mix_samples_every_row_of_single_source(spark, tmp_path):
    documents(spark, ["one two three"] * 50).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(
        values(queries.temperature_mix(spark, str(tmp_path)), "doc_id")
    ) == list(range(50))


def test_mix_handles_empty_input(spark):
    assert values(mixing.mix(documents(spark, []))) == []


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(budget_share=5, max_epochs=4)
