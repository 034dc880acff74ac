"""Tests that search with block summaries matches brute-force scoring of every document for every query."""

import numpy as np
import pytest

from tests.build import values
from tests.compare import assert_same_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, run_duckdb_sql
from ticketlake.llm import posting_blocks, search
from ticketlake.llm.posting_blocks import SegmentSearcher, Segment, Workload
from ticketlake.llm.queries import LEXICAL_SEARCH_SQL, lexical_search, read_corpus
from ticketlake.llm.search import SearchConfig
from ticketlake.sources.tables import create_local_df


def items(spark, rows):
    return create_local_df(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    ("settings", "lot_terms"),
    [
        (SearchConfig(), search.MAX_LOT_TERMS),
        (SearchConfig(block_size=2, segment_size=40, reach=3), 600),
    ],
    ids=["usual", "tiny"],
)
def test_ranking_matches_brute_force(spark, monkeypatch, settings, lot_terms):
    monkeypatch.setattr(search, "MAX_LOT_TERMS", lot_terms)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 30)] * 60,
        *(generate_text(seed, 5 + seed) for seed in range(150)),
        generate_text(1, 20_000),
    ]
    edge_case_id_rows = [
        {"doc_id": doc_id, "text": "Rare_word ÉCLAIR éclair"}
        for doc_id in (None, 7, 7, -1)
    ]
    docs = documents(spark, texts + edge_case_id_rows).selectExpr(
        "*", "1 AS score", "2 AS counts", "3 AS rank"
    )
    query_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30),
        generate_text(1, 3_000),
        "ka",
        "unheard",
        *(generate_text(seed, 8) for seed in range(40, 60)),
    ]
    queries_df = items(
        spark,
        [
            *enumerate(query_texts),
            (None, "RARE éclair"),
            (100, "word"),
            (100, "word"),
            (100, "ÉCLAIR"),
        ],
    )
    expected = run_duckdb_sql(LEXICAL_SEARCH_SQL, documents=docs, benchmark=queries_df)
    assert_same_table(
        search.rank(docs, queries_df.selectExpr("*", "0 AS terms"), settings).toArrow(),
        expected,
    )


def test_score_matches_hand_computed_value(spark):
    ranked_df = search.rank(
        documents(spark, ["cat cat dog", "dog", "?"]), items(spark, [(1, "Cat, cat!")])
    )
    assert values(ranked_df) == [(1, 1, 0, 693 * (2 * 10**9 // (2000 + 8 * 145)))]


def test_empty_inputs_return_no_results(spark):
    for texts, query_rows in (
        ([], [(1, "a")]),
        ([None, "?"], [(1, "a")]),
        (["a"], []),
        (["a"], [(1, None)]),
    ):
        ranked_df = search.rank(documents(spark, texts), items(spark, query_rows))
        assert (ranked_df.columns, ranked_df.count()) == (
            ["item_id", "rank", "doc_id", "score"],
            0,
        )


def build_topical_segment(reach):
    """Build a segment of 1,000 documents, each dominated by one of ten topics, and a workload of cross-topic queries."""
    rng = np.random.default_rng(0)
    is_on_topic = np.arange(60)[:, None] % 10 == rng.integers(0, 10, 1000)
    vectors = rng.integers(500, 1000, (60, 1000)) * (
        rng.random((60, 1000)) < np.where(is_on_topic, 0.8, 0.1)
    )
    queries = [np.sort(rng.choice(60, 12, replace=False)) for _ in range(8)]
    workload = Workload.of(np.arange(160, 100, -1), queries, reach)
    return (
        SegmentSearcher(
            Segment.build(np.arange(1000), vectors.astype(np.int32), workload, 8),
            workload,
        ),
        vectors,
        workload,
    )


def measure_opened_ratio(reach=64):
    searcher, vectors, workload = build_topical_segment(reach)
    for query in workload.queries:
        scores = workload.weights[query] @ vectors[query]
        top_k = np.argsort(-scores, kind="stable")[:3]
        assert searcher.best(query, 3, scores[top_k[-1]])[0].tolist() == top_k.tolist()
    return searcher.opened / (searcher.opened + searcher.skipped)


def test_skips_most_blocks_and_small_reach_only_reduces_pruning():
    assert measure_opened_ratio() < 0.2 < measure_opened_ratio(reach=1)


def test_clustered_blocks_are_skipped_more_often_than_blocks_in_id_order(monkeypatch):
    def group_in_id_order(points, weights, size):
        return np.arange(points.shape[1]), np.append(
            np.arange(0, points.shape[1], size), points.shape[1]
        )

    clustered_ratio = measure_opened_ratio()
    monkeypatch.setattr(posting_blocks, "_clusters", group_in_id_order)
    assert clustered_ratio < 0.8 * measure_opened_ratio()


def test_lexical_search_matches_reference_sql(spark, sample_dir):
    tables = {
        name: read_corpus(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    }
    assert_same_table(
        lexical_search(spark, sample_dir).toArrow(),
        run_duckdb_sql(LEXICAL_SEARCH_SQL, **tables),
    )
