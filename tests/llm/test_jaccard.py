"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.build import values
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text, words_of
from tests.settings import changed_settings
from ticketlake.llm import jaccard
from ticketlake.llm.components import connected_components
from ticketlake.llm.minhash import SimilarityConfig
from ticketlake.sources.tables import create_local_df


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), words_of(text)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def brute_force_similarity_join(texts):
    """Return each text's id, cluster id and number of similar texts by comparing all pairs."""
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(words_of, texts)
    ]
    adjacency = [
        [
            n
            for n, right in enumerate(shingle_sets)
            if 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        updated_ids := [
            min(cluster_ids[n] for n in neighbours) for neighbours in adjacency
        ]
    ):
        cluster_ids = updated_ids
    return [
        (n, cluster_ids[n], len(neighbours) - 1)
        for n, neighbours in enumerate(adjacency)
    ]


@pytest.fixture(scope="module")
def texts():
    numbers = [str(n) for n in range(400)]
    chain = [" ".join(numbers[start : start + 100]) for start in range(0, 300, 10)]
    around_threshold = [
        " ".join(f"w{n}" for n in range(count)) for count in (104, 84, 83)
    ]
    near_duplicates = [
        apply_random_edits(generate_text(1, 200), 1 + seed % 4, seed)
        for seed in range(70)
    ]
    shared_passage = [
        generate_text(2, 60) + generate_text(100 + seed, 5 + seed) for seed in range(30)
    ]
    long_texts = [
        generate_text(3, 30_000),
        apply_random_edits(generate_text(3, 30_000), 200, 1),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *around_threshold,
        *near_duplicates,
        *[near_duplicates[0]] * 40,
        *shared_passage,
        *long_texts,
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_similarity_join_matches_brute_force(spark, texts, nothing_is_small):
    with changed_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        actual = values(jaccard.similarity_join(documents(spark, texts), part_size=16))
    assert sorted(actual) == brute_force_similarity_join(texts)


def test_deduplicate_matches_brute_force_clusters(spark, texts):
    deduplicated_df = jaccard.deduplicate(documents(spark, texts), part_size=4)
    assert sorted(values(deduplicated_df, "doc_id")) == sorted(
        {cluster_id for _, cluster_id, _ in brute_force_similarity_join(texts)}
    )


def test_deduplicate_scales_linearly_with_near_duplicates(spark, monkeypatch):
    original_map_tiles = jaccard._map_tiles
    row_counts = []

    def counting_map_tiles(members, *args):
        row_counts[-1] += members.count()
        return original_map_tiles(members, *args)

    monkeypatch.setattr(jaccard, "_map_tiles", counting_map_tiles)
    for num_copies in (300, 600):
        # With three edits, a copy is still similar to the original but usually not to the other copies.
        near_duplicates = [
            *(
                apply_random_edits(generate_text(1, 200), 3, seed)
                for seed in range(num_copies)
            ),
            generate_text(1, 200),
        ]
        row_counts.append(0)
        assert values(
            jaccard.deduplicate(documents(spark, near_duplicates), part_size=16),
            "doc_id",
        ) == [0]
    assert row_counts[1] <= 2.1 * row_counts[0] and row_counts[1] < 3 * 600


def test_deduplicate_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(1, 300)
    rows = [
        (5, text),
        (4, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
    ]
    rows += [(None, "no id"), (9, ""), (8, None)]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    docs = docs.selectExpr("*", "1 AS digest", "map(1, 2) AS rank", "3 AS document")
    deduplicated_df = jaccard.deduplicate(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(values(deduplicated_df, "doc_id", "text"), key=str) == [
        rows[i] for i in (1, 5, 3, 8, 6)
    ]


def test_similarity_join_handles_empty_input(spark):
    assert values(jaccard.similarity_join(documents(spark, []))) == []


@pytest.mark.parametrize("compared", [32, 160])
def test_pruning_threshold_matches_posterior(compared):
    config = SimilarityConfig()
    match_probs = np.linspace(0, 1, 200_001)

    def posterior(matches):
        density = match_probs**matches * (1 - match_probs) ** (compared - matches)
        return density[match_probs >= 0.8 + 0.2 / 256].sum() / density.sum()

    min_matches = config.least_matches(compared)
    assert posterior(min_matches - 1) < config.tolerance <= posterior(min_matches)


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config = SimilarityConfig()
    full_text_indices = np.arange(0, 3_000, 3)
    texts = [
        " ".join(f"{seed}-{n}" for n in range(count))
        for seed in range(1_000)
        for count in (104, 84, 44)
    ]
    sketches = np.array(
        [list(sketch) for sketch in config.sketch(pa.array(texts)).to_pylist()],
        np.uint8,
    )
    assert (
        sketches[full_text_indices] == sketches[full_text_indices + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert [
        len(
            config.promising(sketches, full_text_indices, full_text_indices + offset)[0]
        )
        for offset in (1, 2)
    ] == [1_000, 0]


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    roots_df = connected_components(create_local_df(spark, "a long, b long", edges))
    assert dict(values(roots_df)) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )
    assert (
        roots_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20
    )


def test_cluster_lookup_runs_once_per_document_not_per_band(spark, monkeypatch):
    near_duplicates = [
        *(apply_random_edits(generate_text(1, 200), 1, seed) for seed in range(40)),
        generate_text(1, 200),
    ]
    docs = documents(spark, near_duplicates)
    lookup_row_counts = []
    original_join = type(docs).join

    def counting_join(df, other, on=None, how=None):
        if (on, how) == ("node", "left"):
            lookup_row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(docs), "join", counting_join)
    assert values(jaccard.deduplicate(docs, part_size=16), "doc_id") == [0]
    assert max(lookup_row_counts) == len(near_duplicates)


def test_near_duplicates_are_not_salted_and_shuffled_per_band(spark, monkeypatch):
    near_duplicates = [
        *(apply_random_edits(generate_text(1, 200), 1, seed) for seed in range(40)),
        generate_text(1, 200),
    ]
    docs = documents(spark, near_duplicates)
    salted_row_counts = []
    original_join = type(docs).join

    def counting_join(df, other, on=None, how=None):
        if on == ["band", "bucket", "salt"]:
            salted_row_counts.append(df.count())
        return original_join(df, other, on, how)

    monkeypatch.setattr(type(docs), "join", counting_join)
    assert values(jaccard.deduplicate(docs, part_size=16), "doc_id") == [0]
    assert sum(salted_row_counts) < len(near_duplicates)
