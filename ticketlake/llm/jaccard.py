"""Jaccard similarity self-join on word shingles, and the resulting near-duplicate clusters.

1. Identical texts are collapsed into one *node*, so a group of exact duplicates costs no more than one text.
2. Nodes that match on a band of their MinHash sketch share an LSH *bucket*. A large bucket is split into *parts*,
   and each pair of parts forms a *tile*, so task memory is bounded regardless of bucket size.
3. A pair is a candidate only in the first band it matches on. Its MinHash values are compared incrementally,
   and it is pruned once it is too unlikely to reach the threshold.
4. Texts are shuffled only to the tiles where they have a surviving pair, and are compared exactly there.

Pairs are never shuffled. A tile emits one row per node: its link count and one node it is connected to.

Counting links requires every similar pair, but deduplication needs only the clusters. It first compares each node
of a large bucket with one central node, and then skips the pairs that this has already connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    chunk_by_size,
    concat_ranges,
    run_offsets,
)
from ticketlake.llm.columns import digest, clean_utf8_text
from ticketlake.llm.components import connected_components, merge_roots
from ticketlake.llm.execution import (
    skew_aware_join,
    checkpoint_and_free_shuffles,
    use_small_batches,
)
from ticketlake.llm.minhash import SimilarityConfig
from ticketlake.llm.words import span_hashes
from ticketlake.operators.skew import broadcast_if_small, salted_join
from ticketlake.session import get_shuffle_partitions

_BUCKET = ["band", "bucket"]
_TILE = [*_BUCKET, "low", "high"]
_MEMBER = [*_TILE, "part", "node"]
_NODE = ["node", "digest", "copies", "sketch"]
_LINKED = "node long, root long, links long"
# A text's weight toward ``part_size`` (the ``places`` column) is 1, plus 1 for every this many bytes.
_BYTES_PER_PLACE = 4096
_PAIRS_AT_ONCE = 1 << 18
_SHINGLES_AT_ONCE = 4096


def similarity_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), part_size: int = 500
) -> DataFrame:
    """Return one row per row of ``docs``, reading only its ``doc_id`` and ``text``. The output columns are:

    - ``doc_id``;
    - ``class_id``: the minimum ``doc_id`` in the row's cluster (connected component), including its own;
    - ``n_links``: the number of other rows whose text meets the similarity threshold.

    Words are split on ASCII whitespace and compared exactly. A text shorter than a shingle is linked only to texts
    with the same words, so null, empty and blank texts are duplicates of each other. A repeated row counts as an
    ordinary duplicate. Null ids sort last, and ``class_id`` is null only if every id in the cluster is null.
    ``part_size``, the number of short texts per bucket part, affects how work is partitioned but never the result.
    """
    texts, rows, nodes = _build_sketches(docs, config)
    verified_links = _find_verified_links(
        _assign_tiles(_explode_bands(nodes, config), nodes, part_size), texts, config
    )
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    nodes_with_counts = nodes.join(link_counts, "node", "left").select(
        "node", "digest", "doc_id", n_links.alias("n_links")
    )
    clusters = _with_representatives(nodes_with_counts, verified_links).select(
        "digest", F.col("keeper.doc_id").alias("class_id"), "n_links"
    )
    rows = rows.select("row", "doc_id", "digest")
    return salted_join(rows, clusters, ["digest"], ["row"], "inner").select(
        "doc_id", "class_id", "n_links"
    )


def deduplicate(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), part_size: int = 500
) -> DataFrame:
    """Return exactly one unchanged row per ``similarity_join`` cluster: the one with the minimum ``doc_id``.

    Ties between rows with the same id are broken by a content hash. The cost for near-duplicates of one text is
    linear in the group size; only texts that are not similar to the group's centre are compared with all members.
    """
    texts, _, nodes = _build_sketches(docs, config)
    clusters = _with_representatives(
        nodes.select("node", "digest", "doc_id"),
        _find_spanning_edges(texts, nodes, config, part_size),
    )
    rank = F.struct(
        F.col("doc_id").isNull(),
        "doc_id",
        F.xxhash64(F.to_json(F.struct("*").dropFields("text"))),
    )
    ranked = docs.select(
        digest(clean_utf8_text()).alias("digest"),
        F.struct("*").alias("document"),
        rank.alias("rank"),
    )
    first_per_digest = ranked.groupBy("digest").agg(
        F.min_by("document", "rank").alias("document")
    )
    return first_per_digest.join(
        clusters.filter("digest = keeper.digest").select("digest"), "digest"
    ).select("document.*")


def _build_sketches(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the texts with their ``digest``, their sketches with a unique ``row`` id, and one ``node`` per digest."""
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        "doc_id",
        digest(clean_utf8_text()).alias("digest"),
        clean_utf8_text().alias("text"),
    )
    sketch = F.arrow_udf(lambda batch: config.sketch(batch), "binary")("text").alias(
        "sketch"
    )
    weight = (F.floor(F.octet_length("text") / _BYTES_PER_PLACE) + 1).alias("places")
    rows = checkpoint_and_free_shuffles(
        texts.select("doc_id", "digest", sketch, weight).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    node_aggs = (
        F.min("doc_id").alias("doc_id"),
        F.min("row").alias("node"),
        F.count("*").alias("copies"),
    )
    return (
        texts,
        rows,
        checkpoint_and_free_shuffles(
            rows.groupBy("digest", "sketch", "places").agg(*node_aggs)
        ),
    )


def _explode_bands(nodes: DataFrame, config: SimilarityConfig, *kept: str) -> DataFrame:
    """Return one row per node and band, with ``joined`` (known to be connected to other nodes) set to false."""
    band_width = config.band_values
    band_keys = [
        F.xxhash64(F.substring("sketch", band * band_width + 1, band_width))
        for band in range(config.bands)
    ]
    buckets = F.posexplode(F.array(*band_keys)).alias(*_BUCKET)
    return nodes.select("node", "places", *kept, buckets, F.lit(False).alias("joined"))


def _count_parts(part_size: int, condition: Column) -> Column:
    """Return an aggregate expression for the number of parts needed by a group's nodes that match ``condition``."""
    total_weight = F.sum(F.when(condition, F.col("places")).otherwise(0))
    return F.least(F.ceil(total_weight / part_size), F.count_if(condition)).cast("int")


def _assign_tiles(postings: DataFrame, nodes: DataFrame, part_size: int) -> DataFrame:
    """Return one row per node and tile. ``joined`` nodes fill a bucket's last parts, never paired with each other."""
    is_connected = F.col("joined")
    unconnected_parts = F.col("loose")
    bucket_sizes = postings.groupBy(*_BUCKET).agg(
        F.count("*").alias("nodes"),
        _count_parts(part_size, ~is_connected).alias("loose"),
        _count_parts(part_size, is_connected).alias("firm"),
    )
    candidate_buckets = bucket_sizes.filter("nodes > 1 AND loose > 0").drop("nodes")
    members = salted_join(
        postings, candidate_buckets, _BUCKET, ["node", "band"], "inner"
    ).join(nodes.select(*_NODE), "node")
    part = F.when(
        is_connected, unconnected_parts + F.pmod(F.hash("node"), "firm")
    ).otherwise(F.pmod(F.hash("node"), unconnected_parts))
    num_partners = F.when(is_connected, unconnected_parts).otherwise(
        unconnected_parts + F.col("firm")
    )
    paired = members.withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tiled = paired.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )
    return tiled.select(*_TILE, "part", *_NODE)


def _find_spanning_edges(
    texts: DataFrame, nodes: DataFrame, config: SimilarityConfig, part_size: int
) -> DataFrame:
    """Return enough verified (``node``, ``root``) edges to give the same connected components as all links would.

    Large buckets (those with more than one part) are few compared with their nodes. They are therefore broadcast
    where possible, so the rows that a large group has in each band are aggregated map-side.
    """
    postings = _explode_bands(nodes, config)
    bucket_sizes = postings.groupBy(*_BUCKET).agg(
        F.count("*").alias("nodes"), _count_parts(part_size, F.lit(True)).alias("parts")
    )
    bucket_sizes = checkpoint_and_free_shuffles(bucket_sizes.filter("nodes > 1"))
    large_buckets = bucket_sizes.filter("parts > 1")
    if large_buckets.isEmpty():
        candidate_postings = checkpoint_and_free_shuffles(
            postings.join(
                broadcast_if_small(bucket_sizes.select(*_BUCKET)), _BUCKET, "left_semi"
            )
        )
        return _find_verified_links(
            _assign_tiles(candidate_postings, nodes, part_size), texts, config
        )

    large_bucket_postings = skew_aware_join(
        postings, large_buckets, _BUCKET, ["node", "band"], "inner"
    )
    star_components = connected_components(
        _find_verified_links(
            _assign_star_tiles(large_bucket_postings, nodes, part_size), texts, config
        ).select("node", "root")
    )
    unresolved = checkpoint_and_free_shuffles(
        _find_unresolved_buckets(nodes, star_components, config).select(
            *postings.columns
        )
    )
    return star_components.union(
        _find_verified_links(
            _assign_tiles(unresolved, nodes, part_size), texts, config
        ).select("node", "root")
    )


def _find_unresolved_buckets(
    nodes: DataFrame, star_components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the rows of buckets that span several components, marking each bucket's largest star as ``joined``.

    Nodes are joined to ``star_components`` before the bands are exploded, so each node is looked up only once.
    """
    with_roots = nodes.join(star_components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = _explode_bands(
        checkpoint_and_free_shuffles(
            with_roots.select("node", "places", "sketch", "root")
        ),
        config,
        "root",
    )
    component_sizes = with_roots.groupBy(*_BUCKET, "root").agg(
        F.sum("places").alias("places"), F.count("*").alias("nodes")
    )
    largest = F.max(F.when(F.col("nodes") > 1, F.struct("places", "root"))).alias(
        "largest"
    )
    unresolved_buckets = (
        component_sizes.groupBy(*_BUCKET)
        .agg(largest, F.count("*").alias("classes"))
        .filter("classes > 1")
    )
    unresolved_postings = skew_aware_join(
        with_roots, unresolved_buckets, _BUCKET, ["node", "band"], "inner"
    )
    return unresolved_postings.withColumn("joined", F.expr("root <=> largest.root"))


def _assign_star_tiles(
    large_bucket_postings: DataFrame, nodes: DataFrame, part_size: int
) -> DataFrame:
    """Build tiles that pair each node only with its ``centre``: the node in its buckets with the most collisions.

    A text matches its edited copies on more bands than they match each other, so it tends to be their centre.
    """
    node_aggs = F.sum("nodes").alias("company"), F.collect_list(
        F.struct(*_BUCKET)
    ).alias("buckets")
    node_stats = checkpoint_and_free_shuffles(
        large_bucket_postings.groupBy("node", "places").agg(*node_aggs)
    )
    postings = node_stats.select("node", "places", "company", F.inline("buckets"))
    leaders = postings.groupBy(*_BUCKET).agg(
        F.max(F.struct("company", "node")).alias("leader")
    )
    with_leaders = skew_aware_join(
        postings, leaders, _BUCKET, ["node", "band"], "inner"
    )
    leaves = with_leaders.groupBy("node", "places").agg(
        F.max("leader")["node"].alias("centre")
    )
    leaves = checkpoint_and_free_shuffles(leaves.filter("node != centre"))
    star_sizes = leaves.groupBy("centre").agg(
        _count_parts(part_size, F.lit(True)).alias("parts")
    )
    part = F.pmod(F.hash("node"), "parts") + 1
    leaf_rows = salted_join(leaves, star_sizes, ["centre"], ["node"], "inner").select(
        "centre", part, part, "node"
    )
    centre_rows = star_sizes.select(
        "centre", F.explode(F.sequence(F.lit(1), "parts")), F.lit(0), "centre"
    )
    members = (
        leaf_rows.union(centre_rows)
        .toDF("bucket", "high", "part", "node")
        .join(nodes.select(*_NODE), "node")
    )
    return members.withColumns({"band": F.lit(0), "low": F.lit(0)}).select(
        *_TILE, "part", *_NODE
    )


def _find_verified_links(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Prune each tile's candidate pairs by their sketches, then verify the remaining pairs against the texts."""
    candidates = checkpoint_and_free_shuffles(
        _map_tiles(
            tiles, lambda batch: _prune_candidates(batch, config), tiles.schema.toDDL()
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("digest").distinct()),
        "digest",
        "left_semi",
    )
    with_texts = candidates.join(
        candidate_texts.groupBy("digest").agg(F.any_value("text").alias("text")),
        "digest",
    )
    return checkpoint_and_free_shuffles(
        _map_tiles(with_texts, lambda batch: _verify_candidates(batch, config), _LINKED)
    )


def _with_representatives(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add each node's cluster representative as ``keeper``: the minimum ``doc_id`` and that node's ``digest``."""
    with_roots = nodes.join(
        connected_components(links.select("node", "root")), "node", "left"
    )
    with_roots = checkpoint_and_free_shuffles(
        with_roots.withColumn("root", F.coalesce("root", "node")).drop("node")
    )
    representatives = with_roots.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("keeper")
    )
    return salted_join(with_roots, representatives, ["root"], ["digest"], "inner")


def _map_tiles(
    members: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``work`` to batches of complete tiles. Most tiles have two rows, too few to justify one call each."""

    def map_complete_tiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_tile_start = _get_run_offsets(batch, _TILE)[-2]
            pending = [batch[last_tile_start:]]
            if last_tile_start:
                yield work(batch[:last_tile_start])
        yield from map(work, pending)

    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), *_TILE
    )
    return partitioned.sortWithinPartitions(*_MEMBER).mapInArrow(
        map_complete_tiles, schema
    )


def _get_run_offsets(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    return run_offsets(*(batch[column].to_numpy() for column in columns))


def _iter_candidate_pairs(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of the row pairs that match on no earlier band than their tile's and survive pruning."""
    tile_offsets = _get_run_offsets(batch, _TILE)
    part_offsets = _get_run_offsets(batch, [*_TILE, "part"])
    row_indices = np.arange(len(batch))
    is_single_part = batch["low"].to_numpy() == batch["high"].to_numpy()
    first_partner = np.where(
        is_single_part,
        row_indices + 1,
        part_offsets[offsets_to_row_indices(part_offsets) + 1],
    )
    partner_counts = (
        tile_offsets[offsets_to_row_indices(tile_offsets) + 1] - first_partner
    )

    sketch_values = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
    band_starts = np.arange(0, len(sketch_values), config.band_values)
    band_keys = span_hashes(
        sketch_values, band_starts, np.full(len(band_starts), config.band_values)
    ).reshape(len(batch), -1)
    band = batch["band"].to_numpy()
    for start, stop in chunk_by_size(partner_counts, _PAIRS_AT_ONCE):
        left = np.repeat(row_indices[start:stop], partner_counts[start:stop])
        right = concat_ranges(first_partner[start:stop], partner_counts[start:stop])
        for earlier_band, keys in enumerate(band_keys.T[: band[start:stop].max()]):
            is_unseen = (keys[left] != keys[right]) | (band[left] <= earlier_band)
            left, right = left[is_unseen], right[is_unseen]
        yield config.promising(sketch_values.reshape(len(batch), -1), left, right)


def _prune_candidates(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Keep only the rows that belong to a pair that survives pruning."""
    is_candidate = np.zeros(len(batch), bool)
    for left, right in _iter_candidate_pairs(batch, config):
        is_candidate[left] = is_candidate[right] = True
    return batch.filter(is_candidate)


def _verify_candidates(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """For each row with a verified link in its tile, return its number of linked documents and a connected node."""
    shingles, offsets = config.shingles(batch["text"])
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in pairwise(offsets)
    )
    shingle_sets = [values[run_offsets(values)[:-1]] for values in sorted_shingles]
    set_sizes = np.array([len(values) for values in shingle_sets])
    copies = batch["copies"].to_numpy()
    link_counts = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    tile_ids = offsets_to_row_indices(_get_run_offsets(batch, _TILE))
    for left, right in _iter_candidate_pairs(batch, config):
        intersections = np.zeros(len(left), np.int64)
        for start, stop in pairwise(run_offsets(tile_ids[left])):
            intersections[start:stop] = _intersection_sizes(
                shingle_sets, left[start:stop], right[start:stop]
            )
        is_similar = (
            intersections / (set_sizes[left] + set_sizes[right] - intersections)
            >= config.threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        merge_roots(roots, left, right)
    return pa.record_batch(
        {"node": batch["node"], "root": batch["node"].take(roots), "links": link_counts}
    ).filter(link_counts > 0)


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size by multiplying the shared shingles' incidence matrix by its transpose."""
    members, pair_indices = np.unique([left, right], return_inverse=True)
    shingles = np.concatenate([shingle_sets[member] for member in members])
    order = np.argsort(shingles)
    member_indices = offsets_to_row_indices(
        lengths_to_offsets([len(shingle_sets[member]) for member in members])
    )[order]
    counts = np.diff(run_offsets(shingles[order]))
    member_indices = member_indices[np.repeat(counts > 1, counts)]
    offsets = lengths_to_offsets(counts[counts > 1])
    intersections = np.zeros(len(left), np.int64)
    for start in range(0, len(offsets) - 1, _SHINGLES_AT_ONCE):
        column_offsets = offsets[start : start + _SHINGLES_AT_ONCE + 1]
        incidence = np.zeros((len(members), len(column_offsets) - 1), np.float32)
        incidence[
            member_indices[column_offsets[0] : column_offsets[-1]],
            offsets_to_row_indices(column_offsets),
        ] = 1
        intersections += (incidence @ incidence.T)[
            pair_indices[0], pair_indices[1]
        ].astype(np.int64)
    return intersections
