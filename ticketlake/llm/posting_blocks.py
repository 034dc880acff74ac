"""A search index segment: posting lists clustered into blocks, with summaries that give score upper bounds.

A document is a vector of *impacts*, one per term, and a score is a weighted sum over the query's terms. Each term's
posting list is clustered into *blocks* of similar vectors, and a block's *summary* is their element-wise maximum.

Term ids are assigned rarest first, and a document is retrieved through the first term it shares with the query.
A list's summaries therefore only need its *companions*: the later terms that co-occur with it in some query. This
keeps the summaries small and the bounds for common terms so low that their long posting lists are rarely scanned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from ticketlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)


@dataclass(frozen=True)
class Workload:
    """Queries as sorted arrays of term ids, with each term's weight and companion terms."""

    weights: np.ndarray
    queries: list[np.ndarray]
    companions: list[np.ndarray]
    reach: int
    """Number of query terms the summaries cover, starting at the list's own term. Segment maxima bound the rest."""

    @classmethod
    def of(cls, weights: np.ndarray, queries: list[np.ndarray], reach: int) -> Workload:
        windows = [[np.array([term])] for term in range(len(weights))]
        for query in queries:
            for position, term in enumerate(query.tolist()):
                windows[term].append(query[position : position + reach])
        return cls(
            weights,
            queries,
            [np.unique(np.concatenate(parts)) for parts in windows],
            reach,
        )


@dataclass(frozen=True)
class Segment:
    """An index over documents sorted by id. Vectors, blocks and summaries are stored in term order."""

    doc_ids: np.ndarray
    list_blocks: np.ndarray
    """The number of blocks in each term's posting list."""
    block_sizes: np.ndarray
    members: np.ndarray
    """The documents in each block, as indices into ``doc_ids``."""
    impacts: np.ndarray
    """The impact of the posting list's term for each entry in ``members``."""
    summaries: np.ndarray
    """For each posting list, a matrix with one row per companion term and one column per block."""

    COLUMNS = """doc_ids array<long>, list_blocks array<int>, block_sizes array<int>, members array<int>,
        impacts array<int>, summaries array<int>"""

    @classmethod
    def build(
        cls,
        doc_ids: np.ndarray,
        vectors: np.ndarray,
        workload: Workload,
        block_size: int,
    ) -> Segment:
        """Build a segment from ``vectors``, an impact matrix with one row per term and one column per document."""
        list_blocks = np.zeros(len(vectors), np.int32)
        parts = [[np.empty(0, np.int32)] * 4]
        for term in np.flatnonzero(vectors.any(axis=1)).tolist():
            companions = workload.companions[term]
            doc_indices = np.flatnonzero(vectors[term])
            points = vectors[companions[:, None], doc_indices]
            order, offsets = _clusters(points, workload.weights[companions], block_size)
            points, list_blocks[term] = points.take(order, axis=1), len(offsets) - 1
            summaries = np.maximum.reduceat(points, offsets[:-1], axis=1)
            parts.append(
                [
                    np.diff(offsets),
                    doc_indices[order],
                    points[0].copy(),
                    summaries.ravel(),
                ]
            )
        return cls(
            doc_ids,
            list_blocks,
            *(
                np.concatenate(part, dtype=np.int32)
                for part in zip(*parts, strict=True)
            ),
        )

    @classmethod
    def of_rows(cls, rows: pa.RecordBatch) -> Iterator[Segment]:
        """Deserialize segments from rows produced by ``as_row``."""
        for row_index in range(len(rows)):
            yield cls(
                *(
                    rows[field.name][row_index].values.to_numpy()
                    for field in fields(cls)
                )
            )

    def as_row(self) -> pa.RecordBatch:
        """Serialize the segment as a single row with the ``COLUMNS`` schema."""
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in vars(self).items()
        }
        return pa.record_batch(columns)


def _clusters(
    points: np.ndarray, weights: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each column to the nearest evenly sampled centroid. Return the column order and cluster offsets."""
    num_points = points.shape[1]
    if num_points <= block_size:
        return np.arange(num_points), np.array([0, num_points])
    scaled = points.astype(np.float32) * (weights[:, None] + 1).astype(np.float32)
    centroids = np.ascontiguousarray(scaled[:, ::block_size])
    similarity = scaled.T @ centroids
    similarity -= np.square(centroids).sum(axis=0) / 2
    nearest = similarity.argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, run_offsets(nearest[order])


class SegmentSearcher:
    """Runs a workload's queries against one segment and tracks the number of blocks ``opened`` and ``skipped``."""

    def __init__(self, segment: Segment, workload: Workload) -> None:
        self._segment, self._workload = segment, workload
        self._first_blocks = lengths_to_offsets(segment.list_blocks)
        self._first_members = lengths_to_offsets(segment.block_sizes)
        self._first_cells = lengths_to_offsets(
            segment.list_blocks * np.fromiter(map(len, workload.companions), np.int64)
        )
        self._vectors = np.zeros(
            (len(workload.weights), len(segment.doc_ids)), np.int32
        )
        self._vectors[
            offsets_to_row_indices(self._first_members[self._first_blocks]),
            segment.members,
        ] = segment.impacts
        self._ceilings = workload.weights * self._vectors.max(axis=1)
        self.opened = self.skipped = 0

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks in the query's posting lists and a score upper bound for each.

        A bound only applies to documents whose first matching query term is the term of that posting list.
        """
        weights = self._workload.weights[query]
        reach = self._workload.reach
        tail_bounds = np.append(
            self._ceilings[query][::-1].cumsum()[::-1], np.zeros(reach, np.int64)
        )[reach:]
        block_counts = self._segment.list_blocks[query]
        bounds = [np.empty(0, np.int64)]
        for position in np.flatnonzero(block_counts).tolist():
            term = query[position]
            window = slice(position, position + reach)
            summaries = self._segment.summaries[
                self._first_cells[term] : self._first_cells[term + 1]
            ]
            rows = self._workload.companions[term].searchsorted(query[window])
            bounds.append(
                weights[window] @ summaries.reshape(-1, block_counts[position])[rows]
                + tail_bounds[position]
            )
        return concat_ranges(self._first_blocks[query], block_counts), np.concatenate(
            bounds
        )

    def promising(self, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and exact scores of the top ``count`` documents in the ``count`` blocks with the highest bounds."""
        blocks, bounds = self.bounds(query)
        return self._best_in(
            blocks[np.argsort(-bounds, kind="stable")[:count]], query, count
        )

    def best(
        self, query: np.ndarray, count: int, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``count`` documents that score at least ``min_score``.

        Blocks whose upper bound is below ``min_score`` are pruned.
        """
        blocks, bounds = self.bounds(query)
        candidates = blocks[bounds >= min_score]
        self.opened, self.skipped = self.opened + len(candidates), self.skipped + len(
            blocks
        ) - len(candidates)
        doc_ids, scores = self._best_in(candidates, query, count)
        return doc_ids[scores >= min_score], scores[scores >= min_score]

    def _best_in(
        self, blocks: np.ndarray, query: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        segment = self._segment
        members = np.unique(
            segment.members[
                concat_ranges(self._first_members[blocks], segment.block_sizes[blocks])
            ]
        )
        scores = self._workload.weights[query] @ self._vectors[query[:, None], members]
        top_indices = np.lexsort((members, -scores))[:count]
        return segment.doc_ids[members[top_indices]], scores[top_indices]
