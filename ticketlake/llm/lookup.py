"""Join every token of a corpus to a table that is too large to broadcast, without exploding to a row per token.

A row per token would shuffle ten times the corpus size. Instead, documents are grouped into *blocks* and the table
is partitioned by key into *shards*. A block sends each shard one request, a compressed packet of keys. Responses are
shuffled back by block and combined with the block's *layout*, which records the position of each result.

The numbers of blocks and shards both grow with the corpus, so all-to-all packets would grow quadratically. Each
sender is therefore limited to ``FAN_OUT`` destinations. With more shards than that, a block sends to *groups* of
shards, where a relay bundles the requests of many blocks and forwards them as a block of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketlake.llm.arrays import (
    coalesce_batches,
    join_sections,
    run_offsets,
    split_sections,
    with_memory_release,
)
from ticketlake.llm.execution import use_small_batches
from ticketlake.session import get_shuffle_partitions

FAN_OUT = 256

_BUNDLE_BYTES = 4 << 20
_PACKET = "block long, shard long, payload binary"
_LAYOUT = -1
# Multiples of this value modulo 1 form a low-discrepancy sequence: evenly spread for any number of terms.
_GOLDEN_RATIO = 0.6180339887


class ShardedTable(Protocol):
    """The executor-side steps of a sharded lookup join."""

    columns: str
    """The DDL schema of the columns that ``assemble`` yields."""
    block_bytes: int
    """The input size, in bytes, of each call to ``ask``."""
    is_stored: bool
    """Whether any task can open a shard cheaply, which lets Spark split a skewed one."""
    spans: tuple[int, ...]
    """The span of each hop to the shards, from ``plan_hop_spans``."""

    def ask(self, content: pa.ChunkedArray) -> tuple[bytes, dict[int, bytes]]:
        """Return a block's layout and its request to each shard group of the first hop."""

    def forward(
        self, requests: list[bytes], span: int
    ) -> tuple[bytes, dict[int, bytes]]:
        """Return the layout of a bundle of requests and its request to each group of ``span`` shards."""

    def hand_back(self, layout: bytes, responses: list[bytes]) -> list[bytes]:
        """Return the response to each request in a bundle, given the bundle's responses in shard order."""

    def open(self, shard: int) -> Callable[[list[bytes]], list[bytes]]:
        """Return a function that maps requests to this shard's responses."""

    def assemble(
        self, layout: bytes, responses: list[bytes]
    ) -> Iterable[list[pa.Array]]:
        """Yield the new columns for consecutive rows of a block, given its responses in shard order."""


def plan_hop_spans(num_shards: int) -> tuple[int, ...]:
    """Return the *span* of each hop: the number of consecutive shards per group. The last span is 1."""
    num_hops = 1
    while FAN_OUT**num_hops < num_shards:
        num_hops += 1
    fan_out = math.ceil(num_shards ** (1 / num_hops))
    return tuple(
        fan_out**remaining_hops for remaining_hops in reversed(range(num_hops))
    )


def batch_packets_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield consecutive packets with the same ``shard`` in tables of a few megabytes."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["shard"].to_numpy()))
    )
    for _, shard_runs in groupby(runs, lambda run: run["shard"][0].as_py()):
        yield from coalesce_batches(shard_runs, _BUNDLE_BYTES)


def join_by_position(
    docs: DataFrame, content: Column, table: ShardedTable
) -> DataFrame:
    """Return each row of ``docs`` without ``text``, plus the columns from looking up its ``content`` in ``table``.

    Partitions are sorted first, so a retried task forms the same blocks.
    """
    use_small_batches(docs.sparkSession)
    passthrough = docs.drop("text")
    schema = StructType(
        passthrough.schema.fields + StructType.fromDDL(table.columns).fields
    )
    column_names = schema.names

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in _assign_block_ids(
            coalesce_batches(batches, table.block_bytes)
        ):
            yield _build_request_packets(
                block,
                _serialize_batch(rows.remove_column(0)),
                *table.ask(rows.column(0)),
            )

    def assemble_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for remaining_rows, layout, responses in _collect_responses(batches):
            for columns in table.assemble(layout, responses):
                yield pa.record_batch(
                    [*remaining_rows[: len(columns[0])].columns, *columns], column_names
                )
                remaining_rows = remaining_rows[len(columns[0]) :]

    sorted_docs = docs.sortWithinPartitions(*passthrough.columns, "text").select(
        content, *passthrough.columns
    )
    return _resolve_requests(
        sorted_docs.mapInArrow(with_memory_release(build_requests), _PACKET),
        table,
        table.spans[1:],
    ).mapInArrow(with_memory_release(assemble_rows), schema)


def _resolve_requests(
    requests: DataFrame, table: ShardedTable, remaining_spans: tuple[int, ...]
) -> DataFrame:
    """Replace each packet's request with its response. The result is grouped by block and sorted by shard."""

    def serve_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, handler = _LAYOUT, list
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for start, stop in pairwise(run_offsets(shards)):
                if shards[start] != current_shard:
                    current_shard = shards[start]
                    handler = table.open(int(shards[start]))
                packets = batch[start:stop]
                yield packets.set_column(
                    2,
                    "payload",
                    pa.array(handler(packets["payload"].to_pylist()), pa.binary()),
                )

    def forward_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, bundle in _assign_block_ids(batch_packets_by_shard(batches)):
            senders = _serialize_batch(bundle.drop_columns("payload"))
            payloads = bundle["payload"].to_pylist()
            if bundle["shard"][0].as_py() == _LAYOUT:
                yield _build_request_packets(
                    block, senders, join_sections(payloads), {}
                )
            else:
                yield _build_request_packets(
                    block, senders, *table.forward(payloads, remaining_spans[0])
                )

    def unbundle_responses(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for senders, layout, responses in _collect_responses(batches):
            payloads = (
                table.hand_back(layout, responses)
                if responses
                else list(map(bytes, split_sections(layout)))
            )
            yield senders.append_column("payload", pa.array(payloads, pa.binary()))

    num_partitions = get_shuffle_partitions(requests.sparkSession)
    # Spread blocks evenly across partitions; hash partitioning would give some tasks several times their share.
    block_slot = F.shiftright("block", 32) + F.floor(
        F.col("block") % (1 << 32) * num_partitions * _GOLDEN_RATIO
    )
    partition_id = (
        F.when(F.col("shard") == _LAYOUT, block_slot).otherwise(F.col("shard"))
        % num_partitions
    ).cast("int")
    requests = requests.withColumn("task", partition_id)
    can_split = table.is_stored or remaining_spans
    partitioned = (
        requests.hint("rebalance", "shard", "task")
        if can_split
        else requests.repartitionById(num_partitions, "task")
    )
    partitioned = partitioned.drop("task")
    if remaining_spans:
        forwarded = partitioned.sortWithinPartitions("shard", "block").mapInArrow(
            with_memory_release(forward_requests), _PACKET
        )
        resolved = _resolve_requests(forwarded, table, remaining_spans[1:]).mapInArrow(
            with_memory_release(unbundle_responses), _PACKET
        )
    else:
        resolved = partitioned.sortWithinPartitions("shard").mapInArrow(
            with_memory_release(serve_requests), _PACKET
        )
    return resolved.repartitionById(
        num_partitions, (block_slot % num_partitions).cast("int")
    ).sortWithinPartitions("block", "shard")


def _assign_block_ids(tables: Iterable[pa.Table]) -> Iterator[tuple[int, pa.Table]]:
    return enumerate(tables, TaskContext.get().partitionId() << 32)


def _build_request_packets(
    block: int, rows: bytes, layout: bytes, requests: dict[int, bytes]
) -> pa.RecordBatch:
    """Build a block's packets: one per request, plus a self-addressed one with its layout and passthrough ``rows``."""
    packets = requests | {_LAYOUT: join_sections([rows, layout])}
    return pa.record_batch(
        {
            "block": [block] * len(packets),
            "shard": list(packets),
            "payload": list(packets.values()),
        }
    )


def _collect_responses(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bytes, list[bytes]]]:
    """Yield each block's passthrough rows, layout and responses."""
    for _, packets in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("block")
    ):
        header, *responses = (packet["payload"] for packet in packets)
        rows, layout = split_sections(header)
        yield pa.ipc.open_stream(
            pa.py_buffer(rows)
        ).read_next_batch(), layout, responses


def _serialize_batch(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()
