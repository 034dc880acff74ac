"""A word trigram language model stored in Elias-Fano tries, trained on a whole corpus without pruning.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per text. Smoothing is
interpolated absolute discounting: each order adds a token's discounted probability to the lower-order estimate
scaled by a backoff weight. Unigrams use add-half smoothing, which reserves probability for unknown tokens.

The model grows with the corpus, so it is split into shards of bounded size and no task loads all of it. A task builds
a shard and writes it to a shared folder; for scoring, Spark routes each trigram to a task that memory-maps its shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.arrays import (
    coalesce_batches,
    factorize,
    join_sections,
    lengths_to_offsets,
    pack,
    row_sums,
    argsort_shards,
    split_sections,
    unpack,
)
from ticketlake.llm.columns import clean_utf8_text
from ticketlake.llm.elias_fano import QuantisedArrays
from ticketlake.llm.execution import (
    releasing_shuffles,
    checkpoint_and_free_shuffles,
    use_small_batches,
)
from ticketlake.llm.lookup import (
    batch_packets_by_shard,
    join_by_position,
    plan_hop_spans,
)
from ticketlake.llm.ngram_shards import TrieShard, WordShard
from ticketlake.llm.storage import mapped, published
from ticketlake.llm.trigrams import (
    END_TOKEN,
    Trigrams,
    count_trigrams,
    deal,
    deserialize_packet,
    assign_shards,
    concat_tables,
    tokenize_texts,
)
from ticketlake.llm.words import count_hashes, word_hashes
from ticketlake.operators.merge import union_all
from ticketlake.session import get_shuffle_partitions
from ticketlake.sources import files

_PACKET_SCHEMA = "shard long, payload binary"
_BLOCK_BYTES = 6 << 20


@dataclass(frozen=True)
class NgramModel:
    """Metadata of a stored model: its location, shard count, training token count and vocabulary size."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int


def fit(
    docs: DataFrame,
    folder: str,
    *,
    discount: float = 0.75,
    shard_tokens: int = 700_000,
    ranked_words: int = 1 << 19,
) -> NgramModel:
    """Count all trigrams in ``text`` and write the model to ``folder``, which must be new or empty.

    Null text is treated as empty, duplicate rows are counted each time, and empty input gives an empty model.
    ``shard_tokens`` controls task memory, at about 200 bytes per token. ``ranked_words`` caps the size of the only
    broadcast; it just determines which words get compact IDs, and all other words are still counted.
    """
    spark = docs.sparkSession
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    if files.list_dir(spark, folder):
        raise FileExistsError(folder)
    use_small_batches(spark)
    texts = docs.select(clean_utf8_text().alias("text"))
    with releasing_shuffles(spark):
        total_tokens = _rank_words(texts, ranked_words, folder)
        num_shards = max(math.ceil(total_tokens / shard_tokens), 1)
        ranks = _broadcast_ranks(spark, folder)
        span = plan_hop_spans(num_shards)[0]

        def count_partition_trigrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in coalesce_batches(batches, _BLOCK_BYTES):
                trigrams, counts = count_trigrams(
                    *tokenize_texts(block["text"], ranks.value)
                )
                yield _packets_to_batch(
                    deal(_groups(trigrams, num_shards, span), trigrams, counts)
                )

        def build_trie_shard(shard: int, packets: Iterable[bytes]) -> pa.RecordBatch:
            words, *counts = TrieShard.build(
                packets, f"{folder}/trie-{shard}", discount, total_tokens
            )
            return _packets_to_batch(
                deal(_groups([words], num_shards, span), [words], *counts)
            )

        def build_word_shard(shard: int, packets: Iterable[bytes]) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "words": [
                        WordShard.build(packets, f"{folder}/words-{shard}", discount)
                    ]
                }
            )

        trigram_counts = _route_to_shards(
            texts.mapInArrow(count_partition_trigrams, _PACKET_SCHEMA),
            num_shards,
            word_columns=3,
        )
        word_counts = _route_to_shards(
            _map_shards(trigram_counts, num_shards, build_trie_shard, _PACKET_SCHEMA),
            num_shards,
            word_columns=1,
        )
        [(vocab_size,)] = (
            _map_shards(word_counts, num_shards, build_word_shard, "words long")
            .agg(F.sum("words"))
            .collect()
        )
    model = NgramModel(folder, num_shards, total_tokens, vocab_size)
    files.write_json_atomic(spark, f"{folder}/model.json", asdict(model))
    return model


def load(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by ``fit``. Raises FileNotFoundError if training did not complete."""
    if (manifest := files.read_json(spark, f"{folder}/model.json")) is None:
        raise FileNotFoundError(f"{folder} holds no finished model")
    return NgramModel(**manifest | {"folder": folder})


def score(docs: DataFrame, model: NgramModel, waves: int = 2) -> DataFrame:
    """Score each row of ``docs``, reading only ``doc_id`` and ``text``. The result has these columns:

    - ``doc_id``, which may be null or duplicated;
    - ``n_tokens``, which is 1 for null or empty text, and ``n_known``, the number of tokens seen in training;
    - ``base_score``: the text's log10 probability under the unigram model;
    - ``score``: its log10 probability under the trigram model.

    Rows are scored in ``waves`` sequential passes. Each wave's shuffle files, about three times the size of its
    Parquet input, are freed before the next wave starts.
    """
    table = _StoredShards(
        model,
        _broadcast_ranks(docs.sparkSession, model.folder),
        plan_hop_spans(model.shards),
    )
    wave_dfs = (
        docs.select("doc_id", "text").filter(F.pmod(F.hash("doc_id"), waves) == wave)
        for wave in range(waves)
    )
    return union_all(
        checkpoint_and_free_shuffles(
            join_by_position(wave_df, clean_utf8_text(), table)
        )
        for wave_df in wave_dfs
    )


def _rank_words(texts: DataFrame, max_words: int, folder: str) -> int:
    """Write the hashes of up to ``max_words`` most frequent words in rank order, and return the total token count."""

    def count_partition_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return count_hashes(
            (word_hashes(batch["text"], lower=True)[0] for batch in batches),
            ["word", "n"],
        )

    counts = checkpoint_and_free_shuffles(
        texts.mapInArrow(count_partition_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # A top-k this large would send most of the vocabulary through one task, so derive a count threshold from a histogram.
    histogram = counts.groupBy(F.floor(8 * F.log2("n"))).agg(
        F.min("n"), F.count("*"), F.sum("n")
    )
    _, bin_min_counts, bin_words, bin_tokens = (
        np.array(sorted(histogram.collect(), reverse=True), np.int64).reshape(-1, 4).T
    )
    min_count = int(
        bin_min_counts[np.cumsum(bin_words) <= max_words].min(
            initial=bin_tokens.sum() + 1
        )
    )
    top_words = (
        counts.filter(F.col("n") >= min_count)
        .toArrow()
        .sort_by([("n", "descending"), ("word", "ascending")])
    )
    with published(f"{folder}/ranks") as stream:
        stream.write(top_words["word"].to_numpy().tobytes())
    return int(bin_tokens.sum()) + texts.count()


def _broadcast_ranks(spark: SparkSession, folder: str) -> Broadcast:
    hashes, indices = np.unique(
        np.frombuffer(mapped(f"{folder}/ranks"), np.uint64), return_index=True
    )
    return spark.sparkContext.broadcast((hashes, indices + 1))


def _packets_to_batch(packets: dict[int, bytes]) -> pa.RecordBatch:
    shards = pa.array(packets, pa.int64())
    payloads = pa.array(packets.values(), pa.binary())
    return pa.record_batch({"shard": shards, "payload": payloads})


def _groups(words: list[np.ndarray], num_shards: int, span: int) -> np.ndarray:
    """Return the shard group of each word or trigram, where a group covers ``span`` consecutive shards."""
    return assign_shards(num_shards, *words[:2]) // span


def _route_to_shards(
    packets: DataFrame, num_shards: int, word_columns: int
) -> DataFrame:
    """Route counts, already partitioned for the first hop of ``plan_hop_spans``, through the remaining hops to their shards."""

    def forward_packets(
        span: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard_batch in batch_packets_by_shard(batches):
            tables = [
                deserialize_packet(payload, word_columns)
                for payload in shard_batch["payload"].to_pylist()
            ]
            columns = concat_tables(tables, len(tables[0]))
            words = columns[:word_columns]
            counts = columns[word_columns:]
            yield _packets_to_batch(
                deal(_groups(words, num_shards, span), words, *counts)
            )

    for span in plan_hop_spans(num_shards)[1:]:
        packets = packets.hint("rebalance", "shard").sortWithinPartitions("shard")
        packets = packets.mapInArrow(partial(forward_packets, span), _PACKET_SCHEMA)
    return packets


def _map_shards(
    packets: DataFrame,
    num_shards: int,
    func: Callable[[int, Iterable[bytes]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each shard's stream of payloads, including shards that have none."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            yield func(shard, (row["payload"] for row in rows if row["payload"]))

    spark = packets.sparkSession
    all_shards = (
        spark.range(num_shards)
        .toDF("shard")
        .unionByName(packets, allowMissingColumns=True)
    )
    partitioned = all_shards.repartitionById(
        min(num_shards, get_shuffle_partitions(spark)), F.col("shard").cast("int")
    )
    return partitioned.sortWithinPartitions("shard").mapInArrow(
        process_partition, schema
    )


@dataclass(frozen=True)
class _StoredShards:
    """Exposes the model as a ``lookup.ShardedTable``. A block requests each distinct trigram and word only once."""

    model: NgramModel
    ranks: Broadcast
    spans: tuple[int, ...]

    columns = "n_tokens long, n_known long, base_score double, score double"
    block_bytes = _BLOCK_BYTES
    is_stored = True

    def ask(self, content: pa.ChunkedArray) -> tuple[bytes, dict[int, bytes]]:
        words, tokens = tokenize_texts(content, self.ranks.value)
        _, requests = self._deal(
            [count_trigrams(words, tokens)[0], [words]], self.spans[0]
        )
        return pack(np.diff(words, prepend=0), tokens.astype(np.uint32)), requests

    def forward(
        self, requests: list[bytes], span: int
    ) -> tuple[bytes, dict[int, bytes]]:
        trie_requests, word_requests = zip(*map(split_sections, requests), strict=True)
        tables, sizes = zip(
            _unpack_requests(trie_requests, 3),
            _unpack_requests(word_requests, 1),
            strict=True,
        )
        groups, next_hop_requests = self._deal(tables, span)
        return (
            join_sections(
                [
                    pack(size, group.astype(np.uint32))
                    for size, group in zip(sizes, groups)
                ]
            ),
            next_hop_requests,
        )

    def hand_back(self, layout: bytes, responses: list[bytes]) -> list[bytes]:
        sections = zip(
            map(unpack, split_sections(layout)),
            zip(*map(split_sections, responses)),
            strict=True,
        )
        repacked = (
            _pack_responses(
                list(map(factorize, _merge_responses(payloads, groups))), sizes
            )
            for (sizes, groups), payloads in sections
        )
        return list(map(join_sections, zip(*repacked, strict=True)))

    def _deal(
        self, tables: Sequence[list[np.ndarray]], span: int
    ) -> tuple[list[np.ndarray], dict[int, bytes]]:
        """Partition a trigram table and a word table. Returns each row's shard group and one combined request per group."""
        groups = [_groups(table, self.model.shards, span) for table in tables]
        partitions = list(map(deal, groups, tables))
        return groups, {
            group: join_sections([packets.get(group, b"") for packets in partitions])
            for group in partitions[0] | partitions[1]
        }

    def open(self, shard: int) -> Callable[[list[bytes]], list[bytes]]:
        trie_shard = TrieShard(f"{self.model.folder}/trie-{shard}")
        word_shard = WordShard(f"{self.model.folder}/words-{shard}")

        def handle_requests(requests: list[bytes]) -> list[bytes]:
            trie_requests, word_requests = zip(
                *map(split_sections, requests), strict=True
            )
            return list(
                map(
                    join_sections,
                    zip(
                        _serve_requests(trie_shard.find, trie_requests, 3),
                        _serve_requests(word_shard.find, word_requests, 1),
                    ),
                )
            )

        return handle_requests

    def assemble(
        self, layout: bytes, responses: list[bytes]
    ) -> Iterator[list[pa.Array]]:
        word_deltas, tokens = unpack(layout)
        model = self.model
        words = np.cumsum(word_deltas)
        tokens = tokens.astype(np.int64)
        trigrams = Trigrams.around(words, tokens)
        trie_responses, word_responses = zip(
            *map(split_sections, responses), strict=True
        )
        trie_values = _merge_responses(
            trie_responses, trigrams.shards(model.shards) // self.spans[0]
        )
        discounted_bigram, bigram_backoff, discounted_trigram = trie_values.take(
            trigrams.of_row, axis=1
        )
        counts, word_backoff = _merge_responses(
            word_responses, _groups([words], model.shards, self.spans[0])
        )

        prev_tokens = np.roll(tokens, 1)
        unigram_prob = (counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
        bigram_prob = (
            discounted_bigram * (model.tokens / np.maximum(counts, 1))[prev_tokens]
            + word_backoff[prev_tokens] * unigram_prob[tokens]
        )
        # Shift by one: the trigram ending at a token is the one centred on the previous token.
        trigram_prob = (
            np.roll(discounted_trigram, 1) + np.roll(bigram_backoff, 1) * bigram_prob
        )
        probability = np.minimum(
            np.where(prev_tokens == END_TOKEN, bigram_prob, trigram_prob), 1
        )
        offsets = np.append(0, np.flatnonzero(tokens == END_TOKEN) + 1)
        per_token = (
            (counts > 0)[tokens],
            np.log10(unigram_prob)[tokens],
            np.log10(probability),
        )
        yield [
            pa.array(np.diff(offsets)),
            *(pa.array(row_sums(values, offsets)) for values in per_token),
        ]


def _unpack_requests(
    requests: Iterable[np.ndarray], num_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Deserialise the requests into one table, and return it with each request's row count."""
    tables = [
        (
            deserialize_packet(request, num_columns)
            if len(request)
            else concat_tables([], num_columns)
        )
        for request in requests
    ]
    return concat_tables(tables, num_columns), np.array(
        [len(table[0]) for table in tables]
    )


def _serve_requests(
    lookup_fn: Callable[..., list[QuantisedArrays]],
    requests: Iterable[np.ndarray],
    num_columns: int,
) -> Iterator[bytes]:
    """Serve multiple requests with a single batched lookup."""
    table, sizes = _unpack_requests(requests, num_columns)
    return _pack_responses(lookup_fn(*table), sizes)


def _pack_responses(
    columns: list[QuantisedArrays], sizes: np.ndarray
) -> Iterator[bytes]:
    """Split rows into responses of the given sizes, each dictionary-encoded with only the values it uses."""
    for start, stop in pairwise(lengths_to_offsets(sizes)):
        arrays = []
        for values, codes in columns:
            is_used = np.bincount(codes[start:stop], minlength=len(values)) > 0
            code_map = (np.cumsum(is_used) - 1).astype(
                np.min_scalar_type(is_used.sum())
            )
            arrays += [values[is_used], code_map.take(codes[start:stop])]
        yield pack(*arrays)


def _merge_responses(
    responses: Iterable[np.ndarray], shard_ids: np.ndarray
) -> np.ndarray:
    """Decode responses, given in shard order, into columns with the row order from before partitioning."""
    tables = (
        [values[codes] for values, codes in zip(arrays[::2], arrays[1::2])]
        for arrays in map(unpack, responses)
    )
    in_shard_order = np.concatenate([np.array(table) for table in tables], axis=1)
    columns = np.empty_like(in_shard_order)
    order = argsort_shards(shard_ids)
    for column, values in zip(columns, in_shard_order, strict=True):
        column[order] = values
    return columns
