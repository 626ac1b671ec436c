"""An n-gram language model whose counts are stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Every
n-gram in the training texts is counted, without pruning. Each shard of the filter is counted and
built by one task, and the number of shards grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, octet_length, pmod, xxhash64

from millrace.functions.numbers import total
from millrace.llm.arrays import (
    combine_hashes,
    count_unique,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from millrace.llm.bloom import (
    BITS_PER_ENTRY,
    LogFrequencyFilter,
    build_shard,
    expected_count,
    assign_shards,
)
from millrace.llm.frames import (
    Columns,
    add_text_columns,
    arrow_schema,
    to_record_batch,
    join_on_row_key,
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
    row_key,
    split_batches,
    materialize,
    text,
    get_column_type,
)
from millrace.llm.words import WHITESPACE_TABLE, Words

NGRAM_ORDER = 2
TEXT_BYTES_PER_SHARD = 1 << 22
TEXT_BYTES_PER_BUCKET = 1 << 21
# Per-row overhead added to the text size, so that a bucket of empty texts is also bounded.
BUCKET_ROW_OVERHEAD_BYTES = 64
KEYS_PER_BATCH = 1 << 20
MAX_BROADCAST_BYTES = 1 << 28
SCORE_SCHEMA = "n_tokens long, score double"
END_TOKEN_HASH = mix64(np.zeros(1, np.uint64))[0]


@dataclass(frozen=True)
class Smoothing:
    """Witten-Bell interpolation settings. A context's backoff weight is the number of distinct tokens that follow it.

    For the empty context, the weight is the vocabulary size and applies to a uniform distribution
    over ``unseen_ratio`` times as many tokens. For a context seen ``c`` times, it is estimated with
    Heaps' law as ``floor + scale * c ** exponent``, so the filter only needs to store counts.
    """

    floor: float = 100.0
    scale: float = 10.0
    exponent: float = 0.75
    unseen_ratio: float = 10.0


class _Tokens:
    """A tokenized batch of texts. Each text is prefixed with an unscored end token as context."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.split(texts, WHITESPACE_TABLE)
        self.n_tokens = words.counts + 1
        self.owner = parent_indices(words.counts + 2)
        self.place = concat_ranges(0, words.counts + 2)
        self.hashes = np.insert(
            words.hashes, np.repeat(words.offsets, 2)[1:-1], END_TOKEN_HASH
        )

    def grams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-gram end positions and hashes for n from 1 to ``order``. Only unigram hashes are even."""
        keys = self.hashes
        for n in range(1, order + 1):
            keys = combine_hashes(np.roll(keys, 1), self.hashes) if n > 1 else keys
            ends = np.flatnonzero(self.place >= n - 1)
            yield ends, keys[ends] << 1 | (n > 1)

    def distinct_grams(self, order: int) -> np.ndarray:
        """Return the sorted distinct hashes from :meth:`grams`."""
        return count_unique(np.concatenate([keys for _, keys in self.grams(order)]))[0]


@dataclass(frozen=True)
class _Scorer:
    order: int
    train_tokens: int
    distinct_tokens: int
    smoothing: Smoothing

    def __call__(
        self, tokens: _Tokens, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> Columns:
        smoothing = self.smoothing
        vocab_size = self.distinct_tokens + 1
        probability = np.full(
            len(tokens.hashes), 1 / (smoothing.unseen_ratio * vocab_size)
        )
        lower_order_counts = np.full(len(tokens.hashes), float(self.train_tokens))
        for context_size, (ends, keys) in enumerate(tokens.grams(self.order)):
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            context_counts = lower_order_counts[ends - 1]
            # An n-gram cannot be more frequent than its prefix or suffix; this cap corrects many filter errors.
            counts = np.minimum(
                expected_count(lookup_levels(unique_keys))[inverse],
                np.minimum(context_counts, lower_order_counts[ends]),
            )
            backoff_weight = (
                smoothing.floor + smoothing.scale * context_counts**smoothing.exponent
                if context_size
                else vocab_size
            )
            probability[ends] = (counts + backoff_weight * probability[ends]) / (
                context_counts + backoff_weight
            )
            lower_order_counts[ends] = counts
        scores = np.bincount(
            tokens.owner,
            np.log10(probability) * (tokens.place > 0),
            len(tokens.n_tokens),
        )
        return tokens.n_tokens, scores


@dataclass(frozen=True)
class BloomLanguageModel:
    """A trained model. ``filter_table`` has one row of ``shard``, ``n_bytes`` and ``bits`` per non-empty shard."""

    filter_table: DataFrame
    shards: int
    order: int
    train_tokens: int
    distinct_tokens: int
    n_bytes: int

    def collect_filter(self) -> LogFrequencyFilter:
        """Collect the entire filter (``n_bytes`` bytes) to the driver."""
        sizes = np.zeros(self.shards, np.int64)
        for shard, size in self.filter_table.select("shard", "n_bytes").collect():
            sizes[shard] = size
        data = np.empty(self.n_bytes, np.uint8)
        offsets = lengths_to_offsets(sizes)
        for shard, bits in self.filter_table.select("shard", "bits").toLocalIterator(
            prefetchPartitions=True
        ):
            data[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, np.uint8)
        return LogFrequencyFilter(data, offsets)


def _estimate_num_partitions(
    texts: DataFrame, partition_bytes: int, row_overhead_bytes: int = 0
) -> int:
    """Return the number of partitions needed for the texts, including per-row overhead. Always at least one."""
    return (
        texts.agg(
            total(octet_length("text").cast("long") + row_overhead_bytes)
        ).first()[0]
        // partition_bytes
        + 1
    )


def _split_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids for the sorted ``keys`` and the offsets that delimit each shard's keys."""
    shard_ids = assign_shards(keys, shards)
    starts = run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(keys))


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[sort_order], starts, dtype=np.int64)


def _partial_counts(
    batches: Iterable[pa.RecordBatch], order: int, shards: int
) -> Iterator[Columns]:
    """Pre-aggregate n-gram counts in chunks, emitting one packed row per shard for each chunk."""

    def count_and_pack(key_arrays: list[np.ndarray]) -> Columns:
        keys, counts = count_unique(np.concatenate(key_arrays))
        shard_ids, offsets = _split_by_shard(keys, shards)
        return (
            shard_ids,
            to_binary_array(keys, offsets),
            to_binary_array(counts.astype(np.uint32), offsets),
        )

    pending = []
    for batch in split_batches(batches):
        tokens = _Tokens(batch["text"])
        pending += [keys[tokens.place[ends] > 0] for ends, keys in tokens.grams(order)]
        if sum(map(len, pending)) >= KEYS_PER_BATCH:
            yield count_and_pack(pending)
            pending = []
    if pending:
        yield count_and_pack(pending)


def _total_counts(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Merge a shard's partial counts incrementally, so frequent n-grams use no more memory than rare ones."""
    partials = []
    for batch in batches:
        partials.append(
            (
                get_bytes_and_offsets(batch["keys"])[0].view(np.uint64),
                get_bytes_and_offsets(batch["counts"])[0].view(np.uint32),
            )
        )
        if sum(len(keys) for keys, _ in partials[1:]) >= KEYS_PER_BATCH:
            partials = [_merge_counts(partials)]
    return _merge_counts(partials)


def train_language_model(
    documents: DataFrame,
    order: int = NGRAM_ORDER,
    bits_per_entry: int = BITS_PER_ENTRY,
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> BloomLanguageModel:
    """Count all n-grams of up to ``order`` tokens and store their quantized counts.

    Duplicate rows are counted each time they occur. An empty corpus gives a uniform distribution over words.
    """

    def build_filter_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _total_counts(batches)
        bits = build_shard(keys, counts, bits_per_entry)
        unigram_counts = counts[keys & 1 == 0]
        totals = {
            "tokens": int(unigram_counts.sum()),
            "distinct_tokens": len(unigram_counts),
            "n_bytes": len(bits),
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": group_key[0].as_py(), "bits": bits, **totals}]
        )

    texts = documents.select(text().alias("text"))
    shards = _estimate_num_partitions(texts, text_bytes_per_shard)
    count_ngrams = partial(_partial_counts, order=order, shards=shards)
    by_shard = map_batches(
        texts, count_ngrams, "shard long, keys binary, counts binary"
    ).groupBy("shard")
    ddl = "shard long, bits binary, tokens long, distinct_tokens long, n_bytes long"
    filter_table = materialize(by_shard.applyInArrow(build_filter_shard, ddl))
    totals = filter_table.agg(
        total("tokens"), total("distinct_tokens"), total("n_bytes")
    ).first()
    return BloomLanguageModel(
        filter_table.select("shard", "n_bytes", "bits"), shards, order, *totals
    )


def add_log_probability(
    documents: DataFrame,
    model: BloomLanguageModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    text_bytes_per_lot: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Add ``n_tokens`` and ``score``, the text's log10 probability. A null text is scored as just the end token.

    A filter of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. A larger one stays
    sharded and is probed by buckets of about ``text_bytes_per_lot`` bytes of text. Both strategies
    produce the same scores, and every duplicate row is scored.
    """
    scorer = _Scorer(model.order, model.train_tokens, model.distinct_tokens, smoothing)
    if model.n_bytes > max_broadcast_bytes:
        return join_on_row_key(
            documents, _score_with_shards(documents, model, scorer, text_bytes_per_lot)
        )
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        model.collect_filter()
    )
    return add_text_columns(
        documents,
        lambda texts: scorer(_Tokens(texts), broadcast_filter.value.levels),
        SCORE_SCHEMA,
    )


def _score_with_shards(
    documents: DataFrame, model: BloomLanguageModel, scorer: _Scorer, bucket_bytes: int
) -> DataFrame:
    """Return each distinct row ``key`` with its ``SCORE_SCHEMA`` columns, using the sharded filter.

    Texts are hashed into buckets (the ``lot`` column). Each bucket deduplicates its n-grams and packs
    them into one request row per shard. Shards are key ranges, so their responses (one byte per
    n-gram) align with the bucket's sorted n-grams, which avoids a join on n-grams.
    """
    order, shards = model.order, model.shards
    texts = documents.select(row_key().alias("key"), text().alias("text"))
    bucket_id = pmod(
        xxhash64("key"),
        lit(_estimate_num_partitions(texts, bucket_bytes, BUCKET_ROW_OVERHEAD_BYTES)),
    )
    bucketed_texts = texts.dropDuplicates(["key"]).withColumn("lot", bucket_id)
    requests_ddl = "shard long, asker long, grams binary"
    scores_ddl = f"key {get_column_type(texts, 'key')}, {SCORE_SCHEMA}"
    requests_schema = arrow_schema(requests_ddl)
    scores_schema = arrow_schema(scores_ddl)

    def build_requests(bucket: pa.Table) -> pa.Table:
        ngrams = _Tokens(bucket["text"].combine_chunks()).distinct_grams(order)
        shard_ids, offsets = _split_by_shard(ngrams, shards)
        columns = (
            shard_ids,
            np.full(len(shard_ids), bucket["lot"][0].as_py()),
            to_binary_array(ngrams, offsets),
        )
        return pa.table(to_record_batch(columns, requests_schema))

    def score_bucket(bucket: pa.Table, bucket_responses: pa.Table) -> pa.Table:
        tokens = _Tokens(bucket["text"].combine_chunks())
        ngrams, (levels, _) = tokens.distinct_grams(order), get_bytes_and_offsets(
            bucket_responses.sort_by("shard")["levels"].combine_chunks()
        )
        scores = scorer(tokens, lambda keys: levels[np.searchsorted(ngrams, keys)])
        return pa.table(
            to_record_batch([bucket["key"].combine_chunks(), *scores], scores_schema)
        )

    requests = bucketed_texts.groupBy("lot").applyInArrow(build_requests, requests_ddl)
    with_filter = requests.unionByName(
        model.filter_table.drop("n_bytes"), allowMissingColumns=True
    )
    sorted_by_shard = with_filter.repartition("shard").sortWithinPartitions(
        "shard", isnull("bits")
    )
    responses = map_batches(
        sorted_by_shard, _probe_shards, "shard long, asker long, levels binary"
    )
    return materialize(
        bucketed_texts.groupBy("lot")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(score_bucket, scores_ddl)
    )


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Look up the requested n-grams in one pass. Each shard's ``bits`` row, if any, must precede its requests."""
    current_shard, bloom = None, None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, stop in pairwise([*run_starts(shard_ids), len(shard_ids)]):
            if shard_ids[start] != current_shard:
                current_shard = shard_ids[start]
                bloom = LogFrequencyFilter.of_shard(batch["bits"][start].as_py() or b"")
            requests = batch[start:stop].drop_columns("bits").drop_null()
            if len(requests):
                data, offsets = get_bytes_and_offsets(requests["grams"])
                ngrams = data.view(np.uint64)
                yield requests["shard"], requests["asker"], to_binary_array(
                    bloom.levels(ngrams), offsets // ngrams.itemsize
                )
