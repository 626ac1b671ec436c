"""Exact substring deduplication: find and remove every long substring that occurs more than once in a corpus.

This avoids building a corpus-wide suffix array. Its intervals of depth ``min_length`` are independent
of each other, so the work is partitioned by anchor (see :mod:`millrace.llm.anchors`):

1. Split texts into segments. A segment with a unique anchor cannot repeat, so it is filtered out
   early, while it is still only a position and a hash.
2. Deduplicate and count the segments, then fetch the bytes of each distinct one. Even a passage
   that appears in a third of all documents is a single row from here on.
3. Build a suffix array over each anchor's segments and read the maximal repeats from its interval tree.
4. Repartition skewed anchors (too many distinct segments, as at the edges of such a passage) using
   full windows as anchors, which leaves one string per anchor.
5. Join the results back to every occurrence of their segment.

Texts are UTF-8 bytes, and a repeat never crosses documents. A duplicate row repeats its entire text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from millrace.llm.anchors import find_segments
from millrace.llm.arrays import lengths_to_offsets, concat_ranges
from millrace.llm.frames import (
    Columns,
    add_text_columns,
    join_on_row_key,
    to_binary_array,
    get_bytes_and_offsets,
    skew_join_aggregate,
    map_batches,
    row_key,
    split_batches,
    slice_by_size,
    materialize,
    text,
    get_column_type,
    temp_column_name,
)
from millrace.llm.suffix_array import Repeats, find_maximal_repeats
from millrace.session import staged

MIN_LENGTH = 200
SEGMENTS_PER_ANCHOR = 512
SUFFIX_ARRAY_BYTES = 1 << 17


def _compute_digests(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    content = data.tobytes()
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    return np.array(
        [xxh3_64_intdigest(content[start:stop]) for start, stop in spans], np.uint64
    ).view(np.int64)


def _occurrence_spans(data: np.ndarray, repeats: Repeats) -> tuple[np.ndarray, ...]:
    repeat_idx, start = repeats.occurrences()
    labels = _compute_digests(data, repeats.suffixes[repeats.first], repeats.depth)
    return start, start + repeats.depth[repeat_idx], labels[repeat_idx]


def _covered_spans(_: np.ndarray, repeats: Repeats) -> tuple[np.ndarray, ...]:
    start, stop = repeats.covered()
    return start, stop, np.zeros_like(start)


def _assign_chain_ids(spans: DataFrame, keys: list[str], min_overlap: int) -> DataFrame:
    """Add a ``chain`` id shared by consecutive spans with the same keys that overlap by at least ``min_overlap``."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_chain_start = coalesce(col("start") + min_overlap > prev_max_stop, lit(True))
    return spans.withColumn(
        "chain",
        count_if(is_chain_start).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    chains = _assign_chain_ids(spans, ["key"], 0).groupBy("key", "chain", "label")
    return chains.agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop(
        "chain"
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """The distributed repeat search described in the module docstring.

    ``by_windows`` is a SQL aggregate over an anchor's distinct segments that decides whether to
    repartition it. ``report`` converts a suffix array's repeats to span starts, stops and labels,
    and ``condense`` reduces a text's spans before they are joined back to all its occurrences.
    """

    min_length: int
    by_windows: str
    report: Callable[[np.ndarray, Repeats], tuple[np.ndarray, ...]]
    condense: Callable[[DataFrame], DataFrame]

    def in_documents(self, documents: DataFrame) -> DataFrame:
        """Return the ``key``, ``start``, ``stop`` and ``label`` of every reported span in the documents."""
        texts = documents.select(
            row_key().alias("key"), text().cast("binary").alias("text")
        )
        return self._in_texts(
            texts.withColumn("copies", lit(1)), (self.min_length + 1) // 2
        )

    def _in_texts(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        occurrences = self._places_of_shared_anchors(texts, anchor_length)
        segments = materialize(self._distinct_stretches(occurrences, texts))
        needs_repartition = col("by_windows")
        if (
            anchor_length == self.min_length
            or segments.filter(needs_repartition).isEmpty()
        ):
            segment_spans = self._scan(segments)
        else:
            window_spans = self._in_texts(
                segments.filter(needs_repartition).drop(needs_repartition),
                self.min_length,
            )
            segment_spans = self._scan(segments.filter(~needs_repartition)).unionByName(
                window_spans
            )
        segment_spans = segment_spans.select(
            "key.anchor", "key.digest", "start", "stop", "label"
        )
        absolute_bounds = {
            name: col("origin") + col(name) for name in ("start", "stop")
        }
        spans = occurrences.join(segment_spans, ["anchor", "digest"]).withColumns(
            absolute_bounds
        )
        return self.condense(spans.select("key", "start", "stop", "label"))

    def _places_of_shared_anchors(
        self, texts: DataFrame, anchor_length: int
    ) -> DataFrame:
        def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in split_batches(batches):
                data, offsets = get_bytes_and_offsets(batch["text"])
                row_idx, start, length, anchor, periodic = find_segments(
                    data, offsets, self.min_length, anchor_length
                )
                key = batch["key"].take(row_idx)
                copies = batch["copies"].take(row_idx)
                digest = _compute_digests(data, start, length)
                yield key, copies, start - offsets[row_idx], length, anchor.view(
                    np.int64
                ), digest, periodic

        ddl = "copies long, origin long, length int, anchor long, digest long, periodic boolean"
        with staged(
            map_batches(
                texts, locate_segments, f"key {get_column_type(texts, 'key')}, {ddl}"
            )
        ) as occurrences:
            counts = occurrences.groupBy("anchor").agg(
                F.sum(col("copies") + col("periodic").cast("int")).alias("uses")
            )
            return materialize(
                skew_join_aggregate(
                    occurrences, counts.filter("uses > 1"), "anchor"
                ).drop("uses")
            )

    def _distinct_stretches(
        self, occurrences: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return one text row per distinct segment, with its ``copies`` and its anchor's ``by_windows`` flag."""
        distinct_segments = occurrences.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"),
            bool_or("periodic").alias("periodic"),
            F.min(struct("key", "origin", "length")).alias("place"),
        )
        anchor_flags = distinct_segments.groupBy("anchor").agg(
            expr(self.by_windows).alias("by_windows")
        )
        segment_key = struct("anchor", "digest").alias("key")
        request = struct(
            segment_key, "copies", "by_windows", "place.origin", "place.length"
        )
        by_text = skew_join_aggregate(
            distinct_segments, anchor_flags, "anchor"
        ).groupBy("place.key")
        requests = by_text.agg(collect_list(request).alias("requests"))

        def fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                data, offsets = get_bytes_and_offsets(batch["text"])
                key, copies, by_windows, origin, length = (
                    batch["requests"].flatten().flatten()
                )
                start = (
                    np.repeat(offsets[:-1], pc.list_value_length(batch["requests"]))
                    + origin.to_numpy()
                )
                length = length.to_numpy()
                for rows in slice_by_size(length):
                    content = to_binary_array(
                        data[concat_ranges(start[rows], length[rows])],
                        lengths_to_offsets(length[rows]),
                    )
                    yield key[rows], content, copies[rows], by_windows[rows]

        sources = (
            texts.select("key", "text").join(requests, "key").dropDuplicates(["key"])
        )
        ddl = "key struct<anchor: long, digest: long>, text binary, copies long, by_windows boolean"
        return map_batches(sources, fetch_segments, ddl)

    def _scan(self, segments: DataFrame) -> DataFrame:
        """Build suffix arrays over blocks of complete anchor groups and report their repeats per segment."""

        def find_repeat_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for block in slice_by_size(
                    batch["bytes"].to_numpy(), SUFFIX_ARRAY_BYTES
                ):
                    key, content, copies = batch["stretches"][block].flatten().flatten()
                    data, offsets = get_bytes_and_offsets(content)
                    repeats = find_maximal_repeats(
                        data, offsets, copies.to_numpy(), self.min_length
                    )
                    start, stop, label = self.report(data, repeats)
                    segment_idx = np.searchsorted(offsets, start, "right") - 1
                    yield key.take(segment_idx), start - offsets[
                        segment_idx
                    ], stop - offsets[segment_idx], label

        anchors = segments.groupBy("key.anchor").agg(
            collect_list(struct("key", "text", "copies")).alias("stretches"),
            F.sum(F.length("text")).alias("bytes"),
        )
        return map_batches(
            anchors,
            find_repeat_spans,
            f"key {get_column_type(segments, 'key')}, start long, stop long, label long",
        )


def find_repeat_groups(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    stretches_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return one row per repeat occurrence: ``repeat_id``, ``n_occurrences``, ``doc_id``, ``start`` and ``length``.

    A group lists every byte offset at which its substring occurs, and together the groups cover
    exactly the repeated bytes. Long passages are scanned segment by segment, so groups that
    continue each other at every occurrence are merged. A passage is returned as one maximal
    group unless part of it has additional occurrences; it may then be split around that part.
    Periodic text, whose occurrences overlap across segments, is searched using full windows as
    anchors. Rows with the same id and text count as one occurrence.
    """
    by_windows = f"count(*) > {stretches_per_anchor} OR bool_or(periodic)"
    search = _RepeatSearch(
        min_length, by_windows, _occurrence_spans, DataFrame.distinct
    )
    spans = materialize(search.in_documents(documents))
    first_spans = spans.groupBy("label").agg(
        F.min(struct("key", "start", "stop")).alias("first")
    )
    shifted = skew_join_aggregate(spans, first_spans, "label").withColumn(
        "shift", col("start") - col("first.start")
    )
    # Groups can be merged only if they have the same documents and offsets relative to their first occurrence.
    groups = shifted.groupBy("label", "first.key", "first.start", "first.stop").agg(
        bit_xor(xxhash64("key", "shift")).alias("layout"),
        count("*").alias("n_occurrences"),
    )
    merge_keys = ["key", "layout", "n_occurrences"]
    chains = _assign_chain_ids(groups, merge_keys, min_length - 1).groupBy(
        *merge_keys, "chain"
    )
    merged_groups = chains.agg(
        min_by("label", struct("start", "stop")).alias("label"),
        (F.max("stop") - F.min("start")).alias("length"),
    )
    occurrences = spans.join(
        merged_groups.select("label", "n_occurrences", "length"), "label"
    )
    return occurrences.select(
        col("label").alias("repeat_id"),
        "n_occurrences",
        "key.doc_id",
        "start",
        "length",
    )


def _with_repeated_spans(
    documents: DataFrame, output_col: str, min_length: int, stretches_per_anchor: int
) -> DataFrame:
    """Add a sorted array of each document's maximal repeated byte ranges, or null if it has none."""
    by_windows = f"count(*) > {stretches_per_anchor}"
    spans = _RepeatSearch(
        min_length, by_windows, _covered_spans, _merge_overlapping_spans
    ).in_documents(documents)
    sorted_spans = sort_array(collect_list(struct("start", "stop")))
    return join_on_row_key(
        documents, materialize(spans.groupBy("key").agg(sorted_spans.alias(output_col)))
    )


def _extract_unrepeated_parts(
    texts: pa.Array, spans: pa.Array
) -> Iterator[list[bytes]]:
    for content, removed_spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
    ):
        bounds = [
            0,
            *(
                bound
                for span in removed_spans or ()
                for bound in (span["start"], span["stop"])
            ),
            len(content),
        ]
        yield [content[start:stop] for start, stop in batched(bounds, 2)]


def add_unrepeated_bytes(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    stretches_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte inside a ``min_length``-byte window that also occurs elsewhere, even in the same text.

    All occurrences are removed. Adds the maximal ``removed_spans`` as half-open byte ranges, and the
    remaining ``kept_bytes``. Both are empty for a null text.
    """
    with_spans = _with_repeated_spans(
        documents, "removed_spans", min_length, stretches_per_anchor
    )
    with_spans = with_spans.withColumn(
        "removed_spans", coalesce("removed_spans", array())
    )

    def concat_parts(texts: pa.Array, spans: pa.Array) -> Columns:
        return [[b"".join(parts) for parts in _extract_unrepeated_parts(texts, spans)]]

    return add_text_columns(
        with_spans, concat_parts, "kept_bytes binary", col("removed_spans")
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    stretches_per_anchor: int = SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Replace each document's ``text`` with the content retained by :func:`add_unrepeated_bytes`.

    A multi-byte character split by a span boundary is removed entirely. Documents emptied by the
    removal are dropped; documents without repeats are unchanged, even if their text is null or empty.
    """
    spans_col = temp_column_name()
    deduped_col = temp_column_name()
    with_spans = _with_repeated_spans(
        documents, spans_col, min_length, stretches_per_anchor
    )

    def decode_parts(texts: pa.Array, spans: pa.Array) -> Columns:
        return [
            [
                "".join(part.decode(errors="ignore") for part in parts)
                for parts in _extract_unrepeated_parts(texts, spans)
            ]
        ]

    has_no_repeats = col(spans_col).isNull()
    remaining_text = when(has_no_repeats, array("text")).when(
        col(deduped_col) != "", array(deduped_col)
    )
    deduped = add_text_columns(
        with_spans, decode_parts, f"{deduped_col} string", col(spans_col)
    )
    # A filter instead of `explode` would be pushed below the projection and process every text twice.
    return deduped.withColumn("text", explode(remaining_text)).drop(
        spans_col, deduped_col
    )
