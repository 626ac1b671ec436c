"""Detect benchmark contamination in a corpus using an Aho-Corasick automaton.

Texts are tokenised into words: A-Z is lower-cased, and non-alphanumeric ASCII characters are
delimiters. The automaton indexes every word n-gram (window) in the benchmark. It is broadcast, so
each document is scanned once with no shuffle. A benchmark too large for a worker's memory is split
across several automata, each requiring its own scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from millrace.functions.numbers import total
from millrace.llm.arrays import merge_spans, parent_indices
from millrace.llm.frames import (
    Columns,
    add_text_columns,
    to_list_array,
    materialize,
    temp_column_name,
)
from millrace.llm.words import ASCII_PUNCTUATION_TABLE, Words

WINDOW_WORDS = 10
# Each byte of benchmark text appears in ten windows, so it uses about 500 bytes of memory on every worker.
BYTES_PER_AUTOMATON = 2 << 20
SPANS_TYPE = "array<struct<start: long, stop: long, first_word: long, n_words: long>>"
OVERLAP_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {SPANS_TYPE}"
)


@dataclass(frozen=True)
class BenchmarkMatcher:
    """An automaton mapping benchmark windows to integer IDs, with each window's word count and item IDs."""

    automaton: ahocorasick.Automaton
    window_words: np.ndarray
    window_items: list[frozenset[str]]

    @classmethod
    def build(
        cls, item_ids: list[str | None], texts: pa.Array, window_size: int
    ) -> BenchmarkMatcher:
        """Index every window of ``window_size`` words. A shorter text with at least one word is a single window."""
        words = Words.split(texts, ASCII_PUNCTUATION_TABLE)
        joined_text, space_offsets = _join_words(words)
        items_by_pattern = defaultdict(set)
        for item_id, (start, stop) in zip(
            item_ids, pairwise(words.offsets), strict=True
        ):
            if size := min(window_size, stop - start):
                for i in range(start, stop - size + 1):
                    items_by_pattern[
                        joined_text[space_offsets[i] : space_offsets[i + size] + 1]
                    ].add(item_id)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window_id, pattern in enumerate(items_by_pattern):
            automaton.add_word(pattern, window_id)
        automaton.make_automaton()
        sizes = np.array(
            [pattern.count(" ") - 1 for pattern in items_by_pattern], np.int64
        )
        return cls(
            automaton,
            sizes,
            [frozenset(ids - {None}) for ids in items_by_pattern.values()],
        )

    def overlap(
        self, texts: pa.Array, prev_item_ids: pa.Array, prev_spans: pa.Array
    ) -> Columns:
        """Compute the ``OVERLAP_SCHEMA`` columns for ``texts``, merging in matches from previous automata."""
        words = Words.split(texts, ASCII_PUNCTUATION_TABLE)
        starts, stops, window_ids = self._occurrences(words)
        item_ids = list(map(set, prev_item_ids.to_pylist()))
        for text_idx, window_id in set(
            zip(words.owner[starts].tolist(), window_ids.tolist())
        ):
            item_ids[text_idx] |= self.window_items[window_id]

        _, _, prev_starts, prev_lengths = (
            field.to_numpy() for field in prev_spans.flatten().flatten()
        )
        prev_starts = (
            prev_starts
            + words.offsets[parent_indices(prev_spans.value_lengths().to_numpy())]
        )
        starts, stops = merge_spans(
            np.append(starts, prev_starts), np.append(stops, prev_starts + prev_lengths)
        )
        fields = [
            *words.characters(starts, stops),
            starts - words.offsets[words.owner[starts]],
            stops - starts,
        ]
        spans = pa.StructArray.from_arrays(
            fields, ["start", "stop", "first_word", "n_words"]
        )
        hit_counts = np.bincount(
            words.owner[starts], stops - starts, len(texts)
        ).astype(np.int64)
        return (
            words.counts,
            hit_counts,
            list(map(sorted, item_ids)),
            to_list_array(spans, np.searchsorted(starts, words.offsets)),
        )

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that contain no benchmark window."""
        words = Words.split(texts, ASCII_PUNCTUATION_TABLE)
        starts, _, _ = self._occurrences(words)
        return np.bincount(words.owner[starts], minlength=len(texts)) == 0

    def _occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive stop index and window ID of each match within a single text."""
        joined_text, space_offsets = _join_words(words)
        matches = self.automaton.iter(joined_text) if self.window_items else ()
        end_offsets, window_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        stops = np.searchsorted(space_offsets, end_offsets)
        starts = stops - self.window_words[window_ids]
        same_text = words.owner[starts] == words.owner[stops - 1]
        return starts[same_text], stops[same_text], window_ids[same_text]


def _join_words(words: Words) -> tuple[str, np.ndarray]:
    """Return the words as a space-delimited string, one character per byte, and the offsets of the spaces."""
    data, offsets = words.joined()
    return " " + data.tobytes().decode("latin-1"), offsets


@dataclass(frozen=True)
class Benchmark:
    """Benchmark ``items`` with an ``item_id`` and ``text_columns``, such as a question and its answer.

    Null texts produce no windows. Items with a null ID still match but are omitted from
    ``item_ids``. Rows with the same ID are treated as one item.
    """

    items: DataFrame
    text_columns: Sequence[str] = ("text",)
    window: int = WINDOW_WORDS
    bytes_per_automaton: int = BYTES_PER_AUTOMATON

    def matchers(self) -> Iterator[BenchmarkMatcher]:
        """Shard the items according to their total size and yield a matcher per shard, collecting one at a time."""
        exploded_text = explode(
            array(*(col(name).cast("string") for name in self.text_columns))
        ).alias("text")
        texts = (
            self.items.select(col("item_id").cast("string"), exploded_text)
            .filter("text != ''")
            .distinct()
        )
        total_bytes = texts.agg(
            total(octet_length(concat_ws("", "item_id", "text")))
        ).first()[0]
        num_shards = total_bytes // self.bytes_per_automaton + 1
        for shard in range(num_shards):
            table = texts.filter(
                pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
            ).toArrow()
            yield BenchmarkMatcher.build(
                table["item_id"].to_pylist(),
                table["text"].combine_chunks(),
                self.window,
            )


def _scan_sequentially(
    scan: Callable[[DataFrame, Broadcast], DataFrame],
    df: DataFrame,
    benchmark: Benchmark,
) -> DataFrame:
    """Apply ``scan`` with each matcher, materialising between scans so no worker holds two automata at once."""
    for i, matcher in enumerate(benchmark.matchers()):
        df = scan(
            materialize(df) if i else df,
            df.sparkSession.sparkContext.broadcast(matcher),
        )
    return df


def add_overlap(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    ``n_words`` is the word count and ``n_hit`` the number of words covered by a matched window.
    ``item_ids`` lists the matched benchmark items, sorted as strings. ``hit_spans`` holds the matched
    passages, both as half-open code point ranges in the original text and as word ranges. A null
    text has no words.
    """

    def scan(df: DataFrame, broadcast_matcher: Broadcast) -> DataFrame:
        prev_matches = col("item_ids"), col("hit_spans")
        return add_text_columns(
            df,
            lambda *columns: broadcast_matcher.value.overlap(*columns),
            OVERLAP_SCHEMA,
            *prev_matches,
        )

    empty_matches = {
        "item_ids": array().cast("array<string>"),
        "hit_spans": array().cast(SPANS_TYPE),
    }
    return _scan_sequentially(scan, documents.withColumns(empty_matches), benchmark)


def drop_contaminated(documents: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop documents containing a benchmark window. Other rows, including null and empty texts, are unchanged."""

    def scan(df: DataFrame, broadcast_matcher: Broadcast) -> DataFrame:
        clean_col = temp_column_name()
        return (
            add_text_columns(
                df,
                lambda texts: [broadcast_matcher.value.is_clean(texts)],
                f"{clean_col} boolean",
            )
            .filter(clean_col)
            .drop(clean_col)
        )

    return _scan_sequentially(scan, documents, benchmark)
