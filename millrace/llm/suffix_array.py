"""Find maximal repeats in a block of byte strings with an enhanced suffix array (Abouelhoda et al., 2004).

Suffixes that share a prefix are adjacent in the suffix array, and these longest common prefix (LCP)
intervals form a tree that one stack-based pass traverses. An interval's prefix cannot be extended to
the right; it is a maximal repeat if its occurrences are not all preceded by the same byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.arrays import (
    sliding_uint64,
    merge_spans,
    mix64,
    parent_indices,
    concat_ranges,
)

# Sentinel for a preceding byte that is missing (at the start of a string) or differs between occurrences.
DIVERSE = -1
_ODD_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes by repeatedly doubling the hashed width."""
    width = min(length, 8)
    hashes = mix64(sliding_uint64(data) << 8 * (8 - width))
    while step := min(width, length - width):
        combined = hashes[:-step] * _ODD_FACTOR
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes[: max(len(data) - length + 1, 0)]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the short suffixes ``data[start:stop]`` and each one's LCP length with the next."""
    lengths = stops - starts
    width = int(lengths.max(initial=0)) + 1
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    # 0xFF never occurs in UTF-8, so it is a safe suffix terminator.
    rows[np.arange(width, dtype=np.int32) >= lengths.astype(np.int32)[:, None]] = 0xFF
    order = np.argsort(rows.view(f"V{width}").ravel(), kind="stable")
    rows, lcp = rows[order], lengths[order]
    mismatches = rows[1:] != rows[:-1]
    mismatches[:, -1] = True
    lcp[:-1] = np.minimum(lcp[:-1], mismatches.argmax(axis=1))
    lcp[-1:] = 0
    return order, lcp


def left_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield ``(depth, first, stop)`` for each maximal repeat.

    ``lcp[i]`` is the common prefix length of the sorted suffixes ``i`` and ``i + 1`` (0 for the last),
    and ``left_bytes[i]`` is the byte preceding suffix ``i``.
    """
    stack = [(0, 0, DIVERSE)]
    for rank, (prefix_length, left_byte) in enumerate(zip(lcp, left_bytes)):
        first = rank
        while prefix_length < stack[-1][0]:
            depth, first, top_left_byte = stack.pop()
            left_byte = left_byte if left_byte == top_left_byte else DIVERSE
            if left_byte == DIVERSE:
                yield depth, first, rank + 1
        depth, top_first, top_left_byte = stack[-1]
        if prefix_length > depth:
            stack.append((prefix_length, first, left_byte))
        elif left_byte != top_left_byte:
            stack[-1] = (depth, top_first, DIVERSE)


@dataclass(frozen=True)
class Repeats:
    """Repeat ``i`` is ``depth[i]`` bytes long and starts at every position in ``suffixes[first[i]:stop[i]]``."""

    suffixes: np.ndarray
    depth: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the repeat index and start position of every occurrence."""
        counts = self.stop - self.first
        return parent_indices(counts), self.suffixes[concat_ranges(self.first, counts)]

    def covered(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and stops of the spans covered by repeats, without enumerating nested occurrences."""
        max_depth = np.zeros(len(self.suffixes), np.int64)
        for depth, first, stop in np.stack([self.depth, self.first, self.stop], 1)[
            ::-1
        ].tolist():
            max_depth[first:stop] = depth
        return merge_spans(self.suffixes, self.suffixes + max_depth)


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, min_length: int
) -> Repeats:
    """Find all maximal repeats of at least ``min_length`` bytes in fragments of UTF-8 text.

    String ``i`` is ``data[offsets[i]:offsets[i + 1]]``, must have at least ``min_length`` bytes and
    represents ``copies[i]`` identical strings. Memory use grows with the length of the longest string.
    """
    # Add each duplicated string to the array twice so that it is reported as a repeat of itself.
    duplicates = offsets[:-1][copies > 1]
    candidates = _find_candidate_suffixes(data, offsets, min_length)
    starts = np.concatenate(
        [
            candidates,
            duplicates,
            np.setdiff1d(duplicates, candidates, assume_unique=True),
        ]
    )
    string_idx = np.searchsorted(offsets, starts, "right") - 1
    order, lcp = sort_suffixes(data, starts, offsets[string_idx + 1])
    lcp[lcp < min_length] = 0
    left_bytes = np.where(
        starts == offsets[string_idx], DIVERSE, data[starts - 1].astype(np.int64)
    )[order]

    # Inside a long repeat, entire subtrees share the same preceding byte. Prune them before the traversal.
    subtree = np.cumsum(np.roll(lcp, 1) == 0)
    is_left_diverse = (lcp > 0) & (
        (left_bytes != np.roll(left_bytes, -1)) | (left_bytes == DIVERSE)
    )
    should_visit = np.isin(subtree, subtree[is_left_diverse])
    intervals = list(
        left_diverse_intervals(
            lcp[should_visit].tolist(), left_bytes[should_visit].tolist()
        )
    )
    return Repeats(
        starts[order][should_visit], *np.array(intervals, np.int64).reshape(-1, 3).T
    )


def _find_candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return starts of suffixes whose first ``min_length`` bytes have a non-unique hash; no others begin a repeat."""
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - min_length + 1)
    hashes = window_hashes(data, min_length)[starts]
    order = np.argsort(hashes)
    matches_next = np.diff(hashes[order]) == 0
    return starts[
        order[np.append(matches_next, False) | np.append(False, matches_next)]
    ]
