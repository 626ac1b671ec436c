"""Split texts into segments so that identical byte windows always fall in segments with the same anchor.

A window's anchor is its minimiser: the minimum hash over its substrings of ``anchor_length`` bytes.
It depends only on the window's content, and adjacent windows usually share it. A segment is a run
of consecutive windows with the same anchor, so every window belongs to exactly one segment.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import split_into_chunks, run_starts
from millrace.llm.suffix_array import window_hashes

# Windows hashed per block, sized so the working arrays fit in the CPU cache regardless of text length.
BLOCK_WINDOWS = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index (``owner``), byte range in the data, and anchor.

    ``periodic`` flags segments whose anchor recurs. These may contain a duplicate window or continue
    a run that was split.
    """

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> Segments:
    """Split each text ``data[offsets[i]:offsets[i + 1]]`` into segments of at most ``2 * window_size`` bytes."""
    num_candidates = window_size - anchor_length + 1
    change_indices, anchors, recurrences = _find_anchor_changes(
        data, window_size, anchor_length
    )
    first_partial_window = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(
        np.concatenate([change_indices, offsets, first_partial_window])
    )
    boundaries = boundaries[run_starts(boundaries)]
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    run_indices, chunk_offsets, window_counts = split_into_chunks(
        np.where(
            boundaries[:-1] < first_partial_window[text_indices], np.diff(boundaries), 0
        ),
        num_candidates,
    )
    starts = boundaries[run_indices] + chunk_offsets
    # Between two identical windows, the anchor must reappear at the end of some window.
    periodic = np.searchsorted(recurrences, starts + window_counts) > np.searchsorted(
        recurrences, starts, "right"
    )
    segment_anchors = anchors[np.searchsorted(change_indices, starts, "right") - 1]
    return Segments(
        text_indices[run_indices],
        starts,
        window_counts + window_size - 1,
        segment_anchors,
        periodic | (chunk_offsets > 0),
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the window indices where the anchor changes, the new anchors, and the windows ending in their anchor."""
    num_candidates = window_size - anchor_length + 1
    block_results = []
    for block_start in range(0, len(data) + 1, BLOCK_WINDOWS):
        base_offset = max(block_start - 1, 0)
        hashes = window_hashes(
            data[base_offset : block_start + BLOCK_WINDOWS + window_size - 1],
            anchor_length,
        )
        min_hashes, width = hashes, 1
        while step := min(width, num_candidates - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        change_indices = run_starts(min_hashes)[block_start - base_offset :]
        block_results.append(
            (
                base_offset + change_indices,
                min_hashes[change_indices],
                base_offset
                + np.flatnonzero(hashes[num_candidates - 1 :] == min_hashes),
            )
        )
    return tuple(map(np.concatenate, zip(*block_results)))
