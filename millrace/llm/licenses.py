"""Detect license texts and notices anywhere in a document, using the Dice coefficient of word bigrams.

Texts are normalized to lowercase words, so punctuation, comment markers and line breaks are
ignored. A passage is any contiguous span of words. If a passage of ``p`` bigrams shares ``s`` with
a template of ``t`` bigrams, counted as multisets, their coefficient is ``2 s / (p + t)``. Meeting a
threshold ``d`` requires ``t d / (2 - d) <= s <= p <= t (2 - d) / d``. These size bounds prune nearly
all templates for a document, and nearly all passages for a template, before any comparison.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.arrays import count_unique, lookup_sorted, concat_ranges
from millrace.llm.frames import Columns, add_text_columns
from millrace.llm.license_texts import TEMPLATES
from millrace.llm.words import Words

THRESHOLD = 0.85
MAX_TEMPLATE_CHARACTERS = 32 << 20
LICENSE_SCHEMA = """license string, dice double,
    license_matches array<struct<license: string, dice: double, first_word: long, n_words: long>>"""
_PREFILTER_BITS = 20
_EPSILON = 1e-9


class Match(NamedTuple):
    """A passage that matches a template, identified by its word offset and length in the document."""

    license: str
    dice: float
    first_word: int
    n_words: int

    def overlaps(self, other: Match) -> bool:
        """Return whether the two word ranges overlap."""
        return (
            self.first_word < other.first_word + other.n_words
            and other.first_word < self.first_word + self.n_words
        )


class TemplateIndex:
    """An inverted index from each bigram to the templates that contain it, with occurrence counts."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        words = Words.normalised(pa.array([text for _, text in templates], pa.string()))
        positions, hashes = words.grams(2)
        self.names = [name for name, _ in templates]
        self.threshold = threshold
        self.sizes = np.maximum(words.counts - 1, 0)
        self.least_shared = np.ceil(
            self.sizes * threshold / (2 - threshold) - _EPSILON
        ).clip(min=1)
        self.bigrams, bigram_ids = np.unique(hashes, return_inverse=True)
        postings, self.posted_count = count_unique(
            bigram_ids << 32 | words.owner[positions]
        )
        self.posted_template = postings & 0xFFFFFFFF
        self.posting_offsets = np.searchsorted(
            postings >> 32, np.arange(len(self.bigrams) + 1)
        )
        self.screen = np.zeros(1 << _PREFILTER_BITS, bool)
        self.screen[self.bigrams >> 64 - _PREFILTER_BITS] = True

    def scan(self, texts: pa.Array) -> Columns:
        """Return the ``LICENSE_SCHEMA`` columns for a batch of texts."""
        words = Words.normalised(texts)
        positions, hashes = words.grams(2)
        passes_prefilter = self.screen[hashes >> 64 - _PREFILTER_BITS]
        positions, bigram_ids = positions[passes_prefilter], lookup_sorted(
            self.bigrams, hashes[passes_prefilter]
        )
        positions, bigram_ids = positions[bigram_ids >= 0], bigram_ids[bigram_ids >= 0]
        matches_per_text = [
            (
                self._matches(
                    positions[start:stop] - text_offset, bigram_ids[start:stop]
                )
                if stop > start
                else []
            )
            for text_offset, (start, stop) in zip(
                words.offsets,
                pairwise(np.searchsorted(positions, words.offsets).tolist()),
            )
        ]
        best_matches = [
            matches[0] if matches else (None, 0.0) for matches in matches_per_text
        ]
        return (
            [match[0] for match in best_matches],
            [match[1] for match in best_matches],
            matches_per_text,
        )

    def _matches(self, positions: np.ndarray, bigram_ids: np.ndarray) -> list[Match]:
        """Return a text's non-overlapping matches, best first, given its indexed bigrams and their positions."""
        unique_ids, counts = count_unique(bigram_ids)
        posting_lengths = (
            self.posting_offsets[unique_ids + 1] - self.posting_offsets[unique_ids]
        )
        postings = concat_ranges(self.posting_offsets[unique_ids], posting_lengths)
        posting_bigrams = np.repeat(unique_ids, posting_lengths)
        template_ids = self.posted_template[postings]
        template_counts = self.posted_count[postings]
        max_overlap = np.bincount(
            template_ids,
            np.minimum(template_counts, np.repeat(counts, posting_lengths)),
            len(self.names),
        )
        candidates = []
        for template_id in np.flatnonzero(max_overlap >= self.least_shared):
            in_template = template_ids == template_id
            indices = lookup_sorted(posting_bigrams[in_template], bigram_ids)
            overlap, match = self._best_passage(
                template_id,
                positions[indices >= 0],
                indices[indices >= 0],
                template_counts[in_template],
            )
            if match.dice >= self.threshold:
                candidates.append((-overlap * match.dice, match))
        matches = []
        for _, match in sorted(candidates):
            if not any(map(match.overlaps, matches)):
                matches.append(match)
        return matches

    def _best_passage(
        self,
        template_id: int,
        positions: np.ndarray,
        bigram_ids: np.ndarray,
        template_counts: np.ndarray,
    ) -> tuple[int, Match]:
        """Return the shared bigram count and match for the first passage with the highest coefficient.

        The best passage always starts and ends with a template bigram.
        """
        template_size = self.sizes[template_id]
        name = self.names[template_id]
        max_length = math.floor(
            template_size * (2 - self.threshold) / self.threshold + _EPSILON
        )
        window_ends = np.searchsorted(positions, positions + max_length)
        # Cap each bigram at its template count: skip an occurrence if the passage starts at or before `excess_cutoff`.
        sort_order = np.argsort(bigram_ids, kind="stable")
        lookback = np.arange(len(sort_order)) - template_counts[bigram_ids[sort_order]]
        excess_cutoff = np.full(len(sort_order), -1)
        repeats = np.flatnonzero(
            (lookback >= 0)
            & (bigram_ids[sort_order[lookback.clip(min=0)]] == bigram_ids[sort_order])
        )
        excess_cutoff[sort_order[repeats]] = sort_order[lookback[repeats]]

        best = 0, Match(name, 0.0, 0, 0)
        for start in np.flatnonzero(
            window_ends - np.arange(len(window_ends)) >= self.least_shared[template_id]
        ):
            overlap = np.cumsum(excess_cutoff[start : window_ends[start]] < start)
            lengths = positions[start : window_ends[start]] - positions[start] + 1
            dice = 2 * overlap / (lengths + template_size)
            if dice[end := dice.argmax()] > best[1].dice:
                best = int(overlap[end]), Match(
                    name, float(dice[end]), int(positions[start]), int(lengths[end]) + 1
                )
                if dice[end] == 1:
                    break
        return best


def add_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add the licenses detected by matching against ``(name, text)`` templates, without a shuffle.

    ``license_matches`` lists each template's best passage if it meets ``threshold``. Matches are ranked
    by Dice coefficient times shared bigram count, with ties broken by name; where they overlap, the
    higher-ranked one is kept. ``license`` and ``dice`` come from the top match. They are null and 0
    when there is no match, including for null and empty texts.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates of more than {MAX_TEMPLATE_CHARACTERS} characters are too large to broadcast"
        )
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, threshold)
    )
    return add_text_columns(
        documents, lambda texts: broadcast_index.value.scan(texts), LICENSE_SCHEMA
    )
