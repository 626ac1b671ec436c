"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

For each element, hashing generates pseudo-random points ("darts") in the weight-rank plane, with an
average of one per unit area. The darts are the same for all texts. A dart hits a text if it lies
below the text's weight for that element. Each dart maps to one signature coordinate, which stores
the minimum rank of its hits. The probability that two texts match in a coordinate equals their
weighted Jaccard similarity. A signature of length ``k`` needs about ``k ln k`` darts in total,
instead of ``k`` hashes per element.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    combine_hashes,
    count_unique,
    mix64,
    parent_indices,
    lookup_sorted,
    concat_ranges,
)
from millrace.llm.words import Words

NO_DART = np.iinfo(np.uint64).max
_ELEMENT_BITS = 50
_BAND_BITS = 6
# CDF of the Poisson distribution with mean 1, scaled to 53-bit integers.
_POISSON_CDF = np.array(
    [
        int(p * 2**53)
        for p in accumulate(1 / math.e / math.factorial(n) for n in range(16))
    ]
)


@dataclass(frozen=True)
class WeightedSets:
    """A batch of up to 16,384 weighted sets.

    ``key`` is sorted, with the set index in the high bits and the element hash in the low bits.
    """

    count: int
    key: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> WeightedSets:
        """Build sets of normalised word shingles, weighted by ``1 + ln(occurrences)``.

        A text with at least one word but fewer than ``shingle_size`` becomes a single shingle.
        """
        words = Words.normalised(texts)
        shingle_starts, hashes = words.grams(shingle_size)
        short_text_indices = np.flatnonzero(
            (words.counts > 0) & (words.counts < shingle_size)
        )
        word_indices = concat_ranges(
            words.offsets[short_text_indices], words.counts[short_text_indices]
        )
        text_hashes = np.zeros(len(texts), np.uint64)
        np.add.at(
            text_hashes,
            words.owner[word_indices],
            combine_hashes(
                words.hashes[word_indices],
                concat_ranges(0, words.counts[short_text_indices]),
            ),
        )
        set_indices = np.concatenate(
            [words.owner[shingle_starts], short_text_indices]
        ).astype(np.uint64)
        elements = (
            np.concatenate([hashes, text_hashes[short_text_indices]])
            >> 64 - _ELEMENT_BITS
        )
        keys, occurrences = count_unique(set_indices << _ELEMENT_BITS | elements)
        return cls(len(texts), keys, 1 + np.log(occurrences))

    @property
    def owner(self) -> np.ndarray:
        """The index of the set containing each element."""
        return (self.key >> _ELEMENT_BITS).astype(np.int64)

    @property
    def element(self) -> np.ndarray:
        """The hash that identifies each element across sets."""
        return self.key & (1 << _ELEMENT_BITS) - 1

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owner, self.weight, self.count)

    def similarity(self, other: WeightedSets) -> np.ndarray:
        """Return each set's weighted Jaccard similarity to the same-index set in ``other``, or 0 if both are empty."""
        match_indices = lookup_sorted(other.key, self.key)
        is_shared = match_indices >= 0
        intersection = np.bincount(
            self.owner[is_shared],
            np.minimum(self.weight[is_shared], other.weight[match_indices[is_shared]]),
            self.count,
        )
        return intersection / np.maximum(
            self.totals() + other.totals() - intersection, np.finfo(float).tiny
        )


def signatures(sets: WeightedSets, signature_size: int) -> np.ndarray:
    """Compute each set's signature: the minimum dart rank per coordinate, or ``NO_DART`` for an empty set.

    Darts are generated in rank bands that double in height, until a set has a hit in all
    ``signature_size`` coordinates. Each band is divided into unit-area cells, and only cells below
    an element's weight are visited.
    """
    min_ranks = np.full((sets.count, signature_size), NO_DART)
    set_indices = sets.owner
    elements = sets.element
    weights = sets.weight
    band = 0
    while len(set_indices):
        scaled_weights = weights * 2.0**band
        cell_counts = np.ceil(scaled_weights).astype(np.int64)
        element_indices = parent_indices(cell_counts)
        cell_columns = concat_ranges(0, cell_counts)
        cell_hashes = combine_hashes(
            elements[element_indices], cell_columns << _BAND_BITS | band
        )
        dart_counts = np.searchsorted(_POISSON_CDF, (cell_hashes >> 11).view(np.int64))
        cell_indices = parent_indices(dart_counts)
        dart_hashes = combine_hashes(
            cell_hashes[cell_indices], concat_ranges(0, dart_counts)
        )
        hit_indices = np.flatnonzero(
            (dart_hashes >> 32) / 2**32
            < (scaled_weights[element_indices] - cell_columns)[cell_indices]
        )
        dart_hashes = dart_hashes[hit_indices]
        coordinates = (
            (dart_hashes & 0xFFFFFFFF) * np.uint64(signature_size) >> 32
        ).view(np.int64)
        ranks = np.uint64(band << 64 - _BAND_BITS) | mix64(dart_hashes) >> _BAND_BITS
        np.minimum.at(
            min_ranks.ravel(),
            set_indices[element_indices[cell_indices[hit_indices]]] * signature_size
            + coordinates,
            ranks,
        )
        is_incomplete = (min_ranks == NO_DART).any(axis=1)[set_indices]
        set_indices = set_indices[is_incomplete]
        elements = elements[is_incomplete]
        weights = weights[is_incomplete]
        band = band + 1
    return min_ranks


def bucket_keys(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band to a bucket key."""
    bands = signature_matrix.reshape(
        len(signature_matrix), num_bands, signature_matrix.shape[1] // num_bands
    )
    keys = mix64(np.broadcast_to(np.arange(num_bands), bands.shape[:2]))
    for band_row in np.moveaxis(bands, 2, 0):
        keys = combine_hashes(keys, band_row)
    return keys
