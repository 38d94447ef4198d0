"""Text shingling, MinHash signatures and LSH band parameters for a similarity threshold."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from decoylens.llm import arrays

Numbers = TypeVar("Numbers")

# Shingles hashed per batch, sized so that the shingles and their hashes fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 1 << 15

# Sets per batch in the all-pairs comparison, which bounds the number of pairs held in memory.
_SET_BATCH_SIZE = 128

# Approximate cost of enumerating one pair of sets, in matrix multiplication steps.
_PAIR_COST = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings for matching texts with shingle Jaccard similarity >= ``threshold``.

    Each band has ``band_rows`` MinHash values. The band count keeps the false negative probability
    for a pair at the threshold under ``miss_rate``. The signature check has the same error bound.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))

    @property
    def minima(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """The minimum number of equal MinHash values in a matching pair, up to the miss rate."""
        binomial_pmf = reduce(
            np.convolve, [[1 - self.threshold, self.threshold]] * self.minima
        )
        return int(np.sum(np.cumsum(binomial_pmf) <= self.miss_rate))

    def links(self, intersection_size: Numbers, size_sum: Numbers) -> Numbers:
        """Check whether Jaccard similarity meets the threshold, using integers to avoid rounding."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return (
            intersection_size * denominator
            >= (size_sum - intersection_size) * numerator
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    data, offsets = arrays.flatten_texts(pc.ascii_lower(texts))
    word_hashes, word_starts = arrays.hash_words(data, offsets)
    ngram_hashes = arrays.hash_ngrams(word_hashes, shingle_words)
    for start, stop in pairwise(np.searchsorted(word_starts, offsets).tolist()):
        if stop - start >= shingle_words:
            shingles = np.sort(ngram_hashes[start : stop - shingle_words + 1])
        else:
            shingles = arrays.hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
        yield shingles[arrays.change_mask(shingles)]


def compute_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature row per set, using ``n_hashes`` multiply-add hash functions."""
    seeds = arrays.mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | 1
    increments = (seeds >> 32).astype(np.uint32)
    shingles = np.concatenate([np.empty(0, np.uint64), *sets]).astype(np.uint32)
    set_ids = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    signatures = np.full((len(sets), n_hashes), 2**32 - 1, np.uint32)
    for batch_start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        set_starts = arrays.run_starts(set_ids[batch])
        hashes = shingles[batch].copy()
        batch_minima = np.empty((n_hashes, len(set_starts)), np.uint32)
        for multiplier, increment, row in zip(multipliers, increments, batch_minima):
            np.multiply(shingles[batch], multiplier, out=hashes)
            hashes += increment
            np.minimum.reduceat(hashes, set_starts, out=row)
        rows = set_ids[batch_start + set_starts]
        signatures[rows] = np.minimum(signatures[rows], batch_minima.T)
    return signatures.view(np.int32)


def band_hashes(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Return one row per signature, with a 64-bit hash of each band's index and MinHash values."""
    bands = signatures.view(np.uint32).reshape(len(signatures), -1, band_rows)
    hashes = arrays.mix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for row in range(band_rows):
        hashes = arrays.mix64(hashes + bands[:, :, row])
    return hashes


def intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the exact intersection sizes between each batch of left sets and all right sets.

    Shingles shared by many pairs are counted by matrix multiplication, and the rest pair by pair
    through an inverted index.
    """
    if not left or not right:
        return
    encoded = pa.array(np.concatenate(left + right)).dictionary_encode()
    vocab_size = len(encoded.dictionary)
    rows, columns = (
        np.repeat(np.arange(len(side)), [*map(len, side)]) for side in (left, right)
    )
    left_shingles, right_shingles = np.split(
        encoded.indices.to_numpy().astype(np.intp), [len(rows)]
    )
    right_counts = np.bincount(right_shingles, minlength=vocab_size)
    pair_counts = np.bincount(left_shingles, minlength=vocab_size) * right_counts
    is_common = pair_counts * _PAIR_COST > len(left) * len(right)
    is_rare = (pair_counts > 0) & ~is_common
    # Shingles that are not common map to column 0, which is dropped from the matrix.
    matrix_cols = np.cumsum(is_common) * is_common

    def build_incidence_matrix(
        set_ids: np.ndarray, shingles: np.ndarray, n_sets: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (n_sets, matrix_cols.max(initial=0) + 1),
            "f4" if vocab_size < 2**24 else "f8",
        )
        matrix[set_ids, matrix_cols[shingles]] = 1
        return matrix[:, 1:]

    right_matrix = build_incidence_matrix(columns, right_shingles, len(right)).T
    rare_indices = np.flatnonzero(is_rare[right_shingles])
    postings = columns[rare_indices[np.argsort(right_shingles[rare_indices])]]
    posting_offsets = arrays.lengths_to_offsets(right_counts * is_rare)
    for start in range(0, len(left), _SET_BATCH_SIZE):
        stop = min(start + _SET_BATCH_SIZE, len(left))
        batch = slice(*np.searchsorted(rows, [start, stop]))
        set_ids, shingles = rows[batch] - start, left_shingles[batch]
        overlaps = (
            build_incidence_matrix(set_ids, shingles, stop - start) @ right_matrix
        ).astype(np.int64)
        set_ids, shingles = set_ids[is_rare[shingles]], shingles[is_rare[shingles]]
        pair_indices = np.repeat(set_ids * len(right), right_counts[shingles])
        pair_indices += postings[
            arrays.concat_ranges(posting_offsets[shingles], right_counts[shingles])
        ]
        overlaps += np.bincount(pair_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
        yield slice(start, stop), overlaps
