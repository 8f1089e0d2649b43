"""Word shingle sets and compact sketches for similarity search."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from skygauge.llm import arrays
from skygauge.llm.words import LOWER_CASE, Words

PARITY_BITS = 1024
SKETCH_SCHEMA = "n_shingles bigint, digest struct<a bigint, b bigint>, halves array<bigint>, parity binary"


@dataclass(frozen=True)
class Banding:
    """Tensored LSH banding: each pair of the ``n_halves`` half keys forms one hash table's key.

    The defaults give 190 tables of 6 minhashes from 60 minhashes; standard banding needs 1,140.
    """

    n_halves: int = 20
    hashes_per_half: int = 3

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity do not collide in any table."""
        p_match = similarity**self.hashes_per_half
        n = self.n_halves
        return (1 - p_match) ** n + n * p_match * (1 - p_match) ** (n - 1)

    def halves(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a row of half keys for each non-empty set, given the offsets in ``starts``."""
        multipliers = (
            arrays.mix64(np.arange(1, self.n_halves * self.hashes_per_half + 1)) | 1
        )
        half_keys = np.zeros((self.n_halves, len(starts)), np.uint64)
        permuted = np.empty_like(shingles)
        for i, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
            half_keys[i % self.n_halves] = arrays.combine_hashes(
                half_keys[i % self.n_halves], minhashes
            )
        return half_keys.T


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles as a ragged array."""
    words = Words(texts, LOWER_CASE)
    hashes, window_starts = words.windows(width)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_texts = [
        words.data[words.bounds[row] : words.bounds[row + 1]].tobytes()
        for row in short_rows
    ]
    short_hashes = [
        xxhash.xxh3_64_intdigest(b" ".join(text.split())) for text in short_texts
    ]
    insert_positions = np.searchsorted(window_starts, words.offsets[short_rows])
    hashes = np.insert(hashes, insert_positions, np.array(short_hashes, np.uint64))
    shingle_rows = np.insert(words.rows[window_starts], insert_positions, short_rows)

    row_numbers = np.arange(len(texts) + 1)
    for start, end in pairwise(np.searchsorted(shingle_rows, row_numbers).tolist()):
        hashes[start:end].sort()
    distinct_mask = arrays.group_start_mask(shingle_rows, hashes)
    return hashes[distinct_mask], np.searchsorted(
        shingle_rows[distinct_mask], row_numbers
    )


def shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    shingles, offsets = shingle_sets(texts, width)
    return arrays.to_lists(shingles.view(np.int64), offsets)


def sketch(texts: pa.Array, width: int, banding: Banding) -> pa.StructArray:
    """Compute each shingle set's size, 128-bit digest, half keys and parity bits.

    Every shingle flips one parity bit, so the Hamming distance between two sets' parity bits is a
    lower bound on the size of their symmetric difference.
    """
    shingles, offsets = shingle_sets(texts, width)
    sizes = np.diff(offsets)
    nonempty_rows = np.flatnonzero(sizes)
    half_keys = np.zeros((len(texts), banding.n_halves), np.uint64)
    digest = np.zeros((2, len(texts)), np.uint64)
    parity = np.zeros((len(texts), PARITY_BITS // 64), np.uint64)
    half_keys[nonempty_rows] = banding.halves(shingles, offsets[nonempty_rows])
    for sums, terms in zip(digest, (shingles, arrays.mix64(shingles))):
        sums[nonempty_rows] = np.add.reduceat(terms, offsets[nonempty_rows])
    parity_indices = arrays.offsets_to_row_indices(offsets) * parity.shape[
        1
    ] + arrays.hash_to_bucket(shingles, parity.shape[1])
    np.bitwise_xor.at(parity.ravel(), parity_indices, np.uint64(1) << (shingles & 63))

    row_numbers = np.arange(len(texts) + 1)
    return arrays.to_struct(
        n_shingles=sizes,
        digest=arrays.to_struct(a=digest[0].view(np.int64), b=digest[1].view(np.int64)),
        halves=arrays.to_lists(
            half_keys.ravel().view(np.int64), row_numbers * banding.n_halves
        ),
        parity=arrays.to_binary(
            parity.ravel().view(np.uint8), row_numbers * PARITY_BITS // 8
        ),
    )


def similarities(texts: pa.Array, others: pa.Array, width: int) -> pa.Array:
    """Compute the row-wise Jaccard similarity of ``texts`` and ``others`` on full shingle sets."""
    ragged_arrays = (shingle_sets(side, width) for side in (texts, others))
    sets = [np.split(shingles, offsets[1:-1]) for shingles, offsets in ragged_arrays]
    intersection_sizes = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sets)]
    )
    total_sizes = np.array([len(a) + len(b) for a, b in zip(*sets)])
    return pa.array(
        intersection_sizes / np.maximum(total_sizes - intersection_sizes, 1)
    )
