"""Length-limited canonical Huffman codes for token ids.

Codes are assigned in order of length, then id, so the lengths alone define them. They are written
most significant bit first, and each sequence is zero-padded to a byte boundary. The bit offset of
every ``BLOCK_IDS``-th id is stored as a checkpoint so that each block can be decoded independently.
"""

import numpy as np
import pyarrow as pa

from skygauge.llm import arrays

BLOCK_IDS = 256
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge.

    Unseen ids get length 0, meaning no code.
    """
    seen = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(seen) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(seen)} ids codes of at most {max_bits} bits"
        )
    seen = seen[np.argsort(counts[seen], kind="stable")]
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[seen], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(seen))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(seen) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = is_leaf[:n_selected].sum()
        lengths[seen[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._bits = int(lengths.max(initial=1))
        coded_ids = np.flatnonzero(lengths)
        sorted_ids = coded_ids[np.argsort(lengths[coded_ids], kind="stable")]
        # The decoding table has one entry for each possible value of the lookahead bits.
        n_entries = 1 << (self._bits - lengths[sorted_ids].astype(np.int64))
        self._table = np.repeat(
            (sorted_ids << 5 | lengths[sorted_ids]).astype(np.int32), n_entries
        )
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[sorted_ids] = arrays.lengths_to_offsets(n_entries)[:-1]
        self._top_aligned <<= 64 - self._bits

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Encode each sequence of a ragged array, returning its bitstream and checkpoints."""
        lengths = self._lengths[ids]
        counts = np.diff(offsets)
        if not lengths.all():
            raise ValueError("an id has no code")
        unpadded = arrays.lengths_to_offsets(lengths)
        byte_offsets = arrays.lengths_to_offsets((np.diff(unpadded[offsets]) + 7) // 8)
        bit_pos = unpadded[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded[offsets[:-1]], counts
        )

        # A code starts in one 32-bit word and may overflow into the next.
        pairs = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        np.add.at(
            pairs,
            bit_pos >> 5,
            self._top_aligned[ids] >> (bit_pos & 31).view(np.uint64),
        )
        words = ((pairs >> 32) | (np.roll(pairs, 1) & 0xFFFFFFFF)).astype(">u4")

        n_blocks = -(-counts // BLOCK_IDS)
        rows, block_idx = arrays.ragged_indices(n_blocks)
        checkpoints = (
            bit_pos[offsets[rows] + block_idx * BLOCK_IDS] - 8 * byte_offsets[rows]
        )
        bits = arrays.to_binary(words.view(np.uint8), byte_offsets)
        return bits, arrays.to_lists(checkpoints, arrays.lengths_to_offsets(n_blocks))

    def decode(
        self, bits: pa.Array, checkpoints: pa.ListArray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode all sequences into a flat array of ids, vectorised across blocks."""
        data, byte_offsets = arrays.from_binary(bits)
        starts, block_offsets = arrays.from_lists(checkpoints)
        rows, block_idx = arrays.ragged_indices(np.diff(block_offsets))
        padded = np.concatenate(
            [data, np.zeros(BLOCK_IDS * MAX_CODE_BITS // 8 + 4, np.uint8)]
        )
        sliding_words = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )

        bit_pos = 8 * byte_offsets[rows] + starts
        entries = np.empty((BLOCK_IDS, len(bit_pos)), np.int32)
        for step_entries in entries:
            lookahead = sliding_words.take(bit_pos >> 3) >> (
                32 - self._bits - (bit_pos & 7)
            )
            self._table.take(
                lookahead & (2**self._bits - 1), out=step_entries, mode="clip"
            )
            bit_pos += step_entries & 31
        is_valid = (
            np.arange(BLOCK_IDS) < (counts[rows] - block_idx * BLOCK_IDS)[:, None]
        )
        return entries.T[is_valid] >> 5
