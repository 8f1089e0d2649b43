"""Split a batch of texts into words, represented as byte spans and hashes."""

import string

import numpy as np
import pyarrow as pa

from skygauge.llm.arrays import (
    combine_hashes,
    from_binary,
    lengths_to_offsets,
    pad_texts,
    offsets_to_row_indices,
    ragged_indices,
)

SPACE = ord(" ")


def _build_translation_table(separators: str, lower_case: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


# Translation tables that map separators to spaces. Non-ASCII bytes are left unchanged.
CASE_SENSITIVE = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower_case=True)
LOWER_CASE_NO_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, lower_case=True
)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """Word spans for a batch of texts.

    Word i is ``data[starts[i]:ends[i]]``, and ``offsets`` delimits the words of each text.
    In ``data`` each text is followed by one space, and ``bounds`` holds the texts' byte offsets.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.written, self.bounds = from_binary(pad_texts(texts, after=" "))
        self._buffer = self.written.tobytes().translate(translation_table) + bytes(8)
        self.data = np.frombuffer(self._buffer, np.uint8)[:-8]
        boundaries = np.flatnonzero(np.diff(self.data != SPACE, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)
        self.rows = offsets_to_row_indices(self.offsets)

    def _eight_bytes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data), "<u8", self._buffer, strides=(1,))
        blocks = (
            sliding_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return combine_hashes(remaining_bytes.view(np.uint64), blocks)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes."""
        lengths = self.ends - self.starts
        if stem_bytes:
            lengths = np.minimum(lengths, stem_bytes)
        hashes = self._eight_bytes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        parent_indices, block_indices = ragged_indices(n_tail_blocks)
        word_indices = long_words[parent_indices]
        block_offsets = 8 * (block_indices + 1)
        tail_hashes = self._eight_bytes(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] = combine_hashes(
            hashes[long_words],
            np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]),
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram of ``width`` words within a text."""
        hashes, current_width = self.hashes(), 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            current_width = current_width + step
        start_indices = np.flatnonzero(
            self.rows[: len(hashes)] == self.rows[width - 1 :]
        )
        return hashes[start_indices], start_indices
