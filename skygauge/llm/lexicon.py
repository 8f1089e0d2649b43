"""Word-level tokenisation cache, so that each distinct word is encoded only once."""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skygauge.llm import arrays


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Return each pair of adjacent bytes as ``byte + 256 * next_byte``."""
    return np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))


def split_into_words(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> pa.ListArray:
    """Split each text into words between the adjacent byte pairs flagged in ``split_mask``."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = arrays.to_binary(data, word_offsets).view(pa.string())
    return arrays.to_lists(words, np.searchsorted(word_offsets, offsets))


class Lexicon(NamedTuple):
    """A mapping from words to their token ids."""

    words: pa.StringArray
    ids: pa.ListArray

    @classmethod
    def empty(cls) -> Self:
        return cls(pa.array([], pa.string()), pa.array([], pa.list_(pa.int32())))

    def extended(self, words: pa.StringArray, ids: pa.ListArray) -> Self:
        parts = zip(self, (words, ids))
        return type(self)(
            *(pa.concat_arrays([old, new.cast(old.type)]) for old, new in parts)
        )

    def encode(
        self, texts: pa.ListArray, encode_new: Callable[[pa.StringArray], pa.ListArray]
    ) -> tuple[pa.ListArray, Self]:
        """Return the token ids of pre-split texts, and the lexicon extended with any new words."""
        words = texts.values.dictionary_encode()
        # Hashing the batch's distinct words is cheaper than hashing the whole lexicon.
        matches = pc.index_in(self.words, words.dictionary)
        lexicon_idx = np.full(len(words.dictionary), -1)
        lexicon_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        new_words = words.dictionary.filter(lexicon_idx < 0)
        lexicon_idx[lexicon_idx < 0] = len(self.words) + np.arange(len(new_words))
        updated = (
            self.extended(new_words, encode_new(new_words)) if len(new_words) else self
        )
        ids = updated.ids.take(lexicon_idx).take(words.indices)
        return arrays.to_lists(ids.values, ids.offsets.take(texts.offsets)), updated
