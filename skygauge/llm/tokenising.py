"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skygauge.llm import arrays
from skygauge.llm.lexicon import Lexicon, byte_pairs, split_into_words

MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_TEXT = 500
_BYTES_PER_CALL = 2**16


def _byte_mask(values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(values))


def _byte_pair_mask(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.outer(second, first).ravel()


class TextEncoder:
    """Produces the same ids as ``tokenizers`` does for full texts, without adding special tokens.

    A plain byte-level tokenizer never merges across certain boundaries. In that case, texts are
    split at those boundaries and each distinct word is encoded once, which is several times faster.
    """

    def __init__(self, content: bytes):
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._lexicon = Lexicon.empty()
        vocabulary = self._library.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._n_bytes = np.zeros(self.n_ids, np.int32)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

        is_letter = _byte_mask(string.ascii_letters.encode())
        is_ascii = _byte_mask(range(128))
        is_visible = _byte_mask(range(0x21, 0x7F))
        # Exclude the four UTF-8 lead bytes that can start non-ASCII whitespace.
        starts_visible_char = is_visible | (
            _byte_mask(range(0xC3, 0xF5)) & ~_byte_mask([0xE1, 0xE2, 0xE3])
        )
        self._cut_between = _byte_pair_mask(
            is_letter, is_ascii & ~is_letter
        ) | _byte_pair_mask(is_visible, _byte_mask(b" \t\r\n"))
        self._cut_before = _byte_pair_mask(_byte_mask(b" "), starts_visible_char)

    def _is_plain_byte_level(self) -> bool:
        pre_tokenizer = self._library.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        return self._library.normalizer is None and required.items() <= settings.items()

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.int32()))]
        for chunk_slice in arrays.chunk_slices([texts], _BYTES_PER_CALL):
            chunk = texts[chunk_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._library.encode_batch_fast(chunk, add_special_tokens=False)
            parts.append(
                pa.array([encoding.ids for encoding in encodings], parts[0].type)
            )
        return pa.concat_arrays(parts)

    def _cut_after(self, data: np.ndarray) -> np.ndarray:
        pairs = byte_pairs(data)
        is_word_end = self._cut_between[pairs]
        is_word_end[:-1] |= self._cut_before[pairs[1:]]
        return is_word_end

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating them where boundaries are preserved to cut per-text overhead."""
        data, byte_offsets = arrays.from_binary(words)
        is_break = np.concatenate(
            [[True], ~self._cut_after(data)[byte_offsets[1:-1] - 1], [True]]
        )
        is_break[::_WORDS_PER_TEXT] = True
        ids = self._encode_each(
            arrays.to_binary(data, byte_offsets[is_break]).view(pa.string())
        ).values
        token_starts = arrays.lengths_to_offsets(self._n_bytes[ids])
        if token_starts[-1] != len(data):
            return self._encode_each(words)
        return arrays.to_lists(ids, np.searchsorted(token_starts, byte_offsets))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, byte_offsets = arrays.from_binary(texts)
        content = data.tobytes()
        has_added_token = any(token.encode() in content for token in self._added)
        if has_added_token or not self._is_plain_byte_level():
            return self._encode_each(texts)
        if len(self._lexicon.words) > MAX_CACHED_WORDS:
            self._lexicon = Lexicon(
                *(column[: MAX_CACHED_WORDS // 2] for column in self._lexicon)
            )
        words = split_into_words(data, byte_offsets, self._cut_after(data))
        ids, self._lexicon = self._lexicon.encode(words, self._encode_words)
        return ids
