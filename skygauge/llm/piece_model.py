"""SentencePiece model wrapper used for encoding and decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from skygauge.llm import arrays
from skygauge.llm.lexicon import byte_pairs, split_into_words

SPACE_MARK = "▁"
RANK_STEP = 2**32

_PROBE_TEXT = "  ﬁ\tÁ  b\n\U0010ffff "


def _trace_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the byte-pair encoding (BPE) merges that build a piece, or None if it is unreachable.

    Each merge is packed as its rank times ``RANK_STEP``, plus the position of the removed boundary.
    """
    bounds, merges = list(range(len(piece) + 1)), []
    while len(bounds) > 2:
        pair_bounds = zip(bounds, bounds[1:], bounds[2:])
        candidates = [
            (ranks[piece[start:end]], mid)
            for start, mid, end in pair_bounds
            if piece[start:end] in ranks
        ]
        if not candidates:
            return None
        rank, boundary = min(candidates)
        bounds.remove(boundary)
        merges.append(rank * RANK_STEP + boundary)
    return merges


class PieceModel:
    """A BPE model with byte fallback and no normalisation. Other models raise ``ValueError``."""

    def __init__(self, model_proto: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_proto)
        surfaces, self._ids = [], {}
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._ids[surfaces[-1].decode()] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self.first_byte_id = processor.piece_to_id("<0x00>")
        self.longest_piece = max(map(len, self._ids))

        is_lossless = (
            b"".join(surfaces[i] for i in processor.encode(_PROBE_TEXT))
            == f" {_PROBE_TEXT}".encode()
        )
        has_ranks = all(
            processor.get_score(piece_id).is_integer()
            for piece_id in self._ids.values()
        )
        if not (is_lossless and has_ranks):
            raise ValueError(
                "not a byte-pair model with byte fallback and without normalisation"
            )

        self._is_cut = (np.arange(2**16) >> 14) != 0b10
        for piece in self._ids:
            self._is_cut[byte_pairs(np.frombuffer(piece.encode(), np.uint8))] = False

    def pieces(self) -> pa.Table:
        """Return every ``piece`` that encoding can produce, with its ``id`` and ``merges``."""
        ranks = {
            piece: -int(self._library.get_score(piece_id))
            for piece, piece_id in self._ids.items()
        }
        merges = pa.array(
            [_trace_merges(piece, ranks) for piece in ranks], pa.list_(pa.int64())
        )
        ids = pa.array(self._ids.values(), pa.int32())
        return pa.table({"piece": list(ranks), "id": ids, "merges": merges}).drop_null()

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split texts into words between characters that are never adjacent in any piece."""
        padded = pc.replace_substring(
            arrays.pad_texts(texts, before=" "), SPACE_MARK, " "
        )
        data, offsets = arrays.from_binary(
            pc.if_else(pc.equal(padded, " "), "", padded)
        )
        return split_into_words(data, offsets, self._is_cut[byte_pairs(data)])

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words with the SentencePiece library.

        An out-of-vocabulary sentinel keeps the library's dummy space prefix out of each word's ids.
        """
        sentinel = "\U0010ffff"
        prefix_length = len(self._library.encode(sentinel))
        ids = [
            self._library.encode(sentinel + word)[prefix_length:]
            for word in words.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Convert each list of ids to the concatenated UTF-8 bytes of its pieces."""
        values, offsets = arrays.from_lists(ids)
        in_vocab = (values >= 0) & (values < len(self._surfaces))
        piece_ids = np.where(in_vocab, values, self._library.unk_id()).astype(
            np.int32, copy=False
        )
        data, byte_offsets = arrays.from_binary(self._surfaces.take(piece_ids))
        return arrays.to_binary(data, byte_offsets[offsets])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode ids to UTF-8 bytes, stripping the leading space added during encoding."""
        texts = self.spell(ids)
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)
