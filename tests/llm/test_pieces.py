"""Tests that lattice encoding matches SentencePiece token IDs and round-trips through decoding."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from skygauge.llm.lexicon import Lexicon
from skygauge.llm.piece_model import PieceModel
from skygauge.llm.pieces import (
    decode_pieces,
    encode_pieces,
    load_piece_model,
    segment_words,
)
from skygauge.llm.tables import PIECE_MODEL_FILE, read_tokenizer, tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))


@settings(deadline=None)
@given(text=st.text() | st.text("ab e.\n\r▁é字"))
def test_pieces_do_not_cross_word_boundaries(model, library, text):
    ids, _ = Lexicon.empty().encode(model.split(pa.array([text])), model.encode_words)
    assert ids.to_pylist() == [library.encode(text)]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ").encode()]


def test_best_lattice_path_matches_bpe(spark, model):
    rng = Random(1)
    pieces = model.pieces()["piece"].to_pylist()
    words = {"".join(rng.choices(pieces, k=rng.randint(1, 3))) for _ in range(3000)}
    tie_cases = {
        unit * n for unit in (" ", "a", "-", "ab", "\U0001fae8") for n in range(1, 40)
    }
    words = sorted(words | tie_cases)
    segmented = segment_words(spark.createDataFrame(pa.table({"word": words})), model)
    assert_rows_equal(
        segmented, zip(words, model.encode_words(pa.array(words)).to_pylist())
    )


def test_encodes_and_decodes_edge_case_rows(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        "a ▁mark",
        "  Two  spaces\r\n<s>",
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
    ]
    encoded = encode_pieces(
        with_conflicting_columns(make_corpus(spark, rows), "ids", "word", "_rare"),
        model,
    )
    expected = [
        (
            doc_id,
            library.encode(text or ""),
            text != "a ▁mark",
            (text or "").replace("▁", " "),
        )
        for doc_id, text in rows
    ]
    decoded = decode_pieces(encoded, model).filter("_rare = 'mine'")
    assert_rows_equal(decoded.select("doc_id", "ids", "round_trips", "text"), expected)


def test_words_beyond_broadcast_limit_are_encoded_by_lattice_join(spark, library):
    class NoFallbackPieceModel(PieceModel):
        def encode_words(self, words):
            raise AssertionError(f"the lattice left out {words}")

    rows = [
        (n, generate_text(n, 60, language))
        for n, language in enumerate(["aa", "bb", "cc"])
    ]
    model = NoFallbackPieceModel(read_tokenizer(tokenizer_path(PIECE_MODEL_FILE)))
    encoded = encode_pieces(make_corpus(spark, rows), model, broadcast_bytes=0)
    assert_rows_equal(
        encoded.select("doc_id", "ids"), [(n, library.encode(text)) for n, text in rows]
    )


def test_invalid_ids_decode_to_placeholders(spark, model):
    ids = pa.array(
        [None, [], [1, 2], [-5], [None], [99_999], [3 + 0xFF]], pa.list_(pa.int32())
    )
    decoded = decode_pieces(
        spark.createDataFrame(pa.table({"ids": ids})).coalesce(1), model
    )
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        "",
        "⁇ ",
        "⁇ ",
        "⁇ ",
        "�",
    ]


def test_empty_input_returns_no_rows(spark, model):
    encoded = encode_pieces(make_corpus(spark, []), model)
    assert encoded.columns == ["doc_id", "ids", "n_pieces", "round_trips"]
    assert encoded.collect() == []
