"""Tests that token files round-trip the tokenizer output exactly."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from skygauge.llm import arrays
from skygauge.llm.huffman import BLOCK_IDS, HuffmanCode, code_lengths
from skygauge.llm.queries import token_file_digests
from skygauge.llm.tables import BYTE_TOKENIZER_FILE, read_tokenizer, tokenizer_path
from skygauge.llm.token_files import read_token_files, write_token_files
from skygauge.llm.tokenising import TextEncoder
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return TextEncoder(read_tokenizer(path)), Tokenizer.from_file(path)


def expected_file_contents(rows):
    """Return the expected token file records for pre-sorted rows."""
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER_FILE))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, ids), initial=0)
    return [
        (row[0], offset, len(token_ids), token_ids)
        for row, offset, token_ids in zip(rows, offsets, ids)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=2, max_size=7))
def test_length_limited_huffman_code_is_optimal(counts):
    codes = [
        c
        for c in product([1, 2, 3], repeat=len(counts))
        if sum(2.0**-n for n in c) <= 1
    ]
    lengths = tuple(code_lengths(np.array(counts), max_bits=3).tolist())
    assert lengths in codes
    assert np.dot(lengths, counts) == min(np.dot(codes, counts))


@pytest.mark.parametrize(
    "n_ids, max_bits", [(1, 1), (2, 18), (256, 8), (5000, 13), (5000, 24)]
)
def test_sequences_and_single_blocks_round_trip(n_ids, max_bits):
    counts = np.array([0, 1, BLOCK_IDS - 1, BLOCK_IDS, 0, BLOCK_IDS + 1, 20_000])
    ids = np.random.default_rng(0).zipf(1.2, counts.sum()) % n_ids
    lengths = code_lengths(np.bincount(ids), max_bits)
    code = HuffmanCode(lengths)
    bits, checkpoints = code.encode(ids, arrays.lengths_to_offsets(counts))
    assert lengths.max() <= max_bits
    assert code.decode(bits, checkpoints, counts).tolist() == ids.tolist()

    sixth_block = code.decode(
        bits[-1:], pa.array([checkpoints[-1].as_py()[5:6]]), np.array([BLOCK_IDS])
    )
    assert sixth_block.tolist() == ids[-20_000:][5 * BLOCK_IDS : 6 * BLOCK_IDS].tolist()


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text() | st.text("as't1.é字 \n\t\x1c\x85\xa0 　"), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_are_written_sorted_by_doc_id(spark, out_dir):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000), "a<|endoftext|>b"]
    rows = [(-4, "first"), *enumerate(texts)]
    rows += [*[(70, "same")] * 9, (70, "a longer one"), (None, "last")]
    docs = with_conflicting_columns(make_corpus(spark, rows[::-1]), "packed", "bits")
    write_token_files(docs, out_dir, tokenizer_path(BYTE_TOKENIZER_FILE), end_id=2)
    with pytest.raises(AnalysisException):
        write_token_files(
            docs.limit(1), out_dir, tokenizer_path(BYTE_TOKENIZER_FILE), end_id=2
        )

    assert_rows_equal(read_token_files(spark, out_dir), expected_file_contents(rows))
    files = sorted(Path(out_dir, "documents").glob("*.parquet"))
    stored_doc_ids = [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [n for n, _ in rows]


def test_sample_corpus_digests_match_expected_checksums(spark, small_data):
    documents = pq.read_table(f"{small_data}/documents.parquet").to_pydict()
    rows = expected_file_contents(sorted(zip(documents["doc_id"], documents["text"])))
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in rows]
    assert_rows_equal(token_file_digests(spark, small_data), expected)


def test_empty_table_round_trips(spark, out_dir):
    write_token_files(
        make_corpus(spark, []), out_dir, tokenizer_path(BYTE_TOKENIZER_FILE), end_id=2
    )
    assert read_token_files(spark, out_dir).collect() == []
