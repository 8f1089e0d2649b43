"""A log-frequency Bloom filter (Talbot and Osborne, "Randomised language modelling", 2007).

Each count is quantised to a log2 bin (octave), and its key is inserted once per bin up to that one.
A lookup probes successive bins until one misses. It never underestimates and rarely overestimates.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skygauge.llm import arrays, tables
from skygauge.llm.arrays import Batches

BITS_PER_ENTRY = 10

_PAGE_WORDS = 2**15
_BITS_SET_PER_KEY = 4
_PAGES_PER_FETCH = 64


def _word_indices_and_masks(
    keys: np.ndarray, log_bin: int, n_pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and bit mask of each key for the given log2 bin.

    Pages are range-partitioned by key, so a task processing a key range writes to only a few.
    """
    hashes = arrays.combine_hashes(keys, np.uint64(log_bin))
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(_BITS_SET_PER_KEY):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    word_offsets = (hashes & (_PAGE_WORDS - 1)).view(np.int64)
    return arrays.hash_to_bucket(keys, n_pages) * _PAGE_WORDS + word_offsets, masks


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A Bloom filter of the keys whose count is in log2 bin ``lowest`` or above."""

    words: np.ndarray
    lowest: int

    def probe(self, keys: np.ndarray, log_bin: int) -> np.ndarray:
        word_indices, masks = _word_indices_and_masks(
            keys, log_bin, len(self.words) // _PAGE_WORDS
        )
        return self.words[word_indices] & masks == masks

    def octaves(self, keys: np.ndarray, max_bins: np.ndarray) -> np.ndarray:
        """Estimate the log2 bin of each key's count, capped at ``max_bins``, or 0 if absent."""
        estimates = np.zeros(len(keys), np.uint8)
        log_bin = self.lowest
        active_indices = np.flatnonzero(max_bins >= log_bin)
        while len(active_indices):
            active_indices = active_indices[self.probe(keys[active_indices], log_bin)]
            estimates[active_indices] = log_bin
            active_indices = active_indices[max_bins[active_indices] > log_bin]
            log_bin = log_bin + 1
        return estimates


def _fill_pages(batches: Batches, lowest: int, n_pages: int) -> Batches:
    words = np.zeros(n_pages * _PAGE_WORDS, np.uint64)
    dirty_pages = np.zeros(n_pages, bool)
    for batch in batches:
        keys = batch["key"].to_numpy().view(np.uint64)
        counts = batch["n"].to_numpy()
        dirty_pages[arrays.hash_to_bucket(keys, n_pages)] = True
        for log_bin in range(lowest, int(counts.max(initial=0)).bit_length() + 1):
            np.bitwise_or.at(words, *_word_indices_and_masks(keys, log_bin, n_pages))
            keys = keys[counts >= 2**log_bin]
            counts = counts[counts >= 2**log_bin]
    for page in np.flatnonzero(dirty_pages):
        bits = words.reshape(n_pages, -1)[page].tobytes()
        yield pa.record_batch({"page": [page], "bits": [bits]})


def _merge_page(batches: Batches) -> Batches:
    merged = np.zeros(_PAGE_WORDS, np.uint64)
    for batch in batches:
        for bits in batch["bits"]:
            merged |= np.frombuffer(bits.as_buffer(), np.uint64)
    yield pa.record_batch({"page": batch["page"][:1], "bits": [merged.tobytes()]})


@tables.scratch_stages()
def build_filter(counts: DataFrame, max_bytes: int) -> LogFrequencyFilter:
    """Build a filter of each ``key``'s count ``n``, sized for its entries up to ``max_bytes``.

    If not all keys fit, only the most frequent are kept, and ``lowest`` records the cutoff bin.
    """
    n_keys = tables.cumulative_bin_totals(counts, lit(1))
    n_bytes = np.cumsum(n_keys[::-1])[::-1] * (BITS_PER_ENTRY / 8)
    lowest = tables.lowest_bin_within_budget(n_bytes, max_bytes)
    n_pages = max(1, math.ceil(n_bytes[lowest] / 8 / _PAGE_WORDS))

    frequent_keys = counts.filter(col("n") >= 2 ** (lowest - 1)).select("key", "n")
    schema = "page bigint, bits binary"
    partial_pages = frequent_keys.mapInArrow(
        partial(_fill_pages, lowest=lowest, n_pages=n_pages), schema
    )
    by_page = partial_pages.repartition(
        math.ceil(n_pages / _PAGES_PER_FETCH), "page"
    ).groupBy("page")
    words = np.zeros((n_pages, _PAGE_WORDS), np.uint64)
    pages = tables.stage(by_page.applyInArrow(_merge_page, schema), "pages")
    for page, bits in pages.toLocalIterator():
        words[page] = np.frombuffer(bits, np.uint64)
    return LogFrequencyFilter(words.ravel(), lowest)
