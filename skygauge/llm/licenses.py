"""Licence scanning with a positional index of rare words, using only built-in Spark functions.

The index stores the offsets of each template's rarest words. Each occurrence of such a word in a
document yields a candidate *placement*: a template and the position at which it would start. The
candidate is scored by matching the template's words against the document by relative position,
weighted by inverse document frequency (IDF), and its key phrases are verified. Matching is done
within each row, so the only shuffle is the document frequency count of the template vocabulary.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from skygauge.llm.license_templates import NAMES, NOTICES, Template
from skygauge.llm.tables import unique_column_name

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PHRASE_SLACK = 4


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _document_words() -> Column:
    text = coalesce("text", lit(""))
    text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _array_literal(values: Iterable, kind: str = "string") -> Column:
    return split(lit(" ".join(map(str, values))), " ").cast(f"array<{kind}>")


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Return the IDF of each word, using an empty-string sentinel to count the documents."""
    doc_terms = array_append(
        array_intersect(_document_words(), _array_literal(vocabulary)), ""
    )
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log1p((n_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


class _TemplateIndex:
    """Templates and their posting lists, embedded in the query plan as literals."""

    def __init__(
        self, templates: Sequence[Template], idf: dict[str, float], min_score: float
    ):
        self._size = len(templates)
        self._min_score = min_score
        # Adding size * position to a posting gives a placement, encoded as size * start + template.
        self._postings: dict[str, list[int]] = defaultdict(list)
        self._templates = array(
            *(self._add(i, template, idf) for i, template in enumerate(templates))
        )

    def _add(
        self, template_id: int, template: Template, idf: dict[str, float]
    ) -> Column:
        words = _split_words(template.text)
        total_idf = sum(idf[word] for word in words)
        weights = [idf[word] / total_idf for word in words]
        # Index words, rarest first, until every match must contain at least one indexed word.
        mismatch_budget = 1 - self._min_score if template.key_phrases else 0
        for offset in sorted(range(len(words)), key=lambda offset: -weights[offset]):
            if mismatch_budget >= 0:
                self._postings[words[offset]].append(template_id - self._size * offset)
                mismatch_budget -= weights[offset]

        def locate_phrase(phrase: list[str]) -> Column:
            offsets = [
                i for i in range(len(words)) if words[i : i + len(phrase)] == phrase
            ]
            if not offsets or not phrase:
                raise ValueError(
                    f"the template for {template.label} lacks the phrase {phrase}"
                )
            return struct(
                lit(offsets[0]).alias("offset"), _array_literal(phrase).alias("words")
            )

        phrases = [
            locate_phrase(_split_words(phrase))
            for phrase in template.key_phrases or [template.text]
        ]
        return struct(
            lit(template.label).alias("label"),
            lit(_PHRASE_SLACK if template.key_phrases else 0).alias("slack"),
            _array_literal(words).alias("words"),
            _array_literal(weights, "double").alias("weights"),
            array(*phrases).alias("phrases"),
        )

    def _placements(self, words: Column) -> Column:
        posting_lists = array(
            *(_array_literal(entries, "bigint") for entries in self._postings.values())
        )
        postings = map_from_arrays(_array_literal(self._postings), posting_lists)

        def get_candidates(word: Column, position: Column) -> Column:
            shift = position.cast("bigint") * self._size
            shifted = transform(postings[word], lambda posting: posting + shift)
            return when(word.isin(*self._postings), shifted).otherwise(array())

        return sort_array(array_distinct(flatten(transform(words, get_candidates))))

    def _verified(self, words: Column, placement: Column) -> Column:
        template_id = pmod(placement, lit(self._size)).cast("int")
        start = floor(placement / self._size).cast("int")
        template = get(self._templates, template_id)

        def mismatch_penalty(word: Column, offset: Column) -> Column:
            is_match = get(words, start + offset) == word
            return when(is_match, 0.0).otherwise(get(template["weights"], offset))

        def contains_phrase(phrase: Column) -> Column:
            phrase_words = phrase["words"]
            expected_pos = start + phrase["offset"] + 1
            return exists(
                sequence(
                    expected_pos - template["slack"], expected_pos + template["slack"]
                ),
                lambda pos: when(
                    pos > 0, F.slice(words, pos, size(phrase_words)) == phrase_words
                ),
            )

        score = aggregate(
            transform(template["words"], mismatch_penalty),
            lit(1.0),
            lambda acc, x: acc - x,
        )
        match = struct(
            template_id.alias("template"),
            template["label"].alias("label"),
            greatest(start, lit(0)).cast("bigint").alias("start"),
            score.alias("score"),
        )
        return when(
            (score >= self._min_score) & forall(template["phrases"], contains_phrase),
            match,
        )

    def matches(self, words: Column) -> Column:
        verified = transform(
            self._placements(words), lambda placement: self._verified(words, placement)
        )
        return array_compact(verified)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = NAMES + NOTICES,
    min_score: float = 0.6,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of all template matches in the full ``text``.

    A-Z is lower-cased, and words are split on non-alphanumeric ASCII characters. Each match has a
    ``template`` (the index in ``templates``), ``label``, ``start`` (a zero-based word offset) and
    ``score``, the weighted fraction of template words found at their expected positions. A match
    must reach ``min_score`` and contain every key phrase within a few words of its expected
    position. Matches may overlap, and are ordered by start and then template.

    Null and empty texts have no words and no matches, and ``doc_id`` is not read. See the package
    docstring for how duplicate rows, empty tables and extra columns are handled.
    """
    vocabulary = sorted(
        {word for template in templates for word in _split_words(template.text)}
    )
    index = _TemplateIndex(templates, _compute_idf(docs, vocabulary), min_score)
    words_col = unique_column_name(docs, "_words")
    new_columns = {
        "n_words": size(words_col).cast("bigint"),
        "licenses": index.matches(col(words_col)),
    }
    return (
        docs.withColumn(words_col, _document_words())
        .withColumns(new_columns)
        .drop(words_col)
    )
