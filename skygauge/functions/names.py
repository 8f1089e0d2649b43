"""Expressions over place names."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    isnull,
    lower,
    pandas_udf,
    regexp_replace,
    translate,
    trim,
    xxhash64,
)

from skygauge.schemas import PLACE_KEY


def _normalize_nfd(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: unicodedata.normalize("NFD", name), na_action="ignore"
    )


def fold_name(name: Column) -> Column:
    """Normalise a name: strip diacritics, lowercase, and collapse and trim whitespace.

    Spark has no Unicode normalisation, so that step runs in a pandas UDF. Apply this to distinct
    names rather than to every row.
    """
    decomposed = pandas_udf(_normalize_nfd, "string")(name)
    unaccented = translate(lower(regexp_replace(decomposed, r"\p{M}", "")), "đ", "d")
    return trim(regexp_replace(unaccented, r"\s+", " "))


def has_place_names() -> Column:
    """Return whether ``city`` and ``province`` are both non-null."""
    return col("city").isNotNull() & col("province").isNotNull()


def place_hash() -> Column:
    """Hash the place key to 64 bits, distinguishing null from empty and which column is null."""
    return xxhash64(*PLACE_KEY, *[isnull(name) for name in PLACE_KEY])
