"""Strict JSON parsing that runs exactly once per row."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    regexp_replace,
    substr,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

# Random so that input cannot forge it, and exactly representable as a double.
_SENTINEL = 2**52 + secrets.randbits(52)


def _build_sentinel(kind: DataType, parsed: Column) -> tuple[str, Column]:
    """Return sentinel JSON of type ``kind`` and a column that extracts the sentinel from ``parsed``."""
    if isinstance(kind, ArrayType):
        sentinel_json, parsed_sentinel = _build_sentinel(
            kind.elementType, get(parsed, 0)
        )
        return f"[{sentinel_json}]", parsed_sentinel
    field = kind.names[-1] if isinstance(kind, StructType) else "end"
    return f'{{"{field}":{_SENTINEL}}}', parsed[field]


def with_json(df: DataFrame, name: str, text: Column, data_type: str) -> DataFrame:
    """Parse ``text`` into column ``name``; null unless it is one complete JSON value of ``data_type``.

    On its own, ``from_json`` ignores trailing content, accepts an object as a single-element
    array, and returns the same all-null struct for malformed input as for ``{}``. Wrapping the
    text in an array, followed by an unforgeable sentinel, detects these cases in the same pass:
    the sentinel is the second element only if it follows a single well-formed value. A field with
    the wrong type becomes null without affecting other fields.
    """
    sentinel_json, parsed_sentinel = _build_sentinel(
        DataType.fromDDL(data_type), get("_body", 1)
    )
    wrapped = concat(lit(f'{{"_{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    envelope = from_json(wrapped, f"_{_SENTINEL} array<{data_type}>", _JSON_OPTIONS)
    value = when(parsed_sentinel.try_cast("bigint") == _SENTINEL, col("_body")[0])
    # The generator blocks pushdown; otherwise Catalyst would repeat the parse in every later filter.
    return (
        df.withColumn("_envelope", envelope)
        .select(*df.columns, inline(array("_envelope")).alias("_body"))
        .select(*df.columns, value.alias(name))
    )


def extract_raw_scalar(text: Column, name: str) -> Column:
    """Extract a top-level string, or a number exactly as written, from a well-formed JSON object.

    The parser would reformat numbers and convert other types to strings too, so all strings and
    numbers are first rewritten as strings prefixed with ``~``. This is slow; use it on few rows only.
    """
    prefixed = regexp_replace(
        text, r'"((?:[^"\\]++|\\.)*+)"|([-+\dNI][^\s,\]}]*+)', '"~$1$2"'
    )
    value = from_json(prefixed, f"`~{name}` string")[f"~{name}"]
    return when(value.startswith("~"), substr(value, lit(2)))
