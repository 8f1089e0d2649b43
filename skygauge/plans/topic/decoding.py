"""Decode topic messages and detect schema drift in producer payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    inline,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    substr,
    when,
)

from skygauge.functions.parsing import decode_utf8
from skygauge.functions.times import to_wall_clock
from skygauge.operators.json_values import with_json
from skygauge.operators.messages import decode
from skygauge.schemas import MESSAGE_FIELDS, OBSERVATION_COLUMNS, TOPIC_POSITION
from skygauge.sources.topics import read_recorded_topic

_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "~"


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message with the fixed schema. Malformed messages yield nulls, never errors."""
    decoded = decode(read_recorded_topic(spark, data_dir))
    utc_time = to_wall_clock(col("event_time"), "UTC").alias("event_time")
    return decoded.select(*TOPIC_POSITION, *OBSERVATION_COLUMNS, utc_time)


def _infer_json_type(raw_value: Column) -> Column:
    return (
        when(raw_value.isNull(), "null")
        .when(raw_value.startswith(_STRING_MARKER), "string")
        .when(raw_value.startswith("{"), "object")
        .when(raw_value.startswith("["), "array")
        .when(raw_value.isin("true", "false"), "boolean")
        .when(raw_value.try_cast("double") % 1 == 0, "whole")
        .otherwise("fraction")
    )


def _deduplicate_fields(fields: Column) -> Column:
    """Return the entries of a parsed JSON object, keeping the last value of each duplicate key."""
    keys = map_keys(fields)
    entries = map_entries(fields)
    deduplicated = F.filter(
        reverse(entries),
        lambda entry, index: array_position(reverse(keys), entry["key"]) == index + 1,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile parseable messages, returning one row per top-level field name and value type.

    In a ``map<string, string>``, the string "1" and the number 1 are indistinguishable. A marker
    is first inserted after each JSON string's opening quote, so one parse can identify every type.
    """
    marked_json = regexp_replace(
        decode_utf8(col("msg_value")), _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    field_name = substr("key", lit(len(_STRING_MARKER) + 1))
    return (
        with_json(records, "fields", marked_json, "map<string, string>")
        .select("appended_at", inline(_deduplicate_fields(col("fields"))))
        .groupBy(
            field_name.alias("field_name"),
            _infer_json_type(col("value")).alias("value_kind"),
        )
        .agg(
            count("*").alias("n_messages"),
            F.min("appended_at").alias("first_seen"),
            F.max("appended_at").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*MESSAGE_FIELDS))
        .select(
            "field_name",
            "value_kind",
            "in_schema",
            "n_messages",
            "first_seen",
            "last_seen",
        )
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields and value types producers send, exposing drift the fixed schema would hide."""
    return profile_fields(read_recorded_topic(spark, data_dir))
