"""Encode and decode observations as UTF-8 JSON messages, in batch or streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_replace,
    struct,
    to_json,
    unix_seconds,
    when,
)

from skygauge.functions.measures import FINITE
from skygauge.functions.parsing import decode_utf8
from skygauge.functions.times import ntz_to_seconds, event_time
from skygauge.operators.json_values import extract_raw_scalar, with_json
from skygauge.schemas import MEASURES, MESSAGE_FIELDS, PLACE_KEY

_ALL_FIELDS = (*PLACE_KEY, *MEASURES)


def serialize_message() -> Column:
    """Serialize an observation as single-line JSON with all six fields, including nulls."""
    record = struct(*PLACE_KEY, *MEASURES, col("epoch_s").alias("timestamp"))
    json_text = to_json(record, {"ignoreNullFields": "false"})
    # Spark quotes NaN and +/-Infinity, which other consumers would parse as strings.
    unquoted = regexp_replace(
        json_text, r'(,"(?:temperature|wind_speed)":)"(NaN|-?Infinity)"', "$1$2"
    )
    is_finite = FINITE.holds("temperature") & FINITE.holds("wind_speed")
    return when(is_finite, json_text).otherwise(unquoted)


def encode(observations: DataFrame) -> DataFrame:
    """Encode each observation as a binary ``msg_value``, ready to publish."""
    return observations.select(serialize_message().cast("binary").alias("msg_value"))


def _name(field: str) -> Column:
    """Extract a name field as text, accepting a JSON string or number.

    The message is reparsed only in the rare case that the value may not have been a JSON string.
    """
    name = col("_record")[field]
    is_ambiguous = name.rlike(r'\A(?:["\[{]|(?:[-\d.E]+|true|false)\z)')
    raw_value = extract_raw_scalar(col("msg_value").cast("string"), field)
    return when(is_ambiguous, raw_value).otherwise(name)


def decode(records: DataFrame, fields: Sequence[str] = _ALL_FIELDS) -> DataFrame:
    """Parse each topic record's ``msg_value`` and append the decoded columns.

    Adds ``fields``, ``epoch_s``, ``event_time`` (an instant, null if the timestamp is invalid) and
    ``is_readable`` (the value is a complete JSON object). Parsing never fails: a malformed message
    yields all nulls, and a missing or mistyped field is null without affecting the others. NaN and
    +/-Infinity are parsed as numbers even when quoted. The parser skips unrequested fields.
    """
    field_ddl = ", ".join(
        f"`{name}`: {MESSAGE_FIELDS[name]}" for name in (*fields, "timestamp")
    )
    parsed = with_json(
        records, "_record", decode_utf8(col("msg_value")), f"struct<{field_ddl}>"
    )
    record = col("_record")
    return parsed.select(
        *records.columns,
        *[
            (_name(name) if name in PLACE_KEY else record[name]).alias(name)
            for name in fields
        ],
        record["timestamp"].alias("epoch_s"),
        event_time(record["timestamp"]).alias("event_time"),
        record.isNotNull().alias("is_readable"),
    )


def _has_valid_event_time(max_ahead_s: int | None) -> Column:
    if max_ahead_s is None:
        return col("event_time").isNotNull()
    ahead_s = unix_seconds("event_time") - ntz_to_seconds(col("appended_at"))
    return col("event_time").isNotNull() & (ahead_s <= max_ahead_s)


def decode_valid_messages(
    records: DataFrame,
    fields: Sequence[str] = _ALL_FIELDS,
    max_ahead_s: int | None = None,
) -> DataFrame:
    """Return the decoded messages with a valid event time. The rest are dead letters.

    If ``max_ahead_s`` is set, also reject messages whose event time is more than that many seconds
    after they were appended to the topic.
    """
    return decode(records, fields).filter(_has_valid_event_time(max_ahead_s))


def get_dead_letters(records: DataFrame, max_ahead_s: int | None = None) -> DataFrame:
    """Return the original records rejected by ``decode_valid_messages``, with a ``reason``."""
    reason = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(~col("is_readable"), "unreadable")
        .when(col("epoch_s").isNull(), "no_time")
        .when(col("event_time").isNull(), "bad_time")
        .otherwise("ahead")
    )
    rejected = decode(records, fields=()).filter(~_has_valid_event_time(max_ahead_s))
    return rejected.select(*records.columns, reason.alias("reason"))
