"""Recover observations from dead-letter messages that only have formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, struct, when

from skygauge.functions.parsing import decimal_number, decode_utf8
from skygauge.functions.times import is_valid_epoch
from skygauge.operators.json_values import with_json
from skygauge.operators.messages import get_dead_letters, decode
from skygauge.schemas import MEASURES, PLACE_KEY, TOPIC_POSITION
from skygauge.sources.topics import read_recorded_topic

_ARRAY_WRAPPER_PATTERN = r"(?s)\A\s*\[(.*)\]\s*\z"
_ZONED_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def _repair_timestamp(raw_value: Column) -> Column:
    """Return the first valid parse of a timestamp as a struct of ``epoch_s`` and the ``repair`` used."""
    numeric_value = decimal_number(raw_value)
    epochs_by_repair = {
        "unwrapped": col("epoch_s"),
        "quoted_stamp": numeric_value,
        "milliseconds": numeric_value / 1000,
        "time_as_text": when(
            raw_value.rlike(_ZONED_TIMESTAMP_PATTERN),
            raw_value.try_cast("timestamp").cast("double"),
        ),
    }
    candidates = [
        when(
            is_valid_epoch(epoch_s),
            struct(epoch_s.alias("epoch_s"), lit(repair).alias("repair")),
        )
        for repair, epoch_s in epochs_by_repair.items()
    ]
    return coalesce(*candidates)


def mend(dead_letters: DataFrame) -> DataFrame:
    """Recover observations from the ``dead_letters`` that have an unambiguous event time.

    Handles messages wrapped in a single-element array, and timestamps that are quoted, in
    milliseconds or in ISO 8601 with a time zone. Event time is never inferred from arrival time.
    """
    payload = regexp_replace(
        decode_utf8(col("msg_value")), _ARRAY_WRAPPER_PATTERN, "$1"
    )
    unwrapped = dead_letters.select(*TOPIC_POSITION, payload.alias("msg_value"))
    parsed = with_json(
        decode(unwrapped), "texts", col("msg_value"), "struct<timestamp: string>"
    )
    return (
        parsed.withColumn("mended", _repair_timestamp(col("texts.timestamp")))
        .filter(col("mended").isNotNull())
        .select(*TOPIC_POSITION, *PLACE_KEY, *MEASURES, "mended.*")
    )


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dead-letter messages that only have formatting errors, so they can be backfilled."""
    return mend(get_dead_letters(read_recorded_topic(spark, data_dir)))
