"""Data quality filters and common aggregations for archived observations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    lit,
    size,
    when,
)

from skygauge.functions.measures import HUMIDITY, TEMPERATURE, WIND_SPEED
from skygauge.functions.times import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    is_valid_epoch,
    local_date,
    local_period_number,
)
from skygauge.schemas import PLACE_KEY

HOURS_PER_DAY = DAY // HOUR


def filter_valid_timestamps(
    observations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Keep observations with a valid timestamp and derive their local time columns.

    Adds ``hour`` (hours since 1970), ``hour_of_day`` and ``local_date``.
    """
    epoch_s = col("epoch_s")
    hour = local_period_number(epoch_s, HOUR, zone)
    return observations.filter(is_valid_epoch(epoch_s)).withColumns(
        {
            "hour": hour,
            "hour_of_day": (hour % HOURS_PER_DAY).cast("int"),
            "local_date": local_date(epoch_s, zone),
        }
    )


def filter_valid_temperatures(
    observations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Keep observations with a valid timestamp and an in-range temperature."""
    return filter_valid_timestamps(observations, zone).filter(
        TEMPERATURE.holds("temperature")
    )


def filter_valid_measures(observations: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Keep observations with a valid timestamp and all three measures in range."""
    has_valid_humidity_and_wind = HUMIDITY.holds("humidity") & WIND_SPEED.holds(
        "wind_speed"
    )
    return filter_valid_temperatures(observations, zone).filter(
        has_valid_humidity_and_wind
    )


def count_distinct_hours_of_day(condition: Column) -> Column:
    """Return an aggregate counting the distinct hours of the day with a row matching ``condition``.

    Hours are tracked in an integer bitmask to avoid the second shuffle of a distinct count.
    """
    hour_bit = call_function("shiftleft", lit(1), col("hour_of_day"))
    return bit_count(bit_or(when(condition, hour_bit).otherwise(0))).cast("bigint")


def count_distinct_dates() -> Column:
    """Return an aggregate counting the distinct local dates in a group.

    Collecting a set avoids a second shuffle. Valid timestamps span a century, which bounds its size.
    """
    return size(collect_set("local_date")).cast("bigint")


def aggregate_hourly_temperatures(
    observations: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate temperatures to one row per place and local hour, regardless of polling rate."""
    return (
        filter_valid_temperatures(observations, zone)
        .groupBy(*PLACE_KEY, "hour")
        .agg(
            count("*").alias("n_obs"),
            avg("temperature").alias("avg_temp"),
            F.max("temperature").alias("max_temp"),
        )
        .withColumn("hour_of_day", (col("hour") % HOURS_PER_DAY).cast("int"))
    )
