"""Approximate aggregations using bounded-size sketches, far cheaper than exact computation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    when,
)

from skygauge.functions.names import place_hash
from skygauge.functions.times import DAY, HOUR, floor_ntz, period_start
from skygauge.operators.observations import (
    filter_valid_timestamps,
    filter_valid_temperatures,
)
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import Partitioning, read_table
from skygauge.workspace import new_scratch_path

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

HOURLY_SKETCH_SCHEMA = "hour_start timestamp_ntz, n_obs bigint, places binary"
# 2 ** 14 HyperLogLog registers: at most 16 KB per hour, with a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_temperature_percentiles(
    observations: DataFrame, rank_error: float
) -> DataFrame:
    """Estimate temperature percentiles per province and date, to within ``rank_error``.

    Rows with a null date cover all dates. Each task shuffles one small sketch per group,
    regardless of skew between provinces.
    """
    percentiles = percentile_approx(
        "temperature", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        filter_valid_temperatures(observations)
        .groupingSets(
            [["province", "local_date"], ["province"]], "province", "local_date"
        )
        .agg(count("*").alias("n_obs"), percentiles.alias("bands"))
        .withColumns(
            {name: col("bands")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("bands")
    )


def sketch_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table that stores one HyperLogLog sketch of reporting places per local hour."""
    return SnapshotTable(
        spark, path, HOURLY_SKETCH_SCHEMA, Partitioning.by_day("hour_start")
    )


def build_hourly_sketches(observations: DataFrame) -> DataFrame:
    """Aggregate observations into hourly rows for a ``sketch_table``."""
    places_sketch = hll_sketch_agg(place_hash(), SKETCH_BITS).alias("places")
    return (
        filter_valid_timestamps(observations)
        .groupBy("hour")
        .agg(count("*").alias("n_obs"), places_sketch)
        .select(period_start(col("hour"), HOUR).alias("hour_start"), "n_obs", "places")
    )


def estimate_distinct_places() -> Column:
    """Return an aggregate that estimates the distinct place count over ``sketch_table`` rows."""
    merged = hll_union_agg("places")
    # The estimate of an unmerged sketch depends on insertion order. A union with itself makes
    # the estimate depend only on the set of places.
    return hll_sketch_estimate(hll_union(merged, merged))


def count_reporting_places(sketches: DataFrame) -> DataFrame:
    """Count observations and estimate distinct places per hour, per day and overall."""
    grain = (
        when(grouping("day_start") == 1, "all")
        .when(grouping("hour_start") == 1, "day")
        .otherwise("hour")
    )
    return (
        sketches.withColumn("day_start", floor_ntz(col("hour_start"), DAY))
        .rollup("day_start", "hour_start")
        .agg(
            grain.alias("grain"),
            F.sum("n_obs").alias("n_obs"),
            estimate_distinct_places().alias("approx_places"),
        )
        .withColumn("period_start", coalesce("hour_start", "day_start"))
        .select("grain", "period_start", "n_obs", "approx_places")
    )


def approx_temperature_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate temperature percentiles per province, by day and overall."""
    return estimate_temperature_percentiles(
        read_table(spark, data_dir, "observations"), rank_error
    )


def approx_reporting_places(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches of reporting places and roll them up by hour, by day and overall."""
    table = sketch_table(
        spark, f"{out_dir or new_scratch_path(spark, 'sketches')}/hourly_places"
    )
    table.replace(build_hourly_sketches(read_table(spark, data_dir, "observations")))
    return count_reporting_places(table.read())
