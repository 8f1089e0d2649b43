"""Hourly temperature series and diurnal profiles built from irregular observations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    every,
    explode,
    isnull,
    lead,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
    zeroifnull,
)

from skygauge.functions.times import HOUR, period_start
from skygauge.operators.joins import null_safe_join
from skygauge.operators.observations import (
    count_distinct_dates,
    aggregate_hourly_temperatures,
    filter_valid_temperatures,
)
from skygauge.operators.ranks import compute_medians
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table
from skygauge.workspace import stage


def fill_gaps(hourly: DataFrame, max_gap_hours: int) -> DataFrame:
    """Fill gaps of up to ``max_gap_hours`` in the hourly means by linear interpolation."""
    place_window = Window.partitionBy(*PLACE_KEY).orderBy("hour")
    hour = col("hour")
    temperature = col("avg_temp")
    step = col("step")
    hours_to_next = lead(hour).over(place_window) - hour
    is_filled = step > 0
    return (
        hourly.withColumns(
            {
                "n_missing": when(
                    hours_to_next <= max_gap_hours + 1, hours_to_next - 1
                ).otherwise(0),
                "slope": (lead(temperature).over(place_window) - temperature)
                / hours_to_next,
            }
        )
        .withColumn("step", explode(sequence(lit(0), "n_missing")))
        .select(
            *PLACE_KEY,
            period_start(hour + step, HOUR).alias("hour_start"),
            when(is_filled, 0).otherwise(col("n_obs")).alias("n_obs"),
            (temperature + step * zeroifnull("slope")).alias("temperature"),
            is_filled.alias("is_filled"),
        )
    )


def compute_diurnal_profile(observations: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation and exact median per place and hour of day.

    Producers round to two decimals, so a median needs at most 15,001 counters regardless of group
    size, and one pass yields all statistics. Only groups with higher-precision values need a
    second pass.
    """
    keys = (*PLACE_KEY, "hour_of_day")
    valid_rows = filter_valid_temperatures(observations)
    temperature = col("temperature")
    rounded = rint(temperature * 100) / 100
    is_constant = (F.min(temperature) == F.max(temperature)) & (count("*") > 1)
    stats = valid_rows.groupBy(*keys).agg(
        count("*").alias("n_obs"),
        count_distinct_dates().alias("n_days"),
        avg(temperature).alias("avg_temp"),
        when(is_constant, 0.0).otherwise(stddev_samp(temperature)).alias("sd_temp"),
        when(every(rounded == temperature), F.median(rounded)).alias("median_temp"),
    )
    profile = stage(stats, "normal-days")

    unrounded_groups = profile.filter(isnull("median_temp")).select(*keys)
    if unrounded_groups.isEmpty():
        return profile
    counts = valid_rows.groupBy(*keys, temperature).agg(count("*").alias("n"))
    exact_medians = compute_medians(
        null_safe_join(counts, unrounded_groups, keys, "semi"),
        keys,
        "temperature",
        band=rounded,
    )
    median = coalesce("median_temp", "median")
    with_medians = null_safe_join(profile, exact_medians, keys, "left").withColumn(
        "median_temp", median
    )
    return with_medians.select(*profile.columns)


def hourly_series_filled(
    spark: SparkSession, data_dir: str, max_gap_hours: int = 6
) -> DataFrame:
    """Build an hourly temperature series per place, interpolating gaps left by missed polls."""
    observations = read_table(spark, data_dir, "observations")
    return fill_gaps(aggregate_hourly_temperatures(observations), max_gap_hours)


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each place's temperature mean, standard deviation and median by hour of day."""
    return compute_diurnal_profile(read_table(spark, data_dir, "observations"))
