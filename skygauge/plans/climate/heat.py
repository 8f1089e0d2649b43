"""Heat metrics: apparent temperature, population exposure and heat waves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, struct, when

from skygauge.functions.measures import HEAT_LIMIT, apparent_temperature
from skygauge.functions.parsing import whole_number
from skygauge.functions.times import HOUR, period_start
from skygauge.operators.locations import with_province
from skygauge.operators.observations import (
    count_distinct_hours_of_day,
    aggregate_hourly_temperatures,
    filter_valid_measures,
    filter_valid_temperatures,
)
from skygauge.schemas import MEASURES, PLACE_KEY
from skygauge.sources.tables import read_table

APPARENT_HEAT_THRESHOLD = 38


def compute_apparent_temperatures(
    observations: DataFrame, hot_limit: float
) -> DataFrame:
    """Compute each place's daily mean and max apparent temperature and hours reaching ``hot_limit``."""
    apparent_temp = apparent_temperature(*map(col, MEASURES))
    return (
        filter_valid_measures(observations)
        .withColumn("apparent", apparent_temp)
        .groupBy(*PLACE_KEY, "local_date")
        .agg(
            count("*").alias("n_obs"),
            avg("apparent").alias("avg_feels_like"),
            F.max("apparent").alias("max_feels_like"),
            count_distinct_hours_of_day(col("apparent") >= hot_limit).alias(
                "n_hot_hours"
            ),
        )
    )


def compute_population_weighted_temperatures(
    hourly: DataFrame, locations: DataFrame, heat_limit: float
) -> DataFrame:
    """Compute hourly province temperatures, weighting each place by its population."""
    # Values over ten digits are not valid populations and could overflow the province total.
    populations = (
        with_province(locations)
        .groupBy(*PLACE_KEY)
        .agg(F.max(whole_number(col("population"), max_digits=10)).alias("people"))
        .filter(col("people") > 0)
    )
    population = col("people")
    exposed_population = when(col("max_temp") >= heat_limit, population).otherwise(0)
    return (
        hourly.join(populations, list(PLACE_KEY))
        .groupBy("province", period_start(col("hour"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_places"),
            F.sum(population).alias("population"),
            (F.sum(population * col("avg_temp")) / F.sum(population)).alias(
                "weighted_temp"
            ),
            F.sum(exposed_population).alias("population_in_heat"),
        )
    )


def find_heat_waves(
    observations: DataFrame, heat_limit: float, min_days: int
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates on which a place reached ``heat_limit``."""
    hot_days = (
        filter_valid_temperatures(observations)
        .filter(col("temperature") >= heat_limit)
        .groupBy(*PLACE_KEY, "local_date")
        .agg(F.max("temperature").alias("high"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*PLACE_KEY).orderBy("local_date")
    )
    return (
        hot_days.withColumn("spell", date_sub("local_date", row_number))
        .groupBy(*PLACE_KEY, "spell")
        .agg(
            F.min("local_date").alias("first_date"),
            F.max("local_date").alias("last_date"),
            count("*").cast("int").alias("n_days"),
            F.max("high").alias("peak_temp"),
            F.min(struct(-col("high"), "local_date"))["local_date"].alias("peak_date"),
        )
        .filter(col("n_days") >= min_days)
        .drop("spell")
    )


def feels_like_daily(
    spark: SparkSession, data_dir: str, hot_limit: float = APPARENT_HEAT_THRESHOLD
) -> DataFrame:
    """Combine temperature, humidity and wind into each place's daily apparent temperature."""
    return compute_apparent_temperatures(
        read_table(spark, data_dir, "observations"), hot_limit
    )


def population_weighted_temperature(
    spark: SparkSession, data_dir: str, heat_limit: float = HEAT_LIMIT
) -> DataFrame:
    """Compute each province's hourly population-weighted temperature and heat-exposed population."""
    hourly = aggregate_hourly_temperatures(read_table(spark, data_dir, "observations"))
    return compute_population_weighted_temperatures(
        hourly, read_table(spark, data_dir, "locations"), heat_limit
    )


def heat_spells(
    spark: SparkSession,
    data_dir: str,
    heat_limit: float = HEAT_LIMIT,
    min_days: int = 2,
) -> DataFrame:
    """Find each place's heat waves: consecutive days reaching ``heat_limit`` (default 35 degrees)."""
    return find_heat_waves(
        read_table(spark, data_dir, "observations"), heat_limit, min_days
    )
