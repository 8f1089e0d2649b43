"""Panels that compare places: the map, the drill-down and the rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, struct, when

from skygauge.functions.measures import TEMPERATURE, WIND_SPEED
from skygauge.functions.times import HOUR, floor_ntz
from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import deduplicate_places
from skygauge.operators.windows import get_latest_revisions
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table


def get_latest_conditions(stats: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each place's latest window, its lag behind the latest overall, and its coordinates.

    Ordering by window and then batch also selects the latest revision, so the table needs no
    prior compaction and each task shuffles one row per place.
    """
    row = struct("window_start", "batch_id", "avg_temp", "avg_wind_speed")
    latest = (
        stats.groupBy(*PLACE_KEY)
        .agg(F.max(row).alias("row"))
        .select(*PLACE_KEY, "row.*")
    )
    max_window_start = stats.select(F.max("window_start")).scalar()
    age_s = (max_window_start - col("window_start")).cast("bigint").alias("age_s")
    return null_safe_join(
        latest, deduplicate_places(locations), PLACE_KEY, "left"
    ).select(
        *PLACE_KEY, "window_start", "avg_temp", "avg_wind_speed", age_s, "lat", "lng"
    )


def roll_up(windows: DataFrame) -> DataFrame:
    """Roll up hourly means by place, province and country, weighting places equally."""
    hour_start = floor_ntz(col("window_start"), HOUR).alias("hour_start")
    place_hours = windows.groupBy(hour_start, *PLACE_KEY).agg(
        count("*").alias("n_windows"),
        avg(TEMPERATURE.keep("avg_temp")).alias("avg_temp"),
        avg(WIND_SPEED.keep("avg_wind_speed")).alias("avg_wind_speed"),
    )
    grouping_sets = [
        ["hour_start", *PLACE_KEY],
        ["hour_start", "province"],
        ["hour_start"],
    ]
    area_level = (
        when(grouping("province") == 1, "all")
        .when(grouping("city") == 1, "province")
        .otherwise("place")
    )
    metrics = {
        "n_places": count("*"),
        "n_windows": F.sum("n_windows"),
        "avg_temp": avg("avg_temp"),
        "avg_wind_speed": avg("avg_wind_speed"),
    }
    return (
        place_hours.groupingSets(grouping_sets, "hour_start", *PLACE_KEY)
        .agg(
            area_level.alias("area_level"),
            *[expr.alias(name) for name, expr in metrics.items()]
        )
        .select("hour_start", "area_level", *PLACE_KEY, *metrics)
    )


def rank_top_places(windows: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` hottest, coldest and windiest places per date. Ties share a rank.

    Spark applies the rank limit within each task before the ranking shuffle.
    """
    # Scores are signed so that the lowest ranks first. Within a place, ties go to the earliest time.
    categories = {
        "hottest": (-1, TEMPERATURE.keep("avg_temp")),
        "coldest": (1, TEMPERATURE.keep("avg_temp")),
        "windiest": (-1, WIND_SPEED.keep("avg_wind_speed")),
    }

    def find_extreme(sign: int, value: Column) -> Column:
        entry = struct(
            (sign * value).alias("score"),
            col("window_start").alias("reached_at"),
            value.alias("extreme_value"),
        )
        return F.min(when(value.isNotNull(), entry))

    local_date = col("window_start").cast("date").alias("local_date")
    rank = F.rank().over(Window.partitionBy("local_date", "category").orderBy("score"))
    return (
        windows.groupBy(local_date, *PLACE_KEY)
        .agg(*[find_extreme(*rule).alias(name) for name, rule in categories.items()])
        .unpivot(["local_date", *PLACE_KEY], list(categories), "category", "best")
        .select("local_date", "category", *PLACE_KEY, "best.*")
        .dropna(subset="score")
        .withColumn("place_rank", rank)
        .filter(col("place_rank") <= size)
        .select(
            "local_date",
            "category",
            *PLACE_KEY,
            "place_rank",
            "extreme_value",
            "reached_at"
        )
    )


def latest_conditions_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's latest stored averages with their age and coordinates, for the map."""
    stats = read_table(spark, data_dir, "weather_stats")
    return get_latest_conditions(stats, read_table(spark, data_dir, "locations"))


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages at place, province and country level in one query."""
    return roll_up(get_latest_revisions(read_table(spark, data_dir, "weather_stats")))


def daily_top_places(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Rank the ``size`` hottest, coldest and windiest places of each day."""
    return rank_top_places(
        get_latest_revisions(read_table(spark, data_dir, "weather_stats")), size
    )
