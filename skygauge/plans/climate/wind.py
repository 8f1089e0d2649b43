"""The distribution of wind force."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from skygauge.functions.measures import WIND_SPEED, wind_force
from skygauge.operators.observations import filter_valid_timestamps
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table


def compute_wind_force_histogram(observations: DataFrame) -> DataFrame:
    """Count place-hours by peak wind force for each province and date."""
    group_keys = ("province", "local_date")
    n_place_hours = col("n_place_hours")
    return (
        filter_valid_timestamps(observations)
        .filter(WIND_SPEED.holds("wind_speed"))
        .groupBy(*PLACE_KEY, "local_date", "hour")
        .agg(F.max("wind_speed").alias("peak"))
        .groupBy(*group_keys, wind_force(col("peak")).alias("wind_force"))
        .agg(count("*").alias("n_place_hours"))
        .withColumn(
            "share",
            n_place_hours / F.sum(n_place_hours).over(Window.partitionBy(*group_keys)),
        )
    )


def wind_force_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of Beaufort wind force per province."""
    return compute_wind_force_histogram(read_table(spark, data_dir, "observations"))
