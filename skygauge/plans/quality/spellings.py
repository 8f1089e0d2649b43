"""Find spelling variants that split a place's time series when names are matched exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from skygauge.functions.names import fold_name, has_place_names
from skygauge.operators.joins import null_safe_join
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table
from skygauge.workspace import stage

_NORMALISED_PLACE_KEY = ("folded_city", "folded_province")


def find_name_variants(observations: DataFrame) -> DataFrame:
    """Map names that differ only in diacritics, case or spacing to their most frequent spelling."""
    spellings = stage(
        observations.filter(has_place_names())
        .groupBy(*PLACE_KEY)
        .agg(count("*").alias("n_obs"))
        .select(
            *PLACE_KEY,
            *[fold_name(col(name)).alias(f"folded_{name}") for name in PLACE_KEY],
            "n_obs",
        ),
        "spellings",
    )
    most_frequent = F.min(struct(-col("n_obs"), *PLACE_KEY))
    variant_groups = (
        spellings.groupBy(*_NORMALISED_PLACE_KEY)
        .agg(
            count("*").alias("size"),
            *[most_frequent[name].alias(f"preferred_{name}") for name in PLACE_KEY],
        )
        .filter(col("size") > 1)
    )
    return null_safe_join(spellings, variant_groups.drop("size"), _NORMALISED_PLACE_KEY)


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's spelling variants and suggest a canonical spelling."""
    return find_name_variants(read_table(spark, data_dir, "observations"))
