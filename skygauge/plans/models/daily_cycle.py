"""Per-place harmonic regression: a linear trend plus a daily sinusoid."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    count_distinct,
    greatest,
    hypot,
    lit,
    pmod,
    sin,
    sqrt,
    try_divide,
    when,
)

from skygauge.functions.times import DAY
from skygauge.operators.observations import (
    HOURS_PER_DAY,
    count_distinct_hours_of_day,
    filter_valid_temperatures,
)
from skygauge.operators.regression import covariance_of, mean_of, moment_aggregates
from skygauge.schemas import PLACE_KEY
from skygauge.sources.tables import read_table

MIN_DATES = 3
MIN_HOURS_OF_DAY = 12
EPSILON = 1e-6

_TERMS = ("days", "cosine", "sine")


def _determinant(columns: tuple[str, ...]) -> Column:
    """Return the determinant of the 3x3 cross-covariance matrix of ``_TERMS`` and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = [
        [covariance_of(t, c) for c in columns] for t in _TERMS
    ]
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _solve_coefficient(term: str) -> Column:
    """Solve for a term's least-squares coefficient using Cramer's rule."""
    substituted = tuple("temperature" if name == term else name for name in _TERMS)
    return try_divide(_determinant(substituted), _determinant(_TERMS))


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def fit_daily_cycles(observations: DataFrame, origin: datetime) -> DataFrame:
    """Fit a regression for each place with enough distinct dates and hours of day.

    Time is measured from ``origin``, a local midnight. Fits are solved in closed form from
    covariances built by partial aggregation, so a place's rows are never shuffled to a single task.
    """
    days = (col("epoch_s") - origin.timestamp()) / DAY
    terms = {"days": days, "cosine": cos(math.tau * days), "sine": sin(math.tau * days)}
    fits = (
        filter_valid_temperatures(observations)
        .withColumns(terms)
        .groupBy(*PLACE_KEY)
        .agg(
            *moment_aggregates([*_TERMS, "temperature"]),
            count_distinct("local_date").alias("n_dates"),
            count_distinct_hours_of_day(lit(True)).alias("n_hours"),
        )
        .filter((col("n_dates") >= MIN_DATES) & (col("n_hours") >= MIN_HOURS_OF_DAY))
        .withColumns({term: _solve_coefficient(term) for term in _TERMS})
    )

    amplitude = hypot("cosine", "sine")
    peak_hour = _snap_to_zero(atan2("sine", "cosine") / math.tau * HOURS_PER_DAY)
    explained_variance = sum(
        col(term) * covariance_of(term, "temperature") for term in _TERMS
    )
    residual_variance = covariance_of("temperature", "temperature") - explained_variance
    results = {
        "base_temp": mean_of("temperature")
        - sum(col(term) * mean_of(term) for term in _TERMS),
        "trend_per_day": col("days"),
        "amplitude": amplitude,
        "peak_hour": when(amplitude >= EPSILON, pmod(peak_hour, lit(HOURS_PER_DAY))),
        "rmse": sqrt(greatest(residual_variance, lit(0.0))),
    }
    output_cols = [_snap_to_zero(value).alias(name) for name, value in results.items()]
    return fits.select(*PLACE_KEY, col("n").alias("n_obs"), *output_cols)


def daily_cycle_fit(
    spark: SparkSession,
    data_dir: str,
    origin: datetime = datetime.fromisoformat("2024-03-01 00:00+07:00"),
) -> DataFrame:
    """Separate each place's daily temperature cycle from its warming or cooling trend."""
    if origin.tzinfo is None:
        raise ValueError("the origin needs a UTC offset, as in 2024-03-01 00:00+07:00")
    return fit_daily_cycles(read_table(spark, data_dir, "observations"), origin)
