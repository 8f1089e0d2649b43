"""Compare the sketch-based approximate jobs with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql.functions import col, concat, lit, reverse

from skygauge.plans.climate.sketches import (
    QUANTILES,
    approx_reporting_places,
    approx_temperature_quantiles,
    count_reporting_places,
    build_hourly_sketches,
)
from tests.comparison import assert_rows_equal, connect, collect_rows
from tests.rows import START_S


def archive(data_dir):
    """Return (city, province, temperature, local hour) for observations with a valid timestamp."""
    with connect(data_dir) as connection:
        rows = connection.sql(
            "SELECT city, province, temperature, epoch_s FROM observations"
        )
        return [
            (*values, datetime(1970, 1, 1, 7) + timedelta(hours=epoch_s // 3600))
            for *values, epoch_s in rows.fetchall()
            if epoch_s and 946684800 <= epoch_s < 4102444800
        ]


def test_quantile_rank_error_is_within_one_percent(spark, any_data):
    groups = defaultdict(list)
    for _, province, temperature, hour in archive(any_data):
        if temperature is not None and -90 <= temperature <= 60:
            for day in (hour.date(), None):
                groups[province, day].append(temperature)

    result = collect_rows(approx_temperature_quantiles(spark, any_data))

    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for province, day, n_obs, *estimates in result:
        values = sorted(groups[province, day])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            n_below = bisect_left(values, estimate)
            n_at_or_below = bisect_right(values, estimate)
            assert n_below < n_at_or_below
            assert (
                n_below <= (quantile + 0.01) * n_obs + 1
                and n_at_or_below >= (quantile - 0.01) * n_obs - 1
            )


def test_approx_reporting_places_is_close_to_exact_distinct_count(spark, any_data):
    places_by_period = defaultdict(list)
    for city, province, _, hour in archive(any_data):
        for period in [("hour", hour), ("day", hour.replace(hour=0)), ("all", None)]:
            places_by_period[period].append((city, province))

    result = collect_rows(approx_reporting_places(spark, any_data))

    assert_rows_equal(
        [row[:3] for row in result],
        [(*key, len(rows)) for key, rows in places_by_period.items()],
    )
    for grain, start, _, estimate in result:
        exact = len(set(places_by_period[grain, start]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    observations = spark.range(0, 120_000, numPartitions=1).select(
        concat(lit("Town "), "id").alias("city"),
        lit("North").alias("province"),
        (col("id") % 2 * 3600.0 + START_S).alias("epoch_s"),
    )
    baseline = count_reporting_places(build_hourly_sketches(observations))
    for _, _, exact, estimate in collect_rows(baseline):
        assert abs(estimate - exact) <= 0.03 * exact

    shuffled_duplicates = observations.union(observations).repartition(
        5, reverse("city")
    )
    result = count_reporting_places(build_hourly_sketches(shuffled_duplicates))
    assert_rows_equal(result.drop("n_obs"), collect_rows(baseline.drop("n_obs")))
