"""Aggregation by high-cardinality keys.

A plain ``groupBy`` partially aggregates each input split, then shuffles the groups to a fixed
number of tasks. When keys are nearly unique, both stages hold almost every row in memory, so task
memory grows with the table. This module shuffles first and scales the task count with the row count.
Only *hot keys*, which have too many rows for that, are partially aggregated before the shuffle.
"""

from bisect import bisect
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil, inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unix_date, xxhash64, zeroifnull

ROWS_PER_TASK_SETTING = "spark.skygauge.rowsPerTask"
# Lets Spark aggregate sorted rows one group at a time instead of holding all groups in memory.
SORT_AGGREGATE_CONF = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

_DEFAULT_ROWS_PER_TASK = 500_000
_SAMPLES_PER_HOT_KEY = 50


class LoadEstimate(NamedTuple):
    """The row count, required task count and key skew of a DataFrame.

    ``is_crowded`` is true for rows with a hot key. ``crowding`` is the estimated total number of
    such rows, as a multiple of the hot key threshold.
    """

    n_rows: int
    n_tasks: int
    is_crowded: Column
    crowding: float


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, None) or _DEFAULT_ROWS_PER_TASK)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``, no lower than the session's configured parallelism."""
    n_shuffle_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    )
    return max(
        ceil(n_rows / _get_rows_per_task(spark)),
        n_shuffle_partitions,
        spark.sparkContext.defaultParallelism,
    )


def estimate_load(
    df: DataFrame,
    keys: Sequence[str],
    coarser: LoadEstimate | None = None,
    n_rows: int | None = None,
) -> LoadEstimate:
    """Count the rows of ``df`` and sample it for hot keys that would fill at least half a task.

    There are at most about two hot keys per task. The estimate only affects partitioning, so a
    misclassified key does not change results. ``coarser`` is an estimate for the same rows on a
    subset of the keys. Passing it skips the count, and also the sampling if it has no hot keys,
    since a finer grouping then has none either. Passing ``n_rows`` skips only the count.
    """
    if coarser and not coarser.crowding:
        return coarser
    spark = df.sparkSession
    if n_rows is None:
        n_rows = coarser.n_rows if coarser else df.count()
    n_tasks = estimate_task_count(spark, n_rows)
    hot_key_threshold = max(
        n_rows / n_tasks / 2, _get_rows_per_task(spark) / 100, _SAMPLES_PER_HOT_KEY
    )
    key_hash, hot_key_counts = xxhash64(*keys), {}
    if n_rows >= hot_key_threshold:
        sample_counts = (
            df.sample(_SAMPLES_PER_HOT_KEY / hot_key_threshold, seed=0)
            .groupBy(key_hash)
            .count()
        )
        hot_key_counts = dict(
            sample_counts.filter(col("count") >= _SAMPLES_PER_HOT_KEY).collect()
        )
    hot_key_load = sum(hot_key_counts.values()) / _SAMPLES_PER_HOT_KEY
    return LoadEstimate(
        n_rows, n_tasks, key_hash.isin(sorted(hot_key_counts)), hot_key_load
    )


def _assign_tasks_by_day(
    df: DataFrame,
    keys: Sequence[str],
    day: Column,
    rows_per_day: Mapping[int, int],
    n_tasks: int,
) -> DataFrame:
    """Range-partition rows evenly by ``day`` and then a hash of ``keys``, adding a ``_task`` id.

    Boundaries come from ``rows_per_day``, avoiding the extra scan that ``repartitionByRange`` needs.
    """
    days = sorted(rows_per_day)
    cumulative_counts = list(accumulate(rows_per_day[epoch_day] for epoch_day in days))

    def compute_split(quantile: float) -> float:
        rank = quantile * cumulative_counts[-1]
        index = bisect(cumulative_counts, rank)
        return (
            days[index]
            + 1
            - (cumulative_counts[index] - rank) / rows_per_day[days[index]]
        )

    splits = {compute_split(task / n_tasks) for task in range(1, n_tasks) if days} or {
        0.0
    }
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(splits), inf], inputCol="_position", outputCol="_task"
    )
    position = day + pmod(xxhash64(*keys), lit(2**30)) / 2**30
    return (
        bucketizer.transform(df.withColumn("_position", position))
        .select(col("_task").cast("int"), *df.columns)
        .repartitionById(n_tasks, "_task")
    )


def group_by(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    together: Sequence[str] = (),
    coarser: LoadEstimate | None = None,
    date: Column | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, keeping the size of each task bounded.

    ``together`` is a subset of the keys to partition by, so a later window over those columns needs
    no shuffle. ``df`` is scanned several times, so materialise it if it is expensive to compute,
    and pass any existing ``coarser`` estimate from ``estimate_load``.

    Given a ``date`` determined by the keys, each task instead gets part of one date or a range of
    dates, so a date-partitioned write needs no further shuffle. Write with ``SORT_AGGREGATE_CONF`` set.
    """
    if date is None:
        load = estimate_load(df, keys, coarser)
    else:
        day = zeroifnull(unix_date(date))
        rows_per_day = dict(df.groupBy(day).count().collect())
        load = estimate_load(df, keys, coarser, n_rows=sum(rows_per_day.values()))
        if load.crowding:
            rows_per_day = dict(
                df.filter(~load.is_crowded).groupBy(day).count().collect()
            )

    def repartition(subset: DataFrame) -> DataFrame:
        return subset.repartition(load.n_tasks, *(together or keys))

    def aggregate(subset: DataFrame, *extra_keys: str) -> DataFrame:
        return subset.groupBy(*keys, *extra_keys).agg(*aggregates).drop(*extra_keys)

    regular_rows = df.filter(~load.is_crowded)
    hot_groups = aggregate(df.filter(load.is_crowded))
    if date is None:
        groups = aggregate(repartition(regular_rows))
        hot_groups = repartition(hot_groups)
    else:
        partitioned = _assign_tasks_by_day(
            regular_rows, keys, day, rows_per_day, load.n_tasks
        )
        groups = aggregate(partitioned.sortWithinPartitions(*keys, "_task"), "_task")
    return groups.union(hot_groups) if load.crowding else groups
