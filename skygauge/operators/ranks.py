"""Exact order statistics for groups of any size.

Values are first counted per bucket (``band``), using any order-preserving bucketing such as whole
degrees. The counts identify which buckets contain a requested rank. Only those buckets are sorted,
so no task has to sort or hold an entire group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, call_function, col, lit, when

from skygauge.operators.joins import null_safe_join

# Maps a group's size to a 1-based rank within the group.
RankFn = Callable[[Column], Column]


def nearest_rank(percent: int) -> RankFn:
    """Return a rank function computing ceil(percent / 100 * n) without floating-point error."""
    return lambda n: call_function("div", n * percent + 99, lit(100))


def lower_middle(n: Column) -> Column:
    """Return the rank of the median, or of the lower middle value if ``n`` is even."""
    return nearest_rank(50)(n)


def upper_middle(n: Column) -> Column:
    """Return the rank of the median, or of the upper middle value if ``n`` is even."""
    return n + 1 - lower_middle(n)


def find_buckets_at_ranks(
    counts: DataFrame, keys: Sequence[str], ranks: Mapping[str, RankFn]
) -> DataFrame:
    """Return the buckets in each group that contain any of the requested ``ranks``.

    Each row of ``counts`` represents ``n`` values in the bucket ``band``. The result includes the
    group size (``n_total``) and the number of values in lower buckets (``n_below``).
    """
    bucket_window = Window.partitionBy(*keys).orderBy("band")
    full_frame = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n, n_below = col("n"), col("n_below")
    contains_rank = [
        rank_fn(col("n_total")).between(n_below + 1, n_below + n)
        for rank_fn in ranks.values()
    ]
    return (
        counts.groupBy(*keys, "band")
        .agg(F.sum(n).alias("n"))
        .withColumns(
            {
                "n_below": F.sum(n).over(bucket_window) - n,
                "n_total": F.sum(n).over(full_frame),
            }
        )
        .filter(array_contains(array(*contains_rank), True))
        .drop("n")
    )


def find_values_in_buckets(
    bucket_values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFn],
) -> DataFrame:
    """Return one row per group with its size ``n`` and the value at each named ascending rank.

    ``bucket_values`` is the output of ``find_buckets_at_ranks`` joined to the values in those
    buckets, where each row represents ``n`` occurrences of its ``value_col``.
    """
    cumulative_count = col("n_below") + F.sum("n").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    rank_aggs = [
        F.min(when(col("_reached") >= rank_fn(col("n_total")), col(value_col))).alias(
            name
        )
        for name, rank_fn in ranks.items()
    ]
    grouped = bucket_values.withColumn("_reached", cumulative_count).groupBy(*keys)
    return grouped.agg(F.max("n_total").alias("n"), *rank_aggs)


def find_values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    band: Column,
    ranks: Mapping[str, RankFn],
) -> DataFrame:
    """Find each group's values at ``ranks``, given rows of ``value_col`` with frequency ``n``."""
    bucketed = counts.select(*keys, value_col, "n", band.alias("band"))
    bucket_values = null_safe_join(
        bucketed, find_buckets_at_ranks(bucketed, keys, ranks), [*keys, "band"]
    )
    return find_values_in_buckets(bucket_values, keys, value_col, ranks)


def compute_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, band: Column
) -> DataFrame:
    """Return each group's size ``n`` and ``median``, the mean of its middle values."""
    middle_ranks = {"lower": lower_middle, "upper": upper_middle}
    middle_values = find_values_at_ranks(counts, keys, value_col, band, middle_ranks)
    return middle_values.select(
        *keys, "n", ((col("lower") + col("upper")) / 2).alias("median")
    )
