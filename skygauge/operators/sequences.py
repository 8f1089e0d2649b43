"""Window operations on ordered series that are too large for a single task.

A window function sorts all rows of a partition key in one task. These operators split each series
into *blocks*, process the blocks independently, and then resolve block boundaries using at most
two rows per block. ``block`` is any expression that is non-decreasing in the sort order, such as
the column added by ``assign_balanced_blocks``. It affects only partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from math import ceil, inf, nan

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    floor,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from skygauge.operators.groups import LoadEstimate, estimate_load

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def assign_balanced_blocks(df: DataFrame, position: Column) -> DataFrame:
    """Add a ``block`` id that increases with numeric ``position``, about two blocks per task.

    Block boundaries are quantiles, estimated in an initial pass over that column alone. Dense
    ranges are therefore split more finely, and a larger cluster gets more blocks.
    """
    spark = df.sparkSession
    n_shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = 2 * max(n_shuffle_partitions, spark.sparkContext.defaultParallelism)
    return _assign_quantile_blocks(df, position, n_blocks)


def assign_series_blocks(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    load: LoadEstimate | None = None,
) -> DataFrame:
    """Add a ``block`` id that increases with ``position`` for skewed keys only.

    Long series are split into blocks of about a quarter of a task's rows, regardless of length.
    Short series stay in one block. Pass ``load`` to reuse an existing estimate for ``keys``.
    """
    load = load or estimate_load(df, keys)
    position_if_skewed = when(load.is_crowded, position).otherwise(nan)
    return _assign_quantile_blocks(
        df, position_if_skewed, max(ceil(2 * load.crowding), 1)
    )


def _assign_quantile_blocks(
    df: DataFrame, position: Column, n_blocks: int
) -> DataFrame:
    """Assign blocks by ``position`` quantile. NaNs don't affect splits and share a separate block."""
    positioned = df.withColumn("_position", position.cast("double"))
    probabilities = [i / n_blocks for i in range(1, n_blocks)]
    quantiles = (
        positioned.approxQuantile("_position", probabilities, 0.25 / n_blocks)
        if probabilities
        else []
    )
    splits = set(quantiles) or {0.0}
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(splits), inf], inputCol="_position", outputCol="block"
    )
    blocked = (
        bucketizer.setHandleInvalid("keep").transform(positioned).drop("_position")
    )
    return blocked.withColumn("block", col("block").cast("int"))


def with_row_number(df: DataFrame, order: str) -> DataFrame:
    """Add a 0-based row ``number``, ordered by the unique column ``order``.

    Only the per-block counts are shuffled to a single partition.
    """
    blocked = assign_balanced_blocks(df, col(order))
    n_preceding = zeroifnull(
        F.sum("count").over(_preceding_frame(Window.orderBy("block")))
    )
    block_offsets = (
        blocked.groupBy("block").count().select("block", n_preceding.alias("_start"))
    )
    row_number = (
        col("_start")
        + F.row_number().over(Window.partitionBy("block").orderBy(order))
        - 1
    )
    return blocked.join(block_offsets, "block").select(
        *df.columns, row_number.alias("number")
    )


def _apply_two_pass_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    transform: WindowTransform,
    is_resolved: Column,
    wanted: Column | None,
) -> DataFrame:
    """Apply ``transform`` within each block, then across the unresolved rows of each series.

    Resolved rows keep their block in the second pass to avoid skew. Those that fail the ``wanted``
    predicate are dropped before the second shuffle.
    """
    wanted = lit(True) if wanted is None else wanted
    # Spark compares the first sort column before full rows, and a hash ties less often than a name.
    window = Window.partitionBy("_hash", *keys, "_block").orderBy(*order)

    def apply_pass(input_df: DataFrame, block_id: Column) -> DataFrame:
        blocked = input_df.withColumn("_block", block_id)
        return transform(blocked.withColumn("_hash", xxhash64(*keys, "_block")), window)

    first_pass = apply_pass(df, block).filter(~is_resolved | wanted)
    second_pass = apply_pass(first_pass, when(is_resolved, col("_block")))
    return second_pass.filter(wanted).drop("_block", "_hash")


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    wanted: Column | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next``: the lag and lead of the non-key columns within each series.

    They are null at the ends of a series. ``order`` must be unique within a series.
    ``wanted`` is an optional predicate that is cheaper than filtering the result afterwards.
    """
    row_struct = struct(*[name for name in df.columns if name not in keys])

    def fill_adjacent(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {
                "previous": coalesce("previous", lag(row_struct).over(window)),
                "next": coalesce("next", lead(row_struct).over(window)),
            }
        )

    initial_df = df.withColumns({"previous": lit(None), "next": lit(None)})
    has_both_neighbours = col("previous").isNotNull() & col("next").isNotNull()
    return _apply_two_pass_window(
        initial_df, keys, order, block, fill_adjacent, has_both_neighbours, wanted
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value_col: str,
    sum_cols: Sequence[str] = (),
    wanted: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``value_col``.

    ``first`` and ``last`` hold the ``order`` columns of the run's endpoints, and ``following`` those
    of the next row, if any. ``n_rows`` is the run length, and ``sum_cols`` are summed over the run.
    ``wanted`` is an optional predicate that is cheaper than filtering the result afterwards.
    """
    additive_cols = ("n_rows", *sum_cols)

    def merge_runs(partial_runs: DataFrame, window: WindowSpec) -> DataFrame:
        """Merge each sequence of adjacent partial runs with the same value into its last row."""
        is_adjacent_to_next = col("following").isNull() & col("_next_first").isNotNull()
        start_after_previous = lag("_next_first").over(window)
        pre_merge_cols = {
            "_next_first": lead("first").over(window),
            "_next_value": lead(value_col).over(window),
            "_very_first": first("first").over(_cumulative_frame(window)),
            **{
                name: F.sum(name).over(_cumulative_frame(window))
                for name in additive_cols
            },
        }
        post_merge_cols = {
            "first": coalesce(start_after_previous, "_very_first"),
            "following": coalesce("following", "_next_first"),
            "_has_previous": start_after_previous.isNotNull(),
            **{
                name: col(name) - lag(name, 1, 0).over(window) for name in additive_cols
            },
        }
        return (
            partial_runs.withColumns(pre_merge_cols)
            .filter(
                ~(is_adjacent_to_next & col("_next_value").eqNullSafe(col(value_col)))
            )
            .withColumns(post_merge_cols)
            .withColumn("last", struct(*order))
        )

    initial_run_cols = {
        "first": struct(*order),
        "following": lit(None),
        "n_rows": lit(1),
    }
    is_interior_run = col("_has_previous") & col("following").isNotNull()
    runs = _apply_two_pass_window(
        df.withColumns(initial_run_cols),
        keys,
        order,
        block,
        merge_runs,
        is_interior_run,
        wanted,
    )
    return runs.select(*keys, value_col, "first", "last", "following", *additive_cols)


def compute_preceding_max(
    df: DataFrame, order_col: str, value_col: str, block_size: int = 86_400
) -> DataFrame:
    """For each distinct integer in ``order_col``, return the max ``value_col`` over all lower ones.

    The max is null if there are none. Only per-block maxima are sorted in a single partition: by
    default, one row per day when ``order_col`` is in seconds.
    """
    blocked = (
        df.groupBy(order_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_block", floor(col(order_col) / block_size))
    )
    preceding_block_maxima = (
        blocked.groupBy("_block")
        .agg(F.max(value_col).alias(value_col))
        .select(
            "_block",
            F.max(value_col)
            .over(_preceding_frame(Window.orderBy("_block")))
            .alias("_carried"),
        )
    )
    in_block_max = F.max(value_col).over(
        _preceding_frame(Window.partitionBy("_block").orderBy(order_col))
    )
    return blocked.join(preceding_block_maxima, "_block", "left").select(
        order_col, greatest(in_block_max, "_carried").alias(value_col)
    )
