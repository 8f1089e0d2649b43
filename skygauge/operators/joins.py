"""Joins on nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column.

    Put the potentially skewed side on the left. Adaptive query execution splits a hot key across
    tasks only when both sides come directly from a shuffle. That always holds for a null-safe
    join, but not for a plain join to an aggregate on the same keys. Spark broadcasts a side
    automatically if it is small enough.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())
