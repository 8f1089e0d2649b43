"""Heavy-hitter detection: find the places with the most messages using a fixed number of counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from skygauge.schemas import PLACE_KEY
from skygauge.sources.snapshots import SnapshotTable
from skygauge.sources.tables import Partitioning
from skygauge.sources.topics import stream_recorded_topic
from skygauge.streaming.view import FoldedView, add_up
from skygauge.workspace import cached


class HeavyHitters(FoldedView):
    """Finds every place with at least ``min_share`` of all messages, using a Misra-Gries summary.

    Each batch is counted exactly and merged into the counters. The top ``n_counters`` are retained,
    each decremented by the next largest count. ``slack``, the sum of these decrements, bounds the
    undercount and never exceeds 1 / ``n_counters`` of all messages, regardless of batching (Agarwal
    et al., "Mergeable summaries", 2012). Places within this error bound of the threshold may be
    reported as false positives.
    """

    SCHEMA = "city string, province string, n bigint, slack bigint, n_total bigint"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        min_share: float = 0.005,
        n_counters: int = 2000,
    ):
        if n_counters * min_share < 1:
            raise ValueError(f"{n_counters} counters could miss a share of {min_share}")
        super().__init__(spark, out_dir)
        self.min_share = min_share
        self.n_counters = n_counters
        path = f"{self.out_dir}/counters"
        self.table = SnapshotTable(spark, path, self.SCHEMA, Partitioning.undivided())

    def summarise(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.groupBy(*PLACE_KEY).agg(count("*").alias("n"))

    def fold(self, changes_df: DataFrame, batch_id: int) -> None:
        n_new = changes_df.agg(F.sum("n")).first()[0]
        if not n_new or self.table.holds_batch(batch_id):
            return
        existing_df = self.table.read()
        error_bound, n_total = existing_df.select("slack", "n_total").first() or (0, 0)
        counts_df = add_up(PLACE_KEY, ["n"])(
            existing_df.select(*PLACE_KEY, "n").unionByName(changes_df)
        )
        with cached(
            counts_df.orderBy(desc("n"), *PLACE_KEY).limit(self.n_counters + 1)
        ) as top_counts_df:
            n_places, min_count = top_counts_df.agg(count("*"), F.min("n")).first()
            decrement = min_count if n_places > self.n_counters else 0
            # Retain zeroed counters until the next batch, so there is always a row to store the totals.
            updated_columns = {
                "n": col("n") - decrement,
                "slack": lit(error_bound + decrement),
                "n_total": lit(n_total + n_new),
            }
            self.table.replace(
                top_counts_df.withColumns(updated_columns), batch_id=batch_id
            )

    def read(self) -> DataFrame:
        is_candidate = (col("n") + col("slack")) / col("n_total") >= self.min_share
        candidates_df = self.table.read().filter(is_candidate)
        return candidates_df.select(
            *PLACE_KEY, col("n").alias("approx_messages"), "n_total"
        )


def dominant_places_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect places polled by too many feeds, with bounded state regardless of the number of places."""
    return HeavyHitters(spark, out_dir).catch_up(stream_recorded_topic(spark, data_dir))
