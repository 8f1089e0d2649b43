"""Producer service that repeatedly polls the provider for a list of locations."""

import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skygauge.functions.times import period_start
from skygauge.operators.joins import null_safe_join
from skygauge.operators.locations import check_coordinates, filter_valid_locations
from skygauge.operators.lookup import (
    COORDINATE_COLUMNS,
    RequestLimits,
    distinct_coordinates,
    fetch_current_conditions,
)
from skygauge.operators.messages import encode
from skygauge.operators.readings import (
    get_accepted_observations,
    reading_rejection_reason,
)
from skygauge.schemas import MEASURES, PLACE_KEY
from skygauge.sources.files import SharedPath
from skygauge.sources.location_lists import LocationListError, load_location_list
from skygauge.sources.provider import Provider
from skygauge.sources.topics import Topic
from skygauge.streaming.runtime import (
    LIVE_TRIGGER,
    checkpoint_path,
    running,
    start_foreach_batch,
)
from skygauge.workspace import scratch_folder, materialise

POLL_INTERVAL_S = 30

POLL_LOG_SCHEMA = (
    "poll_id bigint, polled_at timestamp_ntz, status string, n_locations bigint, n_sent bigint, "
    "n_rejected bigint, wait_s double, error_text string"
)

log = logging.getLogger(__name__)


def _materialise_poll_input(df: DataFrame, out_dir: str) -> DataFrame:
    """Materialise a poll input under ``out_dir``, as a poller may outlive the shared folder's contents."""
    return materialise(
        df, str(SharedPath(df.sparkSession, f"{out_dir}/loaded").fresh())
    )


def load_pollable_locations(
    spark: SparkSession, list_path: str, out_dir: str
) -> DataFrame:
    """Load a location list, and add entries with unusable coordinates to ``rejected_locations``."""
    locations_df = load_location_list(spark, list_path)
    rejected_df = check_coordinates(locations_df).dropna(subset="reject_reason")
    rejected_df = rejected_df.withColumn("loaded_at", current_timestamp())
    rejected_df.write.mode("append").parquet(f"{out_dir}/rejected_locations")
    valid_df = _materialise_poll_input(
        filter_valid_locations(locations_df).select(*PLACE_KEY, *COORDINATE_COLUMNS),
        out_dir,
    )
    if valid_df.isEmpty():
        raise LocationListError(f"no location has usable coordinates: {list_path}")
    return valid_df


class PollOutcome(NamedTuple):
    """Result of a poll. ``status`` is 'published', 'provider_failed' or 'publish_failed'."""

    status: str
    epoch_s: int
    n_sent: int = 0
    n_rejected: int = 0
    error_text: str | None = None


@dataclass(frozen=True)
class Poller:
    """Polls ``locations`` and publishes one message per location.

    ``out_dir`` holds the checkpoint and the tables ``poll_log``, ``lost_polls`` and
    ``rejected_readings``. ``clock`` returns a poll's timestamp in epoch seconds. All its messages
    share that timestamp, so they fall in the same window. ``sleep`` overrides the wait between polls.
    """

    locations: DataFrame
    provider: Provider
    topic: Topic
    out_dir: str
    limits: RequestLimits = RequestLimits()
    clock: Callable[[int], float] = lambda poll_id: time.time()
    sleep: Callable[[float], None] | None = None

    @cached_property
    def _coordinates(self) -> DataFrame:
        """Distinct coordinates to request, materialised once so that fetching needs no shuffle."""
        return _materialise_poll_input(
            distinct_coordinates(self.locations, self.limits), self.out_dir
        )

    def poll(self, poll_id: int) -> PollOutcome:
        """Poll once, publishing nothing if any request fails. Errors are returned in the outcome."""
        outcome, failure_status = None, "provider_failed"
        try:
            with scratch_folder(self.locations.sparkSession, "poll") as scratch_dir:
                fetch_args = (
                    self._coordinates,
                    self.provider,
                    scratch_dir,
                    poll_id,
                    self.limits,
                )
                responses_df = fetch_current_conditions(*fetch_args, give_up=True)
                epoch_s = int(self.clock(poll_id))
                readings_df = null_safe_join(
                    self.locations, responses_df, COORDINATE_COLUMNS
                ).withColumns(
                    {
                        "polled_at": period_start(lit(epoch_s), 1),
                        "reason": reading_rejection_reason(is_listed=lit(True)),
                    }
                )
                n_sent, n_rejected, request_error = readings_df.agg(
                    count_if(isnull("reason")),
                    count("reason"),
                    F.min(when(~col("is_answered"), col("error_text"))),
                ).first()
                if request_error is not None:
                    return PollOutcome(
                        failure_status, epoch_s, error_text=request_error
                    )

                failure_status = "publish_failed"
                self.topic.publish(encode(get_accepted_observations(readings_df)))
                outcome = PollOutcome("published", epoch_s, n_sent, n_rejected)
                if n_rejected:
                    output_columns = (
                        "polled_at",
                        *PLACE_KEY,
                        *COORDINATE_COLUMNS,
                        *MEASURES,
                        "error_text",
                        "reason",
                    )
                    rejected_df = readings_df.dropna(subset="reason").select(
                        *output_columns
                    )
                    self._append(rejected_df, "rejected_readings")
        except Exception as error:
            log.exception("poll %d met an error", poll_id)
            failed_outcome = PollOutcome(
                failure_status, int(self.clock(poll_id)), error_text=repr(error)
            )
            return outcome or failed_outcome
        return outcome

    def _append(self, df: DataFrame, table_name: str) -> None:
        df.write.mode("append").parquet(f"{self.out_dir}/{table_name}")

    def _record(self, poll_id: int, outcome: PollOutcome, **metrics: float) -> None:
        """Append the outcome to the poll log. Write errors are logged and do not stop polling."""
        is_failed = outcome.status != "published"
        log.log(
            logging.WARNING if is_failed else logging.INFO,
            "poll %d: %s",
            poll_id,
            outcome,
        )
        values = {"poll_id": poll_id, **outcome._asdict(), **metrics}
        columns = {name: lit(value) for name, value in values.items()}
        columns["polled_at"] = period_start(columns["epoch_s"], 1)
        outcome_df = self.locations.sparkSession.range(1, numPartitions=1).withColumns(
            columns
        )
        log_entry_df = outcome_df.to(StructType.fromDDL(POLL_LOG_SCHEMA))
        try:
            self._append(log_entry_df, "poll_log")
            if is_failed:
                self._append(
                    log_entry_df.select("poll_id", "polled_at", "error_text"),
                    "lost_polls",
                )
        except Exception:
            log.exception("poll %d could not be recorded", poll_id)

    def read_log(self) -> DataFrame:
        """Return one row per poll, including its message count and the wait before the next poll."""
        reader = self.locations.sparkSession.read.schema(POLL_LOG_SCHEMA)
        return reader.parquet(f"{self.out_dir}/poll_log")

    def run(
        self,
        interval_s: float = POLL_INTERVAL_S,
        n_polls: int | None = None,
        alongside: StreamingQuery | None = None,
    ) -> None:
        """Poll once per micro-batch of a rate stream, indefinitely or ``n_polls`` times.

        Raises if the topic is unreachable at startup. After that, poll errors do not stop the run:
        the poller waits ``interval_s``, or twice that after a failed publish, and continues.
        Failed polls are not backfilled, since the provider only serves current conditions. The run
        also stops when the ``alongside`` query terminates, and propagates any error from it.
        """
        spark = self.locations.sparkSession
        self.topic.check(spark)
        stop_event, n_locations = threading.Event(), self.locations.count()
        n_completed = wait_s = 0

        def on_tick(tick_df: DataFrame, poll_id: int) -> None:
            nonlocal n_completed, wait_s
            (self.sleep or stop_event.wait)(wait_s)
            if n_completed != n_polls and not stop_event.is_set():
                outcome = self.poll(poll_id)
                wait_s = interval_s * (2 if outcome.status == "publish_failed" else 1)
                self._record(poll_id, outcome, n_locations=n_locations, wait_s=wait_s)
                n_completed += 1
            if n_completed == n_polls:
                stop_event.set()

        ticks_df = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        with running(
            start_foreach_batch(
                ticks_df, on_tick, checkpoint_path(self.out_dir), LIVE_TRIGGER
            )
        ) as poll_query:
            monitored_queries = (
                [poll_query] if alongside is None else [poll_query, alongside]
            )
            try:
                while not stop_event.wait(0.2):
                    if any(
                        query.awaitTermination(0.001) for query in monitored_queries
                    ):
                        break
            finally:
                stop_event.set()
