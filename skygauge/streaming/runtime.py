"""Helpers for configuring, starting and stopping streaming queries."""

import logging
import math
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skygauge.session import is_local_mode, session_settings
from skygauge.sources.files import SharedPath
from skygauge.workspace import cached

Sink = Callable[[DataFrame, int], None]
Trigger = Mapping[str, bool | str]

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
# Run indefinitely, starting a micro-batch as soon as new data is available.
LIVE_TRIGGER: Trigger = {"processingTime": "0 seconds"}

STATE_PARTITIONS_SETTING = "spark.skygauge.statePartitions"

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROWS_PER_WRITER = 50_000

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# State grows with the number of places, so store it on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted filesystem, renames are atomic and Hadoop already writes checksums. Spark's defaults
# would write every checksum twice and spawn several processes for each rename.
_FILESYSTEM_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_settings_lock = threading.Lock()

log = logging.getLogger(__name__)


def processing_time_trigger(interval_s: float) -> Trigger:
    """Return a trigger that starts a micro-batch every ``interval_s`` seconds."""
    return {"processingTime": f"{round(interval_s * 1000)} milliseconds"}


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions for a new checkpoint.

    The count is fixed for the life of the checkpoint, and each partition adds overhead to every
    batch. If it is not configured, only local mode uses the core count alone, since a cluster may
    scale up later.
    """
    conf = spark.conf
    if configured_count := conf.get(STATE_PARTITIONS_SETTING, None) or conf.get(
        _SHUFFLE_PARTITIONS_SETTING, None
    ):
        return int(configured_count)
    min_partitions = (
        1 if is_local_mode(spark) else int(conf.get(_SHUFFLE_PARTITIONS_SETTING))
    )
    return max(min_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def _configure_writer(
    stream: DataFrame, checkpoint: str, trigger: Trigger, idle_batches: bool
) -> Iterator[DataStreamWriter]:
    """Yield a stream writer. Start it inside the block so the query inherits the temporary settings.

    Performance-only settings do not override values already set on the session.
    """
    spark = stream.sparkSession
    tuning_defaults = {
        **_ROCKSDB_STATE_SETTINGS,
        **(
            _FILESYSTEM_CHECKPOINT_SETTINGS
            if SharedPath(spark, checkpoint).is_mounted()
            else {}
        ),
    }
    required_settings = {
        # Filter late rows using the watermark from all earlier batches. By default it lags by one
        # more batch, so the result would depend on whether a no-data micro-batch ran in between.
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
    }
    with _settings_lock:
        required_settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            get_state_partition_count(spark)
        )
        missing_settings = {
            key: value
            for key, value in tuning_defaults.items()
            if not spark.conf.get(key, None)
        }
        with session_settings(spark, missing_settings | required_settings):
            yield stream.writeStream.option("checkpointLocation", checkpoint).trigger(
                **trigger
            )


def start_foreach_batch(
    stream: DataFrame, sink: Sink, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that passes the new or updated rows of each micro-batch to ``sink``.

    If the sink raises, the query stops, and the same batch is reprocessed on restart.
    """
    with _configure_writer(stream, checkpoint, trigger, idle_batches=False) as writer:
        return writer.outputMode("update").foreachBatch(sink).start()


def start_parquet_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger,
    partition_columns: Sequence[str] = (),
) -> StreamingQuery:
    """Append each finalised row to a Parquet table exactly once, even across restarts."""
    with _configure_writer(stream, checkpoint, trigger, idle_batches=True) as writer:
        return writer.partitionBy(*partition_columns).start(path, "parquet")


def checkpoint_path(out_dir: str) -> str:
    """Return a job's checkpoint path, next to its tables since neither is usable without the other."""
    return f"{out_dir}/checkpoint"


def skip_empty_batches(sink: Sink) -> Sink:
    """Wrap ``sink`` to skip empty batches, caching each batch so it is computed only once.

    A batch has as many partitions as the state store. It is coalesced according to its row count,
    so that a small batch needs only one file or one connection.
    """

    def write_if_not_empty(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() evaluates every partition, which a stateful query needs to commit its state.
            if n_rows := batch_df.count():
                sink(batch_df.coalesce(math.ceil(n_rows / _ROWS_PER_WRITER)), batch_id)
                log.info("batch %d: %d rows stored", batch_id, n_rows)

    return write_if_not_empty


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()


def await_termination(query: StreamingQuery) -> None:
    """Block until ``query`` terminates, and raise its error if it failed."""
    with running(query):
        query.awaitTermination()
