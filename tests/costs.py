"""Measure a job's input and shuffle record counts from the Spark event log."""

import json
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from typing import NamedTuple

from skygauge.session import build_session


class Cost(NamedTuple):
    n_read: int
    n_shuffled: int


def _run_and_measure(job: Callable, data_dir: str, events: Path) -> Cost:
    spark_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": events.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "16k",
    }
    with build_session("local[2]", spark_conf) as spark:
        job(spark, data_dir).write.format("noop").mode("append").save()
    log_lines = next(events.glob("local-*")).read_text().splitlines()
    task_metrics = [
        event["Task Metrics"]
        for event in map(json.loads, log_lines)
        if "Task Metrics" in event
    ]
    return Cost(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
    )


def measure_job_cost(job: Callable, data_dir: str, events: Path) -> Cost:
    """Count the records read and shuffled to run ``job`` and evaluate its result once."""
    # Use a subprocess because event logging can only be enabled on a new session.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(_run_and_measure, job, data_dir, events).result()
