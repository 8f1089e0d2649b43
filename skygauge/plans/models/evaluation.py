"""Model evaluation on held-out data."""

import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from skygauge.sources.files import SharedPath

log = logging.getLogger(__name__)


def write_error_metrics(
    predictions: DataFrame,
    actual_col: str,
    predicted_col: str,
    baseline_col: str,
    out_dir: str,
) -> dict[str, float | None]:
    """Write the mean absolute errors of a model and of its baseline to ``errors.json``."""
    summary = predictions.agg(
        count("*").alias("n_tested"),
        avg(F.abs(col(predicted_col) - col(actual_col))).alias("model_error"),
        avg(F.abs(col(baseline_col) - col(actual_col))).alias("baseline_error"),
    )
    metrics = summary.first().asDict()
    path = SharedPath(predictions.sparkSession, f"{out_dir}/errors.json")
    path.write_text(json.dumps(metrics, indent=2))
    log.info("%s against %s: %s", predicted_col, baseline_col, metrics)
    return metrics
