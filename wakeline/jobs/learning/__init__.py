"""Jobs that train a model on the earliest three quarters of the data and apply it to the rest."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wakeline.models.anomalies import score_periods
from wakeline.models.breach import predict_breaches
from wakeline.models.traffic import forecast_traffic
from wakeline.sources.tables import read_table

logger = logging.getLogger(__name__)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's record count for the next minute, so ingestion can scale ahead of the load.

    Returns one row per topic and test minute, with the actual and forecast counts. Logs the test error of the model
    and of a naive baseline that repeats the last count.
    """
    forecast = forecast_traffic(read_table(spark, data_dir, "log_records"))
    logger.info(
        "mean absolute test error: model %s, repeating the last count %s",
        forecast.error,
        forecast.baseline_error,
    )
    return forecast.predictions


def lag_breach_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a partition's lag will exceed the alert threshold within five minutes.

    Returns one row per test sample at or below the threshold, with the actual outcome. Logs the test ROC AUC of the
    model and of a baseline that ranks by current lag.
    """
    predictions = predict_breaches(read_table(spark, data_dir, "group_samples"))
    logger.info(
        "area under the test ROC curve: model %s, current lag %s",
        predictions.auc,
        predictions.baseline_auc,
    )
    return predictions.scores


def lag_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each series' baseline lag and throughput, and flag anomalous five-minute periods.

    Returns one row per series and period, with observed and baseline values, an anomaly score, and the ``cause`` of
    any anomaly.
    """
    return score_periods(
        read_table(spark, data_dir, "group_samples"),
        read_table(spark, data_dir, "topic_samples"),
    )
