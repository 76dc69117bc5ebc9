"""Defaults shared by the jobs, and session helpers.

Every value here is a default that the functions accept as a parameter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Topic names used by the pipeline.
SENSOR_TOPIC = "sensor-data"
PEAK_VOLTAGE_TOPIC = "processed-voltage"
FEATURE_TOPIC = "forecast_topic"
PREDICTION_TOPIC = "predictions_topic"
TEMPERATURE_TOPIC = "temperature_data"
VOLTAGE_TOPIC = "voltage_data"
FORECAST_TOPIC = "forecast_data"

# Event-time windowing of the peak-voltage job.
WINDOW = "1 minute"
WATERMARK = "5 minutes"
WATERMARK_SECONDS = 300
TRIGGER = "1 minute"

# Model training defaults.
EXPERIMENT = "Voltage Prediction"
ALGORITHM = "LinearRegression"
SPLIT_SEED = 123
TRAIN_FRACTION = 0.8
# Elapsed days are counted from this instant (UTC), a Monday before the lake starts.
DAY_ORIGIN = "2026-01-05 00:00:00"

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: all hour and day boundaries are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; the deployment must set it, so that
    every executor and a restarted driver see the same files.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
