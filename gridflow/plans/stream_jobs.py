"""The streaming jobs, run over a recorded topic until caught up.

Each call takes a fresh folder under ``spark.checkpoint.dir`` for its
checkpoints and outputs, starts the job's query with ``availableNow`` and
returns what the job's sink holds afterwards.

The jobs on a reading's own clock follow the late-data rule of a stream with one
micro-batch per minute of record time. A first stream parses the records, counts
and leaves out late ones, and passes on minute maxima (``streaming.minutes``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow import config
from gridflow.config import new_run_folder, table_path
from gridflow.operators.profiles import hourly_curve
from gridflow.plans.common import table, topic
from gridflow.sinks.keyed import KeyedTable
from gridflow.sinks.metrics import MetricsTable
from gridflow.sinks.topics import TopicSink
from gridflow.sources.lake import scan_lake
from gridflow.sources.topics import TOPIC_COLUMNS, TOPIC_SCHEMA, half_offsets, read_topic_stream, record_feed
from gridflow.streaming import ingest as I
from gridflow.streaming import peak_voltage as P
from gridflow.streaming.control import run_until_caught_up, stop_after_batches
from gridflow.streaming.minutes import read_minute_maxima, start_minute_maxima
from gridflow.streaming.telemetry import start_decode_telemetry, start_profile_enrich

LOG = logging.getLogger(__name__)


def _messages_stream(spark: SparkSession, data_dir: str, name: str = "meter_messages", **kw) -> DataFrame:
    config.use_utc(spark)
    return read_topic_stream(spark, table_path(data_dir, name), **kw)


def _published_windows(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Parse the published window messages back into rows."""
    schema = "max_voltage DOUBLE, window STRUCT<start: STRING, end: STRING>"
    m = F.from_json(F.col("value").cast("string"), schema)
    raw = sink.read(spark).select(m.alias("m"), F.col("value").cast("string").alias("message"))
    return raw.select(
        F.to_timestamp("m.window.start").alias("window_start"),
        F.to_timestamp("m.window.end").alias("window_end"),
        F.col("m.max_voltage").alias("max_voltage"),
        "message",
    )


# --- ingest -----------------------------------------------------------------


def job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every sensor record into a new Parquet lake; read the lake back."""
    folder = new_run_folder(spark, "ingest")
    run_until_caught_up(I.start_ingest(_messages_stream(spark, data_dir), f"{folder}/lake", f"{folder}/ck"))
    return scan_lake(spark, f"{folder}/lake")


def job_ingest_restart(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """Stop the ingest stream after a committed batch, restart it on the same
    checkpoint, and read the lake back."""
    folder = new_run_folder(spark, "ingest-restart")
    files = record_feed(topic(spark, data_dir, "meter_messages"), f"{folder}/feed", slices=slices)

    def start():
        s = read_topic_stream(spark, f"{folder}/feed", max_files_per_trigger=files)
        return I.start_ingest(s, f"{folder}/lake", f"{folder}/ck")

    stop_after_batches(start(), 1)
    run_until_caught_up(start())
    return scan_lake(spark, f"{folder}/lake")


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings to the lake, the rest to a quarantine; returns the quarantine."""
    folder = new_run_folder(spark, "quarantine")
    q, _ = I.start_ingest_with_quarantine(
        _messages_stream(spark, data_dir), f"{folder}/lake", f"{folder}/quarantine", f"{folder}/ck"
    )
    run_until_caught_up(q)
    return spark.read.schema("partition INT, offset BIGINT, value BINARY, reason STRING").parquet(f"{folder}/quarantine").select(
        "partition", "offset", "value", "reason"
    )


def meter_latest_reading_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reading of every meter, kept up to date by the stream."""
    folder = new_run_folder(spark, "latest")
    latest = KeyedTable(f"{folder}/table", "meter_id", I.LATEST_SCHEMA)
    run_until_caught_up(I.start_latest_reading_upsert(_messages_stream(spark, data_dir), latest, f"{folder}/ck"))
    return latest.read(spark)


def stream_dedup_retries(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """Replay the topic in record-time order and drop producer retries."""
    folder = new_run_folder(spark, "dedup")
    files = record_feed(topic(spark, data_dir, "meter_messages"), f"{folder}/feed", slices=slices)
    s = read_topic_stream(spark, f"{folder}/feed", max_files_per_trigger=files)
    run_until_caught_up(I.start_dedup_retries(s, f"{folder}/out", f"{folder}/ck"))
    return I.read_deduplicated(spark, f"{folder}/out")


def stream_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the topic, read as a stream from the earliest position."""
    from gridflow.sinks.lake import lake_stream_writer

    folder = new_run_folder(spark, "source")
    s = _messages_stream(spark, data_dir, starting="earliest")
    run_until_caught_up(lake_stream_writer(s, f"{folder}/out", f"{folder}/ck"))
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder}/out").select(*TOPIC_COLUMNS)


def stream_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a consumer from half of each partition's greatest offset."""
    from gridflow.sinks.lake import lake_stream_writer

    folder = new_run_folder(spark, "resume")
    # One row per topic partition: a small, bounded parameter map.
    starting = {r["partition"]: r["start_offset"] for r in half_offsets(topic(spark, data_dir, "meter_messages")).collect()
                if r["partition"] is not None}
    s = _messages_stream(spark, data_dir, starting=starting)
    run_until_caught_up(lake_stream_writer(s, f"{folder}/out", f"{folder}/ck"))
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{folder}/out").select(*TOPIC_COLUMNS)


def stream_profile_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "enrich")
    curve = hourly_curve(table(spark, data_dir, "profile_knots"))
    q = start_profile_enrich(
        _messages_stream(spark, data_dir), table(spark, data_dir, "meters"), curve, f"{folder}/out", f"{folder}/ck"
    )
    run_until_caught_up(q)
    return spark.read.parquet(f"{folder}/out")


def stream_decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "telemetry")
    s = _messages_stream(
        spark, data_dir, "envelope_messages", topics=[config.TEMPERATURE_TOPIC, config.VOLTAGE_TOPIC, config.FORECAST_TOPIC]
    )
    run_until_caught_up(start_decode_telemetry(s, f"{folder}/out", f"{folder}/ck"))
    return spark.read.parquet(f"{folder}/out")


# --- peak voltage -------------------------------------------------------------


def job_peak_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated voltages windowed on record time; one JSON message per
    closed window is published; returns the published windows."""
    folder = new_run_folder(spark, "peak")
    sink = TopicSink(config.PEAK_VOLTAGE_TOPIC, f"{folder}/topic")
    q, _ = P.start_peak_voltage(_messages_stream(spark, data_dir), sink, f"{folder}/ck")
    run_until_caught_up(q)
    return _published_windows(spark, sink)


def job_peak_voltage_restart(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """Stop the peak job after a committed batch and restart it from its
    checkpoint; returns every window published by both runs."""
    folder = new_run_folder(spark, "peak-restart")
    files = record_feed(topic(spark, data_dir, "meter_messages"), f"{folder}/feed", slices=slices)
    sink = TopicSink(config.PEAK_VOLTAGE_TOPIC, f"{folder}/topic")

    def start():
        s = read_topic_stream(spark, f"{folder}/feed", max_files_per_trigger=files)
        return P.start_peak_voltage(s, sink, f"{folder}/ck")[0]

    stop_after_batches(start(), 1)
    run_until_caught_up(start())
    return _published_windows(spark, sink).select("window_start", "window_end", "max_voltage")


def job_peak_voltage_arrival_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maxima per minute of the processing clock, ignoring any time the data
    carries (update mode, so windows show while they are still open)."""
    folder = new_run_folder(spark, "peak-clock")
    q = P.start_windowed_sink(
        _messages_stream(spark, data_dir), f"{folder}/out", f"{folder}/ck", output_mode="update", decode="delimited",
        clock="processing",
    )
    run_until_caught_up(q)
    out = spark.read.parquet(f"{folder}/out")
    return out.groupBy("window_start", "window_end").agg(F.max_by("max_voltage", "batch_id").alias("max_voltage"))


def stream_complete_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete-mode maxima of JSON readings; the result is the last batch's table."""
    folder = new_run_folder(spark, "complete")
    q = P.start_windowed_sink(_messages_stream(spark, data_dir), f"{folder}/out", f"{folder}/ck", output_mode="complete")
    run_until_caught_up(q)
    out = spark.read.parquet(f"{folder}/out")
    last = out.agg(F.max("batch_id")).first()[0]
    return out.where(F.col("batch_id") == F.lit(last)).select("window_start", "window_end", "max_voltage")


def _timely_maxima(spark: SparkSession, data_dir: str, folder: str, per_meter: bool = False) -> DataFrame:
    """Reduce the sensor topic to minute maxima and report what came too late."""
    metrics = MetricsTable(f"{folder}/metrics")
    records = _messages_stream(spark, data_dir)
    run_until_caught_up(start_minute_maxima(records, f"{folder}/minutes", f"{folder}/ck-minutes", metrics=metrics, per_meter=per_meter))
    LOG.warning("%d records dropped as late", metrics.total(spark, "late_records"))
    return read_minute_maxima(spark, f"{folder}/minutes")


def job_peak_voltage_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute maxima of JSON readings on their own event time, published as one
    message per closed window; returns the published windows."""
    folder = new_run_folder(spark, "peak-json")
    sink = TopicSink(config.PEAK_VOLTAGE_TOPIC, f"{folder}/topic")
    q, _ = P.start_peak_voltage(_timely_maxima(spark, data_dir, folder), sink, f"{folder}/ck", decode=None)
    run_until_caught_up(q)
    return _published_windows(spark, sink).select("window_start", "window_end", "max_voltage")


def stream_update_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last emitted row per window in update mode: every window that kept a record."""
    folder = new_run_folder(spark, "update")
    maxima = _timely_maxima(spark, data_dir, folder)
    run_until_caught_up(P.start_windowed_sink(maxima, f"{folder}/out", f"{folder}/ck", output_mode="update", decode=None))
    last = F.max_by("max_voltage", "batch_id").alias("max_voltage")
    return spark.read.parquet(f"{folder}/out").groupBy("window_start", "window_end").agg(last)


def stream_window_max_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-meter minute maxima, each appended once its window closes."""
    folder = new_run_folder(spark, "meter-peaks")
    maxima = _timely_maxima(spark, data_dir, folder, per_meter=True)
    run_until_caught_up(P.start_window_max_per_meter(maxima, f"{folder}/out", f"{folder}/ck"))
    return spark.read.schema("meter_id INT, window_start TIMESTAMP, max_voltage DOUBLE").parquet(f"{folder}/out")
