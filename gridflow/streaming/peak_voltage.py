"""The peak-voltage job: per-minute maximum voltage of the sensor topic,
published as one JSON message per closed window, with a current-peak gauge.

The event time is a parameter: the record timestamp, the reading's own
timestamp (JSON readings), or the processing clock, under which a replay
gives a different answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow import config
from gridflow.functions import messages as M
from gridflow.functions.timecols import epoch_to_timestamp
from gridflow.sinks.lake import lake_stream_writer
from gridflow.sinks.metrics import MetricsTable
from gridflow.sinks.topics import TopicSink

PEAK_METRIC = "current_peak"


def readings_for_peak(records: DataFrame, *, decode: str | None = "delimited", clock: str = "record") -> DataFrame:
    """Project records to (voltage, event_time) under a decoder and a clock.

    decode: 'delimited' (field 1 of comma-separated text), 'json', or None for
    readings that have both columns already, such as timely minute maxima.
    clock: 'record' (broker timestamp), 'reading' (JSON timestamp) or
    'processing' (the micro-batch's clock). Rows without an event time are
    left out."""
    reading_ts = None
    if decode is None:
        return records.select("voltage", "event_time").where(F.col("event_time").isNotNull())
    if decode == "delimited":
        voltage = M.delimited_field(M.payload_text("value"), 1, "double")
    elif decode == "json":
        records = M.select_parsed(records, "reading", "timestamp")
        voltage = F.col("r.voltage")
        reading_ts = epoch_to_timestamp(F.col("r.timestamp"))
    else:
        raise ValueError(f"unknown decoder {decode!r}")
    if clock == "record":
        event = F.col("timestamp")
    elif clock == "reading":
        if reading_ts is None:
            raise ValueError("the reading clock needs JSON readings")
        event = reading_ts
    elif clock == "processing":
        event = F.current_timestamp()
    else:
        raise ValueError(f"unknown clock {clock!r}")
    return records.select(voltage.alias("voltage"), event.alias("event_time")).where(F.col("event_time").isNotNull())


def windowed_peak(
    readings: DataFrame,
    *,
    size: str = config.WINDOW,
    watermark: str | None = config.WATERMARK,
    by: list[str] | None = None,
) -> DataFrame:
    """Watermarked tumbling-window maximum (stream or batch)."""
    src = readings.withWatermark("event_time", watermark) if watermark else readings
    keys = list(by or [])
    return src.groupBy(*keys, F.window("event_time", size).alias("w")).agg(F.max("voltage").alias("max_voltage")).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_voltage"
    )


@dataclass
class PeakGauge:
    """The current peak: maximum voltage of the latest window published. With a
    metrics table, every batch stores it there and ``restored`` finds it again."""

    window_start: object = None
    max_voltage: float | None = None

    def offer(self, start, value) -> None:
        if start is not None and (self.window_start is None or start >= self.window_start):
            self.window_start, self.max_voltage = start, value

    @staticmethod
    def restored(spark: SparkSession, metrics: MetricsTable) -> PeakGauge:
        peaks = metrics.read(spark).where(F.col("metric") == PEAK_METRIC)
        return PeakGauge(*peaks.agg(F.max_by(F.struct("at", "value"), F.struct("at", "batch_id")).alias("p")).select("p.*").first())


def publish_windows(sink: TopicSink, gauge: PeakGauge, metrics: MetricsTable | None = None):
    """foreachBatch callback: encode each emitted window as a JSON message,
    publish it from the executors, and update the gauge from an observed
    metric of the same pass (the batch is computed once)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        obs = Observation(f"peak_gauge_{batch_id}")
        latest = F.max_by(F.struct("window_start", "max_voltage"), "window_start")
        out = batch.select(
            "window_start",
            "window_end",
            "max_voltage",
            M.window_message("max_voltage", "window_start", "window_end").alias("value"),
            # a batch emits a window once
            F.concat_ws("-", F.lit(str(batch_id)), F.unix_micros("window_start")).alias("message_id"),
        ).observe(obs, latest.alias("latest"))
        sink.write(out, batch_id)
        row = obs.get.get("latest")
        if row is not None:
            gauge.offer(row["window_start"], row["max_voltage"])
            if metrics is not None:
                latest = batch.sparkSession.createDataFrame([(*row, PEAK_METRIC)], "at TIMESTAMP, value DOUBLE, metric STRING")
                metrics.write(latest, "peaks", batch_id)

    return publish


def start_peak_voltage(
    records: DataFrame,
    sink: TopicSink,
    checkpoint: str,
    *,
    decode: str | None = "delimited",
    clock: str = "record",
    output_mode: str = "append",
    trigger: dict | None = None,
    metrics: MetricsTable | None = None,
) -> tuple[StreamingQuery, PeakGauge]:
    """Start the job on a stream of broker records. Send errors fail the
    micro-batch (and the query); the checkpoint restores window state and the
    watermark on restart, and ``metrics`` the gauge."""
    gauge = PeakGauge.restored(records.sparkSession, metrics) if metrics else PeakGauge()
    peaks = windowed_peak(readings_for_peak(records, decode=decode, clock=clock))
    q = (
        peaks.writeStream.foreachBatch(publish_windows(sink, gauge, metrics))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return q, gauge


def start_window_max_per_meter(readings: DataFrame, path: str, checkpoint: str, *, trigger: dict | None = None) -> StreamingQuery:
    """Per-meter tumbling-minute maxima of readings (meter_id, voltage, event_time),
    appended to a lake folder as each window closes; state is evicted once the
    watermark passes. Hashing the state by (meter, window) spreads a busy
    meter's windows over all state partitions."""
    usable = readings.where(F.col("meter_id").isNotNull() & F.col("event_time").isNotNull())
    peaks = windowed_peak(usable, by=["meter_id"]).select("meter_id", "window_start", "max_voltage")
    return lake_stream_writer(peaks, path, checkpoint, trigger=trigger)


def start_windowed_sink(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    *,
    output_mode: str,
    decode: str | None = "json",
    clock: str = "reading",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-minute maxima in 'complete' or 'update' mode, written per micro-batch
    under ``<folder>/batch_id=<n>`` (a replayed batch replaces its own folder).
    Complete mode keeps every window in state and re-emits all of them."""
    watermark = None if output_mode == "complete" else config.WATERMARK
    peaks = windowed_peak(readings_for_peak(records, decode=decode, clock=clock), watermark=watermark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return (
        peaks.writeStream.foreachBatch(write)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
