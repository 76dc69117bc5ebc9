"""Ingest streams: sensor records into the reading lake and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow.config import new_run_folder
from gridflow.functions import messages as M
from gridflow.functions.timecols import epoch_to_timestamp
from gridflow.operators.readings import decode_readings, tag_rejections
from gridflow.sinks.keyed import KeyedTable
from gridflow.sinks.lake import lake_stream_writer
from gridflow.sources.lake import LAKE_COLUMNS

LATEST_SCHEMA = "meter_id INT, event_time TIMESTAMP, voltage DOUBLE, readings BIGINT"


def stamp_processing_time(df: DataFrame, column: str = "processed_time") -> DataFrame:
    """Add the micro-batch's start time; all rows of a batch share it."""
    return df.withColumn(column, F.current_timestamp())


def lake_rows(records: DataFrame) -> DataFrame:
    """One stored reading per record: parsed fields and the processing stamp."""
    return stamp_processing_time(decode_readings(records)).select(*LAKE_COLUMNS)


def start_ingest(
    records: DataFrame, lake_path: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Append every record as a stored reading to the lake. The file sink's
    commit log gives exactly-once files across restarts."""
    return lake_stream_writer(lake_rows(records), lake_path, checkpoint, trigger=trigger)


class BatchCounts:
    """Per-batch counts reported by a stream, kept for monitoring."""

    def __init__(self) -> None:
        self.batches: dict[int, dict] = {}

    def record(self, batch_id: int, values: dict) -> None:
        self.batches[int(batch_id)] = dict(values)

    def total(self, name: str) -> int:
        return sum(int(v.get(name) or 0) for v in self.batches.values())


def start_ingest_with_quarantine(
    records: DataFrame,
    lake_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    counts: BatchCounts | None = None,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, BatchCounts]:
    """Valid readings to the lake, invalid records (with a reason) to a
    quarantine folder. Each batch tags its records once, stores them with no more
    than either side needs, and writes both sides from there under
    ``batch_id=<n>``, so a replayed batch replaces its own output. The counts of
    both sides are observed metrics of the tagging pass."""
    counts = counts or BatchCounts()
    tagged = stamp_processing_time(tag_rejections(records))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, is_bad = batch.sparkSession, F.col("reason").isNotNull()
        obs = Observation(f"quarantine_{batch_id}")
        source = [F.when(is_bad, F.col(c)).alias(c) for c in ("partition", "offset", "value")]
        slim = batch.select("r.*", "processed_time", "reason", *source).observe(
            obs, F.count(F.when(~is_bad, 1)).alias("valid"), F.count(F.when(is_bad, 1)).alias("quarantined")
        )
        folder = new_run_folder(spark, "tagged")
        slim.write.parquet(folder)
        stored = spark.read.schema(slim.schema).parquet(folder)
        stored.where(~is_bad).select(*LAKE_COLUMNS).write.mode("overwrite").parquet(f"{lake_path}/batch_id={batch_id}")
        bad = stored.where(is_bad).select("partition", "offset", "value", "reason")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        counts.record(batch_id, obs.get)

    q = (
        tagged.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return q, counts


def start_latest_reading_upsert(
    records: DataFrame, table: KeyedTable, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the latest reading per meter in a table of ``LATEST_SCHEMA`` rows.

    A streaming aggregate per meter keeps max((event_time, voltage)) and the
    reading count, and each batch merges the meters that it changed into the
    table; merging it again leaves the table unchanged. Ordering by (event_time,
    voltage) means a late reading never replaces a newer one, and ties keep
    the largest voltage (NaN largest, NULL smallest)."""
    readings = M.select_parsed(records, "reading").select(
        "r.meter_id", "r.voltage", epoch_to_timestamp("r.timestamp").alias("event_time")
    ).where(F.col("meter_id").isNotNull() & F.col("event_time").isNotNull())
    latest = readings.groupBy("meter_id").agg(
        F.max(F.struct("event_time", "voltage")).alias("latest"), F.count(F.lit(1)).alias("readings")
    ).select("meter_id", "latest.event_time", "latest.voltage", "readings")
    return (
        latest.writeStream.foreachBatch(table.merge)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


_DEDUPLICATED = "partition INT, offset BIGINT, key BINARY, value BINARY"
_REMEMBERED = "key BINARY, value BINARY, position STRING, last TIMESTAMP"


def start_dedup_retries(
    records: DataFrame, folder: str, checkpoint: str, *, delay_seconds: int = 600, trigger: dict | None = None
) -> StreamingQuery:
    """Drop producer retries: of keyed records with equal key and payload, keep the
    earliest by (timestamp, partition, offset). Records with a NULL key or
    payload are only compared by topic position (replayed copies). A copy that
    comes more than ``delay_seconds`` after the one before it is a new message.

    Batches must come in order of record time; how the records are dealt to them
    does not matter. Each batch stores its result under ``<folder>/batch_id=<n>``,
    with the last time of every message; the next batch looks at those of the
    latest ``delay_seconds`` only. A replayed
    batch starts from the same memory and replaces its own output."""
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    # time of the latest message in the batch just written, noted while writing it
    latest_of: dict[int, int | None] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = F.max(F.unix_micros("last")).alias("latest")
        both = F.col("key").isNotNull() & F.col("value").isNotNull()
        position = F.when(~both, F.concat_ws("/", "topic", "partition", "offset"))
        message = ["key", "value", "position"]
        # only the first copy within a span as long as the delay can be a new message,
        # so copies are combined before the shuffle, however many there are
        span = F.floor(F.unix_micros("timestamp") / (delay_seconds * 1_000_000))
        first = F.min(F.struct("timestamp", "partition", "offset"))
        messages = batch.withColumn("position", position).groupBy(*message, span.alias("span")).agg(first.alias("first"), F.max("timestamp").alias("last")).drop("span")
        if batch_id:
            before = batch.sparkSession.read.schema(_REMEMBERED).parquet(f"{folder}/batch_id={batch_id - 1}")
            if batch_id - 1 not in latest_of:  # the stream was started again
                latest_of[batch_id - 1] = before.agg(latest).first()["latest"]
            end = F.timestamp_micros(F.lit(latest_of.pop(batch_id - 1)).cast("long"))
            recent = before.where(F.col("last") >= end - delay).select(*message, "last")
            messages = messages.unionByName(recent, allowMissingColumns=True)
        in_order = Window.partitionBy(*message).orderBy(F.coalesce("first.timestamp", "last"), F.col("first").isNotNull())
        gap_before = F.coalesce(F.col("first.timestamp") - F.lag("last").over(in_order) > delay, F.lit(True))
        marked = messages.withColumn("kept", F.col("first").isNotNull() & gap_before)
        obs = Observation(f"messages_{batch_id}")
        out = marked.select("first.partition", "first.offset", *message, "last", "kept").observe(obs, latest)
        out.write.mode("overwrite").option("compression", "zstd").parquet(f"{folder}/batch_id={batch_id}")
        latest_of[batch_id] = obs.get["latest"]

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Records that ``start_dedup_retries`` kept."""
    stored = spark.read.schema(f"{_DEDUPLICATED}, kept BOOLEAN").parquet(folder)
    return stored.where("kept").select("partition", "offset", "key", "value")
