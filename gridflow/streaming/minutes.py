"""Readings on their own clock, reduced to minutes as they arrive.

The first step of the jobs that window on event time. Each batch is parsed
once and reduced to one row per arrival minute, event minute and, if asked,
meter. From those rows the batch extends the table of watermarks, finds what
came too late, and passes on the rest as readings that stand for their minute.
A second stream windows them; maxima are the same as over all readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridflow import config
from gridflow.functions import messages as M
from gridflow.functions.timecols import epoch_to_timestamp, minute_index
from gridflow.operators.watermark import extend_watermarks, mark_late
from gridflow.sinks.metrics import MetricsTable, stacked

_CELL = "minute BIGINT, meter_id INT, event_time TIMESTAMP, voltage DOUBLE, records BIGINT"
_READING = "meter_id INT, voltage DOUBLE, event_time TIMESTAMP"


def json_readings(records: DataFrame) -> DataFrame:
    """(arrival, meter_id, voltage, event_time) of every record; NULLs where it is no JSON reading."""
    return M.select_parsed(records, "reading", F.col("timestamp").alias("arrival")).select(
        "arrival", "r.meter_id", "r.voltage", epoch_to_timestamp("r.timestamp").alias("event_time")
    )


def start_minute_maxima(
    records: DataFrame,
    folder: str,
    checkpoint: str,
    *,
    metrics: MetricsTable,
    per_meter: bool = False,
    delay_seconds: int = config.WATERMARK_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Reduce a stream of broker records to timely minute maxima in ``folder``.

    ``metrics`` gets, per hour of arrival, the number of ``records`` and of ``late_records``, and
    the ``max_voltage`` of those that were in time. A replayed batch extends the same
    watermarks and replaces its own rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, place = batch.sparkSession, f"batch_id={batch_id}"
        meter = F.col("meter_id") if per_meter else F.lit(None).cast("int")
        # whole seconds, as date_trunc takes a fifth of the time of parsing and grouping
        event_minute = F.floor(F.unix_seconds("event_time") / 60)
        keys = [minute_index("arrival").alias("minute"), meter.alias("meter_id"), event_minute.alias("event_minute")]
        cells = json_readings(batch).groupBy(*keys).agg(
            F.max("event_time").alias("event_time"), F.max("voltage").alias("voltage"), F.count("*").alias("records")
        )
        cells.drop("event_minute").write.mode("overwrite").parquet(f"{folder}/cells/{place}")
        cells = spark.read.schema(_CELL).parquet(f"{folder}/cells/{place}")

        minutes = cells.where("minute is not null").groupBy("minute").agg(F.max("event_time").alias("latest"))
        marks = "minute BIGINT, reach TIMESTAMP, watermark TIMESTAMP"
        known = spark.read.schema(marks).parquet(f"{folder}/watermarks/batch_id={batch_id - 1}") if batch_id else None
        extend_watermarks(minutes, known, delay_seconds).write.mode("overwrite").parquet(f"{folder}/watermarks/{place}")
        marked = mark_late(cells, spark.read.schema(marks).parquet(f"{folder}/watermarks/{place}"))

        timely = marked.where("event_time is not null and not late")
        timely.select("meter_id", "voltage", "event_time").write.mode("overwrite").parquet(f"{folder}/timely/{place}")
        hours = marked.groupBy(F.timestamp_seconds(F.floor(F.col("minute") / 60) * 3600).alias("hour")).agg(
            F.sum("records").alias("records"),
            F.sum(F.when(F.col("late"), F.col("records")).otherwise(0)).alias("late_records"),
            F.max(F.when(F.col("event_time").isNotNull() & ~F.col("late"), F.col("voltage"))).alias("max_voltage"),
        )
        metrics.write(stacked(hours, "hour", ["records", "late_records", "max_voltage"]), "readings", batch_id)

    return (
        records.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_minute_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """The timely maxima as a stream of readings (meter_id, voltage, event_time). Rows of
    a batch that was run again come twice, which no maximum notices."""
    return spark.readStream.schema(_READING).parquet(f"{folder}/timely/*")
