"""Reports over readings and records. All aggregates here are algebraic or
sketch-based, so Spark combines them map-side: a meter that sends a tenth of
all readings adds one partial row per task, not a hot shuffle partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions import messages as M
from gridflow.functions.timecols import epoch_to_timestamp


def _valid(col: str) -> Column:
    return F.col(col).isNotNull() & ~F.isnan(col)


def peak_per_meter_minute(readings: DataFrame) -> DataFrame:
    """Per meter and tumbling minute: maximum voltage and the row count."""
    r = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    return r.groupBy("meter_id", F.date_trunc("minute", "event_time").alias("window_start")).agg(
        F.max("voltage").alias("max_voltage"), F.count(F.lit(1)).alias("readings")
    )


def meter_daily_summary(readings: DataFrame) -> DataFrame:
    """Per meter and UTC day: counts, min/max/mean of valid voltages, and the
    first and last event time."""
    r = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    v = F.when(_valid("voltage"), F.col("voltage"))
    return r.groupBy("meter_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(v).alias("valid_readings"),
        F.min(v).alias("min_voltage"),
        F.max(v).alias("max_voltage"),
        F.avg(v).alias("mean_voltage"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def daily_peak_by_class(readings: DataFrame, meter_classes: DataFrame) -> DataFrame:
    """Daily maximum and mean voltage per registry class.

    Readings are first reduced to one row per (meter, day) with count, sum,
    valid count and maximum; only that reduced table meets the registry in
    the join, so neither the reading volume nor a hot meter reaches the join.
    ``meter_classes`` has columns _mid (bigint) and meter_class."""
    r = readings.where(F.col("timestamp").isNotNull())
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    v = F.when(_valid("voltage"), F.col("voltage"))
    per_meter = r.groupBy("meter_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count(v).alias("nv"), F.sum(v).alias("sv"), F.max(v).alias("mv")
    )
    joined = per_meter.join(meter_classes, per_meter["meter_id"].cast("long") == meter_classes["_mid"], "left")
    return joined.groupBy("meter_class", "day").agg(
        F.sum("n").alias("readings"),
        F.max("mv").alias("max_voltage"),
        (F.sum("sv") / F.sum("nv")).alias("mean_voltage"),
    )


def orphan_readings(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Readings whose meter is NULL or absent from the registry, per meter id.

    Readings are pre-aggregated per meter id first; the anti-join then sees
    one row per meter id."""
    r = readings.withColumn("event_time", epoch_to_timestamp("timestamp"))
    per_meter = r.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    ids = meters.select(F.col("meter_id").cast("long").alias("_mid"))
    known = per_meter.join(ids, per_meter["meter_id"].cast("long") == ids["_mid"], "left_anti")
    return known.select("meter_id", "readings", "first_event", "last_event")


def voltage_quantiles_by_hour(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of day: exact count and approximate 5th, 50th and 95th
    percentile voltage (rank error at most 1/accuracy of the hour's rows)."""
    r = readings.where(F.col("timestamp").isNotNull() & _valid("voltage"))
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    q = F.percentile_approx("voltage", [0.05, 0.5, 0.95], accuracy)
    return r.groupBy(F.hour("event_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("q")
    ).select("hour", "readings", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def ingest_lag_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of event time: rows, approximate median and 99th percentile
    of the storage lag (processed_time minus event time, seconds), exact max."""
    r = readings.where(F.col("timestamp").isNotNull())
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("processed_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    r = r.withColumn("lag", lag)
    q = F.percentile_approx("lag", [0.5, 0.99], accuracy)
    return r.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("lag").alias("max_lag")
    ).select("day", "rows", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p99_lag"), "max_lag")


def late_arrival_by_hour(readings: DataFrame, watermark_seconds: int = 300) -> DataFrame:
    """Per UTC hour of event time: records, how many arrived more than the
    watermark and more than an hour late, and the largest lag. Expects
    columns timestamp (event, epoch seconds) and record_time."""
    r = readings.where(F.col("timestamp").isNotNull())
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("record_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    r = r.withColumn("lag", lag)
    return r.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("lag") > watermark_seconds, 1)).alias("late_5m"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
        F.max("lag").alias("max_lag_seconds"),
    )


def distinct_meters_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour of event time: exact record count and a HyperLogLog++
    estimate of distinct meters (relative standard deviation ``rsd``)."""
    r = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    return r.groupBy(F.date_trunc("hour", "event_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("meter_id", rsd).alias("meters")
    )


def partition_throughput(records: DataFrame) -> DataFrame:
    """Per topic, partition and UTC minute of record time: records, payload
    bytes, JSON readings and the offset range."""
    is_obj = F.col("_is_json")
    records = records.select("topic", "partition", "offset", "timestamp", "value", M.parsed_once(
        M.is_json_object(M.payload_text("value")).alias("_is_json")
    ))
    return records.groupBy("topic", "partition", F.date_trunc("minute", "timestamp").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("bytes"),
        F.count(F.when(is_obj, 1)).alias("json_readings"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def grid_minute_peak(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Per grid line and minute: distinct meters seen and maximum voltage.

    Readings are reduced to one row per (meter, minute) before they meet the
    registry, so the join carries at most one row per meter and minute."""
    r = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull())
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    per_meter = r.groupBy("meter_id", F.date_trunc("minute", "event_time").alias("window_start")).agg(
        F.max("voltage").alias("mv")
    )
    grid = meters.where(F.col("line_id").isNotNull()).select(F.col("meter_id").cast("long").alias("_mid"), "line_id")
    joined = per_meter.join(grid, per_meter["meter_id"].cast("long") == grid["_mid"], "inner")
    # After the per-(meter, minute) reduction each meter appears once per
    # minute, and the registry maps a meter to one line, so counting rows
    # counts distinct meters without a second distinct aggregation.
    return joined.groupBy("line_id", "window_start").agg(
        F.count(F.lit(1)).alias("meters_seen"), F.max("mv").alias("max_voltage")
    )


def voltage_excursions_daily(readings: DataFrame, nominal: float = 230.0, surge_share: float = 0.10) -> DataFrame:
    """Per meter and UTC day: valid readings, outages (exactly 0 V) and surges
    (above nominal plus ``surge_share``), with the largest surge."""
    r = readings.where(F.col("meter_id").isNotNull() & F.col("timestamp").isNotNull() & _valid("voltage"))
    r = r.withColumn("event_time", epoch_to_timestamp("timestamp")).where(F.col("event_time").isNotNull())
    limit = nominal * (1.0 + surge_share)
    surge = F.col("voltage") > F.lit(limit)
    return r.groupBy("meter_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("valid_readings"),
        F.count(F.when(F.col("voltage") == 0, 1)).alias("outages"),
        F.count(F.when(surge, 1)).alias("surges"),
        F.max(F.when(surge, F.col("voltage"))).alias("max_surge_voltage"),
    )
