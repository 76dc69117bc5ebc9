"""Outages and silences: what happens between a meter's successive readings.

A busy meter may send a tenth of all readings, so readings are compared with
their neighbours within a meter's day first. Only what a day leaves over, a few
rows per meter and day, is then put in order per meter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.timecols import epoch_to_timestamp


def _by_day(readings: DataFrame) -> DataFrame:
    """Readings with an event time (to the millisecond) and its UTC day."""
    timed = readings.withColumn("event_time", epoch_to_timestamp(F.round("timestamp", 3)))
    return timed.where("event_time is not null").withColumn("day", F.to_date("event_time"))


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def _runs(moments: DataFrame, keys: list[str]) -> DataFrame:
    """Join successive rows of equal ``live`` within ``keys`` to one row."""
    order = Window.partitionBy(*keys).orderBy("start")
    turn = (~F.col("live").eqNullSafe(F.lag("live").over(order))).cast("int")
    numbered = moments.withColumn("turn", turn).withColumn("run", F.sum("turn").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("start").alias("start"), F.max("live").alias("live"), F.sum("moments").alias("moments")
    )


def outage_episodes(readings: DataFrame) -> DataFrame:
    """Each meter's longest runs of moments at which all its readings are 0 V,
    ended by its next other moment (NULL if none follows)."""
    valid = _by_day(readings.where("meter_id is not null and voltage is not null and not isnan(voltage)"))
    # dealt by day once, for the grouping by moment and for the runs within the day
    dealt = valid.select("meter_id", "day", "event_time", "voltage").repartition("meter_id", "day")
    moments = dealt.groupBy("meter_id", "day", F.col("event_time").alias("start")).agg(
        F.max(F.col("voltage") != 0).alias("live"), F.lit(1).alias("moments")
    )
    runs = _runs(_runs(moments, ["meter_id", "day"]), ["meter_id"])
    ended = runs.withColumn("outage_end", F.lead("start").over(Window.partitionBy("meter_id").orderBy("start")))
    return ended.where(~F.col("live")).select(
        "meter_id",
        F.col("start").alias("outage_start"),
        "outage_end",
        F.col("moments").alias("dead_moments"),
        _seconds(F.col("start"), F.col("outage_end")).alias("duration_seconds"),
    )


def _silence(start: str, end: Column | str) -> Column:
    """A silence that compares by length, then by earlier start; NULL without a start."""
    end = F.col(end) if isinstance(end, str) else end
    fields = F.struct((F.unix_micros(end) - F.unix_micros(start)).alias("micros"), (-F.unix_micros(start)).alias("before"))
    return F.when(F.col(start).isNotNull(), fields)


def meter_silences(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Per registered meter: its readings, the last one, the silence from then to
    the end of all readings, and its longest silence."""
    timed = _by_day(readings).select("meter_id", "day", "event_time")
    end = timed.agg(F.max("event_time")).scalar()
    within = Window.partitionBy("meter_id", "day").orderBy("event_time")
    days = timed.where("meter_id is not null").withColumn("previous", F.lag("event_time").over(within))
    days = days.groupBy("meter_id", "day").agg(
        F.count("*").alias("readings"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.max(_silence("previous", "event_time")).alias("longest"),
    )
    days = days.withColumn("previous", F.lag("last").over(Window.partitionBy("meter_id").orderBy("day")))
    seen = days.groupBy(F.col("meter_id").cast("long").alias("meter_id")).agg(
        F.sum("readings").alias("readings"),
        F.max("last").alias("last_event"),
        F.max(F.greatest("longest", _silence("previous", "first"))).alias("longest"),
    )
    seen = seen.withColumn("end", end)
    seen = seen.withColumn("longest", F.greatest("longest", _silence("last_event", "end")))
    return meters.select(F.col("meter_id").cast("long").alias("meter_id")).join(seen, "meter_id", "left").select(
        "meter_id",
        F.coalesce("readings", F.lit(0)).alias("readings"),
        "last_event",
        _seconds(F.col("last_event"), F.col("end")).alias("silent_seconds"),
        F.timestamp_micros(-F.col("longest.before")).alias("longest_start"),
        (F.col("longest.micros") / F.lit(1_000_000.0)).alias("longest_seconds"),
    )
