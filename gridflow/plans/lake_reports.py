"""Reports over the reading lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.config import new_run_folder
from gridflow.functions import messages as M
from gridflow.functions.timecols import epoch_to_timestamp
from gridflow.ml.features import assemble
from gridflow.operators import continuity
from gridflow.operators import summaries as S
from gridflow.operators.profiles import classify_meters, enrich_with_profile, hourly_curve
from gridflow.operators.windows import latest_window, window_max
from gridflow.plans.common import lake, table
from gridflow.sources.lake import LAKE_COLUMNS, read_event_date, write_by_event_date

# Expected results in DuckDB SQL over views named after the tables.
LAKE_WINDOW_MAX_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, to_timestamp("timestamp")) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, to_timestamp("timestamp")) + INTERVAL 1 MINUTE AS window_end,
       max(voltage) AS max_voltage
FROM reading_lake WHERE "timestamp" IS NOT NULL AND NOT isnan("timestamp")
GROUP BY 1, 2
"""

LATEST_WINDOW_MAX_SQL = """
SELECT window_start, max_voltage FROM (
  SELECT time_bucket(INTERVAL 1 MINUTE, to_timestamp("timestamp")) AS window_start, max(voltage) AS max_voltage
  FROM reading_lake WHERE "timestamp" IS NOT NULL AND NOT isnan("timestamp") GROUP BY 1)
ORDER BY window_start DESC LIMIT 1
"""

PEAK_VOLTAGE_PER_METER_MINUTE_SQL = """
SELECT meter_id, time_bucket(INTERVAL 1 MINUTE, to_timestamp("timestamp")) AS window_start,
       max(voltage) AS max_voltage, count(*) AS readings
FROM reading_lake WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp")
GROUP BY 1, 2
"""

METER_DAILY_SUMMARY_SQL = """
SELECT meter_id, CAST(to_timestamp("timestamp") AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE voltage IS NOT NULL AND NOT isnan(voltage)) AS valid_readings,
       min(voltage) FILTER (WHERE NOT isnan(voltage)) AS min_voltage,
       max(voltage) FILTER (WHERE NOT isnan(voltage)) AS max_voltage,
       avg(voltage) FILTER (WHERE NOT isnan(voltage)) AS mean_voltage,
       min(to_timestamp("timestamp")) AS first_event, max(to_timestamp("timestamp")) AS last_event
FROM reading_lake WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp")
GROUP BY 1, 2
"""

DAILY_PEAK_BY_METER_CLASS_SQL = """
SELECT lower(trim(m.meter_class)) AS meter_class, CAST(to_timestamp(r."timestamp") AS DATE) AS day,
       count(*) AS readings,
       max(r.voltage) FILTER (WHERE NOT isnan(r.voltage)) AS max_voltage,
       avg(r.voltage) FILTER (WHERE NOT isnan(r.voltage)) AS mean_voltage
FROM reading_lake r LEFT JOIN meters m ON r.meter_id = m.meter_id
WHERE r."timestamp" IS NOT NULL AND NOT isnan(r."timestamp")
GROUP BY 1, 2
"""

ORPHAN_METER_READINGS_SQL = """
SELECT r.meter_id, count(*) AS readings,
       min(to_timestamp(r."timestamp")) FILTER (WHERE NOT isnan(r."timestamp")) AS first_event,
       max(to_timestamp(r."timestamp")) FILTER (WHERE NOT isnan(r."timestamp")) AS last_event
FROM reading_lake r
WHERE r.meter_id IS NULL OR r.meter_id NOT IN (SELECT meter_id FROM meters)
GROUP BY 1
"""

EXPECTED_LOAD_CURVE_SQL = """
WITH k AS (SELECT meter_class, is_weekend, hour, "load",
                  lead(hour) OVER w AS h1, lead("load") OVER w AS v1,
                  row_number() OVER w AS rn, count(*) OVER (PARTITION BY meter_class, is_weekend) AS n
           FROM profile_knots WINDOW w AS (PARTITION BY meter_class, is_weekend ORDER BY hour)),
seg AS (SELECT meter_class, is_weekend, hour AS h0, "load" AS v0, h1, v1,
               CASE WHEN rn = 1 THEN -1000 ELSE hour END AS lo,
               CASE WHEN rn = n - 1 THEN 1000 ELSE h1 END AS hi
        FROM k WHERE h1 IS NOT NULL),
hrs AS (SELECT DISTINCT meter_class, is_weekend, h.hour FROM profile_knots, range(0, 24) h(hour))
SELECT hrs.meter_class, hrs.is_weekend, CAST(hrs.hour AS INTEGER) AS hour,
       abs(v0 + (v1 - v0) * (hrs.hour - h0) / (h1 - h0)) AS expected_load
FROM hrs JOIN seg ON hrs.meter_class = seg.meter_class AND hrs.is_weekend = seg.is_weekend
 AND hrs.hour >= seg.lo AND hrs.hour < seg.hi
"""

TABLE_PREVIEW_ORDERED_SQL = """
SELECT meter_id, voltage, "timestamp", processed_time FROM reading_lake
ORDER BY "timestamp" ASC NULLS FIRST, meter_id ASC NULLS FIRST, voltage ASC NULLS FIRST, processed_time ASC NULLS FIRST
LIMIT 20
"""

PARQUET_SCAN_SQL = "SELECT meter_id, voltage, \"timestamp\", processed_time FROM reading_lake"

LAKE_PARTITIONED_DAY_READ_SQL = """
SELECT meter_id, voltage, "timestamp", processed_time, CAST(to_timestamp("timestamp") AS DATE) AS event_date
FROM reading_lake
WHERE "timestamp" IS NOT NULL AND NOT isnan("timestamp") AND CAST(to_timestamp("timestamp") AS DATE) = DATE '2026-02-02'
"""


VOLTAGE_EXCURSIONS_DAILY_SQL = """
SELECT meter_id, CAST(to_timestamp("timestamp") AS DATE) AS day, count(*) AS valid_readings,
       count(*) FILTER (WHERE voltage = 0) AS outages, count(*) FILTER (WHERE voltage > 253.0) AS surges,
       max(voltage) FILTER (WHERE voltage > 253.0) AS max_surge_voltage
FROM reading_lake
WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp")
  AND voltage IS NOT NULL AND NOT isnan(voltage)
GROUP BY 1, 2
"""

OUTAGE_EPISODES_SQL = """
WITH moments AS (
  SELECT meter_id, make_timestamp(CAST(round("timestamp" * 1000) AS BIGINT) * 1000) AS t, bool_and(voltage = 0) AS dead
  FROM reading_lake
  WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL AND NOT isnan("timestamp")
    AND voltage IS NOT NULL AND NOT isnan(voltage)
  GROUP BY 1, 2),
marked AS (
  SELECT *, count(*) FILTER (WHERE NOT dead) OVER (PARTITION BY meter_id ORDER BY t) AS live_before,
         min(t) FILTER (WHERE NOT dead) OVER (PARTITION BY meter_id ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_live
  FROM moments)
SELECT meter_id, min(t) AS outage_start, any_value(next_live) AS outage_end, count(*) AS dead_moments,
       (epoch_us(any_value(next_live)) - epoch_us(min(t))) / 1e6 AS duration_seconds
FROM marked WHERE dead GROUP BY meter_id, live_before
"""

METER_SILENCE_REPORT_SQL = """
WITH timed AS (
  SELECT meter_id, make_timestamp(CAST(round("timestamp" * 1000) AS BIGINT) * 1000) AS t
  FROM reading_lake WHERE "timestamp" IS NOT NULL AND NOT isnan("timestamp")),
gaps AS (
  SELECT meter_id, t, coalesce(lead(t) OVER (PARTITION BY meter_id ORDER BY t), (SELECT max(t) FROM timed)) AS until
  FROM (SELECT DISTINCT meter_id, t FROM timed)),
longest AS (
  SELECT meter_id, t AS longest_start, (epoch_us(until) - epoch_us(t)) / 1e6 AS longest_seconds
  FROM gaps QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY until - t DESC, t) = 1),
counts AS (SELECT meter_id, count(*) AS readings, max(t) AS last_event FROM timed GROUP BY 1)
SELECT m.meter_id, coalesce(readings, 0) AS readings, last_event,
       (epoch_us((SELECT max(t) FROM timed)) - epoch_us(last_event)) / 1e6 AS silent_seconds, longest_start, longest_seconds
FROM meters m LEFT JOIN counts c ON m.meter_id = c.meter_id LEFT JOIN longest l ON m.meter_id = l.meter_id
"""


def lake_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum voltage per tumbling minute over all meters: the peak-voltage
    stream's answer with every window closed."""
    r = lake(spark, data_dir)
    return window_max(r.select("voltage", epoch_to_timestamp("timestamp").alias("event_time")))


def latest_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-peak gauge: maximum of the most recent minute with readings."""
    return latest_window(lake_window_max(spark, data_dir))


def peak_voltage_per_meter_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.peak_per_meter_minute(lake(spark, data_dir))


def meter_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.meter_daily_summary(lake(spark, data_dir))


def daily_peak_by_meter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    meters = classify_meters(table(spark, data_dir, "meters"))
    return S.daily_peak_by_class(lake(spark, data_dir), meters)


def orphan_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.orphan_readings(lake(spark, data_dir), table(spark, data_dir, "meters"))


def voltage_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.voltage_quantiles_by_hour(lake(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ingest_lag_quantiles(lake(spark, data_dir))


def encode_window_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute maxima serialised as the JSON messages the peak job publishes."""
    w = lake_window_max(spark, data_dir)
    return w.select("window_start", M.window_message("max_voltage", "window_start", "window_end").alias("message"))


def table_preview_ordered(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` lake rows in a fixed order (a top-n: each task keeps n
    candidates, so no full sort is shuffled)."""
    r = lake(spark, data_dir)
    order = [F.col(c).asc_nulls_first() for c in ("timestamp", "meter_id", "voltage", "processed_time")]
    return r.orderBy(*order).limit(n)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake(spark, data_dir).select(*LAKE_COLUMNS)


def expected_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_curve(table(spark, data_dir, "profile_knots"))


def profile_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected load for every lake reading from its meter's class, the day type
    and the UTC hour. The registry join is an ordinary equi-join left to the
    planner (adaptive execution broadcasts a small registry and splits a hot
    meter's partition); the 24-point curves are broadcast."""
    readings = lake(spark, data_dir).withColumn("event_time", epoch_to_timestamp("timestamp"))
    meters = classify_meters(table(spark, data_dir, "meters"))
    classed = readings.join(meters, readings["meter_id"].cast("long") == meters["_mid"], "left").drop("_mid")
    curve = hourly_curve(table(spark, data_dir, "profile_knots"))
    out = enrich_with_profile(classed, curve)
    return out.select("meter_id", "voltage", "timestamp", "event_time", "meter_class", "is_weekend", "hour", "expected_load")


def lake_partitioned_day_read(spark: SparkSession, data_dir: str, day: str = "2026-02-02") -> DataFrame:
    """Rewrite the lake partitioned by event date, then read one day back; the
    partition filter limits the scan to that day's folder."""
    folder = new_run_folder(spark, "lake-by-day")
    write_by_event_date(lake(spark, data_dir), folder)
    return read_event_date(spark, folder, dt.date.fromisoformat(day))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: features [day, hour] as an array and the voltage label."""
    from pyspark.ml.functions import vector_to_array

    packed = assemble(lake(spark, data_dir), ["day", "hour"], "voltage")
    return packed.select(vector_to_array("features").alias("features"), "label")


def voltage_excursions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages and surges per meter and day, for finding failing supply points."""
    return S.voltage_excursions_daily(lake(spark, data_dir))


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and duration of every power outage of every meter."""
    return continuity.outage_episodes(lake(spark, data_dir))


def meter_silence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered meters with their last reading and longest silence, to find
    those that stopped reporting or never did."""
    return continuity.meter_silences(lake(spark, data_dir), table(spark, data_dir, "meters"))
