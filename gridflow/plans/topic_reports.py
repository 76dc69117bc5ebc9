"""Reports and decoders over recorded broker topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.functions import messages as M
from gridflow.operators import summaries as S
from gridflow.operators.readings import decode_both_formats, decode_readings, drop_replayed
from gridflow.plans.common import table, topic
from gridflow.streaming.scoring import decode_feature_records

DEDUP_REPLAYED_MESSAGES_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM meter_messages
"""

PARTITION_THROUGHPUT_SQL = r"""
SELECT topic, "partition", date_trunc('minute', "timestamp") AS minute_start, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS bytes,
       count(*) FILTER (WHERE try(json_type(regexp_replace(try(decode(value)), ':\s*-?NaN', ':0', 'g'))) = 'OBJECT')
         AS json_readings,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM meter_messages GROUP BY 1, 2, 3
"""


# Expected decode of the sensor topic's JSON readings (one row per record).
# DuckDB rejects bare NaN in JSON, so NaN numbers are first marked as a
# sentinel string; JSON strings that read "NaN" stay strings (and NULL).
DECODED_READINGS_SQL = r"""
WITH m AS (SELECT "partition", "offset",
                  regexp_replace(try(decode(value)), ':\s*NaN', ':"__nan__"', 'g') AS j0
           FROM meter_messages),
p AS (SELECT *, CASE WHEN try(json_type(j0)) = 'OBJECT' THEN j0 END AS j FROM m)
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.meter_id') IN ('BIGINT', 'UBIGINT')
        AND try_cast(json_extract_string(j, '$.meter_id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647
       THEN CAST(json_extract_string(j, '$.meter_id') AS INTEGER) END AS meter_id,
  CASE WHEN json_type(j, '$.voltage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.voltage') AS DOUBLE)
       WHEN json_type(j, '$.voltage') = 'VARCHAR' AND json_extract_string(j, '$.voltage') = '__nan__' THEN 'NaN'::DOUBLE
  END AS voltage,
  CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.timestamp') AS DOUBLE)
       WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND json_extract_string(j, '$.timestamp') = '__nan__' THEN 'NaN'::DOUBLE
  END AS "timestamp"
FROM p
"""


def decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor topic's JSON readings with their topic position."""
    return readings_from_messages(spark, data_dir, "partition", "offset")


def readings_from_messages(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return decode_readings(topic(spark, data_dir, "meter_messages"), *keep)


def grid_minute_peak_from_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.grid_minute_peak(readings_from_messages(spark, data_dir), table(spark, data_dir, "meters"))


def late_arrival_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = topic(spark, data_dir, "meter_messages").withColumnRenamed("timestamp", "record_time")
    r = decode_readings(t, "record_time")
    return S.late_arrival_by_hour(r)


def partition_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.partition_throughput(topic(spark, data_dir, "meter_messages"))


def distinct_meters_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.distinct_meters_per_hour(readings_from_messages(spark, data_dir))


def dedup_replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_replayed(topic(spark, data_dir, "meter_messages"))


def decode_readings_both_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_both_formats(topic(spark, data_dir, "meter_messages"))


def parse_json_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    t = topic(spark, data_dir, "meter_messages")
    return t.select("partition", "offset", M.parse_any_json(M.payload_text("value")).alias("payload"))


def decode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_feature_records(topic(spark, data_dir, "scoring_messages"))
