"""From broker records to typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.functions import messages as M
from gridflow.functions.timecols import epoch_to_timestamp, whole_seconds_to_timestamp


def decode_readings(records: DataFrame, *keep: str) -> DataFrame:
    """JSON readings: one row per record with meter_id, voltage and timestamp;
    anything that is not a well-formed reading gives NULL fields. ``keep``
    names record columns to carry along (e.g. partition, offset)."""
    parsed = M.select_parsed(records, "reading", *keep)
    return parsed.select(*[c for c in parsed.columns if c != "r"], "r.*")


def decode_delimited_voltage(records: DataFrame, *keep: str) -> DataFrame:
    """Older meters' comma-separated text: voltage is field 1, as a double."""
    text = M.payload_text("value")
    return records.select(*keep, M.delimited_field(text, 1, "double").alias("voltage"))


def decode_both_formats(records: DataFrame) -> DataFrame:
    """Normalise both firmware generations into one reading table.

    A UTF-8 JSON object is format 'json' (fields as in ``decode_readings``);
    otherwise UTF-8 text with at least two comma-separated fields is format
    'text' (trimmed fields: meter id, voltage, whole epoch seconds); anything
    else is format NULL with NULL fields. Each payload is decoded once: the
    parsed forms are materialised in one projection and read in the next."""
    text = M.payload_text("value")
    base = records.select("partition", "offset", text.alias("_t"))
    raw = base.select(
        "partition",
        "offset",
        "_t",
        M.parsed_once(
            M.json_objects("_t", f"STRUCT<{M.READING_FIELDS}>").alias("_p"),
            F.split("_t", ",").alias("_f"),
        ),
    )
    reading = M.only_object(F.col("_p"))
    parsed = raw.select("partition", "offset", "_f", M._finish_reading(reading, F.col("_t")).alias("_js"), reading.isNotNull().alias("_is_json"))
    is_json = F.col("_is_json")
    is_text = ~is_json & F.col("_f").isNotNull() & (F.size("_f") >= 2)

    def field(i: int, dtype: str) -> Column:
        return M.number_text(F.get(F.col("_f"), i), dtype)

    fmt = F.when(is_json, F.lit("json")).when(is_text, F.lit("text"))
    return parsed.select(
        "partition",
        "offset",
        fmt.alias("format"),
        F.when(is_json, F.col("_js.meter_id")).when(is_text, field(0, "int")).alias("meter_id"),
        F.when(is_json, F.col("_js.voltage")).when(is_text, field(1, "double")).alias("voltage"),
        F.when(is_json, epoch_to_timestamp(F.col("_js.timestamp")))
        .when(is_text, whole_seconds_to_timestamp(field(2, "bigint")))
        .alias("event_time"),
    )


def tag_rejections(records: DataFrame) -> DataFrame:
    """Add ``reason``: why a record cannot be stored as a reading, or NULL when
    it can. The first of null_value, not_utf8, not_json, bad_meter_id,
    bad_voltage, bad_timestamp that applies. The record's columns are kept
    and the parsed reading is added as struct ``r``."""
    parsed = M.select_parsed(records, "reading", *records.columns, text_out="_t", object_out="_is_json")
    r = F.col("r")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_t").isNull(), F.lit("not_utf8"))
        .when(~F.col("_is_json"), F.lit("not_json"))
        .when(r["meter_id"].isNull(), F.lit("bad_meter_id"))
        .when(r["voltage"].isNull() | F.isnan(r["voltage"]), F.lit("bad_voltage"))
        .when(r["timestamp"].isNull(), F.lit("bad_timestamp"))
    )
    return parsed.withColumn("reason", reason).drop("_t", "_is_json")


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid readings, quarantined records with a reason). Every record lands
    in exactly one of the two."""
    tagged = tag_rejections(records)
    valid = tagged.where(F.col("reason").isNull()).select("r.*")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
    return valid, quarantine


def drop_replayed(records: DataFrame) -> DataFrame:
    """Keep one copy per topic position (topic, partition, offset). Copies of a
    position are identical, so which one survives does not matter; producer
    retries have their own offsets and are kept. Aggregation is partial
    before the shuffle, so repeated copies never cross the network twice."""
    return records.dropDuplicates(["topic", "partition", "offset"])
