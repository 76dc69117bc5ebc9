"""Compaction: merged readings, atomic versions, and appends in between."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridflow.sinks import compaction
from gridflow.sinks.compaction import CompactedLake, merge_readings
from gridflow.sources.lake import LAKE_SCHEMA
from gridflow.sources.topics import read_topic_stream
from gridflow.streaming.control import run_until_caught_up
from gridflow.streaming.ingest import start_ingest
from tests.helpers import EPOCH_2024, reading_json, record, topic_df

NAN = float("nan")
MONDAY = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def at(minute):
    return MONDAY + dt.timedelta(minutes=minute)


def append(spark, folder, rows):
    for i in range(0, len(rows), 3):  # small files, as an ingest leaves them
        spark.createDataFrame(rows[i : i + 3], LAKE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def listed(frame):
    rows = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in frame.select("meter_id", "voltage", "timestamp", "processed_time").collect()]
    return sorted(((m, v, t, p and p.replace(tzinfo=dt.timezone.utc)) for m, v, t, p in rows), key=repr)


FIRST = [
    (1, 230.0, MONDAY.timestamp(), at(3)),
    (1, 230.0, MONDAY.timestamp(), at(1)),
    (1, 231.0, MONDAY.timestamp(), at(1)),
    (1, None, MONDAY.timestamp(), at(2)),
    (1, None, MONDAY.timestamp(), at(1)),
    (1, NAN, MONDAY.timestamp() + 86400, at(1)),
    (1, NAN, MONDAY.timestamp() + 86400, at(2)),
    (None, 230.0, MONDAY.timestamp(), at(1)),
    (None, 230.0, MONDAY.timestamp(), at(1)),
    (2, 230.0, None, at(1)),
    (2, 230.0, None, at(1)),
    (2, 230.0, NAN, at(1)),
    (2, 230.0, NAN, at(1)),
]
MERGED = [
    (1, 230.0, MONDAY.timestamp(), at(1)),
    (1, 231.0, MONDAY.timestamp(), at(1)),
    (1, None, MONDAY.timestamp(), at(1)),
    (1, "NaN", MONDAY.timestamp() + 86400, at(1)),
    *[(None, 230.0, MONDAY.timestamp(), at(1))] * 2,
    *[(2, 230.0, None, at(1))] * 2,
    *[(2, 230.0, "NaN", at(1))] * 2,
]


def test_merging_twice_changes_nothing(spark):
    once = merge_readings(spark.createDataFrame(FIRST, LAKE_SCHEMA).repartition(3))
    assert listed(once) == sorted(MERGED, key=repr)
    assert listed(merge_readings(once)) == listed(once)


def test_versions_and_later_appends(spark, scratch):
    lake = CompactedLake(f"{scratch}/lake", f"{scratch}/store")
    append(spark, lake.incoming, FIRST)
    assert listed(lake.read(spark)) == listed(spark.createDataFrame(FIRST, LAKE_SCHEMA))
    before = lake.read(spark)  # planned before the switch, run after it
    assert lake.compact(spark) == 1
    assert listed(before) == listed(spark.createDataFrame(FIRST, LAKE_SCHEMA))
    assert listed(lake.read(spark)) == sorted(MERGED, key=repr)
    assert lake.compact(spark) == 1

    retry, new = (1, 231.0, MONDAY.timestamp(), at(50)), (3, 229.0, MONDAY.timestamp() + 5, at(50))
    append(spark, lake.incoming, [retry, new, (2, 230.0, None, at(1))])
    merged = [*MERGED, (2, 230.0, None, at(1))]
    assert listed(lake.read(spark)) == sorted([*merged, retry, new], key=repr)
    assert lake.compact(spark) == 2
    assert listed(lake.read(spark)) == sorted([*merged, new], key=repr)
    # Tuesday had nothing new: its files are those of the first version
    runs = {day: folder.split("/data/")[0] for day, folder in lake._snapshot(spark).folders.items()}
    assert runs[MONDAY.date()] == runs[None] != runs[MONDAY.date() + dt.timedelta(1)]

    day = lake.read(spark, days=[MONDAY.date()])
    assert {r.event_date for r in day.select("event_date").distinct().collect()} == {MONDAY.date()}
    assert all("event_date=2026-01-05" in f for f in day.inputFiles())
    assert lake.read(spark, days=[None]).count() == 5


def test_compaction_between_two_ingest_runs(spark, scratch):
    lake = CompactedLake(f"{scratch}/lake", f"{scratch}/store")

    def ingest(first, last):
        rows = [record(reading_json(1, 230.0, EPOCH_2024 + i), offset=i) for i in range(first, last)]
        topic_df(spark, [*rows, rows[0]]).write.mode("append").parquet(f"{scratch}/feed")
        run_until_caught_up(start_ingest(read_topic_stream(spark, f"{scratch}/feed"), lake.incoming, f"{scratch}/ck"))

    ingest(0, 10)
    lake.compact(spark)
    ingest(10, 15)
    assert lake.read(spark).count() == 10 + 6
    lake.compact(spark)
    assert lake.read(spark).count() == 15


def test_each_date_has_few_files(spark, scratch):
    lake = CompactedLake(f"{scratch}/lake", f"{scratch}/store")
    rows = spark.range(4000).select(
        (F.col("id") % 7).cast("int").alias("meter_id"), F.lit(230.0).alias("voltage"),
        (F.lit(MONDAY.timestamp()) + F.col("id") * 60).alias("timestamp"), F.lit(at(0)).alias("processed_time"),
    )
    rows.repartition(40).write.parquet(lake.incoming)
    lake.compact(spark)
    out = lake.read(spark)
    assert (out.count(), len(out.inputFiles())) == (4000, 3)


def test_a_failed_run_changes_nothing(spark, scratch, monkeypatch):
    lake = CompactedLake(f"{scratch}/lake", f"{scratch}/store")
    append(spark, lake.incoming, FIRST)
    lake.compact(spark)
    append(spark, lake.incoming, [(9, 1.0, MONDAY.timestamp(), at(9))])
    seen = listed(lake.read(spark))

    def fail(readings, path):
        readings.write.parquet(path)
        raise OSError("the disk is full")

    monkeypatch.setattr(compaction, "write_by_event_date", fail)
    with pytest.raises(OSError):
        lake.compact(spark)
    assert listed(lake.read(spark)) == seen
    monkeypatch.undo()
    assert lake.compact(spark) == 2 and listed(lake.read(spark)) == seen
