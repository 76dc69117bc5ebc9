"""Message ids and the telemetry bridge. Messages and grid addresses are made up for the tests."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F
from gridflow.sinks.topics import TopicSink, drop_seen, kafka_records
from gridflow.sources.lake import LAKE_SCHEMA
from gridflow.sources.topics import kafka_options
from gridflow.streaming.control import run_until_caught_up
from gridflow.streaming.scoring import decode_feature_records, start_feature_feed
from tests.helpers import record, topic_df

ROWS = [("1", "a", None), ("1", "a", None), ("1", "a", "other"), (None, "a", None), (None, "", None)] + [("7", "same", None)] * 50



def test_a_replayed_batch_has_equal_ids(spark, scratch):
    rows = spark.createDataFrame(ROWS, "key string, value string, topic string")
    rows = rows.withColumn("topic", F.coalesce("topic", F.lit("t")))
    first, again = TopicSink("t", f"{scratch}/a"), TopicSink("t", f"{scratch}/b")
    first.write(rows.repartition(5), 3)
    again.write(rows.coalesce(1).orderBy(F.desc("value")), 3)
    sent = first.read(spark)
    key = lambda r: tuple(x or b"" for x in r[:2]) + r[2:]
    assert sorted(map(key, ids_of(sent))) == sorted(map(key, ids_of(again.read(spark))))
    assert sent.count() == len(ROWS) == sent.select("message_id").distinct().count()
    assert drop_seen(sent.union(again.read(spark))).count() == len(ROWS)
    first.write(rows, 4)
    assert drop_seen(first.read(spark)).count() == 2 * len(ROWS)


def ids_of(frame):
    return [tuple(r) for r in frame.select("key", "value", "topic", "message_id").collect()]


def test_streams_publish_to_the_topic_of_each_row(spark, scratch):
    rows = spark.createDataFrame(ROWS[:3], "key string, value string, topic string").withColumn("topic", F.coalesce("topic", F.lit("t")))
    rows.write.parquet(f"{scratch}/in")
    sink = TopicSink("unused", f"{scratch}/out")
    run_until_caught_up(sink.stream_writer(spark.readStream.schema(rows.schema).parquet(f"{scratch}/in"), f"{scratch}/ck"))
    assert sorted(r.topic for r in sink.read(spark).collect()) == ["other", "t", "t"]


def test_kafka_layout(spark):
    rows = spark.createDataFrame([("1", "a", "id-1"), (None, "b", None)], "key string, value string, message_id string")
    out = kafka_records(TopicSink("t").messages(rows))
    assert dict(out.dtypes) == {"key": "binary", "value": "binary", "topic": "string", "headers": "array<struct<key:string,value:binary>>"}
    by_value = {bytes(r.value): r for r in out.collect()}
    assert [(h.key, bytes(h.value)) for h in by_value[b"a"].headers] == [("message_id", b"id-1")]
    assert by_value[b"b"].headers is None and by_value[b"b"].topic == "t"


def test_kafka_source_options():
    assert kafka_options(["a", "b"], "latest", 0) == {"startingOffsets": "latest", "subscribe": "a,b"}
    starting = json.loads(kafka_options(["a"], {1: 20}, 3)["startingOffsets"])
    assert starting == {"a": {"0": -2, "1": 20, "2": -2}}


def test_feed_survives_a_batch_sent_twice(spark, scratch):
    stamp = dt.datetime(2026, 1, 5, 1, 2, 3, 456789, dt.timezone.utc)
    rows = [(1, 230.25, 1.7e9 + 0.125, stamp)] * 3 + [(None, None, None, stamp), (2, float("nan"), 5.0, None)] * 2
    for _ in range(2):
        spark.createDataFrame(rows, LAKE_SCHEMA).repartition(2).write.mode("append").parquet(f"{scratch}/lake")
    sent = []
    for run in ("a", "b"):  # the second run sends everything again, in one batch instead of many
        sink = TopicSink("forecast_topic", f"{scratch}/{run}")
        run_until_caught_up(start_feature_feed(spark, f"{scratch}/lake", sink, f"{scratch}/ck-{run}", files_per_batch=1 if run == "a" else 100))
        sent.append(sink.read(spark))
    assert sent[0].select("batch_id").distinct().count() > 1
    kept = drop_seen(sent[0].union(sent[1]))
    assert sent[0].count() == kept.count() == 14
    decoded = decode_feature_records(topic_df(spark, [record(bytes(r.value), offset=i) for i, r in enumerate(kept.collect())])).collect()
    plain = [(r.meter_id, None if r.voltage is None or math.isnan(r.voltage) else r.voltage, r.timestamp, r.processed_time and r.processed_time.microsecond) for r in decoded]
    assert sorted(plain, key=repr) == sorted([(1, 230.25, 1.7e9 + 0.125, 456789)] * 6 + [(None, None, None, 456789), (2, None, 5.0, None)] * 4, key=repr)
