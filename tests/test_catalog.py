"""Tables over folders that other jobs write, and managed-table writes."""

import uuid

from gridflow.plans.catalog_jobs import publish_table
from gridflow.sinks.topics import TopicSink
from gridflow.sources import catalog as C

SCHEMA = "meter_id int, voltage double, timestamp double, processed_time timestamp"


def _name():
    return f"t_{uuid.uuid4().hex[:8]}"


def test_published_lake_is_read_in_place(spark, scratch):
    rows = spark.createDataFrame([(1, 230.0, 5.0, None)], SCHEMA)
    rows.write.parquet(scratch)
    name = _name()
    assert publish_table(spark, name, scratch).count() == 1
    rows.write.mode("append").parquet(scratch)  # a file that lands later
    assert publish_table(spark, name, scratch).count() == 2
    assert not C.register_external_table(spark, name, f"{scratch}-elsewhere")
    assert spark.table(name).count() == 2
    assert [tuple(r) for r in C.describe_columns(spark, name).collect()] == [tuple(c.split(" ")) for c in SCHEMA.split(", ")]


def test_table_writes(spark):
    rows, name = spark.createDataFrame([(1, 230.0, 5.0, None)], SCHEMA), _name()
    for mode, count in (("append", 1), ("append", 2), ("overwrite", 1)):
        C.write_table(rows, name, mode)
        assert spark.table(name).count() == count


def test_messages_reach_their_own_topics(spark, scratch):
    sink = TopicSink(None, scratch)
    sink.write(spark.createDataFrame([("a", "x"), ("b", "y"), ("a", "z")], "topic string, value string"))
    got = sorted((r["topic"], bytes(r["value"])) for r in sink.read(spark).collect())
    assert got == [("a", b"x"), ("a", b"z"), ("b", b"y")]
