"""Payload decoders on hand-written messages, including broken ones."""

import math

from pyspark.sql import functions as F

from gridflow.functions import messages as M
from gridflow.functions.timecols import epoch_to_timestamp
from gridflow.operators.readings import decode_both_formats, decode_readings, split_valid
from tests.helpers import record, topic_df


def _texts(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_delimited_voltage(spark):
    cases = {
        "7,231.5,1704067200": 231.5,
        "7, 229.25 ": 229.25,
        "7,1e2": 100.0,
        "7,NaN": float("nan"),
        "7": None,
        "7,": None,
        "7,abc": None,
        '{"a":7,"b":231.5}': None,
    }
    df = _texts(spark, list(cases) + [None]).select("t", M.delimited_field("t", 1).alias("v"))
    got = {r["t"]: r["v"] for r in df.collect()}
    assert got[None] is None
    for text, want in cases.items():
        if want is not None and math.isnan(want):
            assert math.isnan(got[text])
        else:
            assert got[text] == want, text


def test_json_readings(spark):
    cases = [
        ('{"meter_id":7,"voltage":231.5,"timestamp":1704067200.25}', (7, 231.5, 1704067200.25)),
        ('{"meter_id":7}', (7, None, None)),
        ('{"meter_id":"7","voltage":230,"timestamp":1}', (None, 230.0, 1.0)),
        ('{"meter_id":7,"voltage":"230.5","timestamp":1}', (7, None, 1.0)),
        ('{"meter_id":3000000000,"voltage":1,"timestamp":1}', (None, 1.0, 1.0)),
        ('{"type":"voltage","data":{"value":1}}', (None, None, None)),
        ("junk", (None, None, None)),
        ("[1, 2]", (None, None, None)),
        ("1000057,228.49,1772412931", (None, None, None)),
        ('{"meter_id":7,"voltage":"NaN","timestamp":"5"}', (7, None, None)),
        ('{ "timestamp" : 2 , "voltage" : 3 , "extra": [1], "meter_id" : 7 }', (7, 3.0, 2.0)),
        ('{"meter_id":7.0,"voltage":1,"timestamp":true}', (None, 1.0, None)),
    ]
    rows = [record(v, offset=i) for i, (v, _) in enumerate(cases)]
    # Made up for the test: bytes that are not valid UTF-8, and a NULL payload.
    rows.append(record(b'{"meter_id":7,"voltage":1,"timestamp":1}\xff', offset=100))
    rows.append(record(None, offset=101))
    got = {r["offset"]: (r["meter_id"], r["voltage"], r["timestamp"]) for r in decode_readings(topic_df(spark, rows), "offset").collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i][0]
    assert got[100] == (None, None, None)
    assert got[101] == (None, None, None)


def test_bare_nan_voltage_is_kept(spark):
    df = topic_df(spark, [record('{"meter_id":7,"voltage":NaN,"timestamp":1}')])
    row = decode_readings(df).first()
    assert row["meter_id"] == 7 and math.isnan(row["voltage"]) and row["timestamp"] == 1.0


def test_both_formats(spark):
    rows = [
        record('{"meter_id":5,"voltage":230.5,"timestamp":1704067200.5}', offset=0),
        record(" 9 , 231.25 , 1704067260 ", offset=1),
        record("9,abc", offset=2),
        record("junk", offset=3),
        record(None, offset=4),
        record('{"meter_id":5', offset=5),
    ]
    got = {r["offset"]: r for r in decode_both_formats(topic_df(spark, rows)).collect()}
    assert got[0]["format"] == "json" and got[0]["meter_id"] == 5 and got[0]["voltage"] == 230.5
    assert got[1]["format"] == "text" and got[1]["meter_id"] == 9 and got[1]["voltage"] == 231.25
    assert got[1]["event_time"].timestamp() == 1704067260
    assert got[2]["format"] == "text" and got[2]["voltage"] is None and got[2]["event_time"] is None
    assert got[3]["format"] is None and got[4]["format"] is None
    assert got[5]["format"] == "text" or got[5]["format"] is None


def test_quarantine_reasons(spark):
    rows = [
        record(None, offset=0),
        record(b"\xff\xfe", offset=1),
        record("junk", offset=2),
        record('{"meter_id":"x","voltage":1,"timestamp":1}', offset=3),
        record('{"meter_id":1,"voltage":NaN,"timestamp":1}', offset=4),
        record('{"meter_id":1,"voltage":1}', offset=5),
        record('{"meter_id":1,"voltage":1,"timestamp":1}', offset=6),
    ]
    valid, bad = split_valid(topic_df(spark, rows))
    reasons = {r["offset"]: r["reason"] for r in bad.collect()}
    assert reasons == {
        0: "null_value",
        1: "not_utf8",
        2: "not_json",
        3: "bad_meter_id",
        4: "bad_voltage",
        5: "bad_timestamp",
    }
    assert valid.count() == 1


def test_lenient_json(spark):
    df = _texts(spark, ['{"a": 1}', "[1,2]", "null", "12", "NaN", '{"a":1,"a":2}', "junk"])
    out = df.select("t", M.parse_any_json("t").alias("v")).select("t", F.col("v").isNull().alias("missing"), F.is_variant_null("v").alias("json_null"))
    got = {r["t"]: (r["missing"], r["json_null"]) for r in out.collect()}
    assert got['{"a": 1}'] == (False, False)
    assert got["null"] == (False, True)
    assert got["12"][0] is False
    assert got["NaN"][0] is True and got['{"a":1,"a":2}'][0] is True and got["junk"][0] is True


def test_window_message_round_trip(spark):
    df = spark.createDataFrame(
        [(None, 60), (231.5, 120)], "m double, s long"
    ).select("m", F.timestamp_seconds("s").alias("start"), F.timestamp_seconds(F.col("s") + 60).alias("end"))
    msg = df.select("m", "start", M.window_message("m", "start", "end").alias("j"))
    back = msg.select(
        "m", "start", F.from_json("j", "max_voltage DOUBLE, window STRUCT<start: STRING, end: STRING>").alias("p"), "j"
    )
    for r in back.collect():
        assert '"max_voltage":' in r["j"]
        assert r["p"]["max_voltage"] == r["m"]
        assert r["p"]["window"]["start"] == r["start"].strftime("%Y-%m-%dT%H:%M:%S.000Z")


def test_only_whole_valid_json_is_decoded(spark):
    # made up: payloads with something wrong around a valid reading
    good = '{"meter_id": 1, "voltage": 230.5, "timestamp": 1704067200.0}'
    bad = [good + " x", good + '{"a":1}', good + "}", good.replace('"', "'"), good + "," + good, "[" + good + "]", "5", ""]
    df = topic_df(spark, [record(t, offset=i) for i, t in enumerate([good, f"  {good} ", *bad])])
    got = {r["offset"]: r["r"] for r in M.select_parsed(df, "reading", "offset").collect()}
    assert got[0]["voltage"] == got[1]["voltage"] == 230.5
    assert all(got[i]["meter_id"] is None and got[i]["voltage"] is None for i in range(2, len(got)))
    lenient = _texts(spark, ["7 , 230.1 , 1772412931", "{} x", "7"]).select("t", M.parse_any_json("t").isNull().alias("missing"))
    assert {r["t"]: r["missing"] for r in lenient.collect()} == {"7 , 230.1 , 1772412931": True, "{} x": True, "7": False}
    numbers = _texts(spark, ["a,2.5f", "a,2.5d", "a,0x1p3", "a, 2.5 ", "a,-1e3", "a,NaN"])
    got = {r["t"]: r["v"] for r in numbers.select("t", M.delimited_field("t", 1).alias("v")).collect()}
    assert [got[t] for t in ("a,2.5f", "a,2.5d", "a,0x1p3", "a, 2.5 ", "a,-1e3")] == [None, None, None, 2.5, -1000.0]
    assert got["a,NaN"] != got["a,NaN"]


def test_numeric_type_is_not_a_type(spark):
    row = record('{"type": 5, "data": {"epoch_time": 1, "value": 2}}', topic="voltage_data")
    e = M.select_parsed(topic_df(spark, [row]), "envelope", out="e").first()["e"]
    assert e["type"] is None and e["value"] == 2.0


def test_far_future_times_survive(spark):
    late = spark.range(1).select(epoch_to_timestamp(F.lit(2.0e11)).isNotNull().alias("a"), epoch_to_timestamp(F.lit(3.0e11)).isNull().alias("b")).first()
    assert late["a"] and late["b"]
