"""Streams over several micro-batches: late rows, output modes, restarts,
and replays that drop what was late on arrival."""

import random
import time

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gridflow.operators.readings import decode_readings
from gridflow.sinks.keyed import KeyedTable
from gridflow.sinks.metrics import MetricsTable, stacked
from gridflow.sinks.topics import TopicSink
from gridflow.sources import topics
from gridflow.sources.lake import scan_lake
from gridflow.sources.topics import read_topic_stream, record_feed
from gridflow.streaming import ingest as I
from gridflow.streaming import peak_voltage as P
from gridflow.streaming.control import run_until_caught_up, stop_after_batches
from gridflow.streaming.minutes import read_minute_maxima, start_minute_maxima
from tests.helpers import EPOCH_2024, reading_json, record, topic_df, utc

# Late-data case: (seconds after 2024-01-01 00:00 UTC, voltage) per micro-batch.
LATE_CASE = [
    [(10, 230), (59, 233), (60, 228)],
    [(600, 240)],
    [(610, 241)],
    [(20, 999), (400, 235)],
    [(1800, 220)],
]


def write_batches(spark, folder, batches, minute_of=None):
    """One file per micro-batch, written in order so the file stream sees them
    oldest first."""
    off = 0
    for i, batch in enumerate(batches):
        rows = []
        for s, v in batch:
            arrival = EPOCH_2024 + (minute_of(i) if minute_of else i) * 60 + 1
            rows.append(record(reading_json(1, v, EPOCH_2024 + s), offset=off, ts=arrival))
            off += 1
        topic_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)


def _windows(rows):
    return sorted((r["window_start"].strftime("%H:%M"), r["max_voltage"]) for r in rows)


def published(spark, sink):
    m = F.from_json(F.col("value").cast("string"), "max_voltage double, window struct<start: string, end: string>")
    return [
        {"window_start": r["s"], "max_voltage": r["v"]}
        for r in sink.read(spark).select(F.to_timestamp(m["window"]["start"]).alias("s"), m["max_voltage"].alias("v")).collect()
    ]


def test_late_data_append_update_complete(spark, scratch):
    write_batches(spark, f"{scratch}/feed", LATE_CASE)
    sink = TopicSink("processed-voltage", f"{scratch}/append")
    q, gauge = P.start_peak_voltage(
        read_topic_stream(spark, f"{scratch}/feed", max_files_per_trigger=1), sink, f"{scratch}/ck_a", decode="json", clock="reading"
    )
    run_until_caught_up(q)
    assert _windows(published(spark, sink)) == [("00:00", 233.0), ("00:01", 228.0), ("00:06", 235.0), ("00:10", 241.0)]
    assert gauge.max_voltage == 241.0

    for mode in ("update", "complete"):
        qm = P.start_windowed_sink(
            read_topic_stream(spark, f"{scratch}/feed", max_files_per_trigger=1), f"{scratch}/{mode}", f"{scratch}/ck_{mode}", output_mode=mode
        )
        run_until_caught_up(qm)
    upd = spark.read.parquet(f"{scratch}/update")
    assert _windows(upd.collect()) == [("00:00", 233.0), ("00:01", 228.0), ("00:06", 235.0), ("00:10", 240.0), ("00:10", 241.0), ("00:30", 220.0)]
    comp = spark.read.parquet(f"{scratch}/complete")
    last = comp.agg(F.max("batch_id")).first()[0]
    assert _windows(comp.where(F.col("batch_id") == last).collect()) == [
        ("00:00", 999.0), ("00:01", 228.0), ("00:06", 235.0), ("00:10", 241.0), ("00:30", 220.0)
    ]


def test_late_records_are_those_of_one_batch_a_minute(spark, scratch):
    """A minute that holds only text or junk is a batch too: it ends the wait before
    the watermark of the jump at minute 1 applies in minute 3. The minutes come
    in one batch, or in several that also cut a minute in two."""
    arrivals = [(0, 10, 230.0), (1, 1200, 240.0), (2, None, None), (3, 20, 999.0), (3, 1190, 235.0), (4, 2400, 220.0)]
    rows = [
        record("1,229,0" if s is None else reading_json(1, v, EPOCH_2024 + s), offset=i, ts=EPOCH_2024 + 60 * minute + 1 + i)
        for i, (minute, s, v) in enumerate(arrivals)
    ]
    want = [("00:00", 230.0), ("00:19", 235.0), ("00:20", 240.0)]
    for name, cuts in (("one", [6]), ("some", [1, 2, 4, 6])):
        here, start = f"{scratch}/{name}", 0
        for cut in cuts:
            topic_df(spark, rows[start:cut]).coalesce(1).write.mode("append").parquet(f"{here}/feed")
            start = cut
            time.sleep(0.02)
        metrics = MetricsTable(f"{here}/metrics")

        def reduce(per_meter):
            feed = read_topic_stream(spark, f"{here}/feed", max_files_per_trigger=1)
            folder = f"{here}/minutes-{per_meter}"
            run_until_caught_up(start_minute_maxima(feed, folder, f"{folder}-ck", metrics=metrics, per_meter=per_meter))
            return read_minute_maxima(spark, folder)

        sink = TopicSink("processed-voltage", f"{here}/topic")
        q, gauge = P.start_peak_voltage(reduce(False), sink, f"{here}/ck", decode=None, metrics=metrics)
        run_until_caught_up(q)
        assert (metrics.total(spark, "late_records"), metrics.total(spark, "records")) == (1, 6)
        assert _windows(published(spark, sink)) == want
        assert gauge == P.PeakGauge.restored(spark, metrics) and gauge.max_voltage == 240.0
        run_until_caught_up(P.start_window_max_per_meter(reduce(True), f"{here}/meters", f"{here}/ck2"))
        assert _windows(spark.read.parquet(f"{here}/meters").collect()) == want


def test_metrics_of_a_batch_run_again(spark, scratch):
    metrics = MetricsTable(f"{scratch}/metrics")
    assert metrics.total(spark, "n") == 0
    rows = lambda n, v: spark.createDataFrame([(utc(EPOCH_2024 + 60), n, v)], "at timestamp, n long, v double")
    for batch in [*range(12), 7, 11]:
        metrics.write(stacked(rows(batch, 230.0 + batch), "at", ["n", "v"]), "a", batch)
    metrics.write(stacked(rows(1, None), "at", ["n", "v"]), "b", 0)
    assert metrics.total(spark, "n") == sum(range(12)) + 1
    hour = metrics.hourly(spark, ["n", "other"], ["v"]).first()
    assert tuple(hour)[1:] == (sum(range(12)) + 1, 0, 241.0)


def test_feed_keeps_records_without_a_time(spark, scratch):
    rows = [record("1,230,0", offset=i, ts=EPOCH_2024 + i) for i in range(40)]
    timeless = topic_df(spark, rows[:1]).withColumn("timestamp", F.lit(None).cast("timestamp"))
    record_feed(topic_df(spark, rows).union(timeless), f"{scratch}/feed", slices=3, files=2)
    assert spark.read.parquet(f"{scratch}/feed").count() == 41


def test_feed_spreads_a_larger_topic_over_more_files(spark, scratch, monkeypatch):
    """Three quarters of the records come in the first tenth of the time."""
    monkeypatch.setattr(topics, "RECORDS_PER_FILE", 50)
    seconds = [*range(450), *range(450, 4500, 27)]
    src = topic_df(spark, [record("1,230,0", offset=i, ts=EPOCH_2024 + s) for i, s in enumerate(seconds)])
    files = record_feed(src, f"{scratch}/feed", slices=3)
    assert files == 4 and len(spark.read.parquet(f"{scratch}/feed").inputFiles()) == 12
    batches = []

    def note(batch, _):
        batches.append(tuple(batch.agg(F.count("*"), F.min("offset"), F.max("offset")).first()))

    stream = read_topic_stream(spark, f"{scratch}/feed", max_files_per_trigger=files)
    run_until_caught_up(stream.writeStream.foreachBatch(note).option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    assert batches == [(200, 0, 199), (200, 200, 399), (200, 400, 599)]


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch):
    rows = []
    for i in range(400):
        rows.append(record(reading_json(i % 13, 200.0 + i, EPOCH_2024 + i * 30), offset=i, partition=i % 3, ts=EPOCH_2024 + i * 30 + 2))
    rows.append(rows[5])  # a replayed copy stays repeated
    src = topic_df(spark, rows)
    record_feed(src, f"{scratch}/feed", slices=6)

    def start():
        return I.start_ingest(read_topic_stream(spark, f"{scratch}/feed", max_files_per_trigger=1), f"{scratch}/lake", f"{scratch}/ck")

    first = stop_after_batches(start(), 1)
    assert first >= 1
    run_until_caught_up(start())
    got = sorted(tuple(r) for r in scan_lake(spark, f"{scratch}/lake").select("meter_id", "voltage", "timestamp").collect())
    want = sorted(tuple(r) for r in decode_readings(src).collect())
    assert got == want


def test_peak_restart_publishes_each_window_once(spark, scratch):
    rows = [record(f"{i % 5},{200 + (i * 7) % 50},{EPOCH_2024 + i * 20}", offset=i, ts=EPOCH_2024 + i * 20) for i in range(600)]
    record_feed(topic_df(spark, rows), f"{scratch}/feed", slices=5)
    sink = TopicSink("processed-voltage", f"{scratch}/topic")

    def start():
        return P.start_peak_voltage(read_topic_stream(spark, f"{scratch}/feed", max_files_per_trigger=1), sink, f"{scratch}/ck")[0]

    stop_after_batches(start(), 1)
    run_until_caught_up(start())
    starts = [r["window_start"] for r in published(spark, sink)]
    assert len(starts) == len(set(starts))
    last = EPOCH_2024 + 599 * 20
    expected = {}
    for i in range(600):
        t = EPOCH_2024 + i * 20
        w = t - t % 60
        if w + 60 <= last - 300:
            expected[w] = max(expected.get(w, 0), 200 + (i * 7) % 50)
    assert sorted((int(s.timestamp()) for s in starts)) == sorted(expected)


def test_dedup_retries_keeps_first_copy(spark, scratch):
    base = [record(reading_json(1, 230.0 + i, EPOCH_2024 + i), key="1", offset=i, ts=EPOCH_2024 + i * 10) for i in range(20)]
    retries = [record(reading_json(1, 230.0 + i, EPOCH_2024 + i), key="1", offset=100 + i, ts=EPOCH_2024 + i * 10 + 3) for i in range(0, 20, 4)]
    unkeyed = [record("5,230,1704067200", offset=200 + i, ts=EPOCH_2024 + 5) for i in range(3)]
    rows = base + retries + unkeyed + [base[2], unkeyed[0]]
    record_feed(topic_df(spark, rows), f"{scratch}/feed", slices=3)
    q = I.start_dedup_retries(read_topic_stream(spark, f"{scratch}/feed", max_files_per_trigger=1), f"{scratch}/out", f"{scratch}/ck")
    run_until_caught_up(q)
    offsets = sorted(r["offset"] for r in I.read_deduplicated(spark, f"{scratch}/out").collect())
    assert offsets == list(range(20)) + [200, 201, 202]


def test_dedup_keeps_the_earliest_however_the_topic_is_sliced(spark, scratch):
    """Each payload is sent one to four times within nine minutes, from any partition."""
    rnd, rows, first = random.Random(6), [], {}
    for i in range(300):
        start = EPOCH_2024 + 40 * i
        for _ in range(rnd.choice([1, 1, 2, 4])):
            ts, partition = start + rnd.choice([0, 0, 7, 500]), rnd.randrange(3)
            rows.append(record(f"{i},230", key=str(i % 5), partition=partition, offset=len(rows), ts=ts))
            first[i] = min(first.get(i, (ts, 9, 0)), (ts, partition, len(rows) - 1))
    rows += rnd.sample(rows, 30)  # replayed copies
    # a payload that comes every five minutes is one message, one that comes every twenty is many
    for i in range(40):
        for payload, minutes in (("often", 5), ("seldom", 20)):
            ts = EPOCH_2024 + 60 * minutes * i
            rows.append(record(payload, key="x", offset=len(rows), ts=ts))
            if i == 0 or minutes > 10:
                first[payload, i] = (ts, 0, len(rows) - 1)
    want = sorted(x[1:] for x in first.values())
    for slices, files in ((1, 3), (3, 1), (10, 2)):
        here = f"{scratch}/{slices}"
        record_feed(topic_df(spark, rows).repartition(4), f"{here}/feed", slices=slices, files=files)
        stream = read_topic_stream(spark, f"{here}/feed", max_files_per_trigger=files)
        run_until_caught_up(I.start_dedup_retries(stream, f"{here}/out", f"{here}/ck"))
        got = I.read_deduplicated(spark, f"{here}/out").select("partition", "offset").collect()
        assert sorted(map(tuple, got)) == want
    assert spark.read.parquet(f"{scratch}/10/out/batch_id=9").count() < 80  # remembers the last minutes only


def test_dedup_reads_its_memory_once_and_survives_a_restart(spark, scratch, monkeypatch):
    scans, write = [], DataFrameWriter.parquet

    def counted(self, path, *args, **kw):
        if "/out/batch_id=" in path:
            scans.append(self._df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet"))
        write(self, path, *args, **kw)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)

    def arrive(*rows):
        topic_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        stream = read_topic_stream(spark, f"{scratch}/feed", max_files_per_trigger=1)
        run_until_caught_up(I.start_dedup_retries(stream, f"{scratch}/out", f"{scratch}/ck"))

    sent = lambda offset, minute, value="5,230": record(value, key="5", offset=offset, ts=EPOCH_2024 + 60 * minute)
    topic_df(spark, [sent(0, 0), sent(1, 1, "old")]).coalesce(1).write.parquet(f"{scratch}/feed")
    time.sleep(0.05)
    arrive(sent(2, 9), sent(3, 10, None), sent(4, 30, "new"))
    arrive(sent(5, 31, "new"), sent(6, 32, "old"), sent(7, 33, None))
    arrive()  # a batch without records passes the memory on
    arrive(sent(8, 34, "new"))
    kept = I.read_deduplicated(spark, f"{scratch}/out").select("offset").collect()
    assert sorted(r["offset"] for r in kept) == [0, 1, 3, 4, 6, 7]
    assert scans[0] == 0 and set(scans[1:]) == {1}


def test_latest_reading_upsert(spark, scratch):
    rows = [
        record(reading_json(1, 230.0, EPOCH_2024 + 100), offset=0, ts=EPOCH_2024 + 101),
        record(reading_json(1, 231.0, EPOCH_2024 + 50), offset=1, ts=EPOCH_2024 + 400),  # late: must not win
        record(reading_json(2, 200.0, EPOCH_2024 + 10), offset=2, ts=EPOCH_2024 + 11),
        record(reading_json(2, 201.0, EPOCH_2024 + 10), offset=3, ts=EPOCH_2024 + 900),  # tie: larger voltage wins
    ]
    topic_df(spark, rows[:2]).coalesce(1).write.parquet(f"{scratch}/feed")
    time.sleep(0.05)
    topic_df(spark, rows[2:]).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    table = KeyedTable(f"{scratch}/t", "meter_id", I.LATEST_SCHEMA)
    run_until_caught_up(I.start_latest_reading_upsert(read_topic_stream(spark, f"{scratch}/feed", max_files_per_trigger=1), table, f"{scratch}/ck"))
    got = {r["meter_id"]: (r["voltage"], r["readings"]) for r in table.read(spark).collect()}
    assert got == {1: (230.0, 2), 2: (201.0, 2)}


def test_keyed_table_does_not_grow_with_its_batches(spark, scratch):
    table = KeyedTable(f"{scratch}/t", "k", "k INT, v STRING", merge_every=3)
    assert table.read(spark).collect() == []
    want, files = {}, []
    for batch in range(14):
        changed = {batch % 4: f"b{batch}", 10: f"b{batch}"}
        for _ in range(2 if batch in (2, 5, 7) else 1):  # some batches are merged again, those that make a base included
            table.merge(spark.createDataFrame(list(changed.items()), "k INT, v STRING").coalesce(1), batch)
        want |= changed
        assert dict(map(tuple, table.read(spark).collect())) == want
        files.append(sum(len(spark.read.parquet(f"{scratch}/t/{part}").inputFiles()) for part in ("changes", "base") if batch > 2))
    assert files[-1] <= files[-4]


def test_quarantine_holds_no_batch_in_memory(spark, scratch, monkeypatch):
    def refuse(*args):
        raise AssertionError("a batch can be far larger than memory")

    monkeypatch.setattr(type(spark.range(0)), "persist", refuse)
    values = [reading_json(1, 230.5, EPOCH_2024), "no reading", None]
    topic_df(spark, [record(v, offset=i, ts=EPOCH_2024) for i, v in enumerate(values)]).write.parquet(f"{scratch}/in")
    query, counts = I.start_ingest_with_quarantine(
        read_topic_stream(spark, f"{scratch}/in"), f"{scratch}/lake", f"{scratch}/quarantine", f"{scratch}/ck"
    )
    run_until_caught_up(query)
    bad = spark.read.parquet(f"{scratch}/quarantine").select("offset", "reason").collect()
    assert sorted(map(tuple, bad)) == [(1, "not_json"), (2, "null_value")]
    assert [r["voltage"] for r in spark.read.parquet(f"{scratch}/lake").collect()] == [230.5]
    assert (counts.total("valid"), counts.total("quarantined")) == (1, 2)


def test_retry_removal_stores_a_message_without_a_digest(spark, scratch):
    rows = [record("a", offset=i, ts=EPOCH_2024 + i, key="k") for i in range(3)]
    topic_df(spark, rows).write.parquet(f"{scratch}/in")
    run_until_caught_up(I.start_dedup_retries(read_topic_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck"))
    assert [r["offset"] for r in I.read_deduplicated(spark, f"{scratch}/out").collect()] == [0]
    assert "digest" not in spark.read.parquet(f"{scratch}/out").columns
