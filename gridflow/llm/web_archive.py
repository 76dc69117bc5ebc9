"""Write pages to WARC files and read them back in parallel.

A file has no index, and a payload may hold text that looks like a record's
start. So tasks scan byte ranges of the files and emit every candidate record
with the offset at which its successor must start. Pointer jumping from offset
0 then marks the records that the chain really reaches; look-alikes inside
payloads are not on it. Only offsets travel for this, never payloads. A file
whose chain does not end at the file's end is an error.

Equal payloads of REVISIT_BYTES or more are stored once, with the record of the
largest page id; the others become revisit records that name it.

Files are written under names of their own and listed in a table, so files of
failed or repeated attempts are never read.

Defined cases: null html is an empty payload; a null page id is smaller than
any other; rows with the largest id are all stored if it is repeated; an empty
table gives no records.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.arrow_text import text_slices
from gridflow.llm.shared_files import make_folder, open_store

REVISIT_BYTES = 1000
#: Bytes that one task scans for record starts.
RANGE_BYTES = 16 << 20
#: A file is closed when it has grown to this size.
FILE_BYTES = 256 << 20
#: Read beyond a range for the header of its last record, and more if that is longer.
HEADER_BYTES = 1 << 16
RECORD_ID = "<urn:page:%s>"
MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
LENGTH = re.compile(rb"\r\ncontent-length[ \t]*:([^\r\n]*)", re.IGNORECASE)


def _header(first: str, fields: dict[str, object]) -> bytes:
    return "".join([first, "\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, revisit: bool = False) -> bytes:
    """One WARC record; a revisit has the HTTP header only."""
    block = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": RECORD_ID % page_id,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = RECORD_ID % refers_to
    else:
        block += payload
    return _header("WARC/1.1", fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, inner = open_store(folder)
    file, name, size = None, "", 0
    done = lambda: pa.RecordBatch.from_arrays([pa.array([name]), pa.array([size])], ["name", "size"])
    for batch in text_slices(batches, "html"):
        for row in batch.to_pylist():
            if file is None:
                name, size = f"{uuid.uuid4().hex}.warc", 0
                file = store.open_output_stream(f"{inner}/{name}")
            size += file.write(record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"], row["revisit"]))
            if size >= FILE_BYTES:
                file.close()
                file = None
                yield done()
    if file is not None:
        file.close()
        yield done()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) rows; returns the table of files (name, size),
    stored as ``files`` in the folder."""
    make_folder(folder)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    large = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", digest.alias("digest"))
    last = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = large.join(last, "digest").where("refers_to is not null and not page_id <=> refers_to").distinct()
    # once stored, its size is known: a small table is broadcast and the pages stay where they are
    again.write.parquet(f"{folder}/revisits")
    again = pages.sparkSession.read.parquet(f"{folder}/revisits")
    rows = pages.withColumn("digest", digest)
    same = rows["page_id"].eqNullSafe(again["page_id"]) & (rows["digest"] == again["digest"])
    rows = rows.join(again, same, "left").select(rows["page_id"], "url", "html", "refers_to", F.col("refers_to").isNotNull().alias("revisit"))
    rows.mapInArrow(partial(_write, folder=folder), "name string, size long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, found, v in (x.partition(":") for x in lines) if found}


def _candidates(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """(name, at, next) of whatever looks like a record's start in a byte range,
    and of the file's end, which has no successor (-1)."""
    for batch in batches:
        for row in batch.to_pylist():
            store, inner = open_store(f"{folder}/{row['name']}")
            with store.open_input_file(inner) as file:
                size = row["stop"] - row["start"]
                data = file.read_at(min(size + HEADER_BYTES, row["size"] - row["start"]), row["start"])
                starts = [x.start() for x in MAGIC.finditer(data, 0, size + 10) if x.start() < size]
                seen = starts[-1] if starts else len(data)
                while starts and data.find(b"\r\n\r\n", seen) < 0 and row["start"] + len(data) < row["size"]:
                    seen = max(starts[-1], len(data) - 3)
                    data += file.read_at(min(len(data), row["size"] - row["start"] - len(data)), row["start"] + len(data))
            at, after, end, length = [], [], -1, None
            for start in starts:
                if start > end:  # else the same blank line ends this header too
                    end = data.find(b"\r\n\r\n", start)
                    if end < 0:
                        break
                    length = max(LENGTH.finditer(data, start, end), key=re.Match.start, default=None)
                number = length[1].strip() if length and length.start() > start else b""
                if number.isdigit() and len(number) < 19:
                    at.append(row["start"] + start)
                    after.append(row["start"] + end + 4 + int(number) + 4)
            if row["stop"] == row["size"]:
                at.append(row["size"])
                after.append(-1)
            yield pa.RecordBatch.from_arrays([pa.array([row["name"]] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(after, pa.int64())], ["name", "at", "next"])


def reachable(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of sorted candidate offsets, which the chain of successors from offset 0 reaches."""
    end = len(at)
    jump = np.append(np.searchsorted(at, after), end)
    jump[:-1][np.append(at, -1)[jump[:-1]] != after] = end
    reached = np.zeros(end + 1, bool)
    reached[0] = end > 0 and at[0] == 0
    while True:  # each round doubles the length of the jumps
        more = reached.copy()
        more[jump[reached]] = True
        if (jump == end).all():
            return more[:-1]
        reached, jump = more, jump[jump]


def _chain(table: pa.Table) -> pa.Table:
    table = table.sort_by("at")
    reached = reachable(table.column("at").to_numpy(), table.column("next").to_numpy())
    if not reached[-1]:
        raise ValueError(f"{table.column('name')[0]}: the records do not reach the file's end")
    return table.filter(pa.array(reached)).slice(0, int(reached.sum()) - 1)


def _id(text: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", text)
    return int(found[1]) if found else None


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            store, inner = open_store(f"{folder}/{row['name']}")
            out = []
            with store.open_input_file(inner) as file:
                for at, after in sorted(map(tuple, (x.values() for x in row["records"]))):
                    header, _, block = file.read_at(after - at - 4, at).partition(b"\r\n\r\n")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    warc = _fields(header)
                    size = int(_fields(http)["content-length"])
                    revisit = warc["warc-type"] == "revisit"
                    digest = warc["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"{row['name']}: the record at {at} does not hold the payload it announces")
                    refers_to = _id(warc["warc-refers-to"]) if revisit else None
                    html = None if revisit else payload.decode()
                    out.append((_id(warc["warc-record-id"]), warc["warc-target-uri"], html, size, digest, warc["warc-type"], refers_to))
            kinds = [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64())]
            kinds += [("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*out, strict=True), kinds, strict=True)], [n for n, _ in kinds])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder of WARC files: page_id, url, html (null for a
    revisit), payload_bytes, payload_digest, record_type and refers_to."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = spark.read.parquet(f"{folder}/files")
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(RANGE_BYTES).cast("long")))
    ranges = files.where("size > 0").select("name", "size", start.alias("start"))
    ranges = ranges.withColumn("stop", F.least(F.col("start") + RANGE_BYTES, "size")).repartition(parts, "name", "start")
    found = ranges.mapInArrow(partial(_candidates, folder=folder), "name string, at long, next long")
    chain = found.groupBy("name").applyInArrow(_chain, "name string, at long, next long")
    # records of one stretch of a file are read together
    stretch = F.floor(F.col("at") / (1 << 22))
    # the offsets are few, what they point to is not: keep the number of tasks
    dealt = chain.withColumn("stretch", stretch).repartition(parts, "name", "stretch")
    work = dealt.groupBy("name", "stretch").agg(F.collect_list(F.struct("at", "next")).alias("records"))
    schema = "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return work.select("name", "records").mapInArrow(partial(_read, folder=folder), schema)
