"""Broker topics as DataFrames.

Two transports share the broker record layout
(key, value, topic, partition, offset, timestamp, timestampType):

* ``kafka``: Spark's Kafka source, when its connector is on the classpath;
* ``files``: a folder of Parquet files holding records in that layout. A
  stream over it takes new files as they land, oldest first, which is how
  a recorded topic is replayed and how tests drive micro-batches.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from gridflow.config import new_run_folder

TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
#: Records in a file of a replayed topic, about a second's work for the task that reads it.
RECORDS_PER_FILE = 100_000


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a recorded topic (a Parquet file or folder)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def kafka_options(topics: list[str], starting: str | Mapping[int, int], partitions: int) -> dict[str, str]:
    """Options of Spark's Kafka source; see ``read_topic_stream``."""
    if isinstance(starting, Mapping):
        # the broker wants an offset for every partition: -2 is its earliest record
        offsets = {str(p): starting.get(p, -2) for p in sorted({*starting, *range(partitions)})}
        starting = json.dumps({t: offsets for t in topics})
    return {"startingOffsets": starting} | ({"subscribe": ",".join(topics)} if topics else {})


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    *,
    transport: str = "files",
    topics: list[str] | None = None,
    starting: str | Mapping[int, int] = "earliest",
    partitions: int = 0,
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream of broker records.

    ``starting`` is "earliest", "latest" (Kafka only) or a mapping from
    partition to the first offset to read; partitions absent from the mapping
    start at their earliest record, for which a broker needs the topics' number
    of ``partitions``. ``options`` pass through to the source.
    """
    opts = dict(options or {})
    if transport == "kafka":
        return spark.readStream.format("kafka").options(**kafka_options(topics or [], starting, partitions), **opts).load()

    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    if path is None:
        raise ValueError("the files transport needs a path")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in opts.items():
        reader = reader.option(k, v)
    stream = reader.parquet(stream_path(path))
    if topics:
        stream = stream.where(F.col("topic").isin(topics))
    if isinstance(starting, Mapping):
        stream = stream.where(from_offsets(starting))
    elif starting == "latest":
        raise ValueError("the files transport replays a recording; start from 'earliest' or offsets")
    return stream


def stream_path(path: str) -> str:
    """A path the file stream source accepts for either a folder or a single
    file: the last component becomes a one-name glob (``dir/{name}``), which
    matches a file as well as a folder."""
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/{{{name}}}" if name else path


def from_offsets(starting: Mapping[int, int]):
    """Predicate: the record is at or after its partition's starting offset."""
    cond = None
    for part, off in starting.items():
        term = (F.col("partition") == F.lit(int(part))) & (F.col("offset") >= F.lit(int(off)))
        cond = term if cond is None else cond | term
    listed = F.col("partition").isin([int(p) for p in starting])
    unlisted = ~listed | F.col("partition").isNull()
    return unlisted if cond is None else (cond | unlisted)


def half_offsets(records: DataFrame) -> DataFrame:
    """Per partition, half of its greatest offset rounded down: a resume point."""
    return records.groupBy("partition").agg(F.floor(F.max("offset") / 2).cast("long").alias("start_offset"))


def record_feed(records: DataFrame, folder: str, *, slices: int = 8, time_col: str = "timestamp", files: int | None = None) -> int:
    """Replay a recorded topic into a folder as ``slices`` consecutive slices of
    record time with about equally many records, oldest first. Each slice is written by
    ``files`` tasks, as many files; a file stream over the folder with
    ``maxFilesPerTrigger=files`` then sees one slice per micro-batch, as a consumer of
    the live topic would. Without ``files`` their number follows the size of the
    recording, so that a larger one keeps more tasks busy and none gets longer. Every
    slice needs more records than files, or some of its tasks write none.
    Records without a record time come with the first slice, and those of one instant
    stay together. Returns the number of files.

    The recording is cut into slices in one pass, and each is then copied on its own.
    This is the offline transport; a live deployment reads the broker instead.
    """
    t = F.unix_micros(time_col)
    shares = [i / slices for i in range(1, slices)]
    size = records.agg(F.count("*").alias("n"), *[F.percentile_approx(t, shares, 1000).alias("ends")] * bool(shares)).first()
    ends = sorted(set(size["ends"] or [])) if shares else []
    files = files or max(1, math.ceil(size["n"] / slices / RECORDS_PER_FILE))
    number = sum((F.coalesce(t > F.lit(end), F.lit(False)).cast("int") for end in ends), F.lit(0))
    cut = new_run_folder(records.sparkSession, "slices")
    records.withColumn("slice", number).write.partitionBy("slice").option("compression", "zstd").parquet(cut)
    cut_records = records.sparkSession.read.schema(StructType([*records.schema, StructField("slice", IntegerType())])).parquet(cut)
    for i in range(len(ends) + 1):
        # dealt by row number, so that every task has rows and writes its file
        part = cut_records.where(F.col("slice") == i).drop("slice").repartition(files)
        part.sortWithinPartitions(time_col, "partition", "offset").write.mode("append").option("compression", "zstd").parquet(folder)
    return files
