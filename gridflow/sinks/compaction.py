"""Compaction of the reading lake: few large files per event date, each reading once.

The ingest stream keeps appending small files to its folder. A compaction
merges what is new there into large files in a folder of its own, and then
appends one small file to the table of versions: for each event date, the
folder that now holds it. That single file is the switch. Readers take the
newest version and add the ingest files that it does not cover, so they see
the lake before or after a compaction, and a run that fails leaves only files
that no version names. Only the dates that new readings belong to are written
again. Nothing is deleted, so readers that started earlier finish undisturbed;
ingest files and folders that no current version needs can be removed by the
storage's own retention rules.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.timecols import epoch_to_timestamp
from gridflow.sources.lake import LAKE_COLUMNS, scan_lake, write_by_event_date

VERSION_SCHEMA = "version BIGINT, event_date DATE, folder STRING, covered STRING"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def merge_readings(readings: DataFrame) -> DataFrame:
    """One row per reading, with its earliest processing time.

    Rows with equal meter, time and voltage are one reading (two NULL voltages are
    equal, and so are two NaN). Rows without a meter or a time can't be told apart
    as readings; all of them stay. Rows are combined before the shuffle."""
    unknown = F.col("meter_id").isNull() | F.col("timestamp").isNull() | F.isnan("timestamp")
    own = F.when(unknown, F.monotonically_increasing_id())
    merged = readings.groupBy("meter_id", "voltage", "timestamp", own.alias("own")).agg(F.min("processed_time").alias("processed_time"))
    return merged.select(*LAKE_COLUMNS)


@dataclass(frozen=True)
class _Snapshot:
    version: int
    folders: dict[dt.date | None, str]
    fresh: list[str]
    listed: list[str]


@dataclass(frozen=True)
class CompactedLake:
    """``incoming`` is the folder that the ingest appends to; ``store`` holds the
    compacted files and the versions."""

    incoming: str
    store: str

    def _snapshot(self, spark: SparkSession) -> _Snapshot:
        try:
            versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{self.store}/versions")
            # one row per event date: should two runs have made the same version, one of them counts
            newest = versions.select(F.max(F.struct("version", "covered")).alias("v")).select("v.*")
            rows = versions.join(F.broadcast(newest), ["version", "covered"], "left_semi").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        # file names, which Spark lists on the driver for every scan
        listed = scan_lake(spark, self.incoming).inputFiles()
        covered = {r.file for r in spark.read.schema("file STRING").parquet(rows[0].covered).collect()} if rows else set()
        return _Snapshot(
            rows[0].version if rows else 0, {r.event_date: r.folder for r in rows if r.folder}, [f for f in listed if f not in covered], listed
        )

    def _rows(self, spark: SparkSession, at: _Snapshot, days: Collection[dt.date | None] | None) -> DataFrame:
        event_date = F.to_date(epoch_to_timestamp("timestamp"))
        folders = [folder for day, folder in at.folders.items() if days is None or day in days]
        fresh = scan_lake(spark, at.fresh).select(*LAKE_COLUMNS) if at.fresh else None
        if fresh is not None and days is not None:
            dated = event_date.isin([d for d in days if d is not None])
            fresh = fresh.where(F.coalesce(dated, F.lit(None in days)))
        parts = [p for p in (scan_lake(spark, folders) if folders else None, fresh) if p is not None]
        if not parts:
            parts = [scan_lake(spark, self.incoming).select(*LAKE_COLUMNS).limit(0)]
        return (parts[0].union(parts[1]) if len(parts) > 1 else parts[0]).withColumn("event_date", event_date)

    def read(self, spark: SparkSession, days: Collection[dt.date | None] | None = None) -> DataFrame:
        """The lake's columns and ``event_date``. ``days`` picks event dates and reads no
        other date's compacted files; None stands for readings without a time."""
        return self._rows(spark, self._snapshot(spark), days)

    def compact(self, spark: SparkSession) -> int:
        """Merge what the ingest added since the last version. Returns the version
        that is current afterwards."""
        at = self._snapshot(spark)
        if not at.fresh:
            return at.version
        fresh = scan_lake(spark, at.fresh)
        days = {r[0] for r in fresh.select(F.to_date(epoch_to_timestamp("timestamp"))).distinct().collect()}
        run = f"{self.store}/run-{uuid.uuid4().hex}"
        write_by_event_date(merge_readings(self._rows(spark, at, days)), f"{run}/data")
        spark.createDataFrame([(f,) for f in at.listed], "file STRING").write.parquet(f"{run}/covered")
        folders = at.folders | {d: f"{run}/data/event_date={_NO_DATE if d is None else d}" for d in days}
        rows = [(at.version + 1, day, folder, f"{run}/covered") for day, folder in (folders or {None: None}).items()]
        spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.store}/versions")
        return at.version + 1
