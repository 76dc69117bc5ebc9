"""A table with one current row per key, kept up to date by a stream.

Every batch stores the rows that it changed. Now and then the changes are
merged into a base with one row per key. Changes and bases live in a fixed
number of slots that are written over in turn, so the size of the table
depends on the number of keys, not on how long the stream has run.

A base counts once the one-row file that names it is there. It is written into
the slot of the base before the last, so readers and replayed batches always
find a whole one, with all changes since. A batch that is just being written
can be visible in part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class KeyedTable:
    """``schema`` lists all columns, ``key`` among them; ``merge_every`` is the number
    of batches from one base to the next."""

    folder: str
    key: str
    schema: str
    merge_every: int = 16

    def _read(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        try:
            # a slot can be written over meanwhile; what it held is in the base by then
            return spark.read.schema(schema).option("ignoreMissingFiles", True).parquet(f"{self.folder}/{part}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def _as_of(self, spark: SparkSession, last: int | None) -> DataFrame:
        """The rows, each with the batch that wrote it, after batch ``last`` (or the
        newest one), from a base older than that."""
        bases = self._read(spark, "current", "version BIGINT, slot INT")
        stored = f"{self.schema}, version BIGINT"
        rows = self._read(spark, "changes", stored).select(*self.columns, "version")
        if last is not None:
            bases, rows = bases.where(F.col("version") < last), rows.where(F.col("version") <= last)
        newest = bases.agg(F.max(F.struct("version", "slot")).alias("b")).select("b.*").first()
        if newest.version is not None:
            rows = rows.where(F.col("version") > newest.version).union(self._read(spark, f"base/slot={newest.slot}", stored))
        rest = F.struct(*[c for c in rows.columns if c != self.key])
        return rows.groupBy(self.key).agg(F.max_by(rest, "version").alias("row")).select(self.key, "row.*")

    def merge(self, changed: DataFrame, batch_id: int) -> None:
        """Replace or add the rows of ``changed``, at most one per key. Merging a batch
        again leaves the table as it is."""
        spark = changed.sparkSession
        rows = changed.select(*self.columns, F.lit(batch_id).cast("long").alias("version"))
        rows.write.mode("overwrite").parquet(f"{self.folder}/changes/slot={batch_id % (2 * self.merge_every)}")
        if batch_id % self.merge_every == self.merge_every - 1:
            slot = batch_id // self.merge_every % 2
            self._as_of(spark, batch_id).write.mode("overwrite").parquet(f"{self.folder}/base/slot={slot}")
            named = spark.createDataFrame([(batch_id,)], "version BIGINT").coalesce(1)
            named.write.mode("overwrite").parquet(f"{self.folder}/current/slot={slot}")

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self._as_of(spark, None).select(*self.columns)
