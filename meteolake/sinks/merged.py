"""A table with one row per key, kept up to date by merging batches into it.

Keys are dealt into buckets. A batch rewrites only the buckets it touches, as
new files named by its number, and then publishes a new version: the list of
files that make up the table. Readers follow the newest list, so they see a
batch whole or not at all. A batch that is merged again, after a crash or by a
replay, starts from the version before it and ends in the same rows.

Files of older versions stay, for readers still on them; they can be deleted
once nobody is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.session import read_or_empty
from meteolake.sinks.tables import write_batch_partitions

VERSIONS = "version long, bucket int, written long"


@dataclass(frozen=True)
class MergedTable:
    """The table stored at ``path``: of rows with equal ``keys`` the one of highest ``stamp`` stays.

    ``buckets`` must stay the same for the life of the table. A bucket is the
    least that a batch rewrites, so large tables want many.
    """

    path: str
    schema: T.StructType
    keys: Sequence[str]
    stamp: Sequence[str]
    buckets: int = 64

    def _files(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """Batch that last wrote each bucket, as of the newest version (before batch ``before``)."""
        versions = read_or_empty(spark, f"{self.path}/versions", VERSIONS)
        if before is not None:
            versions = versions.where(F.col("version") < before)
        newest = versions.agg(F.max("version")).scalar()
        return {r["bucket"]: r["written"] for r in versions.where(F.col("version").eqNullSafe(newest)).collect()}

    def _rows(self, spark: SparkSession, files: dict[int, int]) -> DataFrame:
        parts = [T.StructField("written", T.LongType()), T.StructField("bucket", T.IntegerType())]
        stored = read_or_empty(spark, f"{self.path}/rows", T.StructType([*self.schema.fields, *parts]))
        chosen = [f"{written}/{bucket}" for bucket, written in files.items()]
        return stored.where(F.concat_ws("/", "written", "bucket").isin(chosen))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge a batch; ``batch_id`` grows from batch to batch and is the same when one is repeated."""
        spark = rows.sparkSession
        keyed = rows.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")).persist()
        try:
            touched = [r["bucket"] for r in keyed.select("bucket").distinct().collect()]
            files = self._files(spark, batch_id)
            old = self._rows(spark, {b: files[b] for b in touched if b in files}).drop("written")
            row, stamp = F.struct(*self.schema.names), F.struct(*self.stamp)
            newest = old.unionByName(keyed).groupBy("bucket", *self.keys).agg(F.max_by(row, stamp).alias("_row"))
            merged = newest.select("_row.*", F.lit(batch_id).cast("long").alias("written"), "bucket")
            write_batch_partitions(merged.hint("rebalance", "bucket"), f"{self.path}/rows", ("written", "bucket"))
        finally:
            keyed.unpersist()
        listed = [(batch_id, bucket, written) for bucket, written in {**files, **dict.fromkeys(touched, batch_id)}.items()]
        write_batch_partitions(spark.createDataFrame(listed, VERSIONS).coalesce(1), f"{self.path}/versions", ("version",))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of its newest version."""
        return self._rows(spark, self._files(spark)).select(*self.schema.names)
