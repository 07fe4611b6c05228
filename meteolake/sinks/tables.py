"""Curated table storage: creation, idempotent appends, partition rewrites.

Tables are Parquet, partitioned by ``day`` (the slot's date) and then by the
load and micro-batch that wrote the rows. Each write replaces exactly the
partitions it produces (dynamic partition overwrite), so re-running a batch
after a failure replaces its own rows instead of adding them again, and
report queries still prune by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.feeds import TABLE_SCHEMAS, conform
from meteolake.session import read_or_empty

PARTITION_COLUMNS = ("day", "load_id", "batch_id")


def storage_schema(feed: str) -> T.StructType:
    """Data columns of a feed's table followed by its storage columns."""
    schema = T.StructType(list(TABLE_SCHEMAS[feed].fields))
    return (
        schema.add("loaded_at", T.TimestampType())
        .add("day", T.DateType())
        .add("load_id", T.StringType())
        .add("batch_id", T.LongType())
    )


def table_ddl(name: str, feed: str, location: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a feed's table, generated from its schema."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in storage_schema(feed).fields)
    parts = ", ".join(PARTITION_COLUMNS)
    return (
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )


def ensure_table(spark: SparkSession, name: str, feed: str, location: str) -> bool:
    """Create the table when absent; an existing table and its rows stay as they are.

    Returns True when the table was created by this call.
    """
    existed = spark.catalog.tableExists(name)
    spark.sql(table_ddl(name, feed, location))
    return not existed


def add_missing_columns(spark: SparkSession, name: str, feed: str) -> list[str]:
    """Give an older table the columns that its feed has gained since; returns their names.

    Stored rows have NULL there. A column stored with another type than the
    feed's is an error, raised before anything is changed.
    """
    stored = {f.name.lower(): f.dataType for f in spark.table(name).schema}
    schema = TABLE_SCHEMAS[feed]
    changed = [
        f"{f.name} is {stored[f.name].simpleString()}, the feed has {f.dataType.simpleString()}"
        for f in schema
        if stored.get(f.name, f.dataType) != f.dataType
    ]
    if changed:
        raise ValueError(f"table {name} doesn't fit the {feed} feed: {'; '.join(changed)}")
    missing = [f for f in schema if f.name not in stored]
    if missing:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    return [f.name for f in missing]


def day_column(feed: str):
    return F.to_date(F.col("time_ts")) if feed == "hourly" else F.col("date_ts")


def with_storage_columns(rows: DataFrame, feed: str, load_id: str, batch_id: int) -> DataFrame:
    """Add loaded_at, day, load_id and batch_id in storage order."""
    data_cols = [f.name for f in TABLE_SCHEMAS[feed].fields]
    return rows.select(
        *data_cols,
        F.current_timestamp().alias("loaded_at"),
        day_column(feed).alias("day"),
        F.lit(load_id).alias("load_id"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )


def by_day(rows: DataFrame) -> DataFrame:
    """``rows`` brought together by ``day``, so that a write makes few files per day.

    Adaptive execution splits a day that is too large for one task and joins
    small ones.
    """
    return rows.hint("rebalance", "day")


def write_batch_partitions(rows: DataFrame, path: str, partition_cols=PARTITION_COLUMNS) -> None:
    """Write rows replacing only the partitions they fall in (idempotent per batch)."""
    together = by_day(rows) if "day" in partition_cols else rows
    (
        together.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_rows(rows: DataFrame, path: str, feed: str, load_id: str, batch_id: int = 0) -> None:
    """Append curated rows of ``feed`` as batch ``batch_id`` of load ``load_id``."""
    write_batch_partitions(with_storage_columns(rows, feed, load_id, batch_id), path)


def append_to_table(rows: DataFrame, name: str, feed: str, load_id: str) -> None:
    """Append curated rows of ``feed`` to a catalog table, older ones included.

    Columns are matched by name. The table first gains those of the feed that
    it lacks; columns of its own are kept and are NULL in the new rows.
    """
    spark = rows.sparkSession
    add_missing_columns(spark, name, feed)
    fitted = conform(with_storage_columns(rows, feed, load_id, 0), spark.table(name).schema)
    (by_day(fitted) if "day" in fitted.columns else fitted).write.insertInto(name)


def write_days(rows: DataFrame, path: str) -> DataFrame:
    """Write a new table by ``day``; returns its other columns, read back."""
    by_day(rows).write.partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*[c for c in rows.columns if c != "day"])


def read_data_columns(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A stored feed table's data columns, in table order."""
    return read_or_empty(spark, path, TABLE_SCHEMAS[feed]).select(*TABLE_SCHEMAS[feed].names)


def compact_day_partitions(
    spark: SparkSession, source: str, target: str, rows_per_file: int = 5_000_000
) -> DataFrame:
    """Rewrite a day-partitioned table into a few large files per day at ``target``.

    Each day gets ceil(rows / rows_per_file) files, so a large day is split
    over several tasks and a small one becomes one file. The new version is
    written to its own folder; readers switch to it only once it is complete
    (for a catalog table, with ``ALTER TABLE ... SET LOCATION``), so no
    reader sees a partial partition. The file plan holds one row per day of
    the table, so it is broadcast to the rows; the rows themselves are only
    shuffled once, by (day, file). Returns the per-day file plan.
    """
    table = spark.read.parquet(source)
    plan = table.groupBy("day").agg(F.count(F.lit(1)).alias("_rows")).select(
        "day", F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))).cast("int").alias("_files")
    )
    spread = table.join(F.broadcast(plan), table["day"].eqNullSafe(plan["day"])).drop(plan["day"])
    slot = F.pmod(F.xxhash64(*[F.col(c) for c in table.columns if c != "day"]), F.col("_files"))
    laid = spread.withColumn("_file", slot).repartition("day", "_file").drop("_file", "_files")
    laid.write.mode("errorifexists").partitionBy("day").parquet(target)
    return plan


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append rows to an external database table in bulk from the executors.

    Spark creates the table when it is absent; each task writes its partition
    in JDBC batches, and a failed write fails the job.
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    rows.write.mode("append").jdbc(url, table, properties=props)
