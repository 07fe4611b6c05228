"""Table maintenance: laws of dedupe, backfill, compaction, merge and external writes."""

import datetime as dt
import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.feeds import HOURLY_TABLE_SCHEMA
from meteolake.operators import messages
from meteolake.session import new_run_dir, read_table
from meteolake.sinks.merged import MergedTable
from meteolake.sinks.tables import (
    add_missing_columns, append_to_table, compact_day_partitions,
)


def stored_table(spark, path, feed="hourly"):
    name = f"{feed}_test_{uuid.uuid4().hex[:8]}"
    target = new_run_dir(spark, "test_backfill")
    read_table(spark, path, f"{feed}_forecasts").write.partitionBy("day").option("path", target).saveAsTable(name)
    return name


CURATED_DAY = {
    "hourly": (messages.curate_hourly, lambda: F.to_date("time_ts")),
    "daily": (messages.curate_daily, lambda: F.col("date_ts")),
}


def test_compaction_keeps_content(spark, sf001):
    source = new_run_dir(spark, "test_compact_in")
    read_table(spark, sf001, "hourly_forecasts").repartition(12).write.partitionBy("day").parquet(source)
    target = new_run_dir(spark, "test_compact_out")
    compact_day_partitions(spark, source, target)
    a, b = spark.read.parquet(source), spark.read.parquet(target)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    files_in = len(glob.glob(f"{source}/day=*/*.parquet"))
    files_out = len(glob.glob(f"{target}/day=*/*.parquet"))
    assert files_out < files_in
    days = {os.path.basename(os.path.dirname(p)) for p in glob.glob(f"{target}/day=*/*.parquet")}
    assert files_out == len(days)


UPSERT_HOURLY_SQL = """
WITH stored AS (
  SELECT latitude, longitude, time_ts, id, temperature_2m, 'table' AS source, loaded_at AS stamped_at,
         0 AS r, -batch_id AS a, 0 AS b, id AS t
  FROM hourly_forecasts WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time_ts IS NOT NULL
)
SELECT latitude, longitude, time_ts, id, temperature_2m, source, stamped_at FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, time_ts ORDER BY stamped_at DESC, r, a, b, t) AS rn
  FROM stored) WHERE rn = 1"""


def test_merged_table_follows_its_versions(spark):
    """The highest stamp wins in any order; a repeated batch changes nothing; untouched buckets aren't rewritten."""
    schema = T.StructType.fromDDL("place double, hour int, value string, stamp long")
    table = MergedTable(f"{new_run_dir(spark, 'test_merged')}/table", schema, ("place", "hour"), ("stamp",), buckets=8)
    batch = lambda *rows: spark.createDataFrame(list(rows), schema)
    rows = lambda: sorted(tuple(r) for r in table.read(spark).collect())
    assert rows() == []
    table.merge(batch(*[(float(i), 1, "first", 5) for i in range(40)]), 0)
    second = batch((1.0, 1, "newer", 6), (2.0, 1, "older", 4), (1.0, 2, "other hour", 1), (-0.0, 1, "zero", 9))
    for _ in range(2):
        table.merge(second, 1)
        found = rows()
        assert len(found) == 41 and {r for r in found if r[2] != "first"} == {
            (1.0, 1, "newer", 6), (1.0, 2, "other hour", 1), (0.0, 1, "zero", 9)
        }
    table.merge(batch(), 2)
    assert rows() == found
    rewritten = spark.read.parquet(f"{table.path}/rows").where("written = 1").select("bucket").distinct().count()
    assert rewritten <= 4


def test_older_table_gains_columns_and_keeps_its_rows(spark):
    """Made-up rows: a table without two of the feed's columns and with one of its own."""
    name = f"older_{uuid.uuid4().hex[:8]}"
    older = [f for f in HOURLY_TABLE_SCHEMA if f.name not in ("cloud_cover", "precipitation")]
    stored = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in reversed(older)], F.lit("mine").alias("note"))
    stored.withColumn("id", F.lit("old")).write.option("path", new_run_dir(spark, "test_older")).saveAsTable(name)
    new = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in HOURLY_TABLE_SCHEMA])
    append_to_table(new.withColumns({"id": F.lit("new"), "cloud_cover": F.lit(0.5)}), name, "hourly", "load")
    got = {r.id: (r.cloud_cover, r.precipitation, r.note) for r in spark.table(name).collect()}
    assert got == {"old": (None, None, "mine"), "new": (0.5, None, None)}
    assert add_missing_columns(spark, name, "hourly") == []


def test_changed_type_stops_the_load_before_any_change(spark):
    name = f"changed_{uuid.uuid4().hex[:8]}"
    path = new_run_dir(spark, "test_changed")
    spark.sql("SELECT 'a' AS id, 'warm' AS temperature_2m").write.option("path", path).saveAsTable(name)
    with pytest.raises(ValueError, match="temperature_2m is string"):
        add_missing_columns(spark, name, "hourly")
    assert spark.table(name).columns == ["id", "temperature_2m"]
