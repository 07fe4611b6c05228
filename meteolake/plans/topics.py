"""Audits of the hourly and daily topics, read as topic frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.feeds import HOURLY
from meteolake.functions.columns import json_number
from meteolake.operators import messages
from meteolake.operators import topic_audit as A
from meteolake.plans import pipeline
from meteolake.session import new_run_dir, pin_utc, read_table
from meteolake.sources.topics import publish_to_folder, with_offsets


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "topic_messages")


def rekey_topics(spark: SparkSession, data_dir: str, partitions: int = 12) -> DataFrame:
    """Publish both topics again with their place as key, so that consumers get each place's records in order.

    A record's place decides its partition; records without a usable place are
    spread over all of them. Offsets follow publish time. Records are sorted by
    partition and time across all tasks, so a busy place isn't left to one.
    Returns each record's old and new position.
    """
    pin_utc(spark)
    decoded = messages.decode(read_table(spark, data_dir, "topic_messages"), HOURLY)
    m = F.col("_msg")
    latitude, longitude = json_number(m["latitude"]), json_number(m["longitude"])
    known = latitude.isNotNull() & longitude.isNotNull()
    placed = decoded.select(
        "topic",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.when(known, latitude).alias("latitude"),
        F.when(known, longitude).alias("longitude"),
        "timestamp",
        "timestamp_type",
        "value",
    )
    place = F.when(F.col("latitude").isNotNull(), F.xxhash64("latitude", "longitude"))
    spread = F.coalesce(place, F.xxhash64("source_partition", "source_offset"))
    keyed = placed.withColumn("partition", F.pmod(spread, F.lit(partitions)).cast("int")).withColumn(
        "key", F.encode(F.concat(F.col("latitude").cast("string"), F.lit(","), F.col("longitude").cast("string")), "UTF-8")
    )
    order = ["topic", "partition", "timestamp", "source_partition", "source_offset"]
    moved = with_offsets(keyed.repartitionByRange(*order).sortWithinPartitions(*order))
    publish_to_folder(moved, new_run_dir(spark, "rekey_topics"))
    return moved.select(
        "topic",
        "source_partition",
        "source_offset",
        "latitude",
        "longitude",
        F.col("partition").alias("new_partition"),
        F.col("offset").alias("new_offset"),
    )


TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) - count(value) AS null_values
FROM topic_messages GROUP BY 1, 2"""


def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, offset range, missing offsets and time span per topic partition."""
    return A.partition_summary(_frame(spark, data_dir))


DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT topic, md5(value) AS value_md5, count(*) AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) >= 2"""


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published more than once per topic, with copies and time span."""
    return A.duplicate_payloads(_frame(spark, data_dir))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records published after the day of the slot they forecast."""
    return A.late_hourly_records(_frame(spark, data_dir))


def schema_drift_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys the feed schemas do not know, per topic."""
    return A.unknown_keys(_frame(spark, data_dir))


def unit_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units stated by records, per topic and measure."""
    return A.unit_inventory(_frame(spark, data_dir))


def approx_heavy_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places holding at least 1% of curated hourly records, with estimated counts."""
    return A.heavy_places(messages.curate_hourly(_frame(spark, data_dir)))


LATE_MESSAGE_REPORT_SQL = f"""
WITH {pipeline.STAMPED_HOURLY_CTE}
SELECT "partition", "offset", time_ts, "timestamp" AS published_at,
  CAST(CAST("timestamp" AS DATE) - CAST(time_ts AS DATE) AS INTEGER) AS lateness_days
FROM stamped WHERE time_ts IS NOT NULL AND CAST("timestamp" AS DATE) - CAST(time_ts AS DATE) >= 1"""

UNIT_INVENTORY_SQL = f"""
WITH {pipeline.MESSAGE_CTE},
obj AS (SELECT topic, v FROM msg WHERE coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT'),
units(topic, measure) AS (VALUES {", ".join(f"('weather_hourly', '{m}')" for m in HOURLY.unit_measures)},
                                 ('weather_daily', 'sunshine_duration'))
SELECT o.topic, u.measure, json_extract_string(o.v, '$.' || u.measure || '_unit') AS unit, count(*) AS records
FROM obj o JOIN units u ON o.topic = u.topic
WHERE list_contains(json_keys(o.v), u.measure || '_unit')
GROUP BY 1, 2, 3"""

SCHEMA_DRIFT_KEYS_SQL = f"""
WITH {pipeline.MESSAGE_CTE},
obj AS (SELECT topic, v FROM msg WHERE topic IN ('weather_hourly', 'weather_daily')
          AND coalesce(json_valid(v), false) AND json_type(v) = 'OBJECT'),
k AS (SELECT topic, v, unnest(json_keys(v)) AS key_name FROM obj),
known(topic, key_name) AS (VALUES {", ".join(f"('{t}', '{k}')" for t, keys in A.KNOWN_KEYS.items() for k in keys)})
SELECT k.topic, k.key_name, count(*) AS records,
  CAST(max(length(CAST(json_extract(v, '$."' || k.key_name || '"') AS VARCHAR))) AS INTEGER) AS max_chars
FROM k LEFT JOIN known ON k.topic = known.topic AND k.key_name = known.key_name
WHERE known.key_name IS NULL GROUP BY 1, 2"""
