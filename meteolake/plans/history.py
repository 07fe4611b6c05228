"""What the hourly table says now and said before, published for others to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.feeds import HOURLY_MEASURES
from meteolake.operators import latest as L
from meteolake.plans.reports import LATEST_DAILY_CTE, LATEST_SLOT_CTE
from meteolake.session import new_run_dir, pin_utc, read_table
from meteolake.sinks.tables import write_days

SUN_COLUMNS = ("sunrise_time", "sunset_time", "sunshine_duration")
# How documents write a slot's wall-clock time.
SLOT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def validity_periods(hourly: DataFrame) -> DataFrame:
    """Periods in which each slot's measures stayed the same, from load to load.

    Rows of one load are reduced to one per slot before the shuffle, so
    replayed batches don't pile up; a slot then has one row per load.
    """
    measures = F.struct(*HOURLY_MEASURES)
    order = F.struct(F.negative("batch_id"), "id", measures)
    loads = L.non_null_keys(hourly, L.SLOT_KEY).groupBy(*L.SLOT_KEY, "loaded_at").agg(
        F.min_by(measures, order).alias("_m")
    )
    in_order = Window.partitionBy(*L.SLOT_KEY).orderBy("loaded_at")
    before = F.lag("_m").over(in_order)
    changes = loads.withColumn("_changed", ~before.eqNullSafe(F.col("_m"))).where("_changed")
    return changes.select(
        *L.SLOT_KEY,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"),
        "_m.*",
    )


def forecast_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of each hourly forecast: which values were valid from when to when.

    The periods are written as a table by day of the slot. A past report can
    be rebuilt from the rows with ``valid_from <= t`` and ``valid_to`` later
    than ``t`` or NULL.
    """
    pin_utc(spark)
    periods = validity_periods(read_table(spark, data_dir, "hourly_forecasts"))
    path = new_run_dir(spark, "forecast_validity_periods")
    return write_days(periods.withColumn("day", F.to_date("time_ts")), path)


_MEASURES_SQL = ", ".join(HOURLY_MEASURES)
_MEASURES_ORDER_SQL = ", ".join(f"{m} ASC NULLS FIRST" for m in HOURLY_MEASURES)
_SAME_SQL = " AND ".join(f"{m} IS NOT DISTINCT FROM lag({m}) OVER w" for m in HOURLY_MEASURES)

FORECAST_VALIDITY_PERIODS_SQL = f"""
WITH loads AS (
  SELECT * FROM hourly_forecasts WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude, time_ts, loaded_at
                             ORDER BY batch_id DESC, id, {_MEASURES_ORDER_SQL}) = 1
),
changes AS (
  SELECT *, row_number() OVER w = 1 OR NOT ({_SAME_SQL}) AS changed FROM loads
  WINDOW w AS (PARTITION BY latitude, longitude, time_ts ORDER BY loaded_at)
)
SELECT latitude, longitude, time_ts, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY latitude, longitude, time_ts ORDER BY loaded_at) AS valid_to, {_MEASURES_SQL}
FROM changes WHERE changed"""


def place_day_documents(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per place and day: its slots and measures as parallel lists, with the sun times."""
    day_key = ["latitude", "longitude", "day"]
    slots = L.latest_per_slot(hourly, list(HOURLY_MEASURES)).groupBy(
        "latitude", "longitude", F.to_date("time_ts").alias("day")
    ).agg(F.array_sort(F.collect_list(F.struct("time_ts", *HOURLY_MEASURES))).alias("_slots"))
    sun = L.latest_daily_per_place_date(daily, list(SUN_COLUMNS)).withColumnRenamed("date_ts", "day")

    def listed(field: str, kind: str):
        return F.coalesce(F.col("_slots")[field], F.array().cast(f"array<{kind}>"))

    return slots.join(sun, day_key, "full_outer").select(
        *day_key,
        listed("time_ts", "timestamp_ntz").alias("time"),
        *[listed(m, "double").alias(m) for m in HOURLY_MEASURES],
        *SUN_COLUMNS,
    )


def forecast_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current forecasts as one JSON document per place and day, read back as written."""
    pin_utc(spark)
    documents = place_day_documents(
        read_table(spark, data_dir, "hourly_forecasts"), read_table(spark, data_dir, "daily_forecasts")
    )
    path = new_run_dir(spark, "forecast_documents")
    documents.write.option("timestampNTZFormat", SLOT_FORMAT).json(path, ignoreNullFields=False)
    return spark.read.schema(documents.schema).option("timestampNTZFormat", SLOT_FORMAT).json(path)


FORECAST_DOCUMENTS_SQL = f"""
WITH {LATEST_SLOT_CTE}, {LATEST_DAILY_CTE.strip()},
h AS (SELECT latitude, longitude, CAST(time_ts AS DATE) AS day, list(time_ts ORDER BY time_ts) AS time,
        {", ".join(f"list({m} ORDER BY time_ts) AS {m}" for m in HOURLY_MEASURES)}
      FROM latest GROUP BY 1, 2, 3)
SELECT coalesce(h.latitude, ld.latitude) AS latitude, coalesce(h.longitude, ld.longitude) AS longitude,
  coalesce(h.day, ld.date_ts) AS day, coalesce(time, []) AS time,
  {", ".join(f"coalesce(h.{m}, []) AS {m}" for m in HOURLY_MEASURES)},
  ld.sunrise_time, ld.sunset_time, ld.sunshine_duration
FROM h FULL OUTER JOIN ld ON h.latitude = ld.latitude AND h.longitude = ld.longitude AND h.day = ld.date_ts"""
