"""The daily run after fetching, and the upkeep it needs: missed days and gaps in the registry."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.feeds import DAILY, HOURLY
from meteolake.functions.columns import json_number, json_object, utc_date
from meteolake.operators import envelopes, fetches
from meteolake.plans.pipeline import UNNEST_DAILY_SQL, UNNEST_HOURLY_SQL, curated_daily_rows, curated_hourly_rows
from meteolake.plans.pipeline import _hms_sql, _minute_ts_sql
from meteolake.plans.places import DEDUPE_RESPONSES_SQL, OUTCOME_CTE
from meteolake.session import new_run_dir, pin_utc, read_or_empty, read_table
from meteolake.sinks.tables import write_batch_partitions

RUN = ("run_date", "location_id")


def load_runs(responses: DataFrame, chosen: DataFrame, root: str) -> tuple[DataFrame, ...]:
    """Write the rows of the chosen fetches to the hourly and daily tables under ``root``; returns both tables.

    Both tables are partitioned by run date; loading a run date again
    replaces its rows, also when it has none any more.
    """

    def days(table: DataFrame) -> set[dt.date]:
        return {r["run_date"] for r in table.select("run_date").distinct().collect()}

    used = chosen.where(F.col("response_id").isNotNull()).select("response_id")
    bodies = responses.select("response_id", *RUN, "body").join(used, "response_id")
    parsed = envelopes.parse_envelope(bodies).persist(StorageLevel.MEMORY_AND_DISK)
    tables = []
    try:
        for feed, curated in ((HOURLY, curated_hourly_rows), (DAILY, curated_daily_rows)):
            rows = envelopes.with_natural_id(envelopes.unnest(parsed, feed, RUN), feed)
            by_run = curated(rows, (*RUN, "pos")).hint("rebalance", "run_date")
            before = days(read_or_empty(responses.sparkSession, f"{root}/{feed.name}", by_run.schema))
            write_batch_partitions(by_run, f"{root}/{feed.name}", ("run_date",))
            for day in sorted(before & days(chosen) - days(rows)) if before else ():
                by_run.limit(0).drop("run_date").write.mode("overwrite").parquet(f"{root}/{feed.name}/run_date={day}")
            tables.append(read_or_empty(responses.sparkSession, f"{root}/{feed.name}", by_run.schema))
    finally:
        parsed.unpersist()
    return tuple(tables)


def write_run_reports(
    spark: SparkSession, responses: DataFrame, locations: DataFrame, run_dates: DataFrame, root: str
) -> DataFrame:
    """Load the fetches of each run date and report that day for every active place.

    ``run_dates`` has one column, ``run_date``. Tables and report live under
    ``root``; a run date that is run again replaces its rows in all three.
    """
    runs = responses.join(F.broadcast(run_dates), "run_date", "left_semi")
    chosen = fetches.choose_responses(runs)
    hourly, daily = load_runs(runs, chosen, root)
    hours = hourly.where(F.to_date("time_ts") == F.col("run_date")).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature_2m").alias("t_min"),
        F.max("temperature_2m").alias("t_max"),
        F.sum("precipitation").alias("precipitation_sum"),
    )
    sun_columns = ("sunrise_time", "sunset_time", "sunshine_duration_time")
    sun = daily.where(F.col("date_ts") == F.col("run_date")).groupBy(*RUN).agg(F.min_by(F.struct(*sun_columns), "pos").alias("_sun"))
    # One list of days, not a join: every place is reported on each of them.
    days = run_dates.select(F.array_sort(F.collect_set("run_date"))).scalar()
    places = locations.where("active").select("location_id", "name", F.explode(days).alias("run_date"))
    status = (
        F.when(F.col("response_id").isNotNull(), "ok").when(F.col("attempts").isNotNull(), "failed").otherwise("not_fetched")
    )
    report = (
        places.join(chosen, [*RUN], "left").join(hours, [*RUN], "left").join(sun, [*RUN], "left")
        .select(
            *RUN, "name", status.alias("status"), F.coalesce("hours", F.lit(0)).alias("hours"),
            "t_min", "t_max", "precipitation_sum", *[F.col("_sun")[c].alias(c) for c in sun_columns],
        )
    )
    write_batch_partitions(report.hint("rebalance", "run_date"), f"{root}/report", ("run_date",))
    written = spark.read.schema(report.schema).parquet(f"{root}/report").select(*report.columns)
    return written.join(F.broadcast(run_dates), "run_date", "left_semi")


def report_run(spark: SparkSession, data_dir: str, root: str, run_date: dt.date | None = None) -> DataFrame:
    """The run of one day, today unless ``run_date`` is given, into the tables under ``root``."""
    pin_utc(spark)
    day = run_date or dt.datetime.now(dt.timezone.utc).date()
    run_dates = spark.range(1).select(F.lit(day).alias("run_date"))
    responses, locations = (read_table(spark, data_dir, t) for t in ("forecast_responses", "locations"))
    return write_run_reports(spark, responses, locations, run_dates, root)


def daily_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run day's load and report, as if each had just been fetched."""
    pin_utc(spark)
    responses, locations = (read_table(spark, data_dir, t) for t in ("forecast_responses", "locations"))
    run_dates = responses.select("run_date").distinct()
    return write_run_reports(spark, responses, locations, run_dates, new_run_dir(spark, "daily_report_run"))


DAILY_REPORT_RUN_SQL = f"""
WITH chosen AS ({DEDUPE_RESPONSES_SQL}),
h AS (
  SELECT response_id, {_minute_ts_sql("time")} AS ts, temperature_2m, precipitation
  FROM ({UNNEST_HOURLY_SQL})
),
hours AS (
  SELECT response_id, count(*) AS hours, min(temperature_2m) AS t_min, max(temperature_2m) AS t_max,
    sum(precipitation) AS precipitation_sum
  FROM h JOIN chosen USING (response_id) WHERE CAST(ts AS DATE) = run_date GROUP BY 1
),
sun AS (
  SELECT response_id, arg_min(row(strftime({_minute_ts_sql("sunrise")}, '%H:%M:%S') , strftime({_minute_ts_sql("sunset")}, '%H:%M:%S'),
    {_hms_sql("sunshine_duration")}), pos) AS s
  FROM ({UNNEST_DAILY_SQL}) JOIN chosen USING (response_id) WHERE date = strftime(run_date, '%Y-%m-%d') GROUP BY 1
)
SELECT d.run_date, l.location_id, l.name,
  CASE WHEN c.response_id IS NOT NULL THEN 'ok' WHEN c.attempts IS NOT NULL THEN 'failed' ELSE 'not_fetched' END AS status,
  coalesce(hours, 0) AS hours, t_min, t_max, precipitation_sum, s[1], s[2], s[3]
FROM (SELECT DISTINCT run_date FROM forecast_responses) d CROSS JOIN (SELECT * FROM locations WHERE active) l
LEFT JOIN chosen c ON c.run_date = d.run_date AND c.location_id = l.location_id
LEFT JOIN hours ON hours.response_id = c.response_id LEFT JOIN sun ON sun.response_id = c.response_id"""


def missed_stretches(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Maximal runs of days on which a place was due but had no successful fetch.

    Each place gets a mark before its first due day and after its last. A
    stretch is what lies between two neighbouring successes or marks, so days
    without any fetch need no rows of their own.
    """
    first, last = (responses.select(f("run_date")).scalar() for f in (F.min, F.max))
    due_from = F.greatest(first, utc_date("created_at"))
    due = fetches.forecast_requests(locations, "").select("location_id").join(
        locations.select("location_id", due_from.alias("_from")), "location_id"
    ).where(F.col("_from") <= last)
    marks = due.select(
        "location_id", F.explode(F.array(F.date_sub("_from", 1), F.date_add(last, 1))).alias("_day"),
        F.lit(True).alias("_ok"), F.lit(0).cast("long").alias("attempts"),
    )
    tried = fetches.choose_responses(responses).join(due, "location_id").where(F.col("run_date") >= F.col("_from"))
    days = marks.unionByName(
        tried.select("location_id", F.col("run_date").alias("_day"), (F.col("successes") > 0).alias("_ok"), "attempts")
    )
    by_day = Window.partitionBy("location_id").orderBy("_day")
    spans = days.withColumn("_span", F.count_if("_ok").over(by_day)).groupBy("location_id", "_span").agg(
        F.min("_day").alias("_success"),
        F.sum(F.when(~F.col("_ok"), F.col("attempts")).otherwise(0)).alias("attempts"),
    )
    next_success = F.lead("_success").over(Window.partitionBy("location_id").orderBy("_span"))
    found = spans.select(
        "location_id", F.date_add("_success", 1).alias("from_day"), F.date_sub(next_success, 1).alias("to_day"), "attempts"
    )
    return found.where(F.col("from_day") <= F.col("to_day")).select(
        "location_id", "from_day", "to_day", (F.datediff("to_day", "from_day") + 1).alias("days"), "attempts"
    )


def plan_missed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of run days that still have to be fetched again, per place."""
    pin_utc(spark)
    return missed_stretches(read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "forecast_responses"))


PLAN_MISSED_FETCHES_SQL = f"""
WITH chosen AS ({DEDUPE_RESPONSES_SQL}),
span AS (SELECT min(run_date) AS a, max(run_date) AS b FROM forecast_responses),
due AS (
  SELECT location_id, CAST(unnest(generate_series(CAST(greatest(a, CAST(created_at AS DATE)) AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM locations, span
  WHERE active AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
missed AS (
  SELECT d.location_id, day, coalesce(attempts, 0) AS attempts,
    day - CAST(row_number() OVER (PARTITION BY d.location_id ORDER BY day) AS INTEGER) AS run
  FROM due d LEFT JOIN chosen c ON c.location_id = d.location_id AND c.run_date = day
  WHERE coalesce(successes, 0) = 0
)
SELECT location_id, min(day) AS from_day, max(day) AS to_day, CAST(count(*) AS INTEGER) AS days, CAST(sum(attempts) AS BIGINT) AS attempts
FROM missed GROUP BY location_id, run"""


def completed_registry(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """The registry with missing coordinates, elevation and time zone taken from fetched forecasts.

    Each missing value comes from the place's latest successful fetch that
    states it; coordinates are only taken together. ``filled`` lists the
    columns that were. Only fetches of places with a gap are parsed.
    """
    no_point = F.col("latitude").isNull() | F.col("longitude").isNull()
    gaps = locations.where(no_point | F.col("elevation_m").isNull() | F.col("timezone").isNull()).select("location_id")
    asked = responses.select("response_id", "location_id", "requested_at", "http_status", "body")
    good = fetches.with_outcome(asked.join(gaps, "location_id", "left_semi")).where("success")
    env = F.col("env")
    point = F.struct(json_number(env["latitude"]).alias("latitude"), json_number(env["longitude"]).alias("longitude"))
    stated = good.select(
        "location_id",
        F.struct("requested_at", "response_id").alias("_at"),
        F.when(point["latitude"].isNotNull() & point["longitude"].isNotNull(), point).alias("_point"),
        json_number(json_object(F.col("body"), "struct<elevation: string>")["elevation"]).alias("_elevation"),
        env["timezone"].alias("_zone"),
    )
    answers = stated.groupBy("location_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_at"))).alias(c) for c in ("_point", "_elevation", "_zone")]
    )
    takes = {
        "latitude": no_point & F.col("_point").isNotNull(),
        "longitude": no_point & F.col("_point").isNotNull(),
        "elevation_m": F.col("elevation_m").isNull() & F.col("_elevation").isNotNull(),
        "timezone": F.col("timezone").isNull() & F.col("_zone").isNotNull(),
    }
    fetched = {
        "latitude": F.col("_point.latitude"), "longitude": F.col("_point.longitude"),
        "elevation_m": F.col("_elevation"), "timezone": F.col("_zone"),
    }
    values = {c: F.when(takes[c], fetched[c]).otherwise(F.col(c)).alias(c) for c in takes}
    filled = F.array_compact(F.array(*[F.when(take, F.lit(c)) for c, take in takes.items()]))
    return locations.join(answers, "location_id", "left").select(
        *[values.get(c, F.col(c)) for c in locations.columns], filled.alias("filled")
    )


def fill_registry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the completed registry; returns the columns that can have been filled."""
    pin_utc(spark)
    registry = completed_registry(
        read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "forecast_responses")
    )
    path = new_run_dir(spark, "fill_registry_gaps")
    registry.write.parquet(path)
    return spark.read.schema(registry.schema).parquet(path).select(
        "location_id", "latitude", "longitude", "elevation_m", "timezone", "filled"
    )


def _latest_stated_sql(value: str, stated: str) -> str:
    return f"arg_max({value}, (requested_at, response_id)) FILTER (WHERE {stated})"


FILL_REGISTRY_GAPS_SQL = f"""
WITH {OUTCOME_CTE},
n AS (
  SELECT *, TRY_CAST(json_extract_string(body, '$.latitude') AS DOUBLE) AS lat,
    TRY_CAST(json_extract_string(body, '$.longitude') AS DOUBLE) AS lon,
    TRY_CAST(json_extract_string(body, '$.elevation') AS DOUBLE) AS elevation,
    json_extract_string(body, '$.timezone') AS zone
  FROM outcome WHERE success
),
a AS (
  SELECT location_id, {_latest_stated_sql("lat", "lat IS NOT NULL AND lon IS NOT NULL")} AS lat,
    {_latest_stated_sql("lon", "lat IS NOT NULL AND lon IS NOT NULL")} AS lon,
    {_latest_stated_sql("elevation", "elevation IS NOT NULL")} AS elevation,
    {_latest_stated_sql("zone", "zone IS NOT NULL")} AS zone
  FROM n GROUP BY 1
),
g AS (SELECT l.*, a.* EXCLUDE (location_id), (l.latitude IS NULL OR l.longitude IS NULL) AND lat IS NOT NULL AS moved
      FROM locations l LEFT JOIN a ON a.location_id = l.location_id)
SELECT location_id, CASE WHEN moved THEN lat ELSE latitude END AS latitude,
  CASE WHEN moved THEN lon ELSE longitude END AS longitude,
  coalesce(elevation_m, elevation) AS elevation_m, coalesce(timezone, zone) AS timezone,
  list_filter([CASE WHEN moved THEN 'latitude' END, CASE WHEN moved THEN 'longitude' END,
    CASE WHEN elevation_m IS NULL AND elevation IS NOT NULL THEN 'elevation_m' END,
    CASE WHEN timezone IS NULL AND zone IS NOT NULL THEN 'timezone' END], lambda x: x IS NOT NULL) AS filled
FROM g"""
