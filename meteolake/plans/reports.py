"""Reports over the curated hourly and daily tables.

Most reports read the current view (the newest stored row of each place
and slot) rather than raw rows, since a slot is revised by every fetch that
covers it. Each job takes ``(spark, data_dir)``; constants ending in
``_SQL`` state the same result in SQL over tables registered under their
names, and serve as reference checks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.feeds import DAILY_TABLE_SCHEMA, HOURLY_TABLE_SCHEMA
from meteolake.functions.columns import utc_date, wall_clock_to_instant
from meteolake.operators import latest as L
from meteolake.operators import quality as Q
from meteolake.operators import timeseries as TS
from meteolake.session import pin_utc, read_table

# Day the day reports cover when none is given.
DEFAULT_REPORT_DAY = dt.date(2026, 4, 15)
HOURLY_COLUMNS = [f.name for f in HOURLY_TABLE_SCHEMA.fields]
DAILY_COLUMNS = [f.name for f in DAILY_TABLE_SCHEMA.fields]


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "hourly_forecasts")


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, "daily_forecasts")


def _latest(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The current view, carrying only ``columns`` of the chosen rows."""
    return L.latest_per_slot(_hourly(spark, data_dir), list(columns))


TEMPERATURE = ("temperature_2m",)
RAIN = ("precipitation",)
ALL_MEASURES = (
    "temperature_2m", "relative_humidity_2m", "apparent_temperature", "precipitation",
    "surface_pressure", "cloud_cover", "wind_speed_10m",
)


def _on_day(ts: str, day: dt.date):
    """``ts`` falls on ``day``: a range on the stored column, so Parquet can skip row groups."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return (F.col(ts) >= F.lit(start).cast("timestamp_ntz")) & (F.col(ts) < F.lit(end).cast("timestamp_ntz"))


# Newest stored row per place and slot, with the slot's row count.
LATEST_SLOT_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *,
      row_number() OVER (PARTITION BY latitude, longitude, time_ts
                         ORDER BY loaded_at DESC, batch_id DESC, id ASC) AS rn,
      count(*) OVER (PARTITION BY latitude, longitude, time_ts) AS versions
    FROM hourly_forecasts
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time_ts IS NOT NULL
  ) WHERE rn = 1
)"""

LATEST_FORECAST_PER_SLOT_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT latitude, longitude, time_ts, id, temperature_2m, relative_humidity_2m,
       apparent_temperature, precipitation, surface_pressure, cloud_cover,
       wind_speed_10m, loaded_at, versions
FROM latest"""


def latest_forecast_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current view: the newest stored row of every place and slot."""
    return _latest(spark, data_dir, "id", *ALL_MEASURES, "loaded_at").select(*L.LATEST_COLUMNS)


DAILY_TEMPERATURE_STATS_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT latitude, longitude, CAST(time_ts AS DATE) AS day,
       min(temperature_2m) AS t_min, max(temperature_2m) AS t_max,
       avg(temperature_2m) AS t_mean, count(temperature_2m) AS hours
FROM latest GROUP BY 1, 2, 3"""


def daily_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily minimum, maximum and mean temperature per place."""
    return TS.daily_temperature_stats(_latest(spark, data_dir, *TEMPERATURE))


HOURLY_TO_DAILY_ROLLUP_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT latitude, longitude, CAST(time_ts AS DATE) AS day,
       sum(precipitation) AS precipitation_sum, avg(relative_humidity_2m) AS humidity_mean,
       avg(cloud_cover) AS cloud_mean, avg(surface_pressure) AS pressure_mean,
       max(wind_speed_10m) AS wind_max, count(*) AS slots
FROM latest GROUP BY 1, 2, 3"""


def hourly_to_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rain total, mean humidity, cloud and pressure, strongest wind per place."""
    return TS.hourly_to_daily_rollup(
        _latest(spark, data_dir, "precipitation", "relative_humidity_2m", "cloud_cover", "surface_pressure", "wind_speed_10m")
    )


ROLLING_24H_PRECIPITATION_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT latitude, longitude, time_ts,
       sum(precipitation) OVER w AS precip_24h, count(*) OVER w AS slots_in_window
FROM latest
WINDOW w AS (PARTITION BY latitude, longitude ORDER BY time_ts
             RANGE BETWEEN INTERVAL 86399 SECONDS PRECEDING AND CURRENT ROW)"""


def rolling_24h_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain over the trailing 24 hours for every place and slot."""
    return TS.rolling_precipitation(_latest(spark, data_dir, *RAIN), 24)


RAIN_EPISODES_SQL = f"""
WITH {LATEST_SLOT_CTE},
s AS (
  SELECT latitude, longitude, time_ts, precipitation,
         coalesce(precipitation > 0, false) AS wet,
         lag(coalesce(precipitation > 0, false)) OVER w AS prev_wet,
         lag(time_ts) OVER w AS prev_ts
  FROM latest WINDOW w AS (PARTITION BY latitude, longitude ORDER BY time_ts)
),
m AS (
  SELECT *, sum(CASE WHEN wet AND NOT coalesce(prev_wet AND prev_ts = time_ts - INTERVAL 1 HOUR, false)
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY latitude, longitude ORDER BY time_ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM s
)
SELECT latitude, longitude, min(time_ts) AS start_ts, max(time_ts) AS end_ts,
       count(*) AS hours, sum(precipitation) AS total_mm
FROM m WHERE wet GROUP BY latitude, longitude, ep"""


def rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive wet hours per place."""
    return TS.rain_episodes(_latest(spark, data_dir, *RAIN))


HEAT_WAVE_RUNS_SQL = f"""
WITH {LATEST_SLOT_CTE},
d AS (SELECT latitude, longitude, CAST(time_ts AS DATE) AS day, max(temperature_2m) AS t_max
      FROM latest GROUP BY 1, 2, 3),
s AS (
  SELECT *, coalesce(t_max >= 25.0, false) AS warm,
         lag(coalesce(t_max >= 25.0, false)) OVER w AS prev_warm, lag(day) OVER w AS prev_day
  FROM d WINDOW w AS (PARTITION BY latitude, longitude ORDER BY day)
),
m AS (
  SELECT *, sum(CASE WHEN warm AND NOT coalesce(prev_warm AND prev_day = day - 1, false) THEN 1 ELSE 0 END)
              OVER (PARTITION BY latitude, longitude ORDER BY day
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM s
)
SELECT latitude, longitude, min(day) AS start_day, max(day) AS end_day,
       CAST(count(*) AS INTEGER) AS days, max(t_max) AS peak
FROM m WHERE warm GROUP BY latitude, longitude, run HAVING count(*) >= 3"""


def heat_wave_runs(spark: SparkSession, data_dir: str, threshold: float = 25.0) -> DataFrame:
    """Runs of three or more consecutive days with a maximum at or above ``threshold``."""
    return TS.warm_runs(TS.daily_temperature_stats(_latest(spark, data_dir, *TEMPERATURE)), threshold)


DEGREE_DAYS_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT latitude, longitude, CAST(time_ts AS DATE) AS day,
       sum(greatest(0.0, 18.0 - temperature_2m) / 24.0) AS heating,
       sum(greatest(0.0, temperature_2m - 18.0) / 24.0) AS cooling
FROM latest WHERE temperature_2m IS NOT NULL GROUP BY 1, 2, 3"""


def degree_days(spark: SparkSession, data_dir: str, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree-days per place and day."""
    return TS.degree_days(_latest(spark, data_dir, *TEMPERATURE), base)


TOP_WARMEST_PLACES_SQL = f"""
WITH {LATEST_SLOT_CTE},
d AS (SELECT latitude, longitude, CAST(time_ts AS DATE) AS day, max(temperature_2m) AS t_max
      FROM latest GROUP BY 1, 2, 3),
r AS (SELECT day, CAST(rank() OVER (PARTITION BY day ORDER BY t_max DESC) AS INTEGER) AS rank,
             latitude, longitude, t_max FROM d WHERE t_max IS NOT NULL)
SELECT * FROM r WHERE rank <= 10"""


def top_warmest_places(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each day, the places with the ``k`` highest maximum temperatures, ties kept."""
    return TS.top_places_by_day(TS.daily_temperature_stats(_latest(spark, data_dir, *TEMPERATURE)), k)


PRECIPITATION_ROLLUP_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT CASE grouping(timezone, CAST(time_ts AS DATE)) WHEN 0 THEN 'zone_day' WHEN 1 THEN 'zone' ELSE 'all' END AS level,
       timezone, CAST(time_ts AS DATE) AS day, sum(precipitation) AS total_mm, count(*) AS slots
FROM latest GROUP BY ROLLUP (timezone, CAST(time_ts AS DATE))"""


def precipitation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain totals by time zone and day, by time zone, and overall."""
    return TS.precipitation_rollup(_latest(spark, data_dir, "timezone", *RAIN))


FORECAST_REVISIONS_SQL = """
WITH k AS (
  SELECT * FROM hourly_forecasts
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time_ts IS NOT NULL
),
v AS (
  SELECT * FROM (
    SELECT latitude, longitude, time_ts, id, temperature_2m, loaded_at, batch_id,
      row_number() OVER (PARTITION BY latitude, longitude, time_ts, id
                         ORDER BY loaded_at DESC, batch_id DESC, temperature_2m ASC NULLS FIRST) AS rn
    FROM k) WHERE rn = 1
),
s AS (
  SELECT *, abs(temperature_2m - lag(temperature_2m) OVER w) AS step,
         row_number() OVER w AS pos, count(*) OVER (PARTITION BY latitude, longitude, time_ts) AS versions
  FROM v WINDOW w AS (PARTITION BY latitude, longitude, time_ts ORDER BY loaded_at, batch_id, id)
)
SELECT latitude, longitude, time_ts, max(versions) AS versions,
       max(CASE WHEN pos = 1 THEN temperature_2m END) AS first_temp,
       max(CASE WHEN pos = versions THEN temperature_2m END) AS last_temp,
       max(step) AS max_step
FROM s GROUP BY 1, 2, 3 HAVING max(versions) >= 2"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How forecasts of one place and hour changed from load to load."""
    return TS.forecast_revisions(_hourly(spark, data_dir))


LEAD_TIME_PROFILE_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT CAST(CAST(h.time_ts AS DATE) - CAST(timezone('UTC', h.loaded_at) AS DATE) AS INTEGER) AS lead_days,
       count(*) AS rows, avg(abs(h.temperature_2m - l.temperature_2m)) AS mean_abs_diff
FROM hourly_forecasts h
JOIN latest l ON h.latitude = l.latitude AND h.longitude = l.longitude AND h.time_ts = l.time_ts
WHERE h.temperature_2m IS NOT NULL AND l.temperature_2m IS NOT NULL
GROUP BY 1"""


def lead_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of earlier forecasts from the final one, by lead time in days."""
    hourly = _hourly(spark, data_dir)
    return TS.lead_time_profile(hourly, L.latest_per_slot(hourly, list(TEMPERATURE)), utc_date)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate temperature percentiles per place over its newest slots."""
    return TS.temperature_quantiles(_latest(spark, data_dir, *TEMPERATURE))


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct places with hourly rows per day."""
    return TS.distinct_places_per_day(_hourly(spark, data_dir))


INTERPOLATE_MISSING_HOURS_SQL = f"""
WITH {LATEST_SLOT_CTE},
k AS (SELECT latitude, longitude, time_ts, temperature_2m, CAST(epoch(time_ts) AS BIGINT) AS t
      FROM latest WHERE temperature_2m IS NOT NULL),
p AS (SELECT *, lead(t) OVER w AS t1, lead(temperature_2m) OVER w AS v1
      FROM k WINDOW w AS (PARTITION BY latitude, longitude ORDER BY t)),
g AS (SELECT *, unnest(generate_series(t - t % 3600 + 3600, t1 - 1, 3600)) AS h
      FROM p WHERE t1 IS NOT NULL AND t1 - t <= 7 * 3600)
SELECT latitude, longitude, time_ts, temperature_2m, false AS filled
FROM k WHERE minute(time_ts) = 0 AND second(time_ts) = 0
UNION ALL
SELECT latitude, longitude, make_timestamp(h * 1000000), temperature_2m + (v1 - temperature_2m) * (h - t) / (t1 - t), true
FROM g"""


def interpolate_missing_hours(spark: SparkSession, data_dir: str, max_gap_hours: int = 7) -> DataFrame:
    """Hourly temperature series with short gaps filled by linear interpolation."""
    return TS.interpolate_gaps(_latest(spark, data_dir, *TEMPERATURE), max_gap_hours)


GRID_CELL_SUMMARY_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       CAST(time_ts AS DATE) AS day, count(DISTINCT (latitude, longitude)) AS places,
       avg(temperature_2m) AS t_mean, sum(precipitation) AS precipitation_sum
FROM latest GROUP BY 1, 2, 3"""


def grid_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest hourly forecasts aggregated into one-degree cells per day."""
    return TS.grid_cells(_latest(spark, data_dir, *TEMPERATURE, *RAIN))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH {LATEST_SLOT_CTE},
s AS (
  SELECT latitude, longitude, time_ts, temperature_2m,
         count(*) OVER w AS n, avg(temperature_2m) OVER w AS m, stddev_pop(temperature_2m) OVER w AS s
  FROM latest WHERE temperature_2m IS NOT NULL
  WINDOW w AS (PARTITION BY latitude, longitude, hour(time_ts))
)
SELECT latitude, longitude, time_ts, temperature_2m, (temperature_2m - m) / s AS z
FROM s WHERE n >= 10 AND s > 0 AND abs((temperature_2m - m) / s) >= 3"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots far from the place's usual temperature for that hour of day."""
    return TS.temperature_anomalies(_latest(spark, data_dir, *TEMPERATURE))


MISSING_HOURS_SQL = """
WITH k AS (
  SELECT latitude, longitude, CAST(time_ts AS DATE) AS day, hour(time_ts) AS h
  FROM hourly_forecasts
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time_ts IS NOT NULL
),
g AS (SELECT latitude, longitude, day, list(DISTINCT h) AS present FROM k GROUP BY 1, 2, 3)
SELECT latitude, longitude, day, CAST(len(present) AS INTEGER) AS hours_present,
       list_filter(range(0, 24), lambda x: NOT list_contains(present, x)) AS missing
FROM g"""


def missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock hours without any row, per place and day."""
    return TS.missing_hours(_hourly(spark, data_dir))


HOURLY_DAY_REPORT_SQL = """
SELECT id, time_text, time_ts, latitude, longitude, timezone, timezone_abbreviation,
       temperature_2m, relative_humidity_2m, apparent_temperature, precipitation,
       surface_pressure, cloud_cover, wind_speed_10m
FROM hourly_forecasts WHERE CAST(time_ts AS DATE) = DATE '2026-04-15'"""


def hourly_day_report(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_REPORT_DAY) -> DataFrame:
    """Every stored hourly row whose slot falls on ``day``, revisions included."""
    return _hourly(spark, data_dir).where(_on_day("time_ts", day)).select(*HOURLY_COLUMNS)


DAILY_DAY_REPORT_SQL = """
SELECT id, date_text, date_ts, latitude, longitude, timezone, timezone_abbreviation,
       sunrise_time, sunset_time, sunshine_duration, sunshine_duration_time
FROM daily_forecasts WHERE date_ts = DATE '2026-04-15'"""


def daily_day_report(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_REPORT_DAY) -> DataFrame:
    """Every stored daily row for ``day``."""
    return _daily(spark, data_dir).where(F.col("date_ts") == F.lit(day)).select(*DAILY_COLUMNS)


REPORT_DAY_LATEST_SQL = f"""
WITH {LATEST_SLOT_CTE}
SELECT latitude, longitude, time_ts, id, timezone, temperature_2m, relative_humidity_2m,
       apparent_temperature, precipitation, surface_pressure, cloud_cover, wind_speed_10m
FROM latest WHERE CAST(time_ts AS DATE) = DATE '2026-04-15'"""


def report_day_latest(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_REPORT_DAY) -> DataFrame:
    """The day report over the current view: newest forecast of each place and hour.

    The day filter is on a grouping key, so Catalyst applies it below the
    newest-row aggregate and down to the scan.
    """
    rows = _hourly(spark, data_dir).where(_on_day("time_ts", day))
    return L.latest_per_slot(rows, ["id", "timezone", *ALL_MEASURES]).select(
        "latitude", "longitude", "time_ts", "id", "timezone", "temperature_2m", "relative_humidity_2m",
        "apparent_temperature", "precipitation", "surface_pressure", "cloud_cover", "wind_speed_10m",
    )


NULL_RATE_PROFILE_SQL = """
SELECT day, column_name, rows, nulls FROM (UNPIVOT (
  SELECT day, count(*) AS rows,
    count(*) - count(time_text) AS time_text, count(*) - count(time_ts) AS time_ts,
    sum(CASE WHEN latitude IS NULL OR isnan(latitude) THEN 1 ELSE 0 END) AS latitude,
    sum(CASE WHEN longitude IS NULL OR isnan(longitude) THEN 1 ELSE 0 END) AS longitude,
    count(*) - count(timezone) AS timezone, count(*) - count(timezone_abbreviation) AS timezone_abbreviation,
    sum(CASE WHEN temperature_2m IS NULL OR isnan(temperature_2m) THEN 1 ELSE 0 END) AS temperature_2m,
    sum(CASE WHEN relative_humidity_2m IS NULL OR isnan(relative_humidity_2m) THEN 1 ELSE 0 END) AS relative_humidity_2m,
    sum(CASE WHEN apparent_temperature IS NULL OR isnan(apparent_temperature) THEN 1 ELSE 0 END) AS apparent_temperature,
    sum(CASE WHEN precipitation IS NULL OR isnan(precipitation) THEN 1 ELSE 0 END) AS precipitation,
    sum(CASE WHEN surface_pressure IS NULL OR isnan(surface_pressure) THEN 1 ELSE 0 END) AS surface_pressure,
    sum(CASE WHEN cloud_cover IS NULL OR isnan(cloud_cover) THEN 1 ELSE 0 END) AS cloud_cover,
    sum(CASE WHEN wind_speed_10m IS NULL OR isnan(wind_speed_10m) THEN 1 ELSE 0 END) AS wind_speed_10m
  FROM hourly_forecasts GROUP BY day
) ON COLUMNS(* EXCLUDE (day, rows)) INTO NAME column_name VALUE nulls)"""


def null_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per stored day and column of the hourly table."""
    return Q.null_rate_profile(_hourly(spark, data_dir))


OUT_OF_RANGE_VALUES_SQL = """
WITH l AS (
  UNPIVOT (SELECT id, time_ts, latitude, longitude, temperature_2m, relative_humidity_2m,
                  apparent_temperature, precipitation, surface_pressure, cloud_cover, wind_speed_10m
           FROM hourly_forecasts)
  ON temperature_2m, relative_humidity_2m, apparent_temperature, precipitation,
     surface_pressure, cloud_cover, wind_speed_10m
  INTO NAME column_name VALUE value
),
b AS (SELECT * FROM (VALUES ('temperature_2m', -90.0, 60.0), ('apparent_temperature', -90.0, 60.0),
      ('relative_humidity_2m', 0.0, 1.0), ('cloud_cover', 0.0, 1.0), ('precipitation', 0.0, 500.0),
      ('surface_pressure', 300.0, 1100.0), ('wind_speed_10m', 0.0, 400.0)) t(column_name, lo, hi))
SELECT id, time_ts, latitude, longitude, l.column_name, value
FROM l JOIN b USING (column_name)
WHERE isnan(value) OR value < lo OR value > hi"""


def out_of_range_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per stored hourly value outside its physical bounds."""
    return Q.out_of_range_values(_hourly(spark, data_dir))


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly rows in long format: one row per measure value."""
    return Q.unpivot_measures(_hourly(spark, data_dir))


TIMEZONE_CONFLICTS_SQL = """
SELECT latitude, longitude, list_sort(list(DISTINCT timezone)) AS zones, count(*) AS rows
FROM hourly_forecasts
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND timezone IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT timezone) >= 2"""


def timezone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose hourly rows name more than one time zone."""
    return Q.timezone_conflicts(_hourly(spark, data_dir))


FEED_COVERAGE_SQL = """
WITH h AS (SELECT latitude, longitude, CAST(time_ts AS DATE) AS day, count(*) AS hourly_rows
           FROM hourly_forecasts WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time_ts IS NOT NULL
           GROUP BY 1, 2, 3),
d AS (SELECT latitude, longitude, date_ts AS day, count(*) AS daily_rows
      FROM daily_forecasts WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND date_ts IS NOT NULL
      GROUP BY 1, 2, 3)
SELECT coalesce(h.latitude, d.latitude) AS latitude, coalesce(h.longitude, d.longitude) AS longitude,
       coalesce(h.day, d.day) AS day, coalesce(hourly_rows, 0) AS hourly_rows, coalesce(daily_rows, 0) AS daily_rows
FROM h FULL OUTER JOIN d ON h.latitude = d.latitude AND h.longitude = d.longitude AND h.day = d.day"""


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per place and day in the hourly and the daily table."""
    return Q.feed_coverage(_hourly(spark, data_dir), _daily(spark, data_dir))


# Newest daily row per place and date.
LATEST_DAILY_CTE = """
ld AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, date_ts
                                 ORDER BY loaded_at DESC, batch_id DESC, id ASC) AS rn
    FROM daily_forecasts
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND date_ts IS NOT NULL
  ) WHERE rn = 1
)"""

DAYLIGHT_VS_SUNSHINE_SQL = f"""
WITH {LATEST_DAILY_CTE},
s AS (
  SELECT latitude, longitude, date_ts, sunshine_duration,
    CASE WHEN regexp_matches(sunrise_time, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN
      CAST(substr(sunrise_time, 1, 2) AS BIGINT) * 3600 + CAST(substr(sunrise_time, 4, 2) AS BIGINT) * 60
      + CAST(substr(sunrise_time, 7, 2) AS BIGINT) END AS rise,
    CASE WHEN regexp_matches(sunset_time, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') THEN
      CAST(substr(sunset_time, 1, 2) AS BIGINT) * 3600 + CAST(substr(sunset_time, 4, 2) AS BIGINT) * 60
      + CAST(substr(sunset_time, 7, 2) AS BIGINT) END AS sett
  FROM ld
)
SELECT latitude, longitude, date_ts, sett - rise AS daylight_s, sunshine_duration,
       CASE WHEN sett - rise > 0 THEN sunshine_duration / (sett - rise) END AS sunshine_share
FROM s"""


def daylight_vs_sunshine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daylight length and the share forecast as sunshine, per place and date."""
    return Q.daylight_vs_sunshine(_daily(spark, data_dir))


PLACE_DAY_DASHBOARD_SQL = f"""
WITH {LATEST_SLOT_CTE}, {LATEST_DAILY_CTE.strip()},
h AS (SELECT latitude, longitude, CAST(time_ts AS DATE) AS day, min(temperature_2m) AS t_min,
             max(temperature_2m) AS t_max, sum(precipitation) AS precipitation_sum
      FROM latest GROUP BY 1, 2, 3)
SELECT coalesce(h.latitude, ld.latitude) AS latitude, coalesce(h.longitude, ld.longitude) AS longitude,
       coalesce(h.day, ld.date_ts) AS day, t_min, t_max, precipitation_sum,
       ld.sunrise_time, ld.sunset_time, ld.sunshine_duration
FROM h FULL OUTER JOIN ld ON h.latitude = ld.latitude AND h.longitude = ld.longitude AND h.day = ld.date_ts"""


def place_day_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per place and day joining the hourly summary and the daily sun data.

    Both inputs are aggregates keyed by (place, day), so the full outer join
    shuffles one row per key and side.
    """
    summary = TS.place_day_summary(_latest(spark, data_dir, *TEMPERATURE, *RAIN)).select(
        "latitude", "longitude", "day", "t_min", "t_max", "precipitation_sum"
    )
    sun_cols = ["sunrise_time", "sunset_time", "sunshine_duration"]
    sun = L.latest_daily_per_place_date(_daily(spark, data_dir), sun_cols).select(
        "latitude", "longitude", F.col("date_ts").alias("day"), "sunrise_time", "sunset_time", "sunshine_duration"
    )
    return summary.join(sun, ["latitude", "longitude", "day"], "full")


DURATION_TEXT_AUDIT_SQL = """
WITH e AS (
  SELECT id, sunshine_duration, sunshine_duration_time AS stored_text,
    CASE WHEN sunshine_duration IS NULL OR isnan(sunshine_duration) OR isinf(sunshine_duration) THEN NULL
    ELSE printf('%02d:%02d:%02d', CAST(floor(sunshine_duration / 3600.0) AS BIGINT),
                CAST(floor((((sunshine_duration % 3600.0) + 3600.0) % 3600.0) / 60.0) AS BIGINT),
                CAST(floor(((sunshine_duration % 60.0) + 60.0) % 60.0) AS BIGINT)) END AS expected_text
  FROM daily_forecasts
)
SELECT * FROM e WHERE stored_text IS DISTINCT FROM expected_text"""


def duration_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows whose duration text disagrees with the seconds."""
    return Q.duration_text_audit(_daily(spark, data_dir))


EXPORT_ISO_ROWS_SQL = """
SELECT id, strftime(time_ts, '%Y-%m-%dT%H:%M:%SZ') AS time_ts, strftime(day, '%Y-%m-%d') AS day,
       strftime(timezone('UTC', loaded_at), '%Y-%m-%dT%H:%M:%SZ') AS loaded_at
FROM hourly_forecasts"""


def export_iso_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hourly rows with ISO timestamp and date texts."""
    return Q.export_iso_rows(_hourly(spark, data_dir))


def local_to_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored hourly row with the true UTC instant of its wall-clock slot."""
    hourly = _hourly(spark, data_dir)
    return hourly.select(
        "id", "time_ts", "timezone", wall_clock_to_instant("time_ts", "timezone").alias("utc_ts")
    )


def hourly_utc_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature and rain per place over UTC days of the current view.

    Output: latitude, longitude, utc_day, t_min, t_max, t_mean,
    precipitation_sum, slots.
    """
    return TS.utc_day_summary(_latest(spark, data_dir, "timezone", "temperature_2m", "precipitation"))


UNPIVOT_MEASURES_SQL = "\nUNION ALL\n".join(
    f"SELECT id, time_ts, latitude, longitude, '{m}' AS measure, {m} AS value FROM hourly_forecasts"
    for m in ALL_MEASURES
)


EXPORT_ISO_DAILY_ROWS_SQL = """
SELECT id, strftime(date_ts, '%Y-%m-%d') AS date_ts, strftime(day, '%Y-%m-%d') AS day,
       strftime(timezone('UTC', loaded_at), '%Y-%m-%dT%H:%M:%SZ') AS loaded_at
FROM daily_forecasts"""


def export_iso_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rows with ISO date texts and the load instant in UTC with a literal Z."""
    daily = _daily(spark, data_dir)
    return Q.iso_temporals(daily.select("id", "date_ts", "day", "loaded_at"))
