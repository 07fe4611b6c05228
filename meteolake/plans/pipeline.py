"""Load jobs: saved fetches to topic records, and topic records to table rows.

Each job takes ``(spark, data_dir)`` and reads the stored tables under
``data_dir``; results are lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.feeds import DAILY, HOURLY, PERCENT_MEASURES, REJECTS_SCHEMA
from meteolake.functions.columns import (
    clock_time,
    day_label,
    duration_hms,
    iso_date,
    minute_timestamp,
    percent_to_fraction,
)
from meteolake.operators import envelopes, messages
from meteolake.session import new_run_dir, pin_utc, read_table, saved
from meteolake.sinks.tables import append_rows, read_data_columns, write_batch_partitions
from meteolake.sources.topics import append_to_folder


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every saved fetch body and report its metadata and axis lengths."""
    pin_utc(spark)
    return envelopes.envelope_summary(read_table(spark, data_dir, "forecast_responses"))


def unnest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hourly time-axis entry of every saved fetch."""
    pin_utc(spark)
    rows = envelopes.unnest_hourly(read_table(spark, data_dir, "forecast_responses"))
    return rows.drop("units")


def unnest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per daily time-axis entry of every saved fetch."""
    pin_utc(spark)
    rows = envelopes.unnest_daily(read_table(spark, data_dir, "forecast_responses"))
    return rows.drop("units")


def build_messages(responses: DataFrame) -> DataFrame:
    """Both feeds' keyless JSON records for a table of saved fetches.

    Output: topic, response_id, pos, slot, id, key, value.
    """
    return messages.to_messages(envelopes.parse_envelope(responses.select("response_id", "body")))


def ingest_forecasts(spark: SparkSession, data_dir: str, topic_partitions: int = 8) -> DataFrame:
    """Publish every saved fetch as records of the hourly and daily topics; returns the records."""
    pin_utc(spark)
    built = build_messages(read_table(spark, data_dir, "forecast_responses"))
    path = new_run_dir(spark, "ingest_forecasts")
    records = append_to_folder(spark, built, path, topic_partitions)
    return records.select("topic", "response_id", "pos", "slot", "id", "value")


def curated_hourly_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unnested hourly rows typed and formatted as the hourly table holds them, behind ``keep`` columns."""
    ts = minute_timestamp(F.col("time"))
    measures = [
        (percent_to_fraction(F.col(m)) if m in PERCENT_MEASURES else F.col(m)).alias(m)
        for m in HOURLY.measures
    ]
    return rows.select(
        *keep,
        "id",
        day_label(ts).alias("time_text"),
        ts.alias("time_ts"),
        "latitude",
        "longitude",
        "timezone",
        "timezone_abbreviation",
        *measures,
    )


def curated_daily_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unnested daily rows typed and formatted as the daily table holds them, behind ``keep`` columns."""
    return rows.select(
        *keep,
        "id",
        F.col("date").alias("date_text"),
        iso_date(F.col("date")).alias("date_ts"),
        "latitude",
        "longitude",
        "timezone",
        "timezone_abbreviation",
        clock_time(minute_timestamp(F.col("sunrise"))).alias("sunrise_time"),
        clock_time(minute_timestamp(F.col("sunset"))).alias("sunset_time"),
        "sunshine_duration",
        duration_hms(F.col("sunshine_duration")).alias("sunshine_duration_time"),
    )


def load_responses_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append saved fetches straight to the hourly table, without topics; returns the table's rows."""
    pin_utc(spark)
    rows = envelopes.unnest_hourly(read_table(spark, data_dir, "forecast_responses"))
    path = new_run_dir(spark, "load_responses_direct")
    append_rows(curated_hourly_rows(envelopes.with_natural_id(rows, HOURLY)), path, "hourly", "direct")
    return read_data_columns(spark, path, "hourly")


def curate_hourly_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loadable hourly topic record as a row of the hourly table."""
    pin_utc(spark)
    return messages.curate_hourly(read_table(spark, data_dir, "topic_messages"))


def curate_daily_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loadable daily topic record as a row of the daily table."""
    pin_utc(spark)
    return messages.curate_daily(read_table(spark, data_dir, "topic_messages"))


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every topic record of either feed that cannot be loaded to a rejects table, with the reason."""
    pin_utc(spark)
    records = read_table(spark, data_dir, "topic_messages").where(F.col("topic").isin(HOURLY.topic, DAILY.topic))
    path = new_run_dir(spark, "quarantine_messages")
    # What makes a record unusable is the same in both feeds, so one pass serves both.
    messages.rejects(records, HOURLY).write.parquet(path)
    return spark.read.schema(REJECTS_SCHEMA).parquet(path)


def recover_rejected_records(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load rejected records that only lack an id after all, under a new one; returns what became of each.

    Recovered rows are appended to the tables under ``root``, and the rest are
    left in its rejects table. Running the job again over the same topics
    replaces both with the same rows.
    """
    pin_utc(spark)
    root = root or new_run_dir(spark, "recover_rejected_records")
    frame = read_table(spark, data_dir, "topic_messages")
    fates = []
    for feed in (HOURLY, DAILY):
        rejected = saved(messages.recoverable(messages.decode(messages.feed_messages(frame, feed), feed), feed))
        recovered = F.col("row").isNotNull()
        append_rows(rejected.where(recovered).select("row.*"), f"{root}/{feed.name}", feed.name, "recovered")
        write_batch_partitions(rejected.where(~recovered).drop("row"), f"{root}/rejects", ("topic",))
        fates.append(rejected.select("topic", "partition", "offset", recovered.alias("recovered"), F.col("row.id").alias("id")))
    return fates[0].unionByName(fates[1])


# A JSON number as text, the only text a measure cell accepts.
_NUM = r"'^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"


def _sql_number(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, {_NUM}) THEN TRY_CAST({text} AS DOUBLE) END"


def _sql_axis_len(path: str) -> str:
    return f"coalesce(CASE WHEN json_type(body, '{path}') = 'ARRAY' THEN json_array_length(body, '{path}') END, 0)"


# Saved fetches with the body classified: missing, malformed, error, empty or ok.
ENVELOPE_CTE = f"""
env AS (
  SELECT *,
    CASE WHEN body IS NULL THEN 'missing'
         WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
         WHEN lower(json_extract_string(body, '$.error')) = 'true' THEN 'error'
         WHEN {_sql_axis_len('$.hourly.time')} = 0 AND {_sql_axis_len('$.daily.time')} = 0 THEN 'empty'
         ELSE 'ok' END AS status
  FROM forecast_responses
)"""

_OBJ = "status NOT IN ('missing', 'malformed')"

PARSE_ENVELOPES_SQL = f"""
WITH {ENVELOPE_CTE}
SELECT response_id, status,
  CASE WHEN {_OBJ} THEN {_sql_number("json_extract_string(body, '$.latitude')")} END AS latitude,
  CASE WHEN {_OBJ} THEN {_sql_number("json_extract_string(body, '$.longitude')")} END AS longitude,
  CASE WHEN {_OBJ} THEN json_extract_string(body, '$.timezone') END AS timezone,
  CASE WHEN {_OBJ} THEN json_extract_string(body, '$.timezone_abbreviation') END AS timezone_abbreviation,
  CAST(CASE WHEN {_OBJ} THEN {_sql_axis_len('$.hourly.time')} ELSE 0 END AS INTEGER) AS hourly_len,
  CAST(CASE WHEN {_OBJ} THEN {_sql_axis_len('$.daily.time')} ELSE 0 END AS INTEGER) AS daily_len,
  CAST(CASE WHEN {_OBJ} THEN {" + ".join(f"(CASE WHEN json_type(body, '$.hourly.{m}') = 'ARRAY' THEN 1 ELSE 0 END)" for m in HOURLY.measures)} ELSE 0 END AS INTEGER) AS measures_present
FROM env"""


def _unnest_sql(section: str, time_field: str, measures: tuple[str, ...], numeric: tuple[str, ...]) -> str:
    at = "'[' || pos || ']'"
    cells = []
    for m in measures:
        text = f"json_extract_string(body, '$.{section}.{m}' || {at})"
        cells.append(f"{_sql_number(text) if m in numeric else text} AS {m}")
    return f"""
WITH {ENVELOPE_CTE},
axis AS (
  SELECT *, unnest(range(CAST({_sql_axis_len(f'$.{section}.time')} AS BIGINT))) AS pos
  FROM env WHERE {_OBJ}
)
SELECT response_id, CAST(pos AS INTEGER) AS pos,
  json_extract_string(body, '$.{section}.time' || {at}) AS {time_field},
  {_sql_number("json_extract_string(body, '$.latitude')")} AS latitude,
  {_sql_number("json_extract_string(body, '$.longitude')")} AS longitude,
  json_extract_string(body, '$.timezone') AS timezone,
  json_extract_string(body, '$.timezone_abbreviation') AS timezone_abbreviation,
  {", ".join(cells)}
FROM axis"""


UNNEST_HOURLY_SQL = _unnest_sql("hourly", "time", HOURLY.measures, HOURLY.numeric_measures)
UNNEST_DAILY_SQL = _unnest_sql("daily", "date", DAILY.measures, DAILY.numeric_measures)


def _minute_ts_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN try_strptime({text}, '%Y-%m-%dT%H:%M') END"
    )


def _hms_sql(seconds: str) -> str:
    return (
        f"CASE WHEN {seconds} IS NULL OR isnan({seconds}) OR isinf({seconds}) THEN NULL "
        f"ELSE printf('%02d:%02d:%02d', CAST(floor({seconds} / 3600.0) AS BIGINT), "
        f"CAST(floor(((({seconds} % 3600.0) + 3600.0) % 3600.0) / 60.0) AS BIGINT), "
        f"CAST(floor((({seconds} % 60.0) + 60.0) % 60.0) AS BIGINT)) END"
    )


# Topic records with a decoded text and the reason a record cannot be loaded.
MESSAGE_CTE = """
msg AS (
  SELECT *, decode(value) AS v,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN octet_length(value) = 0 THEN 'empty_value'
         WHEN NOT coalesce(json_valid(decode(value)), false) OR json_type(decode(value)) <> 'OBJECT' THEN 'malformed_json'
         WHEN json_extract_string(decode(value), '$.id') IS NULL THEN 'missing_id' END AS reason
  FROM topic_messages
)"""


def _field(name: str) -> str:
    return f"json_extract_string(v, '$.{name}')"


CURATE_HOURLY_MESSAGES_SQL = f"""
WITH {MESSAGE_CTE},
r AS (SELECT v, {_minute_ts_sql(_field("time"))} AS ts FROM msg WHERE topic = 'weather_hourly' AND reason IS NULL)
SELECT {_field("id")} AS id, strftime(ts, '%d/%m/%Y') AS time_text, ts AS time_ts,
  {_sql_number(_field("latitude"))} AS latitude, {_sql_number(_field("longitude"))} AS longitude,
  {_field("timezone")} AS timezone, {_field("timezone_abbreviation")} AS timezone_abbreviation,
  {_sql_number(_field("temperature_2m"))} AS temperature_2m,
  {_sql_number(_field("relative_humidity_2m"))} / 100.0 AS relative_humidity_2m,
  {_sql_number(_field("apparent_temperature"))} AS apparent_temperature,
  {_sql_number(_field("precipitation"))} AS precipitation,
  {_sql_number(_field("surface_pressure"))} AS surface_pressure,
  {_sql_number(_field("cloud_cover"))} / 100.0 AS cloud_cover,
  {_sql_number(_field("wind_speed_10m"))} AS wind_speed_10m
FROM r"""

CURATE_DAILY_MESSAGES_SQL = f"""
WITH {MESSAGE_CTE},
r AS (SELECT v, {_sql_number(_field("sunshine_duration"))} AS s FROM msg WHERE topic = 'weather_daily' AND reason IS NULL)
SELECT {_field("id")} AS id, {_field("date")} AS date_text,
  CASE WHEN regexp_matches({_field("date")}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
       THEN CAST(try_strptime({_field("date")}, '%Y-%m-%d') AS DATE) END AS date_ts,
  {_sql_number(_field("latitude"))} AS latitude, {_sql_number(_field("longitude"))} AS longitude,
  {_field("timezone")} AS timezone, {_field("timezone_abbreviation")} AS timezone_abbreviation,
  strftime({_minute_ts_sql(_field("sunrise"))}, '%H:%M:%S') AS sunrise_time,
  strftime({_minute_ts_sql(_field("sunset"))}, '%H:%M:%S') AS sunset_time,
  s AS sunshine_duration, {_hms_sql("s")} AS sunshine_duration_time
FROM r"""

QUARANTINE_MESSAGES_SQL = f"""
WITH {MESSAGE_CTE}
SELECT topic, "partition", "offset", reason, v AS payload
FROM msg WHERE topic IN ('weather_hourly', 'weather_daily') AND reason IS NOT NULL"""


def _natural_id_sql(feed: str, slot: str) -> str:
    def part(c):
        return f"coalesce(CAST(TRY_CAST({c} AS DECIMAL(9,5)) AS VARCHAR), '')"

    return f"md5(concat_ws('|', '{feed}', {part('latitude')}, {part('longitude')}, coalesce({slot}, '')))"


LOAD_RESPONSES_DIRECT_SQL = f"""
WITH u AS ({UNNEST_HOURLY_SQL}),
t AS (SELECT *, {_minute_ts_sql("time")} AS ts FROM u)
SELECT {_natural_id_sql("hourly", "time")} AS id, strftime(ts, '%d/%m/%Y') AS time_text, ts AS time_ts,
  latitude, longitude, timezone, timezone_abbreviation, temperature_2m,
  relative_humidity_2m / 100.0 AS relative_humidity_2m, apparent_temperature, precipitation,
  surface_pressure, cloud_cover / 100.0 AS cloud_cover, wind_speed_10m
FROM t"""

RECOVER_REJECTED_RECORDS_SQL = f"""
WITH {MESSAGE_CTE},
r AS (
  SELECT topic, "partition", "offset", reason,
    {_sql_number(_field("latitude"))} AS latitude, {_sql_number(_field("longitude"))} AS longitude,
    CASE topic WHEN 'weather_hourly' THEN {_field("time")} ELSE {_field("date")} END AS slot
  FROM (SELECT * REPLACE (CASE WHEN reason = 'missing_id' THEN v END AS v) FROM msg WHERE reason IS NOT NULL)
),
d AS (
  SELECT *, reason = 'missing_id' AND latitude IS NOT NULL AND longitude IS NOT NULL AND
    CASE topic WHEN 'weather_hourly' THEN {_minute_ts_sql("slot")} IS NOT NULL
      ELSE regexp_matches(slot, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND try_strptime(slot, '%Y-%m-%d') IS NOT NULL END AS good
  FROM r
)
SELECT topic, "partition", "offset", coalesce(good, false) AS recovered,
  CASE WHEN good AND topic = 'weather_hourly' THEN {_natural_id_sql("hourly", "slot")}
       WHEN good THEN {_natural_id_sql("daily", "slot")} END AS id
FROM d"""

# Loadable hourly records with their publish stamp.
STAMPED_HOURLY_CTE = f"""
{MESSAGE_CTE.strip()},
stamped AS (
  SELECT "partition", "offset", "timestamp", {_field("id")} AS id,
    {_minute_ts_sql(_field("time"))} AS time_ts,
    {_sql_number(_field("latitude"))} AS latitude, {_sql_number(_field("longitude"))} AS longitude,
    {_sql_number(_field("temperature_2m"))} AS temperature_2m,
    {_sql_number(_field("relative_humidity_2m"))} / 100.0 AS relative_humidity_2m,
    {_sql_number(_field("apparent_temperature"))} AS apparent_temperature,
    {_sql_number(_field("precipitation"))} AS precipitation,
    {_sql_number(_field("surface_pressure"))} AS surface_pressure,
    {_sql_number(_field("cloud_cover"))} / 100.0 AS cloud_cover,
    {_sql_number(_field("wind_speed_10m"))} AS wind_speed_10m
  FROM msg WHERE topic = 'weather_hourly' AND reason IS NULL
)"""

# Loadable daily records with their publish stamp.
STAMPED_DAILY_CTE = f"""
{MESSAGE_CTE.strip()},
stamped AS (
  SELECT "partition", "offset", "timestamp", {_field("id")} AS id,
    CASE WHEN regexp_matches({_field("date")}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
         THEN CAST(try_strptime({_field("date")}, '%Y-%m-%d') AS DATE) END AS date_ts,
    {_sql_number(_field("latitude"))} AS latitude, {_sql_number(_field("longitude"))} AS longitude,
    strftime({_minute_ts_sql(_field("sunrise"))}, '%H:%M:%S') AS sunrise_time,
    strftime({_minute_ts_sql(_field("sunset"))}, '%H:%M:%S') AS sunset_time,
    {_sql_number(_field("sunshine_duration"))} AS sunshine_duration,
    {_hms_sql(_sql_number(_field("sunshine_duration")))} AS sunshine_duration_time
  FROM msg WHERE topic = 'weather_daily' AND reason IS NULL
)"""
