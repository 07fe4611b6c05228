"""Saved fetches and the place registry: success, retries, failures, staleness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.feeds import REQUEST_DAILY_VARS, REQUEST_HOURLY_VARS
from meteolake.functions.columns import haversine_km
from meteolake.operators.envelopes import parse_envelope


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``env_status`` and ``success`` (HTTP 200 with a usable forecast body)."""
    parsed = parse_envelope(responses.select(*[c for c in responses.columns]))
    success = F.coalesce((F.col("http_status") == 200) & (F.col("env_status") == "ok"), F.lit(False))
    return parsed.withColumn("success", success)


def with_call_outcome(answers: DataFrame) -> DataFrame:
    """Add ``outcome``: what a request comes to if this answer stays its last one.

    ``ok`` for a usable forecast, ``refused`` for a status from 400 to 499
    other than 429, and ``gave_up`` for anything that is worth another call.
    """
    status = F.col("http_status")
    refused = status.between(400, 499) & (status != 429)
    outcome = F.when(F.col("success"), "ok").when(refused, "refused").otherwise("gave_up")
    return with_outcome(answers).withColumn("outcome", outcome)


def choose_responses(responses: DataFrame) -> DataFrame:
    """Per (location_id, run_date): the latest successful fetch and the attempt counts."""
    rows = with_outcome(responses.select("response_id", "location_id", "run_date", "requested_at", "http_status", "body"))
    ok = F.col("success")
    order = F.when(ok, F.struct("requested_at", "response_id"))
    return rows.groupBy("location_id", "run_date").agg(
        F.max_by(F.when(ok, F.col("response_id")), order).alias("response_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("successes"),
    )


def failure_summary(responses: DataFrame) -> DataFrame:
    """Per place: attempts, timeouts, HTTP errors, bad bodies and the last failure."""
    rows = with_outcome(responses.select("location_id", "requested_at", "http_status", "body"))
    status = F.col("http_status")
    timeout = status.isNull()
    http_error = status.isNotNull() & (status != 200)
    bad_body = (status == 200) & (F.col("env_status") != "ok")
    failed = F.coalesce(timeout | http_error | bad_body, F.lit(False))

    def count_if(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    return rows.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        count_if(timeout).alias("timeouts"),
        count_if(http_error).alias("http_errors"),
        count_if(F.coalesce(bad_body, F.lit(False))).alias("bad_bodies"),
        F.max(F.when(failed, F.col("requested_at"))).alias("last_failure_at"),
    )


def stale_places(locations: DataFrame, responses: DataFrame, window_days: int = 7) -> DataFrame:
    """Active places without a successful fetch in the last ``window_days`` run days.

    The newest run date is a scalar subquery; the check is a left join of the
    registry with each place's last successful run date.
    """
    rows = with_outcome(responses.select("location_id", "run_date", "http_status", "body"))
    newest = responses.select(F.max("run_date")).scalar()
    last_ok = rows.where("success").groupBy("location_id").agg(F.max("run_date").alias("last_success"))
    active = locations.where(F.col("active")).select("location_id")
    joined = active.join(last_ok, "location_id", "left")
    recent = F.col("last_success") >= F.date_sub(newest, window_days - 1)
    return joined.where(~F.coalesce(recent, F.lit(False))).select("location_id", "last_success")


def snap_drift(summary: DataFrame, responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Distance from each place's registered point to the grid point that answered."""
    ok = summary.where(
        (F.col("status") == "ok") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("response_id", F.col("latitude").alias("g_lat"), F.col("longitude").alias("g_lon"))
    fetched = responses.select("response_id", "location_id").join(ok, "response_id")
    places = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "location_id", F.col("latitude").alias("r_lat"), F.col("longitude").alias("r_lon")
    )
    joined = fetched.join(places, "location_id")
    return joined.select(
        "response_id", "location_id", haversine_km("r_lat", "r_lon", "g_lat", "g_lon").alias("distance_km")
    )


def normalised_name_keep_case(name) -> Column:
    """Name trimmed of surrounding white space (Unicode), case kept."""
    c = F.col(name) if isinstance(name, str) else name
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalised_name(name) -> Column:
    """Name trimmed of surrounding white space and lower-cased by Unicode rules."""
    return F.lower(normalised_name_keep_case(name))


def registry_duplicates(locations: DataFrame) -> DataFrame:
    """Coordinates and normalised names held by two or more registry rows."""
    rows = locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    grouped = rows.groupBy("latitude", "longitude", normalised_name("name").alias("norm_name")).agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("location_id")).alias("location_ids")
    )
    return grouped.where(F.col("_n") >= 2).drop("_n")


def forecast_requests(locations: DataFrame, endpoint: str) -> DataFrame:
    """One forecast request per active place with valid coordinates.

    The URL carries coordinates as registered, the variables, the model, the
    automatic time zone and the horizon as query parameters.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = (
        F.col("active")
        & lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
    rows = locations.where(valid).select(
        "location_id",
        "latitude",
        "longitude",
        F.lit(REQUEST_HOURLY_VARS).alias("hourly_vars"),
        F.lit(REQUEST_DAILY_VARS).alias("daily_vars"),
        "model",
        F.lit("auto").alias("timezone_mode"),
        "forecast_days",
    )
    url = F.concat(
        F.lit(endpoint),
        F.lit("?latitude="), lat.cast("string"),
        F.lit("&longitude="), lon.cast("string"),
        F.lit("&hourly="), F.col("hourly_vars"),
        F.lit("&daily="), F.col("daily_vars"),
        F.lit("&models="), F.url_encode(F.coalesce(F.col("model"), F.lit(""))),
        F.lit("&timezone="), F.col("timezone_mode"),
        F.lit("&forecast_days="), F.col("forecast_days").cast("string"),
    )
    return rows.withColumn("url", url)
