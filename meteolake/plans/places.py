"""Jobs over the place registry and the saved fetches.

Distance work uses the grid joins of :mod:`meteolake.operators.geo`; no job
pairs every place with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.operators import envelopes, fetches, geo
from meteolake.operators.components import connected_components
from meteolake.operators import latest as L
from meteolake.operators import messages
from meteolake.plans import pipeline, reports
from meteolake.plans.pipeline import ENVELOPE_CTE, PARSE_ENVELOPES_SQL
from meteolake.session import pin_utc, read_table
from meteolake.sources.fetch import Fetcher, fetch_all, http_fetcher

# Forecast endpoint used when the session sets no meteolake.forecast.endpoint.
DEFAULT_ENDPOINT = "https://forecast.example.invalid/v1/forecast"


def _endpoint(spark: SparkSession) -> str:
    return spark.conf.get("meteolake.forecast.endpoint", DEFAULT_ENDPOINT)


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with coordinates, as (location_id, p_lat, p_lon)."""
    locs = read_table(spark, data_dir, "locations")
    return locs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "location_id", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon")
    )


def build_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast request, with its URL, per active place with valid coordinates."""
    pin_utc(spark)
    return fetches.forecast_requests(read_table(spark, data_dir, "locations"), _endpoint(spark))


def fetch_forecasts(
    spark: SparkSession,
    data_dir: str,
    fetcher: Fetcher | None = None,
    tasks: int = 8,
    threads: int = 4,
) -> DataFrame:
    """Call the forecast service for every request, with bounded concurrency.

    Returns one row per call with status, body and error; write it out
    before unnesting so the service is called once per request.
    """
    requests = build_forecast_requests(spark, data_dir)
    return fetch_all(requests, fetcher or http_fetcher(), tasks, threads)


REGISTRY_DUPLICATES_SQL = """
SELECT latitude, longitude, lower(trim(name)) AS norm_name, list_sort(list(location_id)) AS location_ids
FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""


def registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places registered more than once under the same coordinates and name."""
    pin_utc(spark)
    return fetches.registry_duplicates(read_table(spark, data_dir, "locations"))


NEAREST_LOCATION_SQL = """
WITH p AS (SELECT location_id, latitude, longitude FROM locations
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT a.location_id, b.location_id AS other,
    2 * 6371.0 * asin(sqrt(least(1.0,
      pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
  FROM p a JOIN p b ON a.location_id <> b.location_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY km, other) AS rn FROM d)
SELECT p.location_id, r.other AS nearest_id, r.km AS distance_km
FROM p LEFT JOIN r ON p.location_id = r.location_id AND r.rn = 1"""


def nearest_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every place, the nearest other place and its distance.

    Places sharing coordinates answer each other at distance 0 from two
    aggregates; the others search distinct coordinates with growing radii.
    """
    pin_utc(spark)
    places = _places(spark, data_dir).withColumnRenamed("p_lat", "latitude").withColumnRenamed("p_lon", "longitude")
    coords = places.groupBy("latitude", "longitude").agg(
        F.min("location_id").alias("rep_id"), F.count(F.lit(1)).alias("_n")
    )
    second = (
        places.join(coords, ["latitude", "longitude"])
        .where(F.col("location_id") != F.col("rep_id"))
        .groupBy("latitude", "longitude")
        .agg(F.min("location_id").alias("_second"))
    )
    singles = coords.where(F.col("_n") == 1).select("rep_id", "latitude", "longitude")
    far = geo.nearest_other(spark, singles, coords.select("rep_id", "latitude", "longitude"))
    shared = places.join(coords.where(F.col("_n") >= 2), ["latitude", "longitude"]).join(
        second, ["latitude", "longitude"]
    ).select(
        "location_id",
        F.when(F.col("location_id") == F.col("rep_id"), F.col("_second")).otherwise(F.col("rep_id")).alias("nearest_id"),
        F.lit(0.0).alias("distance_km"),
    )
    alone = places.join(coords.where(F.col("_n") == 1).select("latitude", "longitude", "rep_id"), ["latitude", "longitude"])
    alone = alone.join(far, "rep_id", "left").select("location_id", "nearest_id", "distance_km")
    return shared.unionByName(alone)


def location_clusters(spark: SparkSession, data_dir: str, km: float = 25.0) -> DataFrame:
    """Clusters of places linked by chains of neighbours less than ``km`` apart."""
    pin_utc(spark)
    places = _places(spark, data_dir).withColumnRenamed("p_lat", "latitude").withColumnRenamed("p_lon", "longitude")
    coords = places.groupBy("latitude", "longitude").agg(F.min("location_id").alias("rep_id"))
    cands = coords.select(
        F.col("rep_id").alias("c_id"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")
    )
    pairs = geo.pairs_within(coords, cands, km, ("latitude", "longitude"), ("c_lat", "c_lon"), strict=True)
    edges = pairs.where(F.col("rep_id") < F.col("c_id")).select(F.col("rep_id").alias("src"), F.col("c_id").alias("dst"))
    labels = connected_components(spark, coords.select(F.col("rep_id").alias("node")), edges)
    member = places.join(coords, ["latitude", "longitude"]).join(
        labels.withColumnRenamed("node", "rep_id"), "rep_id"
    )
    sizes = member.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return member.join(sizes, "label").select(
        "location_id", F.col("label").alias("cluster_id"), "cluster_size"
    )


def match_messages_to_locations(spark: SparkSession, data_dir: str, km: float = 5.0) -> DataFrame:
    """Nearest registered place within ``km`` of each coordinate pair in the hourly topic."""
    pin_utc(spark)
    curated = messages.curate_hourly(read_table(spark, data_dir, "topic_messages"))
    points = curated.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "latitude", "longitude"
    ).distinct()
    best = geo.nearest_within(points, _places(spark, data_dir), km)
    return points.join(best, ["latitude", "longitude"], "left")


def forecasts_with_place(spark: SparkSession, data_dir: str, km: float = 5.0) -> DataFrame:
    """Newest hourly forecasts with the id and name of the nearest place within ``km``."""
    pin_utc(spark)
    latest = L.latest_per_slot(read_table(spark, data_dir, "hourly_forecasts"), ["temperature_2m", "precipitation"])
    points = latest.select("latitude", "longitude").distinct()
    best = geo.nearest_within(points, _places(spark, data_dir), km)
    names = read_table(spark, data_dir, "locations").select(
        "location_id", fetches.normalised_name_keep_case("name").alias("name")
    )
    joined = latest.join(best, ["latitude", "longitude"]).join(names, "location_id")
    return joined.select("location_id", "name", "time_ts", "temperature_2m", "precipitation")


def coordinate_snap_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between each place's registered point and the answered grid point."""
    pin_utc(spark)
    responses = read_table(spark, data_dir, "forecast_responses")
    summary = envelopes.envelope_summary(responses)
    return fetches.snap_drift(summary, responses, read_table(spark, data_dir, "locations"))


def cross_location_correlation(spark: SparkSession, data_dir: str, km: float = 50.0, min_slots: int = 24) -> DataFrame:
    """Temperature correlation of place pairs less than ``km`` apart sharing enough slots."""
    pin_utc(spark)
    latest = L.latest_per_slot(read_table(spark, data_dir, "hourly_forecasts"), ["temperature_2m"])
    return geo.temperature_correlation(latest, km, min_slots)


def dedupe_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch to use per place and run day, with attempt and success counts."""
    pin_utc(spark)
    return fetches.choose_responses(read_table(spark, data_dir, "forecast_responses"))


def fetch_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how fetching failed, per place."""
    pin_utc(spark)
    return fetches.failure_summary(read_table(spark, data_dir, "forecast_responses"))


def stale_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active places without a successful fetch in the last seven run days."""
    pin_utc(spark)
    return fetches.stale_places(
        read_table(spark, data_dir, "locations"), read_table(spark, data_dir, "forecast_responses")
    )


# Saved fetches with their body status and success flag.
OUTCOME_CTE = f"""
{ENVELOPE_CTE.strip()},
outcome AS (SELECT *, coalesce(http_status = 200 AND status = 'ok', false) AS success FROM env)"""

DEDUPE_RESPONSES_SQL = f"""
WITH {OUTCOME_CTE}
SELECT location_id, run_date,
  arg_max(response_id, (requested_at, response_id)) FILTER (WHERE success) AS response_id,
  count(*) AS attempts, count(*) FILTER (WHERE success) AS successes
FROM outcome GROUP BY 1, 2"""

FETCH_FAILURE_SUMMARY_SQL = f"""
WITH {OUTCOME_CTE},
f AS (SELECT *, http_status IS NULL AS t, http_status IS NOT NULL AND http_status <> 200 AS h,
             coalesce(http_status = 200 AND status <> 'ok', false) AS b FROM outcome)
SELECT location_id, count(*) AS attempts, count(*) FILTER (WHERE t) AS timeouts,
  count(*) FILTER (WHERE h) AS http_errors, count(*) FILTER (WHERE b) AS bad_bodies,
  max(requested_at) FILTER (WHERE t OR h OR b) AS last_failure_at
FROM f GROUP BY 1"""

STALE_LOCATIONS_SQL = f"""
WITH {OUTCOME_CTE},
m AS (SELECT max(run_date) AS newest FROM forecast_responses),
ok AS (SELECT location_id, max(run_date) AS last_success FROM outcome WHERE success GROUP BY 1)
SELECT l.location_id, ok.last_success
FROM locations l LEFT JOIN ok USING (location_id), m
WHERE l.active AND (ok.last_success IS NULL OR ok.last_success < m.newest - 6)"""

COORDINATE_SNAP_DRIFT_SQL = f"""
WITH p AS ({PARSE_ENVELOPES_SQL}),
j AS (
  SELECT r.response_id, r.location_id, l.latitude AS a, l.longitude AS b, p.latitude AS c, p.longitude AS d
  FROM forecast_responses r JOIN p USING (response_id) JOIN locations l ON r.location_id = l.location_id
  WHERE p.status = 'ok' AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
    AND l.latitude IS NOT NULL AND l.longitude IS NOT NULL
)
SELECT response_id, location_id,
  2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(c - a) / 2), 2)
    + cos(radians(a)) * cos(radians(c)) * pow(sin(radians(d - b) / 2), 2)))) AS distance_km
FROM j"""


def _haversine_sql(a: str, b: str, c: str, d: str) -> str:
    return (
        f"2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({c} - {a}) / 2), 2) "
        f"+ cos(radians({a})) * cos(radians({c})) * pow(sin(radians({d} - {b}) / 2), 2))))"
    )


MATCH_MESSAGES_TO_LOCATIONS_SQL = f"""
WITH {pipeline.STAMPED_HOURLY_CTE},
pts AS (SELECT DISTINCT latitude, longitude FROM stamped WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (
  SELECT p.latitude, p.longitude, l.location_id,
         {_haversine_sql("p.latitude", "p.longitude", "l.latitude", "l.longitude")} AS km
  FROM pts p, locations l WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY km, location_id) AS rn
                 FROM d WHERE km <= 5.0) WHERE rn = 1
)
SELECT pts.latitude, pts.longitude, best.location_id, best.km AS distance_km
FROM pts LEFT JOIN best ON pts.latitude = best.latitude AND pts.longitude = best.longitude"""

FORECASTS_WITH_PLACE_SQL = f"""
WITH {reports.LATEST_SLOT_CTE},
pts AS (SELECT DISTINCT latitude, longitude FROM latest),
d AS (
  SELECT p.latitude, p.longitude, l.location_id, l.name,
         {_haversine_sql("p.latitude", "p.longitude", "l.latitude", "l.longitude")} AS km
  FROM pts p, locations l WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY km, location_id) AS rn
                 FROM d WHERE km <= 5.0) WHERE rn = 1
)
SELECT best.location_id, regexp_replace(best.name, '^\\s+|\\s+$', '', 'g') AS name, latest.time_ts,
       latest.temperature_2m, latest.precipitation
FROM latest JOIN best ON latest.latitude = best.latitude AND latest.longitude = best.longitude"""

CROSS_LOCATION_CORRELATION_SQL = f"""
WITH {reports.LATEST_SLOT_CTE},
t AS (SELECT latitude, longitude, time_ts, temperature_2m FROM latest WHERE temperature_2m IS NOT NULL),
p AS (SELECT DISTINCT latitude, longitude FROM t),
pairs AS (
  SELECT a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
  FROM p a, p b
  WHERE (a.latitude < b.latitude OR (a.latitude = b.latitude AND a.longitude < b.longitude))
    AND {_haversine_sql("a.latitude", "a.longitude", "b.latitude", "b.longitude")} < 50.0
),
j AS (
  SELECT pairs.*, x.temperature_2m AS t1, y.temperature_2m AS t2
  FROM pairs JOIN t x ON x.latitude = lat1 AND x.longitude = lon1
             JOIN t y ON y.latitude = lat2 AND y.longitude = lon2 AND y.time_ts = x.time_ts
)
SELECT lat1, lon1, lat2, lon2, count(*) AS common_slots,
  CASE WHEN var_pop(t1) > 0 AND var_pop(t2) > 0 THEN covar_pop(t1, t2) / sqrt(var_pop(t1) * var_pop(t2)) END AS corr
FROM j GROUP BY 1, 2, 3, 4 HAVING count(*) >= 24"""
