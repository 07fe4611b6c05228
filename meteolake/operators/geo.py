"""Distance joins between places without cross joins.

Points are mapped to unit vectors on the sphere and bucketed into a cubic
grid whose cell edge is the chord length of the search radius. Two points
within the radius differ by at most one cell on each axis, so a join of each
probe's 27 neighbouring cells with the candidates' own cells finds every
pair within the radius and only near pairs besides. The join is an
equi-join on cell keys: Spark shuffles (or broadcasts, when the statistics
prove one side small) and adaptive execution splits skewed cells. Grid cells
work the same at the poles and across the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.functions.columns import EARTH_RADIUS_KM, haversine_km

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def chord(km: float) -> float:
    """Straight-line distance on the unit sphere for a great-circle distance ``km``."""
    angle = min(km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def _cell_size(km: float) -> float:
    return chord(km) * (1.0 + 1e-6) + 1e-12


def _xyz(lat: str, lon: str) -> list[Column]:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def with_cell(df: DataFrame, km: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add the grid cell (``_cx``, ``_cy``, ``_cz``) of each point for radius ``km``."""
    size = _cell_size(km)
    coords = _xyz(lat, lon)
    return df.select(
        "*", *[F.floor(c / F.lit(size)).alias(n) for c, n in zip(coords, ("_cx", "_cy", "_cz"))]
    )


def with_neighbour_cells(df: DataFrame, km: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One row per point and each of the 27 cells around its own."""
    celled = with_cell(df, km, lat, lon)
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _OFFSETS])
    exploded = celled.select("*", F.explode(offsets).alias("_off"))
    return exploded.select(
        *[c for c in df.columns],
        (F.col("_cx") + F.col("_off")[0]).alias("_cx"),
        (F.col("_cy") + F.col("_off")[1]).alias("_cy"),
        (F.col("_cz") + F.col("_off")[2]).alias("_cz"),
    )


def pairs_within(
    probes: DataFrame,
    candidates: DataFrame,
    km: float,
    probe_coords: tuple[str, str],
    cand_coords: tuple[str, str],
    strict: bool = False,
) -> DataFrame:
    """All (probe, candidate) pairs at most ``km`` apart (less than, if ``strict``).

    Column names of the two sides must differ. Adds ``distance_km``.
    """
    p = with_neighbour_cells(probes, km, *probe_coords)
    c = with_cell(candidates, km, *cand_coords)
    joined = p.join(c, ["_cx", "_cy", "_cz"]).drop("_cx", "_cy", "_cz")
    dist = haversine_km(F.col(probe_coords[0]), F.col(probe_coords[1]), F.col(cand_coords[0]), F.col(cand_coords[1]))
    with_dist = joined.withColumn("distance_km", dist)
    keep = F.col("distance_km") < F.lit(km) if strict else F.col("distance_km") <= F.lit(km)
    return with_dist.where(keep)


def nearest_within(
    points: DataFrame,
    places: DataFrame,
    km: float,
    point_keys=("latitude", "longitude"),
) -> DataFrame:
    """For each distinct point, the nearest place within ``km`` (ties: smallest id).

    ``places`` has columns location_id, p_lat, p_lon. Points with no place in
    range are absent.
    """
    pairs = pairs_within(points, places, km, tuple(point_keys), ("p_lat", "p_lon"))
    order = F.struct(F.col("distance_km"), F.col("location_id"))
    best = pairs.groupBy(*point_keys).agg(F.min(order).alias("_b"))
    return best.select(*point_keys, F.col("_b.location_id").alias("location_id"), F.col("_b.distance_km").alias("distance_km"))


# Radii tried in turn when searching the nearest neighbour without a limit;
# the last one spans the whole sphere.
SEARCH_RADII_KM = (5.0, 100.0, 2000.0, math.pi * EARTH_RADIUS_KM + 1.0)


def nearest_other(spark: SparkSession, probes: DataFrame, coords: DataFrame, radii=SEARCH_RADII_KM) -> DataFrame:
    """Nearest other coordinate for every probe coordinate, exactly.

    ``coords`` has columns rep_id (the smallest place id at that coordinate),
    latitude, longitude; rows are distinct coordinates. ``probes`` is a subset
    of ``coords`` with the same columns. Each round searches
    the still unresolved points within a growing radius and accepts a
    neighbour only when it lies within that radius, which makes the answer
    exact; later rounds touch only the few isolated points left. The set of
    pending points is checkpointed to the shared checkpoint folder after each
    round, so lineage stays short and no round is recomputed.
    Output: rep_id, nearest_id, distance_km.
    """
    cands = coords.select(
        F.col("rep_id").alias("c_id"), F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lon")
    )
    pending = probes
    found = []
    for km in radii:
        pairs = pairs_within(pending, cands, km, ("latitude", "longitude"), ("c_lat", "c_lon"))
        pairs = pairs.where(F.col("c_id") != F.col("rep_id"))
        best = pairs.groupBy("rep_id").agg(F.min(F.struct("distance_km", "c_id")).alias("_b"))
        resolved = best.where(F.col("_b.distance_km") <= F.lit(km)).select(
            "rep_id", F.col("_b.c_id").alias("nearest_id"), F.col("_b.distance_km").alias("distance_km")
        )
        found.append(resolved)
        pending = pending.join(resolved.select("rep_id"), "rep_id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def temperature_correlation(latest: DataFrame, km: float = 50.0, min_slots: int = 24) -> DataFrame:
    """Pearson correlation of temperature for place pairs less than ``km`` apart.

    Places are distinct (latitude, longitude) of the current view; pairs come
    from the grid join, ordered so the smaller place comes first. Each pair
    joins the two places' slots on time_ts; pairs sharing fewer than
    ``min_slots`` slots with both temperatures are dropped. The correlation
    is NULL when either side has no variance.
    """
    temps = latest.where(F.col("temperature_2m").isNotNull()).select(
        "latitude", "longitude", "time_ts", "temperature_2m"
    )
    placed = temps.select("latitude", "longitude").distinct()
    pairs = pairs_within(
        placed.select(F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1")),
        placed.select(F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2")),
        km, ("lat1", "lon1"), ("lat2", "lon2"), strict=True,
    )
    ordered = pairs.where(F.struct("lat1", "lon1") < F.struct("lat2", "lon2")).select("lat1", "lon1", "lat2", "lon2")
    left = temps.select(
        F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"), "time_ts", F.col("temperature_2m").alias("t1")
    )
    right = temps.select(
        F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"), "time_ts", F.col("temperature_2m").alias("t2")
    )
    joined = ordered.join(left, ["lat1", "lon1"]).join(right, ["lat2", "lon2", "time_ts"])
    agg = joined.groupBy("lat1", "lon1", "lat2", "lon2").agg(
        F.count(F.lit(1)).alias("common_slots"),
        F.covar_pop("t1", "t2").alias("_cov"),
        F.var_pop("t1").alias("_v1"),
        F.var_pop("t2").alias("_v2"),
    )
    # Pearson's r, guarded: the built-in corr raises on zero variance under ANSI mode.
    positive = (F.col("_v1") > 0) & (F.col("_v2") > 0)
    corr = F.when(positive, F.col("_cov") / F.sqrt(F.col("_v1") * F.col("_v2")))
    return agg.where(F.col("common_slots") >= min_slots).select(
        "lat1", "lon1", "lat2", "lon2", "common_slots", corr.alias("corr")
    )
