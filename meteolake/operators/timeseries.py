"""Per-place time-series analytics over the newest forecast of each slot.

Windows here are partitioned by place over the newest-per-slot view. That
view holds at most one row per place and wall-clock slot, so a window
partition is bounded by the history's length in hours (about 8,800 rows per
place and year), however busy a place is in the raw tables. Aggregates over
raw rows use partial aggregation so that hot places are reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.functions.columns import utc_date, wall_clock_to_instant
from meteolake.operators.latest import PLACE, non_null_keys

SECONDS_PER_HOUR = 3600


def wall_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``, zone-free."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86400)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
        + F.second(ts)
    )


def day_of(ts: str = "time_ts") -> Column:
    """Wall-clock date of a slot."""
    return F.to_date(F.col(ts))


def place_day_summary(latest: DataFrame) -> DataFrame:
    """Temperature range and mean, temperature hours, rain total and slots per place and day.

    Needs temperature_2m and precipitation. Every aggregate ignores NULLs and
    is NULL when all its inputs are.
    """
    return latest.groupBy(*PLACE, day_of().alias("day")).agg(
        F.min("temperature_2m").alias("t_min"),
        F.max("temperature_2m").alias("t_max"),
        F.avg("temperature_2m").alias("t_mean"),
        F.count("temperature_2m").alias("hours"),
        F.sum("precipitation").alias("precipitation_sum"),
        F.count(F.lit(1)).alias("slots"),
    )


def daily_temperature_stats(latest: DataFrame) -> DataFrame:
    """Daily minimum, maximum and mean temperature and temperature hours per place."""
    return latest.groupBy(*PLACE, day_of().alias("day")).agg(
        F.min("temperature_2m").alias("t_min"),
        F.max("temperature_2m").alias("t_max"),
        F.avg("temperature_2m").alias("t_mean"),
        F.count("temperature_2m").alias("hours"),
    )


def hourly_to_daily_rollup(latest: DataFrame) -> DataFrame:
    """Daily rain total, mean humidity, cloud and pressure, and strongest wind per place."""
    return latest.groupBy(*PLACE, day_of().alias("day")).agg(
        F.sum("precipitation").alias("precipitation_sum"),
        F.avg("relative_humidity_2m").alias("humidity_mean"),
        F.avg("cloud_cover").alias("cloud_mean"),
        F.avg("surface_pressure").alias("pressure_mean"),
        F.max("wind_speed_10m").alias("wind_max"),
        F.count(F.lit(1)).alias("slots"),
    )


def utc_day_summary(latest: DataFrame) -> DataFrame:
    """Per place and UTC calendar day: temperature range and mean, rain total, slots.

    Each wall-clock slot is placed on the UTC day of the instant it names in
    the place's zone, so places in different zones are summarised over the
    same 24 hours. Slots whose zone is unknown keep a NULL day rather than
    being dropped. One partially aggregated group-by; no window.
    """
    day = utc_date(wall_clock_to_instant("time_ts", "timezone"))
    return latest.groupBy(*PLACE, day.alias("utc_day")).agg(
        F.min("temperature_2m").alias("t_min"),
        F.max("temperature_2m").alias("t_max"),
        F.avg("temperature_2m").alias("t_mean"),
        F.sum("precipitation").alias("precipitation_sum"),
        F.count(F.lit(1)).alias("slots"),
    )


def rolling_precipitation(latest: DataFrame, hours: int = 24) -> DataFrame:
    """Rain over the trailing ``hours`` of wall-clock time, the slot itself included."""
    t = wall_seconds("time_ts")
    w = (
        Window.partitionBy(*PLACE)
        .orderBy(t)
        .rangeBetween(-(hours * SECONDS_PER_HOUR - 1), 0)
    )
    return latest.select(
        *PLACE,
        "time_ts",
        F.sum("precipitation").over(w).alias(f"precip_{hours}h"),
        F.count(F.lit(1)).over(w).alias("slots_in_window"),
    )


def rain_episodes(latest: DataFrame) -> DataFrame:
    """Maximal runs of wet slots (precipitation > 0) exactly one hour apart."""
    w = Window.partitionBy(*PLACE).orderBy("time_ts")
    wet = F.coalesce(F.col("precipitation") > 0, F.lit(False))
    t = wall_seconds("time_ts")
    series = latest.select(*PLACE, "time_ts", "precipitation", wet.alias("wet"), t.alias("_t"))
    prev_wet = F.lag("wet").over(w)
    prev_t = F.lag("_t").over(w)
    continues = F.coalesce(prev_wet & (prev_t == F.col("_t") - F.lit(SECONDS_PER_HOUR)), F.lit(False))
    marked = series.withColumn("_start", F.when(F.col("wet") & ~continues, 1).otherwise(0))
    numbered = marked.withColumn("_episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        numbered.where("wet")
        .groupBy(*PLACE, "_episode")
        .agg(
            F.min("time_ts").alias("start_ts"),
            F.max("time_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("hours"),
            F.sum("precipitation").alias("total_mm"),
        )
        .drop("_episode")
    )


def warm_runs(daily_stats: DataFrame, threshold: float = 25.0, min_days: int = 3) -> DataFrame:
    """Runs of consecutive calendar days with t_max >= ``threshold``."""
    w = Window.partitionBy(*PLACE).orderBy("day")
    warm = F.coalesce(F.col("t_max") >= F.lit(threshold), F.lit(False))
    series = daily_stats.select(*PLACE, "day", "t_max", warm.alias("warm"))
    continues = F.coalesce(
        F.lag("warm").over(w) & (F.lag("day").over(w) == F.date_sub(F.col("day"), 1)), F.lit(False)
    )
    marked = series.withColumn("_start", F.when(F.col("warm") & ~continues, 1).otherwise(0))
    numbered = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = (
        numbered.where("warm")
        .groupBy(*PLACE, "_run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("t_max").alias("peak"),
        )
    )
    return runs.where(F.col("days") >= min_days).drop("_run")


def degree_days(latest: DataFrame, base: float = 18.0) -> DataFrame:
    """Heating and cooling degree-days per place and day, from hourly slots."""
    t = F.col("temperature_2m")
    b = F.lit(base)
    return (
        latest.where(t.isNotNull())
        .groupBy(*PLACE, day_of().alias("day"))
        .agg(
            F.sum(F.greatest(F.lit(0.0), b - t) / F.lit(24.0)).alias("heating"),
            F.sum(F.greatest(F.lit(0.0), t - b) / F.lit(24.0)).alias("cooling"),
        )
    )


def top_places_by_day(daily_stats: DataFrame, k: int = 10) -> DataFrame:
    """Per day, places whose t_max ranks within ``k`` (ties share a rank).

    The ``rank() <= k`` filter lets Spark apply a partial per-day limit before
    the shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy("day").orderBy(F.col("t_max").desc())
    ranked = daily_stats.where(F.col("t_max").isNotNull()).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "day", F.col("rank").cast("int").alias("rank"), *PLACE, "t_max"
    )


def precipitation_rollup(latest: DataFrame) -> DataFrame:
    """Rain totals by (zone, day), by zone and overall, from one ROLLUP."""
    rolled = latest.rollup("timezone", day_of().alias("day")).agg(
        F.sum("precipitation").alias("total_mm"),
        F.count(F.lit(1)).alias("slots"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("zone_day"))
        .when(F.col("_gid") == 1, F.lit("zone"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "timezone", "day", "total_mm", "slots")


def forecast_revisions(hourly: DataFrame) -> DataFrame:
    """First, last and largest step of temperature across a slot's versions.

    A version is a distinct id of the slot, represented by its newest row
    (latest loaded_at, then highest batch_id, then smallest temperature with
    NULL first). Replayed copies collapse in the first, partially aggregated
    step; the per-slot window then sees one row per version.
    """
    slot = ["latitude", "longitude", "time_ts"]
    keyed = non_null_keys(hourly, slot)
    order = F.struct(
        F.negative(F.unix_micros("loaded_at")).alias("_o1"),
        F.negative(F.col("batch_id")).alias("_o2"),
        F.col("temperature_2m").alias("_o3"),
    )
    versions = keyed.groupBy(*slot, "id").agg(
        F.min_by(F.struct("temperature_2m", "loaded_at", "batch_id"), order).alias("_v")
    ).select(*slot, "id", "_v.*")
    seq = F.struct("loaded_at", "batch_id", "id")
    w = Window.partitionBy(*slot).orderBy("loaded_at", "batch_id", "id")
    stepped = versions.withColumn("_step", F.abs(F.col("temperature_2m") - F.lag("temperature_2m").over(w)))
    out = stepped.groupBy(*slot).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("temperature_2m", seq).alias("first_temp"),
        F.max_by("temperature_2m", seq).alias("last_temp"),
        F.max("_step").alias("max_step"),
    )
    return out.where(F.col("versions") >= 2)


def lead_time_profile(hourly: DataFrame, latest: DataFrame, utc_date) -> DataFrame:
    """Mean absolute distance from the final forecast, by lead time in days.

    Stored rows are first counted per (slot, lead day, temperature), so
    replayed copies collapse in a partial aggregate before the join with
    the final values; the mean is then a count-weighted sum.
    """
    slot = ["latitude", "longitude", "time_ts"]
    final = latest.where(F.col("temperature_2m").isNotNull()).select(
        *slot, F.col("temperature_2m").alias("_final")
    )
    rows = non_null_keys(hourly, slot).where(F.col("temperature_2m").isNotNull())
    lead = F.datediff(day_of(), utc_date(F.col("loaded_at"))).cast("int")
    counted = rows.groupBy(*slot, lead.alias("lead_days"), "temperature_2m").agg(F.count(F.lit(1)).alias("_n"))
    joined = counted.join(final, slot)
    dist = F.abs(F.col("temperature_2m") - F.col("_final"))
    agg = joined.groupBy("lead_days").agg(
        F.sum("_n").alias("rows"), F.sum(dist * F.col("_n")).alias("_dist")
    )
    return agg.select("lead_days", "rows", (F.col("_dist") / F.col("rows")).alias("mean_abs_diff"))


def temperature_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per place.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions, with rank error of about 1/accuracy.
    """
    t = F.col("temperature_2m")
    q = F.percentile_approx(t, [0.1, 0.5, 0.9], accuracy)
    agg = latest.where(t.isNotNull()).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(*PLACE, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def distinct_places_per_day(hourly: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct places with rows, per slot date."""
    rows = non_null_keys(hourly, ("latitude", "longitude", "time_ts"))
    return rows.groupBy(day_of().alias("day")).agg(
        F.approx_count_distinct(F.struct(*PLACE), rsd).alias("places_est")
    )


def interpolate_gaps(latest: DataFrame, max_gap_hours: int = 7) -> DataFrame:
    """Known hourly temperatures plus straight-line fills of gaps up to ``max_gap_hours``.

    Hours are whole wall-clock hours; clock changes are ignored.
    """
    known = latest.where(F.col("temperature_2m").isNotNull()).select(
        *PLACE, "time_ts", "temperature_2m", wall_seconds("time_ts").alias("_t")
    )
    w = Window.partitionBy(*PLACE).orderBy("_t")
    paired = known.select(
        "*",
        F.lead("_t").over(w).alias("_t1"),
        F.lead("temperature_2m").over(w).alias("_v1"),
        F.lead("time_ts").over(w).alias("_ts1"),
    )
    whole = (F.minute("time_ts") == 0) & (F.second("time_ts") == 0)
    exact = paired.where(whole).select(*PLACE, "time_ts", "temperature_2m", F.lit(False).alias("filled"))
    gap = F.col("_t1") - F.col("_t")
    inner = paired.where(F.col("_t1").isNotNull() & (gap <= F.lit(max_gap_hours * SECONDS_PER_HOUR)))
    base = F.floor(F.col("_t") / F.lit(SECONDS_PER_HOUR)) * F.lit(SECONDS_PER_HOUR)
    last_k = F.ceil((F.col("_t1") - base) / F.lit(SECONDS_PER_HOUR)).cast("int") - 1
    steps = F.when(last_k >= 1, F.sequence(F.lit(1), last_k)).otherwise(F.array().cast("array<int>"))
    exploded = inner.select(
        *PLACE, "time_ts", "_t", "_t1", "temperature_2m", "_v1", base.alias("_base"), F.explode(steps).alias("_k")
    )
    h = F.col("_base") + F.col("_k") * F.lit(SECONDS_PER_HOUR)
    slot = F.col("time_ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (h - F.col("_t")).cast("decimal(18,6)"))
    value = F.col("temperature_2m") + (F.col("_v1") - F.col("temperature_2m")) * (h - F.col("_t")) / (
        F.col("_t1") - F.col("_t")
    )
    fills = exploded.select(*PLACE, slot.alias("time_ts"), value.alias("temperature_2m"), F.lit(True).alias("filled"))
    return exact.unionByName(fills)


def grid_cells(latest: DataFrame) -> DataFrame:
    """One-degree cells per day: distinct places, mean temperature, total rain."""
    return latest.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
        day_of().alias("day"),
    ).agg(
        F.count_distinct("latitude", "longitude").alias("places"),
        F.avg("temperature_2m").alias("t_mean"),
        F.sum("precipitation").alias("precipitation_sum"),
    )


def temperature_anomalies(latest: DataFrame, min_values: int = 10, threshold: float = 3.0) -> DataFrame:
    """Slots whose temperature is ``threshold`` population SDs from the place's hour-of-day mean."""
    t = F.col("temperature_2m")
    rows = latest.where(t.isNotNull()).withColumn("_hod", F.hour("time_ts"))
    w = Window.partitionBy(*PLACE, "_hod")
    scored = rows.select(
        *PLACE,
        "time_ts",
        "temperature_2m",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(t).over(w).alias("_m"),
        F.stddev_pop(t).over(w).alias("_s"),
    )
    z = (F.col("temperature_2m") - F.col("_m")) / F.col("_s")
    kept = scored.where((F.col("_n") >= min_values) & (F.col("_s") > 0)).withColumn("z", z)
    return kept.where(F.abs("z") >= threshold).select(*PLACE, "time_ts", "temperature_2m", "z")


def missing_hours(hourly: DataFrame) -> DataFrame:
    """Hours of day (0-23) without any row, per place and day, via a bitmask aggregate."""
    rows = non_null_keys(hourly, ("latitude", "longitude", "time_ts"))
    agg = rows.groupBy(*PLACE, day_of().alias("day")).agg(
        F.bit_or(F.expr("shiftleft(1, hour(time_ts))")).alias("_mask")
    )
    missing = F.expr("filter(sequence(0, 23), h -> ((_mask >> h) & 1) = 0)")
    return agg.select(
        *PLACE, "day", F.bit_count("_mask").cast("int").alias("hours_present"), missing.alias("missing")
    )
