"""Data-quality checks and reshapes of the curated tables.

All are projections, stacks or partially aggregated group-bys; none needs a
window or a join of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.feeds import HOURLY_MEASURES
from meteolake.functions.columns import duration_hms, iso_date_text, iso_instant_text
from meteolake.operators.latest import PLACE, latest_daily_per_place_date, non_null_keys

# Physical bounds (inclusive) of each hourly measure, as stored.
DEFAULT_BOUNDS = {
    "temperature_2m": (-90.0, 60.0),
    "apparent_temperature": (-90.0, 60.0),
    "relative_humidity_2m": (0.0, 1.0),
    "cloud_cover": (0.0, 1.0),
    "precipitation": (0.0, 500.0),
    "surface_pressure": (300.0, 1100.0),
    "wind_speed_10m": (0.0, 400.0),
}

PROFILED_COLUMNS = (
    "time_text",
    "time_ts",
    "latitude",
    "longitude",
    "timezone",
    "timezone_abbreviation",
    *HOURLY_MEASURES,
)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_rate_profile(hourly: DataFrame) -> DataFrame:
    """Rows and missing values (NULL or NaN) per stored day and column."""
    sums = [F.sum(F.when(_missing(hourly, c), 1).otherwise(0)).alias(c) for c in PROFILED_COLUMNS]
    per_day = hourly.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), *sums)
    long = per_day.unpivot(["day", "rows"], list(PROFILED_COLUMNS), "column_name", "nulls")
    return long.select("day", "column_name", "rows", F.col("nulls").cast("long").alias("nulls"))


def unpivot_measures(hourly: DataFrame) -> DataFrame:
    """Seven rows per stored row, one per measure, NULL values kept."""
    ids = ["id", "time_ts", *PLACE]
    return hourly.select(*ids, *HOURLY_MEASURES).unpivot(ids, list(HOURLY_MEASURES), "measure", "value")


def out_of_range_values(hourly: DataFrame, bounds: dict | None = None) -> DataFrame:
    """One flag per stored value outside its inclusive bounds (NaN counts as outside)."""
    bounds = {**DEFAULT_BOUNDS, **(bounds or {})}
    long = unpivot_measures(hourly).withColumnRenamed("measure", "column_name")
    lo = F.col("column_name")
    low = F.create_map(*[x for m in HOURLY_MEASURES for x in (F.lit(m), F.lit(bounds[m][0]))])[lo]
    high = F.create_map(*[x for m in HOURLY_MEASURES for x in (F.lit(m), F.lit(bounds[m][1]))])[lo]
    v = F.col("value")
    outside = v.isNotNull() & (F.isnan(v) | (v < low) | (v > high))
    return long.where(outside).select("id", "time_ts", *PLACE, "column_name", "value")


def timezone_conflicts(hourly: DataFrame) -> DataFrame:
    """Places whose rows name two or more distinct time zones."""
    rows = non_null_keys(hourly, ("latitude", "longitude", "timezone"))
    agg = rows.groupBy(*PLACE).agg(
        F.array_sort(F.collect_set("timezone")).alias("zones"), F.count(F.lit(1)).alias("rows")
    )
    return agg.where(F.size("zones") >= 2)


def feed_coverage(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows per place and day in each feed; a full outer join of two aggregates."""
    h = (
        non_null_keys(hourly.withColumn("day", F.to_date("time_ts")), ("latitude", "longitude", "day"))
        .groupBy(*PLACE, "day")
        .agg(F.count(F.lit(1)).alias("hourly_rows"))
    )
    d = (
        non_null_keys(daily.withColumn("day", F.col("date_ts")), ("latitude", "longitude", "day"))
        .groupBy(*PLACE, "day")
        .agg(F.count(F.lit(1)).alias("daily_rows"))
    )
    joined = h.join(d, [*PLACE, "day"], "full")
    return joined.select(
        *PLACE,
        "day",
        F.coalesce("hourly_rows", F.lit(0)).alias("hourly_rows"),
        F.coalesce("daily_rows", F.lit(0)).alias("daily_rows"),
    )


def clock_seconds(text) -> Column:
    """Seconds after midnight of an ``HH:mm:ss`` text; NULL when unreadable."""
    c = F.col(text) if isinstance(text, str) else text
    h = F.substring(c, 1, 2).cast("int")
    m = F.substring(c, 4, 2).cast("int")
    s = F.substring(c, 7, 2).cast("int")
    valid = c.rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$") & (h < 24) & (m < 60) & (s < 60)
    return F.when(valid, (h * 3600 + m * 60 + s).cast("long"))


def daylight_vs_sunshine(daily: DataFrame) -> DataFrame:
    """Daylight length and sunshine share per place and date, from the newest daily row."""
    chosen = latest_daily_per_place_date(daily, ["sunrise_time", "sunset_time", "sunshine_duration"])
    daylight = clock_seconds("sunset_time") - clock_seconds("sunrise_time")
    with_len = chosen.select(*PLACE, "date_ts", daylight.alias("daylight_s"), "sunshine_duration")
    share = F.when(
        F.col("sunshine_duration").isNotNull() & (F.col("daylight_s") > 0),
        F.col("sunshine_duration") / F.col("daylight_s"),
    )
    return with_len.withColumn("sunshine_share", share)


def duration_text_audit(daily: DataFrame) -> DataFrame:
    """Stored rows whose duration text differs from the text its seconds give."""
    expected = duration_hms(F.col("sunshine_duration"))
    rows = daily.select(
        "id",
        "sunshine_duration",
        F.col("sunshine_duration_time").alias("stored_text"),
        expected.alias("expected_text"),
    )
    return rows.where(~F.col("stored_text").eqNullSafe(F.col("expected_text")))


def export_iso_rows(hourly: DataFrame) -> DataFrame:
    """Stored hourly rows with ISO texts for a JSON-based warehouse."""
    return hourly.select(
        "id",
        iso_instant_text("time_ts").alias("time_ts"),
        iso_date_text("day").alias("day"),
        iso_instant_text("loaded_at").alias("loaded_at"),
    )


def iso_temporals(df: DataFrame) -> DataFrame:
    """Every timestamp column as ISO text with a literal Z, every date as ISO date."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(iso_instant_text(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(iso_date_text(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def whole_row_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of stored copies of each (NULL equals NULL)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
