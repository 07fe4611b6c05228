"""Newest-version selection: the current view of a table of revisions.

A forecast slot is revised by every fetch that covers it and replayed
batches repeat whole rows. Picking the newest row per key is an aggregate
(``min_by`` over an ordering struct), not a window: the partial aggregate runs
before the shuffle, so a hot key or a pile of replayed copies is reduced on
the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_KEY = ("latitude", "longitude", "time_ts")
PLACE = ("latitude", "longitude")


def newest_first(loaded_at: str = "loaded_at", batch_id: str = "batch_id", tie: str = "id") -> Column:
    """Ordering struct whose minimum is the newest row.

    Latest ``loaded_at`` first, then highest ``batch_id``, then smallest ``tie``.
    """
    return F.struct(
        F.negative(F.unix_micros(F.col(loaded_at))).alias("_o1"),
        F.negative(F.col(batch_id)).alias("_o2"),
        F.col(tie).alias("_o3"),
    )


def non_null_keys(df: DataFrame, keys) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def pick_newest(df: DataFrame, keys, order: Column, count_as: str | None = None, columns=None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` is smallest.

    Rows with a NULL key part are left out. ``count_as`` adds the number of
    rows of each key, repeats included. ``columns`` limits the carried
    columns (default: all); naming only what a report needs keeps the scan
    and the shuffle narrow, since fields inside the aggregate are not pruned.
    """
    keys = list(keys)
    carried = [c for c in (columns or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in carried])
    aggs = [F.min_by(payload, order).alias("_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = non_null_keys(df, keys).groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return picked.select(*keys, "_row.*", *extra)


def latest_per_slot(hourly: DataFrame, columns=None) -> DataFrame:
    """Per (latitude, longitude, time_ts): the most recently loaded stored row.

    Ties go to the highest batch_id, then the smallest id. ``versions``
    counts the slot's stored rows, repeats included. ``columns`` names the
    stored columns to keep from the chosen row (default: all).
    """
    return pick_newest(hourly, SLOT_KEY, newest_first(), count_as="versions", columns=columns)


LATEST_COLUMNS = (
    "latitude",
    "longitude",
    "time_ts",
    "id",
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "surface_pressure",
    "cloud_cover",
    "wind_speed_10m",
    "loaded_at",
    "versions",
)


def latest_daily_per_place_date(daily: DataFrame, columns=None) -> DataFrame:
    """Per (latitude, longitude, date_ts): the most recently loaded daily row."""
    return pick_newest(daily, ("latitude", "longitude", "date_ts"), newest_first(), columns=columns)
