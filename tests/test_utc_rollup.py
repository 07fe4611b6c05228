"""Daily summaries over UTC days, checked against a brute-force zoneinfo conversion."""

import datetime as dt
import math
import os
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from meteolake.operators import latest as L
from meteolake.operators import timeseries as TS
from meteolake.plans import reports
from meteolake.session import read_table


def brute_force(rows):
    """Group (lat, lon, wall-clock slot, zone, temperature, rain) rows by UTC day in plain Python."""
    groups = defaultdict(list)
    for lat, lon, slot, zone, temp, rain in rows:
        day = None
        if zone is not None:
            # fold=0: a skipped time uses the offset before the change, a repeated time the earlier instant.
            instant = slot.replace(tzinfo=ZoneInfo(zone), fold=0).astimezone(dt.timezone.utc)
            day = instant.date()
        groups[(lat, lon, day)].append((temp, rain))
    out = {}
    for key, values in groups.items():
        temps = [t for t, _ in values if t is not None]
        rains = [r for _, r in values if r is not None]
        out[key] = (
            min(temps) if temps else None,
            max(temps) if temps else None,
            sum(temps) / len(temps) if temps else None,
            sum(rains) if rains else None,
            len(values),
        )
    return out


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def summary_of(df):
    return {
        (r.latitude, r.longitude, r.utc_day): (r.t_min, r.t_max, r.t_mean, r.precipitation_sum, r.slots)
        for r in df.collect()
    }


def assert_same_summary(got, want):
    assert set(got) == set(want)
    for key, values in want.items():
        assert all(close(a, b) for a, b in zip(got[key], values)), key


def test_odd_slots_land_on_their_utc_day(spark):
    t = dt.datetime
    rows = [
        # Kolkata is UTC+5:30: 03:00 local is 21:30 UTC the day before.
        (22.5, 88.3, t(2026, 4, 2, 3, 0), "Asia/Kolkata", 30.0, 0.0),
        (22.5, 88.3, t(2026, 4, 2, 6, 0), "Asia/Kolkata", 32.0, 1.5),
        # Skipped spring hour in Paris and the repeated autumn hour.
        (48.8, 2.3, t(2025, 3, 30, 2, 30), "Europe/Paris", 5.0, None),
        (48.8, 2.3, t(2025, 10, 26, 2, 30), "Europe/Paris", None, 0.2),
        (48.8, 2.3, t(2025, 10, 26, 0, 30), "Europe/Paris", 9.0, 0.1),
        # Late evening in Los Angeles is the next UTC day.
        (34.0, -118.2, t(2026, 4, 1, 20, 0), "America/Los_Angeles", 18.0, 0.0),
        # No zone: the slot stays, on a NULL day.
        (34.0, -118.2, t(2026, 4, 1, 21, 0), None, 17.0, 0.0),
    ]
    view = spark.createDataFrame(
        rows, "latitude double, longitude double, time_ts timestamp_ntz, timezone string, "
        "temperature_2m double, precipitation double"
    )
    got = summary_of(TS.utc_day_summary(view))
    want = brute_force(rows)
    assert_same_summary(got, want)
    assert (22.5, 88.3, dt.date(2026, 4, 1)) in got
    assert (34.0, -118.2, dt.date(2026, 4, 2)) in got
    assert (34.0, -118.2, None) in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables_match_brute_force(spark, data_root, scale):
    path = os.path.join(data_root, scale)
    got = summary_of(reports.hourly_utc_rollup(spark, path))
    columns = ["timezone", "temperature_2m", "precipitation"]
    view = L.latest_per_slot(read_table(spark, path, "hourly_forecasts"), columns)
    rows = [
        (r.latitude, r.longitude, r.time_ts, r.timezone, r.temperature_2m, r.precipitation)
        for r in view.select("latitude", "longitude", "time_ts", *columns).collect()
    ]
    assert_same_summary(got, brute_force(rows))
    assert sum(v[4] for v in got.values()) == len(rows)
