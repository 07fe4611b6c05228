"""Curating topic records and quarantining the ones that cannot be loaded.

Every record here is made up for the tests.
"""

import datetime as dt

from meteolake.feeds import TOPIC_FRAME_SCHEMA
from meteolake.operators import messages

STAMP = dt.datetime(2026, 4, 1, 12, 0)


def frame(spark, values, topic="weather_hourly"):
    rows = [
        (topic, 0, i, STAMP, 0, None, None if v is None else v.encode("utf-8"))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, TOPIC_FRAME_SCHEMA)


HOURLY_VALUES = [
    '{"id": "a", "time": "2026-04-01T06:00", "latitude": 45.0, "longitude": "4.5", "timezone": "Europe/Paris",'
    ' "timezone_abbreviation": "GMT+2", "temperature_2m": "12.5", "relative_humidity_2m": 150,'
    ' "apparent_temperature": "n/a", "precipitation": null, "surface_pressure": 1000, "cloud_cover": 35,'
    ' "wind_speed_10m": 5, "temperature_2m_unit": "\\u00b0C", "extra": {"k": [1, 2]}}',
    '{"id": "b"}',
    '{"id": "c", "time": "2026-04-01 06:00"}',
    '{"id": "c", "time": "2026-04-01 06:00"}',
    None,
    "",
    '{"id": "d", "time": "2026-04-01T0',
    "[1, 2]",
    '"text"',
    '{"time": "2026-04-01T06:00"}',
    '{"id": null, "time": "2026-04-01T06:00"}',
]


def test_curate_hourly(spark):
    rows = messages.curate_hourly(frame(spark, HOURLY_VALUES)).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    assert sorted(by_id) == ["a", "b", "c"] and len(by_id["c"]) == 2
    a = by_id["a"][0]
    assert a.time_ts == dt.datetime(2026, 4, 1, 6, 0) and a.time_text == "01/04/2026"
    assert a.longitude == 4.5 and a.temperature_2m == 12.5
    assert a.relative_humidity_2m == 1.5 and a.cloud_cover == 0.35
    assert a.apparent_temperature is None and a.precipitation is None
    b = by_id["b"][0]
    assert b.time_ts is None and b.latitude is None and b.timezone is None
    assert all(r.time_ts is None and r.time_text is None for r in by_id["c"])


def test_quarantine_reasons_and_law(spark):
    f = frame(spark, HOURLY_VALUES)
    reasons = sorted((r.offset, r.reason) for r in messages.rejects(f, messages.HOURLY).collect())
    assert reasons == [
        (4, "null_value"),
        (5, "empty_value"),
        (6, "malformed_json"),
        (7, "malformed_json"),
        (8, "malformed_json"),
        (9, "missing_id"),
        (10, "missing_id"),
    ]
    assert messages.rejects(f, messages.HOURLY).count() + messages.curate_hourly(f).count() == len(HOURLY_VALUES)


def test_curate_daily(spark):
    values = [
        '{"id": "x", "date": "2026-04-02", "latitude": 1, "longitude": 2, "sunrise": "2026-04-02T06:57",'
        ' "sunset": "2026-04-02T20:20", "sunshine_duration": "90061"}',
        '{"id": "y", "date": "2025-02-29", "sunrise": "bad", "sunshine_duration": "n/a"}',
        '{"id": "z", "date": "02/04/2026", "sunshine_duration": -1}',
    ]
    rows = {r.id: r for r in messages.curate_daily(frame(spark, values, "weather_daily")).collect()}
    x, y, z = rows["x"], rows["y"], rows["z"]
    assert x.date_ts == dt.date(2026, 4, 2) and x.sunrise_time == "06:57:00" and x.sunset_time == "20:20:00"
    assert x.sunshine_duration_time == "25:01:01"
    assert y.date_text == "2025-02-29" and y.date_ts is None and y.sunrise_time is None
    assert y.sunshine_duration is None and y.sunshine_duration_time is None
    assert z.date_ts is None and z.sunshine_duration_time == "-1:59:59"


def test_other_topic_is_ignored(spark):
    f = frame(spark, ['{"id": "a"}'], topic="weather_daily")
    assert messages.curate_hourly(f).count() == 0
