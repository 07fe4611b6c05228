"""Unnesting saved fetch bodies: a golden body plus odd ones (all made up for the tests)."""

import datetime as dt
import json

from pyspark.sql import functions as F

from meteolake.feeds import DAILY, HOURLY
from meteolake.operators import envelopes, messages
from meteolake.plans.pipeline import build_messages, curated_daily_rows, curated_hourly_rows

GOLDEN = {
    "latitude": 45.75,
    "longitude": 4.85,
    "timezone": "Europe/Paris",
    "timezone_abbreviation": "GMT+2",
    "hourly_units": {"temperature_2m": "°C", "relative_humidity_2m": "%"},
    "hourly": {
        "time": ["2024-06-01T00:00", "2024-06-01T13:00"],
        "temperature_2m": [14.5, 22.0],
        "relative_humidity_2m": [80, 35],
        "apparent_temperature": [13.9, None],
        "precipitation": None,
        "surface_pressure": [995.2, 994.1, 993.0],
        "cloud_cover": [100],
    },
    "daily_units": {"sunshine_duration": "s"},
    "daily": {
        "time": ["2024-06-01"],
        "sunrise": ["2024-06-01T05:54"],
        "sunset": ["2024-06-01T21:23"],
        "sunshine_duration": [37230.75],
    },
}

ODD = [
    (2, None),
    (3, "{}"),
    (4, '{"error": true, "reason": "made up"}'),
    (5, '{"latitude": 1.0, "hourly": {"time": ["2024-06-01T00:00", "2024-06-01T0'),
    (6, '{"hourly": {"time": []}, "daily": null}'),
    (7, "[1, 2]"),
    (8, json.dumps({"latitude": "10.5", "hourly": {"time": ["2024-06-01T00:00", None, "2024-06-01T00:00"],
                                                   "temperature_2m": ["7", "n/a", 7]}})),
    (9, json.dumps({"hourly": {"time": "not a list", "temperature_2m": [1]}, "daily": {"time": ["2024-06-02"]}})),
]


def responses(spark):
    rows = [(1, json.dumps(GOLDEN))] + ODD
    return spark.createDataFrame(rows, "response_id bigint, body string")


def test_status_and_lengths(spark):
    got = {r.response_id: r for r in envelopes.envelope_summary(responses(spark)).collect()}
    assert got[1].status == "ok" and got[1].hourly_len == 2 and got[1].daily_len == 1
    assert got[1].measures_present == 5
    assert got[2].status == "missing"
    assert got[3].status == "empty"
    assert got[4].status == "error"
    assert got[5].status == "malformed"
    assert got[6].status == "empty"
    assert got[7].status == "malformed"
    assert got[8].status == "ok" and got[8].latitude == 10.5 and got[8].hourly_len == 3
    assert got[9].status == "ok" and got[9].hourly_len == 0 and got[9].daily_len == 1


def test_golden_hourly_rows(spark):
    rows = envelopes.unnest_hourly(responses(spark))
    table = curated_hourly_rows(envelopes.with_natural_id(rows.where("response_id = 1"), HOURLY))
    got = sorted(table.collect(), key=lambda r: r.time_ts)
    assert [r.time_text for r in got] == ["01/06/2024", "01/06/2024"]
    assert [r.time_ts for r in got] == [dt.datetime(2024, 6, 1, 0, 0), dt.datetime(2024, 6, 1, 13, 0)]
    assert [r.temperature_2m for r in got] == [14.5, 22.0]
    assert [r.relative_humidity_2m for r in got] == [0.8, 0.35]
    assert [r.apparent_temperature for r in got] == [13.9, None]
    assert [r.precipitation for r in got] == [None, None]
    assert [r.surface_pressure for r in got] == [995.2, 994.1]
    assert [r.cloud_cover for r in got] == [1.0, None]
    assert [r.wind_speed_10m for r in got] == [None, None]
    assert all(r.latitude == 45.75 and r.timezone == "Europe/Paris" for r in got)


def test_golden_daily_row(spark):
    rows = envelopes.unnest_daily(responses(spark)).where("response_id = 1")
    (row,) = curated_daily_rows(envelopes.with_natural_id(rows, DAILY)).collect()
    assert row.date_text == "2024-06-01" and row.date_ts == dt.date(2024, 6, 1)
    assert (row.sunrise_time, row.sunset_time) == ("05:54:00", "21:23:00")
    assert row.sunshine_duration == 37230.75 and row.sunshine_duration_time == "10:20:30"


def test_rows_follow_the_time_axis(spark):
    counts = dict(envelopes.unnest_hourly(responses(spark)).groupBy("response_id").count().collect())
    assert counts == {1: 2, 8: 3}
    odd = envelopes.unnest_hourly(responses(spark)).where("response_id = 8").orderBy("pos").collect()
    assert [r.time for r in odd] == ["2024-06-01T00:00", None, "2024-06-01T00:00"]
    assert [r.temperature_2m for r in odd] == [7.0, None, 7.0]
    daily = dict(envelopes.unnest_daily(responses(spark)).groupBy("response_id").count().collect())
    assert daily == {1: 1, 9: 1}


def test_messages_round_trip(spark):
    """Encoding then curating a record gives the row the direct load gives."""
    resp = responses(spark)
    frame = build_messages(resp)
    through_topic = messages.curate_hourly(frame)
    direct = curated_hourly_rows(envelopes.with_natural_id(envelopes.unnest_hourly(resp), HOURLY))
    assert through_topic.exceptAll(direct).count() == 0
    assert direct.exceptAll(through_topic).count() == 0
    golden = frame.where("topic = 'weather_hourly' and response_id = 1 and pos = 0").first()
    record = json.loads(bytes(golden.value).decode("utf-8"))
    assert record["precipitation"] is None and record["wind_speed_10m"] is None
    assert record["temperature_2m_unit"] == "°C" and "precipitation_unit" not in record
    daily = json.loads(bytes(frame.where("topic = 'weather_daily' and response_id = 1").first().value))
    assert daily["date"] == "2024-06-01" and daily["sunshine_duration_unit"] == "s"


def test_unnest_plan_has_no_shuffle(spark):
    plan = curated_hourly_rows(envelopes.with_natural_id(envelopes.unnest_hourly(responses(spark)), HOURLY))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text and "Python" not in text


def test_random_ids_and_conform(spark):
    rows = envelopes.with_random_id(envelopes.unnest_hourly(responses(spark)))
    ids = [r.id for r in rows.collect()]
    assert len(set(ids)) == len(ids) and all(len(i) == 36 for i in ids)
    from meteolake.feeds import HOURLY_TABLE_SCHEMA, conform

    shaped = conform(rows.withColumn("extra", F.lit(1)), HOURLY_TABLE_SCHEMA)
    assert [(f.name, f.dataType) for f in shaped.schema.fields] == [
        (f.name, f.dataType) for f in HOURLY_TABLE_SCHEMA.fields
    ]
    assert shaped.where("time_text IS NOT NULL").count() == 0


def test_ingest_once_with_a_made_up_service(spark, tmp_path):
    from meteolake.plans.ingest import ingest_once

    locations = spark.createDataFrame(
        [(1, 45.75, 4.85, "m1", 1, True), (2, 10.0, 10.0, "m1", 1, True), (3, 95.0, 0.0, "m1", 1, True),
         (4, 1.0, 1.0, "m1", 1, False)],
        "location_id bigint, latitude double, longitude double, model string, forecast_days int, active boolean",
    )

    def service(request):
        # Made-up service: place 1 answers with the golden body, place 2 times out.
        if request["location_id"] == 1:
            return 200, json.dumps(GOLDEN), None
        return None, None, "timed out"

    saved = ingest_once(
        spark, locations, str(tmp_path / "responses"), "https://forecast.example.invalid/v1/forecast",
        fetcher=service, topic_path=str(tmp_path / "topic"), run_date=dt.date(2026, 4, 1),
    )
    got = {r.location_id: (r.http_status, r.error) for r in saved.collect()}
    assert got == {1: (200, None), 2: (None, "timed out")}
    topic = spark.read.parquet(str(tmp_path / "topic"))
    counts = dict(topic.groupBy("topic").count().collect())
    assert counts == {"weather_hourly": 2, "weather_daily": 1}
    curated = messages.curate_hourly(topic)
    assert curated.count() == 2 and curated.where("relative_humidity_2m = 0.8").count() == 1
