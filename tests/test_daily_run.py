"""Running a day again replaces its rows, and history keeps only real changes."""

import datetime as dt
import json

from pyspark.sql import functions as F

from meteolake.feeds import HOURLY_MEASURES
from meteolake.plans.daily_run import write_run_reports
from meteolake.plans.history import validity_periods
from meteolake.session import new_run_dir


def test_run_of_one_day_can_be_repeated(spark):
    # Made-up registry and fetches: one place answers on the second try, one fails, one isn't asked, one isn't active.
    day, at = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 6)
    body = json.dumps({
        "latitude": 1.0, "longitude": 2.0,
        "hourly": {"time": ["2026-01-05T00:00", "2026-01-05T01:00", "2026-01-06T00:00"], "temperature_2m": [3, -1, 9]},
        "daily": {"time": ["2026-01-05"], "sunrise": ["2026-01-05T07:30"]},
    })
    responses = spark.createDataFrame(
        [(1, 1, day, at, 500, None), (2, 1, day, at, 200, body), (3, 2, day, at, None, None)],
        "response_id long, location_id long, run_date date, requested_at timestamp, http_status int, body string",
    )
    places = spark.createDataFrame(
        [(1, "A", True), (2, "B", True), (3, "C", True), (4, "D", False)], "location_id long, name string, active boolean"
    )
    root, run_dates = new_run_dir(spark, "test_run"), responses.select("run_date").distinct()
    for _ in range(2):
        report = write_run_reports(spark, responses, places, run_dates, root).orderBy("location_id").collect()
        found = [(r.name, r.status, r.hours, r.t_min, r.t_max, r.sunrise_time) for r in report]
        assert found == [
            ("A", "ok", 2, -1.0, 3.0, "07:30:00"), ("B", "failed", 0, None, None, None), ("C", "not_fetched", 0, None, None, None)
        ]
        assert spark.read.parquet(f"{root}/hourly").count() == 3


    # The only fetch that a second run finds has failed: nothing of the first run stays.
    failed = responses.where("response_id = 1")
    report = write_run_reports(spark, failed, places, run_dates, root).orderBy("location_id").collect()
    assert [(r.name, r.status, r.hours, r.t_min, r.sunrise_time) for r in report] == [
        ("A", "failed", 0, None, None), ("B", "not_fetched", 0, None, None), ("C", "not_fetched", 0, None, None)
    ]
    assert spark.read.parquet(f"{root}/hourly").isEmpty() and spark.read.parquet(f"{root}/daily").isEmpty()


def test_loading_the_same_values_starts_no_new_period(spark):
    # Made-up loads of one slot: 1.0 twice, then no value twice, then 1.0 again.
    slot = dt.datetime(2026, 1, 5, 12)
    loads = [(1, 1.0), (2, 1.0), (3, None), (4, None), (5, 1.0), (5, 1.0)]
    rows = [(1.0, 2.0, slot, dt.datetime(2026, 1, day), 0, "a", value) for day, value in loads]
    hourly = spark.createDataFrame(
        rows, "latitude double, longitude double, time_ts timestamp_ntz, loaded_at timestamp, "
        "batch_id long, id string, temperature_2m double",
    ).withColumns({m: F.lit(None).cast("double") for m in HOURLY_MEASURES[1:]})
    periods = validity_periods(hourly).orderBy("valid_from").collect()
    ends = [(p.valid_from.day, p.valid_to and p.valid_to.day, p.temperature_2m) for p in periods]
    assert ends == [(1, 3, 1.0), (3, 5, None), (5, None, 1.0)]
