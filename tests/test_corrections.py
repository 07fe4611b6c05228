"""Taking loads back and recovering rejected records; the rows are made up for the tests."""

import datetime as dt

import pytest

from meteolake.feeds import TOPIC_FRAME_SCHEMA
from meteolake.plans import pipeline
from meteolake.session import new_run_dir, read_table, table_path
from meteolake.sinks.tables import read_data_columns


def test_recovery_run_twice_adds_nothing(spark):
    data, root = new_run_dir(spark, "test_recover"), new_run_dir(spark, "test_recovered")
    values = [
        '{"time": "2026-03-01T06:00", "latitude": 1.5, "longitude": 2.5, "temperature_2m": 7}',
        '{"time": "2026-03-01T06:00", "latitude": 1.5}',
        '{"id": "known", "time": "2026-03-01T06:00", "latitude": 1.5, "longitude": 2.5}',
        "broken",
    ]
    rows = [("weather_hourly", 0, i, dt.datetime(2026, 3, 1), 0, None, bytearray(v, "utf-8")) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_FRAME_SCHEMA).write.parquet(table_path(data, "topic_messages"))
    for _ in range(2):
        fates = {r.offset: r.recovered for r in pipeline.recover_rejected_records(spark, data, root).collect()}
        assert fates == {0: True, 1: False, 3: False}
        table = read_data_columns(spark, f"{root}/hourly", "hourly").collect()
        assert [(r.latitude, r.temperature_2m, len(r.id)) for r in table] == [(1.5, 7.0, 32)]
        assert {r.offset for r in spark.read.parquet(f"{root}/rejects").collect()} == {1, 3}
