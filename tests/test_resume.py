"""Stream jobs that are called again with the same run folder."""

import json
import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from meteolake.feeds import HOURLY, TOPIC_FRAME_SCHEMA
from meteolake.plans import pipeline, streams
from meteolake.session import new_run_dir, read_table, table_path
from meteolake.sources.topics import stream_topic_frame

JOBS = {
    "stream_hourly_feed": pipeline.curate_hourly_messages,
    "stream_daily_feed": pipeline.curate_daily_messages,
    "stream_both_feeds": None,
    "stream_windowed_counts": None,
    "stream_running_extremes": None,
    "stream_upsert_latest": None,
}


def _bag(frame):
    return Counter(str(sorted(r.asDict().items())) for r in frame.collect())


@pytest.fixture(scope="module")
def halves(spark, sf001):
    """A sample of the stored topic in two loads, earlier records first."""
    frame = read_table(spark, sf001, "topic_messages").where(F.xxhash64("value") % 8 == 0).orderBy("timestamp", "partition", "offset")
    rows = frame.collect()
    return [spark.createDataFrame(part, TOPIC_FRAME_SCHEMA) for part in (rows[: len(rows) // 2], rows[len(rows) // 2 :])]


@pytest.mark.parametrize("job", JOBS)
def test_next_launch_takes_up_where_the_last_ended(spark, halves, job):
    """The table after two launches equals that of one launch over everything."""
    data, run = new_run_dir(spark, "test_resume_data"), new_run_dir(spark, "test_resume_run")
    launch = getattr(streams, job)
    topic = table_path(data, "topic_messages")
    for part in halves:
        part.coalesce(1).write.mode("append").parquet(topic)
        launch(spark, data, run).collect()
    again = _bag(launch(spark, data, run))
    assert again == _bag(launch(spark, data))
    if JOBS[job]:
        assert again == _bag(JOBS[job](spark, data))


@pytest.mark.parametrize("job", [*JOBS, "stream_dedupe_ids", "microbatch_audit"])
def test_topic_without_records(spark, job):
    data = new_run_dir(spark, "test_empty_topic")
    spark.createDataFrame([], TOPIC_FRAME_SCHEMA).write.parquet(table_path(data, "topic_messages"))
    rows = getattr(streams, job)(spark, data).collect()
    counts = {"stream_both_feeds": "accepted", "microbatch_audit": "rows"}
    assert not rows or {r[counts[job]] for r in rows} == {0}


def test_retries_are_known_after_a_restart_with_other_parallelism(spark):
    """Made-up records: the same 100 ids again ten minutes later."""
    data, run = new_run_dir(spark, "test_dedupe_data"), new_run_dir(spark, "test_dedupe_run")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for load, parallelism in enumerate(("3", "7")):
            at = datetime(2026, 3, 1) + timedelta(minutes=10 * load)
            rows = [
                ("weather_hourly", 0, 100 * load + i, at, 0, None, bytearray(f'{{"id": "r{i}", "time": "2026-03-01T06:00"}}', "utf-8"))
                for i in range(100)
            ]
            spark.createDataFrame(rows, TOPIC_FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(data, "topic_messages"))
            spark.conf.set("spark.sql.shuffle.partitions", parallelism)
            kept = streams.stream_dedupe_ids(spark, data, run)
        assert kept.count() == kept.select("id").distinct().count() == 100
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_windows_count_files_out_of_publish_order(spark, monkeypatch):
    """Made-up records, one an hour and file, the newest taken up first and each file by a batch of its own."""
    data = new_run_dir(spark, "test_disorder_data")
    topic = table_path(data, "topic_messages")
    for hour in (9, 6, 3, 0):
        row = ("weather_hourly", 0, hour, datetime(2026, 3, 1, hour), 0, None, None)
        spark.createDataFrame([row], TOPIC_FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
    monkeypatch.setattr(streams, "_topic_stream", lambda spark, data_dir: stream_topic_frame(spark, topic, None, 1))
    counts = streams.stream_windowed_counts(spark, data).collect()
    assert sorted((r.window_start.hour, r.records) for r in counts) == [(0, 1), (3, 1), (6, 1), (9, 1)]


def test_retries_in_files_out_of_publish_order(spark):
    """Made-up records of one id in 66 files, more than other streams take up at once, the newest in the oldest file."""
    data = new_run_dir(spark, "test_retry_data")
    topic = table_path(data, "topic_messages")
    rows = [
        ("weather_hourly", 0, k, datetime(2026, 3, 1) + timedelta(minutes=40 * k), 0, None, bytearray(b'{"id": "r"}'))
        for k in range(66)
    ]
    spark.createDataFrame(rows, TOPIC_FRAME_SCHEMA).repartitionByRange(66, "offset").write.parquet(topic)
    for file, first in spark.read.parquet(topic).groupBy(F.input_file_name()).agg(F.min("offset")).collect():
        os.utime(file.removeprefix("file://"), (1_700_000_000 - first,) * 2)
    assert streams.stream_dedupe_ids(spark, data).count() == 33


def test_older_records_of_a_later_batch_are_no_retries(spark):
    """Made-up records of one id, the later ones in the first launch."""
    data, run = new_run_dir(spark, "test_older_data"), new_run_dir(spark, "test_older_run")
    for offset, minutes in enumerate(([600, 610], [0, 10, 120])):
        rows = [
            ("weather_hourly", offset, m, datetime(2026, 3, 1) + timedelta(minutes=m), 0, None, bytearray(b'{"id": "r"}'))
            for m in minutes
        ]
        spark.createDataFrame(rows, TOPIC_FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(table_path(data, "topic_messages"))
        kept = streams.stream_dedupe_ids(spark, data, run)
    assert kept.count() == 3


def test_ledger_of_launches(spark, halves):
    """Each launch loads what is new; one without new records, and one after a lost ledger row, repeat nothing."""
    data = new_run_dir(spark, "test_ledger")
    for part in halves:
        part.write.mode("append").parquet(table_path(data, "topic_messages"))
        streams.launch_feeds(spark, data)
    found = {(r.launch, r.feed): (r.accepted, r.rejected, r.table_rows) for r in streams.launch_feeds(spark, data).collect()}
    assert set(found) == {(launch, feed) for launch in (1, 2, 3) for feed in ("hourly", "daily")}
    whole = {r.feed: (r.accepted, r.rejected) for r in streams.stream_both_feeds(spark, data).collect()}
    for feed in ("hourly", "daily"):
        one, two, three = (found[launch, feed] for launch in (1, 2, 3))
        assert (one[0] + two[0], one[1] + two[1]) == whole[feed]
        assert three == (0, 0, two[2]) and one[2] == one[0] and two[2] == one[0] + two[0]


def frost_message(place, day, hour, celsius, at, offset):
    """A made-up hourly record."""
    record = {"id": f"r{offset}", "time": f"2026-03-{day:02}T{hour:02}:00", "latitude": place, "longitude": 2.0, "temperature_2m": celsius}
    return (HOURLY.topic, 0, offset, datetime(2026, 3, *at), 0, None, json.dumps(record).encode())


def test_frost_is_announced_once(spark):
    """Over three launches, with records in any order within one; past days leave the state."""
    launches = [
        [(1.0, 5, 3, -2.0, (4, 9), 2), (1.0, 5, 4, -9.0, (4, 8), 1), (1.0, 5, 5, 3.0, (4, 7), 0), (2.0, 5, 3, -91.0, (4, 7), 3)],
        [(1.0, 5, 6, -20.0, (4, 12), 4), (1.0, 6, 1, -1.0, (4, 12), 5), (2.0, 3, 1, -1.0, (4, 12), 6), (2.0, 4, 1, -0.5, (4, 12), 7)],
        [(1.0, 20, 6, -3.0, (15, 12), 8), (None, 20, 6, -3.0, (15, 12), 9), (1.0, 6, 2, -5.0, (5, 12), 10)],
    ]
    data, run = new_run_dir(spark, "test_frost_data"), new_run_dir(spark, "test_frost_run")
    for records in launches:
        rows = spark.createDataFrame([frost_message(*r) for r in records], TOPIC_FRAME_SCHEMA)
        rows.write.mode("append").parquet(table_path(data, "topic_messages"))
        sent = streams.stream_frost_warnings(spark, data, run)
    assert sorted((r.latitude, r.day.day, r.published_at.hour, r.temperature_2m) for r in sent.collect()) == [
        (1.0, 5, 8, -9.0), (1.0, 6, 12, -1.0), (1.0, 20, 12, -3.0), (2.0, 4, 12, -0.5)
    ]
    held = spark.read.format("statestore").option("stateVarName", "warned").load(f"{run}/checkpoint")
    assert [r.day.day for r in held.select("key.day").collect()] == [20]
