"""Streaming jobs end equal to the batch answer over the same records."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteolake.feeds import HOURLY, HOURLY_TABLE_SCHEMA, TOPIC_FRAME_SCHEMA
from meteolake.functions.columns import utc_hour_start
from meteolake.operators import messages
from meteolake.plans import pipeline, streams
from meteolake.session import new_run_dir, read_table
from meteolake.sinks.tables import read_data_columns
from meteolake.sources.topics import stream_topic_frame
from meteolake.streaming.feeds import feed_paths, start_feed
from meteolake.streaming.stateful import latest_published


HOURLY_COLUMNS = [f.name for f in HOURLY_TABLE_SCHEMA.fields]


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_feed_equals_batch_curation(spark, sf001):
    paths = streams.run_feed_stream(spark, sf001, HOURLY)
    table = read_data_columns(spark, paths.table, "hourly")
    assert same_rows(table, pipeline.curate_hourly_messages(spark, sf001))
    frame = read_table(spark, sf001, "topic_messages").where(F.col("topic") == HOURLY.topic)
    rejects = spark.read.parquet(paths.rejects)
    assert table.count() + rejects.count() == frame.count()
    assert set(rejects.columns) >= {"topic", "partition", "offset", "reason", "payload"}
    audit = spark.read.parquet(paths.audit).where("feed = 'hourly'")
    assert audit.agg(F.sum("rows")).first()[0] == table.count()
    stored = spark.read.parquet(paths.table)
    assert {"day", "load_id", "batch_id", "loaded_at"} <= set(stored.columns)


def test_daily_feed_equals_batch_curation(spark, sf001):
    assert same_rows(streams.stream_daily_feed(spark, sf001), pipeline.curate_daily_messages(spark, sf001))


def test_both_feeds_account_for_every_record(spark, sf001):
    got = {r.feed: (r.accepted, r.rejected) for r in streams.stream_both_feeds(spark, sf001).collect()}
    frame = read_table(spark, sf001, "topic_messages")
    for feed, topic in (("hourly", "weather_hourly"), ("daily", "weather_daily")):
        total = frame.where(F.col("topic") == topic).count()
        assert sum(got[feed]) == total


def test_empty_batches_write_nothing_and_sink_errors_fail(spark, sf001, tmp_path):
    topic = str(tmp_path / "topic")
    # A made-up topic holding only daily records: the hourly stream sees empty batches.
    spark.createDataFrame(
        [("weather_daily", 0, 0, dt.datetime(2026, 4, 1), 0, None, b'{"id": "x"}')], TOPIC_FRAME_SCHEMA
    ).write.partitionBy("topic").parquet(topic)
    root = new_run_dir(spark, "test_empty")
    paths = feed_paths(root, HOURLY, "load-empty")
    q = start_feed(spark, stream_topic_frame(spark, topic, (HOURLY.topic,)), HOURLY, paths, "load-empty")
    q.awaitTermination()
    audit = spark.read.parquet(paths.audit).collect()
    assert audit and all(r.status == "empty" and r.rows == 0 for r in audit)

    def fail(batch_id):
        raise RuntimeError("made-up sink failure")

    paths2 = feed_paths(new_run_dir(spark, "test_fail"), HOURLY, "load-fail")
    source = stream_topic_frame(spark, table_path(sf001), (HOURLY.topic,))
    q2 = start_feed(spark, source, HOURLY, paths2, "load-fail", after_write=fail)
    with pytest.raises(Exception):
        q2.awaitTermination()
    statuses = [r.status for r in spark.read.parquet(paths2.audit).collect()]
    assert statuses == ["failed"]


def table_path(data_dir):
    return f"{data_dir}/topic_messages.parquet"


def test_windowed_counts_equal_batch(spark, sf001):
    got = streams.stream_windowed_counts(spark, sf001)
    frame = read_table(spark, sf001, "topic_messages")
    want = frame.groupBy("topic", utc_hour_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("records")
    )
    assert same_rows(got, want)


def test_dedupe_ids_against_brute_force(spark, sf001):
    kept = streams.stream_dedupe_ids(spark, sf001)
    frame = read_table(spark, sf001, "topic_messages")
    curated = messages.curate(
        messages.feed_messages(frame, HOURLY), HOURLY, keep=("timestamp", "partition", "offset")
    ).collect()
    curated.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
    last = {}
    want = []
    for r in curated:
        prev = last.get(r.id)
        if prev is None or r.timestamp - prev > dt.timedelta(hours=1):
            last[r.id] = r.timestamp
            want.append(r)
    cols = [f for f in kept.columns]
    want_df = spark.createDataFrame([tuple(r[c] for c in cols) for r in want], kept.schema)
    assert same_rows(kept, want_df)


def test_running_extremes_equal_batch(spark, sf001):
    got = streams.stream_running_extremes(spark, sf001)
    curated = pipeline.curate_hourly_messages(spark, sf001).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    want = curated.groupBy("latitude", "longitude").agg(
        F.max("temperature_2m").alias("t_max"), F.min("temperature_2m").alias("t_min"), F.count(F.lit(1)).alias("records")
    )
    assert same_rows(got, want)


def test_upsert_latest_equals_batch(spark, sf001):
    got = streams.stream_upsert_latest(spark, sf001)
    frame = read_table(spark, sf001, "topic_messages")
    curated = messages.curate(messages.feed_messages(frame, HOURLY), HOURLY, keep=("timestamp", "partition", "offset"))
    want = latest_published(curated).drop("_ts", "_p", "_o")
    assert same_rows(got, want)


def test_responses_stream_equals_direct_load(spark, sf001):
    assert same_rows(streams.stream_responses_to_tables(spark, sf001), pipeline.load_responses_direct(spark, sf001))


def test_dedupe_state_across_micro_batches(spark, sf001, tmp_path):
    from meteolake.sources.topics import publish_to_folder
    from meteolake.streaming.stateful import dedupe_ids

    topic = str(tmp_path / "topic")
    frame = read_table(spark, sf001, "topic_messages").where(F.col("topic") == HOURLY.topic)
    # Publish in time order, one append per range, as a topic receives records.
    lo, hi = frame.select(F.min("timestamp"), F.max("timestamp")).first()
    step = (hi - lo) / 5
    for i in range(5):
        start, end = lo + step * i, lo + step * (i + 1)
        part = frame.where((F.col("timestamp") >= F.lit(start)) & (
            (F.col("timestamp") < F.lit(end)) if i < 4 else F.lit(True)))
        publish_to_folder(part.coalesce(1), topic)
    source = stream_topic_frame(spark, topic, (HOURLY.topic,), max_files_per_trigger=1)
    curated = messages.curate(source, HOURLY, keep=("timestamp", "partition", "offset"))
    out = str(tmp_path / "kept")
    q = (
        dedupe_ids(curated).writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    assert len(q.recentProgress) >= 5
    kept = spark.read.parquet(out).select(*HOURLY_COLUMNS)
    rows = messages.curate(frame, HOURLY, keep=("timestamp", "partition", "offset")).collect()
    rows.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
    last, want = {}, []
    for r in rows:
        prev = last.get(r.id)
        if prev is None or r.timestamp - prev > dt.timedelta(hours=1):
            last[r.id] = r.timestamp
            want.append(tuple(r[c] for c in HOURLY_COLUMNS))
    assert same_rows(kept, spark.createDataFrame(want, kept.schema))

