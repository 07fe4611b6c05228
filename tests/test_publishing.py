"""Publishing to topics: offsets, keys and loads that broke off. All fetches and records are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meteolake.feeds import HOURLY
from meteolake.functions.columns import json_number
from meteolake.operators import messages
from meteolake.plans import ingest, topics
from meteolake.session import new_run_dir, read_table
from meteolake.sources.topics import append_to_folder, read_topic_frame, with_offsets


def test_offsets_have_no_gaps_at_any_number_of_tasks(spark):
    records = spark.range(1000).select(F.lit("t").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"), "id")
    for tasks in (1, 7, 40):
        placed = with_offsets(records.repartition(tasks).sortWithinPartitions("topic", "partition"))
        for p in range(3):
            offsets = sorted(r.offset for r in placed.where(F.col("partition") == p).collect())
            assert offsets == list(range(len(offsets))) and offsets


def test_a_load_published_again_replaces_its_records(spark):
    path = new_run_dir(spark, "test_loads")
    loads = {
        name: spark.range(n).select(F.lit("t").alias("topic"), F.concat(F.lit(name), F.col("id")).cast("binary").alias("value"))
        for name, n in (("a", 50), ("b", 30))
    }
    for name in ("a", "b", "b"):
        append_to_folder(spark, loads[name], path, 2, name)
    frame = read_topic_frame(spark, path)
    assert frame.count() == 80 == frame.select("partition", "offset").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rekeyed_topics_keep_each_place_in_order(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    moved = topics.rekey_topics(spark, path, 5).persist()
    source = read_table(spark, path, "topic_messages")
    assert moved.count() == source.count()
    known = moved.where(F.col("latitude").isNotNull())
    assert known.groupBy("topic", "latitude", "longitude").agg(F.count_distinct("new_partition").alias("n")).where("n > 1").isEmpty()
    order = Window.partitionBy("topic", "new_partition").orderBy("timestamp", "source_partition", "source_offset")
    stamps = source.select("topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp").distinct()
    expected = moved.join(stamps, ["topic", "source_partition", "source_offset"]).withColumn("want", F.row_number().over(order) - 1)
    repeated = Window.partitionBy("topic", "source_partition", "source_offset")
    single = expected.withColumn("copies", F.count(F.lit(1)).over(repeated)).where("copies = 1")
    assert single.where("want != new_offset").isEmpty() and not single.isEmpty()
    decoded = messages.decode(source, HOURLY).select(json_number(F.col("_msg")["latitude"]).alias("a"), json_number(F.col("_msg")["longitude"]).alias("b"))
    assert known.count() == decoded.where("a is not null and b is not null").count()


def _fetches(spark, ids):
    body = json.dumps({"latitude": 1.5, "longitude": 2.5, "hourly": {"time": ["2026-03-01T00:00", "2026-03-01T01:00"]}, "daily": {"time": ["2026-03-01"]}})
    rows = [(i, body if i % 2 else None) for i in ids]
    return spark.createDataFrame(rows, "response_id long, body string")


def test_next_run_publishes_what_a_broken_one_saved(spark, monkeypatch):
    root = new_run_dir(spark, "test_unsent")
    saved, progress, topic = f"{root}/responses", f"{root}/progress", f"{root}/topic"
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]

    def save(day, ids):
        ingest.save_fetches(_fetches(spark, ids).withColumn("run_date", F.lit(day)).withColumn("run_id", F.lit("r")), saved)

    save(days[0], [1, 2])
    ingest.publish_unsent(spark, saved, progress, days[0], topic)
    save(days[1], [3])

    def fail(*args):
        raise RuntimeError("broke off after publishing")

    with monkeypatch.context() as broken:
        broken.setattr(ingest, "write_batch_partitions", fail)
        with pytest.raises(Exception, match="broke off"):
            ingest.publish_unsent(spark, saved, progress, days[1], topic)
    save(days[2], [5])
    for _ in range(2):
        ingest.publish_unsent(spark, saved, progress, days[2], topic)
    got = {r.response_id: (r.published_on, r.hourly_records, r.daily_records) for r in ingest.published_fetches(spark, progress).collect()}
    assert got == {1: (days[0], 2, 1), 2: (days[0], 0, 0), 3: (days[2], 2, 1), 5: (days[2], 2, 1)}
    frame = read_topic_frame(spark, topic)
    assert frame.count() == 9 == frame.select("topic", "partition", "offset").distinct().count()
