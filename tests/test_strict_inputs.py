"""Inputs that lenient parsers would let through. All texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from meteolake.feeds import HOURLY, TOPIC_FRAME_SCHEMA
from meteolake.functions.columns import json_number, known_zone, minute_timestamp
from meteolake.operators.envelopes import parse_envelope
from meteolake.operators.messages import decode
from meteolake.session import new_run_dir
from meteolake.sources.topics import append_to_folder, from_kafka, read_topic_frame

BAD_JSON = ['{"id": "a"} tail', '{"id": "a"}{"id": "b"}', '{"id": "a"},{"id": "b"}', "{'id': 'a'}", '{"id": NaN}', "[]", "", "1", '[{"id": "a"}]', "null"]


@pytest.mark.parametrize("text", BAD_JSON)
def test_text_that_is_no_json_object(spark, text):
    frame = spark.createDataFrame([(text, bytearray(text, "utf-8"))], "body string, value binary")
    assert parse_envelope(frame).first().env_status == "malformed"
    assert decode(frame, HOURLY).first()._reason == ("malformed_json" if text else "empty_value")


def test_text_that_is_a_json_object(spark):
    text = ' {"id": "a", "extra": {"x": [1, 2]}, "temperature_2m": 6.5}\n'
    frame = spark.createDataFrame([(text, bytearray(text, "utf-8"))], "body string, value binary")
    row = decode(frame, HOURLY).first()
    assert (row._reason, row._msg.id, row._msg.temperature_2m) == (None, "a", "6.5")
    assert parse_envelope(frame).first().env_status == "empty"


def test_trailing_newline_is_no_part_of_a_value(spark):
    frame = spark.createDataFrame([("65", "2026-03-05T06:00"), ("65\n", "2026-03-05T06:00\n")], "n string, t string")
    got = frame.select(json_number("n").isNotNull().alias("n"), minute_timestamp("t").isNotNull().alias("t")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]


def test_zone_names(spark):
    good, bad = ["Europe/Paris", "EST5EDT", "NZ-CHAT", "GB-Eire", "GMT0", "UTC"], ["Z", "UT", "UTC+1", "europe/paris", "+02:00", ""]
    frame = spark.createDataFrame([(z,) for z in good + bad], "zone string")
    assert [r[0] for r in frame.select(known_zone("zone")).collect()] == [True] * len(good) + [False] * len(bad)


def test_kafka_columns_become_a_topic_frame(spark):
    kafka = spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert from_kafka(kafka).columns == TOPIC_FRAME_SCHEMA.names


def test_second_load_goes_on_behind_the_first(spark):
    path = new_run_dir(spark, "test_offsets")
    messages = spark.range(200).select(F.lit("weather_hourly").alias("topic"), F.col("id").cast("string").cast("binary").alias("value"))
    for _ in range(2):
        append_to_folder(spark, messages, path, 3)
    frame = read_topic_frame(spark, path)
    assert frame.select("topic", "partition", "offset").distinct().count() == frame.count() == 400
