"""Fetching from a service that limits its callers; the stand-ins are made up for the tests."""

import resource
import time

from pyspark.sql import functions as F

from meteolake.plans.ingest import fetch_until_answered
from meteolake.session import new_run_dir
from meteolake.sources.fetch import ANSWER_SCHEMA, call_service, retry_after

GOOD = '{"hourly": {"time": ["2026-03-01T00:00"]}}'


def test_calls_until_answered_refused_or_given_up(spark):
    """Answers by request: busy then good, refused, never good, an error, and no call allowed."""

    def service(request, number):
        kind = request["request_id"] % 5
        if kind == 0:
            return (429, None, "busy", 0.2) if number == 1 else (200, GOOD, None, None)
        if kind == 1:
            return 404, None, "unknown place", None
        if kind == 2:
            return 200, "not a forecast", None, None
        raise OSError("no connection")

    requests = spark.range(50).select(F.col("id").alias("request_id"), F.when(F.col("id") % 5 == 4, 0).otherwise(3).alias("max_calls"))
    path = new_run_dir(spark, "test_answers")
    got = {r.request_id % 5: (r.outcome, r.calls) for r in fetch_until_answered(spark, requests, service, path, 2000.0).collect()}
    assert got == {0: ("ok", 2), 1: ("refused", 1), 2: ("gave_up", 3), 3: ("gave_up", 3), 4: ("gave_up", 0)}
    assert spark.read.schema(ANSWER_SCHEMA).parquet(path).count() == 10 * (2 + 1 + 3 + 3)


def test_all_callers_together_keep_to_the_rate(spark):
    called = call_service(spark.range(60).withColumnRenamed("id", "request_id"), lambda r, n: (200, None, None, None), 1, 40.0, tasks=3, threads=4)
    at = sorted(r.called_at.timestamp() for r in called.collect())
    assert len(at) == 60 and at[-1] - at[0] >= 60 / 40.0 - 3 * 3 / 40.0 - 0.05


def test_a_wait_that_the_service_asks_for_holds_back_the_task(spark):
    def service(request, number):
        return 429, None, None, 0.3

    called = call_service(spark.range(4).withColumnRenamed("id", "request_id"), service, 1, 1000.0, tasks=1, threads=1)
    at = sorted(r.called_at.timestamp() for r in called.collect())
    assert all(b - a >= 0.29 for a, b in zip(at, at[1:]))


def test_tasks_hold_few_requests_and_answers(spark):
    """Made-up requests of 1 MB each, answered in kind by one task, which must not hold them all."""

    def held_mb():
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * resource.getpagesize() / 1e6

    def service(request, number):
        return 503, request["text"] + ".", str(held_mb()), None

    idle = call_service(spark.range(40).withColumnRenamed("id", "request_id"), lambda r, n: (503, None, str(held_mb()), 0.01), 1, 1e6, tasks=4)
    before = max(float(r.error) for r in idle.collect())
    text = F.repeat(F.lit("x"), 1_000_000)
    requests = spark.range(300).select(F.col("id").alias("request_id"), F.lit(1).alias("max_calls"), text.alias("text"))
    path = new_run_dir(spark, "test_held")
    assert fetch_until_answered(spark, requests, service, path, 1e6, tasks=1).where("calls = 1").count() == 300
    answers = spark.read.schema(ANSWER_SCHEMA).parquet(path)
    assert answers.where(F.length("body") == 1_000_001).count() == 300
    assert max(float(r.error) for r in answers.select("error").collect()) - before < 150


def test_retry_after_header():
    assert retry_after("120") == 120.0 and retry_after(None) is None and retry_after("soon") is None
    later = time.strftime("%a, %d %b %Y %H:%M:%S GMT", time.gmtime(time.time() + 60))
    assert 50 < retry_after(later) <= 60
