"""The daily load: fetch, save, unnest, encode, publish.

Any scheduler can call :func:`ingest_once` once a day. Responses are saved
before they are published, and publishing follows the saved files as a stream
whose progress is kept. A run that breaks off after saving is made good by the
next one, without new fetches.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.operators import fetches
from meteolake.operators.envelopes import envelope_summary
from meteolake.operators.fetches import with_call_outcome
from meteolake.plans.pipeline import build_messages
from meteolake.session import read_or_empty, saved, setting
from meteolake.sinks.tables import write_batch_partitions
from meteolake.sources.fetch import ANSWER_SCHEMA, Fetcher, Service, call_service, fetch_all, http_fetcher
from meteolake.sources.topics import append_to_folder, publish_to_kafka

# Bytes of requests that a task takes in at once; requests may carry large values for the service.
REQUEST_BYTES = 4 << 20

PUBLISHED = "response_id long, published_on date, hourly_records long, daily_records long, batch_id long"


def ingest_once(
    spark: SparkSession,
    locations: DataFrame,
    responses_path: str,
    endpoint: str,
    fetcher: Fetcher | None = None,
    topic_path: str | None = None,
    kafka_servers: str | None = None,
    run_date: dt.date | None = None,
    topic_partitions: int = 8,
    tasks: int = 8,
    progress_path: str | None = None,
) -> DataFrame:
    """Fetch every active place, save the responses, publish both feeds.

    Responses are appended to ``responses_path`` partitioned by run date and
    run id. All saved responses not yet published are then published, see
    :func:`publish_unsent`; its progress is kept at ``progress_path``, by
    default beside the responses. A failed fetch is saved with its error and
    produces no records; it does not fail the run. Returns the saved responses
    of this run.
    """
    requests = fetches.forecast_requests(locations, endpoint)
    fetched = fetch_all(requests, fetcher or http_fetcher(), tasks=tasks)
    day = run_date or dt.date.today()
    run_id = uuid.uuid4().hex
    answered = fetched.select(
        F.xxhash64("location_id", "url", "requested_at").alias("response_id"),
        "location_id",
        F.lit(day).alias("run_date"),
        "requested_at",
        F.col("url").alias("request_url"),
        "http_status",
        "elapsed_ms",
        "body",
        "error",
        F.lit(run_id).alias("run_id"),
    )
    save_fetches(answered, responses_path)
    if kafka_servers or topic_path:
        progress = progress_path or f"{responses_path.rstrip('/')}_published"
        publish_unsent(spark, responses_path, progress, day, topic_path, kafka_servers, topic_partitions)
    stored = spark.read.parquet(responses_path)
    return stored.where((F.col("run_date") == F.lit(day)) & (F.col("run_id") == F.lit(run_id)))


def save_fetches(fetched: DataFrame, responses_path: str) -> None:
    """Add a run's fetches to the saved ones."""
    fetched.write.mode("append").partitionBy("run_date", "run_id").parquet(responses_path)


def publish_unsent(
    spark: SparkSession,
    responses_path: str,
    progress_path: str,
    run_date: dt.date,
    topic_path: str | None = None,
    kafka_servers: str | None = None,
    topic_partitions: int = 8,
) -> None:
    """Publish the records of every saved fetch that no earlier call has published.

    Records go to Kafka when ``kafka_servers`` is given, otherwise to the
    file-backed topic at ``topic_path``. A call that breaks off is repeated by
    the next one: in a file-backed topic the records replace those already
    written, on Kafka some may appear twice. :func:`published_fetches` tells
    which fetches have been published.
    """

    def publish(fetches: DataFrame, batch_id: int) -> None:
        session = fetches.sparkSession
        records = build_messages(fetches)
        if kafka_servers:
            publish_to_kafka(records, kafka_servers)
        else:
            stream_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
            append_to_folder(session, records, topic_path, topic_partitions, f"{stream_id}-{batch_id}")
        counted = envelope_summary(fetches).select(
            "response_id",
            F.lit(run_date).alias("published_on"),
            F.col("hourly_len").cast("long").alias("hourly_records"),
            F.col("daily_len").cast("long").alias("daily_records"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        write_batch_partitions(counted, f"{progress_path}/published", ("batch_id",))

    unsent = spark.readStream.schema("response_id long, body string").parquet(responses_path)
    query = (
        unsent.writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{progress_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def published_fetches(spark: SparkSession, progress_path: str) -> DataFrame:
    """Per published fetch: the run that published it and its records on both topics."""
    return read_or_empty(spark, f"{progress_path}/published", PUBLISHED).select(
        "response_id", "published_on", "hourly_records", "daily_records"
    )


def fetch_until_answered(
    spark: SparkSession,
    requests: DataFrame,
    service: Service,
    answers_path: str,
    calls_per_second: float,
    tasks: int = 8,
    threads: int = 4,
) -> DataFrame:
    """Call an at times overloaded service until it answers or refuses each request for good.

    ``requests`` has a unique ``request_id``, ``max_calls`` and whatever else
    ``service`` needs. All open requests are called once per wave; a wave's
    answers, failed ones included, are saved at ``answers_path`` before the next
    one starts, which happens no sooner than the service has asked for. All
    callers together keep to ``calls_per_second``. A usable forecast ends a
    request, and so does a status from 400 to 499 other than 429.

    Returns per request: request_id, outcome (``ok``, ``refused`` or
    ``gave_up`` after ``max_calls``) and calls.
    """
    todo = saved(requests.where(F.col("max_calls") >= 1))
    call = 0
    while not todo.isEmpty():
        call += 1
        path = f"{answers_path}/call={call}"
        with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(REQUEST_BYTES)):
            call_service(todo, service, call, calls_per_second, tasks, threads).write.parquet(path)
        answers = with_call_outcome(spark.read.schema(ANSWER_SCHEMA).parquet(path))
        unanswered = answers.where(F.col("outcome") == "gave_up").select("request_id")
        todo = saved(todo.where(F.col("max_calls") > call).join(unanswered, "request_id", "left_semi"))
        resume_at = answers.agg(F.max(F.unix_micros("called_at") / 1e6 + F.col("retry_after_s"))).first()[0]
        if resume_at:
            time.sleep(max(0.0, resume_at - time.time()))
    calls = T.StructType([*ANSWER_SCHEMA, T.StructField("call", T.IntegerType())])
    made = with_call_outcome(read_or_empty(spark, answers_path, calls))
    last = made.groupBy("request_id").agg(F.max_by("outcome", "call").alias("outcome"), F.max("call").cast("long").alias("calls"))
    return requests.select("request_id").join(last, "request_id", "left").select(
        "request_id", F.coalesce("outcome", F.lit("gave_up")).alias("outcome"), F.coalesce("calls", F.lit(0)).alias("calls")
    )
