"""Streaming jobs: each runs its query over everything available, then returns
the table it maintains, read back.

Topic streams read the stored topic frame as a file stream from its earliest
file. Every job takes a run folder, which holds its checkpoints and tables:
called again with the same folder, it goes on where it stopped. Without one, a
job starts afresh in a new folder under the shared checkpoint root.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.feeds import DAILY, HOURLY
from meteolake.operators import envelopes, messages
from meteolake.plans.pipeline import MESSAGE_CTE, STAMPED_HOURLY_CTE, curated_daily_rows, curated_hourly_rows
from meteolake.session import new_run_dir, pin_utc, read_or_empty, shared_root, state_store, table_path
from meteolake.sinks import merged
from meteolake.sinks.tables import read_data_columns, with_storage_columns, write_batch_partitions
from meteolake.sources.topics import stream_path, stream_topic_frame
from meteolake.streaming import stateful, warnings
from meteolake.streaming.feeds import AUDIT_SCHEMA, feed_paths, run_feeds, start_feed


# Most topic or response files that one micro-batch takes up, so that a backlog doesn't become one batch.
FILES_PER_BATCH = 64


def _topic_stream(spark: SparkSession, data_dir: str, topics=None, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    return stream_topic_frame(spark, table_path(data_dir, "topic_messages"), topics, max_files)


# One row per launch and feed; ``last_batch`` is the last micro-batch it accounts for.
LEDGER_SCHEMA = "launch int, feed string, accepted long, rejected long, table_rows long, last_batch long"


def _load_id(root: str) -> str:
    """The load that a run folder stands for; the same on every launch."""
    return f"load-{hashlib.sha256(root.encode()).hexdigest()[:12]}"


def run_feed_stream(spark: SparkSession, data_dir: str, feed, root: str | None = None, load_id: str | None = None):
    """Run one feed's stream to the end of its topic; returns the feed's paths."""
    pin_utc(spark)
    root = root or new_run_dir(spark, f"stream_{feed.name}_feed")
    load_id = load_id or _load_id(root)
    paths = feed_paths(root, feed, load_id)
    query = start_feed(spark, _topic_stream(spark, data_dir, (feed.topic,)), feed, paths, load_id)
    query.awaitTermination()
    return paths


def stream_hourly_feed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the hourly topic into the hourly table; returns the table's rows."""
    paths = run_feed_stream(spark, data_dir, HOURLY, run_dir)
    return read_data_columns(spark, paths.table, "hourly")


def stream_daily_feed(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the daily topic into the daily table; returns the table's rows."""
    paths = run_feed_stream(spark, data_dir, DAILY, run_dir)
    return read_data_columns(spark, paths.table, "daily")


def run_both_feeds(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> tuple[str, dict]:
    """Run both feeds' streams concurrently in one session.

    Each feed has its own checkpoint. A feed that fails to start or to run
    does not stop the other; failures are raised together once both have
    ended.
    """
    pin_utc(spark)
    root = run_dir or new_run_dir(spark, "stream_both_feeds")
    load_id = _load_id(root)
    queries, paths, failed = {}, {}, {}
    for feed in (HOURLY, DAILY):
        paths[feed.name] = feed_paths(root, feed, load_id)
        try:
            source = _topic_stream(spark, data_dir, (feed.topic,))
            queries[feed.name] = start_feed(spark, source, feed, paths[feed.name], load_id)
        except Exception as exc:
            failed[feed.name] = f"could not start: {exc}"
    errors = run_feeds(spark, queries)
    failed.update({k: v for k, v in errors.items() if v})
    if failed:
        raise RuntimeError("feed streams failed: " + "; ".join(f"{k}: {v}" for k, v in failed.items()))
    return root, paths


def stream_both_feeds(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rows accepted and rejected per feed after running both streams."""
    root, _ = run_both_feeds(spark, data_dir, run_dir)
    audit = read_or_empty(spark, f"{root}/audit", AUDIT_SCHEMA)
    return audit.groupBy("feed").agg(
        F.sum("rows").cast("long").alias("accepted"), F.sum("rejected").cast("long").alias("rejected")
    )


def launch_feeds(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load what has arrived on both topics since the last launch; returns the ledger of all launches.

    Progress, tables and ledger live in ``run_dir``, by default a folder that
    belongs to ``data_dir``: the next launch finds it again without being told.
    The ledger has a row per launch and feed: rows ``accepted`` into the table,
    records ``rejected`` (kept with payload and reason), and ``table_rows``
    afterwards. What a launch that broke off has loaded counts for the next one.
    """
    root = run_dir or f"{shared_root(spark)}/meteolake/launch_feeds/{_load_id(data_dir)}"
    _, paths = run_both_feeds(spark, data_dir, root)
    ledger = read_or_empty(spark, f"{root}/launches", LEDGER_SCHEMA)
    before = {r["feed"]: r for r in ledger.groupBy("feed").agg(F.max("launch").alias("launch"), F.max("last_batch").alias("last_batch")).collect()}
    handled = {
        r["feed"]: r
        for r in read_or_empty(spark, f"{root}/audit", AUDIT_SCHEMA).groupBy("feed").agg(
            F.collect_list(F.struct("batch_id", "rows", "rejected")).alias("batches")
        ).collect()
    }
    rows = []
    for feed, where in paths.items():
        launch, seen = (before[feed]["launch"], before[feed]["last_batch"]) if feed in before else (0, -1)
        new = [b for b in handled[feed]["batches"] if b["batch_id"] > seen] if feed in handled else []
        stored = read_data_columns(spark, where.table, feed).count()
        last = max([seen, *(b["batch_id"] for b in new)])
        rows.append((launch + 1, feed, sum(b["rows"] for b in new), sum(b["rejected"] for b in new), stored, last))
    write_batch_partitions(spark.createDataFrame(rows, LEDGER_SCHEMA), f"{root}/launches", ("launch",))
    return read_or_empty(spark, f"{root}/launches", LEDGER_SCHEMA).select("launch", "feed", "accepted", "rejected", "table_rows")


def microbatch_audit(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Rows written and status of every micro-batch of both feed streams."""
    root, _ = run_both_feeds(spark, data_dir, run_dir)
    audit = read_or_empty(spark, f"{root}/audit", AUDIT_SCHEMA)
    return audit.select("feed", "batch_id", "rows", "status")


def stream_responses_to_tables(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream saved fetches straight into the hourly and daily tables; returns hourly rows."""
    pin_utc(spark)
    root = run_dir or new_run_dir(spark, "stream_responses_to_tables")
    load_id = _load_id(root)
    path = table_path(data_dir, "forecast_responses")
    schema = spark.read.parquet(path).schema
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(stream_path(spark, path))

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = envelopes.parse_envelope(batch.select("response_id", "body")).persist()
        try:
            hourly = curated_hourly_rows(envelopes.with_natural_id(envelopes.unnest(parsed, HOURLY), HOURLY))
            daily = curated_daily_rows(envelopes.with_natural_id(envelopes.unnest(parsed, DAILY), DAILY))
            write_batch_partitions(with_storage_columns(hourly, "hourly", load_id, batch_id), f"{root}/tables/hourly")
            write_batch_partitions(with_storage_columns(daily, "daily", load_id, batch_id), f"{root}/tables/daily")
        finally:
            parsed.unpersist()

    query = (
        source.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoints/responses/{load_id}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_data_columns(spark, f"{root}/tables/hourly", "hourly")


def stream_windowed_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Records per topic and UTC publish hour, computed on the stream.

    Final windows come from the query's append-mode sink; windows still
    open when the input is exhausted come from the query's state. Records
    count however late their file is taken up.
    """
    pin_utc(spark)
    root = run_dir or new_run_dir(spark, "stream_windowed_counts")
    checkpoint = f"{root}/checkpoint"
    counts = stateful.windowed_counts(_topic_stream(spark, data_dir))
    query = (
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/windows").option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    final = read_or_empty(spark, f"{root}/windows", counts.schema)
    every = final.unionByName(stateful.open_window_counts(spark, checkpoint))
    return every.groupBy("topic", "window_start").agg(F.sum("records").alias("records"))


def _curated_hourly_stream(spark: SparkSession, data_dir: str, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    source = _topic_stream(spark, data_dir, (HOURLY.topic,), max_files)
    return messages.curate(source, HOURLY, keep=("timestamp", "partition", "offset"))


def stream_dedupe_ids(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The hourly stream without producer retries (same id within an hour).

    Which record is the retry depends on publish order, and files may come in
    any other. So a launch takes up all waiting files as one batch, which is
    put in order as a whole.
    """
    pin_utc(spark)
    root = run_dir or new_run_dir(spark, "stream_dedupe_ids")
    kept = stateful.dedupe_ids(_curated_hourly_stream(spark, data_dir, max_files=None))
    query = (
        kept.writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/kept").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_data_columns(spark, f"{root}/kept", "hourly")


def stream_frost_warnings(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Frost warnings sent so far: one per place and day, as the hourly stream first expects frost.

    A launch takes up all waiting files as one batch, so that the first record
    is found in whatever order files come.
    """
    pin_utc(spark)
    root = run_dir or new_run_dir(spark, "stream_frost_warnings")
    sent = warnings.frost_warnings(_curated_hourly_stream(spark, data_dir, max_files=None))
    with state_store(spark, warnings.TIMER_STATE_STORE):
        query = (
            sent.writeStream.outputMode("append").format("parquet")
            .option("path", f"{root}/warnings").option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
    return read_or_empty(spark, f"{root}/warnings", warnings.WARNING)


def stream_running_extremes(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running temperature extremes and record count per place, from the hourly stream."""
    pin_utc(spark)
    root = run_dir or new_run_dir(spark, "stream_running_extremes")
    agg = stateful.running_extremes(_curated_hourly_stream(spark, data_dir))
    query = (
        agg.writeStream.outputMode("update").foreachBatch(stateful.changelog_writer(f"{root}/changes"))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    changes = read_or_empty(spark, f"{root}/changes", agg.schema.add("batch_id", "long"))
    return stateful.newest_by_batch(changes, ["latitude", "longitude"])


def stream_upsert_latest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per place and slot, the most recently published hourly forecast, kept by the stream."""
    pin_utc(spark)
    root = run_dir or new_run_dir(spark, "stream_upsert_latest")
    source = _topic_stream(spark, data_dir, (HOURLY.topic,))
    table = merged.MergedTable(f"{root}/latest", stateful.newest_schema(spark), stateful.SLOT, stateful.STAMP)
    query = (
        source.writeStream.foreachBatch(lambda batch, batch_id: table.merge(stateful.newest_of_batch(batch), batch_id))
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return table.read(spark).drop(*stateful.STAMP)


STREAM_BOTH_FEEDS_SQL = f"""
WITH {MESSAGE_CTE}
SELECT CASE topic WHEN 'weather_hourly' THEN 'hourly' ELSE 'daily' END AS feed,
  count(*) FILTER (WHERE reason IS NULL) AS accepted, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM msg WHERE topic IN ('weather_hourly', 'weather_daily') GROUP BY 1"""

STREAM_FROST_WARNINGS_SQL = f"""
WITH {STAMPED_HOURLY_CTE},
frost AS (SELECT *, CAST(time_ts AS DATE) AS day,
            row_number() OVER (PARTITION BY latitude, longitude, CAST(time_ts AS DATE)
                               ORDER BY "timestamp", "partition", "offset") AS rn
          FROM stamped
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND temperature_2m < 0 AND temperature_2m >= -90
            AND CAST("timestamp" AS DATE) <= CAST(time_ts AS DATE))
SELECT latitude, longitude, day, "timestamp" AS published_at, time_ts, temperature_2m FROM frost WHERE rn = 1"""

STREAM_RUNNING_EXTREMES_SQL = f"""
WITH {STAMPED_HOURLY_CTE}
SELECT latitude, longitude, max(temperature_2m) AS t_max, min(temperature_2m) AS t_min, count(*) AS records
FROM stamped WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"""

STREAM_UPSERT_LATEST_SQL = f"""
WITH {STAMPED_HOURLY_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY latitude, longitude, time_ts
                                   ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM stamped WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time_ts IS NOT NULL)
SELECT latitude, longitude, time_ts, id, temperature_2m, relative_humidity_2m, apparent_temperature,
  precipitation, surface_pressure, cloud_cover, wind_speed_10m, "timestamp" AS published_at
FROM r WHERE rn = 1"""

STREAM_WINDOWED_COUNTS_SQL = """
SELECT topic, date_trunc('hour', "timestamp") AS window_start, count(*) AS records
FROM topic_messages GROUP BY 1, 2"""
