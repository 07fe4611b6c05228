"""Stateful streaming operators over the topic streams.

State lives in the query's checkpoint, so it survives restarts. Results that
a report needs as a table are written per micro-batch as keyed change logs
(partitioned by batch id, so a replayed batch replaces its own entries), and
the current table is the newest entry per key.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from meteolake.feeds import HOURLY, HOURLY_TABLE_SCHEMA, TOPIC_FRAME_SCHEMA
from meteolake.operators import messages
from meteolake.sinks.tables import write_batch_partitions


def _partial_counts(frames):
    """Records per topic and window of each Arrow batch, with the newest publish time."""
    for pdf in frames:
        grouped = pdf.groupby(["topic", "window_start"])["timestamp"]
        yield grouped.agg(records="size", newest="max").reset_index()


def _closing_counts(length: pd.Timedelta):
    """State function that adds up one topic's windows and gives out those behind the watermark."""

    def count(key, frames, state):
        counts = pd.concat(list(frames)).groupby("window_start")["records"].sum()
        if state.exists:
            starts, records = state.get
            counts = counts.add(pd.Series(list(records), pd.to_datetime(list(starts)), "int64"), fill_value=0).astype("int64")
        final = counts.index + length <= pd.Timestamp(state.getCurrentWatermarkMs(), unit="ms")
        still_open = counts[~final]
        state.update((list(still_open.index.to_pydatetime()), still_open.tolist()))
        if final.any():
            yield pd.DataFrame({"topic": key[0], "window_start": counts.index[final], "records": counts[final].to_numpy()})

    return count


def windowed_counts(source: DataFrame, lateness: str = "10 minutes", size: str = "1 hour") -> DataFrame:
    """Records per topic and publish-time window; a window is emitted once final.

    The watermark trails the newest publish time by ``lateness``. Records
    that come when their window is already final are emitted as a further
    row of that window, so the sum over its rows counts every record. Spark's
    own windowed aggregate would drop them.
    """
    result = "topic string, window_start timestamp, records long"
    stamped = source.select("topic", F.window("timestamp", size)["start"].alias("window_start"), "timestamp")
    partial = stamped.mapInPandas(_partial_counts, f"{result}, newest timestamp")
    return (
        partial.withWatermark("newest", lateness)
        .groupBy("topic")
        .applyInPandasWithState(
            _closing_counts(pd.Timedelta(size)), result, "starts array<timestamp>, records array<long>", "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def open_window_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Counts of windows still open in a stopped query's state.

    Read with Spark's state data source from the query's checkpoint; these
    windows are not final and may still grow when the stream resumes.
    """
    state = spark.read.format("statestore").load(checkpoint)
    held = state.select(
        F.col("key.topic").alias("topic"),
        F.explode(F.arrays_zip("value.groupState.starts", "value.groupState.records")).alias("w"),
    )
    return held.select("topic", F.col("w.starts").alias("window_start"), F.col("w.records").alias("records"))


_DEDUPE_KEEP = pd.Timedelta(hours=1)
# Fixed for good: a checkpoint's state is kept by bucket, so another number would lose track of ids.
DEDUPE_BUCKETS = 64


def _dedupe_bucket(key, frames, state):
    """Apply the keep rule to one hash bucket of ids.

    State holds, for every id of the bucket kept within the last hour of
    event time, its last kept publish time. Records are taken in (timestamp,
    partition, offset) order; a record is dropped when its id was kept at
    most an hour before it. A record older than the remembered one, from a
    file that came late, is no retry of it. Ids seen once in the batch and absent from state
    are kept without a Python loop; entries an hour behind the watermark are
    pruned, so state is bounded by an hour of distinct ids.
    """
    pdf = pd.concat(list(frames), ignore_index=True)
    if state.exists:
        ids, times = state.get
        last = dict(zip(ids, pd.to_datetime(list(times))))
    else:
        last = {}
    pdf = pdf.sort_values(["timestamp", "partition", "offset"], kind="mergesort").reset_index(drop=True)
    stamps = pd.to_datetime(pdf["timestamp"])
    repeated = pdf["id"].duplicated(keep=False) | pdf["id"].isin(last.keys())
    keep = ~repeated
    newest = {}
    for i in pdf.index[repeated]:
        rid, ts = pdf.at[i, "id"], stamps.iat[i]
        before = [kept[rid] for kept in (last, newest) if rid in kept]
        if not any(pd.Timedelta(0) <= ts - prev <= _DEDUPE_KEEP for prev in before):
            keep.iat[i] = True
            newest[rid] = ts
    last.update({rid: max(ts, last.get(rid, ts)) for rid, ts in newest.items()})
    last.update(zip(pdf.loc[~repeated, "id"], stamps[~repeated]))
    watermark_ms = state.getCurrentWatermarkMs()
    if watermark_ms > 0:
        horizon = pd.Timestamp(watermark_ms, unit="ms") - _DEDUPE_KEEP
        last = {k: v for k, v in last.items() if v >= horizon}
    state.update((list(last.keys()), list(pd.DatetimeIndex(list(last.values())).to_pydatetime())))
    kept = pdf[keep.to_numpy()].drop(columns=["_bucket"])
    if len(kept):
        yield kept


def dedupe_ids(curated: DataFrame, lateness: str = "10 minutes", buckets: int = DEDUPE_BUCKETS) -> DataFrame:
    """Drop hourly records whose id was kept within the previous hour of publish time.

    ``curated`` carries the table columns plus timestamp, partition and offset.
    State is keyed by a hash bucket of the id rather than by the id itself,
    so each micro-batch makes one Arrow-batched Python call per bucket
    instead of one per record; within a bucket the rule is applied per id.
    ``buckets`` must stay the same for the life of a checkpoint.
    """
    out_schema = T.StructType(
        list(HOURLY_TABLE_SCHEMA.fields)
        + [
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    cols = [f.name for f in out_schema.fields]
    state_schema = T.StructType(
        [
            T.StructField("ids", T.ArrayType(T.StringType())),
            T.StructField("last_kept", T.ArrayType(T.TimestampType())),
        ]
    )
    bucketed = curated.select(*cols, F.pmod(F.xxhash64("id"), F.lit(buckets)).alias("_bucket"))
    return (
        bucketed.withWatermark("timestamp", lateness)
        .groupBy("_bucket")
        .applyInPandasWithState(_dedupe_bucket, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
    )


def running_extremes(curated: DataFrame) -> DataFrame:
    """Per place: running highest and lowest temperature and record count."""
    rows = curated.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.groupBy("latitude", "longitude").agg(
        F.max("temperature_2m").alias("t_max"),
        F.min("temperature_2m").alias("t_min"),
        F.count(F.lit(1)).alias("records"),
    )


def changelog_writer(path: str):
    """``foreachBatch`` function appending a batch's updated keys to a change log."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), path, ("batch_id",))

    return write


def newest_by_batch(changelog: DataFrame, keys) -> DataFrame:
    """The current table of a change log: each key's entry from its latest batch."""
    payload = F.struct(*[F.col(c) for c in changelog.columns if c not in keys and c != "batch_id"])
    folded = changelog.groupBy(*keys).agg(F.max_by(payload, F.col("batch_id")).alias("_r"))
    return folded.select(*keys, "_r.*")


SLOT = ("latitude", "longitude", "time_ts")
PUBLISH_ORDER = ("timestamp", "partition", "offset")


def latest_published(rows: DataFrame) -> DataFrame:
    """Per slot, the record with the latest publish stamp (timestamp, partition, offset).

    The choice depends only on the stamps, so merging batches in any order
    gives the same table.
    """
    keyed = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("time_ts").isNotNull())
    measures = [f.name for f in HOURLY_TABLE_SCHEMA.fields if f.name not in SLOT and f.name not in ("time_text", "timezone", "timezone_abbreviation")]
    payload = F.struct(*[F.col(c) for c in measures], F.col("timestamp").alias("published_at"))
    stamp = F.struct(*[F.col(c) for c in PUBLISH_ORDER])
    return keyed.groupBy(*SLOT).agg(F.max_by(payload, stamp).alias("_r"), F.max(stamp).alias("_stamp")).select(
        *SLOT, "_r.*", F.col("_stamp.timestamp").alias("_ts"), F.col("_stamp.partition").alias("_p"),
        F.col("_stamp.offset").alias("_o"),
    )


STAMP = ("_ts", "_p", "_o")


def newest_of_batch(batch: DataFrame) -> DataFrame:
    """The newest record of each slot among a batch of topic records."""
    return latest_published(messages.curate(messages.feed_messages(batch, HOURLY), HOURLY, keep=PUBLISH_ORDER))


def newest_schema(spark: SparkSession) -> T.StructType:
    """Columns of ``newest_of_batch``."""
    return newest_of_batch(spark.createDataFrame([], TOPIC_FRAME_SCHEMA)).schema
