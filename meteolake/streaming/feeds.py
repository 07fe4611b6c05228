"""Structured Streaming of the two feeds into their curated tables.

Each micro-batch is decoded once and persisted, then written twice: loadable
records to the feed's table, the rest to a rejects table with their payload
and reason. Rows are written as partitions keyed by (day, load, batch), so a
batch that is replayed after a crash (written but not yet committed to the
checkpoint) replaces its own rows instead of adding them again. The number
of rows written is observed during the write itself and recorded in an
audit table, so no batch is read twice. Write errors are not swallowed: the
batch is audited as failed and the query stops.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from meteolake.feeds import FeedSpec
from meteolake.operators import messages
from meteolake.sinks.tables import with_storage_columns, write_batch_partitions

AUDIT_SCHEMA = StructType([
    StructField("feed", StringType()),
    StructField("batch_id", LongType()),
    StructField("rows", LongType()),
    StructField("rejected", LongType()),
    StructField("status", StringType()),
    StructField("load_id", StringType()),
])


@dataclass(frozen=True)
class FeedPaths:
    """Where one feed's stream keeps its table, rejects, audit and checkpoint."""

    table: str
    rejects: str
    audit: str
    checkpoint: str


def feed_paths(root: str, feed: FeedSpec, load_id: str) -> FeedPaths:
    """Stable locations under ``root``; the checkpoint is named by ``load_id``."""
    return FeedPaths(
        table=f"{root}/tables/{feed.name}",
        rejects=f"{root}/rejects/{feed.name}",
        audit=f"{root}/audit",
        checkpoint=f"{root}/checkpoints/{feed.name}/{load_id}",
    )


def batch_writer(
    spark: SparkSession,
    feed: FeedSpec,
    paths: FeedPaths,
    load_id: str,
    after_write: Callable[[int], None] | None = None,
):
    """The ``foreachBatch`` function writing one micro-batch of ``feed``.

    ``after_write`` is called with the batch id once the table and rejects
    are written and before the audit row, for monitoring.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode(batch, feed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted = messages.accepted_rows(decoded, feed)
            rejected = messages.rejected_rows(decoded)
            written = Observation(f"{feed.name}_rows_{batch_id}")
            refused = Observation(f"{feed.name}_rejects_{batch_id}")
            rows_out = with_storage_columns(accepted, feed.name, load_id, batch_id).observe(
                written, F.count(F.lit(1)).alias("n")
            )
            rejects_out = rejected.select(
                "*", F.lit(load_id).alias("load_id"), F.lit(batch_id).cast("long").alias("batch_id")
            ).observe(refused, F.count(F.lit(1)).alias("n"))
            try:
                write_batch_partitions(rows_out, paths.table)
                write_batch_partitions(rejects_out, paths.rejects, ("load_id", "batch_id"))
                n_rows = written.get.get("n", 0)
                n_rejected = refused.get.get("n", 0)
                if after_write is not None:
                    after_write(batch_id)
                status = "written" if n_rows else "empty"
            except Exception:
                _audit(spark, paths.audit, feed.name, load_id, batch_id, 0, 0, "failed")
                raise
            _audit(spark, paths.audit, feed.name, load_id, batch_id, n_rows, n_rejected, status)
        finally:
            decoded.unpersist()

    return write


def _audit(spark, path, feed, load_id, batch_id, rows, rejected, status) -> None:
    row = spark.createDataFrame(
        [(feed, int(batch_id), int(rows), int(rejected), status, load_id)],
        AUDIT_SCHEMA,
    )
    write_batch_partitions(row, path, ("feed", "load_id", "batch_id"))


def start_feed(
    spark: SparkSession,
    source: DataFrame,
    feed: FeedSpec,
    paths: FeedPaths,
    load_id: str,
    available_now: bool = True,
    processing_time: str | None = None,
    after_write: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the streaming query of one feed over a topic stream."""
    records = messages.feed_messages(source, feed)
    writer = records.writeStream.foreachBatch(batch_writer(spark, feed, paths, load_id, after_write))
    writer = writer.option("checkpointLocation", paths.checkpoint).queryName(f"{feed.name}_{load_id}")
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_feeds(spark: SparkSession, queries: dict[str, StreamingQuery]) -> dict[str, str | None]:
    """Wait for every query; return each feed's error text (None when it finished cleanly)."""
    errors: dict[str, str | None] = {}
    for name, q in queries.items():
        try:
            q.awaitTermination()
            errors[name] = None
        except Exception as exc:
            errors[name] = str(exc)
    return errors
