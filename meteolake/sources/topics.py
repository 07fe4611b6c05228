"""Topic transport: Kafka when available, otherwise a file-backed topic frame.

A topic frame is a Parquet table with the Kafka source's columns (topic,
partition, offset, timestamp, timestamp_type, key, value), partitioned by
topic on disk. Batch jobs read it with ``spark.read``; streaming jobs read
new files as they arrive, from the earliest file, so nothing published while
a consumer was down is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.feeds import TOPIC_FRAME_SCHEMA
from meteolake.session import read_or_empty, saved
from meteolake.sinks.tables import write_batch_partitions


def stream_path(spark: SparkSession, path: str) -> str:
    """File streams need a folder or a glob; a single stored file becomes a glob that only it matches."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = file.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if found.exists(file) and found.getFileStatus(file).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic_frame(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic frame."""
    return spark.read.parquet(path).select(*TOPIC_FRAME_SCHEMA.names)


def stream_topic_frame(
    spark: SparkSession,
    path: str,
    topics: tuple[str, ...] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a file-backed topic frame, optionally restricted to ``topics``."""
    reader = spark.readStream.schema(TOPIC_FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    frame = reader.parquet(stream_path(spark, path)).select(*TOPIC_FRAME_SCHEMA.names)
    if topics:
        frame = frame.where(F.col("topic").isin(*topics))
    return frame


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: tuple[str, ...],
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream topics from Kafka (needs the Spark Kafka connector on the classpath).

    Defaults start from the earliest offset and fail on lost offsets, so a
    consumer that was down resumes instead of silently skipping records.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return from_kafka(reader.load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Records of the Kafka source with the columns of a topic frame."""
    renamed = records.withColumnRenamed("timestampType", "timestamp_type")
    return renamed.select(*[f.name for f in TOPIC_FRAME_SCHEMA.fields])


def with_offsets(records: DataFrame, ends: DataFrame | None = None) -> DataFrame:
    """Number the records of each topic partition 0, 1, 2 and so on, in as many tasks as there are.

    Where ``ends`` (topic, partition, next) has a topic partition, its numbers
    start at ``next``.

    Offsets follow the order of the tasks and, within one, of its rows. The
    records are saved with their task and position; a task's first offset is
    the number of records that earlier tasks hold of the same topic partition.
    What is joined back has one row per task and topic partition.
    """
    placed = saved(
        records.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row"))
    )
    stream = ["topic", "partition"]
    held = placed.groupBy(*stream, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_held"))
    before = Window.partitionBy(*stream).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_held").over(before), F.lit(0)) - F.col("_first")
    shifts = held.select(*stream, "_task", shift.alias("_shift"))
    if ends is not None:
        start = F.coalesce("next", F.lit(0))
        shifts = shifts.join(ends, stream, "left").select(*stream, "_task", (F.col("_shift") + start).alias("_shift"))
    shifts = saved(shifts)
    numbered = placed.join(shifts, [*stream, "_task"])
    return numbered.withColumn("offset", F.col("_row") + F.col("_shift")).select(*records.columns, "offset")


def as_topic_frame(messages: DataFrame, partitions: int, ends: DataFrame | None = None) -> DataFrame:
    """Give keyless messages (topic, value) a partition, offset and publish time.

    Records are spread over ``partitions`` topic partitions by a hash of the
    payload; see :func:`with_offsets` for their offsets. Other columns are kept.
    """
    spread = messages.drop("key").select(
        "*",
        F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("partition"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"),
    )
    return with_offsets(spread.sortWithinPartitions("topic", "partition"), ends)


def publish_to_folder(frame: DataFrame, path: str, load: str | None = None) -> None:
    """Publish a topic frame to a file-backed topic, one folder per topic.

    With ``load``, publishing again under the same name replaces what it
    published before. A topic takes either named loads or unnamed ones.
    """
    records = frame.select(*TOPIC_FRAME_SCHEMA.names)
    if load is None:
        records.write.mode("append").partitionBy("topic").parquet(path)
    else:
        write_batch_partitions(records.withColumn("load", F.lit(load)), path, ("topic", "load"))


def append_to_folder(
    spark: SparkSession, messages: DataFrame, path: str, partitions: int, load: str | None = None
) -> DataFrame:
    """Publish keyless messages (topic, value) behind what a file-backed topic holds.

    Offsets go on from the highest one stored in each topic partition by other
    loads than ``load``. Returns the published records with all columns of
    ``messages``.
    """
    schema = TOPIC_FRAME_SCHEMA if load is None else T.StructType([*TOPIC_FRAME_SCHEMA, T.StructField("load", T.StringType())])
    stored = read_or_empty(spark, path, schema)
    if load is not None:
        stored = stored.where(F.col("load") != load)
    ends = stored.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
    records = as_topic_frame(messages, partitions, ends)
    publish_to_folder(records, path, load)
    return records


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish keyless messages (topic, value) to Kafka in bulk from the executors."""
    (
        messages.select("topic", F.lit(None).cast("binary").alias("key"), "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )
