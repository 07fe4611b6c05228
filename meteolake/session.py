"""Session helpers: table paths, the shared work folder and time zone pinning."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table stored at ``path``, without rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def pin_utc(spark: SparkSession) -> None:
    """Render and truncate instants in UTC.

    Forecast slots are wall-clock values stored as ``timestamp_ntz`` and never
    depend on the session zone; publish and load instants are formatted in
    UTC by every job, so each entry point pins the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder already set
    on the context). Only a local session with neither gets a fresh private
    folder, so that tests can run anywhere; a cluster session without one is
    an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="meteolake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/meteolake/{job}/{uuid.uuid4().hex}"


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written once to a new shared folder and read back.

    Later steps start from the files, so they survive lost executors without
    computing anything again, and Spark knows the size of what it joins.
    """
    path = new_run_dir(rows.sparkSession, "steps")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """What is run inside has the session setting ``name`` at ``value``."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def state_store(spark: SparkSession, provider: str) -> Iterator[None]:
    """Streams started inside keep their state in the store of class ``provider``."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, provider)
    try:
        yield
    finally:
        spark.conf.set(setting, before)
