"""Frost warnings from the live hourly feed.

Each place and day has its own state: whether growers have been warned. A
timer set to the end of the day releases it once publish time has passed that
day, so memory holds only days to come. Warnings leave the stream in the batch
that first expects frost and are written exactly once, also over restarts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Keyed state with timers needs this state store.
TIMER_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Lower temperatures in °C are faults of the forecast.
COLDEST = -90.0
KEY = ("latitude", "longitude", "day")
WARNING = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("day", T.DateType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("time_ts", T.TimestampNTZType()),
    T.StructField("temperature_2m", T.DoubleType()),
])


class WarnOnce(StatefulProcessor):
    """Gives out the first frost record of a place and day, then nothing until the day is over."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.warned = handle.getValueState("warned", "at timestamp")

    def handleInputRows(self, key: tuple, rows: Iterable[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        order = ["published_at", "partition", "offset"]
        first = pd.concat([batch.nsmallest(1, order) if len(batch) > 1 else batch for batch in rows]).sort_values(order).head(1)
        if not self.warned.exists():
            self.warned.update((first["published_at"].iloc[0].to_pydatetime(),))
            day_end = pd.Timestamp(key[2]) + pd.Timedelta(days=1)
            self.handle.registerTimer(int(day_end.timestamp() * 1000))
            yield first[list(WARNING.names)]

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.warned.clear()
        yield pd.DataFrame(columns=WARNING.names)

    def close(self) -> None:
        pass


def frost_records(curated: DataFrame) -> DataFrame:
    """Hourly records that announce frost for the day of publication or a later one.

    ``curated`` has the table's columns and timestamp, partition and offset.
    """
    day = F.to_date("time_ts")
    frost = (F.col("temperature_2m") < 0) & (F.col("temperature_2m") >= COLDEST)
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return curated.where(placed & frost & (F.to_date("timestamp") <= day)).select(
        "latitude", "longitude", day.alias("day"),
        # A value of its own: records behind the watermark count like any other.
        F.timestamp_micros(F.unix_micros("timestamp")).alias("published_at"),
        "time_ts", "temperature_2m", "partition", "offset",
    )


def frost_warnings(curated: DataFrame, lateness: str = "1 day") -> DataFrame:
    """One warning per place and day, from the first record that announces frost.

    Records of one batch are put in order of publication. What a later batch
    brings doesn't change a warning, whatever its publish time. A day is
    forgotten when publish time has passed its end by ``lateness``.
    """
    frost = frost_records(curated.withWatermark("timestamp", lateness))
    return frost.groupBy(*KEY).transformWithStateInPandas(
        statefulProcessor=WarnOnce(), outputStructType=WARNING, outputMode="Append", timeMode="EventTime"
    )
