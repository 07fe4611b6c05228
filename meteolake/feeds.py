"""Feed specifications and table schemas.

The hourly and daily feeds are two instances of one declarative spec: the
envelope section they unnest, the name of the time axis in the record, the
measures carried at each position, the topic they travel on and the curated
table they end in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven hourly measures, in the order the service returns them.
HOURLY_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "surface_pressure",
    "cloud_cover",
    "wind_speed_10m",
)

# Hourly variables as named in a forecast request, in request order.
REQUEST_HOURLY_VARS = (
    "temperature_2m,precipitation,relative_humidity_2m,apparent_temperature,"
    "surface_pressure,cloud_cover,wind_speed_10m"
)
# Daily variables as named in a forecast request.
REQUEST_DAILY_VARS = "sunrise,sunset,sunshine_duration"

# Daily entries carried at each position of the daily time axis.
DAILY_MEASURES = ("sunrise", "sunset", "sunshine_duration")

# Measures stored as percentages by the service and as fractions in tables.
PERCENT_MEASURES = ("relative_humidity_2m", "cloud_cover")

METADATA_FIELDS = ("latitude", "longitude", "timezone", "timezone_abbreviation")

HOURLY_TOPIC = "weather_hourly"
DAILY_TOPIC = "weather_daily"


@dataclass(frozen=True)
class FeedSpec:
    """What distinguishes the hourly feed from the daily one."""

    name: str
    section: str
    units_section: str
    time_field: str
    measures: tuple[str, ...]
    numeric_measures: tuple[str, ...]
    unit_measures: tuple[str, ...]
    topic: str

    @property
    def record_fields(self) -> tuple[str, ...]:
        """Fields a message of this feed carries, before units."""
        return ("id", self.time_field, *METADATA_FIELDS, *self.measures)


HOURLY = FeedSpec(
    name="hourly",
    section="hourly",
    units_section="hourly_units",
    time_field="time",
    measures=HOURLY_MEASURES,
    numeric_measures=HOURLY_MEASURES,
    unit_measures=HOURLY_MEASURES,
    topic=HOURLY_TOPIC,
)

DAILY = FeedSpec(
    name="daily",
    section="daily",
    units_section="daily_units",
    time_field="date",
    measures=DAILY_MEASURES,
    numeric_measures=("sunshine_duration",),
    unit_measures=("sunshine_duration",),
    topic=DAILY_TOPIC,
)

FEEDS = {"hourly": HOURLY, "daily": DAILY}


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.ArrayType(T.StringType())) for n in names])


# A forecast body. Every field is optional; measures are read as text and
# typed after unnesting, so one bad element never erases its whole list.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("hourly", _strings(("time", *HOURLY_MEASURES))),
        T.StructField("hourly_units", T.MapType(T.StringType(), T.StringType())),
        T.StructField("daily", _strings(("time", *DAILY_MEASURES))),
        T.StructField("daily_units", T.MapType(T.StringType(), T.StringType())),
    ]
)


def message_schema(feed: FeedSpec) -> T.StructType:
    """All-text schema used to decode a message of ``feed``.

    Text fields accept both ``65`` and ``"65"``; typing happens afterwards.
    """
    return T.StructType([T.StructField(n, T.StringType()) for n in feed.record_fields])


HOURLY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("time_ts", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        *[T.StructField(m, T.DoubleType()) for m in HOURLY_MEASURES],
    ]
)

DAILY_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("date_ts", T.DateType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("timezone_abbreviation", T.StringType()),
        T.StructField("sunrise_time", T.StringType()),
        T.StructField("sunset_time", T.StringType()),
        T.StructField("sunshine_duration", T.DoubleType()),
        T.StructField("sunshine_duration_time", T.StringType()),
    ]
)

TABLE_SCHEMAS = {"hourly": HOURLY_TABLE_SCHEMA, "daily": DAILY_TABLE_SCHEMA}

# Storage-only columns of a curated table: the day partition, the load that
# wrote the row, its micro-batch and the load time.
STORAGE_COLUMNS = ("day", "load_id", "batch_id", "loaded_at")

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Columns of a topic frame, the subset of Kafka source columns we carry.
TOPIC_FRAME_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep exactly the columns of a table's ``schema``, in order and type.

    Extra columns are dropped and missing ones become NULL, the way a
    warehouse insert with an allow-list of columns behaves.
    """
    present = {c.lower() for c in df.columns}
    cols = [
        (F.col(f.name) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)
