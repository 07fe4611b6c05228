"""Topic messages: encode unnested records as JSON and curate them back.

Encoding keeps NULL measures as JSON ``null`` and writes a unit only when it
is known. Decoding reads every field as text, so ``65`` and ``"65"`` give
the same double, and a record that cannot be loaded is kept apart with a
reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.feeds import (
    DAILY,
    HOURLY,
    PERCENT_MEASURES,
    FeedSpec,
    message_schema,
)
from meteolake.functions.columns import (
    clock_time,
    day_label,
    duration_hms,
    iso_date,
    json_number,
    json_object,
    minute_timestamp,
    natural_id,
    percent_to_fraction,
    strict_number,
)
from meteolake.operators.envelopes import entry_fields

REJECT_REASONS = ("null_value", "empty_value", "malformed_json", "missing_id")

_JSON_KEEP_NULLS = {"ignoreNullFields": "false"}
_JSON_DROP_NULLS = {"ignoreNullFields": "true"}


def encode_record(feed: FeedSpec, fields: dict[str, Column]) -> Column:
    """UTF-8 JSON of one unnested record, given its ``fields`` by name, as message bytes.

    Core fields are always written (NULL as ``null``); ``<measure>_unit`` keys
    follow only for units the envelope states.
    """
    core = F.to_json(F.struct(*[fields[f].alias(f) for f in feed.record_fields]), _JSON_KEEP_NULLS)
    units = F.to_json(
        F.struct(*[fields["units"][m].alias(f"{m}_unit") for m in feed.unit_measures]),
        _JSON_DROP_NULLS,
    )
    body = F.regexp_replace(core, r"\}$", "")
    tail = F.regexp_replace(units, r"^\{", "")
    text = F.when(units == F.lit("{}"), core).otherwise(F.concat(body, F.lit(","), tail))
    return F.encode(text, "UTF-8")


def to_messages(parsed: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """Both feeds' records of parsed fetches, as keyless messages for their topics.

    Input carries the parsed envelope in ``env``. One pass makes the records
    of both feeds, so each body is parsed once. Output: topic, ``keep``
    columns, pos, slot, id, key (always NULL) and value.
    """
    axes = [F.struct(F.lit(f.topic).alias("topic"), F.col("env")[f.section]["time"].alias("_slots")) for f in (HOURLY, DAILY)]
    entries = (
        parsed.select(*keep, "env", F.inline(F.array(*axes)))
        .select(*keep, "env", "topic", F.posexplode_outer("_slots").alias("pos", "_slot"))
        .where(F.col("pos").isNotNull())
    )
    hourly, daily = entry_fields(HOURLY), entry_fields(DAILY)
    is_hourly = F.col("topic") == HOURLY.topic
    feed = F.when(is_hourly, F.lit(HOURLY.name)).otherwise(F.lit(DAILY.name))
    named = entries.withColumn("id", natural_id(feed, hourly["latitude"], hourly["longitude"], F.col("_slot")))
    ident = {"id": F.col("id")}
    value = F.when(is_hourly, encode_record(HOURLY, hourly | ident)).otherwise(encode_record(DAILY, daily | ident))
    return named.select(
        "topic",
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("_slot").alias("slot"),
        "id",
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
    )


def decode(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Decode message bytes into the feed's text fields plus ``_reason``.

    ``_reason`` is NULL for a loadable record and otherwise one of
    null_value, empty_value, malformed_json or missing_id, checked in that
    order. Unknown keys, units included, are ignored. Input columns are kept.
    """
    value = F.col("value")
    parsed = json_object(value.cast("string"), message_schema(feed).simpleString())
    # A one-element explode pins the parse: filters on decoded fields cannot
    # be pushed below a generator, so each record is parsed exactly once
    # instead of once per pushed-down predicate and again for the output.
    decoded = messages.select("*", F.explode(F.array(parsed)).alias("_msg"))
    m = F.col("_msg")
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty_value"))
        .when(m.isNull(), F.lit("malformed_json"))
        .when(m["id"].isNull(), F.lit("missing_id"))
    )
    return decoded.withColumn("_reason", reason)


def _number(strict: bool):
    return strict_number if strict else json_number


def curated_columns(feed: FeedSpec, strict: bool = False) -> list[Column]:
    """Columns of the feed's curated table, computed from decoded ``_msg`` fields."""
    m = F.col("_msg")
    num = _number(strict)
    meta = [
        num(m["latitude"]).alias("latitude"),
        num(m["longitude"]).alias("longitude"),
        m["timezone"].alias("timezone"),
        m["timezone_abbreviation"].alias("timezone_abbreviation"),
    ]
    if feed.name == HOURLY.name:
        ts = minute_timestamp(m["time"])
        measures = []
        for name in feed.measures:
            value = num(m[name])
            measures.append((percent_to_fraction(value) if name in PERCENT_MEASURES else value).alias(name))
        cols = [m["id"].alias("id"), day_label(ts).alias("time_text"), ts.alias("time_ts"), *meta, *measures]
    else:
        seconds = num(m["sunshine_duration"])
        cols = [
            m["id"].alias("id"),
            m["date"].alias("date_text"),
            iso_date(m["date"]).alias("date_ts"),
            *meta,
            clock_time(minute_timestamp(m["sunrise"])).alias("sunrise_time"),
            clock_time(minute_timestamp(m["sunset"])).alias("sunset_time"),
            seconds.alias("sunshine_duration"),
            duration_hms(seconds).alias("sunshine_duration_time"),
        ]
    return cols


def accepted_rows(decoded: DataFrame, feed: FeedSpec, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Loadable decoded records as rows of the feed's table (plus ``keep`` columns)."""
    return decoded.where(F.col("_reason").isNull()).select(*keep, *curated_columns(feed, strict))


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """Decoded records that cannot be loaded, with reason and payload text."""
    return decoded.where(F.col("_reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        F.col("_reason").alias("reason"),
        F.col("value").cast("string").alias("payload"),
    )


def curate(messages: DataFrame, feed: FeedSpec, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records of one feed as rows of its curated table.

    ``keep`` names input columns (for example offsets or publish time) to
    carry beside the table columns.
    """
    return accepted_rows(decode(messages, feed), feed, strict, keep)


def rejects(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Records of one feed that cannot be loaded, with reason and payload."""
    return rejected_rows(decode(messages, feed))


def recoverable(decoded: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rejected records of one feed, with the table row of those that only lack an id.

    Output: the rejects columns and ``row``, with the record's natural id; it
    is NULL for a record that is unusable or lacks its coordinates or time.
    """
    m = F.col("_msg")
    row = F.struct(*curated_columns(feed))
    ident = natural_id(feed.name, row["latitude"], row["longitude"], m[feed.time_field])
    slot = row["time_ts"] if feed.name == HOURLY.name else row["date_ts"]
    whole = row["latitude"].isNotNull() & row["longitude"].isNotNull() & slot.isNotNull()
    usable = (F.col("_reason") == "missing_id") & whole
    return decoded.where(F.col("_reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        F.col("_reason").alias("reason"),
        F.col("value").cast("string").alias("payload"),
        F.when(usable, row.withField("id", ident)).alias("row"),
    )


def feed_messages(topic_frame: DataFrame, feed: FeedSpec) -> DataFrame:
    """The records of one feed's topic."""
    return topic_frame.where(F.col("topic") == F.lit(feed.topic))


def curate_hourly(topic_frame: DataFrame, strict: bool = False) -> DataFrame:
    """Hourly topic records as rows of the 14-column hourly table."""
    return curate(feed_messages(topic_frame, HOURLY), HOURLY, strict)


def curate_daily(topic_frame: DataFrame, strict: bool = False) -> DataFrame:
    """Daily topic records as rows of the 11-column daily table."""
    return curate(feed_messages(topic_frame, DAILY), DAILY, strict)

