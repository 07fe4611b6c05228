"""Forecast envelopes: parse saved fetch bodies and unnest their parallel lists.

A body holds a time axis per section plus one list per measure, parallel to
it. Unnesting turns a table of bodies into one row per time-axis entry; the
axis alone sets the row count, measure lists that are short, missing or
NULL give NULL, and surplus entries are ignored. Everything here is a
projection or a generator, so no step shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.feeds import DAILY, ENVELOPE_SCHEMA, HOURLY, HOURLY_MEASURES, FeedSpec
from meteolake.functions.columns import json_number, json_object, natural_id

ENVELOPE_STATUSES = ("missing", "malformed", "error", "empty", "ok")


def is_json_object(text) -> Column:
    """True when ``text`` is a well-formed JSON object, NULL when ``text`` is NULL."""
    text = F.col(text) if isinstance(text, str) else text
    # All fields are read as text, so only bad syntax fails, never an unexpected type.
    return F.when(text.isNotNull(), json_object(text, "struct<error: string>").isNotNull())


def parse_envelope(df: DataFrame, body: str = "body", out: str = "env") -> DataFrame:
    """Add ``out``: the parsed body, or NULL when the body is not a JSON object.

    Sections are structs of text lists; a missing or NULL section is NULL.
    Also adds ``<out>_status``: missing, malformed, error, empty or ok.
    """
    text = F.col(body)
    is_object = is_json_object(text)
    parsed = F.from_json(text, ENVELOPE_SCHEMA)
    env = F.when(is_object, parsed)
    # Pinned by a one-element explode so that filters on the parsed body are
    # not pushed below it and the body is parsed once.
    with_env = df.select("*", F.explode(F.array(env)).alias(out))
    e = F.col(out)
    hourly_len = F.coalesce(F.array_size(e["hourly"]["time"]), F.lit(0))
    daily_len = F.coalesce(F.array_size(e["daily"]["time"]), F.lit(0))
    status = (
        F.when(text.isNull(), F.lit("missing"))
        .when(e.isNull(), F.lit("malformed"))
        .when(F.lower(e["error"]) == F.lit("true"), F.lit("error"))
        .when((hourly_len == 0) & (daily_len == 0), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return with_env.withColumn(f"{out}_status", status)


def envelope_summary(df: DataFrame) -> DataFrame:
    """Validate each saved fetch: status, metadata and time-axis lengths."""
    parsed = parse_envelope(df)
    e = F.col("env")
    measures_present = sum(
        (F.when(e["hourly"][m].isNotNull(), F.lit(1)).otherwise(F.lit(0)) for m in HOURLY_MEASURES),
        F.lit(0),
    )
    return parsed.select(
        "response_id",
        F.col("env_status").alias("status"),
        json_number(e["latitude"]).alias("latitude"),
        json_number(e["longitude"]).alias("longitude"),
        e["timezone"].alias("timezone"),
        e["timezone_abbreviation"].alias("timezone_abbreviation"),
        F.coalesce(F.array_size(e["hourly"]["time"]), F.lit(0)).alias("hourly_len"),
        F.coalesce(F.array_size(e["daily"]["time"]), F.lit(0)).alias("daily_len"),
        measures_present.cast("int").alias("measures_present"),
    )


def entry_fields(feed: FeedSpec) -> dict[str, Column]:
    """The values of one entry of the feed's time axis, by name.

    Computed from the parsed envelope ``env``, the position ``pos`` and the
    slot text ``_slot``: the slot under the feed's time field, the four
    metadata values, the feed's measures (numbers as doubles, texts as sent)
    and ``units`` (measure to unit, NULL entries for unknown units).
    """
    e = F.col("env")
    fields = {
        feed.time_field: F.col("_slot"),
        "latitude": json_number(e["latitude"]),
        "longitude": json_number(e["longitude"]),
        "timezone": e["timezone"],
        "timezone_abbreviation": e["timezone_abbreviation"],
    }
    for m in feed.measures:
        element = F.get(e[feed.section][m], F.col("pos"))
        fields[m] = json_number(element) if m in feed.numeric_measures else element
    units_map = e[feed.units_section]
    fields["units"] = F.struct(*[F.try_element_at(units_map, F.lit(m)).alias(m) for m in feed.unit_measures])
    return fields


def unnest(parsed: DataFrame, feed: FeedSpec, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per entry of the feed's time axis, measures aligned by position.

    Input carries the parsed envelope in ``env``. Output: ``keep`` columns,
    ``pos`` (0-based) and the :func:`entry_fields`.
    """
    # The outer form plus a filter on pos keeps one row per axis entry without
    # letting the optimizer infer a non-empty-array filter that would parse
    # the body a second time.
    exploded = parsed.select(
        *keep,
        "env",
        F.posexplode_outer(F.col("env")[feed.section]["time"]).alias("pos", "_slot"),
    ).where(F.col("pos").isNotNull())
    fields = [value.alias(name) for name, value in entry_fields(feed).items()]
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), *fields)


def unnest_hourly(responses: DataFrame) -> DataFrame:
    """Hourly rows of saved fetches (percentages kept as sent)."""
    return unnest(parse_envelope(responses), HOURLY)


def unnest_daily(responses: DataFrame) -> DataFrame:
    """Daily rows of saved fetches: date, sunrise, sunset and sunshine."""
    return unnest(parse_envelope(responses), DAILY)


def with_natural_id(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Add the deterministic ``id`` of each unnested record."""
    return rows.withColumn(
        "id", natural_id(feed.name, F.col("latitude"), F.col("longitude"), F.col(feed.time_field))
    )


def with_random_id(rows: DataFrame) -> DataFrame:
    """Add a random version 4 UUID as ``id`` (a rerun then looks like new data)."""
    return rows.withColumn("id", F.expr("uuid()"))
