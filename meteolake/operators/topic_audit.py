"""Audits of the topic frames: offsets, repeats, lateness, keys and units.

Record payloads are parsed once into a Variant so that key names, raw
values and their compact JSON text can be inspected without a fixed schema.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.feeds import DAILY, HOURLY, METADATA_FIELDS
from meteolake.functions.columns import utc_date
from meteolake.operators import messages

KNOWN_KEYS = {
    HOURLY.topic: ("id", "time", *METADATA_FIELDS, *HOURLY.measures, *[f"{m}_unit" for m in HOURLY.measures]),
    DAILY.topic: ("id", "date", *METADATA_FIELDS, *DAILY.measures, "sunshine_duration_unit"),
}


def partition_summary(frame: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, gaps, time span and NULL values.

    The distinct-offset count is planned by Spark as a two-step aggregate
    keyed first by (topic, partition, offset), so a hot partition is spread
    over many tasks.
    """
    agg = frame.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("_distinct"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("null_values"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("_distinct")
    return agg.select(
        "topic", "partition", "records", "min_offset", "max_offset",
        missing.alias("missing_offsets"), "first_ts", "last_ts", "null_values",
    )


def duplicate_payloads(frame: DataFrame) -> DataFrame:
    """Payloads published two or more times per topic, compared byte for byte.

    Rows are grouped by two independent digests of the bytes (md5 and
    SHA-256), so only 48 bytes per record cross the shuffle.
    """
    v = F.col("value")
    rows = frame.where(v.isNotNull() & (F.length(v) > 0)).select(
        "topic", F.md5(v).alias("value_md5"), F.sha2(v, 256).alias("_sha"), "timestamp"
    )
    agg = rows.groupBy("topic", "value_md5", "_sha").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    return agg.where(F.col("copies") >= 2).drop("_sha")


def late_hourly_records(frame: DataFrame) -> DataFrame:
    """Hourly records published on a UTC day after their slot's date."""
    curated = messages.curate(
        messages.feed_messages(frame, HOURLY), HOURLY, keep=("partition", "offset", "timestamp")
    )
    lateness = F.datediff(utc_date(F.col("timestamp")), F.to_date("time_ts")).cast("int")
    rows = curated.where(F.col("time_ts").isNotNull()).select(
        "partition", "offset", "time_ts", F.col("timestamp").alias("published_at"), lateness.alias("lateness_days")
    )
    return rows.where(F.col("lateness_days") >= 1)


def record_entries(frame: DataFrame) -> DataFrame:
    """One row per top-level key of every record that is a JSON object.

    Columns: topic, key_name, entry (the value as a Variant).
    """
    parsed = frame.select("topic", F.try_parse_json(F.col("value").cast("string")).alias("_v"))
    as_map = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    exploded = parsed.select("topic", F.explode(as_map).alias("key_name", "entry"))
    return exploded


def unknown_keys(frame: DataFrame) -> DataFrame:
    """Keys the feed schemas do not know, per topic, with the longest value text."""
    entries = record_entries(frame)
    known = F.create_map(
        *[x for topic, keys in KNOWN_KEYS.items() for x in (F.lit(topic), F.array(*[F.lit(k) for k in keys]))]
    )
    is_known = F.coalesce(F.array_contains(known[F.col("topic")], F.col("key_name")), F.lit(False))
    rows = entries.where(F.col("topic").isin(*KNOWN_KEYS) & ~is_known)
    return rows.groupBy("topic", "key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(F.length(F.to_json(F.col("entry")))).cast("int").alias("max_chars"),
    )


def unit_inventory(frame: DataFrame) -> DataFrame:
    """Records stating each unit, per topic and measure (escaped and raw text are equal)."""
    entries = record_entries(frame)
    pairs = [(HOURLY.topic, m) for m in HOURLY.unit_measures] + [(DAILY.topic, m) for m in DAILY.unit_measures]
    lookup = F.create_map(
        *[x for topic, m in pairs for x in (F.concat(F.lit(topic), F.lit("\u0000"), F.lit(f"{m}_unit")), F.lit(m))]
    )
    measure = lookup[F.concat(F.col("topic"), F.lit("\u0000"), F.col("key_name"))]
    unit = F.when(~F.is_variant_null(F.col("entry")), F.variant_get(F.col("entry"), "$", "string"))
    rows = entries.select("topic", measure.alias("measure"), unit.alias("unit")).where(F.col("measure").isNotNull())
    return rows.groupBy("topic", "measure", "unit").agg(F.count(F.lit(1)).alias("records"))


def misra_gries(batches, key_cols, capacity: int):
    """Frequent-item summary of one partition (Misra-Gries, batched).

    Each Arrow batch is counted exactly, merged into the running summary,
    and the summary is cut back to ``capacity`` counters by subtracting the
    (capacity+1)-th largest count. Counts are underestimated by at most
    rows/(capacity+1); memory stays at ``capacity`` counters plus one batch.
    Emits the counters and, on a row whose ``is_total`` is true, the number
    of rows seen.
    """
    summary: pd.Series | None = None
    total = 0
    for pdf in batches:
        total += len(pdf)
        counts = pdf.groupby(list(key_cols), dropna=False).size()
        summary = counts if summary is None else summary.add(counts, fill_value=0)
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary - cut
            summary = summary[summary > 0]
    out = []
    if summary is not None and len(summary):
        frame = summary.rename("count").reset_index()
        frame["is_total"] = False
        out.append(frame)
    totals = {k: pd.Series([float("nan")], dtype="float64") for k in key_cols}
    totals.update({"count": [total], "is_total": [True]})
    out.append(pd.DataFrame(totals))
    result = pd.concat(out, ignore_index=True) if len(out) > 1 else out[0]
    result["count"] = result["count"].astype("int64")
    yield result


def heavy_places(curated: DataFrame, share: float = 0.01, capacity: int = 2000) -> DataFrame:
    """Places holding at least ``share`` of rows, in one pass with bounded memory.

    Each partition keeps a Misra-Gries summary of ``capacity`` counters; the
    summed summaries undercount any place by at most N/(capacity+1). With the
    default capacity that is under 0.05% of N, so reporting places whose
    estimate reaches (share - 0.05%)·N finds every place at ``share`` and
    none below 90% of it. Only the summaries are shuffled.
    """
    keys = ("latitude", "longitude")
    rows = non_null_places(curated)
    schema = T.StructType(
        [
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("count", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )
    summaries = rows.select(*keys).mapInPandas(lambda it: misra_gries(it, keys, capacity), schema)
    totals = summaries.groupBy("is_total", *keys).agg(F.sum("count").alias("records_est"))
    n = totals.where("is_total").select(F.sum("records_est"))
    slack = 1.0 / (capacity + 1)
    cutoff = n.scalar() * F.lit(share - slack)
    found = totals.where(~F.col("is_total") & (F.col("records_est") >= cutoff))
    return found.select(*keys, F.col("records_est").cast("long").alias("records_est"))


def non_null_places(df: DataFrame) -> DataFrame:
    return df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
