"""Web captures answered with "304 Not Modified", resolved to what they confirm.

A crawler that asks for a page it already has may get a short answer without
a body. Such a revisit stands for the latest full response of the same page
before it, if the validators (ETag, else Last-Modified) agree. Its headers
update those of the full response, except the ones that describe the body
sent then.

Each page's captures are searched in order of time. So that one page with a
great part of all captures doesn't end up in one task, captures are first
dealt into ranges of page and time; the last full response of each range is
then handed on to the ranges behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.session import shared_root

# Headers that describe the body or the connection of one response; a later answer doesn't change them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-location", "content-range", "content-type",
    "keep-alive", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """``url`` in the form under which captures of one page meet.

    Scheme and host in lower case, no default port, no fragment, no empty
    path, query parameters sorted.
    """
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    origin = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?]*)", 1))
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?]*", "")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")), "&")
    return F.concat(
        origin, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))
    )


def _lower_names(headers: Column) -> Column:
    """Header map with names in lower case; of names that differ in case only, the last in order of name counts."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    later = lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda o: o["key"] == e["key"])
    return F.map_from_entries(F.filter(named, later))


def _validated(own: Column, stored: Column) -> Column:
    """Whether the validators in two header maps agree; a revisit without any is taken at its word."""
    etag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(etag(own) == etag(stored), own["last-modified"] == stored["last-modified"], own["etag"].isNull() & own["last-modified"].isNull())


def merged_headers(stored: Column, own: Column) -> Column:
    """Headers of the full response, updated by those a revisit may change."""
    updates = F.map_filter(own, lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(updates, name))
    return F.map_concat(kept, updates)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """What every not-modified answer stands for.

    ``captures`` has ``capture_id``, ``url``, ``captured_at``, ``status`` and
    ``headers`` (map); full responses are those with status 200. Returns one
    row per capture with status 304: ``capture_id``, ``page`` (canonical URL),
    ``outcome``, ``payload_id`` and ``merged`` headers. Outcomes:
    ``resolved``; ``changed``, if the latest earlier response has other
    validators; ``unseen``, if there is none (also without URL or time). Only
    resolved rows have a payload and headers. Of responses at the same time,
    the largest ``capture_id`` is the latest; a response at the very time of
    the revisit isn't earlier.
    """
    spark = captures.sparkSession
    shared_root(spark)
    known = captures.where(F.col("status").isin(200, 304)).select(
        "capture_id",
        canonical_url(F.col("url")).alias("page"),
        F.col("captured_at").alias("at"),
        (F.col("status") == 200).alias("full"),
        _lower_names(F.col("headers")).alias("own"),
    )
    order = ["at", F.col("full").cast("int"), "capture_id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = known.repartitionByRange(parts, "page", "at", F.col("full").cast("int"), "capture_id")
    # Saved: ranges are drawn from a sample, and every later step must see the same ones.
    ranged = dealt.withColumn("range", F.spark_partition_id()).checkpoint()
    payload = F.when(F.col("full") & F.col("at").isNotNull(), F.struct("capture_id", F.col("own").alias("stored")))

    within = Window.partitionBy("page", "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    near = ranged.withColumn("before", F.last(payload, ignorenulls=True).over(within)).where(~F.col("full"))

    each = ranged.where("page is not null").groupBy("page", "range").agg(F.max_by(payload, F.when(payload.isNotNull(), F.struct(*order))).alias("last"))
    across = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = each.select("page", "range", F.last("last", ignorenulls=True).over(across).alias("handed")).where("handed is not null")

    found = near.join(handed, ["page", "range"], "left").withColumn("found", F.coalesce("before", "handed"))
    usable = F.col("page").isNotNull() & F.col("at").isNotNull() & F.col("found").isNotNull()
    outcome = F.when(~usable, "unseen").when(_validated(F.col("own"), F.col("found.stored")), "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "capture_id",
        "page",
        "outcome",
        F.when(resolved, F.col("found.capture_id")).alias("payload_id"),
        F.when(resolved, merged_headers(F.col("found.stored"), F.col("own"))).alias("merged"),
    )
