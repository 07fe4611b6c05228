"""Column expressions on small hand-built rows, odd ones included."""

import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F

from meteolake.functions import columns as C


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_duration_text(spark):
    cases = {
        0.0: "00:00:00",
        59.99: "00:00:59",
        3600.0: "01:00:00",
        86399.5: "23:59:59",
        90061.0: "25:01:01",
        360000.0: "100:00:00",
        -1.0: "-1:59:59",
        37230.75: "10:20:30",
    }
    rows = one_column(spark, list(cases) + [None, math.nan, math.inf, -math.inf], "double")
    got = {r.v: r.t for r in rows.select("v", C.duration_hms("v").alias("t")).collect() if r.v is not None and not math.isnan(r.v)}
    for seconds, text in cases.items():
        assert got[seconds] == text
    assert got[math.inf] is None and got[-math.inf] is None
    others = rows.where(F.col("v").isNull() | F.isnan("v")).select(C.duration_hms("v").alias("t")).collect()
    assert [r.t for r in others] == [None, None]
    legacy = rows.where(F.col("v").isNull()).select(C.duration_hms("v", "null:null:null").alias("t")).first()
    assert legacy.t == "null:null:null"


def test_minute_timestamp_is_strict_and_zone_free(spark):
    texts = [
        "2024-06-01T13:00",
        "2025-03-30T02:30",
        "2024-05-01T06:07:08",
        "2024-05-01 06:07",
        "2024-02-30T01:00",
        "2024-6-01T13:00",
        "",
        None,
    ]
    got = [r.t for r in one_column(spark, texts, "string").select(C.minute_timestamp("v").alias("t")).collect()]
    assert got[0] == dt.datetime(2024, 6, 1, 13, 0)
    assert got[1] == dt.datetime(2025, 3, 30, 2, 30)
    assert got[2:] == [None] * 6


def test_iso_date(spark):
    got = [r.d for r in one_column(spark, ["2024-06-01", "2025-02-29", "15/04/2026", None], "string").select(C.iso_date("v").alias("d")).collect()]
    assert got == [dt.date(2024, 6, 1), None, None, None]


def test_json_number(spark):
    got = [r.n for r in one_column(spark, ["65", "65.0", "-1.5", "1.0E-5", "n/a", "", "1.5d", "NaN", None], "string").select(C.json_number("v").alias("n")).collect()]
    assert got == [65.0, 65.0, -1.5, 1e-5, None, None, None, None, None]


def test_percent_to_fraction_keeps_bits(spark):
    got = [r.f for r in one_column(spark, [0.0, 35.0, 100.0, 150.0], "double").select(C.percent_to_fraction("v").alias("f")).collect()]
    assert got == [0.0, 0.35, 1.0, 1.5]


def test_natural_id(spark):
    df = spark.createDataFrame([(45.75, 4.85, "2024-06-01T00:00"), (None, -0.6, None)], "lat double, lon double, t string")
    got = [r.i for r in df.select(C.natural_id("hourly", F.col("lat"), F.col("lon"), F.col("t")).alias("i")).collect()]
    assert got[0] == hashlib.md5(b"hourly|45.75000|4.85000|2024-06-01T00:00").hexdigest()
    assert got[1] == hashlib.md5(b"hourly||-0.60000|").hexdigest()


def test_haversine(spark):
    df = spark.createDataFrame([(48.8534, 2.3488, 45.75, 4.85), (10.0, 179.9, 10.0, -179.9), (1.0, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    got = [r.k for r in df.select(C.haversine_km("a", "b", "c", "d").alias("k")).collect()]

    def ref(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(h))

    assert abs(got[0] - ref(48.8534, 2.3488, 45.75, 4.85)) < 1e-9
    assert abs(got[1] - ref(10.0, 179.9, 10.0, -179.9)) < 1e-9 and got[1] < 25
    assert got[2] == 0.0


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2026-04-15 01:30:00 UTC' AS ts")
        assert df.select(C.utc_date("ts").alias("d")).first().d == dt.date(2026, 4, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_to_instant(spark):
    from zoneinfo import ZoneInfo

    rows = [
        ("2025-03-30 02:30:00", "Europe/Paris"),
        ("2025-10-26 02:30:00", "Europe/Paris"),
        ("2026-04-01 12:00:00", "America/New_York"),
        ("2026-04-01 12:00:00", "Asia/Kolkata"),
        ("2026-04-01 12:00:00", "europe/paris"),
        ("2026-04-01 12:00:00", "GMT+2"),
        ("2026-04-01 12:00:00", "Mars/Base"),
        ("2026-04-01 12:00:00", None),
        (None, "Europe/Paris"),
    ]
    df = spark.createDataFrame(rows, "t string, tz string").selectExpr("CAST(t AS timestamp_ntz) AS t", "tz")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [r.u for r in df.select(C.wall_clock_to_instant("t", "tz").alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (t, tz), u in zip(rows, got):
        if t is None or tz not in ("Europe/Paris", "America/New_York", "Asia/Kolkata"):
            assert u is None
            continue
        # fold=0: a skipped time uses the offset before the change, a repeated time the earlier instant.
        local = dt.datetime.fromisoformat(t).replace(tzinfo=ZoneInfo(tz), fold=0)
        want = local.astimezone(dt.timezone.utc)
        assert u.astimezone(dt.timezone.utc) == want
