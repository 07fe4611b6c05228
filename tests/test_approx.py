"""Approximate jobs stay within their stated error bounds of brute-force answers."""

import os
import random
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from meteolake.operators import messages
from meteolake.operators.topic_audit import heavy_places, misra_gries
from meteolake.plans import reports, topics
from meteolake.session import read_table


def test_distinct_places_within_ten_percent(spark, sf001):
    est = {r.day: r.places_est for r in reports.approx_distinct_places(spark, sf001).collect()}
    hourly = read_table(spark, sf001, "hourly_forecasts").where(
        "latitude IS NOT NULL AND longitude IS NOT NULL AND time_ts IS NOT NULL"
    )
    exact = {
        r.day: r.n
        for r in hourly.groupBy(F.to_date("time_ts").alias("day"))
        .agg(F.count_distinct("latitude", "longitude").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.10 * n


def test_quantiles_within_rank_bound(spark, sf001):
    got = {(r.latitude, r.longitude): r for r in reports.approx_temperature_quantiles(spark, sf001).collect()}
    latest = reports.latest_forecast_per_slot(spark, sf001).where("temperature_2m IS NOT NULL")
    values = latest.select("latitude", "longitude", "temperature_2m").toPandas()
    for (lat, lon), grp in values.groupby(["latitude", "longitude"]):
        temps = sorted(grp["temperature_2m"])
        n = len(temps)
        row = got[(lat, lon)]
        assert row.n == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, t in enumerate(temps) if t == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_places_bounds(spark, sf001):
    curated = messages.curate_hourly(read_table(spark, sf001, "topic_messages")).where(
        "latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    exact = {(r.latitude, r.longitude): r["count"] for r in curated.groupBy("latitude", "longitude").count().collect()}
    n = sum(exact.values())
    got = {(r.latitude, r.longitude): r.records_est for r in topics.approx_heavy_places(spark, sf001).collect()}
    for place, count in exact.items():
        if count >= 0.01 * n:
            assert place in got
        if count < 0.009 * n:
            assert place not in got
    for place, est in got.items():
        assert abs(est - exact[place]) <= 0.001 * n


def test_heavy_places_with_a_hot_key_and_tiny_capacity(spark):
    # Made-up coordinates: one place holds a third of the rows, many are rare.
    rng = random.Random(5)
    rows = [(1.0, 1.0)] * 3000 + [(float(rng.randint(2, 400)), 0.0) for _ in range(6000)]
    df = spark.createDataFrame(rows, "latitude double, longitude double").repartition(4)
    got = {(r.latitude, r.longitude): r.records_est for r in heavy_places(df, share=0.1, capacity=50).collect()}
    assert set(got) == {(1.0, 1.0)}
    assert abs(got[(1.0, 1.0)] - 3000) <= 9000 / 51


def test_misra_gries_undercounts_by_at_most_n_over_k():
    rng = random.Random(3)
    items = [rng.choice("aaaabbbcdefghijklmnop") for _ in range(5000)]
    batches = [pd.DataFrame({"k": items[i:i + 700]}) for i in range(0, len(items), 700)]
    (out,) = list(misra_gries(iter(batches), ("k",), capacity=5))
    est = dict(zip(out.loc[~out["is_total"], "k"], out.loc[~out["is_total"], "count"]))
    exact = Counter(items)
    assert int(out.loc[out["is_total"], "count"].iloc[0]) == len(items)
    for key, count in exact.items():
        assert 0 <= count - est.get(key, 0) <= len(items) / 6


def test_odd_tables_run(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert reports.approx_distinct_places(spark, odd).count() > 0
    assert topics.approx_heavy_places(spark, odd).count() >= 0
