"""Distance jobs against brute-force answers over every pair."""

import math

import pandas as pd

from meteolake.operators import geo, messages
from meteolake.plans import places, reports
from meteolake.session import read_table


def km(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def registry(spark, path):
    locs = read_table(spark, path, "locations").where("latitude IS NOT NULL AND longitude IS NOT NULL")
    return [(r.location_id, r.latitude, r.longitude) for r in locs.collect()]


def nearest_brute(point, regs, limit):
    best = None
    for lid, la, lo in regs:
        d = km(point[0], point[1], la, lo)
        if d <= limit and (best is None or (d, lid) < best):
            best = (d, lid)
    return best


def test_pairs_within_matches_brute_force(spark):
    # Made-up points around the antimeridian, a pole and a dense cluster.
    pts = [(i, la, lo) for i, (la, lo) in enumerate(
        [(0.0, 179.99), (0.0, -179.99), (89.999, 0.0), (89.999, 120.0), (45.0, 5.0), (45.01, 5.01),
         (45.2, 5.0), (-33.0, 151.0), (10.0, 10.0), (10.0, 10.2)]
    )]
    df = spark.createDataFrame(pts, "id long, latitude double, longitude double")
    other = df.selectExpr("id AS oid", "latitude AS olat", "longitude AS olon")
    for radius in (1.0, 25.0, 500.0):
        got = {(r.id, r.oid) for r in geo.pairs_within(df, other, radius, ("latitude", "longitude"), ("olat", "olon")).collect()}
        want = {(a[0], b[0]) for a in pts for b in pts if km(a[1], a[2], b[1], b[2]) <= radius}
        assert got == want


def test_location_clusters_are_components(spark, sf001):
    regs = registry(spark, sf001)
    parent = {lid: lid for lid, _, _ in regs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(regs):
        for b in regs[i + 1:]:
            if km(a[1], a[2], b[1], b[2]) < 25.0:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for lid, _, _ in regs:
        groups.setdefault(find(lid), []).append(lid)
    want = {lid: (min(g), len(g)) for g in groups.values() for lid in g}
    got = {r.location_id: (r.cluster_id, r.cluster_size) for r in places.location_clusters(spark, sf001).collect()}
    assert got == want


def test_match_messages_to_locations(spark, sf001):
    regs = registry(spark, sf001)
    got = {(r.latitude, r.longitude): (r.location_id, r.distance_km) for r in places.match_messages_to_locations(spark, sf001).collect()}
    curated = messages.curate_hourly(read_table(spark, sf001, "topic_messages"))
    pairs = {(r.latitude, r.longitude) for r in curated.select("latitude", "longitude").distinct().collect()
             if r.latitude is not None and r.longitude is not None}
    assert set(got) == pairs
    for p in pairs:
        best = nearest_brute(p, regs, 5.0)
        if best is None:
            assert got[p] == (None, None)
        else:
            assert got[p][0] == best[1] and abs(got[p][1] - best[0]) < 1e-9


def test_forecasts_with_place(spark, sf001):
    regs = registry(spark, sf001)
    names = {r.location_id: r.name for r in read_table(spark, sf001, "locations").collect()}
    latest = reports.latest_forecast_per_slot(spark, sf001).collect()
    want = []
    for r in latest:
        best = nearest_brute((r.latitude, r.longitude), regs, 5.0)
        if best:
            want.append((best[1], names[best[1]].strip(), r.time_ts, r.temperature_2m, r.precipitation))
    got = [tuple(r) for r in places.forecasts_with_place(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_coordinate_snap_drift(spark, sf001):
    got = {r.response_id: r.distance_km for r in places.coordinate_snap_drift(spark, sf001).collect()}
    assert got and all(d >= 0 for d in got.values())
    summary = {r.response_id: r for r in places.envelopes.envelope_summary(read_table(spark, sf001, "forecast_responses")).collect()}
    locs = {lid: (la, lo) for lid, la, lo in registry(spark, sf001)}
    for r in read_table(spark, sf001, "forecast_responses").collect():
        s = summary[r.response_id]
        if s.status == "ok" and s.latitude is not None and s.longitude is not None and r.location_id in locs:
            la, lo = locs[r.location_id]
            assert abs(got[r.response_id] - km(la, lo, s.latitude, s.longitude)) < 1e-9
        else:
            assert r.response_id not in got


def test_cross_location_correlation_against_pandas(spark):
    # Made-up slots: a and b are 11 km apart, c is far away, d is constant and
    # next to a; b misses some slots and has a NULL temperature.
    slots = pd.date_range("2026-04-01", periods=40, freq="h")
    rows = []
    for i, t in enumerate(slots):
        rows.append(("a", 45.0, 5.0, t, float(i % 7)))
        if i % 9:
            rows.append(("b", 45.1, 5.0, t, None if i == 4 else float((i * 3) % 5)))
        rows.append(("c", 10.0, 10.0, t, 1.0 + i))
        rows.append(("d", 45.0, 5.05, t, 2.0))
    df = pd.DataFrame(rows, columns=["id", "latitude", "longitude", "time_ts", "temperature_2m"])
    latest = spark.createDataFrame(df).selectExpr(
        "latitude", "longitude", "CAST(time_ts AS timestamp_ntz) AS time_ts",
        "CASE WHEN isnan(temperature_2m) THEN NULL ELSE temperature_2m END AS temperature_2m",
    )
    got = {(r.lat1, r.lon1, r.lat2, r.lon2): (r.common_slots, r.corr) for r in geo.temperature_correlation(latest).collect()}
    want = {}
    by = {k: g.set_index("time_ts")["temperature_2m"].dropna() for k, g in df.groupby(["latitude", "longitude"])}
    keys = sorted(by)
    for i, p in enumerate(keys):
        for q in keys[i + 1:]:
            if km(p[0], p[1], q[0], q[1]) < 50.0:
                both = pd.concat([by[p], by[q]], axis=1, join="inner")
                if len(both) >= 24:
                    x, y = both.iloc[:, 0], both.iloc[:, 1]
                    c = None if x.var(ddof=0) == 0 or y.var(ddof=0) == 0 else x.corr(y)
                    want[(*p, *q)] = (len(both), c)
    assert got.keys() == want.keys() and len(want) == 3
    for k, (n, c) in want.items():
        assert got[k][0] == n
        assert (c is None and got[k][1] is None) or abs(got[k][1] - c) < 1e-9
