import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meteolake.llm import revisits

START = datetime(2026, 1, 1)
SCHEMA = "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, page string"


def test_canonical_urls(spark):
    urls = {
        "HTTP://Example.ORG:80/a?b=2&a=1#part": "http://example.org/a?a=1&b=2",
        "https://example.org:443": "https://example.org/",
        "https://example.org:8443/Path": "https://example.org:8443/Path",
        " http://example.org/?x#y ": "http://example.org/?x",
    }
    frame = spark.createDataFrame(list(urls.items()), "url string, wanted string")
    assert [r for r in frame.withColumn("got", revisits.canonical_url(F.col("url"))).collect() if r.got != r.wanted] == []


def test_latest_earlier_response_is_found(spark):
    """One page has most captures, so that its captures span many ranges."""
    rng = random.Random(8)
    rows = []
    for i in range(900):
        page = rng.choice(["hot"] * 8 + ["a", "b", "c", None])
        at = rng.choice([None] + [START + timedelta(minutes=rng.randrange(300))] * 40)
        headers = rng.choice([None, {}, {"ETag": rng.choice(["x", "W/x", "y"]), "Date": str(i)}, {"Last-Modified": "m", "Content-Length": "0"}])
        rows.append((i, page and f"http://h/{page}", at, rng.choice([200, 304, 304, 500]), headers, "x"))
    got = {r.capture_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == 304}
    seen = set()
    for i, url, at, status, headers, _ in rows:
        if status != 304:
            continue
        earlier = [(r[2], r[0], r[4] or {}) for r in rows if r[3] == 200 and url and at and r[1] == url and r[2] and r[2] < at]
        latest = max(earlier, key=lambda e: e[:2], default=None)
        own, outcome = headers or {}, "unseen"
        if latest:
            stored = latest[2]
            if "ETag" in own and "ETag" in stored:
                agree = own["ETag"].removeprefix("W/") == stored["ETag"].removeprefix("W/")
            elif "Last-Modified" in own:
                agree = "Last-Modified" in stored
            else:
                agree = "ETag" not in own
            outcome = "resolved" if agree else "changed"
        assert got[i].outcome == outcome
        assert got[i].payload_id == (latest[1] if outcome == "resolved" else None)
        seen.add(outcome)
    assert seen == {"unseen", "changed", "resolved"}


def test_headers_are_merged(spark):
    rows = [
        (1, "http://h/", START, 200, {"ETag": "x", "Content-Length": "9", "Date": "old", "Server": "s"}, ""),
        (2, "http://H", START + timedelta(1), 304, {"etag": "x", "content-length": "0", "date": "new", "DATE": "odd"}, ""),
    ]
    row = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.merged == {"etag": "x", "content-length": "9", "date": "new", "server": "s"}
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).collect() == []
