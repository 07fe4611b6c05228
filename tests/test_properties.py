"""Properties over generated inputs, and the shape of key physical plans."""

import datetime as dt
import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from meteolake.feeds import HOURLY
from meteolake.functions import columns as C
from meteolake.operators import envelopes, messages
from meteolake.plans import reports
from meteolake.plans.pipeline import build_messages, curated_hourly_rows

# Below a microsecond in magnitude a negative duration rounds to a whole
# period inside pmod (the specified formula gives "-1:00:00"), so the
# round trip is stated for magnitudes of at least a microsecond.
SECONDS = st.floats(min_value=-1e7, max_value=1e9, allow_nan=False, allow_infinity=False).filter(
    lambda x: x == 0 or abs(x) >= 1e-6
)


@settings(max_examples=10, deadline=None)
@given(st.lists(SECONDS, min_size=1, max_size=300))
def test_duration_text_converts_back_to_whole_seconds(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s double")
    for r in df.select("s", C.duration_hms("s").alias("t")).collect():
        h, m, s = r.t.split(":")
        assert 0 <= int(m) < 60 and 0 <= int(s) < 60 and len(m) == 2 and len(s) == 2
        assert int(h) * 3600 + int(m) * 60 + int(s) == math.floor(r.s)


CELL = st.one_of(
    st.none(),
    st.floats(min_value=-1000, max_value=1000, allow_nan=False).map(lambda x: round(x, 2)),
    st.integers(min_value=-500, max_value=500),
    st.just("n/a"),
)


@st.composite
def bodies(draw):
    n = draw(st.integers(min_value=0, max_value=6))
    times = [draw(st.one_of(st.none(), st.sampled_from(["2026-04-01T00:00", "2026-04-01T01:00", "2026-02-30T00:00"])))
             for _ in range(n)]
    hourly = {"time": times}
    for m in HOURLY.measures:
        kind = draw(st.sampled_from(["list", "short", "long", "null", "missing"]))
        if kind == "missing":
            continue
        if kind == "null":
            hourly[m] = None
            continue
        size = {"list": n, "short": max(0, n - 2), "long": n + 2}[kind]
        hourly[m] = [draw(CELL) for _ in range(size)]
    body = {"latitude": draw(st.sampled_from([45.75, "45.75", None])), "longitude": 4.85, "hourly": hourly}
    return json.dumps(body)


@settings(max_examples=5, deadline=None)
@given(st.lists(bodies(), min_size=1, max_size=40))
def test_rows_follow_the_axis_and_messages_round_trip(spark, docs):
    # Generated bodies, made up for the test: ragged, null and non-number cells.
    resp = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "response_id bigint, body string")
    rows = envelopes.unnest_hourly(resp)
    counts = dict(rows.groupBy("response_id").count().collect())
    for i, d in enumerate(docs):
        assert counts.get(i, 0) == len(json.loads(d)["hourly"]["time"])
    direct = curated_hourly_rows(envelopes.with_natural_id(rows, HOURLY))
    through = messages.curate_hourly(build_messages(resp))
    assert direct.exceptAll(through).count() == 0 and through.exceptAll(direct).count() == 0
    for r in rows.collect():
        body = json.loads(docs[r.response_id])["hourly"]
        for m in HOURLY.measures:
            cells = body.get(m) or []
            raw = cells[r.pos] if r.pos < len(cells) else None
            want = float(raw) if isinstance(raw, (int, float)) and not isinstance(raw, bool) else None
            assert getattr(r, m) == want


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_day_reaches_the_scan(spark, sf001):
    plan = plan_text(reports.report_day_latest(spark, sf001, dt.date(2026, 4, 15)))
    assert "GreaterThanOrEqual(time_ts,2026-04-15T00:00)" in plan and "LessThan(time_ts,2026-04-16T00:00)" in plan
    daily = plan_text(reports.daily_day_report(spark, sf001, dt.date(2026, 4, 15)))
    assert "EqualTo(date_ts,2026-04-15)" in daily


def test_latest_reads_only_needed_columns(spark, sf001):
    plan = plan_text(reports.daily_temperature_stats(spark, sf001))
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "temperature_2m" in schema and "wind_speed_10m" not in schema and "time_text" not in schema
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_curation_has_no_shuffle_or_python(spark, sf001):
    plan = plan_text(reports.read_table(spark, sf001, "topic_messages").transform(messages.curate_hourly))
    assert "Exchange" not in plan and "Python" not in plan and "PushedFilters: [IsNotNull(topic), EqualTo(topic,weather_hourly)]" in plan
