"""Payload classification and the approximate reports, checked against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadlake import feeds
from roadlake.operators import messages as ops
from roadlake.plans import messages as jobs


def _iso(text):
    try:
        dt.datetime.fromisoformat(text)
        return True
    except (TypeError, ValueError):
        return False


def _wrong_type(field, value):
    if value is None:
        return False
    kind = field.dataType.typeName()
    if kind == "string":
        return False
    if kind == "double":
        return isinstance(value, bool) or not isinstance(value, (int, float))
    if kind == "integer":
        return isinstance(value, bool) or not isinstance(value, int)
    if kind == "timestamp":
        return not (isinstance(value, str) and _iso(value))
    raise AssertionError(kind)


def brute_force_flags(topic, value):
    """(empty, unreadable, mistyped, missing_id, missing_time) by the payload rules."""
    if value is None or len(value) == 0:
        return True, False, False, False, False
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return False, True, False, False, False
    feed = feeds.BY_TOPIC.get(topic)
    bad = feed is not None and any(_wrong_type(f, obj.get(f.name)) for f in feed.schema.fields)
    ts = obj.get("timestamp")
    return (False, False, bad, obj.get("id") is None,
            not (isinstance(ts, str) and _iso(ts)))


def _messages(root):
    return pq.read_table(f"{root}/feed_messages.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quality_report_matches_brute_force(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    expected = defaultdict(lambda: [0] * 6)
    for m in _messages(root):
        row = expected[m["topic"]]
        row[0] += 1
        for i, flag in enumerate(brute_force_flags(m["topic"], m["value"])):
            row[i + 1] += int(flag)
    got = {r["topic"]: [r["messages"], r["empty_values"], r["unreadable"], r["mistyped"],
                        r["missing_id"], r["missing_time"]]
           for r in jobs.payload_quality_report(spark, root).collect()}
    assert got == dict(expected)
    assert any(v[3] for v in got.values()), "the tables hold mistyped payloads"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_matches_brute_force(spark, data_root, scale):
    from roadlake.sources.tables import read_envelopes
    root = f"{data_root}/{scale}"
    expected = set()
    for m in _messages(root):
        empty, unreadable, bad, _, _ = brute_force_flags(m["topic"], m["value"])
        reason = "empty" if empty else "unreadable" if unreadable else "mistyped" if bad else None
        if reason:
            raw = None if m["value"] is None else m["value"].decode("utf-8", errors="replace")
            expected.add((m["topic"], m["partition"], m["offset"], reason, raw))
    got = {tuple(r) for r in ops.quarantine(read_envelopes(spark, root)).collect()}
    assert got == expected


def _parsed_common(root):
    out = []
    for m in _messages(root):
        try:
            obj = json.loads(m["value"].decode("utf-8")) if m["value"] else None
        except ValueError:
            obj = None
        obj = obj if isinstance(obj, dict) else {}
        ts = obj.get("timestamp")
        when = dt.datetime.fromisoformat(ts) if isinstance(ts, str) and _iso(ts) else None
        if when is not None and when.tzinfo is None:
            when = when.replace(tzinfo=dt.timezone.utc)
        out.append((m["topic"], obj.get("device_id"), when))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_devices_within_five_percent(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    exact = defaultdict(set)
    msgs = Counter()
    for topic, device, when in _parsed_common(root):
        if device is not None and when is not None:
            hour = when.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
            exact[(topic, hour)].add(device)
            msgs[(topic, hour)] += 1
    got = jobs.approx_distinct_devices(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r["topic"], r["hour_start"].replace(tzinfo=dt.timezone.utc))
        assert r["messages"] == msgs[key]
        assert abs(r["devices_estimate"] - len(exact[key])) <= 0.05 * len(exact[key])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_devices_bounds(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    counts = Counter(d for _, d, _ in _parsed_common(root) if d is not None)
    total = sum(counts.values())
    got = {r["device_id"]: r["messages_estimate"]
           for r in jobs.approx_top_devices(spark, root).collect()}
    for device, n in counts.items():
        if n >= 0.01 * total:
            assert device in got
        if n < 0.005 * total:
            assert device not in got
    for device, est in got.items():
        assert abs(est - counts[device]) <= 0.05 * counts[device]


def test_approx_camera_quantiles_rank_error(spark, data_root):
    from roadlake.plans import analytics
    root = f"{data_root}/sf0.01"
    speeds = defaultdict(list)
    for r in analytics._sightings(spark, root).collect():
        if r["speed"] is not None:
            speeds[r["camera_id"]].append(r["speed"])
    for r in analytics.approx_camera_speed_quantiles(spark, root).collect():
        values = sorted(speeds[r["camera_id"]])
        n = len(values)
        for q, est in [(0.5, r["p50_estimate"]), (0.9, r["p90_estimate"])]:
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latency_percentiles_rank_error(spark, data_root, scale):
    import math
    from roadlake.sources.tables import read_envelopes
    from roadlake.functions.codec import parse_common
    root = f"{data_root}/{scale}"
    rows = (parse_common(read_envelopes(spark, root), keep=["topic", F.col("timestamp").alias("b")])
            .where("timestamp IS NOT NULL").collect())
    delays = defaultdict(list)
    for r in rows:
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        delays[(r["topic"], hour)].append((r["b"] - r["timestamp"]).total_seconds())
    got = jobs.ingest_latency_percentiles(spark, root).collect()
    assert len(got) == len(delays)
    for r in got:
        values = sorted(delays[(r["topic"], r["hour_start"])])
        n = len(values)
        assert r["messages"] == n
        assert math.isclose(r["max_delay_seconds"], values[-1], abs_tol=1e-6)
        assert r["late"] == sum(1 for d in values if d > 120)
        for q, est in [(0.5, r["p50_delay_seconds"]), (0.95, r["p95_delay_seconds"])]:
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, est, abs_tol=1e-6)]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1
