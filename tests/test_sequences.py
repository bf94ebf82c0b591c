"""Skew-safe ordered operators against plain Python on generated tracks.

All rows here are made up for the tests: one hot device with most rows, exact repeats,
NULL ids, equal times, gaps of exactly five minutes and tiny time buckets, so sessions
cross many buckets, some of them empty.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from roadlake.functions.geo import EARTH_RADIUS_KM
from roadlake.operators import joins
from roadlake.operators.sequences import with_previous

T0 = dt.datetime(2025, 6, 2, 23, 50, tzinfo=dt.timezone.utc)
SCHEMA = ("id string, device_id string, timestamp timestamp, location string, speed double, "
          "direction string, make string, model string, year int, fuelType string")


def _track(seed, n_hot=120, n_cold=25):
    rnd = random.Random(seed)
    rows = []
    for device, n in [("hot", n_hot), ("a", n_cold), ("b", n_cold)]:
        t = T0
        for i in range(n):
            step = rnd.choice([0, 1, 7, 30, 59, 60, 61, 299, 300, 300, 301, 900, 3600])
            t = t + dt.timedelta(seconds=step, microseconds=rnd.choice([0, 0, 1, 999999]))
            rid = None if rnd.random() < 0.08 else f"{device}-{i:04d}"
            loc = rnd.choice([f"[{19 + i * 0.01:.6f}, {72.8 - i * 0.001:.6f}]"] * 6
                             + ["[]", None, "19.1,72.8"])
            rows.append((rid, device, t, loc, float(rnd.randint(3, 90)), "N", "m", "x", 2020, "H"))
    rows += rnd.sample(rows, 10)  # exact repeats, as replayed batches land them
    return rows


def _lat_lon(loc):
    import json
    try:
        v = json.loads(loc)
    except (TypeError, ValueError):
        return None, None
    if isinstance(v, list) and len(v) == 2 and all(isinstance(x, (int, float)) for x in v):
        return float(v[0]), float(v[1])
    return None, None


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(x))


def _sort_key(r):
    return (r[2], (0, "") if r[0] is None else (1, r[0]))


def brute_trips(rows, gap_s=300):
    pts = sorted({r for r in rows if _lat_lon(r[3])[0] is not None}, key=_sort_key)
    out = {}
    by_dev = {}
    for r in pts:
        by_dev.setdefault(r[1], []).append(r)
    for dev, rs in by_dev.items():
        start = prev = None
        for r in rs:
            lat, lon = _lat_lon(r[3])
            if prev is None or (r[2] - prev[2]).total_seconds() > gap_s:
                start = r[2]
                out[(dev, start)] = [start, r[2], 0, 0.0]
            else:
                plat, plon = _lat_lon(prev[3])
                out[(dev, start)][3] += _hav(plat, plon, lat, lon)
            out[(dev, start)][1] = r[2]
            out[(dev, start)][2] += 1
            prev = r
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_previous_row_matches_brute_force(spark, seed):
    rows = sorted(set(_track(seed)), key=_sort_key)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("n", F.monotonically_increasing_id())
    out = with_previous(df, ["device_id"], ["timestamp", "id"], ["timestamp", "id", "speed"],
                        bucket_micros=60_000_000)
    got = {}
    for r in out.collect():
        got[(r["device_id"], r["timestamp"], r["id"], r["speed"], r["location"])] = (
            r["prev_timestamp"], r["prev_id"])
    prev = {}
    for r in rows:
        key = (r[1], r[2].replace(tzinfo=None), r[0], r[4], r[3])
        p = prev.get(r[1])
        expect = (None, None) if p is None else (p[2].replace(tzinfo=None), p[0])
        if len([x for x in rows if (x[1], x[2], x[0]) == (r[1], r[2], r[0])]) == 1:
            assert got[key] == expect, key
        prev[r[1]] = r


@pytest.mark.parametrize("bucket_s", [7, 60, 300, 900])
def test_asof_matches_brute_force(spark, bucket_s):
    rnd = random.Random(9)
    vehicle = [(f"v{i}", rnd.choice(["hot", "hot", "a"]),
                T0 + dt.timedelta(seconds=rnd.randint(0, 3000)), 1.0) for i in range(150)]
    weather = []
    for i in range(80):
        dev = rnd.choice(["hot", "a"])
        t = T0 + dt.timedelta(seconds=rnd.randint(0, 3000))
        weather.append((rnd.choice([None, f"w{i:03d}"]), dev, t, float(i)))
        if rnd.random() < 0.2:  # equal times, other id
            weather.append((f"w{i:03d}z", dev, t, float(i) + 0.5))
    v = spark.createDataFrame(vehicle, "id string, device_id string, timestamp timestamp, speed double")
    w = spark.createDataFrame(weather, "id string, device_id string, timestamp timestamp, temperature double") \
        .select("id", "device_id", "timestamp", "temperature", *[F.lit(None).cast(t).alias(c) for c, t in
                [("humidity", "int"), ("windSpeed", "double"), ("precipitation", "double"),
                 ("airQualityIndex", "double"), ("weatherCondition", "string")]])
    got = {r["id"]: r["weather_id"] if r["weather_time"] else "-" for r in
           joins.asof_weather(v, w, tolerance_micros=300_000_000,
                              bucket_micros=bucket_s * 1_000_000).collect()}
    for vid, dev, t, _ in vehicle:
        cands = [x for x in weather if x[1] == dev and t - dt.timedelta(minutes=5) <= x[2] <= t]
        if not cands:
            assert got[vid] == "-"
            continue
        best = max(cands, key=lambda x: (x[2], (0, "") if x[0] is None else (1, x[0]), x[3]))
        assert got[vid] == best[0], vid
