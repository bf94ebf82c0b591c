"""Tracks of units that share a device id, against comparing every reading with every other."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlake.functions.geo import EARTH_RADIUS_KM
from roadlake.functions.location import with_lat_lon
from roadlake.operators.nearby import meets
from roadlake.operators.shared_devices import untangle_shared_devices
from roadlake.plans import analytics
from roadlake.sources.tables import read_table

START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def brute_force(rows):
    """Rows of id, device, microseconds, lat, lon, each with the least id of its track."""
    devices, out = {}, []
    for row in rows:
        devices.setdefault(row[1], []).append(row)
    for of_device in devices.values():
        ids = np.array([r[0] for r in of_device], object)
        t = np.array([r[2] for r in of_device])
        lat, lon = np.radians([r[3] for r in of_device]), np.radians([r[4] for r in of_device])
        track = np.full(len(ids), -1)
        for first in range(len(ids)):
            if track[first] >= 0:
                continue
            track[first], todo = first, [first]
            while todo:
                i = todo.pop()
                a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
                close = (np.abs(t - t[i]) <= 15_000_000) & (2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(a)) <= 5)
                new = np.flatnonzero((close | (ids == ids[i])) & (track < 0))
                track[new] = first
                todo += new.tolist()
        names = {k: min(ids[track == k]) for k in set(track.tolist())}
        out += [(*r, names[k]) for r, k in zip(of_device, track.tolist())]
    return sorted(out)


def untangled(df):
    assert df.columns == ["id", "device_id", "timestamp", "lat", "lon", "track_id"]
    return sorted(map(tuple, df.withColumn("timestamp", F.unix_micros("timestamp")).collect()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tracks_equal_brute_force(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = with_lat_lon(read_table(spark, root, "vehicle_readings").distinct()).where(
        "id IS NOT NULL AND device_id IS NOT NULL AND timestamp IS NOT NULL AND lat IS NOT NULL")
    rows = [tuple(r) for r in rows.select("id", "device_id", F.unix_micros("timestamp"), "lat", "lon").collect()]
    assert untangled(analytics.untangle_shared_devices(spark, root)) == brute_force(rows)


def test_units_mixed_under_one_id_come_apart(spark):
    """Made-up units: many readings a second, crossing, pausing, and some with a repeated id."""
    pick = random.Random(5)
    rows = []
    for unit in range(12):
        lat, begin = 19 + unit * 0.06, pick.randrange(240)
        for k in range(150):
            lat += pick.choice([0, 0.0004, 0.004])
            at = begin + k * pick.choice([0.2, 0.25]) + (40 if k > 100 and unit % 3 else 0)
            name = "again" if unit in (2, 7) and k == 5 else f"{unit:02}-{k:03}"
            rows.append((name, "shared", START + dt.timedelta(microseconds=int(at * 1e6)), f"[{lat},{72.8 + pick.random() / 50}]"))
    rows += [rows[0], (None, "shared", START, "[19,72]"), ("x", None, START, "[19,72]"), ("x", "shared", None, "[19,72]"),
             ("x", "shared", START, "[19]"), ("alone", "other", START, "[19,72]")]
    df = spark.createDataFrame(rows, "id string, device_id string, timestamp timestamp, location string")
    plain = [tuple(r) for r in with_lat_lon(df.distinct().where("id != 'x'")).where("id IS NOT NULL")
             .select("id", "device_id", F.unix_micros("timestamp"), "lat", "lon").collect()]
    found = untangled(untangle_shared_devices(df))
    assert found == brute_force(plain)
    assert 3 < len({r[-1] for r in found}) < 40
    assert untangle_shared_devices(df.where("id = 'none'")).count() == 0


def test_meets_finds_the_one_close_pair():
    rng = np.random.default_rng(3)
    a, b = rng.random((3000, 4)), rng.random((2000, 4)) + [0, 1.2, 0, 0]
    assert not meets(a, b, 1, 0.1)
    b[77] = a[1234] + [0.5, 0.05, 0, 0]
    assert meets(a, b, 1, 0.1) and meets(b, a, 1, 0.1)
