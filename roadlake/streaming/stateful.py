"""Per-device streaming state kept in pandas (``applyInPandasWithState``).

Both operators need rows in event-time order per device, which only the watermark can
guarantee: rows are buffered until the watermark passes them and then folded in order.
State per device is a small summary plus the rows not yet passed by the watermark, so in
steady streaming it is bounded by the watermark delay times the device's rate. A backfill
should bound micro-batches (``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger``) so a hot
device's buffer stays bounded too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadlake.functions.geo import EARTH_RADIUS_KM

_BUFFER_FIELDS = [
    T.StructField("buf_id", T.ArrayType(T.StringType())),
    T.StructField("buf_ts", T.ArrayType(T.LongType())),
    T.StructField("buf_lat", T.ArrayType(T.DoubleType())),
    T.StructField("buf_lon", T.ArrayType(T.DoubleType())),
]

CUT_STATE = T.StructType([T.StructField("first_arrival", T.LongType()), *_BUFFER_FIELDS])
CUT_OUTPUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType())])

TRIP_STATE = T.StructType([
    T.StructField("trip_start", T.LongType()), T.StructField("last_ts", T.LongType()),
    T.StructField("last_lat", T.DoubleType()), T.StructField("last_lon", T.DoubleType()),
    T.StructField("points", T.LongType()), T.StructField("distance_km", T.DoubleType()),
    *_BUFFER_FIELDS])
TRIP_OUTPUT = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("trip_start", T.TimestampType()),
    T.StructField("trip_end", T.TimestampType()), T.StructField("points", T.LongType()),
    T.StructField("distance_km", T.DoubleType())])


def _to_ts(micros) -> pd.Series:
    return pd.to_datetime(pd.Series(micros, dtype="int64"), unit="us", utc=True)


def _buffer(state: GroupState, offset: int) -> pd.DataFrame:
    if not state.exists:
        return pd.DataFrame({"id": [], "ts": [], "lat": [], "lon": []})
    s = state.get
    return pd.DataFrame({"id": list(s[offset] or []), "ts": list(s[offset + 1] or []),
                         "lat": list(s[offset + 2] or []), "lon": list(s[offset + 3] or [])})


def _incoming(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame({"id": [], "ts": [], "lat": [], "lon": []})
    p = pd.concat(frames, ignore_index=True)
    return pd.DataFrame({"id": p["id"], "ts": p["ts_us"].astype("int64"),
                         "lat": p["lat"], "lon": p["lon"]})


def _buffer_state(buf: pd.DataFrame) -> tuple:
    return (list(buf["id"]), [int(x) for x in buf["ts"]],
            [None if pd.isna(x) else float(x) for x in buf["lat"]],
            [None if pd.isna(x) else float(x) for x in buf["lon"]])


def cut_at_arrival_state(arrived_lat: float, arrived_lon: float, lat_up: bool, lon_up: bool):
    """State function: emit a device's rows once the watermark passes them, strictly before
    its first arrival; the arrival time outlives the buffer (one small entry per device)."""

    def arrived(lat: pd.Series, lon: pd.Series) -> pd.Series:
        a = lat >= arrived_lat if lat_up else lat <= arrived_lat
        b = lon >= arrived_lon if lon_up else lon <= arrived_lon
        return (a & b).fillna(False)

    def fn(key, pdfs, state: GroupState):
        (device,) = key
        buf = pd.concat([_buffer(state, 1), _incoming(pdfs)], ignore_index=True)
        first = state.get[0] if state.exists else None
        hits = buf.loc[arrived(buf["lat"], buf["lon"]), "ts"]
        if len(hits):
            first = int(hits.min()) if first is None else min(first, int(hits.min()))
        if first is not None:
            buf = buf[buf["ts"] < first]
        wm = state.getCurrentWatermarkMs() * 1000
        ready = buf[buf["ts"] <= wm]
        keep = buf[buf["ts"] > wm]
        state.update((first, *_buffer_state(keep)))
        if len(keep):
            state.setTimeoutTimestamp(int(keep["ts"].min()) // 1000 + 1)
        if len(ready):
            yield pd.DataFrame({"id": ready["id"].to_numpy(), "device_id": device,
                                "timestamp": _to_ts(ready["ts"].to_numpy()),
                                "lat": ready["lat"].to_numpy(), "lon": ready["lon"].to_numpy()})

    return fn


def _haversine(lat1, lon1, lat2, lon2, radius=EARTH_RADIUS_KM):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = (np.sin((p2 - p1) / 2) ** 2
         + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2)
    return 2 * radius * np.arcsin(np.sqrt(a))


def trip_sessions_state(gap_micros: int):
    """State function: fold a device's points in (time, id) order once the watermark passes
    them; a trip closes when the next point is more than ``gap`` later or when the watermark
    reaches its last point plus ``gap``. State is the open trip's running summary."""

    def fn(key, pdfs, state: GroupState):
        (device,) = key
        buf = pd.concat([_buffer(state, 6), _incoming(pdfs)], ignore_index=True)
        trip = list(state.get[:6]) if state.exists else [None] * 6
        wm = state.getCurrentWatermarkMs() * 1000
        buf = buf.sort_values(["ts", "id"], na_position="first", kind="stable")
        ready, keep = buf[buf["ts"] <= wm], buf[buf["ts"] > wm]
        closed = []
        start, last, llat, llon, points, dist = trip
        for ts, lat, lon in zip(ready["ts"], ready["lat"], ready["lon"]):
            ts = int(ts)
            if start is not None and ts - last > gap_micros:
                closed.append((start, last, points, dist))
                start = None
            if start is None:
                start, points, dist = ts, 0, 0.0
            else:
                dist += float(_haversine(llat, llon, lat, lon))
            last, llat, llon, points = ts, float(lat), float(lon), points + 1
        if start is not None and last + gap_micros <= wm:
            closed.append((start, last, points, dist))
            start = last = llat = llon = points = dist = None
        state.update((start, last, llat, llon, points, dist, *_buffer_state(keep)))
        waits = [int(keep["ts"].min())] if len(keep) else []
        if start is not None:
            waits.append(last + gap_micros)
        if waits:
            state.setTimeoutTimestamp(max(min(waits) // 1000, wm // 1000 + 1))
        if closed:
            c = np.array(closed, dtype=object)
            yield pd.DataFrame({"device_id": device,
                                "trip_start": _to_ts(c[:, 0].astype("int64")),
                                "trip_end": _to_ts(c[:, 1].astype("int64")),
                                "points": c[:, 2].astype("int64"),
                                "distance_km": c[:, 3].astype("float64")})

    return fn


def apply_state(df: DataFrame, fn, output: T.StructType, state: T.StructType) -> DataFrame:
    """Run a state function per device over ``(device_id, id, timestamp, lat, lon)`` rows.

    Times reach pandas as epoch microseconds, so no session time zone can shift them.
    """
    from pyspark.sql import functions as F

    df = df.select("device_id", "id", "timestamp", "lat", "lon",
                   F.unix_micros("timestamp").alias("ts_us"))
    return df.groupBy("device_id").applyInPandasWithState(
        fn, output, state, "append", GroupStateTimeout.EventTimeTimeout)
