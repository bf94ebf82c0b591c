"""Lasting tables: curated feeds merged run after run, and the live board of vehicles, against plain Python."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake import feeds
from roadlake.functions.codec import parse_feed
from roadlake.functions.location import with_lat_lon
from roadlake.operators.messages import parse_traffic
from roadlake.plans import analytics, lake, streams
from roadlake.session import new_run_dir
from roadlake.sources.lake import DatedTable, KeyedTable
from roadlake.sources.tables import read_feed, read_table
from roadlake.sources.transport import ParquetTransport

ROWS = T.StructType().add("id", "string").add("value", "integer").add("date", "date")
LOW = (0,)


def nulls_low(values):
    return tuple(LOW if v is None else (1, v) for v in values)


def messages_of(spark, root, feed, table):
    keep = ["offset", F.col("partition").alias("part")]
    envelopes = read_table(spark, root, table)
    rows = parse_traffic(envelopes, keep) if feed is feeds.TRAFFIC else parse_feed(envelopes, feed, keep=keep)
    return (with_lat_lon(rows) if feed.has_location else rows).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_three_runs_give_the_rows_of_a_plain_merge(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    expected = {}
    for feed in feeds.FEEDS:
        rows = read_feed(spark, root, feed)
        runs = [(r, nulls_low(r[c] for c in feed.columns if c not in ("id", "timestamp")))
                for r in (with_lat_lon(rows) if feed.has_location else rows).collect()]
        for run in (runs, *([(r, (r["offset"], r["part"])) for r in messages_of(spark, root, feed, t)]
                            for t in (feeds.ENVELOPES, feeds.ARRIVALS))):
            best = {}
            for r, ties in run:
                if r["id"] is not None and r["timestamp"] is not None:
                    best[r["id"]] = max(best.get(r["id"], (dt.datetime.min,)), (r["timestamp"], ties, r), key=lambda x: x[:2])
            expected |= {(feed.topic, i): r.asDict() for i, (_, _, r) in best.items()}
    found = lake.maintain_curated_lake(spark, root)
    rows = {(r["topic"], r["id"]): r.asDict() for r in found.collect()}
    assert len(rows) == found.count() and rows.keys() == expected.keys()
    for key, row in rows.items():
        want = expected[key] | {"topic": key[0]}
        assert {c: v for c, v in row.items() if c != "date"} == {c: want.get(c) for c in row if c != "date"}


def test_merges_touch_only_dates_that_change(spark, data_root):
    root, place = f"{data_root}/odd", new_run_dir(spark, "curated-test")
    lake.maintain_curated_lake(spark, root, place)
    table = lake.curated_table(spark, place, feeds.GPS)
    before, version = table.folders(), table.versions.current_version()
    batch = lake.curation.curate_messages(read_table(spark, root, feeds.ARRIVALS), feeds.GPS)
    assert table.merge(batch) == [] and table.versions.current_version() == version  # as in the last run

    row = table.read().orderBy("timestamp", "id").first()
    moved = spark.createDataFrame([(row["id"], row["timestamp"] + dt.timedelta(days=90), row["date"] + dt.timedelta(days=90))],
                                  "id string, timestamp timestamp, date date")
    moved = table.read().where(F.col("id") == row["id"]).drop("timestamp", "date").join(moved, "id")
    earlier = table.read()
    n = earlier.count()
    assert table.merge(moved) == [row["date"], row["date"] + dt.timedelta(days=90)]
    after = table.folders()
    assert {d: f for d, f in after.items() if before.get(d) == f} == {d: f for d, f in before.items() if d != row["date"]}
    assert table.read().count() == n == earlier.count()  # a reader of the earlier version still sees it
    assert "id" in table.read([row["date"]]).columns and table.read([dt.date(1999, 1, 1)]).count() == 0


def test_a_date_whose_rows_all_move_is_gone(spark):
    day = [dt.date(2025, 6, d) for d in (1, 2, 3)]
    table = DatedTable(spark, new_run_dir(spark, "dated"), ROWS)
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([("a", 1, day[0]), ("b", None, day[1])], ROWS))
    assert table.merge(spark.createDataFrame([("a", 1, day[2]), ("b", None, day[1])], ROWS)) == [day[0], day[2]]
    assert sorted(table.folders()) == day[1:]
    assert sorted(map(tuple, table.read().collect())) == [("a", 1, day[2]), ("b", None, day[1])]


def test_a_merge_lists_the_folders_once_and_finds_ids_under_any_date(spark, monkeypatch):
    day = [dt.date(2025, 6, d) for d in (1, 2, 3, 4)]
    table = DatedTable(spark, new_run_dir(spark, "dated"), ROWS)
    listed, folders = [], table.folders
    monkeypatch.setattr(table, "folders", lambda: listed.append(1) or folders())
    assert table.merge(spark.createDataFrame([("a", 1, day[0]), ("b", 2, day[1]), ("c", 3, day[2])], ROWS)) == day[:3]
    assert not listed  # there is nothing to list yet
    # "a" moves to a date that others have, "b" stays and "d" is new
    batch = spark.createDataFrame([("a", 1, day[1]), ("b", 2, day[1]), ("d", None, day[3])], ROWS)
    assert table.merge(batch) == [day[0], day[1], day[3]] and len(listed) == 1
    assert table.merge(batch) == [] and len(listed) == 2
    assert sorted(map(tuple, table.read().collect())) == [("a", 1, day[1]), ("b", 2, day[1]), ("c", 3, day[2]), ("d", None, day[3])]


def test_keyed_table_reads_the_latest_rows_at_any_step(spark):
    schema = T.StructType.fromDDL("device_id string, value int")
    table, expected = KeyedTable(spark, new_run_dir(spark, "keyed"), "device_id", full_every=3), {}
    for step in range(8):
        changes = {f"d{step % 4}": step, "all": None if step % 2 else step}
        table.update(spark.createDataFrame(list(changes.items()), schema), step)
        table.update(spark.createDataFrame([("again", -1)], schema), step)  # a replayed step adds nothing
        expected |= changes
        assert dict(map(tuple, table.read(schema).collect())) == expected
    assert table.whole.current_version() == 2


def board_in_plain_python(spark, root, tables):
    board = {}
    for feed in feeds.FEEDS:
        for r in [r for t in tables for r in messages_of(spark, root, feed, t)]:
            if r["device_id"] is not None and r["timestamp"] is not None:
                order = (r["timestamp"], nulls_low([r["id"]]), r["offset"], r["part"])
                mine = board.setdefault(r["device_id"], {})
                mine[feed.name] = max(mine.get(feed.name, ((dt.datetime.min,), None)), (order, r), key=lambda x: x[0])
    out = {}
    for device, mine in board.items():
        def value(feed, column):
            return mine[feed][1][column] if feed in mine else None
        real = value("emergency", "status") == "Active" and value("emergency", "type") not in (None, "None")
        out[device] = (max(order[0] for order, _ in mine.values()), value("vehicle", "lat"), value("vehicle", "lon"),
                       value("vehicle", "speed"), value("gps", "vehicleType"), value("traffic", "camera_id"),
                       value("weather", "weatherCondition"), value("weather", "airQualityIndex"),
                       value("emergency", "type") if real else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_board_after_a_stop_equals_plain_python_and_one_run(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    expected = board_in_plain_python(spark, root, [feeds.ENVELOPES, feeds.ARRIVALS])
    found = streams.live_vehicle_board(spark, root)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    both = ParquetTransport(root, glob=f"{{{feeds.ENVELOPES},{feeds.ARRIVALS}}}.parquet")
    once = streams.live_vehicle_board(spark, None, streams.Live(both, new_run_dir(spark, "board-once")))
    assert {r[0]: tuple(r)[1:] for r in once.collect()} == expected


def kilometres(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def impact_in_plain_python(reports, readings):
    out = []
    for r in reports:
        near = [v for v in readings if abs(v["timestamp"] - r["timestamp"]) <= dt.timedelta(minutes=15)
                and kilometres((r["lat"], r["lon"]), (v["lat"], v["lon"])) <= 5]
        before = [v["speed"] for v in near if v["timestamp"] < r["timestamp"]]
        after = [v["speed"] for v in near if v["timestamp"] >= r["timestamp"]]
        out.append((r["id"], r["incidentId"], r["device_id"], r["timestamp"], r["type"], len(before),
                    sum(before) / len(before) if before else None, len(after), sum(after) / len(after) if after else None,
                    len({v["device_id"] for v in near})))
    return out


def located(df):
    return [r for r in with_lat_lon(df.distinct()).collect() if r["lat"] is not None and r["timestamp"] is not None]


def assert_impact(df, emergency, vehicle):
    reports = [r for r in located(emergency) if r["status"] == "Active" and r["type"] not in (None, "None")]
    readings = [v for v in located(vehicle) if v["device_id"] is not None and v["speed"] is not None]
    def key(row):
        return [str(x) if not isinstance(x, float) else f"{x:.6f}" for x in row]
    assert sorted(map(key, df.collect())) == sorted(map(key, impact_in_plain_python(reports, readings)))
    return len(reports)


def test_incident_impact_equals_all_pairs(spark, data_root):
    root = f"{data_root}/odd"
    assert assert_impact(analytics.incident_impact(spark, root), read_feed(spark, root, feeds.EMERGENCY),
                         read_feed(spark, root, feeds.VEHICLE)) > 10


def test_incident_impact_at_borders_of_cells_poles_and_date_line(spark):
    start, places = dt.datetime(2025, 6, 2, 0, 0), [(0.0, 180.0), (0.0, -179.97), (89.99, 10.0), (89.98, -170.0), (19.0, 72.87),
                                                    (19.0449, 72.87), (19.0451, 72.87)]
    # Made-up reports and readings around places where cells or degrees end.
    vehicle = [(f"v{i}{j}", f"d{j % 3}", start + dt.timedelta(minutes=m), f"[{a},{b}]", 10.0 * j, None, None, None, None, None)
               for i, (a, b) in enumerate(places) for j, m in enumerate([0, 14.99, 15, 15.01, 30, 45, 60])]
    reports = [("same", None, None, start + dt.timedelta(minutes=m), f"[{a},{b}]", "Fire", "Active", None)
               for a, b in places for m in (15, 30)]
    vehicle = spark.createDataFrame(vehicle + vehicle[:5], feeds.VEHICLE.schema)
    emergency = spark.createDataFrame(reports + reports[:3], feeds.EMERGENCY.schema)
    assert assert_impact(analytics.incidents.incident_impact(emergency, vehicle), emergency, vehicle) == 14


def test_incident_impact_tells_near_equal_rows_apart(spark):
    at, micro = dt.datetime(2025, 6, 2, 12, 0), dt.timedelta(microseconds=1)
    # Made-up reports that differ by a microsecond or in how their place is written, one of them twice.
    reports = [("r", "d", "i", at + after, place, "Fire", "Active", None)
               for after, place in ((0 * micro, "[19.0,72.87]"), (micro, "[19.0,72.87]"), (0 * micro, "[19.00,72.87]"), (micro, "[19.0,72.87]"))]
    # Made-up readings that differ only in columns without a part in the result; the last comes twice.
    vehicle = [(i, "d1", at, "[19.0,72.87]", 10.0, direction, make, None, year, None)
               for i, direction, make, year in (("a", None, None, 1), (None, "a", None, 1), (None, None, "a", 1), ("a", None, None, None),
                                                ("a", None, None, None))]
    vehicle = spark.createDataFrame(vehicle, feeds.VEHICLE.schema)
    emergency = spark.createDataFrame(reports, feeds.EMERGENCY.schema)
    impact = analytics.incidents.incident_impact(emergency, vehicle)
    assert assert_impact(impact, emergency, vehicle) == 3
    assert sorted((r["readings_before"], r["readings_after"]) for r in impact.collect()) == [(0, 4), (0, 4), (4, 0)]
