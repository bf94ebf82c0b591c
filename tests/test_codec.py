"""Payload codec: hand-written wire cases and encode -> parse round trips."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlake import feeds
from roadlake.functions.codec import encode_json, is_json_object, mistyped, parse_payload
from roadlake.functions.location import lat_lon, pack_location

UTC = dt.timezone.utc
SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("p", T.StringType()),
                       T.StructField("n", T.IntegerType()), T.StructField("x", T.DoubleType()),
                       T.StructField("t", T.TimestampType())])

# Payloads written by hand for the tests, with what parsing must give: (k, p, n, x, t micros).
WIRE_CASES = [
    ('{"k": "a", "n": 1, "x": 4, "t": "2024-01-01T00:00:05.123456"}',
     ("a", None, 1, 4.0, 1704067205123456)),
    ('{"p": [1.50, 2.25]}', (None, "[1.5,2.25]", None, None, None)),
    ('{"t": "2024-01-01T00:00:05"}', (None, None, None, None, 1704067205000000)),
    ('{"t": "2024-01-01T05:30:05+05:30"}', (None, None, None, None, 1704067205000000)),
    ('{"K": "a", "extra": 1}', (None, None, None, None, None)),
    ('{"k": "a", "n": 3.5, "x": "61", "t": "soon"}', ("a", None, None, None, None)),
    ('{}', (None, None, None, None, None)),
    ('{"k": "caf\\u00e9 ü"}', ("café ü", None, None, None, None)),
]
UNREADABLE = ['{"k": "a"', "junk", "null", '[{"k": "a"}]', "[]", ""]


def test_wire_cases(spark):
    df = spark.createDataFrame([(v,) for v, _ in WIRE_CASES] + [(v,) for v in UNREADABLE]
                               + [(None,)], "v string")
    parsed = df.select("v", parse_payload(F.col("v"), SCHEMA).alias("s"), is_json_object(F.col("v")).alias("o"))
    rows = {r["v"]: r for r in parsed.select("v", "o", "s.k", "s.p", "s.n", "s.x",
                                             F.unix_micros("s.t").alias("t")).collect()}
    for value, expected in WIRE_CASES:
        r = rows[value]
        assert (r["k"], r["p"], r["n"], r["x"], r["t"]) == expected, value
        assert r["o"]
    for value in UNREADABLE + [None]:
        r = rows[value]
        assert (r["k"], r["p"], r["n"], r["x"], r["t"]) == (None,) * 5
        assert not r["o"]


def test_mistyped_flags_wrong_json_types(spark):
    cases = [('{"speed": "61"}', True), ('{"year": 2021.5}', True), ('{"timestamp": "soon"}', True),
             ('{"speed": 61, "year": 2021, "timestamp": "2025-06-02T00:00:00"}', False),
             ('{"speed": null, "Device_ID": "x", "location": "1,2"}', False)]
    df = spark.createDataFrame([(v, "vehical_data") for v, _ in cases], "v string, topic string")
    got = dict(df.select("v", mistyped(F.col("v"), F.col("topic")).alias("m")).collect())
    assert got == dict(cases)


def test_location_unpack_and_pack(spark):
    cases = {"[21.0, 72.8]": (21.0, 72.8), " [ 1 , 2 ] ": (1.0, 2.0), "[1e1, 2]": (10.0, 2.0),
             "[21.0]": None, "[]": None, "[1, 2, 3]": None, "21.0,72.8": None,
             '["21.0", "72.8"]': None, "[true, 1]": None, "[[1], 2]": None}
    df = spark.createDataFrame([(k,) for k in cases], "loc string")
    lat, lon = lat_lon(F.col("loc"))
    out = df.select("loc", lat.alias("lat"), lon.alias("lon"),
                    pack_location(lat, lon).alias("packed"))
    for r in out.collect():
        want = cases[r["loc"]]
        assert (r["lat"], r["lon"]) == (want if want else (None, None)), r["loc"]
        if want:
            again = spark.createDataFrame([(r["packed"],)], "loc string").select(
                *lat_lon(F.col("loc"))).first()
            assert tuple(again) == want


# Made-up vehicle rows with awkward text: quotes, backslashes, control characters, non-ASCII.
texts = st.one_of(st.none(), st.text(max_size=12))
rows = st.tuples(texts, texts,
                 st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1990, 1, 1),
                                                   max_value=dt.datetime(2060, 1, 1))),
                 st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32)),
                 texts, st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(rows, min_size=1, max_size=25))
def test_encode_then_parse_gives_the_row_back(spark, batch):
    data = [(i, d, None if t is None else t.replace(tzinfo=UTC), s, m, y, None, None, None, None)
            for i, d, t, s, m, y in batch]
    schema = ("id string, device_id string, timestamp timestamp, speed double, make string, "
              "year int, location string, direction string, model string, fuelType string")
    df = spark.createDataFrame(data, schema).select(*feeds.VEHICLE.columns)
    encoded = encode_json(df, feeds.VEHICLE)
    back = encoded.select(parse_payload(F.col("value"), feeds.VEHICLE.schema).alias("p")).select("p.*")

    def key(frame):
        cols = [F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c)
                for c in feeds.VEHICLE.columns]
        return sorted(map(repr, frame.select(*cols).collect()))
    assert key(back) == key(df)
