"""Landed -> curated: complete rows, one per record id, location unpacked, dated by UTC day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.feeds import TRAFFIC, Feed
from roadlake.functions.codec import parse_feed
from roadlake.functions.location import with_lat_lon
from roadlake.functions.timeutil import utc_date
from roadlake.operators.messages import parse_traffic


def curated_columns(feed: Feed) -> list[str]:
    """The feed's columns with ``location`` replaced in place by ``lat, lon``, then ``date``."""
    cols = []
    for c in feed.columns:
        cols.extend(["lat", "lon"] if c == "location" else [c])
    return [*cols, "date"]


def curate(df: DataFrame, feed: Feed, tiebreak: list[str] | None = None) -> DataFrame:
    """One row per id among rows with id and timestamp: the greatest timestamp wins.

    Further ties go to ``tiebreak`` columns (e.g. the message offset) and then to the
    greatest remaining values, so the result never depends on file order. A grouped ``max``
    over a struct led by the timestamp aggregates map-side. Accepts landed rows
    (``location``) or curated rows (``lat``/``lon``), so curating twice changes nothing.
    """
    rows = df.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
    if "location" in rows.columns:
        rows = with_lat_lon(rows)
    payload = [c for c in curated_columns(feed) if c not in ("id", "timestamp", "date")]
    order = list(dict.fromkeys(["timestamp", *(tiebreak or []), *payload]))
    best = rows.groupBy("id").agg(F.max(F.struct(*order)).alias("r"))
    out = best.select("id", *[F.col(f"r.{c}").alias(c) for c in ["timestamp", *payload]])
    return out.withColumn("date", utc_date("timestamp")).select(*curated_columns(feed))


def curate_landed(df: DataFrame, feed: Feed) -> DataFrame:
    """As ``curate``, with ties among landed rows going to the greatest columns in table order."""
    return curate(df, feed, tiebreak=[c for c in feed.columns if c not in ("id", "timestamp")])


def curate_messages(envelopes: DataFrame, feed: Feed) -> DataFrame:
    """Messages of a feed, parsed and curated; ties on time go to the later offset.

    Cameras that the producer keyed by their own value are recovered.
    """
    keep = ["offset", "partition"]
    rows = parse_traffic(envelopes, keep) if feed is TRAFFIC else parse_feed(envelopes, feed, keep=keep)
    return curate(rows, feed, tiebreak=keep)
