"""Stable, content-derived record ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlake.functions.timeutil import utc_text


def uuid_shape(hex32: Column) -> Column:
    """Cut 32 hex digits 8-4-4-4-12 with hyphens."""
    return F.concat_ws("-", F.substring(hex32, 1, 8), F.substring(hex32, 9, 4),
                       F.substring(hex32, 13, 4), F.substring(hex32, 17, 4),
                       F.substring(hex32, 21, 12))


def content_id(feed_name: str, device_id: Column, timestamp: Column) -> Column:
    """UUID-shaped MD5 of ``feed|device_id|timestamp`` (UTC, microseconds).

    NULL parts are left out together with their separator, so a replayed journey
    yields the same ids on any cluster and partitioning.
    """
    text = F.concat_ws("|", F.lit(feed_name), device_id, utc_text(timestamp))
    return uuid_shape(F.md5(F.encode(text, "UTF-8")))
