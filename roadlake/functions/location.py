"""Positions: the landed ``location`` text ``[lat, lon]`` and its two numbers.

A location is readable only when its text is a JSON array of exactly two numbers;
anything else (NULL, ``[]``, ``[lat]``, three numbers, ``"lat,lon"`` text, strings)
gives NULL for both coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pair(location: Column) -> Column:
    arr = F.from_json(location, "array<double>", {"allowNonNumericNumbers": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), location, F.lit("]"))) == 1  # no text after the array
    ok = (F.size(arr) == 2) & arr[0].isNotNull() & arr[1].isNotNull() & alone
    return F.when(ok, arr)


def lat_lon(location: Column | str) -> tuple[Column, Column]:
    """(lat, lon) columns for a location text column."""
    loc = F.col(location) if isinstance(location, str) else location
    pair = _pair(loc)
    return pair[0], pair[1]


def with_lat_lon(df: DataFrame, location: str = "location", drop: bool = False,
                 lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``lat``/``lon`` parsed from ``location`` (parsed once, then split)."""
    out = df.withColumn("__pair", _pair(F.col(location)))
    out = out.withColumn(lat, F.col("__pair")[0]).withColumn(lon, F.col("__pair")[1])
    out = out.drop("__pair")
    return out.drop(location) if drop else out


def location_array(lat: Column, lon: Column) -> Column:
    """``array(lat, lon)``, NULL unless both are present (for JSON encoding)."""
    return F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat, lon))


def pack_location(lat: Column, lon: Column) -> Column:
    """Compact JSON text ``[lat,lon]``; NULL when either coordinate is NULL."""
    return F.to_json(location_array(lat, lon))
