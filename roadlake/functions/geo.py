"""Route geometry: great-circle distance, progress along a straight route, arrival."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


@dataclass(frozen=True)
class Route:
    """A straight route between two positions in degrees, divided into ``steps`` steps."""

    origin_lat: float
    origin_lon: float
    dest_lat: float
    dest_lon: float
    steps: int = 100

    @property
    def d_lat(self) -> float:
        return self.dest_lat - self.origin_lat

    @property
    def d_lon(self) -> float:
        return self.dest_lon - self.origin_lon


# The corridor the fleet drives: origin (19.0760, 72.8777), destination (21.1702, 72.8311).
CORRIDOR = Route(19.0760, 72.8777, 21.1702, 72.8311, 100)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two positions given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return 2 * radius_km * F.asin(F.sqrt(a))


def progress(lat: Column, lon: Column, route: Route = CORRIDOR) -> Column:
    """Projection of the position onto the route line: 0 at the origin, 1 at the destination."""
    dot = (lat - route.origin_lat) * route.d_lat + (lon - route.origin_lon) * route.d_lon
    return dot / (route.d_lat * route.d_lat + route.d_lon * route.d_lon)


def step(lat: Column, lon: Column, route: Route = CORRIDOR) -> Column:
    """Nearest route step, halves rounded away from zero; may fall outside 0..steps."""
    return F.round(progress(lat, lon, route) * route.steps).cast("int")


def deviation(lat: Column, lon: Column, route: Route = CORRIDOR) -> Column:
    """Distance in degrees from the position to the (infinite) route line."""
    cross = (lat - route.origin_lat) * route.d_lon - (lon - route.origin_lon) * route.d_lat
    return F.abs(cross) / F.sqrt(F.lit(route.d_lat * route.d_lat + route.d_lon * route.d_lon))


def has_arrived(lat: Column, lon: Column, route: Route = CORRIDOR) -> Column:
    """At or past the destination on both axes, in the direction the route travels."""
    lat_ok = lat >= route.dest_lat if route.d_lat >= 0 else lat <= route.dest_lat
    lon_ok = lon >= route.dest_lon if route.d_lon >= 0 else lon <= route.dest_lon
    return lat_ok & lon_ok
