"""Find what belongs together because it lies close in time and space, directly or from one to the next.

Rows meet in cells of time and space so small that all rows in one are close to each other, so few
rows are ever compared, however many share a place.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.functions.geo import EARTH_RADIUS_KM
from roadlake.operators.components import components
from roadlake.sources.tables import stored

AXES = ["x", "y", "z"]
SLICES = ["ct", "cx", "cy", "cz"]
BLOCK = 8  # cells on each axis that are searched for neighbours together


def place(ts: str = "timestamp", lat: str = "lat", lon: str = "lon") -> Column:
    """Time in microseconds and place in earth-centred kilometres, in which distances are straight."""
    phi, theta = F.radians(lat), F.radians(lon)
    return F.struct(F.unix_micros(ts).alias("t"), (F.cos(phi) * F.cos(theta) * EARTH_RADIUS_KM).alias("x"),
                    (F.cos(phi) * F.sin(theta) * EARTH_RADIUS_KM).alias("y"), (F.sin(phi) * EARTH_RADIUS_KM).alias("z"))


def straight(reach_km: float) -> float:
    """The straight line between places that are ``reach_km`` apart on the ground."""
    return 2 * EARTH_RADIUS_KM * math.sin(reach_km / (2 * EARTH_RADIUS_KM))


def near(a: Column, b: Column, gap_micros: int, reach_km: float) -> Column:
    """Whether two places are at most ``gap`` and ``reach`` apart."""
    return (F.abs(a["t"] - b["t"]) <= gap_micros) & (sum((a[c] - b[c]) * (a[c] - b[c]) for c in AXES) <= straight(reach_km) ** 2)


def meets(a: np.ndarray, b: np.ndarray, gap: float, chord: float) -> bool:
    """Whether a reading of ``a`` is within ``gap`` and ``chord`` of one of ``b``; rows are (time, x, y, z).

    Halves the larger side again and again and leaves out halves that are too far from the other
    side as a whole, so few readings are compared with each other.
    """
    open_pairs = [(np.unique(a, axis=0), np.unique(b, axis=0))]
    reach = np.array([gap, chord, chord, chord])
    while open_pairs:
        a, b = open_pairs.pop()
        apart = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
        if apart[0] > gap or (apart[1:] ** 2).sum() > chord ** 2:
            continue
        if len(a) * len(b) <= 4096:
            d = np.abs(a[:, None] - b)
            if ((d[..., 0] <= gap) & ((d[..., 1:] ** 2).sum(-1) <= chord ** 2)).any():
                return True
            continue
        if len(a) < len(b):
            a, b = b, a
        a = a[np.argsort(a[:, np.argmax(np.ptp(a, axis=0) / reach)])]
        open_pairs += [(a[:len(a) // 2], b), (a[len(a) // 2:], b)]
    return False


def joined_nodes(rows: DataFrame, key: str, gap_micros: int, reach_km: float, links: DataFrame | None = None) -> DataFrame:
    """Join nodes whose rows of the same ``key`` are at most ``gap`` and ``reach`` apart: node, component.

    ``rows`` is a written table of ``key``, node (binary) and at (see ``place``); a node may have many
    rows, which count as joined. ``links`` (a, b) join further nodes. Nodes that nothing joins aren't
    listed.

    Links between cells are found from the first and last row of each. Where these don't decide, and
    the two nodes aren't joined in another way, the rows of both cells are compared.
    """
    chord, cell = straight(reach_km), [key, *SLICES]
    side = chord / math.sqrt(3) * (1 - 1e-9)
    rows = rows.select(key, "node", "at", F.floor(F.col("at.t") / gap_micros).alias("ct"),
                       *[F.floor(F.col(f"at.{c}") / side).alias(f"c{c}") for c in AXES])
    rows_in_cells = rows.withColumn("lead", F.min("node").over(Window.partitionBy(*cell)))
    same_cell = rows_in_cells.where("node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))

    box = [f("at." + c).alias(f"{name}_{c}") for c in ["t", *AXES] for name, f in (("low", F.min), ("high", F.max))]
    cells = stored(rows_in_cells.groupBy(*cell).agg(
        F.first("lead").alias("lead"), F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), *box))
    # Neighbours are at most two cells away on each axis and in the same or the next slice of time.
    here = cells.select(key, "ct", *[F.floor(F.col(f"c{c}") / BLOCK).alias(f"b{c}") for c in AXES],
                        F.struct(*cells.columns).alias("q"))
    there = cells.select(key, F.struct(*cells.columns).alias("p"), F.explode(F.array(F.col("ct"), F.col("ct") + 1)).alias("ct"))
    for c in AXES:
        reach = [F.floor((F.col(f"p.c{c}") + d) / BLOCK) for d in (-2, 2)]
        there = there.withColumn(f"b{c}", F.explode(F.sequence(*reach)))
    p, q = F.col("p"), F.col("q")
    apart = {c: F.greatest(p[f"low_{c}"] - q[f"high_{c}"], q[f"low_{c}"] - p[f"high_{c}"], F.lit(0)) for c in ["t", *AXES]}
    pairs = there.join(here, [key, "ct", *[f"b{c}" for c in AXES]]).where(reduce(Column.__and__, [
        p["lead"] != q["lead"], (p["ct"] < q["ct"]) | (p["lead"] < q["lead"]),
        apart["t"] <= gap_micros, sum(apart[c] * apart[c] for c in AXES) <= chord ** 2]))
    linked = reduce(Column.__or__, [near(p[i], q[j], gap_micros, reach_km) for i in ("first", "last") for j in ("first", "last")])
    # First and last are all readings of a cell that has two at most.
    pairs = stored(pairs.withColumn("linked", linked).where(F.col("linked") | (p["n"] > 2) | (q["n"] > 2)).select(
        p["lead"].alias("a"), q["lead"].alias("b"), "linked", *[F.struct(*[s[c] for c in cell]).alias(f"{n}_cell")
                                                               for n, s in (("a", p), ("b", q))]))
    found = pairs.where("linked").select("a", "b").union(same_cell)
    groups = stored(components(found.union(links) if links else found))

    undecided = pairs.where("NOT linked")
    for end in ("a", "b"):
        of_end = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
        undecided = undecided.join(of_end, end, "left").withColumn(f"{end}_group", F.coalesce(f"{end}_group", end))
    undecided = stored(undecided.where("a_group != b_group").select("a_group", "b_group", "a_cell", "b_cell"))
    sides = [undecided.select("*", F.lit(end == "a").alias("is_a"), F.col(f"{end}_cell").alias("cell")) for end in ("a", "b")]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        is_a, places = group["is_a"].to_numpy(), group[["t", *AXES]].to_numpy(np.float64)
        found = meets(places[is_a], places[~is_a], gap_micros, chord)
        return group[["a_group", "b_group"]].head(int(found)).rename(columns={"a_group": "a", "b_group": "b"})

    readings = rows.select(F.struct(*cell).alias("cell"), "at.*")
    more = (sides[0].union(sides[1]).join(readings, "cell").groupBy("a_cell", "b_cell")
            .applyInPandas(compare, "a binary, b binary"))
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
