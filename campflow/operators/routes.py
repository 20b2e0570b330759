"""Route post-processing: path pieces to one line, simplification, driving days,
day pieces and WKT output."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campflow.functions import geometry as G
from campflow.operators.numbering import number_rows

HOURS_PER_DAY = 9.0
MAX_DAYS = 4
SIMPLIFY_TOLERANCE_M = 100000.0

# Cut fractions of a route's length by number of driving days (three days cut at
# .33 and .66, not at thirds).
DAY_CUTS = {
    1: [0.0, 1.0],
    2: [0.0, 0.5, 1.0],
    3: [0.0, 0.33, 0.66, 1.0],
    4: [0.0, 0.25, 0.5, 0.75, 1.0],
}


def path_edges(paths: DataFrame, roads: DataFrame) -> DataFrame:
    """Path steps with their road line (the closing ``edge = -1`` step drops out)."""
    r = roads.select(F.col("id").alias("edge"), "geom", "source", "target")
    return paths.join(r, "edge").select("trip_id", "path_seq", "node", "edge", "cost", "geom",
                                        "source", "target")


def route_table(paths: DataFrame, roads: DataFrame) -> DataFrame:
    """``trip_id, agg_cost, geom``: least hours and the path's road lines in path order."""
    pe = path_edges(paths, roads)
    total = paths.groupBy("trip_id").agg(F.max("agg_cost").alias("agg_cost"))
    lines = (pe.groupBy("trip_id")
             .agg(F.array_sort(F.collect_list(F.struct("path_seq", "geom"))).alias("p"))
             .select("trip_id", F.transform("p", lambda s: s["geom"]).alias("geom")))
    return total.join(lines, "trip_id").select("trip_id", "agg_cost", "geom")


def merge_route_lines(paths: DataFrame, roads: DataFrame, routes: DataFrame) -> DataFrame:
    """One line per route from origin to destination: each road oriented away from its
    step's node, pieces concatenated, repeated joints dropped."""
    pe = path_edges(paths, roads)
    oriented = pe.select("trip_id", "path_seq",
                         F.when(F.col("node") == F.col("source"), F.col("geom"))
                         .otherwise(F.reverse("geom")).alias("g"))
    joined = (oriented.groupBy("trip_id")
              .agg(F.array_sort(F.collect_list(F.struct("path_seq", "g"))).alias("p"))
              .select("trip_id", F.flatten(F.transform("p", lambda s: s["g"])).alias("pts")))
    merged = joined.select("trip_id", F.filter(
        "pts", lambda p, i: (i == 0) | (p != F.col("pts")[i - 1])).alias("geom"))
    return routes.select("trip_id", "agg_cost").join(merged, "trip_id")


def _douglas_peucker(xs: np.ndarray, ys: np.ndarray, tol: float) -> list[int]:
    n = len(xs)
    if n < 3:
        return list(range(n))
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        ax, ay, bx, by = xs[a], ys[a], xs[b], ys[b]
        px, py = xs[a + 1:b], ys[a + 1:b]
        dx, dy = bx - ax, by - ay
        l2 = dx * dx + dy * dy
        if l2 == 0:
            d = np.hypot(px - ax, py - ay)
        else:
            t = np.clip(((px - ax) * dx + (py - ay) * dy) / l2, 0.0, 1.0)
            d = np.hypot(px - (ax + t * dx), py - (ay + t * dy))
        i = int(np.argmax(d))
        if d[i] > tol:
            m = a + 1 + i
            keep[m] = True
            stack.append((a, m))
            stack.append((m, b))
    return np.flatnonzero(keep).tolist()


def _simplify_udf(tol: float):
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def kept_indices(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else _douglas_peucker(np.asarray(x, dtype="float64"),
                                                                   np.asarray(y, dtype="float64"), tol)
                          for x, y in zip(xs, ys)])
    return kept_indices


def simplify_lines(df: DataFrame, line_col: str, out_col: str,
                   tolerance: float = SIMPLIFY_TOLERANCE_M) -> DataFrame:
    """Add ``out_col``: Douglas-Peucker simplification of ``line_col`` (first farthest
    point on ties).  Only the vertex coordinates go to Python, as Arrow arrays."""
    line = F.col(line_col)
    idx = _simplify_udf(tolerance)(F.transform(line, lambda p: p["x"]), F.transform(line, lambda p: p["y"]))
    return (df.withColumn("_kept", idx)
            .withColumn(out_col, F.transform("_kept", lambda i: line[i])).drop("_kept"))


def simplify_routes(merged: DataFrame, tolerance: float = SIMPLIFY_TOLERANCE_M) -> DataFrame:
    """Merged routes with ``geom_simple`` added."""
    return simplify_lines(merged.select("trip_id", "agg_cost", "geom"), "geom", "geom_simple", tolerance)


def driving_days(cost: Column | str = "agg_cost") -> Column:
    """1 below 9 hours, 2 below 18, 3 below 27, else 4."""
    c = G._col(cost)
    return (F.when(c < HOURS_PER_DAY, 1).when(c < 2 * HOURS_PER_DAY, 2)
            .when(c < 3 * HOURS_PER_DAY, 3).otherwise(MAX_DAYS)).cast("int")


def _cuts(days: Column) -> Column:
    expr = None
    for n, cuts in DAY_CUTS.items():
        arr = F.array(*[F.lit(float(c)) for c in cuts])
        expr = F.when(days == n, arr) if expr is None else expr.when(days == n, arr)
    return expr


def _cumulative(line: Column) -> Column:
    seglens = F.transform(F.sequence(F.lit(1), F.greatest(F.size(line) - 1, F.lit(1))),
                          lambda i: F.when(i < F.size(line),
                                           F.hypot(line[i]["x"] - line[i - 1]["x"],
                                                   line[i]["y"] - line[i - 1]["y"])).otherwise(F.lit(0.0)))
    return F.aggregate(seglens, F.array(F.lit(0.0)),
                       lambda acc, l: F.concat(acc, F.array(F.element_at(acc, -1) + l)))


def _interpolate(line: Column, cum: Column, d: Column) -> Column:
    n = F.size(line)
    i = F.least(F.greatest(F.size(F.filter(cum, lambda c: c <= d)) - 1, F.lit(0)),
                F.greatest(n - 2, F.lit(0)))
    j = F.least(i + 1, n - 1)
    seg = cum[j] - cum[i]
    t = F.when(seg > 0, F.least(F.greatest((d - cum[i]) / seg, F.lit(0.0)), F.lit(1.0))).otherwise(F.lit(0.0))
    return F.struct((line[i]["x"] + t * (line[j]["x"] - line[i]["x"])).alias("x"),
                    (line[i]["y"] + t * (line[j]["y"] - line[i]["y"])).alias("y"))


def split_by_day(routes: DataFrame, line_col: str = "geom_simple", days_col: str = "num_days_driving") -> DataFrame:
    """``trip_id, segment, geom``: the line cut at fractions of its length, one piece per day."""
    base = routes.select("trip_id", F.col(line_col).alias("line"), F.col(days_col).alias("days"))
    with_cum = base.select("*", _cumulative(F.col("line")).alias("cum"))
    pieces = with_cum.select(
        "trip_id", "line", "cum",
        F.posexplode(F.transform(F.sequence(F.lit(1), F.col("days")), lambda k: F.struct(
            F.element_at(_cuts(F.col("days")), k).alias("f0"),
            F.element_at(_cuts(F.col("days")), k + 1).alias("f1")))).alias("pos", "f"))
    total = F.element_at(F.col("cum"), -1)
    d0 = F.col("f.f0") * total
    d1 = F.col("f.f1") * total
    inner = F.transform(
        F.filter(F.arrays_zip(F.col("line").alias("p"), F.col("cum").alias("c")),
                 lambda z: (z["c"] > d0) & (z["c"] < d1)),
        lambda z: z["p"])
    geom = F.concat(F.array(_interpolate(F.col("line"), F.col("cum"), d0)), inner,
                    F.array(_interpolate(F.col("line"), F.col("cum"), d1)))
    return pieces.select("trip_id", (F.col("pos") + 1).cast("int").alias("segment"),
                         geom.cast(G.LINE).alias("geom"))


def route_segments_wkt(simplified: DataFrame) -> DataFrame:
    """``trip_id, agg_cost, num_days_driving, travel_segments (WKT array), geom_simple``."""
    with_days = simplified.select("trip_id", "agg_cost", driving_days("agg_cost").alias("num_days_driving"),
                                  "geom_simple")
    pieces = split_by_day(with_days)
    wkt = (pieces.groupBy("trip_id")
           .agg(F.array_sort(F.collect_list(F.struct("segment", G.line_wkt("geom").alias("w")))).alias("s"))
           .select("trip_id", F.transform("s", lambda s: s["w"]).alias("travel_segments")))
    return with_days.join(wkt, "trip_id").select("trip_id", "agg_cost", "num_days_driving",
                                                 "travel_segments", "geom_simple")


def export_routes(lines: DataFrame, path: str) -> DataFrame:
    """Write ``position, trip_id, agg_cost, line_wkt`` as CSV files in ``trip_id`` order; returns the rows.

    Ids compare as text by code point.  Positions run from 1 without gaps, and files read in
    order of their names are in order of position.
    """
    numbered = number_rows(lines.select("trip_id", "agg_cost", "geom"), [F.col("trip_id")], name="position")
    rows = numbered.select("position", "trip_id", "agg_cost", G.line_wkt("geom").alias("line_wkt"))
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(partitions, "position").sortWithinPartitions("position")
     .write.option("header", True).csv(path))
    return rows
