"""Road topology: junction vertices for road ends, and connected components.

Vertex rule: road ends are taken in order of road id, start before end; an end
joins the nearest vertex founded by an earlier end within the tolerance (ties to
the lower vertex id), or else founds a new vertex at its own point.  Founders are
exactly the lexicographically-first maximal independent set of the "within
tolerance" graph in that order, which is computed in parallel rounds (an end
founds once every earlier neighbour is known not to found; it joins as soon as
an earlier neighbour founds).  Ends at identical points are collapsed first, so
a busy junction does not multiply pairs.

Components use the alternating large-star / small-star rounds of Kiveris et al.
(2014), which need O(log^2 n) rounds instead of one round per hop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campflow.operators.numbering import number_rows

NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def road_ends(roads: DataFrame, id_col: str = "id", geom_col: str = "geom") -> DataFrame:
    """``ord, id, end, x, y``: ord = 2*id + end, end 0 for the start, 1 for the end."""
    g = F.col(geom_col)
    first = roads.select(F.col(id_col).alias("id"), F.lit(0).alias("end"),
                         g[0]["x"].alias("x"), g[0]["y"].alias("y"))
    last = roads.select(F.col(id_col).alias("id"), F.lit(1).alias("end"),
                        F.element_at(g, -1)["x"].alias("x"), F.element_at(g, -1)["y"].alias("y"))
    return first.unionByName(last).withColumn("ord", F.col("id") * 2 + F.col("end"))


def _offsets():
    return F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                               for dx, dy in NEIGHBOUR_OFFSETS]))


def _founders(sites: DataFrame, tolerance: float, max_rounds: int) -> DataFrame:
    """Sites (``sord, x, y``) that found a vertex."""
    cells = sites.select("sord", "x", "y", F.floor(F.col("x") / tolerance).alias("cx"),
                         F.floor(F.col("y") / tolerance).alias("cy"))
    probe = (cells.select("sord", "x", "y", "cx", "cy", _offsets().alias("o"))
             .select(F.col("sord").alias("s"), F.col("x").alias("sx"), F.col("y").alias("sy"),
                     (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy")))
    earlier = (probe.join(cells.select(F.col("sord").alias("t"), F.col("x").alias("tx"),
                                       F.col("y").alias("ty"), "cx", "cy"), ["cx", "cy"])
               .where((F.col("t") < F.col("s"))
                      & (F.hypot(F.col("sx") - F.col("tx"), F.col("sy") - F.col("ty")) <= tolerance))
               .select("s", "t")).checkpoint(eager=True)
    # Sites with no earlier neighbour found a vertex at once.  Each round then
    # decides every pending site whose earlier neighbours are all decided: it
    # joins if one of them founded, else it founds.  Only pairs of undecided sites
    # are kept, so a round costs in proportion to what is still open.
    first = (sites.select(F.col("sord").alias("s"))
             .join(earlier.select("s").distinct(), "s", "left_anti")
             .select("s", F.lit(1).alias("state")).checkpoint(eager=True))
    rounds = [first]   # each round's newly decided sites, written once

    def decided() -> DataFrame:
        out = rounds[0]
        for r in rounds[1:]:
            out = out.unionByName(r)
        return out
    pending = earlier
    for _ in range(max_rounds):
        if pending.isEmpty():
            break
        known = decided().select(F.col("s").alias("t"), F.col("state").alias("ts"))
        per_site = (pending.join(known, "t", "left")
                    .groupBy("s").agg(F.max((F.col("ts") == 1).cast("int")).alias("has_f"),
                                      F.max(F.col("ts").isNull().cast("int")).alias("has_u")))
        newly = (per_site.where((F.col("has_f") == 1) | (F.col("has_u") == 0))
                 .select("s", F.when(F.col("has_f") == 1, F.lit(2)).otherwise(F.lit(1)).alias("state"))
                 .checkpoint(eager=True))
        rounds.append(newly)
        pending = pending.join(newly.select("s"), "s", "left_anti").checkpoint(eager=True)
    else:
        raise RuntimeError(f"vertex assignment did not settle in {max_rounds} rounds")
    return (sites.join(decided().where("state = 1").select(F.col("s").alias("sord")), "sord")
            .select("sord", "x", "y"))


def assign_vertices(roads: DataFrame, tolerance: float = 150.0, id_col: str = "id",
                    geom_col: str = "geom", max_rounds: int = 10000) -> tuple[DataFrame, DataFrame]:
    """Return ``(ends, vertices)``: ends ``id, end, vertex_id`` and vertices
    ``vertex_id, x, y`` numbered from 1 in founding order."""
    ends = road_ends(roads, id_col, geom_col).checkpoint(eager=True)
    sites = ends.groupBy("x", "y").agg(F.min("ord").alias("sord"))
    founders = _founders(sites, tolerance, max_rounds)
    vertices = number_rows(founders, [F.col("sord")], name="vertex_id").select(
        "vertex_id", "sord", "x", "y")
    # Founders lie more than `tolerance` apart, so a 3x3 block holds few of them.
    vprobe = (vertices.select("vertex_id", "sord", F.col("x").alias("vx"), F.col("y").alias("vy"),
                              _offsets().alias("o"))
              .select("vertex_id", "sord", "vx", "vy",
                      (F.floor(F.col("vx") / tolerance) + F.col("o.dx")).alias("cx"),
                      (F.floor(F.col("vy") / tolerance) + F.col("o.dy")).alias("cy")))
    cand = (ends.select("id", "end", "ord", "x", "y", F.floor(F.col("x") / tolerance).alias("cx"),
                        F.floor(F.col("y") / tolerance).alias("cy"))
            .join(vprobe, ["cx", "cy"])
            .where((F.col("sord") <= F.col("ord")))
            .select("id", "end", "vertex_id",
                    F.hypot(F.col("x") - F.col("vx"), F.col("y") - F.col("vy")).alias("d"))
            .where(F.col("d") <= tolerance))
    assigned = (cand.groupBy("id", "end").agg(F.min(F.struct("d", "vertex_id")).alias("b"))
                .select("id", "end", F.col("b.vertex_id").alias("vertex_id")))
    return assigned, vertices.select("vertex_id", "x", "y")


def add_source_target(roads: DataFrame, assigned: DataFrame, id_col: str = "id") -> DataFrame:
    """Attach ``source`` and ``target`` vertex ids to each road."""
    ends = assigned.groupBy("id").agg(
        F.max(F.when(F.col("end") == 0, F.col("vertex_id"))).alias("source"),
        F.max(F.when(F.col("end") == 1, F.col("vertex_id"))).alias("target"))
    return roads.join(ends.withColumnRenamed("id", id_col), id_col, "left")


def vertex_table(assigned: DataFrame, vertices: DataFrame) -> DataFrame:
    """``vertex_id, x, y, ends``: how many road ends attach to each vertex."""
    counts = assigned.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("ends"))
    return vertices.join(counts, "vertex_id", "left").select(
        "vertex_id", "x", "y", F.coalesce("ends", F.lit(0)).cast("bigint").alias("ends"))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.join(m, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v")))


def _small_star(e: DataFrame) -> DataFrame:
    d = e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    j = d.join(m, "u")
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        j.select("u", F.col("m").alias("v")))
    return out.where(F.col("u") != F.col("v"))


def connected_components(vertices: DataFrame, edges: DataFrame, vertex_col: str = "vertex_id") -> DataFrame:
    """``vertex_col, component``: component is the smallest vertex id reachable."""
    e = (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
         .where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
         .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    e = e.checkpoint(eager=True)
    prev = None
    while True:
        e = _large_star(e).distinct()
        e = _small_star(e).distinct().checkpoint(eager=True)
        sig = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
        if prev is not None and sig == prev:
            break
        prev = sig
    labels = e.groupBy("u").agg(F.min("v").alias("component"))
    v = vertices.select(F.col(vertex_col).alias("u"))
    return (v.join(labels, "u", "left")
            .select(F.col("u").alias(vertex_col),
                    F.least(F.coalesce("component", F.col("u")), F.col("u")).alias("component")))
