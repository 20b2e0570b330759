"""k-means on projected site coordinates, computed to a fixed point.

Sites stay distributed; only the k centres (k rows) travel between the driver
and the executors.  Each Lloyd round assigns every site to its nearest centre
inside an Arrow batch (numpy over k centres) and reduces per-label sums with a
map-side-combined aggregation.  Rounds repeat until the centres stop moving, so
the labels are a true k-means fixed point: every site is at least as close to
its own cluster's mean as to any other mean.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SEED = 1234


def _assigner(centres: np.ndarray, x_col: str, y_col: str, label_col: str, with_distance: bool):
    cx = centres[:, 0][None, :]
    cy = centres[:, 1][None, :]

    def assign(batches):
        for pdf in batches:
            if len(pdf) == 0:
                out = pdf.assign(**{label_col: pd.Series([], dtype="int32")})
                if with_distance:
                    out["_d2"] = pd.Series([], dtype="float64")
                yield out
                continue
            x = pdf[x_col].to_numpy(dtype="float64")[:, None]
            y = pdf[y_col].to_numpy(dtype="float64")[:, None]
            d2 = (x - cx) ** 2 + (y - cy) ** 2
            lab = np.argmin(d2, axis=1)
            pdf = pdf.copy()
            pdf[label_col] = lab.astype("int32")
            if with_distance:
                pdf["_d2"] = d2[np.arange(len(lab)), lab]
            yield pdf
    return assign


def assign_nearest(df: DataFrame, centres: np.ndarray, x_col: str, y_col: str,
                   label_col: str = "k_clusters", with_distance: bool = False) -> DataFrame:
    """Label each row with the index of its nearest centre (ties to the lower index)."""
    fields = list(df.schema.fields) + [T.StructField(label_col, T.IntegerType())]
    if with_distance:
        fields.append(T.StructField("_d2", T.DoubleType()))
    return df.mapInPandas(_assigner(centres, x_col, y_col, label_col, with_distance),
                          T.StructType(fields))


def _initial_centres(points: DataFrame, x_col: str, y_col: str, k: int, seed: int) -> np.ndarray:
    # A seeded pseudo-random choice of k distinct points: a top-k by hash, computed
    # as a distributed sort with a limit; only k rows reach the driver.
    rows = (points.select(x_col, y_col).distinct()
            .orderBy(F.xxhash64(F.col(x_col), F.col(y_col), F.lit(seed)), x_col, y_col)
            .limit(k).collect())
    return np.array([[r[0], r[1]] for r in rows], dtype="float64")


def kmeans_fixed_point(sites: DataFrame, x_col: str, y_col: str, k: int,
                       seed: int = DEFAULT_SEED, max_rounds: int = 2000,
                       tol: float = 1e-12) -> tuple[DataFrame, np.ndarray]:
    """Fit k-means on ``sites`` and return ``(sites with k_clusters, centres)``.

    ``k`` is capped at the number of distinct points; labels run from 0 to k-1
    and every label is used.
    """
    sites = sites.persist()
    n_points = sites.select(x_col, y_col).distinct().count()
    k = int(min(k, n_points))
    if k == 0:
        return sites.withColumn("k_clusters", F.lit(None).cast("int")), np.zeros((0, 2))
    centres = _initial_centres(sites, x_col, y_col, k, seed)
    coords = sites.select(x_col, y_col)
    for _ in range(max_rounds):
        labelled = assign_nearest(coords, centres, x_col, y_col, "_lab")
        stats = (labelled.groupBy("_lab")
                 .agg(F.sum(x_col).alias("sx"), F.sum(y_col).alias("sy"), F.count(F.lit(1)).alias("n"))
                 .collect())
        new = centres.copy()
        used = np.zeros(k, dtype=bool)
        for r in stats:
            new[r["_lab"]] = (r["sx"] / r["n"], r["sy"] / r["n"])
            used[r["_lab"]] = True
        if not used.all():
            # Re-seed each empty cluster at the site farthest from its centre.
            for lab in np.flatnonzero(~used):
                far = (assign_nearest(coords, new, x_col, y_col, "_lab", with_distance=True)
                       .orderBy(F.col("_d2").desc(), x_col, y_col).limit(1).collect())
                new[lab] = (far[0][x_col], far[0][y_col])
            centres = new
            continue
        shift = np.abs(new - centres).max()
        centres = new
        if shift <= tol * (1.0 + np.abs(centres).max()):
            break
    else:
        raise RuntimeError(f"k-means did not reach a fixed point in {max_rounds} rounds")
    labelled = assign_nearest(sites, centres, x_col, y_col, "k_clusters")
    sites.unpersist()
    return labelled, centres


def cluster_sites(sites: DataFrame, key_cols: list[str], x_col: str, y_col: str, k: int,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Label table ``key_cols, k_clusters, x, y`` with labels 0..k-1."""
    labelled, _ = kmeans_fixed_point(sites, x_col, y_col, k, seed)
    return labelled.select(*key_cols, "k_clusters", x_col, y_col)


def cluster_sweep(sites: DataFrame, x_col: str, y_col: str, ks: list[int],
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """For each k an independent fit; ``k, k_clusters (1..k), sites, sse`` per cluster.

    k stops at the number of distinct points; values that then are equal are fitted once.
    """
    out = None
    spark = sites.sparkSession
    cached = sites.select(x_col, y_col).checkpoint(eager=True)
    most = cached.distinct().count()
    for k in sorted({min(k, most) for k in ks}):
        labelled, centres = kmeans_fixed_point(cached, x_col, y_col, k, seed)
        kk = len(centres)
        per = (labelled.groupBy("k_clusters")
               .agg(F.count(F.lit(1)).alias("sites"),
                    F.avg(x_col).alias("mx"), F.avg(y_col).alias("my"))
               .join(labelled, "k_clusters")
               .groupBy("k_clusters", "sites")
               .agg(F.sum((F.col(x_col) - F.col("mx")) ** 2 + (F.col(y_col) - F.col("my")) ** 2).alias("sse"))
               .select(F.lit(kk).alias("k"), (F.col("k_clusters") + 1).alias("k_clusters"),
                       "sites", "sse"))
        per = per.checkpoint(eager=True)
        out = per if out is None else out.unionByName(per)
    if out is None:
        schema = "k int, k_clusters int, sites bigint, sse double"
        return spark.createDataFrame([], schema)
    return out


def cluster_centroids(labels: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Centre of each label: mean of the label's *distinct* points; ``sites`` counts rows."""
    distinct_mean = (labels.select("k_clusters", x_col, y_col).distinct()
                     .groupBy("k_clusters").agg(F.avg(x_col).alias("x"), F.avg(y_col).alias("y")))
    counts = labels.groupBy("k_clusters").agg(F.count(F.lit(1)).alias("sites"))
    return distinct_mean.join(counts, "k_clusters").select("k_clusters", "x", "y", "sites")


def cluster_means(labels: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Plain mean of each label's rows, repeated points weighing each time."""
    return labels.groupBy("k_clusters").agg(F.avg(x_col).alias(x_col), F.avg(y_col).alias(y_col))


def nearest_centre(points: DataFrame, centroids: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Label points by nearest centroid (ties to the lower label) with ``distance_m``.

    Centroids are at most k rows; they are collected once (k is the size bound).
    """
    rows = centroids.select("k_clusters", "x", "y").orderBy("k_clusters").collect()
    labels = np.array([r[0] for r in rows], dtype="int32")
    centres = np.array([[r[1], r[2]] for r in rows], dtype="float64").reshape(-1, 2)
    out = assign_nearest(points, centres, x_col, y_col, "_idx", with_distance=True)
    mapping = points.sparkSession.createDataFrame(
        [(i, int(l)) for i, l in enumerate(labels)], "_idx int, k_clusters int")
    return (out.join(F.broadcast(mapping), "_idx")
            .withColumn("distance_m", F.sqrt("_d2")).drop("_idx", "_d2"))
