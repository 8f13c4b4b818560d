"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

Trees are grown from small row samples: each tree keeps the ``sample_size``
rows with the smallest seeded hash among a hash-sampled candidate set, so a
tree never sees more than a bounded number of rows wherever they live. Trees
are grown in a grouped pandas function (one group per tree), gathered (100
trees × at most 2·sample_size nodes) and used to score every row in
Arrow batches with vectorized traversal.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.hashing import seeded_uniform

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Average path length of an unsuccessful binary-search-tree lookup, c(n)."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


NODE_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()), T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.IntegerType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()), T.StructField("right", T.IntegerType()),
    T.StructField("size", T.IntegerType())])


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx)])
        if depth >= limit or len(idx) <= 1:
            return me
        sub = x[idx]
        spread = sub.max(axis=0) - sub.min(axis=0)
        usable = np.flatnonzero(spread > 0)
        if usable.size == 0:
            return me
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        thr = float(rng.uniform(lo, hi))
        go_left = sub[:, f] < thr
        nodes[me][0], nodes[me][1] = f, thr
        nodes[me][2] = build(idx[go_left], depth + 1)
        nodes[me][3] = build(idx[~go_left], depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return nodes


def fit_isolation_forest(df: DataFrame, id_col: str, features: list[str], trees: int = 100,
                         sample_size: int = 256, seed: int = 42) -> pd.DataFrame:
    """Grow the forest; returns the node table (bounded by trees × 2·sample_size)."""
    n = df.count()
    psi = min(sample_size, n)
    p_tree = min(1.0, 3.0 * psi / max(n, 1))
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x{i}")
            for i, c in enumerate(features)]
    rows = df.select(F.col(id_col).alias("_id"), *cols)
    if p_tree < 1.0:
        rows = rows.where(seeded_uniform(seed, "_id") < F.lit(min(1.0, trees * p_tree)))
    exploded = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    exploded = exploded.withColumn("_u", seeded_uniform(seed, "tree", "_id"))
    if p_tree < 1.0:
        exploded = exploded.where(F.col("_u") < F.lit(p_tree / min(1.0, trees * p_tree)))
    limit = int(math.ceil(math.log2(max(psi, 2))))
    k = len(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_u", "_id"]).head(psi)
        t = int(pdf["tree"].iloc[0])
        x = pdf[[f"x{i}" for i in range(k)]].to_numpy(dtype=float)
        nodes = _grow(x, np.random.default_rng([seed, t]), limit)
        return pd.DataFrame([(t, i, *node) for i, node in enumerate(nodes)],
                            columns=[f.name for f in NODE_SCHEMA.fields])

    return exploded.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()


def score_isolation_forest(df: DataFrame, id_col: str, features: list[str],
                           nodes: pd.DataFrame, sample_size: int) -> DataFrame:
    """Mean path length, anomaly score 2^(-E[h]/c(ψ)) and label (-1 outlier
    when the score is above 0.5, else 1) for every row."""
    forest = []
    for _, g in nodes.groupby("tree"):
        g = g.sort_values("node")
        forest.append((g["feature"].to_numpy(), g["threshold"].to_numpy(),
                       g["left"].to_numpy(), g["right"].to_numpy(), g["size"].to_numpy()))
    norm = average_path(sample_size)
    k = len(features)

    def score(batches):
        for pdf in batches:
            x = pdf[[f"x{i}" for i in range(k)]].to_numpy(dtype=float)
            total = np.zeros(len(x))
            for feat, thr, left, right, size in forest:
                node = np.zeros(len(x), dtype=int)
                depth = np.zeros(len(x))
                active = feat[node] >= 0
                while active.any():
                    f = feat[node[active]]
                    go_left = x[active, f] < thr[node[active]]
                    node[active] = np.where(go_left, left[node[active]], right[node[active]])
                    depth[active] += 1
                    active = feat[node] >= 0
                total += depth + np.array([average_path(s) for s in size[node]])
            mean_depth = total / len(forest)
            s = np.power(2.0, -mean_depth / norm) if norm > 0 else np.full(len(x), 0.5)
            yield pd.DataFrame({id_col: pdf["_id"], "mean_depth": mean_depth, "score": s,
                                "label": np.where(s > 0.5, -1, 1).astype("int32")})

    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"x{i}")
            for i, c in enumerate(features)]
    id_type = df.schema[id_col].dataType
    out_schema = T.StructType([T.StructField(id_col, id_type), T.StructField("mean_depth", T.DoubleType()),
                               T.StructField("score", T.DoubleType()),
                               T.StructField("label", T.IntegerType())])
    return df.select(F.col(id_col).alias("_id"), *cols).mapInPandas(score, out_schema)
