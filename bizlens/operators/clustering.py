"""K-means that ends at a true fixed point.

Spark's KMeans seeds the centres (k-means||); Lloyd steps then run as plain
DataFrame passes (assign to the nearest centre with ties to the lower index,
average per cluster) until no centre moves, so every row's cluster centre is
the mean of its members and the nearest centre to it. An emptied cluster is
re-seeded with the row farthest from its centre.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _assign(cols: list[str], centres: list[list[float]]) -> Column:
    dist = [sum((F.col(c) - F.lit(float(ctr[i]))) ** 2 for i, c in enumerate(cols))
            for ctr in centres]
    best = F.lit(0)
    best_d = dist[0]
    for j in range(1, len(centres)):
        better = dist[j] < best_d
        best = F.when(better, F.lit(j)).otherwise(best)
        best_d = F.when(better, dist[j]).otherwise(best_d)
    return best


def lloyd_kmeans(df: DataFrame, cols: list[str], k: int, seed: int = 42,
                 max_iter: int = 10_000) -> tuple[DataFrame, list[list[float]]]:
    """Cluster rows into k groups; returns rows with ``cluster`` and the centres.

    Raises an error if the centres still move after ``max_iter`` steps."""
    data = df.cache()
    n = data.count()
    k = min(k, n)
    vec = VectorAssembler(inputCols=cols, outputCol="_v").transform(data)
    seedm = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=20).fit(vec)
    centres = [list(map(float, c)) for c in seedm.clusterCenters()]
    for _ in range(max_iter):
        assigned = data.withColumn("cluster", _assign(cols, centres))
        rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        new = [list(c) for c in centres]
        empty = [j for j in range(k) if j not in {r["cluster"] for r in rows}]
        far = []
        if empty:  # restart each from another row among those farthest from their own centres
            own = F.array(*(F.array(*map(F.lit, c)) for c in centres))[F.col("cluster")]
            away = sum((F.col(c) - own[i]) ** 2 for i, c in enumerate(cols))
            far = assigned.groupBy(*cols).agg(F.max(away).alias("_d")).orderBy(F.col("_d").desc(), *cols).limit(len(empty)).collect()
        got = {r["cluster"]: [float(r[c]) for c in cols] for r in rows}
        for j in range(k):
            if j in got:
                new[j] = got[j]
            elif far:
                row = far.pop(0)
                new[j] = [float(row[c]) for c in cols]
        if new == centres:
            return data.withColumn("cluster", _assign(cols, centres)), centres
        centres = new
    raise RuntimeError(f"the cluster centres still move after {max_iter} steps")


def renumber(clustered: DataFrame, centres: list[list[float]]) -> tuple[DataFrame, list[list[float]]]:
    """Number clusters by ascending centre, first coordinate first."""
    order = sorted(range(len(centres)), key=lambda j: centres[j])
    mapping = {old: new for new, old in enumerate(order)}
    expr = F.lit(None).cast("int")
    for old, new in mapping.items():
        expr = F.when(F.col("cluster") == old, F.lit(new)).otherwise(expr)
    return clustered.withColumn("cluster", expr), [centres[j] for j in order]
