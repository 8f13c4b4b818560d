"""Tree Shapley values for Spark tree ensembles (Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles", 2018).

The fitted forest is saved with Spark's own model writer and its node table
read back (trees × nodes, bounded by the model's size). Its root-to-leaf ways
become one table, against which ``mapInPandas`` evaluates whole batches of rows.
Features that are not known yet follow both branches by their training weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows are evaluated in blocks of about this many (row, leaf, feature) values.
BLOCK_VALUES = 500_000


def read_forest_nodes(spark: SparkSession, model, path: str, positive: int = 1) -> list[dict]:
    """Nodes of every tree of a saved classification forest: split feature,
    threshold (left when value <= threshold), children, cover and the leaf's
    positive-class probability."""
    model.write().save(path)
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    trees: dict[int, dict] = {}
    for r in rows:
        t = trees.setdefault(r["treeID"], {})
        stats = list(r["impurityStats"])
        cover = float(sum(stats))
        value = stats[positive] / cover if cover > 0 and len(stats) > positive else 0.0
        split = r["split"]
        thr = split["leftCategoriesOrThreshold"]
        t[r["id"]] = (split["featureIndex"], float(thr[0]) if thr else 0.0,
                      r["leftChild"], r["rightChild"], cover, value)
    out = []
    for tid in sorted(trees):
        nodes = trees[tid]
        n = max(nodes) + 1
        arr = {k: np.zeros(n) for k in ["thr", "cover", "value"]}
        arr.update({k: np.full(n, -1, dtype=int) for k in ["feat", "left", "right"]})
        for i, (f, thr, left, right, cover, value) in nodes.items():
            arr["feat"][i], arr["thr"][i], arr["left"][i], arr["right"][i] = f, thr, left, right
            arr["cover"][i], arr["value"][i] = cover, value
        out.append(arr)
    return out


@dataclass(frozen=True)
class PathTable:
    """Every way from a root to a leaf. A row of the arrays is one leaf, a column one feature on its way.

    A row of data follows the way at a feature if its value lies in (``low``, ``high``]; ``share`` is the part of
    the training weight that does. Short ways are filled up with conditions that always hold.
    """
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray
    value: np.ndarray


def path_table(forest: list[dict]) -> PathTable:
    """The ways of all trees; leaf values are divided by the number of trees. Splits on the same feature are merged."""
    found = []
    for tree in forest:
        open_nodes = [(0, {})]
        while open_nodes:
            node, way = open_nodes.pop()
            if tree["left"][node] < 0:
                found.append((way, tree["value"][node] / len(forest)))
                continue
            feature, at = int(tree["feat"][node]), tree["thr"][node]
            low, high, share = way.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in ((tree["left"][node], (low, min(high, at))), (tree["right"][node], (max(low, at), high))):
                part = tree["cover"][child] / tree["cover"][node]
                open_nodes.append((child, way | {feature: (*bounds, share * part)}))
    width = max(1, *(len(way) for way, _ in found))
    rows = [[(f, *c) for f, c in way.items()] + [(0, -np.inf, np.inf, 1.0)] * (width - len(way)) for way, _ in found]
    feature, low, high, share = np.moveaxis(np.array(rows, dtype=float), 2, 0)
    return PathTable(feature.astype(int), low, high, share, np.array([v for _, v in found]))


def shap_values(x: np.ndarray, paths: PathTable, n_features: int) -> np.ndarray:
    """Shapley values of all rows of ``x``: one row each, one column per feature.

    A feature's value at one leaf averages, over all orders in which features become known, what knowing it adds.
    That average is the integral over t from 0 to 1 of the product of (1 - t) * share + t * followed over the
    other features, a polynomial that Gauss-Legendre points integrate exactly.
    """
    width = paths.feature.shape[1]
    points, weights = np.polynomial.legendre.leggauss((width + 1) // 2)
    order = np.argsort(paths.feature, axis=None, kind="stable")
    used, starts = np.unique(paths.feature.ravel()[order], return_index=True)
    out = np.zeros((len(x), n_features))
    step = max(1, BLOCK_VALUES // paths.feature.size)
    for begin in range(0, len(x), step):
        at = x[begin:begin + step][:, paths.feature]
        followed = (~(at <= paths.low) & ((at <= paths.high) | np.isinf(paths.high))).astype(float)
        gain = followed - paths.share
        others = np.zeros_like(gain)
        for t, weight in zip((points + 1) / 2, weights / 2):
            factor = paths.share + t * gain
            before, after = np.ones_like(factor), np.ones_like(factor)
            np.cumprod(factor[..., :-1], axis=2, out=before[..., 1:])
            after[..., :-1] = np.cumprod(factor[..., :0:-1], axis=2)[..., ::-1]
            others += weight * before * after
        parts = (others * gain * paths.value[:, None]).reshape(len(at), -1)
        out[begin:begin + step, used] = np.add.reduceat(parts[:, order], starts, axis=1)
    return out


def expected_value(tree: dict) -> float:
    leaves = tree["left"] < 0
    return float(np.sum(tree["cover"][leaves] * tree["value"][leaves]) / tree["cover"][0])


def forest_shap(df: DataFrame, id_col: str, vector_col: str, forest: list[dict],
                names: list[str]) -> DataFrame:
    """Per-row attributions (long form: id, feature, shap) of the forest's
    mean positive-class probability; attributions plus the base value add up
    to the row's prediction."""
    k = len(names)
    base = float(np.mean([expected_value(t) for t in forest]))
    from pyspark.ml.functions import vector_to_array
    rows = df.select(F.col(id_col).alias("_id"), vector_to_array(vector_col).alias("_x"))
    id_type = df.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("feature", T.StringType()),
                           T.StructField("shap", T.DoubleType()),
                           T.StructField("base_value", T.DoubleType())])

    paths = path_table(forest)

    def attribute(batches):
        for pdf in batches:
            x = np.array(pdf["_x"].tolist(), dtype=float).reshape(len(pdf), k)
            yield pd.DataFrame({id_col: pdf["_id"].repeat(k).array, "feature": np.tile(names, len(pdf)),
                                "shap": shap_values(x, paths, k).ravel(), "base_value": base})

    return rows.mapInPandas(attribute, schema)
