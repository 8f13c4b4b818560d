import numpy as np
import pytest


def test_shap_adds_up(spark):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from bizlens.operators import shap
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3))
    y = ((x[:, 0] + 0.5 * x[:, 1] > 0)).astype(float)
    df = spark.createDataFrame([(i, *map(float, x[i]), float(y[i])) for i in range(200)],
                               "id long, a double, b double, c double, label double")
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=3).fit(df)
    import tempfile
    forest = shap.read_forest_nodes(spark, model, tempfile.mkdtemp() + "/f")
    attr = shap.forest_shap(df, "id", "features", forest, ["a", "b", "c"]).groupBy("id").agg(
        F.sum("shap").alias("s"), F.first("base_value").alias("base"))
    pred = model.transform(df).select("id", vector_to_array("probability")[1].alias("p"))
    for r in attr.join(pred, "id").collect():
        assert r["s"] + r["base"] == pytest.approx(r["p"], abs=1e-9)


def test_shap_values_equal_the_sum_over_all_feature_subsets():
    """Against the definition: the mean gain of knowing a feature over all subsets of the others."""
    from itertools import combinations
    from math import factorial

    from bizlens.operators import shap
    rng = np.random.default_rng(4)

    def grown(depth: int) -> dict:
        nodes = []

        def grow(cover: float, level: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0.0, -1, -1, cover, rng.random()])
            if level < depth and rng.random() < 0.9:
                part = rng.uniform(0.1, 0.9)
                nodes[at][:4] = [rng.integers(4), rng.normal(), grow(cover * part, level + 1), grow(cover * (1 - part), level + 1)]
            return at

        grow(100.0, 0)
        feat, thr, left, right, cover, value = map(np.array, zip(*nodes))
        return {"feat": feat, "thr": thr, "left": left, "right": right, "cover": cover, "value": value}

    def expected(tree: dict, x: np.ndarray, known: set, node: int = 0) -> float:
        left, right = tree["left"][node], tree["right"][node]
        if left < 0:
            return tree["value"][node]
        if tree["feat"][node] in known:
            return expected(tree, x, known, left if x[tree["feat"][node]] <= tree["thr"][node] else right)
        return sum(tree["cover"][c] * expected(tree, x, known, c) for c in (left, right)) / tree["cover"][node]

    forest, rows = [grown(d) for d in (0, 1, 3, 6)], rng.normal(size=(20, 5))
    rows[3, 1] = np.nan
    got = shap.shap_values(rows, shap.path_table(forest), 5)
    for x, values in zip(rows, got):
        for f in range(5):
            rest = [g for g in range(5) if g != f]
            want = sum(factorial(n) * factorial(4 - n) / factorial(5) * (expected(t, x, {*s, f}) - expected(t, x, set(s)))
                       for n in range(5) for s in combinations(rest, n) for t in forest) / len(forest)
            assert values[f] == pytest.approx(want, abs=1e-12)
