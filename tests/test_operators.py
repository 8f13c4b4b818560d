import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from bizlens.operators import frame as fr


@pytest.fixture()
def small(spark):
    # Rows made up for the test, with a null key, a null value and a repeated row.
    rows = [(1, "a", 10.0, 2, "2023-01-05"), (2, "b", None, 3, "2023-02-01"),
            (3, "a", 30.0, None, "2023-01-20"), (4, None, 40.0, 5, "2023-03-03"),
            (5, "b", 50.0, 6, "2023-02-14"), (5, "b", 50.0, 6, "2023-02-14")]
    return spark.createDataFrame(rows, "id long, g string, x double, n int, d string") \
        .withColumn("d", F.to_date("d"))


def test_dedupe_first_and_latest(small):
    first = {r["g"]: r["id"] for r in fr.dedupe_first(small, ["g"], ["d", "id"]).collect()}
    assert first == {"a": 1, "b": 2, None: 4}
    last = {r["g"]: r["id"] for r in fr.latest_per_key(small, "g", ["d", "id"]).collect()}
    assert last == {"a": 3, "b": 5, None: 4}


def test_fill_recode_align_select(small):
    filled = fr.fill_nulls(small, {"x": 0.0, "g": "none"}).collect()
    assert [r["x"] for r in filled].count(0.0) == 1 and [r["g"] for r in filled].count("none") == 1
    rec = small.select(fr.recode(F.col("g"), {"a": "A"}).alias("r")).collect()
    assert sorted(r["r"] for r in rec if r["r"]) == ["A", "A", "b", "b", "b"]
    aligned = fr.align_columns(small, ["x", "new", "id"])
    assert aligned.columns == ["x", "new", "id"] and aligned.first()["new"] == 0
    assert fr.select_by_type(small, "category").columns == ["g"]
    assert fr.drop_incomplete(small, ["x", "n"]).count() == 4


def test_zscore_and_iqr(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    flags = [r["v_outlier"] for r in fr.iqr_flags(df, ["v"]).orderBy("v").collect()]
    assert flags == [False, False, False, False, True]
    z = (np.array(vals) - np.mean(vals)) / np.std(vals, ddof=1)
    kept = fr.zscore_filter(df, ["v"], 1.5).count()
    assert kept == int((np.abs(z) < 1.5).sum())


def test_counts_shares_totals(small):
    vc = {r["g"]: (r["n"], r["percent"]) for r in fr.value_counts(small, "g").collect()}
    assert vc == {"a": (2, 40.0), "b": (3, 60.0)}
    sh = {r["g"]: r["share"] for r in fr.share_of_total(small, "g", "n").collect()}
    assert sh["b"] == pytest.approx(15 / 22)
    tot = {r["label"]: (r["total"], r["percent"]) for r in
           fr.column_totals(small, {"x": ("m", "x"), "n": ("m", "n")}).collect()}
    assert tot["x"][0] == 180.0 and tot["n"][0] == 22
    ratio = {r["g"]: r["pct"] for r in fr.ratio_of_sums(small, "g", "n", "x").collect()}
    assert ratio["a"] == pytest.approx(100 * 2 / 40)


def test_running_ratios_and_orders(spark, small):
    agg = spark.createDataFrame([(1, 10), (2, 5), (3, 5)], "k int, v long")
    rc = [r["v_from_here"] for r in fr.reverse_cumsum(agg, "k", "v").orderBy("k").collect()]
    assert rc == [20, 10, 5]
    st = [r["ratio"] for r in fr.step_ratio(agg, "k", "v").orderBy("k").collect()]
    assert st == [0.5, 1.0]
    ranks = [r[0] for r in small.select(fr.custom_rank(F.col("g"), ["b", "a"])).collect()]
    assert ranks == [2, 1, 2, 3, 1, 1]
    top = fr.top_groups(small, ["g"], "n", 1).collect()
    assert top[0]["g"] == "b" and top[0]["total"] == 15
    assert fr.concentration(small, "g", "n", 1) == pytest.approx(15 / 22)


def test_seasonal_and_union(small):
    sm = {(r["month"], r["g"]): (r["mean"], r["month_name"]) for r in fr.seasonal_mean(small, "d", "g", "n").collect()}
    assert sm[(2, "b")] == (5.0, "February")
    assert fr.union_all(small.select("id"), small.select("g")).count() == 12


def test_scaled_target_matches_plain_fit(spark):
    from bizlens.operators import linear
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2))
    y = 3 + x @ np.array([2.0, -1.0]) + rng.normal(scale=0.5, size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)],
                               "a double, b double, y double")
    feats = {"a": F.col("a"), "b": F.col("b")}
    plain = linear.fit_ols(df, feats, F.col("y"))
    scaled = linear.fit_scaled_target(df, feats, F.col("y"))
    for k in ["(Intercept)", "a", "b"]:
        assert scaled.coef[k] == pytest.approx(plain.coef[k])
        assert scaled.stderr[k] == pytest.approx(plain.stderr[k])
