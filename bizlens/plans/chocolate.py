"""Chocolate bar ratings: cocoa percentage cleaning, company and origin group
encodings, correlation principal components and a complexity-tuned regression
tree of the high-rating flag.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.hashing import hash_fold
from bizlens.operators import linear, pruning, tuning
from bizlens.session import run_dir
from bizlens.sources.tables import read_table

HIGH_RATING, LOW_RATING = 3.5, 2.5


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chocolate_bars")


def group_encode(bars: DataFrame) -> DataFrame:
    """Cocoa percent as a number, company bar count and mean rating, origin
    mean rating (own bar included) and high/low rating flags."""
    percent = F.regexp_replace("Percent", "%", "").try_cast("double")
    company = bars.groupBy("Company").agg(F.count("*").alias("company_bars"),
                                          F.avg("Rating").alias("company_mean_rating"))
    origin = bars.groupBy(F.col("Broad_origin").alias("_origin")).agg(
        F.avg("Rating").alias("origin_mean_rating"))
    out = bars.join(company, "Company", "left").join(
        origin, bars["Broad_origin"].eqNullSafe(origin["_origin"]), "left")
    return out.withColumn("_percent", percent).drop("Percent", "_origin") \
        .withColumnRenamed("_percent", "percent") \
        .withColumn("high", (F.col("Rating") > HIGH_RATING).cast("int")) \
        .withColumn("low", (F.col("Rating") < LOW_RATING).cast("int"))


def chocolate_group_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned cocoa percent, group rating statistics and rating flags per bar."""
    return group_encode(_bars(spark, data_dir)).select(
        "bar_id", "percent", "company_bars", "company_mean_rating", "origin_mean_rating",
        "high", "low")


PCA_VARIABLES = ["REF", "Date", "percent", "Rating", "company_mean_rating"]


def correlation_pca(df: DataFrame, variables: list[str]):
    """Eigen-decomposition of the correlation matrix of complete rows, from
    one pass of centered cross-products. Returns (means, sds, loadings,
    eigenvalues) with components ordered by eigenvalue, each signed so its
    largest absolute loading is positive."""
    feats = {v: F.col(v) for v in variables[1:]}
    m = linear.centered_moments(df, feats, F.col(variables[0]))
    k = len(variables)
    idx = [k - 1] + list(range(k - 1))  # moments hold the features first, then the label
    cross = m.cross[np.ix_(idx, idx)]
    means = m.means[idx]
    sd = np.sqrt(np.diag(cross) / (m.n - 1))
    corr = cross / (m.n - 1) / np.outer(sd, sd)
    vals, vecs = np.linalg.eigh(corr)
    idx = np.argsort(-vals, kind="stable")
    vals, vecs = vals[idx], vecs[:, idx]
    for j in range(k):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return means, sd, vecs, np.clip(vals, 0.0, None)


def chocolate_pca(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loadings and standard deviations of the correlation principal
    components of numeric bar attributes; writes per-bar component scores."""
    out_dir = out_dir or run_dir(spark, "chocolate_pca")
    enc = group_encode(_bars(spark, data_dir)).select("bar_id", *PCA_VARIABLES).na.drop()
    means, sd, vecs, vals = correlation_pca(enc, PCA_VARIABLES)
    k = len(PCA_VARIABLES)
    z = [(F.col(v).cast("double") - F.lit(float(means[i]))) / F.lit(float(sd[i]))
         for i, v in enumerate(PCA_VARIABLES)]
    scores = [sum((z[i] * F.lit(float(vecs[i, j])) for i in range(k)), F.lit(0.0)).alias(f"pc{j + 1}")
              for j in range(k)]
    enc.select("bar_id", *scores).write.mode("errorifexists").parquet(f"{out_dir}/scores")
    rows = [(j + 1, PCA_VARIABLES[i], float(vecs[i, j]), float(np.sqrt(vals[j])))
            for j in range(k) for i in range(k)]
    return spark.createDataFrame(rows, "component int, variable string, loading double, sdev double")


TREE_CATEGORICAL = ["Company", "Broad_origin", "Type"]
TREE_NUMERIC = ["percent", "company_bars", "company_mean_rating", "origin_mean_rating"]
COMPLEXITY_GRID = [0.0, 0.0001, 0.0002, 0.0005, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05]


def _full_tree(max_bins: int) -> Pipeline:
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
              for c in TREE_CATEGORICAL]
    stages.append(VectorAssembler(inputCols=TREE_NUMERIC + [f"{c}_idx" for c in TREE_CATEGORICAL],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(DecisionTreeRegressor(labelCol="high", featuresCol="features", maxDepth=10,
                                        minInstancesPerNode=5, maxBins=max_bins, leafCol="leaf", seed=42))
    return Pipeline(stages=stages)


def tree_frame(bars: DataFrame) -> DataFrame:
    enc = group_encode(bars).select("bar_id", "high", *TREE_NUMERIC, *TREE_CATEGORICAL)
    return enc.na.fill(-1.0, subset=TREE_NUMERIC).na.fill("(none)", subset=TREE_CATEGORICAL)


def tuned_rating_tree(spark: SparkSession, frame: DataFrame, folds: int = 5):
    """Choose the complexity with the lowest cross-validated error (the larger one on ties), then refit on
    all rows. A branch must lower the error by that part of the total for every leaf it adds. One tree per fold
    serves all complexities."""
    levels = frame.agg(*[F.count_distinct(c).alias(c) for c in TREE_CATEGORICAL]).first()
    max_bins = max(32, max(levels[c] for c in TREE_CATEGORICAL) + 2)
    data = frame.withColumn("fold", hash_fold("bar_id", folds)).cache()
    settings = [{"complexity": c} for c in COMPLEXITY_GRID]
    records = pruning.pruned_fold_scores(data, "fold", settings, "high", [], lambda s: _full_tree(max_bins),
                                         lambda nodes, s: pruning.weak_branches(nodes, s["complexity"]))
    cv = tuning.ranked_fold_table(spark, records, ["complexity"],
                                  schema="complexity double, fold int, mse double, mean_mse double, rank int")
    best = min(records, key=lambda r: (sum(x["mse"] for x in records if x["setting"] == r["setting"]),
                                       -r["complexity"]))["complexity"]
    model = pruning.fit_pruned(_full_tree(max_bins), data, lambda nodes: pruning.weak_branches(nodes, best))
    data.unpersist()
    return model, cv, best


def leaf_summary(model, frame: DataFrame) -> DataFrame:
    """Bars, high-rating share and prediction per tree leaf."""
    scored = model.transform(frame)
    return scored.groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count("*").alias("bars"), F.avg("high").alias("high_share"),
        F.first("prediction").alias("prediction"))


def chocolate_rating_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regression tree of the high-rating flag with complexity chosen by
    five-fold cross-validation; writes the search and returns leaf summaries."""
    out_dir = out_dir or run_dir(spark, "chocolate_rating_tree")
    frame = tree_frame(_bars(spark, data_dir))
    model, cv, best = tuned_rating_tree(spark, frame)
    cv.write.mode("errorifexists").parquet(f"{out_dir}/complexity_search")
    return leaf_summary(model, frame).withColumn("complexity", F.lit(best))


def chocolate_rating_drivers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What drives ratings: writes group encodings, PCA loadings and the tuned
    tree's leaves, and returns the tree's ranked feature importances."""
    out_dir = out_dir or run_dir(spark, "chocolate_rating_drivers")
    bars = _bars(spark, data_dir)
    chocolate_group_encoding(spark, data_dir).write.mode("errorifexists").parquet(f"{out_dir}/encodings")
    chocolate_pca(spark, data_dir, f"{out_dir}/pca").write.mode("errorifexists").parquet(f"{out_dir}/loadings")
    frame = tree_frame(bars)
    model, cv, _ = tuned_rating_tree(spark, frame)
    cv.write.mode("errorifexists").parquet(f"{out_dir}/complexity_search")
    leaf_summary(model, frame).write.mode("errorifexists").parquet(f"{out_dir}/leaves")
    names = TREE_NUMERIC + TREE_CATEGORICAL
    imp = model.stages[-1].featureImportances.toArray()
    df = spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)],
                               "feature string, importance double")
    return df.select("feature", "importance", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), "feature")).cast("int").alias("rank"))


CHOCOLATE_GROUP_ENCODING_SQL = """
SELECT bar_id, TRY_CAST(replace(Percent, '%', '') AS DOUBLE) AS percent,
       count(*) OVER (PARTITION BY Company) AS company_bars,
       avg(Rating) OVER (PARTITION BY Company) AS company_mean_rating,
       avg(Rating) OVER (PARTITION BY Broad_origin) AS origin_mean_rating,
       CAST(Rating > 3.5 AS INTEGER) AS high, CAST(Rating < 2.5 AS INTEGER) AS low
FROM chocolate_bars
"""
