"""Ranges of operation times that hold with a stated probability, so that operating rooms can be booked.

One forest predicts a case's minutes, a second how far off the first usually is for such a case. Training cases
that neither forest has seen then tell how many of these usual errors the range must reach to either side.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.hashing import hash_fold, is_test_by_hash
from bizlens.operators.features import sql_stage
from bizlens.operators.quantiles import exact_quantiles
from bizlens.plans.surgery import MODEL_NUMERIC, MODEL_ONE_HOT, TEST_RATIO, model_frame
from bizlens.session import materialize, run_dir
from bizlens.sources.tables import read_table

LEAST_ERROR = 1.0


def fit_ranges(train: DataFrame, probability: float = 0.9, trees: int = 50, depth: int = 10) -> PipelineModel:
    """A saveable model that adds ``low`` and ``high`` to rows of ``model_frame``; it needs no operation times to do so.

    Three in five training cases fit the minutes, one in five the usual error, and one in five the reach. Each side
    misses at most half of the allowed share. If a part has no cases, or fewer than a
    forest needs for the number of codes, all training cases stand in for it."""
    part, error = hash_fold("CASEID", 5), F.col("OPTIME") - F.col("middle")

    def chosen(rows: DataFrame, condition: Column, least: int = 1) -> DataFrame:
        some = rows.where(condition)
        return rows if some.count() < least else some

    indexer = StringIndexer(inputCols=MODEL_ONE_HOT, outputCols=[f"{c}_idx" for c in MODEL_ONE_HOT], handleInvalid="keep", stringOrderType="alphabetAsc")
    features = Pipeline(stages=[indexer, VectorAssembler(inputCols=[*MODEL_NUMERIC, *indexer.getOutputCols()], outputCol="features",
                                                         handleInvalid="keep")]).fit(train)
    rows = features.transform(train).transform(materialize)
    levels = max(map(len, features.stages[0].labelsArray))

    def forest(label: str, prediction: str) -> RandomForestRegressor:
        return RandomForestRegressor(labelCol=label, predictionCol=prediction, numTrees=trees, maxDepth=depth, minInstancesPerNode=5,
                                     maxBins=max(32, levels + 1), seed=42)

    middle = forest("OPTIME", "middle").fit(chosen(rows, part < 3, levels + 1))
    rest = middle.transform(rows)
    usual = forest("error", "usual_error").fit(chosen(rest, part == 3, levels + 1).withColumn("error", F.abs(error)))
    reach = chosen(usual.transform(rest), part == 4).select((error / F.greatest("usual_error", F.lit(LEAST_ERROR))).alias("reach")).transform(materialize)
    n = reach.count()
    miss = math.floor((n + 1) * (1 - probability) / 2)
    place = max(miss - 1, 0) / max(n - 1, 1)
    low, high = exact_quantiles(reach, "reach", [place, 1 - place])
    bounds = sql_stage(f"SELECT *, greatest(middle + ({low!r}D) * greatest(usual_error, {LEAST_ERROR}D), 0D) AS low, "
                       f"greatest(middle + ({high!r}D) * greatest(usual_error, {LEAST_ERROR}D), 0D) AS high FROM __THIS__")
    return PipelineModel([*features.stages, middle, usual, bounds])


def surgery_time_ranges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The range of minutes that each held-out operation takes with 90% probability.

    Writes the share of cases inside their range and the mean width per procedure code, and saves the fitted model."""
    out_dir = out_dir or run_dir(spark, "surgery_time_ranges")
    cases = model_frame(read_table(spark, data_dir, "surgical_cases"))
    test = is_test_by_hash("CASEID", TEST_RATIO)
    fit_ranges(cases.where(~test)).write().save(f"{out_dir}/model")
    PipelineModel.load(f"{out_dir}/model").transform(cases.where(test)).select("CASEID", "CPT", "OPTIME", "low", "high") \
        .write.mode("errorifexists").parquet(f"{out_dir}/ranges")
    ranges = spark.read.parquet(f"{out_dir}/ranges")
    inside = F.col("OPTIME").between(F.col("low"), F.col("high")).cast("double")
    ranges.groupBy(F.col("CPT").cast("int").alias("CPT")).agg(F.count("*").alias("cases"), F.avg(inside).alias("share_inside"),
                                                              F.avg(F.col("high") - F.col("low")).alias("mean_width")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/procedures")
    return ranges.drop("CPT")
