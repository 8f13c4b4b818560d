import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from bizlens.plans import surgery_ranges as sr
from bizlens.sources.tables import read_table


def test_saved_model_scores_new_cases_without_times(spark, sf001, tmp_path):
    got = sr.surgery_time_ranges(spark, sf001, str(tmp_path))
    planned = sr.model_frame(read_table(spark, sf001, "surgical_cases")).drop("OPTIME").withColumnRenamed("CASEID", "id")
    again = PipelineModel.load(f"{tmp_path}/model").transform(planned).select(F.col("id").alias("CASEID"), F.col("low").alias("l"), F.col("high").alias("h"))
    assert got.join(again, "CASEID").where((F.abs(F.col("low") - F.col("l")) > 1e-9) | (F.abs(F.col("high") - F.col("h")) > 1e-9)).count() == 0
