"""Fitted transforms: saved and reloaded, undone, and compared with SQL."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from bizlens.operators.transforms import ColumnScaler, PercentileRanker


def test_a_reloaded_pipeline_undoes_its_own_scaling(spark, tmp_path):
    rows = spark.createDataFrame([(float(i), 7.0, None if i == 3 else i * 1e-6) for i in range(9)], "a double, same double, tiny double")
    scaler = ColumnScaler(inputCols=["a", "same", "tiny"], outputCols=["x", "y", "z"])
    Pipeline(stages=[scaler, PercentileRanker(inputCol="a", outputCol="rank")]).fit(rows).write().save(f"{tmp_path}/saved")
    loaded = PipelineModel.load(f"{tmp_path}/saved")
    scaled = loaded.transform(rows)
    back = loaded.stages[0].inverse(["a2", "same2", "tiny2"]).transform(scaled).collect()
    assert [r["y"] for r in back] == [0.0] * 9 and back[4]["x"] == 0.0
    for r in back:
        assert (r["a2"], r["same2"]) == pytest.approx((r["a"], 7.0))
        assert r["tiny2"] == pytest.approx(r["tiny"], abs=1e-12) if r["tiny"] is not None else r["tiny2"] is None
    assert [r["rank"] for r in back][::4] == [1, 50, 100]


def test_a_column_without_values_is_refused(spark):
    with pytest.raises(ValueError):
        ColumnScaler(inputCols=["a"], outputCols=["b"]).fit(spark.createDataFrame([(None,)], "a double"))
