import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from bizlens.plans import shop_growth as sg
from tests.conftest import data_root
from tests.support import assert_matches_sql

CASES = [
    (sg.bought_together, sg.BOUGHT_TOGETHER_SQL),
    (sg.revenue_change_drivers, sg.REVENUE_CHANGE_DRIVERS_SQL),
    (sg.cohort_lifetime_profit, sg.COHORT_LIFETIME_PROFIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_growth_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_effects_add_up_to_the_revenue_change(spark, sf001):
    for r in sg.revenue_change_drivers(spark, sf001).collect():
        change = float(r["revenue"] - r["previous_revenue"])
        assert r["quantity_effect"] + r["price_effect"] + r["range_effect"] == pytest.approx(change, abs=1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_model_scores_every_held_out_buyer(spark, tmp_path, folder):
    got = sg.buyer_return_model(spark, f"{data_root()}/{folder}", str(tmp_path))
    features = spark.read.parquet(f"{tmp_path}/features")
    assert got.count() == got.select("user_id").distinct().count() == features.where(sg.is_test_by_hash("user_id", 0.2)).count()
    assert got.where("probability is null or probability not between 0 and 1 or label not in (0, 1)").count() == 0
    again = PipelineModel.load(f"{tmp_path}/model").transform(features).select("user_id", vector_to_array("probability")[1].alias("p"))
    assert got.join(again, "user_id").where(F.abs(F.col("p") - F.col("probability")) > 1e-12).count() == 0
    if folder == "sf0.01":
        assert spark.read.parquet(f"{tmp_path}/roc_area").first()[0] > 0.6


def test_history_ends_at_the_cutoff(spark):
    rows = [(1, 10, 5, "2021-01-01", 2.0, 30), (1, 11, 6, "2021-03-01", 9.0, 30), (2, 12, 5, "2021-01-05", 1.0, None), (3, 13, 5, "2021-03-02", 1.0, 20)]
    lines = spark.createDataFrame(rows, "user_id long, order_id long, product_id long, event_date string, price double, age int") \
        .withColumn("event_date", F.to_date("event_date"))
    cutoff = F.lit("2021-02-01").cast("date")
    got = {r["user_id"]: r for r in sg.buyer_history(lines, cutoff).collect()}
    assert {u: r["label"] for u, r in got.items()} == {1: 1, 2: 0}
    before = {r["user_id"]: r for r in sg.buyer_history(lines.where("event_date <= '2021-02-01'"), cutoff).collect()}
    assert all(got[u][c] == before[u][c] for u in got for c in sg.HISTORY)
