import re

import pytest

from bizlens.plans import store
from tests.conftest import data_root
from tests.support import assert_matches_sql, duckdb_rows

CASES = [
    (store.chat_routing, store.CHAT_ROUTING_SQL),
    (store.survey_decode, store.SURVEY_DECODE_SQL),
    (store.member_registry, store.MEMBER_REGISTRY_SQL),
    (store.basket_totals, store.BASKET_TOTALS_SQL),
    (store.order_pricing_ledger, store.ORDER_PRICING_LEDGER_SQL),
    (store.seasonal_member_spend, store.SEASONAL_MEMBER_SPEND_SQL),
    (store.member_last_order, store.MEMBER_LAST_ORDER_SQL),
    (store.return_decisions, store.RETURN_DECISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_discount_codes_stable(spark, sf001):
    codes = {r["userid"]: r["code"] for r in store.discount_codes(spark, sf001).collect()}
    _, members = duckdb_rows(store.DISCOUNT_CODE_MEMBERS_SQL, sf001)
    assert set(codes) == {m[0] for m in members}
    assert all(re.fullmatch(r"[A-Z0-9]{6}", c) for c in codes.values())
    small = {r["userid"]: r["code"] for r in store.discount_codes(spark, f"{data_root()}/sf0.001").collect()}
    assert all(codes[u] == c for u, c in small.items() if u in codes)


def test_wholesale_price_examples(spark):
    from pyspark.sql import functions as F

    from bizlens.operators.rules import member_price
    df = spark.createDataFrame([(s,) for s in ["189", "190", "490", "491", "990", "991"]], "s string")
    got = [r[0] for r in df.select(member_price(F.lit("wholesaler"),
                                                F.col("s").cast("decimal(28,2)"))).collect()]
    assert [str(x) for x in got] == ["199.00", "190.00", "490.00", "451.72", "910.80", "832.44"]


def test_return_rules_example(spark):
    """Two orders (200 then 150), a 'recent' return with reason 1: refunded two
    days after the latest order, refunded with a 40 fee three days after."""
    import datetime as dt

    from pyspark.sql import functions as F

    from bizlens.operators import rules
    # Orders, returns and a member made up for the test.
    t0 = dt.datetime(2023, 3, 1, 10, 0)
    ledger = spark.createDataFrame(
        [("ann", t0, 1, 200), ("ann", t0 + dt.timedelta(days=1), 2, 150)],
        "user string, request_time timestamp_ntz, request_id long, amount int") \
        .withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    returns = spark.createDataFrame(
        [(10, t0 + dt.timedelta(days=3), "ann", "recent", 1),
         (11, t0 + dt.timedelta(days=4), "ann", "recent", 1),
         (12, t0, "ann", "recent", 1)],
        "request_id long, request_time timestamp_ntz, user string, order_choice string, reason int")
    members = spark.createDataFrame([("ann", "regular")], "userid string, usertype string")
    hist = rules.return_history(returns, ledger)
    got = {r["request_id"]: (r["outcome"], r["fee"])
           for r in rules.decide_returns(returns, hist, members).collect()}
    assert got[10] == ("refund", None)
    assert got[11][0] == "refund_fee" and str(got[11][1]) == "40.00"
    assert got[12] == ("no_orders", None)


def test_kid_clusters_are_a_fixed_point(spark, sf001):
    import numpy as np
    got = store.member_kid_clusters(spark, sf001).collect()
    _, kids = duckdb_rows(
        "WITH s AS (SELECT *, lower(trim(userid)) AS name, lower(trim(Kid_Gender)) AS g FROM store_signups "
        "WHERE lower(trim(usertype)) = 'regular' AND Kid_Age IS NOT NULL AND g IN ('male', 'female', 'other')) "
        "SELECT name, arg_max(Kid_Age, (signup_time, signup_id)) FROM s GROUP BY name", sf001)
    _, spend = duckdb_rows(f"WITH {store.BASKETS_SQL} SELECT usr, sum(subtotal) FROM baskets GROUP BY usr", sf001)
    spend = {u: float(v) for u, v in spend}
    names = sorted(k for k, _ in kids)
    age = np.array([dict(kids)[n] for n in names], dtype=float)
    sp = np.array([spend.get(n, 0.0) for n in names])
    x = np.column_stack([(age - age.mean()) / age.std(), (sp - sp.mean()) / sp.std()])
    cl = {r["userid"]: r["cluster"] for r in got}
    assert set(cl) == set(names)
    lab = np.array([cl[n] for n in names])
    centres = np.array([x[lab == j].mean(axis=0) for j in range(3)])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (np.argmin(d, axis=1) == lab).all()
    assert list(np.argsort(centres[:, 0], kind="stable")) == [0, 1, 2]


def test_request_batch_covers_every_request(spark, sf001):
    out = store.store_request_batch(spark, sf001).collect()
    _, n = duckdb_rows("SELECT count(DISTINCT request_id) FROM store_requests", sf001)
    assert len(out) == n[0][0]
    assert len({r["request_id"] for r in out}) == len(out)


def test_registry_and_ledger_can_run_again(spark, sf001, tmp_path):
    for job, table in ((store.member_registry, "members"), (store.order_pricing_ledger, "ledger")):
        out = str(tmp_path / table)
        added = job(spark, sf001, out).count()
        assert added > 0
        assert job(spark, sf001, out).count() == 0
        assert spark.read.parquet(f"{out}/{table}").count() == added


def test_later_signups_keep_earlier_members(spark, sf001, tmp_path):
    signups = spark.read.parquet(f"{sf001}/store_signups.parquet")
    for day, part in enumerate(("signup_id % 2 = 0", "signup_id % 2 = 1")):
        signups.where(part).write.parquet(f"{tmp_path}/day{day}/store_signups.parquet")
    first = store.member_registry(spark, f"{tmp_path}/day0", f"{tmp_path}/out").count()
    second = store.member_registry(spark, f"{tmp_path}/day1", f"{tmp_path}/out").count()
    members = spark.read.parquet(f"{tmp_path}/out/members")
    assert second > 0 and members.count() == first + second == members.select("userid").distinct().count()
    rejected = spark.read.parquet(f"{tmp_path}/out/rejected_signups")
    assert rejected.where("signup_id % 2 = 1 and reason = 'name_taken'").count() > 0
    assert sorted(r["signup_id"] for r in members.select("signup_id").union(rejected.select("signup_id")).collect()) \
        == sorted(r["signup_id"] for r in signups.select("signup_id").collect())
