import pytest

from bizlens.plans import boutique as bq
from tests.conftest import data_root
from tests.support import assert_matches_sql, duckdb_rows

CASES = [
    (bq.eligible_products, bq.ELIGIBLE_PRODUCTS_SQL),
    (bq.product_shortlist, bq.PRODUCT_SHORTLIST_SQL),
    (bq.plan_audit, bq.PLAN_AUDIT_SQL),
    (bq.discount_allocation, bq.DISCOUNT_ALLOCATION_SQL),
    (bq.plan_scores, bq.PLAN_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_boutique_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_layout_plans_obey_rules(spark, folder, tmp_path):
    from bizlens.operators import placement as pl
    data_dir = f"{data_root()}/{folder}"
    plans = bq.store_layout_plans(spark, data_dir, str(tmp_path)).collect()
    _, prods = duckdb_rows("SELECT DISTINCT store_id, style_fabric_color, comm_category_subgroup, Gender, "
                           "birth_season FROM boutique_products", data_dir)
    info = {(s, p): (c, g, b == pl.NEW_SEASON) for s, p, c, g, b in prods}
    zone = {s: z for z in pl.ZONES for s in z[1]}
    by_store = {}
    for r in plans:
        by_store.setdefault(r["store_id"], []).append(r)
    stores = {s for s, _ in info}
    no_plan = {r[0] for r in spark.read.parquet(f"{tmp_path}/no_plan").collect()}
    assert set(by_store) | no_plan == stores and not set(by_store) & no_plan
    for store, rows in by_store.items():
        assert sorted(r["slot"] for r in rows) == list(range(88))
        assert len({r["style_fabric_color"] for r in rows}) == 88
        new = female = disc = 0
        for r in rows:
            cat, gender, is_new = info[(store, r["style_fabric_color"])]
            _, _, cats, excluded, new_only = zone[r["slot"]]
            assert cat in cats and gender != excluded and (is_new or not new_only)
            new += is_new
            female += gender == "Female"
            if r["discounted"]:
                disc += 1
                assert r["slot"] >= 4 and not is_new
        assert new >= 62 and female >= 44 and disc <= 13
    assert by_store, "expected at least one store with a feasible plan"
