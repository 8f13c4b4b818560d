import math

import pytest

from bizlens.plans import price_test as pt
from tests.conftest import data_root
from tests.support import assert_matches_sql, duckdb_rows

CASES = [
    (pt.visit_arm_audit, pt.VISIT_ARM_AUDIT_SQL),
    (pt.covariate_balance, pt.COVARIATE_BALANCE_SQL),
    (pt.segment_lift, pt.SEGMENT_LIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_decision_matches_welch(spark, sf001):
    _, rows = duckdb_rows(f"WITH {pt.KEPT_VISITS_SQL} SELECT test, revenue FROM kept", sf001)
    arms = {0: [], 1: []}
    for t, r in rows:
        arms[t].append(float(r))
    m = {a: sum(v) / len(v) for a, v in arms.items()}
    var = {a: sum((x - m[a]) ** 2 for x in v) / (len(v) - 1) for a, v in arms.items()}
    n = {a: len(v) for a, v in arms.items()}
    se2 = var[0] / n[0] + var[1] / n[1]
    t = (m[0] - m[1]) / math.sqrt(se2)
    df = se2 ** 2 / ((var[0] / n[0]) ** 2 / (n[0] - 1) + (var[1] / n[1]) ** 2 / (n[1] - 1))
    got = {r["test"]: r for r in pt.price_test_decision(spark, sf001).collect()}
    for a in (0, 1):
        assert got[a]["visits"] == n[a]
        assert got[a]["revenue_per_visitor"] == pytest.approx(m[a])
        assert got[a]["t"] == pytest.approx(t)
        assert got[a]["df"] == pytest.approx(df)
        assert 0 < got[a]["p_value"] <= 1


def test_bootstrap_interval_near_normal(spark, sf001):
    rows = pt.bootstrap_conversion_ci(spark, sf001).collect()
    again = pt.bootstrap_conversion_ci(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    for r in rows:
        r_, n = r["conversion_rate"], r["visits"]
        half = 1.96 * math.sqrt(r_ * (1 - r_) / n)
        assert r["lo"] <= r_ <= r["hi"]
        assert abs(r["lo"] - (r_ - half)) <= 0.15 * half + 1e-12
        assert abs(r["hi"] - (r_ + half)) <= 0.15 * half + 1e-12


def test_null_profile(spark, odd):
    got = {(r["table"], r["column"]): r for r in pt.table_null_profile(spark, odd).collect()}
    _, rows = duckdb_rows("SELECT count(*) FILTER (WHERE converted IS NULL), count(*) "
                          "FROM price_test_visits", odd)
    assert got[("price_test_visits", "converted")]["nulls"] == rows[0][0]
    assert got[("price_test_visits", "converted")]["rows"] == rows[0][1]
    assert got[("prescribers", "Tot_Drug_Cst")]["type"] == "decimal(18,2)"
