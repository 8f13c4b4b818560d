import pytest
from pyspark.sql import functions as F

from bizlens.plans import shop
from tests.support import assert_matches_sql, duckdb_rows

CASES = [
    (shop.order_frequency_tiers, shop.ORDER_FREQUENCY_TIERS_SQL),
    (shop.tier_contribution, shop.TIER_CONTRIBUTION_SQL),
    (shop.monthly_tier_kpis, shop.MONTHLY_TIER_KPIS_SQL),
    (shop.lifecycle_states, shop.LIFECYCLE_STATES_SQL),
    (shop.lifecycle_counts, shop.LIFECYCLE_COUNTS_SQL),
    (shop.repurchase_ladder, shop.REPURCHASE_LADDER_SQL),
    (shop.second_purchase_gap, shop.SECOND_PURCHASE_GAP_SQL),
    (shop.customer_rfm, shop.CUSTOMER_RFM_SQL),
    (shop.order_segment_report, shop.ORDER_SEGMENT_REPORT_SQL),
    (shop.top_brands, shop.TOP_BRANDS_SQL),
    (shop.top_user_concentration, shop.TOP_USER_CONCENTRATION_SQL),
    (shop.region_sex_revenue_shares, shop.REGION_SEX_REVENUE_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shop_job_matches_sql(spark, job, sql, folder):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_order_line_cleaning(spark, sf001, tmp_path):
    clean = shop.order_line_cleaning(spark, sf001, str(tmp_path))
    _, want = duckdb_rows(f"SELECT count(*) FROM ({shop.CLEAN_LINES_SQL})", sf001)
    assert clean.count() == want[0][0]
    assert clean.where(F.col("brand").isNull() | F.col("category_code").isNull()).count() == 0
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert quarantine.count() > 0
    assert clean.schema["event_ts"].dataType.simpleString() == "timestamp"


def test_approx_monthly_buyers_within_tolerance(spark, sf001):
    got = {r["month"]: r for r in shop.approx_monthly_buyers(spark, sf001).collect()}
    _, exact = duckdb_rows(
        f"SELECT date_trunc('month', event_date)::DATE, count(*), count(DISTINCT user_id) "
        f"FROM ({shop.CLEAN_LINES_SQL}) GROUP BY 1", sf001)
    assert len(got) == len(exact)
    for month, lines, buyers in exact:
        assert got[month]["lines"] == lines
        assert abs(got[month]["buyers"] - buyers) <= 0.05 * buyers


def test_approx_price_quantiles_rank_error(spark, sf001):
    import math
    got = shop.approx_price_quantiles(spark, sf001).collect()
    _, groups = duckdb_rows(
        f"SELECT category_code, list(price ORDER BY price) FROM ({shop.CLEAN_LINES_SQL}) "
        f"WHERE price IS NOT NULL GROUP BY 1", sf001)
    prices = {k: v for k, v in groups}
    assert len(got) == len(prices)
    for r in got:
        vals = prices[r["category_code"]]
        n = len(vals)
        assert r["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * n)


def test_channel_margins_match_sql(spark, sf001):
    assert_matches_sql(shop.channel_margin(spark, sf001), shop.CHANNEL_MARGIN_SQL, sf001)


def test_second_order_rates_count_buyers(spark, sf001):
    rows = {r["month"]: r for r in shop.customer_second_order_rate(spark, sf001).collect()}
    gaps = shop.second_purchase_gap(spark, sf001).collect()
    assert sum(r["buyers"] for r in rows.values()) >= sum(r["users"] for r in gaps)
    assert all(r["rate_30"] is None or r["rate_60"] is None or r["rate_30"] <= r["rate_60"] for r in rows.values())
    assert rows[max(rows)]["rate_30"] is None
