"""Price experiment: did showing 59 instead of 39 earn more per visitor?

Visits join the user table (visits without a user record drop out), only the
consistent (arm, price) pairs with a known conversion are analysed, and the
reports cover assignment, covariate balance, conversion and revenue per arm
with a Welch test, lift per segment and bootstrap intervals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import experiments as ex
from bizlens.operators import profile
from bizlens.session import run_dir
from bizlens.sources.tables import read_table

ALLOWED = [(0, 39), (1, 59)]
COVARIATES = ["source", "device", "operative_system"]


def joined_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits that have a user record; repeats are kept."""
    visits = read_table(spark, data_dir, "price_test_visits")
    users = read_table(spark, data_dir, "price_test_users").select("user_id")
    return visits.join(users, "user_id", "left_semi")


def consistent_visits(joined: DataFrame) -> DataFrame:
    ok = F.lit(False)
    for t, p in ALLOWED:
        ok = ok | ((F.col("test") == t) & (F.col("price") == p))
    return joined.where(ok & F.col("converted").isNotNull()) \
        .withColumn("revenue", ex.revenue(F.col("price"), F.col("converted")))


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return consistent_visits(joined_visits(spark, data_dir))


def visit_arm_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per arm and shown price, flagging the consistent pairs."""
    return ex.assignment_audit(joined_visits(spark, data_dir), "test", "price", ALLOWED)


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each source, device and OS level within each arm."""
    return ex.covariate_balance(_kept(spark, data_dir), "test", COVARIATES)


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per visitor lift of the treated arm, overall and by segment."""
    return ex.lift_by_segment(_kept(spark, data_dir), "test", "revenue", ["device", "source"])


def bootstrap_conversion_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% percentile bootstrap interval of each arm's conversion rate."""
    return ex.bootstrap_rate_ci(_kept(spark, data_dir), "test", "converted")


def price_test_decision(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per arm conversion and revenue per visitor with a Welch test; writes the
    assignment audit, the null profile of joined visits, covariate balance and
    lift per segment beside it."""
    out_dir = out_dir or run_dir(spark, "price_test_decision")
    joined = joined_visits(spark, data_dir)
    ex.assignment_audit(joined, "test", "price", ALLOWED) \
        .write.mode("errorifexists").parquet(f"{out_dir}/assignment_audit")
    users = read_table(spark, data_dir, "price_test_users")
    profile.null_profile(joined.join(users, "user_id"), "joined_visits").write.mode("errorifexists").parquet(f"{out_dir}/nulls")
    kept = consistent_visits(joined)
    ex.covariate_balance(kept, "test", COVARIATES) \
        .write.mode("errorifexists").parquet(f"{out_dir}/covariate_balance")
    ex.lift_by_segment(kept, "test", "revenue", ["device", "source"]) \
        .write.mode("errorifexists").parquet(f"{out_dir}/lift")
    return ex.arm_report(kept, "test", "converted", "revenue")


def table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and null count of every column of the prescriber and visit tables."""
    return profile.null_profile(read_table(spark, data_dir, "prescribers"), "prescribers") \
        .unionByName(profile.null_profile(read_table(spark, data_dir, "price_test_visits"),
                                          "price_test_visits"))


# ---------------------------------------------------------------- equivalent SQL

KEPT_VISITS_SQL = """
kept AS (SELECT v.*, v.price * v.converted AS revenue FROM price_test_visits v
         WHERE v.user_id IN (SELECT user_id FROM price_test_users)
           AND ((v.test = 0 AND v.price = 39) OR (v.test = 1 AND v.price = 59))
           AND v.converted IS NOT NULL)
"""

VISIT_ARM_AUDIT_SQL = """
SELECT test, price, count(*) AS visits,
       coalesce((test = 0 AND price = 39) OR (test = 1 AND price = 59), false) AS allowed
FROM price_test_visits WHERE user_id IN (SELECT user_id FROM price_test_users)
GROUP BY test, price
"""

COVARIATE_BALANCE_SQL = f"""
WITH {KEPT_VISITS_SQL},
l AS (SELECT test, 'source' AS covariate, source AS level FROM kept
      UNION ALL SELECT test, 'device', device FROM kept
      UNION ALL SELECT test, 'operative_system', operative_system FROM kept),
c AS (SELECT covariate, level, count(*) FILTER (WHERE test = 0) AS c,
             count(*) FILTER (WHERE test = 1) AS t FROM l GROUP BY ALL)
SELECT covariate, level,
       c / (SELECT count(*) FROM kept WHERE test = 0) AS control_share,
       t / (SELECT count(*) FROM kept WHERE test = 1) AS treated_share,
       t / (c + t) AS level_treated_share
FROM c
"""

SEGMENT_LIFT_SQL = f"""
WITH {KEPT_VISITS_SQL},
l AS (SELECT test, revenue, 'all' AS dimension, 'all' AS level FROM kept
      UNION ALL SELECT test, revenue, 'device', device FROM kept
      UNION ALL SELECT test, revenue, 'source', source FROM kept),
a AS (SELECT dimension, level, avg(revenue) FILTER (WHERE test = 0) AS control_rpv,
             avg(revenue) FILTER (WHERE test = 1) AS treated_rpv FROM l GROUP BY ALL)
SELECT dimension, level, control_rpv, treated_rpv, treated_rpv - control_rpv AS lift,
       CASE WHEN control_rpv = 0 THEN NULL ELSE 100.0 * (treated_rpv - control_rpv) / control_rpv END AS lift_pct
FROM a
"""


MODELLING_TABLES = ("surgical_cases", "films", "price_test_visits", "prescribers")


def binary_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0/1 columns of the modelling tables, which scaling must leave as they are."""
    return reduce(DataFrame.unionByName, (profile.binary_columns(read_table(spark, data_dir, t), t) for t in MODELLING_TABLES))
