"""A/B test analysis over visit tables: assignment audit, covariate balance,
arm metrics with a Welch test, lift per segment and bootstrap intervals.

Only per-arm counts, means and variances leave the cluster; the test
statistics and intervals are computed from those few numbers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizlens.functions.stats import t_two_sided_p
from bizlens.session import materialize


def _q(name: str) -> str:
    return "`" + name + "`"


def assignment_audit(visits: DataFrame, arm: str, treatment: str,
                     allowed: list[tuple]) -> DataFrame:
    """Visits per (arm, treatment) pair, flagging the consistent pairs."""
    ok = F.lit(False)
    for a, t in allowed:
        ok = ok | ((F.col(arm) == a) & (F.col(treatment) == t))
    return visits.groupBy(arm, treatment).agg(F.count("*").alias("visits")) \
        .withColumn("allowed", F.coalesce(ok, F.lit(False)))


def covariate_balance(visits: DataFrame, arm: str, covariates: list[str],
                      control=0, treated=1) -> DataFrame:
    """Each covariate level's share within the control and treated arms and
    the treated share within the level. One pass after unpivoting."""
    body = ", ".join(f"'{c}', CAST({_q(c)} AS STRING)" for c in covariates)
    long = visits.select(arm, F.expr(f"stack({len(covariates)}, {body}) as (covariate, level)"))
    counts = long.groupBy("covariate", "level").agg(
        F.count_if(F.col(arm) == control).alias("c"), F.count_if(F.col(arm) == treated).alias("t"))
    counts = counts.transform(materialize)
    totals = counts.where(F.col("covariate") == covariates[0]).agg(
        F.sum("c").alias("c"), F.sum("t").alias("t")).first()
    n_control, n_treated = F.lit(totals["c"]), F.lit(totals["t"])
    return counts.select(
        "covariate", "level",
        F.try_divide(F.col("c").cast("double"), n_control).alias("control_share"),
        F.try_divide(F.col("t").cast("double"), n_treated).alias("treated_share"),
        F.try_divide(F.col("t").cast("double"), F.col("c") + F.col("t")).alias("level_treated_share"))


def lift_by_segment(visits: DataFrame, arm: str, metric: str, dimensions: list[str],
                    control=0, treated=1) -> DataFrame:
    """Mean metric per arm and the treated-minus-control lift, overall
    ('all', 'all') and per level of each dimension (null is its own level)."""
    body = ", ".join(["'all', 'all'"] + [f"'{d}', CAST({_q(d)} AS STRING)" for d in dimensions])
    long = visits.select(arm, metric, F.expr(
        f"stack({len(dimensions) + 1}, {body}) as (dimension, level)"))
    agg = long.groupBy("dimension", "level").agg(
        F.avg(F.when(F.col(arm) == control, F.col(metric))).alias("control_rpv"),
        F.avg(F.when(F.col(arm) == treated, F.col(metric))).alias("treated_rpv"))
    lift = F.col("treated_rpv") - F.col("control_rpv")
    return agg.select("dimension", "level", "control_rpv", "treated_rpv", lift.alias("lift"),
                      F.try_divide(100.0 * lift, F.col("control_rpv")).alias("lift_pct"))


def welch(n0, m0, v0, n1, m1, v1) -> tuple[float | None, float | None, float | None]:
    """Welch's t of control minus treated, its df and two-sided p."""
    if n0 is None or n1 is None or n0 < 2 or n1 < 2:
        return None, None, None
    a, b = v0 / n0, v1 / n1
    if a + b == 0:
        return None, None, None
    t = (m0 - m1) / math.sqrt(a + b)
    df = (a + b) ** 2 / (a * a / (n0 - 1) + b * b / (n1 - 1))
    return t, df, t_two_sided_p(t, df)


def arm_report(visits: DataFrame, arm: str, converted: str, metric: str,
               control=0, treated=1) -> DataFrame:
    """Per arm: visits, conversions, conversion rate and mean metric, with the
    Welch test of the metric (control minus treated) on both rows."""
    per = visits.groupBy(arm).agg(
        F.count("*").alias("visits"), F.sum(converted).cast("bigint").alias("conversions"),
        F.avg(F.col(metric).cast("double")).alias("revenue_per_visitor"),
        F.var_samp(F.col(metric).cast("double")).alias("_var"))
    stats = {r[arm]: r for r in per.collect()}
    c, t = stats.get(control), stats.get(treated)
    tv, dfv, pv = (None, None, None)
    if c is not None and t is not None:
        tv, dfv, pv = welch(c["visits"], c["revenue_per_visitor"], c["_var"],
                            t["visits"], t["revenue_per_visitor"], t["_var"])
    return per.select(
        arm, "visits", "conversions",
        (F.col("conversions") / F.col("visits")).alias("conversion_rate"),
        "revenue_per_visitor",
        F.lit(tv).cast("double").alias("t"), F.lit(dfv).cast("double").alias("df"),
        F.lit(pv).cast("double").alias("p_value"))


def bootstrap_rate_ci(visits: DataFrame, arm: str, converted: str, reps: int = 1000,
                      seed: int = 42, level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of each arm's conversion rate.

    Resampling n visits with replacement and counting conversions is a
    Binomial(n, rate) draw, so each replicate needs only the arm's visit and
    conversion counts: the rows are aggregated on the cluster and the
    replicates are drawn per arm in a grouped pandas function."""
    per = visits.groupBy(arm).agg(F.count("*").alias("visits"),
                                  F.sum(converted).alias("conversions"))
    lo_q, hi_q = 100 * (1 - level) / 2, 100 * (1 + level) / 2
    arm_type = visits.schema[arm].dataType

    def draw(pdf):
        import pandas as pd
        rows = []
        for _, r in pdf.iterrows():
            n, c = int(r["visits"]), int(r["conversions"])
            rate = c / n
            rng = np.random.default_rng([seed, int(r[arm])])
            sims = rng.binomial(n, rate, size=reps) / n
            rows.append((r[arm], n, rate, float(np.percentile(sims, lo_q)),
                         float(np.percentile(sims, hi_q))))
        return pd.DataFrame(rows, columns=[arm, "visits", "conversion_rate", "lo", "hi"])

    schema = T.StructType([T.StructField(arm, arm_type), T.StructField("visits", T.LongType()),
                           T.StructField("conversion_rate", T.DoubleType()),
                           T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])
    return per.groupBy(arm).applyInPandas(draw, schema)


def revenue(price: Column, converted: Column) -> Column:
    """Revenue of a visit: the shown price when it converted, else 0."""
    return price * converted
