"""Boutique layout planning over every store: eligible products per display
zone, per-class shortlists, audits and scores of a plan, discount allocation,
and a search for a feasible, high-scoring 88-slot layout per store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.operators import layouts
from bizlens.operators import placement as pl
from bizlens.session import run_dir
from bizlens.sources.tables import read_table


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boutique_products")


def eligible_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (store, zone, product) the category, gender and season rules allow."""
    return pl.eligible_products(_products(spark, data_dir))


def product_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best products per store and class, as many as the class could place."""
    return pl.shortlist(_products(spark, data_dir)).select("store_id", "style_fabric_color",
                                                           "class_rank")


def _stand_in(products: DataFrame) -> DataFrame:
    return pl.stand_in_plan(products).withColumn("plan", F.lit(0))


def plan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations of the name-order stand-in plan, per store."""
    products = _products(spark, data_dir)
    return pl.audit_plans(_stand_in(products), products, ["plan"]).drop("plan")


def discount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 13 discounted slots of the stand-in plan per store."""
    products = _products(spark, data_dir)
    picks = pl.allocate_discounts(_stand_in(products), products, ["plan"])
    return picks.select("store_id", "slot", "style_fabric_color", "pick")


def plan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP, revenue and newness scores of the stand-in plan with its discounts."""
    products = _products(spark, data_dir)
    plan = _stand_in(products)
    picks = pl.allocate_discounts(plan, products, ["plan"]).select(
        "store_id", "plan", "slot", F.lit(True).alias("_d"))
    plan = plan.join(picks, ["store_id", "plan", "slot"], "left") \
        .withColumn("discounted", F.coalesce("_d", F.lit(False))).drop("_d")
    return pl.score_plans(plan, products, ["plan"]).drop("plan")


def store_layout_plans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A feasible 88-slot layout with discounts per store, best by VIP, then
    revenue, then newness. Candidates are the best layouts under each of the
    three priorities; their VIP, revenue or newness total is the highest that
    any layout reaches. Writes the audit of every candidate, the scores of the
    feasible ones and the stores that no layout fits."""
    out_dir = out_dir or run_dir(spark, "store_layout_plans")
    products = _products(spark, data_dir)
    plans = layouts.store_layouts(products, list(layouts.PRIORITIES))
    plans.write.mode("errorifexists").parquet(f"{out_dir}/candidates")
    plans = spark.read.parquet(f"{out_dir}/candidates")
    disc = pl.objective_discounts(plans, products, ["priority"]).withColumn("_d", F.lit(True))
    plans = plans.join(disc, ["store_id", "priority", "slot"], "left") \
        .withColumn("discounted", F.coalesce("_d", F.lit(False))).drop("_d")
    audit = pl.audit_plans(plans, products, ["priority"])
    audit.write.mode("errorifexists").parquet(f"{out_dir}/audit")
    audit = spark.read.parquet(f"{out_dir}/audit")
    scores = pl.score_plans(plans, products, ["priority"]).join(
        audit.where("feasible").select("store_id", "priority"), ["store_id", "priority"])
    scores.write.mode("errorifexists").parquet(f"{out_dir}/feasible_scores")
    scores = spark.read.parquet(f"{out_dir}/feasible_scores")
    w = Window.partitionBy("store_id").orderBy(F.col("vip_score").desc(), F.col("revenue_score").desc(),
                                               F.col("new_score").desc(), "priority")
    best = scores.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("store_id", "priority")
    stores = products.select("store_id").distinct()
    stores.join(best, "store_id", "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/no_plan")
    return plans.join(best, ["store_id", "priority"]).select(
        "store_id", "slot", "style_fabric_color", "discounted")


def store_priority_layouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The best 88-slot layout of every store when newness comes first, and when revenue does. Writes the three totals
    of every layout and the stores that no layout fits."""
    out_dir = out_dir or run_dir(spark, "store_priority_layouts")
    products = _products(spark, data_dir)
    layouts.store_layouts(products, ["new", "revenue"]).write.mode("errorifexists").parquet(f"{out_dir}/layouts")
    plans = spark.read.parquet(f"{out_dir}/layouts")
    pl.score_plans(plans.withColumn("discounted", F.lit(False)), products, ["priority"]).select(
        "store_id", "priority", F.col("new_score").alias("new_total"), F.col("revenue_score").alias("revenue_total"),
        F.col("vip_score").alias("vip_total")).write.mode("errorifexists").parquet(f"{out_dir}/totals")
    products.select("store_id").distinct().join(plans, "store_id", "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/no_plan")
    return plans.select("store_id", "priority", "slot", "style_fabric_color")


def store_assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest further products, by kind, that each store must order before a layout fits."""
    return layouts.assortment_gaps(_products(spark, data_dir))


# ---------------------------------------------------------------- equivalent SQL

_ZONE_SQL = " UNION ALL ".join(
    f"SELECT '{z}' AS zone, '{c}' AS category, {repr(ex) if ex else 'NULL'} AS excluded, {str(new).lower()} AS new_only"
    for z, _, cats, ex, new in pl.ZONES for c in cats)
_SLOT_SQL = " UNION ALL ".join(f"SELECT {s} AS slot, '{z}' AS zone" for z, slots, *_ in pl.ZONES for s in slots)

_PRODUCTS_SQL = f"""
p AS (SELECT DISTINCT ON (store_id, style_fabric_color) *, birth_season = '{pl.NEW_SEASON}' AS is_new
      FROM boutique_products),
zr AS ({_ZONE_SQL}),
sz AS ({_SLOT_SQL}),
elig AS (SELECT p.store_id, zr.zone, p.style_fabric_color FROM p JOIN zr ON zr.category = p.comm_category_subgroup
         WHERE (zr.excluded IS NULL OR p.Gender IS DISTINCT FROM zr.excluded) AND (NOT zr.new_only OR p.is_new)),
plan AS (SELECT store_id, style_fabric_color,
                CAST(row_number() OVER (PARTITION BY store_id ORDER BY style_fabric_color) - 1 AS INTEGER) AS slot
         FROM p QUALIFY slot < 88)
"""

ELIGIBLE_PRODUCTS_SQL = f"WITH {_PRODUCTS_SQL} SELECT * FROM elig"

PRODUCT_SHORTLIST_SQL = f"""
WITH {_PRODUCTS_SQL},
lim AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {n})" for c, n in pl.SHORTLIST_LIMITS.items())}) t(cat, n)),
r AS (SELECT p.store_id, p.style_fabric_color, lim.n,
             CAST(row_number() OVER (PARTITION BY p.store_id, p.comm_category_subgroup, p.Gender, p.is_new
                                     ORDER BY p.vip DESC, p.revenue DESC NULLS LAST, p.new DESC,
                                              p.style_fabric_color) AS INTEGER) AS class_rank
      FROM p JOIN lim ON lim.cat = p.comm_category_subgroup)
SELECT store_id, style_fabric_color, class_rank FROM r WHERE class_rank <= n
"""

PLAN_AUDIT_SQL = f"""
WITH {_PRODUCTS_SQL},
rows AS (SELECT plan.*, sz.zone, p.is_new, p.Gender,
                EXISTS (SELECT 1 FROM elig e WHERE e.store_id = plan.store_id AND e.zone = sz.zone
                        AND e.style_fabric_color = plan.style_fabric_color) AS ok
         FROM plan JOIN sz USING (slot) JOIN p USING (store_id, style_fabric_color))
SELECT store_id, CAST(88 - count(DISTINCT slot) AS INTEGER) AS empty_slots, 0 AS doubled_slots,
       0 AS repeated_products, CAST(count(*) FILTER (WHERE NOT ok) AS INTEGER) AS ineligible,
       CAST(count(*) FILTER (WHERE is_new) AS INTEGER) AS new_season,
       CAST(count(*) FILTER (WHERE Gender = 'Female') AS INTEGER) AS female,
       0 AS discounted, 0 AS forbidden_discounts,
       88 - count(DISTINCT slot) = 0 AND count(*) FILTER (WHERE NOT ok) = 0
         AND count(*) FILTER (WHERE is_new) >= 62 AND count(*) FILTER (WHERE Gender = 'Female') >= 44 AS feasible
FROM rows GROUP BY store_id
"""

DISCOUNT_ALLOCATION_SQL = f"""
WITH {_PRODUCTS_SQL},
c AS (SELECT plan.store_id, plan.slot, plan.style_fabric_color,
             CAST(row_number() OVER (PARTITION BY plan.store_id ORDER BY p.new DESC, p.revenue ASC NULLS FIRST,
                                     plan.slot) AS INTEGER) AS pick
      FROM plan JOIN p USING (store_id, style_fabric_color)
      WHERE plan.slot >= 4 AND NOT p.is_new AND p.new > 0)
SELECT * FROM c WHERE pick <= 13
"""

PLAN_SCORES_SQL = f"""
WITH {_PRODUCTS_SQL},
c AS (SELECT plan.store_id, plan.slot,
             row_number() OVER (PARTITION BY plan.store_id ORDER BY p.new DESC, p.revenue ASC NULLS FIRST,
                                plan.slot) AS pick
      FROM plan JOIN p USING (store_id, style_fabric_color)
      WHERE plan.slot >= 4 AND NOT p.is_new AND p.new > 0),
d AS (SELECT store_id, slot FROM c WHERE pick <= 13),
s AS (SELECT plan.store_id, plan.slot, p.vip, p.new, coalesce(p.revenue, 0) AS rev,
             d.slot IS NOT NULL AS disc
      FROM plan JOIN p USING (store_id, style_fabric_color) LEFT JOIN d USING (store_id, slot))
SELECT store_id, sum(vip) AS vip_score,
       sum(CASE WHEN slot < 4 THEN rev * 1.1 ELSE rev END - CASE WHEN disc THEN rev * 0.065 ELSE 0 END)
         AS revenue_score,
       sum(CASE WHEN slot < 4 THEN new * 1.1 ELSE new END + CASE WHEN disc THEN new * 0.1 ELSE 0 END)
         AS new_score,
       CAST(count(DISTINCT slot) AS INTEGER) AS slots_filled
FROM s GROUP BY store_id
"""
