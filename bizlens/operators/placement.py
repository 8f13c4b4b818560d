"""Store layout planning: which products may go where, per-class shortlists,
plan audits, plan scores and discount allocation.

The layout is a fixed table of 88 slots grouped into zones, each zone taking
some product categories with gender and season rules. Audits and scores are
joins and grouped counts over (store, plan, slot) rows, so any number of
stores and candidate plans are checked in one pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEW_SEASON = "Spring / Summer 2019"
N_SLOTS = 88
WINDOW_SLOTS = [0, 1, 2, 3]
MIN_NEW_SEASON, MIN_FEMALE, MAX_DISCOUNTED = 62, 44, 13
WINDOW_WEIGHT, DISCOUNT_NEW_BOOST, DISCOUNT_REVENUE_CUT = 1.1, 0.1, 0.065

# Display zones: name, slots, categories, gender the zone excludes, and
# whether only new-season products may go there.
ZONES = [
    ("window_bags", [0, 2], ["BAGS"], None, True),
    ("window_shoes", [1, 3], ["SHOES"], None, True),
    ("bags_home_licenses", list(range(4, 24)), ["BAGS", "HOME", "LICENSES"], None, False),
    ("rtw_shoes_not_male", list(range(24, 44)), ["RTW", "SHOES"], "Male", False),
    ("rtw_shoes_not_female", list(range(44, 64)), ["RTW", "SHOES"], "Female", False),
    ("belts", list(range(64, 74)), ["BELT"], None, False),
    ("jewelry", list(range(74, 78)), ["FASHION JEWELRY"], None, False),
    ("slg", list(range(78, 88)), ["SLG"], None, False),
]

# Most slots a product class could fill, per category (its zones' capacity).
SHORTLIST_LIMITS = {"BAGS": 22, "SHOES": 42, "HOME": 20, "LICENSES": 20, "RTW": 40, "BELT": 10,
                    "FASHION JEWELRY": 4, "SLG": 10}


def distinct_products(products: DataFrame) -> DataFrame:
    """One row per (store, product); repeated rows are copies."""
    return products.dropDuplicates(["store_id", "style_fabric_color"]).withColumn(
        "is_new", F.col("birth_season") == NEW_SEASON)


def zone_rules(spark: SparkSession) -> DataFrame:
    rows = [(z, c, ex, new) for z, _, cats, ex, new in ZONES for c in cats]
    return spark.createDataFrame(rows, "zone string, category string, excluded_gender string, "
                                       "new_only boolean")


def slot_zones(spark: SparkSession) -> DataFrame:
    rows = [(s, z) for z, slots, *_ in ZONES for s in slots]
    return spark.createDataFrame(rows, "slot int, zone string")


def eligible_products(products: DataFrame) -> DataFrame:
    """(store, zone, product) for every product a zone's rules admit. The
    rule table has a dozen rows, so it is broadcast."""
    rules = F.broadcast(zone_rules(products.sparkSession))
    p = distinct_products(products)
    joined = p.join(rules, p["comm_category_subgroup"] == rules["category"])
    ok = ((F.col("excluded_gender").isNull() | ~F.col("Gender").eqNullSafe(F.col("excluded_gender")))
          & (~F.col("new_only") | F.col("is_new")))
    return joined.where(ok).select("store_id", "zone", "style_fabric_color")


def shortlist(products: DataFrame, limits: dict[str, int] = SHORTLIST_LIMITS) -> DataFrame:
    """Best products per (store, category, gender, season) class, as many as
    the class could ever place: swapping within a class keeps every rule, so
    no optimal plan needs a product outside its class's shortlist."""
    p = distinct_products(products).where(F.col("comm_category_subgroup").isin(*limits))
    limit = F.lit(None).cast("int")
    for cat, n in limits.items():
        limit = F.when(F.col("comm_category_subgroup") == cat, F.lit(n)).otherwise(limit)
    w = Window.partitionBy("store_id", "comm_category_subgroup", "Gender", "is_new").orderBy(
        F.col("vip").desc(), F.col("revenue").desc_nulls_last(), F.col("new").desc(),
        F.col("style_fabric_color"))
    ranked = p.withColumn("class_rank", F.row_number().over(w).cast("int"))
    # The literal bound lets Spark keep only the top rows per class before the shuffle.
    return ranked.where(F.col("class_rank") <= max(limits.values())).where(F.col("class_rank") <= limit)


def stand_in_plan(products: DataFrame) -> DataFrame:
    """Each store's products in name order fill slots 0, 1, 2, … (no discounts)."""
    p = distinct_products(products)
    w = Window.partitionBy("store_id").orderBy("style_fabric_color")
    first = p.select("store_id", "style_fabric_color", F.row_number().over(w).alias("_n")) \
        .where(F.col("_n") <= N_SLOTS)
    return first.select("store_id", "style_fabric_color", (F.col("_n") - 1).cast("int").alias("slot"),
                        F.lit(False).alias("discounted"))


def audit_plans(plans: DataFrame, products: DataFrame, plan_key: list[str]) -> DataFrame:
    """Rule violations per plan. ``plans`` has store_id, *plan_key, slot,
    style_fabric_color and discounted."""
    spark = plans.sparkSession
    p = distinct_products(products).select("store_id", "style_fabric_color", "is_new", "Gender")
    elig = eligible_products(products).withColumn("_ok", F.lit(True))
    keys = ["store_id", *plan_key]
    rows = plans.join(F.broadcast(slot_zones(spark)), "slot", "left") \
        .join(p, ["store_id", "style_fabric_color"], "left") \
        .join(elig, ["store_id", "zone", "style_fabric_color"], "left")
    per_slot = rows.groupBy(*keys, "slot").agg(F.count("*").alias("n"))
    per_product = rows.groupBy(*keys, "style_fabric_color").agg(F.count("*").alias("n"))
    counts = rows.groupBy(*keys).agg(
        F.count_distinct(F.when(F.col("slot").between(0, N_SLOTS - 1), F.col("slot"))).alias("_filled"),
        F.count_if(F.col("_ok").isNull()).cast("int").alias("ineligible"),
        F.count_if(F.col("is_new")).cast("int").alias("new_season"),
        F.count_if(F.col("Gender") == "Female").cast("int").alias("female"),
        F.count_if(F.col("discounted")).cast("int").alias("discounted"),
        F.count_if(F.col("discounted") & (F.col("slot").isin(*WINDOW_SLOTS) | F.col("is_new")))
        .cast("int").alias("forbidden_discounts"))
    doubled = per_slot.groupBy(*keys).agg(F.count_if(F.col("n") > 1).cast("int").alias("doubled_slots"))
    repeated = per_product.groupBy(*keys).agg(
        F.count_if(F.col("n") > 1).cast("int").alias("repeated_products"))
    out = counts.join(doubled, keys).join(repeated, keys)
    out = out.withColumn("empty_slots", (F.lit(N_SLOTS) - F.col("_filled")).cast("int"))
    feasible = ((F.col("empty_slots") == 0) & (F.col("doubled_slots") == 0)
                & (F.col("repeated_products") == 0) & (F.col("ineligible") == 0)
                & (F.col("forbidden_discounts") == 0) & (F.col("new_season") >= MIN_NEW_SEASON)
                & (F.col("female") >= MIN_FEMALE) & (F.col("discounted") <= MAX_DISCOUNTED))
    return out.select(*keys, "empty_slots", "doubled_slots", "repeated_products", "ineligible",
                      "new_season", "female", "discounted", "forbidden_discounts",
                      feasible.alias("feasible"))


def score_plans(plans: DataFrame, products: DataFrame, plan_key: list[str]) -> DataFrame:
    """VIP, revenue and newness totals per plan: window slots weigh 1.1 on
    revenue and newness; a discount adds 10% newness and removes 6.5% revenue."""
    p = distinct_products(products).select("store_id", "style_fabric_color", "vip", "new",
                                           F.coalesce("revenue", F.lit(0.0)).alias("rev"))
    rows = plans.join(p, ["store_id", "style_fabric_color"])
    window = F.col("slot").isin(*WINDOW_SLOTS)
    disc = F.coalesce(F.col("discounted"), F.lit(False))
    new_term = (F.when(window, F.col("new") * WINDOW_WEIGHT).otherwise(F.col("new"))
                + F.when(disc, F.col("new") * DISCOUNT_NEW_BOOST).otherwise(0.0))
    rev_term = (F.when(window, F.col("rev") * WINDOW_WEIGHT).otherwise(F.col("rev"))
                - F.when(disc, F.col("rev") * DISCOUNT_REVENUE_CUT).otherwise(0.0))
    return rows.groupBy("store_id", *plan_key).agg(
        F.sum("vip").alias("vip_score"), F.sum(rev_term).alias("revenue_score"),
        F.sum(new_term).alias("new_score"), F.count_distinct("slot").cast("int").alias("slots_filled"))


def discount_candidates(plans: DataFrame, products: DataFrame) -> DataFrame:
    p = distinct_products(products).select("store_id", "style_fabric_color", "is_new", "new", "revenue")
    return plans.join(p, ["store_id", "style_fabric_color"]).where(
        (F.col("slot") >= len(WINDOW_SLOTS)) & ~F.col("is_new"))


def allocate_discounts(plans: DataFrame, products: DataFrame, plan_key: list[str],
                       cap: int = MAX_DISCOUNTED) -> DataFrame:
    """Up to ``cap`` discounted slots per plan among non-window, old-season
    products with positive newness: highest newness first, then lowest
    revenue (missing first), then slot."""
    c = discount_candidates(plans, products).where(F.col("new") > 0)
    w = Window.partitionBy("store_id", *plan_key).orderBy(
        F.col("new").desc(), F.col("revenue").asc_nulls_first(), F.col("slot"))
    return c.withColumn("pick", F.row_number().over(w).cast("int")).where(F.col("pick") <= cap)


def objective_discounts(plans: DataFrame, products: DataFrame, plan_key: list[str],
                        cap: int = MAX_DISCOUNTED) -> DataFrame:
    """Discounts that raise the (VIP, revenue, newness) objective of a fixed
    plan: a discount cuts revenue by 6.5%, so it only pays on products with
    negative revenue (largest gain first) or, at no revenue cost, on zero or
    missing revenue with positive newness."""
    c = discount_candidates(plans, products).withColumn("_rev", F.coalesce("revenue", F.lit(0.0)))
    c = c.where((F.col("_rev") < 0) | ((F.col("_rev") == 0) & (F.col("new") > 0)))
    w = Window.partitionBy("store_id", *plan_key).orderBy(
        F.col("_rev").asc(), F.col("new").desc(), F.col("slot"))
    return c.withColumn("pick", F.row_number().over(w)).where(F.col("pick") <= cap) \
        .select("store_id", *plan_key, "slot")


def eligible_mask(pdf: pd.DataFrame, zone: tuple) -> np.ndarray:
    """Which products of a store may go to ``zone``."""
    _, _, cats, excluded, new_only = zone
    ok = pdf["comm_category_subgroup"].isin(cats).to_numpy()
    if excluded is not None:
        ok &= (pdf["Gender"] != excluded).to_numpy()
    if new_only:
        ok &= pdf["is_new"].to_numpy()
    return ok
