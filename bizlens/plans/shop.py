"""Online shop order lines: cleaning, frequency tiers, monthly KPIs, customer
lifecycle, repurchase behaviour, value segments and revenue concentration.

Raw lines are dirty: exact repeated rows, unparseable times, missing brands and
categories, late rows out of time order and one buyer with a large share of all
lines. Every job starts from the same cleaning step (drop exact repeats, parse
``yyyy-MM-dd HH:mm:ss UTC`` and set aside rows that fail) and then aggregates on
the order or user key with partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start, parse_utc_text, utc_date_of_text
from bizlens.operators import customers as cu
from bizlens.session import materialize, run_dir
from bizlens.sources.files import read_if_exists
from bizlens.sources.tables import read_table

LINE_COLUMNS = ["order_id", "product_id", "category_id", "category_code", "brand", "price",
                "user_id", "age", "sex", "local"]


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines with ``event_ts`` (UTC instant, NULL if unparseable)
    and ``event_date`` (its UTC calendar date).

    Exact repeats share their order id, so the lines are hash-partitioned by
    order id once: the deduplication runs inside those partitions and the
    later per-order aggregation reuses them without another shuffle."""
    distinct = raw.repartition("order_id").dropDuplicates()
    ts = parse_utc_text("event_time")
    return distinct.select("*", ts.alias("event_ts"),
                           utc_date_of_text("event_time", ts).alias("event_date"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines whose time parsed."""
    return parse_order_lines(raw).where(F.col("event_ts").isNotNull()).drop("event_time")


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines whose time failed to parse."""
    return parse_order_lines(raw).where(F.col("event_ts").isNull()) \
        .drop("event_ts", "event_date")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, data_dir, "shop_orders"))


def _tiered_orders(lines: DataFrame) -> DataFrame:
    return cu.frequency_tiers(cu.orders_from_lines(lines))


# ---------------------------------------------------------------- jobs


def order_line_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean typed order lines: one row per distinct parseable line, missing
    brand and category filled with 'no_brand'. Writes the quarantine of
    unparseable rows and the clean table, and returns the clean table."""
    out_dir = out_dir or run_dir(spark, "order_line_cleaning")
    raw = read_table(spark, data_dir, "shop_orders")
    parsed = parse_order_lines(raw)
    quarantine = parsed.where(F.col("event_ts").isNull()).drop("event_ts", "event_date")
    clean = parsed.where(F.col("event_ts").isNotNull()).select(
        "order_id", "product_id", "category_id",
        F.coalesce("category_code", F.lit("no_brand")).alias("category_code"),
        F.coalesce("brand", F.lit("no_brand")).alias("brand"),
        "price", "user_id", "age", "sex", "local", "event_ts", "event_date")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    clean.write.mode("errorifexists").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def order_frequency_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with its buyer's order count and tier ('B' below 6 orders,
    'A' from 6 to 35; heavier buyers left out) and its amount."""
    return _tiered_orders(_clean(spark, data_dir)).select(
        "order_id", "user_id", "orders", "tier", "amount")


def tier_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and buyers per frequency tier, with shares."""
    return cu.tier_contribution(_tiered_orders(_clean(spark, data_dir)))


def monthly_tier_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders, buyers and ratios per tier and for 'ALL'."""
    tiered = _tiered_orders(_clean(spark, data_dir))
    return cu.period_kpis(tiered, month_start(F.col("order_date")))


def lifecycle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer's lifecycle state in every month of the order log's span."""
    return cu.lifecycle_states(_clean(spark, data_dir), month_start(F.col("event_date")))


def lifecycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per month in states reg, old, ret and unactive, zero-filled."""
    return cu.lifecycle_counts(lifecycle_states(spark, data_dir))


def repurchase_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers with exactly and at least k orders, k = 1..10, and step rates."""
    per_user = _clean(spark, data_dir).groupBy("user_id").agg(
        F.count_distinct("order_id").alias("orders"))
    return cu.repurchase_ladder(per_user)


def second_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by days between their first and second order."""
    return cu.second_purchase_gap(cu.orders_from_lines(_clean(spark, data_dir)))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer recency, frequency, monetary value and value segment."""
    users = cu.customer_value_table(_clean(spark, data_dir)).transform(materialize)
    return cu.with_value_segments(users).select(
        "user_id", "last_date", "recency_days", "frequency", "monetary", "segment")


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten brands with most revenue and their share of all revenue."""
    top = cu.top_spenders(_clean(spark, data_dir), "brand", drop_null_key=True)
    return top.select(F.col("rank").cast("int"), "brand",
                      F.col("spend").alias("revenue"), "share")


def top_user_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 buyers by spend with their share and running share of revenue."""
    top = cu.top_spenders(_clean(spark, data_dir), "user_id")
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return top.select(F.col("rank").cast("int"), "user_id", "spend", "share",
                      F.sum("share").over(w).alias("cum_share"))


def region_sex_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct buyers and revenue share by folded region and sex."""
    lines = _clean(spark, data_dir).select(
        F.lower(F.trim("local")).alias("region"), F.lower(F.trim("sex")).alias("sex"),
        "price", "user_id")
    groups = lines.groupBy("region", "sex").agg(
        cu.money_sum("price").alias("revenue"), F.count_distinct("user_id").alias("buyers")) \
        .transform(materialize)
    total = groups.select(F.sum("revenue").cast("double")).first()[0]
    return groups.select("region", "sex", "revenue", "buyers",
                         F.try_divide(F.col("revenue").cast("double"), F.lit(total)).alias("share"))


def channel_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and profit margin of every product online and in stores, and the gap between the two margins.

    Lines without a price, a known channel or a unit cost for it count nowhere."""
    channels = read_table(spark, data_dir, "order_channels").select(
        "order_id", F.lower(F.regexp_replace("channel", r"^\s+|\s+$", "")).alias("channel")).where("channel in ('online', 'retail')")
    lines = _clean(spark, data_dir).select("order_id", "product_id", "price").where("price is not null")
    cost = F.when(F.col("channel") == "online", F.col("online_unit_cost")).otherwise(F.col("retail_unit_cost"))
    sold = lines.join(channels, "order_id").join(read_table(spark, data_dir, "product_costs"), "product_id") \
        .select("product_id", "channel", "price", cost.alias("cost")).where("cost is not null")

    def total(column: str, channel: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("channel") == channel, F.col(column))), F.lit(0)).cast("decimal(28,2)")

    totals = sold.groupBy("product_id").agg(*(
        total(column, channel).alias(f"{channel}_{name}") for channel in ("online", "retail")
        for column, name in (("price", "revenue"), ("cost", "costs"))))
    margins = {f"{c}_margin": F.try_divide((F.col(f"{c}_revenue") - F.col(f"{c}_costs")).cast("double"),
                                           F.col(f"{c}_revenue").cast("double")) for c in ("online", "retail")}
    return totals.withColumns(margins).select(
        "product_id", "online_revenue", "online_margin", "retail_revenue", "retail_margin",
        (F.col("online_margin") - F.col("retail_margin")).alias("margin_gap"))


def customer_second_order_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of first-time buyers who order again within 30, 60 and 90 days, per month of their first order.

    A rate is null while some buyers of the month have not had that many days."""
    orders = cu.orders_from_lines(_clean(spark, data_dir)).select("user_id", "order_ts", "order_id", "order_date")
    latest = _clean(spark, data_dir).agg(F.max("event_date")).first()[0]
    place = Window.partitionBy("user_id").orderBy("order_ts", "order_id")
    firsts = orders.withColumn("place", F.row_number().over(place)).where("place <= 2").groupBy("user_id").agg(
        F.min("order_date").alias("first"), F.max(F.when(F.col("place") == 2, F.col("order_date"))).alias("second"))
    gap = F.datediff("second", "first")
    months = firsts.groupBy(month_start(F.col("first")).alias("month")).agg(
        F.count("*").alias("buyers"), *(F.count_if(gap <= days).alias(f"within_{days}") for days in (30, 60, 90)))
    return months.select("month", "buyers", *(
        F.when(F.datediff(F.lit(latest), F.last_day("month")) >= days, F.col(f"within_{days}") / F.col("buyers")).alias(f"rate_{days}")
        for days in (30, 60, 90)))


def approx_monthly_buyers(spark: SparkSession, data_dir: str,
                          relative_sd: float = 0.01) -> DataFrame:
    """Lines (exact) and distinct buyers (HyperLogLog++, about 1% error) per
    UTC month; the sketch keeps memory per month constant at any volume."""
    lines = _clean(spark, data_dir)
    return lines.groupBy(month_start(F.col("event_date")).alias("month")).agg(
        F.count("*").alias("lines"),
        F.approx_count_distinct("user_id", relative_sd).alias("buyers"))


def approx_price_quantiles(spark: SparkSession, data_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """Per category: price count and approximate 50th, 90th, 99th percentiles
    (rank error at most n/accuracy), the cutoffs for sizing frequency tiers."""
    lines = _clean(spark, data_dir).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("category_code").agg(F.count("*").alias("n"), q.alias("q"))
    return agg.select("category_code", "n",
                      *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                        for i, name in enumerate(["p50", "p90", "p99"])])


def order_segment_report(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The full order report: quarantine unparseable lines, write the clean
    line table, tier contribution, monthly tier KPIs, monthly lifecycle counts
    and the per-user RFM table; return users per value segment.

    Distinct lines are parsed once and written partitioned by validity, so
    the clean table and the quarantine come from a single scan; orders with
    their tiers are written once and feed both tier reports."""
    out_dir = out_dir or run_dir(spark, "order_segment_report")
    raw = read_table(spark, data_dir, "shop_orders")
    parsed = parse_order_lines(raw).withColumn(
        "part", F.when(F.col("event_ts").isNotNull(), "clean").otherwise("quarantine"))
    parsed.write.mode("errorifexists").partitionBy("part").parquet(f"{out_dir}/lines")
    quarantine = read_if_exists(spark, f"{out_dir}/lines/part=quarantine")
    bad = quarantine.count() if quarantine is not None else 0
    spark.createDataFrame([(bad,)], "quarantined_lines long") \
        .write.mode("errorifexists").parquet(f"{out_dir}/quarantine_count")
    lines = spark.read.parquet(f"{out_dir}/lines/part=clean").drop("event_time")

    _tiered_orders(lines).write.mode("errorifexists").parquet(f"{out_dir}/orders")
    tiered = spark.read.parquet(f"{out_dir}/orders")
    cu.tier_contribution(tiered).write.mode("errorifexists").parquet(f"{out_dir}/tier_contribution")
    cu.period_kpis(tiered, month_start(F.col("order_date"))) \
        .write.mode("errorifexists").parquet(f"{out_dir}/monthly_tier_kpis")
    cu.lifecycle_counts(cu.lifecycle_states(lines, month_start(F.col("event_date")))) \
        .write.mode("errorifexists").parquet(f"{out_dir}/lifecycle_counts")

    cu.customer_value_table(lines).write.mode("errorifexists").parquet(f"{out_dir}/user_values")
    users = spark.read.parquet(f"{out_dir}/user_values")
    cu.with_value_segments(users).write.mode("errorifexists").parquet(f"{out_dir}/customer_rfm")
    return cu.segment_counts(spark.read.parquet(f"{out_dir}/customer_rfm"))


# ---------------------------------------------------------------- equivalent SQL
# DuckDB statements over the raw tables that state what the jobs above return.

CLEAN_LINES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM shop_orders),
p AS (
  SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
                 THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts
  FROM d)
SELECT * EXCLUDE (event_time), CAST(ts AS DATE) AS event_date FROM p WHERE ts IS NOT NULL
"""

ORDERS_SQL = f"""
clean AS ({CLEAN_LINES_SQL}),
ord AS (
  SELECT order_id, min(user_id) AS user_id,
         CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS amount,
         min(ts) AS order_ts, min(event_date) AS order_date
  FROM clean GROUP BY order_id),
per_user AS (SELECT user_id, count(DISTINCT order_id) AS orders FROM ord GROUP BY user_id),
tiered AS (
  SELECT o.*, u.orders, CASE WHEN u.orders < 6 THEN 'B' ELSE 'A' END AS tier
  FROM ord o JOIN per_user u USING (user_id) WHERE u.orders <= 35)
"""

ORDER_FREQUENCY_TIERS_SQL = f"""
WITH {ORDERS_SQL}
SELECT order_id, user_id, orders, tier, amount FROM tiered
"""

TIER_CONTRIBUTION_SQL = f"""
WITH {ORDERS_SQL},
t AS (SELECT tier, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS orders,
             count(DISTINCT user_id) AS buyers FROM tiered GROUP BY tier)
SELECT tier, revenue, orders, buyers,
       CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS revenue_share,
       CAST(orders AS DOUBLE) / sum(orders) OVER () AS order_share
FROM t
"""

MONTHLY_TIER_KPIS_SQL = f"""
WITH {ORDERS_SQL},
g AS (
  SELECT date_trunc('month', order_date)::DATE AS month, tier, amount, user_id FROM tiered
  UNION ALL
  SELECT date_trunc('month', order_date)::DATE, 'ALL', amount, user_id FROM tiered),
a AS (SELECT month, tier, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue, count(*) AS orders,
             count(DISTINCT user_id) AS buyers FROM g GROUP BY month, tier)
SELECT month, tier, revenue, orders, buyers,
       CAST(revenue AS DOUBLE) / orders AS revenue_per_order,
       CAST(orders AS DOUBLE) / buyers AS orders_per_buyer,
       CAST(revenue AS DOUBLE) / buyers AS revenue_per_buyer
FROM a
"""

LIFECYCLE_STATES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
um AS (SELECT user_id, date_trunc('month', event_date)::DATE AS month,
              CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS spend
       FROM clean GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
           FROM um),
users AS (SELECT DISTINCT user_id FROM um),
grid AS (
  SELECT u.user_id, m.month, CAST(coalesce(um.spend, 0) AS DECIMAL(28,2)) AS spend
  FROM users u CROSS JOIN months m LEFT JOIN um ON um.user_id = u.user_id AND um.month = m.month),
s AS (
  SELECT *, spend <> 0 AS active,
         min(CASE WHEN spend <> 0 THEN month END) OVER (PARTITION BY user_id) AS first_active,
         lag(spend <> 0) OVER (PARTITION BY user_id ORDER BY month) AS prev_active
  FROM grid)
SELECT user_id, month, spend,
       CASE WHEN first_active IS NULL OR month < first_active THEN 'unreg'
            WHEN month = first_active THEN 'reg'
            WHEN active AND prev_active THEN 'old'
            WHEN active THEN 'ret'
            ELSE 'unactive' END AS state
FROM s
"""

LIFECYCLE_COUNTS_SQL = f"""
WITH st AS ({LIFECYCLE_STATES_SQL}),
months AS (SELECT DISTINCT month FROM st),
states AS (SELECT unnest(['reg', 'old', 'ret', 'unactive']) AS state)
SELECT m.month, s.state, count(st.user_id) AS users
FROM months m CROSS JOIN states s
LEFT JOIN st ON st.month = m.month AND st.state = s.state
GROUP BY m.month, s.state
"""

REPURCHASE_LADDER_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
u AS (SELECT user_id, count(DISTINCT order_id) AS n FROM clean GROUP BY user_id),
k AS (SELECT unnest(range(1, 11)) AS k),
c AS (SELECT k.k, count(u.user_id) FILTER (WHERE u.n = k.k) AS exactly,
             count(u.user_id) FILTER (WHERE u.n >= k.k) AS at_least
      FROM k LEFT JOIN u ON true GROUP BY k.k)
SELECT CAST(k AS INTEGER) AS k, exactly, at_least,
       CASE WHEN k = 1 OR lag(at_least) OVER (ORDER BY k) = 0 THEN NULL
            ELSE CAST(at_least AS DOUBLE) / lag(at_least) OVER (ORDER BY k) END AS step_rate
FROM c
"""

SECOND_PURCHASE_GAP_SQL = f"""
WITH {ORDERS_SQL},
r AS (SELECT user_id, order_date,
             row_number() OVER (PARTITION BY user_id ORDER BY order_ts, order_id) AS rn FROM ord),
g AS (SELECT a.user_id, CAST(b.order_date - a.order_date AS INTEGER) AS gap_days
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.rn = 1 AND b.rn = 2)
SELECT gap_days, count(*) AS users FROM g GROUP BY gap_days
"""

CUSTOMER_RFM_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
u AS (SELECT user_id, max(event_date) AS last_date, count(DISTINCT order_id) AS frequency,
             CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS monetary
      FROM clean GROUP BY user_id),
cut AS (SELECT quantile_cont(frequency, 0.5) AS f, quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS m
        FROM u),
latest AS (SELECT max(event_date) AS d FROM clean)
SELECT user_id, last_date, CAST(latest.d - last_date AS INTEGER) AS recency_days, frequency, monetary,
       CASE WHEN frequency > f AND monetary > m THEN 'Important'
            WHEN frequency > f AND monetary < m THEN 'High Frequency'
            WHEN frequency < f AND monetary < m THEN 'Testing'
            ELSE 'High Potential' END AS segment
FROM u, cut, latest
"""

ORDER_SEGMENT_REPORT_SQL = f"""
WITH r AS ({CUSTOMER_RFM_SQL})
SELECT segment, count(*) AS users, count(*) / sum(count(*)) OVER () AS share
FROM r GROUP BY segment
"""

TOP_BRANDS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
b AS (SELECT brand, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue FROM clean GROUP BY brand),
t AS (SELECT CAST(sum(revenue) AS DOUBLE) AS total FROM b)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, brand) AS INTEGER) AS rank, brand, revenue,
       CAST(revenue AS DOUBLE) / total AS share
FROM b, t WHERE brand IS NOT NULL
ORDER BY revenue DESC, brand LIMIT 10
"""

TOP_USER_CONCENTRATION_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
b AS (SELECT user_id, CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS spend FROM clean GROUP BY user_id),
t AS (SELECT CAST(sum(spend) AS DOUBLE) AS total FROM b),
top AS (SELECT CAST(row_number() OVER (ORDER BY spend DESC, user_id) AS INTEGER) AS rank, user_id, spend,
               CAST(spend AS DOUBLE) / total AS share FROM b, t ORDER BY spend DESC, user_id LIMIT 10)
SELECT rank, user_id, spend, share, sum(share) OVER (ORDER BY rank) AS cum_share FROM top
"""

REGION_SEX_REVENUE_SHARES_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
g AS (SELECT lower(trim(local)) AS region, lower(trim(sex)) AS sex,
             CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue, count(DISTINCT user_id) AS buyers
      FROM clean GROUP BY ALL)
SELECT region, sex, revenue, buyers, CAST(revenue AS DOUBLE) / sum(CAST(revenue AS DOUBLE)) OVER () AS share
FROM g
"""

CHANNEL_MARGIN_SQL = """
WITH l AS (SELECT DISTINCT * FROM shop_orders
           WHERE try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') IS NOT NULL),
s AS (SELECT product_id, lower(trim(channel)) AS ch, price,
             CASE lower(trim(channel)) WHEN 'online' THEN online_unit_cost WHEN 'retail' THEN retail_unit_cost END AS cost
      FROM l JOIN order_channels USING (order_id) JOIN product_costs USING (product_id) WHERE price IS NOT NULL),
t AS (SELECT product_id,
             coalesce(sum(price) FILTER (ch = 'online'), 0) AS orev, sum(cost) FILTER (ch = 'online') AS oc,
             coalesce(sum(price) FILTER (ch = 'retail'), 0) AS rrev, sum(cost) FILTER (ch = 'retail') AS rc
      FROM s WHERE cost IS NOT NULL GROUP BY product_id),
m AS (SELECT *, CAST(orev - oc AS DOUBLE) / nullif(CAST(orev AS DOUBLE), 0) AS om,
             CAST(rrev - rc AS DOUBLE) / nullif(CAST(rrev AS DOUBLE), 0) AS rm FROM t)
SELECT product_id, CAST(orev AS DECIMAL(28,2)) AS online_revenue, om AS online_margin,
       CAST(rrev AS DECIMAL(28,2)) AS retail_revenue, rm AS retail_margin, om - rm AS margin_gap FROM m
"""
