"""Customer analytics over order lines: orders, frequency tiers, monthly KPIs,
lifecycle states, repurchase ladder, purchase gaps and value segments.

Every operator aggregates before it shuffles on the user key, so a single
buyer holding a large share of all lines only ever sends a few partial
aggregates per partition across the network. Joins of per-user results back to
order rows rely on adaptive execution to split a hot user's partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.operators.quantiles import exact_medians

SUM_MONEY = "decimal(28,2)"


def money_sum(c: str) -> Column:
    """Sum of non-null amounts, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_MONEY)


def orders_from_lines(lines: DataFrame, order: str = "order_id", user: str = "user_id",
                      amount: str = "price", ts: str = "event_ts",
                      date: str = "event_date") -> DataFrame:
    """One row per order: its user (smallest user id of its lines), amount
    (sum of non-null line amounts, 0 if none), time and date of its earliest line."""
    return lines.groupBy(order).agg(
        F.min(user).alias(user),
        money_sum(amount).alias("amount"),
        F.min(ts).alias("order_ts"),
        F.min(date).alias("order_date"))


def frequency_tiers(orders: DataFrame, user: str = "user_id", low: int = 6,
                    high: int = 35, order: str = "order_id") -> DataFrame:
    """Label each order with its user's frequency tier: 'B' for users with
    fewer than ``low`` orders, 'A' from ``low`` to ``high``; users with more
    than ``high`` orders are left out."""
    per_user = orders.groupBy(user).agg(F.count_distinct(order).alias("orders"))
    return (orders.join(per_user.where(F.col("orders") <= high), user)
            .withColumn("tier", F.when(F.col("orders") < low, "B").otherwise("A")))


def tier_contribution(tiered: DataFrame, user: str = "user_id") -> DataFrame:
    """Revenue, orders and buyers per tier with each tier's share of both."""
    per_tier = tiered.groupBy("tier").agg(
        F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        F.count("*").alias("orders"),
        F.count_distinct(user).alias("buyers"))
    totals = Window.partitionBy()
    return per_tier.select(
        "tier", "revenue", "orders", "buyers",
        F.try_divide(F.col("revenue").cast("double"),
                     F.sum(F.col("revenue").cast("double")).over(totals)).alias("revenue_share"),
        F.try_divide(F.col("orders").cast("double"),
                     F.sum("orders").over(totals)).alias("order_share"))


def period_kpis(tiered: DataFrame, period: Column, user: str = "user_id",
                all_label: str = "ALL") -> DataFrame:
    """Per period and tier, and per period over all tiers: revenue, orders,
    buyers and the per-order and per-buyer ratios, in one grouping-sets pass."""
    base = tiered.select(period.alias("month"), "tier", "amount", user)
    agg = base.groupingSets([["month", "tier"], ["month"]], "month", "tier").agg(
        F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        F.count("*").alias("orders"),
        F.count_distinct(user).alias("buyers"),
        F.grouping("tier").alias("_all"))
    return agg.select(
        "month",
        F.when(F.col("_all") == 1, F.lit(all_label)).otherwise(F.col("tier")).alias("tier"),
        "revenue", "orders", "buyers",
        F.try_divide(F.col("revenue").cast("double"), F.col("orders")).alias("revenue_per_order"),
        F.try_divide(F.col("orders").cast("double"), F.col("buyers")).alias("orders_per_buyer"),
        F.try_divide(F.col("revenue").cast("double"), F.col("buyers")).alias("revenue_per_buyer"))


def lifecycle_states(lines: DataFrame, month: Column, user: str = "user_id",
                     amount: str = "price") -> DataFrame:
    """Every user's state in every calendar month from the first to the last
    month present: 'unreg' before the first active month, 'reg' at it, then
    'old' (active after active), 'ret' (active after inactive) or 'unactive'.
    Active means the month's spend is not 0.

    Spend per (user, month) is aggregated first; each user's months are then
    gathered into a map whose size is bounded by the span, not by the data,
    and the states come from a window on the same user partitioning."""
    um = lines.select(F.col(user).alias("u"), month.alias("m"), F.col(amount).alias("a")) \
        .groupBy("u", "m").agg(money_sum("a").alias("spend"))
    span = lines.select(month.alias("m")).agg(F.min("m").alias("lo"), F.max("m").alias("hi")).first()
    lo, hi = F.lit(span["lo"]), F.lit(span["hi"])
    per_user = um.groupBy("u").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "spend"))).alias("by_month"))
    spine = per_user.select(
        "u", "by_month", F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month"))
    spine = spine.select(
        F.col("u").alias(user), "month",
        F.coalesce(F.col("by_month")[F.col("month")], F.lit(0)).cast(SUM_MONEY).alias("spend"))
    w = Window.partitionBy(user).orderBy("month")
    active = F.col("spend") != 0
    first_active = F.min(F.when(active, F.col("month"))).over(Window.partitionBy(user))
    prev_active = F.lag(active).over(w)
    state = (F.when(first_active.isNull() | (F.col("month") < first_active), "unreg")
             .when(F.col("month") == first_active, "reg")
             .when(active & prev_active, "old")
             .when(active, "ret")
             .otherwise("unactive"))
    return spine.select(user, "month", "spend", state.alias("state"))


LIFECYCLE_REPORTED = ["reg", "old", "ret", "unactive"]


def lifecycle_counts(states: DataFrame, reported: list[str] = LIFECYCLE_REPORTED) -> DataFrame:
    """Users per month in each reported state, zero-filled."""
    wide = states.groupBy("month").agg(
        *[F.count_if(F.col("state") == s).alias(s) for s in reported])
    stack = ", ".join(f"'{s}', `{s}`" for s in reported)
    return wide.select("month", F.expr(f"stack({len(reported)}, {stack}) as (state, users)"))


def repurchase_ladder(user_orders: DataFrame, count_col: str = "orders",
                      max_k: int = 10) -> DataFrame:
    """For k = 1..max_k: users with exactly k orders, with at least k, and the
    step rate at_least(k) / at_least(k-1). One aggregation pass, no join."""
    n = F.col(count_col)
    aggs = []
    for k in range(1, max_k + 1):
        aggs += [F.count_if(n == k).alias(f"e{k}"), F.count_if(n >= k).alias(f"a{k}")]
    wide = user_orders.agg(*aggs)
    rows = []
    for k in range(1, max_k + 1):
        step = "CAST(NULL AS DOUBLE)" if k == 1 else f"try_divide(CAST(a{k} AS DOUBLE), a{k - 1})"
        rows.append(f"{k}, e{k}, a{k}, {step}")
    return wide.select(F.expr(
        f"stack({max_k}, {', '.join(rows)}) as (k, exactly, at_least, step_rate)")) \
        .select(F.col("k").cast("int"), "exactly", "at_least", "step_rate")


def second_purchase_gap(orders: DataFrame, user: str = "user_id",
                        order: str = "order_id") -> DataFrame:
    """Users by whole days between the UTC dates of their first and second
    order, orders ranked by time, then order id. Found with two min-aggregates
    rather than a per-user sort, so a user with many orders costs nothing extra."""
    key = F.struct("order_ts", order, "order_date")
    first = orders.groupBy(user).agg(F.min(key).alias("first"))
    second = (orders.join(first, user)
              .where(F.struct("order_ts", order, "order_date") > F.col("first"))
              .groupBy(user).agg(F.min(key).alias("second"), F.first("first").alias("first")))
    gaps = second.select(F.datediff(F.col("second.order_date"),
                                    F.col("first.order_date")).alias("gap_days"))
    return gaps.groupBy("gap_days").agg(F.count("*").alias("users"))


def value_segment(f: Column, m: Column, f_cut: float, m_cut: float) -> Column:
    """Frequency/monetary segment; ties with a cutoff fall to 'High Potential'."""
    return (F.when((f > f_cut) & (m > m_cut), "Important")
            .when((f > f_cut) & (m < m_cut), "High Frequency")
            .when((f < f_cut) & (m < m_cut), "Testing")
            .otherwise("High Potential"))


def customer_value_table(lines: DataFrame, user: str = "user_id", order: str = "order_id",
                         amount: str = "price", date: str = "event_date") -> DataFrame:
    """Per user: last order date, recency against the latest date in the
    table, distinct orders (frequency) and spend (monetary)."""
    per_user = lines.groupBy(user).agg(
        F.max(date).alias("last_date"),
        F.count_distinct(order).alias("frequency"),
        money_sum(amount).alias("monetary"))
    latest = per_user.select(F.max("last_date")).scalar()
    return per_user.select(
        user, "last_date", F.datediff(latest, F.col("last_date")).alias("recency_days"),
        "frequency", "monetary")


def with_value_segments(users: DataFrame, f_col: str = "frequency",
                        m_col: str = "monetary", f_cut: float | None = None,
                        m_cut: float | None = None) -> DataFrame:
    """Attach the value segment; cutoffs default to the exact medians."""
    if f_cut is None or m_cut is None:
        medians = exact_medians(users, [f_col, m_col])
        f_cut = medians[f_col] if f_cut is None else f_cut
        m_cut = medians[m_col] if m_cut is None else m_cut
    return users.withColumn(
        "segment", value_segment(F.col(f_col), F.col(m_col).cast("double"), f_cut, m_cut))


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Users per segment and their share of all users."""
    counts = segmented.groupBy("segment").agg(F.count("*").alias("users"))
    return counts.select("segment", "users",
                         (F.col("users") / F.sum("users").over(Window.partitionBy()))
                         .alias("share"))


def top_spenders(lines: DataFrame, key: str, amount: str = "price", k: int = 10,
                 drop_null_key: bool = False) -> DataFrame:
    """Top k keys by spend (ties by key), each with its share of all spend.
    The total counts every line, null keys included.

    Key totals and the grand total come from one grouping-sets pass; the
    grand-total row is ordered first, so after the top-(k+1) cut the share
    is a window over at most k + 1 rows."""
    g = lines.groupingSets([[key], []], key).agg(
        money_sum(amount).alias("spend"), F.grouping(key).alias("_all"))
    if drop_null_key:
        g = g.where((F.col("_all") == 1) | F.col(key).isNotNull())
    order = [F.col("_all").desc(), F.col("spend").desc(), F.col(key).asc()]
    top = g.orderBy(*order).limit(k + 1)
    total = F.max(F.when(F.col("_all") == 1, F.col("spend"))).over(Window.partitionBy())
    ranked = top.select("*", (F.row_number().over(Window.orderBy(*order)) - 1).alias("rank"),
                        total.cast("double").alias("_total"))
    return ranked.where(F.col("_all") == 0).select(
        "rank", key, "spend", F.try_divide(F.col("spend").cast("double"), F.col("_total")).alias("share"))
