"""Online shop growth: what sells together, why revenue changes, what a new buyer is worth and who will return.

All jobs start from the clean order lines (exact repeats and lines without a valid time dropped) and aggregate
before they shuffle by product, category or buyer, so a bestseller or a buyer with a tenth of all lines sends
only partial results.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.functions.dates import month_start
from bizlens.functions.hashing import hash_fold, is_test_by_hash
from bizlens.operators import evaluation
from bizlens.plans.shop import CLEAN_LINES_SQL, clean_lines
from bizlens.session import materialize, run_dir
from bizlens.sources.tables import read_table

MONEY = "decimal(28,2)"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(read_table(spark, data_dir, "shop_orders"))


def pair_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """How many baskets hold each pair of items: (``a``, ``b``, ``together``) with a < b.

    ``items`` is an ascending array without repeats. Each item is paired with the rest of its array by a
    generator, so the pairs of a basket are never held at once.
    """
    rest = baskets.where(F.size(items) > 1).select(items, F.posexplode(items).alias("at", "a"))
    pairs = rest.select("a", F.explode(F.slice(items, F.col("at") + 2, F.size(items))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count("*").alias("together"))


def bought_together(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The products most often bought in the same order as each product, with confidence and lift."""
    baskets = _clean(spark, data_dir).groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items")).transform(materialize)
    orders = baskets.count()
    sold = baskets.select(F.explode("items").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    pairs = pair_counts(baskets)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))).alias("p"),
                        F.col("together").alias("orders_together")).select("p.*", "orders_together")
    place = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "other_product_id")
    best = both.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
    confidence = F.col("orders_together") / F.col("n")
    return best.join(sold, "product_id").join(sold.select(F.col("product_id").alias("other_product_id"), F.col("n").alias("other_n")), "other_product_id") \
        .select("product_id", "rank", "other_product_id", "orders_together", confidence.alias("confidence"),
                (confidence / (F.col("other_n") / F.lit(orders))).alias("lift"))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue change of every category, split into units, prices and products added or dropped.

    A product's month counts twice: as the current month and as the previous one of the month after it. So both
    months meet in one aggregation instead of a join."""
    lines = _clean(spark, data_dir).where("price is not null")
    sales = lines.groupBy("category_id", "product_id", month_start(F.col("event_date")).alias("month")).agg(
        F.count("*").alias("units"), F.sum("price").cast(MONEY).alias("revenue")).transform(materialize)
    span = sales.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    none = F.lit(None)
    current = sales.select("category_id", "product_id", "month", "units", "revenue",
                           none.cast("long").alias("units0"), none.cast(MONEY).alias("revenue0"))
    previous = sales.select("category_id", "product_id", F.add_months("month", 1).alias("month"), none.cast("long").alias("units"),
                            none.cast(MONEY).alias("revenue"), F.col("units").alias("units0"), F.col("revenue").alias("revenue0"))
    columns = ("units", "revenue", "units0", "revenue0")
    products = current.unionByName(previous).where((F.col("month") > F.lit(span["first"])) & (F.col("month") <= F.lit(span["last"]))) \
        .groupBy("category_id", "product_id", "month").agg(*(F.max(c).alias(c) for c in columns))
    revenue, revenue0 = F.col("revenue").cast("double"), F.col("revenue0").cast("double")
    at_old_prices = F.col("units") * revenue0 / F.col("units0")
    stayed = F.col("units").isNotNull() & F.col("units0").isNotNull()

    def effect(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0.0))

    return products.groupBy("category_id", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("revenue0"), F.lit(0)).cast(MONEY).alias("previous_revenue"),
        effect(F.when(stayed, at_old_prices - revenue0)).alias("quantity_effect"),
        effect(F.when(stayed, revenue - at_old_prices)).alias("price_effect"),
        effect(F.when(~stayed, F.coalesce(revenue, -revenue0))).alias("range_effect"))


def cohort_lifetime_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative profit per buyer by month and channel of the first order, for every month since.

    Lines without a price, channel or unit cost earn 0. Orders are summed per buyer and month first, so that
    finding a buyer's first order never gathers all of them."""
    costs = read_table(spark, data_dir, "product_costs")
    channels = read_table(spark, data_dir, "order_channels").select(
        "order_id", F.lower(F.regexp_replace("channel", r"^\s+|\s+$", "")).alias("channel")).where("channel in ('online', 'retail')")

    def earned(channel: str) -> Column:
        return F.sum(F.coalesce(F.col("price") - F.col(f"{channel}_unit_cost"), F.lit(0))).cast(MONEY).alias(channel)

    orders = _clean(spark, data_dir).select("order_id", "user_id", "product_id", "price", "event_ts", "event_date") \
        .join(costs, "product_id", "left").groupBy("order_id").agg(
            F.min("user_id").alias("user_id"), F.min("event_ts").alias("ts"), F.min("event_date").alias("date"), earned("online"), earned("retail"))
    placed = orders.join(channels, "order_id", "left").select(
        "user_id", month_start(F.col("date")).alias("month"),
        F.struct("ts", "order_id", F.coalesce("channel", F.lit("unknown")).alias("channel")).alias("place"),
        F.when(F.col("channel") == "online", F.col("online")).when(F.col("channel") == "retail", F.col("retail"))
        .otherwise(F.lit(0)).alias("profit"))
    months = placed.groupBy("user_id", "month").agg(F.min("place").alias("place"), F.sum("profit").cast(MONEY).alias("profit"))
    buyer = Window.partitionBy("user_id")
    aged = months.select("month", "profit", F.min("month").over(buyer).alias("cohort_month"), F.min("place").over(buyer)["channel"].alias("channel"))
    ages = aged.groupBy("cohort_month", "channel", "month").agg(
        F.count("*").alias("active_buyers"), F.sum("profit").cast(MONEY).alias("profit")).transform(materialize)
    latest = ages.agg(F.max("month")).first()[0]
    grid = ages.where("month = cohort_month").select(
        "cohort_month", "channel", F.col("active_buyers").alias("buyers"),
        F.explode(F.sequence("cohort_month", F.lit(latest).cast("date"), F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("cohort_month", "channel").orderBy("month")
    profit = F.coalesce("profit", F.lit(0)).cast(MONEY)
    return grid.join(ages, ["cohort_month", "channel", "month"], "left").select(
        "cohort_month", "channel", F.months_between("month", "cohort_month").cast("int").alias("age"), "buyers",
        F.coalesce("active_buyers", F.lit(0)).alias("active_buyers"), profit.alias("profit"),
        (F.sum(profit).over(so_far).cast("double") / F.col("buyers")).alias("profit_per_buyer"))


# ---------------------------------------------------------------- who will return

HISTORY = ["orders", "recent_orders", "active_months", "lines", "spend", "days_since", "days_known", "days_between", "age", "age_known"]


def buyer_history(lines: DataFrame, cutoff: Column) -> DataFrame:
    """Features of every buyer seen up to ``cutoff``, from lines up to then, and ``label``: 1 if they order again later.

    Lines are summed per order first; an order with lines of two dates counts once for each."""
    seen = F.col("event_date") <= cutoff

    def past(c: str) -> Column:
        return F.when(seen, F.col(c))

    orders = lines.groupBy("user_id", "order_id", "event_date").agg(F.count("*").alias("lines"), F.sum("price").alias("price"), F.max("age").alias("age"))
    per = orders.groupBy("user_id").agg(
        F.max((~seen).cast("int")).alias("label"), F.count_if(seen).alias("orders"),
        F.count_if(F.datediff(cutoff, "event_date").between(0, 59)).alias("recent_orders"),
        F.count_distinct(F.when(seen, month_start(F.col("event_date")))).alias("active_months"), F.sum(past("lines")).alias("lines"),
        F.coalesce(F.sum(past("price")), F.lit(0)).cast("double").alias("spend"),
        F.min(past("event_date")).alias("first"), F.max(past("event_date")).alias("last"), F.max(past("age")).alias("age")).where("last is not null")
    span = F.datediff("last", "first")
    features = {"days_since": F.datediff(cutoff, "last"), "days_known": F.datediff(cutoff, "first"),
                "days_between": span / F.greatest(F.col("orders") - 1, F.lit(1)),
                "age_known": F.col("age").isNotNull().cast("int"), "age": F.coalesce("age", F.lit(0))}
    return per.withColumns(features).select("user_id", "label", *(
        F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in HISTORY))


def buyer_return_model(spark: SparkSession, data_dir: str, out_dir: str | None = None, days: int = 90, folds: int = 3) -> DataFrame:
    """Probability that each held-out buyer orders again within ``days`` days after the cutoff.

    The cutoff lies ``days`` days before the last order. Writes the features, the area under the ROC curve, the
    confusion counts and the fitted model, which is tuned by cross-validation on the other buyers. If those all
    behaved alike, or are too few to tune on, the first setting is used."""
    out_dir = out_dir or run_dir(spark, "buyer_return_model")
    lines = _clean(spark, data_dir)
    latest = lines.agg(F.max("event_date")).first()[0]
    buyer_history(lines, F.date_sub(F.lit(latest).cast("date"), days)).write.mode("errorifexists").parquet(f"{out_dir}/features")
    buyers = spark.read.parquet(f"{out_dir}/features").withColumn("fold", hash_fold("user_id", folds))
    test, train = buyers.where(is_test_by_hash("user_id", 0.2)), buyers.where(~is_test_by_hash("user_id", 0.2)).transform(materialize)

    regression = LogisticRegression(featuresCol="scaled", maxIter=100)
    model = Pipeline(stages=[VectorAssembler(inputCols=HISTORY, outputCol="features"),
                             StandardScaler(inputCol="features", outputCol="scaled", withMean=True), regression])
    settings = ParamGridBuilder().addGrid(regression.regParam, [0.001, 0.01, 0.1]).addGrid(regression.elasticNetParam, [0.0, 1.0]).build()
    if train.select("fold", "label").distinct().count() == 2 * folds:
        fitted = CrossValidator(estimator=model, estimatorParamMaps=settings, evaluator=BinaryClassificationEvaluator(),
                                numFolds=folds, foldCol="fold", parallelism=6).fit(train).bestModel
    else:
        fitted = model.fit(train, settings[0])
    fitted.write().save(f"{out_dir}/model")

    fitted.transform(test).select("user_id", "label", vector_to_array("probability")[1].alias("probability")) \
        .write.mode("errorifexists").parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    evaluation.roc_pr_points(scores, score="probability").select("auc").limit(1).write.mode("errorifexists").parquet(f"{out_dir}/roc_area")
    counts = evaluation.confusion(scores.withColumn("prediction", (F.col("probability") >= 0.5).cast("int")))
    spark.createDataFrame([counts], "tp long, fp long, fn long, tn long").write.mode("errorifexists").parquet(f"{out_dir}/confusion")
    return scores


# ---------------------------------------------------------------- equivalent SQL

BOUGHT_TOGETHER_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
i AS (SELECT DISTINCT order_id, product_id FROM clean),
n AS (SELECT product_id, count(*) AS n FROM i GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS together
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, other_product_id) AS rank FROM p)
SELECT r.product_id, CAST(rank AS INTEGER) AS rank, other_product_id, together AS orders_together, together / a.n AS confidence,
       together / a.n / (b.n / (SELECT count(DISTINCT order_id) FROM i)) AS lift
FROM r JOIN n a ON a.product_id = r.product_id JOIN n b ON b.product_id = r.other_product_id WHERE rank <= 5
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
s AS (SELECT category_id, product_id, date_trunc('month', event_date)::DATE AS month, count(*) AS q, sum(price) AS r
      FROM clean WHERE price IS NOT NULL GROUP BY ALL),
b AS (SELECT category_id, product_id, (month + INTERVAL 1 MONTH)::DATE AS month, q AS q0, r AS r0 FROM s),
j AS (SELECT category_id, month, q, CAST(r AS DOUBLE) / q AS p, r, q0, CAST(r0 AS DOUBLE) / q0 AS p0, r0
      FROM s FULL JOIN b USING (category_id, product_id, month))
SELECT category_id, month, CAST(coalesce(sum(r), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(r0), 0) AS DECIMAL(28,2)) AS previous_revenue,
       coalesce(sum((q - q0) * p0), 0) AS quantity_effect, coalesce(sum((p - p0) * q), 0) AS price_effect,
       coalesce(sum(CASE WHEN q0 IS NULL THEN q * p WHEN q IS NULL THEN -q0 * p0 END), 0) AS range_effect
FROM j WHERE month > (SELECT min(month) FROM s) AND month <= (SELECT max(month) FROM s) GROUP BY ALL
"""

COHORT_LIFETIME_PROFIT_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL}),
l AS (SELECT c.order_id, c.user_id, c.ts, c.price, product_id,
             CASE WHEN lower(trim(channel)) IN ('online', 'retail') THEN lower(trim(channel)) ELSE 'unknown' END AS channel
      FROM clean c LEFT JOIN order_channels USING (order_id)),
o AS (SELECT order_id, min(user_id) AS user_id, min(ts) AS ts, min(channel) AS channel,
             sum(coalesce(price - CASE channel WHEN 'online' THEN online_unit_cost WHEN 'retail' THEN retail_unit_cost END, 0)) AS profit
      FROM l LEFT JOIN product_costs USING (product_id) GROUP BY order_id),
f AS (SELECT user_id, date_trunc('month', ts)::DATE AS cohort_month, channel FROM o
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, order_id) = 1),
n AS (SELECT cohort_month, channel, count(*) AS buyers FROM f GROUP BY ALL),
a AS (SELECT cohort_month, f.channel, date_diff('month', cohort_month, date_trunc('month', ts)::DATE) AS age,
             count(DISTINCT user_id) AS active_buyers, sum(profit) AS profit FROM o JOIN f USING (user_id) GROUP BY ALL),
g AS (SELECT *, unnest(range(date_diff('month', cohort_month, (SELECT date_trunc('month', max(ts))::DATE FROM o)) + 1)) AS age FROM n)
SELECT cohort_month, channel, CAST(age AS INTEGER) AS age, buyers, coalesce(active_buyers, 0) AS active_buyers,
       CAST(coalesce(profit, 0) AS DECIMAL(28,2)) AS profit,
       CAST(sum(coalesce(profit, 0)) OVER (PARTITION BY cohort_month, channel ORDER BY age) AS DOUBLE) / buyers AS profit_per_buyer
FROM g LEFT JOIN a USING (cohort_month, channel, age)
"""
