"""Daily shop revenue maintained from the order-line stream.

Exact repeated lines are dropped in streaming state keyed by a row digest. Each micro-batch sends
unparseable lines to a quarantine partition, records which (date, order)
pairs it has seen, and adds its lines, revenue and newly seen orders to the
previous version of the daily table, writing the next version under its own
batch id. Replaying a batch after a crash recomputes the same version from
the same predecessor, so no line is lost or counted twice; late lines simply
update their own date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.functions.dates import parse_utc_text, utc_date_of_text
from bizlens.plans.shop import CLEAN_LINES_SQL
from bizlens.session import materialize, run_dir
from bizlens.sources.files import read_if_exists
from bizlens.streaming.common import run_until_caught_up, table_stream

DAILY_SCHEMA = "date date, lines bigint, orders bigint, revenue decimal(28,2)"


def _latest_version(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    versions = read_if_exists(spark, path)
    if versions is None:
        return None
    older = versions.where(F.col("version") < before)
    last = older.select(F.max("version")).first()[0]
    return None if last is None else older.where(F.col("version") == last).drop("version")


def run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Bring the daily table up to date with the stream and return it."""
    daily_path, seen_path = f"{out_dir}/daily", f"{out_dir}/seen_orders"
    quarantine_path = f"{out_dir}/quarantine"

    def update(batch: DataFrame, epoch: int) -> None:
        ts = parse_utc_text("event_time")
        parsed = batch.select("*", ts.alias("event_ts"),
                              utc_date_of_text("event_time", ts).alias("date")).transform(materialize)
        parsed.where(F.col("event_ts").isNull()).drop("event_ts", "date") \
            .withColumn("version", F.lit(epoch)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(quarantine_path)
        good = parsed.where(F.col("event_ts").isNotNull())
        pairs = good.select("date", "order_id").distinct()
        seen = read_if_exists(spark, seen_path)
        if seen is not None:
            seen = seen.where(F.col("version") < epoch).select("date", "order_id")
            new_pairs = pairs.join(seen, ["date", "order_id"], "left_anti")
        else:
            new_pairs = pairs
        new_pairs = new_pairs.transform(materialize)
        new_pairs.withColumn("version", F.lit(epoch)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(seen_path)
        lines = good.groupBy("date").agg(F.count("*").alias("lines"),
                                         F.coalesce(F.sum("price"), F.lit(0)).alias("revenue"))
        orders = new_pairs.groupBy("date").agg(F.count("*").alias("orders"))
        inc = lines.join(orders, "date", "full_outer").select(
            "date", F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("revenue", F.lit(0)).alias("revenue"))
        prev = _latest_version(spark, daily_path, epoch)
        if prev is None:
            prev = spark.createDataFrame([], DAILY_SCHEMA)
        merged = prev.unionByName(inc).groupBy("date").agg(
            F.sum("lines").alias("lines"), F.sum("orders").alias("orders"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue")).transform(materialize)
        merged.withColumn("version", F.lit(epoch)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(daily_path)

    raw = table_stream(spark, data_dir, "shop_orders")
    # Exact repeats are recognised by a 128-bit digest of the whole row, so
    # the deduplication state holds 16 bytes per distinct line, not the line.
    digest = F.unhex(F.substring(F.sha2(F.to_json(F.struct(*raw.columns)), 256), 1, 32))
    stream = raw.withColumn("_fp", digest).dropDuplicates(["_fp"]).drop("_fp")
    run_until_caught_up(stream.writeStream.foreachBatch(update), f"{out_dir}/checkpoint")
    latest = _latest_version(spark, daily_path, 1 << 62)
    return latest if latest is not None else spark.createDataFrame([], DAILY_SCHEMA)


def order_stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines, orders and revenue after the whole order stream."""
    return run(spark, data_dir, run_dir(spark, "order_stream_daily_revenue"))


# Equivalent SQL over the whole table, for tests.
ORDER_STREAM_DAILY_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_LINES_SQL})
SELECT event_date AS date, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(price), 0) AS DECIMAL(28,2)) AS revenue
FROM clean GROUP BY event_date
"""
