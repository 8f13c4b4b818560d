"""The purchase ledger, priced continuously from the request stream.

Requests are deduplicated by id in streaming state across micro-batches.
Each micro-batch prices its purchases against the static catalog and member
table and appends them with ``append_once``: the batch id names the ledger
partition it writes, and rows whose request id the ledger already holds are
skipped, so a batch replayed after a crash rewrites its own partition instead
of adding duplicates. Rejected purchases go to a side table the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators import rules
from bizlens.plans.store import LEDGER_COLUMNS
from bizlens.session import run_dir
from bizlens.sources.files import append_once, read_if_exists
from bizlens.sources.tables import read_table
from bizlens.streaming.common import run_until_caught_up, table_stream


def run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Bring the ledger up to date with the stream and return it."""
    catalog = read_table(spark, data_dir, "store_catalog")
    accepted, _ = rules.validate_signups(read_table(spark, data_dir, "store_signups"))
    accepted.write.mode("overwrite").parquet(f"{out_dir}/members")
    members = spark.read.parquet(f"{out_dir}/members")
    ledger_path, rejected_path = f"{out_dir}/ledger", f"{out_dir}/rejected_purchases"

    requests = read_table(spark, data_dir, "store_requests")

    def baskets_of(batch: DataFrame) -> DataFrame:
        purchases = batch.where(F.col("kind") == "purchase")
        return rules.basket_totals(purchases, catalog).join(
            purchases.select("request_id", "request_time", rules.fold("username").alias("user")), "request_id")

    def price(batch: DataFrame, epoch: int) -> None:
        ledger, rejected = rules.price_purchases(baskets_of(batch), members)
        append_once(spark, ledger.select(*LEDGER_COLUMNS), ledger_path, "request_id", f"e{epoch}")
        rejected.withColumn("batch", F.lit(f"e{epoch}")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(rejected_path)

    stream = table_stream(spark, data_dir, "store_requests").dropDuplicates(["request_id"])
    run_until_caught_up(stream.writeStream.foreachBatch(price), f"{out_dir}/checkpoint")
    written = read_if_exists(spark, ledger_path)
    if written is None:
        return rules.price_purchases(baskets_of(requests.limit(0)), members)[0].select(*LEDGER_COLUMNS)
    return written.select(*LEDGER_COLUMNS)


def request_stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger after the whole request stream has been priced."""
    return run(spark, data_dir, run_dir(spark, "request_stream_ledger"))
