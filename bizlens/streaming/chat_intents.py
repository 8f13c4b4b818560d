"""Chat messages per day and intent, maintained from the request stream.

Requests are deduplicated by id in streaming state (copies share an id) and
counted per (UTC date, intent) with no watermark, so a message counts toward
its own date however late it arrives. Each micro-batch replaces the result
table with the complete, small aggregate; the checkpoint makes a restarted
run resume exactly where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.rules import route_message
from bizlens.session import run_dir
from bizlens.streaming.common import run_until_caught_up, table_stream


def intents_stream(requests: DataFrame) -> DataFrame:
    chats = requests.dropDuplicates(["request_id"]).where(F.col("kind") == "chat")
    return chats.groupBy(F.to_date("request_time").alias("date"),
                         route_message(F.col("message")).alias("intent")).agg(
        F.count("*").alias("messages"))


def run(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Bring the intent counts up to date with the stream and return them."""
    result = f"{out_dir}/intent_counts"

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    writer = intents_stream(table_stream(spark, data_dir, "store_requests")) \
        .writeStream.outputMode("complete").foreachBatch(publish)
    run_until_caught_up(writer, f"{out_dir}/checkpoint")
    return spark.read.parquet(result)


def chat_stream_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages per UTC date and intent over the whole request stream."""
    return run(spark, data_dir, run_dir(spark, "chat_stream_intents"))


# Equivalent SQL over the whole table, for tests.
CHAT_STREAM_INTENTS_SQL = """
WITH c AS (SELECT DISTINCT request_id, request_time, message FROM store_requests WHERE kind = 'chat')
SELECT CAST(request_time AS DATE) AS date,
       CASE WHEN message IS NULL THEN 'default'
            WHEN lower(message) = 'bye' THEN 'exit'
            WHEN lower(message) = 'i want to buy sth' THEN 'purchase'
            WHEN contains(lower(message), 'shipping policy') THEN 'shipping'
            WHEN contains(lower(message), 'hi') THEN 'greeting'
            WHEN contains(lower(message), 'how are you') THEN 'wellbeing'
            WHEN contains(lower(message), 'what are the offering') THEN 'offering'
            ELSE 'default' END AS intent,
       count(*) AS messages
FROM c GROUP BY ALL
"""
