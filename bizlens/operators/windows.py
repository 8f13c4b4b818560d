"""Running statistics per entity without one task per hot entity.

A per-entity running count or mean over an ordering splits into what happened
in earlier ordering buckets (a window over per-bucket totals, one row per
entity and bucket) and what happened earlier in the same bucket (a window
over that entity and bucket only). A prolific entity is then spread over
as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_stats(events: DataFrame, entity: str, bucket: str, order: str, value: str) -> DataFrame:
    """For each (entity, bucket, order) event: the number of the entity's
    earlier events (earlier bucket, or same bucket and smaller order), and the
    count and sum of their non-null values. Events must be unique per
    (entity, order)."""
    ev = events.select(entity, bucket, order, F.col(value).cast("double").alias("_v"))
    within = Window.partitionBy(entity, bucket).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.select("*", F.count("*").over(within).alias("_n_in"),
                   F.count("_v").over(within).alias("_c_in"),
                   F.sum("_v").over(within).alias("_s_in"))
    per_bucket = events.select(entity, bucket, F.col(value).cast("double").alias("_v")) \
        .groupBy(entity, bucket).agg(F.count("*").alias("_n"), F.count("_v").alias("_c"),
                                     F.sum("_v").alias("_s"))
    before = Window.partitionBy(entity).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        entity, bucket,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_b"),
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_c_b"),
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s_b"))
    joined = ev.join(per_bucket, [entity, bucket])
    return joined.select(
        entity, bucket, order,
        (F.col("_n_b") + F.col("_n_in")).alias("prior_count"),
        (F.col("_c_b") + F.col("_c_in")).alias("prior_values"),
        (F.col("_s_b") + F.coalesce(F.col("_s_in"), F.lit(0.0))).alias("prior_sum"))
