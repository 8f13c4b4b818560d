"""Pack documents into training batches with length buckets that waste the least padding.

Documents longer than ``max_length`` are cut into pieces. A histogram of all piece lengths gives the
bucket boundaries: dynamic programming finds those whose total padding is the smallest possible.
Batches of a fixed token budget are then filled inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus, stored, word_count

LANES = 4096


def best_boundaries(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets with the least padding in total.

    ``counts[n]`` is the number of pieces of length n. Padding a piece of length n in a bucket that
    ends at b costs b - n, so only lengths that occur can be bounds.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    pieces = np.r_[0, np.cumsum(counts[lengths])].astype(np.float64)
    best = lengths * pieces[1:]  # one bucket for all lengths up to each bound, in padded tokens
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        cost = np.full(len(lengths), np.inf)
        cut = np.zeros(len(lengths), dtype=int)
        for end in range(1, len(lengths)):
            options = best[:end] + lengths[end] * (pieces[end + 1] - pieces[1:end + 1])
            cut[end] = np.argmin(options)
            cost[end] = options[cut[end]]
        cuts.append(cut)
        best = cost
    end, bounds = len(lengths) - 1, [int(lengths[-1])]
    for cut in reversed(cuts):
        end = cut[end]
        bounds.append(int(lengths[end]))
    return bounds[::-1]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: Column | None = None,
         max_length: int = 2048, buckets: int = 8, batch_tokens: int = 65536, seed: int = 42) -> DataFrame:
    """Rows (``id``, ``start``, ``length``, ``padded_length``, ``batch``, ``slot``), one per piece.

    ``length`` counts a document's tokens; by default they are its words. A piece covers tokens ``start`` to
    ``start + length`` of its document and is padded to ``padded_length``, which names its bucket together
    with the batch number inside the bucket. A document without tokens comes back as one row of length 0
    that is in no batch. Repeated rows are documents of their own.
    """
    size = length if length is not None else word_count(docs[text_col])
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(size, F.lit(0)).cast("long").alias("tokens"),
                       F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]).alias("place"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("tokens") - 1, F.lit(0)), F.lit(max_length).cast("long"))
    pieces = stored(rows.select("id", "place", "tokens", F.explode(starts).alias("start")).select(
        "id", "place", "start", F.least(F.col("tokens") - F.col("start"), F.lit(max_length)).cast("int").alias("length")),
        "packing")
    counts = np.zeros(max_length + 1, dtype=np.int64)
    for n, c in pieces.where("length > 0").groupBy("length").count().collect():  # at most max_length rows
        counts[n] = c
    bounds = best_boundaries(counts, buckets) or [max_length]
    bound = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("length")), 1)
    pieces = pieces.withColumn("padded_length", F.when(F.col("length") > 0, bound)) \
        .withColumn("lane", F.pmod("place", F.lit(LANES)).cast("int"))

    ahead = Window.partitionBy("padded_length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = pieces.where("length > 0").groupBy("padded_length", "lane").count() \
        .select("padded_length", "lane", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("lane_start"))
    within = Window.partitionBy("padded_length", "lane").orderBy("place", "id", "start")
    number = F.col("lane_start") + F.row_number().over(within) - 1
    rows_in_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_length")), F.lit(1))
    return pieces.join(lanes, ["padded_length", "lane"], "left").withColumn("number", number).select(
        "id", "start", "length", "padded_length", F.floor(F.col("number") / rows_in_batch).alias("batch"),
        (F.col("number") % rows_in_batch).cast("int").alias("slot"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch and slot of every piece of every document: 8 buckets up to 2,048 words, 65,536 words a batch."""
    return pack(read_corpus(spark, data_dir)).withColumnRenamed("id", "doc_id")
