"""Mix the sources of a corpus to target weights with quotas of equal-token blocks.

Every source has a target number of words. The targets are turned into whole blocks of equal
size by the Sainte-Laguë method (each block goes to the source with the highest quotient of
target and odd divisor), first among the sources, then among the shards of each source. Within a
shard the documents stand in a seeded order, and the blocks are taken from a seeded starting block
on: the whole shard as often as the quota covers it, then a run for the rest. All documents of a
shard are taken equally often but for those in the run, and at most two are cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus, row_key, stored, word_count

SHARDS = 16
LANES = 256
BLOCK_WORDS = 64
MAX_REPEATS = 3


def source_targets(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: int = MAX_REPEATS) -> list[float]:
    """Split ``total`` by weight, no source above ``max_repeats`` times its size; what a source
    can't take is shared by weight among those that still can."""
    targets, free, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s], float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = [i for i in free if left * weights[i] / weight > max_repeats * sizes[i]]
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        free = [i for i in free if i not in set(full)]
    return targets


def sainte_lague(votes: Sequence[float], seats: int) -> list[int]:
    """Seats for each party when every seat goes to the highest quotient votes / (2 * seats held + 1)."""
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    held = [int(v * seats / total + 0.5) for v in votes]  # the result for a number of seats close by
    missing = seats - sum(held)
    sign = 1 if missing > 0 else -1
    queue = [(-v / (2 * h + 1) if sign > 0 else v / (2 * h - 1), i)
             for i, (v, h) in enumerate(zip(votes, held)) if v and (sign > 0 or h)]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        i = heapq.heappop(queue)[1]
        held[i] += sign
        if sign > 0 or held[i]:
            heapq.heappush(queue, (-votes[i] / (2 * held[i] + 1) if sign > 0 else votes[i] / (2 * held[i] - 1), i))
    return held


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                size: Column | None = None, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
                seed: int = 42) -> DataFrame:
    """Rows (``id``, ``row_key``, ``text_hash``, ``size``, ``source_size``, ``target``, ``taken``), one per document.

    Sources in the order of their names, null last, weigh ``weights`` in turn and share ``share`` of all
    words. ``taken`` is the number of the document's words that the mix takes, repeats counted. A document
    without words is taken 0 times; repeated rows are documents of their own. The driver holds one row for
    each source and shard; sources are a corpus's few named origins.
    """
    key = docs[id_col].cast("long")
    spread = F.xxhash64(F.lit(seed), key, docs[text_col])
    rows = stored(docs.select(
        key.alias("id"), *row_key(key, docs[text_col]), docs[source_col].cast("string").alias("source"),
        (size if size is not None else word_count(docs[text_col])).alias("size"), spread.alias("place"),
        F.pmod(spread, F.lit(SHARDS)).cast("int").alias("shard"),
        F.pmod(F.shiftright(spread, 20), F.lit(LANES)).cast("int").alias("lane")), "mixing")
    lanes = rows.groupBy("source", "shard", "lane").agg(F.sum("size").alias("words"))
    shards = {(r["source"], r["shard"]): r["words"] for r in lanes.groupBy("source", "shard").agg(
        F.sum("words").alias("words")).collect()}
    plan = _shard_plan(shards, weights, share)
    plan = rows.sparkSession.createDataFrame(pa.Table.from_pylist(plan, pa.schema([
        ("source", pa.string()), ("shard", pa.int32()), ("words", pa.int64()), ("quota", pa.int64()),
        ("source_size", pa.int64()), ("target", pa.float64())])))

    ahead = Window.partitionBy("source", "shard").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = lanes.select("source", "shard", "lane", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("lane_start"))
    starts = starts.withColumnsRenamed({c: f"lane_{c}" for c in ("source", "shard", "lane")})
    plan = plan.withColumnsRenamed({c: f"plan_{c}" for c in ("source", "shard")})
    within = Window.partitionBy("source", "shard", "lane").orderBy("place", "id", "text_hash") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(starts, F.col("source").eqNullSafe(F.col("lane_source")) & (F.col("shard") == F.col("lane_shard"))
              & (F.col("lane") == F.col("lane_lane"))) \
        .join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("shard") == F.col("plan_shard")))

    start = F.col("lane_start") + F.col("ahead")
    words = F.greatest("words", F.lit(1))
    rest = F.col("quota") % words
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(words / BLOCK_WORDS)) * BLOCK_WORDS

    def overlap(begin: Column, end: Column) -> Column:
        return F.greatest(F.lit(0), F.least(start + F.col("size"), end) - F.greatest(start, begin))

    run = overlap(first, F.least(first + rest, words)) + overlap(F.lit(0), first + rest - words)
    taken = F.floor(F.col("quota") / words) * F.col("size") + run
    return placed.select("id", "row_key", "text_hash", "size", "source_size", "target", taken.cast("long").alias("taken"))


def _shard_plan(shards: dict[tuple[str | None, int], int], weights: Sequence[float], share: float) -> list[dict]:
    """The words that each shard of each source gives to the mix."""
    sources = sorted({s for s, _ in shards}, key=lambda s: (s is None, s or ""))
    sizes = [sum(n for (s, _), n in shards.items() if s == source) for source in sources]
    total = share * sum(sizes)
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], total)
    plan = []
    for source, size, target, blocks in zip(sources, sizes, targets, sainte_lague(targets, round(total / BLOCK_WORDS))):
        own = sorted(k for s, k in shards if s == source)
        quotas = sainte_lague([shards[source, k] for k in own], blocks)
        plan += [{"source": source, "shard": k, "words": shards[source, k], "source_size": size, "target": target,
                  "quota": min(q * BLOCK_WORDS, MAX_REPEATS * shards[source, k])} for k, q in zip(own, quotas)]
    return plan


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2, 3 takes."""
    return mix_sources(read_corpus(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, to the nearest whole copy."""
    plan = mix_sources(docs, id_col, text_col, **options).where("size > 0").groupBy("row_key", "text_hash") \
        .agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"), *row_key(docs[id_col].cast("long"), docs[text_col]))
    once = Window.partitionBy("row_key", "text_hash").orderBy(F.lit(0))
    return rows.join(plan, ["row_key", "text_hash"]).withColumn("copy", F.row_number().over(once)).where("copy = 1") \
        .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
