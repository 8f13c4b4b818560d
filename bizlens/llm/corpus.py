"""Shared pieces of the corpus jobs: table access, stored intermediates, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.session import materialize, run_dir
from bizlens.sources.tables import table_path


LINKS_AT_ONCE = 1_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back, so that
    several later steps reuse it and a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_col: Column, text: Column) -> list[Column]:
    """Two hashes that tell rows of a corpus apart where an id is null or repeats; never null."""
    return [F.xxhash64(id_col, text).alias("row_key"), F.xxhash64(text).alias("text_hash")]


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]++")), F.lit(0)).cast("long")


def settle(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` items over the links (left, right)."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links (``a``, ``b``) by links from each node to the smallest one it reaches, ``LINKS_AT_ONCE`` at a time."""
    def bundle(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = [np.concatenate([b[c].to_numpy() for b in held]) for c in ("a", "b")]
        nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
        root = settle(len(nodes), *np.split(places, 2))
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])

    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= LINKS_AT_ONCE:
            yield bundle(held)
            held = []
    if held:
        yield bundle(held)


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with links (``a``, ``b``): one row (``node``, ``root``) per
    linked node, ``root`` being its smallest reachable node.

    Each task first replaces its own links by stars, which leaves few links and short chains.
    Then two steps alternate until the links stop changing: every node hands its larger
    neighbours to its smallest one, then every node hands all its smaller neighbours to the
    smallest. The links become stars around the roots after a number of rounds that grows
    with the logarithm of the longest chain. A node with very many links is never gathered:
    only its minimum is aggregated and joined back. Up to ``LINKS_AT_ONCE`` links need no such
    rounds, as one task can settle them.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, before = materialize(pairs.distinct().mapInArrow(bundled, "a long, b long").distinct()), None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        few = state[0] <= LINKS_AT_ONCE
        if few:
            pairs = materialize(pairs.coalesce(1).mapInArrow(bundled, "a long, b long"))
        if few or state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        pairs = materialize(small.union(lowest.select("a", F.col("low").alias("b"))).distinct())
