"""Near-duplicate groups by SimHash fingerprints and meet-in-the-middle ball hashing.

A document's 64-bit fingerprint has a bit set where more than half of the hashes of its word
shingles have it. Documents are linked when their fingerprints differ in at most
``max_distance`` bits, and every group of linked documents gets the smallest id in it.

Two fingerprints within distance r always have a common variant halfway between them, so each
fingerprint emits all variants within half the radius and only equal variants need comparing.
For an odd r the halves are r//2 and r//2 + 1 bits. Two fingerprints at exactly an odd distance
differ in the parity of their bits, so only those of odd parity need the larger shell. All that
meet the smaller ball of a variant are within r of each other by the triangle inequality, which
lets a variant link its members to one of them rather than to each other: the work grows with the
number of fingerprints, not with the square of a group.

Variants are not sent one by one. A fingerprint goes to every bucket (a value of its leading
bits) that its variants fall into, and the bucket's task builds them there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bizlens.llm.corpus import connected_components, read_corpus, row_key, settle, stored

HASH_SEED = 42
BUCKET_ROWS = 512
ROWS_AT_ONCE = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], dtype=np.uint64)
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(HASH_SEED)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: ``id``, ``row_key``, ``text_hash`` and the ``fingerprint`` as a signed long."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), pa.array(found.view(np.int64))], [*kept, "fingerprint"])

    kept, key = ["id", "row_key", "text_hash"], docs[id_col].cast("long")
    return docs.select(key.alias("id"), *row_key(key, docs[text_col]), docs[text_col].alias("text")).mapInArrow(
        add, "id long, row_key long, text_hash long, fingerprint long")


@cache
def _flips(bits: int, count: int) -> np.ndarray:
    """All words with exactly ``count`` of the lowest ``bits`` bits set."""
    return np.array([sum(1 << i for i in c) for c in combinations(range(bits), count)], dtype=np.uint64)


def link_bucket(prints: np.ndarray, prefix: int, prefix_bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as indexes) that join all fingerprints meeting in variants with this prefix."""
    low_bits, near = 64 - prefix_bits, radius // 2
    low = prints & np.uint64((1 << low_bits) - 1)
    away = np.bitwise_count((prints >> np.uint64(low_bits)) ^ np.uint64(prefix)).astype(int)

    def variants(chosen: np.ndarray, flips: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        masks = _flips(low_bits, flips)
        for i in range(0, len(chosen), ROWS_AT_ONCE):
            part = chosen[i:i + ROWS_AT_ONCE]
            yield (low[part, None] ^ masks).ravel(), np.repeat(part, len(masks))

    balls = [v for d in range(near + 1) for flips in range(near - d + 1)
             for v in variants(np.flatnonzero(away == d), flips)]
    if not balls:
        return np.empty(0, dtype=int), np.empty(0, dtype=int)
    keys, members = (np.concatenate(x) for x in zip(*balls))
    order = np.lexsort((members, keys))
    keys, members = keys[order], members[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    heads = np.repeat(members[first], np.diff(np.r_[first, len(keys)]))
    left, right = [members[heads != members]], [heads[heads != members]]
    if radius % 2:
        keys, heads = keys[first], members[first]
        odd = np.bitwise_count(prints) % 2 == 1
        for d in range(near + 2):
            for far, source in variants(np.flatnonzero(odd & (away == d)), near + 1 - d):
                at = np.minimum(np.searchsorted(keys, far), len(keys) - 1)
                met = keys[at] == far
                left.append(source[met])
                right.append(heads[at[met]])
    left, right = np.concatenate(left), np.concatenate(right)
    verified = np.bitwise_count(prints[left] ^ prints[right]) <= radius
    return left[verified], right[verified]


def fingerprint_links(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits
    of each other, directly or over others in between."""
    prefix_bits = min(24, max(4, round(math.log2(max(1, prints.count()) / BUCKET_ROWS))))
    reach = max_distance - max_distance // 2
    shifts = [int(m) for k in range(reach + 1) for m in _flips(prefix_bits, k)]

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
        root = settle(len(values), *link_bucket(values, int(key[0]), prefix_bits, max_distance))
        linked = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": values[linked].view(np.int64), "b": values[root[linked]].view(np.int64)})

    prefix = F.shiftrightunsigned("fingerprint", 64 - prefix_bits)
    spread = prints.select("fingerprint", F.explode(F.array(*map(F.lit, shifts))).alias("shift"))
    return spread.select("fingerprint", prefix.bitwiseXOR(F.col("shift").cast("long")).alias("bucket")) \
        .groupBy("bucket").applyInPandas(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """Rows (``id``, ``row_key``, ``text_hash``, ``fingerprint``, ``root``, ``component``), one per document.

    ``component`` is the smallest id among all documents reachable over links, ``root`` their smallest fingerprint. Texts that are null or
    hold no word have fingerprint 0 and are linked like any others. Repeated rows and repeated ids are
    kept as they are; a null id is never the smallest unless its whole group has none.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    groups = rows.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), max_distance))
    joined = groups.join(roots, groups["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("lowest").alias("component"))
    labels = joined.join(smallest, "root").select("fingerprint", "root", "component")
    return rows.join(labels, "fingerprint").select(*rows.columns, "root", "component")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: shingles of three words, at most three differing bits."""
    found = near_duplicate_groups(read_corpus(spark, data_dir), shingle=3, max_distance=3)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def one_per_group(docs: DataFrame, groups: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, one for each group, with all their columns.

    ``groups`` comes from ``near_duplicate_groups``. Of a repeated row one is kept; ids that are null come last.
    """
    chosen = groups.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_key", "text_hash")).alias("row"))
    rows = docs.select(F.struct("*").alias("doc"), *row_key(docs[id_col].cast("long"), docs[text_col]))
    once = Window.partitionBy("row_key", "text_hash").orderBy(F.lit(0))
    return rows.join(chosen.select("row.row_key", "row.text_hash"), ["row_key", "text_hash"]) \
        .withColumn("copy", F.row_number().over(once)).where("copy = 1").select("doc.*")
