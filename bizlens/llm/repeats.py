"""Remove long passages that occur more than once anywhere in a corpus.

Prefix doubling in the manner of a distributed suffix array: positions are ranked by their first 50 bytes, then
the ranks that are still shared are refined with longer strings, up to the full length of 200. A rank is a hash,
so equal strings get equal ranks in any task, and a position leaves as soon as its rank is unique.

Sorting every byte position would move many times the corpus. Of the 50-byte strings within each 200-byte
window, only the one with the smallest hash is therefore ranked. Equal windows agree on it, so no repeat is
missed. Neighbouring windows that share it form a block, and a block that occurs whole elsewhere is settled at
once. Blocks that share their smallest string but differ around it are compared by groups of windows, and window
by window only where such groups differ in part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlens.llm.corpus import read_corpus, stored

LENGTH = 200
PREFIX = 50
#: Windows that are compared at once before they are compared one by one.
GROUP = 10
#: Up to this number of hashes (8 bytes each) are sent to every executor; more are joined by a shuffle.
MOST_SENT = 4_000_000
_random = np.random.default_rng(7)
BYTE_VALUES = _random.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
STEP = 1 << 20
ROWS_AT_ONCE = 10_000


def _powers(base: int, count: int) -> np.ndarray:
    """base**0 to base**(count - 1) modulo 2**64."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:count]


POWERS = _powers(BASE, STEP + 2 * LENGTH)
INVERSE = _powers(pow(BASE, -1, 1 << 64), STEP + 2 * LENGTH)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each run of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``_hashes`` gets the hash of any substring."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS[:len(data)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _mix((sums[ends] - sums[starts]) * INVERSE[starts])


def blocks(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of windows with a common smallest string: (rank, block hash, start, windows, whether the rank recurs).

    Long texts go through in steps, which only cuts some blocks in two.
    """
    width = LENGTH - PREFIX + 1
    for begin in range(0, len(data) - LENGTH + 1, STEP):
        part = data[begin:begin + STEP + LENGTH - 1]
        sums = _sums(part)
        at = np.arange(len(part) - PREFIX + 1)
        ranks = _hashes(sums, at, at + PREFIX)
        lowest = sliding_min(ranks, width)
        starts = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
        ends = np.r_[starts[1:], len(lowest)]
        # A string is the smallest of some window if the largest of its windows' minima is its own rank.
        edge = np.zeros(width - 1, dtype=np.uint64)
        chosen = np.sort(ranks[~sliding_min(~np.concatenate([edge, lowest, edge]), width) == ranks])
        recurring = chosen[1:][chosen[1:] == chosen[:-1]]
        yield (lowest[starts], _hashes(sums, starts, ends + LENGTH - 1), starts + begin, ends - starts, np.isin(lowest[starts], recurring))


def _text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(docs[id_col].cast("long").alias("id"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"), text.alias("text"))


def _bytes_of(texts: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(t.as_buffer(), dtype=np.uint8) for t in texts)


def _row_name(a: Column, b: Column, doc_id: Column) -> Column:
    return F.xxhash64(a, b, doc_id).alias("name")


def texts_named(rows: DataFrame, compared: DataFrame) -> DataFrame:
    """The ``rows`` that the ``compared`` blocks are read from, so that no other text is shuffled."""
    names = compared.select(_row_name(*(F.col(f"at.{c}") for c in ("a", "b", "id")))).distinct()
    names = F.broadcast(names) if names.count() <= MOST_SENT else names
    return rows.join(names, _row_name(rows["a"], rows["b"], rows["id"]) == names["name"], "left_semi")


def _with_texts(rows: DataFrame, compared: DataFrame, *more: str) -> DataFrame:
    """Texts with the ``compared`` blocks (``rank``, ``whole``, ``at``) to read from them.

    ``at`` names one row of ``rows`` by its text and id, so that further copies of a text add nothing.
    """
    wanted = compared.groupBy(F.col("at.a").alias("w_a"), F.col("at.b").alias("w_b"), F.col("at.id").alias("w_id")).agg(
        F.collect_list(F.struct("rank", "whole", "at.start", "at.windows", *more)).alias("wanted"))
    named = (F.col("a") == F.col("w_a")) & (F.col("b") == F.col("w_b")) & F.col("id").eqNullSafe(F.col("w_id"))
    return rows.join(wanted, named).select("text", "wanted")


def _block_rows(block: dict, starts: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    keys = {c: pa.repeat(pa.scalar(block[c], pa.int64()), len(starts)) for c in ("rank", "whole")}
    return pa.RecordBatch.from_pydict(keys | {"from": pa.array(starts.astype(np.int32))} | {c: pa.array(v) for c, v in more.items()})


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, as a block has only a few rows."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= ROWS_AT_ONCE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, count = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def window_groups(rows: DataFrame, compared: DataFrame) -> DataFrame:
    """Windows of the ``compared`` blocks (``rank``, ``whole``, ``at``, ``single``) in groups of up to ten neighbours.

    Rows (``rank``, ``whole``, ``single``, ``from``, ``to``, ``core``, ``full``). Groups are counted from the first smallest
    string within a window, so equal windows are in groups with the same ``core``, the hash of the bytes that all
    windows of a whole group share. Groups with the same ``full`` hash have the same windows.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, asked in zip(_bytes_of(batch["text"]), batch["wanted"].to_pylist()):
                for x in asked:
                    sums = _sums(data[x["start"]:x["start"] + x["windows"] + LENGTH - 1])
                    at = np.arange(len(sums) - PREFIX)
                    at = np.flatnonzero(_hashes(sums, at, at + PREFIX).view(np.int64) == x["rank"])
                    windows = np.arange(x["windows"])
                    string = at[np.searchsorted(at, windows)]
                    last = string - (string - windows) // GROUP * GROUP
                    first = np.flatnonzero(np.diff(last, prepend=-1) | np.diff(string, prepend=-1))
                    to, last = np.r_[first[1:], len(windows)] - 1, last[first]
                    away = (string[first] - last).astype(np.uint64)
                    core = _hashes(sums, last, last - GROUP + 1 + LENGTH) ^ away * np.uint64(BASE)
                    full = _hashes(sums, first, to + LENGTH) ^ (last - first).astype(np.uint64) * np.uint64(BASE)
                    yield _block_rows(x, first, single=np.full(len(first), x["single"]), to=to.astype(np.int32),
                                      core=core.view(np.int64), full=full.view(np.int64))

    return _with_texts(rows, compared, "single").mapInArrow(
        lambda batches: _joined(gather(batches)), "rank long, whole long, from int, single boolean, to int, core long, full long")


def block_windows(rows: DataFrame, compared: DataFrame, width: int = LENGTH) -> DataFrame:
    """Windows of the ``compared`` blocks (``rank``, ``whole``, ``at``, ``ranges``): (``rank``, ``whole``, ``from``, ``window``).

    ``ranges`` are the first places of runs of ``width`` windows; others are left out."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, asked in zip(_bytes_of(batch["text"]), batch["wanted"].to_pylist()):
                for x in asked:
                    possible = np.zeros(x["windows"], dtype=bool)
                    for first in x["ranges"]:
                        possible[max(0, first):max(0, first + width)] = True
                    at = np.flatnonzero(possible)
                    sums = _sums(data[x["start"]:x["start"] + x["windows"] + LENGTH - 1])
                    yield _block_rows(x, at, window=_hashes(sums, at, at + LENGTH).view(np.int64))

    return _with_texts(rows, compared, "ranges").mapInArrow(
        lambda batches: _joined(cut(batches)), "rank long, whole long, from int, window long")


def repeated_runs(rows: DataFrame, compared: DataFrame) -> DataFrame:
    """Runs of bytes (``rank``, ``whole``, ``from``, ``to``) of the ``compared`` blocks that are covered by repeated windows.

    Groups of windows that occur whole at two places are repeated, and those whose core occurs once are not. Only groups
    that share a core but differ around it are compared window by window, one of each kind.
    """
    groups = stored(window_groups(rows, compared), "repeat-groups")
    kinds = groups.groupBy("rank", "core", "full").agg(F.count("*").alias("n"), F.min(F.struct("whole", "from")).alias("one"))
    mixed = kinds.groupBy("rank", "core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("rank", "core")
    ranges = kinds.join(mixed, ["rank", "core"], "left_semi").groupBy("rank", F.col("one.whole").alias("whole")) \
        .agg(F.collect_set("one.from").alias("ranges"))
    windows = stored(block_windows(rows, compared.join(ranges, ["rank", "whole"]), GROUP), "repeat-windows")
    again = windows.groupBy("rank", "window").agg(F.count("*").alias("n")).where("n > 1").select("rank", "window")
    pieces = windows.join(again, ["rank", "window"], "left_semi").select("rank", "whole", "from", F.col("from").alias("to")).union(
        groups.where("single").join(kinds.where("n > 1"), ["rank", "core", "full"], "left_semi").select("rank", "whole", "from", "to"))
    block = Window.partitionBy("rank", "whole").orderBy("from", "to")
    before = F.max("to").over(block.rowsBetween(Window.unboundedPreceding, -1))
    return pieces.withColumn("apart", F.when(F.col("from") <= before + 1, 0).otherwise(1)) \
        .withColumn("run", F.sum("apart").over(block.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("rank", "whole", "run").agg(F.min("from").alias("from"), (F.max("to") + LENGTH).alias("to")).drop("run")


def repeated_spans(rows: DataFrame) -> DataFrame:
    """Spans of repeated bytes for each text: (``a``, ``b``, ``spans``), of ``rows`` (``id``, ``a``, ``b``, ``text``)."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, data in enumerate(_bytes_of(batch["text"])):
                for ranks, whole, starts, windows, again in blocks(data):
                    keys = [pa.repeat(batch[c][i], len(ranks)) for c in ("id", "a", "b")]
                    yield pa.RecordBatch.from_arrays([
                        *keys, pa.array(ranks.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(starts),
                        pa.array(windows.astype(np.int32)), pa.array(again)], names)

    names = ["id", "a", "b", "rank", "whole", "start", "windows", "again"]
    ranked = stored(rows.select("id", "a", "b", "text").mapInArrow(
        rank, "id long, a long, b long, rank long, whole long, start long, windows int, again boolean"), "repeat-ranks")
    shared = ranked.groupBy("rank").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"), F.max("again").alias("again")) \
        .where("n > 1 or again").select("rank", (F.col("again") | (F.col("low") < F.col("high"))).alias("open"))
    left = stored(ranked.drop("again").join(shared, "rank"), "repeat-candidates")

    found = stored(left.groupBy("rank", "whole", "open").agg(
        F.count("*").alias("n"), F.min(F.struct("a", "b", "id", "start", "windows")).alias("at")), "repeat-blocks")
    settled = found.where("n > 1").select("rank", "whole", F.lit(0).alias("from"), (F.col("at.windows") + LENGTH - 1).alias("to"))
    compared = found.where("open").select("rank", "whole", "at", (F.col("n") == 1).alias("single"))
    # Stored in between, so that the shuffles behind each step can be deleted before the next one.
    repeated = stored(settled.union(repeated_runs(texts_named(rows, compared), compared)), "repeat-runs")
    spans = left.select("a", "b", "start", "rank", "whole").distinct().join(repeated, ["rank", "whole"]).select(
        "a", "b", F.struct((F.col("start") + F.col("from")).alias("start"), (F.col("start") + F.col("to")).alias("end")).alias("span"))
    return stored(spans.groupBy("a", "b").agg(F.sort_array(F.collect_set("span")).alias("spans")), "repeat-spans")


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans joined where they touch or overlap."""
    runs: list[tuple[int, int]] = []
    for span in spans or []:
        if runs and span["start"] <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], span["end"]))
        else:
            runs.append((span["start"], span["end"]))
    return runs


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (``id``, ``n_bytes``, ``removed``, ``kept``), one per document: the removed runs of its UTF-8 bytes and
    the remaining bytes. All copies of a repeated passage are removed, also within one text; a null text is empty."""
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(run)), ("kept", pa.binary())])
        for batch in batches:
            rows = []
            for doc_id, data, spans in zip(batch["id"].to_pylist(), _bytes_of(batch["text"]), batch["spans"].to_pylist()):
                runs, keep = merged(spans), np.ones(len(data), dtype=bool)
                for start, end in runs:
                    keep[start:end] = False
                rows.append({"id": doc_id, "n_bytes": len(data), "removed": [{"start": s, "end": e} for s, e in runs], "kept": data[keep].tobytes()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    rows = _text_rows(docs, id_col, text_col)
    return rows.join(repeated_spans(rows), ["a", "b"], "left").select("id", "text", "spans").mapInArrow(
        strip, "id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages of 200 bytes or more."""
    lengths = F.transform("removed", lambda r: r["end"] - r["start"])
    return without_repeats(read_corpus(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
