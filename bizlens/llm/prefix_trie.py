"""Prefix trie of conversations: which openings are shared, by how many, and how much text sharing them saves.

The trie is built as a burst trie. A turn is known by its hash, so a conversation becomes a short key of turn hashes and
texts are never shuffled. Conversations with the same first turn form a container. A container that holds too many
different conversations bursts: the conversations move on to containers of their next turn, and the shared opening
stays behind as a head of the trie. The containers are dealt to tasks, sorted, and swept once into finished nodes with
one open path in memory. What the containers say about the heads above them is summed last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.llm.corpus import stored
from bizlens.session import materialize

#: Bytes of a turn's hash in the key of a conversation.
WIDTH = 16
#: Ids of equal conversations that one row lists.
IDS_AT_ONCE = 10_000
NO_ENDS = hashlib.sha256().hexdigest()

LISTED = "path binary, lengths array<int>, first long, n long, ids string"
DISTINCT = "path binary, lengths array<int>, first long, n long, ends string"
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
         "ends_sha256 string, path binary, lengths array<int>")


def _opening(path: Column | str, turns: Column | int) -> Column:
    return F.substring(path, F.lit(1), (F.lit(WIDTH) * turns).cast("int"))


def turn_paths(turns: DataFrame, id_col: str, order_col: str, role_col: str, text_col: str, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation: the hashes of its turns in one binary ``path``, and their lengths in characters."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role_col, text_col))
    said = turns.select(turns[id_col].cast("long").alias("conv_id"), F.struct(
        turns[order_col].alias("place"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("hash"),
        F.length(text).alias("length")).alias("turn"))
    if conversations is not None:
        said = said.unionByName(conversations.select(conversations[id_col].cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = said.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.hash", "")).alias("path"), F.col("turns.length").alias("lengths"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], size: int = 5000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


_LENGTHS = pa.list_(pa.int32())


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of equal conversations, which arrive sorted, into lists of at most ``IDS_AT_ONCE``."""
    def lists() -> Iterator[tuple]:
        for path, same in groupby(_rows(batches), key=lambda row: row[0]):
            ids = []
            for _, lengths, conv_id in same:
                if len(ids) == IDS_AT_ONCE:
                    yield path, lengths, ids[0], len(ids), ",".join(map(str, ids))
                    ids = []
                ids.append(conv_id)
            yield path, lengths, ids[0], len(ids), ",".join(map(str, ids))
    return _batches(lists(), ["path", "lengths", "first", "n", "ids"], [pa.binary(), _LENGTHS, pa.int64(), pa.int64(), pa.string()], 100)


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per different conversation, with the SHA-256 of all its ids, read from their sorted lists."""
    def digests() -> Iterator[tuple]:
        for path, same in groupby(_rows(batches), key=lambda row: row[0]):
            _, lengths, first, total, ids = next(same)
            digest = hashlib.sha256(ids.encode())
            for *_, n, ids in same:
                total += n
                digest.update(b"," + ids.encode())
            yield path, lengths, first, total, digest.hexdigest()
    return _batches(digests(), ["path", "lengths", "first", "n", "ends"], [pa.binary(), _LENGTHS, pa.int64(), pa.int64(), pa.string()])


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Different conversations with the number, the smallest and the digest of the ids that share each.

    The copies of one conversation may be very many: they are sorted and listed in many tasks first, so that the task
    which digests them reads a few long lists.
    """
    lists = paths.select("path", "lengths", "conv_id").repartitionByRange("path", "conv_id") \
        .sortWithinPartitions("path", "conv_id").mapInArrow(_list_ids, LISTED)
    return lists.repartition("path").sortWithinPartitions("path", "first").mapInArrow(_digest_ids, DISTINCT)


def burst(paths: DataFrame, most_paths: int) -> DataFrame:
    """Add ``top``, the depth at which the container of each conversation starts.

    The root always bursts. A container of more than ``most_paths`` different conversations bursts by their next turn.
    """
    rest, depth, settled = paths, 1, []
    while True:
        opening = _opening("path", depth)
        large = materialize(rest.groupBy(opening.alias("opening")).agg(F.count("*").alias("paths")).where(F.col("paths") > most_paths).select("opening"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*settled, rest.withColumn("top", F.lit(depth))])
        settled.append(rest.join(large, opening == F.col("opening"), "left_anti").withColumn("top", F.lit(depth)))
        rest = materialize(rest.join(large, opening == F.col("opening"), "left_semi"))
        depth += 1


class _Node:
    __slots__ = ("first", "convs", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self) -> None:
        self.first, self.convs, self.children, self.leaves, self.saved, self.ends, self.waiting = None, 0, 0, 0, 0, NO_ENDS, []

    def add(self, first: int, convs: int) -> None:
        self.first, self.convs = first if self.first is None else min(self.first, first), self.convs + convs


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted containers into nodes. Only the nodes on the path to the current conversation are open.

    A node is passed on when its parent closes, as only then the parent's smallest member is known. The top node of a
    container carries its path; so does a conversation that ends at a head, above its container.
    """
    def nodes() -> Iterator[tuple]:
        spine: list[_Node] = []
        before, lengths, top = b"", [], 1

        def close(to_depth: int) -> Iterator[tuple]:
            """Close all open nodes below ``to_depth``."""
            while spine and top + len(spine) - 1 > to_depth:
                node, depth = spine.pop(), top + len(spine)
                for row in node.waiting:
                    yield row[0], row[1], node.first, *row[2:], None, None
                node.leaves = node.leaves or 1
                node.saved += (node.convs - 1) * lengths[depth - 1]
                row = (node.first, depth, node.convs, node.children, node.leaves, node.saved, node.ends)
                if spine:
                    above = spine[-1]
                    above.add(node.first, node.convs)
                    above.children, above.leaves, above.saved = above.children + 1, above.leaves + node.leaves, above.saved + node.saved
                    above.waiting.append(row)
                else:
                    yield row[0], row[1], None, *row[2:], before[:WIDTH * top], lengths[:top]

        for path, new_lengths, first, convs, ends, new_top in _rows(batches):
            turns = len(path) // WIDTH
            shared = 0
            while shared < min(turns, len(before) // WIDTH) and path[WIDTH * shared:WIDTH * (shared + 1)] == before[WIDTH * shared:WIDTH * (shared + 1)]:
                shared += 1
            yield from close(shared if new_top == top and shared >= top else -1)
            before, lengths, top = path, new_lengths, new_top
            if turns < top:
                yield first, turns, None, convs, 0, 0, 0, ends, path, lengths
                continue
            spine += [_Node() for _ in range(turns - top + 1 - len(spine))]
            spine[-1].add(first, convs)
            spine[-1].ends = ends
        yield from close(-1)

    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), _LENGTHS]
    return _batches(nodes(), [c.split()[0] for c in NODES.split(", ")], types)


def _heads(tops: DataFrame) -> DataFrame:
    """Nodes above the containers, from the tops of the containers and the conversations that end above theirs."""
    ended = F.col("n_leaves") == 0
    above = F.col("depth") - F.when(ended, 0).otherwise(1)
    under = tops.select("*", ended.alias("ended"), F.explode(F.sequence(F.lit(0).cast("long"), above)).alias("at"))
    heads = under.groupBy(_opening("path", F.col("at")).alias("opening")).agg(
        F.min("conv_id").alias("conv_id"), F.first("at").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.count_if(~F.col("ended") & (F.col("depth") == F.col("at") + 1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.max(F.when(F.col("ended") & (F.col("depth") == F.col("at")), F.col("ends_sha256"))).alias("ends_sha256"),
        F.coalesce(F.first(F.get("lengths", (F.col("at") - 1).cast("int"))), F.lit(0)).alias("length"))
    heads = materialize(heads)
    own = heads.select("opening", "depth", ((F.col("n_convs") - 1) * F.col("length")).alias("saved"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.col("depth"))).alias("at"))
    sums = own.groupBy(_opening("opening", F.col("at")).alias("opening")).agg(
        F.sum("saved").alias("head_saved"), F.count_if(F.col("depth") == F.col("at") + 1).alias("head_children"))
    return heads.join(sums, "opening").select(
        "opening", "conv_id", "depth", "n_convs", (F.col("n_children") + F.col("head_children")).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + F.col("head_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", order_col: str = "turn",
                      role_col: str = "role", text_col: str = "text", most_paths: int = 500) -> DataFrame:
    """One row per different opening of the conversations, from the empty one on.

    An opening is a sequence of turns (role and text), and its members are the conversations that start with it.
    Returns ``conv_id`` (the smallest member), ``depth`` (turns), ``parent_conv_id`` (of the opening one turn shorter;
    null for the empty one), ``n_convs``, ``n_children``, ``n_leaves`` (openings below or at this one that no conversation
    continues), ``saved_tokens`` (characters saved below and at this one when every shared turn is kept once) and
    ``ends_sha256`` (digest of the comma-joined ids of the conversations that end here, in ascending order).

    Turns are ordered by ``order_col``, nulls first, ties by content; repeated rows are repeated turns. Null roles and texts
    count as empty, rows with a null id are left out. ``conversations`` may name further ids, whose conversations
    have no turns unless ``turns`` holds some. Without any conversation the result is empty. One task holds the
    hashes of one conversation, never its texts.
    """
    every = stored(turn_paths(turns, id_col, order_col, role_col, text_col, conversations), "conversation-paths")
    paths = stored(distinct_paths(every), "different-paths")
    container = _opening("path", F.col("top"))
    nodes = stored(burst(paths, most_paths).repartition(container).sortWithinPartitions("path").select(
        "path", "lengths", "first", "n", "ends", "top").mapInArrow(_sweep, NODES), "trie-nodes")

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    tops = nodes.where("path is not null")
    heads = materialize(_heads(tops))
    parents = heads.select(F.col("opening").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    upper = tops.where("n_leaves > 0").select(_opening("path", F.col("depth") - 1).alias("above"), *(c for c in result if c != "parent_conv_id")) \
        .unionByName(heads.where("depth > 0").select(_opening("opening", F.col("depth") - 1).alias("above"), *(c for c in result if c != "parent_conv_id"))) \
        .join(parents, "above").select(result)
    root = heads.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(result)
    return nodes.where("path is null").select(result).unionByName(upper).unionByName(root)
