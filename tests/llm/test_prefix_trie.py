"""Conversation trie against a brute-force trie over made-up chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from bizlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def brute_force(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))
        ends[tuple(turns)].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return [(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), leaves[node], saved[node],
             hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, ids in members.items()]


def rows_of(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(c, t, role, text, 7, "taken") for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def ordered(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("most_paths", [1, 4, 500])
def test_matches_brute_force(spark, most_paths):
    rng = random.Random(2)
    convs = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["Hi", "Why?", "", "é😀"])) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))]
             for c in range(-20, 400)}
    convs |= {c: [("user", "Hi"), ("assistant", "Hello")] for c in range(1000, 1300)}
    convs |= {2000 + n: [("user", "long")] * n for n in range(1, 30)}
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows_of(convs), SCHEMA), ids, most_paths=most_paths)
    assert ordered(got.collect()) == ordered(brute_force(convs))


def test_lists_of_ids_are_split(spark, monkeypatch):
    ids = [(b"x" * 16, [3], i) for i in range(25)]
    batch = prefix_trie.pa.RecordBatch.from_pylist([dict(zip(["path", "lengths", "conv_id"], r)) for r in ids])
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 4)
    digest, = prefix_trie._digest_ids(prefix_trie._list_ids(iter([batch])))
    row, = digest.to_pylist()
    assert (row["first"], row["n"]) == (0, 25) and row["ends"] == hashlib.sha256(",".join(map(str, range(25))).encode()).hexdigest()


def test_odd_rows(spark):
    """Null turns come first, null roles and texts are empty, repeated rows are repeated turns, null ids are left out."""
    rows = [(1, 5, "user", "b", 0, ""), (1, None, None, None, 0, ""), (2, 1, "user", "b", 0, ""), (2, 1, "user", "b", 0, ""),
            (None, 1, "user", "b", 0, ""), (3, 1, "user", "b" * 1_500_000, 0, "")]
    convs = {1: [("", ""), ("user", "b")], 2: [("user", "b")] * 2, 3: [("user", "b" * 1_500_000)]}
    assert ordered(prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()) == ordered(brute_force(convs))


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
