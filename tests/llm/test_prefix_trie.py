"""The trie of conversations against one built in plain Python from made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from driftline.llm import prefix_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn int, role string, text string"


def _nodes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children, below = defaultdict(list), defaultdict(list), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    for path in sorted(members, key=len, reverse=True):
        words = len(WORD.findall(path[-1][1])) if path else 0
        saved = (len(members[path]) - 1) * words + sum(below[k][1] for k in children[path])
        below[path] = (sum(below[k][0] for k in children[path]) or 1, saved)
    return {
        (
            min(m), len(path), min(members[path[:-1]]) if path else None, len(m), len(children[path]), *below[path],
            hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(path)).encode()).hexdigest(),
        )
        for path, m in members.items()
    }


def _conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: one opening that most share, copies, chats that go on from
    others turn by turn, odd texts, and chats without turns."""
    rng = random.Random(4)
    opening = [("system", "be kind"), ("user", "hello  there\n")]
    found = {i: opening + [(rng.choice("ab"), " ".join("x" * rng.randint(0, 2))) for _ in range(rng.randint(0, 5))] for i in range(80)}
    found |= {100 + i: opening + [("a", "same answer")] for i in range(60)}
    found |= {200 + i: [("t", f"step {k}") for k in range(i)] for i in range(40)}
    return found | {300: [("", ""), ("a", "")], 301: [("a", ""), ("", "")], 302: [("ab", "c")], 303: [("a", "bc")], 304: [], 305: []}


@pytest.mark.parametrize("largest", [prefix_trie.MAX_CONTAINER, 8])
def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch, largest):
    monkeypatch.setattr(prefix_trie, "MAX_CONTAINER", largest)
    monkeypatch.setattr(prefix_trie, "ID_RANGES", 4)
    conversations = _conversations()
    rows = [(c, None if k == 0 else k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "a", "b")], TURNS).repartition(5).withColumn("key", F.lit("clash"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids).collect()
    assert {tuple(r) for r in found} == _nodes(conversations)
    assert len(found) == len({tuple(r) for r in found})


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, 0, None, "a b"), (1, 0, None, "a b"), (1, None, "u", None), (2, 5, "u", ""), (2, 6, "", "a b"), (2, 7, "", "a b")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    same = [("u", ""), ("", "a b"), ("", "a b")]
    assert {tuple(r) for r in found} == _nodes({1: same, 2: same})
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
