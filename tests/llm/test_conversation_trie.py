"""The trie of conversation beginnings against a plain one built from whole texts."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logwell.llm import conversation_trie

HEAD = "crc32(CAST(string(conv_id) AS binary)) % 9"


def plain_trie(rows, rebuild=True):
    convs = defaultdict(list)
    for c, turn, role, text in rows:
        convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(convs):
        h = zlib.crc32(str(c).encode()) % 9 if rebuild else 0
        built = tuple(convs.get(c - c % 5, [])[:h] + convs[c][h:])
        ends[built].append(str(c))
        for d in range(len(built) + 1):
            members[built[:d]].add(c)
    saved, leaves, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for d in range(len(node) + 1):
            saved[node[:d]] += (len(who) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:d]] += not children[node]
    return sorted((min(who), len(node), min(members[node[:-1]]) if node else -1, len(who), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, who in members.items())


def made_up_turns(seed=1, convs=60):
    # Made-up turns of few different texts, so that many conversations begin alike.
    rng = random.Random(seed)
    rows = [(c, t, rng.choice(["user", "user", None]), rng.choice(["a", "é", "", None]))
            for c in range(convs) if c % 10 for t in range(rng.randrange(1, 12))]
    return rows + [(3, None, "user", "late"), rows[0], rows[0], (200, 1, "user", "x")]


def built_trie(spark, rows, head=HEAD):
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    got = conversation_trie.shared_beginnings(turns, F.expr("conv_id - conv_id % 5"), F.expr(head)).collect()
    return sorted(tuple(-1 if x is None else x for x in r) for r in got)


def test_trie_equals_one_of_whole_texts(spark):
    rows = made_up_turns()
    assert built_trie(spark, [*rows, (None, 1, "user", "of nobody")]) == plain_trie(rows)


def test_long_conversations_are_cut_into_segments(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "CHUNK_DEPTHS", 7)
    rows = [(c, t, "user", "ab"[(t * 7 + c // 3 * (t > 150)) % 2]) for c in range(6) for t in range(170 + c)]
    assert built_trie(spark, rows, head="0") == plain_trie(rows, rebuild=False)


def test_equal_fingerprints_of_different_beginnings_are_noticed(spark, monkeypatch):
    bases = conversation_trie.fingerprint_bases
    # With base 1 the order of turns makes no difference.
    monkeypatch.setattr(conversation_trie, "fingerprint_bases", lambda n: bases(n) if n else [1, 1, 1])
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    assert built_trie(spark, rows, head="0") == plain_trie(rows, rebuild=False)


@pytest.mark.parametrize("rows", [[], [(None, 0, "user", "x")]])
def test_no_conversations_give_no_nodes(spark, rows):
    assert built_trie(spark, rows) == []
