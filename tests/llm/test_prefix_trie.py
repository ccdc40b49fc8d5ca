"""The trie of conversations against one built from rebuilt conversations.

All conversations here are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from pricetide.llm import prefix_trie, queries

SCHEMA = "conv_id long, turn int, role string, text string"


def rebuilt_trie(rows, links):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        role, text = role or "", text or ""
        digest = hashlib.sha256(f"{len(role)}:{role}{text}".encode()).digest()
        turns[conv].append(((turn is not None, turn or 0, digest), (role, text)))
    own = {conv: [t for _, t in sorted(of)] for conv, of in turns.items() if conv is not None}
    rebuilt = {conv: own.get(base, [])[:head] + own[conv][head:] for conv, base, head in links}
    members, children = defaultdict(list), defaultdict(list)
    for conv, of in rebuilt.items():
        for depth in range(len(of) + 1):
            members[tuple(of[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, nodes = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below)
        ends = ",".join(map(str, sorted(c for c in members[node] if len(rebuilt[c]) == len(node))))
        nodes[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def trie(spark, rows, links, partitions=3):
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    found = prefix_trie.prefix_trie(conversations, spark.createDataFrame(links, "conv_id long, base_id long, head int")).collect()
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in found}
    assert len(got) == len(found)
    return got


def test_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_ENDS_BITS", 3)
    draw = random.Random(4)
    texts = ["hello", "hello there", "  ", None, "a b c", "", "yes\tno"]
    rows = [(conv, turn if draw.random() < 0.95 else None, draw.choice(["user", "assistant", None]), draw.choice(texts))
            for conv in range(-5, 80) for turn in range(draw.choice([1, 1, 2, 3, 6]))]
    rows += rows[:9] + [(None, 1, "user", "nobody's")]
    links = [(c, draw.choice([c, c - c % 10, 500]), draw.randint(0, 4)) for c in range(-5, 80)]
    assert trie(spark, rows, links) == rebuilt_trie(rows, links)


def test_a_conversation_over_many_tasks(spark):
    """One conversation has most turns, and another repeats it to the end but one."""
    long = [(7, i, "user", f"turn {i % 13} of {i}") for i in range(3000)]
    rows = long + [(9, i, role, text) for _, i, role, text in long[:-1]] + [(c, i, "user", "short") for c in (1, 8, 12) for i in range(3)]
    links = [(1, 1, 0), (7, 7, 2), (8, 7, 2), (9, 1, 1), (12, 9, 3)]
    conversations = spark.createDataFrame(rows, SCHEMA)
    stored = prefix_trie._stored_turns(conversations, prefix_trie.factor(0)).where("conv_id = 7").orderBy("position").collect()
    assert [r.position for r in stored] == list(range(1, 3001))
    assert trie(spark, rows, links) == rebuilt_trie(rows, links)


def test_equal_fingerprints_of_different_turns_are_noticed(spark, monkeypatch):
    factors = iter([1, prefix_trie.factor(1)])  # with 1, the order of turns doesn't count
    monkeypatch.setattr(prefix_trie, "factor", lambda seed: next(factors))
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a")]
    links = [(1, 1, 0), (2, 2, 0)]
    assert trie(spark, rows, links) == rebuilt_trie(rows, links)


def test_no_conversations(spark):
    assert trie(spark, [], []) == {}


def test_whole_table(spark, corpus_dir):
    found = queries.shared_beginnings(spark, corpus_dir)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    rows = [tuple(r) for r in queries.table(spark, corpus_dir, "conversations").select("conv_id", "turn", "role", "text").collect()]
    links = [(c, c - c % 20, zlib.crc32(str(c).encode()) % 4) for c in {r[0] for r in rows}]
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found.collect()} == rebuilt_trie(rows, links)
