"""A trie of conversations that share beginnings, and what sharing saves.

A conversation may continue another one: it is made of the other's first turns
and of its own later turns. No such conversation is built. Every stored turn
has a fingerprint of its conversation up to it, and fingerprints compose: that
of two stretches in a row follows from those of the stretches and the length of
the second. So the fingerprints of a continued conversation are computed from
its base's head and its own suffix. Equal fingerprints make a trie node, and a
node is verified by the stored turns that its members refer to: all must end
with an equal turn and have the same parent.

Composition also lets the turns of one long conversation spread over tasks:
each task composes its own stretch, and what came before is added afterwards.
Sums over subtrees need no walk through the trie, since they are sums over a
node's members of what each conversation adds to the trie by itself.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.texts import saved
from pricetide.operators.joins import lookup_join

_PRIME = 2**127 - 1
_ENDS_BITS = 16  # conversations joined at a time
_NONE = bytes(16)


def factor(seed: int) -> int:
    return int.from_bytes(hashlib.sha256(b"turn %d" % seed).digest()[:15], "big") + 2


def number(fingerprint: bytes) -> int:
    return int.from_bytes(fingerprint, "big")


def fingerprint(value: int) -> bytes:
    return (value % _PRIME).to_bytes(16, "big")


def _stored_turns(conversations: DataFrame, base: int) -> DataFrame:
    """(conv_id, position, turn, words, hash, words_so_far): the turns of each
    conversation in order, with the fingerprint of the conversation up to each.
    ``turn`` is the SHA-256 digest by which a turn's role and text are known."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = saved(conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").alias("place"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("turn"),
        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words")), "turn-digests")

    def compose(batches):
        task, last, position, total, so_far = TaskContext.get().partitionId(), None, 0, 0, 0
        for batch in batches:
            hashes, positions, sums = [], [], []
            for conv, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "words"))):
                if conv != last:
                    last, position, total, so_far = conv, 0, 0, 0
                position, total, so_far = position + 1, (total * base + number(turn[:16])) % _PRIME, so_far + words
                positions.append(position)
                hashes.append(fingerprint(total))
                sums.append(so_far)
            yield pa.RecordBatch.from_arrays(
                [pa.array([task] * len(hashes), pa.int32()), batch.column("conv_id"), pa.array(positions, pa.int64()), batch.column("turn"),
                 batch.column("words"), pa.array(hashes), pa.array(sums, pa.int64())],
                names=["task", "conv_id", "position", "turn", "words", "hash", "words_so_far"])

    ordered = turns.repartitionByRange("conv_id", F.asc_nulls_first("place"), "turn").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("place"), "turn").drop("place")
    stretches = saved(ordered.mapInArrow(
        compose, "task int, conv_id long, position long, turn binary, words long, hash binary, words_so_far long"), "conversation-turns")
    # One row a task: where a conversation goes on from the task before.
    ends = stretches.groupBy("task").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "position", "hash", "words_so_far")).alias("last")).orderBy("task").collect()
    carried, open_ = {}, (None, 0, 0, 0)
    for row in ends:
        last = row["last"]
        state = (last["position"], number(last["hash"]), last["words_so_far"])
        if open_[0] == row["first"]:
            carried[row["task"]] = open_
            if last["conv_id"] == row["first"]:
                state = (open_[1] + state[0], (open_[2] * pow(base, state[0], _PRIME) + state[1]) % _PRIME, open_[3] + state[2])
        open_ = (last["conv_id"], *state)
    if not carried:
        return stretches.drop("task")

    def connect(batches):
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                conv, position, before, words = carried.get(row.pop("task"), (None, 0, 0, 0))
                if row["conv_id"] == conv:
                    row["hash"] = fingerprint(before * pow(base, row["position"], _PRIME) + number(row["hash"]))
                    row["position"] += position
                    row["words_so_far"] += words
            yield pa.RecordBatch.from_pylist(rows, pa.schema([f for f in batch.schema if f.name != "task"]))

    return saved(stretches.mapInArrow(connect, stretches.drop("task").schema), "connected-turns")


def _members(turns: DataFrame, links: DataFrame, base: int) -> tuple[DataFrame, DataFrame]:
    """The rebuilt conversations (conv_id, length, all_words), and for each of
    them and each depth (conv_id, depth, node, parent, turn, words, before):
    the fingerprints of its first ``depth`` turns and of one fewer, the last of
    these turns, its words and those before it."""
    own = turns.groupBy("conv_id").agg(F.max("position").alias("own_turns"), F.max("words_so_far").alias("own_words"))
    most = links.agg(F.max("head")).first()[0] or 0
    early = turns.where(F.col("position") <= most)
    head_turns = links.where("head > 0").select("conv_id", "base_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("head").cast("long"))).alias("position"))
    head_turns = head_turns.join(early.withColumnRenamed("conv_id", "base_id"), ["base_id", "position"]).drop("base_id")
    heads = head_turns.groupBy("conv_id").agg(F.max(F.struct("position", "hash", "words_so_far")).alias("h"))
    cuts = links.select("conv_id", F.col("head").cast("long").alias("position")).join(early, ["conv_id", "position"]).select(
        "conv_id", F.struct("hash", "words_so_far").alias("cut"))
    zero = F.lit(0).cast("long")
    rebuilt = saved(links.select("conv_id", F.col("head").cast("long").alias("head")).join(own, "conv_id").join(heads, "conv_id", "left").join(cuts, "conv_id", "left").select(
        "conv_id", "head", F.coalesce("h.position", zero).alias("kept"),
        F.coalesce("h.hash", F.lit(_NONE)).alias("head_hash"), F.coalesce("cut.hash", F.lit(_NONE)).alias("cut_hash"),
        (F.coalesce("h.words_so_far", zero) - F.coalesce("cut.words_so_far", zero)).alias("shift"),
        (F.coalesce("h.position", zero) + F.greatest(F.col("own_turns") - F.col("head"), zero)).alias("length"),
        (F.coalesce("h.words_so_far", zero) + F.when(F.col("own_turns") > F.col("head"), F.col("own_words") - F.coalesce("cut.words_so_far", zero)).otherwise(0)).alias("all_words"),
    ), "rebuilt-conversations")

    names = ["conv_id", "depth", "turn", "words", "hash", "before", "suffix", "head_hash", "cut_hash"]
    suffixes = lookup_join(turns, rebuilt.drop("length", "all_words"), "conv_id", "inner").where(F.col("position") > F.col("head")).select(
        "conv_id", (F.col("position") - F.col("head") + F.col("kept")).alias("depth"), "turn", "words", "hash",
        (F.col("words_so_far") - F.col("words") + F.col("shift")).alias("before"), (F.col("position") - F.col("head")).alias("suffix"),
        "head_hash", "cut_hash")
    shared = head_turns.select(
        "conv_id", F.col("position").alias("depth"), "turn", "words", "hash", (F.col("words_so_far") - F.col("words")).alias("before"),
        zero.alias("suffix"), F.lit(_NONE).alias("head_hash"), F.lit(_NONE).alias("cut_hash"))
    back = pow(base, -1, _PRIME)

    def combine(batches):
        for batch in batches:
            nodes, parents = [], []
            for turn, own_hash, suffix, head, cut in zip(*(batch.column(c).to_pylist() for c in ("turn", "hash", "suffix", "head_hash", "cut_hash"))):
                # The head takes the place of what the conversation began with.
                value = number(own_hash)
                if head != cut:
                    value += (number(head) - number(cut)) * pow(base, suffix, _PRIME)
                nodes.append(fingerprint(value))
                parents.append(fingerprint((value - number(turn[:16])) * back))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("depth"), pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()),
                 *(batch.column(c) for c in ("turn", "words", "before"))], names=["conv_id", "depth", "node", "parent", "turn", "words", "before"])

    below = suffixes.select(names).unionByName(shared.select(names)).mapInArrow(
        combine, "conv_id long, depth long, node binary, parent binary, turn binary, words long, before long")
    roots = rebuilt.select(
        "conv_id", zero.alias("depth"), F.lit(_NONE).alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(b"").alias("turn"), zero.alias("words"), zero.alias("before"))
    return rebuilt.select("conv_id", "length", "all_words"), saved(below.unionByName(roots), "trie-members")


def _hashed_ends(members: DataFrame) -> DataFrame:
    """(node, ends_sha256) for the nodes at which conversations end: the digest
    of their ids. Ids are joined by range, and the ranges of a node are hashed
    one after another, so even a node with most conversations is never held."""
    joined = members.groupBy("node", F.shiftright("conv_id", _ENDS_BITS).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches):
        rows = ((node, ids) for batch in batches for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()))
        done = []
        for node, ranges in groupby(rows, key=lambda row: row[0]):
            digest, comma = hashlib.sha256(), b""
            for _, ids in ranges:
                digest.update(comma + ids.encode())
                comma = b","
            done.append({"node": node, "ends_sha256": digest.hexdigest()})
            if len(done) == 10_000:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return joined.repartition("node").sortWithinPartitions("node", "range").mapInArrow(run, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame, links: DataFrame, seed: int = 0) -> DataFrame:
    """One row per trie node of ``conversations`` (conv_id, turn, role, text).

    ``links`` (conv_id, base_id, head; one row per conversation) rebuilds each
    conversation from the first ``head`` turns of conversation ``base_id`` (all
    if it has fewer, none if it is absent) and its own turns after its first
    ``head``. Turns are ordered by ``turn``, NULL first, equal ones by a digest
    of their content; a NULL role or text is empty. Rows without a conv_id
    belong to no conversation; repeated rows are repeated turns. An empty table
    has no nodes.

    A node stands for a distinct sequence of ``depth`` first turns, from the
    root with none. Its members are the conversations that start with them.
    ``conv_id`` is the smallest member, ``parent_conv_id`` that of its parent,
    ``n_convs`` the number of members, ``n_children`` that of child nodes and
    ``n_leaves`` that of childless nodes in its subtree. ``saved_tokens`` are
    the words not stored again thanks to sharing, summed over its subtree, and
    ``ends_sha256`` is the digest of the ids of members that end there.
    """
    base = factor(seed)
    rebuilt, members = _members(_stored_turns(conversations, base), links, base)
    rows = lookup_join(members, rebuilt, "conv_id", "inner")
    # What is equal in all members is read off any; the smallest and largest
    # turn, parent and depth show that it is equal.
    same = ["depth", "parent", "turn"]
    nodes = saved(rows.groupBy("node").agg(
        F.min(F.struct("conv_id", "all_words")).alias("owner"), F.count("*").alias("n_convs"), F.sum("all_words").alias("member_words"),
        F.sum((F.col("depth") == F.col("length")).cast("long")).alias("n_ends"), F.first("words").alias("words"), F.first("before").alias("before"),
        *(F.min(c).alias(c) for c in same), *(F.max(c).alias(f"{c}_too") for c in same)), "trie-nodes")
    if nodes.where(" or ".join(f"not ({c} <=> {c}_too)" for c in same)).limit(1).count():
        return prefix_trie(conversations, links, seed + 1)  # two different beginnings had one fingerprint

    # A conversation owns the nodes of which it is the smallest member: those
    # from the depth at which it parts from all smaller ones.
    owned = nodes.select(F.col("owner.conv_id").alias("conv_id"), "depth", "parent", "words", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"))
    owners = saved(owned.groupBy("conv_id").agg(
        F.min(F.struct("depth", "parent")).alias("top"), F.max(F.struct("depth", "leaf")).alias("end"), F.sum("words").alias("own_words")), "trie-owners")
    tops = owners.select("conv_id", F.col("top.parent").alias("node")).where("node is not null")
    parents = lookup_join(tops, nodes.select("node", F.col("owner.conv_id").alias("top_parent")), "node", "inner").select("conv_id", "top_parent")
    adds = lookup_join(members, owners, "conv_id", "inner").where(F.col("depth") < F.col("top.depth")).select(
        "node", F.col("end.leaf").alias("leaves"), "own_words", F.lit(0).alias("child"))
    children = tops.select("node", F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("own_words"), F.lit(1).alias("child"))
    others = adds.unionByName(children).groupBy("node").agg(*(F.sum(c).alias(f"other_{c}") for c in ("leaves", "own_words", "child")))
    ends = _hashed_ends(rows.where(F.col("depth") == F.col("length")).select("node", "conv_id"))

    found = nodes.withColumn("conv_id", F.col("owner.conv_id")).join(others, "node", "left").join(ends, "node", "left")
    found = lookup_join(found, owners.select("conv_id", "top", "end").join(parents, "conv_id", "left"), "conv_id", "inner")
    zero = F.lit(0).cast("long")
    return found.select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("top.depth"), F.col("conv_id")).otherwise(F.col("top_parent")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("other_child", zero) + (F.col("end.depth") > F.col("depth")).cast("long")).alias("n_children"),
        (F.coalesce("other_leaves", zero) + F.col("end.leaf")).alias("n_leaves"),
        (F.col("member_words") - F.col("owner.all_words") - (F.col("n_convs") - 1) * F.col("before") - F.coalesce("other_own_words", zero)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
