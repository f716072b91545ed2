"""The prefix trie of conversations: which openings they share, and how many tokens storing them once would save.

A node is a distinct sequence of first turns. Its subtree totals are sums over its children, found by time-forward
processing: nodes are sorted from the deepest level up, and each sends its totals ahead to its parent through a priority
queue that is read when the sorted nodes reach that parent. Every shard does so for the paths of its own conversations; totals
that leave a shard at its roots are then added up over all shards.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_insights.llm.common import BLANKS, stage
from spark_insights.operators.ranks import prefix_sums, row_positions

#: Turns of one conversation that a shard processes together; longer ones are cut into bands of levels.
BAND = 1024
#: Turns that a shard holds on average, which bounds its queue.
SHARD_ROWS = 65536
#: Conversation ids that are hashed as one string.
IDS = 8192


def count_words(text: Column) -> Column:
    """Words between ASCII white space."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", 0).otherwise(F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).cast("long")


def path_keys(turns: DataFrame) -> DataFrame:
    """For each turn its depth and the keys of its node and parent, as rows (conv, depth, a, b, up_a, up_b, words, last).

    A key hashes the sum of the hashes of (place, role, text) over all turns so far, so that a long conversation
    can be summed by many tasks.
    """
    numbered = row_positions(turns, "turn", ["conv"], ["role_text"], "depth")
    x, y = (F.xxhash64(F.lit(i), "depth", "role_text", "role_text_2").cast("decimal(20,0)") for i in (1, 2))
    summed = prefix_sums(numbered.select("conv", "depth", "words", x.alias("x"), y.alias("y"), F.lit(1).alias("one")),
                         ["conv"], "depth", ["x", "y", "one"], totals=True)

    def key(salt: int, *sums: Column) -> Column:
        return F.xxhash64(F.lit(salt), *(s.cast("decimal(38,0)").cast("string") for s in sums))

    before, upto = (F.col("x_before"), F.col("y_before")), (F.col("x_before") + F.col("x"), F.col("y_before") + F.col("y"))
    return summed.select("conv", "depth", key(1, *upto).alias("a"), key(2, *upto).alias("b"), key(1, *before).alias("up_a"),
                         key(2, *before).alias("up_b"), "words", (F.col("depth") == F.col("one_total")).alias("last"))


def subtree_totals(parts: DataFrame, rows: int) -> DataFrame:
    """Sum ``saved``, ``leaves`` and ``nodes`` over all subtrees, as (a, b, saved, leaves, children).

    ``parts`` has (conv, depth, a, b, up_a, up_b) and shares of the node's own values; they add up to the whole.
    """
    band = F.floor((F.col("depth") - 1) / BAND)
    # what lies below a band enters it at the conversation's deepest turn there
    by_band = parts.groupBy("conv", band.alias("band")).agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"))
    deep = by_band.filter("band > 0").select("conv").distinct()
    below = prefix_sums(by_band.join(deep, "conv", "left_semi").withColumn("up", -F.col("band")), ["conv"], "up", ["saved", "leaves"])
    ends = parts.filter(F.col("depth") % BAND == 0).groupBy("conv", "depth").agg(
        *(F.first(c).alias(c) for c in ("a", "b", "up_a", "up_b")))
    carried = ends.join(below.select("conv", ((F.col("band") + 1) * BAND).alias("depth"), F.col("saved_before").alias("saved"),
                                     F.col("leaves_before").alias("leaves")), ["conv", "depth"]).withColumn("nodes", F.lit(0).cast("long"))
    shard = F.pmod(F.xxhash64("conv", band), F.lit(max(1, rows // SHARD_ROWS)))
    placed = parts.unionByName(carried).select(shard.alias("shard"), (-F.col("depth")).alias("level"), "a", "b", "up_a", "up_b", "saved", "leaves", "nodes")

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: list[tuple] = []  # (level, key, saved, leaves, children), the deepest level first
        done: list[tuple] = []
        shard = node = up = None
        total = [0, 0, 0, 0]  # saved, leaves, children, and whether the node itself counts here

        def receive(node: tuple | None) -> None:
            """Take what children sent to this node; anything sent to nodes before it goes out at the shard's roots."""
            while sent and (node is None or sent[0][:2] <= node):
                level, key, *values = heapq.heappop(sent)
                if (level, key) == node:
                    total[:3] = (t + v for t, v in zip(total, values))
                else:
                    done.append((*key, *values))

        def finish() -> None:
            if node is not None:
                receive(node)
                done.append((*node[1], *total[:3]))
                above = (node[0] + 1, up)
                if node[0] % BAND != BAND - 1 or node[0] == -1:  # at the top of a lower band, only the child count goes on
                    heapq.heappush(sent, (*above, total[0], total[1], total[3]))
                elif total[3]:
                    heapq.heappush(sent, (*above, 0, 0, total[3]))

        def out() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in zip(*done)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=["a", "b", "saved", "leaves", "children"])

        for batch in batches:
            for new_shard, level, a, b, up_a, up_b, saved, leaves, nodes in zip(*(c.to_pylist() for c in batch.columns)):
                if (level, (a, b)) != node or new_shard != shard:
                    finish()
                    if new_shard != shard:
                        node = None
                        receive(None)
                    shard, node, up, total[:] = new_shard, (level, (a, b)), (up_a, up_b), (0, 0, 0, 0)
                total[0], total[1], total[3] = total[0] + saved, total[1] + leaves, total[3] + nodes
            if done:
                yield out()
        finish()
        node = None
        receive(None)
        if done:
            yield out()

    order = ["shard", "level", "a", "b"]
    return (placed.repartition("shard").sortWithinPartitions(*order)
            .mapInArrow(climb, "a long, b long, saved long, leaves long, children long")
            .groupBy("a", "b").agg(*(F.sum(c).alias(c) for c in ("saved", "leaves", "children"))))


def digest_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each key, joined by commas: rows (a, b, digest) from rows (a, b, conv).

    Ids are first joined to strings of bounded length, so a key with very many ids has few rows when it is hashed.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids = None, []
        for batch in batches:
            rows = []
            for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != key or len(ids) == IDS:
                    rows += [(*key, ids[0], ",".join(map(str, ids)))] if ids else []
                    key, ids = (a, b), []
                ids.append(conv)
            if rows:
                yield strings(rows)
        if ids:
            yield strings([(*key, ids[0], ",".join(map(str, ids)))])

    def strings(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.string()))], names=["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            rows = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    state.update(b",")
                else:
                    rows += [(*key, state.hexdigest())] if key else []
                    key, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            if rows:
                yield digests(rows)
        if key:
            yield digests([(*key, state.hexdigest())])

    def digests(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))], names=["a", "b", "digest"])

    by_id = (ends.select("a", "b", "conv").repartitionByRange("a", "b", "conv").sortWithinPartitions("a", "b", "conv")
             .mapInArrow(join, "a long, b long, first long, ids string"))
    return by_id.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(digest, "a long, b long, digest string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> DataFrame:
    """One row per node of the trie that conversations form if equal openings are stored once.

    ``turns`` has a row per turn. ``conversations`` may list ids in the id column, to include conversations without turns. Turns are
    ordered by number, null first; those with the same number in an order given by their content. A null role or text counts as
    empty. Turns without a conversation id belong to no conversation and are left out. A table without conversations gives no rows.

    Returns ``conv_id`` (the node's smallest member, i.e. conversation that begins with its turns), ``depth`` (0 for the root, which all
    conversations share), ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in
    the subtree, the node included), ``saved_tokens`` (words not stored again, over the subtree) and ``ends_sha256`` (a digest of the
    ascending ids, joined by commas, of the conversations that end at the node).
    """
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    known = turns.filter(F.col(conv_id).isNotNull())
    ids = known.select(F.col(conv_id).cast("long").alias("conv"))
    ids = (ids if conversations is None else ids.unionByName(
        conversations.filter(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("long").alias("conv")))).distinct()
    paths = stage(path_keys(known.select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"), F.xxhash64(*content).alias("role_text"),
        F.xxhash64(F.lit(1), *content).alias("role_text_2"), count_words(content[1]).alias("words"))), "conversation-paths")

    nodes = stage(paths.groupBy("a", "b").agg(
        F.min("conv").alias("conv"), F.first("depth").alias("depth"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"),
        F.first("words").alias("words"), F.count("*").alias("n_convs"), F.every("last").alias("leaf")), "trie-nodes")
    # a node saves (members - 1) times its words: each member's path adds them, and its first member takes them off once
    path = ["conv", "depth", "a", "b", "up_a", "up_b"]
    parts = paths.select(*path, F.col("words").alias("saved"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("nodes")).unionByName(
        nodes.select(*path, (-F.col("words")).alias("saved"), F.col("leaf").cast("long").alias("leaves"), F.lit(1).cast("long").alias("nodes")))
    totals = stage(subtree_totals(parts, paths.count()), "subtree-totals")

    no_turns = ids.join(paths.filter("depth = 1").select("conv"), "conv", "left_anti")
    top = {c: F.xxhash64(F.lit(i), F.lit("0"), F.lit("0")) for i, c in ((1, "a"), (2, "b"))}
    root = ids.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        *(k.alias(c) for c, k in top.items()), "conv", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("up_a"),
        F.lit(None).cast("long").alias("up_b"), "n_convs")
    every = nodes.select("a", "b", "conv", "depth", "up_a", "up_b", "n_convs").unionByName(root)
    ends = digest_ids(paths.filter("last").select("a", "b", "conv").unionByName(no_turns.select(*(k.alias(c) for c, k in top.items()), "conv")))
    full = stage(every.join(totals, ["a", "b"], "left").join(ends, ["a", "b"], "left").select(
        "conv", "depth", "up_a", "up_b", "a", "b", "n_convs", F.coalesce("children", F.lit(0)).alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")), "trie")
    parents = full.filter("n_children > 0").select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent_conv_id"))
    return full.join(parents, ["up_a", "up_b"], "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
