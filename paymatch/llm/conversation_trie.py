"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node of the trie is a distinct sequence of first turns. Conversations that are equal
throughout collapse into one weighted sequence. A sequence that is the opening of a longer
one is dropped from the leaves by an anti join. Each node is then a sum over the weighted
sequences that pass through it, which Spark combines before it shuffles, so an opening that
most conversations share is no hot key.

A sum over the nodes below a node needs each of them once, although several sequences pass
through it. For that the sequence with the least conversation id owns a node. A sequence owns
the nodes from some depth on to its end, as fewer and fewer others share them, so that depth is all
that has to be known about it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymatch.sources.tables import write_and_reload

NODE_BYTES = 16
# End lists are cut by ranges of this many bits of the id, so that a part holds at most 512 ids.
PART_BITS = 9


@dataclass(frozen=True)
class ConversationTrie:
    """``nodes`` has one row for each node: node (a digest of its turns), conv_id (the least
    of its members), depth, parent_conv_id, n_convs, n_children, n_leaves and saved_bytes.

    ``ends`` lists the conversations that end at a node: node, part and the ascending
    conv_ids, in parts that follow one another.
    """

    nodes: DataFrame
    ends: DataFrame


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row for each conv_id with its turns in order, from rows of conv_id, turn, role and text.

    A null turn comes first; turns of one number go by role and text. A null role or text
    counts as empty. Rows without a conv_id belong to no conversation and are left out.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(turns.alias("turns"))


def _openings(digests: pa.Array, sizes: pa.Array) -> pa.Array:
    """Every opening of a list of turns, from the empty one to the whole list: a digest of
    it, and the bytes of text before its last turn."""
    out = []
    for turns, lengths in zip(digests.to_pylist(), sizes.to_pylist()):
        node, before = bytes(NODE_BYTES), 0
        path = [(node, before)]
        for turn, size in zip(turns, lengths):
            node = hashlib.blake2b(node + turn, digest_size=NODE_BYTES).digest()
            path.append((node, before))
            before += size
        out.append([{"node": n, "before": b} for n, b in path])
    return pa.array(out, pa.list_(pa.struct([("node", pa.binary()), ("before", pa.int64())])))


def _paths(conversations: DataFrame) -> DataFrame:
    """Per conv_id: its openings, their number less one, the last one's node, and all bytes of text."""
    empty = lambda c: F.coalesce(c, F.lit(""))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    # The length in front keeps a role that runs into the text apart from a longer role.
    digest = lambda t: F.unhex(F.md5(F.concat(F.octet_length(empty(t["role"])).cast("string"), F.lit(":"), empty(t["role"]), empty(t["text"]))))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(turns, digest).alias("digests"),
        F.transform(turns, lambda t: F.octet_length(empty(t["text"])).cast("long")).alias("sizes"),
    )
    rows = rows.groupBy("conv_id").agg(F.max(F.struct("digests", "sizes")).alias("t")).select("conv_id", "t.*")
    openings = F.arrow_udf(_openings, "array<struct<node: binary, before: long>>")
    return rows.select(
        "conv_id",
        openings("digests", "sizes").alias("path"),
        F.size("sizes").alias("length"),
        F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("bytes"),
    ).withColumn("node", F.element_at("path", -1)["node"])


def build_trie(conversations: DataFrame) -> ConversationTrie:
    """The prefix trie of conversations, given as conv_id and turns (an array of role and text).

    Turns are equal if role and text are, byte for byte; null counts as empty. A conversation
    without turns ends at the root, the node of depth 0. ``n_convs`` counts the conversations
    that start with the node's turns, ``n_leaves`` the childless nodes in its subtree, itself
    included. ``saved_bytes`` is what storing each shared turn once saves there: the bytes of
    each node's last text, times its conversations less one.

    Other columns are ignored. Rows without conv_id are left out; of rows that repeat one,
    the greatest by turns counts. An empty table has no nodes. One conversation is the unit of work
    and must fit in a task.
    """
    whole = write_and_reload(_paths(conversations), "conversation-paths")
    ends = whole.groupBy("node", F.shiftright("conv_id", PART_BITS).alias("part")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("conv_ids")
    )
    weights = whole.groupBy("node").agg(F.count("*").alias("weight"), F.min("conv_id").alias("conv_id"))
    sequences = write_and_reload(whole.join(weights.drop("node"), "conv_id"), "conversation-sequences")

    passed = sequences.select("conv_id", "length", F.posexplode("path").alias("depth", "at"))
    nodes = passed.groupBy(F.col("at.node").alias("node"), "depth").agg(
        F.min("conv_id").alias("owner"), F.max(F.col("depth") < F.col("length")).alias("goes_on")
    )
    nodes = write_and_reload(nodes, "conversation-nodes")
    leaves = sequences.join(nodes.where("goes_on"), "node", "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    # The depth from which each sequence owns its nodes, and the owner of the node above.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("depth").alias("owned_from"))
    above = sequences.join(owned, "conv_id").select("conv_id", "owned_from", F.expr("get(path, owned_from - 1).node").alias("node"))
    owned = above.join(nodes.select("node", F.col("owner").alias("branch_of")), "node", "left").drop("node")
    marked = sequences.drop("node").join(owned, "conv_id", "left").join(leaves, "conv_id", "left")
    return ConversationTrie(_sum_over_sequences(marked), ends)


def _sum_over_sequences(sequences: DataFrame) -> DataFrame:
    """All nodes, from sequences that know the nodes they own."""
    # A sequence owns no node if all its openings also start conversations of lower id.
    owned_from = F.coalesce("owned_from", F.col("length") + 1)
    own_bytes = F.coalesce(F.col("bytes") - F.expr("get(path, owned_from).before"), F.lit(0))
    rows = sequences.withColumns({"owned_from": owned_from, "own_bytes": own_bytes}).select(
        "conv_id", "weight", "length", "bytes", "owned_from", "own_bytes", "branch_of", "leaf",
        F.posexplode("path").alias("depth", "at"),
    )
    depth, first = F.col("depth"), F.col("owned_from")
    below = F.col("bytes") - F.col("at.before")
    parent = F.when(first < depth, F.col("conv_id")).when(first == depth, F.col("branch_of"))
    return rows.groupBy(F.col("at.node").alias("node"), "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.max(parent).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if(depth.between(first - 1, F.col("length") - 1)).alias("n_children"),
        F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * below - F.least(below, "own_bytes")).alias("saved_bytes"),
    )


def node_turns(trie: ConversationTrie, conversations: DataFrame) -> DataFrame:
    """The nodes below the root with the role and text of their last turn.

    ``conversations`` are those that the trie was built from, one row for each conv_id.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.posexplode("turns").alias("at", "turn"))
    turns = turns.select("conv_id", (F.col("at") + 1).alias("depth"), "turn.role", "turn.text")
    return trie.nodes.join(turns, ["conv_id", "depth"])


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; its parts come in order, perhaps in several batches."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                state.update(b"," + ids.encode())
                continue
            if state:
                done.append((node, state.hexdigest()))
            node, state = key, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if state:
        yield _digest_rows([(node, state.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"node": n, "ends_sha256": d} for n, d in rows], pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node with ends: the SHA-256 of its ascending decimal conv_ids, joined by commas.

    A digest has to read its input in order, so the ids of one node pass through one task,
    packed and in batches; none holds them all.
    """
    ids = F.concat_ws(",", F.transform("conv_ids", lambda i: i.cast("string")))
    packed = ends.select("node", "part", ids.alias("ids")).repartition("node").sortWithinPartitions("node", "part")
    return packed.select("node", "ids").mapInArrow(_digest_parts, "node binary, ends_sha256 string")
