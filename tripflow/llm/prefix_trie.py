"""A trie of conversations: how many of them share which opening turns.

Each conversation's prefixes get running digests, and equal digests are counted
once per task before they are moved. What a node needs from its whole subtree
is added up in shards. A prefix of few conversations and all below it lie in one
shard; the prefixes above, of which there is at most one at each depth for every
``SHARD_ROWS`` conversations, are added up last, from the totals of the shards.

A shard numbers its nodes with a minimal perfect hash of their digests and keeps
its counts in flat arrays by these numbers. The arrays are added into the
parents' places one depth after another, deepest first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, staged

#: A prefix of more conversations is no part of a shard.
SHARD_ROWS = 100_000

#: Conversation ids that are joined to one text before they are digested.
_ID_CHUNK = 4096

_NODE = "x long, y long, conv_id long, depth long, parent_conv_id long, n_convs long"
_TOTALS = "n_children long, n_leaves long, saved_tokens long"
_EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


class NodeTable:
    """A minimal perfect hash: numbers the rows of ``digests``, two unsigned
    64-bit columns, without gaps. Digests that are alone in a place of a level
    are numbered there, the others go on to the next level."""

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, numbered = digests, 0
        while len(left):
            if len(self.levels) == 64:
                raise ValueError("two prefixes have the same digest")
            place = self._places(left, len(self.levels), 2 * len(left) + 1)
            alone = np.bincount(place, minlength=2 * len(left) + 1) == 1
            self.levels.append((alone, numbered - 1 + np.cumsum(alone)))
            numbered += np.count_nonzero(alone)
            left = left[~alone[place]]
        self.digests = np.zeros_like(digests)
        self.digests[self._numbers(digests)] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD1342543DE82EF95) + digests[:, 1]
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, digests: np.ndarray) -> np.ndarray:
        out, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, (alone, number) in enumerate(self.levels):
            place = self._places(digests[open_], level, len(alone))
            out[open_[alone[place]]] = number[place[alone[place]]]
            open_ = open_[~alone[place]]
        return out

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Numbers of ``digests``; -1 for those that the table does not hold."""
        numbers = self._numbers(digests)
        held = numbers >= 0
        held[held] = (self.digests[numbers[held]] == digests[held]).all(axis=1)
        return np.where(held, numbers, -1)


def _digests(nodes: pd.DataFrame, x: str, y: str) -> np.ndarray:
    return np.column_stack([nodes[x].to_numpy(np.int64), nodes[y].to_numpy(np.int64)]).view(np.uint64)


def subtree_totals(nodes: pd.DataFrame) -> pd.DataFrame:
    """``nodes`` with the number of their children and, over their subtrees, of
    leaves and of saved tokens. ``n_children``, ``n_leaves`` and ``saved_tokens``
    of the input are what comes from elsewhere."""
    table = NodeTable(_digests(nodes, "x", "y"))
    slots, above = table.find(_digests(nodes, "x", "y")), table.find(_digests(nodes, "px", "py"))
    above[nodes["depth"].to_numpy() == 0] = -1
    parent, depth, conv, children, leaves, saved = (np.zeros(len(nodes), np.int64) for _ in range(6))
    parent[slots] = above
    for array, name in (
        (depth, "depth"), (conv, "conv_id"), (children, "n_children"), (leaves, "n_leaves"), (saved, "saved_tokens")
    ):
        array[slots] = nodes[name].to_numpy(np.int64)
    np.add.at(children, parent[parent >= 0], 1)
    leaves[children == 0] = 1
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    known = pd.Series(conv[above]).where(above >= 0).astype("Int64")
    return nodes.assign(
        n_children=children[slots], n_leaves=leaves[slots], saved_tokens=saved[slots],
        parent_conv_id=known.fillna(nodes["parent_conv_id"].reset_index(drop=True).astype("Int64")).array,
    )


def _digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 for each node from the rows of a partition that is sorted by
    node and id. A node's ids need not fit into memory."""
    node, state = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(batch["x"], batch["y"], batch["ids"]):
            if (x, y) == node:
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256()
            state.update(ids.encode())
        yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, state.hexdigest())], columns=["x", "y", "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """The digest of the ids of the conversations that end at each node."""
    chunk = F.floor(F.col("conv_id") / _ID_CHUNK).alias("chunk")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    chunks = prefixes.where("ends").groupBy("x", "y", chunk).agg(ids)
    ordered = chunks.repartition("x", "y").sortWithinPartitions("x", "y", "chunk")
    return ordered.select("x", "y", "ids").mapInPandas(_digest_ids, "x long, y long, ends_sha256 string")


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` from 1, two hashes of role and text, and ``words``.

    Turns are ordered by their number, null first, those of one number by role
    and text. Null roles and texts are empty.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.row_number().over(order).alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )


def with_shared_openings(turns: DataFrame, family: int = 20, longest: int = 3) -> DataFrame:
    """Conversations that begin as the first one of their family of ids does.

    The opening has up to ``longest`` turns, by a hash of the id, and takes the
    place of as many own turns. Every conversation also gets a turn 0.
    """
    base, length = F.col("conv_id") - F.col("conv_id") % family, F.crc32(F.col("conv_id").cast("string")) % (longest + 1)
    own = turns.withColumn("length", length)
    turn = ["turn", "a", "b", "words"]
    opening = turns.where((F.col("conv_id") % family == 0) & (F.col("turn") <= longest)).select(F.col("conv_id").alias("base"), *turn)
    known = own.where("turn = 1").select("conv_id", "length", base.alias("base"))
    start = known.select("conv_id", F.lit(0).alias("turn"), *[F.lit(0).cast("long").alias(c) for c in ("a", "b", "words")])
    return (
        start.unionByName(known.join(opening, "base").where("turn <= length").select("conv_id", *turn))
        .unionByName(own.where("turn > length").select("conv_id", (F.col("turn") + longest).alias("turn"), "a", "b", "words"))
    )


def prefix_trie(turns: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for every distinct prefix of the conversations in ``turns``, which
    have a turn 0 each.

    ``conv_id`` is the smallest conversation that begins with the prefix and
    ``n_convs`` their number. ``saved_tokens`` are the words that need no second
    reading when each prefix of the subtree is read once. ``ends_sha256`` digests the ids of
    the conversations that end there. No conversations give no rows.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn")
    depth = (F.row_number().over(in_order) - 1).cast("long")
    own = [F.when(F.col("depth") > 0, F.xxhash64("depth", *c)).otherwise(F.lit(0)) for c in (("a", "b"), ("b", "a"))]
    prefixes = (
        turns.withColumns({"depth": depth, "ends": F.lead("turn").over(in_order).isNull()})
        .withColumns({"own_x": own[0], "own_y": own[1]})
        .withColumns({"x": F.bit_xor("own_x").over(in_order), "y": F.bit_xor("own_y").over(in_order)})
        .select(
            "conv_id", "depth", "x", "y", F.col("x").bitwiseXOR(F.col("own_x")).alias("px"),
            F.col("y").bitwiseXOR(F.col("own_y")).alias("py"), "words", "ends",
        )
    )
    prefixes = staged(prefixes, "prefixes")

    large = prefixes.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first"))
    large = staged(large.where((F.col("n") > shard_rows) | (F.col("x") == 0) & (F.col("y") == 0)).drop("n"), "large-prefixes")
    path = Window.partitionBy("conv_id").orderBy("depth")
    whole = path.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The shard of a prefix is that of its highest prefix that is not large.
    top = F.first(F.when(F.col("first").isNull(), F.col("x")), ignorenulls=True).over(whole)
    shards = max(1, prefixes.count() // shard_rows)
    placed = prefixes.join(large, ["x", "y"], "left").withColumns({
        "parent_conv_id": F.lag("first").over(path),
        "shard": F.when(F.col("first").isNull(), F.pmod(F.xxhash64(top), F.lit(shards))),
    })
    nodes = placed.groupBy("x", "y", "px", "py", "depth", "shard").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"),
    ).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words"))
    nodes = staged(nodes.drop("words"), "prefix-nodes")

    kept = f"{_NODE}, px long, py long, {_TOTALS}"
    names = [c.split()[0] for c in kept.split(", ")]

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        return subtree_totals(group)[names]

    zero = F.lit(0).cast("long")
    small = nodes.where("shard is not null").withColumns({"n_children": zero, "n_leaves": zero})
    small = staged(small.groupBy("shard").applyInPandas(add_up, kept), "shard-totals")
    below = small.where("parent_conv_id is not null").join(large.select(F.col("x").alias("px"), F.col("y").alias("py")), ["px", "py"], "left_semi")
    below = below.groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below")
    )
    upper = nodes.where("shard is null").join(below, ["x", "y"], "left").fillna(0, ["n_children", "n_leaves", "below"])
    upper = upper.withColumn("saved_tokens", F.col("saved_tokens") + F.col("below"))
    totals = small.unionByName(upper.groupBy().applyInPandas(add_up, kept))
    return totals.join(_ends(prefixes), ["x", "y"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256)).alias("ends_sha256"),
    )


def conversation_trie(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trie of all conversations, after families of them got a shared opening."""
    turns = staged(conversation_turns(read_table(spark, source_dir, "conversations")), "turns")
    return prefix_trie(with_shared_openings(turns))
