"""The trie of shared beginnings of conversations.

Every beginning of a conversation is named by a digest that continues the digest of the turns before it, so equal digests
are equal beginnings, and the distinct ones are the nodes of the trie. Sums over subtrees are made shard by shard. A shard
is a set of whole subtrees that fits into memory: a minimal perfect hash gives each of its digests a slot, the digest
kept in the slot verifies every lookup, counts are scattered into flat arrays, and each depth is added to the slots of its
parents, the deepest first. Nodes whose subtrees are too large for a shard are few at any depth; they are added up last,
from one row per node that sums up the shards below it.

Turns follow each other by ``turn``, those without a number first; turns with the same number by role and a digest of
their text. Texts are replaced by digests before anything is shuffled.

Defined results: a null role or text is empty; conversations without turns belong to the root only; repeated
conversations share all their nodes; very long texts and conversations are read as streams; an empty table has no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerflow.llm.common import stored
from ledgerflow.llm.streams import record_batches, sorted_groups

SHARD_ROWS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)
NODE = ["a", "b"]  # the two halves of a digest
PARENT = ["parent_a", "parent_b"]
PREFIXES = pa.schema([(c, pa.int64()) for c in (*NODE, *PARENT, "depth", "conv_id", "tokens", "turns_left")])
SUMS = ["n_children", "n_leaves", "saved_tokens"]
ENDS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
NODES = ", ".join(f"{c} long" for c in (*NODE, *PARENT, "conv_id", "depth", "parent_conv_id", "n_convs", *SUMS))


class Slots:
    """A minimal perfect hash of distinct 128-bit digests, with the digests kept for verification.

    Digests that are alone in their cell of a table get a slot; the others try again in a smaller table.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.tables, used = [], 0
        left_a, left_b = a, b
        while len(left_a):
            cell = self._cells(left_a, left_b, 2 * len(left_a))
            alone = np.bincount(cell, minlength=2 * len(left_a)) == 1
            self.tables.append(np.where(alone, used + np.cumsum(alone) - 1, -1))
            used += int(alone.sum())
            again = ~alone[cell]
            left_a, left_b = left_a[again], left_b[again]
        self.a, self.b = np.zeros(used, np.int64), np.zeros(used, np.int64)
        slots = self._lookup(a, b)
        self.a[slots], self.b[slots] = a, b

    def _cells(self, a: np.ndarray, b: np.ndarray, size: int, table: int | None = None) -> np.ndarray:
        number = len(self.tables) if table is None else table
        odd = np.uint64((2 * number + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        mixed = (a.astype(np.uint64) ^ odd) * np.uint64(0xD6E8FEB86659FD93) + b.astype(np.uint64) * odd
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _lookup(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        slots = np.full(len(a), -1)
        for i, table in enumerate(self.tables):
            open_places = np.flatnonzero(slots < 0)
            slots[open_places] = table[self._cells(a[open_places], b[open_places], len(table), i)]
        return slots

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of every digest, or -1 for one that is not here."""
        if not len(self.a):
            return np.full(len(a), -1)
        slots = self._lookup(a, b)
        return np.where((slots >= 0) & (self.a[slots] == a) & (self.b[slots] == b), slots, -1)


def subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """Children, leaves and saved tokens below every node of a set of whole subtrees.

    ``SUMS`` hold what lies below a node outside of this set, 0 if there is nothing.
    """
    table = Slots(nodes["a"].to_numpy(), nodes["b"].to_numpy())
    here = table.find(nodes["a"].to_numpy(), nodes["b"].to_numpy())
    flat = {}
    for name in [c for c in nodes.columns if c not in NODE]:
        flat[name] = np.empty(len(nodes), np.int64)
        flat[name][here] = nodes[name].to_numpy()
    parent = table.find(flat["parent_a"], flat["parent_b"])
    inner = np.flatnonzero(parent >= 0)
    children = flat["n_children"] + np.bincount(parent[inner], minlength=len(nodes))
    leaves = np.where(children == 0, 1, flat["n_leaves"])
    saved = flat["saved_tokens"] + (flat["n_convs"] - 1) * flat["tokens"]
    inner = inner[np.argsort(-flat["depth"][inner], kind="stable")]
    for level in np.split(inner, np.flatnonzero(np.diff(flat["depth"][inner])) + 1):
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    above = pd.array(np.where(parent >= 0, flat["conv_id"][parent], 0), "Int64")
    above[parent < 0] = pd.NA
    return pd.DataFrame({"a": table.a, "b": table.b, "parent_a": flat["parent_a"], "parent_b": flat["parent_b"],
                         "conv_id": flat["conv_id"], "depth": flat["depth"], "parent_conv_id": above, "n_convs": flat["n_convs"],
                         "n_children": children, "n_leaves": leaves, "saved_tokens": saved})


def _halves(digest: bytes) -> tuple[int, int]:
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation, with the digest of the beginning before it."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    narrow = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(text).alias("digest"),
                          F.regexp_count(text, F.lit(WORD)).alias("tokens"))
    narrow = narrow.withColumn("turns", F.count("*").over(Window.partitionBy("conv_id")))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches((row for _, rows in sorted_groups(batches) for row in _chained(rows)), PREFIXES, 10_000)

    return narrow.sortWithinPartitions("conv_id", "turn", "role", "digest").select(
        "conv_id", "role", "digest", "tokens", "turns").mapInArrow(chain, from_arrow_schema(PREFIXES))


def _chained(rows: Iterator[tuple]) -> Iterator[tuple]:
    before = ROOT
    for depth, (conv_id, role, text, tokens, turns) in enumerate(rows, 1):
        digest = hashlib.blake2b(before + text.encode() + role.encode(), digest_size=16).digest()
        yield *_halves(digest), *_halves(before), depth, conv_id, tokens, turns - depth
        before = digest


def _whole_groups(batches: Iterator[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """The sorted rows in frames of whole groups, each of about ``rows`` rows."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size > rows:
            frame = pd.concat(waiting, ignore_index=True)
            last = int((frame[key] == frame[key].iloc[-1]).to_numpy().argmax())
            if last:
                yield frame.iloc[:last]
            waiting, size = [frame.iloc[last:]], len(frame) - last
    if size:
        yield pd.concat(waiting, ignore_index=True)


def _last_turns(ends: DataFrame) -> DataFrame:
    """For every node, a digest of the ascending ids of the conversations that end there."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(((a, b, _joined(rows)) for (a, b), rows in sorted_groups(batches, 2)), ENDS)

    return ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        digest, from_arrow_schema(ENDS))


def _joined(rows: Iterator[tuple]) -> str:
    digest = hashlib.sha256()
    for i, (_, _, conv_id) in enumerate(rows):
        digest.update(f"{',' if i else ''}{conv_id}".encode())
    return digest.hexdigest()


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per node: its smallest member, depth, parent's smallest member, members, children, leaves and saved tokens.

    Members are the conversations that begin with the node's turns. Saved are the tokens of the last turns below a node
    that need not be read again when every node is read once. ``ends_sha256`` digests the ids of the conversations that
    end at the node. ``conv_ids`` adds conversations that may have no turns.
    """
    prefixes = stored(_beginnings(turns), "prefixes")
    large = prefixes.groupBy(*NODE).agg(F.sum(F.col("turns_left") + 1).alias("rows")).where(F.col("rows") > shard_rows)
    large = stored(large.select(*NODE, F.lit(True).alias("large")), "large-nodes")
    # The first beginning of a conversation that is not large is the top of the subtree that holds all later ones.
    top = F.min(F.when(F.col("large").isNull(), F.struct("depth", "a"))).over(Window.partitionBy("conv_id"))
    nodes = prefixes.join(large, NODE, "left").withColumn("top", F.when(F.col("large").isNull(), top["a"]))
    nodes = nodes.groupBy(*NODE).agg(
        *[F.any_value(c).alias(c) for c in (*PARENT, "depth", "tokens", "large", "top")], F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"))
    nodes = stored(nodes, "nodes")
    columns = [*NODE, *PARENT, "depth", "tokens", "conv_id", "n_convs"]

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _whole_groups(batches, "top", shard_rows):
            yield subtree_sums(shard.drop(columns="top"))

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(batches):
            yield subtree_sums(pd.concat(frames, ignore_index=True).drop(columns="top"))

    nothing = [F.lit(0).cast("long").alias(c) for c in SUMS]
    small = nodes.where("large IS NULL").select(*columns, "top", *nothing)
    small = stored(small.repartition("top").sortWithinPartitions("top").mapInPandas(shards, NODES), "subtrees")
    below = small.where("parent_conv_id IS NULL").groupBy(*PARENT).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    under = below.select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), *SUMS)
    high = nodes.where("large").select(*columns).join(under, NODE, "left").select(
        *columns, F.lit(0).alias("top"), *[F.coalesce(c, F.lit(0)).alias(c) for c in SUMS])
    high = stored(high.repartition("top").mapInPandas(rest, NODES), "large-subtrees")

    members = prefixes.select("conv_id").where("depth = 1") if conv_ids is None else conv_ids.select("conv_id").distinct()
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    first = small.unionByName(high).where("depth = 1").agg(
        F.count("*").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    a, b = _halves(ROOT)
    root = root.select(F.lit(a).alias("a"), F.lit(b).alias("b"), "conv_id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
                       "n_convs", *[first.select(c).scalar().alias(c) for c in SUMS])

    parents = high.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("_above"))
    above = F.coalesce("parent_conv_id", "_above", F.when(F.col("depth") == 1, root.select("conv_id").scalar()))
    every = small.unionByName(high).join(parents, PARENT, "left").withColumn("parent_conv_id", above)
    every = every.select(*root.columns).unionByName(root)

    ends = prefixes.where("turns_left = 0").select(*NODE, "conv_id")
    if conv_ids is not None:
        silent = members.join(prefixes.where("depth = 1"), "conv_id", "left_anti")
        ends = ends.unionByName(silent.select(F.lit(a).alias("a"), F.lit(b).alias("b"), "conv_id"))
    return every.join(_last_turns(ends), NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", *SUMS,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
