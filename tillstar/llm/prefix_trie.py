"""A trie of all conversations: who starts alike, for how long, and what sharing the start saves.

Conversations are cut into stretches of turns and sorted, so that every worker gets the stretches of
a range of prefixes. It numbers the turns that it sees, packs them into a double-array trie and walks
every stretch through it. Nodes that several workers met, mostly the upper ones, are merged by a
checksum of all turns down to them.

A node belongs to the smallest conversation through it. The nodes of one conversation form a lower
stretch of its path, so sums over subtrees need no walk up the tree: each conversation adds up its own
nodes from below and hands the total to the nodes above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import shared_folder

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "k1", "k2"]
PARTIAL = "depth long, k1 long, k2 long, p1 long, p2 long, words long, n_convs long, conv_id long"
# Slots tried at once for a node with several children.
WINDOW = 256


@dataclass(frozen=True)
class DoubleArray:
    """The child of the node in ``slot`` by turn ``code`` is in slot ``base[slot] + code`` if ``check`` there names ``slot``."""

    base: np.ndarray
    check: np.ndarray

    def step(self, slots: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The slots of the children, -1 where there is none; the root is in slot 0."""
        to = self.base[slots] + codes
        inside = (to >= 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == slots), to, -1)


def pack(parents: np.ndarray, codes: np.ndarray) -> DoubleArray:
    """Pack a trie: node ``i + 1`` hangs below node ``parents[i]`` by turn ``codes[i]``; node 0 is the root."""
    order = np.lexsort((codes, parents))
    parents, codes = parents[order], codes[order]
    above, first, count = np.unique(parents, return_index=True, return_counts=True)
    # One more spread of turn ids than filled slots, so that any node fits in at the end.
    spread = int(codes.max(initial=0)) + 1
    free = np.ones(len(codes) + 1 + spread, bool)
    free[0] = False
    start = np.zeros(len(above), np.int64)
    low, children = 1, 0
    # The widest nodes first; single children fill the gaps. Among equally wide nodes the search goes on where the last one fitted.
    for i in np.argsort(-count, kind="stable"):
        if count[i] == 1:
            break
        low, children = (low if count[i] == children else 1), count[i]
        rest = codes[first[i] : first[i] + count[i]] - codes[first[i]]
        while True:
            if low + WINDOW + spread > len(free):
                free = np.concatenate([free, np.ones(len(free) + WINDOW, bool)])
            open_slots = low + np.flatnonzero(free[low : low + WINDOW])
            fits = free[open_slots[:, None] + rest].all(1)
            if fits.any():
                break
            low += WINDOW
        low = start[i] = open_slots[np.argmax(fits)]
        free[low + rest] = False
    single = count == 1
    start[single] = np.flatnonzero(free)[: int(single.sum())]
    slots = np.zeros(len(codes) + 1, np.int64)
    base_of = start - codes[first]
    slots[order + 1] = np.repeat(base_of, count) + codes
    size = int(slots.max()) + 1
    base, check = np.zeros(size, np.int64), np.full(size, -1, np.int64)
    base[slots[above]] = base_of
    check[slots[order + 1]] = np.repeat(slots[above], count)
    return DoubleArray(base, check)


def build(codes: np.ndarray, lengths: np.ndarray, roots: np.ndarray) -> DoubleArray:
    """The trie of sequences that lie one after the other in ``codes``; ``roots`` are the turns of its top level."""
    offsets = np.cumsum(lengths) - lengths
    parents, turns = [np.zeros(len(roots), np.int64)], [roots]
    at, nodes = np.searchsorted(roots, codes[offsets]) + 1, len(roots) + 1
    for depth in range(1, int(lengths.max(initial=0))):
        going = np.flatnonzero(lengths > depth)
        pairs = np.stack([at[going], codes[offsets[going] + depth]])
        known, which = np.unique(pairs, axis=1, return_inverse=True)
        parents.append(known[0])
        turns.append(known[1])
        at[going] = nodes + which.reshape(-1)
        nodes += known.shape[1]
    return pack(np.concatenate(parents), np.concatenate(turns))


def _nodes_of(stretches: pa.RecordBatch) -> dict[str, np.ndarray]:
    """What the stretches of one batch tell about their nodes, each node once."""
    steps = stretches.column("steps")
    lengths = steps.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    fields = {name: column.to_numpy(zero_copy_only=False) for name, column in zip(steps.type.value_type.names, steps.flatten().flatten())}
    conversations = stretches.column("conv_id").to_numpy(zero_copy_only=False)
    offsets = np.cumsum(lengths) - lengths
    # Stretches that start at different nodes differ in their first turn: it is told by the node that it leads to.
    turns, codes = np.unique(fields["turn"], return_inverse=True)
    codes = codes.reshape(-1).astype(np.int64)
    starts, top = np.unique(np.stack([fields["k1"][offsets], fields["k2"][offsets]]), axis=1, return_inverse=True)
    codes[offsets] = len(turns) + top.reshape(-1)
    trie = build(codes, lengths, len(turns) + np.arange(starts.shape[1]))
    slots = np.zeros(len(lengths), np.int64)
    counts, least = np.zeros(len(trie.check), np.int64), np.full(len(trie.check), np.iinfo(np.int64).max)
    seen = np.zeros(len(trie.check), np.int64)
    for depth in range(int(lengths.max(initial=0))):
        going = np.flatnonzero(lengths > depth)
        places = offsets[going] + depth
        slots[going] = trie.step(slots[going], codes[places])
        np.add.at(counts, slots[going], 1)
        np.minimum.at(least, slots[going], conversations[going])
        seen[slots[going]] = places
    met = np.flatnonzero(counts)
    return {c: fields[c][seen[met]] for c in ("depth", "k1", "k2", "p1", "p2", "words")} | {"n_convs": counts[met], "conv_id": least[met]}


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, from 0: checksums of the turn, of all turns so far and of those before."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    told = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("number"), role.alias("role"),
        F.xxhash64(role, text).alias("turn"), F.xxhash64(F.lit("again"), role, text).alias("other"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("number"), "role", "turn", "other")
    told = told.withColumn("depth", F.row_number().over(order).cast("long"))
    mixed = told.select("conv_id", "depth", "turn", "words", F.xxhash64("depth", "turn").alias("m1"), F.xxhash64("depth", "other").alias("m2"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = mixed.withColumn("k1", F.bit_xor("m1").over(so_far)).withColumn("k2", F.bit_xor("m2").over(so_far))
    steps = summed.select("conv_id", "depth", "turn", "words", "k1", "k2", F.col("k1").bitwiseXOR(F.col("m1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("m2")).alias("p2"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "turn", "words", "k1", "k2", "p1", "p2")]
    return steps.union(ids.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct().select("conv_id", *zero))


def _merged_nodes(paths: DataFrame, stretch: int) -> DataFrame:
    """Every node with its members' number and least id, from the tries of all workers."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(_nodes_of(batch))

    step = F.struct("depth", "turn", "words", "k1", "k2", "p1", "p2")
    cut = paths.groupBy("conv_id", F.floor(F.col("depth") / stretch).alias("part")).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    sort = ["part", F.col("steps")[0]["k1"], F.col("steps")[0]["k2"], F.transform("steps", lambda s: s["turn"])]
    shards = cut.repartitionByRange(*sort).sortWithinPartitions(*sort).select("conv_id", "steps")
    partial = shards.mapInArrow(walk, PARTIAL)
    same = [F.first(c).alias(c) for c in ("p1", "p2", "words")]
    return partial.groupBy(*NODE).agg(*same, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


@dataclass(frozen=True)
class PrefixTree:
    """``nodes``, known by ``conv_id`` and ``depth``, and ``ends``: the node where each conversation ``member`` ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = 64) -> PrefixTree:
    """The trie of ``turns(conv_id, turn, role, text)``; ``conversations(conv_id)`` adds those without turns.

    Every distinct beginning of ``depth`` turns is a node, from the empty one. Per node: ``conv_id`` is
    its smallest member, ``parent_conv_id`` that of the node above (null at the root), ``n_convs`` its
    members, ``n_children`` the nodes right below, ``n_leaves`` the childless nodes of its subtree and
    ``saved_tokens`` the words that need not be read again below it if every node is read once.

    Turns follow their number, nulls first; those with the same number (repeated rows too) are all
    kept, in an order that depends on role and text alone. A null role or text is empty. Rows without
    a ``conv_id`` and other columns are ignored; an empty table has no nodes. Long conversations are
    cut into stretches of ``stretch`` turns.
    """
    shared_folder(turns.sparkSession)
    paths = _paths(turns, conversations).checkpoint()
    found = _merged_nodes(paths, stretch).checkpoint()
    below = found.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")).agg(F.count("*").alias("n_children"))
    counted = found.join(below, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = counted.withColumn("saved", F.sum((F.col("n_convs") - 1) * F.col("words")).over(upwards)).withColumn("leaves", F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(upwards)).checkpoint()
    highest = own.groupBy("conv_id").agg(F.min("depth").alias("from"), F.max("saved").alias("more_saved"), F.max("leaves").alias("more_leaves"))
    handed = paths.join(highest, "conv_id").where(F.col("depth") < F.col("from")).groupBy(*NODE).agg(F.sum("more_saved").alias("more_saved"), F.sum("more_leaves").alias("more_leaves"))
    above = found.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    more = lambda own, other: (F.col(own) + F.coalesce(other, F.lit(0))).cast("long")
    nodes = own.join(handed, NODE, "left").join(above, ["depth", "p1", "p2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", more("leaves", "more_leaves").alias("n_leaves"), more("saved", "more_saved").alias("saved_tokens"), "k1", "k2",
    )
    last = paths.groupBy(F.col("conv_id").alias("member")).agg(F.max(F.struct(*NODE)).alias("last")).select("member", "last.*")
    ends = last.join(found.select(*NODE, "conv_id"), NODE).select("conv_id", "depth", "member")
    return PrefixTree(nodes.drop("k1", "k2"), ends)


def with_end_checksums(tree: PrefixTree, ids: int = 65536) -> DataFrame:
    """The nodes with ``ends_sha256``, over the ascending ids of the conversations that end there, joined by commas.

    Ids are joined ``ids`` at a time by many tasks; the checksum of a node then reads these parts in turn.
    """
    node = ["conv_id", "depth"]
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("member")), lambda i: i.cast("string")), ",")
    parts = tree.ends.groupBy(*node, F.floor(F.col("member") / ids).alias("part")).agg(joined.alias("text"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, total = None, None
        for frame in frames:
            done = []
            for *key, text in zip(frame["conv_id"], frame["depth"], frame["text"]):
                if key == at:
                    total.update(b",")
                else:
                    if at is not None:
                        done.append((*at, total.hexdigest()))
                    at, total = key, hashlib.sha256()
                total.update(text.encode())
            yield pd.DataFrame(done, columns=[*node, "ends_sha256"])
        if at is not None:
            yield pd.DataFrame([(*at, total.hexdigest())], columns=[*node, "ends_sha256"])

    sums = parts.repartition(*node).sortWithinPartitions(*node, "part").mapInPandas(digest, "conv_id long, depth long, ends_sha256 string")
    return tree.nodes.join(sums, node, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
