"""Conversations that begin alike, as a trie of shared beginnings.

Every distinct beginning of a conversation is a node. Training on shared
beginnings once instead of once per conversation saves their text; the trie says
how much, below every node.

Distinct conversations are sorted turn by turn and cut into shards of bounded
size, wherever the cuts fall, so that a beginning shared by a third of all
conversations is spread over many tasks. A shard's trie is a string of balanced
parentheses, one pair per node in preorder. Blocks of it keep their least excess
in a binary tree, by which the parenthesis that closes a node, and so its
subtree, is found. Leaves are pairs "()", counted by rank; members and savings of
a subtree are differences of cumulative sums.

Nodes on the way to a shard's first or last conversation, its spines, may go on
in other shards. They are merged by node. They are as many as shards times turns
of a conversation, and what lies below them has been summed up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.session import scratch_path

STEP = 20  # bytes of a turn in a path: a hash of role and text, then the length of the text
SHARD_TURNS = 1 << 20
BLOCK = 64
NODE = {"shard": pa.int64(), "place": pa.int64(), "spine": pa.bool_(), "node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(),
        "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "first_end": pa.int64(), "length": pa.int64(),
        "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved": pa.int64()}
NAMES = {pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary", pa.string(): "string"}
SUMS = ("n_convs", "n_children", "n_leaves", "saved")
NONE = np.iinfo(np.int64).max


def ddl(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {NAMES[kind]}" for name, kind in columns.items())


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): all turns of a conversation in order, as bytes that sort and compare like the turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    step = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.length(text)), 8, "0"))
    own = turns.select(F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), step.alias("step")).alias("turn"))
    steps = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["step"])
    out = own.groupBy("conv_id").agg(F.unhex(F.array_join(steps, "")).alias("path"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long"), F.lit(b"").alias("path"))
        out = out.union(silent).groupBy("conv_id").agg(F.max("path").alias("path"))
    return out


class Parentheses:
    """Balanced parentheses with the least excess of every block in a binary tree."""

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        n = max(1, -(-len(opens) // BLOCK))
        self.size = 1 << (n - 1).bit_length()
        excess = np.zeros(self.size * BLOCK, np.int64)
        excess[:len(opens)] = np.cumsum(np.where(opens, 1, -1))
        excess[len(opens):] = -1
        self.excess = excess.reshape(-1, BLOCK)
        self.least = np.zeros(2 * self.size, np.int64)
        self.least[self.size:] = self.excess.min(1)
        for level in range(self.size.bit_length() - 2, -1, -1):
            low = 1 << level
            self.least[low:2 * low] = self.least[2 * low:4 * low].reshape(-1, 2).min(1)

    def find_close(self, at: np.ndarray, chunk: int = 1 << 16) -> np.ndarray:
        """For each opening parenthesis the place of the one that closes it."""
        return np.concatenate([self._find(at[i:i + chunk]) for i in range(0, len(at), chunk)] or [np.zeros(0, np.int64)])

    def _find(self, at: np.ndarray) -> np.ndarray:
        block = at // BLOCK
        below = self.excess[block, at % BLOCK] - 1
        hit = (self.excess[block] <= below[:, None]) & (np.arange(BLOCK) > (at % BLOCK)[:, None])
        out = block * BLOCK + hit.argmax(1)
        far = np.flatnonzero(~hit.any(1))
        if len(far):
            node, goal = block[far] + self.size, below[far]
            going = np.ones(len(far), bool)
            while going.any():  # up to the first tree node on the right that holds the goal
                right = node + 1
                found = going & (node % 2 == 0) & (self.least[np.minimum(right, 2 * self.size - 1)] <= goal)
                node = np.where(found, right, np.where(going, node // 2, node))
                going &= ~found
            while node[0] < self.size or (node < self.size).any():  # and down to its first such block
                left = 2 * node
                inner = node < self.size
                take = self.least[np.minimum(left, 2 * self.size - 1)] <= goal
                node = np.where(inner, np.where(take, left, left + 1), node)
            hit = self.excess[node - self.size] <= goal[:, None]
            out[far] = (node - self.size) * BLOCK + hit.argmax(1)
        return out


def common_steps(a: bytes, b: bytes) -> int:
    """Number of turns with which both paths begin."""
    n = min(len(a), len(b)) // STEP
    if a[:n * STEP] == b[:n * STEP]:
        return n
    x, y = (np.frombuffer(p, np.uint8, n * STEP).reshape(n, STEP) for p in (a, b))
    return int((x != y).any(1).argmax())


def shard_nodes(rows: list[tuple[bytes, int, int]], shard: int) -> pa.RecordBatch:
    """The nodes of one shard from its distinct paths in order: (path, equal conversations, the least of their ids).

    Nodes on the spines may go on in other shards. Their figures leave out the spine nodes below them.
    """
    parens, depth, length, owner, ends = [], [], [], [], []
    before = b""
    for k, (path, _, _) in enumerate(rows):
        size, old = len(path) // STEP, len(before) // STEP
        new = range(common_steps(before, path) + 1 if k else 0, size + 1)
        parens += [np.zeros(old + 1 - new.start if k else 0, bool), np.ones(len(new), bool)]
        depth += new
        length += [int.from_bytes(path[d * STEP - 4:d * STEP], "big") if d else 0 for d in new]
        owner += [k] * len(new)
        ends.append(len(depth) - 1)
        before = path
    opens = np.concatenate([*parens, np.zeros(len(before) // STEP + 1, bool)])
    total = len(depth)
    ended, first_end = np.zeros(total, np.int64), np.full(total, NONE)
    ended[ends], first_end[ends] = [n for _, n, _ in rows], [i for _, _, i in rows]

    at = np.flatnonzero(opens)
    close = Parentheses(opens).find_close(at)
    end = np.concatenate([[0], np.cumsum(opens)])[close]  # the subtree of i holds nodes i to end[i] - 1
    pairs = np.concatenate([[0], np.cumsum(opens[:-1] & ~opens[1:])])

    def in_subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[end] - sums[:-1]

    figures = {"n_convs": in_subtree(ended), "n_leaves": pairs[close] - pairs[at]}
    figures["saved"] = in_subtree((figures["n_convs"] - 1) * np.array(length))

    last, parent, least = {-1: -1}, [], first_end.tolist()
    for i, d in enumerate(depth):
        parent.append(last[d - 1])
        last[d] = i
    for i in range(total - 1, 0, -1):
        least[parent[i]] = min(least[parent[i]], least[i])
    spine = np.zeros(total, bool)
    for i in (ends[0], ends[-1]):
        while i >= 0:
            spine[i] = True
            i = parent[i]
    parent, least = np.array(parent), np.array(least)
    figures["n_children"] = np.bincount(parent[1:], minlength=total)

    top = np.flatnonzero(~spine & spine[parent])
    for name, values in figures.items():
        values[spine] = ended[spine] if name == "n_convs" else 0
        np.add.at(values, parent[top], 1 if name == "n_children" else values[top])
    least[spine] = first_end[spine]
    np.minimum.at(least, parent[top], least[top])

    names = {int(i): hashlib.md5(rows[owner[i]][0][:depth[i] * STEP]).digest() for i in np.flatnonzero(spine)}
    columns = {"shard": np.full(total, shard), "place": np.arange(total), "spine": spine, "node": [names.get(i) for i in range(total)],
               "parent": [names.get(i) for i in parent.tolist()], "depth": depth, "conv_id": pa.array(least, mask=least == NONE),
               "parent_conv_id": pa.array(least[parent], mask=spine[parent]), "first_end": pa.array(first_end, mask=first_end == NONE),
               "length": length, **figures}
    return pa.RecordBatch.from_arrays([pa.array(columns[name], kind) for name, kind in NODE.items()], list(NODE))


def _sharded(batches: Iterable[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a task's sorted paths, a bounded number of turns at a time."""
    shard, rows, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            size += len(row[0]) // STEP + 1
            if size >= shard_turns:
                yield shard_nodes(rows, shard)
                shard, rows, size = shard + 1, [], 0
    if rows:
        yield shard_nodes(rows, shard)


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to every merged spine node what its spine children hold; rows come in reverse preorder, so children first."""
    below: dict[int, dict[str, int]] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children = below.pop(row["depth"] + 1, None)
            if children:
                for name in SUMS:
                    row[name] += children[name]
                row["conv_id"] = min(i for i in (row["conv_id"], children["conv_id"]) if i is not None)
            row["n_leaves"] += row["n_children"] == 0
            row["saved"] += (row["n_convs"] - 1) * row["length"]
            up = below.setdefault(row["depth"], {"conv_id": row["conv_id"], **dict.fromkeys(SUMS, 0)})
            for name in SUMS:
                up[name] += 1 if name == "n_children" else row[name]
            up["conv_id"] = min(up["conv_id"], row["conv_id"])
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def trie_nodes(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of ``paths`` (conv_id, path).

    conv_id is the smallest conversation that begins so, parent_conv_id that of the
    parent, first_end the smallest that ends there; saved adds up, over the subtree,
    the characters of each node's last text times its conversations but one.
    """
    distinct = _stored(paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("first")), "distinct-paths")
    nodes = _stored(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(
        lambda batches: _sharded(batches, shard_turns), ddl(NODE)), "shard-nodes")

    merged = nodes.where("spine").groupBy("node").agg(
        F.min(F.struct("shard", "place")).alias("at"), *[F.min(c).alias(c) for c in ("parent", "depth", "conv_id", "first_end", "length")],
        *[F.sum(c).alias(c) for c in SUMS])
    columns = ["node", "parent", "depth", "conv_id", "first_end", "length", *SUMS]
    merged = merged.repartition(1).sortWithinPartitions(F.desc("at")).select(columns)
    spines = _stored(merged.mapInArrow(_summed, ddl({c: NODE[c] for c in columns})), "spines")

    out = ["conv_id", "depth", "parent_conv_id", "first_end", *SUMS]
    inner = nodes.where("not spine")
    above = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    open_ones = inner.where("parent is not null").drop("parent_conv_id").select("parent", *[c for c in out if c != "parent_conv_id"]).union(
        spines.where("parent is not null").select("parent", *[c for c in out if c != "parent_conv_id"]))
    root = spines.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return inner.where("parent is null").select(out).union(open_ones.join(above, "parent").select(out)).union(root.select(out))


def end_digests(paths: DataFrame) -> DataFrame:
    """(first_end, ends_sha256) for every distinct path: SHA-256 of the ids of its conversations, ascending and joined by commas.

    Ids pass one by one, so a path shared by very many conversations takes no memory.
    """
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, first, state = None, None, None
        for batch in batches:
            out = []
            for own, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == name:
                    state.update(b",%d" % conv_id)
                else:
                    if state:
                        out.append((first, state.hexdigest()))
                    name, first, state = own, conv_id, hashlib.sha256(b"%d" % conv_id)
            yield rows(out)
        if state:
            yield rows([(first, state.hexdigest())])

    def rows(out: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in out], pa.int64()), pa.array([d for _, d in out], pa.string())],
                                          ["first_end", "ends_sha256"])

    ids = paths.select(F.unhex(F.md5("path")).alias("name"), "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return ids.mapInArrow(hashed, "first_end long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one (depth 0) included.

    ``turns`` has conv_id, turn, role and text; further columns are ignored. Turns are
    taken in order of turn, null first, then role and content; a null role or text is
    empty. Repeated rows are turns of their own. ``conversations`` (conv_id) may name
    further ones without turns. No conversations give no rows. All turns of one
    conversation must fit in one value at 20 bytes each.

    Columns: conv_id and depth name the node (its smallest conversation, its number of
    turns), parent_conv_id, n_convs that begin so, n_children, n_leaves below,
    saved_tokens, and ends_sha256 of the conversations that end there.
    """
    known = _stored(paths(turns, conversations), "paths")
    nodes = trie_nodes(known, shard_turns).join(end_digests(known), "first_end", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
