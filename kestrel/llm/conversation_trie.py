"""Prefix trie of conversations: what their common beginnings would save.

Conversations are sorted by their turns, so those that begin alike stand together, however many they are. Each shard
of the sorted rows writes its trie as balanced parentheses: a node opens, its subtree follows, it closes. Blocks of the
excess of open ones find where a node closes, which delimits its subtree; counting adjacent pairs ``()`` gives its
leaves, and cumulative sums over the nodes give its members and savings.

Only the nodes on a shard's first and last path can go on in another shard. These spines are left open, with the sums of
what was finished below them, and merged as rows of the next round until one shard holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import staged

#: Turns that a shard holds, unless one conversation alone has more.
SHARD_TURNS = 1 << 18

#: Places of the parentheses that one stored minimum covers.
STEP = 32

#: Parts that the nodes waiting for one parent are split into.
SLICES = 64

#: Bytes that stand for a turn.
DIGEST = 16

NO_ONE = np.iinfo(np.int64).max
NO_ENDS = hashlib.sha256(b"").hexdigest()

#: Sums that a path carries for each of its nodes: members, children, leaves, savings and the smallest member below it.
SUMS = ["convs", "children", "leaves", "saved", "first"]

LONGS = pa.list_(pa.int64())
NODE = pa.struct([
    *[(n, pa.int64()) for n in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")],
    ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()),
])
SPINE = pa.struct([("path", pa.binary()), ("chars", LONGS), *[(n, LONGS) for n in SUMS]])
ENDS = pa.struct([("key", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
SHARD = (
    "node struct<conv_id:bigint,depth:bigint,parent_conv_id:bigint,n_convs:bigint,n_children:bigint,n_leaves:bigint,"
    "saved_tokens:bigint,ends_sha256:string,key:binary,parent_key:binary>, "
    "spine struct<path:binary,chars:array<bigint>," + ",".join(f"{n}:array<bigint>" for n in SUMS) + ">, "
    "ends struct<key:binary,first:bigint,ids:string>"
)


class Parentheses:
    """A trie as balanced parentheses, from the depths of its nodes in preorder."""

    def __init__(self, depths: np.ndarray):
        nodes = np.arange(len(depths))
        self.opens = 2 * nodes - depths  # before node v opens, v nodes have opened and v - depth have closed
        self.bits = np.zeros(2 * len(depths), bool)
        self.bits[self.opens] = True
        self.excess = np.cumsum(np.where(self.bits, 1, -1), dtype=np.int32)
        top = np.iinfo(np.int32).max
        self.blocks = np.append(self.excess, np.full(-len(self.excess) % STEP, top, np.int32)).reshape(-1, STEP)
        lows = self.blocks.min(axis=1)
        self.lows = []
        while True:
            self.lows.append(np.append(lows, [top, top]))
            if len(lows) == 1:
                break
            lows = np.append(lows, [top] * (len(lows) % 2)).reshape(-1, 2).min(axis=1)

    def closes(self) -> np.ndarray:
        """Where each node closes: the first place after its opening with less excess."""
        goal = self.excess[self.opens] - 1
        block, at = self.opens // STEP, self.opens % STEP
        inside = (self.blocks[block] <= goal[:, None]) & (np.arange(STEP) > at[:, None])
        far = np.flatnonzero(~inside.any(axis=1))
        # Climb to the first range to the right that reaches the goal, then go down to its first block.
        place, goals, level = block[far] + 1, goal[far], np.full(len(far), -1)
        for k, lows in enumerate(self.lows):
            climbing = level < 0
            hit = climbing & (place % 2 == 1) & (lows[np.where(climbing, place, 0)] <= goals)
            level[hit] = k
            place = np.where(climbing & ~hit, (place + 1) // 2, place)
        for k in range(len(self.lows) - 1, 0, -1):
            down = level >= k
            left = 2 * place
            nearest = left + (self.lows[k - 1][np.where(down, left, 0)] > goals)
            place = np.where(down, nearest, place)
        block[far] = place
        inside[far] = self.blocks[place] <= goals[:, None]
        return block * STEP + inside.argmax(axis=1)

    def leaves(self) -> np.ndarray:
        """Which nodes close at once."""
        return ~self.bits[self.opens + 1]


def range_minimum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least of the ``sizes[v]`` values from each place ``v`` on."""
    out = values.copy()
    step, lows = 1, values
    while True:
        found = np.flatnonzero((sizes >= step) & (sizes < 2 * step))
        out[found] = np.minimum(lows[found], lows[found + sizes[found] - step])
        if 2 * step > len(values):
            return out
        lows = np.minimum(lows[:-step], lows[step:])
        step *= 2


def from_conversations(rows: pa.Table) -> dict[str, np.ndarray]:
    """The sums of single conversations: each is a member that hangs at the end of its path."""
    sizes = rows["chars"].combine_chunks().value_lengths().to_numpy()
    ends = np.cumsum(sizes) - 1
    sums = {name: np.zeros(int(sizes.sum()), np.int64) for name in SUMS}
    sums["convs"][ends] = 1
    sums["first"][:] = NO_ONE
    sums["first"][ends] = rows["conv_id"].to_numpy()
    return sums


def merged(rows: pa.Table, final: bool) -> Iterator[pa.RecordBatch]:
    """The nodes that sorted paths finish, the spines they leave open and the conversations that end on a spine."""
    single = "conv_id" in rows.column_names
    path, chars = rows["path"].combine_chunks(), rows["chars"].combine_chunks()
    sums = from_conversations(rows) if single else {n: rows[n].combine_chunks().flatten().to_numpy() for n in SUMS}
    sizes = chars.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    row = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(total) - starts[row]
    turns = np.frombuffer(b"".join(path.to_pylist()), np.uint64).reshape(-1, 2)

    # A step of a path is a new node unless the path before it took the same steps up to there.
    before = np.where((row > 0) & (depth < sizes[row - 1]), starts[row - 1] + depth, -1)
    parted = np.cumsum((before < 0) | (turns != turns[before]).any(axis=1))
    new = parted > np.where(starts > 0, parted[starts - 1], 0)[row]
    order = np.argsort(depth, kind="stable")
    latest = np.maximum.accumulate(np.where(new[order], np.arange(total), 0))
    node = np.empty(total, np.int64)
    node[order] = (np.cumsum(new) - 1)[order[latest]]
    opened = np.flatnonzero(new)
    parent = np.where(depth[opened] > 0, node[opened - 1], -1)
    count = len(opened)
    depths, lengths = depth[opened], chars.flatten().to_numpy()[opened]

    hung = {name: np.zeros(count, np.int64) for name in SUMS}
    hung["first"][:] = NO_ONE
    for name in SUMS:
        (np.minimum if name == "first" else np.add).at(hung[name], node, sums[name])

    trie = Parentheses(depths)
    subtree = (trie.closes() - trie.opens + 1) // 2

    def below(values: np.ndarray) -> np.ndarray:
        sums_before = np.concatenate([[0], np.cumsum(values)])
        return sums_before[np.arange(count) + subtree] - sums_before[:count]

    whole = {"convs": below(hung["convs"]), "first": range_minimum(hung["first"], subtree)}
    whole["leaves"] = below(hung["leaves"] + (trie.leaves() & (hung["children"] == 0)))
    whole["saved"] = below(hung["saved"] + (whole["convs"] - 1) * lengths)
    children = hung["children"] + np.bincount(parent[1:], minlength=count)

    spine = np.zeros(count, bool)
    edges = [node[: sizes[0]], node[starts[-1] :]]
    if not final:
        spine[np.concatenate(edges)] = True
    # Nodes that other rounds may ask for have a key: a hash of the path to them.
    keys: list[bytes | None] = [None] * count
    for v in np.flatnonzero(spine).tolist() if single and not final else range(count):
        keys[v] = hashlib.md5((keys[parent[v]] if v else b"") + turns[opened[v]].tobytes()).digest()

    ends = np.full(count, NO_ENDS, object)
    if single:
        last = node[starts + sizes - 1]
        cuts = [0, *(np.flatnonzero(np.diff(last)) + 1).tolist(), len(last)]
        ids = rows["conv_id"].cast(pa.string()).to_pylist()
        open_ends = []
        for a, b in zip(cuts, cuts[1:]):
            text = ",".join(ids[a:b])
            if keys[last[a]] is None:
                ends[last[a]] = hashlib.sha256(text.encode()).hexdigest()
            else:
                open_ends.append({"key": keys[last[a]], "first": int(ids[a]), "ids": text})
        yield shard_rows(ends=pa.array(open_ends, ENDS))

    done = np.flatnonzero(~spine)
    above = parent[done]
    waits = (above >= 0) & spine[above]
    yield shard_rows(node=pa.StructArray.from_arrays([
        pa.array(whole["first"][done]), pa.array(depths[done]), pa.array(whole["first"][above], mask=waits | (above < 0)),
        pa.array(whole["convs"][done]), pa.array(children[done]), pa.array(whole["leaves"][done]), pa.array(whole["saved"][done]),
        pa.array(ends[done].tolist(), pa.string()), pa.array([keys[v] for v in done.tolist()], pa.binary()),
        pa.array([keys[p] if w else None for p, w in zip(above.tolist(), waits.tolist())], pa.binary()),
    ], fields=list(NODE)))
    if final:
        return
    hang, onto = done[waits], above[waits]
    np.add.at(hung["children"], onto, 1)
    for name in ("convs", "leaves", "saved"):
        np.add.at(hung[name], onto, whole[name][hang])
    np.minimum.at(hung["first"], onto, whole["first"][hang])
    out = []
    for k, edge in zip([0, len(sizes) - 1], edges):
        out.append({"path": path[k].as_py(), "chars": chars[k].as_py(), **{name: hung[name][edge] for name in SUMS}})
        for name in SUMS:  # the second spine shares its upper nodes with the first
            hung[name][edge] = NO_ONE if name == "first" else 0
    yield shard_rows(spine=pa.array(out, SPINE))


def shard_rows(**given: pa.Array) -> pa.RecordBatch:
    """A batch in which one column is given and the others are null."""
    (count,) = map(len, given.values())
    types = {"node": NODE, "spine": SPINE, "ends": ENDS}
    return pa.RecordBatch.from_arrays([given.get(n, pa.nulls(count, t)) for n, t in types.items()], list(types))


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted conversations, about ``SHARD_TURNS`` turns at a time."""
    for batch in batches:
        sizes = batch.column("chars").value_lengths().to_numpy(zero_copy_only=False)
        shard = np.cumsum(sizes, dtype=np.int64) // SHARD_TURNS
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield from merged(pa.Table.from_batches([batch.slice(a, b - a)]), False)


def whole_partition(final: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from merged(pa.Table.from_batches(rows), final)

    return merge


def hashed_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each key over its texts in order, joined by commas and read one at a time."""
    key, digest, names = None, None, ["key", "ends"]
    for batch in batches:
        out = []
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k == key:
                digest.update(b",")
            else:
                if key is not None:
                    out.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.binary()), pa.array([r[1] for r in out], pa.string())], names)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()], pa.string())], names)


def turn_digest(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, as one row with what lies below it.

    ``conversations`` has one row for each: ``conv_id bigint, turns array<struct<role, text>>``. The root, at depth 0, has
    no turn and all conversations as members. ``saved_tokens`` counts, for each node below, the code points of its
    last text once for every member but one. ``ends_sha256`` hashes the ids of the conversations that end at the node.

    Null turns are none, a null role or text is empty, and a null id counts as -1. Rows with equal ids are
    members of their own. A conversation's turns share one row, 24 bytes each. An empty table gives no rows.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = staged(conversations.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id"),
        F.unhex(F.concat(F.lit("0" * 2 * DIGEST), F.array_join(F.transform(turns, turn_digest), ""))).alias("path"),
        F.concat(F.array(F.lit(0).cast("long")), F.transform(turns, lambda t: F.coalesce(F.length(t["text"]), F.lit(0)).cast("long"))).alias("chars"),
    ), "paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    rounds = [staged(ordered.mapInArrow(shards, SHARD), "trie")]
    while True:
        spines = rounds[-1].where("spine is not null").select("spine.*")
        rows, size = spines.agg(F.count(F.lit(1)), F.sum(F.size("chars"))).first()
        parts = 1 + min((size or 0) // SHARD_TURNS, rows // 8)
        ordered = (spines.coalesce(1) if parts == 1 else spines.repartitionByRange(parts, "path")).sortWithinPartitions("path")
        rounds.append(staged(ordered.mapInArrow(whole_partition(parts == 1), SHARD), "trie"))
        if parts == 1:
            break

    ends = rounds[0].where("ends is not null").select("ends.*").repartition("key").sortWithinPartitions("key", "first")
    ends = ends.mapInArrow(hashed_ends, "key binary, ends string")
    # Nodes of the later rounds have keys; only they can have ends in several shards, or children that wait for them.
    late = rounds[1]
    for more in rounds[2:]:
        late = late.union(more)
    late = late.where("node is not null").select("node.*").join(ends, "key", "left")
    late = late.withColumn("ends_sha256", F.coalesce("ends", "ends_sha256")).drop("ends")
    # Very many nodes can wait for one parent, so they are dealt to slices, each with a copy of the few parents.
    names = late.select(
        F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"), F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")
    )
    nodes = rounds[0].where("node is not null").select("node.*").unionByName(late).drop("key")
    waiting = nodes.where("parent_key is not null").withColumn("slice", F.pmod(F.hash("conv_id", "depth"), F.lit(SLICES)))
    waiting = waiting.join(names, ["parent_key", "slice"]).withColumn("parent_conv_id", F.col("parent"))
    columns = [f.name for f in NODE][:8]
    return nodes.where("parent_key is null").select(columns).union(waiting.select(columns))
