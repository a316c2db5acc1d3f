"""A trie of the beginnings that conversations share, with statistics of every node.

Conversations of the same turns become one path. Paths are put in order and dealt into ranges, so
that a task holds a part of the trie that other tasks share only along its edges. It keeps that part
as a z-fast trie: only places where paths branch or end are nodes, and each is found by one hash at
the depth within its edge that is divisible by the highest power of two. A path then finds the
place where it leaves the trie with a few lookups, however long it is, and is inserted there. When
all are in, the edges are expanded to one row for every depth. Nodes that several ranges share are
added up at last; there are at most as many as two paths for each range have turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegerType

from starhouse.runtime import cut_lineage

#: Bytes of a turn in a path: a hash of role and text, and the number of words.
STEP = 20

#: Turns of different paths that a task holds.
TASK_TURNS = 500_000

#: Conversation ids that are joined to one text at a time; ids within a range of so many.
ID_RANGE = 1 << 16

_PATHS = pa.schema([("path", pa.binary()), ("members", pa.int64()), ("least", pa.int64()), ("ends", pa.string())])
_NODES = pa.schema([*((name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
                    ("ends_sha256", pa.string()), ("own_key", pa.binary()), ("parent_key", pa.binary())])


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << ((low ^ high).bit_length() - 1)


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths begin with in common."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * STEP:middle * STEP] == b[low * STEP:middle * STEP] else (low, middle - 1)
    return low


def _hash(path: bytes, depth: int) -> bytes:
    return hashlib.blake2b(memoryview(path)[:depth * STEP], digest_size=16).digest()


class Node:
    """A place where paths branch or end; ``path`` is some path through it, ``depth`` its turns up to here."""

    __slots__ = ("path", "depth", "parent", "children", "members", "least", "ends", "leaves", "saved")

    def __init__(self, path: bytes, depth: int, parent: Node | None):
        self.path, self.depth, self.parent = path, depth, parent
        self.children: dict[bytes, Node] = {}
        self.members, self.least, self.ends, self.leaves, self.saved = 0, None, None, 0, 0


class ZFastTrie:
    """A compacted trie whose nodes are found by the hash of their handle, the fattest depth on their edge."""

    def __init__(self):
        self.root = Node(b"", 0, None)
        self.nodes = [self.root]
        self.handles: dict[bytes, Node] = {}

    def locate(self, path: bytes) -> Node:
        """The deepest node that ``path`` runs through whole, by fat binary search."""
        node, low, high = self.root, 0, len(path) // STEP
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(_hash(path, depth))
            if found is not None and path.startswith(found.path[:found.depth * STEP]):
                node, low = found, found.depth
            else:
                high = depth - 1
        return node

    def _hang(self, node: Node, parent: Node) -> None:
        """Put ``node`` below ``parent`` and make it known by its handle."""
        node.parent = parent
        parent.children[node.path[parent.depth * STEP:(parent.depth + 1) * STEP]] = node
        self.handles[_hash(node.path, fattest(parent.depth, node.depth))] = node

    def insert(self, paths: list[tuple[bytes, int, int, str]]) -> None:
        """Add a batch of different paths, each with its number of conversations, the least of their ids and a hash of all."""
        for path, members, least, ends in paths:
            node, depth = self.locate(path), len(path) // STEP
            if node.depth < depth and (below := node.children.get(path[node.depth * STEP:(node.depth + 1) * STEP])):
                # The path leaves the trie on the edge to this child, which gets a node there.
                fork = Node(path, shared_turns(path, below.path[:below.depth * STEP]), None)
                del self.handles[_hash(below.path, fattest(node.depth, below.depth))]
                self._hang(fork, node)
                self._hang(below, fork)
                self.nodes.append(fork)
                node = fork
            if node.depth < depth:
                leaf = Node(path, depth, None)
                self._hang(leaf, node)
                self.nodes.append(leaf)
                node = leaf
            node.members, node.least, node.ends = members, least, ends

    def expand(self, first: bytes, before: int, last: bytes, after: int) -> Iterator[tuple]:
        """A row of the trie for every node and every depth on its edge.

        ``before`` turns of the ``first`` path are also in the range before this one, and ``after``
        turns of the ``last`` one in the range behind; -1 means that there is none. What the range
        before has already counted is left out here, so that rows of one place add up.
        """
        old, shared = {}, {}
        for path, depth, marks in ((first, before, (old, shared)), (last, after, (shared,))):
            node = self.locate(path)
            while node is not None:
                top = node.parent.depth + 1 if node.parent else 0
                if top <= depth:
                    for mark in marks:
                        mark[id(node)] = max(mark.get(id(node), -1), min(node.depth, depth))
                node = node.parent
        order = sorted(self.nodes, key=lambda n: -n.depth)
        rows = []
        for node in order:
            below = node.children.values()
            extended = node.path[:node.depth * STEP] == last and after == node.depth
            node.leaves += not node.children and not extended
            children = sum(old.get(id(child), -1) <= node.depth for child in below)
            top = node.parent.depth + 1 if node.parent else 0
            known, common, saved = old.get(id(node), -1), shared.get(id(node), -1), node.saved
            for depth in range(node.depth, top - 1, -1):
                words = int.from_bytes(node.path[depth * STEP - 4:depth * STEP], "big") if depth else 0
                saved += (node.members - (depth > known)) * words
                rows.append((node, depth, children, saved, node.ends if depth == node.depth else None, depth <= common))
                children = int(depth > known)
            if node.parent:
                parent = node.parent
                parent.members += node.members
                parent.least = node.least if parent.least is None else min(parent.least, node.least)
                parent.leaves += node.leaves
                parent.saved += saved
        for node, depth, children, saved, ends, common in rows:
            parent = node if not node.parent or depth > node.parent.depth + 1 else node.parent
            apart = depth - 1 <= shared.get(id(parent), -1)
            yield (node.least, depth, None if apart or not depth else parent.least, node.members, children, node.leaves, saved, ends,
                   _hash(node.path, depth) if common else None, _hash(node.path, depth - 1) if apart and depth else None)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path from its parts, which are sorted, with a hash of all its ids. Holds one part at a time."""
    key, path, members, least, digest = None, b"", 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for part in zip(*(c.to_pylist() for c in batch.columns)):
            if part[0] != key:
                if key is not None:
                    done.append((path, members, least, digest.hexdigest()))
                key, path, members, least, digest = part[0], part[2], 0, part[5], hashlib.sha256()
            digest.update(("," * (members > 0) + part[3]).encode())
            members, least = members + part[4], min(least, part[5])
        yield _table(done, _PATHS)
    if key is not None:
        yield _table([(path, members, least, digest.hexdigest())], _PATHS)


def _grow(shared: dict[int, tuple[int, int]]):
    """Builds the part of the trie that a range of paths makes. ``shared`` has, for each range, the
    turns that its first path shares with the range before and its last path with the one behind."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, first, last = ZFastTrie(), None, b""
        for batch in batches:
            paths = list(zip(*(c.to_pylist() for c in batch.columns)))
            if paths:
                trie.insert(paths)
                first, last = paths[0][0] if first is None else first, paths[-1][0]
        if first is not None:
            before, after = shared[TaskContext.get().partitionId()]
            rows = trie.expand(first, before, last, after)
            while some := list(islice(rows, 20_000)):
                yield _table(some, _NODES)
    return grow


@F.arrow_udf(IntegerType())
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([-1 if x is None or y is None else shared_turns(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.int32())


def turn_step(role: Column, text: Column) -> Column:
    """A turn as the paths hold it, in hexadecimal digits; NULL counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    content = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(content), F.lpad(F.hex(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+"))), 8, "0"))


def conversation_steps(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``steps``, its turns in order, for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A NULL ``turn`` comes first; turns of the same number are ordered by a hash of what they say. Rows
    without a ``conv_id`` are left out. Only the hashes are moved, 40 characters for each turn, and a
    conversation is one row.
    """
    numbered = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn_step(F.col("role"), F.col("text")).alias("step")).alias("_turn"))
    return numbered.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).getField("step").alias("steps"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations`` (``conv_id``, unique, and ``steps``, as ``conversation_steps`` returns).

    A node is a different sequence of first turns; its members are the conversations that begin with it.
    Returns ``conv_id`` (its smallest member), ``depth`` (turns), ``parent_conv_id`` (NULL at the root),
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes from here down), ``saved_tokens``
    (words that needn't be stored or computed again from here down, as members share them) and
    ``ends_sha256`` (hash of the ids of the members that end here, in order and joined by commas).
    Conversations without turns end at the root. No conversations have no nodes.
    """
    paths = conversations.select("conv_id", F.unhex(F.array_join("steps", "")).alias("path"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = paths.groupBy(F.unhex(F.md5("path")).alias("key"), F.shiftright("conv_id", ID_RANGE.bit_length() - 1).alias("part")).agg(
        F.any_value("path").alias("path"), ids.alias("ids"), F.count("conv_id").alias("members"), F.min("conv_id").alias("least"))
    different = cut_lineage(parts.repartition("key").sortWithinPartitions("key", "part").mapInArrow(_join_ids, from_arrow_schema(_PATHS)))
    turns = (different.agg(F.sum(F.octet_length("path"))).first()[0] or 0) // STEP
    ranges = turns // TASK_TURNS + different.sparkSession.sparkContext.defaultParallelism
    dealt = cut_lineage(different.repartitionByRange(ranges, "path").sortWithinPartitions("path"))
    order = Window.orderBy("range")
    bounds = dealt.groupBy(F.spark_partition_id().alias("range")).agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "range", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    shared = {r["range"]: (r.before, r.after) for r in bounds.select("range", _shared("previous", "first").alias("before"), _shared("last", "next").alias("after")).collect()}
    nodes = cut_lineage(dealt.mapInArrow(_grow(shared), from_arrow_schema(_NODES)))
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    common = nodes.where("own_key IS NOT NULL").groupBy("own_key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), *added,
        F.max("ends_sha256").alias("ends_sha256"), F.min("parent_key").alias("parent_key"))
    every = nodes.where("own_key IS NULL").unionByName(common)
    parents = common.select(F.col("own_key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = every.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key").withColumnRenamed("_parent", "parent_conv_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return every.where("parent_key IS NULL").select(*columns).unionByName(below.select(*columns))
