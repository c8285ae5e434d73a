"""The prefix trie of all conversations: what they share from their first turn on.

Every distinct beginning of a conversation is a node.  Conversations are sorted by
their turns, so that each task holds a run of neighbours, its shard, and all that lies
below a node is in one place, but for the nodes on the paths of a shard's first and
last conversation.  Totals travel upwards by time-forward processing: the
nodes of a shard are sorted by level, deepest first, and each one sends its total to its
parent through a priority queue that spills to disk.  The nodes on the edges of
shards are few; they meet in a last pass of the same kind, across the shards.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import md5, sha256
from heapq import heappop, heappush
from itertools import count
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decimal_analytics.llm.common import materialize
from decimal_analytics.operators.joins import lookup_join

# Messages that a priority queue holds in memory before it spills them.
QUEUED = 500_000
# Rows of one batch that a task hands back.
BATCH_ROWS = 5_000
# Hex digits of a turn's key.
KEY = 32

TOTALS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
NODES = f"depth int, node long, parent long, length long, {TOTALS}, ends string, edge string, edge_parent string"
PASSED = f"{TOTALS}, depth int, parent_conv_id long, ends string, length long, edge string, edge_parent string, shard int"


def collect_turns(conversations: DataFrame) -> DataFrame:
    """One row per conv_id: ``turns``, its turns in order as a digest (key) and code points (length).

    Turns are ordered by ``turn``, null first, and those that tie by their digests; a
    null role or text counts as empty.  Repeated rows are turns of their own.  Rows
    without a conv_id belong to no conversation.  A conversation is one row here, of
    about 50 bytes a turn whatever the length of its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.struct("turn", key.alias("key"), F.length(text).alias("length")).alias("turn")
    )
    ordered = F.sort_array(F.collect_list("turn"))
    short = F.transform(ordered, lambda turn: F.struct(turn["key"].alias("key"), turn["length"].alias("length")))
    return turns.groupBy("conv_id").agg(short.alias("turns"))


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    When it is full, all are written in order to a file of the task's own, which
    goes with the task; only the first of each file stays in memory.
    """

    def __init__(self, limit: int = QUEUED):
        self.limit, self.held, self.spilled, self.numbers = limit, [], [], count()

    def push(self, item: tuple) -> None:
        if len(self.held) >= self.limit:
            run = TemporaryFile()
            while self.held:
                pickle.dump(heappop(self.held), run)
            run.seek(0)
            self._advance(run)
        heappush(self.held, item)

    def _advance(self, run) -> None:
        try:
            heappush(self.spilled, (pickle.load(run), next(self.numbers), run))
        except EOFError:
            run.close()

    def pop_if(self, key: tuple) -> tuple | None:
        """Take the least tuple if it begins with ``key``."""
        if self.spilled and (not self.held or self.spilled[0][0] < self.held[0]):
            if self.spilled[0][0][: len(key)] != key:
                return None
            item, _, run = heappop(self.spilled)
            self._advance(run)
            return item
        return heappop(self.held) if self.held and self.held[0][: len(key)] == key else None


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) >= BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[dtype]) for name, dtype in map(str.split, ddl.split(","))])


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard, from its conversations in the order of their turns.

    Conversations that end at a node come together, before all that go on from it.
    Nodes on the edge of the shard are named by a digest of their path, and keep the
    ids that end there, since other shards may add to them.
    """
    conversations = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    numbers = count()
    open_nodes: list[list] = []  # the nodes from the root to the conversation before

    def close(keep: int, path: str, last: bool = False) -> Iterator[tuple]:
        while len(open_nodes) > keep:
            depth = len(open_nodes) - 1
            number, length, ends, least, first = open_nodes.pop()
            parent = open_nodes[-1][0] if open_nodes else None
            if open_nodes:
                open_nodes[-1][3] = min(open_nodes[-1][3], least)
            ids, edge, above = ",".join(map(str, ends)), None, None
            if first or last:
                edge = _path_name(path, depth)
                above = _path_name(path, depth - 1) if depth else None
            else:
                ids = sha256(ids.encode()).hexdigest()
            yield depth, number, parent, length, least, len(ends), 0, 0, 0, ids, edge, above

    def nodes() -> Iterator[tuple]:
        before = ""
        for conv_id, path, lengths in conversations:
            first = not open_nodes
            if first:
                open_nodes.append([next(numbers), 0, [], conv_id, True])
            shared = 0
            if path == before:
                shared = len(lengths)
            else:
                while before[shared * KEY : shared * KEY + KEY] == path[shared * KEY : shared * KEY + KEY] != "":
                    shared += 1
            yield from close(shared + 1, before)
            for length in lengths[shared:]:
                open_nodes.append([next(numbers), length, [], conv_id, first])
            open_nodes[-1][2].append(conv_id)
            open_nodes[-1][3] = min(open_nodes[-1][3], conv_id)
            before = path
        yield from close(0, before, last=True)

    return _in_batches(nodes(), _arrow_schema(NODES))


def _path_name(path: str, depth: int) -> str:
    return f"{depth}-{md5(path[: depth * KEY].encode()).hexdigest()}"


def _pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the totals of nodes that come deepest first, each level in the order of its nodes.

    A node hands on its children, which now learn their parent's conv_id, and sends its
    own totals up.  A node on the edge of the shard hands back what its shard knows of it.
    """
    queue, shard = SpillingQueue(), TaskContext.get().partitionId()
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def passed() -> Iterator[tuple]:
        for depth, node, parent, length, conv_id, n_convs, n_children, n_leaves, saved, ends, edge, edge_parent in rows:
            key = (-depth, node)
            child = queue.pop_if(key)
            known = conv_id if edge is None else None
            while child:
                totals = child[2:7]
                yield *totals, depth + 1, known, child[7], None, edge, None, shard
                n_convs, n_children = n_convs + totals[1], n_children + 1
                n_leaves, saved = n_leaves + totals[3], saved + totals[4]
                child = queue.pop_if(key)
            if edge is not None:
                yield conv_id, n_convs, n_children, n_leaves, saved, depth, None, ends, length, edge, edge_parent, shard
                continue
            n_leaves = n_leaves if n_children else 1
            total = conv_id, n_convs, n_children, n_leaves, saved + (n_convs - 1) * length
            if depth:
                queue.push((1 - depth, parent, *total, ends))
            else:
                yield *total, depth, None, ends, None, None, None, shard

    return _in_batches(passed(), _arrow_schema(PASSED))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per edge over its ids, which come in order, a text a shard."""

    def digests() -> Iterator[tuple]:
        current, digest = None, None
        for batch in batches:
            for edge, ids in zip(batch["edge"].to_pylist(), batch["ends"].to_pylist()):
                if edge != current:
                    if digest:
                        yield current, digest.hexdigest()
                    current, digest = edge, sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
        if digest:
            yield current, digest.hexdigest()

    return _in_batches(digests(), _arrow_schema("edge string, ends string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie over ``conversations`` (conv_id, turns), as from :func:`collect_turns`.

    A node stands for each distinct sequence of first turns, from the root without any;
    the conversations that begin so are its members.  conv_ids are unique and not
    null.  Returns conv_id (the smallest member), depth, parent_conv_id (null for the
    root), n_convs (members), n_children, n_leaves (childless nodes from here down),
    saved_tokens (code points that storing every shared turn once would save, from here down) and
    ends_sha256 (SHA-256 of the conv_ids that end here, ascending, joined by commas).
    No conversations give no nodes.
    """
    paths = conversations.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda turn: turn["key"]), "").alias("path"),
        F.transform("turns", lambda turn: turn["length"].cast("long")).alias("lengths"),
    )
    shards = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = ordered.mapInArrow(_shard_nodes, NODES).sortWithinPartitions(F.desc("depth"), "node")
    known = materialize(nodes.mapInArrow(_pass_up, PASSED), "trie")

    # Rows with a length stand for edges of shards; all others are complete but for some parents.
    pieces = known.filter(F.col("length").isNotNull())
    texts = pieces.filter("ends <> ''").select("edge", "shard", "ends").repartition("edge")
    digests = texts.sortWithinPartitions("edge", "shard").mapInArrow(_digests, "edge string, ends string")
    joined = pieces.groupBy("depth", F.col("edge").alias("node"), F.col("edge_parent").alias("parent"), "length").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    ends = F.coalesce("ends", F.lit(sha256().hexdigest()))
    edges = joined.join(digests.withColumnRenamed("edge", "node"), "node", "left").select(
        *joined.columns, ends.alias("ends"), *[F.lit(None).cast("string").alias(name) for name in ("edge", "edge_parent")]
    )
    edges = materialize(edges, "trie-edges")
    # At most two paths a shard, so one task takes them all.
    across = edges.repartition(1).sortWithinPartitions(F.desc("depth"), "node").mapInArrow(_pass_up, PASSED)

    parents = edges.select(F.col("node").alias("edge"), F.col("conv_id").alias("of_edge"))
    inner = lookup_join(known.filter(F.col("length").isNull()), parents, "edge")
    columns = [name for name, _ in map(str.split, TOTALS.split(","))]
    parent = F.coalesce("parent_conv_id", "of_edge").alias("parent_conv_id")
    found = inner.select(*columns, "depth", parent, "ends").unionByName(
        across.select(*columns, "depth", "parent_conv_id", "ends")
    )
    return found.select(
        "conv_id", "depth", "parent_conv_id", *columns[1:], F.col("ends").alias("ends_sha256")
    )
