"""Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs.

The rows of a group are the leaves of a binary tree, and the groups' own roots those
of one more tree above.  Every tree is hashed upwards a few levels at a time.  Proofs
come from pointer jumping: each node starts with the sibling beside it, the segment
that leads to its parent.  A self-join then appends the segment of the node it points
to, which doubles the distance, until every leaf reaches its root.  Only the levels
that later joins still ask for are carried along, so that the leaves make up
nearly all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decimal_analytics.llm.common import materialize
from decimal_analytics.operators.joins import BROADCAST_MAX_BYTES, lookup_join
from decimal_analytics.operators.ordering import number_rows

# Levels that are hashed in one step, by tasks that take 2 ** LEVELS_AT_ONCE nodes together.
LEVELS_AT_ONCE = 4


def row_hash(values: list[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text, or as - for null."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(one, F.lit("-")) for one in sized]), 256))


def hex_text(digest: Column) -> Column:
    """A digest in lower-case hex."""
    return F.lower(F.hex(digest))


def _parent(left: Column, right: Column) -> Column:
    """Digest over the hex text of one or two digests; ``right`` may be null."""
    return F.unhex(F.sha2(F.concat(hex_text(left), F.coalesce(hex_text(right), F.lit(""))), 256))


def _parents(row: Column) -> Column:
    """Digests over each two neighbours of an array of digests."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(row) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: _parent(F.get(row, 2 * i), F.get(row, 2 * i + 1)))


def _hash_levels(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of ``level`` and of the levels above it that one step reaches, each with its sibling."""
    block = F.shiftright("place", LEVELS_AT_ONCE)
    blocks = nodes.groupBy("tree", "height", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("row")
    )
    blocks = blocks.withColumn("l0", F.transform("row", lambda node: node["hash"]))
    for step in range(1, LEVELS_AT_ONCE + 1):
        blocks = blocks.withColumn(f"l{step}", _parents(F.col(f"l{step - 1}")))

    def level_nodes(step: int) -> Column:
        hashes = F.col(f"l{step}")
        first = F.shiftleft("block", LEVELS_AT_ONCE - step)
        # A block is a subtree whole but for the top node, whose sibling the next step finds.
        return F.transform(
            hashes,
            lambda digest, i: F.struct(
                F.lit(level + step).alias("level"),
                (first + i).alias("place"),
                digest.alias("hash"),
                F.get(hashes, i.bitwiseXOR(F.lit(1))).alias("sibling"),
            ),
        )

    steps = F.flatten(F.array(*[level_nodes(step) for step in range(LEVELS_AT_ONCE + 1)]))
    return blocks.select("tree", "height", F.explode(steps).alias("node")).select("tree", "height", "node.*")


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash the trees over ``leaves`` (tree, place, hash: binary) and find every leaf's siblings.

    Places count from 0 in each tree.  While a level has more than one node, each two
    neighbours get a parent, and so does a last one alone.  Returns the leaves with
    ``siblings`` (one entry a level from the leaf up, null where a node stands alone)
    and the roots (tree, root).
    """
    sizes = leaves.groupBy("tree").agg(F.max("place").alias("last"))
    # The root is where only place 0 is left: as many levels up as the last place has binary digits.
    height = F.when(F.col("last") > 0, F.length(F.bin("last"))).otherwise(0)
    sizes = sizes.select("tree", height.alias("height"))
    top = sizes.agg(F.max("height")).first()[0] or 0
    current, nodes = lookup_join(leaves.select("tree", "place", "hash"), sizes, "tree"), None
    for level in range(0, max(top, 1), LEVELS_AT_ONCE):
        above = level + LEVELS_AT_ONCE
        step = materialize(_hash_levels(current, level).filter(F.col("level") <= F.col("height")), "hashes")
        done = step.filter((F.col("level") < above) | (F.col("height") == above))
        nodes = done if nodes is None else nodes.unionByName(done)
        current = step.filter((F.col("level") == above) & (F.col("height") > above))
    roots = nodes.filter(F.col("level") == F.col("height")).select("tree", F.col("hash").alias("root"))
    # A root needs no sibling; any other node starts with the one beside it.
    own = F.when(F.col("level") < F.col("height"), F.array("sibling")).otherwise(F.array())
    return _jump(nodes.select("tree", "level", "place", own.alias("siblings")), top), roots


def _jump(nodes: DataFrame, top: int) -> DataFrame:
    """Double the distance that each node's siblings cover until the leaves reach their roots."""
    distance = 1
    while distance < top:
        ahead = nodes.filter(F.col("level") > 0).withColumnRenamed("siblings", "further")
        if ahead.count() * (100 + 48 * distance) <= BROADCAST_MAX_BYTES:  # bytes of a row
            ahead = F.broadcast(ahead)
        kept = nodes.filter(F.col("level") % (2 * distance) == 0).select(
            "tree",
            (F.col("level") + distance).alias("level"),
            F.shiftright("place", distance).alias("place"),
            F.col("place").alias("own_place"),
            "siblings",
        )
        joined = kept.join(ahead, ["tree", "level", "place"], "left").select(
            "tree",
            (F.col("level") - distance).alias("level"),
            F.col("own_place").alias("place"),
            F.concat("siblings", F.coalesce("further", F.array())).alias("siblings"),
        )
        nodes, distance = materialize(joined, "proofs"), 2 * distance
    return nodes.filter(F.col("level") == 0).select("tree", "place", "siblings")


def fold(digest: Column, place: Column, siblings: Column) -> Column:
    """The root that a leaf's digest gives with its siblings: what a holder of the proof recomputes."""
    start = F.struct(digest.alias("hash"), place.alias("place"))

    def step(node: Column, sibling: Column) -> Column:
        right = node["place"] % 2 == 1
        joined = F.when(right, _parent(sibling, node["hash"])).otherwise(_parent(node["hash"], sibling))
        return F.struct(joined.alias("hash"), F.shiftright(node["place"], 1).alias("place"))

    return F.aggregate(siblings, start, step)["hash"]


def build_manifest(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Prove every row of ``leaves``, which holds its digest in ``leaf``, in a tree of its group.

    Rows of a group are taken in ascending ``order`` (null first, ties by leaf), and
    groups in ascending order, null first.  Equal rows are leaves of their own.  No
    rows give no manifest.  Adds place, siblings and subroot within the group, and
    group_place, group_siblings and root above it.
    """
    placed = number_rows(leaves, group, [order, "leaf"])
    groups = placed.select(F.struct(F.col(group).alias("name")).alias("group"), F.lit(0).alias("all")).distinct()
    groups = number_rows(groups, "all", ["group"]).select("group", F.col("place").alias("tree"))
    # Inside a struct a null name is looked up like any other.
    grouped = lookup_join(placed.withColumn("group", F.struct(F.col(group).alias("name"))), groups, "group")
    grouped = materialize(grouped.drop("group"), "leaves")
    proofs, subroots = prove(grouped.select("tree", "place", F.col("leaf").alias("hash")))
    tops, root = prove(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.col("root").alias("hash")))
    top = root.first()
    above = tops.select(
        F.col("place").alias("tree"),
        F.col("siblings").alias("group_siblings"),
        F.lit(bytes(top["root"]) if top else None).cast("binary").alias("root"),
    )
    above = above.join(subroots.withColumnRenamed("root", "subroot"), "tree")
    proven = lookup_join(grouped.join(proofs, ["tree", "place"]), above, "tree")
    return proven.withColumnRenamed("tree", "group_place")


def folded_root(digest: Column) -> Column:
    """The root that ``digest`` gives with a row's proof in :func:`build_manifest`'s result.

    It equals ``root`` if and only if the digest is that of the row as it was.
    """
    subroot = fold(digest, F.col("place"), F.col("siblings"))
    return fold(subroot, F.col("group_place"), F.col("group_siblings"))


def proof_text() -> Column:
    """All siblings of a row's proof as hex text, from the leaf up."""
    return F.array_join(F.transform(F.concat("siblings", "group_siblings"), hex_text), "")
