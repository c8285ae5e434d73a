"""Merkle proofs against trees built one level at a time in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from decimal_analytics.llm.manifest import build_manifest, folded_root, row_hash


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of digests, and the siblings of each from the leaf up."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            other = i ^ 1
            for leaf in members[i]:
                paths[leaf].append(nodes[other] if other < len(nodes) else None)
        members = [sum(members[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


# Group sizes around full blocks of 16 nodes, a lone leaf and a group without a name.
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "b": 1, "é": 2, "z": 40}, {"a": 16, "b": 17, "c": 257, "d": 2, "e": 33}])
def test_proofs_equal_plain_trees(spark, sizes):
    rows = [(i * 7 % 1009, group, f"text {i % 5}") for group, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    leaves = docs.withColumn("leaf", row_hash([F.col("doc_id"), F.col("lang"), F.col("text")]))
    got = {
        (r.lang, r.doc_id): [r.subroot.hex(), r.root.hex(), [s and s.hex() for s in r.siblings + r.group_siblings], r.folded == r.root]
        for r in build_manifest(leaves, "lang", "doc_id").withColumn("folded", folded_root(F.col("leaf"))).collect()
    }

    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([leaf(row) for row in sorted(r for r in rows if r[1] == group)]) for group in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    want = {
        (group, row[0]): [subroot, root, path + top, True]
        for group, (subroot, paths), top in zip(groups, trees, above)
        for row, path in zip(sorted(r for r in rows if r[1] == group), paths)
    }
    assert got == want


def test_changed_row_fails_and_repeated_rows_stand(spark, odd_documents, no_documents):
    leaves = odd_documents.withColumn("leaf", row_hash([F.col("doc_id"), F.col("text")]))
    proven = build_manifest(leaves, "lang", "doc_id")
    changed = row_hash([F.col("doc_id"), F.concat("text", F.lit("!"))])
    rows = proven.select("doc_id", "text", (folded_root(F.col("leaf")) == F.col("root")).alias("right"),
                         (folded_root(changed) == F.col("root")).alias("wrong")).collect()
    assert len(rows) == odd_documents.count() and all(row.right for row in rows)
    assert [row.wrong for row in rows if row.text is not None] == [False] * 5
    assert build_manifest(no_documents.withColumn("leaf", row_hash([F.col("doc_id")])), "lang", "doc_id").collect() == []

