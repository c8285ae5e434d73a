"""Nearest vectors by a permutation index.

A vector is represented by the order in which it sees a set of pivot vectors.
Vectors that are close see the pivots in nearly the same order.  The index keeps
an inverted file per pivot with the rank that each vector gives it; a query
reads the files and adds up how far the ranks differ from its own (the footrule
distance).  The vectors with the smallest sums, and all that are far below chance, are
ranked again by the exact inner product.

The index lies in blocks of bounded size, and queries go to every block in
groups of bounded size, so each task holds one block and one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decimal_analytics.llm.common import materialize, read_table

PIVOTS = 128
BLOCK_VECTORS = 8192
GROUP_QUERIES = 512
# Vectors of a block that are ranked exactly for each query, at least.
RERANKED = 640
# So are all that see the pivots this much more alike than chance would have it (as a share
# of the footrule distance of two random orders): within a large group of near copies
# the distances say little about who is nearest.
ALIKE = 0.5


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    infinite = float("inf")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Inverted files: for each pivot (row), the rank that each vector (column) gives it."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None, :], 1)
    return np.ascontiguousarray(ranks.T)


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int, reranked: int = RERANKED
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and the ids and scores of its ``k`` nearest of the block."""
    files, asked = pivot_ranks(vectors, pivots), pivot_ranks(queries, pivots)
    alike = ALIKE * (len(pivots) ** 2 - 1) / 3
    for i, own in enumerate(query_ids.tolist()):
        found = np.arange(len(ids))
        if len(ids) > reranked:
            footrule = np.abs(files - asked[:, i : i + 1]).sum(0, dtype=np.int32)
            cut = np.partition(footrule, reranked - 1)[reranked - 1]
            found = np.flatnonzero(footrule <= max(cut, alike))
        found = found[ids[found] != own]
        scores = (vectors[found] * queries[i]).sum(1)
        best = np.lexsort((ids[found], -scores))[:k]
        yield own, ids[found[best]], scores[best]


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows in groups of at most about ``size``: number, ids and vectors as arrays."""
    groups = max(1, -(-rows.count() // size))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    return (
        rows.groupBy(number.alias(name))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select(name, F.col("rows.vec_id").alias(f"{name}_ids"), F.flatten("rows.vector").alias(f"{name}_vectors"))
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` by inner product.

    Both have vec_id and embedding; other columns are ignored.  A query never
    finds its own id.  Vectors that are null, zero or hold null or non-finite
    components take no part, nor do those whose length differs from the
    pivots'.  Returns query_id, rank (from 1), vec_id, score; equal scores are
    ranked by vec_id.  Of equal vectors only the first ``k`` + 1 ids can be
    among the nearest, so only they are indexed.
    """
    spark = vectors.sparkSession
    clean = vectors.filter(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    first = Window.partitionBy("vector").orderBy("vec_id")
    clean = clean.withColumn("copy", F.row_number().over(first)).filter(F.col("copy") <= k + 1)
    clean = materialize(clean, "vectors")
    chosen = clean.filter(F.col("copy") == 1).orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    width = len(chosen[0]["vector"]) if chosen else 0
    pivots = np.array([r["vector"] for r in chosen if len(r["vector"]) == width])
    fitting = F.size("vector") == width
    asked = queries.filter(usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    blocks = materialize(_packed(clean.filter(fitting), BLOCK_VECTORS, "block"), "vector-blocks")
    groups = _packed(asked.filter(fitting), GROUP_QUERIES, "asked")
    last = blocks.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]
    sent = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = sent.join(blocks, "block").repartition(tasks, "block", "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, flat, query_ids, query_flat = (
                    batch[c][row].values.to_numpy(zero_copy_only=False)
                    for c in ("block_ids", "block_vectors", "asked_ids", "asked_vectors")
                )
                matrix, query_matrix = flat.reshape(-1, width), query_flat.reshape(-1, width)
                for own, found, scores in search_block(query_matrix, query_ids, matrix, ids, pivots, k):
                    yield pa.RecordBatch.from_pydict(
                        {"query_id": np.full(len(found), own, np.int64), "vec_id": found, "score": scores}
                    )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest of all vectors to every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
