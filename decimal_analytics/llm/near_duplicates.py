"""Similarity join of documents on the Jaccard index of their word n-grams.

1. Each text becomes its set of five-word shingles and a MinHash signature.  Texts
   with equal sets are one node from here on, however many copies there are.
2. The signature is cut into bands; the numbers of bands and rows follow from the
   recall wanted at the threshold.  Nodes that agree in a band share a bucket.
3. Within a bucket, signatures show which nodes may be similar.  Each node is
   compared with a few leaders only: if two nodes are similar and one of them is
   similar to a leader, the other cannot be far from that leader, so comparing
   with leaders at a lower threshold leaves no similar pair in separate groups.
   A large bucket is linked in parts of bounded size, and then the parts' leaders
   with each other at a threshold that is lowered once more.
4. In each connected group the full shingle sets of all pairs are compared, in
   blocks of bounded size.  A block reports sums and a spanning forest, never its
   pairs, so a group of thousands of near copies stays cheap to hold and move.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.llm.common import materialize, read_table
from decimal_analytics.llm.components import components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
# Hash functions at most; more allow longer bands, which bring fewer strangers together.
HASHES = 144
WORD = re.compile(r"[^\W_]+")
REMEMBERED_WORDS = 300_000
# Nodes of a bucket that are linked in one part, on average.
PART_NODES = 4096
# Nodes, and shingles, of a group that are compared in one block.
BLOCK_NODES = 1024
BLOCK_SHINGLES = 4_000_000
# Distinct shingles whose bits are held at a time.
BITS = 1 << 16


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that find a pair at the threshold with that recall."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("too few hash functions for this recall")


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    return WordHashes()


# For each text of a column, hashes of its words in their order and its length in whatever unit is wanted.
Words = Callable[[pa.Array], Iterator[tuple[np.ndarray, int]]]


def text_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Hashes of the words of each text, and their number."""
    for text in texts:
        found = WORD.findall(text.as_py().lower()) if text.is_valid else []
        yield np.fromiter(map(_word_hashes().__getitem__, found), np.uint64, len(found)), len(found)


def word_runs(codes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; fewer words are one run."""
    if not len(codes):
        return np.empty(0, np.uint64)
    n = max(1, len(codes) - width + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(width, len(codes))):
        runs = (runs ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    runs.sort()
    return runs[np.append(True, runs[1:] != runs[:-1])]


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Shingles of a text: the hashes of its runs of words."""
    return word_runs(next(text_words(pa.array([text], pa.string())))[0], width)


@lru_cache(maxsize=4)
def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 1 << 31, n, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def signature(own: np.ndarray, n: int) -> np.ndarray:
    """MinHash signature: for each of ``n`` hash functions the least value over the set."""
    short = (own >> np.uint64(32)).astype(np.uint32)
    parts = [(short[i : i + BITS] * _factors(n)).min(1) for i in range(0, len(short), BITS)]
    return np.minimum.reduce(parts)


def band_keys(signs: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each signature; ``signs`` is cut into bands and rows."""
    keys = np.zeros(signs.shape[:2], np.uint64) + np.arange(1, signs.shape[1] + 1, dtype=np.uint64)
    for i in range(signs.shape[2]):
        keys = (keys ^ signs[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def sketches(docs: DataFrame, width: int, bands: int, rows: int, words: Words = text_words) -> DataFrame:
    """doc_id, length, node (hash of the shingle set, null without words), n, marks (signature), buckets."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, least, lengths = [], [], [], []
            for codes, length in words(batch["text"]):
                own = word_runs(codes, width)
                lengths.append(length)
                sizes.append(len(own))
                nodes.append(_node(own) if len(own) else None)
                if len(own):
                    least.append(signature(own, bands * rows))
            signs = np.array(least, np.uint32).reshape(-1, bands, rows)
            # Texts without words have neither marks nor buckets.
            place = pa.array(np.cumsum(np.array(sizes) > 0) - 1, mask=np.array(sizes) == 0)
            marks = signs.astype(np.uint8).tobytes()
            marks = pa.FixedSizeBinaryArray.from_buffers(pa.binary(bands * rows), len(signs), [None, pa.py_buffer(marks)])
            buckets = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(signs).ravel()), bands)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                    "node": pa.array(nodes, pa.int64()),
                    "n": pa.array(sizes, pa.int64()),
                    "marks": marks.cast(pa.binary()).take(place),
                    "buckets": buckets.cast(pa.list_(pa.int64())).take(place),
                }
            )

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, length long, node long, n long, marks binary, buckets array<long>"
    )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _node(own: np.ndarray) -> int:
    return _signed(xxhash.xxh3_64_intdigest(own.tobytes()))


def _groups(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[dict[str, list]]:
    """Columns of each run of rows with equal keys, from rows sorted by them."""
    held: dict[str, list] = {}
    current = None
    for batch in batches:
        columns = batch.to_pydict()
        keys = list(zip(*(columns[k] for k in key), strict=True))
        start = 0
        for i in range(1, len(keys) + 1):
            if i == len(keys) or keys[i] != keys[start]:
                if keys[start] != current:
                    if held:
                        yield held
                    held, current = {c: [] for c in columns}, keys[start]
                for c, values in columns.items():
                    held[c].extend(values[start:i])
                start = i
    if held:
        yield held


def link_bucket(nodes: list[int], marks: list[bytes], threshold: float, level: int = 1) -> tuple[list[tuple[int, int]], list[int]]:
    """Edges that connect all nodes of a bucket which may be similar, and the nodes that lead others.

    At level 2 the nodes are leaders of parts.  Similar nodes of two parts can
    each differ from their leader, so leaders are linked from further apart.
    """
    signs = np.frombuffer(b"".join(marks), np.uint8).reshape(len(nodes), -1)
    noise = 4 * math.sqrt(threshold * (1 - threshold) / signs.shape[1])
    near, covered = max(1 - 2 * level * (1 - threshold) - noise, 1 / signs.shape[1]), threshold + noise
    leaders = np.zeros(len(nodes), np.int64)
    groups = np.zeros(len(nodes), np.int64)
    edges, n = [], 0
    for i in range(len(nodes)):
        alike = (signs[leaders[:n]] == signs[i]).mean(1) if n else np.empty(0)
        close = np.flatnonzero(alike >= near)
        own = np.unique(groups[close])
        edges += [(nodes[i], nodes[group]) for group in own.tolist()]
        if len(own) > 1:
            groups[:n][np.isin(groups[:n], own)] = own[0]
        if not len(close) or alike[close].max() < covered:
            leaders[n], groups[n] = i, own[0] if len(own) else i
            n += 1
    return edges, [nodes[i] for i in leaders[:n].tolist()]


def compare_sets(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links (copies of similar others) and group of each set.

    Sets of side 0 and 1 are compared across the sides only; if all have one
    side, every pair is compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1  # a shingle of one set only is in no intersection
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    width, across = int(shared.sum()), side.min() != side.max()
    common = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, width, BITS):
        here = (column >= start) & (column < start + BITS)
        bits = np.zeros((len(sets), min(BITS, width - start)), bool)
        bits[owner[here], column[here] - start] = True
        packed = np.packbits(bits, axis=1)
        packed = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
        for i in range(len(sets) - 1):
            common[i, i + 1 :] += np.bitwise_count(packed[i] & packed[i + 1 :]).sum(1, dtype=np.int32)
    links, groups = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for i in range(len(sets) - 1):
        both = common[i, i + 1 :]
        alike = both >= threshold * (sizes[i] + sizes[i + 1 :] - both) - 1e-9
        if across:
            alike &= side[i + 1 :] != side[i]
        others = i + 1 + np.flatnonzero(alike)
        if len(others):
            links[i] += copies[others].sum()
            links[others] += copies[i]
            joined = np.unique(np.append(groups[others], groups[i]))
            if len(joined) > 1:
                groups[np.isin(groups, joined)] = joined[0]
    return links, groups


def _verified(docs: DataFrame, members: DataFrame, width: int, threshold: float, words: Words) -> DataFrame:
    """Compare all pairs of each group of members on their full sets: node, root, links."""
    size = members.groupBy("component").agg(F.count("*").alias("k"), F.sum("n").alias("weight"))
    blocks = F.greatest(F.ceil(F.col("k") / BLOCK_NODES), F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int")
    placed = members.join(size.select("component", blocks.alias("blocks")), "component").select(
        "doc_id", "node", "copies", "component", "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(placed, "doc_id").dropDuplicates(["node", "doc_id", "text"])

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [word_runs(codes, width) for codes, _ in words(batch["text"])]
            own = batch.drop_columns(["doc_id", "text"]).append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
            # An id may stand for several texts; only the member's own text counts.
            yield own.filter(pa.array([_node(s) == n for s, n in zip(sets, batch["node"].to_pylist(), strict=True)], pa.bool_()))

    sets = texts.select("doc_id", "text", "node", "copies", "component", "blocks", "block").mapInArrow(
        with_sets, "node long, copies long, component long, blocks int, block int, shingles binary"
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    units = sets.select("node", "copies", "component", "block", "shingles", other).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "copies", "block", "shingles"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in _groups(batches, ["component", "i", "j"]):
            nodes = np.array(unit["node"])
            own = [np.frombuffer(s, np.uint64) for s in unit["shingles"]]
            side = (np.array(unit["block"]) != unit["i"][0]).astype(np.int8)
            if unit["i"][0] != unit["j"][0] and side.min() == side.max():
                continue  # the other block is empty
            links, groups = compare_sets(own, np.array(unit["copies"]), side, threshold)
            yield pa.RecordBatch.from_pydict({"node": nodes, "root": nodes[groups], "links": links})

    keys = ["component", "i", "j"]
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return units.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInArrow(compare, "node long, root long, links long")


def _linked(nodes: DataFrame, threshold: float) -> DataFrame:
    """Edges between the nodes of each bucket that may be similar: a, b."""
    placed = nodes.select("node", F.explode("buckets").alias("bucket"))
    crowded = placed.groupBy("bucket").agg(F.count("*").alias("k")).filter(F.col("k") > 1)
    parts = F.ceil(F.col("k") / PART_NODES).cast("int")
    shared = placed.join(crowded.select("bucket", parts.alias("parts")), "bucket")
    shared = shared.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def linked(rows: DataFrame, level: int) -> DataFrame:
        def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in _groups(batches, ["bucket", "part"]):
                edges, leaders = link_bucket(group["node"], group["marks"], threshold, level)
                # A leader of a part is a row without an edge.
                edges += [(x, None) for x in leaders if level == 1 and group["parts"][0] > 1]
                if edges:
                    a, b = (pa.array(x, pa.int64()) for x in zip(*edges, strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array([group["bucket"][0]] * len(a), pa.int64()), a, b], ["bucket", "a", "b"])

        marked = rows.join(nodes.select("node", "marks"), "node").select("bucket", "part", "parts", "node", "marks")
        dealt = marked.repartition(tasks, "bucket", "part").sortWithinPartitions("bucket", "part", "node")
        return dealt.mapInArrow(link, "bucket long, a long, b long")

    first = materialize(linked(shared, 1), "bucket-links")
    leaders = first.filter(F.col("b").isNull()).select("bucket", F.col("a").alias("node"), F.lit(0).alias("part"), F.lit(1).alias("parts"))
    return first.filter(F.col("b").isNotNull()).unionByName(linked(leaders, 2)).select("a", "b")


def similar_documents(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS, recall: float = RECALL, words: Words = text_words
) -> DataFrame:
    """Class and links of every document row: doc_id, class_id, n_links, text_id, length (as ``words`` counts it).

    Documents are linked if the Jaccard index of their shingle sets reaches the
    threshold.  ``n_links`` counts the other rows a document is linked with,
    ``class_id`` is the least doc_id it reaches over links, and ``text_id`` the
    least doc_id with the same set.  Null texts and texts without words have no
    links and are classes of their own.  Repeated rows are copies of each other.
    """
    bands, rows = choose_bands(threshold, recall)
    sketched = materialize(sketches(docs, width, bands, rows, words), "sketches")
    known = sketched.filter(F.col("node").isNotNull())
    nodes = known.groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("marks").alias("marks"), F.first("buckets").alias("buckets")
    )
    nodes = materialize(nodes, "nodes")
    edges = _linked(nodes, threshold)
    members = components(edges).join(nodes.select("node", "doc_id", "copies", "n"), "node")
    found = materialize(_verified(docs, members, width, threshold, words), "links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    per_node = (
        nodes.select("node", "copies", F.col("doc_id").alias("text_id"))
        .join(links, "node", "left")
        .join(joined, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    least = per_node.groupBy("component").agg(F.min("text_id").alias("class_id"))
    per_node = per_node.join(least, "component").select(
        "node", "text_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sketched.select("doc_id", "length", "node").join(per_node, "node", "left").select(
        "doc_id", "length", _or("class_id", F.col("doc_id")), _or("n_links", F.lit(0).cast("long")), _or("text_id", F.col("doc_id"))
    )


def _or(name: str, other: Column) -> Column:
    return F.coalesce(F.col(name), other).alias(name)


def row_hash() -> Column:
    """What tells rows apart whose ids are null or repeated: a hash of id and text."""
    return F.xxhash64("doc_id", "text")


def row_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Class of near duplicates of each row hash: row_hash, row_class."""
    classes = similar_documents(docs.select(row_hash().alias("doc_id"), "text"), threshold)
    return classes.select(F.col("doc_id").alias("row_hash"), F.col("class_id").alias("row_class")).distinct()


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each class of near duplicates (the least doc_id, null last), with all columns.

    Rows are told apart by id and text, so an id may stand for several texts or
    be null.  Of rows that agree in both, one stays.  Different documents
    without words all stay.
    """
    rows = docs.select(row_hash().alias("row_hash"), "doc_id").groupBy("row_hash", "doc_id").agg(F.count("*").alias("row_copies"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash", "row_copies")).alias("first")
    kept = rows.join(row_classes(docs, threshold), "row_hash").groupBy("row_class").agg(first)
    kept = materialize(kept.select("first.row_hash", "first.row_copies"), "kept-rows")
    found = docs.withColumn("row_hash", row_hash())
    single = found.join(kept.filter("row_copies = 1"), "row_hash", "left_semi")
    repeated = found.join(kept.filter("row_copies > 1"), "row_hash", "left_semi").dropDuplicates(["row_hash"])
    return single.unionByName(repeated).select(*docs.columns)


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_documents(read_table(spark, tables, "documents")).drop("length")
