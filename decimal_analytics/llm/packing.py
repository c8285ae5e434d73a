"""Packing of documents into training windows of a fixed number of tokens.

Best fit, largest pieces first: a piece goes to the bin with the least room that
still holds it.  A bin takes at most one document of a source and one of a
cluster of duplicates, so that no window shows a model the same site or the same
text twice.  Bins stand in order of their room and carry bitmaps of the sources
and clusters in them; the search goes on to the next larger room until a
compatible bin is found, and opens a new bin if there is none.

Pieces are dealt evenly over tasks and packed in blocks of bounded size, so no
source, cluster or group of copies has to meet in one place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decimal_analytics.llm.bpe import codec
from decimal_analytics.llm.common import read_table
from decimal_analytics.llm.near_duplicates import row_hash, similar_documents
from decimal_analytics.llm.tokens import default_tokenizer, token_count

CAPACITY = 2048
# Pieces that are packed together; only the bins left open at a block's end are less full.
BLOCK_PIECES = 4096
PACKED = "doc_id long, piece int, start long, n_tokens int, bin_id long, bin_offset int"


def _bits(values: Sequence) -> list[int]:
    """A bitmap with one bit for each value that repeats; nulls and single values conflict with none."""
    repeated = [v for v, n in Counter(values).items() if n > 1 and v is not None]
    bit = {v: 1 << i for i, v in enumerate(repeated)}
    return [bit.get(v, 0) for v in values]


def best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int = CAPACITY
) -> list[tuple[int, int]]:
    """Bin and offset of each piece, for pieces of 1 to ``capacity`` tokens, in the order given."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    occupied = 0  # bit r is set while a bin with room r exists
    bins: list[list[int]] = []  # room, sources, clusters
    placed = []
    for size, source, cluster in zip(sizes, _bits(sources), _bits(clusters), strict=True):
        found = None
        larger = occupied >> size << size
        while larger and found is None:
            room = (larger & -larger).bit_length() - 1
            found = next((b for b in rooms[room] if not (bins[b][1] & source or bins[b][2] & cluster)), None)
            larger &= larger - 1
        if found is None:
            found, room = len(bins), capacity
            bins.append([capacity, 0, 0])
        else:
            rooms[room].remove(found)
            if not rooms[room]:
                occupied ^= 1 << room
        left = room - size
        bins[found] = [left, bins[found][1] | source, bins[found][2] | cluster]
        if left:
            rooms[left].append(found)
            occupied |= 1 << left
        placed.append((found, capacity - room))
    return placed


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in blocks of ``BLOCK_PIECES``, across batch bounds."""
    held, n = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, BLOCK_PIECES - n)
            held.append(part)
            n += part.num_rows
            batch = batch.slice(part.num_rows)
            if n == BLOCK_PIECES:
                yield pa.Table.from_batches(held)
                held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def pack(docs: DataFrame, tokens: Column, source: Column, cluster: Column, capacity: int = CAPACITY) -> DataFrame:
    """Place every document in windows of ``capacity`` tokens.

    A document longer than a window is cut into full windows and a rest.
    Returns one row per piece: doc_id, piece (from 0), start (tokens before it
    in the document), n_tokens, bin_id, bin_offset (tokens before it in the
    window).  Documents without tokens give one row with null bin_id.  Null
    sources and clusters conflict with nothing, and repeated rows are packed as
    separate documents.
    """

    def pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        for block in _blocks(batches):
            sizes = block["n_tokens"].to_numpy()
            order = np.argsort(-sizes, kind="stable")
            order = order[: np.count_nonzero(sizes)]
            column = {c: block[c].take(order).to_pylist() for c in ("source", "cluster")}
            placed = best_fit(sizes[order].tolist(), column["source"], column["cluster"], capacity)
            bins: list = [None] * len(sizes)
            offsets: list = [None] * len(sizes)
            for i, (number, offset) in zip(order.tolist(), placed, strict=True):
                bins[i], offsets[i] = first + number, offset
            first += 1 + max((number for number, _ in placed), default=-1)
            own = block.select(["doc_id", "piece", "start", "n_tokens"])
            own = own.append_column("bin_id", pa.array(bins, pa.int64()))
            yield from own.append_column("bin_offset", pa.array(offsets, pa.int32())).combine_chunks().to_batches()

    sized = docs.select("doc_id", tokens.alias("total"), source.alias("source"), cluster.alias("cluster"))
    last = F.greatest(F.ceil(F.col("total") / capacity) - 1, F.lit(0)).cast("int")
    pieces = sized.select("*", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    start = F.col("piece").cast("long") * capacity
    pieces = pieces.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "piece",
        start.alias("start"),
        F.least(F.col("total") - start, F.lit(capacity)).cast("int").alias("n_tokens"),
        F.when(F.col("source").isNotNull(), F.xxhash64("source")).alias("source"),
        "cluster",
    )
    # Dealt round robin, which no hot key can skew; sorted, so that a repeated task packs alike.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.repartition(tasks).sortWithinPartitions("doc_id", "piece", "cluster", "n_tokens")
    return dealt.mapInArrow(pack_task, PACKED)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in windows of 2,048 tokens; near copies of a text form a cluster."""
    return pack_apart(read_table(spark, tables, "documents"))


@lru_cache(maxsize=2)
def _token_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token id a random code, whether it holds a letter or digit, and whether it ends a word."""
    tokenizer = codec(path).tokenizer
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    spelled = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    codes = np.random.default_rng(11).integers(1, 1 << 63, len(spelled), dtype=np.uint64)
    worded = [any(map(str.isalnum, token.removesuffix(suffix))) for token in spelled]
    return codes, np.array(worded), np.array([token.endswith(suffix) for token in spelled])


def token_words(texts: pa.Array, path: str) -> Iterator[tuple[np.ndarray, int]]:
    """Hashes of the words that each text's token ids spell, and the number of ids: both from one encoding."""
    codes, worded, last = _token_table(path)
    for ids, sizes in codec(path).encode_parts(texts):
        kept = worded[ids]
        own, text = ids[kept], np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[kept]
        # A word starts a text or follows a token that ends one.
        starts = np.flatnonzero(np.append(True, last[own[:-1]] | (text[1:] != text[:-1]))) if len(own) else own
        words = np.add.reduceat(codes[own], starts) if len(own) else np.empty(0, np.uint64)
        ends = np.cumsum(np.bincount(text[starts], minlength=len(sizes)))
        yield from zip(np.split(words, ends[:-1]), sizes.tolist())


def pack_apart(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents packed by their token counts, sources and classes of near duplicates.

    Each text is encoded once; its ids give its length and the words by which near
    copies are found.
    """
    words = partial(token_words, path=tokenizer or default_tokenizer())
    classes = similar_documents(docs.select(row_hash().alias("doc_id"), "text"), words=words)
    # Rows equal in id and text have one length and class.
    classes = classes.groupBy(F.col("doc_id").alias("row_hash")).agg(F.max("length").alias("tokens"), F.max("class_id").alias("row_class"))
    classed = docs.select(row_hash().alias("row_hash"), "doc_id", "source").join(classes, "row_hash")
    return pack(classed, F.col("tokens"), F.col("source"), F.col("row_class"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Documents packed by their token counts, sources, and texts equal up to case and white space.

    This is enough where near copies have been removed before.
    """
    plain = F.regexp_replace(F.lower(F.trim("text")), r"\s+", " ")
    return pack(docs, token_count(F.col("text")), F.col("source"), F.xxhash64(plain))
