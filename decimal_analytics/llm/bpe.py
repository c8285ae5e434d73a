"""Byte-pair encoding and decoding of whole texts, merge by merge.

A word is held as one array of its parts and one of the ranks of the boundaries
between them, at which neighbours merge.  The lowest rank is looked up, its boundary
deleted and the two ranks beside it refreshed, until no neighbours merge.  Such arrays are
quickest for short words; long runs without a break keep their ranks in a heap
instead, which gives the same parts.  A worker remembers short words, so that the
merges run once for most of them.  In columns of texts, each different word is looked at
once, and the words of Latin letters are merged side by side.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from decimal_analytics.llm.common import read_table
from decimal_analytics.llm.merges import LONGEST, MOST_IDS, WordMerges, pick
from decimal_analytics.llm.tokens import default_tokenizer

# Words of at most this many parts are merged in arrays, longer ones with a heap.
SHORT_WORD = 256
# Characters of the longest word remembered, and words remembered in each of two generations.
REMEMBERED_LENGTH = 40
REMEMBERED_WORDS = 250_000
# White space to str.split() that tokenizers take for ordinary characters.
CONTROLS = "\x1c\x1d\x1e\x1f"
SPACES = re.compile(f"[^\\S{CONTROLS}]+")
# Text on which a tokenizer shows whether white space parts all its words.
TRIAL = "The cat's  12 Hats,\n(don't) sît.\tÉTÉ!!"
NEVER = 1 << 60
# Marks that may follow a word; an apostrophe is none, as it can begin an ending such as 's.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
LATIN_WORD = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+$"
LATIN = "".join(c for c in map(chr, range(256)) if re.match(LATIN_WORD, c))
# Bytes of the texts that are encoded together.
TOGETHER = 4_000_000


def _joined(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids one after the other, and their number in each item."""
    return np.frombuffer(b"".join(found), np.int32), np.array([len(ids) // 4 for ids in found], np.int64)


def _written(texts: pa.StringArray) -> bytes:
    """The bytes of all texts, without anything between them."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return b""
    ends = np.frombuffer(offsets, np.int32)[[texts.offset, texts.offset + len(texts)]].tolist()
    return data[ends[0] : ends[1]].to_pybytes()


class Codec:
    """Encodes and decodes texts with the merges of a byte-level BPE tokenizer file.

    The tokenizers library normalizes a text and cuts it into words; the merges are done here.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        model = json.loads(self.tokenizer.to_str())["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError(f"{path} holds no plain BPE model")
        self.vocabulary = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        # The rank of each pair of ids that merges, and by rank the id it becomes.
        self.ranks, self.merged = {}, []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[self.vocabulary[left] << 32 | self.vocabulary[right]] = rank
            self.merged.append(self.vocabulary[left + right])
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: i for i, token in added.items()}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.spelled = [""] * (1 + max([*self.vocabulary.values(), *added]))
        for token, i in (self.vocabulary | self.added).items():
            self.spelled[i] = token
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.by_word = self.words(TRIAL) == [word for part in TRIAL.split() for word in self.words(part)]
        # How the library spells Latin letters, which it neither parts nor joins; others go through the library.
        letters = [c for c in map(chr, range(256)) if c.isalpha()]
        self.letters = {ord(c): "".join(self.words(c)) for c in letters}
        self.plain = self.by_word and self.words("".join(letters)) == ["".join(self.letters.values())]
        self.side_by_side = self._word_merges()

    def words(self, text: str) -> list[str]:
        """The words into which the library cuts a text, spelled as in the vocabulary."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        if not self.tokenizer.pre_tokenizer:
            return [text]
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _word_merges(self) -> WordMerges | None:
        """Merges for many words in lower case at once, if the library folds case and parts marks from words."""
        lower = all(spelled == self.letters.get(ord(chr(c).lower())) for c, spelled in self.letters.items())
        if not (self.plain and lower and self.words("a" + MARKS) == ["a", MARKS] and len(self.spelled) <= MOST_IDS):
            return None
        inner, last = np.zeros((2, 256), np.int64)
        for c, spelled in self.letters.items():
            for byte, letter in zip(chr(c).lower().encode(), spelled, strict=True):
                inner[byte], last[byte] = self.vocabulary[letter], self.vocabulary[letter + self.suffix]
        return WordMerges(self.ranks, self.merged, inner, last)

    def merge(self, word: str) -> list[int]:
        """Ids of the parts that remain of a word, spelled as in the vocabulary, after all merges."""
        parts = [*map(self.vocabulary.__getitem__, word[:-1]), self.vocabulary[word[-1] + self.suffix]]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank = self.ranks.get
        ranks = [rank(left << 32 | right, NEVER) for left, right in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            parts[i] = part = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << 32 | part, NEVER)
            if i < len(ranks):
                ranks[i] = rank(part << 32 | parts[i + 1], NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges with the ranks in a heap and the parts in a linked list."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and (rank := self.ranks.get(parts[i] << 32 | parts[j])) is not None:
                heappush(heap, (rank, i, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            rank, i, left, right = heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != left or parts[j] != right:
                continue  # one of the two has merged since
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [part for part in parts if part >= 0]

    def _ids(self, text: str) -> bytes:
        """Ids of a stretch of text without white space, by way of the memory of words."""
        known = self.older.get(text)
        if known is None:
            if self._latin(text):
                known = array("i", self.merge(text.translate(self.letters))).tobytes()
            elif text[-1] in ",." and self._latin(rest := text[:-1]):
                known = (self.recent.get(rest) or self._ids(rest)) + self._word_ids(text[-1])
            else:
                known = b"".join(map(self._word_ids, self.words(text)))
        self._remember(text, known)
        return known

    def _latin(self, text: str) -> bool:
        return self.plain and text.isalpha() and (text.isascii() or max(text) < "\u0100")

    def _word_ids(self, word: str) -> bytes:
        """Ids of a word that is spelled as in the vocabulary."""
        key = "\n" + word  # no stretch of text without white space looks like this
        known = self.recent.get(key) or self.older.get(key)
        if known is None:
            known = array("i", self.merge(word)).tobytes()
            self._remember(key, known)
        return known

    def _remember(self, key: str, ids: bytes) -> None:
        if len(key) <= REMEMBERED_LENGTH:
            if len(self.recent) >= REMEMBERED_WORDS:
                self.older, self.recent = self.recent, {}
            self.recent[key] = ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as 32-bit integers; strings of added tokens become their ids."""
        if not text:
            return b""
        found, start = [], 0
        for match in self.added_pattern.finditer(text) if any(token in text for token in self.added) else ():
            found += self._encode_plain(text[start : match.start()])
            found.append(array("i", [self.added[match.group()]]).tobytes())
            start = match.end()
        found += self._encode_plain(text[start:] if start else text)
        return b"".join(found)

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many texts one after the other, and their number for each text."""
        return tuple(map(np.concatenate, zip(*self.encode_parts(texts), strict=True)))

    def encode_parts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The same for one part of the texts after another, each of about ``TOGETHER`` bytes."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(sizes // TOGETHER)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            part = texts[start:end].cast(pa.string())
            if self.side_by_side is None:
                yield _joined([self.encode(text) for text in part.to_pylist()])
            else:
                yield self._encode_together(part)

    def _encode_together(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts and their numbers, by way of the different words in them."""
        texts = pc.fill_null(texts, "")
        # Texts with added tokens or such controls are encoded one by one, as if each were a word.
        apart = np.zeros(len(texts), bool)
        written = _written(texts)
        for mark in (*CONTROLS, *self.added):
            if mark.encode() in written:
                apart |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        parts = pc.utf8_split_whitespace(pc.if_else(pa.array(apart), "", texts))
        per_text = np.diff(parts.offsets.to_numpy())
        words = parts.flatten().dictionary_encode()
        place, words = words.indices.to_numpy(), words.dictionary
        # A word is a stem of Latin letters with marks after it, or it is left to the memory of words.
        stems = pc.utf8_rtrim(words, MARKS)
        plain = pc.and_(pc.match_substring_regex(stems, LATIN_WORD), pc.less_equal(pc.binary_length(stems), LONGEST))
        latin = plain.to_numpy(zero_copy_only=False)
        stems = pc.utf8_lower(stems.filter(plain)).dictionary_encode()
        marks = pc.utf8_ltrim(words.filter(plain), LATIN).dictionary_encode()
        ids, sizes = self.side_by_side(stems.dictionary)
        others = marks.dictionary.to_pylist() + words.filter(pc.invert(plain)).to_pylist()
        rest = [self.recent.get(word) or self._ids(word) if word else b"" for word in others]
        rest_ids, rest_sizes = _joined([*rest, b""])
        ids, sizes = np.append(ids, rest_ids), np.append(sizes, rest_sizes)
        # The two pieces of every word; the second one is often empty.
        pieces = np.full((len(words), 2), len(sizes) - 1)
        pieces[latin, 0] = stems.indices.to_numpy()
        pieces[latin, 1] = len(stems.dictionary) + marks.indices.to_numpy()
        pieces[~latin, 0] = len(stems.dictionary) + len(marks.dictionary) + np.arange(len(words) - latin.sum())
        ids, sizes = pick(ids, sizes, pieces.ravel()), sizes[pieces].sum(1)
        starts = np.cumsum(per_text) - per_text
        if apart.any():
            whole_ids, whole_sizes = _joined([self.encode(text) for text in texts.filter(pa.array(apart)).to_pylist()])
            place = place.copy()
            place[starts[apart]] = len(sizes) + np.arange(apart.sum())
            ids, sizes = np.append(ids, whole_ids), np.append(sizes, whole_sizes)
        return pick(ids, sizes, place), np.add.reduceat(sizes[place], starts) if len(texts) else starts

    def _encode_plain(self, text: str) -> list[bytes]:
        if not self.by_word:
            return [self._word_ids(word) for word in self.words(text)]
        parts = SPACES.split(text) if any(c in text for c in CONTROLS) else text.split()
        recent = self.recent.get
        return [recent(part) or self._ids(part) for part in parts if part]

    def decode(self, ids: list[int]) -> str:
        """The text that the library gives back for these ids, special tokens included."""
        tokens = map(self.spelled.__getitem__, ids)
        return self.tokenizer.decoder.decode(list(tokens)) if self.tokenizer.decoder else " ".join(tokens)


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The process's codec for a tokenizer file; its memory of words serves all tasks."""
    return Codec(path)


def encoded(text: Column, tokenizer: str | None = None) -> Column:
    """Token ids of each whole text as an array; an empty one for a null or empty text."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = codec(path).encode_column(texts)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(ids))

    return encode(text)


def decoded(ids: Column, tokenizer: str | None = None) -> Column:
    """The text of each array of token ids; null for null."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("string")
    def decode(arrays: pa.Array) -> pa.Array:
        ids, ends = arrays.values.to_numpy(), arrays.offsets.to_numpy()
        texts = [codec(path).decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
        return pa.array(texts, pa.string(), mask=arrays.is_null().to_numpy(zero_copy_only=False))

    return decode(ids)


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text that decoding them gives.

    One row per input row, repeated and null ids included.  Null and empty texts
    have no ids and decode to an empty text.  Columns beyond doc_id and text are
    ignored.  Returns doc_id, ids, decoded.
    """
    ids = docs.select("doc_id", encoded(F.col("text"), tokenizer).alias("ids"))
    return ids.select("doc_id", "ids", decoded(F.col("ids"), tokenizer).alias("decoded"))


def document_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    return encode_and_decode(read_table(spark, tables, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
