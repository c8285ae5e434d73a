"""Token counts and ids of whole texts, word by word.

Most vocabularies hold many whole words.  Once per process the operator proves
which vocabulary strings encode alone as a single token; a pre-token among them
counts one, and only the remaining pre-tokens go through the merges.  This
gives exactly what encoding the whole text gives, because the tokenizers served
this way drop white space before splitting, so that no token spans two words.
A tokenizer for which that does not hold encodes whole texts instead.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from decimal_analytics.llm.common import read_table

# Characters of the longest word remembered; with their number it bounds the memory in bytes.
LONGEST_REMEMBERED = 64
# Words remembered per process; beyond them the memory starts anew.
REMEMBERED_WORDS = 400_000
# Separators that str.split() honours and Unicode white space does not.
NOT_SPACE = "\x1c\x1d\x1e\x1f"
# Text on which a tokenizer shows whether it works word by word.
TRIAL = "The cat's  12 Hats,\n(don't) s\u00eet.\t\u00c9T\u00c9!!"


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Token ids of folded words, as little-endian 32-bit integers, worked out when first met.

    The keys are words of Latin-1 characters in lower case.  Other words, and
    those that hold a special token's string, are encoded by the library.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = self._whole_tokens()
        super().__init__(self.whole)
        self.pattern = self._split_pattern()
        self.by_word = self.pattern is not None and self._folds_latin()
        if self.by_word:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.spelled = {i: "".join(piece for piece, _ in split(chr(i))) for i in range(256)}
            self.by_word = self.encode(TRIAL) == self.encode_text(TRIAL)

    def _split_pattern(self) -> regex.Pattern | None:
        """The pattern by which the tokenizer cuts normalized text into pre-tokens."""
        before = json.loads(self.tokenizer.to_str())["pre_tokenizer"] or {}
        for step in before.get("pretokenizers", [before]):
            if step.get("type") == "Split" and step.get("invert") and "Regex" in step["pattern"]:
                return regex.compile(step["pattern"]["Regex"])
        return None

    def _folds_latin(self) -> bool:
        """Whether normalizing a Latin-1 character only turns it to lower case."""
        normalizer = self.tokenizer.normalizer
        latin = [c for c in map(chr, range(256)) if not c.isspace()]
        return normalizer is not None and all(normalizer.normalize_str(c) == c.lower() for c in latin)

    def _whole_tokens(self) -> dict[str, bytes]:
        """Vocabulary words that the merges leave as one token when they stand alone."""
        model, found = self.tokenizer.model, {}
        suffix = getattr(model, "end_of_word_suffix", None) or ""
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            word = token[: len(token) - len(suffix)]
            if token.endswith(suffix) and word.isascii() and word.isalpha() and word.islower():
                ids = model.tokenize(word)
                if len(ids) == 1:
                    found[word] = ids[0].id.to_bytes(4, "little")
        return found

    def encode_text(self, text: str) -> bytes:
        """The library's encoding of the text, without added tokens."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self.update(self.whole)
        if word.isalpha():
            ids = self._merge(word)
        elif (rest := word[:-1]).isalpha() and word[-1] in ",.":
            ids = self[rest] + self[word[-1]]
        else:
            pieces = self.pattern.findall(word)
            ids = self._merge(word) if pieces == [word] else b"".join(map(self.__getitem__, pieces))
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _merge(self, piece: str) -> bytes:
        """Ids of one pre-token by the library's merges."""
        spelled = piece if piece.isascii() else piece.translate(self.spelled)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text; none for a null or empty one."""
        if not text:
            return b""
        if not self.by_word or any(c in text for c in NOT_SPACE):
            return self.encode_text(text)
        if is_latin(text) and not any(special in text for special in self.special):
            return b"".join(map(self.__getitem__, text.lower().split()))
        return b"".join(map(self._any_word, text.split()))

    def _any_word(self, word: str) -> bytes:
        if is_latin(word) and not any(special in word for special in self.special):
            return self[word.lower()]
        return self.encode_text(word)


def is_latin(text: str) -> bool:
    """Whether every character of the text is one of Latin-1."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; its memory of words serves all tasks."""
    return WordEncoder(path)


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of each whole text (null counts as empty), without added tokens."""
    path = tokenizer or default_tokenizer()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoder = word_encoder(path)
        return pa.array([len(encoder.encode(t.as_py())) // 4 for t in texts], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, limit: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """UTF-8 bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    One row per input row, repeated and null ids included.  Null and empty
    texts have no bytes and no tokens.  Columns beyond doc_id and text are
    ignored.  Returns doc_id, n_bytes, n_tokens, over_limit.
    """
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents against a window of 2,048 tokens."""
    return count_tokens(read_table(spark, tables, "documents"))

