"""Language identification with bit-sliced Bloom filters of character n-grams.

One filter per language would need a lookup per language.  Here the filters lie
side by side: each slot holds a bitmask of the languages whose filter has that
bit set, so the conjunction of an n-gram's slots gives all languages that
contain it at once.  A text's n-grams are counted per language, the counts are
corrected for the filters' false positives, and the highest one decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decimal_analytics.llm.common import read_table

GRAM = 4
SLOTS = 1 << 21
# Odd multipliers, one per hash function.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
# Documents per language that the filters learn from, chosen by a hash of their id.
SAMPLE_DOCUMENTS = 600
# Parts of a language that are drawn from side by side before the last choice.
SAMPLE_PARTS = 64
# A language contains an n-gram if its share there is at least this part of the largest share.
CONTAINED = 0.2
MIN_COUNT = 3
# Characters handled at a time.
CHUNK = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams and their places; other characters than letters count as one kind."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    n = len(codes) - GRAM + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM):
        grams = grams << np.uint64(16) ^ codes[i : i + n]
    places = np.flatnonzero((codes[1 : n + 1] != 0) & (codes[2 : n + 2] != 0))
    return grams[places], places


def _slots(grams: np.ndarray, factor: int) -> np.ndarray:
    return (grams * np.uint64(factor) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Languages and, per slot, the bitmask of those whose filter has the slot set.

    ``masks`` has a row for each word of the bitmask, as many as the languages need.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive: np.ndarray

    @classmethod
    def learn(cls, texts: Iterable[tuple[str, str]]) -> LanguageFilters:
        """From (language, text) pairs."""
        by_language: dict[str, list[str]] = {}
        for language, text in texts:
            by_language.setdefault(language, []).append(text)
        languages = sorted(by_language)
        kind = np.dtype(np.uint8 if len(languages) <= 8 else np.uint64)
        masks = np.zeros((max(1, -(-len(languages) // (8 * kind.itemsize))), SLOTS), kind)
        counted = [np.unique(_grams(f" {'  '.join(by_language[x])} ")[0], return_counts=True) for x in languages]
        every = np.unique(np.concatenate([g for g, _ in counted])) if counted else np.empty(0, np.uint64)
        top = np.zeros(len(every))
        shares = [np.where(counts >= MIN_COUNT, counts / max(1, counts.sum()), 0) for _, counts in counted]
        places = [np.searchsorted(every, grams) for grams, _ in counted]
        for place, share in zip(places, shares, strict=True):
            top[place] = np.maximum(top[place], share)
        false_positive = np.zeros(len(languages))
        for i, (place, share) in enumerate(zip(places, shares, strict=True)):
            own = every[place[(share > 0) & (share >= CONTAINED * top[place])]]
            filled = np.zeros(SLOTS, bool)
            for factor in HASHES:
                filled[_slots(own, factor)] = True
            word, bit = divmod(i, 8 * kind.itemsize)
            masks[word] |= filled.astype(kind) << kind.type(bit)
            false_positive[i] = filled.mean() ** len(HASHES)
        return cls(languages, masks, false_positive)

    def counts(self, text: str, bounds: np.ndarray) -> np.ndarray:
        """n-grams per language (and, last, in all) of the texts that start at ``bounds``."""
        grams, places = _grams(text)
        slots = [_slots(grams, factor) for factor in HASHES]
        edges = np.searchsorted(places, np.append(bounds, len(text)))
        running = []
        for word, mask in enumerate(self.masks):
            found = mask[slots[0]]
            for slot in slots[1:]:
                found &= mask[slot]
            bits = 8 * mask.itemsize
            for bit in range(min(bits, len(self.languages) - word * bits)):
                held = found >> found.dtype.type(bit) & found.dtype.type(1)
                running.append(np.concatenate(([0], np.cumsum(held, dtype=np.int64))))
        return np.array([np.diff(r[edges]) for r in running] + [np.diff(edges)]).T

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text: the share of n-grams that its language explains."""
        totals = np.zeros((len(texts), len(self.languages) + 1), np.int64)
        held, bounds, owners, size = [], [], [], 0

        def flush() -> None:
            if held:
                np.add.at(totals, owners, self.counts("".join(held), np.array(bounds)))

        for i, text in enumerate(texts):
            for at in range(0, len(text or ""), CHUNK):
                part = f"  {text[max(0, at - GRAM + 1) : at + CHUNK].lower()}  "
                held.append(part)
                bounds.append(size)
                owners.append(i)
                size += len(part)
                if size >= CHUNK:
                    flush()
                    held, bounds, owners, size = [], [], [], 0
        flush()
        result = []
        for text, row in zip(texts, totals, strict=True):
            if not self.languages or not text or not any(map(str.isalpha, text)):
                result.append((UNKNOWN, 0.0))
                continue
            corrected = (row[:-1] - row[-1] * self.false_positive) / (1 - self.false_positive)
            best = int(np.argmax(corrected))
            result.append((self.languages[best], float(np.clip(corrected[best] / max(1, row[-1]), 0, 1))))
        return result


def learn_languages(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Filters from at most ``per_language`` documents of each language that ``docs`` names."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = known.select("doc_id", "lang", F.xxhash64("doc_id").alias("draw"))
    # First within parts of a language, so the last choice sees a bounded number of rows.
    for part in ("lang", F.pmod("draw", F.lit(SAMPLE_PARTS))), ("lang",):
        order = Window.partitionBy(*part).orderBy("draw", "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).drop("n")
    chosen = chosen.select("doc_id").distinct()
    sample = known.join(F.broadcast(chosen), "doc_id", "left_semi")  # at most per_language ids of each language
    return LanguageFilters.learn((r["lang"], r["text"]) for r in sample.select("lang", "text").toLocalIterator())


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Every document row with the language of its whole text: doc_id, lang_pred, score.

    A text that is null or has no letter gives ``und`` and 0.  Ties go to the
    language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)  # grows with the number of languages only

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.predict(batch["text"].to_pylist())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array([x for x, _ in found], pa.string()),
                    "score": pa.array([x for _, x in found], pa.float64()),
                }
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    filters = learn_languages(docs.filter(~held_out))
    return predict_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
