"""Byte-pair encoding against the tokenizers library itself."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from decimal_analytics.llm.bpe import SHORT_WORD, Codec, encode_and_decode

# Made-up texts: added tokens, characters that change in length, controls, marks without a letter, long runs.
TEXTS = [
    "Hello, World 12", "a<|endoftext|>b <|ENDOFTEXT|>", "É ΑΣ ΑΣΑ İ İİ. 𝔘 日本語", "q\x85r \x1c s\x1dt", "don't I'LL 's it's'své",
    "\xa0 a\x00b", "ﷺ ß ﬁ", "", "e ́x  é", "a" * 700 + "b" * 300, "x" * 40 + " " + "y" * 41,
]


def made_up_texts():
    chance = random.Random(1)
    few = [("".join(chance.choices("aAbé́'stre ll.<|>\t\n\x1f12ßΣİ日　", k=chance.randint(0, 40)))) for _ in range(800)]
    return TEXTS + few + ["".join(chance.choices("theanofing", k=n)) for n in (SHORT_WORD - 1, SHORT_WORD, SHORT_WORD + 1, 5000)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_equals_the_library(name):
    codec = Codec(os.path.join(os.environ["TOKENIZER_DIR"], name))
    for text in made_up_texts() * 2:  # the second time from memory
        want = codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == want, text
        assert codec.decode(want) == codec.tokenizer.decode(want, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_columns_of_texts_equal_the_library(name, monkeypatch):
    monkeypatch.setattr("decimal_analytics.llm.bpe.TOGETHER", 5000)
    codec = Codec(os.path.join(os.environ["TOKENIZER_DIR"], name))
    # Made-up words: signs that fold to Latin letters, marks around a word, the longest word merged side by side.
    texts = [None, *made_up_texts(), "İa \u212aa \u212b ÿŸ ªb a=\u0338", "(a) a'... b&&& .c. 1, é,é", "é" * 16 + " " + "é" * 17, "a b  ", None]
    for some in (texts, texts[1:9], [None], []):
        ids, sizes = codec.encode_column(pa.array(some, pa.string()))
        want = [codec.tokenizer.encode(text or "", add_special_tokens=False).ids for text in some]
        assert sizes.tolist() == [len(own) for own in want]
        assert ids.tolist() == [i for own in want for i in own]


def test_words_of_a_column_are_merged_side_by_side(monkeypatch):
    codec = Codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(codec, "merge", lambda word: pytest.fail(f"{word} was merged by itself"))
    assert codec.encode_column(pa.array(["Thendonst erbleon été"]))[1].tolist() == [
        len(codec.tokenizer.encode("Thendonst erbleon été").ids)
    ]


def test_full_memory_changes_nothing(monkeypatch):
    monkeypatch.setattr("decimal_analytics.llm.bpe.REMEMBERED_WORDS", 3)
    codec = Codec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "one two, three. four five one two three Six. " * 3
    assert np.frombuffer(codec.encode(text), np.int32).tolist() == codec.tokenizer.encode(text, add_special_tokens=False).ids


def test_odd_documents(odd_documents, no_documents):
    rows = encode_and_decode(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    by_id = {row.doc_id: row for row in rows}
    assert by_id[1].ids == by_id[2].ids == [] and by_id[1].decoded == by_id[2].decoded == ""
    assert by_id[4].decoded == "plain</w> words</w> of</w> one</w> short</w> text</w>"
    assert encode_and_decode(no_documents).collect() == []


def test_very_long_text(spark):
    text = "many words, " * 100_000 + "z" * 100_000
    row = encode_and_decode(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row.ids) > 300_000 and row.decoded.startswith("many</w> words</w> ,</w>")
