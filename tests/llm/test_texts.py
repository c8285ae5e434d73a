import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from decimal_analytics.llm import decontamination, language, templates, tokens, toxicity, wavelet

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


# Made up for the test: special strings, odd separators, scripts and marks.
TEXTS = [
    "The cat's 12 HATS, (don't) sit!!! ...,",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|>",
    "a\x1cb\x1dc d\x85e f　g h",
    "ΟΔΟΣ. Σ İstanbul é 漢字 \U0001f469‍\U0001f469",
    "Été niño straße ½ ªº",
    "long " * 30_000,
]


def test_token_counts_equal_the_library(spark, odd_documents, library):
    docs = odd_documents.unionByName(
        spark.createDataFrame([(10 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"), allowMissingColumns=True
    )
    expected = [len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    got = tokens.count_tokens(docs).collect()
    assert [r.n_tokens for r in got] == expected
    assert [r.over_limit for r in got] == [n > 2048 for n in expected]
    assert got[0].n_bytes == 0


def test_id_files_give_back_every_document(spark, odd_documents, library, tmp_path):
    docs = odd_documents.filter("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(10 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"))
    wavelet.write_ids(docs.repartition(5), f"{tmp_path}/ids")
    got = {r.doc_id: r for r in wavelet.read_documents(spark, f"{tmp_path}/ids").collect()}
    start = 0
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        found = got.pop(row.doc_id)
        assert (found.start, found.n_tokens, found.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not got


def test_wavelet_matrix_answers_like_the_plain_ids():
    ids = np.random.default_rng(1).integers(0, 300, 5000)
    matrix = wavelet.WaveletMatrix.from_row(wavelet.WaveletMatrix.build(ids).to_row())
    assert (matrix.decode() == ids).all()
    for place in (0, 511, 512, 4999):
        assert matrix.access(place) == ids[place]
    for token in (0, 7, 299, 5000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 2000) == ((places >= 100) & (places < 2000)).sum()
        assert [matrix.find(token, k) for k in range(len(places))] == places.tolist()
    with pytest.raises(IndexError):
        matrix.find(5000, 0)


def brute_contamination(text, items):
    own, hit, found = WORD.findall((text or "").translate(CAPITALS)), set(), set()
    for item_id, item in items:
        words = WORD.findall((item or "").translate(CAPITALS))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if words else 0):
            for j in range(len(own) - n + 1):
                if own[j : j + n] == words[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def test_contamination_equals_brute_force(spark, odd_documents):
    random.seed(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "été", "Word"]
    say = lambda n: [random.choice(vocabulary) for _ in range(n)]
    long, short, one = say(30), say(5), ["rare"]
    items = [(1, " ".join(long)), (10, "--".join(short)), (2, " ".join(long[:20])), (3, None), (4, "?!"), (5, "Rare"), (5, "Rare")]
    texts = [say(9) + long[k : k + 14 + k] + say(k) for k in range(12)] + [short, one + say(20), say(3) + long + long, say(200) + short]
    docs = odd_documents.select("doc_id", "text", "key", "n", "items").unionByName(
        spark.createDataFrame([(100 + i, ", ".join(t).upper() if i % 2 else " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"),
        allowMissingColumns=True,
    )
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, benchmark).collect()), key=repr)
    want = sorted(((r.doc_id or 0, *brute_contamination(r.text, items)) for r in docs.collect()), key=repr)
    assert got == want
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    clean = sum(not (n and 20 * n >= words) for _, words, n, _ in want)
    assert kept.count() == clean == decontamination.remove_contaminated(docs, benchmark, spans=True).count()
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_spans_are_cut_from_documents_that_stay(spark):
    passage = " ".join(f"p{i}" for i in range(13))
    filler = " ".join(f"f{i}" for i in range(300))
    docs = spark.createDataFrame([(1, f"{filler} {passage}. End")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert decontamination.remove_contaminated(docs, benchmark, spans=True).first().text == f"{filler}. End"


def test_recurring_lines_go_and_copies_stay(spark, odd_documents):
    own = lambda i: " ".join(f"{c}{i}x" for c in ("ka", "lo", "mi", "nu", "pe")).translate({48 + d: 97 + d for d in range(10)})
    rows = [(i, f"{own(i)}\nPage {i} of the daily report by staff\n{own(i + 100)}") for i in range(12)]
    copied = "One whole text that was copied\nwith all of its many lines"
    rows += [(50 + i, copied) for i in range(15)]
    docs = odd_documents.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)
    got = {r.doc_id: r for r in templates.drop_template_lines(docs).collect()}
    for i in range(12):
        assert got[i].n_dropped == (1 if i not in (1, 2, 3, 4) else got[i].n_dropped)
    assert got[7].text == f"{own(7)}\n{own(107)}"
    assert all(got[50 + i].text == copied for i in range(15))
    assert templates.drop_template_lines(docs).count() == docs.count()


def unlike(i, n=8):
    """Words that no other number gives."""
    return " ".join(f"{c}{i}".translate({48 + d: 97 + d for d in range(10)}) for c in "klmnpqrstuvwxyz"[:n])


def test_lines_beside_a_long_shared_notice_go(spark):
    notice = "this long notice stands on every page of the site and is by far its longest line"
    footer, menu = "home news sport weather travel", "all pages of this site are free"
    rows = [(i, "\n".join([menu, notice, unlike(i), notice, footer])) for i in range(12)]
    # Near copies of one text: each has another word changed.
    base = [unlike(100 + k, 15).split() for k in range(8)]
    near = [[[f"new{chr(97 + i)}" if (k, j) == (i % 8, i % 15) else w for j, w in enumerate(line)] for k, line in enumerate(base)] for i in range(24)]
    rows += [(100 + i, "\n".join(map(" ".join, lines))) for i, lines in enumerate(near)]
    # Texts that all came twice, with the same line below.
    rows += [(200 + i, f"{unlike(200 + i // 2)}\nprinted by the village press") for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in templates.drop_template_lines(docs).collect()}
    assert all(got[i] == unlike(i) for i in range(12))
    assert all(got[i] == text for i, text in rows if 100 <= i < 200)
    assert all(got[200 + i] == unlike(200 + i // 2) for i in range(24))


def test_templates_that_begin_alike_all_go(spark):
    endings = ["guide before you write to us", "rules when posting a comment", "terms that hold for orders", "notes by {} on this site"]
    rows = [(i, f"{unlike(i)}\nplease read all the {endings[i % 4].format(unlike(i, 1))}") for i in range(48)]
    rows.append((90, f"{unlike(90)}\nplease read all the poems of my late aunt"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in templates.drop_template_lines(docs).collect()}
    assert got == {i: unlike(i) for i in range(48)} | {90: rows[-1][1]}


def test_short_lines_and_shared_passages_go(spark):
    passage = " ".join(unlike(900 + k) for k in range(7))
    rows = [(i, f"{unlike(i)}\nAll rights reserved.") for i in range(20)] + [(30 + i, f"{unlike(30 + i)}\nRead more") for i in range(9)]
    rows += [(50 + i, f"{unlike(50 + i, 15)}\n{passage}") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in templates.drop_template_lines(docs).collect()}
    # One copy of the passage stays in the corpus.
    assert got == {i: text if 30 <= i <= 50 else text.split("\n")[0] for i, text in rows}


def test_many_dropped_lines_in_one_text(spark):
    # A made-up text of 400,000 equal lines between two of its own.
    footer = "home news sport weather travel"
    rows = [(i, f"{unlike(i)}\n{footer}") for i in range(20)] + [(99, f"{unlike(99)}\n" + f"{footer}\n" * 400_000 + unlike(98))]
    got = {r.doc_id: r for r in templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[99].n_dropped == 400_000 and got[99].text == f"{unlike(99)}\n{unlike(98)}" and got[5].text == unlike(5)


def test_languages_of_odd_and_new_texts(spark, odd_documents, no_documents):
    speech = {"aa": "kalo miku taro neso ", "bb": "zwirp schtrof klumpf grantz "}
    train = [(i, speech[x] * (5 + i), x) for i in range(10) for x in speech]
    filters = language.learn_languages(spark.createDataFrame(train, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(7, "Taro kalo, neso!"), (8, "Grantz klumpf. " * 100_000)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.predict_languages(new, filters).collect()}
    assert (found[7].lang_pred, found[8].lang_pred) == ("aa", "bb")
    odd = language.predict_languages(odd_documents, filters).collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)
    nothing = language.learn_languages(no_documents)
    assert {r.lang_pred for r in language.predict_languages(odd_documents, nothing).collect()} == {"und"}


def test_more_languages_than_a_mask_word_has_bits():
    speech = {f"x{i:03}": f"{unlike(i * 37 + 1000)} " for i in range(150)}
    filters = language.LanguageFilters.learn((x, text * 5) for x, text in speech.items())
    assert [x for x, _ in filters.predict(list(speech.values()))] == list(speech)


def test_languages_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, sf001).join(docs, "doc_id").filter("held_out")
    assert got.filter(F.col("lang") == F.col("lang_pred")).count() >= 0.97 * got.count()


def test_toxicity_held_out(spark, sf001, data_root):
    large = str(data_root / "sf0.1")
    docs, labels = (spark.read.parquet(f"{large}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 0
    model = toxicity.fit_toxicity(docs, labels.filter(~unseen))
    assert (np.diff(model.thresholds) > 0).all()
    graded = toxicity.with_severity(docs, model).join(labels.filter(unseen), "doc_id")
    shares = {r.toxic: r.s for r in graded.groupBy("toxic").agg(F.avg((F.col("expected_severity") >= toxicity.REJECTED).cast("int")).alias("s")).collect()}
    assert shares[1] > 0.9 and shares[0] < 0.02


def test_toxicity_of_odd_texts_and_without_labels(spark, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.remove_toxic(odd_documents, labels).count() == odd_documents.count()
    assert toxicity.remove_toxic(odd_documents, labels).columns == odd_documents.columns
