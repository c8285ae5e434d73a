import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from decimal_analytics.llm import near_duplicates, neighbours, packing, url_trust
from decimal_analytics.llm.components import components
from decimal_analytics.llm.tokens import default_tokenizer


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def similar(a, b):
    return len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)) > 0


def test_similar_documents_equal_brute_force(spark, odd_documents):
    random.seed(5)
    say = lambda n: [f"word{random.randrange(3000)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        base = say(random.randrange(30, 200))
        for _ in range(random.randrange(1, 9)):
            near = list(base)
            for _ in range(random.randrange(0, 4)):
                near[random.randrange(len(near))] = "changed"
            texts.append(" ".join(near))
    texts += texts[:5] + ["two words", "Two  words!"]
    docs = odd_documents.filter("doc_id is not null").unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"), allowMissingColumns=True
    )
    rows = [(r.doc_id, near_duplicates.shingles(r.text)) for r in docs.collect()]
    links = [[j for j, (_, b) in enumerate(rows) if i != j and similar(a, b)] for i, (_, a) in enumerate(rows)]
    reached = [r[0] for r in rows]
    for _ in rows:
        reached = [min([reached[i], *(reached[j] for j in links[i])]) for i in range(len(rows))]
    want = sorted((rows[i][0], reached[i], len(links[i])) for i in range(len(rows)))
    got = near_duplicates.similar_documents(docs)
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got.collect()) == want
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(reached)


def test_one_row_stays_of_repeated_and_null_ids(spark):
    first, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, first), (1, first), (2, first), (2, other), (None, other), (None, third), (None, third), (5, None), (6, None)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(1, first), (2, other), (None, third), (5, None), (6, None)], key=repr)


def test_blocks_of_a_group_report_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*base[: i * 5], f"new{i}", *base[i * 5 + 1 :]])) for i in range(40)]
    got = near_duplicates.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 39)}


def test_large_buckets_are_linked_in_parts(spark, monkeypatch):
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*base[: i * 5], f"new{i}", *base[i * 5 + 1 :]])) for i in range(60)]
    monkeypatch.setattr(near_duplicates, "PART_NODES", 10)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.similar_documents(docs).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 59)}
    nodes = near_duplicates.sketches(docs, 5, *near_duplicates.choose_bands()).select("node", "marks", "buckets")
    edges = near_duplicates._linked(nodes, 0.8).collect()
    # Parts have leaders of their own, so no node is the centre of all.
    assert len({r.b for r in edges}) > 2


def test_no_documents(spark, no_documents):
    assert near_duplicates.similar_documents(no_documents).count() == 0
    assert packing.pack_texts(no_documents).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    placed = packing.best_fit([70, 60, 30, 30, 40], ["a", "b", "a", "c", "d"], [1, 2, 3, 4, 5], capacity=100)
    # The third piece shares a source with the tightest bin and goes to the next.
    assert placed == [(0, 0), (1, 0), (1, 60), (0, 70), (2, 0)]


def test_packed_windows_hold_everything_without_conflicts(spark, odd_documents):
    random.seed(2)
    rows = [(100 + i, "word " * random.choice([1, 50, 700, 2048, 5000]), None, f"s{i % 3}") for i in range(60)]
    docs = odd_documents.unionByName(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), allowMissingColumns=True
    )
    got = packing.pack_texts(docs).toPandas()
    totals = got[got.doc_id >= 100].groupby("doc_id").n_tokens.sum()
    assert totals.tolist() == [r[1].count(" ") for r in rows]
    assert got[got.n_tokens == 0].bin_id.isna().all()
    source = {r[0]: r[3] for r in rows} | {4: "b"}
    for _, window in got.dropna(subset=["bin_id"]).groupby("bin_id"):
        window = window.sort_values("bin_offset")
        assert (window.bin_offset + window.n_tokens).iloc[-1] <= packing.CAPACITY
        assert (window.bin_offset.iloc[1:].values == (window.bin_offset + window.n_tokens).iloc[:-1].values).all()
        known = [source[d] for d in window.doc_id.dropna() if d in source]
        assert len(known) == len(set(known))


def test_near_copies_do_not_share_a_window(spark):
    text = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*text[: i * 9], f"new{i}", *text[i * 9 + 1 :]]), f"s{i}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    bins = [r.bin_id for r in packing.pack_apart(docs).collect()]
    assert len(set(bins)) == 8


def test_neighbours_of_odd_vectors_and_copies(spark):
    nan = float("nan")
    vectors = [(i, [1.0, i / 10]) for i in range(30)] + [(100 + i, [9.0, 9.0]) for i in range(40)]
    vectors += [(200, None), (201, [0.0, 0.0]), (202, [nan, 1.0]), (203, [None, 1.0]), (204, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").withColumn("rank", F.lit(0))
    got = {}
    for r in neighbours.nearest(table, table.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [100 + i for i in range(41) if 100 + i != q][:20] for q in (0, 20, 100, 120)}
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_recall(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    matrix, ids = np.stack(table.embedding).astype(float), table.vec_id.to_numpy()
    files = neighbours.pivot_ranks(matrix, matrix[:128])
    assert (np.sort(files, 0) == np.arange(128)[:, None]).all()
    hits = total = 0
    for query, found, _ in neighbours.search_block(matrix[:50], ids[:50], matrix, ids, matrix[:128], 20, reranked=150):
        scores = matrix @ matrix[ids == query][0]
        scores[ids == query] = -9
        hits += len(set(ids[np.argsort(-scores)[:20]]) & set(found.tolist()))
        total += 20
    assert hits >= 0.9 * total


def test_neighbours_within_a_large_group_of_near_copies():
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(3000, 64))
    vectors[:1500] = vectors[0] + 0.02 * chance.normal(size=(1500, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, asked = np.arange(3000), np.arange(0, 1500, 50)
    pivots = vectors[chance.choice(3000, 128, replace=False)]
    for query, found, _ in neighbours.search_block(vectors[asked], asked, vectors, ids, pivots, 20, reranked=100):
        scores = vectors @ vectors[query]
        scores[query] = -9
        assert set(np.argsort(-scores)[:20]) == set(found.tolist())


def test_urls_are_judged_by_rules_then_by_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">y</a>' for h in hosts)
    pages = [
        (1, "http://Spam.NET/x?y", ""),
        (2, "https://m.example.net/en/1#t", link("good.com")),
        (3, "http://a.net", None),
        (4, "http://farm.com/de", link("spam.net", "spam.net")),
        (5, "http://good.com/?q=http://spam.net/", ""),
        (6, None, None),
        (7, "no address", ""),
        (8, "http://x.example.com/de/1", ""),
        (8, "http://x.example.com/de/1", ""),
        (9, "http://lone.com/", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("kind", F.lit("k"))
    got = sorted((r.page_id, r.host, r.path, r.rule or "", r.verdict) for r in url_trust.judge_pages(table).collect())
    assert got == [
        (1, "spam.net", "/x", "net/", "block"),
        (2, "m.example.net", "/en/1", "example.net/en/", "allow"),
        (3, "a.net", "", "", "allow"),
        (4, "farm.com", "/de", "", "block"),
        (5, "good.com", "/", "", "allow"),
        (6, "", "", "", "allow"),
        (7, "", "", "", "allow"),
        (8, "x.example.com", "/de/1", "example.com/de/", "block"),
        (8, "x.example.com", "/de/1", "example.com/de/", "block"),
        (9, "lone.com", "/", "", "allow"),
    ]
    assert url_trust.judge_pages(table.limit(0)).count() == 0


def test_token_words_of_a_column():
    texts = pa.array([None, "Erbleon, thendonst été", "...", "", "thendonst", "ÉTÉ"])  # made-up words
    (_, none), (three, n), (_, marks), (_, empty), (one, _), (last, _) = packing.token_words(texts, default_tokenizer())
    assert (none, empty, marks, len(three)) == (0, 0, 1, 3) and n > 3
    assert one.tolist() == three[1:2].tolist() and last.tolist() == three[2:].tolist()


def test_sketches_of_texts_without_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "a b c"), (3, "..."), (4, "A, b c")], "doc_id long, text string")
    bands, rows = near_duplicates.choose_bands()
    found = {r.doc_id: r for r in near_duplicates.sketches(docs, 5, bands, rows).collect()}
    assert found[1].marks is found[1].buckets is found[3].marks is found[3].buckets is None
    assert found[2].buckets == found[4].buckets and len(set(found[2].buckets)) == bands
    assert found[2].marks == found[4].marks and len(found[2].marks) == bands * rows
