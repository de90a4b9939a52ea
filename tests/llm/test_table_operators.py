"""Tests of the vector, mixing and URL operators, and of the pipeline, on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferry.llm import hosts, inner_product, mixing, neighbours

VECTORS = "vec_id long, embedding array<float>, score int"


def _vectors(spark, n=400, width=16):
    made = np.random.default_rng(1).standard_normal((n, width)).astype(np.float32) / 4
    made[50:80] = made[50]
    odd = [(1000, None), (1001, [None] * width), (1002, [float("nan")] * width), (1003, [float("inf")] * width), (1004, [0.0] * width)]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(made)]
    return made.astype(float), spark.createDataFrame(rows + [rows[3]] * 5 + [(*r, 0) for r in odd], VECTORS)


def test_top_inner_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(inner_product, "BLOCK_ROWS", 90)
    monkeypatch.setattr(inner_product, "SLAB_QUERIES", 7)
    made, df = _vectors(spark)
    whole = np.vstack([np.floor(64 * made).astype(int), np.zeros((1, made.shape[1]), int)])
    ids = np.r_[np.arange(len(made)), 1004]
    got = {}
    for r in inner_product.top_inner_products(df, F.col("vec_id") % 20 == 0, k=12).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert len(got) == 20
    for query, found in got.items():
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:12]
        assert [found[i + 1] for i in range(12)] == [(ids[i], scores[i]) for i in order]


def test_nearest_neighbours_find_most_and_break_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 150)
    made, df = _vectors(spark)
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for query, found in got.items():
        far = np.sqrt(np.square(made - made[query]).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(made)), far)) if i != query][:10]
        hits += len({v for v, _ in found.values()} & set(order))
        assert all(score == pytest.approx(far[v], abs=1e-12) for v, score in found.values()) and len(found) == 10
    assert hits / (10 * len(got)) > 0.9
    assert [v for v, _ in (got[50][i] for i in range(1, 11))] == list(range(51, 61))


def test_few_or_no_vectors(spark):
    some = spark.createDataFrame([(0, [1.0, 2.0], 0), (1, [1.0, 2.5], 0), (2, [3.0], 0)], VECTORS)
    for search, n in ((inner_product.top_inner_products, 6), (neighbours.nearest_neighbours, 2)):
        assert search(some, F.lit(True)).count() == n
        assert search(some.limit(0), F.lit(True)).count() == 0


def test_mix_meets_targets_exactly(spark):
    rows = [(i, " ".join(["w"] * (i % 17)), "abc"[min(i % 7, 2)], 5) for i in range(300)] + [(None, None, None, 5), (400, "one two", None, 5), (400, "one two", None, 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixing.mix(df).collect()
    assert len(got) == len(rows) and got and sorted(map(str, got)) == sorted(map(str, mixing.mix(df.repartition(5)).collect()))
    sizes, taken, targets = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    weights, level, due = {"a": 5, "b": 2, "c": 1, None: 5}, 0.0, 0.0
    low, high = 0.0, 1e6
    for _ in range(200):
        level = (low + high) / 2
        due = sum(min(weights[s] * level, 2 * sizes[s]) for s in sizes)
        low, high = (level, high) if due < 1.5 * sum(sizes.values()) else (low, level)
    for s in sizes:
        assert targets[s] == pytest.approx(min(weights[s] * level, 2 * sizes[s])) and abs(taken[s] - targets[s]) <= 0.5
    assert mixing.mix(df.limit(0)).count() == 0
    assert {r.taken for r in mixing.mix(df.where("text IS NULL")).collect()} == {0}


def test_mixed_documents_are_whole_and_repeated(spark):
    df = spark.createDataFrame([(i, f"text {i} has six words", "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    got = [r.doc_id for r in mixing.mixed_documents(df).collect()]
    assert [sum(i % 2 == s for i in got) for s in (0, 1)] == [40, 20]
    assert max(map(got.count, got)) == 2


def test_url_rules(spark):
    # made-up addresses
    urls = {
        "https://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://net": ("net", "", None, "allow"),
        "http://x.org/fr/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "example.net/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "a\nb://h.org#/fr/": ("h.org", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, None, "old") for u in urls], "url string, html string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in hosts.filter_urls(df).collect()}
    assert got == urls
    assert hosts.filter_urls(df.limit(0)).count() == 0


def test_distrust_flows_back_along_links(spark):
    # made-up pages: one host links only to a blocked host, one to a trusted host as well
    link = lambda *to: "".join(f'<a class=x href="http://{t}/">t</a>' for t in to)
    rows = [("http://bad.net/", ""), ("http://farm.com/", link("bad.net", "bad.net")), ("http://far.com/", link("farm.com")),
            ("http://mixed.com/", link("bad.net", "good.org", "c.com")), ("http://good.org/fr/", link("c.com")), ("http://c.com/", None)]
    got = {r.url: r.verdict for r in hosts.filter_urls(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got == {"http://bad.net/": "block", "http://farm.com/": "block", "http://far.com/": "block", "http://mixed.com/": "allow",
                   "http://good.org/fr/": "allow", "http://c.com/": "allow"}


def test_pipeline_on_odd_rows(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.unionByName(docs.limit(20)).unionByName(docs.limit(1).selectExpr("CAST(NULL AS LONG) doc_id", "'' text", "lang", "source", "n_chars"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialised(spark, stage(spark, docs, odd), name)
        assert name == "tokenisation" or docs.columns == columns
        assert docs.count() > 700
        if name == "near-duplicate removal":
            assert docs.count() == docs.select("doc_id").distinct().count()


def test_stages_keep_columns_and_texts_apart(spark, odd):
    import corpus_pipeline

    names = ["score", "language", "probability", "size", "source_size", "target", "taken", "finish", "weight"]
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id IS NOT NULL AND text IS NOT NULL")
    docs = docs.select("*", *(F.concat(F.lit(name), F.xxhash64("text").cast("string")).alias(name) for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), odd).count() == 0
        docs = corpus_pipeline.materialised(spark, stage(spark, docs, odd), name)
        for column in names:
            assert docs.where(F.col(column) != F.concat(F.lit(column), F.xxhash64("text").cast("string"))).isEmpty()


def test_different_texts_with_one_id_all_stay(spark, odd):
    import corpus_pipeline

    # Made-up texts that share no words.
    texts = [" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc"]
    docs = spark.createDataFrame([(1, t) for t in texts] + [(1, texts[0]), (None, texts[1]), (None, "d e f g h i j")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, odd)
    assert sorted(r.text for r in kept.collect()) == sorted([*texts, "d e f g h i j"])
