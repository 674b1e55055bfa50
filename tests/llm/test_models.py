"""Trained models on held-out rows, and exact sums of small lattices."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from galeforce.llm import neighbours
from galeforce.llm.lattice_lm import Pieces, add_expected_pieces, score_documents, vocabulary_pieces, word_log_weight
from galeforce.llm.language import fit_languages, identify_languages
from galeforce.llm.neighbours import nearest
from galeforce.llm.quality import fit_quality, keep_good, score_quality
from tests.llm.conftest import invented


def _sentence(seed: int, syllables: list[str]) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(60))


def test_quality_of_unseen_documents(spark, documents, no_documents):
    texts = [(i, invented(i, 80) if i % 2 else " | ".join(invented(i, 40).upper().split()) + " !!") for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = fit_quality(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in score_quality(docs.where("doc_id >= 300"), model).collect()}
    assert sum((s >= 0.3) == i % 2 for i, s in scores.items()) >= 98
    kept = keep_good(documents, model, 0.0)
    assert kept.columns == documents.columns and kept.count() == documents.count()
    assert all(0 <= r.score <= 1 for r in score_quality(documents, model).collect())
    assert keep_good(no_documents, model, 0.5).count() == 0
    assert {r.score for r in score_quality(documents, fit_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_language_of_unseen_documents(spark, documents, no_documents):
    sounds = {"xa": ["ka", "lo", "min"], "yb": ["schr", "oz", "üt"], "zc": ["дом", "ка", "ни"]}
    texts = [(3 * i + n, lang, _sentence(i, part)) for i in range(60) for n, (lang, part) in enumerate(sounds.items())]
    docs = spark.createDataFrame([*texts, (-1, None, "ka"), (-2, "xa", None), (-3, "xa", "123")], "doc_id long, lang string, text string")
    model = fit_languages(docs.where("doc_id < 120"))
    found = identify_languages(docs, model).join(docs.where("doc_id >= 120").select("doc_id", "lang"), "doc_id")
    assert found.where("language <> lang").count() == 0 and found.count() == 60
    odd = {r.doc_id: (r.language, r.score) for r in identify_languages(documents, model).where("doc_id in (30, 31, 32)").collect()}
    assert set(odd.values()) == {("und", 0.0)}
    assert identify_languages(no_documents, model).count() == 0
    assert {r.language for r in identify_languages(documents, fit_languages(no_documents)).collect()} == {"und"}


def test_copies_of_a_text_teach_a_language_once(spark):
    texts = [("xa", _sentence(i, ["ka", "lo", "min"])) for i in range(20)]
    once, often = (fit_languages(spark.createDataFrame(texts * n, "lang string, text string"), 10) for n in (1, 10))
    assert np.array_equal(once.centroids, often.centroids)


def test_lattice_sums_all_segmentations():
    pieces = Pieces.weighted({"▁": 2.0, "▁a": 1.0, "▁ab": 3.0, "a": 2.0, "b": 1.0, "ba": 4.0, "aba": 1.0, "": 5.0})
    word, total, used = "ababa", 0.0, Counter()
    text = "▁" + word
    for cuts in itertools.product([0, 1], repeat=len(word)):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]
        parts = [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        weights = [(pieces.inner if n else pieces.start).get(p) for n, p in enumerate(parts)]
        if None not in weights:
            chance = math.exp(sum(weights) + pieces.inner[""])
            total += chance
            for p in parts:
                used[p] += chance
    assert math.isclose(word_log_weight(word, pieces), math.log(total))
    expected = Counter()
    add_expected_pieces(word, 3.0, pieces, expected)
    assert all(math.isclose(expected[p], 3 * n / total) for p, n in used.items()) and expected[""] == 3


def test_document_scores(documents, no_documents, tokenizer_dir):
    with open(f"{tokenizer_dir}/piece_bpe_32k.model", "rb") as f:
        pieces = vocabulary_pieces(f.read())
    trains = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    rows = [(r.doc_id, [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", r.text or "")] + [""]) for r in documents.collect()]
    counts = Counter(w for doc, ws in rows if doc is not None and doc % 3 for w in ws)
    total = sum(counts.values())
    expected = Counter((str(doc), len(ws), sum(counts[w] > 0 for w in ws), total, round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws), 4)) for doc, ws in rows)
    found = score_documents(documents, trains, pieces).collect()
    assert Counter((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == expected
    assert all(math.isfinite(r.score) and r.score < 0 for r in found)
    assert score_documents(no_documents, trains, pieces).count() == 0


def test_known_words_are_scored_over_their_segmentations(spark):
    pieces = Pieces.weighted({"▁": 2.0, "a": 2.0, "b": 1.0, "c": 1.0, "": 5.0})
    rows = spark.createDataFrame([(1, "ab " * 50 + "c"), (2, "ab"), (3, "ba")], "doc_id long, text string")
    seen, unseen = (r.score for r in score_documents(rows, F.col("doc_id") == 1, pieces).where("doc_id > 1").collect())
    assert math.isclose(seen, unseen)  # the same pieces, in another order


def test_neighbours_against_all_products(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 16)) * draw.uniform(0.5, 2, size=(3000, 1))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15), (None, [1.0] * 16), (5004, [1.0]), (5005, [float("inf")] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(rows, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    hits = 0
    for query, near in found.items():
        assert [r for r, _, _ in near] == list(range(1, 11))
        assert all(v != query and math.isclose(s, vectors[v] @ vectors[query], abs_tol=1e-9) for _, v, s in near)
        products = vectors @ vectors[query]
        products[query] = -np.inf
        hits += len({v for _, v, _ in near} & set(np.argsort(-products)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_neighbours_in_thousands_of_lists(spark):
    vectors = np.random.default_rng(6).normal(size=(20_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    # The centroids are means of the queries too, so the nearest is nearer than in a large table.
    found = {(r.query_id, r.vec_id) for r in nearest(rows, F.col("vec_id") % 200 == 0, k=10, list_rows=8, reach=2.0).collect()}
    products = vectors[::200] @ vectors.T
    products[np.arange(100), np.arange(0, 20_000, 200)] = -np.inf
    best = np.argsort(-products, axis=1)[:, :10]
    assert sum((200 * query, vec) in found for query, near in enumerate(best.tolist()) for vec in near) >= 0.9 * best.size


def test_one_list_is_an_exact_search(spark):
    vectors = np.random.default_rng(9).normal(size=(500, 24))
    rows = spark.createDataFrame([(i, v.tolist(), "more") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, list string")
    found = {(r.query_id, r.rank): r.vec_id for r in nearest(rows, F.col("vec_id") % 5 == 0, k=7, list_rows=501).collect()}
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    assert found == {(q, n + 1): v for q in range(0, 500, 5) for n, v in enumerate(np.argsort(-products[q])[:7].tolist())}


@pytest.mark.parametrize("number", [4, 300])
def test_a_walk_over_the_graph_finds_the_nearest_centroids(number):
    draw = np.random.default_rng(10)
    index = neighbours.build_index(draw.normal(size=(20_000, 32)), 12.0, 2500)
    points = draw.normal(size=(200, 33))
    lists, distances = neighbours.near_centroids(points, index, number)
    apart = np.linalg.norm(points[:, None] - index.centroids, axis=2)
    assert np.allclose(np.take_along_axis(apart, lists, axis=1), distances)
    nearest_ones = np.argsort(apart, axis=1)[:, :number]
    assert np.mean([len(set(a) & set(b)) / number for a, b in zip(lists.tolist(), nearest_ones.tolist())]) > 0.9


def _searched(ids, vectors, asks, k=20):
    columns = {"list": np.zeros(len(ids), int), "part": np.zeros(len(ids), int), "block": np.zeros(len(ids), int), "query": asks, "id": ids, "vector": list(vectors)}
    found = pa.Table.from_batches(neighbours._searcher(k)(iter([pa.RecordBatch.from_pydict(columns)])))
    return {(r["query_id"], r["vec_id"]): r["score"] for r in found.to_pylist()}


def test_scores_do_not_depend_on_what_is_compared_together():
    vectors = np.random.default_rng(8).normal(size=(400, 64))
    ids, asks = np.arange(400), np.arange(400) < 50
    together = _searched(ids, vectors, asks, k=350)
    for query in range(50):
        few = np.append(query, np.arange(50, 400))
        alone = _searched(few, vectors[few], few < 50, k=350)
        assert all(together[pair] == score for pair, score in alone.items()) and len(alone) == 350


@pytest.mark.parametrize("number", [0, 1, 3, 50])
def test_few_and_equal_vectors(spark, number):
    rows = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(number)], "vec_id long, embedding array<float>")
    found = nearest(rows, F.col("vec_id") % 20 == 0, k=5)
    first = [r.vec_id for r in found.where("query_id = 0").orderBy("rank").collect()]
    assert first == list(range(1, min(6, number)))


def test_no_task_holds_more_than_a_block_of_queries(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    search = neighbours.sorted_groups

    def counted(batches, *keys):
        for group in search(batches, *keys):
            sizes.add(int(sum(group.column("query").to_pylist()) > 60))
            yield group

    monkeypatch.setattr(neighbours, "PART_ROWS", 40)
    monkeypatch.setattr(neighbours, "sorted_groups", counted)
    rows = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(400)], "vec_id long, embedding array<float>")
    found = nearest(rows, F.col("vec_id") % 2 == 0, k=3).collect()
    assert sizes.value == 0 and len(found) == 600
    assert {r.vec_id for r in found if r.query_id == 200} == {0, 1, 2}
