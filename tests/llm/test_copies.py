"""Exact copies, near copies and shared passages against plain Python over all pairs."""

import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from galeforce.llm import exact_dedup, substring_dedup
from galeforce.llm.fm_index import FmIndex
from galeforce.llm.near_join import _signer, drop_near_copies, near_copies
from galeforce.llm.substring_dedup import find_passages, measure_repeats, remove_repeats
from tests.llm.conftest import invented

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("digest_length", [64, 1])
def test_exact_copies_even_when_digests_collide(spark, documents, scratch_dir, digest_length):
    exact_dedup.append_arrivals(documents, scratch_dir, digest_length)
    rows = [(r.doc_id, r.text or "") for r in documents.collect()]
    groups = {}
    for doc, text in rows:
        groups.setdefault("".join(WORD.findall(text)), []).append((-len(text), doc is None, doc))
    expected = Counter((str(doc), str(min(g := groups["".join(WORD.findall(text))])[2]), len(g)) for doc, text in rows)
    found = exact_dedup.find_copies(spark, scratch_dir).collect()
    assert Counter((str(r.doc.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_one_row_of_each_text_stays(documents, no_documents):
    left = exact_dedup.drop_exact_copies(documents)
    texts = ["".join(WORD.findall(r.text or "")) for r in left.collect()]
    assert left.columns == documents.columns and len(texts) == len(set(texts))
    assert set(texts) == {"".join(WORD.findall(r.text or "")) for r in documents.collect()}
    assert exact_dedup.drop_exact_copies(no_documents).count() == 0


def test_state_goes_on_with_later_arrivals(spark, scratch_dir):
    rows = [[(5, "a b"), (6, "c")], [(4, "ab"), (7, "c  ")]]
    for part in rows:
        exact_dedup.append_arrivals(spark.createDataFrame(part, "doc_id long, text string"), scratch_dir)
        found = {r.doc.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.find_copies(spark, scratch_dir).collect()}
    assert found == {5: (5, 2), 4: (5, 2), 6: (7, 2), 7: (7, 2)}


def _grams(text):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_are_those_of_all_pairs(documents):
    rows = [(str(r.doc_id), _grams(r.text)) for r in documents.collect()]
    linked = Counter()
    for i, (doc, a) in enumerate(rows):
        linked[doc, sum(1 for j, (_, b) in enumerate(rows) if i != j and a and len(a & b) >= 0.8 * len(a | b))] += 1
    assert Counter((str(r.doc_id), r.n_links) for r in near_copies(documents).collect()) == linked


def test_signing_many_texts_takes_little_memory_at_once():
    words = np.random.default_rng(4).integers(0, 9000, size=(1500, 1000)).astype(str)
    texts = pa.record_batch([pa.array(np.arange(1500)), pa.array([" ".join(w) for w in words])], ["doc_id", "text"])
    sign = _signer(5, 17, 5)
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in sign(iter([texts]))) == 1500
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()


def test_chain_of_near_copies_is_one_class_and_one_stays(spark):
    words = [f"w{i}" for i in range(120)]
    texts = []
    for turn in range(30):  # each text differs a little from the one before and a lot from the first
        words[4 * turn : 4 * turn + 1] = [f"v{turn}"]
        texts.append((100 - turn, " ".join(words), "kept"))
    docs = spark.createDataFrame([*texts, (3, "something else entirely said here", "kept"), (None, "without an id but with words", "kept")], "doc_id long, text string, class_id string")
    found = {r.doc_id: r.class_id for r in near_copies(docs).collect()}
    assert {found[i] for i in range(71, 101)} == {71} and found[3] == 3
    assert {r.doc_id for r in drop_near_copies(docs).collect()} == {71, 3, None}


def _covered(rows, window):
    first = {}
    words = [(doc, WORD.findall(text or "")) for doc, text in rows]
    for doc, ws in words:
        for i in range(len(ws) - window + 1):
            key = tuple(ws[i : i + window])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    for doc, ws in words:
        gone = [False] * len(ws)
        for i in range(len(ws) - window + 1):
            if doc is not None and first[tuple(ws[i : i + window])] < doc:
                gone[i : i + window] = [True] * window
        yield str(doc), len(ws), sum(gone), " ".join(w for w, g in zip(ws, gone, strict=True) if not g)


@pytest.mark.parametrize("window", [1, 3, 13])
def test_passages_of_earlier_documents_go(documents, window):
    expected = Counter(_covered([(r.doc_id, r.text) for r in documents.collect()], window))
    found = measure_repeats(documents, window).collect()
    assert Counter((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found) == expected


def test_passages_around_a_common_phrase_are_spread(spark, monkeypatch):
    phrase = " ".join(f"common{i}" for i in range(12))
    rows = [(i, f"{invented(i, 15)} {phrase} {invented(i + 500, 15)}") for i in range(300)]
    texts = pa.array([text for _, text in rows])
    anchors, counts = np.unique(find_passages(texts, 13).anchors, return_counts=True)
    assert counts.max() > 100
    assert np.unique(find_passages(texts, 13, anchors[counts > 20]).anchors, return_counts=True)[1].max() <= 20
    monkeypatch.setattr(substring_dedup, "CROWD", 20)
    monkeypatch.setattr(substring_dedup, "COUNTED", 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    used, send = [], substring_dedup._sender
    monkeypatch.setattr(substring_dedup, "_sender", lambda window, shards, crowded: used.append(len(crowded)) or send(window, shards, crowded))
    assert Counter((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in measure_repeats(docs).collect()) == Counter(_covered(rows, 13))
    assert used[0] > 0


def test_text_that_repeats_nothing_is_not_sent(spark, monkeypatch):
    words = np.random.default_rng(6).integers(0, 9000, size=(100, 400)).astype(str)
    rows = [(i, " ".join(w)) for i, w in enumerate(words)]
    rows.append((100, " ".join(words[7][50:90])))
    total, sender = spark.sparkContext.accumulator(0), substring_dedup._sender

    def counted(*args):
        send = sender(*args)

        def count(batches):
            for batch in send(batches):
                total.add(batch.nbytes)
                yield batch

        return count

    monkeypatch.setattr(substring_dedup, "_sender", counted)
    found = measure_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in found if r.n_removed} == {100: 40}
    assert 0 < total.value < sum(len(text) for _, text in rows) / 20


def test_shards_get_equal_shares_of_the_passages():
    words = np.random.default_rng(3).integers(0, 5000, size=40_000).astype(str)
    anchors = find_passages(pa.array([" ".join(words)]), 13).anchors
    shares = np.bincount((anchors >> np.uint64(60)).astype(int), minlength=16) / len(anchors)
    assert shares.min() > 0.04 and shares.max() < 0.09


def test_untouched_texts_keep_their_white_space(documents):
    left = remove_repeats(documents)
    assert left.columns == documents.columns and left.count() == documents.count()
    assert left.where("doc_id = 32").first().text == " \t\n" and left.where("doc_id = 24").first().text == "tail"


def test_index_finds_every_run():
    codes = np.concatenate([[0], np.random.default_rng(3).integers(1, 4, size=300), [0]])
    index = FmIndex(codes, 4, 5)
    starts = np.arange(1, 297)
    again, row = index.search(codes, starts, 5)
    runs = [tuple(codes[s : s + 5]) for s in starts]
    assert {starts[i] for i in again} == {s for s, run in zip(starts, runs, strict=True) if runs.count(run) > 1}
    least = index.least(np.arange(len(codes)))
    assert all(least[r] == starts[runs.index(runs[i])] for i, r in zip(again, row, strict=True))


def test_no_documents(no_documents):
    assert exact_dedup.deduplicate(no_documents).count() == 0
    assert near_copies(no_documents).count() == 0
    assert drop_near_copies(no_documents).count() == 0
    assert measure_repeats(no_documents).count() == 0


def test_answers_of_many_shards_are_marked_as_fast_as_those_of_one():
    text = invented(7, 300_000)
    found = find_passages(pa.array([text]), 13)
    counts = np.zeros(len(found.texts), dtype=np.int64)
    counts[found.which] = found.windows
    rows = substring_dedup.pack_rows(pa.record_batch([pa.array([5]), pa.array([text])], ["doc_id", "text"]))

    def mark(shards):
        answers = []
        for some in np.array_split(np.arange(len(counts)), shards):
            earliest = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts[some])]).astype(np.int32), np.zeros(counts[some].sum(), dtype=np.int64))
            answers.append(substring_dedup.pack_rows(pa.record_batch([pa.array(some), earliest], ["passage", "earliest"])))
        batch = pa.record_batch([pa.array([rows]), pa.array([answers])], ["rows", "answers"])
        start = time.process_time()
        marked = [r for b in substring_dedup._marker(13, None, substring_dedup._report)(iter([batch])) for r in b.to_pylist()]
        return marked, time.process_time() - start

    mark(1)
    (one, once), (many, often) = mark(1), mark(4000)
    assert one == many == [{"doc_id": 5, "n_words": 300_000, "n_removed": 300_000, "text": ""}]
    assert often < 2 * once + 1
