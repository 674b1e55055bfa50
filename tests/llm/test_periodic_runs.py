"""Periodic runs against a search of every start and period."""

import random
import re

import numpy as np

from galeforce.llm.periodic_runs import collapse_runs, find_runs


def by_trying_all(words, min_words=24, min_periods=3):
    """Each maximal stretch that matches itself ``period`` words on, unless a divisor of the period does too."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                stretch = words[start : start + length]
                smaller = any(all(stretch[j] == stretch[j + p] for j in range(length - p)) for p in range(1, period))
                if length >= max(min_words, min_periods * period) and not smaller:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_are_those_found_by_trying_all():
    draw = random.Random(5)
    for _ in range(150):
        words = []
        while len(words) < draw.choice([5, 40, 200, 400]):
            unit = [draw.randrange(draw.choice([2, 3, 50])) for _ in range(draw.choice([1, 2, 5, 8, 9, 16, 17, 33, 40]))]
            times = draw.choice([1, 2, 3, 4, 9])
            words += (unit * times)[: draw.randrange(len(unit) * times) + 1]
        assert find_runs(np.array(words)) == by_trying_all(words)


def test_other_lengths_and_nested_periods():
    inner = [1, 2] * 10 + [3]
    words = inner * 4 + [9] + [4, 5, 6, 7, 8] * 4
    for least, periods in ((6, 3), (10, 4), (30, 3), (1, 3)):
        assert find_runs(np.array(words), least, periods) == by_trying_all(words, least, periods)


def test_documents_with_odd_texts(documents):
    rows = {(r.doc_id, r.text): r.runs for r in collapse_runs(documents).collect()}
    assert len(rows) == documents.select("doc_id", "text").distinct().count()
    assert [tuple(r) for r in rows[36, "word"]] == [(0, 9000, 1)]
    for doc in (30, 31, 32):
        assert rows[doc, ""] == []
    texts = {(r.doc_id, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in documents.collect() if r.doc_id != 36}
    assert texts == {key for key in rows if key[0] != 36}


def test_text_keeps_the_first_period(spark):
    text = "so " + "a b  c\n" * 9 + "a end " + "x " * 30
    rows = spark.createDataFrame([(1, text), (2, "x " * 30)], "doc_id long, text string").coalesce(1)
    first, second = collapse_runs(rows).orderBy("doc_id").collect()
    assert first.text == "so a b c end x" and [tuple(r) for r in first.runs] == [(1, 28, 3), (30, 30, 1)]
    assert second.text == "x" and [tuple(r) for r in second.runs] == [(0, 30, 1)]


def test_no_documents(no_documents):
    assert collapse_runs(no_documents).count() == 0
