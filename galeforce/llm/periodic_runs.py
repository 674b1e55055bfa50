"""Periodic runs of words: stretches that say the same thing three times or more in a row.

A run of period q matches itself q words further on.  Every run is long enough to match over at least
``k`` words there, so all k-grams of a text are indexed and each is paired with its next occurrence in the
same text: that distance is the *lag*, and the pair seeds a run.  Periods up to k are found with k-grams,
those up to 2k with 2k-grams, and so on.  A k-gram that covers a whole period can't return within it, so the
next occurrence is enough and no other pairs are needed.  A seed is extended along its diagonal in both
directions; a table of how far each lag is covered keeps later seeds of the same run from doing so again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from galeforce.llm.texts import split_words, text_slices

SLICE_BYTES = 8 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of pairs: a 64-bit hash of both, in order."""
    name = (first ^ (second * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x7F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return name ^ (name >> np.uint64(32))


def _matching(words: np.ndarray, a: int, b: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on; a < b."""
    length, block = 0, 64
    while True:
        second = words[b + length : b + length + block]
        differ = np.flatnonzero(words[a + length : a + length + len(second)] != second)
        if len(differ) or len(second) < block:
            return length + int(differ[0] if len(differ) else len(second))
        length, block = length + block, 2 * block


def _seeds(words: np.ndarray, overlap: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length k of k-grams: k, where seeds begin, in order, and the lag to the next occurrence of each."""
    names, size = _joined(words.astype(np.uint64), words.astype(np.uint64)), 1
    at = np.arange(len(words))
    k = overlap
    while True:
        while size < k:
            step = min(size, k - size)  # the two halves of a k-gram may overlap
            names, size = _joined(names[: max(len(names) - step, 0)], names[step:]), size + step
        at = at[at < len(names)]
        order = at[np.argsort(names[at], kind="stable")]
        same = names[order[1:]] == names[order[:-1]]
        if not same.any():
            return
        begins, lags = order[:-1][same], np.diff(order)[same]
        new = (lags <= k) & ((lags > k // 2) | (k == overlap))
        by_place = np.argsort(begins[new])
        yield k, begins[new][by_place], lags[new][by_place]
        at = np.sort(order[np.append(same, False) | np.append(False, same)])  # a longer gram returns only where this one does
        k *= 2


def find_runs(words: np.ndarray, min_words: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and smallest ``period`` of every run in an array of word numbers, in order.

    A run has at least ``min_words`` words and ``min_periods`` (3 or more) periods, and no neighbouring
    word continues it.  Runs may overlap.
    """
    backwards, runs = words[::-1], []
    overlap = -(-min_words * (min_periods - 1) // min_periods)
    for k, begins, lags in _seeds(words, overlap):
        covered: dict[int, int] = {}
        for begin, lag in zip(begins.tolist(), lags.tolist(), strict=True):
            if begin < covered.get(lag, 0):
                continue
            end = begin + k + _matching(words, begin + k, begin + k + lag)
            start = begin - _matching(backwards, len(words) - begin - lag, len(words) - begin)
            covered[lag] = end
            if end - start + lag >= max(min_words, min_periods * lag):
                runs.append((start, end - start + lag, lag))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Periodic runs of every whole document, and its text with each run cut to its first period.

    Returns for every row ``doc_id``, ``runs`` (array of ``start``, the word number from 0, ``length`` and
    ``period``, by start and period) and ``text`` (the words that stay, joined by one space).  A word goes if it
    lies in any run after that run's first period.  A null or empty text has no runs and becomes an empty text.
    Repeated rows are treated alike; columns besides ``doc_id`` and ``text`` are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            words = split_words(part.column("text"))
            starts = words.starts
            doc = np.repeat(np.arange(part.num_rows), np.diff(starts))
            # Numbered per document, so that no run crosses a border.
            runs = np.array(find_runs(words.codes + doc * len(words.vocabulary), min_words, min_periods), dtype=np.int64).reshape(-1, 3)
            begin, length, period = runs.T
            edges = np.zeros(len(doc) + 1, dtype=np.int64)
            np.add.at(edges, begin + period, 1)
            np.add.at(edges, begin + length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            places = np.concatenate([[0], np.cumsum(kept)])[starts]
            text = pc.binary_join(pa.ListArray.from_arrays(places.astype(np.int32), words.vocabulary.take(pa.array(words.codes[kept]))), " ")
            found = pa.StructArray.from_arrays([pa.array(begin - starts[doc[begin]] if len(begin) else begin), pa.array(length), pa.array(period)], fields=list(_RUN))
            lists = pa.ListArray.from_arrays(np.searchsorted(begin, starts).astype(np.int32), found)
            yield pa.record_batch([part.column("doc_id"), lists, text], ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
