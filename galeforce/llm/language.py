"""Language of whole texts by the nearest of several centroids per language.

A text becomes a TF-IDF vector over hashed character pairs and triples of its letters.  The sample of
each language is clustered, so that scripts, registers and mixtures get centroids of their own.  A text
takes the language of the most similar centroid, and is flagged as an outlier if it lies further from it
than nearly all texts it was learned from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galeforce.llm.texts import text_slices

BUCKETS = 1 << 12
CENTROIDS = 4
NO_LETTERS = re.compile(r"[\W\d_]+")
GROUP_CHARACTERS = 1 << 21  # characters whose n-grams are counted at once; a longer text is counted alone


class LanguageModel(NamedTuple):
    """Unit centroids (rows), the language and the least similarity of each, and the weight of each bucket."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    reach: np.ndarray
    weights: np.ndarray


def _letters(text: str | None) -> str:
    """Lower-case words of letters, each with one space around it; empty if there is no letter."""
    kept = NO_LETTERS.sub(" ", f" {(text or '').lower()} ")
    return kept if any(map(str.isalpha, kept)) else ""


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Occurrences of the hashed character pairs and triples of each text, a row for each."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype=np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    total = np.zeros(len(texts) * BUCKETS)
    mixed = points * np.uint32(0x9E3779B1)
    for n in (1, 2):
        if len(points) > n:
            mixed = (mixed[: len(points) - n] ^ points[n:]) * np.uint32(0x85EBCA6B)
            within = row[n:] == row[:-n]
            total += np.bincount((row[n:] * BUCKETS + (mixed >> np.uint32(20)))[within], minlength=len(total))
    return total.reshape(len(texts), BUCKETS)


def _vectors(texts: list[str], weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(ngram_counts(texts)) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, number: int) -> np.ndarray:
    """Unit centroids by k-means on cosine similarity, started from vectors far apart."""
    chosen = [0]
    while len(chosen) < min(number, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    return centroids


def fit_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` different texts for each language, chosen by a hash of the text.

    Rows without a language or without letters teach nothing.
    """
    order = Window.partitionBy("lang").orderBy("hash")
    some = docs.where("lang is not null and text rlike '[^\\\\W\\\\d_]|[^\\\\x00-\\\\x7f]'").select("lang", "text", F.xxhash64("text").alias("hash"))
    chosen = some.select("lang", "hash").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    rows = sorted((r.lang, _letters(r.text)) for r in some.join(F.broadcast(chosen), ["lang", "hash"]).select("lang", "text").distinct().collect())
    rows = [r for r in rows if r[1]]
    if not rows:
        return LanguageModel((), np.zeros((0, BUCKETS)), np.zeros(0), np.ones(BUCKETS))
    texts = [t for _, t in rows]
    present = sum((ngram_counts(texts[i : i + 200]) > 0).sum(axis=0) for i in range(0, len(texts), 200))
    weights = np.log((1 + len(texts)) / (1 + present)) + 1
    languages, centroids, reach = [], [], []
    for language in sorted({name for name, _ in rows}):
        vectors = np.concatenate([_vectors([t], weights) for name, t in rows if name == language])
        found = _clusters(vectors, CENTROIDS)
        similar = vectors @ found.T
        nearest = similar.argmax(axis=1)
        for k, centroid in enumerate(found):
            if (nearest == k).any():
                languages.append(language)
                centroids.append(centroid)
                reach.append(np.quantile(similar[nearest == k, k], 0.01))
    return LanguageModel(tuple(languages), np.stack(centroids), np.array(reach), weights)


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > GROUP_CHARACTERS or i - start == 256):
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``language``, ``score`` (cosine similarity, 0 to 1) and ``outlier`` of every row, from its whole text.

    A null text or one without letters is ``und`` with score 0, and so is every text if nothing was learned.
    Columns besides ``doc_id`` and ``text`` are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=8 << 20):
            texts = [_letters(t) for t in part.column("text").to_pylist()]
            names: list[str] = []
            scores, outliers = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            for a, b in _groups(texts):
                if not model.languages:
                    names += ["und"] * (b - a)
                    continue
                similar = _vectors(texts[a:b], model.weights) @ model.centroids.T
                best = similar.argmax(axis=1)
                some = np.array([bool(t) for t in texts[a:b]])
                scores[a:b] = np.clip(similar[np.arange(b - a), best], 0, 1) * some
                outliers[a:b] = (scores[a:b] < model.reach[best]) & some
                names += [model.languages[k] if s else "und" for k, s in zip(best, some, strict=True)]
            yield pa.record_batch([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(outliers)], ["doc_id", "language", "score", "outlier"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, language string, score double, outlier boolean")
