"""Quality scores from compression with two zstandard dictionaries, one of good and one of bad text.

Text compresses better with a dictionary built from text like it.  Each document is cut into short
blocks, because a long input soon becomes its own dictionary, and every block is compressed with both.
The normalised difference of the summed sizes goes through a logistic curve fitted on labelled
documents that neither dictionary has seen.  The curve also takes how far the text shrinks at all, as
endless repetition compresses well with any dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.texts import text_slices

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 256 << 10
LEVEL = 3


class QualityModel(NamedTuple):
    """Both dictionaries, and the logistic weights of the two measures and of 1."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "replace")
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def compressed_measures(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Two columns, a row for each text; both 0 for an empty one.

    The first is (bytes with the bad dictionary - bytes with the good one) / their sum, the second the
    logarithm of bytes with the good dictionary / plain bytes.
    """
    blocks = [_blocks(t) for t in texts]
    sizes = []
    for data in (good, bad):
        words = zstandard.ZstdCompressionDict(data)
        words.precompute_compress(level=LEVEL)
        pack = zstandard.ZstdCompressor(dict_data=words, level=LEVEL, write_content_size=False, write_dict_id=False).compress
        sizes.append(np.array([sum([len(pack(b)) for b in bs]) for bs in blocks], dtype=float))
    plain = np.array([sum(map(len, bs)) for bs in blocks], dtype=float)
    shrunk = np.log(np.where(plain > 0, sizes[0], 1) / np.maximum(plain, 1))
    return np.column_stack([(sizes[1] - sizes[0]) / np.maximum(sizes[0] + sizes[1], 1), shrunk])


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Weights of a logistic regression with an intercept, by Newton's method on standardised columns."""
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    columns = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    beta = np.zeros(columns.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(columns @ beta, -30, 30)))
        gradient = columns.T @ (importance * (y - p)) - ridge * beta
        curvature = (columns * (importance * p * (1 - p))[:, None]).T @ columns + ridge * np.eye(len(beta))
        step = np.clip(np.linalg.solve(curvature, gradient), -3, 3)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    slopes = beta[:-1] / scale
    return (*slopes.tolist(), float(beta[-1] - slopes @ centre))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel:
    """Fit on a sample of labelled documents: at most ``per_class`` with quality 1 and as many with 0.

    ``labels`` holds ``doc_id`` and ``quality``; ids with both labels, null ids and null labels are left
    out.  The sample is chosen by a hash of the id, so it does not depend on partitioning.  Half of it
    builds the dictionaries and half fits the curve, weighted by how common each class is among all
    labels.  Without labels of both classes every score is that of an even chance.
    """
    judged = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other")).where("quality = other").select("doc_id", "quality")
    common = dict(judged.groupBy("quality").count().collect())
    chosen = None
    for quality in (0, 1):
        some = judged.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.max("text").alias("text")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    samples = {q: [r.text for r in rows if r.quality == q] for q in (0, 1)}
    if min(map(len, samples.values())) < 2:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0))
    good, bad = (_dictionary(samples[q][::2]) for q in (1, 0))
    held = {q: samples[q][1::2] for q in (0, 1)}
    x = compressed_measures(held[0] + held[1], good, bad)
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    importance = np.repeat([common[0] / len(held[0]), common[1] / len(held[1])], [len(held[0]), len(held[1])])
    return QualityModel(good, bad, _logistic(x, y, importance * len(y) / importance.sum()))


def _dictionary(texts: list[str | None]) -> bytes:
    """A trained dictionary, or the plain text itself where there is too little of it to train on."""
    blocks = [b for t in texts for b in _blocks(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _scores(part: pa.RecordBatch, model: QualityModel) -> np.ndarray:
    x = compressed_measures(part.column("text").to_pylist(), model.good, model.bad)
    return 1 / (1 + np.exp(-np.clip(x @ model.weights[:2] + model.weights[2], -700, 700)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from its whole text.

    Null and empty texts get the score at which both measures are 0.  Columns besides ``doc_id`` and ``text`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.record_batch([part.column("doc_id"), pa.array(_scores(part, model))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``least``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(_scores(part, model) >= least))

    return docs.mapInArrow(keep, docs.schema)
