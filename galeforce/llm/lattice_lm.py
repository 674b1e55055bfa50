"""Document likelihood from a lattice of subword pieces, all segmentations summed.

The pieces come from an existing vocabulary, whose scores give the first weights; one pass over the
counted words of the training documents re-estimates them from the expected use of each piece.  A word
is a start piece, any number of inner pieces and an end, whether it was seen in training or not.  The forward
recursion sums all paths in log space.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from galeforce.config import new_run_dir
from galeforce.llm.slices import unpack_rows, write_slices
from galeforce.llm.texts import sorted_groups, split_words

WORD_START = "▁"
SLICE_BYTES = 12 << 20  # text scored at once
SMOOTHING = 0.1  # added to the count of each piece, and of each word in the plain word model


class Pieces(NamedTuple):
    """Log weights of pieces that start a word and of inner ones, and of a word's end ("")."""

    start: dict[str, float]
    inner: dict[str, float]
    prefixes: frozenset[str]

    @classmethod
    def weighted(cls, weights: dict[str, float]) -> Pieces:
        """``weights`` by piece; those of word starts sum to one, and so do those of the others."""
        sides: tuple[dict[str, float], dict[str, float]] = {}, {}
        for piece, weight in weights.items():
            sides[not piece.startswith(WORD_START)][piece] = weight
        start, inner = ({p: math.log(w / total) for p, w in side.items()} for side in sides if (total := sum(side.values())))
        return cls(start, inner, frozenset(p[:n] for p in weights for n in range(1, len(p) + 1)))


def vocabulary_pieces(model: bytes) -> Pieces:
    """The pieces of a sentencepiece file.  Its scores fall with the rank of a piece, and so do the first weights."""
    vocabulary = SentencePieceProcessor(model_proto=model)
    weights = {"": 1.0, WORD_START: 1.0}
    for i in range(vocabulary.get_piece_size()):
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i)):
            weights[vocabulary.id_to_piece(i)] = 1 / (10 - vocabulary.get_score(i))
    weights[""] = sum(w for p, w in weights.items() if not p.startswith(WORD_START)) / 2
    return Pieces.weighted(weights)


def _arcs(word: str, pieces: Pieces) -> Iterator[tuple[int, int, str, float]]:
    """Arcs (from, to, piece, log weight) of a word's lattice, by where they start."""
    text, size = WORD_START + word, len(word) + 1
    for begin in range(size):
        weights = pieces.inner if begin else pieces.start
        end, single = begin + 1, False
        while end <= size and (part := text[begin:end]) in pieces.prefixes:
            weight = weights.get(part)
            if weight is not None:
                single |= end == begin + 1
                yield begin, end, part, weight
            end += 1
        if not single:  # a character without a piece is spelled in bytes
            spelled = [f"<0x{b:02X}>" for b in text[begin].encode("utf-8", "replace")]
            yield begin, begin + 1, " ".join(spelled), sum(pieces.inner.get(b, -20.0) for b in spelled)


def _log_sum(values: list[float]) -> float:
    most = max(values)
    return most if len(values) == 1 else most + math.log(sum([math.exp(v - most) for v in values]))


def word_log_weight(word: str, pieces: Pieces) -> float:
    """Natural log of the summed weight of all segmentations of ``word``."""
    incoming: list[list[float]] = [[] for _ in range(len(word) + 2)]
    incoming[0].append(0.0)
    at, here = -1, 0.0
    for begin, end, _, weight in _arcs(word, pieces):
        if begin != at:
            at, here = begin, _log_sum(incoming[begin])
        incoming[end].append(here + weight)
    return _log_sum(incoming[len(word) + 1]) + pieces.inner[""]


def add_expected_pieces(word: str, count: float, pieces: Pieces, totals: dict[str, float]) -> None:
    """Add how often each piece is expected in ``count`` occurrences of ``word``."""
    arcs, size = list(_arcs(word, pieces)), len(word) + 1
    forward: list[list[float]] = [[] for _ in range(size + 1)]
    backward: list[list[float]] = [[] for _ in range(size + 1)]
    forward[0], backward[size] = [0.0], [0.0]
    before, after = [0.0] * (size + 1), [0.0] * (size + 1)
    at = -1
    for begin, end, _, weight in arcs:
        if begin != at:
            at, before[begin] = begin, _log_sum(forward[begin])
        forward[end].append(before[begin] + weight)
    at = size
    for begin, end, _, weight in reversed(arcs):
        if begin != at:
            at = begin
        if not after[end] and end < size:
            after[end] = _log_sum(backward[end])
        backward[begin].append(after[end] + weight)
    whole = _log_sum(forward[size])
    for begin, end, piece, weight in arcs:
        share = count * math.exp(before[begin] + weight + after[end] - whole)
        for part in piece.split(" ") if " " in piece else (piece,):
            totals[part] += share
    totals[""] += count


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each slice, with the answers for its words as packed numbers."""
    for group in sorted_groups(batches, "slice"):
        packed = [pa.array([group.column(name).to_numpy().tobytes()]) for name in ("known", "lattice")]
        yield pa.record_batch([group.column("slice")[:1], *packed], ["slice", "known", "lattice"])


def score_documents(docs: DataFrame, trains: Column, pieces: Pieces) -> DataFrame:
    """Log10 probability of every whole document under the lattice and under a plain word model.

    ``trains`` says which rows of ``docs`` are learned from.  Words are runs without white space with A-Z in
    lower case; each text, a null one too, has one end token more.  Returns for every row ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (counts with 0.1 added)
    and ``score``.  Repeated rows count each time.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "lattice-lm")
    slices = write_slices(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), trains.alias("trains")), f"{folder}/slices", SLICE_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data in zip(batch.column("slice").to_pylist(), batch.column("rows"), strict=True):
                rows = unpack_rows(data.as_py())
                words = split_words(pc.ascii_lower(rows.column("text")))
                learned = np.repeat(rows.column("trains").to_numpy(zero_copy_only=False), np.diff(words.starts))
                counts = np.bincount(words.codes[learned], minlength=len(words.vocabulary))
                yield pa.record_batch([pa.repeat(number, len(counts)), pa.array(np.arange(len(counts), dtype=np.int32)), words.vocabulary, pa.array(counts)], ["slice", "place", "word", "n"])

    slices.select("slice", "rows").mapInArrow(count, "slice long, place int, word string, n long").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    words.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    seen, types = totals.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = docs.where(trains).count()
    n_train, n_types = seen + ends, types + (ends > 0)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[str, float] = defaultdict(float)
        for batch in batches:
            for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist(), strict=True):
                add_expected_pieces(word, n, pieces, used)
        yield pa.record_batch([pa.array(list(used), pa.string()), pa.array(list(used.values()), pa.float64())], ["piece", "n"])

    # At most one row per piece of the vocabulary comes back.
    used = totals.where("n > 0").mapInArrow(expect, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect()
    weights = dict.fromkeys((*pieces.start, *pieces.inner), SMOOTHING)
    for piece, n in used:
        weights[piece] += n
    learned = Pieces.weighted(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lattice = [word_log_weight(w, learned) for w in batch.column("word").to_pylist()]
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(lattice, pa.float32())], ["word", "known", "lattice"])

    weighed = totals.mapInArrow(weigh, "word string, known long, lattice float")
    answers = words.select("slice", "place", "word").join(weighed, "word").select("slice", "place", "known", "lattice")
    told = answers.repartition("slice").sortWithinPartitions("slice", "place").mapInArrow(_packed, "slice long, known binary, lattice binary")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, *answers in zip(batch.column("rows"), batch.column("known"), batch.column("lattice"), strict=True):
                rows = unpack_rows(data.as_py())
                words = split_words(pc.ascii_lower(rows.column("text")))
                known, lattice = (np.frombuffer(a.as_py() or b"", kind) for a, kind in zip(answers, (np.int64, np.float32), strict=True))  # in the order of the vocabulary
                more = math.log10((seen + SMOOTHING) / (n_train + 2 * SMOOTHING))  # chance that a text goes on
                plain = np.log10((known + SMOOTHING) / (n_train + SMOOTHING * (n_types + 1)))

                def per_text(values: np.ndarray, last: float, words=words) -> pa.Array:
                    row = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
                    return pa.array(np.bincount(row, weights=values[words.codes], minlength=len(words.starts) - 1) + last)

                columns = [
                    rows.column("doc_id"),
                    pa.array(np.diff(words.starts) + 1),
                    per_text((known > 0).astype(float), float(ends > 0)).cast(pa.int64()),
                    pa.repeat(int(n_train), rows.num_rows),
                    per_text(plain, math.log10((ends + SMOOTHING) / (n_train + SMOOTHING * (n_types + 1)))),
                    per_text(lattice.astype(float) / math.log(10) + more, math.log10((ends + SMOOTHING) / (n_train + 2 * SMOOTHING))),
                ]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return slices.join(told, "slice", "left").select("rows", "known", "lattice").mapInArrow(score, schema)
