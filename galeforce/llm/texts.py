"""Whole texts as Arrow blocks: bounded slices, and words as codes into a block's vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array

# Text worked on at once in a Python worker.  A longer text is a slice of its own.
SLICE_BYTES = 24 << 20


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are text i's words, as positions in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Regroup Arrow batches into ones that hold about ``max_bytes`` of text, whole rows only."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(int(np.searchsorted(ends, before + max_bytes - size, "right")), start + (not held))
            if stop > start:
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1]) - before
                start = stop
            if start < batch.num_rows:
                yield _joined(held)
                held, size = [], 0
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def split_words(texts: pa.Array) -> Words:
    """Maximal runs of characters other than space, tab and the line-break controls, unchanged.  A null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    codes, starts = coded.indices.to_numpy(), starts - starts[0]
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty string there
        kept = codes != empty
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return Words(codes, starts, coded.dictionary)


def gather_runs(values: np.ndarray, starts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[starts[w]:starts[w + 1]]`` for each w of ``which``; also where each begins."""
    lengths = (starts[1:] - starts[:-1])[which]
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    index = np.repeat(starts[:-1][which] - ends[:-1], lengths)
    index += np.arange(ends[-1])
    return values[index], ends


def word_hashes(words: Words) -> np.ndarray:
    """64-bit hashes of the vocabulary's words, the same in every process."""
    return hash_array(words.vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def sorted_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows with equal ``keys``, one batch for each, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [pc.fill_null(batch.column(k), 0) for k in keys]
        cuts = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            cuts |= pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(cuts) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            key = tuple(c[start].as_py() for c in columns)
            if held and key != last:
                yield _joined(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = key
    if held:
        yield _joined(held)
