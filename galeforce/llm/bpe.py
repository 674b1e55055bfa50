"""Byte-pair encoding of whole texts by a walk over the trie of their distinct words.

A byte-pair encoding has a useful property: if a word's encoding ends in token t, then the tokens
before t are the encoding of the word without t.  So the *last token* of every prefix is all one
needs to know, and words that share a prefix share those states.  The encoder visits the distinct
words of a block in sorted order, which is the depth-first order of their trie, keeps the states of
the current path on a stack, and computes each shared prefix once.  A token can follow another
exactly if no merge across their border comes before the merges that complete them.

That takes time in proportion to a word's length, however long it is.  Most words are short Latin ones, and those are
encoded all together: as rows of a matrix, in which each turn does the next merge of every row.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from galeforce.llm.texts import gather_runs, split_words, text_slices

# Lower-case text of printable ASCII and Latin letters, and its pieces as the vocabulary's own split
# pattern gives them.  All other text goes through the file's normalizer and split pattern.
LATIN = re.compile("[!-~ß-öø-ɏ]+")
LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-zß-öø-ɏ0-9\n]+|\n")
_COMPLETE = 1 << 60
_NO_MERGE = np.iinfo(np.int32).max
# Words that a worker remembers before it forgets those it has not met for as long.
REMEMBERED = 150_000
KNOWN_PAIRS = 500_000  # pairs of tokens that it knows to fit, or not, before it starts anew
SLICE_BYTES = 8 << 20
SHORT = 40  # characters of a chunk up to which its words are merged as rows of a matrix
ROWS = 1 << 14  # words in such a matrix


class WordEncoder:
    """Encodes with a ``tokenizers`` JSON file whose BPE model marks word ends by a suffix.

    Words are separated by white space, which the file's normalizer and split pattern drop.  Special
    tokens in a text are recognised, as the tokenizers library does by default; none are added.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._json = tokenizer_json
        data = json.loads(tokenizer_json)
        model = data["model"]
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self.vocabulary: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        # Byte-level vocabularies write each byte as one visible character: itself, or the next free one.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self._byte_characters = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in visible)}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        # What every special token starts with; no chunk holds a line feed.
        self._special_start = os.path.commonprefix(list(self.special)) if self.special else "\n"
        self.tokens = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in self.special.items()}
        # Lengths of the tokens of three characters or more that end in the same three, longest first.
        reach: dict[str, set[int]] = defaultdict(set)
        for token in self.vocabulary:
            body = token.removesuffix(self.suffix)
            if len(body) > 2:
                reach[body[-3:] + token[len(body) :]].add(len(body))
        self._reach = {end: (*sorted(lengths, reverse=True), 2, 1) for end, lengths in reach.items()}
        self._ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (self.vocabulary[x] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            self._ranks[left, right] = rank
            self._parts.setdefault(self.vocabulary[self.tokens[left] + self.tokens[right]], (left, right, rank))
        size = max(self.tokens) + 1  # also stands for no token
        merges = np.array([(a * (size + 1) + b, self.vocabulary[self.tokens[a] + self.tokens[b]]) for a, b in self._ranks], dtype=np.int64).reshape(-1, 2)
        ranks = np.fromiter(self._ranks.values(), np.int32, len(self._ranks))
        order = np.argsort(merges[:, 0])
        self._no_token, self._pairs, self._pair_ranks = size, np.append(merges[order, 0], np.iinfo(np.int64).max), np.append(ranks[order], _NO_MERGE)
        self._merged = np.full(len(model["merges"]), size, dtype=np.int32)
        self._merged[ranks] = merges[:, 1]
        letters = [chr(self._byte_characters.get(b, b)) for b in range(256)]
        self._letters = np.array([[self.vocabulary.get(c + end, size) for c in letters] for end in ("", self.suffix)], dtype=np.int32)
        self._follows: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        # Ids of chunks met lately, and of those met before them.
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def __reduce__(self) -> tuple:
        return _encoder_of_worker, (self._json,)  # all tasks of a worker share what it has learned

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side of ``token`` while it is built, with the merge that ends each."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge, until = [(token, _COMPLETE)], self._parts.get(token)
            while until:
                edge.append((until[side], until[2]))
                until = self._parts.get(until[side])
            self._edges[token, side] = edge
        return edge

    def _can_follow(self, first: int, second: int) -> bool:
        left_side = self._edge(second, 0)
        for a, a_until in self._edge(first, 1):
            for b, b_until in left_side:
                rank = self._ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Token ids of each distinct word, given in the alphabet of the vocabulary's byte characters."""
        vocabulary, follows, reach, suffix = self.vocabulary, self._follows, self._reach, self.suffix
        last, begins = [-1], [0]  # of each prefix on the current path: its last token and where that starts
        encoded: dict[str, tuple[int, ...]] = {}
        previous = ""

        def find(text: str, end: int, tail: str) -> tuple[int, int]:
            """The last token of ``text[:end]`` and where it starts."""
            for length in reach.get(text[end - 3 : end] + tail, (2, 1)) if end > 2 else (2, 1)[2 - end :]:
                start = end - length
                if start < 0 or (token := vocabulary.get(text[start:end] + tail)) is None:
                    continue
                if not start:
                    return token, 0
                pair = last[start], token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = self._can_follow(*pair)
                if fits:
                    return token, start
            raise ValueError(f"the vocabulary lacks a character of {text!r}")

        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word), len(last) - 1)
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], begins[shared + 1 :]
            for end in range(shared + 1, len(word)):
                token, start = find(word, end, "")
                last.append(token)
                begins.append(start)
            token, start = find(word, len(word), suffix)
            ids = [token]
            while start:
                ids.append(last[start])
                start = begins[start]
            encoded[word] = tuple(reversed(ids))
            previous = word
        return encoded

    def _pieces(self, chunk: str) -> list[str | int]:
        """The words of a text without white space; a special token as its id."""
        low = chunk.lower()
        if self._special_start not in chunk and LATIN.fullmatch(low):
            found = [low] if low.isalpha() else LATIN_PIECES.findall(low)
            return found if low.isascii() else [p.encode().decode("latin-1").translate(self._byte_characters) for p in found]
        pieces: list[str | int] = []
        for part in self._special_pattern.split(chunk) if self._special_pattern else [chunk]:
            if part in self.special:
                pieces.append(self.special[part])
            elif part:
                pieces += [p for p, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(part))]
        return pieces

    def _encode_others(self, chunks: list[str]) -> list[bytes]:
        """Ids of chunks of any length and script."""
        if len(self._recent) > REMEMBERED:
            self._recent, self._older = {}, self._recent
        if len(self._follows) > KNOWN_PAIRS:
            self._follows.clear()
        recent, older = self._recent, self._older
        new = []
        for c in chunks:
            if c not in recent:
                if c in older:
                    recent[c] = older[c]
                else:
                    new.append(c)
        pieces = [self._pieces(c) for c in new]
        words = self.encode_words({p for ps in pieces for p in ps if isinstance(p, str)})
        for c, ps in zip(new, pieces, strict=True):
            recent[c] = array("I", [i for p in ps for i in (words[p] if isinstance(p, str) else (p,))]).tobytes()
        return [recent[c] for c in chunks]

    def _rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """When each pair of tokens is merged, or ``_NO_MERGE``."""
        pairs = first.astype(np.int64) * (self._no_token + 1) + second
        place = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[place] == pairs, self._pair_ranks[place], _NO_MERGE)

    def _merge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of short words in one array, and where each word's start."""
        starts = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        data = np.frombuffer(words.buffers()[2], np.uint8, starts[-1])
        letters = self._letters[0][data]
        letters[starts[1:] - 1] = self._letters[1][data[starts[1:] - 1]]
        if (letters == self._no_token).any():
            raise ValueError("the vocabulary lacks a character")
        sizes = np.diff(starts)
        order = np.argsort(sizes, kind="stable")
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # words, their numbers of tokens, and these
        for begin in range(0, len(order), ROWS):
            word = order[begin : begin + ROWS]
            column = np.arange(sizes[word[-1]] + 1)  # the last one stays empty
            inside = column < sizes[word, None]
            tokens = np.full(inside.shape, self._no_token, dtype=np.int32)
            tokens[inside] = letters[(starts[word, None] + column)[inside]]
            ranks = self._rank(tokens[:, :-1], tokens[:, 1:])
            while True:
                at = ranks.argmin(axis=1)
                rank = ranks[np.arange(len(word)), at]
                ended = rank == _NO_MERGE
                if ended.any():
                    left = tokens[ended]
                    done.append((word[ended], (left != self._no_token).sum(axis=1), left[left != self._no_token]))
                    word, tokens, ranks, at, rank = (x[~ended] for x in (word, tokens, ranks, at, rank))
                if not len(word):
                    break
                row = np.arange(len(word))
                kept = np.ones(tokens.shape, dtype=bool)
                kept[row, at + 1] = False
                tokens[row, at] = self._merged[rank]
                tokens = tokens[kept].reshape(len(word), -1)
                kept[row, at + 1] = True
                kept[row, at] = False
                ranks = ranks[kept[:, :-1]].reshape(len(word), -1)
                ranks[row, at] = self._rank(tokens[row, at], tokens[row, at + 1])
                some = np.flatnonzero(at)
                ranks[some, at[some] - 1] = self._rank(tokens[some, at[some] - 1], tokens[some, at[some]])
        word, counts, ids = (np.concatenate(c) for c in zip(*done, strict=True))
        return gather_runs(ids.astype("<u4"), np.concatenate([[0], np.cumsum(counts)]), np.argsort(word))

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks in one array, and where each chunk's ids start."""
        if not chunks:
            return np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)
        low = [c.lower() for c in chunks]
        other = [i for i, c in enumerate(low) if len(c) > SHORT or self._special_start in chunks[i] or not LATIN.fullmatch(c)]
        for i in other:
            low[i] = ""
        pieces = pa.array(LATIN_PIECES.findall("\n".join([*low, ""])), pa.string()).dictionary_encode()  # a line feed ends each chunk
        codes, words = pieces.indices.to_numpy(), pieces.dictionary
        ends = codes == pc.index(words, "\n").as_py()
        ids, starts = self._merge_words(words)
        ids, starts = gather_runs(ids, starts, codes[~ends])
        starts = np.append(0, starts[np.cumsum(~ends)[ends]])
        if not other:
            return ids, starts
        more = self._encode_others([chunks[i] for i in other])
        which = np.arange(len(chunks))
        which[other] = len(chunks) + np.arange(len(other))
        return gather_runs(np.concatenate([ids, np.frombuffer(b"".join(more), dtype="<u4")]), np.concatenate([starts, starts[-1] + np.cumsum([len(m) // 4 for m in more])]), which)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start.  A null text has none."""
        words = split_words(texts)
        ids, starts = self.encode_chunks(words.vocabulary.to_pylist())
        all_ids, ends = gather_runs(ids, starts, words.codes)
        return all_ids, ends[words.starts]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` joined by spaces, as a tokenizers file without a decoder gives them."""
        return " ".join([self.tokens[i] for i in ids])

    def decoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """:meth:`encode` and the decoded texts; each distinct chunk is encoded and decoded once."""
        words = split_words(texts)
        ids, starts = self.encode_chunks(words.vocabulary.to_pylist())
        flat, ends = ids.tolist(), starts.tolist()
        back = pa.array([self.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())
        said = (starts[1:] > starts[:-1])[words.codes]  # a chunk of rare white space has no tokens
        places = np.concatenate([[0], np.cumsum(said)])[words.starts]
        lists = pa.ListArray.from_arrays(places.astype(np.int32), back.take(pa.array(words.codes[said])))
        all_ids, ends = gather_runs(ids, starts, words.codes)
        return all_ids, ends[words.starts], pc.binary_join(lists, " ")


@lru_cache(maxsize=2)
def _encoder_of_worker(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def binary_runs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """``values[starts[i]:starts[i + 1]]`` as the i-th binary value."""
    values = np.ascontiguousarray(values)
    offsets = (starts * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def encode_documents(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Token ids and decoded text of every whole document.

    Returns ``doc_id``, ``token_ids`` (binary: little-endian unsigned 32-bit ids) and ``decoded``.  A null
    or empty text has no tokens and decodes to an empty string.  Repeated rows are encoded alike, and
    columns besides ``doc_id`` and ``text`` are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, starts, decoded = encoder.decoded(part.column("text"))
            yield pa.record_batch([part.column("doc_id"), binary_runs(ids, starts), decoded], ["doc_id", "token_ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids binary, decoded string")
