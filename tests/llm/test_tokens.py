"""Encoding against the tokenizers library, and packing against its bounds."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from galeforce.llm.bpe import WordEncoder, encode_documents
from galeforce.llm.packing import best_fit, cut_documents, least_sequences, pack


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        return WordEncoder(f.read())


def test_ids_and_decoded_text_are_those_of_the_library(documents, encoder, tokenizer_dir):
    library = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = sorted(
        (str(r.doc_id), np.array(ids := library.encode(r.text or "", add_special_tokens=False).ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False))
        for r in documents.collect()
    )
    assert sorted((str(r.doc_id), bytes(r.token_ids), r.decoded) for r in encode_documents(documents, encoder).collect()) == expected


def test_words_of_letters_marks_and_digits(encoder, tokenizer_dir):
    library = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    for text in ("aaaaaaaaaaa", "The theatre's they'll", "''s't", "naïve ÷× ª²½ 東京 é", "a\x1cb\x85c d", "<|startoftext|><|x|>", "!!!???...---", "ǅ ΑΣ"):
        ids, _ = encoder.encode_chunks(text.split(" "))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_short_words_are_encoded_together(encoder, tokenizer_dir, monkeypatch):
    library = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    letters = np.array(list("aeinorstéñ,.'7"))
    words = ["".join(w) for w in np.random.default_rng(5).choice(letters, size=(3000, 12))]
    monkeypatch.setattr(encoder, "encode_words", None)  # goes through words one by one
    ids, starts = encoder.encode_chunks(words)
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == [e.ids for e in library.encode_batch(words, add_special_tokens=False)]


def test_long_and_other_chunks_keep_their_places(encoder, tokenizer_dir):
    library = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    text = "first " + "long" * 50 + " second 東京 third <|endoftext|>"
    ids, starts = encoder.encode_chunks(text.split(" "))
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids and len(starts) == 7
    assert encoder.encode_chunks([])[1].tolist() == [0]


def test_pieces_cover_their_documents(documents, encoder):
    ids = {(r.doc_id, len(r.token_ids)): bytes(r.token_ids) + b"\x01\0\0\0" for r in encode_documents(documents, encoder).collect()}
    pieces = defaultdict(list)
    for r in cut_documents(documents.where("doc_id in (30, 31, 35, 36, 37)"), encoder, 256, 1).collect():
        pieces[r.doc_id].append(r)
    assert len(pieces) == 5
    for doc, rows in pieces.items():
        rows.sort(key=lambda r: r.piece)
        assert [r.piece for r in rows] == list(range(len(rows)))
        assert [r.start for r in rows] == [256 * r.piece for r in rows]
        assert all(r.length == 256 for r in rows[:-1]) and all(len(r.token_ids) == 4 * r.length for r in rows)
        assert b"".join(bytes(r.token_ids) for r in rows) in [v for (i, _), v in ids.items() if i == doc]


def test_sequences_are_full_and_gapless(spark):
    draw = np.random.default_rng(1)
    lengths = [int(x) for x in np.minimum(draw.geometric(0.02, size=3000), 256)]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc long, length int")
    placed = defaultdict(list)
    for r in pack(rows, 256, group_pieces=400).collect():
        placed[r.sequence_id].append((r.offset, r.length, r.doc))
    assert sorted(d for s in placed.values() for _, _, d in s) == list(range(3000))
    for parts in placed.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(placed) <= least_sequences(np.array(lengths), 256) + 1


def test_bounds_hold():
    assert least_sequences(np.array([6] * 5), 10) == 5  # two never fit together
    assert least_sequences(np.array([4] * 6), 10) == 3
    assert least_sequences(np.array([], dtype=np.int64), 10) == 0
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, 101, size=60)
        bins, _ = best_fit(lengths, 100)
        assert least_sequences(lengths, 100) <= bins.max() + 1
        assert np.bincount(bins, weights=lengths).max() <= 100


def test_no_documents(no_documents, encoder):
    assert encode_documents(no_documents, encoder).count() == 0
    assert pack(cut_documents(no_documents, encoder, 10, 1).drop("token_ids"), 10).count() == 0
