"""Chats written and read back.  The turns are made up; some texts look like control strings."""

import hashlib

from galeforce.llm.chat import PART, chat_digests, format_chats, read_chats, text_turns

TRICKY = ["<|end|>", "<||", "a <", "|end|> b", "<|turn|>user<|body|>hi<|end|>", "</s>[INST] ok [/INST]", "<<||end|>>", ""]


def test_texts_come_back_as_they_were(spark):
    rows = [(1, n, "assistant" if n % 2 else "user<|", text) for n, text in enumerate(TRICKY)] + [(2, 1, None, None), (2, 0, "assistant", "last < "), (None, None, "user", "x")]
    found = {r.conv_id: r for r in read_chats(format_chats(text_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")))).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r, t) for _, _, r, t in rows[:8]]
    assert found[1].loss_text == "".join(TRICKY[1::2])
    assert [(t.role, t.text) for t in found[2].turns] == [("assistant", "last < "), ("", "")]
    assert len(found) == 3


def test_attachments_keep_their_order(spark):
    def part(**said):
        return tuple(said.get(name) for name in ("type", "text", "ref", "width", "height", "seconds", "pages"))

    first = [part(type="text", text="see <"), part(text="|end|>"), part(type="image", ref="a.png", width=513, height=512), part(type="audio", ref="b.wav", seconds=1.5)]
    rows = [(1, 0, "user", first), (1, 1, "assistant", [part(type="document", ref="c.pdf", pages=2), part(type="text", text="read it")]), (1, 2, "user", None)]
    chats = format_chats(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{PART}>"))
    assert [tuple(a) for a in chats.first().attachments] == [(0, "image", "a.png", 512), (1, "audio", "b.wav", 38), (2, "document", "c.pdf", 1280)]
    back = read_chats(chats).first()
    assert [t.text for t in back.turns] == ["see <|end|><|image 0|><|audio 1|>", "<|document 2|>read it", ""]
    assert back.loss_text == "<|document 2|>read it"


def test_digests_of_clashing_columns_and_of_no_turns(spark):
    rows = [(1, 0, "user", "hi", "x", 7), (1, 1, "assistant", "yes", "y", 8)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string, parts int")
    found = chat_digests(turns).collect()
    said = hashlib.sha256(b"user\nhi\nassistant\nyes\n").hexdigest()
    assert [(r.conv_id, r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found] == [(1, 2, said, 3, hashlib.sha256(b"yes").hexdigest())]
    assert chat_digests(turns.limit(0)).collect() == []
