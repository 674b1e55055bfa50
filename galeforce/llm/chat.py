"""Chat conversations with typed content parts as one text each, with attachments and a loss mask.

Every turn is written between control strings.  A control string starts with ``<|`` and a letter; a text
that holds ``<|`` gets one more ``|`` after it, so no text can pass for control, and :func:`read_chats`
takes the extra one away again.  Images, audio and documents leave a numbered placeholder in the text
and an entry with their reference and the tokens they take once expanded.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
TURNS = re.compile(r"<\|turn\|>(.*?)<\|body\|>(.*?)<\|end\|>", re.DOTALL)
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document) \d+\|>")

# ``width`` and ``height`` in pixels, ``seconds`` of audio, ``pages`` of a document; ``ref`` says where the content lies.
PART = "struct<type string, text string, ref string, width int, height int, seconds double, pages int>"
TURN_SCHEMA = f"turn long, role string, parts array<{PART}>"
CHAT_SCHEMA = "conv_id long, formatted string, loss_spans array<struct<start int, stop int>>, attachments array<struct<number int, type string, ref string, tokens int>>"


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


@dataclass
class PartVisitor:
    """Flattens the parts of a conversation in order; numbers of attachments run through all its turns."""

    tile_pixels: int = 512
    tile_tokens: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 640
    attachments: list[dict] = field(default_factory=list)

    def flatten(self, parts: list[dict | None] | None) -> str:
        out, text = [], ""
        for part in parts or []:
            kind = (part or {}).get("type") or "text"
            if kind == "text":  # neighbouring texts are escaped as one
                text += (part or {}).get("text") or ""
            else:
                out += [escape(text), getattr(self, f"visit_{kind}")(part)]
                text = ""
        return "".join([*out, escape(text)])

    def visit_image(self, part: dict) -> str:
        tiles = math.ceil((part["width"] or 1) / self.tile_pixels) * math.ceil((part["height"] or 1) / self.tile_pixels)
        return self._attach(part, tiles * self.tile_tokens)

    def visit_audio(self, part: dict) -> str:
        return self._attach(part, math.ceil((part["seconds"] or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> str:
        return self._attach(part, (part["pages"] or 1) * self.tokens_per_page)

    def _attach(self, part: dict, tokens: int) -> str:
        number = len(self.attachments)
        self.attachments.append({"number": number, "type": part["type"], "ref": part["ref"], "tokens": tokens})
        return f"<|{part['type']} {number}|>"


def text_turns(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` as turns with one text part."""
    text = F.struct(F.lit("text").alias("type"), "text", *[F.lit(None).alias(n) for n in ("ref", "width", "height", "seconds", "pages")])
    return turns.select("conv_id", "turn", "role", F.array(text).cast(f"array<{PART}>").alias("parts"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``), its turns in order of ``turn``.

    Returns ``conv_id``, ``formatted``, ``loss_spans`` (code points of ``formatted`` that hold what an assistant
    says, from ``start`` to before ``stop``) and ``attachments``.  Null texts and roles count as empty; a turn
    without a number comes first, and turns with one number follow by role and content.  Repeated rows stay.
    Rows without a conversation id form one of their own.  A part type other than text, image, audio and
    document is an error.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation, said in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist(), strict=True):
                visitor, out, spans, size = PartVisitor(), [], [], 0
                for turn in said:
                    head, body = f"{TURN}{escape(turn['role'] or '')}{BODY}", visitor.flatten(turn["parts"])
                    if turn["role"] == "assistant":
                        spans.append({"start": size + len(head), "stop": size + len(head) + len(body)})
                    out += [head, body, END]
                    size += len(head) + len(body) + len(END)
                rows.append({"conv_id": conversation, "formatted": "".join(out), "loss_spans": spans, "attachments": visitor.attachments})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = to_arrow_schema(StructType.fromDDL(CHAT_SCHEMA))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))
    return ordered.mapInArrow(write, CHAT_SCHEMA)


def read_chats(chats: DataFrame) -> DataFrame:
    """What :func:`format_chats` wrote, read back from ``formatted`` and ``loss_spans`` alone.

    Returns ``conv_id``, ``turns`` (role and text, placeholders as written), ``loss_text`` (all text
    under the mask) and ``formatted_chars``.
    """
    schema = "conv_id long, turns array<struct<role string, text string>>, loss_text string, formatted_chars long"

    def plain(body: str) -> str:
        marks = PLACEHOLDER.findall(body)
        texts = [unescape(t) for t in PLACEHOLDER.split(body)]
        return "".join([t + m for t, m in zip(texts, [*marks, ""], strict=True)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.select(["conv_id", "formatted", "loss_spans"]).to_pylist():
                text = row["formatted"]
                turns = [{"role": unescape(role), "text": plain(body)} for role, body in TURNS.findall(text)]
                loss = "".join([plain(text[s["start"] : s["stop"]]) for s in row["loss_spans"]])
                rows.append({"conv_id": row["conv_id"], "turns": turns, "loss_text": loss, "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(read, schema)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of plain-text ``turns`` its length, and digests of its turns and loss text as read back."""
    chats = format_chats(text_turns(turns))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return read_chats(chats).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
