"""Chat conversations as training text, with typed content parts and a loss mask.

A turn's content is a list of parts: text, image, audio or document. A visitor
flattens them in order into text; every attachment leaves a placeholder and a
record of what it refers to and how many tokens it expands to. Turns are marked
with control strings. What looks like one inside a text is escaped, so the
original turns can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind: string, text: string, reference: string, units: int>>"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with no control string in it: every ``<|`` gets a backslash, ``<\\|`` one more, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(line))


@dataclass
class PartVisitor:
    """Flattens content parts. An attachment takes ``tokens[kind]`` tokens per unit (tile, second, page)."""

    tokens: dict[str, int]
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict[str, str | int | None]] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        kind = part["kind"] or "text"
        if kind == "text":
            self.pieces.append(escape(part["text"] or ""))
        elif kind in self.tokens:
            self.attach(kind, part)
        else:
            raise ValueError(f"unknown kind of content: {kind}")

    def attach(self, kind: str, part: dict) -> None:
        count = self.tokens[kind] * max(1, part["units"] or 1)
        self.attachments.append({"kind": kind, "reference": part["reference"], "n_tokens": count,
                                 "at": sum(map(len, self.pieces))})
        self.pieces.append(f"<|{kind}|>")


@dataclass(frozen=True)
class ChatTemplate:
    """Roles whose text is learned from, and tokens per unit of an attachment."""

    learned_roles: tuple[str, ...] = ("assistant",)
    image_tokens: int = 256
    audio_tokens: int = 25
    document_tokens: int = 1024

    def visitor(self) -> PartVisitor:
        return PartVisitor({"image": self.image_tokens, "audio": self.audio_tokens, "document": self.document_tokens})


def text_parts(text: str = "text"):
    """A content column with one text part, from a plain text column."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).cast("string").alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units")))


def formatted_turns(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Every turn as training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PARTS``);
    further columns are ignored. Returns ``conv_id``, ``turn``, ``formatted``,
    ``loss_start`` and ``loss_end`` (the characters learned from; equal if none)
    and ``attachments``, whose ``at`` counts characters from the start of the content. The texts of a conversation's turns, in order, are its
    training text. A null role counts as empty, and so do null parts and texts.
    """
    attachments = "array<struct<kind: string, reference: string, n_tokens: int, at: int>>"
    attachment_type = pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("n_tokens", pa.int32()), ("at", pa.int32())]))

    def format_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, ends, attached = [], [], [], []
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
                visitor = template.visitor()
                for part in parts or []:
                    visitor.visit(part)
                head, content = f"<|im_start|>{_role_line(role or '')}\n", "".join(visitor.pieces)
                texts.append(f"{head}{content}<|im_end|>\n")
                starts.append(len(head))
                ends.append(len(head) + (len(content) if role in template.learned_roles else 0))
                attached.append(visitor.attachments)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(texts, pa.string()), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32()), pa.array(attached, attachment_type)],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts").mapInArrow(
        format_turns, f"conv_id long, turn long, formatted string, loss_start int, loss_end int, attachments {attachments}")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in a training text."""
    return [(_role_of(role), unescape(content)) for role, content in _TURN.findall(formatted)]


@dataclass
class _Digest:
    """What has been read of one conversation so far."""

    conv_id: int
    turns: int = 0
    chars: int = 0
    loss_chars: int = 0
    everything: object = field(default_factory=hashlib.sha256)
    learned: object = field(default_factory=hashlib.sha256)

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in read_turns(formatted):
            self.everything.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            self.turns += 1
        learned = unescape(formatted[start:end])
        self.learned.update(learned.encode("utf-8", "surrogatepass"))
        self.loss_chars += len(learned)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.everything.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what reads back from each conversation's training text.

    Takes what ``formatted_turns`` returns. Returns ``conv_id``, ``n_turns``,
    ``turns_sha256`` (role, newline, text, newline of every turn), ``loss_chars``
    and ``loss_sha256`` (the text learned from) and ``formatted_chars``. Turns of
    equal number are read in the order of their texts. A conversation streams
    through its task, so a very long one needs no more memory than a short one.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Digest | None = None
        for batch in batches:
            done = []
            for conv_id, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(conv_id)
                now.add(formatted, start, end)
            yield _batch(done)
        if now:
            yield _batch([now.row()])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        values = zip(*rows) if rows else [[]] * len(columns)
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=columns)

    return formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "formatted").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
