"""Turn conversations of typed parts into training text, and read it back.

A turn is a list of parts: text, image, audio or document.  A visitor writes
them in order into one string: text as it is, everything else as a numbered
placeholder, with the reference and the number of tokens that the placeholder
stands for kept beside the text.

    <|im_start|>role
    text<|im_end|>

Markers start with ``<|``.  Where a text has ``<``, any number of backslashes
and ``|``, one more backslash goes in, so no text can close its turn or open
another, and taking one out again gives the text back.  The loss mask covers
what assistants say, without markers.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precis.functions.shipping import ship_by_value
from precis.llm.frames import runs, slices

ship_by_value(__name__)

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
PATCH = 28
AUDIO_TOKENS_A_SECOND = 25
TOKENS_A_PAGE = 1024
CONTROL = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role stands on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@dataclass
class PartWriter:
    """Visits the parts of one turn in order."""

    pieces: list[tuple[bool, str]] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        """An unknown or missing kind is text."""
        getattr(self, f"visit_{part.get('kind')}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        before = self.pieces.pop()[1] if self.pieces and not self.pieces[-1][0] else ""
        self.pieces.append((False, before + (part.get("text") or "")))

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part.get(side) or PATCH) / PATCH) for side in ("width", "height"))
        self.attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part.get("seconds") or 0) * AUDIO_TOKENS_A_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part.get("pages") or 1) * TOKENS_A_PAGE)

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": kind, "ref": part.get("ref"), "tokens": tokens})
        self.pieces.append((True, f"<|{kind}_{len(self.attachments)}|>"))

    def text(self) -> str:
        """Texts that follow each other are escaped as one, so a marker can't be built from two of them."""
        return "".join(part if marker else escape(part) for marker, part in self.pieces)


ATTACHMENTS = "array<struct<kind: string, ref: string, tokens: long>>"
ATTACHMENT_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))


def write_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        formatted, starts, ends, attached = [], [], [], []
        for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
            writer = PartWriter()
            for part in parts or ():
                writer.visit(part or {})
            head, body = f"{OPEN}{escape_role(role or '')}\n", writer.text()
            formatted.append(head + body + CLOSE)
            starts.append(len(head))
            ends.append(len(head) + (len(body) if role == "assistant" else 0))
            attached.append(writer.attachments)
        yield pa.record_batch([batch.column("conv_id"), batch.column("turn"), pa.array(formatted, pa.string()),
                               pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(attached, ATTACHMENT_TYPE)],
                              ["conv_id", "turn", "formatted", "loss_start", "loss_end", "attachments"])


def formatted_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, formatted, loss_start, loss_end, attachments for each row of ``turns``.

    ``turns`` has conv_id, turn, role and either ``parts`` (an array of PART)
    or plain ``text``.  The formatted turns of a conversation, one after the
    other, are its training text; the loss covers code points loss_start up to
    loss_end of a turn, none unless an assistant speaks.  Null roles, texts and
    parts read as empty.
    """
    if "parts" not in turns.columns:
        part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
        turns = turns.withColumn("parts", F.array(part))
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "parts")
            .mapInArrow(write_turns, "conv_id long, turn long, formatted string, loss_start int, loss_end int, "
                                     f"attachments {ATTACHMENTS}"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders stay in the text."""
    role, body = TURN.fullmatch(formatted).groups()
    return unescape_role(role), unescape(body)


def digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by conversation and turn to a row for each conversation, holding one turn at a time."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_attachments",
             "attached_tokens"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), *[pa.int64()] * 3]
    current, held, out = None, None, []

    def finished() -> list:
        return [current[0], held["turns"], held["all"].hexdigest(), held["loss"], held["said"].hexdigest(), held["chars"],
                held["files"], held["tokens"]]

    for batch in slices(batches, "formatted"):
        for row in batch.to_pylist():
            if current != (row["conv_id"],):
                if held:
                    out.append(finished())
                current = (row["conv_id"],)
                held = {"turns": 0, "all": hashlib.sha256(), "loss": 0, "said": hashlib.sha256(), "chars": 0, "files": 0,
                        "tokens": 0}
            role, text = read_turn(row["formatted"])
            said = unescape(row["formatted"][row["loss_start"]:row["loss_end"]])
            held["turns"] += 1
            held["all"].update(f"{role}\n{text}\n".encode())
            held["loss"] += len(said)
            held["said"].update(said.encode())
            held["chars"] += len(row["formatted"])
            held["files"] += len(row["attachments"])
            held["tokens"] += sum(a["tokens"] for a in row["attachments"])
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out = []
    if held:
        yield pa.record_batch([pa.array([v], t) for v, t in zip(finished(), types)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """A row for each conversation, read back from its formatted turns.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (of all text under the loss mask),
    formatted_chars, n_attachments and attached_tokens.  Turns are taken by
    number, nulls first, and equal numbers by their formatted text; repeated
    rows are turns of their own.  Rows without conv_id are one conversation.
    """
    return (formatted_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(digest_conversations, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                              "loss_sha256 string, formatted_chars long, n_attachments long, "
                                              "attached_tokens long"))
