"""Conversations as training text: turns of typed parts, marked reversibly.

A turn is one segment of text: a start mark with the role, the content and an
end mark.  A visitor flattens the content's parts in order: text is escaped,
other parts become numbered placeholders, and each attachment is recorded with
the number of tokens it expands to.  The loss mask covers what assistants say.

Texts that hold control strings themselves get a backslash inside each, which
reading back removes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmpulse.llm.words import by_batch

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
#: Where a control string continues after its first character, with any backslashes that escaping has put there.
CONTROL = regex.compile(r"([\[<])(\\*)(?=/?INST\]|/?s>|(?:image|audio|document)#\d+>)")
ESCAPED = regex.compile(r"([\[<])\\(\\*)(?=/?INST\]|/?s>|(?:image|audio|document)#\d+>)")
PLACEHOLDER = regex.compile(r"<(?:image|audio|document)#\d+>")
#: Pixels along a patch, seconds of sound and pages that give one token, or tokens for one.
PATCH, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 14, 25, 600
#: A part holds text, or a reference with the width and height in pixels, the seconds or the pages in ``extent``.
PART = "struct<kind: string, text: string, reference: string, extent: array<double>>"
ATTACHMENT = "struct<kind: string, reference: string, tokens: bigint>"


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


class PartVisitor:
    """Flattens the parts of one turn, in order, into text and ``attachments``.

    An attachment without an extent expands to no tokens.
    """

    def __init__(self):
        self.done: list[str] = []
        self.text: list[str] = []
        self.attachments: list[dict] = []

    def content(self) -> str:
        """All parts so far.  Neighbouring texts are escaped as one, as a control string may span them."""
        self.done.append(escape("".join(self.text)))
        self.text = []
        return "".join(self.done)

    def visit(self, part: dict) -> None:
        handler = getattr(self, f"visit_{part['kind']}", None)
        if handler is None:
            raise ValueError(f"unknown kind of content: {part['kind']}")
        handler(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        width, height = part["extent"] or (0, 0)
        self.attach(part, math.ceil(width / PATCH) * math.ceil(height / PATCH))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["extent"] or (0,))[0] * TOKENS_PER_SECOND))

    def visit_document(self, part: dict) -> None:
        self.attach(part, math.ceil((part["extent"] or (0,))[0]) * TOKENS_PER_PAGE)

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "reference": part["reference"], "tokens": tokens})
        self.done = [self.content(), f"<{part['kind']}#{len(self.attachments)}>"]


def format_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, formatted, loss_start, loss_end and attachments of every turn.

    Needs conv_id, turn, role and text; an optional column ``parts`` (an array
    of PART) replaces the text where it isn't null.  Null roles and texts are
    empty.  loss_start and loss_end bound, in code points of ``formatted``,
    what an assistant says; other turns have an empty range.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
                        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("reference", pa.string()), ("tokens", pa.int64())])))])
    parts = F.col("parts") if "parts" in conversations.columns else F.lit(None)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            out = {name: [] for name in schema.names} | {"conv_id": batch.column("conv_id"), "turn": batch.column("turn")}
            for role, text, own in zip(*(batch.column(n).to_pylist() for n in ("role", "text", "parts"))):
                visitor = PartVisitor()
                for part in own if own is not None else [{"kind": "text", "text": text}]:
                    visitor.visit(part)
                head, content = f"{OPEN}{escape(role or '')}{CLOSE}", visitor.content()
                out["formatted"].append(head + content + END)
                out["loss_start"].append(len(head))
                out["loss_end"].append(len(head) + len(content) * (role == "assistant"))
                out["attachments"].append(visitor.attachments)
            yield out

    return conversations.select("conv_id", "turn", "role", "text", parts.cast(f"array<{PART}>").alias("parts")).mapInArrow(
        lambda b: by_batch(formatted(b), schema), f"conv_id bigint, turn bigint, formatted string, loss_start int, loss_end int, attachments array<{ATTACHMENT}>")


def read_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn; placeholders stay in the text."""
    role, _, content = formatted.removeprefix(OPEN).removesuffix(END).partition(CLOSE)
    return unescape(role), unescape(content)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    per turn), loss_chars and loss_sha256 (of the text under the loss mask),
    formatted_chars and attachment_tokens.  Turns are taken by number, null
    first, then by their text; a repeated row counts again.  A conversation
    streams through its task turn by turn and is never held as a whole.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("attachment_tokens", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(n).to_pylist() for n in ("conv_id", "formatted", "loss_start", "loss_end", "tokens")))

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, turns in groupby(rows(batches), key=lambda r: r[0]):
            all_text, loss = hashlib.sha256(), hashlib.sha256()
            n = loss_chars = chars = attached = 0
            for _, formatted, start, end, tokens in turns:
                role, text = read_turn(formatted)
                all_text.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                said = unescape(formatted[start:end])
                loss.update(said.encode("utf-8", "surrogatepass"))
                n, loss_chars, chars, attached = n + 1, loss_chars + len(said), chars + len(formatted), attached + tokens
            yield dict(zip(schema.names, ([x] for x in (conv_id, n, all_text.hexdigest(), loss_chars, loss.hexdigest(), chars, attached))))

    tokens = F.aggregate("attachments", F.lit(0).cast("bigint"), lambda s, a: s + a["tokens"])
    return (turns.withColumn("tokens", tokens).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_end", "tokens")
            .mapInArrow(lambda b: by_batch(merged(digested(b), 1000), schema),
                        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, attachment_tokens bigint"))


def merged(rows: Iterator[dict], size: int) -> Iterator[dict]:
    """Join the columns of up to ``size`` rows."""
    held: dict[str, list] = {}
    for row in rows:
        for name, values in row.items():
            held.setdefault(name, []).extend(values)
        if len(next(iter(held.values()))) >= size:
            yield held
            held = {}
    if held:
        yield held
