"""Rebuild conversations from event logs and render them for training."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_turn = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

RENDERED = "formatted string, loss array<struct<start: int, length: int>>"


def escape(text: str) -> str:
    """Put one more backslash into whatever could open a control string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role takes one line, so line breaks in it are written out as well."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def fold(events: list[tuple]) -> list[tuple[str, str]]:
    """The final messages after all events (kind, message, role, text), in order of message.

    ``message`` opens a message or writes it anew, ``delta`` adds to its end,
    ``edit`` replaces its text, and ``regenerate`` empties it and takes back
    all later ones.  A delta or edit of an unknown message opens it.  An event
    of another kind, or without one, counts as ``message``.
    """
    texts: dict[object, list] = {}
    for kind, message, role, text in events:
        if kind == "regenerate":
            for later in [m for m in texts if m > message]:
                del texts[later]
        held = texts.get(message)
        if kind == "delta" and held:
            held[1].append(text)
        else:
            texts[message] = [held[0] if held and role is None else role or "", [text]]
    return [(role, "".join(parts)) for _, (role, parts) in sorted(texts.items())]


def render(messages: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[dict]]:
    """Text with marked turns, and where the texts of the learned role lie, in code points."""
    out, at, loss = [], 0, []
    for role, text in messages:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == learned and body:
            loss.append({"start": at + len(head), "length": len(body)})
        out += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages that ``render`` was given."""
    return [(unescape_role(role), unescape(text)) for role, text in _turn.findall(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """Render each conversation of an event log: conv_id, formatted, loss.

    ``events`` has conv_id, seq (the order), kind, message (a long), role and
    text; other columns are ignored.  Null texts and roles count as empty, and
    events without a message number belong to message 0.  Ties in seq are
    taken in order of message, kind and text.  Events without conv_id form one
    conversation; an empty log has none.  ``loss`` lists the spans of
    ``formatted`` that a model is to learn: the assistant's texts.  A task
    holds the events of one conversation at a time.
    """
    kind = events.schema["conv_id"].dataType.simpleString()

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, out, size = None, [], [], 0
        names = ["conv_id", "formatted", "loss"]
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], ids), pa.array([r[1] for r in out], pa.string()), pa.array([r[2] for r in out], pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))], names)
        for batch in batches:
            ids = batch.schema.field(0).type
            for conv_id, *event in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and conv_id != current:
                    out.append((current, *render(fold(held))))
                    size, held = size + len(out[-1][1]), []
                    if size > 1 << 22:
                        yield batch_of()
                        out, size = [], 0
                current = conv_id
                held.append(tuple(event))
        if held:
            out.append((current, *render(fold(held))))
            yield batch_of()

    columns = [F.col("kind"), F.coalesce(F.col("message").cast("long"), F.lit(0)).alias("message"), F.col("role").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")]
    ordered = events.select("conv_id", "seq", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message", "kind", "text")
    return ordered.drop("seq").mapInArrow(conversations, f"conv_id {kind}, {RENDERED}")


def read_conversations(rendered: DataFrame) -> DataFrame:
    """Read rendered conversations back: conv_id, turns (role and text), learned (all text under the loss mask) and chars (the length rendered)."""
    kind = rendered.schema["conv_id"].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, loss = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(f)] for f in formatted]
            learned = ["".join(unescape(f[x["start"] : x["start"] + x["length"]]) for x in spans) for f, spans in zip(formatted, loss, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(learned, pa.string()), pa.array([*map(len, formatted)], pa.int64())], ["conv_id", "turns", "learned", "chars"])

    return rendered.select("conv_id", "formatted", "loss").mapInArrow(each, f"conv_id {kind}, turns array<struct<role: string, text: string>>, learned string, chars long")
