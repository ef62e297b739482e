"""Conversations rebuilt from event logs and rendered for training.

A log holds what happened to each message: parts of a streamed text, edits and
regenerations. Logs are partitioned by conversation and sorted by sequence; one
pass folds the events into final messages and renders them with a template.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.workers import map_batches

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
LOG_COLUMNS = ("conv_id", "seq", "message_id", "kind", "role", "text")
SCHEMA = ("conv_id bigint, n_turns bigint, formatted string, "
          "loss_spans array<struct<start:bigint,end:bigint>>")
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])

OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without any control string: a backslash enters each ``<|``, and
    one more where there were some, so that ``unescape`` gives the text back."""
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line, reversibly."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold(events: Iterable[tuple[int | None, str, str, str]]) -> list[tuple[str, str]]:
    """Final (role, text) of each message, in the order they first appear.

    Events are (message_id, kind, role, text) in sequence. ``message`` and
    ``edit`` set the whole text, ``delta`` adds to it, ``regenerate`` empties it
    before new deltas, and ``delete`` removes the message. The last non-empty
    role counts. Unknown kinds change nothing.
    """
    messages: dict = {}
    for message, kind, role, text in events:
        if kind == "delete":
            messages.pop(message, None)
            continue
        if kind not in ("message", "edit", "delta", "regenerate"):
            continue
        state = messages.setdefault(message, ["", []])
        state[0] = role or state[0]
        if kind == "delta":
            state[1].append(text)
        else:
            state[1] = [] if kind == "regenerate" else [text]
    return [(role, "".join(parts)) for role, parts in messages.values()]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation in its template, and the (start, end) code points of the
    texts to train on."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        begin = at + len(head)
        if role == TRAINED_ROLE:
            spans.append((begin, begin + len(body)))
        parts += [head, body, END, "\n"]
        at = begin + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a rendered conversation."""
    return [(unescape_role(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(log: DataFrame) -> DataFrame:
    """Render every conversation of an event log with ``LOG_COLUMNS``.

    One row per conversation: its final turns in order, rendered, and the spans
    under the loss mask, which cover exactly the assistant's texts. Null texts
    and roles are empty. Events with one sequence number are taken by message id,
    kind and text. Rows without a conversation id form one conversation with a
    null id. An empty log gives no rows. A task holds one conversation at a time.
    """
    def events(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conversation, own in groupby(events(batches), key=lambda event: event[0]):
            messages = fold(event[2:] for event in own)
            rows.append((conversation, len(messages), *render(messages)))
            if len(rows) == 1000:
                yield to_batch(rows)
                rows = []
        if rows:
            yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, turns, texts, spans = zip(*rows)
        spans = [[{"start": a, "end": b} for a, b in own] for own in spans]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(turns, pa.int64()), pa.array(texts, pa.string()),
             pa.array(spans, pa.list_(SPAN))], names=["conv_id", "n_turns", "formatted", "loss_spans"])

    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("kind", "role", "text")]
    ordered = (log.select(F.col("conv_id").cast("bigint"), "seq", "message_id", *text)
               .repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message_id", "kind", "text"))
    return map_batches(ordered, run, SCHEMA)


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns and trained texts that rendered conversations hold:
    (conv_id, turns, loss_text, formatted_chars)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in texts]
            loss = ["".join(unescape(text[s["start"]:s["end"]]) for s in own)
                    for text, own in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                 pa.array(loss, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                names=["conv_id", "turns", "loss_text", "formatted_chars"])

    return map_batches(formatted.select("conv_id", "formatted", "loss_spans"), run,
                       "conv_id bigint, turns array<struct<role:string,text:string>>, loss_text string, "
                       "formatted_chars bigint")


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and trained text read back from the
    rendered form, to compare with the source or another run."""
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
