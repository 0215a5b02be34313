"""Conversations as training texts, with the parts that the model learns to write.

The default format marks each turn with control strings. Where a text itself holds such strings,
they are escaped, so no text can pass for a turn, and the conversation can be read back exactly.

Turns are sorted by conversation and rendered one after the other; long conversations are returned
in several parts. Memory therefore depends on the longest turn, not on the longest conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.template import compile_template

PART_CHARS = 1_000_000
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
CHAT_FORMAT = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape | one_line }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """The text without any `<|`, so that it holds no control string; `unescape` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def one_line(escaped: str) -> str:
    return escaped.replace("\n", "\\n")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: "\n" if found[1] == "n" else found[1], text)


def format_conversations(turns: DataFrame, template: str = CHAT_FORMAT) -> DataFrame:
    """Render `turns` (conv_id, turn, role, text) with a template over `messages`, whose items have role and text.

    Returns one or more rows per conversation: conv_id, part (from 0), text and learned, the spans of
    `text` that the model learns to write (code points, end exclusive). A conversation's parts follow
    each other within one partition, and no span, control string or escape is cut. Null roles and texts
    read as empty, rows without a conv_id are one conversation, and turns with equal numbers are ordered
    by role and text. Other columns are ignored.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape, "one_line": one_line})
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

        def parts() -> Iterator[tuple]:
            for conv_id, own in groupby(rows, key=lambda row: row[0]):
                part, at, texts, spans = 0, 0, [], []
                for text, learned in write({"messages": ({"role": role, "text": text} for _, role, text in own)}):
                    if at > PART_CHARS and not learned:
                        yield conv_id, part, "".join(texts), spans
                        part, at, texts, spans = part + 1, 0, [], []
                    if learned and text:
                        spans.append({"start": at, "end": at + len(text)})
                    texts.append(text)
                    at += len(text)
                yield conv_id, part, "".join(texts), spans

        waiting, size = [], 0
        for row in parts():
            waiting.append(row)
            size += len(row[2])
            if size > PART_CHARS:
                yield batch_of(waiting, span)
                waiting, size = [], 0
        yield batch_of(waiting, span)

    def batch_of(rows: list[tuple], span: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in
                                           zip(columns, (pa.int64(), pa.int64(), pa.string(), span))],
                                          names=["conv_id", "part", "text", "learned"])

    return (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(render, "conv_id long, part long, text string, learned array<struct<start: long, end: long>>"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and describe each by digests.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn), loss_chars and
    loss_sha256 (the texts that the model learns to write, one after the other) and formatted_chars.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches
                for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "learned"))))
        found = []
        for conv_id, parts in groupby(rows, key=lambda row: row[0]):
            turns, loss, rest = hashlib.sha256(), hashlib.sha256(), ""
            n_turns = loss_chars = chars = 0
            for _, text, spans in parts:
                chars += len(text)
                for span in spans:
                    learned = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(learned)
                    loss.update(learned.encode())
                *whole, rest = (rest + text).split(TURN_END)
                for turn in whole:
                    role, _, said = turn.removeprefix(TURN_START).partition("\n")
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                n_turns += len(whole)
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        columns = list(zip(*found)) or [()] * 6
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(turns).mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
