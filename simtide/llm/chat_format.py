"""Chat conversations as training text: one example for every assistant reply.

Each assistant turn becomes an example of its own, with all turns before it as
context and only that reply under the loss mask. Turns after the last reply, and
conversations without one, follow as an example with an empty mask, so the output
holds every turn.

A turn is written ``<|start|>role``, a line feed, the text and ``<|end|>``. Text that
looks like a control string of this or a common instruction template gets a backslash
after its first character, or one more if it has some, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simtide.session import job_dir

START, END = "<|start|>", "<|end|>"
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
_PLAIN = re.compile(rf"([<\[])(\\*){_CONTROL}")
_ESCAPED = re.compile(rf"([<\[])\\(\\*){_CONTROL}")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}", re.DOTALL)
FLUSH_CHARS = 4 << 20


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_role(role: str) -> str:
    """A role on one line: backslashes and line feeds are written as escapes."""
    return escape(role).replace("\\", "\\\\").replace("\n", "\\n")


def read_role(role: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of the turns in formatted text."""
    for role, content in _TURN.findall(text):
        yield read_role(role), unescape(content)


NAMES = ["conv_id", "example", "text", "loss_start", "loss_end", "is_last"]
SCHEMA = "conv_id long, example long, text string, loss_start long, loss_end long, is_last boolean"


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Rows of sorted batches by their first column, across batch borders."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def reply_examples(conv_id: int | None, turns: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    """The examples (rows of :data:`NAMES`) of one conversation's ``(role, text)`` turns, in order."""
    text, number, loss = "", 0, None
    for role, content in turns:
        if loss:  # another turn follows, so the last reply's example is not the whole conversation
            yield (conv_id, number, text, *loss, False)
            number, loss = number + 1, None
        text += f"{START}{format_role(role)}\n{escape(content)}{END}"
        if role == "assistant":
            loss = (len(text) - len(END) - len(escape(content)), len(text) - len(END))
    yield (conv_id, number, text, *(loss or (len(text), len(text))), True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of some megabytes of text each."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_at])
        if size > FLUSH_CHARS or len(held) == 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conversations`` (``conv_id, turn, role, text``).

    Returns ``conv_id, example, text, loss_start, loss_end, is_last``: the formatted text
    up to the reply, the span of code points under the loss mask, and whether the example
    holds the whole conversation. Turns are ordered by ``turn`` (null first), role and
    text; repeated rows are repeated turns; null roles and texts are empty; rows with a
    null ``conv_id`` form one conversation. Other columns are ignored. Conversations are
    streamed from sorted partitions, so memory is bounded by the longest one.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()),
                        ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("is_last", pa.bool_())])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            example
            for conv_id, turns in _conversations(batches)
            for example in reply_examples(conv_id, ((role or "", text or "") for _, role, text in turns))
        )
        yield from _batches(rows, schema, 2)

    turns = conversations.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(expand, SCHEMA)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read :func:`expand_replies` output back: per conversation its turns and the text under the loss mask.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars,
    n_examples``. Only trained text and whole conversations' digests are shuffled, not the contexts.
    """
    read_schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("loss", pa.string()),
                             ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for at in range(batch.num_rows):
                    conv_id, example, text, start, end, is_last = (c[at].as_py() for c in batch.columns)
                    n_turns = digest = None
                    if is_last:
                        turns = list(read_turns(text))
                        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
                        n_turns = len(turns)
                    yield conv_id, example, unescape(text[start:end]), n_turns, digest, len(text)

        yield from _batches(rows(), read_schema, 2)

    out_schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_examples", pa.int64())])

    def join_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, parts in _conversations(batches):
                loss, loss_chars, chars, n = hashlib.sha256(), 0, 0, 0
                for _, _, text, turns, digest, length in parts:
                    loss.update(text.encode())
                    loss_chars, chars, n = loss_chars + len(text), chars + length, n + 1
                yield conv_id, turns, digest, loss_chars, loss.hexdigest(), chars, n

        yield from _batches(rows(), out_schema, 4)

    per_example = examples.select(*NAMES).mapInArrow(
        read, "conv_id long, example long, loss string, n_turns long, turns_sha256 string, chars long"
    )
    return per_example.repartition("conv_id").sortWithinPartitions("conv_id", "example").mapInArrow(
        join_losses,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long",
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Write every conversation's examples as a table and read it back; see :func:`conversation_digests`."""
    spark = conversations.sparkSession
    path = f"{job_dir(spark, 'chat')}/examples"
    expand_replies(conversations).write.parquet(path)
    return conversation_digests(spark.read.parquet(path))
