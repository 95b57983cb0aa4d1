"""Chat conversations as marked-up training text with a loss mask.

Turns are written as

    <|turn|>role<|text|>text<|end|>

and a newline. Inside roles and texts every `<|` gets a backslash between its
characters, and every `<\\|` one more, so that no text can imitate a mark and
all texts can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hitlens.llm import words

TURN, TEXT, END = b"<|turn|>", b"<|text|>", b"<|end|>\n"
LEARNED_ROLE = "assistant"
FORMATTED = "chunk int, formatted string, n_turns int, loss array<struct<start: int, end: int>>"
_TURN = re.compile(rb"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: bytes) -> bytes:
    return re.sub(rb"<\\(\\*)\|", rb"<\1|", text)


def _copy(out: np.ndarray, places: np.ndarray, data: np.ndarray, bounds: np.ndarray) -> None:
    """Copy each row's bytes to its place."""
    size = np.diff(bounds)
    out[np.repeat(places - bounds[:-1], size) + np.arange(bounds[-1])] = data


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one array of bytes, with the bounds of the turns and the starts of their texts.

    Segment lengths give every segment's offset, and each kind of segment is
    copied at once.
    """
    role, role_bounds = words.text_bytes(escape(roles))
    text, text_bounds = words.text_bytes(escape(texts))
    n = len(roles)
    size = np.stack([np.full(n, len(TURN)), np.diff(role_bounds), np.full(n, len(TEXT)), np.diff(text_bounds), np.full(n, len(END))], 1)
    ends = np.cumsum(size).reshape(n, 5)
    starts = ends - size
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for column, mark in ((0, TURN), (2, TEXT), (4, END)):
        out[starts[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _copy(out, starts[:, 1], role, role_bounds)
    _copy(out, starts[:, 3], text, text_bounds)
    return out, np.append(starts[:, 0], len(out)), starts[:, 3]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write every conversation: conv_id, chunk, formatted, n_turns, loss.

    Turns stand in order of turn, then role and text; null roles and texts
    count as empty, repeated rows are turns of their own, and rows without
    conv_id form one conversation. `loss` holds the byte ranges of assistant
    texts. A long conversation comes as several chunks, in order within its
    partition, so that no task holds it whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, chunk = None, 0
        for batch in words.blocks(batches):
            conv = batch.column("conv_id")
            ids = conv.dictionary_encode().indices.fill_null(-1).to_numpy()
            out, bounds, text_starts = assemble(batch.column("role"), batch.column("text"))
            first = np.append(np.flatnonzero(np.append(True, ids[1:] != ids[:-1])), len(ids))
            chunk = chunk + 1 if before == (conv[0].as_py(),) else 0
            chunks = np.zeros(len(first) - 1, np.int32)
            chunks[0] = chunk
            chunk = chunk if len(chunks) == 1 else 0
            before = (conv[-1].as_py(),)
            learned = np.flatnonzero(pc.equal(batch.column("role"), LEARNED_ROLE).fill_null(False).to_numpy(zero_copy_only=False))
            of = np.searchsorted(first, learned, "right") - 1
            base = bounds[first[:-1]]
            spans = pa.StructArray.from_arrays(
                [pa.array(text_starts[learned] - base[of], pa.int32()), pa.array(bounds[learned + 1] - len(END) - base[of], pa.int32())], names=["start", "end"])
            formatted = pa.StringArray.from_buffers(len(base), pa.py_buffer(bounds[first].astype(np.int32)), pa.py_buffer(out))
            yield pa.RecordBatch.from_arrays(
                [conv.take(pa.array(first[:-1])), pa.array(chunks), formatted, pa.array(np.diff(first), pa.int32()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, first), pa.int32()), spans)],
                names=["conv_id", "chunk", "formatted", "n_turns", "loss"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .mapInArrow(run, f"conv_id {kind}, {FORMATTED}")


def read_turns(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """Role and text of every turn of a formatted chunk."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read conversations back and summarise them, for comparing with their source.

    Takes the rows of `format_conversations` as they come. Returns conv_id,
    n_turns, turns_sha256 (role, newline, text, newline of each turn),
    loss_chars and loss_sha256 (all text under the loss mask) and
    formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list = []

        def done(rows: list) -> pa.RecordBatch:
            conv, n, turns, chars, loss, size = zip(*rows) if rows else [()] * 6
            return pa.RecordBatch.from_arrays(
                [pa.array(conv, kind), pa.array(n, pa.int64()), pa.array([t.hexdigest() for t in turns], pa.string()), pa.array(chars, pa.int64()),
                 pa.array([x.hexdigest() for x in loss], pa.string()), pa.array(size, pa.int64())],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        kind = None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            rows = []
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    rows += [now] if now else []
                    now = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"].encode()
                for role, said in read_turns(text):
                    now[1] += 1
                    now[2].update(role + b"\n" + said + b"\n")
                for span in row["loss"]:
                    learned = unescape(text[span["start"] : span["end"]])
                    now[3] += len(learned.decode())
                    now[4].update(learned)
                now[5] += len(row["formatted"])
            yield done(rows)
        if now:
            yield done([now])

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
