r"""Chat transcripts as training text whose turns can always be read back.

A turn is rendered as ``### Role: text</turn>`` and a line end.  Where a text
holds one of the two marks, or ends in what would change a mark, the reader
would not find the turn again.  So each turn is parsed after rendering and
compared with its source; while they differ, its text is escaped further: the
backslashes before a mark inside the text are doubled and one more is added,
those before the closing mark are doubled.

Turns are the rows of the output: a conversation of any length is written and
digested as a stream, never gathered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, AFTER_ROLE = "### ", "</turn>", ": "
_MARK = re.compile(r"(\\*)(### |</turn>)")
_TAIL = re.compile(r"\\*\Z")
#: A role is written on the mark's line, so its colons and line ends are escaped.
_ROLE_ESCAPES = {"%": "%25", ":": "%3A", "\n": "%0A", "#": "%23", "<": "%3C", "\\": "%5C"}


def _as_is(text: str) -> str:
    return text


def _escaped(text: str) -> str:
    text = _MARK.sub(lambda m: m[1] * 2 + "\\" + m[2], text)
    return text + _TAIL.search(text)[0]


def _write_role(role: str) -> str:
    written = "".join(_ROLE_ESCAPES.get(c, c) for c in role)
    # Capitalised for the reader, where that can be undone.
    title = written[:1].upper() + written[1:]
    return title if title[:1].lower() + title[1:] == written and title != written else "%" + written


def _read_role(written: str) -> str:
    role = written[1:] if written[:1] == "%" else written[:1].lower() + written[1:]
    return re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), role)


def parse_turns(rendered: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text and the span of the written text of each turn; None if malformed."""
    turns, at = [], 0
    while at < len(rendered):
        if not rendered.startswith(OPEN, at):
            return None
        colon = rendered.find(AFTER_ROLE, at)
        if colon < 0:
            return None
        role, begin = _read_role(rendered[at + len(OPEN) : colon]), colon + len(AFTER_ROLE)
        text, at = [], begin
        while True:
            mark = _MARK.search(rendered, at)
            if not mark:
                return None
            slashes = len(mark[1])
            text.append(rendered[at : mark.start()] + "\\" * (slashes // 2))
            at = mark.end()
            if slashes % 2:
                text.append(mark[2])
            elif mark[2] == CLOSE:
                break
            else:
                return None
        turns.append((role, "".join(text), begin, mark.end() - len(CLOSE)))
        if not rendered.startswith("\n", at):
            return None
        at += 1
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """The written turn and where its text lies in it, escaped only as far as needed."""
    for write in (_as_is, _escaped):
        rendered = f"{OPEN}{_write_role(role)}{AFTER_ROLE}{write(text)}{CLOSE}\n"
        turns = parse_turns(rendered)
        if turns and len(turns) == 1 and turns[0][:2] == (role, text):
            return rendered, *turns[0][2:]
    raise ValueError(f"a turn of role {role!r} can't be read back")


def rendered_turn(role: Column, text: Column) -> Column:
    """A struct of the written turn and the span of its text, in characters."""

    @F.arrow_udf("struct<formatted: string, text_begin: long, text_end: long>")
    def render(roles: pa.Array, texts: pa.Array) -> pa.Array:
        turns = [render_turn(r or "", t or "") for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)]
        kinds = (pa.string(), pa.int64(), pa.int64())
        columns = [pa.array([t[k] for t in turns], kind) for k, kind in enumerate(kinds)]
        return pa.StructArray.from_arrays(columns, ["formatted", "text_begin", "text_end"])

    return render(role, text)


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """The written turns with their loss mask.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text
    reads as empty and other columns are left out.  A conversation's text is
    its ``formatted`` values by ``turn``, equal turns by role and text.
    ``loss_begin`` and ``loss_end`` bound the characters of ``formatted`` that a
    model learns from: the texts of role ``learn_from``, else null.
    """
    written = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("written", rendered_turn(F.col("role"), F.col("text")))
    learnt = F.col("role") == learn_from
    return written.select(
        "conv_id",
        "turn",
        "role",
        "written.formatted",
        F.when(learnt, F.col("written.text_begin")).alias("loss_begin"),
        F.when(learnt, F.col("written.text_end")).alias("loss_end"),
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted written turns back; one row for each run of a conversation."""
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    now, state = None, None

    def row() -> tuple:
        n, turns, loss_chars, loss, chars = state
        return now.as_py(), n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    for batch in batches:
        done = []
        conv = batch.column("conv_id")
        columns = (batch.column(c).to_pylist() for c in ("formatted", "loss_begin", "loss_end"))
        for k, (formatted, begin, end) in enumerate(zip(*columns, strict=True)):
            if state is None or not conv[k].equals(now):
                if state is not None:
                    done.append(row())
                now = pa.scalar(conv[k].as_py(), conv.type)
                state = [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, first, last in parse_turns(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if (first, last) == (begin, end):
                    state[2] += len(text)
                    state[3].update(text.encode())
            state[4] += len(formatted)
        if done:
            kinds = (conv.type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), kinds, strict=True)], fields)
    if state is not None:
        kinds = (now.type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row(), kinds, strict=True)], fields)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader finds in each formatted conversation.

    ``turns_sha256`` covers role, line end, text and line end of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.  Both
    are of the texts as parsed, without escapes.  A conversation's digest needs
    its turns in order, so they pass one task, one at a time.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "formatted")
        .select("conv_id", "formatted", "loss_begin", "loss_end")
        .mapInArrow(
            _digest,
            f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
