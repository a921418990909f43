"""Chat transcripts as training examples, one for every assistant turn.

An example holds all turns before a reply as context and the reply itself,
and only the reply's text is trainable. A turn is written as

    <turn ROLE>TEXT</turn>

with a line end behind it. Angle brackets and backslashes in roles and texts
are escaped, so no text can open or close a turn and everything can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ESCAPES = {"\\": "\\\\", "<": "\\(", ">": "\\)"}
_PLAIN = {v: k for k, v in _ESCAPES.items()}
_TURN = re.compile(r"<turn ([^<>]*)>([^<>]*)</turn>\n")
#: Characters of examples that are passed on together.
_BATCH = 8_000_000


def escape(text: str) -> str:
    return text.translate(str.maketrans(_ESCAPES))


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: _PLAIN[m[0]], text)


def parse(example: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted example."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(example)]


def _expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "reply", "text", "loss_start", "loss_end"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
    rows, held = [], 0
    conversation, context, turns, open_ = None, "", 0, False

    def flush():
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    for batch in batches:
        for key, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if turns == 0 or key != conversation:
                if open_:
                    rows.append((conversation, None, context, None, None))
                    held += len(context)
                conversation, context, turns = key, "", 0
            start = len(context) + len("<turn >") + len(escape(role))
            context += f"<turn {escape(role)}>{escape(text)}</turn>\n"
            open_ = role != "assistant"
            if not open_:
                rows.append((key, turns, context, start, len(context) - len("</turn>\n")))
                held += len(context)
            turns += 1
            if held > _BATCH:
                yield flush()
                rows, held = [], 0
    if open_:
        rows.append((conversation, None, context, None, None))
    if rows:
        yield flush()


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """conversation, reply, text, loss_start, loss_end: an example for each assistant turn.

    `reply` counts the conversation's rows from 0, in the order of `turn`, then
    role and text for rows that repeat a turn; the trainable characters are
    text[loss_start:loss_end]. A conversation that does not end with a reply
    has one more row with its whole transcript, a null reply and nothing
    trainable. Null roles and texts count as empty, and a null conversation
    is one too. A task holds one transcript at a time and the examples come
    out ordered by conversation and length.
    """
    plain = turns.select(
        F.col(f"`{conversation}`").cast("long").alias("_conversation"),
        F.col(f"`{turn}`").alias("_turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("_role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"),
    )
    ordered = plain.repartition("_conversation").sortWithinPartitions("_conversation", "_turn", "_role", "_text")
    return ordered.select("_conversation", "_role", "_text").mapInArrow(
        _expand, "conversation long, reply long, text string, loss_start long, loss_end long"
    )


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    rows, last = [], None

    def close():
        key, longest, loss, chars, formatted = last
        found = parse(longest)
        spelt = "".join(f"{r}\n{t}\n" for r, t in found)
        rows.append((key, len(found), hashlib.sha256(spelt.encode()).hexdigest(), chars, loss.hexdigest(), formatted))

    for batch in batches:
        for key, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
            if last is None or key != last[0]:
                if last is not None:
                    close()
                last = [key, "", hashlib.sha256(), 0, 0]
            if start is not None:
                reply = unescape(text[start:end])
                last[2].update(reply.encode())
                last[3] += len(reply)
            last[1], last[4] = text, last[4] + len(text)
        if len(rows) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
            rows = []
    if last is not None:
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def transcript_digests(examples: DataFrame) -> DataFrame:
    """What can be read back from `reply_examples`: one row per conversation.

    n_turns and turns_sha256 (role and text of each turn, a line end behind
    both) come from the longest example, loss_chars and loss_sha256 from all
    trainable text in order, formatted_chars from all examples.
    """
    return examples.mapInArrow(
        _digest,
        "conversation long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
