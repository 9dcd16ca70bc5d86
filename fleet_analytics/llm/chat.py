r"""Chat formatting from event logs.

A chat service logs events, not messages: a message starts, grows by streamed
deltas, is edited or generated anew.  Folding a message's events in sequence gives
its final text; the messages in the order they began give the conversation.

Each message becomes one piece of training text::

    <|im_start|>role
    text<|im_end|>

``<|`` inside a role or text is written ``<\|`` and a backslash doubled, so no text
can end its turn or open another, and reading a piece back gives the text exactly.
The loss mask covers the assistant's texts.  A conversation stays a run of pieces:
none has to fit one row or one task's memory, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleet_analytics.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
ESCAPED = re.compile(r"\\(.)", re.DOTALL)

# What an event does to its message: "delta" adds text; all others set it anew.
DELTA, DELETE = "delta", "delete"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``began`` (first sequence), ``role``, ``text``.

    ``events`` has ``conv_id``, ``message``, ``seq``, ``kind``, ``role`` and ``text``.
    A message's text is what its last ``start``, ``edit`` or ``regenerate`` set, with
    the deltas after it; one last deleted is left out.  The role is the last one
    given.  Repeated events of one sequence number count once.  Null texts are
    empty, and deltas without a start begin a message.  Events are gathered per
    message, never per conversation.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    sets = F.transform("log", lambda e, i: F.when(e["kind"] != DELTA, i + 1).otherwise(0))
    logs = logs.withColumn("last_set", F.greatest(F.array_max(sets), F.lit(1)))
    final = F.expr("slice(log, last_set, size(log))")
    roles = F.array_compact(F.transform("log", lambda e: e["role"]))
    return logs.where(F.coalesce(F.get("log", F.col("last_set") - 1)["kind"] != DELETE, F.lit(True))).select(
        "conv_id", "message", F.get("log", F.lit(0))["seq"].alias("began"),
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text"),
    )


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


def render(messages: DataFrame) -> DataFrame:
    """One piece of training text per message.

    Returns ``conv_id``, ``began`` and ``message`` (their order gives the
    conversation), ``formatted``, and the loss mask as ``loss_start`` and
    ``loss_end``, character places in ``formatted`` (equal where nothing is learned).
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head, text = F.concat(F.lit(START), role, F.lit("\n")), escape(F.col("text"))
    learned = F.when(F.col("role") == LEARNED_ROLE, F.length(text)).otherwise(0)
    return messages.select(
        "conv_id", "began", "message",
        F.concat(head, text, F.lit(END + "\n")).alias("formatted"),
        F.length(head).alias("loss_start"), (F.length(head) + learned).alias("loss_end"),
    )


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of one piece."""
    if not formatted.startswith(START) or not formatted.endswith(END + "\n"):
        raise ValueError("not a rendered message")
    role, text = formatted[len(START) : -len(END) - 1].split("\n", 1)
    return unescape(role), unescape(text)


DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; pieces come sorted, and only running digests are held."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
         ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )
    now, turns, loss, counts = None, None, None, [0, 0, 0]

    def row() -> dict:
        return {
            "conv_id": now, "n_turns": counts[0], "turns_sha256": turns.hexdigest(),
            "loss_chars": counts[1], "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2],
        }

    for batch in batches:
        done = []
        for conv, piece, a, b in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if turns is None or conv != now:
                if turns is not None:
                    done.append(row())
                now, turns, loss, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            role, text = parse(piece)
            learned = unescape(piece[a:b])
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
            counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(piece)]
        yield pa.RecordBatch.from_pylist(done, schema)
    if turns is not None:
        yield pa.RecordBatch.from_pylist([row()], schema)


def digests(rendered: DataFrame) -> DataFrame:
    """Each conversation as read back from its pieces: turns, learned text and length."""
    order = ["conv_id", "began", "message"]
    pieces = rendered.select(*order, "formatted", "loss_start", "loss_end")
    pieces = pieces.repartition("conv_id").sortWithinPartitions(*order).drop("began", "message")
    return pieces.mapInArrow(digest_batches, DIGEST_SCHEMA)


def format_chats(events: DataFrame) -> DataFrame:
    """Fold, render and store the conversations of an event log; returns the stored pieces."""
    return stored(render(fold_events(events)), "chat")
