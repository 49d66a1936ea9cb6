"""Chat transcripts from event logs, rendered with a loss mask.

A log holds what happened in conversations: messages, streamed deltas, edits and
regenerations.  Events are ordered by sequence number within a conversation and
folded into the messages that stand at the end; these are rendered as

    <|im_start|>role
    text<|im_end|>

one row per message, so that a conversation of any length needs no single large
value.  Joined in order, the rows of a conversation are its transcript.

A backslash escapes the next character.  Texts and roles get one before each
backslash and inside ``<|``, so no text can end or start a turn, and reading the
transcript back gives exactly what went in.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def fold_events(events: DataFrame) -> DataFrame:
    """The messages of each conversation after all its events.

    ``events``: ``conv_id``, ``seq``, ``kind``, ``role``, ``text``.  By ``kind``:

    * ``message`` opens a message with a role and a text;
    * ``delta`` adds its text to the newest message;
    * ``edit`` replaces the newest message's text;
    * ``regenerate`` empties the newest message, and its text follows in deltas.

    Events with equal numbers come in the order of their roles and texts, null
    first; other kinds, and events before a conversation's first message, have
    no effect; a null role or text is empty.  Returns ``conv_id``, ``turn``
    (from 1), ``role`` and ``text``.
    """
    order = Window.partitionBy("conv_id").orderBy("seq", "role", "text")
    known = events.select("conv_id", "seq", "kind", "role", "text").filter(
        F.col("kind").isin("message", "delta", "edit", "regenerate")
    )
    numbered = known.withColumn("at", F.row_number().over(order)).withColumn(
        "turn", F.count(F.when(F.col("kind") == "message", 1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    parts = F.array_sort(F.collect_list(F.struct("at", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    last_start = F.max(F.when(F.col("kind") != "delta", F.col("at")))
    messages = (
        numbered.filter("turn > 0")
        .groupBy("conv_id", "turn")
        .agg(
            F.max(F.when(F.col("kind") == "message", F.coalesce("role", F.lit("")))).alias("role"),
            parts.alias("parts"),
            last_start.alias("last_start"),
        )
    )
    standing = F.filter("parts", lambda p: (p["at"] >= F.col("last_start")) & (p["kind"] != "regenerate"))
    text = F.array_join(F.transform(standing, lambda p: p["text"]), "")
    return messages.select("conv_id", "turn", "role", text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``formatted`` and the part of it that is learned.

    ``loss_start`` and ``loss_chars`` give the characters under the loss mask:
    the texts of the assistant, without the marks around them.
    """
    header = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\n")), F.lit("\n"))
    text = escaped(F.col("text"))
    learned = F.col("role") == LOSS_ROLE
    return messages.select(
        "conv_id",
        "turn",
        F.concat(header, text, F.lit(END)).alias("formatted"),
        F.when(learned, F.length(header)).alias("loss_start"),
        F.when(learned, F.length(text)).otherwise(0).alias("loss_chars"),
    )


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold an event log and render it; see ``fold_events`` and ``render``."""
    return render(fold_events(events))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and the learned text read from its transcript.

    Turns stream through one after the other, so a long conversation is hashed
    in constant memory.
    """

    def row(conv, turns, all_turns, chars, learned, size):
        return (None if pd.isna(conv) else conv, turns, all_turns.hexdigest(), chars, learned.hexdigest(), size)

    def read(batches):
        state, conv = None, None
        for batch in batches:
            done = []
            for key, text, start, chars in batch.itertuples(index=False):
                if state is None or key != conv:
                    if state:
                        done.append(row(conv, *state))
                    conv, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, _, body = text.removeprefix(START).partition("\n")
                turn = f"{unescaped(role)}\n{unescaped(body.removesuffix(END))}\n"
                state[0] += 1
                state[1].update(turn.encode())
                if chars:
                    learned = unescaped(text[int(start) : int(start) + chars])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            yield pd.DataFrame(done, columns=range(6))
        if state:
            yield pd.DataFrame([row(conv, *state)], columns=range(6))

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return ordered.select(F.col("conv_id").cast("string"), "formatted", "loss_start", "loss_chars").mapInPandas(
        lambda batches: (b.set_axis(NAMES, axis=1) for b in read(batches)),
        "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    ).withColumn("conv_id", F.col("conv_id").cast(formatted.schema["conv_id"].dataType))


NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations as a log in which every row is one message."""
    return conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their rendered form."""
    return transcript_digests(format_conversations(conversation_events(conversations)))
