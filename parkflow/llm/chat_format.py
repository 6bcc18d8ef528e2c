"""Formatting of conversations for training, with DataFrame expressions only.

A conversation's messages are gathered and sorted, adjacent messages of one
role become one turn, and everything is joined into one text::

    <|im_start|>user
    first message<|im_end|>
    <|im_start|>assistant
    the answer<|im_end|>

Control strings inside a message are escaped with a backslash after their opening
bracket (``<\\|im_end|>``), and those that already look escaped get one more.
Removing one backslash from each gives the message back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, BETWEEN = "<|im_start|>", "<|im_end|>\n", "\n"
#: Strings that tokenizers of common chat models read as control tokens.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
OPENING = "[<\\[]"
FOLLOWING = "(?:" + "|".join(re.escape(c.lstrip("<[")) for c in CONTROLS) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"({OPENING})(?=\\\\*{FOLLOWING})", "$1\\\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"({OPENING})\\\\(?=\\\\*{FOLLOWING})", "$1")


def segment(text: Column | str, loss: Column | bool = False) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def format_chats(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """One row (conversation, segments, formatted) per conversation.

    ``formatted`` is the joined text.  ``segments`` holds the same text in
    pieces, array<struct<text, loss>>; ``loss`` marks what a model should learn,
    the messages of role ``learn``.

    Messages are sorted by turn, nulls first; ties are sorted by role and text,
    and repeated rows are repeated messages.  A null text is an empty message,
    a null role an empty role, and white space in roles becomes a blank.  Rows
    with a null conversation form one conversation.  Other columns are ignored.
    """
    message = F.struct(F.col(turn).alias("turn"),
                       F.regexp_replace(F.coalesce(F.col(role).cast("string"), F.lit("")), r"\s", " ").alias("role"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    chats = messages.groupBy(F.col(conversation).alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))

    def pieces(own: Column, i: Column) -> Column:
        before, after = F.get("messages", i - 1)["role"], F.get("messages", i + 1)["role"]
        return F.array(
            segment(F.when(before.eqNullSafe(own["role"]), BETWEEN)
                    .otherwise(F.concat(F.lit(START), escape(own["role"]), F.lit("\n")))),
            segment(escape(own["text"]), own["role"] == learn),
            segment(F.when(after.eqNullSafe(own["role"]), "").otherwise(END)))

    chats = chats.select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    return chats.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as array<struct<role, text>>."""
    turns = F.split(formatted, re.escape(END), -1)

    def parse(turn: Column) -> Column:
        role = F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1)
        return F.struct(unescape(role).alias("role"),
                        unescape(F.substr(turn, F.length(role) + len(START) + 2)).alias("text"))

    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), parse)


def read_loss(segments: Column) -> Column:
    """All text to learn from, in order and with nothing between."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")
