"""Chat formatting with a loss mask, in Spark expressions only.

    <|im_start|>user\\nHello<|im_end|>\\n
    <|im_start|>assistant\\nHi.<|im_next|>How can I help?<|im_end|>\\n

(without the line breaks between messages). Adjacent turns of one role share a
message; <|im_next|> keeps them apart. Inside texts and roles a bar is inserted
after each "<|", so no text can look like a control string and reading back
gives every turn exactly as it was.

A formatted conversation is an array of segments (text, loss). Joined, their
texts are the training string; those with loss are the assistant's own words,
which the model learns to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, NEWLINE = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|im_newline|>"


def _escaped(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """turns: (conv_id, turn, role, text), one row per turn in any order.
    Returns one row per conversation: conv_id, segments.

    Turns are ordered by turn, then role and text, so ties and repeated rows
    have one result; every row is a turn. A null text or role is an empty one.
    Rows without a conv_id form one conversation. Other columns are ignored.
    """
    cleaned = turns.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")
    )
    ordered = cleaned.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    roles = F.transform("turns", lambda t: t["role"])
    pairs = ordered.select("conv_id", "turns", F.concat(F.array(F.lit(None).cast("string")), F.slice(roles, F.lit(1), F.size("turns") - 1)).alias("before"))

    def segments(t: Column, before: Column) -> Column:
        role = F.replace(_escaped(t["role"]), F.lit("\n"), F.lit(NEWLINE))
        head = F.concat(F.when(before.isNull(), START).otherwise(END + START), role, F.lit("\n"))
        return F.array(
            F.struct(F.when(before == t["role"], NEXT).otherwise(head).alias("text"), F.lit(False).alias("loss")),
            F.struct(_escaped(t["text"]).alias("text"), (t["role"] == learned_role).alias("loss")),
        )

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return pairs.select("conv_id", F.concat(F.flatten(F.zip_with("turns", "before", segments)), last).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The training string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask as it was written, in order."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: _unescaped(s["text"])), "")


def read_turns(formatted: str) -> Column:
    """The turns (role, text) of a training string, exactly as they came in."""

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(END))
        name = _unescaped(F.replace(role, F.lit(NEWLINE), F.lit("\n")))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda text: F.struct(name.alias("role"), _unescaped(text).alias("text")))

    messages = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: n_turns and a hash of the
    recovered turns, length and hash of the text under the loss mask, and the
    length of the training string. Equal digests mean that nothing was lost."""
    made = format_conversations(turns).select("conv_id", formatted_text().alias("formatted"), learned_text().alias("learned"))
    read = made.withColumn("turns", read_turns("formatted"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
