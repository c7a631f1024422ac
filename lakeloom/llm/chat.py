"""Conversations as training text, formatted with Spark expressions only.

The turns of a conversation are collected as structs and sorted.  Neighbouring
turns of one role share a message:

    <|im_start|>role<|im_sep|>text<|im_sep|>next text<|im_end|>

Control strings inside roles and texts, also those of other common templates, get
a backslash after their first character, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_CONTROL = r"(\|im_(?:start|sep|end)\|>|/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def format_chats(turns: DataFrame, *, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, mask) for each conversation of (conv_id, turn, role, text).

    ``mask`` gives the length in characters of consecutive stretches of
    ``formatted`` and whether a model learns from them: the texts of the role
    ``learn_from`` and nothing between them.

    Null roles and texts count as empty.  Rows without a turn number come first,
    and rows that share one are ordered by role and text; repeated rows are turns
    of their own.  An empty table gives no conversations.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def opening(x: Column, i: Column) -> Column:
        fresh = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), escaped(x["role"]), F.lit(SEPARATOR))
        return F.when((i > 0) & (F.get("turns", i - 1)["role"] == x["role"]), F.lit(SEPARATOR)).otherwise(fresh)

    def pieces(x: Column, i: Column) -> Column:
        return F.array(
            F.struct(opening(x, i).alias("text"), F.lit(False).alias("learn")),
            F.struct(escaped(x["text"]).alias("text"), (x["role"] == learn_from).alias("learn")),
        )

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("learn")))
    chats = chats.withColumn("pieces", F.concat(F.flatten(F.transform("turns", pieces)), end))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda x: x["text"]), "").alias("formatted"),
        F.transform("pieces", lambda x: F.struct(F.length(x["text"]).alias("length"), x["learn"].alias("learn"))).alias("mask"),
    )


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    exactly = lambda mark: mark.replace("|", r"\|")
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    messages = F.split(text, exactly(END))
    messages = F.slice(messages, 1, F.size(messages) - 1)

    def turns_of(message: Column) -> Column:
        parts = F.split(F.substring(message, len(START) + 1, F.length(message)), exactly(SEPARATOR))
        texts = F.slice(parts, 2, F.size(parts) - 1)
        return F.transform(texts, lambda x: F.struct(unescaped(F.get(parts, F.lit(0))).alias("role"), unescaped(x).alias("text")))

    return F.flatten(F.transform(messages, turns_of))


def learnt_texts(formatted: str, mask: str) -> Column:
    """The stretches of a formatted conversation that a model learns from, unescaped."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(so_far: Column, stretch: Column) -> Column:
        text = unescaped(F.substring(formatted, so_far["at"], stretch["length"]))
        texts = F.when(stretch["learn"], F.array_append(so_far["texts"], text)).otherwise(so_far["texts"])
        return F.struct((so_far["at"] + stretch["length"]).alias("at"), texts.alias("texts"))

    return F.aggregate(mask, start, step, lambda x: x["texts"])


def chat_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation that tells whether formatting kept every turn: counts and hashes read back from the output."""
    chats = format_chats(turns).withColumn("turns", read_turns("formatted")).withColumn("learnt", F.array_join(learnt_texts("formatted", "mask"), ""))
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
