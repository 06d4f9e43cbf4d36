r"""Conversations to one training string each, with a loss mask, in Spark expressions only.

A conversation's turns are collected as structs, sorted, and adjacent turns of one role
merged into a block:

    <|im_start|>role\ntext<|im_next|>text<|im_end|>\n

`<|im_next|>` keeps merged turns apart. So that no text can imitate a mark, a backslash
goes between the `<` and `|` of every `<|` inside texts and roles (and one more where
backslashes stand there already); `unescape` takes it out again. A role's line breaks and
backslashes are written as `\n` and `\b`, as the first line break ends the role.

`formatted` is the whole string. `segments` cuts the same string into parts of which
`loss` is true for the text of the trained role only, so a tokenizer can mask the rest.

One conversation is one value, so its turns meet in one task; conversations spread over
all tasks. Odd rows: null texts and roles count as empty, turns without a number come
first, ties go by role and text, repeated rows stay, and rows without a conv_id form one
conversation of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, segments) for each conversation of `turns` (conv_id, turn, role, text)."""
    clean = turns.select("conv_id", F.struct(
        "turn", escape_role(F.coalesce("role", F.lit(""))).alias("role"),
        escape(F.coalesce("text", F.lit(""))).alias("text")).alias("t"))
    sorted_turns = clean.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    # where each block begins, then the block from there up to the next
    begins = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (
        F.get("turns", i)["role"] != F.get("turns", F.greatest(i - 1, F.lit(0)))["role"]))
    blocks = sorted_turns.withColumn("begins", begins).withColumn("blocks", F.transform("begins", lambda b, k: F.struct(
        F.get("turns", b)["role"].alias("role"),
        F.transform(F.slice("turns", b + 1, F.coalesce(F.get("begins", k + 1), F.size("turns")) - b),
                    lambda t: t["text"]).alias("texts"))))

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    segments = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.flatten(F.transform(b["texts"], lambda text, i: F.array(
            part(F.when(i == 0, F.concat(F.lit(START), b["role"], F.lit("\n"))).otherwise(F.lit(NEXT)), no),
            part(text, b["role"] == escape_role(F.lit(trained_role)))))),
        F.array(part(F.lit(END), no)))))
    return (blocks.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) in a formatted string, in order, as they were before formatting."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        body = F.substring(block, F.instr(block, "\n") + 1, F.length(block))
        texts = F.split(F.substring(body, F.lit(1), F.length(body) - len(END)), r"<\|im_next\|>", -1)
        return F.transform(texts, lambda text: F.struct(
            unescape_role(F.substring_index(block, "\n", 1)).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and of its trained text, read back from the formatted output."""
    read = format_conversations(turns).withColumn("read", read_turns(F.col("formatted")))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    everything = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (read.withColumn("trained", trained)
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(everything, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
