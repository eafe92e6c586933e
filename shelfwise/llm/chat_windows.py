"""Formatting conversations as training windows within a token budget.

Running totals of turn tokens place every turn on a line that is cut at equal steps.
Turns between two cuts form a window, and a turn across a cut forms its own, so windows
hold whole turns and none waits for the one before.  A window repeats the system
turn and as many recent turns as the history allows; the loss mask covers assistant
texts where they are new, never where they are repeated.  Totals are built per block of
turns first, so one endless conversation is not one task.

The template marks turns with control strings.  Control strings inside texts get a
backslash behind their first character, and those that have backslashes there get one
more, so taking one away restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import word_count

START, END = "<|im_start|>", "<|im_end|>\n"
TAILS = r"(\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|</?SYS>>)"
TURN_BLOCK = 256
MARKUP_TOKENS = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + TAILS, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + TAILS, "$1$2$3")


def placed_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``tokens`` and ``begin``, the tokens of their conversation before them."""
    order = ["turn", "role", "text"]
    block = Window.partitionBy("conv_id", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sized = turns.select(
        "conv_id", "turn", F.regexp_replace(F.coalesce("role", F.lit("")), "\n", " ").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 40))).alias("_block"),
    ).withColumn("tokens", word_count(F.col("text")) + MARKUP_TOKENS)
    blocks = sized.groupBy("conv_id", "_block").agg(F.sum("tokens").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("conv_id").orderBy("_block")) - F.col("_sum")
    blocks = blocks.select(F.col("conv_id").alias("_conv"), F.col("_block").alias("_b"), before.alias("_before"))
    return sized.withColumn("_end", F.sum("tokens").over(block)).join(blocks, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("_block") == F.col("_b"))).select(
        "conv_id", "role", "text", "tokens", (F.col("_before") + F.col("_end") - F.col("tokens")).alias("begin")
    )


def chat_windows(conversations: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """(conv_id, begin, text, loss, repeated), one row per window in the order of ``begin``.

    ``loss`` lists the (start, end) code points of ``text`` to learn from; ``repeated`` counts the
    leading turns that earlier windows have too.  Tokens are words plus four per turn.  A
    window keeps within ``budget`` unless a single turn or the system turn alone is too long;
    texts are never cut.  Null texts and roles count as empty, rows with equal turn numbers
    stand by role and text, and line breaks in roles become spaces.  Other columns are ignored.
    """
    turns = placed_turns(conversations)
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    system = turns.where((F.col("begin") == 0) & (F.col("role") == "system")).select(F.col("conv_id").alias("_conv"), F.col("tokens").alias("_system"), F.col("text").alias("_text"))
    step = F.greatest(F.lit(budget - history) - F.coalesce("_system", F.lit(0)), F.lit(budget // 4))
    cell = lambda at: F.floor(at / F.col("_step"))
    new = turns.join(system.drop("_text"), same("conv_id", "_conv"), "left").withColumn("_step", step).select(
        "conv_id", "role", "text", "tokens", "begin", cell(F.col("begin")).alias("_from"), cell(F.col("begin") + F.col("tokens") - 1).alias("_to")
    )
    new = new.withColumn("window", F.min("begin").over(Window.partitionBy("conv_id", "_from", "_to")))
    windows = new.groupBy("conv_id", "_from", "_to").agg(F.min("begin").alias("window")).where("window > 0").select(F.col("conv_id").alias("_conv"), "window")
    # A short turn is history for windows that begin within reach behind it.
    end = F.col("begin") + F.col("tokens")
    recent = turns.where((F.col("tokens") <= history) & ~((F.col("begin") == 0) & (F.col("role") == "system"))).withColumn("_cell", F.explode(F.array(F.floor(end / history), F.floor(end / history) + 1)))
    near = recent.join(windows.withColumn("_at", F.floor(F.col("window") / history)), same("conv_id", "_conv") & (F.col("_cell") == F.col("_at")))
    near = near.where((F.col("window") >= end) & (F.col("window") - F.col("begin") <= history))
    heads = windows.join(system.withColumnRenamed("_conv", "_c"), same("_conv", "_c"))
    entry = lambda rank, begin, role, text: F.struct(F.lit(rank).alias("rank"), begin.alias("begin"), role.alias("role"), text.alias("text")).alias("entry")
    entries = (
        new.select("conv_id", "window", entry(2, F.col("begin"), F.col("role"), F.col("text")))
        .union(near.select("conv_id", "window", entry(1, F.col("begin"), F.col("role"), F.col("text"))))
        .union(heads.select("_conv", "window", entry(0, F.lit(0).cast("long"), F.lit("system"), F.col("_text"))))
    )
    marked = F.transform(F.array_sort(F.collect_list("entry")), lambda e: F.struct(e["rank"].alias("rank"), e["role"].alias("role"), F.concat(F.lit(START), escape(e["role"]), F.lit("\n")).alias("head"), escape(e["text"]).alias("body")))
    spans = "struct<at: int, loss: array<struct<start: int, end: int>>>"

    def lay(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        own = F.when((turn["rank"] == 2) & (turn["role"] == "assistant"), F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array())
        return F.struct((end + len(END)).alias("at"), F.concat(so_far["loss"], own.cast("array<struct<start: int, end: int>>")).alias("loss")).cast(spans)

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("loss")).cast(spans)
    return entries.groupBy("conv_id", "window").agg(marked.alias("turns")).select(
        "conv_id", F.col("window").alias("begin"), F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", empty, lay)["loss"].alias("loss"), F.size(F.filter("turns", lambda t: t["rank"] < 2)).alias("repeated"),
    )


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted window."""
    parts = F.filter(F.split(text, r"\Q" + END.rstrip("\n") + r"\E\n"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        unescape(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(p, F.lit(len(START) + 2) + F.length(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)))).alias("text"),
    ))
