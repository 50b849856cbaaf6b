"""Chat formatting: conversations as training windows with a loss mask.

A window holds whole turns. Turns are cut into spans by the running sum of their tokens,
so that a window stays within its budget; only a turn that is larger than the budget by
itself stands alone in a window that exceeds it. The system turn that opens a conversation
is repeated in every window, and up to ``history_turns`` turns before the span are repeated
for context. The loss covers each assistant text once: repeated ones are masked.

The template marks turns with control strings. Where a text contains one of them, a
backslash is put into it, and reading takes it out again, so any text survives.

Running sums are made in two steps, over blocks of turn numbers and within them, and a
window never holds more than its budget, so a very long conversation is spread over many
tasks. Everything is built-in functions.

Null texts and roles count as empty ones; roles other than user, assistant and system
are kept by name. Turns are ordered by their number, equal numbers by role and text;
repeated rows are turns of their own. Null ids and turn numbers are values like others.
Columns besides ``conv_id, turn, role, text`` are ignored. No rows give no windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Template: control strings around the text of a turn, by role.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"),
         "assistant": ("<s>", "</s>")}
OTHER, ROLE = ("[TURN]", "[/TURN]"), ("[ROLE]", "[/ROLE]")

CONTROL = r"(/?s>|/?(?:SYS|INST|TURN|ROLE)\])"
PARSED = (r"(?s)(?:\[ROLE\](.*?)\[/ROLE\])?"
          r"(?:\[SYS\](.*?)\[/SYS\]|\[INST\](.*?)\[/INST\]|<s>(.*?)</s>|\[TURN\](.*?)\[/TURN\])")
BLOCK = 1024


@dataclass(frozen=True)
class Budget:
    """Most tokens of a window, and how many earlier turns (and tokens) it may repeat."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    least_new: int = 128


def escape(text: Column) -> Column:
    """Put a backslash into every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def token_count(text: Column) -> Column:
    """Words and punctuation marks of a text, plus one for the turn's marks."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + 1


def render(role: Column, text: Column) -> Column:
    """A turn in the template, with escaped text."""
    marked = F.concat(F.lit(ROLE[0]), escape(role), F.lit(ROLE[1] + OTHER[0]), text,
                      F.lit(OTHER[1]))
    for name, (before, after) in MARKS.items():
        marked = F.when(role == name, F.concat(F.lit(before), text, F.lit(after))
                        ).otherwise(marked)
    return marked


def number_turns(rows: DataFrame) -> DataFrame:
    """Turns with ``pos`` (from 1) and ``before``, the tokens of all earlier turns.

    A conversation is summed by blocks of turn numbers first; only these sums are brought
    together per conversation.
    """
    turns = rows.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1 << 40)).alias("block")
    ).withColumn("tokens", token_count(F.col("text")).cast("long"))
    blocks = turns.groupBy("conv_id", "block").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("sum"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("conv_id").alias("_conv"), F.col("block").alias("_block"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("_sum"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    return (turns.join(blocks, F.col("conv_id").eqNullSafe(F.col("_conv"))
                       & (F.col("block") == F.col("_block")))
            .withColumn("pos", F.col("_n") + F.row_number().over(within))
            .withColumn("before", F.col("_sum") - F.col("tokens") + F.sum("tokens").over(
                within.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_conv", "_block", "_n", "_sum", "block"))


def windows(rows: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """(conv_id, window, text, n_repeated, loss): the formatted windows.

    ``window`` is the position of the window's first new turn, ``n_repeated`` the number
    of turns before it in the text, ``loss`` the spans of ``text`` (start from 1, length)
    to learn from. ``text`` keeps escapes.
    """
    turns = number_turns(rows)
    system = turns.filter((F.col("pos") == 1) & (F.col("role") == "system")).select(
        F.col("conv_id").alias("_conv"), F.col("tokens").alias("_system"),
        F.struct(F.lit(0).alias("pos"), "role", "text", F.lit(False).alias("new")).alias("_row"))
    turns = turns.join(system.drop("_row"), F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    # Spans: turns whose ends fall into the same half of the room that is left. A span can
    # begin up to one half earlier, so it stays within the whole.
    half = F.greatest(F.lit(budget.tokens - budget.history_tokens)
                      - F.coalesce("_system", F.lit(0)), F.lit(budget.least_new)) / 2
    turns = turns.withColumn("_half", half).withColumn("_large", F.col("tokens") > F.col("_half"))
    turns = turns.withColumn("_cell", F.ceil((F.col("before") + F.col("tokens")) / F.col("_half")))
    # A large turn ends in a cell of its own or shares one with turns after it.
    spans = turns.groupBy("conv_id", "_cell", "_large").agg(
        F.min("pos").alias("window"), F.min("before").alias("start")).select(
            F.col("conv_id").alias("_c"), F.col("_cell").alias("_k"),
            F.col("_large").alias("_l"), "window", "start")
    new = turns.join(spans, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("_cell") == F.col("_k"))
                     & (F.col("_large") == F.col("_l"))).select(
        "conv_id", "window", F.struct("pos", "role", "text", F.lit(True).alias("new")).alias("row"))
    wanted = spans.select(
        "_c", "window", "start",
        F.explode(F.sequence(F.lit(1), F.lit(budget.history_turns))).alias("back"))
    history = turns.join(
        wanted, F.col("conv_id").eqNullSafe(F.col("_c"))
        & (F.col("pos") == F.col("window") - F.col("back"))
        & (F.col("start") - F.col("before") <= budget.history_tokens)
    ).filter((F.col("pos") > 1) | F.col("_system").isNull()).select(
        "conv_id", "window", F.struct("pos", "role", "text", F.lit(False).alias("new")).alias("row"))
    retained = spans.filter("window > 1").join(
        system, F.col("_c").eqNullSafe(F.col("_conv"))).select(
            F.col("_c").alias("conv_id"), "window", F.col("_row").alias("row"))
    parts = new.unionByName(history).unionByName(retained).groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("row")).alias("rows"))
    rendered = parts.withColumn("_turns", F.transform("rows", lambda r: F.struct(
        render(r["role"], escape(r["text"])).alias("text"), F.length(escape(r["text"])).alias("n"),
        (r["new"] & (r["role"] == "assistant")).alias("learn"))))
    opening = len(MARKS["assistant"][0])
    state = F.struct(F.lit(1).alias("at"), F.array().cast(
        "array<struct<start:int,length:int>>").alias("spans"))
    spans_of = F.aggregate("_turns", state, lambda s, t: F.struct(
        (s["at"] + F.length(t["text"])).alias("at"),
        F.when(t["learn"], F.concat(s["spans"], F.array(F.struct(
            (s["at"] + opening).alias("start"), t["n"].alias("length")))))
        .otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])
    return rendered.select(
        "conv_id", "window",
        F.array_join(F.transform("_turns", lambda t: t["text"]), "").alias("text"),
        F.size(F.filter("rows", lambda r: ~r["new"])).alias("n_repeated"),
        spans_of.alias("loss"))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted window, read back from the template."""
    group = lambda whole, k: F.regexp_extract(whole, "^" + PARSED + "$", k)
    known = list(MARKS)

    def turn(whole: Column) -> Column:
        role, body = unescape(group(whole, 1)), group(whole, 5)
        for k, name in enumerate(known):
            here = whole.startswith(MARKS[name][0])
            role = F.when(here, F.lit(name)).otherwise(role)
            body = F.when(here, group(whole, k + 2)).otherwise(body)
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(PARSED), F.lit(0)), turn)


def learned_text(text: Column, loss: Column) -> Column:
    """What the loss mask covers, without escapes."""
    return F.array_join(F.transform(
        loss, lambda s: unescape(F.substring(text, s["start"], s["length"]))), "")


def digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, checksums of its turns and learned texts as read from the windows."""
    read = formatted.select(
        "conv_id", "window", F.length("text").alias("n"),
        F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, F.lit(1 << 30)).alias("turns"),
        learned_text(F.col("text"), F.col("loss")).alias("learned"))
    joined = read.select(
        "conv_id", "n", F.size("turns").alias("n_turns"), F.struct(
            "window", F.array_join(F.transform("turns", lambda t: F.concat(
                t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            "learned").alias("part"))
    whole = joined.groupBy("conv_id").agg(
        F.sum("n_turns").cast("long").alias("n_turns"), F.sum("n").cast("long").alias("chars"),
        F.array_sort(F.collect_list("part")).alias("parts"))
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"))
