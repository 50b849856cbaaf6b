"""Rule-based quality filter whose cut-offs follow each language and source.

Fixed cut-offs for symbols, capitals or repetition fit one kind of text and misjudge
others. Here every (language, source) gets its own: the usual range of each measure is read
from mergeable quantile sketches over all documents of the group, and a document is
dropped when a measure lies far above that range. Two base rules hold everywhere: enough
words, and not mostly repetition.

All work is done by built-in functions. A text is measured within its own row, so a very
long text costs memory in proportion to its length and a frequent word or line costs
nothing extra. Sketches are combined before the shuffle, so a hot source sends one sketch
per task.

Null and empty texts have no words, measure 0 everywhere and fail the base rules. A null
language or source is a group like any other. Repeated rows are judged alike, each on its
own. An empty table gives an empty result. Columns of the input other than ``text``,
``lang`` and ``source`` are carried through; those named like a measure are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = " \t\n\u000b\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MAX_BROADCAST_GROUPS = 50_000


@dataclass(frozen=True)
class Rule:
    """A measure may exceed its group's median by ``spreads`` times the distance from the
    5 % quantile to the median, or by ``slack`` if that is more."""

    measure: str
    spreads: float
    slack: float


RULES = (
    Rule("symbol_share", 5.0, 0.05),
    Rule("capital_share", 5.0, 0.35),
    Rule("dup_line_share", 5.0, 0.50),
    Rule("repeat_share", 5.0, 0.30),
    Rule("word_length", 5.0, 6.0),
)


def _runs_of_three(hashes: Column) -> Column:
    """A hash for each run of three consecutive words, from the words' hashes."""
    runs = F.greatest(F.size(hashes) - 2, F.lit(0))
    return F.transform(
        F.arrays_zip(*[F.slice(hashes, F.lit(k), runs) for k in (1, 2, 3)]),
        lambda run: F.xxhash64(run))


def _position_bits(runs: Column) -> Column:
    """A mask of as many low bits as it takes to number the runs of one text."""
    width = F.ceil(F.log2(F.size(runs) + 1)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1


def _placed(runs: Column, mask: Column) -> Column:
    """Runs in hash order: the upper bits of each hash, then the run's position.

    One long per run sorts as a primitive array, many times faster than structs.
    """
    return F.sort_array(F.transform(
        runs, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))


def _covered_by_repeats(runs: Column, placed: Column, mask: Column) -> Column:
    """How many words lie in a run that occurs at least twice.

    Equal runs are neighbours in ``placed``; the full hashes decide.
    """
    at = lambda x: x.bitwiseAND(mask).cast("int")
    following = F.slice(placed, F.lit(2), F.greatest(F.size(placed) - 1, F.lit(0)))
    same = F.filter(
        F.arrays_zip(placed.alias("a"), following.alias("b")),
        lambda x: x["a"].bitwiseXOR(x["b"]).between(F.lit(0), mask)
        & (F.get(runs, at(x["a"])) == F.get(runs, at(x["b"]))))
    first = F.array_distinct(F.flatten(
        F.transform(same, lambda x: F.array(at(x["a"]), at(x["b"])))))
    return F.size(F.array_distinct(F.flatten(
        F.transform(first, lambda i: F.array(i, i + 1, i + 2)))))


def _free_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` begins with, for columns of one's own."""
    return "_" * (1 + max((len(c) - len(c.lstrip("_")) for c in df.columns), default=0))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of words, symbols, repeated lines and repeated words, and the
    shares that the rules look at."""
    own = _free_prefix(docs)
    col = lambda name: F.col(own + name)
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANK)) != "")
    counted = (
        docs.withColumn(own + "words", F.array_remove(F.split(text, "[ \\t-\\r]+"), ""))
        .withColumn(own + "lines", lines)
        .withColumn(own + "hashes", F.transform(col("words"), lambda w: F.xxhash64(w)))
        .withColumn(own + "runs", _runs_of_three(col("hashes")))
        .withColumn(own + "mask", _position_bits(col("runs")))
        .withColumn(own + "placed", _placed(col("runs"), col("mask")))
        .withColumn(own + "counts", F.struct(
            F.size(col("words")).cast("long").alias("n_words"),
            F.length(F.array_join(col("words"), "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size(col("lines")) - F.size(F.array_distinct(col("lines")))).cast("long").alias("n_dup_lines"),
            _covered_by_repeats(col("runs"), col("placed"), col("mask")).cast("long").alias("n_repeat_words"),
            F.length(F.regexp_replace(text, "\\P{Lu}+", "")).alias("capitals"),
            F.size(col("lines")).alias("lines"))))
    count = lambda name: col("counts")[name]
    share = lambda a, b: count(a) / F.greatest(count(b), F.lit(1))
    shares = {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("capitals", "word_chars"),
        "dup_line_share": share("n_dup_lines", "lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }
    # Through a generator: a later filter on a measure must not repeat the measuring.
    measures = F.struct(*[count(name).alias(name) for name in COUNTS],
                        *[value.alias(name) for name, value in shares.items()])
    kept = [c for c in docs.columns if c.lower() not in (*COUNTS, *shares)]
    return counted.select(*kept, F.inline(F.array(measures)))


def base_failed(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def thresholds(measured: DataFrame, rules: tuple[Rule, ...] = RULES, sketch_k: int = 200,
               borrowed: int = 200) -> DataFrame:
    """(lang, source, max_<measure> ...): the highest accepted value per group.

    Only texts that pass the base rules count. A group's limit is the mean of its own and its
    language's, in which the language weighs as much as ``borrowed`` texts: a small group goes
    by its language, and the more texts it has the more by itself.
    """
    names = [r.measure for r in rules]
    own = measured.filter(~base_failed()).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.col(m).cast("double"), F.lit(sketch_k)).alias(m)
          for m in names])
    by_lang = own.groupBy(F.col("lang").alias("l")).agg(
        *[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in names])
    both = own.join(by_lang, F.col("lang").eqNullSafe(F.col("l")))

    def limit(rule: Rule) -> Column:
        def of(sketch: str) -> Column:
            at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
            return at(0.5) + F.greatest((at(0.5) - at(0.05)) * rule.spreads, F.lit(rule.slack))

        return (of(rule.measure) * F.col("n") + of(f"all_{rule.measure}") * borrowed) / (F.col("n") + borrowed)

    return both.select("lang", "source",
                       *[limit(r).alias(f"max_{r.measure}") for r in rules])


def judge(measured: DataFrame, limits: DataFrame,
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    The limits are sent to all executors when there are few groups, and joined by a
    shuffle when there are many. A group without limits has no text that passed the base
    rules.
    """
    own = _free_prefix(measured)
    limits = limits.select(*[F.col(c).alias(own + c) for c in limits.columns])
    if limits.count() <= MAX_BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    joined = measured.join(limits, F.col("lang").eqNullSafe(F.col(f"{own}lang"))
                           & F.col("source").eqNullSafe(F.col(f"{own}source")), "left")
    within = F.lit(True)
    for r in rules:
        within &= F.coalesce(F.col(r.measure) <= F.col(f"{own}max_{r.measure}"), F.lit(True))
    return joined.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & within).drop(*limits.columns)
