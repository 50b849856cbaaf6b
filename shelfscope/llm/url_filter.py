"""URL filter: explicit rules first, a character language-model ratio for the rest.

A rule names a host and a path prefix and holds for that host and its subdomains; the
longest fitting rule decides. URLs without a rule are judged by two character models, one
of accepted and one of rejected URLs (those that rules decide). Each model predicts a
character from the 0 to ``ORDER`` characters before it, blending shorter contexts into
longer ones, so a context that was never seen falls back on its ending. The verdict is the
difference of the log likelihoods per character. It is cut where it separates known URLs best
that the models were not trained on: one in ``FOLDS`` is held out for that.

Every context has a count of its own, in a stored table that grows with the data. What a
character adds to the score depends only on it and the ``ORDER`` characters before it, so the
ratio is worked out once for each such string and joined to the URLs that hold it. Everything
is built-in functions.

A null URL, or one without ``://``, has an empty host and path. Repeated URLs count as
often as they occur and are judged alike. Without any accepted or rejected URL to learn
from, all URLs without a rule are allowed. An empty table gives an empty result. Other
columns are carried through, except those named like a result column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.session import store

ORDER = 4
ALPHABET = 64
STRENGTH = 4.0
FOLDS = 4
UNIT = 1e-9  # ratios are summed as whole multiples of this, so their order does not matter
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` ("allow" or "block") for a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in small letters, then the path."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), CAPITALS, SMALL)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Name of the longest fitting rule, or null. Meant for lists of up to some hundred."""
    fits = lambda r: (
        (host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: (len(r.name), len(r.host)), reverse=True)
    return F.coalesce(*[F.when(fits(r), F.lit(r.name)) for r in ordered],
                      F.lit(None).cast("string"))


def _padded(df: DataFrame, name: str = "_text") -> DataFrame:
    """Adds host and path between marks for their start and end."""
    return df.withColumn(name, F.concat(
        F.lit("^" * ORDER), F.translate(F.concat("host", "path"), CAPITALS, SMALL), F.lit("$")))


def _grams() -> Column:
    """Every character of ``_text`` after the first marks, with the ``ORDER`` before it."""
    return F.transform(F.sequence(F.lit(1), F.length("_text") - ORDER),
                       lambda at: F.substring(F.col("_text"), at, F.lit(ORDER + 1)))


def train(labelled: DataFrame) -> DataFrame:
    """(gram, good, bad): how often each character and the ``ORDER`` before it occur in
    accepted URLs and in rejected ones.

    ``labelled`` has ``host``, ``path`` and ``accepted``.
    """
    return store(_padded(labelled).select("accepted", F.explode(_grams()).alias("gram")).groupBy(
        "gram").agg(F.count_if("accepted").alias("good"),
                    F.count_if(~F.col("accepted")).alias("bad")), "url-contexts")


def _ratios(grams: DataFrame, model: DataFrame) -> DataFrame:
    """(gram, ratio): log ratio of the last character's chances, in multiples of UNIT."""
    # Shorter contexts are endings of longer ones. Strings to be scored count as 0 times seen.
    seen = model.unionByName(grams.select("gram", *[F.lit(0).cast("long").alias(c) for c in ("good", "bad")]))
    ending = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.substring(
        F.col("gram"), ORDER + 2 - n, n)))
    before = Window.partitionBy(F.length("part"), F.expr("left(part, length(part) - 1)"))
    parts = store(seen.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).select(
        ending.alias("part"), "good", "bad").groupBy("part").agg(
            F.sum("good").alias("good"), F.sum("bad").alias("bad")).withColumns({
                "good_before": F.sum("good").over(before), "bad_before": F.sum("bad").over(before)}),
                  "url-endings")

    chances = None
    for n in range(1, ORDER + 2):
        own = parts.filter(F.length("part") == n)
        if chances is None:
            own = own.withColumns({f"{c}_shorter": F.lit(1 / ALPHABET) for c in ("good", "bad")})
        else:
            own = own.join(chances, F.substring("part", 2, n) == F.col("shorter"))
        chances = own.select(F.col("part").alias("shorter"), *[
            ((F.col(c) + F.col(f"{c}_shorter") * STRENGTH) / (F.col(f"{c}_before") + STRENGTH)
             ).alias(f"{c}_shorter") for c in ("good", "bad")])
    return chances.select(F.col("shorter").alias("gram"), F.round(
        F.ln(F.col("good_shorter") / F.col("bad_shorter")) / UNIT).cast("long").alias("ratio"))


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls`` with ``score``: mean log ratio per character, above 0 for accepted ones."""
    name = "_text"
    while name in map(str.lower, urls.columns):  # leave the columns of ``urls`` alone
        name += "_"
    padded = _padded(urls, name)
    texts = store(padded.select(F.col(name).alias("_text")).distinct(), "url-texts")
    held = texts.select("_text", F.explode(_grams()).alias("gram"))
    ratios = store(_ratios(held.select("gram").distinct(), model), "url-ratios")
    scores = held.join(ratios, "gram").groupBy("_text").agg(
        (F.sum("ratio") * UNIT / F.count(F.lit(1))).alias("score"))
    scores = store(scores.withColumnRenamed("_text", name), "url-scores")
    return padded.join(scores, name).drop(name)


def best_cut(scored: DataFrame, width: float = 0.01, limit: int = 500) -> float:
    """The score that separates ``accepted`` URLs from the others best.

    Scores are counted in at most ``2 * limit + 1`` steps; only these counts reach the
    driver.
    """
    step = F.greatest(F.lit(-limit), F.least(F.lit(limit), F.floor(F.col("score") / width)))
    rows = scored.groupBy(step.alias("step")).agg(
        F.count_if("accepted").alias("good"),
        F.count_if(~F.col("accepted")).alias("bad")).collect()
    goods, bads = sum(r.good for r in rows), sum(r.bad for r in rows)
    if not goods or not bads:
        return float("-inf")
    best, cut, gain = 0.0, 0.0, 0.0
    rows.sort(key=lambda r: r.step)
    for r, following in zip(rows, [*rows[1:], rows[-1]]):
        gain += r.bad / bads - r.good / goods
        if gain > best:  # cut midway to the next score
            best, cut = gain, (r.step + 1 + following.step) / 2 * width
    return cut


def filter_urls(urls: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``."""
    host, path = host_and_path(F.col("url"))
    named = urls.withColumns({"host": host, "path": path})
    named = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r.name for r in rules if r.verdict == "allow"])
    labelled = named.filter(F.col("rule").isNotNull()).select(
        "host", "path", allowed.alias("accepted"))
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(FOLDS)) == 0
    scored = score(named, train(labelled.filter(~held_out)))
    known = scored.filter(F.col("rule").isNotNull()).withColumn("accepted", allowed)
    cut = best_cut(known.filter(held_out))
    if cut == float("-inf"):  # too few known URLs to hold some out
        cut = best_cut(known)
    return scored.withColumn("verdict", F.when(
        F.coalesce(allowed, F.col("score") >= cut), "allow").otherwise("block"))
