"""Counting, shares and per-key price statistics.

All statistics are built to survive skewed keys: counts are partial aggregates (combined
on the map side before the shuffle), and price statistics are computed from a frequency
table ``(key, price, n)`` whose size is bounded by the distinct prices per key, not by the
number of rows. Mean, exact median and mode all derive from that one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key (single or composite); NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_of_total(counts: DataFrame, count_col: str, name: str) -> DataFrame:
    """``count * 100 / total`` in double precision, the total taken from the counts.

    The total is a scalar subquery over the (small) aggregated rows, so no window over a
    single partition and no join is needed.
    """
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(name, F.col(count_col).cast("double") * F.lit(100.0) / total)


def share_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Share of all rows per value of ``key`` (NULL a group), summing to 100."""
    counts = count_by(df, key, name="_n")
    return share_of_total(counts, "_n", name).drop("_n")


def price_frequencies(pairs: DataFrame, key: str, price: str = "price") -> DataFrame:
    """``(key, price, n)``: occurrences of each price per key, NULL prices included."""
    return pairs.groupBy(key, price).agg(F.count(F.lit(1)).alias("n"))


def mean_from_frequencies(price: Column, n: Column) -> Column:
    """Mean of non-NULL prices: exact decimal sum, divided in double."""
    priced = F.when(price.isNotNull(), n)
    return F.try_divide(F.sum(price * n).cast("double"), F.sum(priced))


def median_from_frequencies(price: Column, n: Column) -> Column:
    """Exact median (mean of the two middle values for an even count) of non-NULL prices."""
    return F.percentile(price.cast("double"), F.lit(0.5), n)


def mode_from_frequencies(price: Column, n: Column) -> Column:
    """Most frequent non-NULL price; ties go to the lowest price."""
    best = F.max(F.when(price.isNotNull(), F.struct(n.alias("n"), (-price).alias("neg"))))
    return (-best["neg"]).cast("double")


def price_stats(freq: DataFrame, key: str, price: str = "price") -> DataFrame:
    """Count, mean, exact median and mode per key from a frequency table."""
    p, n = F.col(price), F.col("n")
    return freq.groupBy(key).agg(
        F.sum(n).alias("occurrences"),
        F.sum(F.when(p.isNotNull(), n)).alias("priced"),
        mean_from_frequencies(p, n).alias("mean"),
        median_from_frequencies(p, n).alias("median"),
        mode_from_frequencies(p, n).alias("mode"),
    )


def lower_median_from_frequencies(freq: DataFrame, key: str, price: str = "price") -> DataFrame:
    """The lower middle non-NULL price per key (position ceil(n/2)), computed exactly.

    Used where a median must be an observed value; the frequency table keeps the running
    sums small (one row per distinct price of a key).
    """
    from pyspark.sql import Window

    priced = freq.filter(F.col(price).isNotNull())
    w = Window.partitionBy(key).orderBy(price)
    running = priced.select(
        key, price,
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
        F.sum("n").over(Window.partitionBy(key)).alias("total"),
    )
    middle = running.filter(F.col("upto") >= F.ceil(F.col("total") / F.lit(2)))
    return middle.groupBy(key).agg(F.min(price).cast("double").alias("lower_median"))
