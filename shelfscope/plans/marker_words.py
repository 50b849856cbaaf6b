"""Words that set the descriptions of one group of products apart from all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def genre_marker_words(current: DataFrame, n: int = 10) -> DataFrame:
    """(genre, rank, word, products, score): the ``n`` most telling words of every genre.

    A word's score is the share of the genre's products whose short description has it, less
    the share among all other products. Scores of one genre have the same denominator, so they
    are ranked by their whole numerators, and equal scores by the word.
    """
    texts = current.select(
        "app_id", F.array_distinct("genres").alias("genres"),
        F.array_distinct(F.regexp_extract_all(F.lower("short_description"), F.lit(r"(\p{L}+)"))).alias("words"))
    total = current.agg(F.count(F.lit(1)).alias("all_products"))
    sizes = texts.select(F.explode("genres").alias("genre")).groupBy("genre").agg(
        F.count(F.lit(1)).alias("size")).crossJoin(F.broadcast(total))  # one row
    words = texts.select("genres", F.explode("words").alias("word"))
    everywhere = words.groupBy("word").agg(F.count(F.lit(1)).alias("everywhere"))
    inside = words.select(F.explode("genres").alias("genre"), "word").groupBy("genre", "word").agg(
        F.count(F.lit(1)).alias("products"))

    whole = lambda name: F.col(name).cast("decimal(19,0)")
    others = F.col("all_products") - F.col("size")
    excess = F.when(others > 0, whole("products") * whole("all_products") - whole("everywhere") * whole("size")
                    ).otherwise(whole("products"))
    rank = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("excess"), "word"))
    outside = F.when(others > 0, (F.col("everywhere") - F.col("products")) / others).otherwise(0.0)
    return inside.join(everywhere, "word").join(sizes, "genre").withColumn("excess", excess).withColumn(
        "rank", rank).filter(F.col("rank") <= n).select(
            "genre", "rank", "word", "products", (F.col("products") / F.col("size") - outside).alias("score"))
