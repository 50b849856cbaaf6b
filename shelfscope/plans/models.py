"""Models trained on the current catalog with Spark ML.

Both models hold out a fifth of the apps (chosen by a hash of app_id, so the split is
stable across runs and machines): the tagger predicts their genres, the price model reports
its quality on them next to a baseline.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.prices import price_value
from shelfscope.functions.text import strip_html
from shelfscope.plans.current_catalog import AUDIO_FOOTNOTE
from shelfscope.session import store

HOLD_OUT = 5          # one app in five is held out
TEXT_FEATURES = 1 << 16
TAG_FEATURES = 256


def held_out(col="app_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(HOLD_OUT)) == 0


def _text(current: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.col("product_name"), F.col("short_description"),
                       strip_html(F.col("detailed_description")))
    return current.select("app_id", text.alias("text"), F.array_distinct("genres").alias("genres"))


def genre_tagger(current: DataFrame) -> DataFrame:
    """(app_id, genres, predicted_genres) of the held-out products.

    One naive-Bayes model over all genres learns from names and descriptions; a product
    with several genres is an example of each. A genre is predicted when the text makes it
    likelier than it is among all products.
    """
    docs = store(_text(current), "tagger-text")
    terms = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", minTokenLength=1),
        StopWordsRemover(inputCol="words", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=TEXT_FEATURES),
    ]).fit(docs).transform(docs).select("app_id", "genres", "features")
    examples = terms.filter(~held_out()).select("features", F.explode("genres").alias("genre")).filter(
        F.col("genre").isNotNull())
    tags, bayes = Pipeline(stages=[
        StringIndexer(inputCol="genre", outputCol="label"), NaiveBayes(smoothing=1.0)]).fit(examples).stages
    names = F.array(*map(F.lit, tags.labels))
    usual = F.array(*[F.lit(math.exp(p)) for p in bayes.pi.toArray()])
    found = F.zip_with(names, F.zip_with(vector_to_array("probability"), usual, lambda p, q: p > q),
                       lambda name, likely: F.when(likely, name))
    return bayes.transform(terms.filter(held_out())).select(
        "app_id", "genres", F.array_compact(found).alias("predicted_genres"))


def _languages(current: DataFrame):
    text = strip_html(F.col("supported_languages"))
    cut = F.when(F.instr(text, AUDIO_FOOTNOTE) > 0,
                 F.substring(text, F.lit(1), F.instr(text, AUDIO_FOOTNOTE) - F.lit(1))).otherwise(text)
    items = F.transform(F.split(cut, ","), lambda x: F.regexp_replace(F.trim(x), r"\*+$", ""))
    return F.coalesce(F.filter(items, lambda x: x != ""), F.array().cast("array<string>"))


def price_estimator(current: DataFrame) -> DataFrame:
    """Random-forest price model from type, tags, platforms and languages.

    Returns held-out rmse, mae and r2 of the model and of predicting the training mean.
    """
    rows = current.select(
        "app_id", F.coalesce("product_type", F.lit("unknown")).alias("product_type"),
        "genres", "categories", _languages(current).alias("languages"),
        *[F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c)
          for c in ("windows_compatible", "mac_compatible", "linux_compatible")],
        price_value(F.col("price")).alias("label"),
    ).filter(F.col("label").isNotNull())
    train, test = rows.filter(~held_out()), rows.filter(held_out())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="product_type", outputCol="type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_ix", outputCol="type_vec"),
        HashingTF(inputCol="genres", outputCol="genre_vec", binary=True, numFeatures=TAG_FEATURES),
        HashingTF(inputCol="categories", outputCol="category_vec", binary=True, numFeatures=TAG_FEATURES),
        HashingTF(inputCol="languages", outputCol="language_vec", binary=True, numFeatures=TAG_FEATURES),
        VectorAssembler(inputCols=["type_vec", "genre_vec", "category_vec", "language_vec",
                                   "windows_compatible", "mac_compatible", "linux_compatible"],
                        outputCol="features"),
        RandomForestRegressor(numTrees=40, maxDepth=8, seed=7),
    ])
    model = pipeline.fit(train)
    mean = train.agg(F.avg("label")).first()[0]
    pred = model.transform(test).select("label", "prediction")

    def quality(name, guess):
        err = F.col("label") - guess
        sums = pred.agg(
            F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse"),
            F.sum(F.abs(err)).alias("sae"), F.sum("label").alias("sy"),
            F.sum(F.col("label") * F.col("label")).alias("syy"))
        sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
        return sums.select(
            F.lit(name).alias("model"),
            F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
            (F.col("sae") / F.col("n")).alias("mae"),
            (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"),
            F.col("n").alias("held_out"),
        )

    return quality("random_forest", F.col("prediction")).unionByName(
        quality("training_mean", F.lit(mean)))


def tag_price_effects(current: DataFrame) -> DataFrame:
    """(kind, tag, products, effect): what each genre, category and type adds to a price.

    A ridge regression over all priced products, with one 0/1 feature per tag and an unpenalised
    base. Squares of effects and of errors weigh the same. Spark takes the mean of the errors and
    divides the penalty by the prices' standard deviation, so it is given that over their number.
    """
    def named(kind, items):
        return F.transform(items, lambda tag: F.concat(F.lit(f"{kind}:"), tag))

    tags = F.concat(named("genre", F.array_distinct("genres")), named("category", F.array_distinct("categories")),
                    named("type", F.array("product_type")))
    priced = store(current.select(tags.alias("tags"), price_value(F.col("price")).alias("label")).filter(
        "label is not null"), "priced-tags")
    n, spread = priced.agg(F.count("label"), F.stddev_pop("label")).first()
    counts = priced.select(F.explode("tags").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("products"))
    kind, tag = F.substring_index("name", ":", 1), F.expr("substring(name, instr(name, ':') + 1)")
    if not n:
        return counts.select(kind.alias("kind"), tag.alias("tag"), "products", F.lit(0.0).alias("effect"))
    words = CountVectorizer(inputCol="tags", outputCol="features", binary=True, minDF=1.0,
                            vocabSize=counts.count()).fit(priced)
    model = LinearRegression(regParam=spread / n, elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12).fit(
        words.transform(priced))
    effects = priced.sparkSession.createDataFrame(
        list(zip(words.vocabulary, map(float, model.coefficients))), "name string, effect double")
    base = priced.sparkSession.createDataFrame(
        [("base", None, n, float(model.intercept))], "kind string, tag string, products bigint, effect double")
    return counts.join(effects, "name").select(kind.alias("kind"), tag.alias("tag"), "products", "effect").unionByName(base)
