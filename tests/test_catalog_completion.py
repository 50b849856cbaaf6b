"""Repaired and completed catalogs, marker words and similar products. All products are made up."""

import datetime as dt
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from shelfscope.jobs.current import current_rows
from shelfscope.operators.nearest_sets import nearest_sets
from shelfscope.plans.legacy_repair import COMPLETED, complete_catalog, repair_shifted_rows
from shelfscope.plans.marker_words import genre_marker_words
from shelfscope.schema import FIELD_NAMES, RAW_SCHEMA

TEXTS = FIELD_NAMES[1:]
PRODUCT = {c: c for c in TEXTS} | {
    "header_image": "http://i", "website": "http://w", "windows_compatible": "true", "mac_compatible": "false",
    "linux_compatible": "true", "metacritic_score": "71", "drm": "Guard, Inc.", "categories": "Co-op, VR",
    "genres": "Indie, , Indie"}


def shifted(product, *cut):
    """The row's fields as read when commas in the ``cut`` fields were not quoted."""
    fields = [part for c in TEXTS for part in (product[c].split(",") if c in cut else [product[c]])]
    return dict(zip(TEXTS, fields))


@pytest.fixture
def legacy(spark):
    def build(*rows):
        return spark.createDataFrame(
            [(i, *[r[c] for c in TEXTS], dt.date(2024, 5, day)) for i, day, r in rows],
            RAW_SCHEMA.simpleString().removeprefix("struct<").removesuffix(">") + ",snapshot_date:date")
    return build


def test_both_shifts_are_moved_back(spark, legacy):
    site = PRODUCT | {"website": "http://w/a,b"}
    raw = legacy((1, 1, PRODUCT), (2, 1, shifted(site, "website")), (3, 1, shifted(PRODUCT, "drm")),
                 (4, 1, shifted(site, "website", "drm")), (4, 1, shifted(site, "website", "drm")),
                 (5, 1, PRODUCT | {"metacritic_score": "true", "website": None}))
    notices = spark.createDataFrame([("Guard, Inc.",), ("Other",), (None,), ("Guard, Inc.",)], "drm string")
    rows = [r.asDict() for r in repair_shifted_rows(raw, notices).orderBy("app_id").collect()]
    assert [r["repairs"] for r in rows] == [0, 1, 1, 2, 2, 0]
    whole = [PRODUCT, site | {"genres": None}, PRODUCT | {"genres": None}]
    for row, expected in zip(rows, whole):
        assert {c: row[c] for c in TEXTS} == expected
    lost = site | {"genres": None, "categories": None}
    assert {c: rows[3][c] for c in TEXTS} == {c: rows[4][c] for c in TEXTS} == lost


def test_old_products_complete_the_catalog(spark, legacy):
    rows = legacy(
        (1, 1, PRODUCT), (2, 3, PRODUCT | {"price": "a"}), (2, 3, PRODUCT | {"price": "b"}),
        (2, 4, PRODUCT | {"header_image": "x"}), (2, 1, PRODUCT | {"price": "z"}), (3, 1, PRODUCT | {"product_type": None}),
        (None, 1, PRODUCT), (4, 1, PRODUCT | {"categories": None, "release_date": "3 Feb, 2021", "linux_compatible": None}))
    current = spark.createDataFrame([(1,)], "app_id bigint").select(
        "app_id", *[F.lit(None).cast({"release_date": "date", "categories": "array<string>", "genres": "array<string>"}
                                     .get(c, "boolean" if c.endswith("_compatible") else "string")).alias(c)
                    for c in COMPLETED])
    found = {r.app_id: r for r in complete_catalog(current, rows).collect()}
    assert {i: r.source for i, r in found.items()} == {1: "response", 2: "legacy", 4: "legacy"}
    assert found[2].price == "b" and found[2].genres == ["Indie", "Indie"] and found[2].mac_compatible is False
    assert found[4].categories == [] and found[4].release_date == dt.date(2021, 2, 3)
    assert found[4].linux_compatible is None


def marker_words_of(products, n=10):
    found = []
    words = {i: set(re.findall(r"[^\W\d_]+", (text or "").lower())) for i, (_, text) in enumerate(products)}
    for genre in {g for genres, _ in products for g in genres}:
        own = [words[i] for i, (genres, _) in enumerate(products) if genre in genres]
        rest = [words[i] for i, (genres, _) in enumerate(products) if genre not in genres]
        score = {w: Fraction(sum(w in x for x in own), len(own))
                 - (Fraction(sum(w in x for x in rest), len(rest)) if rest else 0) for x in own for w in x}
        for rank, w in enumerate(sorted(score, key=lambda w: (-score[w], w.encode()))[:n], 1):
            found.append((genre, rank, w, sum(w in x for x in own), round(float(score[w]), 12)))
    return sorted(found)


def test_marker_words_equal_brute_force(spark, data_dir):
    rng = random.Random(2)
    products = [(rng.sample(["a", "b", "", "C"], rng.randrange(4)) * rng.choice([1, 1, 2]),
                 rng.choice([None, "", "Éa éa-x1y", " ".join(rng.choices("red Red blue big sky ßß ko".split(), k=5))]))
                for _ in range(80)]
    stored = [(r.genres, r.short_description)
              for r in current_rows(spark, f"{data_dir}/sf0.001", "genres", "short_description").collect()]
    for rows in (products, [(["all"], "one two"), (["all"], "two")], stored):
        current = spark.createDataFrame(
            [(i, g, t) for i, (g, t) in enumerate(rows)], "app_id int, genres array<string>, short_description string")
        found = sorted((r.genre, r["rank"], r.word, r.products, round(r.score, 12))
                       for r in genre_marker_words(current).collect())
        assert found == marker_words_of(rows)


def test_similar_products_come_close_to_the_true_best(spark):
    """Four of five products share one item, many are equal, and one owner is in a third of all."""
    rng = random.Random(6)
    kinds = [frozenset([*([1] if rng.random() < 0.8 else []), *([2] if rng.random() < 0.3 else []),
                        *rng.sample(range(10, 40), rng.randrange(2, 9)), rng.randrange(100, 400)]) for _ in range(700)]
    sets = [*kinds, *rng.choices(kinds, k=200), *[kinds[0]] * 100, frozenset(), frozenset([9999])]
    items = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "id int, items array<long>")
    rows = nearest_sets(items.repartition(5)).collect()
    share = lambda a, b: len(a & b) / len(a | b) if a | b else 0.0
    best = sum(sum(sorted((share(a, b) for j, b in enumerate(sets) if i != j), reverse=True)[:10])
               for i, a in enumerate(sets))
    assert sum(r.similarity for r in rows) >= 0.95 * best
    assert all(abs(r.similarity - share(sets[r.id], sets[r.other])) < 1e-12 and r.id != r.other for r in rows)
    assert len({(r.id, r.other) for r in rows}) == len({(r.id, r["rank"]) for r in rows}) == len(rows)
    places = {}
    for r in sorted(rows, key=lambda r: (r.id, r["rank"])):
        places.setdefault(r.id, []).append((-r.similarity, r.other))
    assert all(p == sorted(p) for p in places.values()) and not {len(sets) - 1, len(sets) - 2} & places.keys()
    assert nearest_sets(items.limit(0)).count() == 0


def test_sets_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    items = spark.range(50).selectExpr("id", "array(id % 7, id % 5 + 10) AS items").mapInArrow(
        count, "id long, items array<long>")
    assert nearest_sets(items).count() == 500
    assert read.value == 50
