"""Jobs on past states, prices, makers and loosely typed fields, against plain Python.

Besides stored responses they read invented ones that hold the odd cases.
"""

import datetime as dt
import json
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from brute_payloads import classify, typed
from pyspark.sql import functions as F

from shelfscope.plans.catalog_history import (
    PERIOD_COLUMNS, CatalogHistory, beside_in_time, periods, price_index_by_day)
from shelfscope.plans.current_catalog import current_products, fill_loosely_typed
from shelfscope.plans.makers import merge_maker_spellings
from shelfscope.plans.models import tag_price_effects
from shelfscope.plans.requirements import typed_pc_requirements
from shelfscope.schema import TYPED_COLUMNS
from shelfscope.sources.tables import all_responses

SCHEMA = "app_id long, fetched_at timestamp, http_status int, body string"
START = dt.datetime(2024, 3, 1, 22)


def made_up(seed=4, n=300):
    """Responses with late, tied and repeated fetches; one app has a third of them."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        app = rng.choice([1, 1, 1, *range(2, 9)])
        data = {"type": rng.choice(["game", "dlc", "game:x"]), "name": "n", "publishers": rng.choice(
                    [[], ["Big Co"], ["BIG, co. Ltd."], ["!!"], ["???", "Éa-1"], ["éa 1", "Inc"], ["inc. INC"]]),
                "developers": rng.choice([None, ["big"], ["Big Co", "big"]]),
                "genres": [{"description": g} for g in rng.choices(["A", "B", "C"], k=rng.randrange(3))],
                "price_overview": {"final_formatted": rng.choice(["$1.00", "2,50€", "$3.00", "Free", "$0.00"])},
                "required_age": rng.choice([3, "18", " 7 ", "18+", 3.5, None, "99999999999"]),
                "dlc": rng.choice([None, [], [1, "2"], ["x"], [1, None], [4]]),
                "fullgame": rng.choice([[], {"appid": "0012"}, {"appid": 9}]),
                "demos": rng.choice([{"appid": 5}, {"appid": "6"}, [{"appid": 7}], [{"appid": "8"}, {}], [], [3]]),
                "platforms": {"windows": rng.choice([True, "TRUE", "no", 1]), "mac": "False"},
                "metacritic": {"score": rng.choice(["", "55", 66])},
                "pc_requirements": rng.choice([[], {"minimum": "<b>Memory:</b> 512 mb, Storage: much Storage:1.5 TB<br>"},
                                               {"recommended": "MEMORY: 4.GB memory:  8GB\n"}, {"minimum": "none"}])}
        body = rng.choice([json.dumps({str(app): {"data": data}})] * 9 + ["{"])
        rows.append((app, START + dt.timedelta(hours=rng.choice([1, 7, 40]) * rng.randrange(12)), 200, body))
    return rows + rows[:20]


@pytest.fixture(params=["made up", "sf0.001", "odd"])
def responses(request, spark, data_dir):
    if request.param == "made up":
        return spark.createDataFrame(made_up(), SCHEMA)
    return all_responses(spark, f"{data_dir}/{request.param}")


def fetches(responses):
    """{app: [(fetched_at, typed row, data)]} in order; the greatest body of each time."""
    found = {}
    for r in responses.collect():
        reason, data = classify(r.app_id, r.body)
        key = (r.app_id, r.fetched_at)
        if reason is None and (key not in found or found[key][0] < r.body.encode()):
            found[key] = (r.body.encode(), dict(zip(TYPED_COLUMNS, typed(r.app_id, r.fetched_at, data))), data)
    apps = defaultdict(list)
    for (app, time), (_, row, data) in sorted(found.items()):
        apps[app].append((time, row, data))
    return apps


def price(text):
    cleaned = re.sub("[$€]", "", text or "").replace(",", ".").strip(" ")
    return round(float(cleaned), 2) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", cleaned) else None


def test_history_does_not_depend_on_the_order_of_arrival(spark, responses, tmp_path):
    history = CatalogHistory(spark, f"file://{tmp_path}", buckets=3)
    part = lambda k: responses.filter(F.pmod(F.xxhash64("fetched_at", "body"), F.lit(2)) == k)
    history.add(part(1))
    rows = history.add(part(0)).select(*PERIOD_COLUMNS).collect()
    expected = []
    for app, times in fetches(responses).items():
        states = []
        for time, row, _ in times:
            state = [row[c] for c in PERIOD_COLUMNS[3:]]
            if not states or states[-1][1] != state:
                states.append((time, state))
        ends = [t for t, _ in states[1:]] + [None]
        expected += [repr([app, t, end, *state]) for (t, state), end in zip(states, ends)]
    assert sorted(repr(list(r)) for r in rows) == sorted(expected)


def test_bodies_are_kept_once(spark, responses, tmp_path):
    CatalogHistory(spark, f"file://{tmp_path}", buckets=3).add(responses)
    holders = {path.relative_to(tmp_path).parts[0] for path in tmp_path.rglob("*.parquet")
               if path.is_file() and "body" in pq.read_schema(path).names}
    assert holders == {"responses"}
    assert not list(tmp_path.glob("periods/batches/*"))  # the first version is written directly


def test_neighbours_in_time(spark):
    hours = [0, 5, 9, 30, 80, 81]  # the day changes after the first, third and fourth
    rows = [(1, START + dt.timedelta(hours=h), v) for h, v in zip(hours, ["a", None, "b", None, "c", "c"])]
    rows += [(2, START, "z"), (None, START, "y")]
    marked = spark.createDataFrame(rows, "app_id long, fetched_at timestamp, v string").withColumn(
        "day", F.to_date("fetched_at"))
    found = lambda later: sorted((r.app_id, r.fetched_at, r.beside) for r in beside_in_time(
        marked, F.col("v"), "beside", later).collect())
    times = [(a, t) for a, t, _ in rows[:7]]
    assert found(False) == [(*k, v) for k, v in zip(times, [None, "a", None, "b", None, "c", None])]
    assert found(True) == [(*k, v) for k, v in zip(times, [None, "b", None, "c", "c", None, None])]


def test_periods_read_their_fetches_twice(spark, data_dir, tmp_path):
    """Once to tell states apart, and once for the fields of those that begin a period."""
    current_products(all_responses(spark, f"{data_dir}/sf0.001"), *TYPED_COLUMNS).write.parquet(f"file://{tmp_path}/f")
    fetches, adaptive = spark.read.parquet(f"file://{tmp_path}/f"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the whole plan is known before it runs
    try:
        plan = periods(fetches)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 2


def test_price_index(responses):
    apps = fetches(responses)
    days = sorted({t.date() for times in apps.values() for t, _, _ in times})
    index, expected, day = 100.0, [], days[0]
    while day <= days[-1]:
        logs, changed = [], 0
        for times in apps.values():
            new, old = ([r["price"] for t, r, _ in times if t.date() <= d] for d in (day, day - dt.timedelta(1)))
            if old and price(new[-1]) and price(old[-1]) and all((s in new[-1]) == (s in old[-1]) for s in "$€"):
                logs.append(math.log(price(new[-1]) / price(old[-1])))
                changed += price(new[-1]) != price(old[-1])
        index *= math.exp(sum(logs) / len(logs)) if logs else 1
        expected.append((day, len(logs), changed, pytest.approx(index)))
        day += dt.timedelta(1)
    assert [tuple(r) for r in price_index_by_day(responses).orderBy("day").collect()] == expected


def test_loosely_typed_fields(responses):
    def integer(v, bits):
        if isinstance(v, str) and re.fullmatch("[0-9]+", v.strip(" ")):
            v = int(v.strip(" "))
        return v if type(v) is int and -2 ** (bits - 1) <= v < 2 ** (bits - 1) else None

    def loose(data):
        part = lambda name: data[name] if isinstance(data.get(name), dict) else {}
        demos = data.get("demos")
        demo = (demos[0] if demos else None) if isinstance(demos, list) else demos
        demo = demo.get("appid") if isinstance(demo, dict) else None
        dlc = [integer(x, 64) for x in data["dlc"]] if isinstance(data.get("dlc"), list) else [None]
        flag = lambda v: {"true": True, "false": False}.get(v.lower()) if isinstance(v, str) else None
        return {"required_age": integer(data.get("required_age"), 32), "dlc": None if None in dlc else dlc,
                "full_game_app_id": integer(part("fullgame").get("appid"), 64),
                "demo": str(demo) if type(demo) in (int, str) else None,
                **{f"{p}_compatible": flag(part("platforms").get(p)) for p in ("windows", "mac", "linux")},
                "metacritic_score": integer(part("metacritic").get("score"), 32),
                "achievement_count": integer(part("achievements").get("total"), 32)}

    found = {r.app_id: r for r in fill_loosely_typed(
        current_products(responses, *TYPED_COLUMNS, "loosely_read")).collect()}
    apps = fetches(responses)
    assert found.keys() == apps.keys()
    for app, times in apps.items():
        _, row, data = times[-1]
        fills = {c: v for c, v in loose(data).items() if row[c] is None and v is not None}
        assert found[app].asDict() == row | fills | {"recovered": list(fills)}


def test_maker_spellings(responses):
    def maker(name):
        letters = "".join(c if unicodedata.category(c)[0] in "LN" else " " for c in name)
        words = [w.lower() for w in letters.split()]
        while len(words) > 1 and words[-1] in ("inc", "ltd", "llc", "corp", "co"):
            words.pop()
        return tuple(words) or name

    lists = [set(times[-1][1]["developers"] or []) | set(times[-1][1]["publishers"]) for times in fetches(responses).values()]
    products = Counter(n for names in lists for n in names)
    totals = Counter(m for names in lists for m in set(map(maker, names)))
    best = {}
    for n in sorted(products, key=lambda n: (-products[n], n.encode())):
        best.setdefault(maker(n), n)
    rows = merge_maker_spellings(current_products(responses, "developers", "publishers")).collect()
    assert sorted(map(tuple, rows)) == sorted((n, best[maker(n)], products[n], totals[maker(n)]) for n in products)


def test_requirements_in_gigabytes(responses):
    def size(text, label):
        text = re.sub("<[^>]*>", "", re.sub("[\x00-\x1f]", "", text or ""))
        m = re.search(label + r": *([0-9]+(?:\.[0-9]+)?) *([MGT])B", text, re.I | re.A)
        return m and float(m[1]) * {"M": 1 / 1024, "G": 1, "T": 1024}[m[2].upper()]

    expected = []
    for app, times in fetches(responses).items():
        texts = [times[-1][1][c] for c in ("pc_requirements_min", "pc_requirements_max")]
        if texts != [None, None]:
            expected.append((app, *[size(t, label) for t in texts for label in ("Memory", "Storage")]))
    rows = typed_pc_requirements(current_products(responses, "pc_requirements_min", "pc_requirements_max")).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[0]) == expected


def test_price_effects_minimise_the_squares(responses):
    products = []
    for times in fetches(responses).values():
        row = times[-1][1]
        if price(row["price"]) is not None:
            products.append((price(row["price"]), {("type", row["product_type"])} | {
                (k, t) for k, c in (("genre", "genres"), ("category", "categories")) for t in row[c]}))
    tags = sorted({t for _, own in products for t in own})
    x = np.array([[1, *[t in own for t in tags]] for _, own in products], float)
    penalty = np.diag([0, *[1] * len(tags)])
    best = np.linalg.solve(x.T @ x + penalty, x.T @ [p for p, _ in products])
    current = current_products(responses, "product_type", "genres", "categories", "price")
    found = {(r.kind, r.tag): (r.products, r.effect) for r in tag_price_effects(current).collect()}
    assert found == {k: (n, pytest.approx(e, abs=1e-6)) for k, n, e in zip([("base", None), *tags], x.sum(0), best)}
    assert tag_price_effects(current.limit(0)).count() == 0
