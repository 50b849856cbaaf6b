"""Spelling variants, license notices and periodic runs against brute force.

All words and texts here are made up for the tests; the license notices are quoted ones.
"""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shelfscope.llm import licenses, periodic_runs, spelling

COLUMNS = "doc_id long, text string, word string, n int, runs string"


def table(spark, texts):
    """Texts with ids from 5 and columns whose names clash with those the operators use."""
    rows = [(None if i % 9 == 8 else i + 5, t, "w", 1, "r") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abé", k=rng.randrange(5, 7))) for _ in range(150)]
    words = [w for w in base for _ in range(rng.randrange(1, 40))] + ["aaaaa", "AAAAAA"] * 4
    rng.shuffle(words)
    texts = [None, "", "1 2", *[rng.choice([" ", "-", "9"]).join(words[i:i + 50]) for i in range(0, len(words), 50)]]
    texts += [texts[3]] * 2
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lower = Counter()
    for w, n in counts.items():
        lower["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w)] += n
    n = {w: k for w, k in lower.items() if len(w) >= 5 and k >= 3}
    expected, forms = {}, {}
    for w in n:
        near = sorted((-n[x], x) for x in n if one_edit(w, x))
        forms[w] = near[0][1] if near and -near[0][0] >= 2 * n[w] else None
        expected[w] = [forms[w], n[w], len(near)]
    for w in n:
        root = w
        while forms[root]:
            root = forms[root]
        expected[w] = (forms[w], root, *expected[w][1:], n.get(forms[w]))
    found = spelling.group_variants(spelling.count_words(table(spark, texts))).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert sum(r.form is not None for r in found) > 10 and len(found) == len(expected)


def test_no_words_give_no_variants(spark):
    assert spelling.group_variants(spelling.count_words(table(spark, []))).collect() == []
    assert spelling.group_variants(spelling.count_words(table(spark, [None, "one word"]))).collect() == []


def test_license_phrases_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = "gnu general public license apache cc by mit the a".split()
    texts = [None, "", "--", "CC", "cc/BY", "mit"] + [
        rng.choice([" ", ", "]).join(rng.choices(vocabulary, k=rng.randrange(1, 120))) for _ in range(60)]
    texts += [texts[-1], "x " * 20_000 + "MIT License"]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for i, text in enumerate(texts):
        own = word.findall((text or "").lower())
        places = [(at, p.label) for p in licenses.PHRASES for at in range(len(own))
                  if own[at:at + len(p.text.split())] == p.text.split()]
        expected.append((None if i % 9 == 8 else i + 5, len(own), sorted(places)))
    docs = table(spark, texts)
    found = licenses.find_notices(docs.union(docs.filter("doc_id = 20")), licenses.PHRASES).collect()
    got = [(r.doc_id, r.n_words, [(x.start, x.label) for x in r.found]) for r in found]
    order = lambda rows: sorted(rows, key=str)
    assert order(got) == order(expected + [expected[15]])
    assert licenses.find_notices(table(spark, []), licenses.PHRASES).collect() == []


def test_changed_notices_are_found_and_parts_are_not(spark):
    notice = licenses.NOTICES[0].text.split()
    changed = notice[:12] + ["really"] + notice[12:20] + notice[21:]
    texts = ["so " * 30 + " ".join(notice), "so " * 7 + " ".join(changed), " ".join(notice[:12]),
             " ".join(reversed(notice)), " so ".join([" ".join(notice)] * 3)]
    found = {r.doc_id: r.found for r in licenses.find_notices(table(spark, texts), licenses.NOTICES).collect()}
    assert [[(x.label, x.start) for x in found[i + 5]] for i in range(5)] == [
        [("mit", 30)], [("mit", 7)], [], [], [("mit", k * (len(notice) + 1)) for k in range(3)]]
    assert found[5][0].share == 1 and 0.7 <= found[6][0].share < 1


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(12, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((*place, period) for place, period in found.items())


@pytest.mark.parametrize("seed", range(3))
def test_periodic_runs_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    texts = [None, "", " \n", "a " * 11, "a " * 12, "so it goes\t" * 900]
    for _ in range(150):
        own, size = [], rng.randrange(120)
        while len(own) < size:
            if own and rng.random() < 0.5:
                period = rng.randrange(1, min(len(own), 25) + 1)
                own += (own[-period:] * 5)[:rng.randrange(1, 4 * period + 2)]
            else:
                own.append(rng.choice(["a", "A", "é", "b."][:rng.randrange(1, 5)]))
        texts.append(rng.choice([" ", " \n"]).join(own))
    expected = []
    for i, text in enumerate(texts):
        own = (text or "").split()
        runs = runs_of(own)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((None if i % 9 == 8 else i + 5, len(own), runs,
                         " ".join(w for k, w in enumerate(own) if k not in dropped)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
             for r in periodic_runs.periodic_runs(table(spark, texts)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert periodic_runs.periodic_runs(table(spark, [])).collect() == []


def test_texts_are_changed_where_their_words_are_counted(spark):
    def without_numbers(batches):
        for batch in batches:
            texts = [text.replace(str(i), "") for i, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])

    docs = spark.createDataFrame([(7, "wo7rds"), (8, "words"), (9, "w9ords")], "doc_id long, text string")
    counted = spelling.count_words(docs, change=without_numbers)
    assert [tuple(r) for r in counted.collect()] == [("words", 3)]
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
