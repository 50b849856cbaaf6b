"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, pages and chat turns here are made up for the tests.
"""

import hashlib
import io
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import (
    chat, decontaminate, jobs, language, near_duplicates, packing, quality_model,
    quality_rules, sharding, tokens, url_filter, warc)
from shelfscope.session import discard, discard_part, fresh_dir, shared_dir, store

SCHEMA = "doc_id long, text string, lang string, source string, component long"


@pytest.fixture(scope="module")
def texts():
    """Random prose, edited copies, and odd rows: null, blank, short, repeated, very long."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    out = [None, "", " \n ", "one two", "ONE two", "one two", "x", "#$ | * " * 40, "same line\n" * 60]
    for _ in range(40):
        own = rng.choices(words, k=rng.choice([6, 30, 90, 400]))
        out.append(" ".join(own))
        for _ in range(rng.randrange(4)):
            own = own[:]
            for _ in range(max(1, len(own) // rng.choice([30, 60, 100]))):
                own[rng.randrange(len(own))] = rng.choice(words)
            out.append(" ".join(own))
    return [*out, " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i + 5, t, None if i % 7 == 0 else "en", "web", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i + 5: (len(sets[i]), group[i] + 5) for i in range(len(sets))}
    assert len(set(group)) <= len(group) - 20  # the sample holds near copies


def test_benchmark_search_equals_brute_force(spark, docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("a", " ".join(texts[-1].split()[50:75])), ("b", "One, two"), ("c", None), ("d", "zz yy"),
             ("e", texts[20])]
    expected = {}
    for i, text in enumerate(texts):
        own, hit, names = word.findall((text or "").lower()), set(), set()
        for name, item in items:
            w = word.findall((item or "").lower())
            for k in range(max(1, len(w) - 9) if w else 0):
                run = w[k:k + 10]
                for at in range(len(own) - len(run) + 1):
                    if own[at] == run[0] and own[at:at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        names.add(name)
        expected[i + 5] = (len(own), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontaminate.find_benchmark(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected


def test_shards_hold_every_row_once_in_near_equal_bytes(docs, texts):
    rows = sharding.shard_documents(docs.filter("length(text) < 5000 or text is null"), 4).collect()
    assert sorted(r.doc_id for r in rows) == [
        i + 5 for i, t in enumerate(texts) if t is None or len(t) < 5000]
    sums = []
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        sums.append(sum(r["size"] for r in own))
    assert max(sums) - min(sums) < 0.02 * max(sums)
    assert len({r.shard for r in rows if r.doc_id in (8, 10)}) == 1  # equal texts


def test_tokenizer_gets_many_new_words_in_portions(monkeypatch):
    words = [f"w{i}x{i * 7919 % 10_007}" for i in range(20_000)]
    encoder, calls = tokens.TextEncoder(jobs.tokenizer_path()), []
    plain = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: calls.append(len(texts)) or plain(texts))
    texts = [" ".join(words), None, " ".join(words[::-3])]
    ids, first = encoder(pa.array(texts))
    assert encoder.by_word and sum(calls) == len(words) and max(calls) <= 5_000
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == plain([t or "" for t in texts])


def test_packed_sequences_are_full_and_gapless(docs, texts):
    rows = packing.pack(docs, jobs.tokenizer_path(), capacity=256).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    assert {r.doc_id for r in rows} == {i + 5 for i in range(len(texts))}
    least = -(-sum(r.length for r in rows) // 256)
    assert len(by_sequence) <= least + 2


def test_packing_tries_pairs_of_many_pieces():
    # Only two pieces of 3 for one of 5 fill the second sequence; 250 single pieces come first.
    lengths = [3] * 250 + [5, 994]
    bins = packing.local_search([list(range(250)), [250, 251]], lengths, 1000)
    assert sorted(i for b in bins for i in b) == list(range(252))
    assert max(sum(lengths[i] for i in b) for b in bins) == 1000


def test_quality_counts_equal_brute_force(docs, texts):
    def counts(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, lines = {}, [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        for i in range(len(w) - 2):
            runs.setdefault(tuple(w[i:i + 3]), []).append(i)
        repeat = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeat))

    measured = quality_rules.measure(docs)
    judged = quality_rules.judge(measured, quality_rules.thresholds(measured)).collect()
    assert {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS) for r in judged} == {
        i + 5: counts(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in judged if r.base_failed)


def test_quality_rules_leave_columns_of_any_name(spark, docs):
    extra = {c: F.col("doc_id") for c in ("_words", "_lang", "__max_word_length", "_n", "mask", "n", "Capitals")}
    rows = quality_rules.measure(docs.withColumns(extra))
    judged = quality_rules.judge(rows, quality_rules.thresholds(rows))
    plain = quality_rules.measure(docs)
    expected = quality_rules.judge(plain, quality_rules.thresholds(plain))
    assert set(judged.columns) == {*expected.columns, *extra}
    assert all(r[c] == r.doc_id for r in judged.collect() for c in extra)
    assert sorted(judged.select(*expected.columns).collect(), key=str) == sorted(expected.collect(), key=str)


def test_limits_follow_a_source_more_the_more_texts_it_has(spark):
    words = lambda size, n: " ".join(f"{i:0{size}}" for i in range(n))
    limits = {}
    for n in (10, 199, 201, 2000):
        rows = [("en", "long", words(12, 60))] * n + [("en", "short", words(4, 60))] * 3000
        measured = quality_rules.measure(spark.createDataFrame(rows, "lang string, source string, text string"))
        limits[n] = quality_rules.thresholds(measured).filter("source = 'long'").first().max_word_length
    assert limits[10] < limits[199] < limits[201] < limits[2000] and limits[201] - limits[199] < 0.1


def test_url_rules(spark):
    urls = {None: ("", "", None), "no scheme": ("", "", None),
            "http://A.Example.org/en/1?x": ("a.example.org", "/en/1", "example.org/en/1"),
            "http://example.org/en/2#f": ("example.org", "/en/2", "org/"),
            "http://x.com/de/a": ("x.com", "/de/a", "com/de/"), "http://notorg": ("notorg", "", None)}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_filter.filter_urls(rows, jobs.URL_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in found} == urls
    assert {r.verdict for r in found if r.rule == "org/"} == {"allow"}


def test_url_scores_equal_exact_counts(spark):
    rng = random.Random(4)
    own = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30))
    rows = [(f"{own()}.org", f"/{own()}", k % 3 > 0) for k in range(3000)]
    counts = {True: {}, False: {}}
    for host, path, accepted in rows:
        text = f"^^^^{host}{path}$"
        for at in range(4, len(text)):
            for k in range(5):
                for part in (text[at - k:at + 1], (text[at - k:at],)):
                    counts[accepted][part] = counts[accepted].get(part, 0) + 1

    def score(host, path):
        text, total = f"^^^^{host}{path}$", 0.0
        for at in range(4, len(text)):
            chance = {True: 1 / 64, False: 1 / 64}
            for k in range(5):
                for side, seen in counts.items():
                    chance[side] = (seen.get(text[at - k:at + 1], 0) + 4 * chance[side]) / (
                        seen.get((text[at - k:at],), 0) + 4)
            total += math.log(chance[True] / chance[False])
        return total / (len(text) - 4)

    new = [("", ""), ("new.org", "/ü/ab"), ("new.org", "/ü/ab"), *[r[:2] for r in rows[:50]]]
    model = url_filter.train(spark.createDataFrame(rows, "host string, path string, accepted boolean"))
    found = url_filter.score(spark.createDataFrame(new, "host string, path string"), model).collect()
    assert sorted((r.host, r.path) for r in found) == sorted(new)
    for r in found:
        assert r.score == pytest.approx(score(r.host, r.path), abs=1e-7)


def test_archives_round_trip(spark):
    html = {1: "<p>ä</p>", 2: None, 3: "<p>ä</p>", 4: "", 5: "\r\n\r\n" + "long" * 50_000}
    path = fresh_dir(spark, "test-warc")
    warc.archive_pages(spark.createDataFrame(
        [(k, f"http://x/{k}", v) for k, v in html.items()], "page_id long, url string, html string"), path)
    found = {r.page_id: r for r in warc.page_records(spark, path).collect()}
    assert {k: r.refers_to for k, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    for k, text in html.items():
        body = (text or "").encode()
        assert (found[k].payload_bytes, found[k].payload_digest) == (len(body), warc.digest_of(body))
    stored = spark.read.format("warc").load(path).filter("record_type = 'response'").collect()
    assert {bytes(r.payload) for r in stored} == {(t or "").encode() for t in html.values()}


def test_large_payloads_are_read_in_proportion_to_their_size():
    """Packed well, so that each piece read from the file gives many bytes; and stored plain."""
    payload = b"\r\n\r\n" + os.urandom(1000) * 100_000
    record = warc.record_bytes({"record_type": "response", "record_id": "a", "payload": payload})
    for data in (record, zlib.decompress(record, 31)):
        started = time.process_time()
        member = warc.Member(io.BytesIO(data * 2), 0)
        assert member.headers()["WARC-Record-ID"] == "a" and member.payload() == payload
        following = warc.Member(io.BytesIO(data * 2), member.next())
        assert following.headers() and following.next() == 2 * len(data)
        assert time.process_time() - started < 5


def test_chats_are_read_back_whole(spark):
    turns = [(1, k, role, text) for k, (role, text) in enumerate(
        [("system", "be kind"), *[("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\s> </s> yes " * 90)] * 9,
         ("assistant", None), ("tool", "[/TURN]")])] + [(2, 0, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.digests(chat.windows(rows)).collect()}
    for conv in (1, 2):
        own = [(r, t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256(
            "".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_rare_words_have_vectors_of_their_own(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(6000)]
    texts = [" ".join(rng.sample(words, 600)) for _ in range(60)]
    texts += ["raresa", "raresb", *[f"{words[k]} raresa {words[k + 1]}" for k in range(2)],
              *[f"{words[k]} raresb {words[k + 1]}" for k in range(5, 7)], "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: np.frombuffer(r.vector, np.float32)
             for r in quality_model.document_vectors(rows).collect()}
    assert len(found) == len(texts)
    assert np.abs(found[60] - found[61]).max() > 0.1
    whole = quality_model.document_vectors(rows, least_chunks=1).collect()
    for r in whole:  # however the texts are dealt out
        assert np.allclose(np.frombuffer(r.vector, np.float32), found[r.doc_id], atol=1e-5)


def test_sums_of_common_words_are_not_kept_for_every_chunk(spark, monkeypatch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(1000)]
    texts = [" ".join(rng.choices(words, k=800)) for _ in range(300)]
    sent = Counter()

    def measured(table, purpose, *parts):
        stored = store(table, purpose, *parts)
        if "sums" in stored.columns:
            sent[purpose] += stored.agg(F.sum(F.octet_length("sums"))).first()[0] or 0
        return stored

    monkeypatch.setattr(quality_model, "store", measured)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.vector for r in quality_model.document_vectors(rows).collect()}
    assert 0 < sent["other-sums"] < sent["word-sums"] / 2
    for r in quality_model.document_vectors(rows, least_chunks=1).collect():
        assert np.allclose(np.frombuffer(r.vector, np.float32), np.frombuffer(found[r.doc_id], np.float32), atol=1e-5)


def test_only_vectors_stay_on_disk(spark):
    folder = Path(shared_dir(spark).removeprefix("file://")) / "shelfscope"
    before = set(folder.glob("*/*"))
    rows = spark.createDataFrame([(1, "one two three"), (2, "two three four")], "doc_id long, text string")
    assert quality_model.document_vectors(rows).count() == 2
    assert {path.parent.name for path in set(folder.glob("*/*")) - before} == {"document-vectors"}


def test_parts_of_a_stored_table_are_deleted_one_by_one(spark):
    table = store(spark.range(9).selectExpr("id", "id % 3 AS part"), "parted", "part")
    discard_part(table, "part", 1)
    assert sorted(r.id for r in table.filter("part = 2").collect()) == [2, 5, 8]
    folder = Path(shared_dir(spark).removeprefix("file://")) / "shelfscope/parted"
    assert {path.name for path in folder.glob("*/part=*")} == {"part=0", "part=2"}
    discard(table)
    assert not list(folder.glob("*"))


def test_models_predict_documents_they_have_not_seen(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{root}/documents.parquet").filter("lang is not null").select("doc_id", "lang")
    told = jobs.identify_languages(spark, root).filter("held_out and lang_pred <> 'und'").join(known, "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    labels = spark.read.parquet(f"{root}/labels.parquet").filter("quality is not null")
    scored = jobs.score_quality(spark, root).filter("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.7


def test_languages_of_many_copies_are_learned(spark):
    texts = {f"l{k}": f"{word} {word}en {word}ist" for k, word in enumerate(
        ["abra", "molu", "tike", "sorf", "winp", "gzeh", "quay", "vexd"])}
    rows = spark.createDataFrame(list(texts.items()), "lang string, text string")
    copies = rows.crossJoin(spark.range(3000)).select("text", "lang")
    model = language.train(copies, per_language=5)
    assert model.languages == sorted(texts)
    assert len(model.landmarks) == len(texts)  # copies count once
    found = language.identify(rows.select(F.lit(1).cast("long").alias("doc_id"), "text"), model)
    assert {r.lang_pred for r in found.collect()} == set(texts)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    measured = quality_rules.measure(none)
    for found in (near_duplicates.near_duplicates(none), sharding.shard_documents(none),
                  packing.pack(none, jobs.tokenizer_path()),
                  decontaminate.find_benchmark(none, none.select(F.lit("a").alias("item_id"), "text")),
                  quality_rules.judge(measured, quality_rules.thresholds(measured))):
        assert found.count() == 0
