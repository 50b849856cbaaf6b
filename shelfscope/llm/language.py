"""Language identification with a string kernel.

Two texts are alike to the degree that the same character n-grams (1 to 3 bytes of UTF-8)
occur in both, however often: the blended-spectrum presence kernel, normalised by the sizes
of both sets. Its features for a text are its kernel values with a few landmark texts
(Nyström); one ridge regression per language, one against the rest, is solved on them.
Batches of texts are then scored with two matrix products.

The n-grams are hashed into ``SLOTS`` presence bits, so a model has a fixed size and a text
of any length needs the same memory. The model is fitted on at most ``per_language`` different
texts of each language, those of the smallest hashes; copies count once. Every language with a
usable text is learned, and all texts are classified.

A text that is null or has no letter gets the language ``und`` and score 0, as do all texts
if there is nothing to learn from. Texts without a language are never learned from. Ties go
to the language that sorts first. Repeated rows get equal answers. An empty table gives an
empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shelfscope.llm.words import by_size, text_bytes
from shelfscope.session import ship_package

SLOTS = 1 << 13
LONGEST = 3
UNKNOWN = "und"
PIECE = 20_000  # characters of a text that are judged at once

# Letters in small form; all bytes that belong to no letter count as a blank.
_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


@dataclass
class Model:
    """Landmark presence vectors (scaled to length 1) and their weight per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text: 1 in the slot of every n-gram that occurs, scaled to length 1."""
    data, offsets = text_bytes(texts)
    data = _FOLD[data]
    out = np.zeros((len(texts), SLOTS), np.float32)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(texts)) * SLOTS, sizes)
    gram = np.zeros(len(data), np.uint32)
    for n in range(1, LONGEST + 1):
        whole = len(data) - n + 1
        if whole <= 0:
            break
        gram = gram[:whole] * np.uint32(256) + data[n - 1:]
        slot = (gram * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - 13)
        same = row[:whole] == row[n - 1:]  # not across two texts
        out.reshape(-1)[(row[:whole] + slot)[same]] = 1
    return out / np.maximum(np.sqrt(out.sum(axis=1, keepdims=True)), 1)


def fit(rows: np.ndarray, languages: list[str], landmarks: int = 192, ridge: float = 1e-2) -> Model:
    """One-against-rest kernel ridge regression on Nyström features."""
    names = sorted(set(languages))
    target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    chosen = np.concatenate([np.flatnonzero(target[:, k] > 0)[:max(1, landmarks // len(names))]
                             for k in range(len(names))])
    marks = rows[chosen]
    among = (marks @ marks.T).astype(np.float64)
    values, vectors = np.linalg.eigh(among)
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    features = (rows @ marks.T) @ project
    weight = 1 / np.where(target > 0, (target > 0).sum(0), (target < 0).sum(0).clip(1))
    solved = [np.linalg.solve(
        (features * w[:, None]).T @ features + ridge * np.eye(features.shape[1]),
        (features * w[:, None]).T @ y) for w, y in zip(weight.T, target.T)]
    return Model(names, marks, (project @ np.array(solved).T).astype(np.float32))


def train(labelled: DataFrame, per_language: int = 400) -> Model | None:
    """Fit on up to ``per_language`` different texts of each language in (text, lang) rows."""
    ship_package(labelled.sparkSession)
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "text", "lang", F.xxhash64("text").alias("key"))
    counts = {r["lang"]: r["count"] for r in
              usable.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    # The smallest tickets of a language lie below this share of all tickets: it lets through
    # every text of a language of few, and else twice as many as needed, give or take a tenth.
    shares = F.create_map(*[F.lit(x) for name, n in counts.items()
                            for x in (name, min(1.0, 2 * per_language / n))])
    ticket = F.pmod("key", F.lit(1 << 53))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[tuple[str, int]] = set()
        for batch in (p for b in batches for p in by_size(b, "text", 1 << 20)):
            new = {}
            for i, own in enumerate(zip(batch["lang"].to_pylist(), batch["key"].to_pylist())):
                if own not in done:
                    done.add(own)
                    new[own] = i
            batch = batch.take(pa.array(list(new.values()), pa.int64()))
            bits = [np.packbits(row > 0).tobytes() for i in range(0, batch.num_rows, 256)
                    for row in presence(batch["text"].slice(i, 256))]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["key"], batch["ticket"], pa.array(bits, pa.binary())],
                ["lang", "key", "ticket", "bits"])

    sample = usable.withColumn("ticket", ticket).filter(
        F.col("ticket") < shares[F.col("lang")] * (1 << 53)).mapInArrow(
            vectors, "lang string, key long, ticket long, bits binary"
    ).dropDuplicates(["lang", "key"]).collect()
    taken: dict[str, list] = {}
    for r in sorted(sample, key=lambda r: (r.lang, r.ticket, r.key)):
        if len(taken.setdefault(r.lang, [])) < per_language:
            taken[r.lang].append(np.unpackbits(np.frombuffer(r.bits, np.uint8)))
    rows = np.array([x for own in taken.values() for x in own], np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return fit(rows, [name for name, own in taken.items() for _ in own])


def _values(texts: pa.Array, model: Model) -> np.ndarray:
    """The ridge values of every text and language, about 1 for a text's own one and else 0.

    A very long text holds nearly all n-grams of every language, so it is cut into pieces and
    gets the mean of their values.
    """
    pieces, of = [], []
    for i, text in enumerate(texts.to_pylist()):
        own = [text[k:k + PIECE] for k in range(0, len(text), PIECE)] if text else [""]
        if len(own) > 1 and len(own[-1]) < PIECE // 2:
            own[-2:] = [own[-2] + own[-1]]
        pieces += own
        of += [i] * len(own)
    parts, marks = pa.array(pieces, pa.string()), model.landmarks.T.copy()
    values = np.concatenate([presence(parts.slice(i, 256)) @ marks @ model.weights
                             for i in range(0, len(parts), 256)])
    total = np.zeros((len(texts), values.shape[1]))
    np.add.at(total, of, values)
    return total / np.bincount(of, minlength=len(texts))[:, None]


def classify(rows: DataFrame, model: Model | None, *keep: str, within: str | None = None) -> DataFrame:
    """The columns ``keep`` of every row with ``text``, then lang_pred, score and fit.

    Where a kept struct holds the text, name it in ``within``: the text is then sent only once.

    ``fit`` is the ridge value of the language that was chosen: about 1 for texts like the
    learned ones and about 0 for texts in a language that was not learned, however many were.
    """
    text = F.col(f"{within}.text" if within else "text")
    rows = rows.select(*keep, *[] if within else [text.alias("_text")], F.coalesce(
        text.rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    if model is None:
        return rows.select(*keep, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("fit"))
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN])
        if within:
            batches = (b.append_column("_text", pc.struct_field(b[within], "text")) for b in batches)
        for batch in (p for b in batches for p in by_size(b, "_text", 1 << 20)):
            values = _values(batch["_text"], shared.value)
            best = values.argmax(axis=1)
            odds = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
            letters = np.array(batch["_letters"].to_pylist(), bool)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in keep],
                 pa.array(names[np.where(letters, best, len(names) - 1)].tolist(), pa.string()),
                 pa.array(np.where(letters, 1 / odds.sum(axis=1), 0.0).astype(np.float64)),
                 pa.array(np.where(letters, values.max(axis=1), 0.0).astype(np.float64))],
                [*keep, "lang_pred", "score", "fit"])

    result = StructType([*rows.select(*keep).schema, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), StructField("fit", DoubleType())])
    return rows.mapInArrow(judge, result)


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, text_key, lang_pred, score, fit) for every row; ``text_key`` is ``xxhash64(text)``."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return classify(rows, model, "doc_id", "text_key")
