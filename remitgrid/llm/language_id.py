"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A trigram is bound by multiplying
its letters' vectors, each rotated by its place; a text is the sum of its trigrams, and a
language the sum of its texts. A text has the language whose sum points its way most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import add_columns, fold, parts, read

DIMENSIONS = 1024
SEED = 7

# Letter slots: 0 for what stands between words, 1 to 26 for a to z, and the others
# share the rest by their code points.
SLOTS = 128
UNDETERMINED = "und"

# Texts whose trigrams are counted in one matrix.
TEXTS_AT_ONCE = 200


class LetterVectors:
    """Turns texts into vectors; the same for equal ``DIMENSIONS`` and ``SEED``."""

    def __init__(self):
        random = np.random.default_rng(SEED)
        letters = random.choice(np.array([-1, 1], np.int8), (SLOTS, DIMENSIONS))
        self.by_place = [np.roll(letters, place, axis=1) for place in range(3)]
        points = np.arange(0x110000)
        is_letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
        slots = np.where((points >= 97) & (points <= 122), points - 96, 27 + points % (SLOTS - 27))
        self.slots = np.where(is_letter, slots, 0).astype(np.int32)

    def _trigrams(self, text: str) -> np.ndarray:
        slots = self.slots[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
        slots = slots[np.append(True, (slots[1:] > 0) | (slots[:-1] > 0))]
        return (slots[:-2] * SLOTS + slots[1:-1]) * SLOTS + slots[2:]

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """A vector of length 1 per text, of zeros where it has no letters."""
        found = [self._trigrams(text or "") for text in texts]
        codes, owner = np.concatenate(found), np.repeat(np.arange(len(texts)), list(map(len, found)))
        seen = np.zeros(SLOTS**3, bool)
        seen[codes] = True
        distinct = np.flatnonzero(seen)
        column = np.zeros(SLOTS**3, np.int32)
        column[distinct] = np.arange(len(distinct))
        counts = np.bincount(owner * len(distinct) + column[codes], minlength=len(texts) * len(distinct))
        first, second, third = distinct // SLOTS**2, distinct // SLOTS % SLOTS, distinct % SLOTS
        bound = self.by_place[0][first] * self.by_place[1][second] * self.by_place[2][third]
        summed = counts.reshape(len(texts), -1).astype(np.float32) @ bound.astype(np.float32)
        return summed / np.maximum(np.linalg.norm(summed, axis=1, keepdims=True), 1e-9)

    def encode_all(self, texts: list[str | None]) -> np.ndarray:
        return np.concatenate([self.encode(texts[i : i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)])


def learn_prototypes(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, list[float]]:
    """The summed text vectors of each language in ``lang``; rows without one are left out.

    Each task sends one sum per language, so what is gathered does not grow with the texts.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = LetterVectors(), {}
        for batch in batches:
            for part in parts(batch, "text"):
                names, encoded = np.array(part.column("lang").to_pylist()), vectors.encode_all(part.column("text").to_pylist())
                for name in set(names.tolist()):
                    sums[name] = sums.get(name, 0) + encoded[names == name].sum(axis=0, dtype=np.float64)
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name] * DIMENSIONS, "place": range(DIMENSIONS), "value": total})

    sums = rows.mapInArrow(run, "lang string, place bigint, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("profile"))
    return {r["lang"]: [x["value"] for x in r["profile"]] for r in profiles.collect()}


def predict_language(docs: DataFrame, prototypes: dict[str, list[float]], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype (0 if negative).

    A missing text, one without letters, and any text when no language was learned get
    ``und`` and 0. On a tie the language first in the alphabet wins.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[name] for name in names], np.float32).reshape(len(names), DIMENSIONS)
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)

    def make(vectors: LetterVectors, texts: pa.Array) -> list[pa.Array]:
        encoded = vectors.encode_all(texts.to_pylist())
        known = encoded.any(axis=1) & bool(names)
        cosines = encoded @ matrix.T if names else np.zeros((len(encoded), 1))
        best, score = cosines.argmax(axis=1), np.where(known, cosines.max(axis=1).clip(0, 1), 0.0)
        found = [names[i] if k else UNDETERMINED for i, k in zip(best, known)]
        return [pa.array(found, pa.string()), pa.array(score, pa.float64())]

    return add_columns(docs, [text], "lang_pred string, score double", make, LetterVectors)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    prototypes = learn_prototypes(docs.where("not held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), prototypes).drop("text")
