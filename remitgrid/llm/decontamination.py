"""Training documents that hold items of a benchmark, copied or edited.

An item's runs of three words are its seeds, except those that are common in the corpus; an
item of one or two words is a seed itself. Where a document holds a seed, the passage around it
is aligned with the item, word by word, by Smith-Waterman.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitgrid.llm.common import add_columns, parts, read, staged
from remitgrid.llm.words import Words, hashed_words, shingles

SEED_WORDS = 3
# A seed is common when more than this share of the documents holds it, and more than so many.
COMMON_SHARE = 0.001
COMMON_DOCUMENTS = 20
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1

# Seeds are looked for in a table of this fixed size before they are compared exactly.
FILTER_SLOTS = 1 << 22


def _item_seeds(items: DataFrame) -> DataFrame:
    """The distinct seeds of each item, and its number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = hashed_words(batch.column("text"))
            n_words = np.diff(words.first)
            for size in range(1, SEED_WORDS + 1):
                seeds, at = shingles(words, size)
                own = np.minimum(n_words[words.owner[at]], SEED_WORDS) == size
                seeds, owner = seeds[own], words.owner[at[own]]
                ids = batch.column("item_id").take(pa.array(owner, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(seeds.view(np.int64)), pa.array(n_words[owner])], ["item_id", "seed", "n_words"])

    usable = items.where("item_id is not null and text is not null").select("item_id", "text")
    kind = usable.schema["item_id"].dataType.simpleString()
    return usable.mapInArrow(run, f"item_id {kind}, seed bigint, n_words bigint").distinct()


class SeedFinder:
    """Finds words of documents where a seed may start, and how far its items can reach.

    Seeds that share a slot of the table are confused, so what is found must be compared.
    """

    def __init__(self, seeds: DataFrame):
        sizes = seeds.select(F.least("n_words", F.lit(SEED_WORDS)).alias("size")).distinct().collect()
        self.sizes = sorted(row["size"] for row in sizes) or [SEED_WORDS]
        # The number of binary digits of the longest item's length.
        slots = seeds.groupBy(F.pmod("seed", F.lit(FILTER_SLOTS)).alias("slot")).agg(F.max(F.length(F.bin("n_words"))).alias("digits")).toPandas()
        self.digits = np.zeros(FILTER_SLOTS, np.uint8)
        self.digits[slots["slot"].to_numpy(np.int64)] = slots["digits"].to_numpy(np.uint8)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Seeds, the word that each starts at, and ``digits``: its items have under ``2 ** digits`` words."""
        found = []
        for size in self.sizes:
            seeds, at = shingles(words, size)
            digits = self.digits[(seeds % np.uint64(FILTER_SLOTS)).astype(np.int64)]
            hits = np.flatnonzero(digits)
            found.append((seeds[hits], at[hits], digits[hits].astype(np.int64)))
        seeds, at, digits = (np.concatenate(x) for x in zip(*found))
        return seeds, at, digits


def telling_seeds(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """The seeds of each item that documents hold, without those common in the corpus.

    An item that many documents copy makes all its seeds frequent. So a seed is only common
    if it is also in far more documents than most of its item's seeds. An item of one or two
    words cannot be told from everyday wording in this way, so where it is common it is left out.
    """
    finder = SeedFinder(seeds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                words = hashed_words(part.column("text"))
                found, at, _ = finder.find(words)
                owner = words.owner[at]
                order = np.lexsort((owner, found))
                found, owner = found[order], owner[order]
                new = np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))[: len(found)]
                found, n = np.unique(found[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["seed", "n"])

    counted = docs.select("text").mapInArrow(count, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n").alias("n"))
    held = seeds.join(counted, "seed").withColumn("usual", F.percentile("n", F.lit(0.5)).over(Window.partitionBy("item_id")))
    limit = max(COMMON_DOCUMENTS, COMMON_SHARE * docs.count())
    copied = (F.col("n_words") >= SEED_WORDS) & (F.col("n") <= 2 * F.col("usual"))
    return held.where((F.col("n") <= limit) | copied).select("item_id", "seed", "n_words")


def _passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """The surroundings of seeds in documents: a row for each stretch of words that holds some.

    A stretch is longer than any item that its seeds belong to, and the text goes as far again
    on either side, so it holds all of such an item. Seeds of short items have short stretches.
    """
    finder = SeedFinder(seeds)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                words = hashed_words(part.column("text"))
                found, at, digits = finder.find(words)
                owner = words.owner[at]
                number = (at - words.first[owner]) >> digits
                order = np.lexsort((number, digits, owner))
                found, owner, digits, number = found[order], owner[order], digits[order], number[order]
                new = np.append(True, (np.diff(owner) > 0) | (np.diff(digits) != 0) | (np.diff(number) != 0))[: len(found)]
                starts = np.flatnonzero(new)
                rows = []
                for a, b in zip(starts, [*starts[1:], len(found)]):
                    first, last, reach = words.first[owner[a]], words.first[owner[a] + 1] - 1, 1 << digits[a]
                    begin = first + max(0, number[a] - 1) * reach
                    end = min(last, first + (number[a] + 2) * reach + SEED_WORDS)
                    text = words.data[words.start[begin] : words.end[end]].tobytes().decode("utf-8", "replace")
                    rows.append((f"{reach}:{number[a]}", text, found[a:b].view(np.int64)))
                stretch, text, own = zip(*rows) if rows else ((), (), ())
                ids = part.column("doc_id").take(pa.array(owner[starts], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(stretch, pa.string()), pa.array(text, pa.string()), pa.array(own, pa.list_(pa.int64()))],
                    ["doc_id", "stretch", "passage", "seeds"],
                )

    usable = docs.where("doc_id is not null").select("doc_id", "text")
    kind = usable.schema["doc_id"].dataType.simpleString()
    return usable.mapInArrow(find, f"doc_id {kind}, stretch string, passage string, seeds array<bigint>")


def _padded(words: Words, texts: np.ndarray, fill: int) -> np.ndarray:
    """The hashed words of some of the texts, a row for each, filled up to the longest."""
    sizes = np.diff(words.first)[texts]
    place = np.arange(max(1, sizes.max()))
    at = np.minimum(words.first[texts][:, None] + place, len(words.hash))
    return np.where(place < sizes[:, None], np.append(words.hash, np.uint64(0))[at], np.uint64(fill))


def _best_scores(passage: np.ndarray, item: np.ndarray) -> np.ndarray:
    """The score of the best local alignment of each row; all advance together, one word of the item at a time."""
    ramp = -GAP * np.arange(passage.shape[1] + 1, dtype=np.int32)
    row, best = np.zeros((len(passage), passage.shape[1] + 1), np.int32), np.zeros(len(passage), np.int32)
    for word in item.T:
        now = np.maximum(row + GAP, 0)
        now[:, 1:] = np.maximum(now[:, 1:], row[:, :-1] + np.where(passage == word[:, None], MATCH, MISMATCH))
        # Gaps in the item: the best cell to the left, less one gap per word between.
        row = np.maximum.accumulate(now + ramp, axis=1) - ramp
        best = np.maximum(best, row.max(axis=1))
    return best


def align(passages: pa.Array, items: pa.Array) -> np.ndarray:
    """The best local alignment of each passage with its item, as a share of a full match.

    Pairs of about the same lengths are aligned together, so that a long one slows no others.
    """
    left, right = hashed_words(passages), hashed_words(items)
    sizes, best = [np.diff(words.first) for words in (left, right)], np.zeros(len(passages))
    # The exponents of the lengths as powers of two.
    kinds = np.frexp(sizes[0])[1] * 64 + np.frexp(sizes[1])[1]
    for kind in np.unique(kinds):
        alike = np.flatnonzero(kinds == kind)
        best[alike] = _best_scores(_padded(left, alike, 0), _padded(right, alike, 1))
    return best / (MATCH * np.maximum(sizes[1], 1))


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``passage`` of every item that a document holds.

    The score is 1 for a whole copy; of several passages the best counts. Missing texts and
    rows without an id match nothing, nor do items without words, or of one or two words that
    are common in the documents.
    """
    items = items.select("item_id", "text")
    seeds = staged(_item_seeds(items), "item-seeds")
    seeds = staged(telling_seeds(docs, seeds), "telling-seeds")
    passages = staged(_passages(docs, seeds), "passages")
    met = passages.select("doc_id", "stretch", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "stretch", "item_id").distinct()
    pairs = met.join(passages.drop("seeds"), ["doc_id", "stretch"]).join(items.withColumnRenamed("text", "item"), "item_id")
    scored = add_columns(pairs, ["passage", "item"], "score double", lambda passage, item: [pa.array(align(passage, item))])
    best = scored.where(F.col("score") >= min_score).groupBy("doc_id", "item_id")
    return best.agg(F.max("score").alias("score"), F.max_by("passage", F.struct("score", "passage")).alias("passage"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    leaks = find_leaks(docs, read(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
