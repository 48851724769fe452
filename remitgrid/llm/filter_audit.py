"""Audit of text filters: what each one removes, in every order they could be applied in.

Each document gets a mask of the filters it fails. A document goes at the earliest filter
it fails, so its removal step in an order is a minimum: over the filters, of the filter's
place in that order plus 0 where the document fails it and infinity where it passes. For all
masks and orders at once this is a matrix product with minimum and plus in place of plus and
times; the steps then spread the documents' counts over the orders.

Spark counts documents by mask, at most 32 rows for each part of the corpus, and only these
counts meet the orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import read, staged

BLANKS = " \t\n\x0b\x0c\r"

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "[#$%&*|]"

# One letter per filter; the last one is failed by texts that an earlier document has.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")

AUDIT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_failures(text: Column) -> Column:
    """The mask of filters A to D that a text fails; a missing text counts as empty.

    A: too few words. B: too few distinct words. C: too many capital letters. D: any of
    the symbols ``#$%&*|``. Words are runs of characters other than ASCII blanks.
    """
    value = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(value, F.lit(BLANKS))
    words = F.filter(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    counts = F.struct(F.size(words).alias("n"), F.size(F.array_distinct(words)).alias("distinct"))
    capitals = F.length(value) - F.length(F.regexp_replace(value, "[A-Z]+", ""))

    def mask(x: Column) -> Column:
        fails = [
            x["n"] < MIN_WORDS,
            100 * x["distinct"].cast("bigint") < MIN_DISTINCT_PERCENT * x["n"].cast("bigint"),
            100 * capitals.cast("bigint") > MAX_CAPITAL_PERCENT * F.length(value).cast("bigint"),
            value.rlike(SYMBOLS),
        ]
        return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))

    return F.transform(F.array(counts), mask)[0]


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``part, fails, n, good, toxic``: documents by the mask of filters they fail.

    ``good`` and ``toxic`` count those with the labels ``quality`` 1 and ``toxic`` 1. Of the
    rows with one text exactly one passes filter E: that with the smallest id, rows without
    an id coming last. Rows without a ``part`` count under the empty string.
    """
    value = F.coalesce("text", F.lit(""))
    facts = docs.select(
        "doc_id",
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        text_failures(F.col("text")).alias("fails"),
        # Two hashes, as one of 64 bits would repeat by chance among billions of texts.
        F.xxhash64(value).alias("hash"),
        F.xxhash64(F.lit(1), value).alias("hash2"),
    )
    facts = staged(facts, "filter-facts")
    marks = labels.where("doc_id is not null").groupBy("doc_id")
    marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    unmarked = facts.where("doc_id is null").withColumns({"good": F.lit(None).cast("boolean"), "toxic": F.lit(None).cast("boolean")})
    facts = facts.where("doc_id is not null").join(marks, "doc_id", "left").unionByName(unmarked)
    facts = facts.withColumns({c: F.coalesce(c, F.lit(False)).cast("bigint") for c in ("good", "toxic")})

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part", "fails").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "fails", "good", "toxic")).alias("first")
    originals = counted(facts.groupBy("hash", "hash2").agg(first).select("first.*"))
    # Whatever is no original is a repeat: it goes from its own mask to that with filter E.
    repeats = counted(facts).unionByName(originals.select("part", "fails", *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")]))
    repeats = repeats.select("part", (F.col("fails") + REPEATED).alias("fails"), "n", "good", "toxic")
    both = originals.unionByName(repeats).groupBy("part", "fails")
    return both.agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def audit_orders(counts: np.ndarray, names: str = FILTERS) -> dict[str, np.ndarray]:
    """The audit of one part, with a row for each order of the filters and step.

    ``counts`` has a row for each mask and the columns documents, good and toxic ones.
    """
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    places = np.argsort(orders, axis=1)  # where each filter stands in each order
    failed = (np.arange(1 << n)[:, None] >> np.arange(n)) & 1
    barrier = np.where(failed == 1, 0.0, np.inf)
    step = np.full((1 << n, len(orders)), np.inf)
    for k in range(n):
        np.minimum(step, barrier[:, k, None] + places[None, :, k], out=step)
    # Documents that pass every filter go at no step; they fall into one more column.
    cell = np.arange(len(orders)) * (n + 1) + np.minimum(step, n).astype(np.int64)

    def scattered(column: np.ndarray) -> np.ndarray:
        weights = np.repeat(column, len(orders))
        return np.bincount(cell.ravel(), weights, len(orders) * (n + 1)).reshape(-1, n + 1)[:, :n].round().astype(np.int64)

    removed, good, toxic = (scattered(counts[:, c]) for c in range(3))
    fails = failed.T @ counts[:, 0]
    shapley = np.take_along_axis(removed, places, axis=1).sum(axis=0)
    return {
        "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], n),
        "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": (counts[:, 0].sum() - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        # Who fails a filter goes there or went before.
        "redundant": (fails[orders] - removed).ravel(),
        "unique_fails": counts[1 << orders, 0].ravel(),
        "good_lost": good.ravel(),
        "toxic_lost": toxic.ravel(),
        "shapley": shapley[orders].ravel(),
    }


def audit_filters(counts: DataFrame) -> DataFrame:
    """The audit of each part from its ``failure_counts``.

    One row per part, order of the filters and step, zeros included: documents ``kept`` after
    the step and ``removed`` by it, ``redundant`` ones that fail its filter but went earlier,
    ``unique_fails`` that fail no other filter, good and toxic documents lost at the step, and
    ``shapley``, what the filter removes summed over all orders. No documents, no rows.
    """
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("masks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = np.zeros((1 << len(FILTERS), 3), np.int64)
                for mask in row["masks"]:
                    table[mask["fails"]] = mask["n"], mask["good"], mask["toxic"]
                found = audit_orders(table)
                yield pa.RecordBatch.from_pydict({"part": [row["part"]] * len(found["step"]), **found})

    return parts.mapInArrow(run, AUDIT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of all documents, for each language."""
    return audit_filters(failure_counts(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")))
