"""Periodic runs: stretches of a text in which the same words come round again and again.

The suffixes of a text's words are sorted, and the intervals that share a beginning form a
tree. From the leaves up, each interval gathers the places where its beginning occurs, each
with the class of the word to its left. Two places of different classes that meet in an
interval are a maximal pair: what they share can be extended neither way. Where they lie
close together compared with what they share, the text between them repeats, and the pair
is a run from the first place to the end of what the second shares. Nothing is extended.

In an interval only places next to each other need a look: with another one between them,
the stretch would also repeat with a shorter period.
"""

from __future__ import annotations

from bisect import bisect
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitgrid.llm.common import add_columns

# A run has at least this many words and this many turns of its period.
MIN_WORDS = 6
MIN_TURNS = 4
# What the first two turns of the shortest run share.
MIN_SHARED = MIN_WORDS - 1

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, *range(0x09, 0x0E)]] = False

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, and where each text's words start and the last ones end.

    Words are runs of characters other than ASCII blanks. A missing text has none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return pa.array([], pa.large_string()), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = IS_WORD[data]
    begins = inside & np.append(True, ~inside[:-1])[: len(data)]
    begins[offsets[:-1][offsets[:-1] < len(data)]] |= inside[offsets[:-1][offsets[:-1] < len(data)]]
    starts = np.flatnonzero(begins)
    letters = np.append(0, np.cumsum(inside))
    ends = np.append(letters[starts], letters[-1])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside]))
    return words, np.searchsorted(starts, offsets)


def _shared_beginnings(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in the order of what follows them, and how much each shares with the next.

    Only places that share ``MIN_SHARED`` words with a neighbour are listed; the last of a
    group that does shares 0. Sorts by 1, 2, 4 ... words, each time only what is still tied.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.append(True, words[order[1:]] != words[order[:-1]])[:n]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, tied = [rank.astype(np.int32)], order[~(new & np.append(new[1:], True))]
    while len(tied):
        width = 1 << (len(ranks) - 1)
        ahead = tied + width
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        key = rank[tied] * (n + 1) + following
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        old, place = key // (n + 1), np.arange(len(tied))
        new_group, new = np.append(True, old[1:] != old[:-1]), np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(new_group, place, 0))
        start = np.maximum.accumulate(np.where(new, place, 0))
        rank[tied] = old + start - first
        ranks.append(rank.astype(np.int32))
        tied = tied[~(new & np.append(new[1:], True))]
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    # How much neighbours share, by the longest powers of two first.
    left, right = order[:-1], order[1:]
    if len(ranks) > 2:
        close = np.flatnonzero(ranks[2][left] == ranks[2][right])
    else:
        close = np.zeros(0, np.int64)
    left, right, shared = left[close], right[close], np.zeros(len(close), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = np.maximum(a, b) < n
        same = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
        shared += same.astype(np.int64) << level
    enough = shared >= MIN_SHARED
    sizes = np.zeros(n, np.int64)
    sizes[close[enough]] = shared[enough]
    listed = (sizes > 0) | np.append(False, sizes[:-1] > 0)[:n]
    return order[listed], sizes[listed]


def _maximal_pairs(places: list[int], shared: list[int], left: list[int]) -> list[tuple[int, int, int]]:
    """``start, period, length`` of the maximal pairs that are runs.

    Goes through the tree of intervals from the leaves up, as the sorted places come.
    """
    found, waiting = [], []

    def met(x: int, y: int, size: int) -> None:
        """Two places with ``size`` shared words: a run if close enough and of two classes."""
        if x > y:
            x, y = y, x
        period = y - x
        if period * (MIN_TURNS - 1) <= size and period + size >= MIN_WORDS and left[x] != left[y]:
            found.append((x, period, size + period))

    for place, ahead in zip(places, shared):
        here = deque((place,))
        while waiting and waiting[-1][0] >= ahead:
            size, other = waiting.pop()
            few, many = (here, other) if len(here) <= len(other) else (other, here)
            first, last, between = many[0], many[-1], []
            for x in few:
                if x > last:
                    met(last, x, size)
                elif x < first:
                    met(x, first, size)
                else:
                    at = bisect(many, x)
                    met(many[at - 1], x, size)
                    met(x, many[at], size)
                    between.append(x)
            if few[0] > last:
                many.extend(few)
            elif few[-1] < first:
                many.extendleft(reversed(few))
            elif len(few) == 1:
                many.insert(bisect(many, few[0]), few[0])
            else:
                many = deque(sorted([*many, *few]))
            here = many
        if ahead:
            waiting.append((ahead, here))
    return found


def find_runs(words: pa.Array, first: np.ndarray) -> np.ndarray:
    """``text, start, length, period`` of every run, by text, start and period.

    ``words`` are the words of all texts and ``first`` where each text's own start; ``start``
    counts from there. A run is a stretch with a smallest period that no neighbouring word
    continues.
    """
    if not len(words):
        return np.zeros((0, 4), np.int64)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ids = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # A word counts apart in each text, so that no two texts share anything.
    places, shared = _shared_beginnings(owner * len(words) + ids)
    left = np.append(-1, ids[:-1])
    left[first[:-1][np.diff(first) > 0]] = -1
    pairs = np.array(_maximal_pairs(places.tolist(), shared.tolist(), left.tolist()), np.int64).reshape(-1, 3)
    # A stretch also repeats with every multiple of its period; the smallest counts.
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 2], pairs[:, 0]))]
    pairs = pairs[np.append(True, (np.diff(pairs[:, 0]) > 0) | (np.diff(pairs[:, 2]) > 0))[: len(pairs)]]
    start, period, length = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))].T
    return np.stack([owner[start], start - first[owner[start]], length, period], axis=1)


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` (start, length, period in words) and ``collapsed``.

    ``collapsed`` is the text with single spaces, in which each run keeps its first turn
    only; words that several runs cover go if any run drops them. A missing or empty text
    has no runs and collapses to an empty one. Columns of these names are replaced.
    """

    def make(texts: pa.Array) -> list[pa.Array]:
        words, first = split_words(texts)
        runs = find_runs(words, first)
        start = runs[:, 1] + first[runs[:, 0]]
        change = np.bincount(start + runs[:, 3], minlength=len(words) + 1) - np.bincount(start + runs[:, 2], minlength=len(words) + 1)
        kept = np.cumsum(change)[: len(words)] == 0
        ends = np.append(0, np.cumsum(kept))[first]
        rest = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.filter(pa.array(kept)))
        listed = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], fields=list(RUN))
        counts = np.append(0, np.cumsum(np.bincount(runs[:, 0], minlength=len(texts))))
        return [
            pa.array(np.diff(first)),
            pa.ListArray.from_arrays(pa.array(counts, pa.int32()), listed),
            pc.binary_join(rest, pa.scalar(" ", pa.large_string())).cast(pa.string()),
        ]

    return add_columns(docs, [text], "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string", make)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its longest one, and digests.

    ``start``, ``length`` and ``period`` are those of the longest run (of equal ones the
    first, then that with the smallest period) and null without any; ``exponent_milli`` is
    how often its period goes round, in thousandths. ``runs_sha256`` is over a line
    ``start,length,period`` for each run, ``collapsed_sha256`` over the collapsed text.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    # The greatest of these is the longest run, and of equal ones the first.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("best"), lines.alias("lines"), "collapsed")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
