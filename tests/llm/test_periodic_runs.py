"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from remitgrid.llm import periodic_runs


def _plain(words):
    """``(start, length, period)`` of every run, and the words that stay."""
    n, found = len(words), {}
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    runs = sorted((s, length, p) for (s, length), p in found.items())
    gone = {i for s, length, p in runs for i in range(s + p, s + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_a_plain_search(spark):
    chance = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 4, "x " + "a b " * 4 + "a c", "ab ab\nab\tab ab\x0bab", "é é é é é é É", "\xa0 " * 7]
    for _ in range(300):
        words = []
        while len(words) < chance.choice((20, 60, 150)):
            part = [chance.choice("abcd") for _ in range(chance.randint(1, 7))]
            words += part * chance.choice((1, 1, 2, 4, 5, 9))
        texts.append(chance.choice((" ", "\n", "  ")).join(words))
    texts += [texts[-1], "spam " * 20_000, "one two three " * 9_000 + "end"]
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id bigint, text string, runs int").repartition(3)
    rows = sorted(periodic_runs.periodic_runs(docs).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row in rows[:-2]:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        assert row.n_words == len(words)
        assert ([tuple(r) for r in row.runs], row.collapsed) == _plain(words), row.text
    assert [tuple(map(tuple, r.runs)) for r in rows[-2:]] == [((0, 20_000, 1),), ((0, 27_000, 3),)]
    assert [r.collapsed for r in rows[-2:]] == ["spam", "one two three end"]


def test_no_texts_have_no_runs():
    words, first = periodic_runs.split_words(pa.array([], pa.string()))
    assert (len(words), first.tolist(), len(periodic_runs.find_runs(words, first))) == (0, [0], 0)
    words, first = periodic_runs.split_words(pa.array(["a", " b c", "d"]).slice(1))
    assert (words.to_pylist(), np.diff(first).tolist()) == (["b", "c", "d"], [2, 1])
