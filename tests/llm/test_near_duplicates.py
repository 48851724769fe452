"""Near-duplicate classes, their weights, and which copies stay."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from remitgrid.llm import near_duplicates
from remitgrid.llm.words import hashed_words, shingles
from test_corpus_operators import ODD, frame, made_up_words


def test_near_duplicate_classes(spark):
    base = made_up_words(20, 300)
    words = base.split()
    edited = " ".join([*words[:100], "changed", *words[101:]])
    half = " ".join([*words[:150], *made_up_words(21, 150).split()])
    texts = [*ODD, base, edited, base.upper() + ".", half, *[made_up_words(i, 80) for i in range(30, 60)]]
    rows = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    classes = {r.doc_id: r.class_id for r in rows}
    n = len(ODD)
    assert classes.pop(n + 1) == classes.pop(n + 2) == n and classes.pop(None) is None
    assert all(doc == own for doc, own in classes.items())


def test_edited_copies_of_one_text_are_in_its_class(spark):
    # Made-up copies with a word of their own: some 0.82 like the original, 0.69 like each other.
    original, draw = made_up_words(40, 260).split(), random.Random(6)
    texts = [" ".join(original)]
    for i in range(1000):
        place = draw.randrange(10, 250)
        texts.append(" ".join([*original[:place], f"new{i}", *original[place + 1 :]]))
    rows = near_duplicates.near_duplicate_classes(frame(spark, texts)).where("doc_id is not null").collect()
    assert sum(r.class_id == 0 for r in rows) >= 995


def test_connected_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "low long, high long")
    assert {(r.node, r.root) for r in near_duplicates.connected(links).collect()} == {*((i, 0) for i in range(1, 41)), (101, 100)}


def test_later_links_merge_classes(spark):
    draw = random.Random(5)
    links = [sorted(draw.sample(range(120), 2)) for _ in range(90)]
    first, later = (spark.createDataFrame(part, "low long, high long") for part in (links[:40], links[40:]))
    got = near_duplicates.merged(near_duplicates.connected(first), later).collect()
    least = list(range(120))
    for low, high in links:
        one, other = sorted((least[low], least[high]))
        least = [one if root == other else root for root in least]
    assert sorted((r.node, r.root) for r in got) == [(node, root) for node, root in enumerate(least) if node != root]


def _edited(words: list[str], draw: random.Random, edits: int, mark: str) -> list[str]:
    """Made up for the test: a copy with some words replaced by new ones."""
    words = list(words)
    for k, place in enumerate(draw.sample(range(len(words)), edits)):
        words[place] = f"{mark}x{k}"
    return words


def test_related_families_are_kept_apart(spark):
    # Twelve texts made from one, each with 40 copies. What all families share weighs little,
    # so a single edit takes a copy from 1 to some 0.9.
    base, draw, texts = made_up_words(41, 300).split(), random.Random(8), []
    for family in range(12):
        own = _edited(base, draw, 25, f"f{family}")
        texts += [own, *[_edited(own, draw, 1, f"f{family}c{i}") for i in range(40)]]
    rows = near_duplicates.near_duplicate_classes(frame(spark, [" ".join(t) for t in texts])).where("doc_id is not null").collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 41 for i in range(len(texts))}


def test_a_group_without_an_original_is_found_as_by_comparing_every_pair(spark):
    # Each text differs from the next in one word, so the ends resemble each other little.
    words, draw, texts = made_up_words(42, 200).split(), random.Random(9), []
    for i in range(60):
        words[draw.randrange(200)] = f"step{i}"
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    classes = [near_duplicates.near_duplicate_classes(docs, every_pair=every).where("doc_id is not null").collect() for every in (False, True)]
    assert {r.class_id for r in classes[1]} == {0}
    assert sum(r.class_id == 0 for r in classes[0]) >= 57


def _related_pairs() -> list[str]:
    """Made-up pairs from one base: some 0.81 like each other, 0.78 like all others."""
    base, draw, texts = made_up_words(43, 324).split(), random.Random(12), []
    for i in range(200):
        place = draw.randrange(10, 310)
        texts.append(" ".join([*base[:place], f"own{i}", *base[place + 1 : -1], f"pair{i // 2}"]))
    return texts


def test_no_link_is_lost_where_many_texts_meet(spark, monkeypatch):
    # Small blocks make a group span several.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 32)
    rows = near_duplicates.near_duplicate_classes(frame(spark, _related_pairs())).where("doc_id is not null").collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(200)}


def test_one_of_each_pair_stays_where_many_texts_meet(spark):
    docs = spark.createDataFrame(list(enumerate(_related_pairs())), "doc_id long, text string")
    assert sorted(r.doc_id for r in near_duplicates.one_of_each(spark, docs, "").collect()) == list(range(0, 200, 2))


def test_shared_weight_counts_repeated_shingles(spark):
    draw = np.random.default_rng(3)
    counts = draw.integers(0, 4, (30, 50))
    weights = near_duplicates.ShingleWeights(np.arange(10, dtype=np.uint64), np.linspace(1, 2, 10, dtype=np.float32), 3.0)
    owner, hashes = np.nonzero(counts)
    left, right = np.arange(30) < 12, np.arange(30) >= 12
    got = near_duplicates._shared_weight(owner, hashes.astype(np.uint64), counts[owner, hashes], weights, left, right)
    expected = (np.minimum(counts[left][:, None], counts[right]) * weights.of(np.arange(50, dtype=np.uint64))).sum(2)
    assert np.allclose(got, expected)


def test_weights_follow_document_frequencies(spark):
    common, draw = [made_up_words(i, 5) for i in range(40)], random.Random(10)
    texts = [None, ""] + [" . ".join([made_up_words(100 + i, 30), *[c for k, c in enumerate(common) if draw.random() < k / 40]] * 2) for i in range(300)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    found = near_duplicates.shingle_weights(docs, 0.02)
    counts = Counter()
    for text in texts:
        words = re.findall("[a-z]+", text or "")
        counts.update({" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 0))})
    names = list(counts)
    hashes = shingles(hashed_words(pa.array(names)), 5)[0]
    share = np.array([counts[n] for n in names]) / len(texts)
    assert len(hashes) == len(names) and (share >= 0.02).sum() > 35
    assert np.allclose(found.of(hashes), np.log1p(1 / np.maximum(share, 0.02)), rtol=1e-5)


def test_copies_go_by_id_and_text(spark):
    one, other, near = made_up_words(50, 80), made_up_words(51, 80), made_up_words(50, 80) + " end"
    rows = [(1, one), (2, near), (2, other), (2, other), (3, other + " end"), (4, ""), (4, ""), (None, one), (5, None)]
    kept = near_duplicates.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, one), (2, other), (4, ""), (4, ""), (None, one), (5, None)], key=repr)
