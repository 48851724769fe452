"""The byte network: held-out accuracy, gradients against differences, and odd texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa

from remitgrid.llm import byte_quality


def _texts(n: int, seed: int) -> tuple[list[str], list[bool]]:
    """Made up for the test: plain sentences, half of them with signs behind some words."""
    chance, texts, good = random.Random(seed), [], []
    for i in range(n):
        words = ["".join(chance.choices("aeiouélnrst", k=chance.randint(2, 8))) for _ in range(chance.randint(20, 300))]
        if i % 2:
            words = [w + "$$$" if chance.random() < 0.2 else w for w in words]
        texts.append(" ".join(words))
        good.append(i % 2 == 0)
    return texts, good


def test_scores_tell_held_out_texts_apart(spark):
    net = byte_quality.learn_network(*_texts(300, 1), odds=3.0)
    texts, good = _texts(200, 2)
    # A long text whose signs stand at its end only, and texts without a byte.
    texts += ["word " * 60_000, "word " * 60_000 + "ten$$$ ten$$$ " * 3_000, "", None]
    docs = spark.createDataFrame([(i, t, "kept", 9) for i, t in enumerate(texts)], "doc_id bigint, text string, source string, predicted int")
    rows = sorted(byte_quality.score_quality(docs.repartition(3), net).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and r.source == "kept" for r in rows)
    assert np.mean([r.predicted == g for r, g in zip(rows, good)]) >= 0.95
    assert rows[-4].score > rows[-3].score and rows[-2].score == rows[-1].score


def test_scores_do_not_depend_on_neighbours():
    net, texts = byte_quality.ByteNetwork.untrained(), _texts(20, 3)[0] + ["", "x" * 249, "x" * 250, None]
    net.weights = np.linspace(-1, 1, len(net.weights))
    together = net.scores(pa.array(texts))
    assert np.allclose(together, [net.scores(pa.array([t], pa.string()))[0] for t in texts], atol=1e-6)
    assert len(net.scores(pa.array([], pa.string()))) == 0


def test_gradients_equal_small_differences():
    net = byte_quality.ByteNetwork.untrained()
    net.letters, net.filters = net.letters.astype(np.float64), net.filters.astype(np.float64)
    net.weights = np.random.default_rng(1).normal(size=len(net.weights))
    texts, good = _texts(6, 4)
    values, label = pa.array(texts, pa.large_string()), np.array(good, float)

    def loss() -> float:
        p = net.scores(values)
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    found = byte_quality._gradients(net, values, label)
    for part, gradient, place in ((net.letters, found[0], (1, ord("e"))), (net.filters, found[1], (5, 9)), (net.weights, found[3], (30,))):
        part[place] += 1e-5
        up = loss()
        part[place] -= 2e-5
        assert np.isclose((up - loss()) / 2e-5, gradient[place], rtol=1e-2, atol=1e-6)
        part[place] += 1e-5


def test_one_kind_of_label_gives_the_odds():
    for texts, good in (([], []), (["a"], [True])):
        assert np.isclose(byte_quality.learn_network(texts, good, 3.0).scores(pa.array(["b"]))[0], 0.75)


def test_only_labels_outside_the_held_out_third_are_learned(spark, tmp_path):
    texts, good = _texts(300, 5)
    docs = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    # The held-out third carries wrong labels, which must not matter.
    labels = [(i, int(g != (zlib.crc32(str(i).encode()) % 3 == 1))) for i, g in enumerate(good)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = {r.doc_id: r for r in byte_quality.document_quality_scores(spark, str(tmp_path)).collect()}
    assert len(rows) == len(docs)
    held = [i for i in range(300) if rows[i].held_out]
    assert held == [i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean([rows[i].predicted == good[i] for i in held]) >= 0.95
