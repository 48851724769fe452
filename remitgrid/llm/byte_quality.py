"""Text quality from a small convolutional network over bytes.

Learned filters slide over all bytes of a text. Chunks of it, which overlap by the width of
a filter, each keep the strongest response of every filter. The mean and the maximum of
these over all chunks, however many, give one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import add_columns, fold, read, sample_labelled

# The network learns from at most this many documents of each label, and from none longer
# than this; every document is scored.
SAMPLE_DOCUMENTS = 1200
SAMPLE_CHARS = 20_000

DIMENSIONS = 4
WIDTH = 8
FILTERS = 24
CHUNK = 256
# Chunks handled at once, few enough to stay in a processor's cache.
CHUNKS_AT_ONCE = 64

SEED = 3
EPOCHS = 6
BATCH = 32
RATE = 0.01
PENALTY = 1e-3


def _chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts in chunks (rows of bytes), and the first chunk of each text.

    ``CHUNK`` windows of a filter start in a chunk, which therefore also holds the first
    bytes of the next one. Behind the end of a text stand zeros. A missing text is an empty
    one, and has a chunk like any other.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = np.append(0, np.cumsum(np.maximum(-(-np.diff(offsets) // CHUNK), 1)))
    flat = np.zeros(first[-1] * CHUNK, np.uint8)
    for at, a, b in zip(first * CHUNK, offsets, offsets[1:]):
        flat[at : at + b - a] = data[a:b]
    chunks = np.zeros((first[-1], CHUNK + WIDTH), np.uint8)
    chunks[:, :CHUNK] = flat.reshape(-1, CHUNK)
    chunks[:-1, CHUNK:] = chunks[1:, :WIDTH]
    chunks[first[1:] - 1, CHUNK:] = 0
    return chunks, first


@dataclass
class ByteNetwork:
    """``letters`` places each byte in a few dimensions, ``filters`` weigh ``WIDTH`` of them."""

    letters: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def untrained(cls) -> "ByteNetwork":
        random = np.random.default_rng(SEED)
        letters = random.normal(0, 0.5, (DIMENSIONS, 256)).astype(np.float32)
        letters[:, 0] = 0
        filters = random.normal(0, (WIDTH * DIMENSIONS) ** -0.5, (FILTERS, WIDTH * DIMENSIONS)).astype(np.float32)
        return cls(letters, filters, np.zeros(FILTERS, np.float32), np.zeros(2 * FILTERS), 0.0)

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """A column for each byte of the chunks: where it and the following ones are placed."""
        data = np.append(chunks, np.zeros(WIDTH - 1, np.uint8))
        found = np.empty((WIDTH, DIMENSIONS, chunks.size), self.letters.dtype)
        for d, row in enumerate(self.letters):
            placed = np.take(row, data)
            for k in range(WIDTH):
                found[k, d] = placed[k : k + chunks.size]
        return found.reshape(WIDTH * DIMENSIONS, -1)

    def raw(self, chunks: np.ndarray) -> np.ndarray:
        """The response of each filter to each window that starts in a chunk proper."""
        return (self.filters @ self.windows(chunks)).reshape(FILTERS, len(chunks), -1)[:, :, :CHUNK]

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        """The strongest response of each filter (columns) in each chunk (rows)."""
        parts = (chunks[at : at + CHUNKS_AT_ONCE] for at in range(0, len(chunks), CHUNKS_AT_ONCE))
        found = [self.raw(part).max(axis=2).T for part in parts]
        return np.maximum(np.concatenate(found) + self.offsets, 0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        if not len(texts):
            return np.zeros(0)
        chunks, first = _chunks(texts)
        return _probability(_summary(self.responses(chunks), first) @ self.weights + self.bias)


def _summary(responses: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean and maximum of each filter over the chunks of each text."""
    means = np.add.reduceat(responses, first[:-1], axis=0, dtype=np.float64) / np.diff(first)[:, None]
    return np.concatenate([means, np.maximum.reduceat(responses, first[:-1], axis=0)], axis=1)


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _gradients(net: ByteNetwork, texts: pa.Array, good: np.ndarray) -> list[np.ndarray]:
    """How the loss changes with the network's parts. Only the strongest windows matter."""
    chunks, first = _chunks(texts)
    raw = net.raw(chunks)
    strongest = raw.argmax(axis=2)
    responses = np.maximum(np.take_along_axis(raw, strongest[:, :, None], 2)[:, :, 0].T + net.offsets, 0)
    summary = _summary(responses, first)
    error = (_probability(summary @ net.weights + net.bias) - good) / len(good)
    owner, sizes = np.repeat(np.arange(len(good)), np.diff(first)), np.diff(first)
    back = error[:, None] * net.weights
    leads = responses == summary[owner, FILTERS:]
    change = (back[owner, :FILTERS] / sizes[owner, None] + back[owner, FILTERS:] * leads) * (responses > 0)
    # The window of each chunk and filter: WIDTH bytes from where the response is strongest.
    seen = chunks[np.arange(len(owner))[:, None, None], strongest.T[:, :, None] + np.arange(WIDTH)]
    inputs = net.letters[:, seen].transpose(1, 2, 3, 0).reshape(len(owner), FILTERS, -1)
    filters = np.einsum("cf,cfw->fw", change, inputs)
    by_letter = change[:, :, None, None] * net.filters.reshape(FILTERS, WIDTH, DIMENSIONS)
    letters = np.stack([np.bincount(seen.ravel(), by_letter[..., d].ravel(), 256) for d in range(DIMENSIONS)])
    letters[:, 0] = 0
    return [letters, filters, change.sum(axis=0), summary.T @ error, error.sum()]


def learn_network(texts: list[str], good: list[bool], odds: float = 1.0) -> ByteNetwork:
    """Learn from texts with a label each, as many good as bad ones counting alike.

    ``odds`` is how many good texts there are for each bad one where the network is used. With
    texts of one kind only, every text gets the probability that follows from the odds.
    """
    net, label, values = ByteNetwork.untrained(), np.array(good, np.float64), pa.array(texts, pa.large_string())
    prior = float(np.log(np.clip(odds, 1e-6, 1e6)))
    if label.all() or not label.any():
        net.bias = prior
        return net
    kinds, random = [np.flatnonzero(label == k) for k in (0, 1)], np.random.default_rng(SEED)
    parts = [net.letters, net.filters, net.offsets, net.weights, np.zeros(1)]
    steps, squares = ([np.zeros(p.shape) for p in parts] for _ in range(2))
    rounds = EPOCHS * -(-2 * max(map(len, kinds)) // BATCH)
    for t in range(1, rounds + 1):
        own = np.sort(np.concatenate([random.choice(k, BATCH // 2) for k in kinds]))
        rate = RATE * (1 - t / (rounds + 1))
        for i, gradient in enumerate(_gradients(net, values.take(pa.array(own)), label[own])):
            gradient = gradient + (PENALTY * parts[i] if i in (1, 3) else 0)
            steps[i] = 0.9 * steps[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
            parts[i] -= (rate * (steps[i] / (1 - 0.9**t)) / (np.sqrt(squares[i] / (1 - 0.99**t)) + 1e-8)).astype(parts[i].dtype)
        net.bias = float(parts[4][0])
    net.bias += prior
    return net


def score_quality(docs: DataFrame, net: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from a score of 0.5).

    Missing and empty texts are scored as texts without a byte. Columns of these names are
    replaced.
    """

    def make(texts: pa.Array) -> list[pa.Array]:
        scores = net.scores(texts)
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]

    return add_columns(docs, [text], "score double, predicted int", make)


def learn_from_folder(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """A network learned from the quality labels of two thirds of the documents."""
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 3) != 1)
    counts = labels.agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")).first()
    texts, good = sample_labelled(read(spark, data_dir, "documents"), labels, "quality", SAMPLE_DOCUMENTS, SAMPLE_CHARS)
    return learn_network(texts, good, (counts["good"] + 1) / (counts["bad"] + 1))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, and whether its label was kept from learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "text")
    return score_quality(docs, learn_from_folder(spark, data_dir)).drop("text")
