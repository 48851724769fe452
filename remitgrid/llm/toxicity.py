"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for whole documents only. Words (and beginnings of words, for languages that
build compounds) that occur almost only in toxic documents mark their tokens as toxic, and
a two-state chain learns from these tokens and their neighbours how much each of them
counts. The largest marginal probability of a token being toxic is the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import add_columns, brought_back, fold, read, set_aside
from remitgrid.llm.words import Words, hashed_words, shingles

# The chain learns from at most this many toxic and as many clean documents, and from none
# longer than this; every document is scored.
SAMPLE_DOCUMENTS = 2500
SAMPLE_CHARS = 20_000

# Lengths in bytes of the beginnings of words that count besides whole words.
PREFIXES = (4, 5, 6)

# Evidence of toxicity occurs in this share of the toxic documents, and this much more
# often in them than in clean ones.
MIN_TOXIC_SHARE = 0.01
MIN_PRECISION = 0.9

# With millions of words some are in toxic documents only by chance; this rules them out.
MIN_SURPRISE = 12.0
SEGMENT = 32
STEPS = 80
RATE = 0.1
PENALTY = 1e-3


def _features(words: Words) -> np.ndarray:
    """One row per word: its own hash and those of its beginnings, told apart by length."""
    columns = [words.hash, *[h + np.uint64(2 * n + 1) for n, h in zip(PREFIXES, words.prefixes)]]
    return np.stack(columns, axis=1)


@dataclass
class ToxicityChain:
    """Weights of a chain with the states clean (0) and toxic (1).

    ``known`` holds the feature hashes in order, ``weights`` what each adds to the score
    of a token being toxic; ``bias`` is that of a token without any, ``moves`` are the
    scores of one state following another.
    """

    known: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def token_scores(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens that have known features, and their scores of being toxic."""
        if not len(self.known):
            return np.zeros(0, np.int64), np.zeros(0)
        maybe = np.zeros(1 << 16, bool)
        maybe[self.known & np.uint64(0xFFFF)] = True
        rows, columns = np.nonzero(maybe[features & np.uint64(0xFFFF)])
        found = features[rows, columns]
        place = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        hit = self.known[place] == found
        tokens, index = np.unique(rows[hit], return_inverse=True)
        return tokens, self.bias + np.bincount(index, self.weights[place[hit]], len(tokens))

    def marginals(self, places: np.ndarray, scores: np.ndarray, length: int) -> np.ndarray:
        """The probability of being toxic of the tokens at ``places`` in a text of ``length`` tokens.

        All tokens between them score alike, so powers of one matrix step over them.
        """
        plain = np.exp(self.moves) * np.exp([0.0, self.bias])
        values, vectors = np.linalg.eig(plain)
        inverse, values = np.linalg.inv(vectors), values / np.abs(values).max()

        def over(gap: int) -> np.ndarray:
            return (vectors * values**gap) @ inverse

        gaps = np.diff(np.concatenate(([-1], places, [length]))) - 1
        move, forward, backward = np.exp(self.moves), [], []
        state = np.array([1.0, np.exp(self.bias)]) @ over(gaps[0] - 1) if gaps[0] else None
        for gap, score in zip(gaps[1:], scores):
            state = (np.ones(2) if state is None else state @ move) * np.exp([0.0, score])
            forward.append(state / state.sum())
            state = forward[-1] @ over(gap)
        ahead = over(gaps[-1]) @ np.ones(2)
        for gap, score in zip(gaps[-2::-1], scores[::-1]):
            backward.append(ahead / ahead.sum())
            ahead = over(gap) @ (move @ (np.exp([0.0, score]) * backward[-1]))
        both = np.array(forward) * np.array(backward[::-1])
        return both[:, 1] / both.sum(axis=1)


def _gradient(emissions: np.ndarray, moves: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the log-likelihood of segments of equal length, by forward-backward."""
    n, length = emissions.shape
    potential = np.stack([np.ones_like(emissions), np.exp(np.clip(emissions, -30, 30))], axis=2)
    move, forward, backward = np.exp(moves), np.empty((n, length, 2)), np.ones((n, length, 2))
    for t in range(length):
        state = potential[:, t] * (forward[:, t - 1] @ move if t else 1.0)
        forward[:, t] = state / state.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        state = (potential[:, t + 1] * backward[:, t + 1]) @ move.T
        backward[:, t] = state / state.sum(axis=1, keepdims=True)
    single = forward * backward
    single /= single.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * move * (potential * backward)[:, 1:, None, :]
    pairs /= pairs.sum(axis=(2, 3), keepdims=True)
    seen = np.array([[((tags[:, :-1] == a) & (tags[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    return tags - single[:, :, 1], seen - pairs.sum(axis=(0, 1))


def _without_copies(texts: list[str]) -> np.ndarray:
    """One text of those that share their smallest word shingle, as near copies mostly do.

    Else every word of a text that was copied often would look like evidence.
    """
    words = hashed_words(pa.array(texts, pa.string()))
    hashes, at = shingles(words, 5)
    smallest = np.full(len(texts), np.uint64(0))
    np.maximum.at(smallest, words.owner[at], ~hashes)
    return np.unique(smallest, return_index=True)[1]


def _evidence(features: np.ndarray, first: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The features, one per word, that occur almost only in toxic documents."""
    # Each document counts a feature once.
    own = [np.unique(features[a:b]) for a, b in zip(first, first[1:])]
    known, index = np.unique(np.concatenate([features[:0], *own]), return_inverse=True)
    in_toxic = np.bincount(index, np.repeat(label, list(map(len, own))), len(known))
    in_clean = np.bincount(index, minlength=len(known)) - in_toxic
    # How surprising it is, in nats, to find so many toxic ones among a feature's documents.
    toxic_share, n = label.mean() if len(label) else 0.0, in_toxic + in_clean
    found = in_toxic / np.maximum(n, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = in_toxic * np.log(found / toxic_share) + np.where(in_clean > 0, in_clean * np.log((1 - found) / (1 - toxic_share)), 0)
    rates = in_toxic / max(label.sum(), 1), in_clean / max((~label).sum(), 1)
    share = rates[0] / np.maximum(rates[0] + rates[1], 1e-12)
    often = in_toxic >= MIN_TOXIC_SHARE * label.sum()
    return known[often & (share >= MIN_PRECISION) & (surprise >= MIN_SURPRISE)]


def learn_chain(texts: list[str], toxic: list[bool]) -> ToxicityChain:
    """Learn from texts with a label each; without toxic texts every token is clean."""
    single = _without_copies(texts)
    words = hashed_words(pa.array([texts[i] for i in single], pa.string()), PREFIXES)
    features, label = _features(words), np.array([toxic[i] for i in single], bool)
    # One kind of feature after the other: together they would fill the driver's memory.
    known = np.sort(np.concatenate([_evidence(column, words.first, label) for column in features.T]))
    chain = ToxicityChain(known, np.zeros(len(known)), -8.0, np.zeros((2, 2)))
    if not len(known):
        return chain
    # Training segments: the surroundings of every token with a known feature.
    tokens, _ = chain.token_scores(features)
    blocks = np.unique(tokens // SEGMENT)
    inside = np.minimum(blocks[:, None] * SEGMENT + np.arange(SEGMENT), len(features) - 1)
    place = np.minimum(np.searchsorted(known, features[inside]), len(known) - 1)
    active = known[place] == features[inside]
    tags = (active.any(axis=2) & label[words.owner[inside]]).astype(np.int64)
    rows = np.nonzero(active)
    cell = rows[0] * SEGMENT + rows[1]
    size, steps = tags.size, [np.zeros(len(known)), 0.0, np.zeros((2, 2))]
    squares = [np.zeros(len(known)), 0.0, np.zeros((2, 2))]
    for _ in range(STEPS):
        scores = chain.bias + np.bincount(cell, chain.weights[place[rows]], tags.size).reshape(tags.shape)
        emission, moves = _gradient(scores, chain.moves, tags)
        gradients = [np.bincount(place[rows], emission[rows[:2]], len(known)), emission.sum(), moves]
        now = [chain.weights, chain.bias, chain.moves]
        for i, gradient in enumerate(gradients):
            gradient = gradient / size - PENALTY * now[i] / size
            steps[i] = 0.9 * steps[i] + 0.1 * gradient
            squares[i] = 0.99 * squares[i] + 0.01 * gradient**2
            now[i] = now[i] + RATE * steps[i] / (np.sqrt(squares[i]) + 1e-8)
        chain.weights, chain.bias, chain.moves = now[0], float(now[1]), now[2]
    return chain


def sample_labelled(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[bool]]:
    """Texts and labels of a fixed sample: the documents whose hashed ids are smallest."""
    usable = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    # Twice the sample, as some documents may be missing or too long.
    ids = [usable.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(2 * SAMPLE_DOCUMENTS) for t in (0, 1)]
    texts = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id", "text")
    found = texts.join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")
    rows = [r for t in (0, 1) for r in found.where(F.col("toxic") == t).orderBy(order, "doc_id").limit(SAMPLE_DOCUMENTS).collect()]
    return [r["text"] for r in rows], [r["toxic"] == 1 for r in rows]


def score_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and ``toxic_spans``.

    The spans are the toxic words, as the bytes of the UTF-8 text from ``start`` to before
    ``end``. Missing and empty texts score 0. Columns of these names are replaced.
    """

    def make(texts: pa.Array) -> list[pa.Array]:
        words = hashed_words(texts, PREFIXES)
        tokens, scores = chain.token_scores(_features(words))
        best, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        cuts = np.flatnonzero(np.append(True, np.diff(words.owner[tokens]) > 0)) if len(tokens) else []
        for a, b in zip(cuts, [*cuts[1:], len(tokens)]):
            owner, own = words.owner[tokens[a]], tokens[a:b]
            first, after = words.first[owner], words.first[owner + 1]
            toxic = chain.marginals(own - first, scores[a:b], after - first)
            best[owner] = toxic.max()
            at = words.text_starts[owner]
            spans[owner] = [{"start": int(words.start[t] - at), "end": int(words.end[t] - at)} for t in own[toxic >= 0.5]]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(best), pa.array((best >= 0.5).astype(np.int32)), pa.array(spans, kind)]

    return add_columns(docs, [text], "score double, predicted int, toxic_spans array<struct<start: int, end: int>>", make)


def learn_from_folder(spark: SparkSession, data_dir: str) -> ToxicityChain:
    """A chain learned from the labels of four fifths of the documents."""
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    return learn_chain(*sample_labelled(read(spark, data_dir, "documents"), labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its label was kept from learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "text")
    return score_toxicity(docs, learn_from_folder(spark, data_dir)).drop("text")


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not toxic, with their columns as they were."""
    scored = score_toxicity(set_aside(docs), learn_from_folder(spark, data_dir))
    return brought_back(scored.where("predicted = 0"), docs.columns)
