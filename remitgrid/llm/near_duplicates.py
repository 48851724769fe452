"""Near-duplicate documents by consistent weighted sampling of TF-IDF word shingles.

Each text is a weighted set of five-word shingles. Improved consistent weighted sampling
draws samples that two texts share with a probability equal to their weighted Jaccard
similarity. Texts that share a band of samples meet there, and count as linked if their exact
similarity is high enough. Linked texts, and what they are linked to in turn, form a class.

Where many texts meet, they are not all compared with each other: one leads, and the others
are compared with it. A text from which many were edited shares more bands with them than
they share among themselves, so the text with the most company leads. Most then are of one
class. Where several classes still meet, each text is compared with all of the other classes,
block by block, so no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import add_columns, parts, read, staged
from remitgrid.llm.words import hashed_words, mix, shingles

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 14
BAND_SAMPLES = 4
# Up to so many texts in a band are all compared with each other.
FEW = 6
# The leader of more texts than this is copied, so that they spread over tasks.
MANY = 64
LEADER_COPIES = 16
# Classes that meet are compared in blocks of about so many texts, and bytes of text.
BLOCK_TEXTS = 512
BLOCK_BYTES = 2 << 20
# Shingles looked at together when two blocks are compared.
BLOCK_SHINGLES = 4096

# Shingles in this share of the documents or more have a weight of their own; rarer ones
# share that of the limit. So the weights kept are few, however large the corpus is.
FREQUENT_SHARE = 0.01
SLOTS = 1 << 20
DRAWS = 1 << 16
SEED = 11


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text, hash, count; and all words' hashes by text."""
    words = hashed_words(texts)
    hashes, at = shingles(words, SHINGLE_WORDS)
    owner = words.owner[at]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    first = np.flatnonzero(new)
    digests = [hashlib.blake2b(words.hash[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(words.first, words.first[1:])]
    return owner[first], hashes[first], np.diff(np.append(first, len(hashes))), digests


@dataclass
class ShingleWeights:
    """``log(1 + documents / documents with the shingle)`` of frequent shingles, and of the others."""

    hashes: np.ndarray
    weights: np.ndarray
    rare: float

    def __post_init__(self):
        self._maybe = np.zeros(SLOTS, bool)
        self._maybe[_slots(self.hashes)] = True

    def of(self, hashes: np.ndarray) -> np.ndarray:
        found = np.full(len(hashes), self.rare, np.float32)
        maybe = np.flatnonzero(self._maybe[_slots(hashes)])
        if len(maybe):
            place = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            hit = self.hashes[place] == hashes[maybe]
            found[maybe[hit]] = self.weights[place[hit]]
        return found


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def _added(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of several counts of hashes."""
    hashes, own = np.unique(np.concatenate([h for h, _ in counts]), return_inverse=True)
    return hashes, np.bincount(own, np.concatenate([n for _, n in counts]), len(hashes)).astype(np.int64)


def shingle_weights(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> ShingleWeights:
    """Weights by exact counts of the frequent shingles of the column ``text``.

    First each task counts the slots that the hashes fall into, and names those above half
    the share of its documents, with the excess. A shingle in the whole share of all documents
    is in a slot whose excesses add up to half the share. Only shingles in such slots are
    then counted one by one.
    """
    texts, half = docs.select("text"), frequent_share / 2

    def name_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for part in parts(batch, "text"):
                found += np.bincount(_slots(shingles(hashed_words(part.column("text")), SHINGLE_WORDS)[0]), minlength=SLOTS)
        slots = np.flatnonzero(found > half * n)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found[slots] - half * n)], ["slot", "n"])

    named = texts.mapInArrow(name_slots, "slot bigint, n double").groupBy("slot").agg(F.sum("n").alias("n"))
    total = docs.count()
    # A little less is asked for, as the sums are rounded.
    slots = named.where(F.col("n") >= half * total * 0.999).toPandas()["slot"]
    wanted = np.zeros(SLOTS, bool)
    wanted[slots] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            for part in parts(batch, "text"):
                words = hashed_words(part.column("text"))
                hashes, at = shingles(words, SHINGLE_WORDS)
                chosen = np.flatnonzero(wanted[_slots(hashes)])
                hashes, owner = hashes[chosen], words.owner[at[chosen]]
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                # Each document counts once.
                once = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
                found.append(np.unique(hashes[once], return_counts=True))
                if len(found) > 50:
                    found = [_added(found)]
        hashes, counts = _added(found)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    counted = texts.mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") >= frequent_share * total).toPandas()
    hashes = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    weights = np.log1p(total / np.maximum(frequent["n"].to_numpy(np.float64), 1))[order].astype(np.float32)
    return ShingleWeights(hashes[order], weights, float(np.log1p(1 / frequent_share)))


class WeightedSampler:
    """Draws ``BANDS * BAND_SAMPLES`` consistent samples of weighted sets.

    The random numbers of a shingle and sample come from fixed tables by the shingle's hash.
    Most shingles have the one weight ``usual``, for which the outcomes are tabled too.
    """

    def __init__(self, usual: float):
        random = np.random.default_rng(SEED)
        self.usual = np.float32(usual)
        self.scale = random.gamma(2, 1, DRAWS).astype(np.float32)
        self.offset = random.uniform(0, 1, DRAWS).astype(np.float32)
        self.height = np.log(random.gamma(2, 1, DRAWS)).astype(np.float32)
        self.salts = random.integers(1, 1 << 63, BANDS * BAND_SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
        self.usual_steps, self.usual_heights = self._outcome(np.arange(DRAWS), np.log(self.usual))

    def _outcome(self, draw: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = np.floor(log_weight / self.scale[draw] + self.offset[draw])
        return step, self.height[draw] - self.scale[draw] * (step - self.offset[draw] + 1)

    def bands(self, first: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The hashed bands of each set; ``first`` says where the sets start."""
        sizes, other = np.diff(np.append(first, len(hashes))), np.flatnonzero(weights != self.usual)
        log_weights = np.log(weights[other])
        shift, samples = np.uint64(64 - DRAWS.bit_length() + 1), np.empty((len(first), len(self.salts)), np.uint64)
        for k, salt in enumerate(self.salts):
            draw = ((hashes * salt) >> shift).astype(np.int64)
            height = np.take(self.usual_heights, draw)
            steps, height[other] = self._outcome(draw[other], log_weights)
            # Of equal heights the first counts: hashes are in order within a set.
            lowest = np.flatnonzero(height == np.repeat(np.minimum.reduceat(height, first), sizes))
            chosen = lowest[np.searchsorted(lowest, first)]
            step = self.usual_steps[draw[chosen]]
            if len(other):
                place = np.minimum(np.searchsorted(other, chosen), len(other) - 1)
                step = np.where(other[place] == chosen, steps[place], step)
            samples[:, k] = mix(hashes[chosen] + step.astype(np.int64).astype(np.uint64))
        bands = np.zeros((len(first), BANDS), np.uint64)
        for k in range(BAND_SAMPLES):
            bands = mix(bands * np.uint64(31) + samples[:, k::BAND_SAMPLES])
        return bands


def _signatures(docs: DataFrame, weights: ShingleWeights) -> DataFrame:
    """Add ``digest``, equal for texts of the same words, and ``bands``; null without words."""

    def make(sampler: WeightedSampler, texts: pa.Array) -> list[pa.Array]:
        owner, hashes, counts, digests = _term_counts(texts)
        bands: list[list[int] | None] = [None] * len(texts)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if len(owner) else []
        # Some 50,000 shingles at a time stay in a processor's cache.
        group = 0
        while group < len(starts):
            after = max(group + 1, int(np.searchsorted(starts, starts[group] + 50_000)))
            a, b = starts[group], starts[after] if after < len(starts) else len(owner)
            weight = counts[a:b] * weights.of(hashes[a:b])
            found = sampler.bands(starts[group:after] - a, hashes[a:b], weight.astype(np.float32))
            for text, own in zip(owner[starts[group:after]], found.view(np.int64).tolist()):
                bands[text] = own
            group = after
        return [pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]

    return add_columns(docs, ["text"], "digest binary, bands array<bigint>", make, partial(WeightedSampler, weights.rare)).drop("text")


def _similar(pairs: DataFrame, weights: ShingleWeights, min_similarity: float) -> DataFrame:
    """Keep the pairs of texts whose weighted Jaccard similarity is high enough."""

    def make(left: pa.Array, right: pa.Array) -> list[pa.Array]:
        sides = [_term_counts(side)[:3] for side in (left, right)]
        owner, hashes, counts = (np.concatenate(x) for x in zip(*sides))
        order = np.lexsort((hashes, owner))
        owner, hashes, counts = owner[order], hashes[order], counts[order]
        weight = weights.of(hashes).astype(np.float64)
        twice = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
        shared = np.bincount(owner[twice], weight[twice] * np.minimum(counts[twice], counts[twice + 1]), len(left))
        total = np.bincount(owner, weight * counts, len(left))
        return [pa.array(shared / np.maximum(total - shared, 1e-9))]

    scored = add_columns(pairs, ["left_text", "right_text"], "similarity double", make)
    return scored.where(F.col("similarity") >= min_similarity).select(*_ordered("left", "right"))


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) that each ``node`` of the links reaches.

    Every round hangs nodes below the smallest one around them; the rounds end when nothing
    changes. Takes columns ``low`` and ``high``; each round is written down.
    """
    edges, before = staged(links.select("low", "high").distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy(F.col("low").alias("node")).agg(F.min("high").alias("near")).withColumn("near", F.least("near", "node"))
        wide = both.join(least, both["low"] == least["node"]).where("high > low").select(F.col("near").alias("low"), "high").distinct()
        least = wide.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("near"))
        hung = wide.join(least, wide["high"] == least["node"]).select(F.col("near").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        edges = staged(hung.where("low < high").distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` as ``connected`` gives them, after more ``links``.

    Only classes that the links touch are connected anew; the others' members stay as they are.
    """
    for end in ("low", "high"):
        own = roots.select(F.col("node").alias(end), "root")
        links = links.join(own, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
    found = connected(links.where("low != high").select(*_ordered("low", "high")))
    new = found.select(F.col("node").alias("root"), F.col("root").alias("new"))
    moved = roots.join(new, "root", "left").select("node", F.coalesce("new", "root").alias("root"))
    # A root, or a text that was alone, now has a root itself.
    return staged(moved.unionByName(found), "roots")


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("low"), F.greatest(one, other).alias("high")]


def _leads(members: DataFrame) -> DataFrame:
    """Pairs ``left, right`` to compare in groups (``band``, ``key``) of ``members``; ``right`` leads.

    In groups of a few all pairs; in larger ones each member with that of the most company.
    """
    leader = F.max_by("node", F.struct("company", F.xxhash64("node"))).alias("leader")
    groups = members.groupBy("band", "key").agg(leader, F.count("*").alias("n")).where("n > 1")
    placed = members.select("band", "key", "node").join(groups, ["band", "key"])
    led = placed.where((F.col("n") > FEW) & (F.col("node") != F.col("leader"))).select(F.col("node").alias("left"), F.col("leader").alias("right"), "n")
    few = placed.where(F.col("n") <= FEW).groupBy("band", "key").agg(F.array_sort(F.collect_list("node")).alias("nodes"))
    few = few.select(F.posexplode("nodes").alias("at", "left"), "nodes").select("left", F.explode(F.slice("nodes", F.col("at") + 2, FEW)).alias("right"))
    return led.unionByName(few.withColumn("n", F.lit(0).cast("bigint"))).groupBy("left", "right").agg(F.max("n").alias("n"))


def _links(pairs: DataFrame, texts: DataFrame, weights: ShingleWeights, min_similarity: float) -> DataFrame:
    """The pairs ``left, right`` that are similar enough, as ``low, high``.

    A text that leads many others (``n``) is copied, and they are spread over the copies.
    """
    leaders = pairs.groupBy("right").agg((F.max("n") > MANY).alias("many"))
    copies = F.explode(F.sequence(F.lit(0), F.when(F.col("many"), LEADER_COPIES - 1).otherwise(0))).alias("copy")
    leaders = texts.select(F.col("node").alias("right"), F.col("text").alias("right_text")).join(leaders, "right").select("right", "right_text", copies)
    copy = F.when(F.col("n") > MANY, F.pmod(F.xxhash64("left"), F.lit(LEADER_COPIES))).otherwise(0).cast("int")
    both = pairs.withColumn("copy", copy).join(leaders, ["right", "copy"])
    both = both.join(texts.select(F.col("node").alias("left"), F.col("text").alias("left_text")), "left")
    return staged(_similar(both.select("left", "right", "left_text", "right_text"), weights, min_similarity), "similar")


def _shared_weight(owner: np.ndarray, hashes: np.ndarray, counts: np.ndarray, weights: ShingleWeights, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What each text of ``left`` shares with each of ``right``: the weight of common shingles.

    A shingle counts as often as the text with fewer of it has it. So each number of times that
    it occurs is a step, with the weight by which it exceeds the step before, and texts share
    all steps that both reach.
    """
    order = np.lexsort((counts, hashes))
    owner, hashes, counts = owner[order], hashes[order], counts[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    starts = np.flatnonzero(new | np.append(True, counts[1:] != counts[:-1])[: len(hashes)])
    step = np.searchsorted(starts, np.arange(len(hashes)), "right") - 1
    lowest = step[np.flatnonzero(new)][np.cumsum(new) - 1]
    height = counts[starts] - np.where(new[starts], 0, np.append(0, counts[starts][:-1])[: len(starts)])
    weight = height * weights.of(hashes[starts]).astype(np.float64)
    reached = step - lowest + 1
    text = np.repeat(owner, reached)
    step = np.arange(len(text)) - np.repeat(np.cumsum(reached) - reached - lowest, reached)
    # Only steps on both sides matter.
    sides = [np.bincount(step[side[text]], minlength=len(starts)) > 0 for side in (left, right)]
    both = sides[0] & sides[1]
    text, step, weight = text[both[step]], (np.cumsum(both) - 1)[step[both[step]]], weight[both]
    order = np.argsort(step, kind="stable")
    text, step = text[order], step[order]
    shared = np.zeros((left.sum(), right.sum()))
    for first in range(0, len(weight), BLOCK_SHINGLES):
        a, b = np.searchsorted(step, [first, first + BLOCK_SHINGLES])
        some = weight[first : first + BLOCK_SHINGLES]
        has = np.zeros((len(left), len(some)))
        has[text[a:b], step[a:b] - first] = 1
        shared += (has[left] * some) @ has[right].T
    return shared


def _class_links(members: DataFrame, roots: DataFrame, texts: DataFrame, weights: ShingleWeights, min_similarity: float) -> DataFrame:
    """Links ``low, high`` between classes of ``roots`` that have similar texts in one band.

    In each group (``band``, ``key``) the texts outside its largest class are compared with all
    others of another class. Both sides are cut into blocks, and each pair of blocks is a task
    of its own, so the memory needed does not depend on the size of a group.
    """
    group = ["band", "key"]
    placed = members.select(*group, "node").join(roots, "node", "left").select(*group, "node", F.coalesce("root", "node").alias("class"))
    sizes = placed.groupBy(*group, "class").agg(F.count("*").alias("n"))
    groups = sizes.groupBy(*group).agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.sum("n").alias("n"), F.max("n").alias("most"))
    # Smaller groups have been compared pair by pair.
    mixed = placed.join(groups.where((F.col("n") > FEW) & (F.col("most") < F.col("n"))).select(*group, "largest"), group)
    mixed = mixed.join(texts.select("node", F.octet_length("text").alias("bytes")), "node").withColumn("rest", F.col("class") != F.col("largest"))
    mixed = staged(mixed.drop("largest"), "mixed-groups")

    def blocks(rest: Column) -> Column:
        share = F.greatest(F.count_if(rest) / BLOCK_TEXTS, F.sum(F.when(rest, F.col("bytes"))) / BLOCK_BYTES)
        return F.ceil(share).cast("int")

    cut = mixed.groupBy(*group).agg(blocks(F.col("rest")).alias("others"), blocks(~F.col("rest")).alias("own"))
    number = F.xxhash64("node", "key")
    # Blocks of the largest class come last, and are not compared among themselves.
    block = F.when(F.col("rest"), F.pmod(number, "others")).otherwise(F.col("others") + F.pmod(number, "own")).cast("int")
    partners = F.sequence(F.lit(0), F.col("others") + F.when(F.col("rest"), F.col("own")).otherwise(0) - 1)
    met = mixed.join(cut, group).select(*group, "node", "class", block.alias("block"), F.explode(partners).alias("partner"))
    met = met.withColumns({"one": F.least("block", "partner"), "other": F.greatest("block", "partner")}).drop("partner")

    def compare(table: pa.Table) -> pa.Table:
        block, classes = table.column("block").to_numpy(), table.column("class").to_numpy()
        left, right = block == block.min(), block == table.column("other")[0].as_py()
        owner, hashes, counts, _ = _term_counts(pa.array(table.column("text").to_pylist(), pa.string()))
        total = np.bincount(owner, weights.of(hashes).astype(np.float64) * counts, len(block))
        shared = _shared_weight(owner, hashes, counts, weights, left, right)
        similar = shared >= min_similarity * np.maximum(total[left][:, None] + total[right] - shared, 1e-9)
        one, other = np.nonzero(similar & (classes[left][:, None] != classes[right]))
        ends = np.sort(np.stack([classes[left][one], classes[right][other]]), axis=0)
        low, high = np.unique(ends, axis=1)
        return pa.table({"low": low, "high": high})

    pairs = met.join(texts, "node").select(*group, "one", "other", "block", "class", "text")
    return staged(pairs.groupBy(*group, "one", "other").applyInArrow(compare, "low bigint, high bigint").distinct(), "similar")


def _roots(members: DataFrame, texts: DataFrame, weights: ShingleWeights, min_similarity: float, every_pair: bool) -> DataFrame:
    """The ``root`` of each ``node`` that is linked, directly or not, to another one.

    ``members`` says which nodes meet in which ``band`` and ``key``, and their ``company``.
    """
    if every_pair:
        other = members.select("band", "key", F.col("node").alias("right"))
        pairs = members.join(other, ["band", "key"]).where("node < right").select(F.col("node").alias("left"), "right").distinct()
        return connected(_links(pairs.withColumn("n", F.lit(0)), texts, weights, min_similarity))
    roots = connected(_links(staged(_leads(members), "pairs"), texts, weights, min_similarity))
    return merged(roots, _class_links(members, roots, texts, weights, min_similarity))


def text_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, every_pair: bool = False) -> DataFrame:
    """``doc_id, mark, class, class_id`` for each row of ``docs`` with an id and words.

    ``mark`` is the hash of the text. Rows are of one ``class`` if their texts have the same
    words, or are linked by texts that are similar enough; ``class_id`` is its smallest id.
    The classes are those of comparing all texts that share a band. ``every_pair`` does just
    that, one pair at a time; without it, texts already in one class are not compared again.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    weights = shingle_weights(docs)
    signed = staged(_signatures(docs, weights), "signatures").where("digest is not null and doc_id is not null")
    first = F.min(F.struct("doc_id", "mark")).alias("first")
    # The ids of the nodes are fixed by writing them.
    nodes = signed.groupBy("digest").agg(first, F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id())
    nodes = staged(nodes, "distinct-texts")
    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    groups = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = members.join(groups, ["band", "key"])
    company = members.groupBy("node").agg(F.sum("n").alias("company"))
    members = staged(members.drop("n").join(company, "node"), "members")
    wanted = nodes.join(company, "node", "left_semi").select("node", "first.*")
    texts = staged(docs.join(wanted, ["doc_id", "mark"]).dropDuplicates(["doc_id", "mark"]).select("node", "text"), "compared-texts")
    roots = _roots(members, texts, weights, min_similarity, every_pair)
    classes = nodes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("class"), F.col("first.doc_id").alias("least"))
    smallest = classes.groupBy("class").agg(F.min("least").alias("class_id"))
    classes = classes.join(smallest, "class").select("digest", "class", "class_id")
    return signed.select("doc_id", "mark", "digest").join(classes, "digest").drop("digest")


def near_duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, every_pair: bool = False) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of its class, for each row of ``docs``.

    Texts without words, and rows without an id, are in no class but their own. See
    ``text_classes`` for which texts are compared.
    """
    classes = text_classes(docs, min_similarity, every_pair).select("doc_id", "mark", "class_id").distinct()
    found = docs.select("doc_id", F.xxhash64("text").alias("mark")).join(classes, ["doc_id", "mark"], "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, data_dir, "documents"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class, that with the smallest id, and all without an id or words.

    Rows are told apart by id and text: where an id repeats with another text, only the
    text that is a copy goes, and of equal rows one stays.
    """
    rows = text_classes(docs).groupBy("class", "doc_id", "mark").agg(F.count("*").alias("n"))
    rows = staged(rows, "classes")
    first = rows.groupBy("class").agg(F.min(F.struct("doc_id", "mark")).alias("first")).select("class", "first.*")
    copies = rows.join(first, ["class", "doc_id", "mark"], "left_anti").select("doc_id", F.col("mark").alias("_mark"))
    marked = docs.withColumn("_mark", F.xxhash64("text"))
    kept = marked.join(copies, ["doc_id", "_mark"], "left_anti")
    repeated = rows.where("n > 1").select("doc_id", F.col("mark").alias("_mark"))
    if not repeated.isEmpty():
        again = kept.join(repeated, ["doc_id", "_mark"], "left_semi").dropDuplicates(["doc_id", "_mark"])
        kept = kept.join(repeated, ["doc_id", "_mark"], "left_anti").unionByName(again)
    return kept.select(*docs.columns)
