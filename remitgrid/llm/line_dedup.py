"""Removal of lines that many documents share.

The lines found in enough documents are indexed by minimal perfect hashes, one per shard
of the hashed lines: arrays of fingerprints, counts and keepers without gaps. Documents'
lines, sent to the shards as packed hashes, look themselves up there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import add_columns, brought_back, parts, read, set_aside, staged

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: str) -> str:
    """What makes lines equal: blanks at the ends and the case of A to Z do not count."""
    return line.strip(BLANKS).encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def key_hash(line: str, min_chars: int) -> bytes | None:
    """A 128-bit hash of the line's key, or None if the key is too short to be removed."""
    key = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line_key(key).encode("utf-8", "surrogatepass")) if len(key) >= min_chars else None


class LineIndex:
    """A minimal perfect hash over the lines of one shard, with their values.

    Lines that collide on one level of bits go on to the next; a line's slot is the
    number of bits set before its own. A foreign line's slot holds another fingerprint.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray, keepers: np.ndarray):
        self.levels, self.fingerprints, self.counts, self.keepers = levels, fingerprints, counts, keepers

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (high ^ (low * np.uint64(2 * level + 1))) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray, counts: np.ndarray, keepers: np.ndarray) -> LineIndex:
        levels, order, left = [], [], np.arange(len(high))
        while len(left):
            size = 2 * len(left) + 8
            places = cls._places(high[left], low[left], len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            settled = alone[places]
            order.append(left[settled][np.argsort(places[settled])])
            levels.append(alone)
            left = left[~settled]
        slots = np.concatenate(order) if order else left
        return cls(levels, low[slots], counts[slots], keepers[slots])

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each indexed line, -1 for others."""
        found, left, before = np.full(len(high), -1), np.arange(len(high)), 0
        for level, bits in enumerate(self.levels):
            places, rank = self._places(high[left], low[left], level, len(bits)), np.cumsum(bits)
            hit = bits[places]
            found[left[hit]] = before + rank[places[hit]] - 1
            left, before = left[~hit], before + int(rank[-1])
        known = found >= 0
        known[known] = self.fingerprints[found[known]] == low[known]
        return np.where(known, found, -1)

    def pack(self) -> dict[str, bytes]:
        return {
            "sizes": np.array([len(bits) for bits in self.levels], np.int64).tobytes(),
            "bits": np.packbits(np.concatenate(self.levels)).tobytes(),
            "fingerprints": self.fingerprints.tobytes(),
            "counts": self.counts.tobytes(),
            "keepers": self.keepers.tobytes(),
        }

    @classmethod
    def unpack(cls, packed: dict[str, bytes]) -> LineIndex:
        sizes = np.frombuffer(packed["sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(packed["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        values = [np.frombuffer(packed[name], kind) for name, kind in (("fingerprints", np.uint64), ("counts", np.int64), ("keepers", np.int64))]
        return cls(np.split(bits, np.cumsum(sizes)[:-1]), *values)


INDEX_SCHEMA = "shard int, sizes binary, bits binary, fingerprints binary, counts binary, keepers binary"


def _packed_lines(docs: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """The hashed lines of a few MB of text at a time, packed into one row per shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                hashes, owners = [], []
                for owner, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    own = {key_hash(line, min_chars) for line in text.split("\n")} - {None}
                    hashes += own
                    owners += [owner] * len(own)
                lines = np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)
                shard = (lines[:, 0] % np.uint64(shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                lines, docs_of, shard = lines[order], np.array(owners, np.int64)[order], shard[order]
                starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(shard) else shard
                ends = [*starts[1:], len(shard)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(shard[starts], pa.int32()),
                        "lines": pa.array([lines[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                        "owners": pa.array([docs_of[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    }
                )

    usable = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return usable.mapInArrow(run, "shard int, lines binary, owners binary")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, lines, owners in zip(*(batch.column(name).to_pylist() for name in ("shard", "lines", "owners"))):
            pairs, owner = np.frombuffer(lines, np.int64).reshape(-1, 2), np.frombuffer(owners, np.int64)
            columns = [np.full(len(owner), shard, np.int32), pairs[:, 0].copy(), pairs[:, 1].copy(), owner]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["shard", "high", "low", "doc_id"])


def _index(packed: DataFrame, min_documents: int) -> DataFrame:
    """One index per shard over the lines found in at least ``min_documents`` documents."""
    lines = packed.mapInArrow(_unpacked, "shard int, high bigint, low bigint, doc_id bigint")
    shared = (
        lines.groupBy("shard", "high", "low")
        .agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )

    def build(lines: pd.DataFrame) -> pd.DataFrame:
        high, low = (lines[name].to_numpy(np.int64).view(np.uint64) for name in ("high", "low"))
        index = LineIndex.build(high, low, lines["documents"].to_numpy(np.int64), lines["keeper"].to_numpy(np.int64))
        return pd.DataFrame([{"shard": lines["shard"].iloc[0], **index.pack()}])

    return shared.groupBy("shard").applyInPandas(build, INDEX_SCHEMA)


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that documents lose: those in the index whose keeper is another document."""
    for batch in batches:
        for row in batch.to_pylist():
            index, lines = LineIndex.unpack(row), np.frombuffer(row["lines"], np.uint64).reshape(-1, 2)
            owners, slots = np.frombuffer(row["owners"], np.int64), index.slots(lines[:, 0], lines[:, 1])
            lost = slots >= 0
            lost[lost] = index.keepers[slots[lost]] != owners[lost]
            hashes = [line.tobytes() for line in lines[lost]]
            yield pa.RecordBatch.from_arrays([pa.array(owners[lost]), pa.array(hashes, pa.binary())], ["doc_id", "line"])


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines found in many documents from all but the one with the largest id.

    Lines count as equal by ``line_key``; keys shorter than ``min_chars`` always stay.
    Replaces ``text`` (a missing one stays missing) and adds ``n_lines``, the lines before,
    and ``n_dropped``. Rows without an id keep their lines and count for none; rows that
    share an id count as one document. Every other column is kept as it is.
    """
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = staged(_packed_lines(docs, shards, min_chars), "hashed-lines")
    lost = packed.join(_index(packed, min_documents), "shard").mapInArrow(_probe, "doc_id bigint, line binary")
    losing, gone = (name + "_" * max(map(len, docs.columns)) for name in ("losing", "lost"))  # no column is called so
    lost = lost.groupBy(F.col("doc_id").alias(losing)).agg(F.collect_set("line").alias(gone))

    def make(texts: pa.Array, lost: pa.Array) -> list[pa.Array]:
        rows = []
        for text, gone in zip(texts.to_pylist(), lost.to_pylist()):
            lines, gone = (text or "").split("\n"), set(gone or ())
            kept = [line for line in lines if key_hash(line, min_chars) not in gone] if gone else lines
            rows.append((None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
        text, n_lines, n_dropped = zip(*rows)
        return [pa.array(text, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]

    joined = docs.join(lost, docs["doc_id"] == lost[losing], "left").drop(losing)
    changed = add_columns(joined, ["text", gone], "text string, n_lines bigint, n_dropped bigint", make)
    return changed.select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once lines shared by at least five documents are gone."""
    docs = drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without lines shared by many; ``n_chars`` follows the new text."""
    changed = drop_shared_lines(set_aside(docs))
    if "n_chars" in docs.columns:
        counted = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("row", F.col("row").withField("n_chars", counted))
    return brought_back(changed, docs.columns)
