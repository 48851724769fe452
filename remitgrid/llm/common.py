"""Reading tables, staging intermediate results and adding columns from Python."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from remitgrid.sources.tables import store_root

# Text handed to a Python function at a time: a few MB, however long the texts are.
BYTES_PER_CALL = 4 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the folder all executors share and read them back.

    Later steps then see the same rows whichever executors are lost, and do not
    repeat the work that made them.
    """
    path = f"{store_root(rows.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, and all other columns in one, ``row``, where no new name can clash."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(0).alias("_")).alias("row"))


def brought_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of documents that were ``set_aside``."""
    return docs.select(*[c if c in ("doc_id", "text") else F.col("row").getField(c).alias(c) for c in columns])


def parts(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices that each hold a few MB of the column ``text``, or one long one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BYTES_PER_CALL)))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    rows: DataFrame,
    inputs: list[str],
    outputs: str,
    make: Callable[..., list],
    setup: Callable[[], object] | None = None,
) -> DataFrame:
    """Append columns that ``make`` computes from the Arrow arrays of ``inputs``.

    ``outputs`` names the new columns with their types; an input column of the same
    name is replaced. ``make`` gets the result of ``setup`` (called once per task)
    when there is one, then one Arrow array per input, a few MB of the first at a time.
    """
    added = StructType.fromDDL(outputs)
    kept = [f for f in rows.schema.fields if f.name not in added.names]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = [setup()] if setup else []
        for batch in batches:
            for part in parts(batch, inputs[0]):
                new = make(*first, *[part.column(c) for c in inputs])
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in names], *new], [*names, *added.names])

    return rows.mapInArrow(run, StructType([*kept, *added.fields]))


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, size: int, longest: int) -> tuple[list[str], list[bool]]:
    """Texts with their labels (1 is true): up to ``size`` of each label, 0 and 1.

    A fixed sample of the texts of up to ``longest`` characters: those whose hashed ids are
    smallest.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    order = F.xxhash64("doc_id")
    # Twice the sample, as some documents may be missing or too long.
    ids = [usable.where(F.col("label") == k).orderBy(order, "doc_id").limit(2 * size) for k in (0, 1)]
    texts = docs.where(F.length("text") <= longest).select("doc_id", "text")
    found = texts.join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id")
    rows = [r for k in (0, 1) for r in found.where(F.col("label") == k).orderBy(order, "doc_id", "text").limit(size).collect()]
    return [r["text"] for r in rows], [r["label"] == 1 for r in rows]
