"""From raw documents to token ids: filter, remove repeats, decontaminate, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitgrid.llm import byte_bpe, decontamination, line_dedup, near_duplicates, toxicity
from remitgrid.llm.common import read, staged

STAGES = [
    ("drop toxic documents", toxicity.without_toxic),
    ("drop shared lines", line_dedup.without_shared_lines),
    ("keep one of near duplicates", near_duplicates.one_of_each),
    ("drop documents with benchmark items", decontamination.without_leaks),
    ("encode", byte_bpe.tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = staged(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
