"""Helpers for jobs that run one query over a folder of delivered tables.

A job takes a Spark session and a folder holding ``<table>.parquet`` files and
returns a DataFrame. Jobs that write append to a fresh run folder layered over
the delivered tables (see ``TableStore.fresh``), so the delivered files are never
changed and every run starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from remitgrid.sources.tables import TableStore


def store(spark: SparkSession, data_dir: str) -> TableStore:
    """A fresh store over ``data_dir``: reads the delivered tables, appends to a new run folder.

    Delivered feeds may be one large file each, so they are spread over the cores.
    """
    return TableStore.fresh(spark, data_dir, spread_feeds=True)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables of ``data_dir`` as they stand."""
    s = store(spark, data_dir)
    return [s.read(n) for n in names]


def title_sql(x: str) -> str:
    """DuckDB form of the title case used by the loads, for reference SQL."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({x}, '[\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+|[^\\p{{Lu}}\\p{{Ll}}\\p{{Lt}}]+'), "
        f"lambda w: upper(w[1]) || lower(w[2:])), '') END"
    )


# Country codes resolved exactly, the lowest id winning, in DuckDB.
COUNTRY_CODES_SQL = "(SELECT three_char_code AS code, min(id) AS country_id FROM country GROUP BY three_char_code)"
