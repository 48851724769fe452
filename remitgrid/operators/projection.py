"""Projections, constants, previews and counts over stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick columns in the given order under new names (``{old: new}``)."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def project_expressions(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Select caller-written SQL expressions; each labels its own output column.

    An aggregate expression such as ``count(*) AS n`` turns the result into one row,
    as it would in SQL.
    """
    return df.selectExpr(*expressions)


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Set each named column to one value on every row (added or replaced)."""
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def head_rows(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in ascending ``order``; a negative ``n`` drops the last ``-n``.

    A non-negative ``n`` plans as a single top-n (``TakeOrderedAndProject``). A
    negative ``n`` keeps nearly every row, so instead of a huge limit (which
    would pass through one task) the last ``-n`` rows are found as a small top-n
    in reverse order and removed with ``exceptAll`` (one occurrence each), and
    the rest is sorted by a distributed range sort.
    """
    if n >= 0:
        return df.orderBy(*order).limit(n)
    reverse = [_reversed(c) for c in order]
    last = df.orderBy(*reverse).limit(-n)
    return df.exceptAll(last).orderBy(*order)


def _reversed(c: Column | str) -> Column:
    # Ascending puts nulls first, so its exact reverse is descending with nulls last.
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def preview_table(df: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """The total row count of a table beside ``n`` of its rows in some columns.

    The count is over all rows before any limit; the rows are any ``n`` rows. A
    negative ``n`` returns all but ``-n`` rows: the ``-n`` rows of a small limit
    are removed with ``exceptAll``, so no limit of nearly the whole table runs
    through one task. The count is one aggregate joined to the rows as a
    one-row broadcast side.
    """
    total_df = df.agg(F.count(F.lit(1)).alias("total_rows"))
    rows = df.select(*columns)
    sample = rows.limit(n) if n >= 0 else rows.exceptAll(rows.limit(-n))
    return _attach_total(total_df, sample)


def _attach_total(total_df: DataFrame, sample: DataFrame) -> DataFrame:
    # A one-row side joined on a constant key: a broadcast hash join, not a nested loop.
    one = F.broadcast(total_df.withColumn("_k", F.lit(0)))
    return sample.withColumn("_k", F.lit(0)).join(one, "_k").select(
        "total_rows", *[c for c in sample.columns]
    )


def count_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its name and row count, repeats and nulls included."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
