"""Set operators that decide which candidate rows are not yet stored.

All comparisons treat missing values as equal to each other, the way stored
rows were matched when they were written, so a null-named row is not added again
on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitgrid.operators.joins import null_safe_on


def new_rows_only(
    candidates: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    stored_keys: dict[str, Column] | None = None,
    candidate_keys: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct candidates matching no stored row on ``keys``; other columns ride along.

    ``candidate_keys`` / ``stored_keys`` may give an expression per key to compare
    on instead of the raw column (for example a canonical JSON form). The anti
    join shuffles both sides on the keys; stored rows are first reduced to their
    distinct keys so repeats cost nothing downstream.
    """
    candidate_keys = candidate_keys or {}
    stored_keys = stored_keys or {}
    cand = candidates.distinct()
    cand_k = cand.select(
        "*", *[candidate_keys.get(k, F.col(k)).alias(f"_ck_{k}") for k in keys]
    )
    old = stored.select(*[stored_keys.get(k, F.col(k)).alias(f"_sk_{k}") for k in keys]).distinct()
    cond = null_safe_on(cand_k, old, [(f"_ck_{k}", f"_sk_{k}") for k in keys])
    return cand_k.join(old, cond, "left_anti").select(*candidates.columns)


def except_distinct(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct candidate rows equal to no stored row on all candidate columns.

    ``subtract`` is SQL ``EXCEPT DISTINCT``: nulls equal nulls, repeats collapse.
    """
    return candidates.subtract(stored.select(*candidates.columns))


def reconcile_outer(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each distinct row of either side labelled ``left_only``, ``right_only`` or ``both``."""
    lk = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    rk = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct().withColumn(
        "_r", F.lit(True)
    )
    joined = lk.join(rk, null_safe_on(lk, rk, [(k, f"_r_{k}") for k in keys]), "full_outer")
    side = (
        F.when(F.col("_l") & F.col("_r"), "both")
        .when(F.col("_l"), "left_only")
        .otherwise("right_only")
    )
    return joined.select(
        *[F.when(F.col("_l"), F.col(k)).otherwise(F.col(f"_r_{k}")).alias(k) for k in keys],
        side.alias("side"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; nulls equal nulls, text compared exactly."""
    return df.distinct()


def first_per_key(df: DataFrame, keys: Sequence[Column | str], order_col: str) -> DataFrame:
    """The row with the smallest ``order_col`` per key, exact repeats counted once.

    Implemented as an aggregation (``min_by`` over a struct) rather than a window:
    partial aggregation on the map side keeps one row per key per task, so a key
    holding a large share of the rows never gathers in one task.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    others = [c for c in df.columns]
    picked = df.groupBy(*[k.alias(f"_key{i}") for i, k in enumerate(key_cols)]).agg(
        F.min_by(F.struct(*others), F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_row")
    )
    return picked.select("_row.*")
