"""Join helpers: null-safe keys and salted joins for hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition where missing keys match each other (``<=>``)."""
    return reduce(
        lambda acc, cond: acc & cond,
        [left[a].eqNullSafe(right[b]) for a, b in pairs],
    )


def equal_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition with SQL equality: a missing key matches nothing."""
    return reduce(lambda acc, cond: acc & cond, [left[a] == right[b] for a, b in pairs])


# Number of pieces a hot join key is split into by ``salted_join``.
SALT_BUCKETS = 16


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_from: Sequence[str] | None = None,
    buckets: int = SALT_BUCKETS,
    missing_match: bool = False,
) -> DataFrame:
    """Join many ``rows`` to a small-per-key ``lookup`` without one task per hot key.

    Each row gets a salt in ``[0, buckets)`` from a hash of ``salt_from`` (its own
    columns, so a retried task salts alike), and every lookup row is copied once
    per salt value; the join runs on the keys plus the salt. A key holding a third
    of all rows is thereby spread over ``buckets`` tasks, while the lookup side
    grows only by the factor ``buckets``. Valid for inner, left, semi and anti
    joins, where each row meets exactly one copy of its matches. With
    ``missing_match`` missing keys match each other.
    """
    salt_cols = list(salt_from or rows.columns)
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)).cast("int"))
    # Spark takes the copies for as small as the lookup, and would gather them all to
    # broadcast them; so they are joined by sorting.
    copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))).hint("merge")
    if not missing_match:
        return salted_rows.join(copies, [*on, "_salt"], how).drop("_salt")
    keyed = copies.withColumnsRenamed({name: f"_key_{name}" for name in [*on, "_salt"]})
    pairs = [(name, f"_key_{name}") for name in on]
    same = null_safe_on(salted_rows, keyed, pairs) & (salted_rows["_salt"] == keyed["_key__salt"])
    return salted_rows.join(keyed, same, how).drop("_salt", "_key__salt", *[key for _, key in pairs])
