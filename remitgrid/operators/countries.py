"""Country lookups: resolve sheet codes and ids, reject unknown countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def country_codes(country: DataFrame) -> DataFrame:
    """One row per three-letter code with the lowest id holding it.

    Codes are matched exactly (case, spaces and accents matter); a code held by
    two rows is a legacy duplicate and the lower id is the real country.
    """
    return country.groupBy(F.col("three_char_code").alias("code")).agg(
        F.min("id").alias("country_id"),
        F.min_by("name", "id").alias("country_name"),
    )


def resolve_country(rows: DataFrame, country: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Rows whose code names a country, with that country's id as ``country_id``.

    The country side is one row per code (a few hundred at most). Spark's planner
    broadcasts it by its measured size (file statistics, and run-time statistics
    under adaptive execution), so the feed side is not shuffled for this join;
    a country table above the broadcast threshold would get a shuffle join.
    """
    codes = country_codes(country).select("code", "country_id")
    return rows.join(codes, rows[code_col] == codes["code"], "inner").drop("code")


def unknown_country(rows: DataFrame, country: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Rows whose code names no country exactly; loads skip and report them."""
    codes = country.select(F.col("three_char_code").alias("code")).distinct()
    return rows.join(codes, rows[code_col] == codes["code"], "left_anti")


def country_by_code(codes: DataFrame, country: DataFrame, code_col: str = "country_code") -> DataFrame:
    """Each distinct code with its country id and name, null when it names none."""
    lookup = country_codes(country)
    distinct = codes.select(F.col(code_col).alias("country_code")).distinct()
    return distinct.join(lookup, distinct["country_code"] == lookup["code"], "left").select(
        "country_code", "country_id", F.col("country_name").alias("name")
    )


def country_by_id(ids: DataFrame, country: DataFrame, id_col: str = "country_id") -> DataFrame:
    """The country row of each distinct requested id; ids with no country give no row."""
    wanted = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    first = country.groupBy("id").agg(
        F.min_by(F.struct("name", "three_char_code"), F.struct("name", "three_char_code")).alias("c")
    )
    return wanted.join(first, "id", "inner").select("id", "c.name", "c.three_char_code")


def parse_country_id(country_id: int | str) -> int:
    """A country id given as text or number, as an integer; ``' 2'`` and ``'02'`` are 2."""
    if isinstance(country_id, bool):
        raise ValueError(f"not a country id: {country_id!r}")
    if isinstance(country_id, int):
        return country_id
    text = str(country_id).strip()
    try:
        return int(text, 10)
    except ValueError:
        raise ValueError(f"not a country id: {country_id!r}") from None


def filter_by_country(df: DataFrame, country_id: int | str, column: str = "country_id") -> DataFrame:
    """Rows of one country; the id may arrive as text. The filter reaches the scan."""
    return df.where(F.col(column) == F.lit(parse_country_id(country_id)).cast("long"))
