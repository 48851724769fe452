"""Data-quality and overview reports over the stored master data.

All reports are aggregations or anti/semi joins; none gathers a group's rows in
one place except where the report's output is itself a list (collision lists,
which hold the few rows sharing a name).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitgrid.functions.documents import canonical_json
from remitgrid.functions.text import title_case
from remitgrid.operators.countries import resolve_country


def banks_without_metadata(bank: DataFrame, bank_metadata: DataFrame) -> DataFrame:
    """Stored banks with no document for any company."""
    docs = bank_metadata.select(F.col("bank_id").alias("id")).distinct()
    return bank.join(docs, "id", "left_anti").select("id", "name", "country_id")


def payers_without_metadata(payer: DataFrame, payer_metadata: DataFrame) -> DataFrame:
    """Stored payers that cannot be enabled because they have no metadata."""
    docs = payer_metadata.select(F.col("payer_id").alias("id")).distinct()
    return payer.join(docs, "id", "left_anti").select("id", "name", "country_id")


def orphan_metadata(tables: dict[str, DataFrame]) -> DataFrame:
    """Metadata and enablement rows whose parent bank, branch or payer does not exist."""
    checks = [
        ("bank_metadata", "bank_id", "bank"),
        ("branch_metadata", "branch_id", "bank_branch"),
        ("payer_metadata", "payer_id", "payer"),
        ("mto_bank", "bank_id", "bank"),
        ("mto_payer", "payer_id", "payer"),
    ]
    parts = []
    for child, column, parent in checks:
        ids = tables[parent].select(F.col("id").alias(column)).distinct()
        orphans = tables[child].select(column).join(ids, column, "left_anti")
        parts.append(orphans.select(F.lit(child).alias("source"), F.col(column).alias("parent_id")))
    return reduce(DataFrame.unionByName, parts)


def duplicate_enablements(mto_bank: DataFrame, mto_payer: DataFrame) -> DataFrame:
    """Entities enabled more than once for one company, with first and last times."""
    banks = mto_bank.select(
        F.lit("bank").alias("kind"), F.col("bank_id").alias("entity_id"), "company_id", "created_at"
    )
    payers = mto_payer.select(
        F.lit("payer").alias("kind"), F.col("payer_id").alias("entity_id"), F.col("mto_id").alias("company_id"), "created_at"
    )
    return (
        banks.unionByName(payers)
        .groupBy("kind", "entity_id", "company_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .where(F.col("copies") > 1)
    )


def country_master_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per country: banks, branches, payers, their documents and enabled entities.

    Child tables are first counted per parent id (partial aggregation), and only
    those per-parent counts are joined to the parents.
    """
    bank = tables["bank"].select(F.col("id").alias("bank_id"), "country_id")
    payer = tables["payer"].select(F.col("id").alias("payer_id"), "country_id")
    per_bank = (
        bank.join(tables["bank_branch"].groupBy("bank_id").agg(F.count(F.lit(1)).alias("branches")), "bank_id", "left")
        .join(tables["bank_metadata"].groupBy("bank_id").agg(F.count(F.lit(1)).alias("docs")), "bank_id", "left")
        .join(tables["mto_bank"].select("bank_id").distinct().withColumn("enabled", F.lit(1)), "bank_id", "left")
    )
    per_payer = (
        payer.join(tables["payer_metadata"].groupBy("payer_id").agg(F.count(F.lit(1)).alias("docs")), "payer_id", "left")
        .join(tables["mto_payer"].select("payer_id").distinct().withColumn("enabled", F.lit(1)), "payer_id", "left")
    )
    bank_sums = per_bank.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("banks"),
        F.sum("branches").alias("branches"),
        F.sum("docs").alias("bank_docs"),
        F.count_distinct(F.when(F.col("enabled") == 1, F.col("bank_id"))).alias("enabled_banks"),
    )
    payer_sums = per_payer.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("payers"),
        F.sum("docs").alias("payer_docs"),
        F.count_distinct(F.when(F.col("enabled") == 1, F.col("payer_id"))).alias("enabled_payers"),
    )
    countries = tables["country"].select(F.col("id").alias("country_id"))
    out = countries.join(bank_sums, "country_id", "left").join(payer_sums, "country_id", "left")
    cols = ["banks", "branches", "bank_docs", "payers", "payer_docs", "enabled_banks", "enabled_payers"]
    return out.select("country_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def canonical_metadata_duplicates(bank_metadata: DataFrame) -> DataFrame:
    """Bank documents repeated for a bank and company, equal as parsed JSON."""
    return (
        bank_metadata.withColumn("canonical", canonical_json("data"))
        .groupBy("bank_id", "company_id", "canonical")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("data").alias("spellings"))
        .where(F.col("rows") > 1)
    )


def title_name_collisions(bank: DataFrame, payer: DataFrame) -> DataFrame:
    """Names of one country and kind that become equal once title-cased."""
    rows = bank.select(F.lit("bank").alias("kind"), "id", "name", "country_id").unionByName(
        payer.select(F.lit("payer").alias("kind"), "id", "name", "country_id")
    )
    return (
        rows.withColumn("title", title_case("name"))
        .where(F.col("title").isNotNull())
        .groupBy("kind", "country_id", "title")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.array_sort(F.collect_list("id")).alias("ids"),
            F.array_sort(F.collect_set("name")).alias("names"),
        )
        .where(F.col("n") > 1)
        .select("kind", "country_id", "title", "ids", "names")
    )


def near_duplicate_bank_names(bank: DataFrame) -> DataFrame:
    """Banks of a country whose names agree once case, spacing and punctuation are ignored.

    Names are reduced to a match key (letters and digits only, lower-cased); a key
    held by more than one distinct title-cased name is a near duplicate. One row per
    bank in such a group, so no group is ever collected into a list.
    """
    keyed = bank.where(F.col("name").isNotNull()).withColumns(
        {
            "match_key": F.lower(F.regexp_replace("name", r"[^\p{L}\p{N}]+", "")),
            "title": title_case("name"),
        }
    )
    groups = keyed.groupBy("country_id", "match_key").agg(
        F.count_distinct("title").alias("variants"), F.count(F.lit(1)).alias("banks")
    ).where(F.col("variants") > 1)
    return keyed.join(groups, ["country_id", "match_key"]).select(
        "country_id", "match_key", F.col("id").alias("bank_id"), "name", "variants", "banks"
    )


def branches_per_bank_quantiles(bank_branch: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of branches per bank, and the exact maximum.

    ``percentile_approx`` keeps a bounded sketch per task; with the default accuracy
    the rank error is at most 1/10000 of the number of banks.
    """
    counts = bank_branch.groupBy("bank_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return counts.agg(q.alias("q"), F.max("n").alias("max_branches")).select(
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
        F.col("max_branches").cast("long").alias("max_branches"),
    )


def top_banks_by_branches(branch_sheet: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` title-cased bank names named on the most branch rows, ranked 1..k.

    Rows are first counted per bank name as written (a partial aggregation, so
    the largest bank adds one row per task); only those distinct names are
    title-cased and summed per title, and only the ``k`` winners are ranked.
    """
    per_name = (
        branch_sheet.where(F.col("bank_name").isNotNull())
        .groupBy("bank_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_name.groupBy(title_case("bank_name").alias("bank_title")).agg(
        F.sum("n").cast("long").alias("rows")
    )
    top = counts.orderBy(F.col("rows").desc(), F.col("bank_title").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("bank_title").asc()))
    return top.select(rank.cast("int").alias("rank"), "bank_title", "rows")


def scan_country_sheets(branch_sheet: DataFrame) -> DataFrame:
    """Per sheet country code: rows, the columns its sheet has, and whether lists differ."""
    per_code = branch_sheet.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.array_sort(F.array_distinct("sheet_columns"))).alias("lists"),
    )
    columns = (
        branch_sheet.select("country_code", F.explode("sheet_columns").alias("c"))
        .distinct()
        .groupBy("country_code")
        .agg(F.array_sort(F.collect_list("c")).alias("columns"))
    )
    return per_code.join(columns, "country_code", "left").select(
        "country_code",
        "rows",
        F.coalesce(F.col("columns"), F.array().cast("array<string>")).alias("columns"),
        (F.col("lists") > 1).alias("mixed"),
    )


def enablement_coverage(
    bank: DataFrame, payer: DataFrame, payer_metadata: DataFrame, mto_bank: DataFrame, mto_payer: DataFrame
) -> DataFrame:
    """Per country and client company: banks and payers enabled out of those that could be.

    Only (country, company) pairs with at least one enablement appear; they come
    from the enablement rows themselves, never from pairing every country with
    every company. Payers count only when they have metadata, as enabling needs it.
    """
    banks = bank.select(F.col("id").alias("bank_id"), "country_id")
    payers = payer.select(F.col("id").alias("payer_id"), "country_id").join(
        payer_metadata.select("payer_id").distinct(), "payer_id", "left_semi"
    )
    enabled_banks = (
        mto_bank.select("bank_id", "company_id").distinct()
        .join(banks, "bank_id")
        .groupBy("country_id", "company_id")
        .agg(F.count(F.lit(1)).alias("enabled_banks"))
    )
    enabled_payers = (
        mto_payer.select("payer_id", F.col("mto_id").alias("company_id")).distinct()
        .join(payers, "payer_id")
        .groupBy("country_id", "company_id")
        .agg(F.count(F.lit(1)).alias("enabled_payers"))
    )
    bank_totals = banks.groupBy("country_id").agg(F.count(F.lit(1)).alias("banks"))
    payer_totals = payers.groupBy("country_id").agg(F.count(F.lit(1)).alias("payers_with_metadata"))
    pairs = enabled_banks.join(enabled_payers, ["country_id", "company_id"], "full_outer")
    out = pairs.join(bank_totals, "country_id", "left").join(payer_totals, "country_id", "left")
    cols = ["banks", "enabled_banks", "payers_with_metadata", "enabled_payers"]
    return out.select(
        "country_id", "company_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def unknown_bank_names(branch_sheet: DataFrame, country: DataFrame, bank: DataFrame) -> DataFrame:
    """Per country and title-cased bank name, branch rows naming a bank that is not stored.

    Rows are counted per country and bank name as written before any title
    casing; the distinct names are title-cased and matched against the banks of
    their country, and the counts of unmatched names are summed per title. Rows
    without a bank name always form a row of their own, as they name no bank.
    """
    per_name = (
        resolve_country(branch_sheet, country)
        .groupBy("country_id", "bank_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bank_title", title_case("bank_name"))
    )
    # Spark would move an anti join below the counts, and title-case every row for it.
    banks = bank.select(F.col("name").alias("bank_title"), "country_id").distinct().withColumn("known", F.lit(True))
    unknown = per_name.join(banks, ["country_id", "bank_title"], "left").where("known is null")
    return unknown.groupBy("country_id", "bank_title").agg(F.sum("n").cast("long").alias("rows"))


# The most single-character edits between an unknown bank name and a suggested bank.
MAX_EDITS = 2


def _with_shortened(names: DataFrame, edits: int) -> DataFrame:
    """Each ``name`` once per hashed text that deleting up to ``edits`` characters leaves.

    A name gives some hundred rows, so even few names are spread over many tasks first.
    """
    names = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name")

    def shorter(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    levels = [F.array("name")]
    for _ in range(edits):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], shorter))))
    texts = names.select("*", F.explode(F.array_distinct(F.concat(*levels))).alias("short"))
    return texts.withColumn("short", F.xxhash64("short"))


def suggest_unknown_banks(branch_sheet: DataFrame, country: DataFrame, bank: DataFrame) -> DataFrame:
    """Stored banks of the country within two edits of each unknown bank name, whatever the case.

    Two names that close leave the same text once up to two characters are deleted from
    each, so they meet in a join on those texts and no name is compared with all others.
    Missing names suggest nothing.
    """
    unknown = unknown_bank_names(branch_sheet, country, bank).where("bank_title is not null")
    unknown = unknown.withColumn("name", F.lower("bank_title"))
    stored = bank.where("name is not null").select("country_id", F.col("id").alias("bank_id"), F.lower(title_case("name")).alias("stored"))
    left = _with_shortened(unknown.select("country_id", "name").distinct(), MAX_EDITS)
    right = _with_shortened(stored.select("country_id", F.col("stored").alias("name")).distinct(), MAX_EDITS)
    # Spark takes the shortened texts for as small as the names; they are too many to broadcast.
    met = left.join(right.withColumnRenamed("name", "stored").hint("merge"), ["country_id", "short"]).select("country_id", "name", "stored").distinct()
    near = met.withColumn("distance", F.levenshtein("name", "stored", MAX_EDITS)).where("distance >= 0")
    found = near.join(unknown, ["country_id", "name"]).join(stored, ["country_id", "stored"])
    return found.select("country_id", "bank_title", "bank_id", "distance", "rows")
