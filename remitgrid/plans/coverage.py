"""Which banks to enable first: a greedy cover of each country's cities, in distributed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitgrid.functions.text import NOT_AVAILABLE
from remitgrid.operators.joins import salted_join
from remitgrid.plans.upkeep import document_field
from remitgrid.sources.tables import TableStore


def bank_cities(bank: DataFrame, bank_branch: DataFrame, branch_metadata: DataFrame) -> DataFrame:
    """``country_id, bank_id, city`` of the cities, in lower case, in each bank's branch documents."""
    cities = branch_metadata.select("branch_id", document_field("data", "City").alias("city")).where(F.col("city") != NOT_AVAILABLE)
    cities = cities.select("branch_id", F.lower("city").alias("city")).distinct()
    branches = bank_branch.select(F.col("id").alias("branch_id"), "bank_id")
    # A large bank has many branches; it has few cities by comparison.
    found = cities.join(branches, "branch_id").select("bank_id", "city").distinct()
    banks = bank.select(F.col("id").alias("bank_id"), "country_id")
    return salted_join(found, banks, ["bank_id"], salt_from=["city"]).select("country_id", "bank_id", "city")


def bank_rollout_plan(
    store: TableStore, bank: DataFrame, bank_branch: DataFrame, branch_metadata: DataFrame, mto_bank: DataFrame, company_id: int
) -> DataFrame:
    """The order in which to enable banks for a company so that each next one adds most cities.

    The bank with the most cities not yet reached comes next, of equal ones that with the
    lowest id. A bank that comes before all banks it shares such a city with will be chosen
    with just the cities it has now, whatever is chosen elsewhere. Each round therefore takes
    all such banks at once, and the order follows from what they add.
    """
    pairs = bank_cities(bank, bank_branch, branch_metadata)
    enabled = mto_bank.where(F.col("company_id") == company_id).select("bank_id").distinct()
    reached = pairs.join(enabled, "bank_id", "left_semi").select("country_id", "city").distinct()
    missing = store.stage(pairs.join(reached, ["country_id", "city"], "left_anti"))
    chosen = store.stage(missing.select("country_id", "bank_id", F.lit(0).cast("long").alias("new_cities")).limit(0))
    while not missing.isEmpty():
        gains = missing.groupBy("country_id", "bank_id").agg(F.count("*").alias("gain"))
        ranked = salted_join(missing, gains, ["country_id", "bank_id"], salt_from=["city"])
        first = ranked.groupBy("country_id", "city").agg(F.min(F.struct((-F.col("gain")).alias("loss"), "bank_id")).alias("first"))
        wins = first.groupBy("country_id", "first.bank_id", (-F.col("first.loss")).alias("new_cities")).agg(F.count("*").alias("wins"))
        now = store.stage(wins.where("wins = new_cities").drop("wins"))
        chosen = chosen.unionByName(now)
        covered = missing.join(now, ["country_id", "bank_id"], "left_semi").select("country_id", "city")
        missing = store.stage(missing.join(covered.distinct(), ["country_id", "city"], "left_anti"))
    order = Window.partitionBy("country_id").orderBy(F.desc("new_cities"), "bank_id")
    later = F.sum("new_cities").over(order.rowsBetween(1, Window.unboundedFollowing))
    return chosen.select(
        "country_id", F.row_number().over(order).alias("step"), "bank_id", "new_cities", F.coalesce(later, F.lit(0)).cast("long").alias("open_cities")
    )
