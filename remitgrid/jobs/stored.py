"""Jobs over the stored master-data tables: scans, projections, counts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid import schemas
from remitgrid.functions.stamps import batch_timestamp, row_uuid
from remitgrid.jobs.common import store, tables, title_sql
from remitgrid.operators import countries, projection
from remitgrid.plans import enable, reports
from remitgrid.sources.tables import scan_table


def scan_bank_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and bank of every branch, as stored."""
    return scan_table(spark, data_dir, "bank_branch", ["name", "bank_id"])


SCAN_BANK_BRANCH_SQL = "SELECT name, bank_id FROM bank_branch"


def rename_bank_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank columns under the names a branch join expects."""
    (bank,) = tables(spark, data_dir, "bank")
    return projection.project_rename(bank, {"id": "bank_id", "name": "bank_name", "country_id": "country_id"})


RENAME_BANK_COLUMNS_SQL = "SELECT id AS bank_id, name AS bank_name, country_id FROM bank"

PAYER_EXPRESSIONS = ["id", "upper(name) AS name_upper", "country_id * 10 AS c10"]


def payer_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-written expressions over payers, each naming its column."""
    (payer,) = tables(spark, data_dir, "payer")
    return projection.project_expressions(payer, PAYER_EXPRESSIONS)


PAYER_EXPRESSIONS_SQL = "SELECT id, upper(name) AS name_upper, country_id * 10 AS c10 FROM payer"


def branch_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches with the company and payment type a load sets on every row."""
    (branch,) = tables(spark, data_dir, "bank_branch")
    out = projection.add_constants(branch, {"company_id": 7, "payment_type_code": "D"})
    return out.select("id", "bank_id", F.col("company_id").cast("long"), "payment_type_code")


BRANCH_CONSTANTS_SQL = "SELECT id, bank_id, CAST(7 AS BIGINT) AS company_id, 'D' AS payment_type_code FROM bank_branch"


def banks_of_country_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the banks of country 2, the id given as text as the command line does."""
    (bank,) = tables(spark, data_dir, "bank")
    return countries.filter_by_country(bank, "2").select("id")


BANKS_OF_COUNTRY_TWO_SQL = "SELECT id FROM bank WHERE country_id = 2"


def first_banks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` banks with the smallest ids."""
    (bank,) = tables(spark, data_dir, "bank")
    return projection.head_rows(bank.select("id", "name", "country_id"), n, ["id"])


FIRST_BANKS_SQL = "SELECT id, name, country_id FROM bank ORDER BY id LIMIT 10"


def preview_banks(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Total bank count beside a sample of bank ids and names."""
    (bank,) = tables(spark, data_dir, "bank")
    return projection.preview_table(bank, ["id", "name"], n)


def count_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every stored table."""
    s = store(spark, data_dir)
    return projection.count_rows(spark, {name: s.read(name) for name in schemas.STORED_TABLES})


COUNT_STORED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in schemas.STORED_TABLES
)


def bank_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random version-4 UUID beside every bank id."""
    (bank,) = tables(spark, data_dir, "bank")
    return bank.select(F.col("id").alias("bank_id"), row_uuid().alias("row_id"))


def payer_batch_stamp(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Every payer stamped with one batch timestamp."""
    (payer,) = tables(spark, data_dir, "payer")
    return payer.select(F.col("id").alias("payer_id"), batch_timestamp(now).alias("created_at"))


def payer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country row of every country id that payers use."""
    country, payer = tables(spark, data_dir, "country", "payer")
    return countries.country_by_id(payer, country)


PAYER_COUNTRIES_SQL = """
SELECT c.id, c.name, c.three_char_code FROM country c
WHERE c.id IN (SELECT country_id FROM payer)
"""


def banks_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored banks with no metadata document."""
    bank, meta = tables(spark, data_dir, "bank", "bank_metadata")
    return reports.banks_without_metadata(bank, meta)


BANKS_WITHOUT_METADATA_SQL = """
SELECT id, name, country_id FROM bank b
WHERE NOT EXISTS (SELECT 1 FROM bank_metadata m WHERE m.bank_id = b.id)
"""


def payers_without_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payers with no metadata, which therefore cannot be enabled."""
    payer, meta = tables(spark, data_dir, "payer", "payer_metadata")
    return reports.payers_without_metadata(payer, meta)


PAYERS_WITHOUT_METADATA_SQL = """
SELECT id, name, country_id FROM payer p
WHERE NOT EXISTS (SELECT 1 FROM payer_metadata m WHERE m.payer_id = p.id)
"""


def orphan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and enablement rows whose parent does not exist."""
    s = store(spark, data_dir)
    names = ["bank", "bank_branch", "payer", "bank_metadata", "branch_metadata", "payer_metadata", "mto_bank", "mto_payer"]
    return reports.orphan_metadata({n: s.read(n) for n in names})


ORPHAN_METADATA_SQL = """
SELECT 'bank_metadata' AS source, bank_id AS parent_id FROM bank_metadata WHERE bank_id NOT IN (SELECT id FROM bank)
UNION ALL SELECT 'branch_metadata', branch_id FROM branch_metadata WHERE branch_id NOT IN (SELECT id FROM bank_branch)
UNION ALL SELECT 'payer_metadata', payer_id FROM payer_metadata WHERE payer_id NOT IN (SELECT id FROM payer)
UNION ALL SELECT 'mto_bank', bank_id FROM mto_bank WHERE bank_id NOT IN (SELECT id FROM bank)
UNION ALL SELECT 'mto_payer', payer_id FROM mto_payer WHERE payer_id NOT IN (SELECT id FROM payer)
"""


def duplicate_enablements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities enabled more than once for the same company."""
    mto_bank, mto_payer = tables(spark, data_dir, "mto_bank", "mto_payer")
    return reports.duplicate_enablements(mto_bank, mto_payer)


DUPLICATE_ENABLEMENTS_SQL = """
SELECT kind, entity_id, company_id, count(*) AS copies, min(created_at) AS first_at, max(created_at) AS last_at
FROM (SELECT 'bank' AS kind, bank_id AS entity_id, company_id, created_at FROM mto_bank
      UNION ALL SELECT 'payer', payer_id, mto_id, created_at FROM mto_payer) t
GROUP BY kind, entity_id, company_id HAVING count(*) > 1
"""


def country_master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: banks, branches, payers, their documents and enablements."""
    s = store(spark, data_dir)
    names = ["country", "bank", "bank_branch", "bank_metadata", "payer", "payer_metadata", "mto_bank", "mto_payer"]
    return reports.country_master_summary({n: s.read(n) for n in names})


COUNTRY_MASTER_SUMMARY_SQL = """
SELECT c.id AS country_id,
  (SELECT count(*) FROM bank b WHERE b.country_id = c.id) AS banks,
  (SELECT count(*) FROM bank_branch r JOIN bank b ON r.bank_id = b.id WHERE b.country_id = c.id) AS branches,
  (SELECT count(*) FROM bank_metadata m JOIN bank b ON m.bank_id = b.id WHERE b.country_id = c.id) AS bank_docs,
  (SELECT count(*) FROM payer p WHERE p.country_id = c.id) AS payers,
  (SELECT count(*) FROM payer_metadata m JOIN payer p ON m.payer_id = p.id WHERE p.country_id = c.id) AS payer_docs,
  (SELECT count(DISTINCT b.id) FROM bank b JOIN mto_bank e ON e.bank_id = b.id WHERE b.country_id = c.id) AS enabled_banks,
  (SELECT count(DISTINCT p.id) FROM payer p JOIN mto_payer e ON e.payer_id = p.id WHERE p.country_id = c.id) AS enabled_payers
FROM country c
"""


def canonical_metadata_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank documents stored more than once for a bank and company, compared as parsed JSON."""
    (meta,) = tables(spark, data_dir, "bank_metadata")
    return reports.canonical_metadata_duplicates(meta)


def title_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored banks or payers of a country whose names coincide once title-cased."""
    bank, payer = tables(spark, data_dir, "bank", "payer")
    return reports.title_name_collisions(bank, payer)


TITLE_NAME_COLLISIONS_SQL = f"""
SELECT kind, country_id, title, list_sort(list(id)) AS ids, list_sort(list(DISTINCT name)) AS names
FROM (SELECT 'bank' AS kind, id, name, country_id, {title_sql('name')} AS title FROM bank
      UNION ALL SELECT 'payer', id, name, country_id, {title_sql('name')} FROM payer) t
WHERE title IS NOT NULL
GROUP BY kind, country_id, title HAVING count(*) > 1
"""


def near_duplicate_bank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored banks of a country whose names agree apart from case, spacing and punctuation."""
    (bank,) = tables(spark, data_dir, "bank")
    return reports.near_duplicate_bank_names(bank)


def branches_per_bank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of branches per bank, and the maximum."""
    (branch,) = tables(spark, data_dir, "bank_branch")
    return reports.branches_per_bank_quantiles(branch)


def append_branch_documents_to_bank_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch (branch documents under bank ids) to ``bank_metadata``; return the table."""
    s = store(spark, data_dir)
    batch = s.read("branch_metadata").withColumnRenamed("branch_id", "bank_id")
    s.append("bank_metadata", batch)
    return s.read("bank_metadata")


APPEND_BRANCH_DOCUMENTS_SQL = """
SELECT data, bank_id, company_id FROM bank_metadata
UNION ALL SELECT data, branch_id, company_id FROM branch_metadata
"""

# Country and company that the enablement jobs act on.
ENABLE_COUNTRY = "2"
ENABLE_COMPANY = 101


def enable_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable country 2's banks for company 101, appending to ``mto_bank``."""
    return enable.enable_banks(store(spark, data_dir), ENABLE_COUNTRY, ENABLE_COMPANY)


def enable_banks_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable country 2's banks for company 101, skipping those already enabled."""
    return enable.enable_banks(store(spark, data_dir), ENABLE_COUNTRY, ENABLE_COMPANY, once=True)


def enable_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable country 2's payers with metadata for company 101, once per metadata row."""
    return enable.enable_payers(store(spark, data_dir), ENABLE_COUNTRY, ENABLE_COMPANY)


def enable_payers_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enable country 2's payers with metadata for company 101, once each, skipping enabled ones."""
    return enable.enable_payers(store(spark, data_dir), ENABLE_COUNTRY, ENABLE_COMPANY, once=True)


def payers_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payers of country 2 once per metadata row, with the metadata's company."""
    payer, meta = tables(spark, data_dir, "payer", "payer_metadata")
    return enable.join_payers_with_metadata(payer, meta, ENABLE_COUNTRY)


PAYERS_WITH_METADATA_SQL = """
SELECT p.id AS payer_id, m.company_id FROM payer p JOIN payer_metadata m ON m.payer_id = p.id
WHERE p.country_id = 2
"""


def enablement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each country's banks and payers each client company has enabled."""
    bank, payer, meta, mto_bank, mto_payer = tables(
        spark, data_dir, "bank", "payer", "payer_metadata", "mto_bank", "mto_payer"
    )
    return reports.enablement_coverage(bank, payer, meta, mto_bank, mto_payer)


ENABLEMENT_COVERAGE_SQL = """
WITH payers AS (SELECT id AS payer_id, country_id FROM payer WHERE id IN (SELECT payer_id FROM payer_metadata)),
eb AS (SELECT b.country_id, e.company_id, count(DISTINCT b.id) AS enabled_banks
       FROM mto_bank e JOIN bank b ON b.id = e.bank_id GROUP BY b.country_id, e.company_id),
ep AS (SELECT p.country_id, e.mto_id AS company_id, count(DISTINCT p.payer_id) AS enabled_payers
       FROM mto_payer e JOIN payers p ON p.payer_id = e.payer_id GROUP BY p.country_id, e.mto_id),
pairs AS (SELECT coalesce(eb.country_id, ep.country_id) AS country_id, coalesce(eb.company_id, ep.company_id) AS company_id,
                 coalesce(eb.enabled_banks, 0) AS enabled_banks, coalesce(ep.enabled_payers, 0) AS enabled_payers
          FROM eb FULL OUTER JOIN ep ON eb.country_id = ep.country_id AND eb.company_id = ep.company_id)
SELECT country_id, company_id,
       (SELECT count(*) FROM bank b WHERE b.country_id = pairs.country_id) AS banks, enabled_banks,
       (SELECT count(*) FROM payers p WHERE p.country_id = pairs.country_id) AS payers_with_metadata, enabled_payers
FROM pairs
"""
