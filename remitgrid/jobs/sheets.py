"""Jobs over the bank and branch sheets: cleaning, matching and the bank/branch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.functions.documents import bank_document
from remitgrid.operators.joins import null_safe_on, salted_join
from remitgrid.functions.text import code_to_text, fill_not_available, scrub_utf8, title_case
from remitgrid.jobs.common import COUNTRY_CODES_SQL, store, tables, title_sql
from remitgrid.operators import countries, reconcile
from remitgrid.operators.ids import assign_ids, next_id_base
from remitgrid.plans import banks, branches, reports

CC = COUNTRY_CODES_SQL


def bank_code_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank sheet row's code as documents store it (``nan`` when missing)."""
    (sheet,) = tables(spark, data_dir, "bank_sheet")
    return sheet.select("row_no", code_to_text("bank_code").alias("code_text"))


BANK_CODE_TEXT_SQL = "SELECT row_no, coalesce(bank_code, 'nan') AS code_text FROM bank_sheet"


def clean_bank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank sheet name with characters that have no UTF-8 encoding removed."""
    (sheet,) = tables(spark, data_dir, "bank_sheet")
    return sheet.select("row_no", scrub_utf8("name").alias("clean_name"))


CLEAN_BANK_NAMES_SQL = "SELECT row_no, name AS clean_name FROM bank_sheet"


def title_bank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bank sheet name beside its title-cased form."""
    (sheet,) = tables(spark, data_dir, "bank_sheet")
    return sheet.select("row_no", "name", title_case("name").alias("title"))


TITLE_BANK_NAMES_SQL = f"SELECT row_no, name, {title_sql('name')} AS title FROM bank_sheet"


def filled_branch_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch sheet values with missing ones replaced by ``Not Available``."""
    (sheet,) = tables(spark, data_dir, "branch_sheet")
    cols = ["name", "branch_code", "address", "city", "routing_no"]
    return sheet.select("row_no", *[fill_not_available(c).alias(c) for c in cols])


FILLED_BRANCH_VALUES_SQL = """
SELECT row_no, coalesce(name, 'Not Available') AS name, coalesce(branch_code, 'Not Available') AS branch_code,
       coalesce(address, 'Not Available') AS address, coalesce(city, 'Not Available') AS city,
       coalesce(routing_no, 'Not Available') AS routing_no
FROM branch_sheet
"""


def distinct_bank_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank sheet without whole-row repeats."""
    (sheet,) = tables(spark, data_dir, "bank_sheet")
    return reconcile.distinct_rows(sheet)


DISTINCT_BANK_SHEET_SQL = "SELECT DISTINCT row_no, country_code, name, bank_code, company_id FROM bank_sheet"


def first_branch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sheet row per country, title-cased bank name and title-cased branch name."""
    (sheet,) = tables(spark, data_dir, "branch_sheet")
    rows = sheet.select("row_no", "country_code", "bank_name", "name")
    return reconcile.first_per_key(
        rows, ["country_code", title_case("bank_name"), title_case("name")], "row_no"
    )


FIRST_BRANCH_ROWS_SQL = f"""
SELECT DISTINCT row_no, country_code, bank_name, name FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code, {title_sql('bank_name')}, {title_sql('name')}
                               ORDER BY row_no) AS rn
  FROM branch_sheet) t
WHERE rn = 1
"""


def country_sheet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch-sheet country code: rows, the columns its sheet has, and whether they vary."""
    (sheet,) = tables(spark, data_dir, "branch_sheet")
    return reports.scan_country_sheets(sheet)


COUNTRY_SHEET_SUMMARY_SQL = """
SELECT s.country_code, s.rows, c.columns, s.lists > 1 AS mixed
FROM (SELECT country_code, count(*) AS rows, count(DISTINCT list_sort(list_distinct(sheet_columns))) AS lists
      FROM branch_sheet GROUP BY country_code) s
JOIN (SELECT country_code, list_sort(list(DISTINCT c)) AS columns
      FROM (SELECT country_code, unnest(sheet_columns) AS c FROM branch_sheet) GROUP BY country_code) c
  ON s.country_code = c.country_code
"""


def sheet_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country code of the sheets with the country it resolves to, if any."""
    country, bank_sheet, branch_sheet = tables(spark, data_dir, "country", "bank_sheet", "branch_sheet")
    codes = bank_sheet.select("country_code").unionByName(branch_sheet.select("country_code"))
    return countries.country_by_code(codes, country)


SHEET_COUNTRY_CODES_SQL = f"""
SELECT s.country_code, cc.country_id, c.name
FROM (SELECT country_code FROM bank_sheet UNION SELECT country_code FROM branch_sheet) s
LEFT JOIN {CC} cc ON s.country_code = cc.code
LEFT JOIN country c ON c.id = cc.country_id
"""


def unknown_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet rows whose country code names no country."""
    country, bank_sheet, branch_sheet = tables(spark, data_dir, "country", "bank_sheet", "branch_sheet")
    parts = [
        countries.unknown_country(sheet, country).select(F.lit(name).alias("source"), "row_no", "country_code")
        for name, sheet in (("bank_sheet", bank_sheet), ("branch_sheet", branch_sheet))
    ]
    return parts[0].unionByName(parts[1])


UNKNOWN_COUNTRY_ROWS_SQL = """
SELECT 'bank_sheet' AS source, row_no, country_code FROM bank_sheet
WHERE country_code NOT IN (SELECT three_char_code FROM country)
UNION ALL
SELECT 'branch_sheet', row_no, country_code FROM branch_sheet
WHERE country_code NOT IN (SELECT three_char_code FROM country)
"""


def _resolved_banks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    country, sheet, bank = tables(spark, data_dir, "country", "bank_sheet", "bank")
    return banks.resolved_bank_sheet(sheet, country), bank, country


def bank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank metadata document of every resolved bank sheet row."""
    resolved, _, _ = _resolved_banks(spark, data_dir)
    return resolved.select(
        "row_no", bank_document(F.col("title"), F.col("bank_code"), F.col("country_code")).alias("data")
    )


BANK_DOCUMENTS_SQL = f"""
SELECT s.row_no, json_object('BankName', coalesce({title_sql('s.name')}, 'nan'), 'BankCode', coalesce(s.bank_code, 'nan'),
  'PayeeCode', 'TRG', 'SubPayeeAgencyName', 'Agency Name', 'pocID', '',
  'DestinationCountryISOCode', s.country_code)::VARCHAR AS data
FROM bank_sheet s JOIN {CC} cc ON s.country_code = cc.code
"""


def branch_document_sql(prefix: str = "") -> str:
    p = prefix
    parts = [f"""'{{"BranchName":' || to_json(coalesce({title_sql(p + 'name')}, 'Not Available'))"""]
    for column, key in (
        ("branch_code", "BranchCode"),
        ("address", "Address"),
        ("city", "City"),
        ("state", "State"),
        ("district", "District"),
        ("routing_no", "RoutingNumber"),
    ):
        parts.append(
            f"""CASE WHEN list_contains({p}sheet_columns, '{column}') THEN ',"{key}":' || to_json(coalesce({p}{column}, 'Not Available')) ELSE '' END"""
        )
    return " || ".join(parts) + " || '}'"


def branch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The branch metadata document of every branch sheet row."""
    (sheet,) = tables(spark, data_dir, "branch_sheet")
    values = {c: F.col(c) for c, _ in branches.BRANCH_FIELDS}
    return sheet.select(
        "row_no",
        branches.branch_document(title_case("name"), F.col("sheet_columns"), values).alias("data"),
    )


BRANCH_DOCUMENTS_SQL = f"SELECT row_no, {branch_document_sql()} AS data FROM branch_sheet"


def top_banks_by_branches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The banks named on the most branch sheet rows, ranked."""
    (sheet,) = tables(spark, data_dir, "branch_sheet")
    return reports.top_banks_by_branches(sheet, k)


TOP_BANKS_BY_BRANCHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, bank_title) AS INTEGER) AS rank, bank_title, rows FROM (
  SELECT {title_sql('bank_name')} AS bank_title, count(*) AS rows FROM branch_sheet
  WHERE bank_name IS NOT NULL GROUP BY 1 ORDER BY rows DESC, bank_title LIMIT 20) t
"""


# Columns of resolved branch rows that the matching jobs use (documents are not needed).
_MATCH_COLUMNS = ["row_no", "country_code", "country_id", "bank_title", "name_title"]


def _resolved_branches(spark: SparkSession, data_dir: str):
    """Resolved branch rows staged once with their titles, for jobs that reuse them."""
    s = store(spark, data_dir)
    resolved = branches.resolved_branch_sheet(s.read("branch_sheet"), s.read("country"))
    return s.stage(resolved.select(*_MATCH_COLUMNS)), s.read("bank"), s.read("bank_branch")


def unknown_bank_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank names the branch sheets use that no stored bank of the country has, with counts."""
    country, sheet, bank = tables(spark, data_dir, "country", "branch_sheet", "bank")
    return reports.unknown_bank_names(sheet, country, bank)


RESOLVED_BRANCHES_SQL = f"""
(SELECT s.*, cc.country_id, {title_sql('s.bank_name')} AS bank_title, {title_sql('s.name')} AS name_title
 FROM branch_sheet s JOIN {CC} cc ON s.country_code = cc.code)
"""

UNKNOWN_BANK_NAMES_SQL = f"""
SELECT r.country_id, r.bank_title, count(*) AS rows FROM {RESOLVED_BRANCHES_SQL} r
WHERE NOT EXISTS (SELECT 1 FROM bank b WHERE b.name = r.bank_title AND b.country_id = r.country_id)
GROUP BY r.country_id, r.bank_title
"""


def suggest_unknown_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored banks that unknown bank names of the branch sheets probably mean."""
    country, sheet, bank = tables(spark, data_dir, "country", "branch_sheet", "bank")
    return reports.suggest_unknown_banks(sheet, country, bank)


def sheet_bank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved bank sheet row with the stored banks of its title-cased name and country."""
    resolved, bank, _ = _resolved_banks(spark, data_dir)
    return banks.join_bank_ids(resolved, bank)


_RESOLVED_BANKS_SQL = f"""
(SELECT s.*, cc.country_id, {title_sql('s.name')} AS title FROM bank_sheet s JOIN {CC} cc ON s.country_code = cc.code)
"""

SHEET_BANK_IDS_SQL = f"""
SELECT r.row_no, b.id AS bank_id, b.name, r.country_id
FROM {_RESOLVED_BANKS_SQL} r JOIN bank b ON b.name = r.title AND b.country_id = r.country_id
"""


def branch_rows_to_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved branch sheet row with its bank, or unmatched."""
    resolved, bank, _ = _resolved_branches(spark, data_dir)
    return branches.join_branch_to_bank(resolved, bank)


BRANCH_ROWS_TO_BANKS_SQL = f"""
SELECT r.row_no, b.id AS bank_id, b.id IS NOT NULL AS matched
FROM {RESOLVED_BRANCHES_SQL} r LEFT JOIN bank b ON b.name IS NOT DISTINCT FROM r.bank_title AND b.country_id = r.country_id
"""


def sheet_branch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved branch sheet row with the stored branches of its name under its bank."""
    resolved, bank, branch = _resolved_branches(spark, data_dir)
    return branches.join_branch_ids(resolved, bank, branch)


SHEET_BRANCH_IDS_SQL = f"""
SELECT r.row_no, b.id AS bank_id, br.id AS branch_id
FROM {RESOLVED_BRANCHES_SQL} r
JOIN bank b ON b.name IS NOT DISTINCT FROM r.bank_title AND b.country_id = r.country_id
JOIN bank_branch br ON br.bank_id = b.id AND br.name = r.name_title
"""


def reconcile_sheet_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sheet banks and stored banks labelled left_only, right_only or both."""
    resolved, bank, _ = _resolved_banks(spark, data_dir)
    return reconcile.reconcile_outer(banks.bank_candidates(resolved), bank, ["name", "country_id"])


RECONCILE_SHEET_BANKS_SQL = f"""
SELECT coalesce(l.name, r.name) AS name, coalesce(l.country_id, r.country_id) AS country_id,
       CASE WHEN l.k AND r.k THEN 'both' WHEN l.k THEN 'left_only' ELSE 'right_only' END AS side
FROM (SELECT DISTINCT title AS name, country_id, true AS k FROM {_RESOLVED_BANKS_SQL}) l
FULL OUTER JOIN (SELECT DISTINCT name, country_id, true AS k FROM bank) r
  ON l.name IS NOT DISTINCT FROM r.name AND l.country_id IS NOT DISTINCT FROM r.country_id
"""


def new_branch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch candidates of the sheets that equal no stored branch."""
    resolved, bank, branch = _resolved_branches(spark, data_dir)
    return branches.new_branches(resolved, bank, branch)


_BRANCH_CANDIDATES_SQL = f"""
(SELECT DISTINCT coalesce(r.name_title, 'Not Available') AS name, b.id AS bank_id, 'D' AS payment_type_code
 FROM {RESOLVED_BRANCHES_SQL} r JOIN bank b ON b.name IS NOT DISTINCT FROM r.bank_title AND b.country_id = r.country_id)
"""

NEW_BRANCH_CANDIDATES_SQL = f"""
SELECT name, bank_id, payment_type_code FROM {_BRANCH_CANDIDATES_SQL} c
EXCEPT SELECT name, bank_id, payment_type_code FROM bank_branch
"""


def new_bank_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New banks of the sheets with ids above the stored ones (nothing appended)."""
    s = store(spark, data_dir)
    country, sheet, bank = s.read("country"), s.read("bank_sheet"), s.read("bank")
    fresh = banks.new_banks(banks.resolved_bank_sheet(sheet, country), bank)
    return assign_ids(s, fresh, ["country_id", "name"], next_id_base(bank))


def load_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen banks and then their documents; return the banks added."""
    return banks.load_banks(store(spark, data_dir))


def new_bank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank documents of the sheets not yet stored, appended to ``bank_metadata``."""
    s = store(spark, data_dir)
    resolved = banks.resolved_bank_sheet(s.read("bank_sheet"), s.read("country"))
    docs = banks.load_bank_metadata(resolved, s.read("bank"), s.read("bank_metadata"))
    return s.append("bank_metadata", docs)


NEW_BANK_DOCUMENTS_SQL = f"""
SELECT DISTINCT json_object('BankName', coalesce(r.title, 'nan'), 'BankCode', coalesce(r.bank_code, 'nan'),
  'PayeeCode', 'TRG', 'SubPayeeAgencyName', 'Agency Name', 'pocID', '',
  'DestinationCountryISOCode', r.country_code)::VARCHAR AS data, b.id AS bank_id, r.company_id
FROM {_RESOLVED_BANKS_SQL} r JOIN bank b ON b.name IS NOT DISTINCT FROM r.title AND b.country_id = r.country_id
EXCEPT
SELECT json_object('BankName', coalesce(r.title, 'nan'), 'BankCode', coalesce(r.bank_code, 'nan'),
  'PayeeCode', 'TRG', 'SubPayeeAgencyName', 'Agency Name', 'pocID', '',
  'DestinationCountryISOCode', r.country_code)::VARCHAR, m.bank_id, m.company_id
FROM {_RESOLVED_BANKS_SQL} r JOIN bank b ON b.name IS NOT DISTINCT FROM r.title AND b.country_id = r.country_id
JOIN bank_metadata m ON m.bank_id = b.id AND m.company_id = r.company_id
 AND CASE WHEN json_valid(m.data) THEN json(m.data)::VARCHAR ELSE m.data END =
     json_object('BankName', coalesce(r.title, 'nan'), 'BankCode', coalesce(r.bank_code, 'nan'),
       'PayeeCode', 'TRG', 'SubPayeeAgencyName', 'Agency Name', 'pocID', '',
       'DestinationCountryISOCode', r.country_code)::VARCHAR
"""


def load_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen branches of known banks and then their documents; return the branches added."""
    return branches.load_branches(store(spark, data_dir))


def new_branch_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch documents of the sheets not yet stored, appended to ``branch_metadata``."""
    s = store(spark, data_dir)
    resolved = s.stage(branches.resolved_branch_sheet(s.read("branch_sheet"), s.read("country")))
    docs = branches.load_branch_metadata(resolved, s.read("bank"), s.read("bank_branch"), s.read("branch_metadata"))
    return s.append("branch_metadata", docs)


NEW_BRANCH_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT DISTINCT {branch_document_sql('r.')} AS data, br.id AS branch_id, CAST(7 AS BIGINT) AS company_id
  FROM {RESOLVED_BRANCHES_SQL} r
  JOIN bank b ON b.name IS NOT DISTINCT FROM r.bank_title AND b.country_id = r.country_id
  JOIN bank_branch br ON br.bank_id = b.id AND br.name = r.name_title)
SELECT data, branch_id, company_id FROM d
WHERE NOT EXISTS (SELECT 1 FROM branch_metadata m WHERE m.branch_id = d.branch_id AND m.company_id = d.company_id
  AND CASE WHEN json_valid(m.data) THEN json(m.data)::VARCHAR ELSE m.data END = d.data)
"""


def load_banks_and_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load banks, then branches against stored and new banks; report new branches."""
    s = store(spark, data_dir)
    banks.load_banks(s)
    added = branches.load_branches(s)
    bank = s.read("bank").select(F.col("id").alias("bank_id"), F.col("name").alias("bank_name"), "country_id")
    return salted_join(added, bank, ["bank_id"], salt_from=["name"]).select("name", "bank_name", "country_id", "payment_type_code")


def bank_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the rows a bank load would read, match and add."""
    country, sheet, bank, meta = tables(spark, data_dir, "country", "bank_sheet", "bank", "bank_metadata")
    return banks.load_audit(sheet, country, bank, meta)


_BANK_DOC_SQL = """json_object('BankName', coalesce(r.title, 'nan'), 'BankCode', coalesce(r.bank_code, 'nan'),
  'PayeeCode', 'TRG', 'SubPayeeAgencyName', 'Agency Name', 'pocID', '',
  'DestinationCountryISOCode', r.country_code)::VARCHAR"""

BANK_LOAD_AUDIT_SQL = f"""
WITH r AS {_RESOLVED_BANKS_SQL},
new_banks AS (SELECT DISTINCT title AS name, country_id FROM r EXCEPT SELECT name, country_id FROM bank),
all_banks AS (
  SELECT CAST(id AS VARCHAR) AS bank_key, id AS bank_id, name, country_id, false AS is_new FROM bank
  UNION ALL SELECT 'new:' || coalesce(name, '<null>'), NULL, name, country_id, true FROM new_banks),
matched AS (
  SELECT r.*, a.bank_key, a.bank_id, a.is_new FROM r
  JOIN all_banks a ON a.name IS NOT DISTINCT FROM r.title AND a.country_id = r.country_id),
docs AS (SELECT DISTINCT country_id, {_BANK_DOC_SQL} AS data, bank_key, bank_id, is_new, company_id FROM matched r),
flagged AS (
  SELECT d.*, EXISTS (SELECT 1 FROM bank_metadata m WHERE m.bank_id = d.bank_id AND m.company_id = d.company_id
    AND CASE WHEN json_valid(m.data) THEN json(m.data)::VARCHAR ELSE m.data END = d.data) AS stored
  FROM docs d)
SELECT c.country_id,
  (SELECT count(*) FROM r WHERE r.country_id = c.country_id) AS sheet_rows,
  (SELECT count(*) FROM bank b WHERE b.country_id = c.country_id) AS stored_banks,
  (SELECT count(*) FROM new_banks n WHERE n.country_id = c.country_id) AS new_banks,
  (SELECT count(*) FROM matched m WHERE m.country_id = c.country_id) AS matched_rows,
  (SELECT count(*) FROM flagged f WHERE f.country_id = c.country_id) AS candidate_docs,
  (SELECT count(*) FROM flagged f WHERE f.country_id = c.country_id AND (f.is_new OR NOT f.stored)) AS new_docs
FROM (SELECT DISTINCT country_id FROM r) c
"""

BANKS_AND_BRANCHES_SQL = f"""
WITH rb AS {_RESOLVED_BANKS_SQL},
new_banks AS (SELECT DISTINCT title AS name, country_id FROM rb EXCEPT SELECT name, country_id FROM bank),
all_banks AS (
  SELECT CAST(id AS VARCHAR) AS bank_key, id AS bank_id, name, country_id FROM bank
  UNION ALL SELECT 'new:' || coalesce(name, '<null>'), NULL, name, country_id FROM new_banks),
cand AS (
  SELECT DISTINCT coalesce(r.name_title, 'Not Available') AS name, a.bank_key, a.bank_id, a.name AS bank_name, a.country_id
  FROM {RESOLVED_BRANCHES_SQL} r JOIN all_banks a ON a.name IS NOT DISTINCT FROM r.bank_title AND a.country_id = r.country_id)
SELECT name, bank_name, country_id, 'D' AS payment_type_code FROM cand
WHERE NOT EXISTS (SELECT 1 FROM bank_branch s WHERE s.name = cand.name AND s.bank_id = cand.bank_id
                  AND s.payment_type_code = 'D')
"""


def rejected_rows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sheet rows the bank and branch loads would reject, per source, reason and code.

    Unknown country codes are rejected by both loads; branch rows whose bank
    name matches no stored bank of their country are rejected by the branch load
    (a missing name matches banks stored without one).
    Rows are counted per code (and bank name) before names are title-cased.
    """
    s = store(spark, data_dir)
    country, bank_sheet, branch_sheet, bank = (
        s.read("country"), s.read("bank_sheet"), s.read("branch_sheet"), s.read("bank")
    )
    unknown = [
        countries.unknown_country(sheet, country)
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(source).alias("source"), F.lit("unknown_country").alias("reason"), "country_code", "rows")
        for source, sheet in (("bank_sheet", bank_sheet), ("branch_sheet", branch_sheet))
    ]
    per_name = (
        countries.resolve_country(branch_sheet, country)
        .groupBy("country_code", "country_id", "bank_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bank_title", title_case("bank_name"))
    )
    banks = bank.select("name", F.col("country_id").alias("bank_country")).distinct()
    same = null_safe_on(per_name, banks, [("bank_title", "name"), ("country_id", "bank_country")])
    no_bank = (
        per_name.join(banks, same, "left_anti")
        .groupBy("country_code")
        .agg(F.sum("n").cast("long").alias("rows"))
        .select(F.lit("branch_sheet").alias("source"), F.lit("unknown_bank").alias("reason"), "country_code", "rows")
    )
    return unknown[0].unionByName(unknown[1]).unionByName(no_bank)


REJECTED_ROWS_SUMMARY_SQL = f"""
SELECT source, reason, country_code, count(*) AS rows FROM (
  SELECT 'bank_sheet' AS source, 'unknown_country' AS reason, country_code FROM bank_sheet
  WHERE country_code NOT IN (SELECT three_char_code FROM country)
  UNION ALL
  SELECT 'branch_sheet', 'unknown_country', country_code FROM branch_sheet
  WHERE country_code NOT IN (SELECT three_char_code FROM country)
  UNION ALL
  SELECT 'branch_sheet', 'unknown_bank', r.country_code FROM {RESOLVED_BRANCHES_SQL} r
  WHERE NOT EXISTS (SELECT 1 FROM bank b WHERE b.name IS NOT DISTINCT FROM r.bank_title AND b.country_id = r.country_id)) t
GROUP BY source, reason, country_code
"""
