"""Jobs over landed provider responses: parsing, POC choice and the payer loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.jobs.common import COUNTRY_CODES_SQL, store, tables, title_sql
from remitgrid.plans import payers
from remitgrid.sources import responses as R
from remitgrid.streaming.loads import appended_payer_metadata

CC = COUNTRY_CODES_SQL


def payer_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every loadable payer list, with its position."""
    (resp,) = tables(spark, data_dir, "provider_response")
    return R.parse_payer_list(resp).drop("fetched_at")


# Payer-list elements of status-200 responses whose body has a PayerList array.
_PAYER_LIST_SQL = """
(SELECT r.response_id, r.country_code, r.fetched_at, CAST(i.pos - 1 AS INTEGER) AS pos,
        json_extract_string(i.e, '$.PayeeName') AS PayeeName, json_extract_string(i.e, '$.PayeeCode') AS PayeeCode,
        json_extract_string(i.e, '$.AddressLine1') AS AddressLine1, json_extract_string(i.e, '$.Phone1') AS Phone1
 FROM provider_response r,
      LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(r.body, '$.PayerList') AS BIGINT))) AS pos) g,
      LATERAL (SELECT g.pos, json_extract(r.body, '$.PayerList[' || (g.pos - 1) || ']') AS e) i
 WHERE r.endpoint = 'payerlist' AND r.status = 200 AND json_valid(r.body)
   AND json_type(r.body, '$.PayerList') = 'ARRAY')
"""

PAYER_LIST_ROWS_SQL = f"""
SELECT response_id, country_code, pos, PayeeName, PayeeCode, AddressLine1, Phone1 FROM {_PAYER_LIST_SQL}
"""


def poc_list_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point of contact of every status-200 POC response, in provider order."""
    (resp,) = tables(spark, data_dir, "provider_response")
    return R.parse_poc_list(resp)


def response_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed response labelled ok, skipped or failed."""
    (resp,) = tables(spark, data_dir, "provider_response")
    return R.label_responses(resp)


# 1 when a POC body parses and StatusCode is the JSON integer 0.
_STATUS_OK_SQL = """(json_valid(body) AND json_type(body, '$.StatusCode') IN ('UBIGINT', 'BIGINT')
  AND json_extract(body, '$.StatusCode')::VARCHAR = '0')"""

RESPONSE_LABELS_SQL = f"""
SELECT response_id, endpoint,
  CASE WHEN status <> 200 THEN 'failed'
       WHEN endpoint = 'payerlist' THEN
         CASE WHEN json_valid(body) AND json_type(body, '$.PayerList') = 'ARRAY' THEN 'ok' ELSE 'failed' END
       WHEN endpoint = 'poc' THEN CASE WHEN {_STATUS_OK_SQL} THEN 'ok' ELSE 'skipped' END
  END AS label
FROM provider_response
"""


def cash_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """POC responses with at least one exact ``CASH PICKUP`` contact: how many, and the first."""
    (resp,) = tables(spark, data_dir, "provider_response")
    ok = resp.where(
        (F.col("endpoint") == R.POC) & (F.col("status") == R.OK_STATUS) & R.body_parses(F.col("body"))
    )
    picks = R.cash_pickups(F.from_json("body", R.POC_LIST_SCHEMA).getField("PointOfContactList"))
    return (
        ok.select("response_id", F.col("payee_code"), picks.alias("picks"))
        .where(F.size("picks") > 0)
        .select(
            "response_id",
            "payee_code",
            F.size("picks").cast("int").alias("count"),
            F.get_json_object(F.get("picks", 0), "$.PocId").cast("long").alias("first_poc_id"),
        )
    )


def first_cash_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payee, the first exact cash-pickup contact of its counting response."""
    (resp,) = tables(spark, data_dir, "provider_response")
    return payers.first_matching_poc(resp)


def payee_poc_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed payee with the id of the POC response that counts for it."""
    (resp,) = tables(spark, data_dir, "provider_response")
    return payers.join_payer_pocs(resp)


COUNTING_POC_SQL = """
(SELECT country_code, payee_code, arg_max(response_id, (fetched_at, response_id)) AS response_id
 FROM provider_response WHERE endpoint = 'poc' AND status = 200 GROUP BY country_code, payee_code)
"""

PAYEE_POC_RESPONSES_SQL = f"""
SELECT f.country_code, f.payee_code, c.response_id AS poc_response_id
FROM (SELECT DISTINCT country_code, PayeeCode AS payee_code FROM {_PAYER_LIST_SQL}) f
LEFT JOIN {COUNTING_POC_SQL} c ON c.country_code = f.country_code AND c.payee_code = f.payee_code
"""


def feed_payer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payer-list element with the stored payers of its title-cased name and country."""
    resp, country, payer = tables(spark, data_dir, "provider_response", "country", "payer")
    return payers.join_payer_ids(payers.resolved_feed(resp, country), payer)


# Feed elements of countries whose payer lists all load, with their resolved country.
_FEED_SQL = f"""
(SELECT f.*, cc.country_id, {title_sql('f.PayeeName')} AS title FROM {_PAYER_LIST_SQL} f
 JOIN {CC} cc ON f.country_code = cc.code
 WHERE f.country_code NOT IN (
   SELECT country_code FROM provider_response WHERE endpoint = 'payerlist'
     AND NOT (status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.PayerList') = 'ARRAY', false))))
"""

FEED_PAYER_IDS_SQL = f"""
SELECT f.response_id, f.pos, f.PayeeCode AS payee_code, p.id AS payer_id
FROM {_FEED_SQL} f JOIN payer p ON {title_sql('p.name')} IS NOT DISTINCT FROM f.title AND p.country_id = f.country_id
"""


def payer_metadata_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata fields of each feed element whose payee has a chosen contact."""
    (resp,) = tables(spark, data_dir, "provider_response")
    return payers.payer_metadata_json(resp)


def load_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append unseen payers and then their metadata; return the payers added."""
    return payers.load_payers(store(spark, data_dir))


def new_payer_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer metadata rows not yet stored, against stored payers; appended to ``payer_metadata``."""
    s = store(spark, data_dir)
    resp = s.read("provider_response")
    feed = payers.resolved_feed(resp, s.read("country"))
    rows = payers.load_payer_metadata(feed, s.read("payer"), s.read("payer_metadata"), resp)
    return s.append("payer_metadata", rows)


def unstored_payer_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate payer metadata rows that match no stored row (nothing appended)."""
    s = store(spark, data_dir)
    resp = s.read("provider_response")
    feed = payers.resolved_feed(resp, s.read("country"))
    return payers.load_payer_metadata(feed, s.read("payer"), s.read("payer_metadata"), resp)


def sync_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the provider sync for every country and report what each country added."""
    return payers.sync_payers(store(spark, data_dir))


def sync_one_country(spark: SparkSession, data_dir: str, country_id: int = 2, msb_id: int = 12) -> DataFrame:
    """Sync one country from its landed responses; return the metadata added, by payer name."""
    s = store(spark, data_dir)
    payers.sync_one_country(s, country_id, msb_id).collect()
    return appended_payer_metadata(s).distinct()


def failed_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer-list countries that would not load, and why."""
    resp, country = tables(spark, data_dir, "provider_response", "country")
    return payers.failed_country_report(resp, country)


FAILED_COUNTRIES_SQL = f"""
SELECT l.country_code,
  CASE WHEN cc.country_id IS NULL THEN 'unknown_country' ELSE 'payer_list_failed' END AS reason,
  CASE WHEN cc.country_id IS NULL THEN 0 ELSE l.bad END AS bad_responses
FROM (SELECT country_code,
        count(*) FILTER (WHERE NOT (status = 200 AND json_valid(body)
                         AND coalesce(json_type(body, '$.PayerList') = 'ARRAY', false))) AS bad
      FROM provider_response WHERE endpoint = 'payerlist' GROUP BY country_code) l
LEFT JOIN {CC} cc ON l.country_code = cc.code
WHERE cc.country_id IS NULL OR l.bad > 0
"""


def currencies_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the receiving currencies of chosen contacts and how many payees offer each."""
    resp, country = tables(spark, data_dir, "provider_response", "country")
    return payers.receiving_currencies_by_country(resp, country)


def delivery_method_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each delivery-method text occurs, and whether it counts as cash pickup."""
    (resp,) = tables(spark, data_dir, "provider_response")
    return payers.delivery_method_spellings(resp)


DELIVERY_METHOD_SPELLINGS_SQL = """
SELECT dm AS delivery_method, count(*) AS elements, coalesce(dm = 'CASH PICKUP', false) AS counted
FROM (SELECT json_extract_string(e.value, '$.DeliveryMethod') AS dm
      FROM provider_response r, json_each(r.body, '$.PointOfContactList') e
      WHERE r.endpoint = 'poc' AND r.status = 200 AND json_valid(r.body)
        AND json_type(r.body, '$.PointOfContactList') = 'ARRAY') t
GROUP BY dm
"""


def distinct_payees_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct payee codes per country (HyperLogLog++, 2% error)."""
    (resp,) = tables(spark, data_dir, "provider_response")
    return payers.approx_distinct_payees_per_country(resp)


def payer_contact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored payer metadata whose address or phone differs from the current feed."""
    meta, resp = tables(spark, data_dir, "payer_metadata", "provider_response")
    return payers.payer_contact_drift(meta, resp)


PAYER_CONTACT_DRIFT_SQL = f"""
SELECT m.payer_id, m.company_id, m.code, 'address' AS field, m.address AS stored, f.AddressLine1 AS feed
FROM payer_metadata m JOIN {_PAYER_LIST_SQL} f ON f.PayeeCode = m.code
WHERE m.address IS DISTINCT FROM f.AddressLine1
UNION ALL
SELECT m.payer_id, m.company_id, m.code, 'phone_number', m.phone_number, f.Phone1
FROM payer_metadata m JOIN {_PAYER_LIST_SQL} f ON f.PayeeCode = m.code
WHERE m.phone_number IS DISTINCT FROM f.Phone1
"""


# Per payee, the first exact CASH PICKUP POC of its counting response (parsed, StatusCode integer 0).
CHOSEN_POC_SQL = f"""
(SELECT country_code, payee_code, response_id, poc, json_extract_string(poc, '$.ReceipientCurrencyISOCode') AS currency
 FROM (SELECT c.country_code, c.payee_code, c.response_id,
              list_filter(json_extract(r.body, '$.PointOfContactList[*]'),
                          lambda x: json_extract_string(x, '$.DeliveryMethod') = 'CASH PICKUP')[1] AS poc
       FROM {COUNTING_POC_SQL} c JOIN provider_response r ON r.response_id = c.response_id
       WHERE {_STATUS_OK_SQL.replace('body', 'r.body')}) t
 WHERE poc IS NOT NULL)
"""

FIRST_CASH_PICKUP_SQL = f"SELECT country_code, payee_code, poc::VARCHAR AS poc, currency FROM {CHOSEN_POC_SQL}"

# Payer-list elements of countries whose payer-list responses all load (codes not resolved).
_LOADABLE_LIST_SQL = f"""
(SELECT * FROM {_PAYER_LIST_SQL} f WHERE f.country_code NOT IN (
   SELECT country_code FROM provider_response WHERE endpoint = 'payerlist'
     AND NOT (status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.PayerList') = 'ARRAY', false))))
"""

PAYER_METADATA_FIELDS_SQL = f"""
SELECT f.response_id, f.pos, f.PayeeCode AS code, f.AddressLine1 AS address, f.Phone1 AS phone_number,
       c.currency AS receiving_currency, c.poc::VARCHAR AS data
FROM {_LOADABLE_LIST_SQL} f JOIN {CHOSEN_POC_SQL} c ON c.country_code = f.country_code AND c.payee_code = f.PayeeCode
"""

CURRENCIES_BY_COUNTRY_SQL = f"""
SELECT f.country_id, c.currency, count(DISTINCT f.PayeeCode) AS payees
FROM {_FEED_SQL} f JOIN {CHOSEN_POC_SQL} c ON c.country_code = f.country_code AND c.payee_code = f.PayeeCode
WHERE c.currency IS NOT NULL
GROUP BY f.country_id, c.currency
"""

CASH_PICKUP_COUNTS_SQL = """
SELECT response_id, payee_code, CAST(len(picks) AS INTEGER) AS count,
       CAST(json_extract(picks[1], '$.PocId') AS BIGINT) AS first_poc_id
FROM (SELECT response_id, payee_code,
             list_filter(json_extract(body, '$.PointOfContactList[*]'),
                         lambda x: json_extract_string(x, '$.DeliveryMethod') = 'CASH PICKUP') AS picks
      FROM provider_response WHERE endpoint = 'poc' AND status = 200 AND json_valid(body)) t
WHERE len(picks) > 0
"""

# Metadata candidates of feed elements against stored payers, minus those stored (parsed-JSON equal).
UNSTORED_PAYER_METADATA_SQL = f"""
WITH c AS (
  SELECT DISTINCT CAST(7 AS BIGINT) AS company_id, p.id AS payer_id, f.PayeeCode AS code, f.AddressLine1 AS address,
         f.Phone1 AS phone_number, ch.currency AS receiving_currency, ch.poc::VARCHAR AS data
  FROM {_FEED_SQL} f
  JOIN payer p ON {title_sql('p.name')} IS NOT DISTINCT FROM f.title AND p.country_id = f.country_id
  JOIN {CHOSEN_POC_SQL} ch ON ch.country_code = f.country_code AND ch.payee_code = f.PayeeCode)
SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM payer_metadata m WHERE m.payer_id = c.payer_id AND m.company_id = c.company_id
    AND CASE WHEN json_valid(m.data) THEN json(m.data)::VARCHAR ELSE m.data END = json(c.data)::VARCHAR)
"""

# The sync's steps as CTEs: country status, feed of loaded countries, new payers,
# and the metadata rows a sync appends (new payers keyed by name and country).
_SYNC_STEPS_SQL = f"""
WITH lists AS (
  SELECT country_code,
         count(*) FILTER (WHERE NOT (status = 200 AND json_valid(body)
                          AND coalesce(json_type(body, '$.PayerList') = 'ARRAY', false))) AS bad
  FROM provider_response WHERE endpoint = 'payerlist' GROUP BY country_code),
feed_payees AS (SELECT DISTINCT country_code, PayeeCode AS payee_code FROM {_PAYER_LIST_SQL}),
poc_failed AS (
  SELECT DISTINCT p.country_code FROM (
    SELECT country_code, payee_code FROM provider_response WHERE endpoint = 'poc'
    GROUP BY country_code, payee_code HAVING max(CASE WHEN status = 200 THEN 1 ELSE 0 END) = 0) p
  JOIN feed_payees f ON f.country_code = p.country_code AND f.payee_code = p.payee_code),
status AS (
  SELECT l.country_code, cc.country_id,
         CASE WHEN cc.country_id IS NULL THEN 'unknown'
              WHEN l.bad > 0 OR l.country_code IN (SELECT country_code FROM poc_failed) THEN 'failed'
              ELSE 'loaded' END AS status
  FROM lists l LEFT JOIN {CC} cc ON l.country_code = cc.code),
feed AS (
  SELECT f.*, s.country_id, {title_sql('f.PayeeName')} AS title
  FROM {_PAYER_LIST_SQL} f JOIN status s ON s.country_code = f.country_code WHERE s.status = 'loaded'),
new_payers AS (
  SELECT DISTINCT title AS name, country_id FROM feed
  EXCEPT SELECT {title_sql('name')}, country_id FROM payer),
all_payers AS (
  SELECT CAST(id AS VARCHAR) AS payer_key, {title_sql('name')} AS title, country_id FROM payer
  UNION ALL SELECT 'new:' || coalesce(name, '<null>'), name, country_id FROM new_payers),
meta AS (
  SELECT DISTINCT f.country_id, a.payer_key, f.PayeeCode, f.AddressLine1, f.Phone1, ch.currency, ch.poc::VARCHAR AS data
  FROM feed f JOIN all_payers a ON a.title IS NOT DISTINCT FROM f.title AND a.country_id = f.country_id
  JOIN {CHOSEN_POC_SQL} ch ON ch.country_code = f.country_code AND ch.payee_code = f.PayeeCode),
new_meta AS (
  SELECT * FROM meta WHERE NOT EXISTS (
    SELECT 1 FROM payer_metadata m WHERE CAST(m.payer_id AS VARCHAR) = meta.payer_key AND m.company_id = 7
      AND CASE WHEN json_valid(m.data) THEN json(m.data)::VARCHAR ELSE m.data END = json(meta.data)::VARCHAR))
"""

SYNC_PAYERS_SQL = _SYNC_STEPS_SQL + f"""
SELECT s.country_code, s.country_id, s.status,
       (SELECT count(*) FROM {_PAYER_LIST_SQL} f WHERE f.country_code = s.country_code) AS feed_rows,
       CASE WHEN s.status = 'loaded' THEN (SELECT count(*) FROM new_payers n WHERE n.country_id = s.country_id) ELSE 0 END AS new_payers,
       CASE WHEN s.status = 'loaded' THEN (SELECT count(*) FROM new_meta n WHERE n.country_id = s.country_id) ELSE 0 END AS new_metadata
FROM status s
"""

STREAMED_PAYER_METADATA_SQL = _SYNC_STEPS_SQL + """
SELECT a.title AS name, n.country_id, CAST(7 AS BIGINT) AS company_id, n.PayeeCode AS code,
       n.AddressLine1 AS address, n.Phone1 AS phone_number, n.currency AS receiving_currency, n.data
FROM new_meta n JOIN (SELECT DISTINCT payer_key, title, country_id FROM all_payers) a
  ON a.payer_key = n.payer_key AND a.country_id = n.country_id
"""


POC_LIST_ROWS_SQL = """
WITH lists AS (
  SELECT response_id, json_valid(body) AS parsed,
         CASE WHEN json_valid(body) AND json_type(body, '$.StatusCode') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract(body, '$.StatusCode') AS INTEGER) END AS status_code,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.PointOfContactList[*]') END AS lst
  FROM provider_response WHERE endpoint = 'poc' AND status = 200),
items AS (
  SELECT response_id, CAST(g.i - 1 AS INTEGER) AS pos, status_code, lst[g.i] AS poc, parsed
  FROM lists, LATERAL (SELECT unnest(generate_series(1, CAST(len(lst) AS BIGINT))) AS i) g
  WHERE len(lst) > 0
  UNION ALL
  SELECT response_id, NULL, status_code, NULL, parsed FROM lists WHERE lst IS NULL OR len(lst) = 0)
SELECT response_id, pos, status_code, json_extract_string(poc, '$.DeliveryMethod') AS delivery_method,
       json_extract_string(poc, '$.ReceipientCurrencyISOCode') AS currency, poc::VARCHAR AS poc, parsed
FROM items
"""


def poc_fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed payees whose POC list was never fetched or never fetched successfully.

    These are the payees a sync skips for want of a POC response; the fetch job
    can retry exactly these keys.
    """
    (resp,) = tables(spark, data_dir, "provider_response")
    payees = R.payer_feed(resp).select("country_code", F.col("PayeeCode").alias("payee_code")).distinct()
    fetched = (
        resp.where(F.col("endpoint") == R.POC)
        .groupBy("country_code", "payee_code")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("status") == R.OK_STATUS).alias("ok"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    gaps = payees.join(fetched, ["country_code", "payee_code"], "left").where(F.coalesce("ok", F.lit(0)) == 0)
    return gaps.select(
        "country_code",
        "payee_code",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.when(F.col("attempts").isNull(), "never_fetched").otherwise("all_failed").alias("gap"),
        "last_fetched_at",
    )


POC_FETCH_GAPS_SQL = f"""
SELECT f.country_code, f.payee_code, coalesce(p.attempts, 0) AS attempts,
       CASE WHEN p.attempts IS NULL THEN 'never_fetched' ELSE 'all_failed' END AS gap, p.last_fetched_at
FROM (SELECT DISTINCT country_code, PayeeCode AS payee_code FROM {_LOADABLE_LIST_SQL}) f
LEFT JOIN (SELECT country_code, payee_code, count(*) AS attempts,
                  count(*) FILTER (WHERE status = 200) AS ok, max(fetched_at) AS last_fetched_at
           FROM provider_response WHERE endpoint = 'poc' GROUP BY country_code, payee_code) p
  ON p.country_code = f.country_code AND p.payee_code IS NOT DISTINCT FROM f.payee_code
WHERE coalesce(p.ok, 0) = 0
"""
