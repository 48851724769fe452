"""Reports without reference SQL, checked against exact answers computed in Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from remitgrid.jobs import responses, stored
from remitgrid.operators.joins import salted_join
from remitgrid.plans import payers, reports

FOLDERS = ["sf0.001", "odd"]


def _table(folder: str, name: str):
    return pq.read_table(str(data_root() / folder / f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_branch_quantiles_within_rank_tolerance(spark, folder):
    counts = sorted(Counter(r["bank_id"] for r in _table(folder, "bank_branch")).values())
    n = len(counts)
    row = stored.branches_per_bank_quantiles(spark, str(data_root() / folder)).first()
    assert row.max_branches == counts[-1]
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert ranks, (q, value)
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (q, value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_payees_within_five_percent(spark, folder):
    exact = defaultdict(set)
    for r in _table(folder, "provider_response"):
        if r["endpoint"] != "payerlist" or r["status"] != 200:
            continue
        try:
            items = json.loads(r["body"]).get("PayerList")
        except ValueError:
            continue
        if isinstance(items, list):
            for item in items:
                if isinstance(item, dict) and item.get("PayeeCode") is not None:
                    exact[r["country_code"]].add(item["PayeeCode"])
    got = {r.country_code: r.payees for r in responses.distinct_payees_per_country(spark, str(data_root() / folder)).collect()}
    for code, codes in exact.items():
        assert abs(got[code] - len(codes)) <= 0.05 * len(codes), code


@pytest.mark.parametrize("folder", FOLDERS)
def test_canonical_duplicates_match_parsed_json_groups(spark, folder):
    groups = defaultdict(list)
    for r in _table(folder, "bank_metadata"):
        try:
            key = json.dumps(json.loads(r["data"]), sort_keys=True)
        except ValueError:
            key = "raw:" + r["data"]
        groups[(r["bank_id"], r["company_id"], key)].append(r["data"])
    expected = sorted((b, c, len(v), len(set(v))) for (b, c, _), v in groups.items() if len(v) > 1)
    got = stored.canonical_metadata_duplicates(spark, str(data_root() / folder)).collect()
    assert sorted((r.bank_id, r.company_id, r.rows, r.spellings) for r in got) == expected


def test_near_duplicate_names_ignore_case_spacing_and_punctuation(spark):
    bank = spark.createDataFrame(
        [(1, "Acme Bank", 1), (2, "ACME-BANK", 1), (3, "Acme  Bank", 1), (4, "Acme Bank", 2), (5, "Other", 1), (6, None, 1)],
        "id long, name string, country_id long",
    )
    got = {r.bank_id: r.variants for r in reports.near_duplicate_bank_names(bank).collect()}
    assert got == {1: 3, 2: 3, 3: 3}


def test_salted_join_spreads_a_hot_key(spark):
    # A shuffle join, as when the lookup is too big to broadcast.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(4000).select(F.col("id").alias("row_no"), F.lit("hot").alias("k"))
        lookup = spark.createDataFrame([("hot", 1)], "k string, v long")
        joined = salted_join(rows, lookup, ["k"], buckets=8).select(F.spark_partition_id().alias("p"))
        sizes = [r["count"] for r in joined.groupBy("p").count().collect()]
        assert len(sizes) >= 4 and max(sizes) < 0.5 * sum(sizes)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_suggested_banks_are_those_within_two_edits(spark):
    stored = ["Alpha Bank", "ALPHA BANK", "Alfa Bank", "Épargne", "Ab", "", None, "Beta Trust", "Beta Trust"]
    sent = ["alpha bank", "Alpa Bnk", "alpah bank", "Epargne", "epargnes x", "a", "", None, "BetaTrust", "Teba Trust", "Gamma", "Alpha Bank"]
    bank = spark.createDataFrame([(i, name, 2) for i, name in enumerate(stored, 1)] + [(50, "Gamma", 3)], "id long, name string, country_id long")
    sheet = spark.createDataFrame([("AAA", name) for name in [*sent, "BetaTrust"]] + [("???", "Gama")], "country_code string, bank_name string")
    country = spark.createDataFrame([(2, "A", "AAA"), (3, "B", "BBB")], "id long, name string, three_char_code string")
    found = reports.suggest_unknown_banks(sheet, country, bank).collect()
    unknown = {name.title() for name in sent if name is not None} - set(stored)
    expected = {
        (2, name, i, _edits(name.lower(), other.lower()), 1 + (name == "Betatrust"))
        for name in unknown
        for i, other in enumerate(stored, 1)
        if other is not None and _edits(name.lower(), other.lower()) <= 2
    }
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_shortened_names_are_not_broadcast(spark, capsys):
    bank = spark.createDataFrame([(1, "Alpha Bank", 2)], "id long, name string, country_id long")
    sheet = spark.createDataFrame([("AAA", "Alpa Bank")], "country_code string, bank_name string")
    country = spark.createDataFrame([(2, "A", "AAA")], "id long, name string, three_char_code string")
    reports.suggest_unknown_banks(sheet, country, bank).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "short#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_contact_drift_keeps_repeats_without_copying_stored_rows(spark, capsys):
    # The payees are made up for the test.
    item = {"PayeeName": "x", "PayeeCode": "A", "AddressLine1": "1 New Street", "Phone1": "07"}
    bodies = [json.dumps({"PayerList": [item, item, {**item, "PayeeCode": None}]}), json.dumps({"PayerList": [item, {**item, "AddressLine1": "1 Old Street"}]})]
    feed = spark.createDataFrame([(i, "payerlist", "QJP", 200, b) for i, b in enumerate(bodies)], "response_id long, endpoint string, country_code string, status int, body string")
    feed = feed.withColumn("fetched_at", F.current_timestamp())
    stored = spark.createDataFrame([(1, 7, "A", "1 Old Street", None), (2, 7, None, "x", "y")], "payer_id long, company_id long, code string, address string, phone_number string")
    found = payers.payer_contact_drift(stored, feed)
    counts = Counter((r.payer_id, r.field, r.stored, r.feed) for r in found.collect())
    assert counts == {(1, "address", "1 Old Street", "1 New Street"): 3, (1, "phone_number", None, "07"): 4}
    found.explain()
    assert "_salt" not in capsys.readouterr().out
