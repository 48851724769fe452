"""Rows without a name: which stored banks and payers they belong to."""

from __future__ import annotations

import datetime as dt
import json

from conftest import write_tables
from remitgrid.jobs import responses

COUNTRY = [(1, "Land", "LND"), (2, "Other", "OTH")]


def _line(row_no, code, bank, name):
    return (row_no, code, bank, name, None, None, None, None, None, None, ["name", "bank_name"])


def test_listed_payees_without_a_name_belong_to_nameless_payers(spark, base_dir):
    body = json.dumps({"PayerList": [{"PayeeName": None, "PayeeCode": "A"}, {"PayeeName": "shop", "PayeeCode": "B"}, {"PayeeCode": "C"}]})
    path = write_tables(
        spark,
        base_dir,
        country=COUNTRY,
        payer=[(5, None, 1), (6, "SHOP", 1), (7, None, 2)],
        provider_response=[(1, "payerlist", "LND", None, 200, body, dt.datetime(2026, 1, 1))],
    )
    found = sorted(map(tuple, responses.feed_payer_ids(spark, path).collect()))
    assert found == [(1, 0, "A", 5), (1, 1, "B", 6), (1, 2, "C", 5)]
