"""Loads on small hand-built tables: new rows, ids, documents, rejects and reruns."""

from __future__ import annotations

import datetime as dt
import json

from conftest import write_tables
from remitgrid.plans import  enable, payers
from remitgrid.sources.tables import TableStore

T0 = dt.datetime(2026, 1, 1, 8, 0)
T1 = dt.datetime(2026, 1, 2, 8, 0)
T2 = dt.datetime(2026, 1, 3, 8, 0)

COUNTRY = [(1, "Alpha", "QAB"), (2, "Beta", "QCD"), (9, "Alpha legacy", "QAB")]
BANK_SHEET = [
    (0, "QAB", "acme", "007", 7),
    (1, "QAB", "ACME", None, 7),
    (2, "XXX", "other bank", "1", 7),
    (3, "QCD", "o'neil BANK", "5", 7),
    (3, "QCD", "o'neil BANK", "5", 7),
]
SHEET_COLS = ["name", "bank_name", "branch_code", "city", "routing_no"]
BRANCH_SHEET = [
    (0, "QAB", "ACME", "main", "B1", None, "São Paulo", None, None, "001", SHEET_COLS),
    (1, "QAB", "acme", None, "B2", None, None, None, None, "002", SHEET_COLS),
    (2, "QCD", "O'NEIL bank", "main", "B3", "1 Road", "Lima", None, None, "003", ["name", "bank_name"]),
    (3, "QAB", "unknown bank", "x", None, None, None, None, None, None, ["name", "bank_name"]),
    (4, "QQQ", "ACME", "y", None, None, None, None, None, None, ["name", "bank_name"]),
    (0, "QAB", "ACME", "main", "B1", None, "São Paulo", None, None, "001", SHEET_COLS),
]


def bank_store(spark, base_dir, tmp_path, **extra):
    tables = dict(
        country=COUNTRY,
        bank_sheet=BANK_SHEET,
        branch_sheet=BRANCH_SHEET,
        bank=[(10, "Acme", 2)],
        bank_metadata=[],
        bank_branch=[],
        branch_metadata=[],
    )
    tables.update(extra)
    write_tables(spark, base_dir, **tables)
    return TableStore(spark, str(base_dir), str(tmp_path / "run"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


POC_P1 = {
    "StatusCode": 0,
    "PointOfContactList": [
        {"PocId": 1, "DeliveryMethod": "BANK DEPOSIT", "ReceipientCurrencyISOCode": "USD"},
        {"PocId": 2, "DeliveryMethod": "cash pickup", "ReceipientCurrencyISOCode": "USD"},
        {"PocId": 3, "DeliveryMethod": "CASH PICKUP", "ReceipientCurrencyISOCode": "NPR"},
        {"PocId": 4, "DeliveryMethod": "CASH PICKUP", "ReceipientCurrencyISOCode": "EUR"},
    ],
}
CASH = {"PocId": 9, "DeliveryMethod": "CASH PICKUP", "ReceipientCurrencyISOCode": "USD"}


def payer_store(spark, base_dir, tmp_path):
    # Made-up provider traffic for the test.
    payer_list = {
        "PayerList": [
            {"PayeeName": "acme", "PayeeCode": "P1", "AddressLine1": "a1", "Phone1": "555"},
            {"PayeeName": "new PAYER", "PayeeCode": "P2", "AddressLine1": "a2", "Phone1": None},
            {"PayeeName": "Third one", "PayeeCode": "P3", "AddressLine1": "a3", "Phone1": None},
        ]
    }
    responses = [
        (1, "payerlist", "QAB", None, 200, json.dumps(payer_list), T1),
        (2, "payerlist", "QCD", None, 503, "{}", T1),
        (3, "poc", "QAB", "P1", 200, json.dumps(POC_P1), T2),
        (4, "poc", "QAB", "P2", 200, json.dumps({"StatusCode": "0", "PointOfContactList": [CASH]}), T2),
        (5, "poc", "QAB", "P2", 200, json.dumps({"StatusCode": 0, "PointOfContactList": [CASH]}), T0),
        (6, "poc", "QAB", "P3", 200, json.dumps({"StatusCode": 0, "PointOfContactList": [CASH]}), T1),
        (7, "poc", "QAB", "P3", 500, "error", T2),
    ]
    stored_poc = '{"PocId": 3, "DeliveryMethod": "CASH PICKUP", "ReceipientCurrencyISOCode": "NPR"}'
    write_tables(
        spark,
        base_dir,
        country=COUNTRY,
        provider_response=responses,
        payer=[(100, "ACME", 1)],
        payer_metadata=[(7, 100, "P1", "old address", None, "NPR", stored_poc)],
    )
    return TableStore(spark, str(base_dir), str(tmp_path / "run"))


def test_poc_choice_latest_status_and_exact_method(spark, base_dir, tmp_path):
    store = payer_store(spark, base_dir, tmp_path)
    chosen = {r.payee_code: r for r in payers.first_matching_poc(store.read("provider_response")).collect()}
    assert set(chosen) == {"P1", "P3"}
    assert json.loads(chosen["P1"].poc)["PocId"] == 3 and chosen["P1"].currency == "NPR"
    assert json.loads(chosen["P3"].poc)["PocId"] == 9


def test_payer_sync_adds_new_payers_and_unseen_metadata(spark, base_dir, tmp_path):
    store = payer_store(spark, base_dir, tmp_path)
    report = {r.country_code: r.asDict() for r in payers.sync_payers(store).collect()}
    assert report["QCD"]["status"] == "failed" and report["QCD"]["new_payers"] == 0
    assert report["QAB"] == {
        "country_code": "QAB",
        "country_id": 1,
        "status": "loaded",
        "feed_rows": 3,
        "new_payers": 2,
        "new_metadata": 1,
    }
    assert rows(store.appended("payer"), "id", "name") == [(101, "New Payer"), (102, "Third One")]
    meta = store.appended("payer_metadata").collect()
    assert [(m.payer_id, m.code, m.receiving_currency) for m in meta] == [(102, "P3", "USD")]
    # Nothing is added twice.
    again = {r.country_code: r for r in payers.sync_payers(store).collect()}
    assert again["QAB"].new_payers == 0 and again["QAB"].new_metadata == 0


def test_enable_twice_doubles_and_once_skips(spark, base_dir, tmp_path):
    write_tables(
        spark,
        base_dir,
        bank=[(1, "A", 2), (2, "B", 2), (3, "C", 1)],
        mto_bank=[],
        payer=[(10, "P0", 2), (11, "P1", 2), (12, "P2", 2), (13, "Q", 1)],
        payer_metadata=[(7, 11, "c", None, None, None, "{}"), (7, 12, "c", None, None, None, "{}"), (12, 12, "c", None, None, None, "{}")],
        mto_payer=[],
    )
    store = TableStore(spark, str(base_dir), str(tmp_path / "run"))
    first = enable.enable_banks(store, "2", 101, now=T0).collect()
    assert sorted(r.bank_id for r in first) == [1, 2]
    assert len({r.id for r in first}) == 2 and {r.created_at for r in first} == {T0}
    assert enable.enable_banks(store, 2, 101, once=True).count() == 0
    enable.enable_banks(store, 2, 101)
    assert store.read("mto_bank").count() == 4
    assert sorted(r.payer_id for r in enable.enable_payers(store, "2", 101).collect()) == [11, 12, 12]
    store2 = TableStore(spark, str(base_dir), str(tmp_path / "run2"))
    assert sorted(r.payer_id for r in enable.enable_payers(store2, 2, 101, once=True).collect()) == [11, 12]
    assert enable.enable_payers(store2, 2, 101, once=True).count() == 0
