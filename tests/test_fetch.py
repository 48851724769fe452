"""The provider fetch with an in-process transport: one call per key, nothing leaked."""

from __future__ import annotations

import json

from conftest import write_tables
from remitgrid.sources.fetch import Transport, fetch_provider_responses
from remitgrid.sources.tables import TableStore

# A made-up credential for the test; it must never reach a landed column.
TOKEN = "test-token-not-real"


def test_fetch_lands_one_response_per_request_and_keeps_the_token_inside(spark, base_dir, tmp_path):
    class FakeProvider(Transport):
        """Answers from a fixed catalogue; the country QCD fails."""

        def __init__(self):
            self.auth = {"Authentication": TOKEN}

        def call(self, endpoint, country_code, payee_code, request):
            assert self.auth["Authentication"] == TOKEN
            if endpoint == "payerlist":
                if country_code == "QCD":
                    return 503, "{}"
                payees = [{"PayeeName": f"payee {i}", "PayeeCode": f"{country_code}-{i}"} for i in range(3)]
                return 200, json.dumps({"PayerList": payees})
            poc = {"PocId": 1, "DeliveryMethod": "CASH PICKUP", "ReceipientCurrencyISOCode": "USD"}
            return 200, json.dumps({"StatusCode": 0, "PointOfContactList": [poc]})

    countries = [(1, "Alpha", "QAB"), (2, "Beta", "QCD"), (3, "Gamma", "QEF"), (9, "Alpha legacy", "QAB")]
    write_tables(spark, base_dir, country=countries, provider_response=[(41, "poc", "QAB", "x", 500, "e", None)])
    store = TableStore(spark, str(base_dir), str(tmp_path / "run"))

    landed = fetch_provider_responses(store, FakeProvider, partitions=4).collect()

    lists = [r for r in landed if r.endpoint == "payerlist"]
    pocs = [r for r in landed if r.endpoint == "poc"]
    assert sorted(r.country_code for r in lists) == ["QAB", "QCD", "QEF"]
    assert {r.country_code: r.status for r in lists}["QCD"] == 503
    # Payees of the two lists that loaded, each asked once.
    assert sorted((r.country_code, r.payee_code) for r in pocs) == sorted(
        (c, f"{c}-{i}") for c in ("QAB", "QEF") for i in range(3)
    )
    ids = [r.response_id for r in landed]
    assert len(set(ids)) == len(ids) and min(ids) > 41
    assert all(TOKEN not in " ".join(str(v) for v in r) for r in landed)
    assert store.read("provider_response").count() == len(landed) + 1


def test_sync_from_provider_loads_what_it_fetched(spark, base_dir, tmp_path):
    from remitgrid.plans.payers import sync_from_provider

    class FakeProvider(Transport):
        # Made-up provider answers for the test.
        def call(self, endpoint, country_code, payee_code, request):
            if endpoint == "payerlist":
                return 200, json.dumps({"PayerList": [{"PayeeName": "agent ONE", "PayeeCode": "A1"}]})
            poc = {"PocId": 5, "DeliveryMethod": "CASH PICKUP", "ReceipientCurrencyISOCode": "EUR"}
            return 200, json.dumps({"StatusCode": 0, "PointOfContactList": [poc]})

    write_tables(
        spark,
        base_dir,
        country=[(1, "Alpha", "QAB")],
        provider_response=[],
        payer=[],
        payer_metadata=[],
    )
    store = TableStore(spark, str(base_dir), str(tmp_path / "run"))
    report = sync_from_provider(store, FakeProvider, partitions=2).collect()
    assert [(r.country_code, r.status, r.feed_rows, r.new_payers, r.new_metadata) for r in report] == [
        ("QAB", "loaded", 1, 1, 1)
    ]
    assert [(r.name, r.country_id) for r in store.read("payer").collect()] == [("Agent One", 1)]
    meta = store.read("payer_metadata").collect()
    assert [(m.code, m.receiving_currency, json.loads(m.data)["PocId"]) for m in meta] == [("A1", "EUR", 5)]
