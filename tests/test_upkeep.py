"""Merging repeated parents: what is written, and that a second run finds nothing."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from conftest import write_tables
from remitgrid import schemas
from remitgrid.sources import jdbc
from remitgrid.sources.tables import TableStore


def test_replaced_tables_include_earlier_batches_and_grow_by_later_ones(spark, base_dir):
    store = TableStore.fresh(spark, write_tables(spark, base_dir, bank=[(1, "a", 2)], payer=[(1, "p", 2)]))

    def rows(*ids):
        return spark.createDataFrame([(i, "x", 2) for i in ids], store.schema("bank"))

    def ids(name="bank"):
        return sorted(r.id for r in TableStore(spark, store.base_dir, store.write_dir).read(name).collect())

    store.append("bank", rows(2))
    store.replace({"bank": store.read("bank").where("id = 2")})
    assert ids() == [2] and ids("payer") == [1]
    store.append("bank", rows(3))
    assert ids() == [2, 3]
    # A run that stops before all tables are written changes none.
    with pytest.raises(RuntimeError):
        failing = spark.range(1).selectExpr("cast(raise_error('stopped') as long) id", "'x' name", "2L country_id")
        try:
            store.replace({"bank": rows(9), "payer": failing})
        except Exception as error:
            raise RuntimeError from error
    assert ids() == [2, 3] and ids("payer") == [1]


def test_unfinished_batches_are_not_read_and_staged_rows_go(spark, base_dir):
    store = TableStore.fresh(spark, write_tables(spark, base_dir, bank=[(1, "a", 2)]))
    rows = spark.createDataFrame([(2, "b", 2)], store.schema("bank"))
    with store.staging():
        store.append("bank", store.stage(rows), "first")
    assert not list(Path(store.write_dir.removeprefix("file:"), "_staging").iterdir())
    store.append("bank", rows, "second")
    Path(store.write_dir.removeprefix("file:"), "bank", "batch=second", "_SUCCESS").unlink()
    assert sorted(r.id for r in store.read("bank").collect()) == [1, 2]


def test_database_reads_are_split_by_a_numeric_id():
    split = {name: jdbc.split_column(schema) for name, schema in schemas.TABLES.items()}
    assert (split["bank"], split["bank_metadata"], split["mto_bank"], split["provider_response"]) == ("id", "bank_id", "bank_id", "response_id")


def salted_joins(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Join" in line and "_salt#" in line]
