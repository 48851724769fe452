"""Physical plans of the loads: the shapes that must hold at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from conftest import data_root
from remitgrid.sources.tables import TableStore


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return TableStore(spark, str(data_root() / "sf0.001"), str(tmp_path_factory.mktemp("plans")))


def test_scan_reads_only_needed_columns(spark):
    from remitgrid.sources.tables import scan_table

    df = scan_table(spark, str(data_root() / "sf0.001"), "bank_branch", ["name", "bank_id"])
    text = plan_text(df)
    assert "ReadSchema: struct<name:string,bank_id:bigint>" in text


def test_country_filter_reaches_the_scan(spark):
    from remitgrid.jobs.stored import banks_of_country_two

    text = plan_text(banks_of_country_two(spark, str(data_root() / "sf0.001")))
    assert "PushedFilters: [IsNotNull(country_id), EqualTo(country_id,2)]" in text
