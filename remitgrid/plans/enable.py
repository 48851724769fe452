"""Enable a country's banks or payers for a client company (MTO).

Enabling adds one row per entity with a fresh UUID and one timestamp for the
batch. By default existing enablements are not checked, so a rerun adds the same
entities again; ``once=True`` skips entities already enabled for the company.
Payers are enabled once per metadata row they have (of any company) unless
``once=True``, which enables each payer with metadata once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitgrid.functions.stamps import batch_timestamp, row_uuid
from remitgrid.operators.countries import filter_by_country
from remitgrid.sources.tables import TableStore


def banks_to_enable(
    bank: DataFrame, mto_bank: DataFrame, country_id: int | str, company_id: int, once: bool = False
) -> DataFrame:
    """Bank ids of one country to enable; with ``once`` those not enabled for the company."""
    ids = filter_by_country(bank, country_id).select(F.col("id").alias("bank_id"))
    if once:
        done = mto_bank.where(F.col("company_id") == F.lit(company_id)).select("bank_id")
        ids = ids.join(done, "bank_id", "left_anti")
    return ids


def join_payers_with_metadata(payer: DataFrame, payer_metadata: DataFrame, country_id: int | str) -> DataFrame:
    """Payers of one country paired with each of their metadata rows, any company."""
    ids = filter_by_country(payer, country_id).select(F.col("id").alias("payer_id"))
    return ids.join(payer_metadata.select("payer_id", "company_id"), "payer_id")


def payers_to_enable(
    payer: DataFrame,
    payer_metadata: DataFrame,
    mto_payer: DataFrame,
    country_id: int | str,
    mto_id: int,
    once: bool = False,
) -> DataFrame:
    """Payer ids to enable: once per metadata row, or once per payer with ``once``."""
    ids = filter_by_country(payer, country_id).select(F.col("id").alias("payer_id"))
    meta = payer_metadata.select("payer_id")
    if not once:
        return ids.join(meta, "payer_id")
    done = mto_payer.where(F.col("mto_id") == F.lit(mto_id)).select("payer_id")
    return ids.join(meta, "payer_id", "left_semi").join(done, "payer_id", "left_anti")


def enablement_rows(ids: DataFrame, id_col: str, company_col: str, company_id: int, now: dt.datetime | None) -> DataFrame:
    """Enablement rows ``id, created_at, <entity>, <company>`` for the given entity ids."""
    return ids.select(
        row_uuid().alias("id"),
        batch_timestamp(now).alias("created_at"),
        F.col(id_col).cast("long").alias(id_col),
        F.lit(company_id).cast("long").alias(company_col),
    )


def enable_banks(
    store: TableStore,
    country_id: int | str,
    company_id: int,
    once: bool = False,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Append ``mto_bank`` rows for a country's banks and return them."""
    ids = banks_to_enable(store.read("bank"), store.read("mto_bank"), country_id, company_id, once)
    return store.append("mto_bank", enablement_rows(ids, "bank_id", "company_id", company_id, now))


def enable_payers(
    store: TableStore,
    country_id: int | str,
    mto_id: int,
    once: bool = False,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Append ``mto_payer`` rows for a country's payers with metadata and return them."""
    ids = payers_to_enable(
        store.read("payer"), store.read("payer_metadata"), store.read("mto_payer"), country_id, mto_id, once
    )
    return store.append("mto_payer", enablement_rows(ids, "payer_id", "mto_id", mto_id, now))
