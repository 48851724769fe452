"""Call the payer provider once per request key and land the responses as rows.

The provider is called once per country for its payer list and once per
(country, payee) for the payee's points of contact. Requests are distinct keys in
a DataFrame, hash-partitioned so the partition count bounds how many calls run at
once, and each partition calls the provider through a caller-supplied transport
inside ``mapInPandas``. Responses are appended to ``provider_response`` before
anything reads them, so a retried or recomputed task never calls twice for a
response that is already used downstream.

Credentials belong inside the transport; they never appear in a column or a log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitgrid.operators.ids import assign_ids, next_id_base
from remitgrid.sources import responses as R
from remitgrid.sources.tables import TableStore

FETCHED_SCHEMA = "endpoint string, country_code string, payee_code string, status int, body string, fetched_at timestamp_ntz"


class Transport:
    """Provider client. Subclasses implement ``call``; ``fetch`` answers a batch.

    ``fetch`` receives a pandas batch of requests (``endpoint, country_code,
    payee_code`` and any extra columns the caller added) and returns a batch of
    the same length with ``status`` and ``body``.
    """

    def call(self, endpoint: str, country_code: str, payee_code: str | None, request: dict) -> tuple[int, str]:
        raise NotImplementedError

    def fetch(self, batch: pd.DataFrame) -> pd.DataFrame:
        answers = [
            self.call(r["endpoint"], r["country_code"], r.get("payee_code"), r)
            for r in batch.to_dict("records")
        ]
        return pd.DataFrame(answers, columns=["status", "body"])


def fetch_responses(
    requests: DataFrame,
    transport_factory: Callable[[], Transport],
    partitions: int,
) -> DataFrame:
    """Distinct requests answered by the provider: one landed row per request."""
    keyed = requests.dropDuplicates(["endpoint", "country_code", "payee_code"])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            if batch.empty:
                continue
            answers = transport.fetch(batch)
            yield pd.DataFrame(
                {
                    "endpoint": batch["endpoint"].to_numpy(),
                    "country_code": batch["country_code"].to_numpy(),
                    "payee_code": batch["payee_code"].to_numpy(),
                    "status": answers["status"].astype("int32").to_numpy(),
                    "body": answers["body"].to_numpy(),
                    "fetched_at": pd.Timestamp(dt.datetime.now()),
                }
            )

    return keyed.repartition(partitions, "country_code", "payee_code").mapInPandas(call, FETCHED_SCHEMA)


def land(store: TableStore, fetched: DataFrame) -> DataFrame:
    """Append fetched rows to ``provider_response`` with ids in landing order."""
    staged = store.stage(fetched)
    with_ids = assign_ids(
        store,
        staged,
        ["fetched_at", "endpoint", "country_code", "payee_code"],
        next_id_base(store.read("provider_response"), "response_id"),
        id_col="response_id",
    )
    return store.append("provider_response", with_ids)


def payer_list_requests(country: DataFrame) -> DataFrame:
    """One payer-list request per country code."""
    return country.select(
        F.lit(R.PAYER_LIST).alias("endpoint"),
        F.col("three_char_code").alias("country_code"),
        F.lit(None).cast("string").alias("payee_code"),
    ).distinct()


def poc_requests(landed_lists: DataFrame) -> DataFrame:
    """One POC request per (country, payee) of the loadable payer lists just landed."""
    return R.parse_payer_list(landed_lists).select(
        F.lit(R.POC).alias("endpoint"), "country_code", F.col("PayeeCode").alias("payee_code")
    ).where(F.col("payee_code").isNotNull()).distinct()


def fetch_provider_responses(
    store: TableStore,
    transport_factory: Callable[[], Transport],
    partitions: int = 64,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    country_id: int | None = None,
) -> DataFrame:
    """Fetch and land payer lists for every country, then POC lists for their payees.

    With ``country_id`` the provider is called for that country only.

    ``prepare`` may add columns to each request frame for the transport to use.
    Returns the rows landed by this run.
    """
    prepare = prepare or (lambda df: df)
    country = store.read("country")
    if country_id is not None:
        country = country.where(F.col("id") == country_id)
    lists = land(
        store, fetch_responses(prepare(payer_list_requests(country)), transport_factory, partitions)
    )
    pocs = land(store, fetch_responses(prepare(poc_requests(lists)), transport_factory, partitions))
    return lists.unionByName(pocs)
