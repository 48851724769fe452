"""Provider fetch run against recorded traffic instead of the network.

The requests are built from the delivered tables (one per country, then one per
payee of the payer lists fetched). The transport replays, for each request, the
latest response recorded for that key in the delivered ``provider_response``
table, and answers 404 where nothing was recorded. The recorded answer is joined
onto each request here, before the library's fetch step sees it.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import remitgrid.sources.fetch as fetch_module
from remitgrid.sources.fetch import Transport, fetch_provider_responses as fetch_all
from remitgrid.sources.tables import TableStore

# Python workers may not see this folder on their path; send the transport and the
# fetch step to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(fetch_module)


class ReplayTransport(Transport):
    def call(self, endpoint, country_code, payee_code, request):
        status = request.get("recorded_status")
        if status is None or status != status:
            return 404, "{}"
        return int(status), request.get("recorded_body")


def _recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    resp = TableStore.fresh(spark, data_dir).base("provider_response")
    return resp.groupBy("endpoint", "country_code", "payee_code").agg(
        F.max_by(F.struct("status", "body"), F.struct("fetched_at", "response_id")).alias("r")
    ).select(
        "endpoint",
        F.col("country_code").alias("_cc"),
        F.col("payee_code").alias("_pc"),
        F.col("r.status").alias("recorded_status"),
        F.col("r.body").alias("recorded_body"),
    )


def fetch_provider_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    recorded = _recorded(spark, data_dir)

    def with_recording(requests: DataFrame) -> DataFrame:
        cond = (
            (requests["endpoint"] == recorded["endpoint"])
            & (requests["country_code"] == recorded["_cc"])
            & requests["payee_code"].eqNullSafe(recorded["_pc"])
        )
        return requests.join(recorded, cond, "left").select(
            requests["endpoint"], "country_code", "payee_code", "recorded_status", "recorded_body"
        )

    store = TableStore.fresh(spark, data_dir)
    return fetch_all(store, ReplayTransport, partitions=8, prepare=with_recording)
