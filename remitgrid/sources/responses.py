"""Landed provider responses: parse payer lists and point-of-contact (POC) lists.

Responses are rows ``(response_id, endpoint, country_code, payee_code, status,
body, fetched_at)``. Bodies are parsed on the executors with ``try_parse_json``
(to decide whether a body parses at all and what JSON type a field has) and
``from_json`` with a declared schema (to extract fields, keeping list order and
the raw text of each POC object).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitgrid.operators.joins import salted_join

PAYER_LIST = "payerlist"
POC = "poc"
OK_STATUS = 200
CASH_PICKUP = "CASH PICKUP"

PAYER_LIST_SCHEMA = (
    "PayerList array<struct<PayeeName string, PayeeCode string, AddressLine1 string, Phone1 string>>"
)
POC_LIST_SCHEMA = "PointOfContactList array<string>"


def body_parses(body: Column) -> Column:
    """Whether the body is well-formed JSON (cut-off bodies are not)."""
    return F.try_parse_json(body).isNotNull()


def _variant_type(body: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), path, "variant"))


def has_payer_list(body: Column) -> Column:
    """Whether the body parses and its ``PayerList`` is a JSON array."""
    return F.coalesce(_variant_type(body, "$.PayerList").startswith("ARRAY"), F.lit(False))


def json_integer_status(body: Column) -> Column:
    """``StatusCode`` when it is a JSON integer; null for ``"0"``, ``0.0``, null or absent."""
    is_int = _variant_type(body, "$.StatusCode") == F.lit("BIGINT")
    return F.when(is_int, F.try_variant_get(F.try_parse_json(body), "$.StatusCode", "int"))


def payer_list_ok(responses: DataFrame) -> Column:
    """A payer-list response that loads: status 200 and a parsed ``PayerList`` array."""
    return (F.col("status") == OK_STATUS) & has_payer_list(F.col("body"))


def label_responses(responses: DataFrame) -> DataFrame:
    """Label each response ``ok``, ``skipped`` or ``failed``.

    A non-200 status fails. A payer list is ok when its body has a ``PayerList``
    array and fails otherwise. A POC response is ok only when its ``StatusCode``
    is the JSON integer 0; anything else (1, ``"0"``, ``0.0``, null, absent, or a
    body that does not parse) skips the payee.
    """
    status_code = json_integer_status(F.col("body"))
    label = (
        F.when(F.col("status") != OK_STATUS, "failed")
        .when(
            F.col("endpoint") == PAYER_LIST,
            F.when(has_payer_list(F.col("body")), "ok").otherwise("failed"),
        )
        .when(F.col("endpoint") == POC, F.when(status_code == 0, "ok").otherwise("skipped"))
    )
    return responses.select("response_id", "endpoint", label.alias("label"))


def parse_payer_list(responses: DataFrame) -> DataFrame:
    """One row per element of every loadable payer list, repeats kept, with its position."""
    ok = responses.where((F.col("endpoint") == PAYER_LIST) & payer_list_ok(responses))
    parsed = ok.select(
        "response_id",
        "country_code",
        "fetched_at",
        F.from_json("body", PAYER_LIST_SCHEMA).getField("PayerList").alias("items"),
    )
    return parsed.select(
        "response_id", "country_code", "fetched_at", F.posexplode("items").alias("pos", "item")
    ).select(
        "response_id",
        "country_code",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        "item.PayeeName",
        "item.PayeeCode",
        "item.AddressLine1",
        "item.Phone1",
    )


def parse_poc_list(responses: DataFrame) -> DataFrame:
    """One row per POC of every status-200 POC response, in provider order.

    A response with an empty or missing list, or a body that does not parse,
    keeps one row with a null position so it is still visible.
    """
    ok = responses.where((F.col("endpoint") == POC) & (F.col("status") == OK_STATUS))
    parses = body_parses(F.col("body"))
    # A cut-off body may still yield a partial list from from_json; it counts as unparsed.
    pocs = F.when(parses, F.from_json("body", POC_LIST_SCHEMA).getField("PointOfContactList"))
    parsed = ok.select(
        "response_id",
        json_integer_status(F.col("body")).alias("status_code"),
        parses.alias("parsed"),
        pocs.alias("pocs"),
    )
    return parsed.select(
        "response_id", "status_code", "parsed", F.posexplode_outer("pocs").alias("pos", "poc")
    ).select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        "status_code",
        F.get_json_object("poc", "$.DeliveryMethod").alias("delivery_method"),
        F.get_json_object("poc", "$.ReceipientCurrencyISOCode").alias("currency"),
        "poc",
        "parsed",
    )


def cash_pickups(pocs: Column, method: str = CASH_PICKUP) -> Column:
    """The POCs whose ``DeliveryMethod`` is exactly ``method``, in list order."""
    return F.filter(pocs, lambda p: F.get_json_object(p, "$.DeliveryMethod") == F.lit(method))


def counting_poc_responses(responses: DataFrame) -> DataFrame:
    """Per (country_code, payee_code), the POC response that counts.

    Among status-200 POC responses of a payee, the latest ``fetched_at`` wins and
    ties go to the highest ``response_id``; late-landing rows compete on their
    fetch time, not on when they landed. An aggregation (``max_by``) does this with
    map-side partial results, so a payee fetched many times costs no shuffle of
    all its bodies.
    """
    ok = responses.where((F.col("endpoint") == POC) & (F.col("status") == OK_STATUS))
    return ok.groupBy("country_code", "payee_code").agg(
        F.max_by(
            F.struct("response_id", "body"), F.struct("fetched_at", "response_id")
        ).alias("r")
    ).select("country_code", "payee_code", "r.response_id", "r.body")


def choose_poc(counting: DataFrame, method: str = CASH_PICKUP) -> DataFrame:
    """The first POC with the exact delivery method of each counting response.

    Payees are skipped when the body does not parse, ``StatusCode`` is not the
    JSON integer 0, or no POC has the delivery method.
    """
    pocs = F.from_json("body", POC_LIST_SCHEMA).getField("PointOfContactList")
    chosen = F.get(cash_pickups(pocs, method), 0)
    return (
        counting.where(json_integer_status(F.col("body")) == 0)
        .select("country_code", "payee_code", "response_id", chosen.alias("poc"))
        .where(F.col("poc").isNotNull())
        .select(
            "country_code",
            "payee_code",
            "response_id",
            "poc",
            F.get_json_object("poc", "$.ReceipientCurrencyISOCode").alias("currency"),
        )
    )


def country_list_status(responses: DataFrame) -> DataFrame:
    """Per country code of payer-list responses: whether all of them load, and bad counts."""
    lists = responses.where(F.col("endpoint") == PAYER_LIST)
    bad = ~payer_list_ok(lists)
    return lists.groupBy("country_code").agg(
        F.count_if(bad).alias("bad_responses"),
    ).withColumn("lists_ok", F.col("bad_responses") == 0)


def payer_feed(responses: DataFrame) -> DataFrame:
    """Payer-list elements of countries whose every payer-list response loads.

    A country with any failed payer-list response contributes nothing, as its
    sync would stop before writing.
    """
    status = country_list_status(responses).where("lists_ok").select("country_code")
    # Few countries hold most of the feed, so its rows are spread within a country.
    return salted_join(parse_payer_list(responses), status, ["country_code"], "left_semi", ["response_id", "pos"])
