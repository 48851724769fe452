"""Payer loads from landed provider responses.

The provider is called once per country for its payer list and once per
(country, payee) for the payee's points of contact (POCs); responses are landed
as rows first (see ``remitgrid.sources.fetch``). Loading then works on the landed
rows only, as joins and aggregations:

* the *payer feed* is every element of the status-200 payer lists of countries
  whose payer-list responses all load;
* a payer is new when no stored payer of the country has the same title-cased
  name (both sides title-cased);
* each payee's *counting* POC response is its latest status-200 response, and its
  first POC with the delivery method ``CASH PICKUP`` becomes the metadata row.

The sync appends new payers first and their metadata second; a rerun adds
nothing, and a run stopped between the two tables is completed by the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitgrid.functions.text import title_case
from remitgrid.operators.countries import country_by_code, resolve_country
from remitgrid.operators.ids import assign_ids, next_id_base
from remitgrid.operators.joins import null_safe_on, salted_join
from remitgrid.operators.reconcile import new_rows_only
from remitgrid.plans.common import new_documents, record_rejects
from remitgrid.sources import responses as R
from remitgrid.sources.fetch import Transport, fetch_provider_responses
from remitgrid.sources.tables import TableStore

# Provider company that payer metadata belongs to.
DEFAULT_MSB_ID = 7

# Provider companies whose payers can be loaded.
PROVIDERS = frozenset({7, 12, 31})

# Why a payer list did not load.
FAILED_FETCH = "failed_fetch"
BROKEN_LIST = "broken_payer_list"

METADATA_COLUMNS = [
    "company_id",
    "payer_id",
    "code",
    "address",
    "phone_number",
    "receiving_currency",
    "data",
]


def resolved_feed(responses: DataFrame, country: DataFrame) -> DataFrame:
    """Feed elements of loadable countries with a known code, with ``title`` of the name."""
    return resolve_country(R.payer_feed(responses), country).withColumn(
        "title", title_case("PayeeName")
    )


def payer_titles(payer: DataFrame) -> DataFrame:
    """Stored payers with their title-cased name."""
    return payer.select(
        F.col("id").alias("payer_id"),
        title_case("name").alias("payer_title"),
        F.col("country_id").alias("payer_country"),
    )


def new_payers(feed: DataFrame, payer: DataFrame) -> DataFrame:
    """Distinct ``(title, country_id)`` of the feed that no stored payer has, nulls equal."""
    candidates = feed.select(F.col("title").alias("name"), "country_id").distinct()
    stored = payer.select(title_case("name").alias("name"), "country_id")
    return new_rows_only(candidates, stored, ["name", "country_id"])


def join_payer_ids(feed: DataFrame, payer: DataFrame) -> DataFrame:
    """Each feed element with every stored payer of equal title-cased name and country.

    Elements without a name match payers stored without one.
    """
    keys = feed.select("title", "country_id").distinct()
    payers = payer_titles(payer)
    same = null_safe_on(keys, payers, [("title", "payer_title"), ("country_id", "payer_country")])
    lookup = keys.join(payers, same).select("title", "country_id", "payer_id")
    rows = feed.select("response_id", "pos", "PayeeCode", "title", "country_id")
    joined = salted_join(rows, lookup, ["title", "country_id"], salt_from=["response_id", "pos"], missing_match=True)
    return joined.select("response_id", "pos", F.col("PayeeCode").alias("payee_code"), "payer_id")


def join_payer_pocs(responses: DataFrame) -> DataFrame:
    """Each distinct feed payee with the id of its counting POC response, or null."""
    payees = R.parse_payer_list(responses).select(
        "country_code", F.col("PayeeCode").alias("payee_code")
    ).distinct()
    counting = R.counting_poc_responses(responses).select(
        F.col("country_code").alias("_cc"), F.col("payee_code").alias("_pc"), F.col("response_id").alias("poc_response_id")
    )
    return payees.join(
        counting,
        (payees["country_code"] == counting["_cc"]) & (payees["payee_code"] == counting["_pc"]),
        "left",
    ).select("country_code", "payee_code", "poc_response_id")


def first_matching_poc(responses: DataFrame) -> DataFrame:
    """Per payee, the first cash-pickup POC of its counting response and its currency."""
    chosen = R.choose_poc(R.counting_poc_responses(responses))
    return chosen.select("country_code", "payee_code", "poc", "currency")


def payer_metadata_json(responses: DataFrame) -> DataFrame:
    """The metadata fields of each feed element whose payee has a chosen POC."""
    feed = R.payer_feed(responses).withColumnRenamed("PayeeCode", "payee_code")
    chosen = R.choose_poc(R.counting_poc_responses(responses)).select(
        "country_code", "payee_code", "poc", "currency"
    )
    # A payee may be listed many times; the salted join spreads its elements.
    joined = salted_join(
        feed, chosen, ["country_code", "payee_code"], salt_from=["response_id", "pos"]
    ).withColumnRenamed("payee_code", "PayeeCode")
    return joined.select(
        "response_id",
        "pos",
        F.col("PayeeCode").alias("code"),
        F.col("AddressLine1").alias("address"),
        F.col("Phone1").alias("phone_number"),
        F.col("currency").alias("receiving_currency"),
        F.col("poc").alias("data"),
    )


def payer_metadata_candidates(
    feed: DataFrame, payer: DataFrame, responses: DataFrame, msb_id: int = DEFAULT_MSB_ID
) -> DataFrame:
    """Distinct metadata rows for every feed element, against the given payers.

    Feed elements are reduced to distinct field values before joining, so a payee
    listed many times joins once. Names match title-cased on both sides, a
    missing name matching a payer stored without one.
    """
    inputs = feed.select(
        "country_code", "country_id", "title", "PayeeCode", "AddressLine1", "Phone1"
    ).distinct()
    payers = payer_titles(payer)
    with_payer = inputs.join(
        payers, null_safe_on(inputs, payers, [("title", "payer_title"), ("country_id", "payer_country")])
    )
    chosen = R.choose_poc(R.counting_poc_responses(responses)).select(
        F.col("country_code").alias("_cc"), F.col("payee_code").alias("_pc"), "poc", "currency"
    )
    rows = with_payer.join(
        chosen, (with_payer["country_code"] == chosen["_cc"]) & (with_payer["PayeeCode"] == chosen["_pc"])
    )
    return rows.select(
        F.lit(msb_id).cast("long").alias("company_id"),
        "payer_id",
        F.col("PayeeCode").alias("code"),
        F.col("AddressLine1").alias("address"),
        F.col("Phone1").alias("phone_number"),
        F.col("currency").alias("receiving_currency"),
        F.col("poc").alias("data"),
    ).distinct()


def load_payer_metadata(
    feed: DataFrame,
    payer: DataFrame,
    payer_metadata: DataFrame,
    responses: DataFrame,
    msb_id: int = DEFAULT_MSB_ID,
) -> DataFrame:
    """Metadata rows not stored for the same payer and company with equal ``data``.

    Only ``data``, ``payer_id`` and ``company_id`` decide; a changed code, address
    or phone alone adds nothing.
    """
    candidates = payer_metadata_candidates(feed, payer, responses, msb_id)
    return new_documents(candidates, payer_metadata, "payer_id").select(*METADATA_COLUMNS)


def poc_failed_countries(responses: DataFrame) -> DataFrame:
    """Country codes where some feed payee has POC responses and none with status 200."""
    pocs = responses.where(F.col("endpoint") == R.POC).groupBy("country_code", "payee_code").agg(
        F.max((F.col("status") == R.OK_STATUS).cast("int")).alias("any_ok")
    ).where(F.col("any_ok") == 0)
    payees = R.parse_payer_list(responses).select(
        "country_code", F.col("PayeeCode").alias("payee_code")
    ).distinct()
    return payees.join(pocs, ["country_code", "payee_code"], "left_semi").select("country_code").distinct()


def sync_status(responses: DataFrame, country: DataFrame) -> DataFrame:
    """Per payer-list country code: its country and whether the sync loads, fails or is unknown."""
    lists = R.country_list_status(responses)
    codes = country_by_code(lists, country)
    poc_failed = poc_failed_countries(responses).withColumn("poc_failed", F.lit(True))
    status = (
        F.when(F.col("country_id").isNull(), "unknown")
        .when(~F.col("lists_ok") | F.coalesce(F.col("poc_failed"), F.lit(False)), "failed")
        .otherwise("loaded")
    )
    return (
        lists.join(codes, "country_code", "left")
        .join(poc_failed, "country_code", "left")
        .select("country_code", "country_id", status.alias("status"), "bad_responses")
    )


def failed_lists(responses: DataFrame) -> DataFrame:
    """Payer-list responses that keep their country from loading, as rejected rows."""
    lists = responses.where(F.col("endpoint") == R.PAYER_LIST)
    reason = F.when(F.col("status") == R.OK_STATUS, BROKEN_LIST).otherwise(FAILED_FETCH)
    return lists.where(~R.payer_list_ok(lists)).select(
        F.lit("provider_response").alias("source"), F.col("response_id").alias("row_no"), "country_code", reason.alias("reason")
    )


def load_payers(store: TableStore, msb_id: int = DEFAULT_MSB_ID) -> DataFrame:
    """Append unseen payers from the landed payer lists, then their metadata.

    Returns the payers added. Countries whose payer lists fail contribute nothing; each
    list that does not load is recorded in ``rejected_row`` with its reason.
    """
    responses = store.read("provider_response")
    country = store.read("country")
    record_rejects(store, failed_lists(responses))
    with store.staging():
        feed = store.stage(resolved_feed(responses, country))
        return _load(store, feed, responses, msb_id)[0]


def _load(store: TableStore, feed: DataFrame, responses: DataFrame, msb_id: int) -> tuple[DataFrame, DataFrame]:
    payer = store.read("payer")
    fresh = new_payers(feed, payer)
    with_ids = assign_ids(store, fresh, ["country_id", "name"], next_id_base(payer))
    added = store.append("payer", with_ids)
    metadata = load_payer_metadata(
        feed, store.read("payer"), store.read("payer_metadata"), responses, msb_id
    )
    added_metadata = store.append("payer_metadata", metadata)
    return added, added_metadata


def sync_payers(
    store: TableStore, msb_id: int = DEFAULT_MSB_ID, country_codes: DataFrame | None = None
) -> DataFrame:
    """Full provider sync, with one report row per payer-list country.

    Countries that are unknown or fail (a payer list that does not load, or a feed
    payee whose POC fetches all failed) write nothing. ``country_codes`` (a frame
    with a ``country_code`` column) limits the sync to those countries; a
    country's result depends only on its own responses. Returns ``country_code,
    country_id, status, feed_rows, new_payers, new_metadata``.
    """
    responses = store.read("provider_response")
    if country_codes is not None:
        responses = responses.join(
            country_codes.select("country_code").distinct(), "country_code", "left_semi"
        )
    country = store.read("country")
    status = store.stage(sync_status(responses, country))
    loaded = status.where(F.col("status") == "loaded").select("country_code")
    with store.staging():
        feed = store.stage(resolved_feed(responses, country).join(loaded, "country_code", "left_semi"))
        added, added_metadata = _load(store, feed, responses, msb_id)
    feed_rows = R.parse_payer_list(responses).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    new_payer_counts = added.groupBy("country_id").agg(F.count(F.lit(1)).alias("new_payers"))
    payer_country = store.read("payer").select(F.col("id").alias("payer_id"), "country_id")
    new_meta_counts = (
        added_metadata.join(payer_country, "payer_id")
        .groupBy("country_id")
        .agg(F.count(F.lit(1)).alias("new_metadata"))
    )
    loaded_ids = status.where(F.col("status") == "loaded").select("country_code", "country_id")
    per_country = loaded_ids.join(new_payer_counts, "country_id", "left").join(
        new_meta_counts, "country_id", "left"
    ).select("country_code", "new_payers", "new_metadata")
    return (
        status.join(feed_rows, "country_code", "left")
        .join(per_country, "country_code", "left")
        .select(
            "country_code",
            "country_id",
            "status",
            F.coalesce("feed_rows", F.lit(0)).cast("long").alias("feed_rows"),
            F.coalesce("new_payers", F.lit(0)).cast("long").alias("new_payers"),
            F.coalesce("new_metadata", F.lit(0)).cast("long").alias("new_metadata"),
        )
    )


def sync_one_country(
    store: TableStore,
    country_id: int | str,
    msb_id: int,
    transport_factory: Callable[[], Transport] | None = None,
) -> DataFrame:
    """Sync one country's payers and metadata for a provider company; see ``sync_payers``.

    With a transport the provider is called first, for this country only. A country that
    is unknown or fails is reported and writes nothing.
    """
    if msb_id not in PROVIDERS:
        raise ValueError(f"no payers can be loaded from provider {msb_id}")
    if transport_factory:
        fetch_provider_responses(store, transport_factory, country_id=int(country_id))
    country = store.read("country").where(F.col("id") == int(country_id))
    return sync_payers(store, msb_id, country.select(F.col("three_char_code").alias("country_code")))


def failed_country_report(responses: DataFrame, country: DataFrame) -> DataFrame:
    """Payer-list country codes that would not load: unknown, or a failed payer list."""
    lists = R.country_list_status(responses)
    codes = country_by_code(lists, country)
    return (
        lists.join(codes, "country_code", "left")
        .where(F.col("country_id").isNull() | ~F.col("lists_ok"))
        .select(
            "country_code",
            F.when(F.col("country_id").isNull(), "unknown_country")
            .otherwise("payer_list_failed")
            .alias("reason"),
            F.when(F.col("country_id").isNull(), F.lit(0))
            .otherwise(F.col("bad_responses"))
            .cast("long")
            .alias("bad_responses"),
        )
    )


def receiving_currencies_by_country(responses: DataFrame, country: DataFrame) -> DataFrame:
    """Per country and currency, how many feed payees' chosen POCs offer it."""
    feed = resolve_country(R.payer_feed(responses), country).select(
        "country_code", "country_id", F.col("PayeeCode").alias("payee_code")
    ).distinct()
    chosen = first_matching_poc(responses).where(F.col("currency").isNotNull())
    return (
        feed.join(chosen, ["country_code", "payee_code"])
        .groupBy("country_id", "currency")
        .agg(F.count_distinct("payee_code").alias("payees"))
    )


def delivery_method_spellings(responses: DataFrame) -> DataFrame:
    """Count each delivery-method text of landed POCs; only ``CASH PICKUP`` counts."""
    pocs = R.parse_poc_list(responses).where(F.col("parsed") & F.col("pos").isNotNull())
    return pocs.groupBy(F.col("delivery_method")).agg(F.count(F.lit(1)).alias("elements")).select(
        "delivery_method",
        "elements",
        F.coalesce(F.col("delivery_method") == F.lit(R.CASH_PICKUP), F.lit(False)).alias("counted"),
    )


def approx_distinct_payees_per_country(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct payee codes per country across payer lists."""
    return R.parse_payer_list(responses).groupBy("country_code").agg(
        F.approx_count_distinct("PayeeCode", rsd=rsd).cast("long").alias("payees")
    )


def payer_contact_drift(payer_metadata: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored metadata whose address or phone differs from a feed element with its code."""
    # A payee is listed again and again, mostly alike. Equal elements are counted and meet
    # the stored rows once; what differs is then given as often as it was listed.
    feed = R.parse_payer_list(responses).where(F.col("PayeeCode").isNotNull())
    feed = feed.groupBy(F.col("PayeeCode").alias("code"), "AddressLine1", "Phone1").agg(F.count("*").alias("n"))
    stored = payer_metadata.select("payer_id", "company_id", "code", "address", "phone_number").hint("merge")
    fields = F.array(
        F.struct(F.lit("address").alias("field"), F.col("address").alias("stored"), F.col("AddressLine1").alias("feed")),
        F.struct(F.lit("phone_number").alias("field"), F.col("phone_number").alias("stored"), F.col("Phone1").alias("feed")),
    )
    return (
        feed.join(stored, "code")
        .select("payer_id", "company_id", "code", "n", F.explode(fields).alias("f"))
        .where(~F.col("f.stored").eqNullSafe(F.col("f.feed")))
        .select("payer_id", "company_id", "code", "f.field", "f.stored", "f.feed", F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))))
        .drop("col")
    )


def sync_from_provider(
    store: TableStore,
    transport_factory,
    partitions: int = 64,
    msb_id: int = DEFAULT_MSB_ID,
) -> DataFrame:
    """Fetch from the provider, land the responses, then sync the countries fetched.

    The fetch lands every response before the sync reads it (see
    ``remitgrid.sources.fetch``); the sync then runs over all landed responses of
    those countries, earlier landings included, and returns its report.
    """
    landed = fetch_provider_responses(store, transport_factory, partitions)
    return sync_payers(store, msb_id, country_codes=landed.select("country_code"))
