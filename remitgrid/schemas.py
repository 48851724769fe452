"""Declared schemas of the stored tables and raw inputs.

Every table is read with its schema rather than an inferred one, so a missing
column or a changed type fails at the scan instead of deep inside a join.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I = StringType(), LongType(), IntegerType()

COUNTRY = _schema(("id", L), ("name", S), ("three_char_code", S))
BANK = _schema(("id", L), ("name", S), ("country_id", L))
BANK_METADATA = _schema(("data", S), ("bank_id", L), ("company_id", L))
BANK_BRANCH = _schema(("id", L), ("name", S), ("bank_id", L), ("payment_type_code", S))
BRANCH_METADATA = _schema(("data", S), ("branch_id", L), ("company_id", L))
PAYER = _schema(("id", L), ("name", S), ("country_id", L))
PAYER_METADATA = _schema(
    ("company_id", L),
    ("payer_id", L),
    ("code", S),
    ("address", S),
    ("phone_number", S),
    ("receiving_currency", S),
    ("data", S),
)
MTO_BANK = _schema(("id", S), ("created_at", TimestampNTZType()), ("bank_id", L), ("company_id", L))
MTO_PAYER = _schema(("id", S), ("created_at", TimestampNTZType()), ("payer_id", L), ("mto_id", L))

BANK_SHEET = _schema(
    ("row_no", L), ("country_code", S), ("name", S), ("bank_code", S), ("company_id", L)
)
BRANCH_SHEET = _schema(
    ("row_no", L),
    ("country_code", S),
    ("bank_name", S),
    ("name", S),
    ("branch_code", S),
    ("address", S),
    ("city", S),
    ("state", S),
    ("district", S),
    ("routing_no", S),
    ("sheet_columns", ArrayType(StringType())),
)
PROVIDER_RESPONSE = _schema(
    ("response_id", L),
    ("endpoint", S),
    ("country_code", S),
    ("payee_code", S),
    ("status", I),
    ("body", S),
    ("fetched_at", TimestampNTZType()),
)

# Payer lists fetched again later, one row per page.
PAYER_LIST_FETCH = _schema(
    ("response_id", L),
    ("country_code", S),
    ("status", I),
    ("body", S),
    ("fetched_at", TimestampNTZType()),
)

# Rows a load could not place, kept so that nothing is dropped silently.
REJECTED_ROW = _schema(("source", S), ("row_no", L), ("country_code", S), ("reason", S))

TABLES: dict[str, StructType] = {
    "country": COUNTRY,
    "bank": BANK,
    "bank_metadata": BANK_METADATA,
    "bank_branch": BANK_BRANCH,
    "branch_metadata": BRANCH_METADATA,
    "payer": PAYER,
    "payer_metadata": PAYER_METADATA,
    "mto_bank": MTO_BANK,
    "mto_payer": MTO_PAYER,
    "bank_sheet": BANK_SHEET,
    "branch_sheet": BRANCH_SHEET,
    "provider_response": PROVIDER_RESPONSE,
    "payer_list_fetch": PAYER_LIST_FETCH,
    "rejected_row": REJECTED_ROW,
}

# The stored master-data tables, in the order parents come before children.
STORED_TABLES = (
    "country",
    "bank",
    "bank_metadata",
    "bank_branch",
    "branch_metadata",
    "payer",
    "payer_metadata",
    "mto_bank",
    "mto_payer",
)

BOOLEAN = BooleanType()
