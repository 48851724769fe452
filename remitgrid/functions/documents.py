"""JSON metadata documents of banks, branches and payers.

Documents are built with ``to_json(struct(...))``: the struct fixes the key order
and null fields are left out. Stored documents were written by other tools with
other spacing and escapes, so documents are compared on a canonical form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitgrid.functions.text import code_to_text, fill_not_available, scrub_utf8

# Constant fields of a bank document.
BANK_PAYEE_CODE = "TRG"
BANK_AGENCY_NAME = "Agency Name"
BANK_POC_ID = ""

# Optional branch sheet columns and the document key each becomes, in document order.
BRANCH_FIELDS = (
    ("branch_code", "BranchCode"),
    ("address", "Address"),
    ("city", "City"),
    ("state", "State"),
    ("district", "District"),
    ("routing_no", "RoutingNumber"),
)

# Company that branch documents belong to.
BRANCH_COMPANY_ID = 7


def canonical_json(c: Column | str) -> Column:
    """Document text in canonical form, for equality as parsed JSON.

    Parsing to VARIANT and printing again sorts keys and normalises spacing,
    escapes and numbers; text that does not parse is kept as it is.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.to_json(F.try_parse_json(c)), c)


def bank_document(title: Column, bank_code: Column, country_code: Column) -> Column:
    """Six-key bank document from a title-cased name; missing values are ``nan``."""
    return F.to_json(
        F.struct(
            scrub_utf8(code_to_text(title)).alias("BankName"),
            scrub_utf8(code_to_text(bank_code)).alias("BankCode"),
            F.lit(BANK_PAYEE_CODE).alias("PayeeCode"),
            F.lit(BANK_AGENCY_NAME).alias("SubPayeeAgencyName"),
            F.lit(BANK_POC_ID).alias("pocID"),
            scrub_utf8(code_to_text(country_code)).alias("DestinationCountryISOCode"),
        )
    )


def branch_document(title: Column, sheet_columns: Column, values: dict[str, Column]) -> Column:
    """Branch document with a key only for the optional columns the sheet has.

    ``sheet_columns`` lists the columns of the row's sheet; a listed column with a
    missing value gives ``Not Available``, an unlisted one gives no key at all
    (``to_json`` omits null fields).
    """
    fields = [fill_not_available(title).alias("BranchName")]
    for column, key in BRANCH_FIELDS:
        present = F.array_contains(sheet_columns, F.lit(column))
        fields.append(
            F.when(present, scrub_utf8(fill_not_available(values[column]))).alias(key)
        )
    return F.to_json(F.struct(*fields))
