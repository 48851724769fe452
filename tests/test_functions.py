from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remitgrid.functions.documents import bank_document, branch_document, canonical_json
from remitgrid.functions.text import code_to_text, fill_not_available, scrub_utf8, title_case


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_title_case_examples(spark):
    values = ["o'neil BANK", "al-rajhi", "1st national", "são PAULO", None, "", "  two  spaces ", "ΤΡΆΠΕΖΑ ΞΕΝΆΡΗΣ"]
    got = [r[0] for r in one_column(spark, values).select(title_case("x")).collect()]
    assert got == ["O'Neil Bank", "Al-Rajhi", "1St National", "São Paulo", None, "", "  Two  Spaces ", "Τράπεζα Ξενάρης"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0xFF, exclude_categories=("Cs",))), min_size=1, max_size=40))
def test_title_case_equals_python_title_on_latin1(spark, texts):
    got = [r[0] for r in one_column(spark, texts).select(title_case("x")).collect()]
    assert got == [t.title() for t in texts]


def test_title_case_is_idempotent(spark):
    values = ["mIxEd cAsE-name o'brien", "ÉCOLE d'été", "банк ВОСТОК"]
    once = one_column(spark, values).select(title_case("x").alias("x"))
    twice = once.select(title_case("x").alias("x"))
    assert once.collect() == twice.collect()


def test_scrub_utf8_drops_lone_surrogate_bytes(spark):
    # Made-up invalid text: the bytes of a lone surrogate between two letters.
    df = spark.sql("SELECT CAST(x'61EDA08062' AS STRING) AS x UNION ALL SELECT 'Nôskíqüá' UNION ALL SELECT NULL")
    got = [r[0] for r in df.select(scrub_utf8("x")).collect()]
    assert got == ["ab", "Nôskíqüá", None]


def test_code_and_fill(spark):
    df = one_column(spark, [None, "007", "12.0", ""])
    got = df.select(code_to_text("x"), fill_not_available("x")).collect()
    assert [tuple(r) for r in got] == [("nan", "Not Available"), ("007", "007"), ("12.0", "12.0"), ("", "")]


def test_bank_document_key_order_and_missing_values(spark):
    df = spark.createDataFrame([("Acme Bank", None, "QEL")], "t string, code string, cc string")
    doc = df.select(bank_document(F.col("t"), F.col("code"), F.col("cc"))).first()[0]
    assert list(json.loads(doc).items()) == [
        ("BankName", "Acme Bank"),
        ("BankCode", "nan"),
        ("PayeeCode", "TRG"),
        ("SubPayeeAgencyName", "Agency Name"),
        ("pocID", ""),
        ("DestinationCountryISOCode", "QEL"),
    ]


def test_branch_document_absent_column_versus_missing_value(spark):
    rows = [
        ("Main", ["name", "bank_name", "state"], None, "X"),
        ("Main", ["name", "bank_name", "city"], None, "X"),
    ]
    df = spark.createDataFrame(rows, "t string, cols array<string>, city string, state string")
    values = {c: F.lit(None).cast("string") for c in ["branch_code", "address", "district", "routing_no"]}
    values.update(city=F.col("city"), state=F.col("state"))
    docs = [json.loads(r[0]) for r in df.select(branch_document(F.col("t"), F.col("cols"), values)).collect()]
    assert docs[0] == {"BranchName": "Main", "State": "X"}
    assert docs[1] == {"BranchName": "Main", "City": "Not Available"}


def test_canonical_json_ignores_spacing_escapes_and_key_order(spark):
    spaced = '{"BankName": "S\\u00e3o", "pocID": ""}'
    compact = '{"pocID":"","BankName":"São"}'
    broken = '{"BankName": NaN'
    got = [r[0] for r in one_column(spark, [spaced, compact, broken]).select(canonical_json("x")).collect()]
    assert got[0] == got[1]
    assert got[2] == broken


def test_scrub_utf8_keeps_replacement_characters_of_the_text(spark):
    made_up = b"a\xef\xbf\xbdb\xed\xa0\x80c\xef\xb7\x90" + b"1"
    df = spark.createDataFrame([(bytearray(made_up),)], "x binary").selectExpr("cast(x as string) x")
    assert df.select(scrub_utf8("x").cast("binary")).first()[0] == b"a\xef\xbf\xbdbc\xef\xb7\x901"
