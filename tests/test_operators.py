from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from remitgrid.operators.countries import country_by_code, filter_by_country, parse_country_id, resolve_country
from remitgrid.operators.joins import salted_join
from remitgrid.operators.projection import head_rows, preview_table
from remitgrid.operators.reconcile import except_distinct, first_per_key, new_rows_only, reconcile_outer

CANDIDATES = [("a", 1), ("a", 1), (None, 1), ("b", 2), ("b", 2), ("c", 3)]
STORED = [(None, 1), ("b", 2)]


def pairs(spark, rows):
    return spark.createDataFrame(rows, "name string, country_id long")


def test_new_rows_only_matches_missing_keys(spark):
    got = new_rows_only(pairs(spark, CANDIDATES), pairs(spark, STORED), ["name", "country_id"])
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("c", 3)]


def test_new_rows_only_other_columns_ride_along(spark):
    cand = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("b", 2, "z")], "name string, country_id long, extra string")
    got = new_rows_only(cand, pairs(spark, [("b", 2)]), ["name", "country_id"])
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, "x"), ("a", 1, "y")]


def test_except_distinct(spark):
    got = except_distinct(pairs(spark, CANDIDATES), pairs(spark, STORED))
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("c", 3)]


def test_reconcile_outer_labels(spark):
    got = reconcile_outer(pairs(spark, CANDIDATES), pairs(spark, STORED + [("z", 9)]), ["name", "country_id"])
    labels = {(r["name"], r["country_id"]): r["side"] for r in got.collect()}
    assert labels == {
        ("a", 1): "left_only",
        ("c", 3): "left_only",
        (None, 1): "both",
        ("b", 2): "both",
        ("z", 9): "right_only",
    }


def test_first_per_key_smallest_position(spark):
    rows = [(5, "k", "late"), (2, "k", "early"), (2, "k", "early"), (3, None, "n1"), (1, None, "n0")]
    df = spark.createDataFrame(rows, "row_no long, key string, v string")
    got = sorted(tuple(r) for r in first_per_key(df, ["key"], "row_no").collect())
    assert got == [(1, None, "n0"), (2, "k", "early")]


def test_country_resolution_is_exact_and_lowest_id(spark):
    country = spark.createDataFrame(
        [(1, "A", "QAB"), (7, "A old", "QAB"), (3, "C", "QCD")], "id long, name string, three_char_code string"
    )
    codes = spark.createDataFrame([("QAB",), ("qab",), ("QAB ",), ("QCD",)], "country_code string")
    got = {r["country_code"]: r["country_id"] for r in country_by_code(codes, country).collect()}
    assert got == {"QAB": 1, "qab": None, "QAB ": None, "QCD": 3}
    resolved = resolve_country(codes, country)
    assert sorted(r["country_id"] for r in resolved.collect()) == [1, 3]


def test_country_id_text(spark):
    assert parse_country_id("2") == parse_country_id(" 2") == parse_country_id("02") == 2
    with pytest.raises(ValueError):
        parse_country_id("two")
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 2)], "id long, country_id long")
    assert sorted(r.id for r in filter_by_country(df, "2").collect()) == [1, 3]


def test_head_rows_and_preview_counts(spark):
    df = spark.range(5).withColumnRenamed("id", "k")
    for n, expected in [(0, 0), (2, 2), (-2, 3), (10, 5)]:
        assert head_rows(df, n, [F.col("k")]).count() == expected
        preview = preview_table(df, ["k"], n).collect()
        assert len(preview) == expected
        assert all(r.total_rows == 5 for r in preview)
    assert [r.k for r in head_rows(df, -2, [F.col("k")]).collect()] == [0, 1, 2]


def test_negative_head_keeps_repeats_and_order(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n")], "k long, v string")
    assert [tuple(r) for r in head_rows(df, -2, ["k"]).collect()] == [(None, "n"), (1, "a"), (2, "b")]
    assert [tuple(r) for r in head_rows(df, -3, ["k"]).collect()] == [(None, "n"), (1, "a")]
    assert head_rows(df, -9, ["k"]).count() == 0


def test_salted_join_equals_plain_join(spark):
    from remitgrid.operators.joins import salted_join

    # One hot key holds most rows; a key with two lookup rows; a key with none.
    rows = spark.createDataFrame(
        [(i, "hot" if i % 4 else "two") for i in range(200)] + [(999, "none"), (1000, None)], "row_no long, k string"
    )
    lookup = spark.createDataFrame([("hot", 1), ("two", 2), ("two", 3)], "k string, v long")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted((tuple(r) for r in salted_join(rows, lookup, ["k"], how, buckets=8).collect()), key=repr)
        want = sorted((tuple(r) for r in rows.join(lookup, ["k"], how).collect()), key=repr)
        assert got == want, how


def test_salted_copies_of_a_large_lookup_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(100_000).selectExpr("id AS k", "id % 7 AS v").write.parquet(f"{tmp_path}/lookup")
    lookup, rows = spark.read.parquet(f"{tmp_path}/lookup"), spark.range(1_000_000).selectExpr("id AS n", "id % 10 AS k")
    # The lookup alone is small enough for a broadcast, its copies are not.
    rows.join(lookup, "k").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    salted_join(rows, lookup, ["k"], salt_from=["n"]).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_spread_only_redistributes_few_partition_inputs(spark):
    from remitgrid.operators.partitioning import spread

    target = spark.sparkContext.defaultParallelism
    narrow = spark.range(1000).coalesce(1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == target
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))
    wide = spark.range(1000).repartition(target + 3)
    assert spread(wide) is wide
