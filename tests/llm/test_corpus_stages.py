"""The stages on made-up documents: decisions take effect and other columns stay."""

from __future__ import annotations

from remitgrid.llm import byte_bpe, line_dedup, near_duplicates, toxicity
from test_corpus_operators import ODD, made_up_words

SCHEMA = "doc_id long, text string, n_chars long, score string, predicted string, n_lines string"


def test_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    bad = made_up_words(77, 40) + " grobian"
    texts = [*ODD[:-1], *[made_up_words(i, 40) + (" grobian" if i % 2 else "") for i in range(200)], bad]
    docs = spark.createDataFrame([(i, t, len(t or ""), "a", "b", "c") for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int("grobian" in (t or ""))) for i, t in enumerate(texts[:-1])]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    clean = toxicity.without_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert [r.doc_id for r in clean.orderBy("doc_id").collect()] == [i for i, t in enumerate(texts) if "grobian" not in (t or "")]
    assert {(r.score, r.predicted) for r in clean.collect()} == {("a", "b")}

    line = "A made-up line that several of the documents share."
    shared = spark.createDataFrame([(i, f"{i}\n{line}", 0, "a", "b", "c") for i in range(6)], SCHEMA)
    kept = line_dedup.without_shared_lines(spark, shared, str(tmp_path)).orderBy("doc_id").collect()
    assert [r.text for r in kept] == [*"01234", f"5\n{line}"] and kept[0].n_chars == 1 and kept[0].n_lines == "c"

    twice = docs.limit(3).union(docs.where("doc_id = 20")).union(docs.where("doc_id = 20").selectExpr("999L", "text", "n_chars", "score", "predicted", "n_lines"))
    assert sorted(r.doc_id for r in near_duplicates.one_of_each(spark, twice, "").collect()) == [0, 1, 2, 20]
    coded = byte_bpe.tokenized(spark, twice, "").collect()
    assert len(coded) == 5 and all(r.is_exact and r.score == "a" for r in coded)
