"""Branches that one bank probably has twice, by a join on the similarity of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitgrid.functions.text import NOT_AVAILABLE
from remitgrid.plans.upkeep import document_field
from remitgrid.sources.tables import TableStore

WORD = r"[\p{L}\p{Nd}]+"


def _words(text: Column) -> Column:
    """The words of a text in lower case; none of a missing one or of ``Not Available``."""
    return F.when(text != NOT_AVAILABLE, F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def branch_words(bank_branch: DataFrame, branch_metadata: DataFrame) -> DataFrame:
    """``bank_id, branch_id, words``: the distinct words of each branch's name and addresses.

    Branches without a word from an address are left out.
    """
    addresses = branch_metadata.select("branch_id", F.explode(_words(document_field("data", "Address"))).alias("word"))
    addresses = addresses.groupBy("branch_id").agg(F.collect_set("word").alias("address"))
    branches = bank_branch.select(F.col("id").alias("branch_id"), "bank_id", _words(F.col("name")).alias("own"))
    words = F.array_union("address", F.coalesce("own", F.array().cast("array<string>")))
    return branches.join(addresses, "branch_id").select("bank_id", "branch_id", words.alias("words"))


def may_be_alike(min_percent: int) -> Column:
    """Whether two branches that meet in a word can share ``min_percent`` of their words.

    Of each there are the number of words (``n``), the place of the word among them (``at``,
    the rarest is 0) and the ``marks``. If it is the first word they share, only words behind
    it can be shared too; each mark that only one has stands for a word that only one has.
    """
    either = F.col("n") + F.col("other_n")
    behind = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    differ = F.bit_count(F.col("marks").bitwiseXOR(F.col("other_marks")))
    # s shared words are enough if 100 * s >= min_percent * (either - s).
    return (behind * (100 + min_percent) >= either * min_percent) & ((either - differ) * (100 + min_percent) >= either * 2 * min_percent)


def likely_duplicate_branches(store: TableStore, bank_branch: DataFrame, branch_metadata: DataFrame, min_percent: int = 60) -> DataFrame:
    """Pairs of one bank's branches that share ``min_percent`` of the words either has, or more.

    Two branches so alike share one of the rarest words of each: of ``n`` words at most the
    share that may differ, and one more. Only branches that meet in such a word are compared,
    and only if their marks leave it open whether they are alike.
    """
    branches = store.stage(branch_words(bank_branch, branch_metadata))
    words = branches.select("bank_id", "branch_id", F.size("words").alias("n"), F.explode("words").alias("word"))
    counts = words.groupBy("bank_id", "word").agg(F.count("*").alias("count"))
    # Words are many, though their files are small, so they are joined by sorting, not broadcast.
    ranked = words.join(counts.hint("merge"), ["bank_id", "word"]).groupBy("bank_id", "branch_id", "n")
    # Each word sets one bit of its branch's marks.
    marks = F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(word), 64) AS int))")).alias("marks")
    ranked = ranked.agg(F.array_sort(F.collect_list(F.struct("count", "word"))).alias("words"), marks)
    # At least this many words are shared with any branch that is alike.
    needed = F.ceil(F.col("n") * min_percent / 100).cast("int")
    rarest = F.slice("words", F.lit(1), F.col("n") - needed + 1)
    rare = store.stage(ranked.select("bank_id", "branch_id", "n", "marks", F.posexplode(rarest).alias("at", "word")).withColumn("word", F.col("word.word")))
    other = rare.select("bank_id", "word", *[F.col(c).alias(f"other_{c}") for c in ("n", "marks", "at")], F.col("branch_id").alias("other_id"))
    pairs = rare.join(other.hint("merge"), ["bank_id", "word"]).where((F.col("branch_id") < F.col("other_id")) & may_be_alike(min_percent))
    pairs = pairs.select("bank_id", "branch_id", "other_id").distinct()
    sides = branches.select("branch_id", "words"), branches.select(F.col("branch_id").alias("other_id"), F.col("words").alias("other_words"))
    both = pairs.join(sides[0], "branch_id").join(sides[1], "other_id")
    shared = F.size(F.array_intersect("words", "other_words"))
    found = both.select("bank_id", "branch_id", "other_id", shared.alias("shared"), (F.size("words") + F.size("other_words") - shared).alias("either"))
    found = found.where(F.col("shared") * 100 >= F.col("either") * min_percent)
    return found.select("bank_id", "branch_id", "other_id", (F.col("shared") / F.col("either")).alias("similarity"))
