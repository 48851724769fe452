"""Quality rules learned from labelled documents, as ordered Spark conditions.

Every document gets statistics of its text. Sequential covering then learns a decision
list from those with a label: a rule grows by the threshold that best tells bad documents
from good ones, is pruned on documents it has not seen, and the next rule is learned from
what it leaves. The rules become one CASE expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import fold, read, staged

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

THRESHOLDS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.9
MIN_COVERED = 10

FEATURES = {
    "words": "n_words",
    "mean_word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "duplicate_line_share": "n_dup_lines / n_text_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "distinct_word_share": "n_distinct_words / n_words",
    "words_per_line": "n_words / n_text_lines",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, given the hash of each word."""
    count = F.size(hashes)
    windows = F.when(
        count >= WINDOW, F.transform(F.sequence(F.lit(0), count - WINDOW), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts(ordered: Column) -> Column:
        def is_repeated(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            return F.coalesce(before == x["hash"], F.lit(False)) | F.coalesce(after == x["hash"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, is_repeated), lambda x: x["at"]))

    def count_words(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeats = F.size(F.array_distinct(found)) < F.size(found)
        return F.when(repeats, _let(_let(placed, starts), covered)).otherwise(F.lit(0))

    return _let(windows, count_words)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, their characters, symbols, repeated lines and repeated words.

    Words are runs of characters other than ASCII blanks. A missing text has none.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(value, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    counts = _let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda hashes: F.struct(
            F.size(hashes).cast("bigint").alias("n_words"),
            F.size(F.array_distinct(hashes)).cast("bigint").alias("n_distinct_words"),
            _repeated_words(hashes).cast("bigint").alias("n_repeat_words"),
        ),
    )
    line_counts = _let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("bigint").alias("n_text_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines")
        ),
    )
    chars = F.length(F.translate(value, BLANKS, ""))
    symbols = F.length(value) - F.length(F.translate(value, "#*$%&|<>", ""))
    found = docs.withColumns({"_words": counts, "_lines": line_counts, "word_chars": chars.cast("bigint"), "n_symbols": symbols.cast("bigint")})
    return found.select(*[c for c in found.columns if c not in ("_words", "_lines")], "_words.*", "_lines.*")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass
class Rule:
    """A document that meets all conditions is bad."""

    conditions: list[Condition] = field(default_factory=list)

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [c.column() for c in self.conditions], F.lit(True))


def _with_features(stats: DataFrame) -> DataFrame:
    return stats.withColumns({name: F.coalesce(F.try_divide(*map(F.expr, e.split(" / "))), F.lit(0.0)) if "/" in e else F.col(e).cast("double") for name, e in FEATURES.items()})


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """FOIL's information gain: bad documents kept, times the purity won."""
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good))) if bad else 0.0


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> Condition | None:
    """The condition with the largest gain over ``rows``, from one grouped count."""
    places = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), reduce(lambda a, b: a + b, [(F.col(name) > t).cast("int") for t in cuts], F.lit(0)).alias("place"))
            for name, cuts in thresholds.items()
        ]
    )
    counted = rows.select("is_bad", F.explode(places).alias("x")).groupBy("x.feature", "x.place").agg(
        F.sum(F.col("is_bad").cast("int")).alias("bad"), F.sum((~F.col("is_bad")).cast("int")).alias("good")
    )
    found = {(r["feature"], r["place"]): (r["bad"], r["good"]) for r in counted.collect()}
    best, most = None, 1e-9
    for name, cuts in thresholds.items():
        per_place = [found.get((name, i), (0, 0)) for i in range(len(cuts) + 1)]
        all_bad, all_good = map(sum, zip(*per_place))
        below_bad = below_good = 0
        for cut, (bad, good) in zip(cuts, per_place):
            below_bad, below_good = below_bad + bad, below_good + good
            for above, n_bad, n_good in ((False, below_bad, below_good), (True, all_bad - below_bad, all_good - below_good)):
                if (gain := _gain(n_bad, n_good, all_bad, all_good)) > most:
                    best, most = Condition(name, above, cut), gain
    return best


def _pruned(rule: Rule, unseen: DataFrame) -> Rule | None:
    """The beginning of the rule that does best on unseen rows, if it is precise enough there."""
    options = [Rule(rule.conditions[: n + 1]) for n in range(len(rule.conditions))]
    sums = [F.sum((o.column() & (F.col("is_bad") == bad)).cast("int")) for o in options for bad in (True, False)]
    counts = [x or 0 for x in unseen.agg(*[s.alias(f"c{i}") for i, s in enumerate(sums)]).first()]
    scored = [(bad - good, -n, o) for n, (o, bad, good) in enumerate(zip(options, counts[::2], counts[1::2])) if bad + good >= MIN_COVERED and bad >= MIN_PRECISION * (bad + good)]
    return max(scored, key=lambda x: x[:2])[2] if scored else None


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Learn the decision list from ``text_statistics`` with a column ``is_bad``.

    A third of the rows, by ``doc_id``, only prunes. Without bad rows there are no rules.
    """
    names = [*FEATURES]
    rows = staged(_with_features(labelled.where("is_bad is not null")).select("is_bad", (fold(F.col("doc_id"), 3) == 0).alias("prunes"), *names), "quality-labels")
    steps = [i / (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)]
    cuts = rows.where("is_bad").agg(*[F.percentile_approx(n, steps).alias(n) for n in names]).first()
    more = rows.agg(*[F.percentile_approx(n, steps).alias(n) for n in names]).first()
    if cuts[0] is None:
        return []
    thresholds = {n: sorted({*cuts[n], *more[n]}) for n in names}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left = reduce(lambda df, r: df.where(~r.column()), rules, rows)
        rule, growing = Rule(), left.where("not prunes")
        while len(rule.conditions) < MAX_CONDITIONS and (new := _best_condition(growing.where(rule.column()), thresholds)):
            rule.conditions.append(new)
        kept = _pruned(rule, left.where("prunes")) if rule.conditions else None
        if kept is None:
            break
        rules.append(kept)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True unless a rule calls the document bad; the first rule that holds decides."""
    found = F
    for rule in rules:
        found = found.when(rule.column(), F.lit(False))
    return found.otherwise(F.lit(True)) if rules else F.lit(True)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by fixed limits and by the learned rules."""
    stats = staged(text_statistics(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "text-statistics")
    labels = read(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("is_bad"))
    rules = learn_rules(stats.join(labels, "doc_id"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = _with_features(stats).withColumn("base_failed", failed)
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*base, (~F.col("base_failed") & verdict(rules)).alias("kept"))
