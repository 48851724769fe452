"""Rollout plans, likely duplicates and column rules against plain versions."""

from __future__ import annotations

import json
import random
from itertools import combinations

from conftest import write_tables
from remitgrid.plans import similar_branches
from remitgrid.sources.tables import TableStore


def _greedy(cities: dict[int, set[str]], reached: set[str]) -> list[tuple[int, int, int, int]]:
    """Bank after bank, always the one that adds most."""
    plan, left = [], set().union(*cities.values()) - reached
    while left:
        bank = min(cities, key=lambda b: (-len(cities[b] & left), b))
        gain = len(cities[bank] & left)
        left -= cities[bank]
        plan.append((len(plan) + 1, bank, gain, len(left)))
    return plan


def test_likely_duplicates_equal_comparing_all_branches(spark, base_dir):
    chance, words = random.Random(3), [f"w{i}" for i in range(14)]
    branches, documents = [], []
    for i in range(1, 161):
        branches.append((i, chance.choice(["Not Available", "Main-Branch!", " ".join(chance.choices(words, k=3)).title()]), i % 4, "D"))
        for _ in range(chance.choice([0, 1, 1, 2])):
            address = chance.choice(["Not Available", "É 5", ", ".join(chance.choices(words, k=chance.randint(1, 6))).upper()])
            documents.append((json.dumps({"Address": address}), i, 7))
    store = TableStore.fresh(spark, write_tables(spark, base_dir, bank_branch=branches, branch_metadata=documents))
    sets = {}
    for i, name, bank, _ in branches:
        own = [json.loads(d)["Address"] for d, b, _ in documents if b == i]
        found = {w for a in own if a != "Not Available" for w in a.lower().replace(",", " ").split()}
        if found:
            sets[i] = bank, found | (set() if name == "Not Available" else set(name.lower().replace("-", " ").replace("!", "").split()))
    expected = []
    for (a, (bank, x)), (b, (other, y)) in combinations(sets.items(), 2):
        if bank == other and 5 * len(x & y) >= 3 * len(x | y):
            expected.append((bank, a, b, len(x & y) / len(x | y)))
    rows = similar_branches.likely_duplicate_branches(store, store.read("bank_branch"), store.read("branch_metadata")).collect()
    assert expected and sorted(map(tuple, rows)) == sorted(expected)


def test_few_unlike_branches_are_compared(spark):
    chance, sets = random.Random(3), []
    for _ in range(150):
        sets.append(set(chance.sample(range(60), chance.randint(2, 8))))
        sets.append(sets[-1] ^ {chance.randrange(60)})

    def side(words: set[int], other: set[int]) -> tuple[int, int, int]:
        """The number of words, the place of the first shared one, and the marks."""
        return len(words), sorted(words).index(min(words & other)), sum(1 << w for w in words)

    pairs = [(x, y) for i, x in enumerate(sets) for y in sets[:i] if x & y]
    rows = spark.createDataFrame([(*side(x, y), *side(y, x)) for x, y in pairs], "n int, at int, marks long, other_n int, other_at int, other_marks long")
    passed = [r[0] for r in rows.select(similar_branches.may_be_alike(60)).collect()]
    alike = [100 * len(x & y) >= 60 * len(x | y) for x, y in pairs]
    # With a bit for every word, the marks decide alone.
    assert any(alike) and passed == alike
