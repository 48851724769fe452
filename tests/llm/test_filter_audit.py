"""The filter audit against one that applies the filters document by document."""

from __future__ import annotations

import re
from itertools import permutations

from remitgrid.llm import filter_audit

DOCS = "doc_id bigint, text string, lang string, removed string"
LABELS = "doc_id bigint, quality int, toxic int"


def _plain(docs, labels):
    """Rows of the audit, by filtering each document in turn."""
    seen, fails, parts = set(), [], {}
    for row in sorted(docs, key=lambda r: (r[0] is None, r[0] or 0, r[2] or "")):
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        parts.setdefault(row[2] or "", []).append(({f for f in failed if failed[f]}, labels.get(row[0], (None, None))))
    rows = []
    for part, fails in parts.items():
        shapley, own = dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left, gone = list(fails), []
            for step, f in enumerate(order, 1):
                out = [x for x in left if f in x[0]]
                left = [x for x in left if f not in x[0]]
                redundant, alone = sum(f in x[0] for x in gone), sum(x[0] == {f} for x in fails)
                gone += out
                shapley[f] += len(out)
                own.append([part, "".join(order), step, len(left), len(out), redundant, alone, sum(x[1][0] == 1 for x in out), sum(x[1][1] == 1 for x in out), f])
        rows += [(*r[:-1], shapley[r[-1]]) for r in own]
    return sorted(rows)


def test_audit_equals_filtering_in_turn(spark):
    long = " ".join(f"word{i}" for i in range(200))
    texts = [None, "", long, long, long + " #", "spam " * 300, ("Spam " * 300).strip(), long.upper(), long[:-8], long, " \x0b ", long + " end", "A|b"]
    docs = [(i, text, ["en", "de", None, ""][i % 4], "x") for i, text in enumerate(texts)]
    docs += [(None, long, "en", "x"), (None, "alone", "fr", "x")]
    labels = {2: (1, 0), 3: (1, 1), 4: (0, 1), 5: (1, None), 99: (1, 1)}
    rows = filter_audit.failure_counts(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(k, *v) for k, v in labels.items()], LABELS))
    assert sorted(map(tuple, filter_audit.audit_filters(rows).collect())) == _plain(docs, labels)


def test_no_documents_give_no_audit(spark):
    rows = filter_audit.failure_counts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS))
    assert filter_audit.audit_filters(rows).collect() == []
