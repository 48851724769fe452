"""Which version of a licence a notice names, alone on its line and inside longer text."""

from __future__ import annotations

import re

from remitgrid.llm import licenses
from test_corpus_operators import made_up_words

NOTICES = {
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License version 3",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2",
    "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "BSD-2-Clause": "This project is licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "This project is licensed under the BSD 3-Clause License.",
    None: "Licensed under the Apache License, Version 1.1.",
}


def _found(spark, texts):
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {i: {r.license for r in rows if r.doc_id == i} for i in range(len(texts))}


def test_the_version_of_the_notice_is_named(spark):
    prose = made_up_words(60, 30)
    headers = [(name, text) for name, text in licenses.TEMPLATES if "free software" in text]
    expected = [{name} - {None} for name in NOTICES] * 2 + [{name} for name, _ in headers]
    texts = [f"{prose}\n{notice}\n{prose}" for notice in NOTICES.values()] + [f"{prose} {notice} {prose}" for notice in NOTICES.values()]
    texts += [f"{prose}\n" + header.replace(" the ", " the\n") for _, header in headers]
    assert _found(spark, texts) == dict(enumerate(expected))


def test_lines_score_as_in_a_plain_comparison(spark):
    def bigrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:]))

    lines = [" ".join(text.split()[: len(text.split()) - cut]) for _, text in licenses.TEMPLATES for cut in (0, 1, 2, 4)]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert len({r.doc_id for r in rows}) > len(licenses.TEMPLATES)
    for row in rows:
        own = bigrams(row.notice)
        scores = [2 * len(own & bigrams(t)) / (len(own) + len(bigrams(t))) for name, t in licenses.TEMPLATES if name == row.license]
        assert abs(max(scores) - row.dice) < 1e-9
