"""Licence notices in documents, found by comparing lines and passages with licence templates.

A line and a template are compared by the Dice coefficient of their word bigrams: twice
the shared ones over the sum of both. It cannot reach the limit when one has many more
bigrams than the other, so a line meets only the templates of about its size.

Notices also run over several lines or stand inside a longer one. So windows of words, at
least as long as the template, are compared in the same way wherever its bigrams gather.

Licences have much wording in common. A notice must therefore give the version that the
template gives, and where several licences resemble it, only the best one counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitgrid.llm.common import read

MIN_DICE = 0.8

# Notices by which authors put a text under a licence, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "This project is licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "This project is licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    # The clause that sets this licence apart from the one with two clauses.
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
]


def _bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    pairs = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda i: F.concat_ws(" ", F.slice(words, i, 2)))
    return F.when(F.size(words) > 1, F.array_distinct(pairs)).otherwise(F.array().cast("array<string>"))


def _version(template: str) -> str:
    """The first number of a template and the word before it, with blanks around; else nothing.

    A last part of 0 may be left out of a notice: version 2.0 is also version 2.
    """
    found = re.search(r"([^\W\d_]+)[\W_]+(\d+(?:\.[1-9]\d*)?)", template.lower())
    return f" {found[1]} {found[2].replace('.', ' ')} " if found else ""


def _gives(notice: Column, version: str | Column) -> Column:
    """Whether normalised words hold a template's version, or it has none."""
    return F.contains(F.concat(F.lit(" "), notice, F.lit(" ")), F.lit(version) if isinstance(version, str) else version)


def _needed_words(templates: list[tuple[str, list[str], str]], min_dice: float) -> list[str]:
    """Words of which a line that resembles any of the templates holds at least one.

    A line may lack a third or so of a template's bigrams. So for each template the longest
    words are taken until more bigrams than that hold one of them.
    """
    needed: set[str] = set()
    for _, bigrams, _ in templates:
        spare = len(bigrams) * (1 - min_dice / (2 - min_dice))
        words, lacking = sorted({w for b in bigrams for w in b.split()}, key=lambda w: (len(w), w)), set()
        while len(lacking) <= spare:
            needed.add(word := words.pop())
            lacking |= {b for b in bigrams if word in b.split()}
    return sorted(w for w in needed if not any(other != w and other in w for other in needed))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column, templates: list[tuple[str, str]], min_dice: float) -> Column:
    """Windows of the words that resemble a template, as ``license``, ``dice`` and ``notice``.

    Windows start and end with a bigram of the template. Of several from one start the best
    counts, and of overlapping ones of several licences too.
    """
    known = []
    for name, template in templates:
        own = re.findall(r"[^\W_]+", template.lower())
        known.append((name, sorted({f"{a} {b}" for a, b in zip(own, own[1:])}), _version(template)))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    placed = F.transform(pairs, lambda pair, i: F.struct(pair.alias("pair"), i.alias("at")))
    hits = F.filter(placed, lambda hit: hit["pair"].isin(sorted({b for _, bigrams, _ in known for b in bigrams})))

    def resembling(hits: Column, name: str, bigrams: list[str], version: str) -> Column:
        size, least = len(bigrams), math.ceil(len(bigrams) * min_dice - 1e-9)
        longest = int(size * (2 - min_dice) / min_dice + 1e-9)

        def best(own: Column, start: Column, i: Column) -> Column:
            def longer(state: Column, hit: Column) -> Column:
                # A bigram that the window already holds counts once, on either side.
                again = hit["before"] >= start["at"]
                shared, repeats = state["shared"] + F.when(again, 0).otherwise(1), state["repeats"] + F.when(again, 1).otherwise(0)
                span = hit["at"] - start["at"] + 1 - repeats
                dice = F.when(span <= longest, 2 * shared / (F.greatest(span, F.lit(size)) + size)).otherwise(F.lit(0.0))
                better = dice > state["dice"]
                end = F.when(better, hit["at"]).otherwise(state["end"])
                return F.struct(shared.alias("shared"), repeats.alias("repeats"), F.greatest(dice, state["dice"]).alias("dice"), end.alias("end"))

            zero = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("repeats"), F.lit(0.0).alias("dice"), F.lit(0).alias("end"))
            found = F.aggregate(F.slice(own, i + 1, 2 * longest), zero, longer)
            return F.struct(F.lit(name).alias("license"), found["dice"].alias("dice"), start["at"].alias("at"), found["end"].alias("end"))

        def scored(own: Column) -> Column:
            # Only where enough bigrams follow closely can a window reach the limit.
            dense = lambda hit, i: F.coalesce(F.get(own, i + least - 1)["at"] - hit["at"] < 2 * longest, F.lit(False))
            return F.filter(F.transform(own, lambda hit, i: F.when(dense(hit, i), best(own, hit, i))), lambda s: s["dice"] >= min_dice)

        def before(own: Column) -> Column:
            last = lambda i: F.get(own, i - 1)
            return F.transform(own, lambda hit, i: F.struct(hit["at"].alias("at"), F.when(last(i)["pair"] == hit["pair"], last(i)["at"]).otherwise(-1).alias("before")))

        own = F.filter(hits, lambda hit: hit["pair"].isin(bigrams))
        found = _with(F.array_sort(own), lambda own: _with(F.array_sort(before(own)), scored))
        notice = lambda s: F.array_join(F.slice(words, s["at"] + 1, s["end"] - s["at"] + 2), " ").alias("notice")
        notices = F.transform(found, lambda s: F.struct(s["license"].alias("license"), s["dice"].alias("dice"), notice(s), s["at"].alias("at"), s["end"].alias("end")))
        return F.filter(notices, lambda s: _gives(s["notice"], version))

    def best_of_each_place(found: Column) -> Column:
        def beaten(s: Column) -> Column:
            return F.exists(found, lambda o: (o["license"] != s["license"]) & (o["dice"] > s["dice"]) & (o["at"] <= s["end"]) & (o["end"] >= s["at"]))

        kept = F.filter(found, lambda s: ~beaten(s))
        return F.transform(kept, lambda s: F.struct(s["license"].alias("license"), s["dice"].alias("dice"), s["notice"].alias("notice")))

    return _with(_with(hits, lambda hits: F.concat(*[resembling(hits, *template) for template in known])), best_of_each_place)


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE, text: str = "text") -> DataFrame:
    """One row per document and licence whose template one of its lines or passages resembles.

    Adds ``license``, ``dice`` (of the best one) and ``notice`` (its words, normalised:
    lower case, with one blank for all between words). Documents without a notice, and
    missing texts, have no row. Of equally good ones the last in the alphabet is shown.
    """
    known = []
    for name, template in templates:
        words = re.findall(r"[^\W_]+", template.lower())
        known.append((name, sorted({" ".join(pair) for pair in zip(words, words[1:])}), _version(template)))
    least = min(len(b) for _, b, _ in known) * min_dice / (2 - min_dice)
    most = max(len(b) for _, b, _ in known) * (2 - min_dice) / min_dice
    literal = F.array(*[F.struct(F.lit(n).alias("license"), F.array(*map(F.lit, b)).alias("bigrams"), F.lit(len(b)).alias("size"), F.lit(v).alias("version")) for n, b, v in known])

    normal = F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}\n]+", " ")
    lines = F.array_distinct(F.transform(F.split(normal, "\n"), lambda line: F.trim(line)))
    # A line has at most as many distinct bigrams as blanks; it may have fewer, so only the
    # lower bound holds before they are counted.
    blanks = lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    longer = F.filter(lines, lambda line: blanks(line) >= least)

    def compare(line: Column) -> Column:
        def scores(own: Column) -> Column:
            fits = lambda t: (F.size(own) >= t["size"] * min_dice / (2 - min_dice)) & (F.size(own) <= t["size"] * (2 - min_dice) / min_dice)
            dice = lambda t: 2 * F.size(F.array_intersect(own, t["bigrams"])) / (F.size(own) + t["size"])
            scored = F.transform(F.filter(literal, fits), lambda t: F.struct(dice(t).alias("dice"), t["license"].alias("license"), t["version"].alias("version")))
            likely = F.filter(scored, lambda s: (s["dice"] >= min_dice) & _gives(line, s["version"]))
            best = _with(likely, lambda found: F.filter(found, lambda s: s["dice"] == F.array_max(found)["dice"]))
            return F.transform(best, lambda s: F.struct(s["license"].alias("license"), s["dice"].alias("dice"), line.alias("notice")))

        return F.flatten(F.transform(F.array(_bigrams(F.split(line, " "))), scores))

    # Most texts lack every word without which no template can be matched.
    lower = F.lower(F.col(text))
    may_match = reduce(lambda a, b: a | b, [F.contains(lower, F.lit(word)) for word in _needed_words(known, min_dice)])
    words = F.split(F.trim(F.regexp_replace(normal, r"\s+", " ")), " ")
    passages = _with(words, lambda words: _windows(words, templates, min_dice))
    found = docs.where(may_match).withColumn("_found", F.explode(F.concat(F.flatten(F.transform(longer, compare)), passages)))
    keys = [c for c in docs.columns if c not in (text, "license", "dice", "notice")]
    best = F.max_by("_found", F.struct(F.col("_found.dice"), F.col("_found.notice"))).alias("_found")
    return found.groupBy(*keys, F.col("_found.license").alias("license")).agg(best).select(*keys, "license", "_found.dice", "_found.notice")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that the documents' own notices name."""
    return scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))
