"""Each corpus operator against a plain version of what it computes, on small odd tables."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from remitgrid.llm import (
    byte_bpe,
    decontamination,
    language_id,
    licenses,
    line_dedup,
    quality_rules,
    token_counts,
    toxicity,
)

SCHEMA = "doc_id long, text string, score string, _lost string"
RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
TIKTOKEN = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})


def made_up_words(seed: int, n: int) -> str:
    """Invented prose: words drawn by a seed, so that texts of other seeds share next to none."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(n))


ODD = ["", None, " \n\t ", "a", "''re 're  \n\n x", "é日本🎉 " * 30, "x" * 3000, made_up_words(1, 9000)]


def frame(spark, texts):
    """Texts with ids, a null id at the end, and columns that share names with results."""
    rows = [(i, text, "kept", "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "kept", "kept")], SCHEMA)


def test_tokens_equal_those_of_the_library_and_decode_to_the_text(spark):
    found = byte_bpe.encode_texts(frame(spark, ODD), RANKS, decoded="decoded").collect()
    assert len(found) == len(ODD) + 1
    for row in found:
        assert list(memoryview(bytes(row.token_ids)).cast("I")) == TIKTOKEN.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_bpe.encode_texts(frame(spark, []).limit(0), RANKS).count() == 0


def test_appended_text_keeps_the_tokens_of_its_prefixes():
    encoder = byte_bpe.PrefixEncoder(byte_bpe.Vocabulary(RANKS))
    start = encoder.last_tokens(b"unbeliev")
    assert encoder.last_tokens(b"unbelievable", start) == encoder.last_tokens(b"unbelievable")


def test_token_tree_follows_random_edits():
    known, draw = byte_bpe.PieceIds(byte_bpe.Vocabulary(RANKS)), random.Random(3)

    def count(pieces):
        known.pieces(["".join([p]) for p in pieces if p not in known])
        return sum(len(known[p]) for p in pieces) // 4

    for _ in range(300):
        text = "".join(draw.choice("ab 'resl\n\t 12") for _ in range(draw.choice((0, 5, 900))))
        tree = token_counts.TokenTree(known.split(text), count, known.split)
        for _ in range(3):
            start = draw.randint(0, len(text))
            end = draw.randint(start, min(len(text), start + draw.choice((0, 2, 300))))
            new = "".join(draw.choice("a 're\n1") for _ in range(draw.randint(0, 5)))
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text() == text and tree.n_tokens == len(TIKTOKEN.encode_ordinary(text))


def test_redacted_counts(spark):
    texts = [*ODD, "write to made.up@example.org or call +44 1234 567890 now"]
    rows = {r.doc_id: r for r in token_counts.count_with_redactions(frame(spark, texts), RANKS).collect()}
    last = rows[len(ODD)]
    assert last.n_edits == 2
    assert last.n_tokens_redacted == len(TIKTOKEN.encode_ordinary("write to <email> or call <number> now"))


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(spark):
    draw = random.Random(5)
    repeats = [" ".join(draw.choice("ab") for _ in range(n)) for n in (7, 8, 9, 30, 200)]
    texts = [*ODD, *repeats, "| a |\n| a |\n \n \n|a|", "a b\x00c \x85d", "w " * 500]
    found = quality_rules.text_statistics(frame(spark, texts)).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_statistics(r.text), r.text


def test_learned_rules_tell_bad_documents(spark):
    # Made-up documents: the bad ones are full of symbols.
    texts = [made_up_words(i, 40).replace(" ", " ### " if i % 4 == 0 else " ") for i in range(400)]
    stats = quality_rules.text_statistics(frame(spark, texts)).where("doc_id is not null")
    rules = quality_rules.learn_rules(stats.withColumn("is_bad", stats["doc_id"] % 4 == 0))
    judged = quality_rules._with_features(stats).select("doc_id", quality_rules.verdict(rules).alias("kept")).collect()
    assert rules and all(r.kept == (r.doc_id % 4 != 0) for r in judged)
    assert quality_rules.learn_rules(stats.selectExpr("*", "false as is_bad")) == []


def test_shared_lines(spark):
    long, other = "  This made-up line is in many documents, again and again.\t", made_up_words(9, 12)
    texts = [*ODD, *[f"start {i}\n{long if i % 2 else long.upper()}\n{other if i < 4 else i}" for i in range(7)]]
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        gone = [n for n, line in enumerate(lines) if i < len(texts) - 1 and "many documents" in line.lower()]
        kept = "\n".join(line for n, line in enumerate(lines) if n not in gone)
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == (None if text is None else kept, len(lines), len(gone))
        assert found[i]._lost == "kept"


def test_perfect_hash_has_no_gaps_and_knows_strangers():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), np.uint64)
    mine, others = keys[:4000], keys[4000:]
    index = line_dedup.LineIndex.build(mine[:, 0], mine[:, 1], np.arange(4000), np.arange(4000))
    index = line_dedup.LineIndex.unpack(index.pack())
    slots = index.slots(mine[:, 0], mine[:, 1])
    assert sorted(slots) == list(range(4000)) and (index.counts[slots] == np.arange(4000)).all()
    assert (index.slots(others[:, 0], others[:, 1]) == -1).all()


def test_benchmark_leaks(spark):
    items = [(i, made_up_words(100 + i, 30)) for i in range(5)] + [(8, None), (9, ""), (None, "no id")]
    edited = items[1][1].split()
    edited[7], edited[19] = "other", "words"
    texts = [*ODD, made_up_words(7, 200) + " " + items[0][1] + " the end", " ".join(edited), made_up_words(8, 300)]
    found = decontamination.find_leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    scores = {(r.doc_id, r.item_id): r.score for r in found}
    assert scores.keys() == {(len(ODD), 0), (len(ODD) + 1, 1)} and scores[len(ODD), 0] == 1 > scores[len(ODD) + 1, 1] > 0.7


def test_leaks_with_many_replaced_words(spark):
    # Made-up copies: 15 to 25% of an item's words are replaced, each time by another draw.
    draw, items, texts = random.Random(4), [made_up_words(200 + i, 40) for i in range(20)], []
    for i, item in enumerate(items * 6):
        words = item.split()
        for place in draw.sample(range(40), (6, 8, 10)[i % 3]):
            words[place] = f"new{i}x{place}"
        texts.append(" ".join(words))
    scores = decontamination.align(pa.array(texts), pa.array(items * 6))
    expected = {(i, i % 20) for i in range(len(texts)) if scores[i] >= decontamination.MIN_SCORE}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # An item that most documents hold whole makes all its seeds frequent.
    found = decontamination.find_leaks(frame(spark, texts + items[:1] * 200), benchmark).collect()
    assert len(expected) > 100
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(len(texts) + i, 0) for i in range(200)}


def test_short_and_long_items_are_found_side_by_side(spark):
    # Made-up items of one, two, four and 5,000 words; "qu" is an everyday word in these texts.
    items = ["Zyxwort", "quartz vyx", "four made-up words", made_up_words(300, 5000), "qu"]
    texts = [made_up_words(400 + i, 300) + " qu " + made_up_words(500 + i, 20) for i in range(30)]
    for i, held in enumerate(("zyxwort", "Quartz, vyx!", items[2])):
        texts[i] += f" {held} " + made_up_words(600 + i, 150)
    texts += ["quartz", "vyx quartz", "made up", "start " + items[3] + " end", " ".join(items[3].split()[1000:4000])]
    found = decontamination.find_leaks(frame(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    scores = {(r.doc_id, r.item_id): round(r.score, 1) for r in found}
    assert scores == {(0, 0): 1, (1, 1): 1, (2, 2): 1, (33, 3): 1, (34, 3): 0.6}
    # Only the long item has long passages.
    assert all(len(r.passage) < 200 for r in found if r.item_id < 3)


def test_alignment_equals_the_plain_recurrence():
    draw = random.Random(2)
    pairs = [["".join(draw.choice("ab c") for _ in range(draw.choice((0, 1, n, 9 * n)))) for n in (40, 20)] for _ in range(80)]
    got = decontamination.align(*map(pa.array, zip(*pairs)))
    for (passage, item), score in zip(pairs, got):
        a, b = passage.split(), item.split()
        table, best = np.zeros((len(b) + 1, len(a) + 1), int), 0
        for i, j in np.ndindex(len(b), len(a)):
            step = table[i, j] + (2 if a[j] == b[i] else -1)
            table[i + 1, j + 1] = max(0, step, table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert score == pytest.approx(table.max() / (2 * max(1, len(b))))


def test_toxic_words_are_found_with_their_place(spark):
    # "grobian" stands for an insult in these made-up documents.
    texts = [made_up_words(i, 60) for i in range(200)]
    texts = [t + (" Grobian " + made_up_words(i + 500, 5) if i % 2 else "") for i, t in enumerate(texts)]
    chain = toxicity.learn_chain(texts, [i % 2 == 1 for i in range(200)])
    unseen = [*ODD[:-1], "Ünseen prose", "Ünseen grobian prose"]
    rows = {r.doc_id: r for r in toxicity.score_toxicity(frame(spark, unseen), chain).collect()}
    assert [d for d, r in rows.items() if r.predicted] == [len(unseen) - 1]
    (span,) = rows[len(unseen) - 1].toxic_spans
    assert unseen[-1].encode()[span.start : span.end] == b"grobian"
    assert len(toxicity.learn_chain([], []).known) == 0


def test_marginals_equal_a_sum_over_all_taggings():
    chain = toxicity.ToxicityChain(np.zeros(0, np.uint64), np.zeros(0), -1.0, np.array([[0.2, -0.3], [0.1, 0.9]]))
    scores, places = np.array([-1.0, 2.0, -1.0, -1.0, 0.5, -1.0]), np.array([1, 4])
    total, toxic = 0.0, np.zeros(6)
    for tags in np.ndindex(*[2] * 6):
        weight = np.exp(sum(scores[i] for i in range(6) if tags[i]) + sum(chain.moves[a, b] for a, b in zip(tags, tags[1:])))
        total, toxic = total + weight, toxic + weight * np.array(tags)
    assert chain.marginals(places, scores[places], 6) == pytest.approx((toxic / total)[places])


def test_languages(spark):
    # Two made-up languages that use other letter pairs.
    texts = [" ".join(random.Random(i).choices(("thing", "ough", "with") if i % 2 else ("schein", "über", "keit"), k=30)) for i in range(40)]
    labelled = spark.createDataFrame([(t, "one" if i % 2 else "two") for i, t in enumerate(texts)] + [(None, "one"), ("x", None)], "text string, lang string")
    prototypes = language_id.learn_prototypes(labelled)
    rows = {r.doc_id: r for r in language_id.predict_language(frame(spark, ["though with", "scheinkeit", "", None, "12 ?!"]), prototypes).collect()}
    assert [rows[i].lang_pred for i in range(5)] == ["one", "two", "und", "und", "und"]
    assert language_id.predict_language(frame(spark, ["a"]), {}).first().lang_pred == "und"


def test_licence_notices(spark):
    texts = [*ODD, "Code.\nReleased  under the MIT License!\nmore", "license under which all version software", "licensed under the apache license version 2 0"]
    rows = licenses.scan_licenses(frame(spark, texts).select("doc_id", "text")).collect()
    assert {(r.doc_id, r.license, r.dice) for r in rows} == {(len(ODD), "MIT", 1.0), (len(ODD) + 2, "Apache-2.0", 1.0)}


def test_licence_notices_over_lines_and_inside_them(spark):
    header = next(t for _, t in licenses.TEMPLATES if t.startswith("This program is free"))
    permission = next(t for _, t in licenses.TEMPLATES if t.startswith("Permission is hereby"))
    wrapped = lambda text: "# " + "\n# ".join(textwrap.wrap(text, 60))
    prose = made_up_words(3, 60)
    texts = [
        f"{prose}\n{wrapped(header)}\n{prose}",
        f"{prose} Released under the MIT License. {prose}",
        f"Copyright\n\n{wrapped(permission)}\n{prose}",
        wrapped(header.replace("version 3", "version 2")),
        f"{prose} licensed under the Apache License, version 1.1 {prose} released under the MIT Press imprint {prose}",
    ]
    rows = licenses.scan_licenses(frame(spark, texts).select("doc_id", "text")).collect()
    assert {(r.doc_id, r.license, r.dice) for r in rows} == {(0, "GPL-3.0", 1.0), (1, "MIT", 1.0), (2, "MIT", 1.0), (3, "GPL-2.0", 1.0)}
    assert next(r.notice for r in rows if r.doc_id == 1) == "released under the mit license"
