"""Operators that read texts, on rows made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from martforge.llm.decontaminate import find_leaks
from martforge.llm.licenses import scan_licenses
from martforge.llm.near_dedup import near_duplicates, shingle_counts
from martforge.llm.quality import fit_lines, fit_quality, line_figures, score_quality
from martforge.llm.queries import URL_RULES
from martforge.llm.token_counts import PATTERN, read_ranks, section_tokens
from martforge.llm.toxicity import score_toxicity
from martforge.llm.url_filter import judge_urls
from martforge.llm.windows import word_windows

KIND = "doc_id long, text string, score string, id string"  # the last two clash with names used inside
ODD = [(900, None, None, None), (901, "", "x", "y"), (902, "...", None, None), (None, "a row without an id", None, None), (903, "é" * 300_000, None, None)]


def prose(rng, words):
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.randrange(3000)}x" for _ in range(words)]


def test_windows_depend_on_words_only():
    texts = pa.array(["The cat, sat on: the MAT now", None, "the cat sat on the mat now", "two words", ""])
    hashes, at = word_windows(texts, 5)
    assert np.diff(at).tolist() == [3, 0, 3, 1, 0]
    assert (hashes[:3] == hashes[3:6]).all() and len(set(hashes.tolist())) == 4
    assert (word_windows(texts.slice(2), 5)[0] == hashes[3:]).all()


def test_typographic_marks_and_scripts_without_spaces():
    hashes, at = word_windows(pa.array(["an \u201cidiot\u201d\u2026 \u2013 \u00bfno?", 'an "idiot"... - no', "l\u2019\u00e9t\u00e9", "\u65e5\u672c\u8a9e\u306ex1", "\u0939\u093f\u0928\u094d\u0926\u0940 \U0001f642 a"]), 1)
    assert np.diff(at).tolist() == [3, 3, 2, 5, 2] and (hashes[:3] == hashes[3:6]).all()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(prose(rng, 150)), None, None) for i in range(60)]
    shared = " ".join(prose(rng, 60))  # a passage that many documents hold doesn't make them copies
    rows += [(100 + i, shared + " " + " ".join(prose(rng, 100)), None, None) for i in range(40)]
    for i in range(80):
        words = rows[i % 20][1].split()
        for _ in range(rng.choice([0, 1, 2, 12])):
            words[rng.randrange(len(words))] = "changed"
        rows.append((200 + i, "  ".join(words).upper(), None, None))
    rows += [*ODD, rows[0], (905, "short text", None, None), (906, "Short: text!", None, None)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, KIND)).collect()}
    assert len(got) == len({r[0] for r in rows})
    assert got[905].class_id == got[906].class_id == 905 and got[900].class_id == got[902].class_id
    texts = {i: t for i, t, *_ in rows if i is not None and i < 900}
    sets = {i: frozenset(shingle_counts(pa.array([t]), 5)[0].tolist()) for i, t in texts.items()}
    alike = [(a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a in sets for b in sets if a < b]
    close = [got[a].class_id == got[b].class_id for a, b, s in alike if s >= 0.85]
    assert len(close) > 100 and sum(close) >= 0.99 * len(close)
    assert not any(got[a].class_id == got[b].class_id for a, b, s in alike if s < 0.3)
    assert sum(r.kept for r in got.values()) == len({r.class_id for r in got.values()})


def test_pairs_in_a_crowd_are_linked(spark):
    rng = random.Random(5)
    base = prose(rng, 300)

    def edited(words, number, changes):
        words = list(words)
        for at in rng.sample(range(300), changes):
            words[at] = f"own{number}x{at}"
        return " ".join(words)

    rows = [(i, edited(base, i, 6), None, None) for i in range(1200)]  # each is 0.7 similar to most others
    rows += [(2000 + i, edited(rows[i][1].split(), 2000 + i, 4), None, None) for i in range(10)]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, KIND)).collect()}
    assert [i for i in range(10) if got[2000 + i] != got[i]] == []
    sets = [frozenset(shingle_counts(pa.array([t]), 5)[0].tolist()) for _, t, *_ in rows]
    alone = [i for i in range(10, 60) if max(len(sets[i] & s) / len(sets[i] | s) for s in sets if s is not sets[i]) < 0.78]
    assert all(got[i] == i for i in alone)


def test_leaks_and_reworded_questions(spark):
    question = "If a shop sells 12 pens to Anna for 3 dollars each, how much money does Anna pay for 12 pens in total?"
    other = question.replace("12", "40").replace("Anna", "Peter").replace("3 dollars", "7 euros")
    chance = question.replace("12 pens to", "9 pens to").replace("Anna pay for 12", "Peter pay for 15")
    rng = random.Random(4)
    text = " ".join(prose(rng, 80))
    rows = [(1, f"{text}. {question} {text}", None, None), (2, f"{text}. {other} {text}", None, None), (3, text, None, None), (4, chance, None, None), (5, "Which one is it?", None, None), *ODD]
    benchmark = spark.createDataFrame([(1, question), (2, "which one is it"), (3, None), (None, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in find_leaks(spark.createDataFrame(rows, KIND), benchmark).collect()}
    assert got == {(1, 1): False, (2, 1): True, (5, 2): False}
    assert find_leaks(spark.createDataFrame([], KIND), benchmark).count() == 0
    assert find_leaks(spark.createDataFrame(rows, KIND), benchmark.limit(0)).count() == 0


def test_leaks_with_names_that_begin_sentences(spark):
    question = "Tom has 5 apples in a bag. Tom buys 1,000 more in New York. How many apples does he have now?"
    asked = [question.replace("Tom", "Anna").replace("5", "17").replace("1,000", "900").replace("New York", "Paris"), "Tom has apples and many more in the bag he has now"]
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    got = find_leaks(spark.createDataFrame([(i, f"Some words. {text} And others.", None, None) for i, text in enumerate(asked)], KIND), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.reworded) for r in got] == [(0, 1, True)]


def test_leaks_with_a_changed_value(spark):
    question = "A farmer fills 5 baskets with ripe apples every morning and sells 5 baskets at the market before noon each day"
    sums = "If one jar holds 3 plums and one box on the upper shelf holds 5 plums then how many are there"
    rows = [(1, question.replace("sells 5", "sells 6"), None, None), (2, sums.replace("3", "4").replace("5", "4"), None, None)]
    benchmark = spark.createDataFrame([(1, question), (2, sums)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(rows, KIND), benchmark).collect()} == {(1, 1), (2, 2)}


def test_leaks_of_sums_and_short_questions(spark):
    text = " ".join(prose(random.Random(6), 40))
    items = ["Compute 12 * 4 + 3 - 8 / 2 + 7 * 5", "What is the capital of France?", "Paris"]
    rows = [(i, f"{text}. {item} {text}", None, None) for i, item in enumerate(items)]
    rows += [(3, f"{text}. Compute 11 * 4 + 3 - 8 / 2 + 7 * 6 {text}", None, None), (4, f"{text}. What is the capital of Spain? {text}", None, None)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.reworded for r in find_leaks(spark.createDataFrame(rows, KIND), benchmark).collect()}
    assert got == {(0, 0): False, (1, 1): False}


def test_toxicity_weighs_clauses_and_learns_words(spark):
    rng = random.Random(5)
    rows = [(1, "You are a stupid idiot.", None, None), (2, "They are not stupid.", None, None), (3, "I will kill you!", None, None), (4, "We kill time.", None, None), *ODD]
    alone = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, KIND)).collect()}
    assert len(alone) == len({r[0] for r in rows}) and alone[1] > 0.7 > alone[2] and alone[3] > alone[4] and alone[4] < 0.3
    assert alone[900] == alone[901] == alone[902] == alone[903] == 0
    docs, labels = [], []
    for i in range(400):  # "zorblax" is an insult made up for the test
        words = prose(rng, 60)
        if i % 5 == 0:
            words[10] = words[30] = "zorblax"
        docs.append((i, " ".join(words), None, None))
        labels.append((i, int(i % 5 == 0)) if i < 300 else (None, 1))
    scored = score_toxicity(spark.createDataFrame(docs, KIND), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored)


def test_threats_count_if_aimed_at_someone(spark):
    toxic = ["I will kill you.", "Ich werde dich töten.", "We will destroy all of you."]  # made up for the test
    clean = ["Beat the eggs. You can burn the sugar. Then beat the cream. They burn wood. Beat the dough."]
    rows = [(i, text, None, None) for i, text in enumerate(toxic + clean)]
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, KIND)).collect()}
    assert [scores[i] >= 0.3 for i in range(4)] == [True, True, True, False]
    docs = spark.createDataFrame([(i, f"word{i} stupid thing", None, None) for i in range(40)], KIND)
    labels = spark.createDataFrame([(i, 0) for i in range(40)], "doc_id long, toxic int")
    assert all(r.score < 0.3 for r in score_toxicity(docs, labels).collect())


def test_an_insult_in_quotation_marks(spark):
    texts = ["You are an \u201cidiot\u201d\u2026", "Du bist ein \u00bbTrottel\u00ab.", "\u00a1Eres un est\u00fapido!"]  # made up for the test
    assert all(r.score >= 0.3 for r in score_toxicity(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], KIND)).collect())


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, "A line.", None, None), *ODD], KIND)
    for known in ([], [(1, 1)]):
        model = fit_quality(docs, spark.createDataFrame(known, "doc_id long, quality int"))
        got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
        assert got[1] == 0.7 and got[900] == got[901] == 0


def test_quality_on_held_out_documents(spark):
    rng = random.Random(6)

    def document(good):
        lines = [" ".join(prose(rng, 12)).capitalize() + "." for _ in range(6)]
        return "\n".join(lines if good else lines[:1] + [line.replace(" ", " ||| $$ ") for line in lines[1:]])

    rows = [(i, document(i % 3 > 0), None, None) for i in range(300)]
    docs = spark.createDataFrame([*rows, *ODD], KIND)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    got = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None and 200 <= r.doc_id < 300]) > 0.97
    assert {r.score for r in got if r.doc_id in (900, 901)} == {0}


def test_licences(spark):
    rows = [(1, "Text.\nlicensed under the APACHE license version 2.0\nmore", None, None), (2, "Licensed under CC BY-NC 4.0.", None, None), (3, "They licensed it to everyone.", None, None), *ODD]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, KIND)).collect()}
    assert len(got) == len(rows)
    assert [got[i].licenses for i in (1, 2, 3, 900, 901, 902, 903)] == [["Apache-2.0"], ["CC-BY-NC-4.0"], [], [], [], [], []]
    notice = got[1].notices[0]
    assert rows[0][1][notice.start : notice.stop].strip().startswith("licensed under")


def test_licences_within_other_words(spark):
    header = (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    )
    prose_around = "word " * 500 + "and this work is licensed under the GNU General Public License, version 3, as " + "word " * 500
    texts = ["Copyright (c) 2020 Example. Released under the MIT License.", header, prose_around, "It was released under the old rules of the public library."]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], KIND)).collect()}
    assert [got[i].licenses for i in range(4)] == [["MIT"], ["Apache-2.0"], ["GPL-3.0"], []]
    assert texts[0][got[0].notices[0].start : got[0].notices[0].stop] == "Released under the MIT License"


def test_licence_headers_and_positions(spark):
    texts = {
        "MIT": "\u0130\u0130\u0130 caf\u00e9\n// SPDX-License-Identifier: MIT\ncode", "GPL-3.0": "# This program is free software: you can redistribute it and/or modify\n# it under the terms "
        "of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.",
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:",
    }
    got = scan_licenses(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts.values())], KIND)).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [[name] for name in texts]
    for r, text in zip(got, texts.values()):
        assert all("icen" in (found := text.encode()[n.start : n.stop].decode()) or "Redistribution" in found for n in r.notices)


@pytest.mark.parametrize("ends_in", [False, True])
def test_tokens_of_given_sections(spark, ends_in):
    """Against a look at each token's own text; \u00fc and the smiley have several bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    texts = [("title\u00fcber body \U0001f642 of the text", [0, 5, 12]), ("one field", []), ("lines\nhere", None), ("", [0, 3]), ("clamped", [-1, 3, 99, None, 3])]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, begins array<int>")
    got = section_tokens(rows, path, ends_in=ends_in, starts_col="begins").orderBy("doc_id", "section").collect()
    for i, (text, starts) in enumerate(texts):
        inside = [6] if starts is None else sorted({s for s in starts if s and 0 < s < len(text)})
        edges, want, at = [0, *inside, len(text)], [0] * (len(inside) + 1), 0
        edge_bytes = [len(text[:e].encode()) for e in edges]
        for token in encoder.encode_ordinary(text):
            size = len(encoder.decode_single_token_bytes(token))
            place = at + size - 1 if ends_in else at
            want[max(k for k in range(len(want)) if edge_bytes[k] <= place)] += 1
            at += size
        assert [(r.start, r.stop, r.tokens) for r in got if r.doc_id == i] == list(zip(edges, edges[1:], want))


@pytest.mark.parametrize("ends_in", [False, True])
def test_section_tokens_add_up(spark, ends_in):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = [(1, "Erste Zeile\n\n  zweite — Zeile 🙂\nend", None, None), (2, "\n", None, None), *ODD]
    got = {}
    for r in section_tokens(spark.createDataFrame(rows, KIND), path, ends_in=ends_in).orderBy("doc_id", "section").collect():
        got.setdefault(r.doc_id, []).append(r)
    for i, text, *_ in rows:
        if i is not None:
            assert sum(r.tokens for r in got[i]) == len(encoder.encode_ordinary(text or ""))
            assert "".join((text or "")[r.start : r.stop] for r in got[i]) == (text or "")
    assert [rows[0][1][r.start : r.stop] for r in got[1]] == ["Erste Zeile\n", "\n", "  zweite — Zeile 🙂\n", "end"]


def test_urls_equal_plain_prefix_rules(spark):
    rng = random.Random(7)
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'A.b.'])}{rng.choice(['Example', 'other'])}.{rng.choice(['org', 'com', 'net', 'ORG'])}"
            f"{rng.choice(['', '/', '/es', '/es/', '/en/1', '/en/12?x', '/fr/a#b', '/de/', '?q=/de/', '/en/2'])}" for _ in range(500)]
    urls += [None, "", "no scheme", "a://b://c/", "x://", "x://org/\n/fr", "x://com./fr/"]

    def expected(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        host = rest[: min((rest + c).index(c) for c in "/?#")]
        path = rest[len(host) :]
        path = path[: min((path + c).index(c) for c in "?#")]
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
        fits = [r for r in URL_RULES if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        return host, path, rule, URL_RULES.get(rule, "allow")

    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), URL_RULES).collect()
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: expected(u) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], KIND)
    model = fit_lines(*line_figures(pa.array(["a good line", "@@ ## $$"])), np.array([True, False]))
    for found in (near_duplicates(docs), score_toxicity(docs), score_quality(docs, model), scan_licenses(docs), section_tokens(docs)):
        assert found.count() == 0
