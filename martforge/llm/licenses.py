"""Licence notices in documents, by similarity to the wording of known ones.

A line, or a paragraph of several lines, is compared with the templates by the
Dice coefficient of their word bigrams, case and punctuation aside. Two texts of
very different lengths cannot be similar, so only templates of a fitting number
of bigrams are compared. Notices with other words around them are found as runs of
words that begin and end with bigrams of a template and hold enough of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martforge.llm.documents import id_and_text
from martforge.llm.windows import join_windows, span_hashes, string_bytes, text_blocks, word_spans, word_windows

# Customary notices by the licences' SPDX names.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": [
        "The MIT License (MIT)",
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
}
for _name, _notices in TEMPLATES.items():
    _notices.append(f"SPDX-License-Identifier: {_name}")


def _find_runs(
    data: np.ndarray, text_starts: np.ndarray, taken: list[tuple[int, int]], templates: list[tuple[str, frozenset]], known: np.ndarray, threshold: float
) -> list[tuple[int, int, str, float]]:
    """(first byte, end byte, licence, similarity) of the runs of words most similar to a template, none overlapping another or a taken span."""
    begins, ends, words_at = word_spans(data, text_starts)
    bigrams, at = join_windows(span_hashes(data, begins, ends), words_at, 2, short=False)
    text = np.repeat(np.arange(len(text_starts) - 1), np.diff(at))
    word = np.arange(len(bigrams)) - at[text] + words_at[text]
    free = np.ones(len(begins), bool)
    for start, stop in taken:
        free[slice(*np.searchsorted(begins, [start, stop]))] = False
    hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, bigrams), len(known) - 1)] == bigrams)
    hits = hits[free[word[hits]] & free[word[hits] + 1]]
    runs = []
    for name, template in templates:
        own = hits[np.isin(bigrams[hits], np.fromiter(template, np.uint64))]
        # A run of n bigrams that shares m with a template of t is at most 2 m / (n + t) similar, and m is at most n and t.
        least = max(1, int(np.ceil(threshold * len(template) / (2 - threshold) - 1e-9)))
        most = int(len(template) * (2 - threshold) / threshold + 1e-9)
        if len(own) < least:
            continue
        first, last = own[: len(own) - least + 1], own[least - 1 :]
        for k in np.flatnonzero((last - first < most) & (text[first] == text[last])):
            held, best = set(), (0.0, 0, 0)
            stop = min(first[k] + most, at[text[first[k]] + 1])
            behind = first[k]
            for hit in own[k : np.searchsorted(own, stop)]:
                held.update(bigrams[behind : hit + 1].tolist())
                behind = hit + 1
                best = max(best, (2 * len(held & template) / (len(held) + len(template)), len(held), int(hit)))
            if best[0] >= threshold:
                runs.append((*best[:2], int(word[first[k]]), int(word[best[2]]) + 2, name))
    found = []
    for score, _, low, high, name in sorted(runs, key=lambda run: (-run[0], -run[1], run[2])):
        if free[low:high].all():
            free[low:high] = False
            found.append((int(begins[low]), int(ends[high - 1]), name, score))
    return found


def find_notices(texts: pa.Array, templates: list[tuple[str, frozenset]], threshold: float) -> list[tuple[int, int, int, str, float]]:
    """(text, first byte, end byte, licence, similarity) of each line, paragraph or run of words whose best template reaches the threshold.

    A paragraph counts only if none of its lines does, and a run only outside of both.
    """
    data, text_starts = string_bytes(pc.ascii_lower(texts))  # other letters may change their length
    low, high = min(len(t) for _, t in templates), max(len(t) for _, t in templates)
    known = np.array(sorted(frozenset().union(*(t for _, t in templates))), np.uint64)
    blank = np.flatnonzero((data[:-1] == 10) & (data[1:] == 10)) + 2
    lines = np.union1d(np.flatnonzero(data == 10) + 1, text_starts)
    paragraphs = np.union1d(blank, text_starts)
    found: list[tuple[int, int, str, float]] = []
    for cuts in (lines, paragraphs):
        taken = np.array([start for start, *_ in found], np.int64)
        begins, ends, words_at = word_spans(data, cuts)
        bigrams, at = join_windows(span_hashes(data, begins, ends), words_at, 2)
        size = np.diff(at)
        # Of sizes a and b, at most 2 min(a, b) / (a + b) can be reached.
        fits = (size >= low * threshold / (2 - threshold)) & (size <= 2 * high * (2 - threshold) / threshold)
        hits = np.concatenate([[0], np.cumsum(known[np.minimum(np.searchsorted(known, bigrams), len(known) - 1)] == bigrams)])
        for k in np.flatnonzero(fits & (hits[at[1:]] - hits[at[:-1]] >= threshold / 2 * size)):
            own = set(bigrams[at[k] : at[k + 1]].tolist())
            best = max(
                ((2 * len(own & t) / (len(own) + len(t)), name) for name, t in templates
                 if 2 * min(len(own), len(t)) >= threshold * (len(own) + len(t))),
                default=(0, ""),
            )
            start, stop = int(cuts[k]), int(cuts[k + 1])
            if best[0] >= threshold and np.searchsorted(taken, start) == np.searchsorted(taken, stop):
                found.append((start, stop, best[1], best[0]))
    found += _find_runs(data, text_starts, [(start, stop) for start, stop, *_ in found], templates, known, threshold)
    text = np.searchsorted(text_starts, [start for start, *_ in found], "right") - 1
    return sorted((int(k), start - int(text_starts[k]), stop - int(text_starts[k]), *notice) for k, (start, stop, *notice) in zip(text, found))


def scan_licenses(
    docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (id_col, licenses, notices).

    `licenses` are the different names found, in order; `notices` has for each
    notice its licence, its first and end byte and its similarity. Both are empty
    where there is none, as in null and empty texts. A row without an id gets a
    negative one made from its text.
    """
    named = [(name, text) for name, texts in templates.items() for text in texts]
    bigrams, at = word_windows(pa.array([text for _, text in named]), 2)
    sets = [(name, frozenset(bigrams[a:b].tolist())) for (name, _), a, b in zip(named, at[:-1], at[1:])]
    notice = pa.struct([("license", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("similarity", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                notices: list[list] = [[] for _ in range(block.num_rows)]
                for text, start, stop, name, score in find_notices(block.column("text"), sets, threshold):
                    notices[text].append({"license": name, "start": start, "stop": stop, "similarity": score})
                names = [sorted({n["license"] for n in own}) for own in notices]
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), pa.array(names, pa.list_(pa.string())), pa.array(notices, pa.list_(notice))], ["id", "licenses", "notices"]
                )

    kind = "id long, licenses array<string>, notices array<struct<license: string, start: long, stop: long, similarity: double>>"
    return id_and_text(docs, id_col, text_col).mapInArrow(scan, kind).withColumnRenamed("id", id_col)
