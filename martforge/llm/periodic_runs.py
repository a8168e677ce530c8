"""Stretches of a text in which the same words come again and again.

A run is a stretch of words with a smallest period q (words q apart are equal)
that is at least `least` words and `repeats` periods long and that can't be
extended on either side. Looping output of a generator and pasted blocks are
runs; a text without them stays as it is.

Two equal stretches that are preceded and followed by different words are a
maximal pair. If a pair lies p apart and is l words long, the text has period p
from the start of the first to the end of the second, l + p words, and no
further. So the pairs with l >= (repeats - 1) * p and l + p >= least are the
runs; those of the same stretch belong to multiples of its smallest period.

All pairs are found in one walk over the tree of common prefixes of a text's
suffixes, from the longest prefix to the shortest. Only prefixes long enough for
a run are visited, so texts that repeat no such prefix cost one look at their
hashed word windows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.windows import join_windows, span_hashes, string_bytes, text_blocks, word_spans

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_IN_WORD = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


def least_overlap(least: int, repeats: int) -> int:
    """The shortest pair that any run can consist of."""
    return min(max((repeats - 1) * p, least - p) for p in range(1, least + 1))


def repeating_texts(words: np.ndarray, text_words: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the texts in which some `size` words in a row occur twice."""
    windows, starts = join_windows(words, text_words, size, short=False)
    text = np.repeat(np.arange(len(text_words) - 1), np.diff(starts))
    order = np.lexsort((windows, text))
    text, windows = text[order], windows[order]
    return np.unique(text[1:][(text[1:] == text[:-1]) & (windows[1:] == windows[:-1])])


def sorted_suffixes(words: np.ndarray, text_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start words of all suffixes in sorted order, text by text, and how many words each shares with the next.

    Ranks of stretches of 1, 2, 4, ... words are made from those half as long.
    """
    n = len(words)
    text = np.repeat(np.arange(len(text_words) - 1), np.diff(text_words))
    end = text_words[1:][text]
    order = np.lexsort((words, text))
    new = np.ones(n, bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(new)
    levels, size = [rank], 1
    while not new.all():
        after = np.arange(n) + size
        inside = after < end
        key = rank * (n + 1)
        key[inside] += rank[after[inside]]
        order = np.argsort(key, kind="stable")
        new[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        levels.append(rank)
        size *= 2
    shared = np.zeros(max(n - 1, 0), np.int64)
    first, second = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], 0)
        same = (first < n) & (second < n) & (ranks[np.minimum(first, n)] == ranks[np.minimum(second, n)])
        step = same * (1 << level)
        shared, first, second = shared + step, first + step, second + step
    return order, shared


def runs_of(words: np.ndarray, text_words: np.ndarray, least: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs in the texts, by start, then period.

    Prefixes are visited from the longest. Each joins two neighbouring groups
    of suffixes, whose starts are kept in order, and the smaller group looks up
    partners in the larger one. Stretches that overlap by more than half lie whole
    periods apart, so all but the first of them follow the same word: to the left of a start
    only the farthest one within reach can follow another word, and to the right
    either all do or none does.
    """
    order, shared = sorted_suffixes(words, text_words)
    before = np.append(-1, np.unique(words, return_inverse=True)[1][:-1])
    before[text_words[:-1]] = -1
    deep = np.flatnonzero(shared >= least_overlap(least, repeats))
    deep = deep[np.argsort(-shared[deep], kind="stable")]
    before, start_of = before.tolist(), order.tolist()
    groups: dict[int, tuple[int, int, list[int]]] = {}  # by the first and the last place of each group in sorted order
    found: dict[tuple[int, int], int] = {}
    for place, length in zip(deep.tolist(), shared[deep].tolist()):
        first, _, some = groups.get(place) or (place, place, [start_of[place]])
        _, last, more = groups.get(place + 1) or (place + 1, place + 1, [start_of[place + 1]])
        few, many = (some, more) if len(some) < len(more) else (more, some)
        reach = length // (repeats - 1)
        pairs = []
        for at in few:
            own = before[at]
            k = bisect_left(many, at - reach)
            if k < len(many) and many[k] < at and before[many[k]] != own:
                pairs.append((many[k], at))
            k = bisect_right(many, at)
            while k < len(many) and many[k] <= at + reach and before[many[k]] != own:
                pairs.append((at, many[k]))
                k += 1
        for start, other in pairs:
            period, end = other - start, other + length
            if end - start >= least:
                found[start, end] = min(period, found.get((start, end), period))
        for at in few:
            insort(many, at)
        groups[first] = groups[last] = (first, last, many)
    return sorted(((start, end, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24, repeats: int = 3) -> DataFrame:
    """One row per row of docs: (id_col, runs, collapsed).

    runs holds the (start, length, period) of each run, counted in words from 0,
    by start and then period. collapsed is the text after each run lost all but
    its first period, with one space between words. Words are separated by ASCII
    white space. Null and empty texts have no runs and become empty. Repeated
    rows, also those without an id, each keep a row. `repeats` is 3 at least.
    """
    if repeats < 3 or least < 1:
        raise ValueError("a run repeats its period at least 3 times")
    size = least_overlap(least, repeats)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                yield pa.RecordBatch.from_arrays([block.column("id"), *shorten(block.column("text"))], ["id", "runs", "collapsed"])

    def shorten(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        data, text_starts = string_bytes(texts)
        starts, ends, text_words = word_spans(data, text_starts, _IN_WORD)
        hashes = span_hashes(data, starts, ends)
        plain = pc.utf8_trim(pc.replace_substring_regex(texts, r"[\x20\x09-\x0D]+", " "), " ")
        runs: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        chosen = repeating_texts(hashes, text_words, size)
        if not len(chosen):
            return pa.array(runs, RUNS), plain
        words = np.concatenate([hashes[text_words[t] : text_words[t + 1]] for t in chosen])
        bounds = np.append(0, np.cumsum(np.diff(text_words)[chosen]))
        change = np.zeros(len(words) + 1, np.int64)
        for start, end, period in runs_of(words, bounds, least, repeats):
            own = int(np.searchsorted(bounds, start, "right")) - 1
            runs[chosen[own]].append({"start": start - int(bounds[own]), "length": end - start, "period": period})
            change[start + period] += 1
            change[end] -= 1
        stays = np.cumsum(change)[:-1] == 0
        shorter = plain.to_pylist()
        for k, t in enumerate(chosen):
            if runs[t]:
                own = shorter[t].split(" ")
                shorter[t] = " ".join([own[i] for i in np.flatnonzero(stays[bounds[k] : bounds[k + 1]])])
        return pa.array(runs, RUNS), pa.array(shorter, plain.type)

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
