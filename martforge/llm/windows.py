"""Hashes of words and of word windows, computed on whole Arrow string columns.

A word is a run of letters, digits and their accents, compared in lower case.
Scripts written without spaces have a word for each character. The hash of a
word depends on its bytes alone, so equal words get equal hashes on every
executor and in every run.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
# Code points of scripts without spaces: Thai to Myanmar, Khmer, kana, and ideographs.
UNSPACED = ((0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))
BETWEEN, PART, ALONE = range(3)  # what a character is to words
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _power_table(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length-1) modulo 2**64."""
    if base not in _powers or len(_powers[base]) < length:
        steps = np.full(max(length, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base]


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text starts (one more entry ends the last)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


@cache
def character_kinds() -> np.ndarray:
    """What each code point is to words."""
    kinds = np.array([chr(c).isalnum() or unicodedata.category(chr(c))[0] == "M" for c in range(0x20000)], np.uint8)
    kinds = np.append(kinds, np.zeros(0x110000 - len(kinds), np.uint8))
    for low, high in UNSPACED:
        kinds[low : high + 1] *= ALONE
    kinds[0x20000:0x40000] = ALONE
    return kinds


def byte_kinds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the character of each byte of UTF-8 is to words, and the first bytes of those that are words alone."""
    table = character_kinds()
    kinds = table[data]
    first = np.flatnonzero(data >= 0xC0)
    if not len(first):
        return kinds, first
    size = 2 + (data[first] >= 0xE0) + (data[first] >= 0xF0)
    code = data[first].astype(np.int64) & (0x7F >> size)
    for k in range(1, 4):
        longer = size > k
        code[longer] = (code[longer] << 6) | (data[first[longer] + k] & 0x3F)
    own = table[code]
    for k in range(4):
        kinds[first[size > k] + k] = own[size > k]
    return kinds, first[own == ALONE]


def word_spans(data: np.ndarray, text_starts: np.ndarray, is_word: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word number of each text (one more entry ends the last).

    `is_word` may say for each byte whether it belongs to words, in place of the rule above.
    """
    kinds, alone = byte_kinds(data) if is_word is None else (is_word[data], np.empty(0, np.int64))
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kinds != BETWEEN
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if len(alone):
        after = alone + 2 + (data[alone] >= 0xE0) + (data[alone] >= 0xF0)
        begins[alone], begins[after] = True, inside[after]
    cuts = text_starts[text_starts < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    ends_here = inside[:-1] & (~inside[1:] | begins[1:])
    return starts, np.flatnonzero(ends_here) + 1, np.searchsorted(starts, text_starts)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; spans are ascending and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    inverse = pow(_BASE, -1, 1 << 64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        low, high = starts[first], ends[last - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, high - low)[: high - low], out=sums[1:])
        at, to = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[to] - sums[at]) * _power_table(inverse, high - low)[at]
        first = last
    return mix(out)


def join_windows(words: np.ndarray, text_words: np.ndarray, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of `size` words inside one text, and the first window of each text.

    With `short`, a text of 1 to size-1 words has one window: all its words.
    """
    counts = np.diff(text_words)
    sums = np.zeros(len(words), np.uint64)
    for j in range(min(size, len(words))):
        factor = np.uint64(pow(_BASE, j + 1, 1 << 64))
        sums[: len(words) - j] += words[j:] * factor
    full = np.maximum(counts - size + 1, 0)
    few = (counts > 0) & (counts < size) if short else np.zeros(len(counts), bool)
    windows = np.concatenate([[0], np.cumsum(full + few)])
    at = np.arange(windows[-1]) + np.repeat(text_words[:-1] - windows[:-1], full + few)
    out = sums[at]
    for k in np.flatnonzero(few):
        own = words[text_words[k] : text_words[k + 1]]
        out[windows[k]] = sum(int(w) * pow(_BASE, j + 1, 1 << 64) for j, w in enumerate(own)) % (1 << 64)
    return mix(out), windows


def word_windows(texts: pa.Array, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word windows of the texts, and the first window of each text."""
    data, text_starts = string_bytes(pc.utf8_lower(texts))
    starts, ends, text_words = word_spans(data, text_starts)
    return join_windows(span_hashes(data, starts, ends), text_words, size, short)


def text_blocks(batch: pa.RecordBatch, text: str = "text", most_bytes: int = 1 << 20):
    """Slices of a record batch of about `most_bytes` of text each, so that the
    arrays built for one slice stay small; a longer text is alone in its slice."""
    _, starts = string_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most_bytes, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last
