"""Quality of documents by labelling their lines with a conditional random field.

Every line is good or bad. What speaks for either are figures of the line and of
its two neighbours (symbols, capitals, digits, repetition, word lengths) and the
label of the line before. The chances of a line being good, given the whole
document, are averaged by line length into the document's score.

Labels exist for documents only. Lines first take their document's label; then
those lines of bad documents that the model finds good are relabelled, and it is
fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.training import labelled_sample
from martforge.llm.windows import join_windows, span_hashes, string_bytes, text_blocks, word_spans

MOST_LABELLED = 3_000
TRAINING_LINES = 50  # longer documents are cut into sequences of so many lines for fitting
STEPS = 100
FIGURES = 20


def _flags(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


SYMBOLS, MARKS, ENDS, CAPITALS, DIGITS = map(_flags, ("#$%&*+/<=>@[\\]^_`{|}~", "!?", ".", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"))


def line_figures(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Figures of each line that isn't empty, its length in bytes, and the first line of each text."""
    data, text_starts = string_bytes(texts)
    cuts = np.union1d(np.flatnonzero(data == 10) + 1, text_starts)
    begins, stops = cuts[:-1], cuts[1:].copy()
    if len(data):
        stops -= data[stops - 1] == 10
    begins, stops = begins[stops > begins], stops[stops > begins]
    length = stops - begins
    first = np.searchsorted(begins, text_starts)

    def share(flags: np.ndarray, of: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags[data])])
        return np.minimum((sums[stops] - sums[begins]) / np.maximum(of, 1), 1)

    word_begins, word_ends, words_at = word_spans(data, np.append(begins, len(data)))
    words = np.diff(words_at)
    hashes = span_hashes(data, word_begins, word_ends)
    line = np.repeat(np.arange(len(begins)), words)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    windows, windows_at = join_windows(hashes, words_at, 3)
    keys = np.unique((np.repeat(np.arange(len(begins), dtype=np.uint64), np.diff(windows_at)) << np.uint64(36)) | (windows >> np.uint64(28)))
    distinct = np.bincount((keys >> np.uint64(36)).astype(np.int64), minlength=len(begins))
    letters = np.bincount(line, word_ends - word_begins, len(begins))
    shares = [
        share(SYMBOLS, length), share(SYMBOLS, words), share(CAPITALS, letters), share(DIGITS, length), share(MARKS, words), share(ENDS, words),
        np.bincount(line, same, len(begins)) / np.maximum(words, 1),
        1 - distinct / np.maximum(np.diff(windows_at), 1),
        np.minimum(letters / np.maximum(words, 1) / 20, 1),
    ]
    own = [*shares, *map(np.sqrt, shares), np.minimum(np.log1p(words) / 8, 1), (words == 0).astype(float)]
    return np.array(own, np.float32).T.reshape(-1, FIGURES), length, first


def with_neighbours(figures: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A line's figures, those of the lines before and after it in its text, and a constant."""
    before, after = np.zeros_like(figures), np.zeros_like(figures)
    before[1:], after[:-1] = figures[:-1], figures[1:]
    starts = first[:-1][np.diff(first) > 0]
    before[starts] = 0
    after[starts[1:] - 1] = 0
    return np.hstack([figures, before, after, np.ones((len(figures), 1), np.float32)])


def marginals(odds: np.ndarray, steps: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each line being good, and the expected number of each step between labels.

    odds: logarithms of a line's own odds of being good. steps: 2 x 2 weights of
    moving from bad (0) or good (1) to either. All sequences advance together.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    starts, counts = first[:-1][order], counts[order]
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    own = np.stack([1 - good, good], 1)
    ahead, behind = np.empty_like(own), np.ones_like(own)
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), "left")  # sequences with more than t lines
    for t in range(longest):
        at = starts[: active[t]] + t
        ahead[at] = own[at] * (ahead[at - 1] @ steps if t else 1)
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    moves = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        right = own[at] * behind[at]
        pair = ahead[at - 1][:, :, None] * steps * right[:, None, :]
        moves += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        back = right @ steps.T
        behind[at - 1] = back / back.sum(1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(1), moves


@dataclass(frozen=True)
class LineModel:
    weights: np.ndarray
    steps: np.ndarray
    cut: float = 0.5  # mean chance that separates good documents from bad ones
    cut_score: float = 0.7  # the score it becomes

    def mean_chances(self, figures: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean chance of a text's lines being good, weighted by length; 0 for a text without lines."""
        good, _ = marginals(with_neighbours(figures, first) @ self.weights, self.steps, first)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        return np.bincount(text, good * length, len(first) - 1) / np.maximum(np.bincount(text, length, len(first) - 1), 1)

    def scores(self, *lines: np.ndarray) -> np.ndarray:
        return np.interp(self.mean_chances(*lines), [0, self.cut, 1], [0, self.cut_score, 1])


def _climb(inputs: np.ndarray, labels: np.ndarray, first: np.ndarray, weights: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the likelihood of the labels by gradient steps of adaptive size."""
    inside = np.ones(len(labels), bool)
    inside[first[:-1]] = False
    at = np.flatnonzero(inside)
    seen = np.bincount(labels[at - 1] * 2 + labels[at], minlength=4).reshape(2, 2)
    values = np.concatenate([weights, np.log(steps).ravel()])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        good, moves = marginals(inputs @ values[:-4], np.exp(values[-4:]).reshape(2, 2), first)
        slope = np.concatenate([(labels - good) @ inputs, (seen - moves).ravel()]) / len(labels) - 1e-4 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:-4], np.exp(values[-4:]).reshape(2, 2)


def fit_lines(figures: np.ndarray, length: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit to texts of which `good` says whether each is good."""
    inputs = with_neighbours(figures, first)
    own = np.repeat(good, np.diff(first)).astype(np.int64)
    pieces = np.unique(np.concatenate([np.arange(a, b, TRAINING_LINES) for a, b in zip(first[:-1], first[1:])] + [[len(figures)]])).astype(np.int64)
    weights, steps = np.zeros(inputs.shape[1]), np.ones((2, 2))
    labels = own
    for _ in range(2):
        weights, steps = _climb(inputs, labels, pieces, weights, steps)
        labels = np.where(own == 1, 1, marginals(inputs @ weights, steps, first)[0] > 0.5).astype(np.int64)
    model = LineModel(weights, steps)
    means = model.mean_chances(figures, length, first)
    # Cut where as large a share of good documents lies above as of bad ones below.
    order = np.argsort(means)
    sorted_good = good[order]
    won = np.concatenate([[0], np.cumsum(~sorted_good) / max(1, (~sorted_good).sum()) - np.cumsum(sorted_good) / max(1, sorted_good.sum())])
    best = int(np.argmax(won))
    edges = np.concatenate([[0], means[order], [1]])
    return LineModel(weights, steps, float(np.clip((edges[best] + edges[best + 1]) / 2, 0.01, 0.99)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Fit to at most about MOST_LABELLED labelled documents; only their lines' figures reach the driver.

    Without good and bad ones among them the model can't tell texts apart and gives 0.7 to each that has a line.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                figures, length, first = line_figures(block.column("text"))
                parts = [(figures[a:b].tobytes(), length[a:b].tobytes()) for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([block.column("label"), *(pa.array(x, pa.binary()) for x in zip(*parts))], ["label", "figures", "length"])

    sample = labelled_sample(docs, labels, label_col, MOST_LABELLED, id_col, text_col).select("id", "text", "label")
    rows = sample.select("text", "label").mapInArrow(measure, "label int, figures binary, length binary").collect()
    rows = sorted((r for r in rows if r.length), key=lambda r: (bytes(r.figures), r.label))
    if len({r.label for r in rows}) < 2:
        inputs = with_neighbours(np.zeros((1, FIGURES), np.float32), np.array([0, 1])).shape[1]
        return LineModel(np.zeros(inputs), np.ones((2, 2)))
    length = np.frombuffer(b"".join(r.length for r in rows), np.int64)
    figures = np.frombuffer(b"".join(r.figures for r in rows), np.float32).reshape(-1, FIGURES)
    first = np.concatenate([[0], np.cumsum([len(r.length) // 8 for r in rows])])
    return fit_lines(figures, length, first, np.array([r.label == 1 for r in rows]))


def score_quality(docs: DataFrame, model: LineModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """`docs` with its score from 0 to 1 in the column `into`, which replaces one of that name.

    0.7 and more is good. Null and empty texts score 0.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([model.scores(*line_figures(block.column("text"))) for block in text_blocks(whole)] or [np.empty(0)]))

    return docs.withColumn(into, score(text_col))
