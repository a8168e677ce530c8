"""The language of a text, by hyperdimensional profiles of its letters.

Every letter has a random vector of +1 and -1. Multiplying the vectors of three
letters in a row, shifted by their places, binds them into a vector for the
trigram, unlike those of all other trigrams. A text's profile is the sum of its
trigrams' vectors. A language's prototype is the sum of the profiles, each of
length one, of labelled texts, less what all languages have in common. A text gets the language
whose prototype has the greatest cosine with its profile.

Vectors are made from code points by hashing, so every script works and all
executors agree without sharing a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.windows import mix, text_blocks

DIMENSIONS = 1024
BLOCK_BYTES = 1 << 17  # of text whose profiles are built together
TRIGRAMS = 1 << 13  # whose vectors are held at once
MOST_PER_LANGUAGE = 5000  # labelled texts that a prototype is made of
PARTIAL_SUMS = 64  # of the profiles of each language, added up by the driver at most
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the unit vector of each, and the mean direction of all texts."""

    languages: list[str]
    prototypes: np.ndarray
    common: np.ndarray


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A row of random signs for each code point."""
    words = mix((letters.astype(np.uint64)[:, None] << np.uint64(16)) + np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64(1))
    bits = np.unpackbits(words.view(np.uint8), axis=1)
    return (bits.astype(np.int8) << 1) - 1


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """A row for each row of three code points: their vectors, shifted by 2, 1 and 0 places, multiplied."""
    letters, at = np.unique(trigrams, return_inverse=True)
    vectors, at = letter_vectors(letters), at.reshape(trigrams.shape)
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    return (first[at[:, 0]] * second[at[:, 1]] * vectors[at[:, 2]]).astype(np.float32)


def profiles(texts: pa.Array) -> np.ndarray:
    """A unit vector for each text; zeros for a text without letters.

    Case is ignored, and all characters between two words count as one space.
    """
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    words = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " "), " ")
    has_letter = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
    if not has_letter.any():
        return out
    padded = pc.binary_join_element_wise("", words, "", " ")
    points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    lengths = pc.utf8_length(padded).to_numpy()
    text = np.repeat(np.arange(len(texts)), lengths)
    inside = (text[2:] == text[:-2]) & has_letter[text[2:]]
    codes = ((points[:-2] << 42) | (points[1:-1] << 21) | points[2:])[inside]
    text = text[2:][inside]
    distinct, column = np.unique(codes, return_inverse=True)
    for low in range(0, len(distinct), TRIGRAMS):
        own = distinct[low : low + TRIGRAMS]
        here = (column >= low) & (column < low + TRIGRAMS)
        counts = np.bincount(text[here] * len(own) + column[here] - low, minlength=len(texts) * len(own)).reshape(len(texts), len(own))
        vectors = trigram_vectors(np.stack([own >> 42, (own >> 21) & 0x1FFFFF, own & 0x1FFFFF], axis=1))
        out += counts.astype(np.float32) @ vectors
    return unit(out)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", most: int = MOST_PER_LANGUAGE) -> LanguageModel:
    """Prototypes of the languages named in lang_col, from about `most` texts of each at most, chosen by a hash.

    Copies of a text count once. Rows without a language, and texts without
    letters, teach nothing.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = known.groupBy("lang").agg((F.lit(float(most)) / F.count("*")).alias("share"))
    sample = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    sample = sample.dropDuplicates(["lang", "text"]).select("lang", "text").coalesce(PARTIAL_SUMS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for block in text_blocks(batch, most_bytes=BLOCK_BYTES):
                langs, rows = np.array(block.column("lang").to_pylist(), object), profiles(block.column("text"))
                for lang in set(langs):
                    sums[lang] = sums.get(lang, 0) + rows[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(sums, pa.string()), "total": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    totals: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(add, "lang string, total binary").collect():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.total)
    languages = sorted(lang for lang, total in totals.items() if total.any())
    means = unit(np.array([totals[lang] for lang in languages]).reshape(len(languages), DIMENSIONS))
    common = means.mean(axis=0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    return LanguageModel(languages, unit(means - common).astype(np.float32), common.astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: (id_col, lang_pred, score).

    score is the cosine with the language's prototype, 0 at least. Null texts,
    texts without a letter, and all texts under a model without languages get
    'und' and 0. Of languages with equal cosines the first by name counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in text_blocks(batch, most_bytes=BLOCK_BYTES):
                rows = profiles(block.column("text"))
                found = rows.any(axis=1) & bool(known.languages)
                best, score = np.zeros(len(rows), np.int64), np.zeros(len(rows))
                if found.any():
                    cosines = unit(rows[found] - known.common) @ known.prototypes.T
                    best[found], score[found] = cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)
                names = pa.array([known.languages[k] if f else UNKNOWN for k, f in zip(best, found)], pa.string())
                yield pa.RecordBatch.from_arrays([block.column("id"), names, pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(predict, f"id {docs.schema[id_col].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)
