"""Tokens of each section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens at their edges than the text
has. Here each document is encoded once; the tokens' character spans are then
joined to the sections' spans. A token that crosses a boundary counts, as a
whole, for the section it begins in or, if so asked, for the one it ends in.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.documents import document_id

# How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def _encoder(ranks) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder and the length in bytes of each token; `ranks` is a broadcast vocabulary."""
    lengths = np.zeros(max(ranks.value.values()) + 1, np.int64)
    for token, rank in ranks.value.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={}), lengths


def attribute_tokens(text: str, encoder: tiktoken.Encoding, lengths: np.ndarray, ends_in: bool = False, starts: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First character of each section (one more entry ends the last), and the tokens of each.

    Sections begin at the characters `starts`, or are lines with their line feed.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    edges = np.concatenate([[0], np.flatnonzero(data[:-1] == 10) + 1, [len(data)]]) if len(data) else np.array([0, 0])
    if starts is not None:
        heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        inside = [at for at in starts if at is not None and 0 < at < len(heads) - 1]
        edges = np.unique(np.concatenate([[0], heads[np.array(inside, np.int64)]]))
        edges = np.append(edges, len(data))
    stops = np.cumsum(lengths[encoder.encode_to_numpy(text, disallowed_special=())]) if len(data) else np.empty(0, np.int64)
    at = stops - 1 if ends_in else np.concatenate([[0], stops[:-1]])[: len(stops)]
    counts = np.bincount(np.searchsorted(edges, at, "right") - 1, minlength=len(edges) - 1)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return characters[edges], counts


def section_tokens(
    docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", ends_in: bool = False,
    starts_col: str | None = None,
) -> DataFrame:
    """One row per section: (id_col, section, start, stop, tokens), start and stop in characters.

    Sections are lines, or begin at 0 and at the characters listed in the column
    `starts_col`, such as where each field of a record starts; a null list means
    lines. A token belongs to the section that it begins in, or with `ends_in` to the one it ends in.

    `vocabulary` is a rank file, by default byte_bpe_50k.tiktoken in the folder
    that TOKENIZER_DIR names. The tokens of a document's sections add up to those
    of its text. Null and empty texts have one empty section without tokens; a
    row without an id gets a negative one made from its text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths = _encoder(ranks)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                found = [attribute_tokens(text.as_py(), encoder, lengths, ends_in, starts.as_py()) for text, starts in zip(part.column("text"), part.column("starts"))]
                sections = np.array([len(tokens) for _, tokens in found])
                columns = [
                    np.repeat(part.column("id").to_numpy(), sections),
                    np.concatenate([np.arange(n) for n in sections]),
                    np.concatenate([edges[:-1] for edges, _ in found]),
                    np.concatenate([edges[1:] for edges, _ in found]),
                    np.concatenate([tokens for _, tokens in found]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "section", "start", "stop", "tokens"])

    starts = F.col(starts_col).cast("array<long>") if starts_col else F.lit(None).cast("array<long>")
    texts = docs.select(document_id(id_col, text_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), starts.alias("starts"))
    return texts.mapInArrow(count, "id long, section long, start long, stop long, tokens long").withColumnRenamed("id", id_col)
