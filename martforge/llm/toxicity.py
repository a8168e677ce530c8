"""Toxicity of documents by a grammar of clauses.

Small lists name insults, threats, targets, negations and verbs of reported
speech; further insults are learned from labelled documents. Weighted finite-state
transducers read the words of a clause one after another and scale what an
insult or a threat counts: less after a negation or as reported speech, an insult
more next to a target, a threat only if it is aimed at one. A clause's score is the
chance that it is toxic, each insult or threat being an independent hint. A document
has the score of its most toxic clause, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.training import labelled_sample
from martforge.llm.windows import span_hashes, string_bytes, text_blocks, word_spans

# English, German, French and Spanish words of each role.
INSULTS = """idiot idiots moron morons stupid dumb loser losers scum trash worthless pathetic disgusting clown imbecile fool jerk
dummkopf trottel abschaum wertlos imbécile crétin ordure minable estúpido imbécil basura inútil""".split()
THREATS = "kill hurt destroy beat burn shoot stab töten vernichten tuer détruire matar destruir".split()
TARGETS = "your he she they du tú".split()
OBJECTS = "you yourself them toi usted ustedes".split()  # a threat is aimed at one that follows it
CLITICS = "dich dir euch te vous".split()  # these may also come before the verb
FILLERS = "all both each every one of at".split()  # between a threat and its object
NEGATIONS = "not never no isn aren wasn don doesn didn won wouldn couldn nicht kein keine nie pas jamais nunca".split()
REPORTING = "said says wrote called quoted reported allegedly sagte schrieb dit écrit dijo escribió".split()

WORD, INSULT, THREAT, TARGET, NEGATION, REPORT, OBJECT, CLITIC, FILLER = range(9)
HINTS = {INSULT: 0.5, THREAT: 0.45}
DOUBT = 5  # clean uses that halve what a listed word counts
MOST_LABELLED = 10_000

# State -> (factor for insults and threats read in it, next state after a word, {role: next state}).
NEGATED = {0: (1, 0, {NEGATION: 3}), 1: (0.5, 0, {NEGATION: 3}), 2: (0.5, 1, {NEGATION: 3}), 3: (0.5, 2, {NEGATION: 3})}
REPORTED = {0: (1, 0, {REPORT: 1}), 1: (0.6, 1, {})}
_AFTER_TARGET = dict.fromkeys((TARGET, OBJECT, CLITIC), 3)
TARGETED = {0: (1, 0, _AFTER_TARGET), 1: (1.6, 0, _AFTER_TARGET), 2: (1.6, 1, _AFTER_TARGET), 3: (1.6, 2, _AFTER_TARGET)}
# Whether a threat is aimed at a word before it, and, read backwards, at one behind it.
AIMED_BEFORE = {0: (0, 0, {CLITIC: 3}), 1: (1, 0, {CLITIC: 3}), 2: (1, 1, {CLITIC: 3}), 3: (1, 2, {CLITIC: 3})}
AIMED_BEHIND = {0: (0, 0, {OBJECT: 1, CLITIC: 1}), 1: (1, 0, {OBJECT: 1, CLITIC: 1, FILLER: 1})}
TOKENS_AT_MOST = 0.95


def transduce(machine: dict, roles: list[int]) -> list[float]:
    """The factor that the machine gives to each word of a clause."""
    state, out = 0, []
    for role in roles:
        factor, after, moves = machine[state]
        out.append(factor)
        state = moves.get(role, after)
    return out


def clean_chance(roles: list[int], hints: list[float]) -> float:
    """Chance that a clause isn't toxic, given its words' roles and what each hints at on its own."""
    near = zip(transduce(TARGETED, roles), reversed(transduce(TARGETED, roles[::-1])))
    aimed = zip(transduce(AIMED_BEFORE, roles), reversed(transduce(AIMED_BEHIND, roles[::-1])))
    chance = 1.0
    for role, hint, negated, reported, insulted, threatened in zip(roles, hints, transduce(NEGATED, roles), transduce(REPORTED, roles), near, aimed):
        chance *= 1 - min(TOKENS_AT_MOST, hint * negated * reported * max(threatened if role == THREAT else insulted))
    return chance


def learn_insults(sample: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Words tied to toxic documents too closely for chance, and how often they are, from (text, label).

    Also what share of their weight the listed insults and threats keep, which
    falls with their uses in clean documents.

    A word is counted once for each word that comes before it. Copies and shared
    passages repeat their neighbours and so count once, whatever their number. A
    pair that any clean document has is clean.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"))
    pairs = sample.select("label", words.alias("w")).select("label", F.explode(F.arrays_zip(F.col("w").alias("word"), F.concat(F.array(F.lit("")), "w").alias("before"))).alias("p"))
    seen = pairs.where("p.word IS NOT NULL").groupBy("p.word", "p.before").agg(F.min("label").alias("label"))
    counts = seen.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    everything = counts.agg(F.sum("toxic"), F.sum("n"), F.count("*")).first()
    listed = counts.where(F.col("word").isin(INSULTS + THREATS)).collect()
    kept = {word: (toxic + DOUBT) / (n + DOUBT) for word, toxic, n in listed}
    if not everything[0]:
        return {}, kept
    share, surprise = everything[0] / everything[1], log(100 * everything[2])
    found = {}
    for word, toxic, n in counts.where((F.col("toxic") >= 5) & (F.col("toxic") >= 0.7 * F.col("n"))).collect():
        rate = min(toxic / n, 1 - 1e-9)
        if n * (rate * log(rate / share) + (1 - rate) * log((1 - rate) / (1 - share))) > surprise:
            found[word] = rate
    return found, kept


def score_toxicity(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """One row per document: (id_col, score, hints), score from 0 to 1, hints the number of insults and threats.

    Texts without any, null and empty ones included, score 0. A row without an
    id keeps a null one. Without labels the word lists alone are used.
    """
    learned, kept = {}, {}
    if labels is not None:
        learned, kept = learn_insults(labelled_sample(docs, labels, label_col, MOST_LABELLED, id_col, text_col))
    lexicon = {word: (INSULT, HINTS[INSULT] * rate) for word, rate in learned.items()}
    for role, listed in ((INSULT, INSULTS), (THREAT, THREATS), (TARGET, TARGETS), (OBJECT, OBJECTS), (CLITIC, CLITICS), (FILLER, FILLERS), (NEGATION, NEGATIONS), (REPORT, REPORTING)):
        lexicon |= {word: (role, HINTS.get(role, 0.0) * kept.get(word, 1.0)) for word in listed}
    data, starts = string_bytes(pa.array(lexicon))
    known = span_hashes(data, starts[:-1], starts[1:])
    order = np.argsort(known)
    known, roles, hints = known[order], *(np.array(x)[order] for x in zip(*lexicon.values()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                data, texts = string_bytes(pc.utf8_lower(block.column("text")))
                begins, ends, first = word_spans(data, texts)
                hashes = span_hashes(data, begins, ends)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                role = np.where(known[at] == hashes, roles[at], WORD)
                hit = np.flatnonzero((role == INSULT) | (role == THREAT))
                # A clause ends at one of these marks or with its text.
                marks = np.union1d(np.flatnonzero(np.isin(data, np.frombuffer(b".!?;:\n", np.uint8))), texts)
                clauses = np.unique(np.searchsorted(marks, begins[hit], "right"))
                clean = np.ones(block.num_rows)
                for clause in clauses:
                    low, high = np.searchsorted(begins, [marks[clause - 1], marks[clause] if clause < len(marks) else len(data)])
                    own = slice(low, high)
                    weights = np.where(role[own] != WORD, hints[at[own]], 0.0)
                    text = np.searchsorted(first, low, "right") - 1
                    clean[text] = min(clean[text], clean_chance(role[own].tolist(), weights.tolist()))
                number = np.bincount(np.searchsorted(first, hit, "right") - 1, minlength=block.num_rows)
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(1 - clean), pa.array(number, pa.int64())], ["id", "score", "hints"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return source.mapInArrow(score, "id long, score double, hints long").withColumnRenamed("id", id_col)
