"""Documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, names and the units after numbers are replaced
by placeholders of their type. A word with a capital is a name, at the beginning
of a sentence only if the benchmark never has it in small letters. Windows of eight template words are joined by
hash with those of the benchmark. Where a document's windows line up with an
item's, the values in their slots are compared: a re-parameterised question
replaces each value by one other throughout, whereas chance matches do not.
Windows that contradict the most frequent replacement of a value don't count,
unless they are verbatim. Windows made mostly of slots fit too many texts as
templates and are compared word by word, as are items shorter than a window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.documents import id_and_text
from martforge.llm.windows import join_windows, mix, span_hashes, string_bytes, text_blocks, word_spans

UNITS = """mm cm m km in ft yd mi mg g kg t oz lb ml l s sec min h hr hours hour minutes seconds days day weeks weeks months years
percent dollars dollar euros euro cents usd eur gbp mph kmh kph watts volts joules degrees celsius fahrenheit""".split()
NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3))
CELL_BITS = 22
BROADCAST_WINDOWS = 500_000
LEAST_WORDS = 3  # of an item that is looked for inside documents; one or two words are in too many


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _lower_case(data: np.ndarray, capital: np.ndarray) -> np.ndarray:
    return data + (capital * 32).astype(np.uint8)


def small_words(texts: DataFrame) -> np.ndarray:
    """Flags of the words that some text has in small letters and that are thus no names."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                data, text_starts = string_bytes(block.column("text"))
                begins, ends, _ = word_spans(data, text_starts)
                small = (data[begins] >= 97) & (data[begins] <= 122)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_cells(span_hashes(data, begins[small], ends[small]))))], ["cell"])

    flags = np.zeros(1 << CELL_BITS, bool)
    flags[texts.mapInArrow(find, "cell long").distinct().toArrow().column("cell").to_numpy()] = True
    return flags


def template_words(texts: pa.Array, small_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words and of the template's words, which of them are slots, the bytes of the texts, and the words' first bytes and ends; see word_spans.

    The parts of a number like 1,000 and of a name like New York are one word here.
    """
    data, text_starts = string_bytes(texts)
    begins, ends, first = word_spans(data, text_starts)
    capital = (data >= 65) & (data <= 90)
    small = _lower_case(data, capital)
    hashes = span_hashes(small, begins, ends)
    number = (data[begins] >= 48) & (data[begins] <= 57)
    # A capital makes a name. Where a sentence begins (an end mark, a line feed or nothing is before it), it must not be a word that is otherwise small.
    before = np.concatenate([np.full(2, 10, np.uint8), data])
    starts_sentence = np.isin(before[begins], np.frombuffer(b".!?:\n\"", np.uint8)) | (before[begins + 1] == 10)
    starts_sentence[first[:-1][np.diff(first) > 0]] = True
    name = capital[begins] & ~number & ~(starts_sentence & small_words[_cells(hashes)])
    lower, starts = string_bytes(pa.array(UNITS))
    unit = np.isin(hashes, span_hashes(lower, starts[:-1], starts[1:]))
    unit[1:] &= number[:-1]
    unit[:1] = False

    kind = np.select([number, name], [1, 2], 0)
    goes_on = np.zeros(len(begins) + 1, bool)
    between = before[begins[1:] + 1]
    joined = (kind[1:] == 1) & ((between == 44) | (between == 46)) | (kind[1:] == 2) & (between == 32)
    goes_on[1:-1] = joined & (kind[1:] == kind[:-1]) & (begins[1:] - ends[:-1] == 1)
    goes_on[first] = False
    whole = np.flatnonzero(~goes_on[:-1])
    ends = ends[np.append(whole[1:], len(ends)) - 1] if len(whole) else ends
    first = np.append(0, np.cumsum(~goes_on[:-1]))[first]
    begins, hashes, number, name, unit, longer = begins[whole], hashes[whole], number[whole], name[whole], unit[whole], goes_on[whole + 1]
    hashes[longer] = span_hashes(small, begins[longer], ends[longer])
    template = np.select([number, name, unit], [NUMBER, NAME, UNIT], hashes)
    return hashes, template, number | name | unit, data, np.stack([begins, ends]), first


def template_windows(texts: DataFrame, size: int, small, cells=None, lengths: Sequence[int] = ()) -> DataFrame:
    """(id, at, words, window, places, slots) of each template window; `at` counts the text's windows, `words` the window's words.

    `slots` are the values in the window's slots and `places` their words'
    numbers in the text. A window of which more than half is slots has the hash
    of its own words and no slots. So have the windows of the further `lengths`,
    and a second window of each text shorter than `size`. `small` is a broadcast
    of small_words. With `cells`, a
    broadcast table of flags, only windows whose hash falls on a set flag.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                literal, template, slots, data, spans, first = template_words(block.column("text"), small.value)
                filled = np.concatenate([[0], np.cumsum(slots)])
                for length, verbatim in [(size, False), (size, True), *((n, True) for n in lengths)]:
                    whole = length == size  # texts shorter than this have a window
                    own, at = join_windows(literal, first, length, whole)
                    text = np.repeat(np.arange(block.num_rows), np.diff(at))
                    word = np.arange(len(own)) - at[text] + first[text]
                    stop = np.minimum(word + length, first[text + 1])
                    heavy = 2 * (filled[stop] - filled[word]) > stop - word
                    if verbatim:
                        keep = heavy | (stop - word < size)
                    else:
                        own, keep = join_windows(template, first, length)[0], ~heavy
                    if cells is not None:
                        keep &= cells.value[_cells(own)]
                    keep = np.flatnonzero(keep)
                    places = [[] if verbatim else [i for i in range(word[k], stop[k]) if slots[i]] if filled[stop[k]] > filled[word[k]] else [] for k in keep]
                    values = [[data[spans[0, i] : spans[1, i]].tobytes().decode("utf-8", "replace") for i in of] for of in places]
                    places = [[int(i - first[text[k]]) for i in of] for k, of in zip(keep, places)]
                    yield pa.RecordBatch.from_arrays(
                        [pc.take(block.column("id"), pa.array(text[keep])), pa.array(keep - at[text[keep]], pa.int32()), pa.array((stop - word)[keep], pa.int32()),
                         pa.array(own[keep].view(np.int64)), pa.array(places, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.string()))],
                        ["id", "at", "words", "window", "places", "slots"],
                    )

    return texts.mapInArrow(cut, "id long, at int, words int, window long, places array<int>, slots array<string>")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, size: int = 8, covered: float = 0.4,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item it holds: (id_col, item_col, coverage, reworded).

    `coverage` is the share of the item's windows found with consistent slots,
    at least `covered`; `reworded` says whether slot values differ from the item's.
    Items shorter than `size` words match a document that holds them word by
    word, or is equal to their template; those of one or two words only the latter.
    Empty texts and items hold nothing. A row without an id gets a negative one
    made from its text.
    """
    spark = docs.sparkSession
    asked = id_and_text(benchmark, item_col, item_text_col).dropDuplicates(["id"])
    small = spark.sparkContext.broadcast(small_words(asked))
    items = template_windows(asked, size, small).checkpoint()
    flags = np.zeros(1 << CELL_BITS, bool)
    cells = items.select(F.shiftrightunsigned("window", 64 - CELL_BITS).cast("int").alias("cell"), "words").distinct().collect()
    flags[[r.cell for r in cells]] = True
    lengths = sorted({r.words for r in cells if LEAST_WORDS <= r.words < size})
    found = template_windows(id_and_text(docs, id_col, text_col), size, small, spark.sparkContext.broadcast(flags), lengths)

    theirs = items.select("window", F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("places").alias("item_places"), F.col("slots").alias("item_slots"))
    theirs = F.broadcast(theirs) if items.count() <= BROADCAST_WINDOWS else theirs
    shift = (F.col("at") - F.col("item_at")).alias("shift")
    pairs = F.arrays_zip(F.col("item_places").alias("place"), F.col("item_slots").alias("theirs"), F.col("slots").alias("ours"))
    lined_up = found.join(theirs, "window").groupBy("id", "item", shift).agg(F.collect_set(F.struct(F.col("item_at").alias("at"), pairs.alias("pairs"))).alias("windows"))

    def same(v, w):
        return (v["theirs"] == w["theirs"]) & (v["ours"] == w["ours"])

    # How often each value of theirs is replaced by which of ours. The most frequent one holds; if several are, only the value itself can.
    values = F.array_distinct(F.flatten("windows.pairs"))
    lined_up = lined_up.withColumn("values", values).withColumn(
        "counts", F.transform("values", lambda v: F.struct(v["theirs"].alias("theirs"), v["ours"].alias("ours"), F.size(F.filter("values", lambda w: same(v, w))).alias("n")))
    ).withColumn("counts", F.array_distinct("counts"))
    beaten = lambda v, w: (v["theirs"] == w["theirs"]) & (v["ours"] != w["ours"]) & ((w["n"] > v["n"]) | ((w["n"] == v["n"]) & (v["ours"] != v["theirs"])))
    lined_up = lined_up.withColumn("usual", F.filter("counts", lambda v: ~F.exists("counts", lambda w: beaten(v, w))))
    held = lined_up.select("id", "item", "usual", F.explode("windows").alias("w")).select(
        "id", "item", F.col("w.at").alias("window"), F.exists("w.pairs", lambda v: v["theirs"] != v["ours"]).alias("differs"),
        F.forall("w.pairs", lambda v: F.exists("usual", lambda w: same(v, w))).alias("consistent"),
    ).where("consistent OR NOT differs")
    held = held.groupBy("id", "item", "window").agg(F.min("differs").alias("differs")).groupBy("id", "item").agg(
        F.count("*").alias("n"), F.max("differs").alias("reworded")
    )
    totals = items.groupBy(F.col("id").alias("item")).agg(F.countDistinct("at").alias("windows"))
    share = F.col("n") / F.col("windows")
    return held.join(totals, "item").where(share >= covered).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), share.alias("coverage"), "reworded"
    )
