"""Languages of texts, on words made up for the test from each language's letters."""

import random

from martforge.llm.language_id import fit_languages, predict_language

SYLLABLES = {
    "x1": ["ka", "ro", "mi", "tä", "sen", "lla"],
    "x2": ["sch", "ein", "ung", "ber", "zu", "ka"],
    "x3": ["да", "не", "ров", "ска", "ми"],
    "x4": ["山", "川", "日", "本", "人", "大", "学"],
}


def text_in(rng, lang, words=40):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 5))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, text_in(rng, lang := f"x{1 + i % 4}"), lang, "s") for i in range(400)]
    rows += [(1000 + i, rows[0][1], "x1", None) for i in range(300)]  # copies teach no more than one text does
    kind = "doc_id long, text string, lang string, score string"
    model = fit_languages(spark.createDataFrame([*rows, (900, None, "x9", None), (901, "...", "x9", None), (902, "ein", None, None)], kind))
    assert model.languages == ["x1", "x2", "x3", "x4"]
    unseen = [(i, text_in(rng, lang := f"x{1 + i % 4}", 30), lang, "s") for i in range(200)]
    odd = [(900, None, None, None), (901, "", None, None), (902, "12 + 3 = 15!", None, None), (None, "KAROMI", "x1", None), (904, text_in(rng, "x3", 30_000), "x3", None), unseen[0]]
    got = predict_language(spark.createDataFrame([*unseen, *odd], kind), model).collect()
    assert len(got) == 206 and all(0 <= r.score <= 1 for r in got)
    want = {i: lang for i, _, lang, _ in unseen}
    assert sum(want[r.doc_id] == r.lang_pred for r in got if r.doc_id in want) >= 199
    by_id = {r.doc_id: r for r in got}
    assert all((by_id[i].lang_pred, by_id[i].score) == ("und", 0) for i in (900, 901, 902))
    assert by_id[None].lang_pred == "x1" and by_id[904].lang_pred == "x3"


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_languages(none)
    assert model.languages == [] and predict_language(none, model).isEmpty()
    assert predict_language(spark.createDataFrame([(1, "some text")], "doc_id long, text string"), model).first().lang_pred == "und"
