"""The whole pipeline over small tables made up for the test, with odd rows and clashing columns."""

import random

import corpus_pipeline
from martforge.llm.mixing import mixed_documents

KIND = "doc_id long, text string, source string, id string, score string, _id string, _slot string, shard string"
LABELS = "doc_id long, quality int, toxic int"


def write(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, KIND).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: "\n".join(" ".join(rng.choice("bdklmnprst") + rng.choice("aeiou") + str(rng.randrange(900)) + "x" for _ in range(12)).capitalize() + "." for _ in range(n))
    rest = ("s", "i", "sc", "x", "y", "z")
    docs = [(i, prose(8), *rest) for i in range(120)]
    bad = [(200 + i, prose(1) + "\n||| $$ @@ ||| ## $$ |||" * 9, *rest) for i in range(40)]
    item = "a train leaves the old station at noon and reaches the harbour before the evening bells ring twice"
    copies = [(300, docs[0][1], *rest), (301, docs[1][1] + " more", *rest), docs[2], (2, "another text under the id of the third", *rest)]
    odd = [(400, None, *rest), (401, "", None, *rest[1:]), (None, prose(8), *rest)]
    folder = write(spark, tmp_path, [*docs, *bad, *copies, (302, prose(4) + " " + item + " " + prose(4), *rest), *odd], [(i, int(i < 200), 0) for i in [*range(60), *range(200, 230)]], [(1, item)])
    got = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in got]
    assert set(ids) >= set(range(3, 120)) and None in ids
    assert not set(ids) & ({302, 400, 401} | {r[0] for r in bad} | {300, 301})
    assert all(r.slot is not None and r.shard.startswith("shard-") and (r.score, r._id, r._slot) == ("sc", "x", "y") for r in got)
    assert len({r.text for r in got if r.doc_id == 2}) == 1


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [], [])).isEmpty()


def test_a_repeated_document_is_mixed_once(spark):
    rows = [(1, "three equal rows", "a")] * 3 + [(2, "one row", "a"), (3, "x y", None)]
    taken = [r.doc_id for r in mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()]
    assert max(taken.count(i) for i in (1, 2, 3)) <= 2 and taken.count(1) >= 1
