"""Stages of the corpus pipeline over small invented documents."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import cut_repeats, drop_near_duplicates
from tillstar.session import fresh_dir

SCHEMA = "doc_id long, text string, n_chars long"


def test_documents_below_the_limit_on_five_words_stay(spark):
    text = [f"word{k}" for k in range(80)]
    edited = ["changed" if k in (20, 50) else w for k, w in enumerate(text)]  # 0.81 on four words, 0.77 on five
    one_edit = ["changed" if k == 20 else w for k, w in enumerate(text)]
    docs = spark.createDataFrame([(1, " ".join(text), 0), (2, " ".join(edited), 0)], SCHEMA)
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == {1, 2}
    docs = spark.createDataFrame([(1, " ".join(text), 0), (2, " ".join(one_edit), 0)], SCHEMA)
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == {1}


def test_rows_without_id_or_text_stay(spark):
    text = " ".join(f"word{k}" for k in range(30))
    docs = spark.createDataFrame([(None, "no id", 5), (None, None, None), (1, text, 0), (2, text, 0), (3, "", 0), (4, None, None)], SCHEMA)
    kept = drop_near_duplicates(spark, docs, "")
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["1", "3", "4", "None", "None"]
    cut = cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in cut.collect()), key=str) == sorted(
        [(None, "no id"), (None, None), (1, text), (3, ""), (4, None)], key=str)


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(3, 7))) for _ in range(n))


def test_all_stages_in_turn(spark):
    """Invented documents, among them toxic ones, copies, a shared passage, a
    benchmark question, and columns that the stages use themselves."""
    shared, question = prose(1, 30), prose(2, 15)
    texts = {i: prose(100 + i, 60) for i in range(120)}
    toxic = {i for i in texts if i % 5 == 4}
    texts |= {i: texts[i] + " you gromp" for i in toxic}
    texts |= {201: texts[0], 202: texts[1] + " " + shared, 203: prose(7, 40) + " " + shared, 204: prose(8, 40) + " " + question, 205: None, 206: ""}
    folder = fresh_dir(spark, "pipeline-test")
    docs = spark.createDataFrame([(i, t, "en", i, "own") for i, t in texts.items()],
                                 "doc_id long, text string, lang string, n_chars long, `had text` string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = docs
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids = {r.doc_id for r in left.select("doc_id").collect()}
        left = corpus_pipeline.written(stage(spark, left, folder), "stage")
        assert left.columns == docs.columns
        gone[name] = ids - {r.doc_id for r in left.select("doc_id").collect()}
    assert gone == {"toxicity": toxic, "near duplicates": {201}, "repeated passages": set(), "benchmark passages": {204}}
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == set(texts) - toxic - {201, 204}
    assert shared in rows[202].text and shared not in rows[203].text and rows[203]["had text"] == "own"
    assert rows[203].n_chars == len(rows[203].text) and rows[0].text == texts[0] and len(rows[0].piece_ids) > 60
