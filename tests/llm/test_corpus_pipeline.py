"""The corpus pipeline on a small folder of documents made up for the test."""

import pytest

import corpus_pipeline
from tests.llm.test_text_operators import invented_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copy string, component_id string"


def write(spark, folder, docs, items):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture()
def folder(spark, out_dir):
    text = {k: invented_words(500 + k, 80) for k in range(40)}
    item = invented_words(900, 40)
    near = [*text[0][:40], "changed", *text[0][41:]]
    texts = {k: " ".join(w) for k, w in text.items()}
    texts |= {100: None, 101: "", 102: "12 !", 103: texts[1] + "\n", 104: "  ".join(text[2]), 105: " ".join(near), 106: " ".join(text[3][:30] + item + text[4][:30])}
    texts |= {107: " ".join(invented_words(901, 5000))}
    rows = [(k, t, None if k == 5 else "aa", None if k % 4 == 0 else f"s{k % 3}", None, "clash", "clash") for k, t in texts.items()]
    write(spark, out_dir, rows, [(1, " ".join(item)), (2, None)])
    return out_dir


def test_every_stage_removes_what_it_names_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    gone = [{100, 101, 102}, {1, 2}, {105}, {106}]
    for (name, stage), lost in zip(corpus_pipeline.STAGES, gone):
        out = stage(spark, docs, folder)
        assert out.columns == ["doc_id", *[c for c in docs.columns if c != "doc_id"]], name
        rows = [r.doc_id for r in out.collect()]
        kept -= lost
        assert sorted(rows) == sorted(kept), name
        docs = docs.where(docs.doc_id.isin(*kept))
    mix = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mix.collect()} <= kept and mix.where("text is null").isEmpty() and {"copy", "shard"} <= set(mix.columns)


def test_repeated_rows_stay_once_and_rows_without_an_id_are_treated_alike(spark, out_dir):
    text = {k: " ".join(invented_words(700 + k, 80)) for k in range(6)}
    item = " ".join(invented_words(950, 40))
    near = text[4].replace(" ", " changed ", 1)
    rows = [(0, text[0]), (0, text[0]), (0, text[0] + "\n"), (1, text[1]), (None, text[1]), (None, text[2]), (None, text[2]), (None, text[3])]
    rows += [(4, text[4]), (None, near), (None, text[5] + " " + item), (None, None), (7, text[5])]
    write(spark, out_dir, [(k, t, "aa", "s", None, "clash", "clash") for k, t in rows], [(1, item)])
    docs = spark.read.parquet(f"{out_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, out_dir)
    expected = [(0, text[0] + "\n"), (1, text[1]), (None, text[2]), (None, text[3]), (4, text[4]), (7, text[5])]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(expected, key=str)


def test_an_empty_folder_gives_an_empty_mix(spark, out_dir):
    write(spark, out_dir, [], [])
    assert corpus_pipeline.run(spark, out_dir).count() == 0
