"""The whole training mix on small rows, and operators without anything to learn from. All texts are made up."""

import random

import pytest

import corpus_pipeline
from fxstar.llm import toxicity


@pytest.fixture(scope="module")
def words():
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    return lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))


def folder_of(spark, path, rows):
    schema = "doc_id long, text string, lang string, source string, n_removed string, mix_words string, key string"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    leak = "the quick question of a benchmark that nobody may train on, with its long answer of forty two and more"
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return leak


def test_pipeline_with_clashing_columns_and_odd_rows(spark, words, scratch):
    texts = [words(120) for _ in range(40)]
    rows = [(i, t, "en", "ab"[i % 2], "own", "own", "own") for i, t in enumerate(texts)]
    rows += [(50, texts[3], "en", "a", "own", None, "own"), (51, texts[4] + " end", None, None, "own", None, "own"), (52, None, "en", "a", "own", None, None),
             (53, "", "en", "a", "own", None, None), (None, words(100), "en", "b", "own", None, None), (54, "spam " * 300, "en", "b", "own", None, None)]
    leak = "the quick question of a benchmark that nobody may train on, with its long answer of forty two and more"
    rows += [(55, f"{words(60)} {leak} {words(60)}", "en", "b", "own", None, None)]
    assert folder_of(spark, scratch, rows) == leak
    mixed = corpus_pipeline.run(spark, scratch)
    assert sorted(mixed.columns) == sorted(["doc_id", "text", "lang", "source", "n_removed", "mix_words", "key", "mix_finish"])
    found = {r.doc_id: r for r in mixed.collect()}
    assert not {50, 51, 52, 53, 54, 55} & set(found)
    assert len(found) > 20 and all(r.n_removed == "own" and r.mix_words > 0 for r in found.values())


def test_pipeline_without_documents(spark, scratch):
    folder_of(spark, scratch, [])
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(9, None)], "doc_id long, toxic int"))
    assert all(r.severity < 1e-9 and not r.toxic for r in toxicity.score(docs, model).collect())
