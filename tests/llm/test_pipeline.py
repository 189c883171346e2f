"""Each stage of the corpus pipeline on small rows made up here: what it drops, what it keeps and what it changes."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

ENGLISH = "the of and to in that it was for on with as his they at be this from have or by one had not but what all were when we there".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split()
QUESTION = "how many bridges cross the wide river before it reaches the old harbour near the northern sea"


def text(words: list[str], seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices(words, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder with documents that have a score and a lang_pred of their own, and one benchmark question."""
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text(words, i), lang) for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 15)]
    copied = text(ENGLISH, 100, 200)
    rows += [
        (100, copied, "en"), (101, copied + " end", "en"), (102, None, None), (103, "", "en"), (104, "12 34 !!", None),
        (105, text(ENGLISH, 105) + " " + QUESTION, "en"),
        # A made-up credential, nobody's.
        (106, text(ENGLISH, 106) + " password=Zr8kQw2LmX0pVt5b", "en"),
    ]
    made = spark.createDataFrame([(i, t, lang, 7, f"own{i}") for i, t, lang in rows], "doc_id long, text string, lang string, score int, lang_pred string")
    made.coalesce(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_stages_drop_and_keep_the_right_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = {r.doc_id: r for r in docs.collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, folder)
        assert made.columns == docs.columns
        kept[name] = {r.doc_id: r for r in made.collect()}
    assert every.keys() - kept["language_id"].keys() == {102, 103, 104}
    assert every.keys() - kept["near_copies"].keys() == {101}
    assert every.keys() - kept["benchmark_leaks"].keys() == {105}
    for name in ("language_id", "near_copies", "benchmark_leaks"):
        assert all(every[i] == row for i, row in kept[name].items())
    assert {i for i, row in kept["secrets"].items() if row != every[i]} == {106}
    assert "Zr8kQw2LmX0pVt5b" not in kept["secrets"][106].text


def test_whole_run_returns_the_tokens_of_what_every_stage_kept(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == [*range(30), 100, 106]
    assert all(r.n_tokens * 4 == len(r.token_ids) > 0 for r in rows)
