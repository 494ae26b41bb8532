"""Every stage of the corpus pipeline on a few texts.  All texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tessera.llm import texts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, h string, bits int"


def prose(rng, letters="abcdefgh", words=120):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(31)
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, prose(rng), "aa", "s") for i in range(120)]
    rows += [(200 + i, prose(rng, "qrstuvwx"), None, "s") for i in range(5)]  # a language without labels
    copied = rows[3][1].split()
    rows += [(300, rows[3][1], "aa", "s"), (301, " ".join(["other", *copied[1:]]), "aa", "s"), (302, None, "aa", "s")]
    item = prose(rng, words=14)
    rows += [(303, f"{prose(rng)} {item} {prose(rng)}", "aa", "s")]
    rows += [(304, f"{prose(rng)} password=Zq8vLw3RtY7x {prose(rng)}", "aa", "own")]
    docs = [(i, t, lang, source, t and len(t), 7.5, "kept", 3) for i, t, lang, source in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r["doc_id"] for r in docs.collect()}
    gone = {"language": {200, 201, 202, 203, 204, 302}, "near_duplicates": {300, 301}, "decontamination": {303},
            "secrets": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        left = {r["doc_id"] for r in docs.collect()}
        assert (name, ids - left) == (name, gone[name])
        assert docs.columns == columns and docs.where("score <> 7.5 OR h <> 'kept' OR bits <> 3").count() == 0
        ids = left
    assert "Zq8vLw3RtY7x" not in docs.where("doc_id = 304").first()["text"]


def test_other_work_frees_the_caches_of_a_worker():
    from tessera.llm import pieces
    assert pieces.encoder in texts.KEPT_CACHES
    made = []

    class Cache:
        cache_clear = staticmethod(lambda: made.append(1))

    texts.KEPT_CACHES.append(Cache)
    try:
        list(texts.slices([], keep=True))
        assert not made
        list(texts.slices([]))
        assert made == [1]
    finally:
        texts.KEPT_CACHES.remove(Cache)
