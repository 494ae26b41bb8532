"""Language models and grades on held-out text; sharding by its laws."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import char_model, language_id, quality_grades, sharding


def test_language_of_held_out_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language_id.identify_documents(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id")
    known = found.where("lang IS NOT NULL")
    assert known.where("lang = lang_pred").count() >= 0.97 * known.count()
    assert found.where("score < 0 OR score > 1").count() == 0


def test_language_of_odd_rows(odd_docs, no_docs):
    model = language_id.train(odd_docs)
    got = language_id.predict(odd_docs, model)
    assert got.count() == odd_docs.count()
    assert {r["lang_pred"] for r in got.where("text IS NULL OR text IN ('', ' ', '12 34 56')").collect()} == {"und"}
    assert language_id.rejected(got).where("lang_pred = 'und' AND NOT rejected").count() == 0
    assert language_id.predict(no_docs, model).count() == 0
    assert language_id.predict(odd_docs, language_id.train(no_docs)).where("lang_pred <> 'und'").count() == 0


def test_a_small_language_keeps_its_ngrams_beside_a_large_one(spark):
    rng = random.Random(6)  # made-up words

    def rows(label, letters, texts):
        return [(label, " ".join("".join(rng.choices(letters, k=5)) for _ in range(100))) for _ in range(texts)]

    small = rows("small", "abcdefgh", 1)
    docs = spark.createDataFrame(rows("large", "ijklmnop", 400) + small, "label string, text string")
    model = char_model.fit(docs, str.split)
    assert model.labels == ["large", "small"]
    alone = char_model.fit(docs.where("label = 'small'"), str.split)
    words = small[0][1].split()
    assert np.allclose(model.describe(words)[:, 1], alone.describe(words)[:, 0], atol=1e-3)


def test_many_texts_in_an_unknown_language_are_rejected(spark):
    rng = random.Random(4)  # two languages of a few syllables, made up for the test; only the first is named

    def text(syllables):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(80))

    rows = [(i, text(["ba", "no", "ti", "re", "lu"]), "aa") for i in range(200)]
    rows += [(1_000 + i, text(["ob", "it", "en", "ur", "al"]), None) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    judged = language_id.rejected(language_id.predict(docs, language_id.train(docs)))
    assert judged.where("lang IS NULL AND rejected").count() == 100
    assert judged.where("lang = 'aa' AND rejected").count() <= 2


def test_grades_of_held_out_text(spark, data_root):
    folder = f"{data_root}/sf0.1"
    graded = quality_grades.graded_labels(spark.read.parquet(f"{folder}/documents.parquet"),
                                          spark.read.parquet(f"{folder}/labels.parquet")).checkpoint()
    model = quality_grades.train(graded.where("doc_id % 4 > 0"))
    rest = graded.where("doc_id % 4 = 0")
    found = quality_grades.grade(rest, model, wanted=2).join(rest.select("doc_id", "grade"), "doc_id").toPandas()
    good = found["grade"] == 2
    assert (found["kept"] == good).mean() > 0.93
    assert found[good]["kept"].mean() > 0.95
    means = found.groupby("grade")["expected_grade"].mean()
    assert means.is_monotonic_increasing


def test_grades_of_odd_rows(odd_docs, no_docs):
    model = quality_grades.train(no_docs.selectExpr("doc_id", "text", "0 AS grade"))
    assert quality_grades.grade(odd_docs, model, 1).count() == odd_docs.count()
    assert quality_grades.grade(no_docs, model, 1).count() == 0
    chances = quality_grades.grade(odd_docs, model, 2).select("expected_grade", "tail_probability").distinct().collect()
    assert np.allclose(chances, [[1, 1 / 3]])  # all three grades are equally likely


@pytest.mark.parametrize("given", [[0], [0, 1], [2], [0, 2]])
def test_grades_that_no_label_has(odd_docs, given):
    labelled = odd_docs.selectExpr("doc_id", "text", f"IF(doc_id % 2 = 0, {given[0]}, {given[-1]}) AS grade")
    found = quality_grades.grade(odd_docs, quality_grades.train(labelled), wanted=2).toPandas()
    assert len(found) == odd_docs.count() and found["expected_grade"].between(0, 2).all()
    if 2 not in given:
        assert not found["kept"].any()


@pytest.mark.parametrize("rows,shards", [(0, 3), (2, 5), (1_003, 24)])
def test_shards_are_full_and_gapless(spark, rows, shards):
    df = spark.range(rows).selectExpr("id", "'old' AS shard", "id % 2 AS _part")
    got = sharding.shuffle_into_shards(df, shards).collect()
    assert sorted(r["id"] for r in got) == list(range(rows))
    assert all(r["_part"] == r["id"] % 2 for r in got)
    sizes = Counter(r["shard"] for r in got)
    assert max(sizes.values(), default=0) - min((sizes[s] for s in range(shards)), default=0) <= 1
    assert all(sorted(r["slot"] for r in got if r["shard"] == s) == list(range(sizes[s])) for s in sizes)


def test_counts_between_partitions_and_shards():
    rng = np.random.default_rng(1)
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(4_000)]
    assert abs(np.mean(drawn) - 6) < 0.15 and abs(np.var(drawn) - 20 * .3 * .7 * 80 / 99) < 0.35
    assert abs(sharding.hypergeometric(rng, 10 ** 12, 10 ** 12, 10 ** 6) - 5 * 10 ** 5) < 6_000
    matrix = np.array(sharding.communication_matrix([5, 0, 9, 3], [6, 6, 5], 1))
    assert matrix.sum(1).tolist() == [5, 0, 9, 3] and matrix.sum(0).tolist() == [6, 6, 5]
