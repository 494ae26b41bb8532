"""The salary classifier: held-out quality and a reusable saved model."""

from __future__ import annotations

import os

from tessera.operators import classifier


def test_held_out_quality_and_saved_model(spark, data_root, tmp_path):
    census = spark.read.parquet(os.path.join(data_root, "sf0.01", "census.parquet"))
    path = str(tmp_path / "model")
    row = classifier.train_and_evaluate(census, path).collect()[0]
    train, test = classifier.held_out(census)
    assert row.train_rows == train.count() and row.test_rows == test.count()
    assert row.train_rows + row.test_rows == census.count()
    assert row.accuracy >= max(row.base_rate, 1 - row.base_rate) + 0.03
    assert row.auc >= 0.80
    scored = classifier.score(classifier.load_model(path), test.limit(20)).collect()
    assert len(scored) == 20 and all(r.prediction in (0.0, 1.0) for r in scored)
