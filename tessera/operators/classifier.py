"""Salary classifier: learn whether a person earns over 50K from the other census columns.

A Spark ML pipeline: categorical columns are indexed (nulls and unseen
values get their own slot) and one-hot encoded, numeric columns are imputed
with their median, and a logistic regression is fit on the assembled
vector.  Training and scoring are distributed; the fitted pipeline is
saved so new census rows can be scored later with ``load_model``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.census import HIGH_EARNER

CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship",
               "race", "sex", "native_country"]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def labelled(df: DataFrame) -> DataFrame:
    """Census rows with ``label`` 1.0 for a high earner, else 0.0, and double numerics."""
    return df.select(*CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in NUMERIC],
                     (F.col("salary") == F.lit(HIGH_EARNER)).cast("double").alias("label"))


def salary_pipeline(max_iter: int = 100, reg: float = 0.001) -> Pipeline:
    idx = [f"{c}_idx" for c in CATEGORICAL]
    hot = [f"{c}_vec" for c in CATEGORICAL]
    num = [f"{c}_num" for c in NUMERIC]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=hot, handleInvalid="keep"),
        Imputer(inputCols=NUMERIC, outputCols=num, strategy="median"),
        VectorAssembler(inputCols=hot + num, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg, standardization=True),
    ])


def held_out(df: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """(train, test): test rows are those with ``fnlwgt`` divisible by ``modulus``."""
    test_cond = (F.col("fnlwgt") % modulus) == 0
    return df.where(~test_cond), df.where(test_cond)


def fit(train: DataFrame) -> PipelineModel:
    """Fit the pipeline; the labelled rows are kept (memory, spilling to disk) while the
    indexer, imputer and the regression's iterations pass over them, then released."""
    rows = labelled(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return salary_pipeline().fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Rows with ``label``, ``probability`` and ``prediction`` from a fitted model."""
    return model.transform(labelled(df))


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def evaluate(model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: train_rows, test_rows, base_rate, accuracy and auc on the held-out rows."""
    scored = score(model, test).select("label", "rawPrediction", "prediction").persist(StorageLevel.MEMORY_AND_DISK)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC", numBins=0).evaluate(scored)
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    stats = scored.agg(F.count("*").alias("n"), F.avg("label").alias("base_rate"), right.alias("accuracy")).first()
    scored.unpersist()
    return train.agg(F.count("*").alias("train_rows")).select(
        "train_rows", F.lit(stats["n"]).cast("bigint").alias("test_rows"),
        *[F.lit(stats[c]).cast("double").alias(c) for c in ("base_rate", "accuracy")], F.lit(float(auc)).alias("auc"))


def train_and_evaluate(census: DataFrame, model_path: str) -> DataFrame:
    """Fit on the training rows, save the model to ``model_path``, report held-out quality."""
    train, test = held_out(census)
    model = fit(train)
    model.write().save(model_path)
    return evaluate(model, train, test)
