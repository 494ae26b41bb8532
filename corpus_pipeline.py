"""From raw documents to packed token sequences, one stage at a time.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but
the last return the columns of ``docs``.  ``run`` writes the result of each
stage to the shared checkpoint folder and hands the written rows to the next,
so a lost executor repeats work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import decontamination, language_id, packing, secret_scan, similar_sets
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` less those whose ``doc_id`` is in ``ids``; rows with a null id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no known language.  Models learn from the documents that name their language.

    Null texts and texts without a letter go.
    """
    return language_id.in_known_languages(docs)


def keep_one_of_similar(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies, and one of repeated rows."""
    classes = similar_sets.similar_documents(docs, percent=80, width=5)
    kept = _without(docs, classes.where("component_id < doc_id"))
    return (kept.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(*docs.columns))


def drop_benchmark_text(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row, or a whole shorter text, of a benchmark item."""
    found = decontamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def remove_secrets(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live-looking secrets in the texts; every document stays."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def pack_sequences(spark, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of every document in sequences of 2,048."""
    return packing.packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_benchmark_text),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
