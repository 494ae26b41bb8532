"""Language identification with one character model per language.

A text gets the language whose model needs the fewest bits per character.
Texts that even the best model finds stranger than almost all of its own
training texts are marked as rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import char_model
from tessera.llm.texts import WordTable, slices, sums
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

NONE = "und"
TRAINING_CHARS = 20_000_000
_WEIGHT = 50  # characters whose evidence counts for the score


def words_of(text: str) -> list[str]:
    """Lower-case words that have a letter."""
    return [w for w in text.lower().split() if w.isalpha() or any(map(str.isalpha, w))]


def train(labelled: DataFrame, most: int = TRAINING_CHARS) -> char_model.CharModel | None:
    """Fit on ``text`` and ``lang``; rows without either are left out.  None if nothing is left.

    A language with more than ``most`` characters is learned from texts with about that many, chosen by a hash of
    the text; any other from all its texts.  The model lists every n-gram of these.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("lang").alias("label"), "text")
    sizes = rows.groupBy("label").agg(F.sum(F.length("text").cast("bigint")).alias("size"))
    large = {r["label"]: most / r["size"] for r in sizes.where(F.col("size") > most).collect()}
    if large:
        share = F.create_map(*[F.lit(x) for item in large.items() for x in item])[F.col("label")]
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.coalesce(share, F.lit(1.0)) * (1 << 20))
    return char_model.fit(rows, words_of)


def predict(docs: DataFrame, model: char_model.CharModel | None, keep_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``bits`` (per character, in the best model) to ``docs``.

    A null text and one without a letter get ``und``, score 0 and null bits.
    Existing columns of these names are replaced, and ``text`` is left out unless ``keep_text``.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "bits") and (keep_text or c != "text")]
    if model is None:
        return docs.select(*names, F.lit(NONE).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("bits"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def describe(words):
        made = shared.value.describe(words)
        made[[not any(map(str.isalpha, w)) for w in words]] = 0
        return made

    def run(batches):
        table, labels = WordTable(describe), np.array([*shared.value.labels, NONE], object)
        for part in slices(batches):
            ids, bounds, rows = table.lookup([(t or "").lower().split() for t in part.column("text").to_pylist()])
            total = sums(rows[ids], bounds)
            size = total[:, -1]
            nats = -total[:, :-1] / np.maximum(size, 1)[:, None]
            best, some = nats.argmin(1), size > 0
            odds = np.exp((nats.min(1)[:, None] - nats) * np.minimum(size, _WEIGHT)[:, None]).sum(1)
            bits = pa.array(nats.min(1) / np.log(2), mask=~some)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names), pa.array(labels[np.where(some, best, -1)], pa.string()),
                 pa.array(np.where(some, 1 / odds, 0.0)), bits], [*names, "lang_pred", "score", "bits"])

    schema = docs.select(*names).schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("bits", "double")):
        schema = schema.add(name, kind)
    return docs.select(*names, *["text"] * (not keep_text)).mapInArrow(run, schema)


def rejected(predicted: DataFrame, times: float = 4.0) -> DataFrame:
    """Add ``rejected``: no language, or over ``times`` as far above the language's median bits as its 99th percentile.

    The limits come from rows whose given ``lang`` is the predicted one, so texts in other languages cannot widen
    them, however many there are.  A language without such rows has no limit.
    """
    limits = (predicted.where("bits IS NOT NULL AND lang = lang_pred").groupBy("lang_pred")
              .agg(F.percentile_approx("bits", [0.5, 0.99], 1000).alias("_q")))
    most = F.col("_q")[0] + times * (F.col("_q")[1] - F.col("_q")[0])
    return (predicted.join(F.broadcast(limits), "lang_pred", "left")
            .withColumn("rejected", F.col("bits").isNull() | F.coalesce(F.col("bits") > most + 1e-9, F.lit(False)))
            .drop("_q"))


def in_known_languages(docs: DataFrame, times: float = 4.0, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The rows of ``docs`` (``text``, ``lang``) whose text is in a language that it knows and not ``rejected``.

    Models learn from the rows that name their language.  Each text is judged once; the
    verdict is kept by 128 bits of its content, and all rows with a rejected text go.  Null texts and texts without
    a letter go too.  No column is changed.  Beyond ``broadcast_rows`` rejected texts the rows are joined by a shuffle.
    """
    def content(text: Column) -> list[Column]:
        return [F.xxhash64(text), F.xxhash64(F.lit(1), text)]

    names = ["h", "g"]
    rows = docs.select(*[c.alias(n) for n, c in zip(names, content(F.col("text")))], "lang", "text")
    predicted = cut_lineage(predict(rows, train(docs), keep_text=False))
    gone = cut_lineage(rejected(predicted, times).where("rejected").select(*names).distinct())
    same = [c == gone[n] for n, c in zip(names, content(docs["text"]))]
    return docs.join(F.broadcast(gone) if gone.count() <= broadcast_rows else gone, same[0] & same[1], "left_anti")


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def identify_documents(spark, folder: str) -> DataFrame:
    """Language of every text of the table ``documents``, learned from four fifths of the labelled rows."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~_held_out()))
    rows = docs.select("doc_id", _held_out().alias("held_out"), "text")
    return predict(rows, model).select("doc_id", "held_out", "lang_pred", "score", "bits")
