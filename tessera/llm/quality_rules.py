"""Quality rules: simple text statistics, then bands of perplexity for each language.

A character model counted over the whole corpus scores every text.  Texts far
outside the usual perplexity of their language, above or below, are rejected.
Labelled texts say what is far: a band loses a stated share of the good ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import char_model
from tessera.llm.texts import WordTable, slices, sums
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

_BLANKS = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_LABEL = "coalesce(lang, '') AS label"
MIN_WORDS = 50
GOOD_LOST = 0.03  # share of the good texts that a band may reject
_SPLITS = 8


def words_of(text: str) -> list[bytes]:
    """Words between ASCII blanks, as they stand, in UTF-8."""
    return text.encode().split()


def repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(ids) < 4:
        return 0
    pair = (ids[:-1] << 32) | ids[1:]
    if ids.max() < 1 << 21:
        window = (pair[:-1] >> 32 << 42) | (ids[1:-1] << 21) | ids[2:]
    else:  # three numbers don't fit one integer, but that of a distinct pair and one more do
        window = (np.unique(pair, return_inverse=True)[1][:-1] << 32) | ids[2:]
    _, which, times = np.unique(window, return_inverse=True, return_counts=True)
    again = np.zeros(len(ids), bool)
    for shift in range(3):
        again[shift:len(ids) - 2 + shift] |= times[which] > 1
    return int(again.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def text_statistics(docs: DataFrame, model: char_model.CharModel | None) -> DataFrame:
    """Counts of each text and ``nats``, its cross-entropy per character in the model of its ``label``.

    A null or blank text has no words and null ``nats``, as has one whose label the model lacks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches):
        own = shared.value
        column = {label: k for k, label in enumerate(own.labels)} if own else {}
        describe = own.describe if own else lambda words: np.zeros((len(words), 1))
        table = WordTable(lambda words: describe([w.decode("utf-8", "replace") for w in words]))
        for part in slices(batches):
            texts = [(t or "").encode() for t in part.column("text").to_pylist()]
            ids, bounds, rows = table.lookup([t.split() for t in texts])
            total = sums(rows[ids], bounds)
            which = [column.get(x, -1) for x in part.column("label").to_pylist()]
            known = (np.array(which) >= 0) & (total[:, -1] > 0)
            nats = -total[np.arange(len(texts)), which] / np.maximum(total[:, -1], 1)
            joined = [t.translate(None, _BLANKS) for t in texts]
            counts = [np.diff(bounds), [len(j.decode("utf-8", "replace")) for j in joined],
                      [len(j) - len(j.translate(None, _SYMBOLS)) for j in joined], [*map(repeated_lines, texts)],
                      [repeated_words(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("label"), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(nats, mask=~known)], ["doc_id", "label", *names, "nats"])

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", _LABEL, "text").mapInArrow(
        run, f"doc_id bigint, label string, {', '.join(f'{n} bigint' for n in names)}, nats double")


def labelled_bands(scored: DataFrame, labels: DataFrame, lost: float = GOOD_LOST) -> DataFrame:
    """``label``, ``low`` and ``high``: the band of ``nats`` that rejects a share ``lost`` of a language's good texts.

    The share can be lost below the band, above it or on both sides; the split that rejects most bad texts counts.
    A language with too few good texts to lose one has no band.  ``labels`` has ``doc_id`` and ``quality`` (1 is good).
    """
    quality = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = cut_lineage(scored.where("NOT base_failed AND nats IS NOT NULL").select("doc_id", "label", "nats")
                        .join(quality, "doc_id").select("label", "nats", "quality"))
    below = [lost * k / _SPLITS for k in range(_SPLITS + 1)]
    edges = (known.where("quality = 1").groupBy("label")
             .agg(F.count("*").alias("n"), F.percentile_approx("nats", [*below, *(1 - lost + x for x in below)]).alias("_q"))
             .where(F.col("n") * lost >= 1))

    def band(k):
        low, high = F.col("_q")[k], F.col("_q")[k + _SPLITS + 1]
        caught = F.count_if((F.col("quality") == 0) & ~F.col("nats").between(low, high))
        return F.struct(caught.alias("caught"), F.lit(-abs(2 * k - _SPLITS)).alias("even"),
                        F.first(low).alias("low"), F.first(high).alias("high"))

    return (known.join(F.broadcast(edges), "label").groupBy("label")
            .agg(F.array_max(F.array(*map(band, range(_SPLITS + 1)))).alias("_best"))
            .select("label", "_best.low", "_best.high"))


def apply_quality_rules(docs: DataFrame, width: float = 4.0, labels: DataFrame | None = None) -> DataFrame:
    """Statistics of every text, ``base_failed``, ``perplexity`` and ``kept``.

    The band of a language comes from ``labels`` (see ``labelled_bands``).
    Without enough of them it reaches ``width`` times its quartile distance
    beyond its quartiles (of log-perplexity, over all texts that pass the base
    rules).  Texts with fewer than 50 words, or of which more than half lies
    in repeated windows, fail before that.  A null text fails.  Rows without a
    language form a group of their own.
    """
    model = char_model.fit(docs.where("text IS NOT NULL").selectExpr(_LABEL, "text"),
                           words_of, modified=True)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    scored = cut_lineage(text_statistics(docs, model).withColumn("base_failed", failed))
    low, high = F.col("_q")[0], F.col("_q")[1]
    bands = (scored.where("NOT base_failed AND nats IS NOT NULL").groupBy("label")
             .agg(F.percentile_approx("nats", [0.25, 0.75], 1000).alias("_q"))
             .select("label", (low - width * (high - low)).alias("_low"), (high + width * (high - low)).alias("_high")))
    if labels is not None:
        bands = (bands.join(F.broadcast(labelled_bands(scored, labels)), "label", "left")
                 .select("label", F.coalesce("low", "_low").alias("_low"), F.coalesce("high", "_high").alias("_high")))
    inside = F.col("nats").between(F.col("_low") - 1e-9, F.col("_high") + 1e-9)
    return (scored.join(F.broadcast(bands), "label", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .withColumn("perplexity", F.exp("nats")).drop("_low", "_high", "nats", "label"))


def rate_documents(spark, folder: str) -> DataFrame:
    """Quality verdict on every text of the table ``documents``, with bands learned from ``labels``."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return apply_quality_rules(docs, labels=labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "perplexity")
