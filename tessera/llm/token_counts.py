"""Token counts of whole texts without making their token ids.

The corpus is cut into pre-tokens.  Each distinct pre-token is counted once,
then the counts are joined to the pre-token frequencies of each document and
summed.  Frequent pre-tokens, which would be hot join keys, are looked up in
a table of bounded size; the rest are joined by a shuffle of their 96-bit hashes.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.pieces import encoder, tokenizer_path
from tessera.llm.texts import slices
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

FREQUENT = 200_000
_PER_TASK = 400_000


def _pieces(path: str, texts: pa.Array):
    """Pre-tokens of each text as a list; a text with a special string is one piece."""
    return encoder(path).cut(texts)


def _keys(pieces: list[str]) -> np.ndarray:
    """A 96-bit hash of each piece as two integers."""
    import xxhash
    digests = b"".join(xxhash.xxh3_128_digest(p.encode()) for p in pieces)
    return np.frombuffer(digests, np.int64).reshape(-1, 2) & np.array([-1, 0xFFFFFFFF])


def piece_frequencies(docs: DataFrame, path: str) -> DataFrame:
    """``piece`` and ``n``: how often each distinct pre-token occurs in all texts."""
    def run(batches):
        seen = Counter()

        def rows():
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["piece", "n"])
            seen.clear()
            return out

        for part in slices(batches, keep=True):
            for piece in pc.value_counts(_pieces(path, part.column("text")).flatten()).to_pylist():
                seen[piece["values"]] += piece["counts"]
            if len(seen) > _PER_TASK:
                yield rows()
        yield rows()

    return docs.select("text").mapInArrow(run, "piece string, n bigint").groupBy("piece").agg(F.sum("n").alias("n"))


def count_pieces(pieces: DataFrame, path: str) -> DataFrame:
    """Add ``tokens``, the number of tokens in each distinct ``piece``, and its hash as ``high`` and ``low``."""
    def run(batches):
        tokens = encoder(path)
        for batch in batches:
            words = batch.column("piece").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tokens.count(words), pa.int64()), *map(pa.array, _keys(words).T)],
                ["piece", "n", "tokens", "high", "low"])

    return pieces.select("piece", "n").mapInArrow(run, "piece string, n bigint, tokens bigint, high bigint, low bigint")


def _frequent(counted: DataFrame, most: int) -> dict[str, int]:
    """Token counts of the most frequent pieces, ``most`` at most: those over a power of two that few enough reach."""
    levels = counted.groupBy(F.floor(F.log2("n")).cast("int").alias("level")).count().collect()
    level, total = 64, 0
    for r in sorted(levels, key=lambda r: -r["level"]):
        total += r["count"]
        if total > most:
            break
        level = r["level"]
    rows = counted.where(F.floor(F.log2("n")) >= level).select("piece", "tokens").toArrow()
    return dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))


def count_tokens(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each text; a null text is an empty one.

    Repeated rows and repeated or null ids each keep their own row.  ``docs``
    must read the same rows in the same order again (a table or a checkpoint does).
    """
    path = tokenizer
    counted = cut_lineage(count_pieces(piece_frequencies(docs, path), path))
    known = docs.sparkSession.sparkContext.broadcast(_frequent(counted, frequent))

    def run(batches):
        table, row = known.value, TaskContext.get().partitionId() << 40
        for part in slices(batches, keep=True):
            cut = _pieces(path, part.column("text"))
            coded = cut.flatten().dictionary_encode()
            words = coded.dictionary.to_pylist()
            tokens = np.array([table.get(w, -1) for w in words], np.int64)
            rare = np.flatnonzero(tokens < 0)
            keys = np.zeros((len(words), 2), np.int64)
            keys[rare] = _keys([words[k] for k in rare])
            # One row for each rare piece of a text ...
            code, text = coded.indices.to_numpy().astype(np.int64), np.repeat(
                np.arange(len(cut)), pc.list_value_length(cut).to_numpy())
            far = tokens[code] < 0
            pairs, times = np.unique(text[far] * len(words) + code[far], return_counts=True)
            owner, piece = np.divmod(pairs, max(1, len(words)))
            # ... and one for the text itself, whose key is no piece's hash.
            sure = np.bincount(text[~far], tokens[code[~far]], len(cut)).astype(np.int64)
            own, none = np.arange(len(cut)) + row, pa.nulls(len(pairs), pa.int64())
            sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([own, owner + row])), pa.concat_arrays([part.column("doc_id"), none]),
                 pa.concat_arrays([sizes, none]), pa.concat_arrays([pa.array(sure), none]),
                 pa.array(np.concatenate([own, keys[piece, 0]])), pa.array(np.concatenate([0 * own, keys[piece, 1]])),
                 pa.array(np.concatenate([0 * own, times]))],
                ["row", "doc_id", "n_bytes", "known", "high", "low", "times"])
            row += len(cut)

    parts = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "row bigint, doc_id bigint, n_bytes bigint, known bigint, high bigint, low bigint, times bigint")
    each = counted.select("high", "low", "tokens")
    return (parts.join(each, ["high", "low"], "left").groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
                 (F.max("known") + F.sum(F.col("times") * F.coalesce("tokens", F.lit(0)))).alias("n_tokens"))
            .drop("row"))


def document_token_counts(spark, folder: str, limit: int = 512, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every text of the table ``documents``, and whether it has over ``limit`` tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
