"""Packing of documents into token sequences of fixed length by minimum bin slack.

Documents longer than a sequence give full sequences and a remainder.  Which
remainders share a sequence depends on their lengths alone, so the plan is
made from a histogram with at most one row per length: a subset-sum over a
bitset finds the lengths that leave the least slack, and the pattern found is
used as often as the counts allow.  Spark then deals the documents of each
length to the places planned for it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.pieces import encoder, tokenizer_path
from tessera.llm.texts import slices
from tessera.operators.ordering import with_position
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

SEQUENCE = 2048
END_OF_DOCUMENT = 1


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_OF_DOCUMENT,
                    capacity: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Each text's tokens, with ``end_id`` behind them, cut at every ``capacity`` tokens.

    A null text is an empty one and still has its end token.  ``with_ids``
    adds the ids of each piece; without it a piece is a few numbers.
    """
    def run(batches):
        tokens, row = encoder(tokenizer), TaskContext.get().partitionId() << 40
        for part in slices(batches, keep=True):
            out = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokens.encode(part.column("text"))):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    out.append((row, doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids),
                                *([piece.astype(np.int32)] if with_ids else [])))
                    row += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 6 + [pa.list_(pa.int32())])]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if with_ids else [])]
    kinds = ["bigint"] * 6 + ["array<int>"]
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds)))


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum is the largest that ``room`` allows.

    Bit s of ``reach`` tells that some multiset sums to s.  The bitsets after
    each step are kept, and the steps are read backwards to find the counts.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((c for c in counts if c <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & mask
            left -= times
            times *= 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + times
            total -= length * times
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE) -> dict[int, list[tuple[int, int, int, int]]]:
    """For each length, runs of ``(first rank, first sequence, per sequence, offset)`` in rank order.

    Each sequence starts with the longest length left, so long remainders are
    placed while short ones are there to fill their slack.
    """
    left, used, sequence = dict(histogram), dict.fromkeys(histogram, 0), 0
    runs: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in histogram}
    while left:
        longest = max(left)
        left[longest] -= 1
        pattern = fill({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        repeat, offset = min(left[k] // n for k, n in pattern.items()), 0
        for length, n in sorted(pattern.items(), reverse=True):
            runs[length].append((used[length], sequence, n, offset))
            used[length] += n * repeat
            left[length] -= n * repeat
            offset += n * length
            if not left[length]:
                del left[length]
        sequence += repeat
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a distinct ``piece`` and a ``length``.

    Pieces in a sequence follow each other without gaps.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    ranked = with_position(cut_lineage(pieces), ["length", "piece"], "_rank", start=0)
    histogram = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}
    first, rows = 0, []
    runs = plan_sequences(histogram, capacity)
    for length in sorted(histogram):
        rows.append((length, first, [list(r) for r in runs[length]]))
        first += histogram[length]
    plan = spark.createDataFrame(rows, "length bigint, _first bigint, _runs array<array<bigint>>")
    run = F.element_at("_runs", F.size(F.filter("_runs", lambda r: r[0] <= F.col("_at"))))
    place = F.col("_at") - F.col("_run")[0]
    return (ranked.join(F.broadcast(plan), "length")
            .withColumn("_at", F.col("_rank") - F.col("_first")).withColumn("_run", run)
            .withColumn("sequence_id", F.col("_run")[1] + F.floor(place / F.col("_run")[2]).cast("bigint"))
            .withColumn("offset", F.col("_run")[3] + place % F.col("_run")[2] * F.col("length"))
            .drop("_rank", "_first", "_runs", "_at", "_run"))


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of ``docs`` in sequences of 2,048 tokens."""
    pieces = document_pieces(docs, tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def pack_document_table(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the table ``documents``."""
    return packed_documents(read_table(spark, folder, "documents"), tokenizer_dir)
