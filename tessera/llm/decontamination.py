"""Benchmark decontamination by winnowing.

Of every six neighbouring 5-word hashes the smallest is kept as a
fingerprint, in documents and benchmark items alike, so any shared span of ten
words shares a fingerprint.  Documents send on only the windows around
fingerprints that the benchmark may hold; these windows are then matched
exactly, word for word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import WordTable, in_bitmap, membership_bitmap, mix, slices, word_hashes
from tessera.operators.joins import spread_join
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

WINDOW = 10
GRAM = 5
# Lower-case letters, digits and bytes of other scripts stay; all other ASCII separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def fingerprints(hashes: np.ndarray, gram: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the winnowed ``gram``-word hashes, so that every ``span`` words hold one."""
    n = len(hashes) - gram + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = np.full(n, gram, np.uint64)
    for k in range(gram):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n + k]
    rolled = mix(rolled)
    width = span - gram + 1
    if width == 1 or n < width:
        return np.arange(n), rolled
    least = np.lib.stride_tricks.sliding_window_view(rolled, width).min(1)
    kept = np.zeros(n, bool)
    for k in range(width):
        kept[k:n - width + 1 + k] |= rolled[k:n - width + 1 + k] == least
    return np.flatnonzero(kept), rolled[kept]


def _item_windows(items: DataFrame) -> DataFrame:
    """``item_id``, ``span``, ``window`` (its words) and ``prints`` (its fingerprints) of every item window.

    An item of fewer than ten words is one window.
    """
    def run(batches):
        for part in slices(batches):
            out = []
            for item, text in zip(part.column("item_id").to_pylist(), part.column("text").to_pylist()):
                words = words_of(text)
                span = min(WINDOW, len(words))
                for at in range(len(words) - span + 1 if words else 0):
                    own = words[at:at + span]
                    _, prints = fingerprints(word_hashes(own), min(GRAM, span) if span == WINDOW else span, span)
                    out.append((item, span, b" ".join(own).decode(), prints.view(np.int64).tolist()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.int32(), pa.string(),
                                                               pa.list_(pa.int64())))],
                    ["item_id", "span", "window", "prints"])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(
        run, "item_id string, span int, window string, prints array<bigint>")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside an item window) and ``items`` (ids, sorted as strings) of each text.

    Null and empty texts have no words and no hits.  Repeated rows and ids
    each keep their own row.  ``docs`` must read the same rows in the same
    order again (a table or a checkpoint does).
    """
    windows = cut_lineage(_item_windows(benchmark))
    spans = sorted(r["span"] for r in windows.select("span").distinct().collect())
    bits = membership_bitmap(windows.select(F.explode("prints").alias("h")), "h")
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches):
        table, row = WordTable(word_hashes), TaskContext.get().partitionId() << 40
        for part in slices(batches):
            texts = [words_of(t) for t in part.column("text").to_pylist()]
            ids, bounds, rows = table.lookup(texts)
            hashes, out = rows[ids], []
            wanted = []
            for span in spans:
                at, prints = fingerprints(hashes, GRAM if span == WINDOW else span, span)
                hit = at[in_bitmap(shared.value, prints)]
                reach = span - (GRAM if span == WINDOW else span)
                starts = np.unique((hit[:, None] - np.arange(reach + 1)).ravel())
                starts = starts[starts >= 0]
                owner = np.searchsorted(bounds, starts, "right") - 1
                inside = starts + span <= bounds[np.minimum(owner + 1, len(texts))]
                wanted += [(int(o), int(s - bounds[o]), span) for o, s in zip(owner[inside], starts[inside])]
            for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                out.append((row + k, doc_id, len(texts[k]), None, 0, f"+{row + k}"))
            for k, start, span in wanted:
                out.append((row + k, None, None, start, span, b" ".join(texts[k][start:start + span]).decode()))
            row += len(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [pa.int32(), pa.string()])],
                ["row", "doc_id", "n_words", "start", "span", "window"])

    # Each document also has a row of its own, whose window (it holds a plus sign) no item has.
    found = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "row bigint, doc_id bigint, n_words bigint, start bigint, span int, window string")
    items = windows.groupBy("window").agg(F.collect_set("item_id").alias("items"))
    matched = spread_join(found, items, "window", "left").where("start IS NULL OR items IS NOT NULL")
    before = Window.partitionBy("row").orderBy("start", "span").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("span")
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    return (matched.withColumn("fresh", F.coalesce(fresh, F.lit(0)))
            .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
                                F.sum("fresh").cast("bigint").alias("n_hit"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .drop("row"))


def check_documents(spark, folder: str) -> DataFrame:
    """Words of every text of ``documents`` that lie in ten-word windows of ``benchmark`` items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
