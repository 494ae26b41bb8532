"""Token-id files: Parquet list columns in document order, read back in part or whole.

Each document's ids are one list value.  Ids repeat, so their column is
dictionary encoded; running positions rise slowly, so they are delta encoded.
Row groups and pages are kept small, and pages carry an index, so that a
reader of a few documents or of the positions alone skips the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.pieces import encoder, tokenizer_path
from tessera.llm.texts import slices
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

END_OF_DOCUMENT = 2
_FILE_COLUMNS = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, ids array<int>"


def _encode(tokenizer: str, end_id: int):
    """Ids of each text in row order, with its place among the tokens of its partition."""
    def run(batches):
        tokens, end = encoder(tokenizer), np.array([end_id], np.uint32)
        shard, before = TaskContext.get().partitionId(), 0
        for part in slices(batches, keep=True):
            ids = [np.append(i, end) for i in tokens.encode(part.column("text"))]
            sizes = np.array([len(i) for i in ids], np.int64)
            ends = before + np.cumsum(sizes)
            before = int(ends[-1])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                             pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.full(len(ids), shard), pa.int32()), pa.array(ends - sizes),
                 pa.array(sizes), lists], ["doc_id", "shard", "shard_start", "n_tokens", "ids"])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_OF_DOCUMENT,
                      row_group_bytes: int = 32 << 20, page_rows: int = 2_000) -> None:
    """Write the token ids of all ``docs`` below ``folder`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    id sorts first.  The files of a folder, by name, continue each other.
    An empty table gives a folder that reads as no rows.
    """
    # Texts are dealt out before they are encoded, as sampling the ranges reads the rows once more.
    (docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(_encode(tokenizer, end_id), _FILE_COLUMNS)
     .write.option("compression", "zstd").option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#ids.list.element", "true")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows)
     .parquet(folder))


def read_token_files(spark, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` of each document.

    Offsets between files come from a table with one row per file, which is
    small enough to broadcast.  Columns that aren't used are not read.
    """
    files = spark.read.schema(_FILE_COLUMNS).parquet(folder)
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (files.join(F.broadcast(offsets), "shard")
            .select("doc_id", (F.col("offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids"))


def _checksum(batches):
    for batch in batches:
        lists = batch.column("ids")
        ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digest(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the table ``documents`` as token files and return place, length and checksum of each list read back."""
    files = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files,
                      tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(spark, files).mapInArrow(
        _checksum, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
