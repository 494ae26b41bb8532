"""Student record files loaded as they arrive, into the same stored tables as the batch load.

The stream source is a folder of JSON array files.  Each micro-batch holds
whole files; the batch is planned exactly like the batch load (rules per
file, first record per id, rooms checked against the stored rooms) and
appended.  Files already present in the load log are skipped, so a batch
replayed after a crash applies nothing twice, and the query's checkpoint
makes a restarted stream resume with the next unseen file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import dorm as M
from tessera.plans import dorm_job


def student_file_stream(spark: SparkSession, folder: str, files_per_batch: int = 50) -> DataFrame:
    """Student records of the JSON array files arriving in ``folder`` (oldest first)."""
    raw = (spark.readStream.option("wholetext", True)
           .option("maxFilesPerTrigger", files_per_batch)
           .option("latestFirst", False)
           .text(folder)
           .select(F.col("_metadata.file_name").alias("src_file"), "value"))
    recs = raw.select("src_file", F.from_json(
        "value", T.ArrayType(M.STUDENT_RECORD_SCHEMA), {"mode": "FAILFAST"}).alias("r"))
    return (recs.select("src_file", F.posexplode("r").alias("src_pos", "x"))
            .select(*[F.col(f"x.{f.name}").alias(f.name) for f in M.STUDENT_RECORD_SCHEMA.fields],
                    "src_file", F.col("src_pos").cast("int")))


def _apply_batch(root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                dorm_job.load_kind(spark, root, "students", batch, f"stream-{batch_id}")
        finally:
            batch.unpersist()
    return apply


def start_student_stream(spark: SparkSession, folder: str, root: str, checkpoint: str,
                         files_per_batch: int = 50, available_now: bool = True):
    """Start loading the student files of ``folder`` into the warehouse at ``root``.

    The rooms must have been loaded already.  Returns the running query.
    """
    dorm_job.ensure_tables(spark, root)
    writer = (student_file_stream(spark, folder, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_apply_batch(root)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
