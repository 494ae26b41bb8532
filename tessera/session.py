"""Session construction and shared-folder helpers.

Jobs that must write (stored tables, exported documents, streaming
checkpoints, lineage cuts) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is expected to be on shared storage;
the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  max_partition_bytes: str | None = None,
                  advisory_partition_bytes: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on.

    UTC session time, ANSI mode on, adaptive execution with partition
    coalescing and skew-join splitting, and no web UI.

    Sizing: ``shuffle_partitions`` is the number of partitions every shuffle
    starts from (adaptive execution coalesces small ones down to
    ``advisory_partition_bytes`` each and splits skewed ones), and
    ``max_partition_bytes`` caps how much of a Parquet file one scan task
    reads.  For large inputs pick ``shuffle_partitions`` so that the largest
    shuffle divided by it is a few hundred MB, comfortably inside one
    executor core's share of memory.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    if advisory_partition_bytes:
        builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes",
                                 advisory_partition_bytes)
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_root(spark, required=False):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name ``path`` as the session's shared checkpoint folder."""
    spark.sparkContext.setCheckpointDir(path)


def shared_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the SparkContext checkpoint folder first, then the session setting.
    Also makes sure ``Dataset.checkpoint`` can use it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/") if root else None


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path below the shared root for one run's output."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df):
    """Materialise ``df`` below the shared checkpoint folder and return the materialised copy.

    Used where a result must be computed exactly once (sampled partitions,
    fixed-point rounds, plans applied to tables) and must survive the loss
    of an executor.  What was exchanged for it is deleted once the copy is complete, so a
    job of many steps needs the disk of its largest step, not of all together.
    """
    shared_root(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    try:
        conf.set(_FREE_SHUFFLES, "true")
        return df.select("*").checkpoint(eager=True)  # a query takes the setting from when it is made
    finally:
        conf.set(_FREE_SHUFFLES, before)
