"""The dormitory load-and-report job over record files.

Layout below a warehouse folder (on shared storage):

* ``rooms/``, ``students/`` - the stored tables (Parquet, declared types), in folders by blocks of ids;
* ``quarantine/`` - every rule broken by a rejected file's records;
* ``load_log/`` - one row per file and load: rows read, rows added, accepted, and a checksum of the content;
* ``generations/``, ``generation-N/`` - after N resets, the number that is live and the same folders again.

A run creates missing tables (rooms first), reads the room files, appends
their new rooms, then reads the student files, plans them against the stored
rooms and appends their new students.  Plans are materialised in the checkpoint
folder before anything is appended, so each append is computed from the
tables as they stood when the step began.

A file is known by its name and content.  The verdict on it is logged before its
rows are appended, and holds for all later runs: a file once rejected adds nothing, and an
accepted one only what a stopped run left out.  New content under an old name is judged anew.
What a file broke is written before its verdict; ``read_quarantine`` shows it once the verdict stands.

A load reads only the blocks of the stored tables that its ids lie in, so
loading a few files into large tables stays cheap.  Appends go through Spark's commit
protocol; a single writer at a time is assumed, as with any append-only Parquet table.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import dorm as M
from tessera.operators import rooms as RM
from tessera.sinks.reports import bundle_table, write_json_document, write_xml_document
from tessera.session import cut_lineage
from tessera.sources.blocks import append_blocks, read_blocks, touched_blocks
from tessera.sources.json_records import read_records

TABLE_SCHEMAS = {"rooms": M.STORED_ROOM_SCHEMA, "students": M.STORED_STUDENT_SCHEMA}
# Creation order: a student names a room, so rooms come first.
TABLE_ORDER = ["rooms", "students"]
RECORD_SCHEMAS = {"rooms": M.ROOM_RECORD_SCHEMA, "students": M.STUDENT_RECORD_SCHEMA}
LOG_SCHEMA = ("src_file string, kind string, rows_read bigint, rows_added bigint, accepted boolean, "
              "checksum string, run_id string, attempt string")
QUARANTINE_SCHEMA = ("kind string, src_file string, src_pos int, id bigint, rule string, run_id string, "
                     "attempt string")


def _path(spark: SparkSession, path: str):
    """A path of any file system that Spark reads, and that file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, storage = _path(spark, path)
    return storage.exists(p)


def generation(spark: SparkSession, root: str) -> int:
    """How often the tables at ``root`` have been reset."""
    p, storage = _path(spark, f"{root.rstrip('/')}/generations")
    return max([int(f.getPath().getName()) for f in storage.listStatus(p)], default=0) if storage.exists(p) else 0


def _folder(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/generation-{number}" if number else root.rstrip("/")


def live_folder(spark: SparkSession, root: str) -> str:
    """Folder of the tables in use: ``root`` itself, or that of the last reset."""
    return _folder(root, generation(spark, root))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _create_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, str]:
    out = {}
    for name in sorted(names, key=TABLE_ORDER.index):
        path = table_path(folder, name)
        if not _exists(spark, path):
            spark.createDataFrame([], TABLE_SCHEMAS[name]).write.parquet(path)
        out[name] = path
    return out


def ensure_tables(spark: SparkSession, root: str, names=None) -> dict[str, str]:
    """Create the named stored tables that are missing, parents first.

    Returns table name -> path.  An unknown name raises.
    """
    names = list(names or TABLE_ORDER)
    unknown = [n for n in names if n not in TABLE_SCHEMAS]
    if unknown:
        raise KeyError(f"unknown tables: {unknown}")
    return _create_tables(spark, live_folder(spark, root), names)


def reset_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Start anew with empty tables and no memory of earlier loads; returns table name -> path.

    The empty tables are made first, rooms before students, in a folder of
    their own.  One small file then names them as the live ones, so a stopped
    reset changes nothing.  The files of earlier generations stay where they are, unread;
    whoever owns the storage may delete them.  A stream that
    loads into ``root`` keeps its own record of the files it has read, so start it with a new checkpoint.
    """
    number = generation(spark, root) + 1
    tables = _create_tables(spark, _folder(root, number), TABLE_ORDER)
    p, storage = _path(spark, f"{root.rstrip('/')}/generations/{number}")
    if not storage.createNewFile(p):
        raise RuntimeError(f"another reset of {root} is under way")
    return tables


def read_stored(spark: SparkSession, root: str, name: str, blocks: list[int] | None = None) -> DataFrame:
    """The stored table ``name``, or only those of its ``blocks`` of ids."""
    return read_blocks(spark, table_path(live_folder(spark, root), name), TABLE_SCHEMAS[name], blocks)


def _append_rows(rows: DataFrame, folder: str, name: str) -> None:
    append_blocks(rows.select(*TABLE_SCHEMAS[name].names), table_path(folder, name))


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row for each file and load that judged it."""
    path = table_path(live_folder(spark, root), "load_log")
    if not _exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """``kind, src_file, src_pos, id, rule, run_id``: what each rejected file broke, once for each verdict."""
    path = table_path(live_folder(spark, root), "quarantine")
    if not _exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA).drop("attempt")
    # Rows of an attempt that stopped before its verdict are not shown; the next one has written them again.
    verdict = ["kind", "src_file", "attempt"]
    return (spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
            .join(read_log(spark, root).select(*verdict), verdict, "left_semi")
            .select("kind", "src_file", "src_pos", "id", "rule", "run_id"))


def _judge(spark: SparkSession, root: str, name: str, records: DataFrame, contents: DataFrame, touched: dict,
           run_id: str, newest_first: bool) -> DataFrame:
    """Plan files without a verdict and append, in this order, quarantine, verdicts and new rows."""
    stored = read_stored(spark, root, name, touched["ids"])
    if name == "rooms":
        plan = M.plan_room_load(records, stored, newest_first)
    else:
        rooms = read_stored(spark, root, "rooms", touched["rooms"])
        plan = M.plan_student_load(records, rooms, stored, newest_first)
    marks = {"run_id": F.lit(run_id), "attempt": F.lit(uuid.uuid4().hex)}
    added = cut_lineage(plan.added)
    report = cut_lineage(plan.report.join(contents.select("src_file", "checksum"), "src_file").withColumns(marks))
    folder = live_folder(spark, root)
    plan.quarantine.withColumns(marks).write.mode("append").parquet(table_path(folder, "quarantine"))
    report.write.mode("append").parquet(table_path(folder, "load_log"))
    _append_rows(added, folder, name)
    plan.release()
    return report.select(*M.LOAD_REPORT_COLUMNS)


def _complete(spark: SparkSession, root: str, name: str, records: DataFrame, judged: DataFrame, touched: dict,
              newest_first: bool) -> DataFrame:
    """Append what a stopped run has left out of accepted files; one row per judged file."""
    accepted = records.join(judged.where("accepted"), "src_file", "left_semi")
    added = cut_lineage(M.first_records(accepted, name, newest_first).join(
        read_stored(spark, root, name, touched["ids"]).select("id"), "id", "left_anti"))
    if not added.isEmpty():
        _append_rows(added, live_folder(spark, root), name)
    counts = added.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows_added"))
    return judged.join(counts, "src_file", "left").select(
        "src_file", F.lit(name).alias("kind"), "rows_read",
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"), "accepted")


def load_kind(spark: SparkSession, root: str, name: str, records: DataFrame, run_id: str = "run",
              newest_first: bool = False) -> DataFrame:
    """Load ``records`` into table ``name``; files with a verdict on the same content keep it.

    Returns one row per file: ``src_file, kind, rows_read, rows_added, accepted``.
    """
    rooms = F.col("room_id") if name == "students" else F.lit(None).cast("bigint")
    touched = records.agg(F.min("src_file").alias("first"), F.max("src_file").alias("last"),
                          touched_blocks(F.col("id")).alias("ids"),
                          touched_blocks(rooms).alias("rooms")).first().asDict()
    contents = M.file_contents(records, name)
    # The bounds on the name reach the scan, which passes over the log of other files.
    log = read_log(spark, root).where((F.col("kind") == name) & F.col("src_file").between(
        F.lit(touched["first"]), F.lit(touched["last"]))).groupBy("src_file", "checksum").agg(
        F.bool_and("accepted").alias("accepted"))
    judged = cut_lineage(contents.join(log, ["src_file", "checksum"]))
    if judged.isEmpty():
        return _judge(spark, root, name, records, contents, touched, run_id, newest_first)
    known = cut_lineage(_complete(spark, root, name, records, judged, touched, newest_first))
    fresh = contents.join(judged, "src_file", "left_anti")
    if fresh.isEmpty():
        return known
    return known.unionByName(_judge(spark, root, name, records.join(fresh, "src_file", "left_semi"), fresh, touched,
                                    run_id, newest_first))


def load_records(spark: SparkSession, rooms_records: DataFrame, students_records: DataFrame,
                 root: str, run_id: str = "run", newest_first: bool = False) -> DataFrame:
    """Load record DataFrames (with ``src_file``/``src_pos``) into the stored tables.

    Returns one row per file: ``src_file, kind, rows_read, rows_added, accepted``.
    """
    ensure_tables(spark, root)
    room_log = load_kind(spark, root, "rooms", rooms_records, run_id, newest_first)
    return room_log.unionByName(load_kind(spark, root, "students", students_records, run_id, newest_first))


def _load_files(spark: SparkSession, paths: dict, root: str, run_id: str, newest_first: bool,
                strict: bool) -> DataFrame:
    ensure_tables(spark, root)
    out = None
    for name in TABLE_ORDER:
        # Kept in memory, or on disk, while the branches of the plan use it, so each file is parsed once.
        records = read_records(spark, paths[name], RECORD_SCHEMAS[name], report_missing=strict).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            log = load_kind(spark, root, name, records, run_id, newest_first)
            if strict:
                log = cut_lineage(log.join(M.first_missing_fields(records), "src_file", "left"))
        finally:
            records.unpersist()
        out = log if out is None else out.unionByName(log)
    return out


def load_files(spark: SparkSession, rooms_paths, students_paths, root: str,
               run_id: str = "run", newest_first: bool = False) -> DataFrame:
    """Read the record files (JSON arrays or headed CSV) and load them; see ``load_records``.

    Student files are read once all rooms are stored.  With ``newest_first``, files of each kind are
    loaded in descending order of name, so the latest file that holds an id decides what is stored.
    """
    return _load_files(spark, {"rooms": rooms_paths, "students": students_paths}, root, run_id, newest_first, False)


def load_files_strictly(spark: SparkSession, rooms_paths, students_paths, root: str, run_id: str = "run",
                        newest_first: bool = False) -> DataFrame:
    """Load as ``load_files``, but tell files with absent fields from those that break a rule.

    Returns one row per file: ``kind, src_file, outcome, src_pos, field, rows_added``.  The outcome is
    ``failed`` when a record lacks a declared field, whatever else is wrong; ``src_pos`` and ``field`` then name
    the first such record and its first absent field.  Other files are ``accepted`` or ``rejected``.
    A field that is there with a null value is not absent, but breaks a rule.
    """
    log = _load_files(spark, {"rooms": rooms_paths, "students": students_paths}, root, run_id, newest_first, True)
    outcome = F.when(F.col("field").isNotNull(), "failed").when(F.col("accepted"), "accepted").otherwise("rejected")
    return log.select("kind", "src_file", outcome.alias("outcome"), "src_pos", "field", "rows_added")


def room_report_sections(rooms: DataFrame, students: DataFrame, as_of=None,
                         k: int = 5) -> dict[str, tuple[DataFrame, list]]:
    """The four room reports in export order, each with its row order."""
    return {
        "counts": (RM.rooms_counts(rooms, students), ["id"]),
        "lowest_avg_age": (RM.lowest_avg_age(rooms, students, as_of=as_of, k=k), ["avg_age", "id"]),
        "max_age_diff": (RM.max_age_diff(rooms, students, k=k),
                         [F.col("age_diff_years").desc(), "id"]),
        "mixed_gender": (RM.mixed_gender(rooms, students), ["id"]),
    }


def run_pipeline(spark: SparkSession, rooms_paths, students_paths, root: str, fmt: str,
                 output: str, as_of=None) -> DataFrame:
    """Load the files, report on every stored row and export one document.

    ``fmt`` is ``json`` or ``xml``; the document is written into folder
    ``output``.  Returns the exported rows as ``section, pos, item``.
    """
    if fmt not in ("json", "xml"):
        raise ValueError("fmt must be 'json' or 'xml'")
    load_files(spark, rooms_paths, students_paths, root)
    return export_reports(spark, root, fmt, output, as_of)


def export_reports(spark: SparkSession, root: str, fmt: str, output: str, as_of=None) -> DataFrame:
    """Export the room reports over the stored tables; return ``section, pos, item``."""
    rooms = read_stored(spark, root, "rooms")
    students = read_stored(spark, root, "students")
    sections = room_report_sections(rooms, students, as_of=as_of)
    (write_json_document if fmt == "json" else write_xml_document)(sections, output)
    return bundle_table(sections)


def cluster_students(spark: SparkSession, root: str, table: str = "students_clustered",
                     buckets: int | None = None, bucket_rows: int = 2_000_000) -> DataFrame:
    """Rewrite the stored students for lookups by room, birth date and gender.

    Partitioned by gender (a filter prunes whole folders), bucketed by
    ``room_id`` (joins and aggregations on the room key need no shuffle)
    and sorted by ``birth_date`` inside each bucket (Parquet min/max
    statistics let birth-date filters skip row groups).  A bucket holds about
    ``bucket_rows`` rows, unless ``buckets`` gives their number, and is written by
    one task.  Returns the rewritten table.
    """
    path = table_path(live_folder(spark, root), table)
    students = read_stored(spark, root, "students")
    buckets = buckets or max(1, -(-students.count() // bucket_rows))
    (students.repartition(buckets, "room_id")
     .write.partitionBy("gender").bucketBy(buckets, "room_id").sortBy("birth_date")
     .option("parquet.block.size", 8 << 20).option("path", path).saveAsTable(table))
    return spark.table(table).select("id", "name", "birth_date", "gender", "room_id")


def copy_to_database(spark: SparkSession, root: str, url: str, properties: dict[str, str],
                     prefix: str = "", batch_size: int = 10000) -> DataFrame:
    """Copy the stored rooms and students tables into a relational database.

    Rooms are written before students (a student names a room).  Each table
    is then read back over JDBC, split into ranges of ``id``, and the row
    counts of both sides are returned as ``table, stored_rows, database_rows``.
    """
    from tessera.sources.jdbc import JdbcTable

    out = None
    for name in TABLE_ORDER:
        stored = read_stored(spark, root, name)
        target = JdbcTable(url, prefix + name, properties)
        target.write(stored, mode="append", batch_size=batch_size)
        back = target.read(spark, partition_column="id")
        part = (stored.agg(F.count(F.lit(1)).alias("stored_rows"))
                .withColumn("_one", F.lit(1))
                .join(back.agg(F.count(F.lit(1)).alias("database_rows")).withColumn("_one", F.lit(1)),
                      "_one")
                .select(F.lit(name).alias("table"), "stored_rows", "database_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def copy_from_database(spark: SparkSession, url: str, properties: dict[str, str],
                       prefix: str = "") -> dict[str, DataFrame]:
    """Read the rooms and students tables from a database into stored-table form."""
    from tessera.sources.jdbc import JdbcTable

    out = {}
    for name in TABLE_ORDER:
        df = JdbcTable(url, prefix + name, properties).read(spark, partition_column="id")
        out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                for f in TABLE_SCHEMAS[name].fields])
    return out
