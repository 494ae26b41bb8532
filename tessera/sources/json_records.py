"""Record files (JSON arrays or headed CSV), read with a declared schema and record positions.

Each file holds one JSON array of objects.  Files are read whole (a JSON
array cannot be split), parsed with the declared element schema in
fail-fast mode, and exploded with each record's 0-based position, so later
steps can apply "first record wins" rules in file order.  Parallelism comes
from the number of files.
"""

from __future__ import annotations

import csv
import io
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File name endings accepted as JSON record files.
JSON_SUFFIXES = (".json",)


def _absent_fields(schema: T.StructType) -> Column:
    """For each record of the JSON text ``value``, the first field of ``schema`` that it does not have, or null."""
    maps = F.from_json("value", T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    names = F.array(*[F.lit(f.name) for f in schema.fields])
    return F.transform(maps, lambda m: F.get(F.filter(names, lambda k: ~F.map_contains_key(m, k)), F.lit(0)))


def read_json_records(spark: SparkSession, paths, schema: T.StructType,
                      require_fields: bool = False, report_missing: bool = False) -> DataFrame:
    """Records of every JSON array file in ``paths`` with ``src_file`` and ``src_pos``.

    A path with another ending, a missing file or malformed JSON fails the
    read.  Fields outside ``schema`` are ignored.  An absent field reads as
    null, or, with ``require_fields``, fails the read.  ``report_missing`` reads on
    instead, and names the first absent field of each record in ``missing_field``.
    A field present with a null value is not absent.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise ValueError("no record files given")
    for p in paths:
        if not p.lower().endswith(JSON_SUFFIXES):
            raise ValueError(f"not a JSON record file: {p}")
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("src_file"), "value")
    recs = F.from_json("value", T.ArrayType(schema), {"mode": "FAILFAST"})
    malformed = F.raise_error(F.concat(F.lit("malformed JSON record file: "), F.col("src_file")))
    ok = F.col("recs").isNotNull()
    if require_fields:
        complete = F.forall(_absent_fields(schema), lambda field: field.isNull())
        missing = F.raise_error(F.concat(F.lit("record without a declared field in "),
                                         F.col("src_file")))
        checked = raw.select("src_file", recs.alias("recs"), complete.alias("complete")).select(
            "src_file", F.when(~ok, malformed).when(~F.col("complete"), missing)
            .otherwise(F.col("recs")).alias("recs"))
    else:
        absent = [_absent_fields(schema).alias("absent")] if report_missing else []
        checked = raw.select("src_file", recs.alias("recs"), *absent).select(
            "src_file", F.when(~ok, malformed).otherwise(F.col("recs")).alias("recs"), *["absent"] * len(absent))
    if report_missing:
        checked = checked.select("src_file", F.arrays_zip("recs", "absent").alias("recs"))
    place = "r.recs" if report_missing else "r"
    return (checked.select("src_file", F.posexplode("recs").alias("src_pos", "r"))
            .select(*[F.col(f"{place}.{f.name}").alias(f.name) for f in schema.fields], "src_file",
                    F.col("src_pos").cast("int"), *[F.col("r.absent").alias("missing_field")] * report_missing))


# File name endings accepted as CSV record files.
CSV_SUFFIXES = (".csv",)


def _csv_rows(names: list[str]):
    """Rows of whole CSV files: file, place after the header, and the fields of ``names`` as text."""
    def run(frames):
        for files in frames:
            for file, content in zip(files["src_file"], files["content"]):
                rows = csv.reader(io.StringIO(bytes(content).decode("utf-8-sig"), newline=""))
                header = [h.strip() for h in next(rows, [])]
                at = [header.index(n) if n in header else None for n in names]
                filled = (r for r in rows if r)
                start = 0
                while part := list(islice(filled, 10_000)):
                    yield pd.DataFrame(
                        {"src_file": file, "src_pos": range(start, start + len(part)),
                         **{n: [r[i] if i is not None and i < len(r) and r[i] != "" else None for r in part]
                            for n, i in zip(names, at)},
                         "missing_field": [next((n for n, i in zip(names, at) if i is None or i >= len(r)), None)
                                           for r in part]})
                    start += len(part)
    return run


def read_csv_records(spark: SparkSession, paths, schema: T.StructType, report_missing: bool = False) -> DataFrame:
    """Records of headed CSV files in ``paths`` with ``src_file`` and ``src_pos``.

    Each file is read by one task; its header names the columns, in any order
    and number.  Fields are matched to ``schema`` by name and cast to its
    types, and the first record has position 0.  Quoted fields may hold line
    breaks.  Empty fields read as null, blank lines are skipped.  With ``report_missing``,
    ``missing_field`` names the first field that the header or the line does not reach.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    for p in paths:
        if not p.lower().endswith(CSV_SUFFIXES):
            raise ValueError(f"not a CSV record file: {p}")
    names = [f.name for f in schema.fields]
    text = ", ".join(f"`{n}` string" for n in names)
    rows = (spark.read.format("binaryFile").load(paths)
            .select(F.col("_metadata.file_name").alias("src_file"), "content")
            .mapInPandas(_csv_rows(names), f"src_file string, src_pos int, {text}, missing_field string"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], "src_file", "src_pos",
                       *["missing_field"] * report_missing)


def read_records(spark: SparkSession, paths, schema: T.StructType, report_missing: bool = False) -> DataFrame:
    """Records of JSON array files or headed CSV files, chosen by file ending."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in paths]
    if len(set(names)) < len(names):
        raise ValueError("record files are told apart by name, and two of them share one")
    json_paths = [p for p in paths if p.lower().endswith(JSON_SUFFIXES)]
    csv_paths = [p for p in paths if p.lower().endswith(CSV_SUFFIXES)]
    other = [p for p in paths if p not in json_paths and p not in csv_paths]
    if other:
        raise ValueError(f"unsupported record files: {other}")
    parts = []
    if json_paths:
        parts.append(read_json_records(spark, json_paths, schema, report_missing=report_missing))
    if csv_paths:
        parts.append(read_csv_records(spark, csv_paths, schema, report_missing))
    if not parts:
        raise ValueError("no record files given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
