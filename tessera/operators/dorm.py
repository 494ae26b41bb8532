"""Dormitory records: conforming, validation and the file-by-file load plan.

Raw records arrive as JSON array files; each record carries the file it came
from (``src_file``) and its 0-based place in it (``src_pos``).  File names sort
in load order.  The load semantics are those of a loader that walks the files
one by one inside a transaction per file:

* a file is rejected whole when any record breaks a rule (see the rule lists
  below), or, for students, when a record it would add names a room that is
  not stored;
* otherwise every id that is not stored yet is added from its first record in
  the file; stored rows always win.

Walking files one by one would be a serial job per file.  Instead the plan
is computed set-wise: rule checks are one scan, the first record per key is
a partially aggregated ``min_by``, and the only order-dependent part (a
student whose room is missing is harmless if an earlier *accepted* file
already stored that student) is resolved by a short fixed-point iteration
over a table with one row per file.  The result equals the serial walk.
With ``newest_first`` the files are walked in descending order of name instead,
records within a file still from its start.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import strict_date
from tessera.session import cut_lineage

# Longest name a stored room or student may have, in code points.
NAME_LIMIT = 100
# The only stored gender values.
GENDERS = ["M", "F"]

ROOM_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
STUDENT_RECORD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("birth_date", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("room_id", T.LongType()),
])
STORED_ROOM_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
])
STORED_STUDENT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("birth_date", T.DateType(), False),
    T.StructField("gender", T.StringType(), False),
    T.StructField("room_id", T.LongType(), False),
])
LOAD_REPORT_COLUMNS = ["src_file", "kind", "rows_read", "rows_added", "accepted"]


def _name_rules() -> list[tuple[str, Column]]:
    name = F.col("name")
    return [
        ("id_null", F.col("id").isNull()),
        ("name_null", name.isNull()),
        ("name_too_long", F.char_length(name) > NAME_LIMIT),
    ]


def room_rules() -> list[tuple[str, Column]]:
    """(rule name, condition that is true when a room record breaks it)."""
    return _name_rules()


def student_rules() -> list[tuple[str, Column]]:
    """(rule name, condition that is true when a student record breaks it).

    Expects the raw ``birth_date`` text column.
    """
    bd, g = F.col("birth_date"), F.col("gender")
    return _name_rules() + [
        ("birth_date_null", bd.isNull()),
        ("birth_date_invalid", bd.isNotNull() & strict_date(bd).isNull()),
        ("gender_null", g.isNull()),
        ("gender_invalid", g.isNotNull() & ~g.isin(*GENDERS)),
        ("room_id_null", F.col("room_id").isNull()),
    ]


def _broken_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules (empty for a clean record)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return F.filter(arr, lambda r: r.isNotNull())


def _rules_for(records: DataFrame, kind: str) -> list[tuple[str, Column]]:
    """Rules of ``kind``, with one for absent fields where the reader has looked for them."""
    absent = [("field_missing", F.col("missing_field").isNotNull())] if "missing_field" in records.columns else []
    return absent + (room_rules() if kind == "rooms" else student_rules())


def _is_clean(rules: list[tuple[str, Column]]) -> Column:
    clean = F.lit(True)
    for _, cond in rules:
        clean = clean & ~F.coalesce(cond, F.lit(False))
    return clean


def conform_rooms(records: DataFrame, *more: str) -> DataFrame:
    """Keep the declared room fields with their declared types, and those of ``more`` that are there."""
    return records.select(
        "src_file", "src_pos",
        F.col("id").cast("bigint").alias("id"),
        F.col("name").cast("string").alias("name"), *[c for c in more if c in records.columns])


def conform_students(records: DataFrame) -> DataFrame:
    """Typed student records; ``birth_date`` parsed strictly.

    ``date_ok`` is true when the date parsed, false when text was present but
    did not parse, and null when the text was null.  Other fields pass
    through unchanged.
    """
    text = F.col("birth_date")
    parsed = strict_date(text)
    return records.select(
        "src_file", "src_pos",
        F.col("id").cast("bigint").alias("id"),
        F.col("name").cast("string").alias("name"),
        parsed.alias("birth_date"),
        F.when(text.isNotNull(), parsed.isNotNull()).alias("date_ok"),
        F.col("gender").cast("string").alias("gender"),
        F.col("room_id").cast("bigint").alias("room_id"))


def _violations(df: DataFrame, kind: str, rules) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), "src_file", "src_pos", "id",
                     F.explode(_broken_rules(rules)).alias("rule"))


def room_violations(rooms: DataFrame) -> DataFrame:
    """One row per broken rule per room record (``kind, src_file, src_pos, id, rule``)."""
    return _violations(rooms, "rooms", _rules_for(rooms, "rooms"))


def student_violations(students: DataFrame) -> DataFrame:
    """One row per broken rule per student record (``kind, src_file, src_pos, id, rule``)."""
    return _violations(students, "students", _rules_for(students, "students"))


def record_violations(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """One row per broken rule per record of either table; one scan per table."""
    return room_violations(rooms).unionByName(student_violations(students))


def orphan_students(students: DataFrame, stored_rooms: DataFrame) -> DataFrame:
    """Student records naming a room id that is not stored (null rooms excluded).

    An anti join on the room key; adaptive execution broadcasts the rooms
    side when its runtime size is small and splits a hot room otherwise.
    """
    room_ids = stored_rooms.select(F.col("id").alias("room_id"))
    return (students.where(F.col("room_id").isNotNull())
            .join(room_ids, "room_id", "left_anti")
            .select("src_file", "src_pos", "id", "room_id"))


def _files(records: DataFrame) -> DataFrame:
    """Records read per file."""
    return records.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows_read"))


def first_missing_fields(records: DataFrame) -> DataFrame:
    """``src_file, src_pos, field``: the first record of each file that lacks a field, and its first such field."""
    return (records.where("missing_field IS NOT NULL").groupBy("src_file")
            .agg(F.min_by("missing_field", "src_pos").alias("field"), F.min("src_pos").alias("src_pos"))
            .select("src_file", "src_pos", "field"))


def file_contents(records: DataFrame, kind: str) -> DataFrame:
    """``src_file, rows_read, checksum``: a file's content, told by 128 bits over its records and their places.

    Hashes are combined by exclusive or, so a huge file is summed up in parts.
    """
    fields = (ROOM_RECORD_SCHEMA if kind == "rooms" else STUDENT_RECORD_SCHEMA).names
    # Hashing passes over nulls, so the places of the nulls are hashed too.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in fields])
    sums = [F.bit_xor(F.xxhash64(*cols)) for cols in ((nulls, "src_pos", *fields), (*fields[::-1], "src_pos", nulls))]
    return records.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.concat_ws("-", *[F.hex(s) for s in sums]).alias("checksum"))


def _first_per_id(records: DataFrame, cols: list[str], newest_first: bool = False) -> DataFrame:
    """The first record of each id in load order (file name, then position).

    ``min_by`` aggregates partially before the shuffle, so an id repeated in
    a third of all records still costs one small row per map task.
    """
    packed = F.struct(*cols, "src_file")
    pick = (F.max_by(packed, F.struct("src_file", -F.col("src_pos"))) if newest_first
            else F.min_by(packed, F.struct("src_file", "src_pos")))
    first = records.groupBy("id").agg(pick.alias("r"))
    return first.select("id", *[F.col(f"r.{c}").alias(c) for c in cols],
                        F.col("r.src_file").alias("src_file"))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder to cut its lineage."""
    return cut_lineage(df)


def _keep(df: DataFrame) -> DataFrame:
    """Keep ``df`` for reuse across the fixed-point rounds (recomputable if lost)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def _report(files: DataFrame, kind: str, status: DataFrame, added: DataFrame) -> DataFrame:
    added_per_file = added.groupBy("src_file").agg(F.count(F.lit(1)).alias("rows_added"))
    return (files.join(status, "src_file", "left")
            .join(added_per_file, "src_file", "left")
            .select("src_file", F.lit(kind).alias("kind"),
                    F.col("rows_read").cast("bigint").alias("rows_read"),
                    F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
                    F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted")))


class LoadPlan:
    """What one load adds: new rows, per-file outcome and quarantined rules.

    ``added`` holds the new stored rows (declared columns only), ``report``
    one row per source file (``src_file, kind, rows_read, rows_added,
    accepted``) and ``quarantine`` the reasons of every rejected file
    (``kind, src_file, src_pos, id, rule``).
    """

    def __init__(self, added: DataFrame, report: DataFrame, quarantine: DataFrame,
                 kept: tuple = ()):
        self.added = added
        self.report = report
        self.quarantine = quarantine
        self._kept = kept

    def release(self) -> None:
        """Drop the intermediate tables kept for the fixed point (results stay valid)."""
        for df in self._kept:
            df.unpersist()


def plan_room_load(records: DataFrame, stored: DataFrame | None = None, newest_first: bool = False) -> LoadPlan:
    """Plan loading room record files on top of the ``stored`` rooms."""
    recs = conform_rooms(records)
    flagged = conform_rooms(records, "missing_field").withColumn("_clean", _is_clean(_rules_for(records, "rooms")))
    status = (flagged.groupBy("src_file")
              .agg(F.bool_and("_clean").alias("accepted")))
    ok = flagged.join(status.where("accepted"), "src_file", "left_semi").drop("_clean")
    if stored is not None:
        ok = ok.join(stored.select("id"), "id", "left_anti")
    added_full = _first_per_id(ok, ["name"], newest_first)
    added = added_full.select("id", "name")
    report = _report(_files(recs), "rooms", status, added_full)
    bad = status.where(~F.col("accepted")).select("src_file")
    quarantine = room_violations(records).join(bad, "src_file", "left_semi")
    return LoadPlan(added, report, quarantine)


def first_records(records: DataFrame, kind: str, newest_first: bool = False) -> DataFrame:
    """What accepted files of ``kind`` (rooms or students) hold: the first record of each id, with its file."""
    if kind == "rooms":
        return _first_per_id(records, ["name"], newest_first)
    return _first_per_id(conform_students(records), ["name", "birth_date", "gender", "room_id"], newest_first)


def plan_student_load(records: DataFrame, stored_rooms: DataFrame, stored: DataFrame | None = None,
                      newest_first: bool = False) -> LoadPlan:
    """Plan loading student record files on top of the ``stored`` students.

    ``stored_rooms`` is the rooms table as it stands after all room files.
    The per-file status (one row per file) is checkpointed after each round
    of the fixed point, so lineage stays short however many rounds the data
    needs; with no pending file there is no round at all.
    """
    flagged = records.withColumn("_clean", _is_clean(_rules_for(records, "students")))
    clean = (flagged.groupBy("src_file")
             .agg(F.bool_and("_clean").alias("clean")))
    typed = conform_students(flagged.join(clean.where("clean"), "src_file", "left_semi"))
    ok = typed.drop("date_ok")
    if stored is not None:
        new_ok = ok.join(stored.select("id"), "id", "left_anti")
    else:
        new_ok = ok

    # The record of each (file, id) the file would add, if the id is new.
    firsts = (new_ok.groupBy("src_file", "id")
              .agg(F.min_by("room_id", "src_pos").alias("room_id")))
    room_ids = stored_rooms.select(F.col("id").alias("room_id"))
    risky = _keep(firsts.join(room_ids, "room_id", "left_anti").select("src_file", "id"))

    pending_files = risky.select("src_file").distinct().withColumn("_p", F.lit(True))
    status = _keep(clean.join(pending_files, "src_file", "left").select(
        "src_file",
        F.when(~F.col("clean"), "rejected")
         .when(F.col("_p"), "pending")
         .otherwise("accepted").alias("status")))

    first_status = status

    # Rule-clean files that hold a risky id: once an earlier one is accepted,
    # the id is stored and the risky record adds nothing.
    members = _keep(new_ok.select(F.col("src_file").alias("g"), "id")
                    .join(risky.select("id").distinct(), "id", "left_semi").distinct())

    def earlier(col: str) -> Column:
        return F.coalesce(F.col(col) > F.col("src_file") if newest_first else F.col(col) < F.col("src_file"),
                          F.lit(False))

    earliest = F.max if newest_first else F.min
    # Each round settles the earliest pending file at least, so the loop ends.
    while not status.where(F.col("status") == "pending").isEmpty():
        st = status.select(F.col("src_file").alias("g"), F.col("status").alias("gs"))
        first = (members.join(st, "g").groupBy("id")
                 .agg(earliest(F.when(F.col("gs") == "accepted", F.col("g"))).alias("_accepted"),
                      earliest(F.when(F.col("gs") == "pending", F.col("g"))).alias("_pending")))
        pairs = risky.join(first, "id", "left").select(
            "src_file", earlier("_accepted").alias("acc"), earlier("_pending").alias("wait"))
        outcome = (pairs.groupBy("src_file")
                   .agg(F.bool_or(~F.col("acc") & ~F.col("wait")).alias("fail"),
                        F.bool_or(~F.col("acc") & F.col("wait")).alias("hold")))
        status = _cut(status.join(outcome, "src_file", "left").select(
            "src_file",
            F.when(F.col("status") != "pending", F.col("status"))
             .when(F.col("fail"), "rejected")
             .when(F.col("hold"), "pending")
             .otherwise("accepted").alias("status")))

    accepted = status.select("src_file", (F.col("status") == "accepted").alias("accepted"))
    loaded = new_ok.join(accepted.where("accepted"), "src_file", "left_semi")
    added_full = _first_per_id(loaded, ["name", "birth_date", "gender", "room_id"], newest_first)
    added = added_full.select("id", "name", "birth_date", "gender", "room_id")
    report = _report(_files(records), "students", accepted, added_full)

    rejected = status.where(F.col("status") == "rejected").select("src_file")
    rule_rows = student_violations(records).join(rejected, "src_file", "left_semi")
    fk_rows = (new_ok.join(risky, ["src_file", "id"], "left_semi")
               .join(rejected, "src_file", "left_semi")
               .groupBy("src_file", "id").agg(F.min("src_pos").alias("src_pos"))
               .select(F.lit("students").alias("kind"), "src_file", "src_pos", "id",
                       F.lit("room_missing").alias("rule")))
    return LoadPlan(added, report, rule_rows.unionByName(fk_rows), kept=(risky, members, first_status))


def stored_tables(rooms_records: DataFrame, students_records: DataFrame):
    """(stored rooms, stored students) after loading every file into empty tables."""
    room_plan = plan_room_load(rooms_records)
    student_plan = plan_student_load(students_records, room_plan.added)
    students = cut_lineage(student_plan.added)
    student_plan.release()
    return room_plan.added, students


def load_report(rooms_records: DataFrame, students_records: DataFrame) -> DataFrame:
    """Per-file outcome of loading every file into empty tables."""
    room_plan = plan_room_load(rooms_records)
    student_plan = plan_student_load(students_records, room_plan.added)
    return room_plan.report.unionByName(student_plan.report)
