"""Dormitory load plan, record rules and room reports."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
import pytest

from tessera.operators import dorm as M

ROOM_COLS = "id long, name string, src_file string, src_pos int"
STUDENT_COLS = ("id long, name string, birth_date string, gender string, room_id long, "
                "src_file string, src_pos int")


def _valid_date(text) -> bool:
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
        return True
    except ValueError:
        return False


def _null(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v))


def serial_load(rooms: pd.DataFrame, students: pd.DataFrame, report: dict | None = None):
    """The load walked file by file, record by record, as a reference.

    Fills ``report`` with (kind, file) -> (rows_read, rows_added, accepted).
    """
    report = {} if report is None else report
    stored_rooms, stored_students = {}, {}
    for f, grp in sorted(rooms.groupby("src_file"), key=lambda x: x[0]):
        grp = grp.sort_values("src_pos")
        if any(_null(r.id) or _null(r.name) or len(r.name) > 100 for r in grp.itertuples()):
            report[("rooms", f)] = (len(grp), 0, False)
            continue
        before = len(stored_rooms)
        for r in grp.itertuples():
            stored_rooms.setdefault(int(r.id), r.name)
        report[("rooms", f)] = (len(grp), len(stored_rooms) - before, True)
    for f, grp in sorted(students.groupby("src_file"), key=lambda x: x[0]):
        grp = grp.sort_values("src_pos")
        report[("students", f)] = (len(grp), 0, False)
        bad = any(_null(r.id) or _null(r.name) or len(r.name) > 100 or not _valid_date(r.birth_date)
                  or r.gender not in ("M", "F") or _null(r.room_id) for r in grp.itertuples())
        if bad:
            continue
        adds = {}
        for r in grp.itertuples():
            if int(r.id) not in stored_students and int(r.id) not in adds:
                adds[int(r.id)] = (r.name, dt.date.fromisoformat(r.birth_date), r.gender, int(r.room_id))
        if any(a[3] not in stored_rooms for a in adds.values()):
            continue
        stored_students.update(adds)
        report[("students", f)] = (len(grp), len(adds), True)
    return stored_rooms, stored_students


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_set_wise_load_equals_serial_walk(spark, data_root, which):
    folder = os.path.join(data_root, which)
    rooms = spark.read.parquet(f"{folder}/rooms.parquet")
    students = spark.read.parquet(f"{folder}/students.parquet")
    want_report = {}
    want_rooms, want_students = serial_load(rooms.toPandas(), students.toPandas(), want_report)
    got_report = {(r.kind, r.src_file): (r.rows_read, r.rows_added, r.accepted)
                  for r in M.load_report(rooms, students).collect()}
    assert got_report == want_report
    got_rooms, got_students = M.stored_tables(rooms, students)
    assert {r.id: r.name for r in got_rooms.collect()} == want_rooms
    got = {r.id: (r.name, r.birth_date, r.gender, r.room_id) for r in got_students.collect()}
    assert got == want_students


def test_room_missing_is_harmless_when_an_earlier_accepted_file_stored_the_student(spark):
    rooms = spark.createDataFrame([(1, "A", "r1.json", 0)], ROOM_COLS)
    students = spark.createDataFrame([
        (7, "Ann", "2000-01-01", "F", 1, "s1.json", 0),
        (7, "Ann", "2000-01-01", "F", 99, "s2.json", 0),   # id already stored: adds nothing
        (8, "Bob", "2000-01-01", "M", 1, "s2.json", 1),
        (9, "Cy", "2000-01-01", "M", 99, "s3.json", 0),    # new id, room 99 missing: file rejected
        (10, "Di", "2000-01-01", "F", 1, "s3.json", 1),
        (9, "Cy", "2000-01-01", "M", 1, "s4.json", 0),     # s3 rejected, so 9 is new here
        (11, "Ed", "2000-01-01", "M", 99, "s5.json", 0),   # 11 first appears with room 99 ...
        (11, "Ed", "2000-01-01", "M", 1, "s5.json", 1),    # ... so its first record decides
    ], STUDENT_COLS)
    report = {r.src_file: (r.accepted, r.rows_added)
              for r in M.load_report(rooms, students).collect() if r.kind == "students"}
    assert report == {"s1.json": (True, 1), "s2.json": (True, 1), "s3.json": (False, 0),
                      "s4.json": (True, 1), "s5.json": (False, 0)}
    _, stored = M.stored_tables(rooms, students)
    assert sorted(r.id for r in stored.collect()) == [7, 8, 9]


def test_dependent_files_settle_in_order(spark):
    rooms = spark.createDataFrame([(1, "A", "r1.json", 0)], ROOM_COLS)
    students = spark.createDataFrame([
        (5, "X", "2000-01-01", "F", 99, "s1.json", 0),     # rejected: 5 new, room missing
        (5, "X", "2000-01-01", "F", 1, "s2.json", 0),
        (6, "Y", "2000-01-01", "F", 99, "s2.json", 1),     # rejected: 6 new, room missing
        (6, "Y", "2000-01-01", "F", 99, "s3.json", 0),     # rejected: s2 stored nothing
        (6, "Y", "2000-01-01", "F", 1, "s4.json", 0),      # accepted
        (6, "Y", "2000-01-01", "F", 99, "s5.json", 0),     # accepted: 6 stored by s4
    ], STUDENT_COLS)
    report = {r.src_file: r.accepted for r in M.load_report(rooms, students).collect()
              if r.kind == "students"}
    assert report == {"s1.json": False, "s2.json": False, "s3.json": False,
                      "s4.json": True, "s5.json": True}


def test_record_rules(spark):
    long_name = "Я" * 101           # 101 code points
    ok_name = "é" * 100
    students = spark.createDataFrame([
        (1, ok_name, "2000-02-29", "M", 1, "f", 0),
        (2, long_name, "2001-02-29", "m", 1, "f", 1),
        (None, None, " 2000-01-01", " F", None, "f", 2),
        (4, "D", "31/12/2000", "female", 1, "f", 3),
        (5, "E", "2000", "", 1, "f", 4),
        (6, "F", None, None, 1, "f", 5),
        (7, "G", "", "F", 1, "f", 6),
    ], STUDENT_COLS)
    rooms = spark.createDataFrame([(None, "x" * 101, "r", 0)], ROOM_COLS)
    got = {(r.kind, r.src_pos, r.rule) for r in M.record_violations(rooms, students).collect()}
    assert got == {
        ("rooms", 0, "id_null"), ("rooms", 0, "name_too_long"),
        ("students", 1, "name_too_long"), ("students", 1, "birth_date_invalid"),
        ("students", 1, "gender_invalid"),
        ("students", 2, "id_null"), ("students", 2, "name_null"), ("students", 2, "birth_date_invalid"),
        ("students", 2, "gender_invalid"), ("students", 2, "room_id_null"),
        ("students", 3, "birth_date_invalid"), ("students", 3, "gender_invalid"),
        ("students", 4, "birth_date_invalid"), ("students", 4, "gender_invalid"),
        ("students", 5, "birth_date_null"), ("students", 5, "gender_null"),
        ("students", 6, "birth_date_invalid"),
    }
    conformed = {r.src_pos: (r.birth_date, r.date_ok) for r in M.conform_students(students).collect()}
    assert conformed[0] == (dt.date(2000, 2, 29), True)
    assert conformed[1] == (None, False)
    assert conformed[5] == (None, None)
    assert conformed[6] == (None, False)


def _tables(spark, rooms, students):
    r = spark.createDataFrame([(i + 1, n) for i, n in enumerate(rooms)], "id long, name string")
    s = spark.createDataFrame(
        [(i + 1, n, dt.date.fromisoformat(b), g, room) for i, (n, b, g, room) in enumerate(students)],
        "id long, name string, birth_date date, gender string, room_id long")
    return r, s


AS_OF = dt.date(2025, 6, 1)
