"""CSV record files, bound-parameter SQL and multiset equality."""

from __future__ import annotations

import datetime as dt

from tessera.operators import dorm as M
from tessera.operators.sequences import multiset_equal
from tessera.plans import dorm_job
from tessera.plans.sql import run_sql
from tessera.sources.json_records import read_records


def test_csv_records_by_header_name(spark, tmp_path):
    f = tmp_path / "students_1.csv"
    f.write_text('room_id,name,id,gender,birth_date\n'
                 '1,"Doe, Jane",7,F,2000-01-02\n'
                 '2,Bob,8,,2001-02-30\n'
                 '\n')
    got = read_records(spark, [str(f)], M.STUDENT_RECORD_SCHEMA).orderBy("src_pos").collect()
    assert [(r.src_pos, r.id, r.name, r.birth_date, r.gender, r.room_id) for r in got] == [
        (0, 7, "Doe, Jane", "2000-01-02", "F", 1), (1, 8, "Bob", "2001-02-30", None, 2)]
    assert got[0].src_file == "students_1.csv"


def test_load_mixes_csv_and_json_files(spark, tmp_path):
    rooms = tmp_path / "rooms_1.json"
    rooms.write_text('[{"id": 1, "name": "A"}]')
    s1 = tmp_path / "students_1.csv"
    s1.write_text("id,name,birth_date,gender,room_id\n5,Eve,1999-12-31,F,1\n")
    s2 = tmp_path / "students_2.json"
    s2.write_text('[{"id": 6, "name": "Max", "birth_date": "2000-02-29", "gender": "M", "room_id": 1}]')
    log = dorm_job.load_files(spark, [str(rooms)], [str(s1), str(s2)], str(tmp_path / "wh")).collect()
    assert {(r.src_file, r.rows_added) for r in log} == {
        ("rooms_1.json", 1), ("students_1.csv", 1), ("students_2.json", 1)}
    stored = {r.id: r.birth_date for r in dorm_job.read_stored(spark, str(tmp_path / "wh"), "students").collect()}
    assert stored == {5: dt.date(1999, 12, 31), 6: dt.date(2000, 2, 29)}


def test_run_sql_binds_values(spark):
    people = spark.createDataFrame([(1, "a' OR 1=1 --"), (2, "b")], "id long, name string")
    got = run_sql(spark, "SELECT id FROM people WHERE name = :n", {"n": "a' OR 1=1 --"},
                  tables={"people": people}).collect()
    assert [r.id for r in got] == [1]


def test_multiset_equal(spark):
    schema = "series_id long, value double"
    left = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 2.0), (1, 4.0), (2, 1.0), (3, 5.0),
                                  (4, float("nan"))], schema)
    right = spark.createDataFrame([(1, 4.0), (1, 2.0), (1, 1.0), (1, 2.0), (2, 1.0), (2, 1.0),
                                   (4, None)], schema)
    got = {r.series_id: r.equal for r in multiset_equal(left, right).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True}
