"""Loads that are repeated, stopped, changed, strict or reset.  All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import DataFrameWriter

from tessera.operators import dorm
from tessera.plans import dorm_job
from tessera.sources import blocks
from tessera.sources.json_records import read_json_records, read_records


def student(i, room=1, **other):
    return {"id": i, "name": f"S{i}", "birth_date": "2001-05-04", "gender": "F", "room_id": room} | other


def write(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, rows in files.items():
        (folder / f"{name}.json").write_text(json.dumps(rows))
    return [str(folder / f"{name}.json") for name in files]


def stored(spark, root, name="students"):
    return {r["id"]: r["name"] for r in dorm_job.read_stored(spark, root, name).collect()}


def broken(spark, root):
    return sorted((r["src_file"], r["src_pos"], r["rule"]) for r in dorm_job.read_quarantine(spark, root).collect())


def test_new_content_under_a_known_name_is_judged_anew(spark, tmp_path):
    root = str(tmp_path / "store")
    rooms = write(tmp_path / "in", rooms=[{"id": 1, "name": "R"}])
    students = write(tmp_path / "in", students=[student(1)])
    dorm_job.load_files(spark, rooms, students, root)
    for rows, accepted, rule in [
            ([student(2), student(3, room=99, gender="X")], False, "gender_invalid"),
            ([student(4, birth_date=None)], False, "birth_date_null"),
            ([student(5), student(1, name="renamed")], True, None),
            ([student(1)], True, None)]:
        write(tmp_path / "in", students=rows)
        log = {r["kind"]: r for r in dorm_job.load_files(spark, rooms, students, root).collect()}
        assert log["students"]["accepted"] is accepted and log["students"]["rows_read"] == len(rows)
        assert rule is None or rule in {r for _, _, r in broken(spark, root)}
        assert log["rooms"]["rows_added"] == 0
    assert stored(spark, root) == {1: "S1", 5: "S5"}
    assert dorm_job.read_log(spark, root).where("kind = 'students'").count() == 4  # the last content was known


def test_nulls_in_other_fields_are_other_content(spark):
    rows = [("a", 0, 1, "x", None), ("b", 0, 1, None, "x"), ("c", 0, 1, "x", None), ("d", 1, 1, "x", None)]
    records = spark.createDataFrame([(f, p, i, n, b, "F", 1) for f, p, i, n, b in rows],
                                    "src_file string, src_pos int, id bigint, name string, birth_date string, "
                                    "gender string, room_id bigint")
    sums = {r["src_file"]: r["checksum"] for r in dorm.file_contents(records, "students").collect()}
    assert sums["a"] == sums["c"] and len(set(sums.values())) == 3


@pytest.mark.parametrize("writes", range(6))
def test_a_stopped_load_is_made_good(spark, tmp_path, monkeypatch, writes):
    """The load is stopped after each of its writes in turn: three for the rooms, three for the students."""
    root = str(tmp_path / "store")
    rooms = write(tmp_path / "in", r1=[{"id": 1, "name": "R"}], r2=[{"id": 2, "name": None}])
    students = write(tmp_path / "in", s1=[student(1, room=9), student(2)], s2=[student(1), student(3)],
                     s3=[student(4, gender="?")], s4=[student(1, room=9), student(5)])
    dorm_job.ensure_tables(spark, root)
    left, write_table = [writes], DataFrameWriter.parquet

    def stopping(self, path, *args, **options):
        if str(path).startswith(root):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
        return write_table(self, path, *args, **options)

    with monkeypatch.context() as stop:
        stop.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(KeyboardInterrupt):
            dorm_job.load_files(spark, rooms, students, root)
    for _ in range(2):
        log = dorm_job.load_files(spark, rooms, students, root).collect()
        assert {r["src_file"]: r["accepted"] for r in log} == {
            "r1.json": True, "r2.json": False, "s1.json": False, "s2.json": True, "s3.json": False, "s4.json": True}
        assert stored(spark, root) == {1: "S1", 3: "S3", 5: "S5"} and stored(spark, root, "rooms") == {1: "R"}
        assert broken(spark, root) == [("r2.json", 0, "name_null"), ("s1.json", 0, "room_missing"),
                                       ("s3.json", 0, "gender_invalid")]
    assert dorm_job.read_log(spark, root).count() == 6


def test_strict_load_names_the_first_absent_field(spark, tmp_path):
    def without(record, *fields):
        return {k: v for k, v in record.items() if k not in fields}

    rooms = write(tmp_path / "in", r1=[{"id": 1, "name": "R"}], r2=[{"id": 2, "name": "Q"}, {"name": "P"}, {"id": 3}])
    students = write(
        tmp_path / "in", s1=[student(1, name=""), student(2, gender=None)],
        s2=[student(3, birth_date="2001-02-30"), without(student(4), "room_id", "gender"), without(student(5), "id")],
        s3=[student(6, more="ignored")], s4=[student(7, room=2)])
    csv = tmp_path / "in" / "s5.csv"
    csv.write_text("name,id,gender,birth_date\nA,8,F,2001-01-01\n")
    got = dorm_job.load_files_strictly(spark, rooms, [*students, str(csv)], str(tmp_path / "store"))
    assert sorted(map(tuple, got.collect())) == [
        ("rooms", "r1.json", "accepted", None, None, 1), ("rooms", "r2.json", "failed", 1, "id", 0),
        ("students", "s1.json", "rejected", None, None, 0), ("students", "s2.json", "failed", 1, "gender", 0),
        ("students", "s3.json", "accepted", None, None, 1), ("students", "s4.json", "rejected", None, None, 0),
        ("students", "s5.csv", "failed", 0, "room_id", 0)]
    assert stored(spark, str(tmp_path / "store")) == {6: "S6"}
    assert ("s2.json", 1, "field_missing") in broken(spark, str(tmp_path / "store"))


def test_reading_on_past_absent_fields(spark, tmp_path):
    paths = write(tmp_path / "in", r=[{"id": None, "name": "a"}, {"name": None}, {}], empty=[])
    got = read_json_records(spark, paths, dorm.ROOM_RECORD_SCHEMA, report_missing=True).orderBy("src_pos").collect()
    assert [(r["src_pos"], r["missing_field"]) for r in got] == [(0, None), (1, "id"), (2, "id")]
    assert "missing_field" not in read_records(spark, paths, dorm.ROOM_RECORD_SCHEMA).columns


def test_reset_forgets_rows_verdicts_and_quarantine(spark, tmp_path):
    root = str(tmp_path / "store")
    rooms = write(tmp_path / "in", r1=[{"id": 1, "name": "old"}], r2=[{"id": 1, "name": "new"}])
    students = write(tmp_path / "in", s1=[student(1, name="first"), student(2, name="a"), student(2, name="b")],
                     s2=[student(1, name="corrected")], s3=[student(3, room=8)])
    dorm_job.load_files(spark, rooms, students, root)
    assert stored(spark, root) == {1: "first", 2: "a"} and broken(spark, root)
    for number in (1, 2):
        tables = dorm_job.reset_tables(spark, root)
        assert list(tables) == ["rooms", "students"] and dorm_job.generation(spark, root) == number
        assert stored(spark, root) == stored(spark, root, "rooms") == {} and broken(spark, root) == []
        assert dorm_job.read_log(spark, root).isEmpty()
        log = dorm_job.load_files(spark, rooms, students, root, newest_first=True)
        assert log.agg({"rows_added": "sum"}).first()[0] == 3
        assert stored(spark, root) == {1: "corrected", 2: "a"} and stored(spark, root, "rooms") == {1: "new"}


def serial_load(rooms, files, newest_first):
    """Walk the files one by one; ``files`` maps a name to (id, room) pairs."""
    students, accepted = {}, set()
    for name in sorted(files, reverse=newest_first):
        new = {}
        for i, room in files[name]:
            if i not in students:
                new.setdefault(i, (name, room))
        if all(room in rooms for _, room in new.values()):
            students |= new
            accepted.add(name)
    return students, accepted


@pytest.mark.parametrize("newest_first", [False, True])
def test_chains_of_dependent_files_in_either_order(spark, newest_first):
    rng = random.Random(12)
    stored_rooms = spark.createDataFrame([(1, "R"), (2, "Q")], "id bigint, name string")
    for _ in range(6):
        files = {f"f{k:02}": [(rng.randrange(12), rng.choice([1, 1, 1, 2, 9])) for _ in range(rng.randint(1, 4))]
                 for k in range(14)}
        rows = [(name, p, i, f"{name}/{p}", "2001-01-01", "M", room) for name, recs in files.items()
                for p, (i, room) in enumerate(recs)]
        plan = dorm.plan_student_load(spark.createDataFrame(
            rows, "src_file string, src_pos int, id bigint, name string, birth_date string, gender string, "
                  "room_id bigint"), stored_rooms, newest_first=newest_first)
        want, accepted = serial_load({1, 2}, files, newest_first)
        got = {r["id"]: (r["name"].split("/")[0], r["room_id"]) for r in plan.added.collect()}
        assert got == want
        assert {r["src_file"] for r in plan.report.where("accepted").collect()} == accepted


def test_a_small_load_reads_only_the_blocks_of_its_ids(spark, tmp_path):
    root, step = str(tmp_path / "store"), blocks.BLOCK_IDS
    rooms = write(tmp_path / "in", rooms=[{"id": 1, "name": "R"}])
    students = write(tmp_path / "in", s1=[student(k * step + j) for k in range(20) for j in range(3)])
    dorm_job.load_files(spark, rooms, students, root)
    some = dorm_job.read_stored(spark, root, "students", [3, 4])
    assert sorted(r["id"] for r in some.collect()) == [k * step + j for k in (3, 4) for j in range(3)]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(id_block" in plan or "PartitionFilters: [id_block" in plan
    assert dorm_job.read_stored(spark, root, "students").count() == 60
    far = write(tmp_path / "in", s2=[student(blocks.BLOCKS * step), student(-1)])  # block 0 again, and the last one
    assert dorm_job.load_files(spark, rooms, far, root).where("kind = 'students'").first()["rows_added"] == 2
    assert stored(spark, root)[-1] == "S-1"
    assert dorm_job.read_stored(spark, root, "students").where("id = 0").first()["birth_date"] == dt.date(2001, 5, 4)
