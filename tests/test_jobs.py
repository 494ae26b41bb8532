"""Whole jobs: JSON record files in, stored tables, exported documents, streams with restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import xml.etree.ElementTree as ET

import pytest

from tessera.operators import dorm as M
from tessera.plans import dorm_job
from tessera.sources.json_records import read_json_records
from tessera.streaming import dorm_stream, rental_stream
from tessera.operators import rentals as R

from tests_support_store import small_store

AS_OF = dt.date(2025, 6, 1)


def write_json(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False)
    return path


def room_files(folder):
    return [write_json(folder, "rooms_1.json", [{"id": 1, "name": "Комната <А> & Co"},
                                                {"id": 2, "name": "Room2"}, {"id": 3, "name": "Room3"}]),
            write_json(folder, "rooms_2.json", [{"id": 4, "name": None}])]


def student_files(folder):
    s = lambda i, n, b, g, r, **extra: dict(id=i, name=n, birth_date=b, gender=g, room_id=r, **extra)
    return [
        write_json(folder, "students_1.json", [s(1, "Student1", "2000-01-01", "M", 1, extra="ignored"),
                                               s(2, "Student2", "2001-01-01", "F", 1)]),
        write_json(folder, "students_2.json", [s(3, "Student3", "1999-06-15", "M", 2),
                                               s(1, "Renamed", "2000-01-01", "M", 2),
                                               s(4, "Student4", "2002-03-20", "F", 2)]),
        write_json(folder, "students_3.json", [s(5, "Student5", "2000-11-11", "M", 3),
                                               s(6, "Bad", "2001-02-30", "M", 3)]),
        write_json(folder, "students_4.json", [s(5, "Student5", "2000-11-11", "M", 3),
                                               s(7, "Orphan", "2000-01-01", "F", 9)]),
        write_json(folder, "students_5.json", [s(5, "Student5", "2000-11-11", "M", 3)]),
    ]


def test_json_reader_positions_and_failures(spark, tmp_path):
    files = room_files(str(tmp_path / "in"))
    got = read_json_records(spark, files, M.ROOM_RECORD_SCHEMA).orderBy("src_file", "src_pos").collect()
    assert [(r.src_file, r.src_pos, r.id) for r in got] == [
        ("rooms_1.json", 0, 1), ("rooms_1.json", 1, 2), ("rooms_1.json", 2, 3), ("rooms_2.json", 0, 4)]
    bad = tmp_path / "in" / "broken.json"
    bad.write_text('[{"id": 1, "name": "x"')      # deliberately malformed for the test
    with pytest.raises(Exception):
        read_json_records(spark, [str(bad)], M.ROOM_RECORD_SCHEMA).collect()
    with pytest.raises(Exception):
        read_json_records(spark, [str(tmp_path / "in" / "missing.json")], M.ROOM_RECORD_SCHEMA).collect()
    with pytest.raises(ValueError):
        read_json_records(spark, [str(tmp_path / "in" / "rooms.txt")], M.ROOM_RECORD_SCHEMA)


def test_load_job_reload_adds_nothing(spark, tmp_path):
    rooms, students = room_files(str(tmp_path / "r")), student_files(str(tmp_path / "s"))
    root = str(tmp_path / "wh")
    first = {(r.kind, r.src_file): (r.rows_read, r.rows_added, r.accepted)
             for r in dorm_job.load_files(spark, rooms, students, root, "one").collect()}
    assert first == {
        ("rooms", "rooms_1.json"): (3, 3, True), ("rooms", "rooms_2.json"): (1, 0, False),
        ("students", "students_1.json"): (2, 2, True), ("students", "students_2.json"): (3, 2, True),
        ("students", "students_3.json"): (2, 0, False), ("students", "students_4.json"): (2, 0, False),
        ("students", "students_5.json"): (1, 1, True)}
    again = dorm_job.load_files(spark, rooms, students, root, "two").collect()
    assert sum(r.rows_added for r in again) == 0
    stored = {r.id: (r.name, r.room_id) for r in dorm_job.read_stored(spark, root, "students").collect()}
    assert stored == {1: ("Student1", 1), 2: ("Student2", 1), 3: ("Student3", 2),
                      4: ("Student4", 2), 5: ("Student5", 3)}
    quarantine = {(r.src_file, r.rule) for r in dorm_job.read_quarantine(spark, root).collect()}
    assert ("students_3.json", "birth_date_invalid") in quarantine
    assert ("students_4.json", "room_missing") in quarantine
    assert ("rooms_2.json", "name_null") in quarantine


@pytest.mark.parametrize("fmt", ["json", "xml"])
def test_report_documents_parse_back(spark, tmp_path, fmt):
    rooms, students = room_files(str(tmp_path / "r")), student_files(str(tmp_path / "s"))
    out = str(tmp_path / f"report.{fmt}")
    bundle = dorm_job.run_pipeline(spark, rooms, students, str(tmp_path / "wh"), fmt, out, as_of=AS_OF)
    rows = {(r.section, r.pos): json.loads(r.item) for r in bundle.collect()}
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) == 1
    text = open(os.path.join(out, part[0]), encoding="utf-8").read()
    assert "Комната" in text
    sections = ["counts", "lowest_avg_age", "max_age_diff", "mixed_gender"]
    if fmt == "json":
        doc = json.loads(text)
        assert list(doc) == sections
        parsed = {(s, i): item for s in sections for i, item in enumerate(doc[s])}
    else:
        root = ET.fromstring(text.encode("utf-8"))
        assert root.tag == "reports" and [c.tag for c in root] == sections
        parsed = {}
        for sec in root:
            for i, item in enumerate(sec):
                parsed[(sec.tag, i)] = {c.tag: c.text for c in item}
        rows = {k: {c: str(v) for c, v in item.items()} for k, item in rows.items()}
    assert parsed == rows
    assert rows[("counts", 0)]["name"] == "Комната <А> & Co"
    assert [rows[("max_age_diff", i)]["id"] for i in range(3)] in ([2, 1, 3], ["2", "1", "3"])


def test_student_stream_restart_equals_batch(spark, tmp_path):
    rooms = room_files(str(tmp_path / "r"))
    files = student_files(str(tmp_path / "s"))
    root, landing, ckpt = str(tmp_path / "wh"), str(tmp_path / "landing"), str(tmp_path / "ck")
    recs = read_json_records(spark, rooms, M.ROOM_RECORD_SCHEMA)
    empty = read_json_records(spark, files, M.STUDENT_RECORD_SCHEMA).limit(0)
    dorm_job.load_records(spark, recs, empty, root)
    os.makedirs(landing)
    for i, part in enumerate((files[:2], files[2:])):
        for j, f in enumerate(part):
            dst = os.path.join(landing, os.path.basename(f))
            os.link(f, dst)
            os.utime(dst, (1_600_000_000 + 10 * i + j,) * 2)
        dorm_stream.start_student_stream(spark, landing, root, ckpt, files_per_batch=1).awaitTermination()
    streamed = {r.id: r.name for r in dorm_job.read_stored(spark, root, "students").collect()}
    batch_root = str(tmp_path / "batch")
    dorm_job.load_files(spark, rooms, files, batch_root)
    assert streamed == {r.id: r.name for r in dorm_job.read_stored(spark, batch_root, "students").collect()}


def test_revenue_stream_counts_late_copies_once(spark, tmp_path):
    t = small_store(spark)
    pay_schema = t["payment"].schema
    landing, ckpt, out = str(tmp_path / "land"), str(tmp_path / "ck"), str(tmp_path / "out")
    rows = t["payment"].collect()
    batches = [rows[:2], rows[2:] + rows[:1]]          # the first payment arrives again later
    for i, b in enumerate(batches):
        spark.createDataFrame(b, pay_schema).coalesce(1).write.parquet(f"{landing}/b{i}")
        stream = spark.readStream.schema(pay_schema).parquet(f"{landing}/b*")
        got = rental_stream.category_revenue(spark, stream, t, ckpt, out)
    want = R.category_revenue(t).select("category_name", "total_revenue")
    assert sorted(got.collect()) == sorted(want.collect())


def test_census_profile_answers_every_question(spark, data_root):
    from tessera.plans import census_job
    folder = os.path.join(data_root, "sf0.001")
    got = census_job.census_profile(spark, folder).collect()
    questions = {r.question for r in got}
    assert questions == set(census_job.profile_sections(
        spark.read.parquet(f"{folder}/census.parquet")))
    sex = [json.loads(r.answer) for r in got if r.question == "sex_counts" and r.answer]
    total = spark.read.parquet(f"{folder}/census.parquet").where("sex IS NOT NULL").count()
    assert sum(x["people"] for x in sex) == total


def test_rental_reports_written_as_tables(spark, data_root, tmp_path):
    from tessera.plans import rental_job
    from tessera.plans.rentals import store_tables
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "reports")
    counts = {r.report: r.rows for r in rental_job.rental_reports(spark, folder, out).collect()}
    want = {k: v.count() for k, v in rental_job.report_set(store_tables(spark, folder)).items()}
    assert counts == want
    assert sorted(os.listdir(out)) == sorted(want)


def test_json_reader_can_require_every_field(spark, tmp_path):
    ok = write_json(str(tmp_path), "rooms_ok.json", [{"id": 1, "name": None}])
    short = write_json(str(tmp_path), "rooms_short.json", [{"id": 2}])
    assert read_json_records(spark, [ok], M.ROOM_RECORD_SCHEMA, require_fields=True).count() == 1
    assert read_json_records(spark, [short], M.ROOM_RECORD_SCHEMA).collect()[0].name is None
    with pytest.raises(Exception):
        read_json_records(spark, [short], M.ROOM_RECORD_SCHEMA, require_fields=True).collect()


def test_clustered_students_need_no_shuffle_by_room(spark, tmp_path):
    rooms, students = room_files(str(tmp_path / "r")), student_files(str(tmp_path / "s"))
    root = str(tmp_path / "wh")
    dorm_job.load_files(spark, rooms, students, root)
    table = f"students_clustered_{os.getpid()}"
    got = dorm_job.cluster_students(spark, root, table=table, buckets=4)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4, 5]
    per_room = spark.table(table).groupBy("room_id").count()
    plan = per_room._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    pruned = spark.table(table).where("gender = 'F'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(gender" in pruned


def test_replayed_stream_batch_changes_nothing(spark, tmp_path):
    rooms = room_files(str(tmp_path / "r"))
    files = student_files(str(tmp_path / "s"))
    root = str(tmp_path / "wh")
    recs = read_json_records(spark, rooms, M.ROOM_RECORD_SCHEMA)
    batch = read_json_records(spark, files, M.STUDENT_RECORD_SCHEMA)
    dorm_job.load_records(spark, recs, batch.limit(0), root)
    apply = dorm_stream._apply_batch(root)
    apply(batch, 0)
    state = lambda: (sorted(r.id for r in dorm_job.read_stored(spark, root, "students").collect()),
                     dorm_job.read_log(spark, root).count(), dorm_job.read_quarantine(spark, root).count())
    first = state()
    apply(batch, 0)                    # the same batch again, as after a crash before its commit
    assert state() == first
    assert first[0] == [1, 2, 3, 4, 5]


def test_bucketed_store_removes_shuffles_from_revenue(spark, data_root, tmp_path):
    from tessera.plans import rental_job
    from tessera.plans.rentals import store_tables
    folder = os.path.join(data_root, "sf0.01")
    plain = store_tables(spark, folder)
    bucketed = rental_job.bucket_store(spark, folder, str(tmp_path / "store"), buckets=8,
                                       prefix=f"store_{os.getpid()}_")

    def shuffles(t):
        df = R.category_revenue(t)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange hashpartitioning(rental_id") + plan.count(
            "Exchange hashpartitioning(payment_id")
    assert sorted(R.category_revenue(bucketed).collect()) == sorted(R.category_revenue(plain).collect())
    assert shuffles(bucketed) == 0 < shuffles(plain)
