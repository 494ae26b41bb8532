"""Hand-written edge cases across loading, export, statistics and sequences."""

from __future__ import annotations

import json
import os
import xml.etree.ElementTree as ET

from tessera.operators import distribution as D
from tessera.operators import dorm as M
from tessera.operators import rentals as R
from tessera.operators import sequences as S
from tessera.plans import dorm_job
from tessera.sources.json_records import read_json_records

from test_census_rentals import store


def test_empty_array_file_reads_no_records(spark, tmp_path):
    f = tmp_path / "rooms_empty.json"
    f.write_text("[]")
    assert read_json_records(spark, [str(f)], M.ROOM_RECORD_SCHEMA).count() == 0


def _one_gender_load(tmp_path):
    rooms = tmp_path / "rooms_1.json"
    rooms.write_text('[{"id": 1, "name": "Zimmer <1> & Süd"}]')
    students = tmp_path / "students_1.json"
    students.write_text('[{"id": 1, "name": "A", "birth_date": "2000-01-01", "gender": "F", "room_id": 1}]')
    return [str(rooms)], [str(students)]


def test_export_keeps_an_empty_section(spark, tmp_path):
    rooms, students = _one_gender_load(tmp_path)
    for fmt in ("json", "xml"):
        out = str(tmp_path / f"report-{fmt}")
        dorm_job.run_pipeline(spark, rooms, students, str(tmp_path / f"wh-{fmt}"), fmt, out)
        part = [p for p in os.listdir(out) if p.startswith("part-")][0]
        text = open(os.path.join(out, part), encoding="utf-8").read()
        if fmt == "json":
            doc = json.loads(text)
            assert doc["mixed_gender"] == [] and doc["counts"][0]["name"] == "Zimmer <1> & Süd"
        else:
            root = ET.fromstring(text.encode("utf-8"))
            assert [c.tag for c in root] == ["counts", "lowest_avg_age", "max_age_diff", "mixed_gender"]
            assert len(root.find("mixed_gender")) == 0
            assert root.find("counts/item/name").text == "Zimmer <1> & Süd"


def test_threshold_above_the_maximum(spark):
    df = spark.createDataFrame([(50.0,), (70.0,)], "value double")
    assert D.percent_above(df, threshold=100).collect()[0].pct_above == 0.0
    assert D.first_percentile_above(df, threshold=100).collect()[0].first_pct is None


def test_fewer_actors_than_k_keeps_everyone(spark):
    t = store(spark, [(1, "A", "X"), (2, "B", None)], [(1, "F1", [1, 2]), (2, "F2", [1])],
              [(1, 9), (2, 9)], [(9, "Children")])
    got = sorted((r.first_name, r.last_name, r.film_count) for r in R.top_children_actors(t).collect())
    assert got == [("A", "X", 2), ("B", None, 1)]


def _series(spark, seqs):
    rows = [(sid, i, None if v is None else float(v)) for sid, seq in seqs.items() for i, v in enumerate(seq)]
    return spark.createDataFrame(rows, "series_id long, pos long, value double")


def test_sequence_edges(spark):
    df = _series(spark, {1: [0, 5, 7, 5, 0, 7, 5, 7, 0], 2: [1, 1, 2], 3: [1, 2, 2], 4: [3, 4, 5]})
    prod = {r.series_id: r.product for r in S.diagonal_product(df).collect()}
    assert prod[1] == 1.0                                     # every diagonal cell is zero
    groups = {r.series_id: r.group_id for r in S.same_multiset_groups(df).collect()}
    assert groups[2] == 2 and groups[3] == 3                  # [1,1,2] is not [1,2,2]
    equal = {r.series_id: r.equal for r in S.multiset_equal(
        df.where("series_id = 2"), df.where("series_id = 3").withColumn("series_id", df.series_id - 1)).collect()}
    assert equal == {2: False}
    after = {r.series_id: r.max_after for r in S.max_after_marker(df).collect()}
    assert after[4] is None                                   # no zero at all
    runs = [(r.value, r.length) for r in S.run_lengths(df).where("series_id = 2").orderBy("run").collect()]
    assert runs == [(1.0, 2), (2.0, 1)]
