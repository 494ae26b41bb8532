"""Repeated and resumed loads, replayed stream batches, wide CSV files, and hand-worked report rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import dorm, rentals
from tessera.operators.distribution import sorted_values
from tessera.plans import dorm_job
from tessera.sources.json_records import read_csv_records, read_records
from tessera.streaming import rental_stream


def student(i, room):  # invented student records
    return {"id": i, "name": f"S{i}", "birth_date": "2001-05-04", "gender": "F", "room_id": room}


@pytest.fixture
def files(tmp_path):
    made = {"rooms": [{"id": 1, "name": "R"}], "s1": [student(1, 9), student(2, 1)], "s2": [student(1, 1)]}
    for name, rows in made.items():
        (tmp_path / f"{name}.json").write_text(json.dumps(rows))
    return {name: str(tmp_path / f"{name}.json") for name in made}


def stored_ids(spark, root):
    return sorted(r["id"] for r in dorm_job.read_stored(spark, root, "students").collect())


def test_a_rejected_file_stays_rejected(spark, files, tmp_path):
    root = str(tmp_path / "store")
    for _ in range(2):
        log = dorm_job.load_files(spark, [files["rooms"]], [files["s1"], files["s2"]], root)
        assert {r["src_file"]: r["accepted"] for r in log.collect()} == {
            "rooms.json": True, "s1.json": False, "s2.json": True}
        assert stored_ids(spark, root) == [1]


def test_a_replayed_batch_counts_once(spark, tmp_path):
    write = rental_stream._part_writer(str(tmp_path / "out"), lambda df: df, lambda df: df)
    for batch, value in ((0, 1), (1, 2), (1, 2), (2, 5)):
        write(spark.createDataFrame([("a", value), (None, 1)][:1 + batch % 2], "k string, v int"), batch)
    sums = rental_stream.current_sums(spark, str(tmp_path / "out"), "v").collect()
    assert {tuple(r) for r in sums} == {("a", 8), (None, 1)}


def test_a_lookup_is_stored_once_and_read_in_part(spark, tmp_path):
    rows = spark.range(0, 50_000, 50).select("id", (F.col("id") % 7).alias("kind"))
    built = []

    def build():
        return rows if not built else rows.where("id < 0")

    (tmp_path / "look" / "stopped").mkdir(parents=True)  # what a stopped run has left
    for _ in range(2):
        lookup = rental_stream.Lookup(spark, str(tmp_path / "look"), "id", build)
        built.append(lookup.path)
        asked = spark.createDataFrame([(100, "x"), (20_000, "y"), (51, "z")], "id bigint, v string")
        found = lookup.join(asked, [0, 4])
        assert sorted(map(tuple, found.select("id", "kind", "v").collect())) == [(100, 2, "x"), (20_000, 1, "y")]
        assert lookup.join(asked, [0]).count() == 1
    assert built[0] == built[1]


def test_csv_with_many_columns_and_quoted_breaks(spark, tmp_path):
    path = tmp_path / "rooms.csv"
    path.write_text(",".join([f"c{i}" for i in range(70)] + ["id", "name"]) + "\n"
                    + ",".join(["x"] * 70 + ["7", '"two\nlines"']) + "\n\n" + ",".join(["x"] * 70 + ["8", ""]) + "\n")
    got = read_csv_records(spark, str(path), dorm.ROOM_RECORD_SCHEMA).orderBy("src_pos")
    assert [(r["id"], r["name"], r["src_pos"]) for r in got.collect()] == [(7, "two\nlines", 0), (8, None, 1)]


def test_files_of_one_name_are_refused(spark):
    with pytest.raises(ValueError):
        read_records(spark, ["/a/rooms.json", "/b/rooms.json"], dorm.ROOM_RECORD_SCHEMA)


def test_an_actor_named_twice_counts_once(spark):
    film = spark.createDataFrame([(1, [5, 5, 6])], "film_id bigint, actor_ids array<bigint>")
    assert sorted(r["actor_id"] for r in rentals.film_actors(film).collect()) == [5, 6]


def test_a_value_that_most_rows_hold_spans_partitions(spark):
    value = F.when(F.col("id") % 10 > 0, 5.0).otherwise(F.col("id") * 1.0)
    rows = spark.range(20_000).select("id", value.alias("value"))
    ranked = sorted_values(rows)
    sizes = [r["count"] for r in ranked.where("value = 5").groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1
    assert ranked.agg(F.count_distinct("rank"), F.max("rank")).first()[:] == (20_000, 20_000)
