"""Exported documents whose parts are written by several tasks."""

from __future__ import annotations

import json
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from tessera.sinks.reports import bundle_table, write_json_document, write_xml_document


@pytest.fixture
def many_parts(spark):
    """No joining of small partitions, so that a small document has several parts."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def sections(spark):
    rooms = spark.range(3_000).select("id", F.concat(F.lit("Zimmer <ä> & \"n\" "), "id").alias("name"),
                                      F.when(F.col("id") % 2 == 0, F.col("id") * 2).alias("beds"))
    return {"first": (rooms.where("id < 0"), ["id"]), "all": (rooms, [F.col("id").desc()]),
            "few": (rooms.where("id < 2"), ["id"]), "last": (rooms.where("id < 0"), ["id"])}


def document(folder):
    parts = sorted(folder.glob("part-*"))
    return len(parts), "".join(p.read_text(encoding="utf-8") for p in parts)


def test_json_parts_form_one_document(spark, tmp_path, many_parts):
    write_json_document(sections(spark), str(tmp_path / "doc"))
    parts, text = document(tmp_path / "doc")
    parsed = json.loads(text)
    assert parts > 3 and list(parsed) == ["first", "all", "few", "last"]
    assert parsed["first"] == parsed["last"] == []
    assert [r["id"] for r in parsed["all"]] == list(range(2_999, -1, -1))
    assert parsed["few"] == [{"id": 0, "name": 'Zimmer <ä> & "n" 0', "beds": 0},
                             {"id": 1, "name": 'Zimmer <ä> & "n" 1', "beds": None}]
    rows = {(r["section"], r["pos"]): json.loads(r["item"]) for r in bundle_table(sections(spark)).collect()}
    assert rows == {(s, i): row for s, listed in parsed.items() for i, row in enumerate(listed)}


def test_xml_parts_form_one_document(spark, tmp_path, many_parts):
    write_xml_document(sections(spark), str(tmp_path / "doc"))
    parts, text = document(tmp_path / "doc")
    root = ET.fromstring(text.encode())
    assert parts > 3 and [len(s) for s in root] == [0, 3_000, 2, 0]
    assert [item.find("id").text for item in root[1]] == [str(i) for i in range(2_999, -1, -1)]
    assert root[2][0].find("name").text == 'Zimmer <ä> & "n" 0'
