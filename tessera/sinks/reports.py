"""Report bundles: named, ordered sections of rows, exported as one document.

A bundle is an ordered mapping of section name to (DataFrame, order
columns).  As a table it is ``(section, pos, item)`` with ``item`` the row
as a JSON object.  As a document, each row is rendered on the executors
(``to_json`` / ``to_xml``), the framing lines are added, and the lines are
sorted and written by many tasks.  The part files, one after another in order of
name (``cat part-*``), are the document.  A small one has a single part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _positioned(df: DataFrame, order: list) -> DataFrame:
    return with_position(df, order, "pos", start=0)


def bundle_table(sections: dict[str, tuple[DataFrame, list]]) -> DataFrame:
    """``section, pos, item`` for every row of every section."""
    out = None
    for name, (df, order) in sections.items():
        part = _positioned(df, order).select(
            F.lit(name).alias("section"), F.col("pos").cast("int"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("item"))
        out = part if out is None else out.unionByName(part)
    return out


def _lines(sections, render) -> DataFrame:
    """Sortable ``(s, k, pos, line)`` rows: section s, k=0 framing, k=1 items."""
    out = None
    for i, (name, (df, order)) in enumerate(sections.items()):
        part = _positioned(df, order).select(
            F.lit(i).alias("s"), F.lit(1).alias("k"), F.col("pos"),
            render(i, name, df).alias("line"))
        out = part if out is None else out.unionByName(part)
    return out


def _write_lines(lines: DataFrame, framing: list[tuple[int, str]], path: str) -> None:
    spark = lines.sparkSession
    frames = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("s"), F.lit(0).alias("k"), F.lit(0).cast("bigint").alias("pos"),
                 F.lit(text).alias("line")) for s, text in framing])))
    lines.unionByName(frames).orderBy("s", "k", "pos").select("line").write.text(path)


def write_json_document(sections: dict[str, tuple[DataFrame, list]], path: str) -> None:
    """Write ``{section: [row, ...], ...}`` as one JSON document in folder ``path``.

    Sections keep their order and empty sections appear as ``[]``; nulls are
    written; non-ASCII text is not escaped.
    """
    names = list(sections)

    def render(i, name, df) -> Column:
        item = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
        return F.concat(F.when(F.col("pos") > 0, F.lit(",")).otherwise(F.lit("")), item)

    framing = [(i, ("{" if i == 0 else "],") + f'"{n}":[') for i, n in enumerate(names)]
    framing.append((len(names), "]}"))
    _write_lines(_lines(sections, render), framing, path)


def write_xml_document(sections: dict[str, tuple[DataFrame, list]], path: str,
                       root: str = "reports", row_tag: str = "item") -> None:
    """Write ``<reports><section><item><column>…`` as one XML document in folder ``path``.

    Markup characters are escaped, non-ASCII text is kept, and an empty
    section is an empty element.
    """
    names = list(sections)

    def render(i, name, df) -> Column:
        return F.to_xml(F.struct(*[F.col(c) for c in df.columns]), {"rowTag": row_tag})

    framing = [(0, f'<?xml version="1.0" encoding="UTF-8"?>\n<{root}>\n<{names[0]}>')]
    framing += [(i, f"</{names[i - 1]}>\n<{n}>") for i, n in enumerate(names) if i > 0]
    framing.append((len(names), f"</{names[-1]}>\n</{root}>"))
    _write_lines(_lines(sections, render), framing, path)
