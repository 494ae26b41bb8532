"""Secret scan with corpus-wide ownership of each candidate.

Patterns find assignments, access keys and long hexadecimal strings, which are
always reported, and long random-looking strings.  How many owners and
documents hold a value tells copied examples from credentials of one owner:
a value under several owners, or in very many documents of one, is a copy.
Random-looking strings are reported only when they are live and belong to one
owner.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import slices
from tessera.operators.joins import spread_join
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}(?![A-Za-z0-9+/_-])")
_SPAN = "struct<start:int,stop:int,kind:int,value:bigint>"


def _value(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, stop, kind, value hash)`` of all candidates by start, then kind; places count characters."""
    found = [(m.start(), m.end(), 0, _value(m[2])) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1, _value(m[0])) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2, _value(m[0])) for m in _HEX.finditer(text)]
    taken = [f[:2] for f in found]
    for m in _RANDOM.finditer(text):
        letters = set(m[0])
        if (len(letters) >= 12 and letters & set("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
                and letters & set("abcdefghijklmnopqrstuvwxyz")
                and not any(a < m.end() and m.start() < b for a, b in taken)):
            found.append((m.start(), m.end(), 3, _value(m[0])))
    return sorted(found, key=lambda f: (f[0], f[2]))


def find_candidates(docs: DataFrame, owner: str) -> DataFrame:
    """``row``, ``doc_id``, ``owner`` and ``spans`` of every text; a null text has none."""
    def run(batches):
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches):
            spans = [[dict(zip(("start", "stop", "kind", "value"), c)) for c in candidates(t or "")]
                     for t in part.column("text").to_pylist()]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.int32()),
                                       ("value", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(spans)), pa.int64()), part.column("doc_id"), part.column("owner"),
                 pa.array(spans, kind)], ["row", "doc_id", "owner", "spans"])
            row += len(spans)

    return docs.select(F.col("doc_id").cast("bigint"), F.col(owner).cast("string").alias("owner"), "text").mapInArrow(
        run, f"row bigint, doc_id bigint, owner string, spans array<{_SPAN}>")


def ownership(found: DataFrame) -> DataFrame:
    """``value``, ``n_owners`` and ``n_docs`` (distinct documents) of every candidate value.

    Rows without an owner count as one owner, and each row without an id as a document of its own.
    """
    each = found.select(F.coalesce("owner", F.lit("")).alias("owner"), F.explode("spans.value").alias("value"),
                        "doc_id", F.when(F.col("doc_id").isNull(), F.col("row")).alias("row")).distinct()
    return (each.groupBy("value", "owner").agg(F.count("*").alias("n"))
            .groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_docs")))


def scan(docs: DataFrame, owner: str = "source", copied: int = 3, repeated: int = 100) -> DataFrame:
    """``doc_id`` and ``spans`` of every text, each span with ``live``.

    A value is live if fewer than ``copied`` owners and fewer than ``repeated`` documents hold it.

    Random-looking strings that are not live, or occur under several owners,
    are left out.  Null texts have an empty list; repeated rows keep their own.
    """
    found = cut_lineage(find_candidates(docs, owner))
    live = (F.col("n_owners") < copied) & (F.col("n_docs") < repeated)
    spans = found.where(F.size("spans") > 0).select("row", F.explode("spans").alias("span"))
    judged = (spread_join(spans.withColumn("value", F.col("span.value")), ownership(found), "value")
              .where((F.col("span.kind") < KINDS.index("random")) | (live & (F.col("n_owners") == 1)))
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  F.col("span.start").alias("start"), F.col("span.kind").alias("kind"), F.col("span.stop").alias("stop"),
                  live.alias("live")))).alias("judged")))
    none = F.array().cast("array<struct<start:int,kind:int,stop:int,live:boolean>>")
    return (found.select("row", "doc_id").join(judged, "row", "left")
            .select("doc_id", F.coalesce("judged", none).alias("spans")))


def merged(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans by start, with those that overlap joined into one."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], stop)
        else:
            out.append((start, stop))
    return out


def redact(docs: DataFrame, owner: str = "source", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live span of its texts replaced by ``mark``; all other text and columns stay.

    Live spans that overlap are replaced as one.
    Rows are matched by ``doc_id``; of rows that share an id, each loses the spans of its own text only.
    """
    spans = scan(docs, owner)
    live = (spans.where(F.exists("spans", lambda s: s["live"])).groupBy("doc_id")
            .agg(F.flatten(F.collect_set("spans")).alias("_spans")))
    names = docs.columns

    def run(batches):
        for batch in batches:
            texts = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
                own = {c[:3] for c in candidates(text)} if text and found else set()
                live = {(s["start"], s["stop"]) for s in found or () if s["live"] and (s["start"], s["stop"], s["kind"]) in own}
                for start, stop in reversed(merged(live)):
                    text = text[:start] + mark + text[stop:]
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names)

    return docs.join(live, "doc_id", "left").select(*names, "_spans").mapInArrow(run, docs.schema)


def scan_documents(spark, folder: str) -> DataFrame:
    """Secrets in every text of the table ``documents``."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["stop"])), ",")

    def n(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    return scan(read_table(spark, folder, "documents")).select(
        "doc_id", n("assign").alias("n_assign"), n("access").alias("n_access"), n("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))
