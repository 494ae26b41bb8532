"""Documents whose word shingles overlap, by partitioned signatures with exact verification.

The universe of shingles is cut into segments.  Two sets that differ in at
most k shingles agree on all but k segments, so they share the signature of a
whole segment; or, with half as many segments, of a segment less one shingle.
Each size band takes the variant and number of segments that cost the fewest
signatures.  Candidates are checked on their shingles, then linked documents
get the smallest id that they can reach.

Equal sets are handled as one from the start.  A signature shared by many sets
pairs each with the smallest of them.  Where that leaves sets apart, each is
paired with one of the component that has the smallest root there.  What is
still apart is compared by its rarest shingles, one of which any two similar sets
share.  So no group is expanded into all its pairs, and no link is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import WordTable, in_bitmap, membership_bitmap, mix, slices, word_hashes
from tessera.operators.joins import spread_join
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

_STEP = np.uint64(0x9E3779B97F4A7C15)
_GROWTH = 1.3  # largest over smallest size in a band
PARITY = ["p0", "p1", "p2", "p3"]


def shingle_sets(texts: list[str | None], table: WordTable, width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of each text.

    Words stand between ASCII blanks, with A to Z in lower case.  A text with
    fewer words is one shingle; one without words has none.
    """
    ids, bounds, rows = table.lookup([(t or "").encode().lower().split() for t in texts])
    words, out = rows[ids], []
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = words[a:b]
        n = max(min(len(own), 1), len(own) - width + 1)
        h = np.full(n, min(len(own), width), np.uint64)
        for k in range(min(len(own), width)):
            h = h * _STEP + own[k:n + k]
        out.append(np.unique(mix(h)))
    return out


@dataclass(frozen=True)
class Band:
    """Sizes up to ``most`` and the partition for sets that differ in up to ``apart`` shingles."""
    least: int
    most: int
    apart: int
    segments: int
    deletions: bool


@lru_cache(maxsize=None)
def plan_band(least: int, percent: int) -> Band:
    """The cheapest partition for the sizes from ``least`` on.

    ``segments`` exceeds what the pigeonhole needs by spare ones, as a segment
    that is nearly empty in a set tells nothing; the cost counts the
    signatures, and those of a second partition for sets with too many such segments.
    """
    most = max(least, int(least * _GROWTH))
    apart = 2 * most * (100 - percent) // (100 + percent)
    smallest, best = max(1.0, least * percent / 100), None  # a smaller set may pair with one of this band
    for deletions in (False, True):
        need = apart // 2 + 1 if deletions else apart + 1
        for segments in range(need, need + apart + 4, 1 + apart // 256):
            mean = smallest / segments
            weak = segments * exp(-mean) * (1 + mean if deletions else 1)
            spare = segments - need
            # Chance of more weak segments than spare ones, by its Chernoff bound.
            ratio = weak / (spare + 1)
            again = min(0.99, exp((spare + 1) * (1 + log(ratio) - ratio))) if 0 < ratio < 1 else 0.99 * (ratio > 0)
            cost = (segments + deletions * most) / (1 - again)
            if best is None or cost < best[0]:
                best = cost, Band(least, most, apart, segments, deletions)
    return best[1]


def bands_for(size: int, percent: int, known: dict) -> list[Band]:
    """The bands in which a set of ``size`` shingles can have a similar set that is as large or larger."""
    if size not in known:
        least, found = 1, []
        while 100 * size >= percent * least:
            band = plan_band(least, percent)
            if size <= band.most and band.apart:
                found.append(band)
            least = band.most + 1
        known[size] = found
    return known[size]


@lru_cache(maxsize=256)
def _partition(band: Band, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds between the segments, and a number that names each segment."""
    edges = [k * 2 ** 64 // band.segments for k in range(1, band.segments)]
    names = np.arange(band.segments, dtype=np.uint64) + np.uint64(band.least * 1_000_003 + turn * 7_919)
    return np.array(edges, np.uint64), mix(names)


def signatures(shingles: np.ndarray, band: Band) -> np.ndarray:
    """Signatures of a set in ``band``.

    Only segments with enough shingles count.  If fewer of them are left than
    the pigeonhole needs, another partition follows: two similar sets whose
    common segments are all too small are both in this position, so both go on.
    A segment of one shingle counts as too small for deletions, but is signed
    whole, as the other set may hold that shingle and one more.
    """
    need = band.apart // 2 + 1 if band.deletions else band.apart + 1
    out = []
    for turn in count():
        own = shingles if not turn else np.sort(mix(shingles ^ np.uint64(turn * 0x9E3779B97F4A7C15 % 2 ** 64)))
        edges, name = _partition(band, turn)
        ends = np.concatenate([[0], np.searchsorted(own, edges), [len(own)]])
        value = mix(own ^ _STEP)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
        size = np.diff(ends)
        whole = total[ends[1:]] - total[ends[:-1]]
        good = size > (1 if band.deletions else 0)
        out.append(mix(whole[size > 0] ^ name[size > 0]))
        if band.deletions:
            segment = np.repeat(np.arange(band.segments), size)
            kept = good[segment]
            out.append(mix((whole[segment] - value)[kept] ^ name[segment][kept]))
        if good.sum() >= need:
            return np.unique(np.concatenate(out))


def _per_text(docs: DataFrame, width: int, schema: str, rows_of, only: DataFrame | None = None) -> DataFrame:
    """Rows that ``rows_of(doc_ids, sets)`` makes from the shingle sets of a slice of texts.

    With ``only``, texts are passed over unless their ``doc_id`` may be in it or is null.
    """
    names = [c.split()[0] for c in schema.split(", ")]
    shared = None if only is None else docs.sparkSession.sparkContext.broadcast(membership_bitmap(only, "doc_id"))

    def wanted(batches):
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), 0).to_numpy(zero_copy_only=False)
            known = pa.array(in_bitmap(shared.value, ids.view(np.uint64)))
            yield batch.filter(pc.or_(known, batch.column("doc_id").is_null()))

    def run(batches):
        table = WordTable(word_hashes)
        for part in slices(wanted(batches) if shared else batches):
            sets = shingle_sets(part.column("text").to_pylist(), table, width)
            yield pa.RecordBatch.from_arrays(rows_of(part.column("doc_id"), sets), names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set; equal sets have equal names."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles)) + np.uint64(len(shingles))])).view(np.int64)[0])


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it reaches over ``links`` (``a``, ``b``).

    In each round a node takes the smallest root among itself and its
    neighbours, then the root of that root, until nothing changes.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    roots = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        next_root = (roots.join(near, F.col("node") == F.col("a"))
                     .select("node", "root", F.least("root", "near").alias("low")))
        up = roots.select(F.col("node").alias("low"), F.col("root").alias("top"))
        new = cut_lineage(next_root.join(up, "low", "left").select(
            "node", F.col("root").alias("old"), F.least("low", F.coalesce("top", "low")).alias("root")))
        roots = new.select("node", "root")
        if new.where("old <> root").isEmpty():
            return roots


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (``node``, ``root``; every node has a row) after more ``links`` (``a``, ``b``).

    Links between the same two components count as one, so a large group adds no more links than it has components.
    """
    ends = [roots.select(F.col("node").alias(e), F.col("root").alias(f"root_{e}")) for e in "ab"]
    between = cut_lineage(links.join(ends[0], "a").join(ends[1], "b").where("root_a <> root_b")
                          .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
    if between.isEmpty():
        return roots
    higher = components(between).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return cut_lineage(roots.join(higher, "root", "left").select("node", F.coalesce("top", "root").alias("root")))


def _buckets(signed: DataFrame) -> DataFrame:
    """``sig``, ``first`` (the smallest set with it) and ``node`` of every other set, by one sorted pass."""
    def run(batches):
        last, first = None, None
        for batch in batches:
            sig, node = batch.column("sig").to_numpy(), batch.column("node").to_numpy()
            new = np.concatenate([[last is None or sig[0] != last], sig[1:] != sig[:-1]]) if len(sig) else np.zeros(0, bool)
            if not len(sig):
                continue
            at = np.maximum.accumulate(np.where(new, np.arange(len(sig)), -1))
            head = np.where(at < 0, first if first is not None else 0, node[np.maximum(at, 0)])
            last, first = sig[-1], head[-1]
            keep = head != node
            yield pa.RecordBatch.from_arrays([pa.array(sig[keep]), pa.array(head[keep]), pa.array(node[keep])],
                                             ["sig", "first", "node"])

    return (signed.repartition("sig").sortWithinPartitions("sig", "node")
            .mapInArrow(run, "sig bigint, first bigint, node bigint"))


def _sets(docs: DataFrame, groups: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node``, ``shingles`` and ``parity`` of the sets in ``nodes`` (``node``).

    Only their texts are read again and sent.  ``parity`` tells for each of 256 parts of the universe whether the set
    has an odd number of shingles there: sets differ in at least as many shingles as their parities do in bits.
    """
    wanted = cut_lineage(groups.join(nodes, "node").select("doc_id", "node"))

    def rows_of(_, sets):
        some = [s for s in sets if len(s)]
        parity = [np.packbits(np.bincount((s & np.uint64(255)).astype(np.int64), minlength=256) & 1).view(np.int64)
                  for s in some]
        return [pa.array([_set_id(s) for s in some], pa.int64()),
                pa.array([s.view(np.int64) for s in some], pa.list_(pa.int64())), pa.array(parity, pa.list_(pa.int64()))]

    return (_per_text(docs, width, "node bigint, shingles array<bigint>, parity array<bigint>", rows_of, wanted)
            .join(wanted.select("node"), "node").groupBy("node")
            .agg(F.first("shingles").alias("shingles"), F.first("parity").alias("parity")))


def _bits_apart() -> str:
    """SQL for the number of bits in which two parities differ."""
    return " + ".join(f"bit_count({p} ^ {p}_b)" for p in PARITY)


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) that the sizes and parities of their ``sets`` don't rule out."""
    brief = sets.select("node", F.size("shingles").alias("size"), *[F.col("parity")[k].alias(p) for k, p in enumerate(PARITY)])
    other = brief.select(F.col("node").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("size", *PARITY)])
    return (pairs.join(brief.withColumnRenamed("node", "a"), "a").join(other, "b")
            .where(f"100 * least(size, size_b) >= {percent} * greatest(size, size_b)"
                   f" AND (100 + {percent}) * ({_bits_apart()}) <= (100 - {percent}) * (size + size_b)")
            .select("a", "b"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose ``sets`` are similar."""
    def arrays(column):
        ends, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
        return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]

    def check(batches):
        for batch in batches:
            keep = []
            for x, y in zip(arrays(batch.column("x")), arrays(batch.column("y"))):
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                same = int((y[at] == x).sum())
                keep.append(100 * same >= percent * (len(x) + len(y) - same))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a bigint, b bigint"))


def _rare_shingles(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The shingles by which each of ``nodes`` (``node``, ``root``) can meet a similar set.

    All sets list their shingles from rare to common.  The first one that two similar sets share stands among the
    first 15 of 100 in both lists (for 85 percent).  ``rest`` counts the set's shingles from that one on.
    """
    each = sets.select("node", F.explode("shingles").alias("shingle"))
    common = cut_lineage(each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"))
    # Shingles of one set only stand first in its list and pair it with none, so their number is enough.
    listed = (each.join(common, "shingle").groupBy("node")
              .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
              .join(sets.select("node", F.size("shingles").alias("size"), *[F.col("parity")[k].alias(f"p{k}") for k in range(4)]),
                    "node").join(nodes, "node"))
    first = F.col("size") - F.expr(f"CAST(CEIL({percent} * size / 100) AS int)") + 1
    own = F.col("size") - F.size("shared")
    return (listed.where(own < first)
            .select("node", "root", "size", *PARITY, F.size("shared").alias("n"),
                    F.posexplode(F.slice("shared", F.lit(1), first - own)))
            .select("node", "root", "size", *PARITY, F.col("col.shingle").alias("shingle"), (F.col("n") - F.col("pos")).alias("rest")))


def _rare_links(nodes: DataFrame, docs: DataFrame, groups: DataFrame, width: int, percent: int,
                sets: DataFrame | None = None) -> DataFrame:
    """The similar pairs (``a``, ``b``) of ``nodes`` (``node``, ``root``) with different roots.

    Two sets meet at a rare shingle if it is among the first 8 of 100 in the smaller one (for 85 percent), if what
    follows it in both lists suffices for the overlap, and if their parities don't differ in too many bits.  The join
    itself tests this, so texts from one template that are not similar make next to no pairs.
    Texts are read again only if their stored ``sets`` are not given.
    """
    if sets is None:
        sets = cut_lineage(_sets(docs, groups, nodes.select("node"), width))
    else:
        sets = sets.join(nodes.select("node"), "node", "left_semi")
    rare = cut_lineage(_rare_shingles(nodes, sets, percent))
    smaller = (rare.where(f"(100 + {percent}) * rest >= 2 * {percent} * size")
               .select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "root", "size", "rest", *PARITY)]))
    near = F.expr(f"root <> root_b AND size_b <= size AND 100 * size_b >= {percent} * size"
                  f" AND (100 + {percent}) * least(rest, rest_b) >= {percent} * (size + size_b)"
                  f" AND (100 + {percent}) * ({_bits_apart()}) <= (100 - {percent}) * (size + size_b)")
    pairs = (rare.join(smaller, "shingle").where(near)
             .select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct())
    return _similar(pairs, sets, percent)


def _apart(shared: DataFrame, roots: DataFrame) -> DataFrame:
    """``node``, ``root`` and ``low`` of the sets in each bucket of ``shared`` that holds several roots.

    ``low`` is the bucket's set with the smallest root, which in a large group is most often that of its largest component.
    """
    member = shared.select("sig", "node").join(roots, "node")
    mixed = (member.groupBy("sig").agg(F.min(F.struct("root", "node")).alias("low"), F.max("root").alias("high"))
             .where("low.root < high").select("sig", "low"))
    return member.join(mixed, "sig").select("node", "root", "low")


def similar_documents(docs: DataFrame, percent: int = 85, width: int = 4) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their common shingles are at least
    ``percent`` of all their shingles; ``component_id`` is the smallest id
    reachable over links.  A text without words, or a null one, is linked with
    nothing.  Repeated rows and ids each keep their own row; a null id never
    names a component of others.  Other columns are ignored.
    """
    def sizes(doc_ids, sets):
        return [doc_ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())]

    rows = cut_lineage(_per_text(docs, width, "doc_id bigint, n_shingles bigint, node bigint", sizes))
    groups = cut_lineage(rows.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id")))

    known: dict = {}

    def signed(_, sets):
        seen = {_set_id(s): s for s in sets if len(s)}
        own = [(node, signatures(s, band)) for node, s in seen.items() for band in bands_for(len(s), percent, known)]
        return [pa.array(np.concatenate([np.zeros(0, np.uint64), *(s for _, s in own)]).view(np.int64)),
                pa.array(np.repeat(np.array([n for n, _ in own], np.int64), [len(s) for _, s in own]))]

    shared = cut_lineage(_buckets(_per_text(docs, width, "sig bigint, node bigint", signed)))
    pairs = cut_lineage(shared.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = cut_lineage(_sets(docs, groups, ends, width))
    links = cut_lineage(_similar(cut_lineage(_likely(pairs, sets, percent)), sets, percent))
    roots = _merged(cut_lineage(sets.select("node", F.col("node").alias("root"))), links)
    # Each set was checked against the first one with its signature, so only the others can still be apart.
    apart = _apart(shared, roots)
    pairs = (apart.where("root <> low.root")
             .select(F.least("node", "low.node").alias("a"), F.greatest("node", "low.node").alias("b")).distinct())
    roots = _merged(roots, _similar(cut_lineage(_likely(pairs, sets, percent)), sets, percent))
    open_nodes = cut_lineage(_apart(shared, roots).select("node", "root").distinct())
    if not open_nodes.isEmpty():
        roots = _merged(roots, _rare_links(open_nodes, docs, groups, width, percent, sets))
    named = groups.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(smallest, "root").select("node", "component_id")
    keyed = rows.withColumn("_key", F.coalesce("node", F.xxhash64("doc_id")))
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (spread_join(keyed, classes.withColumnRenamed("node", "_key"), "_key", "left")
            .select("doc_id", "n_shingles", own.alias("component_id")))


def group_similar_documents(spark, folder: str) -> DataFrame:
    """Components of texts of the table ``documents`` that share 85 % of their 4-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"))
