"""A trie of conversations: how many share each opening, and what storing it once saves.

Every prefix of a conversation has a digest of 128 bits, taken over its turns and
their places.  Conversations are dealt into shards of bounded size.  In a shard a
minimal perfect hash gives each distinct prefix a slot, which is checked against
the stored digest; counts are scattered into flat arrays by slot, and sums move
up through the array of parent slots, deepest prefixes first.  Prefixes that
several shards hold are then added up by digest.

What a prefix adds to the sums is placed in the shard of one conversation only,
the smallest that has it.  All shorter prefixes of it are there too, so the sums
of all shards together count each prefix once.  Very long conversations are cut
into blocks of turns; what lies in later blocks enters at the end of a block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ordering import with_position
from tessera.session import cut_lineage

BLOCK_TURNS = 1 << 12
SHARD_ROWS = 1 << 17
_LIST_PART = 1 << 16
_DIGEST = ["a", "b"]


class SlotTable:
    """Numbers distinct 128-bit digests from 0 without gaps, by a minimal perfect hash of several levels.

    At each level digests that share no place with others get their slots; the rest go on to the next one.
    """

    def __init__(self, digests: np.ndarray):
        self.digests, self._levels, filled = np.empty_like(digests), [], 0
        while len(digests):
            ranks = np.full(2 * len(digests) + 1, -1, np.int64)
            place = self._place(digests, len(self._levels), len(ranks))
            alone = np.bincount(place, minlength=len(ranks))[place] == 1
            slots = filled + np.arange(int(alone.sum()))
            ranks[place[alone]] = slots
            self.digests[slots] = digests[alone]
            self._levels.append(ranks)
            filled, digests = filled + len(slots), digests[~alone]

    @staticmethod
    def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = digests[:, 0] + digests[:, 1] * np.uint64(2 * level + 1)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, or -1 for one that is not in the table."""
        out = np.full(len(digests), -1, np.int64)
        for level, ranks in enumerate(self._levels):
            open_ = np.flatnonzero(out < 0)
            out[open_] = ranks[self._place(digests[open_], level, len(ranks))]
        wrong = out >= 0
        wrong[wrong] = (self.digests[out[wrong]] != digests[wrong]).any(1)
        out[wrong] = -1
        return out


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _digests(table: pa.Table, *names: str) -> np.ndarray:
    return np.stack(_columns(table, *names), axis=1).view(np.uint64)


def _shard_slots(table: pa.Table) -> tuple[SlotTable, np.ndarray, np.ndarray]:
    """Slots of a shard's prefixes, the slot of each row, and a row of each slot."""
    own = _digests(table, "a", "b")
    order = np.lexsort((own[:, 1], own[:, 0]))
    fresh = np.concatenate([[True], (own[order][1:] != own[order][:-1]).any(1)])
    slots = SlotTable(own[order][fresh])
    at = slots.slots(own)
    row = np.empty(len(slots.digests), np.int64)
    row[at] = np.arange(len(at))
    return slots, at, row


def _count_nodes(table: pa.Table) -> pa.Table:
    """One row for each prefix of a shard, with its conversations counted and the smallest of them."""
    slots, at, row = _shard_slots(table)
    first = np.full(len(row), np.iinfo(np.int64).max)
    np.minimum.at(first, at, _columns(table, "conv_id")[0])
    nodes = table.select(["a", "b", "up_a", "up_b", "depth", "words"]).take(pa.array(row))
    return (nodes.append_column("n_convs", pa.array(np.bincount(at, minlength=len(row))))
            .append_column("conv_id", pa.array(first)))


def _add_up(table: pa.Table) -> pa.Table:
    """Sums of ``leaf`` and ``saved`` over the part of each prefix's subtree that a shard holds."""
    slots, at, row = _shard_slots(table)
    depth = _columns(table, "depth")[0][row]
    parent = slots.slots(_digests(table, "up_a", "up_b")[row])
    parent[depth == 0] = -1
    total = np.zeros((len(row), 2), np.int64)
    np.add.at(total, at, np.stack(_columns(table, "leaf", "saved"), axis=1))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(total, parent[level], total[level])
    sums = slots.digests.view(np.int64)
    return pa.table({"a": sums[:, 0], "b": sums[:, 1], "n_leaves": total[:, 0], "saved_tokens": total[:, 1]})


def prefixes(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK_TURNS) -> DataFrame:
    """One row for each prefix of each conversation: its ``depth``, digest (``a``, ``b``), that of the
    prefix before it (``up_a``, ``up_b``), and ``words`` in its last turn.  ``last`` marks whole conversations."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    small = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), "turn", F.xxhash64(role, text).alias("h"),
        F.xxhash64(text, F.lit(1), role).alias("g"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    placed = with_position(small, ["conv_id", F.col("turn").asc_nulls_first(), "h", "g"], "_at", start=1)
    ids = turns if conversations is None else conversations
    known = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint")).distinct()
    spans = placed.groupBy("conv_id").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    numbered = (placed.join(spans, "conv_id").withColumn("depth", F.col("_at") - F.col("_first") + 1)
                .withColumn("last", F.col("_at") == F.col("_last")).withColumn("block", F.floor(F.col("depth") / block))
                .withColumn("a", F.xxhash64("depth", "h")).withColumn("b", F.xxhash64("g", "depth"))
                .select("conv_id", "block", "depth", "last", "words", "a", "b"))
    within = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (numbered.groupBy("conv_id", "block").agg(*[F.bit_xor(c).alias(c) for c in _DIGEST])
               .select("conv_id", "block", *[F.bit_xor(c).over(before).alias("before_" + c) for c in _DIGEST])
               .where("before_a IS NOT NULL"))
    own = {c: F.bit_xor(c).over(within).alias("upto_" + c) for c in _DIGEST}
    joined = numbered.select("*", *own.values()).join(earlier, ["conv_id", "block"], "left")
    whole = {c: F.col("upto_" + c).bitwiseXOR(F.coalesce("before_" + c, F.lit(0))) for c in _DIGEST}
    rows = joined.select("conv_id", "block", "depth", "last", "words", *[w.alias(c) for c, w in whole.items()],
                         *[w.bitwiseXOR(F.col(c)).alias("up_" + c) for c, w in whole.items()])
    zero = F.lit(0).cast("bigint")
    roots = known.join(spans, "conv_id", "left").select(
        "conv_id", zero.alias("block"), zero.alias("depth"), F.col("_first").isNull().alias("last"),
        zero.alias("words"), *[zero.alias(c) for c in ["a", "b", "up_a", "up_b"]])
    return rows.unionByName(roots)


def _joined_ids(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of the ids, ascending and joined by commas, of the conversations that end at each prefix.

    Ids are joined in parts, each of bounded length, and the parts pass through the checksum one after another.
    """
    parts = (with_position(ends, ["a", "b", "conv_id"], "_at", start=0)
             .groupBy("a", "b", F.floor(F.col("_at") / _LIST_PART).alias("part"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def run(batches):
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids")]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield _ends_batch(done)
        if node:
            yield _ends_batch([(*node, state.hexdigest())])

    return (parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids")
            .mapInArrow(run, "a bigint, b bigint, ends_sha256 string"))


def _ends_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["a", "b", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK_TURNS,
                      shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    * ``conv_id``: the smallest conversation that has it; ``depth``: its turns; together they name it;
    * ``parent_conv_id``: the same for the prefix one turn shorter (null at depth 0);
    * ``n_convs``, ``n_children``: conversations with it, and prefixes one turn longer;
    * ``n_leaves``, ``saved_tokens``: over it and all longer ones, how many have no longer one, and the
      words that need not be stored again, which is ``n_convs - 1`` times the words of the last turn;
    * ``ends_sha256``: checksum of the ids of conversations that are no longer than it.

    Turns are ordered by ``turn``, null first, then by content; a null role or text is an empty one, and
    a repeated row is one more turn.  ``conversations`` (``conv_id``) names all conversations where some have no
    turns; these have the empty prefix only.  Rows without a ``conv_id`` belong to none and are left out.
    """
    rows = cut_lineage(prefixes(turns, conversations, block))
    shards = max(1, -(-rows.count() // shard_rows))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards)))
    check = F.xxhash64("up_a", "up_b", "depth", "words")
    counted = (dealt.groupBy("block", "shard").applyInArrow(
        _count_nodes, "a bigint, b bigint, up_a bigint, up_b bigint, depth bigint, words bigint, n_convs bigint, "
                      "conv_id bigint").groupBy("a", "b")
        .agg(*[F.min(c).alias(c) for c in ["up_a", "up_b", "depth", "words", "conv_id"]],
             F.sum("n_convs").alias("n_convs"), (F.min(check) == F.max(check)).alias("_same")))
    clash = F.raise_error(F.lit("two different conversation prefixes share a digest"))
    checked = F.when(F.col("_same"), F.col("n_convs")).otherwise(clash)
    nodes = cut_lineage(counted.withColumn("n_convs", checked).drop("_same"))
    children = (nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = nodes.join(children, _DIGEST, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    weights = nodes.select("conv_id", "depth", F.floor(F.col("depth") / block).alias("block"),
                           (F.col("n_children") == 0).cast("bigint").alias("leaf"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    later = Window.partitionBy("conv_id").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    # A conversation's own prefixes start at some depth, so earlier blocks may hold none of them.
    blocks = rows.groupBy("conv_id", "block").agg(F.max("depth").alias("depth"))
    sums = weights.groupBy("conv_id", "block").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    carried = (blocks.join(sums, ["conv_id", "block"], "left")
               .select("conv_id", "depth", *[F.sum(c).over(later).alias(c) for c in ("leaf", "saved")])
               .where("leaf IS NOT NULL"))
    placed = (weights.drop("block").unionByName(carried).groupBy("conv_id", "depth")
              .agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")))
    totals = (dealt.join(placed, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"])
              .groupBy("block", "shard")
              .applyInArrow(_add_up, "a bigint, b bigint, n_leaves bigint, saved_tokens bigint")
              .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    ends = _joined_ids(rows.where("last").select("a", "b", "conv_id"))
    return (nodes.join(totals, _DIGEST).join(ends, _DIGEST, "left").join(parents, ["up_a", "up_b"])
            .select("conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
                    "n_convs", F.col("n_children").cast("bigint"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
