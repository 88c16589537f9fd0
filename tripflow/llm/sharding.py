"""Splitting documents into shards of nearly equal bytes.

Documents with the same text form one group that is never split. Groups are
ordered by a hash of their text, and every shard is a contiguous range of that
order. The ranges are the minimax ones: the largest shard is as small as any
contiguous split of the ordered groups allows. A binary search finds that
smallest capacity, and each capacity is tried by filling shards greedily.

The search runs on sums of hash ranges, never on single documents: 65,536
ranges first, then finer ones only where a cut can fall. What reaches the
driver is therefore bounded whatever the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, staged

SHARDS = 8
FIRST_BITS = 16
MORE_BITS = 8
SLOT_BUCKETS = 1024


def _greedy_cuts(ends: list[int], capacity: int, shards: int, fluid: list[bool]) -> list[int]:
    """Positions in bytes at which greedy filling closes each shard. A range
    marked in ``fluid`` may be cut anywhere; others only at their ends."""
    cuts, at = [], 0
    for _ in range(shards):
        reach = at + capacity
        if reach >= ends[-1]:
            at = ends[-1]
        else:
            k = bisect_right(ends, reach)
            at = reach if fluid[k] else max(at, ends[k - 1] if k else 0)
        cuts.append(at)
    return cuts


def smallest_capacity(sizes: list[int], shards: int, fluid: list[bool] | None = None) -> int:
    """The least capacity with which greedy filling places every size, in
    order, into ``shards`` shards."""
    if not sizes:
        return 0
    ends, fluid = list(accumulate(sizes)), fluid or [False] * len(sizes)
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _greedy_cuts(ends, middle, shards, fluid)[-1] == ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _range_sums(groups: DataFrame, bits: int) -> list[tuple[int, int, int, int]]:
    """(first key, bits, bytes, groups) of each range of keys that share their
    leading ``bits`` bits."""
    head = F.shiftright("group_key", 64 - bits)
    rows = groups.groupBy(head.alias("head")).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
    return [(r["head"] << (64 - bits), bits, r["bytes"], r["n"]) for r in rows.collect()]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """First group key of the second and every later shard.

    ``groups`` has ``group_key`` (long, unique) and ``bytes``. Ranges of keys
    that a cut may fall into are refined until the cuts lie between groups.
    """
    ranges = sorted(_range_sums(groups, FIRST_BITS))
    while ranges:
        sizes = [r[2] for r in ranges]
        ends = list(accumulate(sizes))
        open_range = [r[3] > 1 for r in ranges]
        best, least = smallest_capacity(sizes, shards), smallest_capacity(sizes, shards, open_range)
        firsts = _greedy_cuts(ends, least, shards, [False] * len(ends))
        lasts = _greedy_cuts(ends, best, shards, open_range)
        refine = {
            k
            for first, last in zip(firsts, lasts)
            for k in range(bisect_right(ends, first), min(bisect_left(ends, last) + 1, len(ends)))
            if open_range[k]
        }
        if not refine:
            cuts = _greedy_cuts(ends, best, shards, [False] * len(ends))[:-1]
            return [ranges[k][0] for k in (bisect_right(ends, c) for c in cuts) if k < len(ranges)]
        finer = []
        for bits in {ranges[k][1] for k in refine}:
            heads = [ranges[k][0] >> (64 - bits) for k in refine if ranges[k][1] == bits]
            inside = groups.where(F.shiftright("group_key", 64 - bits).isin(heads))
            finer += _range_sums(inside, min(64, bits + MORE_BITS))
        ranges = sorted([r for k, r in enumerate(ranges) if k not in refine] + finer)
    return []


def _gapless_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0 without one task per shard: rows
    are numbered within hash buckets, on top of the rows of earlier buckets."""
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_BUCKETS)))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "bucket").count().select(
        "shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.join(F.broadcast(starts), ["shard", "bucket"])  # shards x buckets rows at most
        .withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
        .drop("bucket", "start")
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus one. Null texts have size 1 and no
    checksum and form one group. Repeated rows each get a slot of their own;
    null ids are placed like others. An empty table gives an empty result. Other
    columns of ``docs`` are not read.
    """
    rows = staged(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.xxhash64("text").alias("group_key"),
        ),
        "sized",
    )
    starts = shard_starts(rows.groupBy("group_key").agg(F.sum("size").alias("bytes")), shards)
    shard: Column = F.lit(0)
    for start in starts:
        shard = shard + (F.col("group_key") >= F.lit(start)).cast("int")
    return _gapless_slots(rows.withColumn("shard", shard).drop("group_key")).select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )


def with_law(assigned: DataFrame) -> DataFrame:
    """The shard table with the law it keeps: equal bytes, so that a further
    shard would move rows everywhere and no grown layout is given."""
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return with_law(assign_shards(read_table(spark, source_dir, "documents")))
