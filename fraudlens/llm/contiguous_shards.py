"""Sharding into contiguous key ranges of the smallest possible largest shard."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored

#: Key ranges a range is divided into when the search looks closer.
PARTS_LOG2 = 12


class Span(NamedTuple):
    """Groups with keys from low to high; one group if they are equal."""

    low: int
    high: int
    size: int


def _divided(groups: DataFrame, spans: list[Span]) -> list[Span]:
    """The given key ranges, each divided into up to 4096."""
    key, part = F.col("key"), F.lit(None).cast("string")
    for n, s in reversed(list(enumerate(spans))):
        shift = max(0, (s.high - s.low).bit_length() - PARTS_LOG2)
        # halving first keeps the difference of two 64-bit keys in range
        step = F.shiftright(F.shiftright(key, 1) - (s.low >> 1), shift - 1) if shift else key
        part = F.when(key.between(s.low, s.high), F.concat_ws(":", F.lit(n), step)).otherwise(part)
    within = reduce(lambda a, b: a | b, (key.between(s.low, s.high) for s in spans))
    found = groups.where(within).groupBy(part.alias("part")).agg(F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size"))
    return sorted(Span(r.low, r.high, int(r.size)) for r in found.collect())


def _filled(spans: list[Span], ends: list[int], shards: int, capacity: int) -> tuple[int, set[int]]:
    """Fill shards in turn: the size placed, and the divisible ranges that a cut goes through."""
    at, cut = 0, set()
    for _ in range(shards):
        to = at + capacity
        if to >= ends[-1]:
            return ends[-1], cut
        k = bisect_right(ends, to)
        before = ends[k - 1] if k else 0
        if before < to and spans[k].low < spans[k].high:
            cut.add(k)
            at = to
        else:
            at = before
    return at, cut


def shard_boundaries(groups: DataFrame, shards: int) -> list[int]:
    """Keys that begin the shards after the first, from (key, size) rows.

    Rows of one key stay together, and keys stay in order. A binary search finds the
    smallest capacity with which filling the shards in turn places everything. It
    runs on sums over key ranges, as if these could be cut anywhere, and only ranges
    that a cut goes through are divided further; once no cut goes through one, the
    capacity is exact. The driver holds a few times 4096 sums, whatever the table's size.
    Under that capacity the shards are then cut as evenly as the ranges known allow.
    """
    whole = groups.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if whole[0] is None:
        return []
    spans = [Span(whole[0], whole[1], int(whole[2]))]
    while True:
        ends = list(accumulate(s.size for s in spans))
        low, high = -(-ends[-1] // shards), ends[-1]
        while low < high:
            middle = (low + high) // 2
            if _filled(spans, ends, shards, middle)[0] == ends[-1]:
                high = middle
            else:
                low = middle + 1
        cut = _filled(spans, ends, shards, low)[1]
        if not cut:
            break
        closer = _divided(groups, [spans[k] for k in sorted(cut)])
        spans = sorted([s for k, s in enumerate(spans) if k not in cut] + closer)
    return _even_cuts(spans, ends, shards, low)


def _even_cuts(spans: list[Span], ends: list[int], shards: int, capacity: int) -> list[int]:
    def fits(start: int, left: int) -> bool:
        at = start
        for _ in range(left):
            k = bisect_right(ends, at + capacity)
            at = ends[k - 1] if k else 0
        return at >= ends[-1]

    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        fair = at + (ends[-1] - at) / (left + 1)
        last = bisect_right(ends, at + capacity) - 1
        k = min(last, bisect_left(ends, fair))
        if k and ends[k - 1] > at and fair - ends[k - 1] < ends[k] - fair:
            k -= 1
        while k < last and not fits(ends[k], left):
            k += 1
        if k + 1 >= len(spans):
            break
        cuts.append(spans[k + 1].low)
        at = ends[k]
    return cuts


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", slot_groups: int = 512) -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row of ``docs``, whatever its other columns.

    A row weighs the UTF-8 bytes of its text plus 1; a null text has none and the
    checksum of an empty text. Equal texts share a shard. Shards are ranges of the
    texts' hashes, sized as evenly as the groups allow; with fewer groups than shards,
    or a group larger than a fair share, later ones may be small or empty. Slots number
    the rows of a shard from 0 without gaps: ``slot_groups`` hash groups per shard are
    numbered side by side and shifted by the counts before them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(F.col(text_col)).alias("key"),
        ),
        "sizes",
    )
    shard = reduce(lambda n, low: n + (F.col("key") >= low).cast("int"), shard_boundaries(rows, shards), F.lit(0))
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("id", "key"), F.lit(slot_groups)).cast("int"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = F.broadcast(counts.select("shard", "part", F.coalesce(before, F.lit(0)).alias("start")))  # shards * slot_groups rows at most
    numbered = placed.withColumn("n", F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "key")))
    return numbered.join(starts, ["shard", "part"]).select(
        "id", "size", "text_crc32", "shard", (F.col("start") + F.col("n") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` as one folder per shard, ``shard=0`` and on; ids must be unique."""
    at = assign_shards(docs, shards, id_col, text_col).select(F.col("id").alias("_id"), "shard")
    docs.join(at, docs[id_col].eqNullSafe(at["_id"])).drop("_id").write.partitionBy("shard").parquet(path)
