"""Narrowing rows down to wanted keys without shuffling them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups into which keys are dealt: some 100 MB are broadcast if all are wanted.
GROUPS = 1 << 22


def split_by_key(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be in ``wanted``, and all others.

    The first part has every row with a wanted key and a few more, as only groups of key
    hashes are broadcast. Their number is bounded, however many keys are wanted.
    """
    group = F.pmod(F.xxhash64(key), F.lit(GROUPS))
    named = F.broadcast(wanted.select(group.alias("_group")).distinct())
    grouped = rows.withColumn("_group", group)
    return tuple(grouped.join(named, "_group", how).select(*rows.columns) for how in ("left_semi", "left_anti"))


def without_keys(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` isn't among the ``known`` ones, of which few are expected in ``rows``.

    Only hashes are shuffled to find out for which rows the keys must be compared.
    """
    rows, named = (t.withColumn("_id", F.xxhash64(key)) for t in (rows, known.select(key)))
    met = rows.select("_id").join(named.select("_id"), "_id", "left_semi")
    similar, others = split_by_key(rows, met, "_id")
    same, _ = split_by_key(named, met, "_id")
    return others.unionByName(similar.join(same.select(key), key, "left_anti").select(*rows.columns)).drop("_id")
