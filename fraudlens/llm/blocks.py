"""Comparison of everything that shares a bucket, in groups of bounded size.

A bucket can hold any number of rows. Its rows are dealt into blocks of about
``block_rows``, and every pair of blocks becomes a group of its own, so that no
task ever gathers a bucket and no pair of rows is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket_blocks(buckets: DataFrame, block_rows: int) -> DataFrame:
    """(bucket, id, block, blocks) for the rows of buckets that hold two ids or more.

    ``buckets`` has the columns bucket and id, without repeats.
    """
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    return buckets.join(sizes.select("bucket", blocks.alias("blocks")), "bucket").select(
        "bucket", "id", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "blocks"
    )


def block_pairs(members: DataFrame, crossed: bool = True) -> DataFrame:
    """Give every row of ``bucket_blocks`` the groups it takes part in.

    Adds ``pair``, the id of a group. A block meets itself in one group and, if
    ``crossed``, every other block of its bucket in another.
    """
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)) if crossed else F.col("block")
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return members.withColumn("other", other).withColumn("pair", F.xxhash64("bucket", low, high)).drop("other", "blocks")


def gathered(rows: DataFrame) -> DataFrame:
    """Bring the rows of each pair of blocks together, one after another."""
    return rows.repartition("pair").sortWithinPartitions("pair")


def runs(batches: Iterable[pd.DataFrame], key: str = "pair") -> Iterator[dict[str, np.ndarray]]:
    """The columns of each run of equal keys, over the borders of batches."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        if not len(batch):
            continue
        now = {c: batch[c].to_numpy() for c in batch}
        rest = {c: np.concatenate([rest[c], v]) for c, v in now.items()} if rest else now
        keys = rest[key]
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for at, to in zip(starts, starts[1:]):
            yield {c: v[at:to] for c, v in rest.items()}
        rest = {c: v[starts[-1] :] for c, v in rest.items()}
    if rest:
        yield rest


def sides(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, bool]:
    """Positions of the two blocks of a group; the same twice if it holds one block."""
    first = block == block[0]
    if first.all():
        return np.arange(len(block)), np.arange(len(block)), True
    return np.flatnonzero(first), np.flatnonzero(~first), False
