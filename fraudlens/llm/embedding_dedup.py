"""Near-duplicate embeddings: p-stable hashing finds neighbours, cosines confirm them.

Normalised vectors are projected on random Gaussian directions. The projections,
cut into steps of equal width, form a bucket in each of several tables: vectors
a short Euclidean distance apart share one in some table almost surely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.blocks import block_pairs, bucket_blocks, gathered, runs, sides
from fraudlens.llm.graph import components
from fraudlens.llm.storage import stored
from fraudlens.llm.words import mix


def table_keys(units: np.ndarray, tables: int, hashes: int, width: float, seed: int = 11) -> np.ndarray:
    """One 64-bit bucket key per vector and table."""
    rng = np.random.default_rng([seed, units.shape[1]])
    directions = rng.normal(size=(units.shape[1], tables * hashes))
    steps = np.floor((units @ directions) / width + rng.random(tables * hashes)).astype(np.int64)
    keys = np.tile(np.arange(tables, dtype=np.uint64) + np.uint64(units.shape[1] << 16), (len(units), 1))
    for column in np.moveaxis(steps.reshape(len(units), tables, hashes), 2, 0):
        keys = mix(keys * np.uint64(31) + column.astype(np.uint64))
    return keys.view(np.int64)


def _local_roots(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest position each of ``n`` positions reaches through the links (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def similar_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.95,
    tables: int = 32,
    hashes: int = 8,
    width: float = 1.5,
    block_rows: int = 512,
) -> DataFrame:
    """(id, n_links, component_id, kept) of every row of ``vectors``, whatever its other columns.

    ``n_links`` counts the other vectors with a cosine of ``cosine`` or more, in double
    precision; a component is named after its smallest id, whose row is kept. Vectors
    that are null, empty, zero, or hold a null, NaN or infinity link with nothing, nor do
    vectors of different lengths. A row with a null id is kept, counts nowhere and has
    no component. Ids are expected to be unique; equal vectors are compared once.

    With the defaults a pair at cosine 0.95 is missed with a chance of 2 in 10,000, a
    pair at 0.97 with less than 1 in 100,000. More ``hashes`` make buckets smaller, for
    tables of billions; raise ``tables`` with them. No bucket is capped: large ones are
    compared block by block, each link counted in the first table that shows it.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))

    @F.pandas_udf("unit binary, keys array<long>")
    def hashed(v: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"unit": [None] * len(v), "keys": [None] * len(v)}, dtype=object)
        sizes = v.map(lambda x: 0 if x is None else len(x))
        for size in set(sizes) - {0}:
            at = np.flatnonzero(sizes == size)
            x = np.stack([np.asarray(v.iloc[i], float) for i in at])
            with np.errstate(all="ignore"):
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.sqrt((x * x).sum(axis=1, keepdims=True)) + 0.0
            good = np.isfinite(x).all(axis=1)
            for i, unit, keys in zip(at[good], x[good], table_keys(x[good], tables, hashes, width)):
                out.iat[i, 0], out.iat[i, 1] = unit.tobytes(), keys
        return out

    signed = stored(rows.withColumn("h", hashed("v")).select("id", "h.*"), "vectors")
    classes = stored(
        signed.where("unit is not null and id is not null").groupBy("unit").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), F.first("keys").alias("keys")
        ),
        "classes",
    )
    placed = classes.select("id", F.posexplode("keys").alias("place", "bucket"))
    members = bucket_blocks(placed.select("id", "bucket").distinct(), block_rows).join(classes, "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in runs(batches):
            x, y, same = sides(g["block"])
            units = np.frombuffer(b"".join(g["unit"]), float).reshape(len(x) if same else len(x) + len(y), -1)
            i, j = np.nonzero(units[x] @ units[y].T >= cosine - 1e-9)
            if same:
                i, j = i[i < j], j[i < j]
            i, j = x[i], y[j]
            if not len(i):
                continue
            exact = (units[i] * units[j]).sum(axis=1) >= cosine
            keys = np.stack(g["keys"])
            first = (keys[i] == keys[j]).argmax(axis=1)
            new = exact & (keys[i, first] == g["bucket"][i])
            i, j = i[new], j[new]
            if not len(i):
                continue
            ids, copies = g["id"], g["copies"]
            order = np.argsort(ids)
            rank = np.empty(len(ids), int)
            rank[order] = np.arange(len(ids))
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            root = ids[order][_local_roots(len(ids), rank[i], rank[j])][rank]
            some = np.flatnonzero(links)
            yield pd.DataFrame({"id": ids[some], "n_links": links[some].astype(np.int64), "root": root[some]})

    found = stored(
        gathered(block_pairs(members)).mapInPandas(compare, "id long, n_links long, root long"), "links"
    )
    joined = components(found.select("id", "root"))
    linked = found.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(joined, "id", "left")
    named = classes.select("unit", "id", "copies").join(linked, "id", "left").select(
        "unit", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component_id", "id").alias("c")
    )
    known = F.col("id").isNotNull()
    return signed.select("id", "unit").join(named, "unit", "left").select(
        "id",
        F.when(known, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(known, F.coalesce("c", "id")).alias("component_id"),
        (~known | (F.col("id") == F.coalesce("c", "id"))).alias("kept"),
    )
