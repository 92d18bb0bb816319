"""Near-duplicate documents: MinHash bands propose pairs, odd sketches weigh them.

Every document becomes the set of its distinct word shingles. Documents with
equal sets form one class at once. Each class draws MinHash samples (one per bin
of a fast similarity sketch); runs of samples give the keys of its bands, and all
samples are folded into a parity bitmap, the odd sketch. The population count of
the XOR of two such bitmaps estimates a high similarity closely, so that of all
classes sharing a band only likely pairs reach the exact check on full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.blocks import block_pairs, bucket_blocks, gathered, runs, sides
from fraudlens.llm.graph import components
from fraudlens.llm.storage import stored
from fraudlens.llm.words import mix, window_hashes, word_hashes

SAMPLES = 512
#: Size of the bitmap that picks the texts to compare: 4 MB.
FILTER_BITS = 1 << 25
SKETCH_BITS = 1024
BAND_ROWS = 6
#: Chance that a pair at the threshold shares no band.
MISSED = 1.2e-5
#: Standard deviations of the estimate that a pair may fall short and still be checked.
SLACK = 4.5


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct word shingles of a text, A-Z folded."""
    return np.unique(window_hashes(word_hashes(text, lower=True), words))


def similarity_samples(shingles: np.ndarray) -> np.ndarray:
    """One MinHash sample per bin; two sets agree in a bin with the probability of their similarity.

    In each round every shingle falls into one bin. A bin keeps the smallest hash
    of the first round that reaches it, so small sets take more rounds than large ones.
    """
    out, empty, start = np.zeros(SAMPLES, np.uint64), np.ones(SAMPLES, bool), 0
    shift = np.uint64(64 - (SAMPLES - 1).bit_length())
    while empty.any():
        rounds = np.arange(start, start + 1 + 8 * SAMPLES // len(shingles), dtype=np.uint64)
        seeds = mix(rounds + np.uint64(1))
        drawn = mix(shingles[None, :] ^ seeds[:, None])
        bins = (drawn >> shift).astype(np.int64)
        # bin, round and hash in one integer: the smallest of each bin is its sample
        order = np.sort(((bins << 15 | rounds.astype(np.int64)[:, None]) << 39 | (drawn & np.uint64((1 << 39) - 1)).astype(np.int64)).ravel())
        bins = order >> 54
        first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
        new = first[empty[bins[first]]]
        out[bins[new]] = mix(order[new].astype(np.uint64))
        empty[bins[new]] = False
        start += len(rounds)
    return out


def odd_sketch(samples: np.ndarray) -> bytes:
    """Parity bitmap: each sample flips one bit."""
    bits = (mix(samples + np.uint64(7)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=SKETCH_BITS) & 1).tobytes()


def band_shape(percent: int) -> tuple[int, int]:
    """Bands and samples in each, so that pairs at the threshold are missed with the chance ``MISSED``."""
    for rows in range(BAND_ROWS, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-(min(percent, 99) / 100) ** rows))
        if bands * rows <= SAMPLES:
            return bands, rows
    return SAMPLES, 1


def band_keys(samples: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.arange(bands, dtype=np.uint64)
    for column in samples[: bands * rows].reshape(bands, rows).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every sketch of ``a`` with every one of ``b`` (rows of 64-bit words)."""
    flipped = np.zeros((len(a), len(b)))
    for column in range(a.shape[1]):
        flipped += np.bitwise_count(a[:, None, column] ^ b[None, :, column])
    odd = np.minimum(flipped, SKETCH_BITS / 2 - 1)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(1 - 2 * odd / SKETCH_BITS)


def signatures(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, text_hash, n_shingles, set_key, bands, sketch) of each (id, text_hash, text); no words: null keys."""
    shape = band_shape(percent)

    @F.pandas_udf("n_shingles long, set_key binary, bands array<long>, sketch binary")
    def signature(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            s = shingle_set(t, words)
            samples = similarity_samples(s) if len(s) else None
            rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), band_keys(samples, *shape), odd_sketch(samples)) if len(s) else (0, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands", "sketch"])

    return texts.withColumn("s", signature("text")).select("id", "text_hash", "s.*")


def _likely_pairs(members: DataFrame, least: float, nearest: bool) -> DataFrame:
    """(a, b) of members whose sketches allow the similarity ``least``.

    ``nearest`` gives each member its most similar predecessor only; otherwise all
    pairs of different groups count, each in the first band that both share.
    """
    spread = SLACK * (least * (1 - least) / SAMPLES + 0.01**2) ** 0.5

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in runs(batches):
            x, y, same = sides(g["block"])
            sketch = np.frombuffer(b"".join(g["sketch"]), np.uint64).reshape(len(g["id"]), -1)
            size, ids, group = g["n_shingles"], g["id"], g["component_id"]
            for at in range(0, len(x), 256):
                part = x[at : at + 256]
                score = estimated_similarity(sketch[part], sketch[y])
                smaller, larger = np.minimum.outer(size[part], size[y]), np.maximum.outer(size[part], size[y])
                score[(score < least - spread) | (smaller < least * larger - 1e-6)] = -1
                score[np.equal.outer(group[part], group[y])] = -1
                if same:
                    score[part[:, None] <= y[None, :]] = -1
                if nearest:
                    best = score.argmax(axis=1)
                    i = np.flatnonzero(score[np.arange(len(part)), best] > -1)
                    j = best[i]
                else:
                    i, j = np.nonzero(score > -1)
                    bands = np.stack(g["bands"])
                    here = bands[part[i]] == bands[y[j]]
                    first = bands[part[i], here.argmax(axis=1)] == g["bucket"][0]
                    i, j = i[first], j[first]
                if len(i):
                    yield pd.DataFrame({"a": ids[part[i]], "b": ids[y[j]]})

    pairs = gathered(block_pairs(members, crossed=not nearest)).mapInPandas(compare, "a long, b long")
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets meet the threshold."""

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)

    one, two = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    return pairs.join(one, "a").join(two, "b").where(linked("a_set", "b_set")).select("a", "b").distinct()


def _likely_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All ``texts`` whose ``text_hash`` is among those of ``wanted``, and few others.

    The test reads a bitmap of fixed size, so a join that follows doesn't move every text.
    """
    place = F.pmod(F.col("text_hash"), F.lit(FILTER_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("range")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    here = (F.bitmap_bucket_number(place) == F.col("range")) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return texts.join(F.broadcast(bits), here, "left_semi")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 85,
    block_rows: int = 512,
) -> DataFrame:
    """(id, n_shingles, component_id, kept, text_hash) of every row of ``docs``, whatever its other columns.

    Two documents are linked if their shingle sets meet in ``percent`` percent of
    their union or more; a component is named after its smallest id, whose row is
    kept. A text shorter than a shingle is one shingle. Null texts and texts without
    words have no shingles and are linked with nothing. A row with a null id is kept
    and has no component. Rows that share an id are judged each by its own text;
    ``text_hash``, from ``xxhash64``, tells them apart.

    The bands miss a pair at the threshold itself with a chance of about 1 in 100,000;
    more similar pairs, far less. Work is bounded for any group of copies: equal sets
    are one class from the start; a first pass links each class to its most similar
    neighbour only, and a second compares the sketches of what is still apart.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts, shingle_words, percent), "signatures")
    # Classes are the nodes of the graph. They have ids of their own, as documents may share one.
    classes = signed.where("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min(F.struct("id", "text_hash")).alias("doc"), *(F.first(c).alias(c) for c in ("n_shingles", "bands", "sketch"))
    )
    classes = stored(classes.withColumn("id", F.monotonically_increasing_id()), "classes")
    banded = classes.select("id", F.explode("bands").alias("bucket")).distinct()
    blocks = stored(bucket_blocks(banded, block_rows), "bands")
    shared = stored(blocks.select("id").distinct(), "candidates")
    sketches = classes.join(shared, "id").select("id", "n_shingles", "bands", "sketch")

    @F.pandas_udf("binary")
    def shingles(text: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, shingle_words).tobytes() for t in text], dtype=object)

    wanted = classes.join(shared, "id").select(F.col("id").alias("class"), "doc.*")
    wanted = stored(wanted, "wanted")
    sets = _likely_among(texts, wanted).join(wanted, ["id", "text_hash"]).select(F.col("class").alias("id"), shingles("text").alias("shingles"))
    sets = stored(sets, "sets")

    members = blocks.join(sketches, "id")
    first = stored(_linked(_likely_pairs(members.withColumn("component_id", F.col("id")), percent / 100, True), sets, percent), "links")
    found = stored(components(first), "components")
    joined = members.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    apart = joined.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    rest = _linked(_likely_pairs(joined.join(apart.select("bucket"), "bucket"), percent / 100, False), sets, percent)
    linked = components(first.unionByName(rest))

    # A component is named after the smallest id of its documents.
    named = classes.select("set_key", "id", "doc.id").toDF("set_key", "class", "smallest").join(linked.withColumnRenamed("id", "class"), "class", "left")
    named = stored(named.select("set_key", "smallest", F.coalesce("component_id", "class").alias("component")), "named_classes")
    names = named.groupBy("component").agg(F.min("smallest").alias("c"))
    named = named.join(names, "component").select("set_key", "c")
    return signed.join(named, "set_key", "left").select(
        "id",
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("c", "id")).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == F.coalesce("c", "id"))).alias("kept"),
        "text_hash",
    )
