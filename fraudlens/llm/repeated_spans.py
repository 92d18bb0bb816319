"""Repeated passages: long byte strings that occur more than once are cut from all texts.

A string of the given length counts as repeated if it also starts anywhere else. Where a
text has no repeated strings is mostly clear from little data, so the work narrows down:

1. The smallest hash of the short strings inside a long string is its key: equal strings
   have equal keys, wherever they stand. Neighbouring strings with one key form a stretch.
   All strings of a stretch that occurs twice are repeated.
2. Different stretches with one key may still share strings. One copy of each is divided
   anew, by the hashes of strings almost as long as the wanted ones. What all strings of
   such a part have in common is written as one token, which leaves some 80 bytes of it.
3. Different parts with one token are merged: they are dealt into shards, each shard gets
   its Burrows-Wheeler transform, and the transforms are merged by refining their
   interleave, without sorting the suffixes of all shards together. Suffixes that
   refinement doesn't part share a prefix of full length: the repeated strings.

A token with very many different parts isn't merged in one task. Its strings are counted
one by one instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fraudlens.llm.storage import stored
from fraudlens.llm.words import mix, span_hashes

#: Length of the short strings whose hashes give the keys of stretches.
GRAM = 32
#: How much shorter than the wanted strings those are whose hashes give the tokens of parts.
SLACK = 48
TOKEN_BYTES = 8
#: Strings in a stretch at most, so that a text of one repeated character has short ones too.
STRETCH = 1024
#: Different parts of one token that are merged together.
MERGED = 256
#: Bytes that one merge holds, and the shards that it is made of.
BATCH_BYTES, SHARDS = 1 << 18, 4
END = 0xFF  # occurs in no UTF-8 text
PIECE_BYTES = 1 << 22
#: Bytes of texts whose results a task holds at once; a longer text is taken alone.
HELD_BYTES = 1 << 19
#: Intermediate tables hold much text, which this packs a quarter smaller than the default.
CODEC = "zstd"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


def _keys(data: bytes, length: int, gram: int) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """The smallest hash of ``gram`` bytes in each string of ``length`` bytes, and a function from starts to where it first stands."""
    starts = np.arange(len(data) - gram + 1)
    hashes, width = span_hashes(data, starts, starts + gram), length - gram + 1
    keys = _least(hashes, width)
    edge = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    chosen = np.flatnonzero(hashes == ~_least(np.r_[edge, ~keys, edge], width))
    names, which = np.unique(hashes[chosen], return_inverse=True)
    places = np.sort(which * len(data) + chosen)

    def first_place(starts: np.ndarray) -> np.ndarray:
        return places[np.searchsorted(places, np.searchsorted(names, keys[starts]) * len(data) + starts)] % len(data)

    return keys, first_place


def stretches(data: bytes, length: int) -> list[tuple[int, int, int, int, bool]]:
    """(key, start, starts, digest, twice) of each stretch of strings of ``length`` bytes.

    ``twice``: the stretch holds the short string of its key twice, without which it can't
    repeat within itself.
    """
    out: list[tuple] = []
    for at in range(0, len(data) - length + 1, PIECE_BYTES):
        part = data[at : at + PIECE_BYTES + length - 1]
        keys, first_place = _keys(part, length, GRAM)
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        counts = np.diff(np.r_[first, len(keys)])
        pieces = -(-counts // STRETCH)
        skipped = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        first, counts = np.repeat(first, pieces) + skipped, np.minimum(np.repeat(counts, pieces) - skipped, STRETCH)
        last = first + counts - 1
        digest = mix(span_hashes(part, first, last + length) + counts.astype(np.uint64))
        twice = first_place(first) != first_place(last)
        out += zip(keys[first].view(np.int64).tolist(), (first + at).tolist(), counts.tolist(), digest.view(np.int64).tolist(), twice.tolist())
    return out


def parts(pieces: list[bytes], length: int) -> list[list[tuple[int, int, bytes]]]:
    """(start, token, short) of the parts of each piece of at least ``length`` bytes.

    All strings of a part hold one string of ``length - SLACK`` bytes at one place, which
    ``short`` has as a token. So each string of ``length`` bytes is one of ``SLACK +
    TOKEN_BYTES`` bytes in ``short``, and equal strings are equal there.
    """
    data, gram = b"".join(pieces), length - SLACK
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    keys, first_place = _keys(data, length, gram)
    starts = np.concatenate([np.arange(a, a + n - length + 1) for a, n in zip(begins, sizes)])
    owner = np.repeat(np.arange(len(pieces)), sizes - length + 1)
    place = first_place(starts)
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])])
    last = starts[np.r_[first[1:], len(starts)] - 1]
    owner, place, first = owner[first], place[first], starts[first]
    tokens = (keys[first] & np.uint64(0x7F7F7F7F7F7F7F7F)).astype("<i8")  # no byte is END
    out: list[list] = [[] for _ in pieces]
    for k, a, b, p, start, token in zip(owner.tolist(), first.tolist(), last.tolist(), place.tolist(), (first - begins[owner]).tolist(), tokens.tolist()):
        out[k].append((start, token, data[a:p] + token.to_bytes(TOKEN_BYTES, "little") + data[p + gram : b + length]))
    return out


def _suffix_order(text: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all rotations of the strings in ``text``, sorted by at least ``depth`` bytes."""
    names, known = text.astype(np.int64), 1
    size, begins = np.diff(np.r_[-1, ends]), np.r_[0, ends[:-1] + 1]
    owner = np.repeat(np.arange(len(ends)), size)
    offset = np.arange(len(text)) - begins[owner]
    while True:
        ahead = names[begins[owner] + (offset + known) % size[owner]]
        pairs = names * (int(names.max()) + 1) + ahead
        order = np.argsort(pairs, kind="stable")
        known *= 2
        if known >= depth:
            return order
        names = np.empty(len(text), np.int64)
        names[order] = np.cumsum(np.r_[0, np.diff(pairs[order]) != 0])


def _transform(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard, two bytes a symbol, and the suffix starts in its order."""
    text = np.frombuffer(bytes([END]).join(strings) + bytes([END]), np.uint8)
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    begins = np.r_[0, ends[:-1] + 1]
    order = _suffix_order(text, ends, depth)
    before = np.arange(-1, len(text) - 1)
    before[begins] = ends
    one = before[order]
    return text[before[one]].astype(np.uint16) << 8 | text[one], order


def repeated_starts(strings: list[bytes], length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes from each place also starts at another place.

    The answer covers the strings one after another, with one place for the end of each.
    An even ``length`` is needed. Places less than ``length`` before an end don't count.
    """
    dealt = [range(k, len(strings), SHARDS) for k in range(min(SHARDS, len(strings)))]
    places = np.cumsum([0, *(len(s) + 1 for s in strings)])
    shards = [_transform([strings[i] for i in part], length) for part in dealt]
    source = np.repeat(np.arange(len(shards), dtype=np.uint8), [len(order) for _, order in shards])
    rank = np.zeros(len(source), np.int32)
    symbols = np.empty(len(source), np.uint16)
    for _ in range(length // 2):
        # Put each suffix behind its two preceding bytes; suffixes of one shard keep their order.
        for k, (before, _) in enumerate(shards):
            symbols[source == k] = before
        order = np.argsort(symbols, kind="stable")
        source, rank, ordered = source[order], rank[order], symbols[order]
        new = (ordered[1:] != ordered[:-1]) | (rank[1:] != rank[:-1])
        rank = np.r_[np.int32(0), np.cumsum(new, dtype=np.int32)]
    found = np.zeros(places[-1], bool)
    shared = np.bincount(rank)[rank] > 1
    for k, ((_, order), part) in enumerate(zip(shards, dealt)):
        where = np.concatenate([np.arange(places[i], places[i + 1]) for i in part])
        found[where[order]] = shared[source == k]
    return found


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each run of true flags."""
    edge = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return list(zip(edge[::2].tolist(), (edge[1::2] - 1).tolist()))


def _batches(rows: Iterator[pd.DataFrame]) -> Iterator[list[tuple[int, bytes]]]:
    """Whole tokens together, about ``BATCH_BYTES`` at a time."""
    held: list[tuple] = []
    size = 0
    for frame in rows:
        for token, short in zip(frame["token"], frame["short"]):
            if size > BATCH_BYTES and token != held[-1][0]:
                yield held
                held, size = [], 0
            held.append((token, short))
            size += len(short)
    if held:
        yield held


def _repeated_in(shorts: DataFrame, length: int) -> DataFrame:
    """(short, low, high): the runs of repeated strings of ``length`` bytes in each distinct ``short``."""
    kinds = stored(shorts.groupBy("token", "short").agg(F.count("*").alias("copies")), "kinds_of_parts", compression=CODEC)
    mixed = kinds.groupBy("token").agg(F.count("*").alias("kinds")).where("kinds > 1")
    apart = kinds.join(mixed, "token")

    def merge(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in _batches(rows):
            flags, at, out = repeated_starts([short for _, short in held], length), 0, []
            for _, short in held:
                out += [(short, a, b) for a, b in _runs(flags[at : at + len(short) - length + 1])]
                at += len(short) + 1
            yield pd.DataFrame(out, columns=["short", "low", "high"])

    few = apart.where(F.col("kinds") <= MERGED).select("token", "short").repartition("token").sortWithinPartitions("token")
    merged = few.mapInPandas(merge, "short binary, low int, high int")
    last = F.octet_length("short") - length
    strings = apart.where(F.col("kinds") > MERGED).select("short", F.explode(F.sequence(F.lit(0), last)).alias("low"))
    strings = strings.withColumn("string", F.substring("short", F.col("low") + 1, F.lit(length)))
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    counted = strings.join(twice, "string").select("short", "low", F.col("low").alias("high"))
    whole = kinds.where("copies > 1").select("short", F.lit(0).alias("low"), last.alias("high"))
    return whole.unionByName(merged).unionByName(counted)


def _portions(data: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """``data`` in portions of about ``HELD_BYTES``, each with the place of its first entry."""
    held: list[bytes] = []
    size = first = 0
    for at, value in enumerate(data):
        entry = value.as_py()
        if held and size + len(entry) > HELD_BYTES:
            yield first, held
            held, size, first = [], 0, at
        held.append(entry)
        size += len(entry)
    if held:
        yield first, held


def _found_in(rows: DataFrame, search: Callable[[list[bytes]], list[list[tuple]]], columns: str) -> DataFrame:
    """``rows`` with their last column, which is binary, replaced by what ``search`` finds in it, one row each.

    Texts and findings pass a portion at a time, so that a task's memory doesn't grow with
    the number of rows that Spark hands over together.
    """
    kept = rows.columns[:-1]
    new = T.StructType.fromDDL(columns).fields
    schema = T.StructType([*rows.select(*kept).schema.fields, *new])
    types = [to_arrow_type(f.dataType) for f in new]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, portion in _portions(batch.column(len(kept))):
                found = search(portion)
                owner = np.repeat(np.arange(first, first + len(portion)), [len(f) for f in found])
                if len(owner):
                    values = zip(*(row for rows in found for row in rows))
                    arrays = [batch.column(k).take(pa.array(owner)) for k in range(len(kept))]
                    arrays += [pa.array(v, t) for v, t in zip(values, types)]
                    yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return rows.mapInArrow(find, schema)


def _text_key(id_col: str, text_col: str) -> Column:
    """Names a text by its id and its hash, as ids may repeat or be null."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """(doc, spans) of the texts that hold strings of ``length`` bytes found elsewhere too.

    ``doc`` is the struct of a text's id and hash. ``spans`` are the maximal runs of covered
    bytes, as first byte and the byte after the last, in order. Texts are read as UTF-8,
    whole; matches don't cross texts, and overlaps count. A repeated row is repeated text.
    Null texts and texts shorter than ``length`` have no spans. ``length`` must be even and
    at least 96.
    """
    if length < 2 * SLACK or length % 2:
        raise ValueError(f"length must be even and at least {2 * SLACK}")
    texts = docs.select(_text_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")).where(F.octet_length("text") >= length)

    cut = lambda portion: [stretches(data, length) for data in portion]
    whole = texts.select("doc", F.encode("text", "utf-8"))
    found = stored(_found_in(whole, cut, "key long, start int, starts int, digest long, twice boolean"), "stretches", compression=CODEC)
    kinds = found.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("doc", "start", "starts")).alias("one")
    )
    kinds = stored(kinds, "kinds", compression=CODEC)
    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.max("twice").alias("twice")).where("kinds > 1 or twice").select("key")

    # One copy of each stretch that may share strings with others, divided into parts.
    single = kinds.join(mixed, "key").select("key", "digest", "one.*")
    wanted = single.groupBy("doc").agg(F.collect_list(F.struct("key", "digest", "start", "starts")).alias("stretches"))

    pieces = texts.join(wanted, "doc").select(F.explode("stretches").alias("s"), F.encode("text", "utf-8").alias("data"))
    pieces = pieces.select("s.key", "s.digest", F.substring("data", F.col("s.start") + 1, F.col("s.starts") + length - 1).alias("piece"))
    shorts = stored(_found_in(pieces, lambda portion: parts(portion, length), "at int, token long, short binary"), "parts", compression=CODEC)
    runs = stored(_repeated_in(shorts.select("token", "short"), SLACK + TOKEN_BYTES), "runs", compression=CODEC)
    shared = shorts.join(runs, "short").select("key", "digest", (F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))

    whole = kinds.where("copies > 1").select("key", "digest", F.lit(0).alias("low"), (F.col("one.starts") - 1).alias("high"))
    repeated = whole.unionByName(shared).groupBy("key", "digest").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    covered = found.join(repeated, ["key", "digest"]).select("doc", F.transform("runs", lambda r: F.struct(
        (F.col("start") + r["low"]).alias("a"), (F.col("start") + r["high"] + length).alias("b"))).alias("runs"))

    @F.pandas_udf("array<struct<a: int, b: int>>")
    def joined(runs: pd.Series) -> pd.Series:
        out = []
        for text in runs:
            spans: list[list[int]] = []
            for a, b in sorted((r["a"], r["b"]) for r in text):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            out.append([tuple(s) for s in spans])
        return pd.Series(out, dtype=object)

    return covered.groupBy("doc").agg(F.flatten(F.collect_list("runs")).alias("runs")).select("doc", joined("runs").alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """(id, data, spans, rest): each text as bytes, its repeated byte ranges, and its other bytes.

    ``rest`` is binary, as a cut may part a character. Null texts count as empty, and texts
    without repeats have null ``spans``. See ``repeated_spans`` for what is repeated.
    """
    spans = repeated_spans(docs, id_col, text_col, length)

    @F.arrow_udf("binary")
    def rest(data: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(data, spans):
            whole, cuts = text.as_py(), cuts.as_py()
            if cuts is not None:
                at = [0, *(x for c in cuts for x in (c["a"], c["b"])), len(whole)]
                whole = b"".join(whole[a:b] for a, b in zip(at[::2], at[1::2]))
            out.append(whole)
        return pa.array(out, pa.binary())

    texts = docs.select(F.col(id_col).alias("id"), _text_key(id_col, text_col).alias("doc"), F.encode(F.coalesce(text_col, F.lit("")), "utf-8").alias("data"))
    # Texts without repeats stay as they are and needn't be handed over.
    cut = rest(F.when(F.col("spans").isNotNull(), F.col("data")), "spans")
    return texts.join(spans, "doc", "left").select("id", "data", "spans", F.coalesce(cut, "data").alias("rest"))
