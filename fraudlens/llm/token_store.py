"""Token ids in compressed files that many tasks can decode side by side.

A store is a folder with two Parquet tables. ``frequencies`` is the table of the static
range coder (an asymmetric numeral system) that all blocks share. ``blocks`` holds the
documents in ascending order of their ids, about a million tokens a row. In a block
the coder's lanes take tokens in turn, so that a step codes all lanes at once.
Checkpoints record the lanes' states every few steps, so that reading can begin inside
a block, and a checksum guards its payload.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored
from fraudlens.llm.words import SpanCache, word_spans

TOKENIZER = "word_bpe_49k.json"
SCALE = 20
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
LANES = 1024
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1 << 20
TEXT_BYTES = 1 << 20
CALL_WORDS = 512

BLOCK = (
    "part int, first_token long, n_tokens long, lanes int, doc_ids array<string>, doc_tokens array<long>, "
    "payload binary, checkpoints binary, checksum long"
)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


class Coder:
    """Codes token ids with the counts they have in the whole corpus."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray):
        """``tokens`` ascend; every id to be coded must be among them."""
        total = 1 << SCALE
        share = np.maximum(1, np.floor(counts / counts.sum() * (total - len(counts)))).astype(np.int64)
        share[share.argmax()] += total - share.sum()
        self.tokens, self.size = tokens, share.astype(np.uint64)
        self.start = (np.cumsum(share) - share).astype(np.uint64)
        self.rank = np.zeros(int(tokens[-1]) + 1, np.int64)
        self.rank[tokens] = np.arange(len(tokens))
        self.at = np.repeat(np.arange(len(tokens)), share)

    def encode(self, ids: np.ndarray) -> tuple[int, bytes, bytes]:
        """Lanes, payload and checkpoints of a block; the last token is coded first."""
        lanes = max(1, min(LANES, len(ids) // 64))
        ranks = self.rank[ids]
        state = np.full(lanes, LOW)
        words, marks = [], []
        for step in range(-(-len(ids) // lanes) - 1, -1, -1):
            r = ranks[step * lanes : (step + 1) * lanes]
            x, size = state[: len(r)], self.size[r]
            full = x >= size << np.uint64(63 - SCALE)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> WORD, x)
            state[: len(r)] = (x // size << np.uint64(SCALE)) + x % size + self.start[r]
            if step % CHECKPOINT_STEPS == 0:
                marks.append((sum(map(len, words)), state.copy()))
        total = sum(map(len, words))
        checkpoints = b"".join(np.r_[np.uint64(total - n), s].astype("<u8").tobytes() for n, s in reversed(marks))
        return lanes, np.concatenate(words[::-1]).tobytes(), checkpoints

    def decode(self, payload: bytes, checkpoints: bytes, lanes: int, n_tokens: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """The tokens from ``first`` to ``last`` of a block, read from the checkpoint before them."""
        last = n_tokens if last is None else last
        words = np.frombuffer(payload, "<u4").astype(np.uint64)
        mark = first // lanes // CHECKPOINT_STEPS
        saved = np.frombuffer(checkpoints, "<u8").reshape(-1, lanes + 1)[mark]
        at, state, out = int(saved[0]), saved[1:].astype(np.uint64), []
        begin = mark * CHECKPOINT_STEPS
        for step in range(begin, -(-last // lanes)):
            x = state[: min(lanes, n_tokens - step * lanes)]
            slot = x & np.uint64((1 << SCALE) - 1)
            r = self.at[slot.astype(np.int64)]
            out.append(r)
            x = self.size[r] * (x >> np.uint64(SCALE)) + slot - self.start[r]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << WORD | words[at : at + len(low)]
            at += len(low)
            state[: len(x)] = x
        ranks = np.concatenate(out) if out else np.zeros(0, np.int64)
        return self.tokens[ranks[first - begin * lanes : last - begin * lanes]]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str):
    """A function from texts to (ids of all, tokens of each).

    Every distinct word is encoded once while it is remembered; a Python worker keeps
    its words from task to task. That equals encoding whole texts for tokenizers that
    drop white space and never look beyond it. If the tokenizer lower-cases, words that
    differ in A-Z alone count as one, except in texts that may hold a special token,
    whose case matters.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(parts: list[bytes]) -> list[list[int]]:
        """Many words a call: each token belongs to the word in which it starts."""
        words = [p.decode("utf-8", "replace") for p in parts]
        groups = [words[at : at + CALL_WORDS] for at in range(0, len(words), CALL_WORDS)]
        out = []
        for group, found in zip(groups, tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ids, places = found.ids, [start for start, _ in found.offsets]
            starts = np.cumsum([0, *(len(w) + 1 for w in group)])
            cuts = np.searchsorted(places, starts).tolist()
            out += [ids[x:y] for x, y in zip(cuts, cuts[1:])]
        return out

    cache = SpanCache(encode)
    settings = json.loads(tokenizer_json)
    lowers = '"Lowercase"' in json.dumps(settings["normalizer"])
    special = [t["content"].lower().encode() for t in settings["added_tokens"]]

    def run(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = b"\n".join(texts)
        folded = data.lower()
        if lowers and not any(s in folded for s in special):
            data = folded
        starts, ends = word_spans(data)
        ids, sizes = cache.ids(data, starts, ends)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        upto = np.r_[0, np.cumsum(sizes)][np.searchsorted(starts, text_ends)]
        return ids, np.diff(np.r_[0, upto])

    return run


def _width(tokenizer_json: str) -> str:
    """The narrowest unsigned integers that hold all ids of a tokenizer."""
    settings = json.loads(tokenizer_json)
    most = max([*settings["model"]["vocab"].values(), *(t["id"] for t in settings["added_tokens"])])
    return "<u2" if most < 2**16 else "<u4"


def tokenised(docs: DataFrame, end_id: int, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) with the ids of each text and the end id, as bytes of integers of ``_width``."""
    width = _width(tokenizer)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        run = word_encoder(tokenizer)
        for part in texts:
            data = [(t or "").encode("utf-8", "surrogatepass") for t in part]
            groups = np.cumsum([len(d) for d in data]) // TEXT_BYTES
            out = []
            for _, group in pd.Series(data, dtype=object).groupby(groups):
                ids, sizes = run(list(group))
                ends = np.cumsum(sizes)
                whole = np.insert(ids, ends, end_id).astype(width)
                cuts = np.r_[0, ends + np.arange(1, len(ends) + 1)].tolist()
                out += [whole[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pd.Series(out, dtype=object)

    return docs.select(F.col(id_col).cast("long").alias("id"), encode(F.col(text_col)).alias("ids"))


def _coder(frequencies: DataFrame) -> Coder:
    rows = frequencies.orderBy("token").collect()  # one row per entry of the vocabulary at most
    return Coder(np.array([r.token for r in rows]), np.array([r.n for r in rows], float))


def write_tokens(
    docs: DataFrame, path: str, end_id: int = 1, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenise whole texts and write them to a new store at ``path``, in ascending order of id.

    Each document ends with ``end_id``. A null text counts as empty. Null ids come
    first, and rows that share an id stand next to each other.
    """
    with open(tokenizer_path or default_tokenizer(), encoding="utf-8") as f:
        tokenizer = f.read()
    width = np.dtype(_width(tokenizer))
    tokens = stored(tokenised(docs, end_id, tokenizer, id_col, text_col), "token_ids", compression="zstd")

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                n = np.bincount(np.frombuffer(b"".join(batch["ids"].iloc[at : at + 1000]), width), minlength=len(total))
                n[: len(total)] += total
                total = n
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token": seen, "n": total[seen]})

    counts = tokens.select("ids").mapInPandas(counted, "token long, n long")
    counts.groupBy("token").agg(F.sum("n").alias("n")).coalesce(1).write.parquet(f"{path}/frequencies")
    frequencies = docs.sparkSession.read.parquet(f"{path}/frequencies")
    coder = _coder(frequencies) if frequencies.head(1) else None

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, held, rows = 0, 0, []

        def block(part: int) -> pd.DataFrame:
            ids = np.frombuffer(b"".join(r[1] for r in rows), width).astype(np.int64)
            lanes, payload, checkpoints = coder.encode(ids)
            sizes = [len(r[1]) // width.itemsize for r in rows]
            row = (part, first, len(ids), lanes, [r[0] for r in rows], sizes, payload, checkpoints, zlib.crc32(payload + checkpoints))
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK.split(", ")])

        part = 0
        for batch in batches:
            part = int(batch["part"].iloc[0]) if len(batch) else part
            for i, ids in zip(batch["id"], batch["ids"]):
                rows.append((i, ids))
                held += len(ids) // width.itemsize
                if held >= BLOCK_TOKENS:
                    yield block(part)
                    first, held, rows = first + held, 0, []
        if rows:
            yield block(part)

    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id", "ids")
    # ids stay exact: a column with nulls would turn into floating-point numbers
    ordered = ordered.select(F.col("id").cast("string").alias("id"), "ids", F.spark_partition_id().alias("part"))
    ordered.mapInPandas(blocks, BLOCK).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, ids) of every document of a store.

    ``start`` counts the tokens of all documents before it, ``ids`` are little-endian
    32-bit integers. A damaged block raises an error.
    """
    frequencies = spark.read.parquet(f"{path}/frequencies")
    blocks = spark.read.parquet(f"{path}/blocks")
    coder = _coder(frequencies) if frequencies.head(1) else None

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                if zlib.crc32(b.payload + b.checkpoints) != b.checksum:
                    raise ValueError(f"checksum of the block at token {b.first_token} of part {b.part} doesn't match")
                ids = coder.decode(b.payload, b.checkpoints, b.lanes, b.n_tokens).astype("<u4")
                ends = np.cumsum(b.doc_tokens)
                starts = ends - b.doc_tokens
                for at in range(0, len(ends), 1000):
                    s, e = starts[at : at + 1000], ends[at : at + 1000]
                    texts = [ids[x:y].tobytes() for x, y in zip(s, e)]
                    yield pd.DataFrame({"part": b.part, "id": b.doc_ids[at : at + 1000], "start": b.first_token + s, "ids": texts})

    rows = blocks.mapInPandas(documents, "part int, id string, start long, ids binary")
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = F.broadcast(sizes.select("part", F.coalesce(before, F.lit(0)).alias("before")))  # a row per task that wrote
    return rows.join(parts, "part").select(F.col("id").cast("long").alias("id"), (F.col("start") + F.col("before")).alias("start"), "ids")
