"""SentencePiece encoding and decoding as shortest paths through a transducer.

The transducer composes three steps: the normaliser writes spaces as ``▁`` and puts
one before the text; the pieces read runs of characters and write ids; characters
without a piece write the ids of their bytes. A piece may follow another only if
merging their characters in the model's order gives these two again. With that
constraint a merge-based model has one path of least cost, the one its merges take. It is
found in the tropical semiring: costs add up along a path, and the least of all paths counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.words import SpanCache, word_spans

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Pairs of pieces whose order a transducer remembers.
KNOWN_PAIRS = 1 << 18
#: Ids that go back to Spark at once, unless a single text has more.
SLICE_IDS = 1 << 18
UNREACHED = float("inf")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class PieceTransducer:
    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.pieces = {sp.id_to_piece(i): i for i in plain}
        self.names = {i: p for p, i in self.pieces.items()}
        self.scores = {p: sp.get_score(i) for p, i in self.pieces.items()}
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in ids if sp.is_byte(i)}
        longer = {p[:k] for p in self.pieces for k in range(1, len(p))}
        #: For each piece and each beginning of one: its id or -1, and whether a longer piece begins with it.
        self.arcs = {p: (self.pieces.get(p, -1), p in longer) for p in longer | self.pieces.keys()}
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("pieces that run over a space are not supported")
        self._follows: dict[int, bool] = {}
        output = [b""] * len(ids)
        for p, i in self.pieces.items():
            output[i] = p.replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            output[i] = bytes([b])
        self.output = np.frombuffer(b"".join(output), np.uint8)
        self.sizes = np.array([len(x) for x in output])
        self.places = np.cumsum(self.sizes) - self.sizes

    def merged(self, text: str) -> list[str]:
        """Pieces left when neighbours merge, best score first and leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def may_follow(self, a: int, b: int) -> bool:
        """Whether merging their characters in the model's order gives these two pieces again."""
        if len(self._follows) >= KNOWN_PAIRS:
            self._follows.clear()
        x, y = self.names[a], self.names[b]
        known = self._follows[a << 32 | b] = self.merged(x + y) == [x, y]
        return known

    def path(self, text: str) -> list[int]:
        """Ids of the cheapest path for text with spaces already written as ``▁``.

        Every id costs 1. Positions are relaxed from left to right: each keeps the least cost
        at which it can be reached, and the arc that led there. A character that no piece
        stands for is read as its bytes.
        """
        arcs, follows, end = self.arcs, self._follows, len(text)
        costs: list[float] = [0] + [UNREACHED] * end
        came, last = [0] * (end + 1), [-1] * (end + 1)
        for at in range(end):
            cost, before = costs[at] + 1, last[at]
            if cost == UNREACHED:
                continue
            if text[at] not in self.pieces:
                more = costs[at] + len(text[at].encode("utf-8", "surrogatepass"))
                if more < costs[at + 1]:
                    costs[at + 1], came[at + 1], last[at + 1] = more, at, -1
            for to in range(at + 1, end + 1):
                arc = arcs.get(text[at:to])
                if arc is None:
                    break
                piece, longer = arc
                if piece >= 0 and cost < costs[to]:
                    fits = before < 0 or follows.get(before << 32 | piece)
                    if fits is None:
                        fits = self.may_follow(before, piece)
                    if fits:
                        costs[to], came[to], last[to] = cost, at, piece
                if not longer:
                    break
        out: list[int] = []
        while end:
            start, piece = came[end], last[end]
            out += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[start:end].encode("utf-8", "surrogatepass"))]
            end = start
        return out[::-1]

    def encode_parts(self, parts: list[bytes]) -> list[list[int]]:
        return [self.path(p.decode("utf-8", "surrogatepass").replace(" ", SPACE)) for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space put before it."""
        sizes = self.sizes[ids]
        at = np.repeat(self.places[ids] - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
        return self.output[at].tobytes()[1:].decode("utf-8", "replace")


def normalised(text: str) -> str:
    """What decoding gives back: the text with ``▁`` read as a space."""
    return text.replace(SPACE, " ")


@lru_cache(maxsize=1)
def encoder(model: bytes):
    """Functions from text to ids and back. Each word is encoded once, with the white space before it.

    A Python worker keeps its words from task to task.
    """
    transducer = PieceTransducer(model)
    cache = SpanCache(transducer.encode_parts)

    def encode(text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        data = (" " + normalised(text)).encode("utf-8", "surrogatepass")
        ends = word_spans(data)[1]
        ends = ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))
        return cache.ids(data, np.r_[0, ends[:-1]], ends)[0]

    return encode, transducer.decode


def encoded(docs: DataFrame, text_col: str = "text", model_path: str | None = None, round_trip: bool = False) -> DataFrame:
    """The rows of ``docs`` with ``piece_ids`` (null for a null text, empty for an empty one).

    With ``round_trip``, a column of that name tells whether the ids decode to the text
    again; it is true for null texts. Earlier columns of these names are replaced. Tasks
    return their rows in slices, so that their memory doesn't grow with a batch. The model
    file is read here and travels with the tasks.
    """
    with open(model_path or default_model(), "rb") as f:
        model = f.read()
    new = {"piece_ids": "array<int>"} | ({"round_trip": "boolean"} if round_trip else {})
    kept = docs.drop(*new)
    place = kept.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, back = encoder(model)
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                ids, same, size = [], [], 0
                while start + len(ids) < batch.num_rows and size < SLICE_IDS:
                    text = batch.column(place)[start + len(ids)].as_py()
                    ids.append(None if text is None else run(text))
                    size += 0 if text is None else len(ids[-1])
                    if round_trip:
                        same.append(text is None or back(ids[-1]) == normalised(text))
                ends = np.cumsum([0, *(0 if i is None else len(i) for i in ids)])
                flat = np.concatenate([np.zeros(0, np.int32), *(i for i in ids if i is not None)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()), mask=pa.array([i is None for i in ids]))
                columns = [*batch.slice(start, len(ids)).columns, lists, *([pa.array(same)] if round_trip else [])]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *new])
                start += len(ids)

    schema = T.StructType([*kept.schema.fields, *T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in new.items())).fields])
    return kept.mapInArrow(encode, schema)


def decoded(rows: DataFrame, ids_col: str = "piece_ids", out_col: str = "text", model_path: str | None = None) -> DataFrame:
    """The rows of ``rows`` with the text of their ids; null ids give null."""
    with open(model_path or default_model(), "rb") as f:
        model = f.read()

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        run = encoder(model)[1]
        for part in ids:
            yield pd.Series([None if i is None else run(np.asarray(i, np.int64)) for i in part], dtype=object)

    return rows.withColumn(out_col, decode(F.col(ids_col)))
