"""A quality classifier learned without labels.

Simple labellers vote on each document: good, bad or nothing. How often each pattern
of votes occurs is all that expectation-maximisation needs to estimate how reliable
every labeller is, and so how likely a document with a pattern is good. These
likelihoods label a sample on which a linear scorer over hashed features is trained.
The scorer then judges every document, also where the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.words import mix, repeated_words, word_hashes

#: A measure up to the first value votes good, from the second on bad, and between them nothing.
LABELLERS = {
    "capitals": (0.2, 0.5),
    "symbols": (0.05, 0.3),
    "shouts": (0.1, 0.4),
    "stutter": (0.05, 0.3),
    "repeats": (0.3, 0.9),
    "sentence_words": (60, 200),
}
GOOD, NONE, BAD = 0, 1, 2
FEATURES = 1024

#: Characters by kind: those of a kind look alike to the scorer.
_KINDS = np.full(256, 1, np.int64)
for _n, _chars in enumerate([b" \t\r\v\f", b"\n", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b".", b",;:", b"!", b"?", b"'\"()-", b"|", b"#*$%&", b"<>=/\\{}[]_~^`@+"], 2):
    _KINDS[list(_chars)] = _n
_BUCKET = (mix(np.arange(16**3, dtype=np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
#: Ends of sentences outside of ASCII: Devanagari, Chinese and Japanese, Arabic and Urdu, Armenian, Ethiopic, Burmese and Khmer.
SENTENCE_ENDS = "।॥。！？؟۔։።။។"


def measures(text: str | None) -> np.ndarray | None:
    """What the labellers look at, in their order; None for a text without words."""
    words = word_hashes(text)
    if not len(words):
        return None
    data = text.encode("utf-8", "surrogatepass")
    count = lambda chars: len(data) - len(data.translate(None, chars))
    letters = count(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), count(b"abcdefghijklmnopqrstuvwxyz")
    n = len(words)
    return np.array([
        letters[0] / max(1, sum(letters)),
        count(b"#*$%&|<>{}=\\^~") / n,
        count(b"!?") / n,
        (words[1:] == words[:-1]).sum() / n,
        repeated_words(words, 3) / n,
        n / max(1, count(b".!?") + sum(map(text.count, SENTENCE_ENDS))),
    ])


def votes(m: np.ndarray | None) -> list[int]:
    if m is None:
        return [NONE] * len(LABELLERS)
    return [GOOD if x <= good else BAD if x >= bad else NONE for x, (good, bad) in zip(m, LABELLERS.values())]


def features(text: str | None, m: np.ndarray | None) -> np.ndarray:
    """Hashed counts of runs of three character kinds, and of each measure's order of magnitude."""
    kinds = _KINDS[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    grams = _BUCKET[kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]] if len(kinds) > 2 else kinds[:0]
    out = np.sqrt(np.bincount(grams, minlength=FEATURES) / max(1, len(grams)))
    if m is not None:
        steps = np.clip(np.log2(m + 1e-3).astype(int) + 10, 0, 31)
        at = mix((np.arange(len(m)) * 32 + steps + 2**20).astype(np.uint64)) % np.uint64(FEATURES)
        np.add.at(out, at.astype(np.int64), 0.3)
    return out


def fit_labellers(patterns: list[tuple[list[int], int]], steps: int = 200, false_alarms: float = 0.004) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation-maximisation over (votes, documents) patterns.

    Returns the likelihood that each pattern is good, each labeller's chance of every vote
    for good and for bad documents, and the share of good ones. Votes are taken as
    independent once the quality is known. It starts from good for patterns without a
    bad vote. A labeller calls at most the share ``false_alarms`` of good documents bad:
    without that bound, a kind of bad document that one labeller alone notices would
    pass for good.
    """
    v, n = np.array([p for p, _ in patterns]), np.array([c for _, c in patterns], float)
    cast = np.stack([v == k for k in (GOOD, NONE, BAD)], axis=2).astype(float)
    good = np.where((v == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(steps):
        weight = np.stack([good * n, (1 - good) * n])
        share = (weight.sum(axis=1) + 1) / (n.sum() + 2)
        chance = (np.einsum("cp,pjk->cjk", weight, cast) + 0.1) / (weight.sum(axis=1)[:, None, None] + 0.3)
        excess = np.maximum(chance[0, :, BAD] - false_alarms, 0)
        chance[0, :, BAD] -= excess
        chance[0, :, GOOD] += excess
        log = np.log(share)[:, None] + np.einsum("pjk,cjk->cp", cast, np.log(chance))
        new = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return good, chance, share


def fit_scorer(x: np.ndarray, good: np.ndarray, steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights and, last, the offset of a logistic regression on likelihoods as labels."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    # both classes weigh the same, however rare bad documents are
    weight = good / max(good.sum(), 1e-9) + (1 - good) / max((1 - good).sum(), 1e-9)
    w, speed, size = np.zeros((3, x.shape[1]))
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(np.float32), -50, 50)))
        g = (weight * (p - good)).astype(np.float32) @ x + decay * w
        speed, size = 0.9 * speed + 0.1 * g, 0.99 * size + 0.01 * g * g
        w = w - 0.2 * (speed / (1 - 0.9**t)) / (np.sqrt(size / (1 - 0.99**t)) + 1e-8)
    return w


def quality_scorer(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample: int = 8000):
    """Learn from ``docs`` and return a function from a text column to the likelihood that it is good.

    Votes of all documents are counted; the scorer is fitted on about ``sample`` documents
    drawn by hash. Texts without words score 0. With no documents, everything else scores 1.
    """

    @F.pandas_udf("array<int>")
    def voted(text: pd.Series) -> pd.Series:
        return pd.Series([votes(measures(t)) for t in text], dtype=object)

    counts = docs.groupBy(voted(F.col(text_col)).alias("votes")).count().collect()  # 3 ** labellers rows at most
    patterns = sorted((list(r["votes"]), r["count"]) for r in counts)
    if not patterns:
        return lambda text: F.when(F.trim(text) != "", 1.0).otherwise(0.0)
    likely = {tuple(p): g for (p, _), g in zip(patterns, fit_labellers(patterns)[0])}
    part = min(1.0, sample / sum(n for _, n in patterns))

    @F.pandas_udf("x binary, good double")
    def labelled(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            m = measures(t)
            rows.append((features(t, m).astype(np.float32).tobytes(), likely[tuple(votes(m))]))
        return pd.DataFrame(rows, columns=["x", "good"])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"x": [], "good": []})])
        if len(rows):
            x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(len(rows), -1)
            yield pd.DataFrame({"weights": [fit_scorer(x, rows["good"].to_numpy())]})

    draw = F.shiftrightunsigned(F.xxhash64(F.lit(5), F.col(id_col), F.col(text_col)), 11) * F.lit(2.0**-53)
    drawn = docs.where((draw < part) & F.col(text_col).isNotNull()).select(labelled(F.col(text_col)).alias("r")).select("r.*")
    fitted = drawn.repartition(1).mapInPandas(fit, "weights array<double>").collect()
    weights = np.array(fitted[0].weights) if fitted else np.zeros(FEATURES + 1)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        out = []
        for t in text:
            m = measures(t)
            out.append(0.0 if m is None else 1 / (1 + np.exp(-np.clip(features(t, m) @ weights[:-1] + weights[-1], -50, 50))))
        return pd.Series(out, dtype=float)

    return score


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5, **options) -> DataFrame:
    """(id, score, kept) of every row of ``docs``, whatever its other columns; ``least`` is the score to keep."""
    score = quality_scorer(docs, text_col, id_col, **options)
    rows = docs.select(F.col(id_col).alias("id"), score(F.col(text_col)).alias("score"))
    return rows.withColumn("kept", F.col("score") >= least)
