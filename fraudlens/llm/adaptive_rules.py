"""Quality rules whose limits follow each language and source.

Documents are measured, the measures are gathered in quantile sketches per language
and source, and a document goes if a measure lies far outside of what its peers show.
A sketch counts values in logarithmic bins: sketches merge by adding their counts, in
any order and with the same result, and a quantile is off by one percent at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.storage import stored
from fraudlens.llm.words import repeated_words, word_hashes

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")

#: Measure, its numerator and denominator, and how far it may always lie above its peers.
MEASURES = (
    ("symbols", "n_symbols", "n_words", 0.12),
    ("word_length", "word_chars", "n_words", 4.0),
    ("repeats", "n_repeat_words", "n_words", 0.4),
    ("repeated_lines", "n_dup_lines", "n_lines", 0.35),
    ("capitals", "n_capitals", "word_chars", 0.25),
)
#: Allowances by which a source's fence may exceed its language's.
SOURCE_STYLE = 2
GAMMA = math.log(1.02)
ZERO_BIN = -100_000


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a text; all 0 for null."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode("utf-8", "surrogatepass")
    words = word_hashes(text)
    without = lambda drop: len(data) - len(data.translate(None, drop))
    lines = [x for x in data.split(b"\n") if x.strip()]
    return len(words), len(text) - without(SPACES), without(SYMBOLS), len(lines) - len(set(lines)), repeated_words(words, 3), without(CAPITALS), len(lines)


def limits(measured: DataFrame, reach: float) -> DataFrame:
    """(lang, source, measure, most): the upper fence of every language and source, and of every language.

    ``measured`` has lang, source and a map of measures. The fence lies ``reach`` times
    the distance of the quartiles above the upper one. The upper quartile counts as no
    farther above the median than the lower one lies below it, so that bad documents
    don't move a fence unless they are the greater part. A language's rows have the
    source null and ``whole`` true; in its sketch all of its sources weigh the same.
    """
    value = F.col("value")
    bins = F.when(value > 0, F.ceil(F.log("value") / GAMMA).cast("int")).otherwise(ZERO_BIN)
    by_source = (
        measured.select("lang", "source", F.explode("measures").alias("measure", "value"))
        .groupBy("lang", "source", "measure", bins.alias("bin"))
        .agg(F.count("*").alias("n"))
        .withColumn("whole", F.lit(False))
    )
    part = by_source.withColumn("n", F.col("n") / F.sum("n").over(Window.partitionBy("lang", "source", "measure")))
    by_lang = part.groupBy("lang", "measure", "bin").agg(F.sum("n").alias("n")).withColumns({"source": F.lit(None).cast("string"), "whole": F.lit(True)})
    group = Window.partitionBy("lang", "source", "whole", "measure")
    rank = F.sum("n").over(group.orderBy("bin")) / F.sum("n").over(group)
    middle = F.when(F.col("bin") == ZERO_BIN, 0.0).otherwise(F.exp((F.col("bin") - 0.5) * GAMMA))
    # parts of sources add up in any order, so a rank may be off in its last digits
    quartile = lambda q: F.min(F.when(F.col("rank") >= q - 1e-9, F.col("middle")))
    low, upper = quartile(0.25), F.least(quartile(0.75), 2 * quartile(0.5) - quartile(0.25))
    return (
        by_source.unionByName(by_lang)
        .withColumns({"rank": rank, "middle": middle})
        .groupBy("lang", "source", "whole", "measure")
        .agg((upper + reach * (upper - low)).alias("most"))
    )


def judged(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    reach: float = 3.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    Fixed rules come first: fewer than 50 words, or over half of the words in repeated
    3-word windows, fail. Of the rest, a document is dropped if one of the ``MEASURES``
    exceeds both the fence of its language and source and the fence of its language, each
    plus the measure's allowance, so that neither a small source nor one with a style of
    its own loses good documents. The first fence counts up to ``SOURCE_STYLE`` allowances
    above the second, so that a source of bad documents doesn't set its own standard. Null languages and sources are groups of their own;
    null and blank texts fail for want of words.
    """

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS))
    def counted(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in text], columns=list(COUNTS))

    rows = docs.select(
        *(F.col(c).alias(c.split(".")[-1]) for c in keep),
        F.col(lang_col).cast("string").alias("_lang"),
        F.col(source_col).cast("string").alias("_source"),
        counted(F.col(text_col)).alias("_n"),
    )
    rows = stored(rows, "measured")
    count = lambda c: F.col(f"_n.{c}")
    failed = (count("n_words") < 50) | (100 * count("n_repeat_words") > 50 * count("n_words"))
    measure = lambda a, b: F.coalesce(F.try_divide(count(a), count(b)), F.lit(0.0))
    measures = F.map_from_arrays(F.array(*(F.lit(m) for m, *_ in MEASURES)), F.array(*(measure(a, b) for _, a, b, _ in MEASURES)))
    measured = rows.where(~failed).select(F.col("_lang").alias("lang"), F.col("_source").alias("source"), measures.alias("measures"))

    fences = stored(limits(measured, reach), "limits")
    wide = fences.groupBy("lang", "source", "whole").agg(F.map_from_entries(F.collect_list(F.struct("measure", "most"))).alias("most"))
    own = wide.where("not whole").select(F.col("lang").alias("l1"), F.col("source").alias("s1"), F.col("most").alias("own"))
    lang = wide.where("whole").select(F.col("lang").alias("l2"), F.col("most").alias("all"))
    own, lang = stored(own, "source_limits"), stored(lang, "language_limits")

    def within(name: str, a: str, b: str, allowance: float) -> Column:
        own, lang = F.col("own")[name], F.col("all")[name]
        return measure(a, b) <= F.greatest(F.least(own, lang + SOURCE_STYLE * allowance), lang) + allowance

    fits = F.lit(True)
    for m in MEASURES:
        fits = fits & within(*m)
    return (
        rows.join(own, F.col("_lang").eqNullSafe(F.col("l1")) & F.col("_source").eqNullSafe(F.col("s1")), "left")
        .join(lang, F.col("_lang").eqNullSafe(F.col("l2")), "left")
        .select(*(c.split(".")[-1] for c in keep), *(count(c).alias(c) for c in COUNTS[:5]), failed.alias("base_failed"), (~failed & fits).alias("kept"), *(count(c).alias(c) for c in COUNTS[5:]))
    )
