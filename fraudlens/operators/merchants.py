"""Merchant names: spellings that may be one merchant, and days of unusual volume.

A merchant is its name as the acquirer sends it, trimmed, with runs of spaces as one and
in lower case (``reports.normalized_merchant``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.reports import normalized_merchant
from fraudlens.plans.workspace import stored

#: Two names are alike up to this many edits for each character of the longer one.
EDITS_PER_CHARACTER = (3, 20)
#: Letters in a group.
GROUP = 3
#: Longer names have too many common groups and are compared directly.
LONG = 128
#: Long names of similar length that are compared with so many others at a time.
OWN, OTHERS = 400, 4000
#: Letters of a piece: one bit of an integer each.
PIECE = 64


def merchant_counts(staged: DataFrame) -> DataFrame:
    """(merchant, payments) for every merchant with a name."""
    named = staged.select(normalized_merchant().alias("merchant")).where("merchant != ''")
    return named.groupBy("merchant").agg(F.count("*").alias("payments"))


def _edits_of_piece(piece: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The least edits that turn ``piece`` into any part of each text (a column of ``texts``).

    Myers' bit-parallel search: an integer holds the differences between neighbouring rows
    of the table of distances, so a letter of all texts takes a few operations.
    """
    masks = np.zeros(256, np.uint64)
    np.bitwise_or.at(masks, piece, np.uint64(1) << np.arange(PIECE, dtype=np.uint64))
    one, top = np.uint64(1), np.uint64(PIECE - 1)
    more, less = np.full(texts.shape[1], ~np.uint64(0)), np.zeros(texts.shape[1], np.uint64)
    edits = np.full(texts.shape[1], PIECE, np.uint64)
    least = edits.copy()
    for letters in texts:
        same = masks[letters]
        across = (((same & more) + more) ^ more) | same
        up, down = less | ~(across | more), more & across
        edits += up >> top
        edits -= down >> top
        np.minimum(least, edits, out=least)
        same |= less
        up <<= one
        down <<= one
        more, less = down | ~(same | up), up & same
    return least.astype(np.int64)


def maybe_alike(name: np.ndarray, texts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which ``texts`` may be within the allowed edits of ``name``, which is no longer than they are.

    The edits of a name are at least those of its pieces, each wherever it fits best. Few
    pieces show that two names are unlike, so the rest isn't looked at. Letters are numbers
    below 256. Different letters may share one, which can only make names more alike.
    """
    edits, characters = EDITS_PER_CHARACTER
    left, found, most = np.arange(len(sizes)), np.zeros(len(sizes), np.int64), sizes * edits // characters
    for at in range(0, len(name) - PIECE + 1, PIECE):
        if not len(left):
            break
        # With more letters put in or left out before the piece, the names would end too far apart.
        back, ahead = int((most - sizes + len(name)).max()) // 2, int((most + sizes - len(name)).max()) // 2
        found = found + _edits_of_piece(name[at : at + PIECE], texts[max(0, at - back) : at + PIECE + ahead])
        kept = found <= most
        if not kept.all():
            left, found, most, sizes, texts = left[kept], found[kept], most[kept], sizes[kept], texts[:, kept]
    return left


def _compared(names: pd.DataFrame) -> pd.DataFrame:
    """(merchant, other_merchant) of the names marked ``own`` and longer ones that may be alike."""
    names = names.sort_values(["size", "merchant"], ignore_index=True)
    own, others = names[names["own"]], names[~names["own"]]
    edits, characters = EDITS_PER_CHARACTER
    sizes, merchants = others["size"].to_numpy(np.int64), others["merchant"].to_numpy()
    texts = np.zeros((int(sizes.max(initial=0)), len(others) if len(own) else 0), np.intp)
    letters = lambda name: np.frombuffer(name.encode("utf-32-le", "surrogatepass"), "<u4") & 255
    for k in range(texts.shape[1]):
        texts[: sizes[k], k] = letters(merchants[k])
    out = []
    for name, size in zip(own["merchant"], own["size"]):
        low, high = np.searchsorted(sizes, [size, size * characters // (characters - edits) + 1])
        near = low + maybe_alike(letters(name), texts[:, low:high], sizes[low:high])
        out += [(name, merchants[k]) for k in near if (sizes[k], merchants[k]) > (size, name)]
    return pd.DataFrame(out, columns=["merchant", "other_merchant"])


def _long_pairs(names: DataFrame) -> DataFrame:
    """(merchant, other_merchant) of all long names that may be alike.

    Partners have similar lengths, so names are put into bands of lengths, and only one
    band and the next are compared. A band is dealt into parts, and each pair of parts is a group.
    """
    # A band spans more than the allowed difference in length.
    band = F.floor(F.log("size") / F.log(F.lit(1.2))).cast("int")
    names = names.where(F.col("size") > LONG).select("merchant", "size", band.alias("band"))
    bands, largest = names.groupBy("band").count().agg(F.count("*"), F.coalesce(F.max("count"), F.lit(0))).first()
    own, others = -(-largest // OWN) or 1, -(-largest // OTHERS) or 1
    part = lambda parts: F.pmod(F.xxhash64("merchant"), F.lit(parts)).cast("int")
    place = lambda band, one, two, own: F.struct(band.alias("band"), one.alias("one"), two.alias("two"), F.lit(own).alias("own"))
    each, band = lambda parts: F.sequence(F.lit(0), F.lit(parts - 1)), F.col("band")
    places = F.concat(
        F.transform(each(others), lambda k: place(band, part(own), k, True)),
        F.transform(each(own), lambda k: place(band, k, part(others), False)),
        F.transform(each(own), lambda k: place(band - 1, k, part(others), False)),
    )
    dealt = names.select("merchant", "size", F.explode(places).alias("p")).select("merchant", "size", "p.*")
    # Groups are small but take long, so they get tasks of their own.
    dealt = dealt.repartition(2 * (bands + 1) * own * others, "band", "one", "two")
    return dealt.groupBy("band", "one", "two").applyInPandas(_compared, "merchant string, other_merchant string")


def _short_pairs(names: DataFrame) -> DataFrame:
    """(merchant, other_merchant) of names that may be alike, at least one of them not long.

    An edit changes three groups of three letters at most. So of two names with up to ``k``
    edits between them, both have one of the other's groups among their own ``3 k + 1``
    rarest. Names meet on those only: no pair is missed, and common groups of letters bring
    nobody together.
    """
    edits, characters = EDITS_PER_CHARACTER
    # The longest partner of a name sets how many edits it must allow for.
    allowed = F.floor(F.floor(F.col("size") * characters / (characters - edits)) * edits / characters)
    names = names.where(F.col("size") <= LONG * characters // (characters - edits))
    names = names.withColumn("allowed", allowed).where("allowed > 0")
    names = stored(names.withColumn("name", F.monotonically_increasing_id()), "names")
    groups = F.transform(F.sequence(F.lit(1), F.col("size") - (GROUP - 1)), lambda k: F.substring("merchant", k, F.lit(GROUP)))
    each = names.select("name", "size", "allowed", F.posexplode(groups).alias("at", "group"))
    # A name's second "ana" is another group than its first.
    each = each.withColumn("nth", F.row_number().over(Window.partitionBy("name", "group").orderBy("at"))).drop("at")
    each = stored(each, "letter_groups")
    common = each.groupBy("group", "nth").agg(F.count("*").alias("names"))
    rarest = Window.partitionBy("name").orderBy("names", "group", "nth")
    rare = each.join(common, ["group", "nth"]).withColumn("rank", F.row_number().over(rarest))
    rare = stored(rare.where(F.col("rank") <= GROUP * F.col("allowed") + 1).select("group", "nth", "name", "size"), "rare_groups")

    other = rare.select("group", "nth", F.col("name").alias("other"), F.col("size").alias("other_size"))
    near = characters * F.abs(F.col("size") - F.col("other_size")) <= edits * F.greatest("size", "other_size")
    near = near & (F.least("size", "other_size") <= LONG)
    met = rare.join(other, ["group", "nth"]).where((F.col("name") < F.col("other")) & near).select("name", "other").distinct()
    two = names.select(F.col("name").alias("other"), F.col("merchant").alias("other_merchant"))
    return met.join(names.select("name", "merchant"), "name").join(two, "other").select("merchant", "other_merchant")


def alike_names(names: DataFrame) -> DataFrame:
    """(merchant_a, merchant_b, edits, longer) of all different names within the allowed edits.

    Most pairs are ruled out without comparing them letter by letter. The edit distance of
    the others is exact.
    """
    edits, characters = EDITS_PER_CHARACTER
    names = stored(names.select("merchant").distinct().withColumn("size", F.char_length("merchant")), "merchant_names")
    pairs = _short_pairs(names).unionByName(_long_pairs(names))
    pairs = pairs.withColumn("longer", F.greatest(F.char_length("merchant"), F.char_length("other_merchant")))
    most = F.floor(F.col("longer") * edits / characters).cast("int")
    pairs = pairs.withColumn("most", most).withColumn("edits", F.expr("levenshtein(merchant, other_merchant, most)"))
    return pairs.where("edits >= 0").select(
        F.least("merchant", "other_merchant").alias("merchant_a"), F.greatest("merchant", "other_merchant").alias("merchant_b"), "edits", "longer"
    )


def merchant_aliases(staged: DataFrame) -> DataFrame:
    """Pairs of merchants whose names differ in at most 15% of their characters."""
    counts = stored(merchant_counts(staged), "merchant_counts")
    payments = lambda side: counts.select(F.col("merchant").alias(f"merchant_{side}"), F.col("payments").alias(f"payments_{side}"))
    pairs = alike_names(counts).join(payments("a"), "merchant_a").join(payments("b"), "merchant_b")
    similarity = F.lit(1.0) - F.col("edits") / F.col("longer")
    return pairs.select("merchant_a", "merchant_b", "edits", similarity.alias("similarity"), "payments_a", "payments_b")


def merchant_volume_anomalies(staged: DataFrame, weeks: int = 8, limit: float = 3.0) -> DataFrame:
    """Days on which a merchant had far more or fewer payments than on the preceding equal weekdays.

    Payments are first counted per merchant and day. A merchant's series then runs from its
    first day to the latest day of all payments, and days without payments count 0. A day's
    baseline is the median of the equal weekdays of the ``weeks`` weeks before it, and days
    with fewer are left out. Each count is sent to the days that it is a baseline for, so no
    series is held as a whole; days for which nothing was sent had no payments in all weeks
    and can't be unusual.
    """
    day = F.col("transaction_timestamp").cast("date")
    counted = staged.groupBy(normalized_merchant().alias("merchant"), day.alias("day")).agg(F.count("*").alias("payments"))
    counted = stored(counted, "merchant_days")
    last = counted.agg(F.max("day")).scalar()
    daily = counted.where("merchant != ''")
    first = daily.groupBy("merchant").agg(F.min("day").alias("first_day"))

    sent = daily.select("merchant", F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks)), lambda k: F.struct(
        F.date_add(F.col("day"), (k * 7).cast("int")).alias("day"), k.alias("week"), F.col("payments").alias("payments")
    ))).alias("s")).select("merchant", "s.*")
    per_day = sent.where(F.col("day") <= last).groupBy("merchant", "day").agg(
        F.coalesce(F.sum(F.when(F.col("week") == 0, F.col("payments"))), F.lit(0).cast("bigint")).alias("payments"),
        F.sort_array(F.collect_list(F.when(F.col("week") > 0, F.col("payments")))).alias("known"),
    )
    full = per_day.join(first, "merchant").where(F.date_add("first_day", 7 * weeks) <= F.col("day"))
    # Weeks that sent nothing had no payments.
    before = F.concat(F.array_repeat(F.lit(0).cast("bigint"), weeks - F.size("known")), F.col("known"))
    full = full.withColumn("before", before).withColumn("baseline", _median("before", weeks))
    full = full.withColumn("apart", F.sort_array(F.transform("before", lambda c: F.abs(c - F.col("baseline")))))
    spread = F.greatest(F.lit(1.0), F.sqrt("baseline"), F.lit(1.4826) * _median("apart", weeks))
    deviation = (F.col("payments") - F.col("baseline")) / spread
    return full.select("merchant", "day", "payments", "baseline", deviation.alias("deviation")).where(F.abs("deviation") > limit)


def _median(sorted_values: str, size: int) -> Column:
    """Median of a sorted array of ``size`` values."""
    return (F.get(F.col(sorted_values), F.lit((size - 1) // 2)) + F.get(F.col(sorted_values), F.lit(size // 2))) / 2
