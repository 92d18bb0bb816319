"""Per-card payment history without one partition per card.

The three detectors need, for every payment of a card at time ``t``:

* the card's previous payment (no time limit), ordered by time then id;
* count and sum of amounts in the recent frame ``[t - S, t]`` (S = 60 s);
* count, sum and sum of squares of amounts in the baseline frame
  ``[t - L, t - G]`` (L = 30 days, G = 1 s).

A plain ``Window.partitionBy(card)`` puts every payment of a card into one
task, and a sliding frame re-aggregates the whole frame for each row. One
corporate card can hold a large share of all payments, so that plan has
neither bounded memory nor linear time. This operator instead:

1. partitions by ``(card, bucket)``. A card with a bounded number of payments
   (``busy_card_payments``) has a single bucket and is moved once, as it is. The
   time of a busier card is cut into buckets of ``B`` seconds (default 60), and each
   of its payments is also copied, as context, into the next bucket (``near``) and
   into the bucket ``L / B`` later (``far``). A partition therefore holds a bounded
   number of payments or those of three buckets, however many the card has in total.
2. turns each frame into a difference of two running totals
   (``RANGE BETWEEN UNBOUNDED PRECEDING AND x``), which Spark maintains
   incrementally. Totals are kept in decimals so the difference is exact.
3. adds the buckets that lie strictly between the far and near buckets from a
   per-(card, bucket) summary of busy cards, whose own running totals are bounded by
   the number of buckets a card spans, not by its payments. The same summary
   gives the last payment before a bucket, for a bucket's first row.

The result is exact for any data and needs no skew hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.config import DEFAULT_CONFIG, RiskConfig
from fraudlens.functions.timecols import epoch_micros

# Amounts are totalled in millionths, as whole decimals: no product or sum of
# them is ever rounded, so a flat history has a deviation of exactly zero.
UNIT = 1_000_000
VALUE_DEC = "decimal(38,0)"
SQUARE_DEC = "decimal(38,0)"
# Amounts below this magnitude are held exactly; their squares fit 34 digits.
EXACT_LIMIT = 1e11

OWN, NEAR, FAR = 2, 1, 0

PREV_FIELDS = ("_us", "transaction_id", "transaction_timestamp", "city", "latitude", "longitude")


def _bucket(us_col: str, bucket_us: int) -> F.Column:
    return F.expr(f"({us_col} - pmod({us_col}, {bucket_us})) div {bucket_us}")


def _zero_if_null(c: F.Column, dtype: str = "bigint") -> F.Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def _with_time(payments: DataFrame, key: str, cfg: RiskConfig) -> DataFrame:
    # Few cards can be busy: at most one for each ``busy_card_payments`` payments.
    busy = payments.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > cfg.busy_card_payments)
    busy = F.broadcast(busy.select(key, F.lit(True).alias("_busy")))
    # Payments without a card have no common history, so they count as busy.
    cut = F.col("_busy").isNotNull() | F.col(key).isNull()
    return (
        payments.join(busy, key, "left")
        .withColumn("_us", epoch_micros("transaction_timestamp"))
        .withColumn("_b", F.when(cut, _bucket("_us", cfg.bucket_us)))
        .drop("_busy")
        .withColumn("_v", F.when(F.abs(F.col("amount")) < F.lit(EXACT_LIMIT), (F.col("amount").try_cast("decimal(18,6)") * UNIT).cast("decimal(18,0)")))
        # Amounts outside the exact range (NaN, infinities, 100 billion or more)
        # make a frame's statistics NaN, as double arithmetic would for NaN;
        # they are counted apart, so no value can overflow the decimal totals.
        .withColumn("_x", F.when(F.col("_v").isNull() & F.col("amount").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    )


def _frames(w_order: Window, w_time: Window, cfg: RiskConfig, lagged: F.Column) -> list[F.Column]:
    """The previous row and the running totals whose differences give the frames."""
    S, L, G = cfg.velocity_us, cfg.baseline_us, cfg.baseline_gap_us

    def upto(expr: F.Column, upper: int) -> F.Column:
        """Sum of expr over the rows with time <= t + upper (upper <= 0)."""
        return F.sum(expr).over(w_time.rangeBetween(Window.unboundedPreceding, upper))

    one = F.lit(1).cast("bigint")
    v, sq, x = F.col("_v"), F.col("_v") * F.col("_v"), F.col("_x")
    return [
        F.lag(lagged).over(w_order).alias("_lag"),
        # recent frame [t - S, t]: rows up to t minus rows before t - S
        upto(one, 0).alias("_c_le_t"),
        upto(one, -(S + 1)).alias("_c_lt_ts"),
        upto(v, 0).alias("_s_le_t"),
        upto(v, -(S + 1)).alias("_s_lt_ts"),
        upto(x, 0).alias("_x_le_t"),
        upto(x, -(S + 1)).alias("_x_lt_ts"),
        # baseline frame [t - L, t - G]: rows up to t - G minus rows before t - L
        upto(one, -G).alias("_c_le_tg"),
        upto(one, -(L + 1)).alias("_c_lt_tl"),
        upto(v, -G).alias("_s_le_tg"),
        upto(v, -(L + 1)).alias("_s_lt_tl"),
        upto(sq, -G).alias("_q_le_tg"),
        upto(sq, -(L + 1)).alias("_q_lt_tl"),
        upto(x, -G).alias("_x_le_tg"),
        upto(x, -(L + 1)).alias("_x_lt_tl"),
    ]


def _finish(framed: DataFrame, columns: list[str], prev: dict[str, F.Column],
            middle: dict[str, F.Column], frames: tuple[str, ...]) -> DataFrame:
    """Output columns from the running totals, the previous row and the middle buckets."""
    z = _zero_if_null
    finished = framed.select(
        *columns,
        "_us",
        prev["transaction_id"].alias("prev_transaction_id"),
        prev["transaction_timestamp"].alias("prev_timestamp"),
        prev["city"].alias("prev_city"),
        prev["latitude"].alias("prev_latitude"),
        prev["longitude"].alias("prev_longitude"),
        prev["_us"].alias("_prev_us"),
        (z(F.col("_c_le_t")) - z(F.col("_c_lt_ts"))).alias("recent_count"),
        (z(F.col("_s_le_t"), VALUE_DEC) - z(F.col("_s_lt_ts"), VALUE_DEC)).alias("recent_sum"),
        (z(F.col("_c_le_tg")) - z(F.col("_c_lt_tl")) + middle["n"]).alias("baseline_count"),
        (z(F.col("_s_le_tg"), VALUE_DEC) - z(F.col("_s_lt_tl"), VALUE_DEC) + middle["s"]).alias("baseline_sum"),
        (z(F.col("_q_le_tg"), SQUARE_DEC) - z(F.col("_q_lt_tl"), SQUARE_DEC) + middle["q"]).alias("baseline_sumsq"),
        (z(F.col("_x_le_t")) - z(F.col("_x_lt_ts"))).alias("recent_nonfinite"),
        (z(F.col("_x_le_tg")) - z(F.col("_x_lt_tl")) + middle["x"]).alias("baseline_nonfinite"),
    )
    unknown = [f for f in finished.schema.fields if f.name.startswith(("recent_", "baseline_")) and f.name.split("_")[0] not in frames]
    return finished.withColumns({f.name: F.lit(None).cast(f.dataType) for f in unknown})


def _per_bucket(base: DataFrame, columns: list[str], key: str, cfg: RiskConfig, frames: tuple[str, ...]) -> DataFrame:
    """Frames over partitions of one card's payments: all of them, or those of three buckets."""
    FB = cfg.baseline_buckets
    payload = [c for c in base.columns if c not in ("_b", key, "_us", "_v", "_x")]

    # Per (card, bucket) summary: totals and the bucket's last payment,
    # aggregated map-side before its shuffle.
    summary = base.where(F.col("_b").isNotNull()).groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_v").alias("_s"),
        F.sum(F.col("_v") * F.col("_v")).alias("_q"),
        F.sum("_x").alias("_nx"),
        F.max(F.struct(*[F.col(c) for c in PREV_FIELDS])).alias("_last"),
    )
    wb = Window.partitionBy(key).orderBy("_b")
    inner_hi = wb.rangeBetween(Window.unboundedPreceding, -2)
    inner_lo = wb.rangeBetween(Window.unboundedPreceding, -FB)
    summary = summary.select(
        key,
        F.col("_b").alias("_pb"),
        *[
            (_zero_if_null(F.sum(c).over(inner_hi), t) - _zero_if_null(F.sum(c).over(inner_lo), t)).alias("_m" + c)
            for c, t in (("_n", "bigint"), ("_s", VALUE_DEC), ("_q", SQUARE_DEC), ("_nx", "bigint"))
        ],
        F.last("_last").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_bucket_last"),
    )

    # Each payment as its own row and as context for the near and far buckets, as far as the frames reach.
    shifts = {OWN: 0} | ({NEAR: 1} if frames else {}) | ({FAR: FB} if "baseline" in frames else {})
    roles = F.array(*[F.struct(F.lit(role).alias("role"), (F.col("_b") + shift).alias("pb")) for role, shift in shifts.items()])
    roles = F.when(F.col("_b").isNull(), F.slice(roles, 1, 1)).otherwise(roles)
    halo = base.select(key, "_us", "_v", "_x", *payload, F.explode(roles).alias("_r")).select(
        key,
        "_us",
        "_v",
        "_x",
        F.col("_r.role").alias("_role"),
        F.col("_r.pb").alias("_pb"),
        *[F.when(F.col("_r.role") == OWN, F.col(c)).alias(c) for c in payload],
    )
    w_order = Window.partitionBy(key, "_pb").orderBy("_us", "transaction_id")
    w_time = Window.partitionBy(key, "_pb").orderBy("_us")
    lagged = F.struct(F.col("_role"), *[F.col(c) for c in PREV_FIELDS])
    framed = halo.select(*halo.columns, *_frames(w_order, w_time, cfg, lagged))
    own = framed.filter(F.col("_role") == OWN).join(summary, [key, "_pb"], "left")

    in_bucket = F.col("_lag._role") == OWN
    prev = {
        c: F.when(in_bucket, F.col("_lag." + c)).otherwise(F.col("_prev_bucket_last." + c))
        for c in PREV_FIELDS
    }
    middle = {
        "n": _zero_if_null(F.col("_m_n")),
        "s": _zero_if_null(F.col("_m_s"), VALUE_DEC),
        "q": _zero_if_null(F.col("_m_q"), SQUARE_DEC),
        "x": _zero_if_null(F.col("_m_nx")),
    }
    return _finish(own, columns, prev, middle, frames)


def card_history(payments: DataFrame, config: RiskConfig = DEFAULT_CONFIG,
                 key: str = "user_id", frames: tuple[str, ...] = ("recent", "baseline")) -> DataFrame:
    """Attach previous-payment fields and recent/baseline frame totals.

    Input: staged payments (non-null ``transaction_id``, ``user_id``,
    ``transaction_timestamp`` and ``amount``). Output: the input columns plus
    ``_us`` (event time in microseconds), ``prev_transaction_id``,
    ``prev_timestamp``, ``prev_city``, ``prev_latitude``, ``prev_longitude``,
    ``_prev_us``, ``recent_count``, ``recent_sum``, ``baseline_count``,
    ``baseline_sum`` and ``baseline_sumsq`` (decimals, of amounts in ``UNIT``s), and ``recent_nonfinite``
    and ``baseline_nonfinite``, the number of NaN or infinite amounts in each
    frame (left out of the sums). Name only the ``frames`` that are needed: the columns of
    others are null, and payments aren't copied for them.
    """
    return _per_bucket(_with_time(payments, key, config), payments.columns, key, config, frames)
