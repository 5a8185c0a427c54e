"""Mergeable per-key summaries and what is derived from them.

A summary holds, per key, the least and greatest value, the exact total and
the count.  It is algebraic: summaries of separate slices (files, batches,
days, stream micro-batches) merge into the summary of the whole by taking
the outer extremes and adding totals and counts.  Means are derived only at
the end, from the merged total and count, never averaged.

Two internal layouts exist:

* **tenths** (``min_t``, ``max_t`` and ``n`` BIGINT, ``sum_t``
  DECIMAL(28,0)) for one-decimal values.  Sums of tenths are exact: each
  value's billions and rest are summed apart, as BIGINT, which is faster than
  decimals and has room for billions of the largest values per key.  The stored layout (``min_value``, ``max_value``
  DECIMAL(18,1), ``total`` DECIMAL(28,1), ``n``) converts to and from it.
* **values** (``min_v``, ``max_v`` DOUBLE, the exact total as ``sum_b``
  billions and ``sum10`` tenths, ``sum_d`` DOUBLE for values too large for
  that, ``n``, ``n_exact``) for values with arbitrary decimals, as the strict
  and lenient parsers produce.

Every aggregation is a plain ``groupBy().agg()`` of built-in functions:
Spark runs a partial aggregation before the shuffle, so a hot key costs one
row per map task in the exchange, not one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import numbers as N

TENTHS_STATE = ("min_t", "max_t", "sum_t", "n")
TOTAL = "decimal(28,0)"
#: Totals are added up in two BIGINT parts, of multiples of this number and of the rest.
PART = 10**9
#: The columns in which ``measurements.parse_lines`` keeps strict and lenient values exactly.
EXACT_PARTS = ("exact10", "billions")
STORED_COLUMNS = ("min_value", "max_value", "total", "n")
STATS_COLUMNS = ("min_value", "mean_value", "max_value")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


# ---------------------------------------------------------------- tenths layout

def summarize_tenths(df: DataFrame, keys: str | Sequence[str] = "station", tenths: str = "tenths",
                     extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: least, greatest and summed tenths and the count of non-null tenths."""
    t = F.col(tenths)
    summary = df.groupBy(*_keys(keys)).agg(
        F.min(t).alias("min_t"), F.max(t).alias("max_t"), F.sum(N.integral_div(t, F.lit(PART))).alias("_high"),
        F.sum(t % PART).alias("_low"), F.count(t).alias("n"), *extra)
    total = (F.col("_high").cast(TOTAL) * PART + F.col("_low")).cast(TOTAL)
    return summary.select(*(total.alias("sum_t") if c == "_low" else F.col(f"`{c}`") for c in summary.columns if c != "_high"))


def merge_tenths(df: DataFrame, keys: str | Sequence[str] = "station", extra: Sequence[Column] = ()) -> DataFrame:
    """Merge tenths summaries: outer extremes, summed totals and counts."""
    return df.groupBy(*_keys(keys)).agg(
        F.min("min_t").alias("min_t"), F.max("max_t").alias("max_t"), F.sum("sum_t").cast(TOTAL).alias("sum_t"),
        F.sum("n").alias("n"), *extra)


def stored_from_tenths(df: DataFrame, keys: str | Sequence[str] = "station") -> DataFrame:
    """Stored layout: DECIMAL(18,1) extremes, DECIMAL(28,1) total, BIGINT count (nulls when n = 0)."""
    has = F.col("n") > 0
    return df.select(
        *_keys(keys),
        F.when(has, N.tenths_to_decimal("min_t", 18)).alias("min_value"),
        F.when(has, N.tenths_to_decimal("max_t", 18)).alias("max_value"),
        F.when(has, N.tenths_to_decimal("sum_t", 28)).alias("total"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def tenths_from_stored(df: DataFrame, keys: str | Sequence[str] = "station") -> DataFrame:
    """Tenths layout from stored summaries; rows with n = 0 add nothing."""
    has = F.col("n") > 0
    return df.select(
        *_keys(keys),
        F.when(has, N.decimal_to_tenths("min_value")).alias("min_t"),
        F.when(has, N.decimal_to_tenths("max_value")).alias("max_t"),
        F.when(has, F.col("total") * 10).cast(TOTAL).alias("sum_t"),
        F.col("n").cast("bigint").alias("n"),
    )


def _zero_seed(min_t: Column, max_t: Column, zero_seeded: bool) -> tuple[Column, Column]:
    if not zero_seeded:
        return min_t, max_t
    return F.least(min_t, F.lit(0)), F.greatest(max_t, F.lit(0))


def stats_from_tenths(df: DataFrame, keys: str | Sequence[str] = "station", zero_seeded: bool = False,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Min, rounded mean and max as DOUBLE for keys with at least one value.

    ``zero_seeded`` reproduces extremes whose running state started at 0:
    min becomes least(min, 0) and max greatest(max, 0); the mean is unchanged.
    """
    lo, hi = _zero_seed(F.col("min_t"), F.col("max_t"), zero_seeded)
    return df.where(F.col("n") > 0).select(
        *_keys(keys),
        N.tenths_to_double(lo).alias("min_value"),
        N.tenths_to_double(N.half_even_tenths("sum_t", "n")).alias("mean_value"),
        N.tenths_to_double(hi).alias("max_value"),
        *keep,
    )


def report_from_tenths(df: DataFrame, key: str = "station", with_count: bool = False, zero_seeded: bool = False,
                       keep: Sequence[str] = ()) -> DataFrame:
    """``station;min;mean;max`` (optionally `` - n``) with the fewest digits, for keys with values."""
    lo, hi = _zero_seed(F.col("min_t"), F.col("max_t"), zero_seeded)
    parts = [F.col(key), N.tenths_text(lo), N.tenths_text(N.half_even_tenths("sum_t", "n")), N.tenths_text(hi)]
    report = F.concat_ws(";", *parts)
    if with_count:
        report = F.concat(report, F.lit(" - "), F.col("n").cast("string"))
    return df.where(F.col("n") > 0).select(*keep, report.alias("report"))


# ---------------------------------------------------------------- values layout

def summarize_values(df: DataFrame, keys: str | Sequence[str] = "station", extra: Sequence[Column] = ()) -> DataFrame:
    """Summary of DOUBLE values (``value``) with their exact total alongside, from ``EXACT_PARTS``."""
    v, exact10 = F.col("value"), F.col("exact10")
    return df.groupBy(*_keys(keys)).agg(
        F.min(v).alias("min_v"), F.max(v).alias("max_v"), F.sum("billions").alias("sum_b"), F.sum(exact10).alias("sum10"),
        F.sum(F.when(exact10.isNull(), v)).alias("sum_d"), F.count(v).alias("n"), F.count(exact10).alias("n_exact"), *extra)


def _with_mean(df: DataFrame) -> DataFrame:
    """Add the mean to one decimal, halves to even: ``_exact`` in tenths, or null where ``_rough`` (a double) has to do.

    Doubles hold no tenths from about 1e15 on.  Only a station with a value of
    1e20 or more has a mean that is not rounded from its exact total.
    """
    n, whole, part, rest = F.col("n").cast("decimal(20,0)"), F.col("_whole"), F.col("_part"), F.col("_rest")
    tenths = F.coalesce("sum10", F.lit(0))
    billions = F.coalesce("sum_b", F.lit(0)).cast("decimal(25,0)") * F.lit(10 * PART).cast("decimal(11,0)")
    # The total in tenths is _whole + _part with _part in [0, 1); dividing by n leaves _rest + _part.
    df = df.withColumns({"_whole": (billions + F.floor(tenths)).cast("decimal(38,0)"), "_part": tenths - F.floor(tenths)})
    df = df.withColumn("_rest", F.pmod(whole, n))
    df = df.withColumn("_mean", ((whole - rest) / n).cast("decimal(38,0)"))
    twice = (rest + part) * 2
    df = df.withColumn("_mean", F.col("_mean") + F.when(twice > n, 1).when(twice == n, F.pmod("_mean", F.lit(2))).otherwise(0))
    plain = (F.coalesce("sum_d", F.lit(0.0)) + whole.cast("double") / 10) / F.col("n")
    rough = F.when(F.abs(plain) < 1e15, F.rint(plain * 10) / 10).otherwise(plain) + F.lit(0.0)
    exact = F.col("n_exact") == F.col("n")
    return df.withColumns({"_exact": F.when(exact & (F.abs("_mean") < 10**16), F.col("_mean").cast("bigint")),
                           "_rough": F.when(exact, F.col("_mean").cast("double") / 10).otherwise(rough)})


def merge_values(df: DataFrame, keys: str | Sequence[str] = "station", extra: Sequence[Column] = ()) -> DataFrame:
    """Merge values summaries: outer extremes, summed totals and counts."""
    totals = {"sum_b": "decimal(22,0)", "sum10": "decimal(38,18)", "sum_d": "double", "n": "bigint", "n_exact": "bigint"}
    return df.groupBy(*_keys(keys)).agg(
        F.min("min_v").alias("min_v"), F.max("max_v").alias("max_v"),
        *(F.sum(c).cast(kind).alias(c) for c, kind in totals.items()), *extra)


def stats_from_values(df: DataFrame, keys: str | Sequence[str] = "station", zero_seeded: bool = False,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Min and max as parsed, and the exactly rounded mean, for keys with at least one value."""
    lo, hi = _zero_seed(F.col("min_v"), F.col("max_v"), zero_seeded)
    mean = F.coalesce(N.tenths_to_double("_exact"), "_rough")
    return _with_mean(df.where(F.col("n") > 0)).select(*_keys(keys), lo.alias("min_value"), mean.alias("mean_value"), hi.alias("max_value"), *keep)


def report_from_values(df: DataFrame, key: str = "station", with_count: bool = False, zero_seeded: bool = False,
                       keep: Sequence[str] = ()) -> DataFrame:
    """``station;min;mean;max`` (optionally `` - n``) for values summaries, numbers in shortest plain text."""
    lo, hi = _zero_seed(F.col("min_v"), F.col("max_v"), zero_seeded)
    texts = N.with_double_texts(_with_mean(df.where(F.col("n") > 0)), {"_low": lo, "_mean": F.col("_rough"), "_high": hi})
    report = F.concat_ws(";", F.col(key), "_low", F.coalesce(N.tenths_text("_exact"), "_mean"), "_high")
    if with_count:
        report = F.concat(report, F.lit(" - "), F.col("n").cast("string"))
    return texts.select(*keep, report.alias("report"))
