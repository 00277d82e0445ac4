"""Column expressions shared by the jobs. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int = 1) -> Column:
    """Round halves away from zero, as SQL ``ROUND`` does."""
    return F.round(col(c), digits)


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Round halves to even on the binary value, as NumPy and pandas do."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def nan_to_null(c: str | Column) -> Column:
    """NaN compares greater than any number in Spark; treat it as missing."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))


def date_key(c: str | Column) -> Column:
    """Encode a date as the integer yyyymmdd; null stays null."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: str | Column) -> Column:
    return F.to_date(col(c).cast("string"), "yyyyMMdd")


def calendar_columns(d: str | Column) -> list[Column]:
    """Calendar attributes of a date: Monday is day 0, names are full English."""
    d = col(d)
    dow = F.weekday(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        dow.cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.month(d).cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        (dow >= 5).alias("is_weekend"),
    ]


def normalise_label(c: str | Column) -> Column:
    """Trim outer white space and lower-case; null stays null."""
    return F.lower(F.trim(col(c)))


def bucketize_right_closed(c: str | Column, edges: Sequence[float],
                           labels: Sequence[str]) -> Column:
    """Label x by right-closed bins (e0, e1], (e1, e2], ...; null outside."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    x = col(c)
    expr = F.lit(None).cast("string")
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        expr = F.when((x > F.lit(lo)) & (x <= F.lit(hi)), F.lit(label)).otherwise(expr)
    return expr


# Camera-count tiers used by the CCTV analysis: (-1, 2] low, (2, 5] medium, (5, 100] high.
CCTV_TIER_EDGES = (-1, 2, 5, 100)
CCTV_TIER_LABELS = ("low", "medium", "high")


def cctv_tier(c: str | Column) -> Column:
    return bucketize_right_closed(c, CCTV_TIER_EDGES, CCTV_TIER_LABELS)


def factor_label(name: str | Column, value: str | Column) -> Column:
    """'name (+0.000)': a contribution with its sign, three decimals.

    A value that rounds to zero keeps the sign of the unrounded value, and an
    exact zero shows '+'.
    """
    v = col(value)
    magnitude = F.format_string("%.3f", F.abs(v))
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(col(name), F.lit(" ("), sign, magnitude, F.lit(")"))


def sha256_hex(c: str | Column) -> Column:
    """SHA-256 of the UTF-8 text as 64 lower-case hex digits; null stays null."""
    return F.sha2(col(c).cast("string"), 256)


def seeded_uniform_key(seed: int, *cols: str | Column) -> Column:
    """A reproducible 64-bit pseudo-random key per row, fixed by seed and columns.

    It depends only on the row's values, so it does not change with row
    order, partitioning or task retries.
    """
    return F.xxhash64(F.lit(seed), *[col(c) for c in cols])


def seeded_unit_interval(seed: int, *cols: str | Column) -> Column:
    """A reproducible value in [0, 1) per row."""
    h = seeded_uniform_key(seed, *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
