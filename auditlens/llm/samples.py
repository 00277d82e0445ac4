"""Bounded samples to fit models on, and the split into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINE = 1 << 40


def remainder(parts: int, key: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo ``parts``: a split that any system can repeat."""
    return F.crc32(F.col(key).cast("string")) % parts


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of their id; all rows if there are fewer."""
    share = size / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(FINE)) < int(share * FINE))
