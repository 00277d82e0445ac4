"""Generic relational operators: joins, counts, top-k, latest-per-key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
            null_safe: bool = False) -> DataFrame:
    """Equi-join on same-named keys; with ``null_safe`` null keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    out_keys = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) if how in ("full", "outer", "full_outer")
                else (F.col(f"_r.{k}") if how in ("right", "right_outer") else F.col(f"_l.{k}")).alias(k)
                for k in keys]
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*out_keys, *rest_l, *rest_r)


def count_children(parent: DataFrame, parent_key: str, child: DataFrame, child_key: str,
                   count_col: str, distinct_of: str | None = None) -> DataFrame:
    """Child rows per parent key, zero included; pre-aggregated before the join.

    With ``distinct_of`` the count is of distinct values of that child column,
    so exact repeated child rows count once.
    """
    agg = (F.count_distinct(distinct_of) if distinct_of else F.count(F.lit(1))).alias(count_col)
    counts = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias(parent_key)).agg(agg)
    return (parent.join(counts, parent_key, "left")
            .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("bigint")))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by ``order``; planned as a distributed take-ordered."""
    return df.orderBy(*order).limit(k)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key, as one aggregate.

    ``max_by`` over a struct keeps a single row per key with partial
    aggregation, so a hot key costs no more than any other.
    """
    value_cols = [c for c in df.columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])


def union_distinct(frames: Sequence[DataFrame], col: str) -> DataFrame:
    """Stack one column from several frames, drop nulls and repeats."""
    stacked = None
    for f in frames:
        part = f.select(F.col(col))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.where(F.col(col).isNotNull()).distinct()


def one_hot(df: DataFrame, col: str, values: Sequence[object], prefix: str) -> DataFrame:
    """One 0/1 indicator per listed value; none dropped. A null value has 0 in all of them."""
    return df.select("*", *[F.col(col).eqNullSafe(F.lit(v)).cast("int").alias(f"{prefix}_{v}") for v in values])
