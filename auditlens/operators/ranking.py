"""Global ranks without a single-partition window.

A plain ``Window.orderBy`` over a whole table runs in one task. Instead the
distinct values are counted, split into value-range buckets by approximate
quantiles, ranked inside each bucket, and offset by the sizes of the
earlier buckets. Each task then holds about distinct-values / buckets rows,
and the result is exact: approximation only decides the bucket edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .relational import join_on


def default_buckets(df: DataFrame) -> int:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, n)


def value_ranks(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                descending: bool = False, buckets: int | None = None,
                weight: str | None = None) -> DataFrame:
    """Per distinct (group, order) tuple: rows strictly before it, rows equal, rows in group.

    Columns: group_cols, order_cols, n_before, n_equal, n_group. ``n_before``
    counts rows of the same group that sort strictly earlier (smaller, or
    larger when ``descending``). Rows with a null order value are ignored.
    The first order column must be numeric; it decides the buckets. With
    ``weight`` every count is a sum of that column instead of a row count.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    rows = df.where(F.col(order_cols[0]).isNotNull())
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = rows.groupBy(*keys).agg(n.alias("_n"))
    p = buckets or default_buckets(df)
    first = F.col(order_cols[0]).cast("double")
    counts = counts.withColumn("_bucket", F.lit(0))
    if p > 1:
        probs = F.array(*[F.lit(i / p) for i in range(1, p)])
        edges = counts.select(F.percentile_approx(first, probs, 10000)).scalar()
        # Binary search for the number of (ascending) edges below the value,
        # one projection per halving step so the expression stays small.
        step = 1 << ((p - 1).bit_length() - 1)
        while step >= 1:
            cand = F.col("_bucket") + F.lit(step)
            below = (cand <= F.lit(p - 1)) & (F.try_element_at(edges, cand) < first)
            counts = counts.withColumn("_bucket", F.when(below, cand).otherwise(F.col("_bucket")))
            step //= 2
    if descending:
        counts = counts.withColumn("_bucket", -F.col("_bucket"))
    counts = counts.withColumn("_bucket", F.col("_bucket").cast("int"))
    ordering = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    running = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = counts.withColumn(
        "_before_in_bucket",
        F.sum("_n").over(running.partitionBy(*group_cols, "_bucket").orderBy(*ordering)) - F.col("_n"))
    totals = counts.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_bucket_n"))
    offsets = totals.select(
        *group_cols, "_bucket",
        (F.sum("_bucket_n").over(running.partitionBy(*group_cols).orderBy("_bucket"))
         - F.col("_bucket_n")).alias("_offset"),
        F.sum("_bucket_n").over(Window.partitionBy(*group_cols)).alias("n_group"))
    joined = join_on(inside, offsets, group_cols + ["_bucket"], null_safe=bool(group_cols))
    return joined.select(
        *keys,
        (F.col("_offset") + F.col("_before_in_bucket")).cast("bigint").alias("n_before"),
        F.col("_n").cast("bigint").alias("n_equal"),
        F.col("n_group").cast("bigint"))


def attach_ranks(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                 descending: bool = False, buckets: int | None = None) -> DataFrame:
    """``df`` rows with non-null order value, plus n_before, n_equal and n_group."""
    ranks = value_ranks(df, order_cols, group_cols, descending, buckets)
    rows = df.where(F.col(order_cols[0]).isNotNull())
    # Rows that were exploded from a small table pass for small, too, and would be broadcast.
    return join_on(rows.hint("merge"), ranks, list(group_cols) + list(order_cols),
                   null_safe=bool(group_cols))


def percent_rank(df: DataFrame, value: str, out: str, group_cols: Sequence[str] = (),
                 descending: bool = False) -> DataFrame:
    """(r - 1) / (N - 1) with r = 1 + rows strictly before; 0 when N = 1."""
    ranked = attach_ranks(df, [value], group_cols, descending)
    pr = F.when(F.col("n_group") <= 1, F.lit(0.0)).otherwise(
        F.col("n_before").cast("double") / (F.col("n_group") - 1).cast("double"))
    return ranked.withColumn(out, pr).drop("n_before", "n_equal", "n_group")


def competition_rank(df: DataFrame, value: str, out: str, group_cols: Sequence[str] = (),
                     descending: bool = True) -> DataFrame:
    """1 + rows ranked strictly ahead; ties share the best rank."""
    ranked = attach_ranks(df, [value], group_cols, descending)
    return ranked.withColumn(out, F.col("n_before") + 1).drop("n_before", "n_equal", "n_group")


def average_tie_percentile(df: DataFrame, value: str, out: str) -> DataFrame:
    """100 * (below + (ties + 1) / 2) / n: ties share their average rank."""
    ranked = attach_ranks(df, [value])
    pct = F.lit(100.0) * (F.col("n_before") + (F.col("n_equal") + 1) / F.lit(2.0)) / F.col("n_group")
    return ranked.withColumn(out, pct).drop("n_before", "n_equal", "n_group")


def sequential_ids(df: DataFrame, order_cols: Sequence[str], out: str, start_after: int | F.Column = 0) -> DataFrame:
    """Number distinct rows 1, 2, ... in order, after ``start_after``, with no gaps.

    The order tuple must be unique per row (deduplicate first).
    """
    ranked = attach_ranks(df, order_cols)
    base = start_after if isinstance(start_after, F.Column) else F.lit(start_after)
    return ranked.withColumn(out, (base + F.col("n_before") + 1).cast("bigint")).drop(
        "n_before", "n_equal", "n_group")
