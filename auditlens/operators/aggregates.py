"""Distributed aggregates: exact quantiles, histograms, contingency tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import value_ranks


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float]) -> DataFrame:
    """Linearly interpolated quantiles, one row per p: (p, quantile).

    With the non-null values sorted as x[0..n-1]: h = (n - 1) p, k = floor(h),
    quantile = x[k] + (h - k) (x[k + 1] - x[k]). The values are never sorted
    in one task: the positions k and k + 1 are looked up in the bucketed
    value-rank table, joined against the small, fixed table of probabilities.
    Null when there are no values.
    """
    spark = df.sparkSession
    ranks = value_ranks(df.select(value), [value])
    n = df.where(F.col(value).isNotNull()).select(F.count(F.lit(1))).scalar()
    ps = spark.createDataFrame([(float(p),) for p in probs], "p double")
    h = (n - 1).cast("double") * F.col("p")
    k = F.floor(h).cast("bigint")
    wanted = ps.select(
        "p", (h - k.cast("double")).alias("frac"),
        F.explode(F.array(
            F.struct(F.lit(0).alias("side"), k.alias("pos")),
            F.struct(F.lit(1).alias("side"), F.least(k + 1, n - 1).alias("pos")))).alias("w"),
    ).select("p", "frac", "w.side", "w.pos")
    hit = F.broadcast(wanted).join(
        ranks, (F.col("pos") >= F.col("n_before")) & (F.col("pos") < F.col("n_before") + F.col("n_equal")))
    picked = hit.groupBy("p", "frac").agg(
        F.max(F.when(F.col("side") == 0, F.col(value).cast("double"))).alias("lo"),
        F.max(F.when(F.col("side") == 1, F.col(value).cast("double"))).alias("hi"))
    q = F.col("lo") + F.col("frac") * (F.col("hi") - F.col("lo"))
    return (ps.join(picked.select("p", q.alias("quantile")), "p", "left")
            .select("p", "quantile"))


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     relative_error: float = 1e-4) -> DataFrame:
    """One-pass quantiles with a bounded rank error, from mergeable sketches."""
    spark = df.sparkSession
    accuracy = int(round(1.0 / relative_error))
    arr = F.array(*[F.lit(float(p)) for p in probs])
    qs = df.where(F.col(value).isNotNull()).select(
        F.percentile_approx(F.col(value).cast("double"), arr, accuracy).alias("q"))
    ps = spark.createDataFrame([(i, float(p)) for i, p in enumerate(probs)], "i int, p double")
    return ps.select("p", F.element_at(qs.select("q").scalar(), F.col("i") + 1).alias("quantile"))


def equal_width_histogram(df: DataFrame, value: str, bins: int,
                          group_cols: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins from each group's minimum to maximum, empty bins included.

    bin = min(bins, 1 + floor(bins (x - lo0) / (hi0 - lo0))); a constant
    group widens to lo0 - 0.5 .. hi0 + 0.5. Columns: group_cols, bin, lo,
    hi, n, and group_n (the group's value count). Groups must be few (a flag
    or category): their bounds go to every task.
    """
    group_cols = list(group_cols)
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_x"))
    keys = group_cols or ["_g"]
    if not group_cols:
        vals = vals.withColumn("_g", F.lit(0))
    bounds = vals.groupBy(*keys).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"),
                                     F.count(F.lit(1)).alias("group_n"))
    same = F.col("_mn") == F.col("_mx")
    bounds = bounds.select(*keys, "group_n",
                           F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo0"),
                           F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi0"))
    b = F.lit(bins)
    binned = vals.join(F.broadcast(bounds), keys).select(
        *keys, F.least(b, F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("_x") - F.col("lo0"))
                                             / (F.col("hi0") - F.col("lo0"))).cast("int")).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(*keys, "group_n", "lo0", "hi0", F.explode(F.sequence(F.lit(1), b)).alias("bin"))
    width = (F.col("hi0") - F.col("lo0")) / F.lit(float(bins))
    out = grid.join(counts, [*keys, "bin"], "left").select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("lo0") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("lo0") + F.col("bin") * width).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.col("group_n").cast("bigint").alias("group_n"))
    return out.drop("_g") if not group_cols else out


def contingency_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Counts for every (row, col) pair of values that occur, zero cells included.

    Null keys are dropped. The grid is each row value with the full list of
    column values; the list is the distinct column values, which the caller
    must know to be few (a category or flag).
    """
    cells = (df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
             .groupBy(row, col).agg(F.count(F.lit(1)).alias("n")))
    col_values = cells.select(F.collect_set(col).alias("v")).scalar()
    rows = cells.select(row).distinct()
    grid = rows.select(row, F.explode(col_values).alias(col))
    return (grid.join(cells, [row, col], "left")
            .select(row, col, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
