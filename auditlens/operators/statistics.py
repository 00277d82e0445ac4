"""Statistical tests and screens as aggregates over DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..functions.distributions import chi2_sf, f_sf
from .aggregates import contingency_counts, exact_quantiles
from .ranking import value_ranks


def chi_square_from_cells(cells: DataFrame, row: str, col: str, n: str = "n",
                          alpha: float = 0.05) -> DataFrame:
    """Pearson chi-square of independence over a complete table of cells.

    E = R C / T; when dof = 1 each |O - E| is first reduced by 0.5, not below
    0 (Yates). dof = 0 gives chi2 = 0 and p = 1. One row: chi2, dof, p_value,
    significant.
    """
    # The cells table is small; cutting its lineage keeps the several
    # subqueries below from each re-planning everything upstream.
    ensure_checkpoint_dir(cells.sparkSession)
    cells = cells.checkpoint()
    r_tot = cells.groupBy(row).agg(F.sum(n).alias("_r"))
    c_tot = cells.groupBy(col).agg(F.sum(n).alias("_c"))
    total = cells.select(F.sum(n)).scalar()
    n_rows = r_tot.select(F.count(F.lit(1))).scalar()
    n_cols = c_tot.select(F.count(F.lit(1))).scalar()
    dof = ((n_rows - 1) * (n_cols - 1)).cast("int")
    e = F.col("_r").cast("double") * F.col("_c").cast("double") / total.cast("double")
    yates = F.when(dof == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    diff = F.greatest(F.abs(F.col(n).cast("double") - F.col("_e")) - yates, F.lit(0.0))
    terms = (cells.join(r_tot, row).join(c_tot, col).withColumn("_e", e)
             .select((diff * diff / F.col("_e")).alias("_t")))
    stat = terms.agg(F.sum("_t").alias("chi2")).select(
        F.when(dof <= 0, F.lit(0.0)).otherwise(F.coalesce(F.col("chi2"), F.lit(0.0))).alias("chi2"),
        dof.alias("dof"))
    p = F.when(F.col("dof") <= 0, F.lit(1.0)).otherwise(chi2_sf("chi2", "dof"))
    return stat.select("chi2", "dof", p.alias("p_value")).withColumn(
        "significant", F.col("p_value") < F.lit(alpha))


def chi_square_test(df: DataFrame, row: str, col: str, alpha: float = 0.05) -> DataFrame:
    """Independence of two categorical columns; ``col`` must have few values."""
    return chi_square_from_cells(contingency_counts(df, row, col), row, col, "n", alpha)


def anova_oneway(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA from per-group count, mean and variance; null groups dropped.

    One row: f_stat, df1, df2, p_value, significant. f_stat and p_value are
    null when fewer than two groups remain or the within-group sum is 0.
    """
    rows = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    g = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("m"),
                                F.var_samp(value).alias("v"))
    grand = rows.select(F.avg(F.col(value).cast("double"))).scalar()
    s = g.agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
        F.sum(F.col("n") * (F.col("m") - grand) * (F.col("m") - grand)).alias("ssb"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("v"), F.lit(0.0))).alias("ssw"))
    valid = (F.col("k") >= 2) & (F.col("ssw") > 0)
    f = F.when(valid, (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("N") - F.col("k"))))
    out = s.select(f.alias("f_stat"), (F.col("k") - 1).cast("int").alias("df1"),
                   (F.col("N") - F.col("k")).cast("bigint").alias("df2"))
    p = F.when(F.col("f_stat").isNotNull(), f_sf("f_stat", "df1", "df2"))
    return out.withColumn("p_value", p).withColumn("significant", F.col("p_value") < F.lit(alpha))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are non-null.

    One aggregate pass computes every pair; a constant column or fewer than
    two complete rows give null, never an error. Long form: a, b, r.
    """
    cols = list(cols)
    exprs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            sd_ok = (F.stddev_samp(xa) > 0) & (F.stddev_samp(xb) > 0)
            exprs.append(F.when(sd_ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r))).alias(f"{a}|{b}"))
    wide = df.agg(*exprs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"{a}|{b}" if i <= j else f"{b}|{a}"
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{name}`").alias("r")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.a", "p.b", "p.r")


def pearson(df: DataFrame, x: str, y: str) -> F.Column:
    """Pearson r of two columns over complete rows, as a scalar subquery; null if either is constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xa, ya = F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))
    r = F.try_divide(F.covar_samp(xa, ya), F.stddev_samp(xa) * F.stddev_samp(ya))
    ok = (F.stddev_samp(xa) > 0) & (F.stddev_samp(ya) > 0)
    return df.select(F.when(ok, r)).scalar()


def zscore_flags(df: DataFrame, value: str, threshold: float = 2.0) -> DataFrame:
    """z from the mean and population deviation of ``value``; flag |z| > threshold."""
    m = df.select(F.avg(value)).scalar()
    s = df.select(F.stddev_pop(value)).scalar()
    z = F.when(s > 0, (F.col(value) - m) / s)
    return (df.withColumn("z_score", z)
            .withColumn("is_outlier", F.coalesce(F.abs(F.col("z_score")) > F.lit(threshold), F.lit(False))))


def iqr_flags(df: DataFrame, value: str, k: float = 1.5) -> DataFrame:
    """Flag values strictly outside [q1 - k IQR, q3 + k IQR] (exact quantiles)."""
    qs = exact_quantiles(df, value, [0.25, 0.75])
    q1 = qs.where(F.col("p") == 0.25).select("quantile").scalar()
    q3 = qs.where(F.col("p") == 0.75).select("quantile").scalar()
    lower, upper = q1 - F.lit(k) * (q3 - q1), q3 + F.lit(k) * (q3 - q1)
    return (df.withColumn("lower_fence", lower).withColumn("upper_fence", upper)
            .withColumn("is_outlier", (F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence"))))


def flag_metrics(df: DataFrame, flag: str, truth: str, method: str) -> DataFrame:
    """Precision, recall, F1 and number flagged; 0 on an empty denominator."""
    agg = df.agg(
        F.count_if(F.col(flag) & F.col(truth)).alias("tp"),
        F.count_if(F.col(flag)).alias("n_flagged"),
        F.count_if(F.col(truth)).alias("positives"))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_flagged").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("positives").cast("double")), F.lit(0.0))
    out = agg.select(F.lit(method).alias("method"), F.col("n_flagged").cast("bigint"),
                     prec.alias("precision"), rec.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1).select("method", "n_flagged", "precision", "recall", "f1")


def classification_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    c = df.agg(
        F.count_if(F.col(label) & F.col(pred)).alias("tt"),
        F.count_if(F.col(label) & ~F.col(pred)).alias("tf"),
        F.count_if(~F.col(label) & F.col(pred)).alias("ft"),
        F.count_if(~F.col(label) & ~F.col(pred)).alias("ff"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tt, tf, ft, ff = (F.col(x) for x in ("tt", "tf", "ft", "ff"))
    base = c.select(
        ratio(ff, ff + tf).alias("p0"), ratio(ff, ff + ft).alias("r0"), (ff + ft).alias("s0"),
        ratio(tt, tt + ft).alias("p1"), ratio(tt, tt + tf).alias("r1"), (tt + tf).alias("s1"),
        ratio(tt + ff, tt + tf + ft + ff).alias("acc"), (tt + tf + ft + ff).alias("all"))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    base = base.withColumn("f0", f1(F.col("p0"), F.col("r0"))).withColumn("f1", f1(F.col("p1"), F.col("r1")))
    def w(a, b):
        return ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("all"))

    null = F.lit(None).cast("double")

    def row(label, p, r, f, n):
        return F.struct(F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        n.cast("bigint").alias("support"))

    rows = F.array(
        row("false", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("true", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("accuracy", null, null, F.col("acc"), F.col("all")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("all")),
        row("weighted avg", w("p0", "p1"), w("r0", "r1"), w("f0", "f1"), F.col("all")))
    return base.select(F.explode(rows).alias("x")).select(
        "x.row_label", "x.precision", "x.recall", "x.f1", F.col("x.support").cast("bigint").alias("support"))


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Area under ROC by rank sums over distinct scores, ties counting half.

    Each positive is credited with the negatives scored strictly below it
    plus half of the tied negatives. Negatives below are a weighted running
    count from the bucketed rank table, so no positive-negative pairs are
    formed. One row: auc, n_pos, n_neg.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias("_s"), F.col(label).alias("_y")).checkpoint()  # both sides of the join below see the same doubles
    neg = value_ranks(rows.withColumn("_w", (~F.col("_y")).cast("bigint")), ["_s"], weight="_w")
    pos = rows.where(F.col("_y")).groupBy("_s").agg(F.count(F.lit(1)).alias("_np"))
    wins = pos.join(neg, "_s").select(
        F.sum(F.col("_np") * (F.col("n_before") + F.col("n_equal") / F.lit(2.0))).alias("w"))
    n_neg = rows.select(F.count_if(~F.col("_y"))).scalar()
    n_pos = rows.select(F.count_if(F.col("_y"))).scalar()
    auc = F.when((n_pos > 0) & (n_neg > 0), wins.select("w").scalar() / (n_pos * n_neg).cast("double"))
    return df.sparkSession.range(1).select(auc.alias("auc"), n_pos.cast("bigint").alias("n_pos"),
                                           n_neg.cast("bigint").alias("n_neg"))


def wald_interval(df: DataFrame, group: str, passed: str, z: float = 1.96) -> DataFrame:
    """Per group: n, pass rate p and the unclipped interval p +- z sqrt(p (1 - p) / n)."""
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("n_candidates"),
                              F.avg(F.coalesce(F.col(passed), F.lit(False)).cast("double")).alias("pass_rate"))
    se = F.sqrt(F.col("pass_rate") * (F.lit(1.0) - F.col("pass_rate")) / F.col("n_candidates"))
    return (g.withColumn("_se", se)
            .withColumn("ci_low", F.col("pass_rate") - F.lit(z) * F.col("_se"))
            .withColumn("ci_high", F.col("pass_rate") + F.lit(z) * F.col("_se"))
            .withColumn("ci_width", F.col("ci_high") - F.col("ci_low"))
            .select(group, F.col("n_candidates").cast("bigint"), "pass_rate", "ci_low", "ci_high", "ci_width"))
