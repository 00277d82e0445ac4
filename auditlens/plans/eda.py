"""Statistical screening of centers and candidates.

Candidate-grain work (distributions, quantiles, ANOVA) is done with
aggregates that combine partial results per task; center-grain results are
small tables derived from those aggregates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import cctv_tier
from ..operators.aggregates import (approx_quantiles, contingency_counts, equal_width_histogram,
                                    exact_quantiles)
from ..operators.statistics import (anova_oneway, chi_square_from_cells, classification_report,
                                    correlation_matrix, flag_metrics, iqr_flags, roc_auc,
                                    wald_interval, zscore_flags)
from ..sources.sinks import write_csv
from . import risk
from .warehouse import Warehouse

QUANTILE_PROBS = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
INFRA_COLUMNS = ("cctv_camera_count", "biometric_device_count", "perimeter_security_rating",
                 "internet_reliability_score")


def present_scores(wh: Warehouse) -> DataFrame:
    """Present rows with a total score: allocation_id, candidate_id, center_id, total_score."""
    return (wh.present.where(F.col("total_score").isNotNull())
            .select("allocation_id", "candidate_id", "center_id", "total_score"))


def score_summary(wh: Warehouse) -> DataFrame:
    """n, mean, exact median and sample deviation of present total scores."""
    s = present_scores(wh)
    median = exact_quantiles(s, "total_score", [0.5]).select("quantile").scalar()
    return s.agg(F.count(F.lit(1)).alias("n"), F.avg("total_score").alias("mean_score"),
                 F.stddev_samp("total_score").alias("stddev_score")).select(
        F.col("n").cast("bigint"), "mean_score", median.alias("median_score"), "stddev_score")


def score_quantiles(wh: Warehouse, probs=QUANTILE_PROBS) -> DataFrame:
    return exact_quantiles(present_scores(wh), "total_score", probs)


def approx_score_quantiles(wh: Warehouse, probs=QUANTILE_PROBS, relative_error: float = 1e-4) -> DataFrame:
    return approx_quantiles(present_scores(wh), "total_score", probs, relative_error)


def score_histogram(wh: Warehouse, bins: int = 40) -> DataFrame:
    return equal_width_histogram(present_scores(wh), "total_score", bins).drop("group_n")


def attendance_rate_histogram(wh: Warehouse, bins: int = 25) -> DataFrame:
    summary = risk.center_performance_summary(wh)
    return equal_width_histogram(summary, "attendance_rate_pct", bins).drop("group_n")


def scores_with_center(wh: Warehouse) -> DataFrame:
    """Present scores with their center's state, flag and camera count."""
    centers = wh.dim_center.select("center_id", "state_name", "is_synthetic_anomalous_center",
                                   "cctv_camera_count")
    return present_scores(wh).join(centers, "center_id", "left")


def score_density_by_flag(wh: Warehouse, bins: int = 30) -> DataFrame:
    """Per planted flag: 30 bins over the group's own range and density n / (N w)."""
    s = scores_with_center(wh).where(F.col("is_synthetic_anomalous_center").isNotNull())
    h = equal_width_histogram(s, "total_score", bins, ["is_synthetic_anomalous_center"])
    density = F.col("n") / (F.col("group_n") * (F.col("hi") - F.col("lo")))
    return h.select("is_synthetic_anomalous_center", "bin", "lo", "hi", "n", density.alias("density"))


def state_performance(wh: Warehouse) -> DataFrame:
    return (scores_with_center(wh).where(F.col("state_name").isNotNull()).groupBy("state_name")
            .agg(F.avg("total_score").alias("mean_score"), F.stddev_samp("total_score").alias("stddev_score"),
                 F.count(F.lit(1)).alias("n_candidates"))
            .orderBy(F.col("mean_score").desc(), F.col("state_name").asc()))


def daily_complaint_counts(wh: Warehouse) -> DataFrame:
    """Complaints per complaint date; days without complaints get no row."""
    return (wh.complaints.where(F.col("complaint_date").isNotNull()).groupBy("complaint_date")
            .agg(F.count_distinct("complaint_id").alias("y"))
            .select(F.col("complaint_date").alias("ds"), F.col("y").cast("bigint")))


def complaint_crosstab(wh: Warehouse) -> DataFrame:
    states = wh.dim_center.select("center_id", "state_name")
    c = wh.complaints.join(states, "center_id", "inner").select(
        "state_name", F.col("category").alias("complaint_category"))
    return contingency_counts(c, "state_name", "complaint_category")


def chi_square_category_state(wh: Warehouse) -> DataFrame:
    return chi_square_from_cells(complaint_crosstab(wh), "state_name", "complaint_category")


def chi_square_planted_state(wh: Warehouse) -> DataFrame:
    cells = contingency_counts(wh.dim_center, "state_name", "is_synthetic_anomalous_center")
    return chi_square_from_cells(cells, "state_name", "is_synthetic_anomalous_center")


def anova_cctv_tiers(wh: Warehouse) -> DataFrame:
    s = scores_with_center(wh).withColumn("tier", cctv_tier("cctv_camera_count"))
    return anova_oneway(s, "total_score", "tier")


def infrastructure_correlation(wh: Warehouse) -> DataFrame:
    counts = risk.center_complaint_counts(wh)
    centers = wh.raw.exam_center.select(F.col("exam_center_id").alias("center_id"), *INFRA_COLUMNS)
    df = centers.join(counts, "center_id", "left")
    return correlation_matrix(df, list(INFRA_COLUMNS) + ["complaint_count"])


def center_mean_scores(wh: Warehouse) -> DataFrame:
    """Per center with a scored present row: avg_score and its planted flag."""
    means = (present_scores(wh).where(F.col("center_id").isNotNull()).groupBy("center_id")
             .agg(F.avg("total_score").alias("avg_score")))
    flags = wh.dim_center.select("center_id", F.col("is_synthetic_anomalous_center").alias("is_anomalous"))
    return means.join(flags, "center_id", "left").select("center_id", "avg_score", "is_anomalous")


def zscore_outliers(wh: Warehouse, threshold: float = 2.0) -> DataFrame:
    return zscore_flags(center_mean_scores(wh), "avg_score", threshold).select(
        "center_id", "avg_score", "is_anomalous", "z_score", "is_outlier")


def iqr_outliers(wh: Warehouse, k: float = 1.5) -> DataFrame:
    return iqr_flags(center_mean_scores(wh), "avg_score", k).select(
        "center_id", "avg_score", "is_anomalous", "lower_fence", "upper_fence", "is_outlier")


def outlier_flag_metrics(wh: Warehouse) -> DataFrame:
    truth = F.coalesce(F.col("is_anomalous"), F.lit(False))
    z = flag_metrics(zscore_outliers(wh).withColumn("_t", truth), "is_outlier", "_t", "zscore")
    q = flag_metrics(iqr_outliers(wh).withColumn("_t", truth), "is_outlier", "_t", "iqr")
    return z.unionByName(q)


def _with_qualification(wh: Warehouse) -> DataFrame:
    median = exact_quantiles(present_scores(wh), "total_score", [0.5]).select("quantile").scalar()
    status = (F.when(F.col("total_score").isNull(), F.lit(None).cast("string"))
              .when(F.col("total_score") >= median, F.lit("qualified")).otherwise(F.lit("not_qualified")))
    return wh.present.select("allocation_id", "candidate_id", "center_id", "total_score",
                             status.alias("qualification_status"))


def qualify_results(wh: Warehouse) -> DataFrame:
    """Every present row: qualified when the total reaches the national median."""
    return _with_qualification(wh).drop("center_id")


def pass_rate_ci(wh: Warehouse, z: float = 1.96) -> DataFrame:
    rows = _with_qualification(wh).where(F.col("center_id").isNotNull()).select(
        "center_id", (F.col("qualification_status") == "qualified").alias("_pass"))
    return wald_interval(rows, "center_id", "_pass", z)


def small_sample_summary(wh: Warehouse, min_n: int = 50) -> DataFrame:
    return pass_rate_ci(wh).where(F.col("n_candidates") < min_n).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_centers"), F.avg("ci_width").alias("mean_ci_width"))


def zscore_classification_report(wh: Warehouse) -> DataFrame:
    z = zscore_outliers(wh).withColumn("_y", F.coalesce(F.col("is_anomalous"), F.lit(False)))
    return classification_report(z, "_y", "is_outlier")


def composite_roc_auc(wh: Warehouse) -> DataFrame:
    scored = risk.composite_scores(wh)
    return roc_auc(scored, "is_synthetic_anomalous_center", "composite_integrity_risk_score")


FINDINGS = (
    "score_mean", "score_median", "score_stddev", "zscore_flagged", "zscore_precision", "zscore_recall",
    "iqr_flagged", "iqr_precision", "iqr_recall", "category_state_chi2", "category_state_p",
    "planted_state_chi2", "planted_state_p", "anova_f", "anova_p", "r_cctv_complaints",
    "r_perimeter_complaints", "small_sample_centers", "small_sample_mean_width",
)


def eda_statistics_run(wh: Warehouse, out_dir: str) -> DataFrame:
    """The whole screening job: exports its tables as header CSV and returns headline findings."""
    exports = {
        "center_outliers": zscore_outliers(wh).join(
            iqr_outliers(wh).select("center_id", "lower_fence", "upper_fence",
                                    F.col("is_outlier").alias("iqr_outlier")), "center_id"),
        "state_performance": state_performance(wh),
        "infrastructure_correlation": infrastructure_correlation(wh),
        "pass_rate_ci": pass_rate_ci(wh),
        "score_histogram": score_histogram(wh),
        "score_density_by_flag": score_density_by_flag(wh),
    }
    for name, df in exports.items():
        write_csv(df, os.path.join(out_dir, name))
    spark = wh.spark
    results = {
        "summary": score_summary(wh),
        "metrics": outlier_flag_metrics(wh),
        "category_state": chi_square_category_state(wh),
        "planted_state": chi_square_planted_state(wh),
        "anova": anova_cctv_tiers(wh),
        "complaint_correlation": infrastructure_correlation(wh).where(F.col("b") == "complaint_count"),
        "small_sample": small_sample_summary(wh),
    }
    # Each result is a few rows; storing it first keeps the findings query
    # from re-planning every screen inside one statement.
    stored = {}
    for name, df in results.items():
        path = os.path.join(out_dir, "tests", name)
        df.coalesce(1).write.mode("overwrite").parquet(path)
        stored[name] = spark.read.parquet(path)

    def pick(name: str, col: str, where=None) -> F.Column:
        src = stored[name].where(where) if where is not None else stored[name]
        row = src.select(F.col(col).cast("double")).first()
        return F.lit(None if row is None else row[0]).cast("double")

    values = {
        "score_mean": pick("summary", "mean_score"),
        "score_median": pick("summary", "median_score"),
        "score_stddev": pick("summary", "stddev_score"),
        "zscore_flagged": pick("metrics", "n_flagged", F.col("method") == "zscore"),
        "zscore_precision": pick("metrics", "precision", F.col("method") == "zscore"),
        "zscore_recall": pick("metrics", "recall", F.col("method") == "zscore"),
        "iqr_flagged": pick("metrics", "n_flagged", F.col("method") == "iqr"),
        "iqr_precision": pick("metrics", "precision", F.col("method") == "iqr"),
        "iqr_recall": pick("metrics", "recall", F.col("method") == "iqr"),
        "category_state_chi2": pick("category_state", "chi2"),
        "category_state_p": pick("category_state", "p_value"),
        "planted_state_chi2": pick("planted_state", "chi2"),
        "planted_state_p": pick("planted_state", "p_value"),
        "anova_f": pick("anova", "f_stat"),
        "anova_p": pick("anova", "p_value"),
        "r_cctv_complaints": pick("complaint_correlation", "r", F.col("a") == "cctv_camera_count"),
        "r_perimeter_complaints": pick("complaint_correlation", "r", F.col("a") == "perimeter_security_rating"),
        "small_sample_centers": pick("small_sample", "n_centers"),
        "small_sample_mean_width": pick("small_sample", "mean_ci_width"),
    }
    rows = F.array(*[F.struct(F.lit(k).alias("finding"), values[k].alias("value")) for k in FINDINGS])
    return spark.range(1).select(F.explode(rows).alias("f")).select("f.finding", "f.value")
