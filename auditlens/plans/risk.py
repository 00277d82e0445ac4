"""Rule-based integrity risk: six 0-100 sub-indices and their weighted composite.

Every index is computed per center with one partial-plus-final aggregate of
its fact, then scaled against table-wide bounds taken as scalar subqueries
(no single-partition window over all centers). Percent ranks use the
bucketed rank operator.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import round_half_up, safe_ratio
from ..operators.neighbours import checkpointed
from ..operators.ranking import competition_rank, percent_rank
from ..operators.relational import count_children, top_k
from .warehouse import Warehouse

DEFAULT_WEIGHTS: Mapping[str, float] = {
    "score_anomaly_index": 0.30,
    "complaint_index": 0.25,
    "attendance_index": 0.15,
    "capacity_index": 0.10,
    "infra_risk_index": 0.10,
    "historical_risk_index": 0.10,
}
INDEX_COLUMNS = tuple(DEFAULT_WEIGHTS)
EXPECTED_ATTENDANCE = 0.955


def minmax_scale(df: DataFrame, value: str, out: str, invert: bool = False) -> DataFrame:
    """(x - min) / (max - min) over all rows; null when the range is 0."""
    bounds = df.select(F.min(value).alias("lo"), F.max(value).alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    scaled = safe_ratio(F.col(value) - lo, hi - lo)
    if invert:
        scaled = F.lit(1.0) - scaled
    return df.withColumn(out, scaled)


def center_behaviour_means(wh: Warehouse) -> DataFrame:
    """Per center with a present row: mean response-time variance and changed-correct rate."""
    return (wh.present.groupBy("center_id")
            .agg(F.avg("response_time_variance").alias("avg_rt_variance"),
                 F.avg("changed_answer_correct_rate").alias("avg_changed_correct_rate"))
            .where(F.col("center_id").isNotNull()))


def score_anomaly_index(wh: Warehouse) -> DataFrame:
    """50 * (1 - scaled variance) + 50 * scaled changed-correct rate.

    When either feature is constant across centers the whole index is null,
    for every center; the two halves are not filled separately.
    """
    means = center_behaviour_means(wh)
    v = minmax_scale(means, "avg_rt_variance", "_v")
    c = minmax_scale(v, "avg_changed_correct_rate", "_c")
    return c.select("center_id", "avg_rt_variance", "avg_changed_correct_rate",
                    (F.lit(50.0) * (F.lit(1.0) - F.col("_v")) + F.lit(50.0) * F.col("_c"))
                    .alias("score_anomaly_index"))


def center_complaint_counts(wh: Warehouse) -> DataFrame:
    """Distinct complaints per center of the registry, zero included."""
    centers = wh.raw.exam_center.select(F.col("exam_center_id").alias("center_id"))
    return count_children(centers, "center_id", wh.complaints, "center_id",
                          "complaint_count", distinct_of="complaint_id")


def complaint_index(wh: Warehouse) -> DataFrame:
    """100 * ascending percent rank of the complaint count over all centers."""
    ranked = percent_rank(center_complaint_counts(wh), "complaint_count", "_pr")
    return ranked.select("center_id", "complaint_count",
                         (F.lit(100.0) * F.col("_pr")).alias("complaint_index"))


def complaint_percentile(wh: Warehouse, n: int = 20) -> DataFrame:
    """Top centers by percent rank of complaint count, ties to the lower id."""
    ranked = percent_rank(center_complaint_counts(wh), "complaint_count", "complaint_percentile")
    names = wh.raw.exam_center.select(F.col("exam_center_id").alias("center_id"), "center_name")
    out = ranked.join(names, "center_id", "left").select(
        "center_id", "center_name", "complaint_count", "complaint_percentile")
    return top_k(out, [F.col("complaint_percentile").desc(), F.col("center_id").asc()], n)


def attendance_index(wh: Warehouse, expected: float = EXPECTED_ATTENDANCE,
                     corrected: bool = False) -> DataFrame:
    """Attendance rate and 100 * (1 - |rate - expected| / expected).

    The index is highest for a center exactly at the expected rate. With
    ``corrected`` it is the deviation score instead (100 * |rate - e| / e).
    """
    per = (wh.fact_performance.where(F.col("center_id").isNotNull()).groupBy("center_id")
           .agg(F.count(F.lit(1)).alias("allocated"),
                F.count_if(F.col("attendance_status") == "present").alias("present")))
    rate = F.col("present").cast("double") / F.col("allocated").cast("double")
    dev = F.abs(F.col("attendance_rate") - F.lit(expected)) / F.lit(expected)
    idx = F.lit(100.0) * dev if corrected else F.lit(100.0) * (F.lit(1.0) - dev)
    return (per.withColumn("attendance_rate", rate).withColumn("attendance_index", idx)
            .select("center_id", "allocated", "present", "attendance_rate", "attendance_index"))


def capacity_index(wh: Warehouse) -> DataFrame:
    """100 - internet reliability: connectivity as the capacity-strain proxy."""
    return wh.raw.exam_center.select(
        F.col("exam_center_id").alias("center_id"),
        (F.lit(100) - F.col("internet_reliability_score")).cast("double").alias("capacity_index"))


def infra_risk_index(wh: Warehouse) -> DataFrame:
    """100 * (1 - t / max t), t = cameras + biometric devices + perimeter rating."""
    t = F.col("cctv_camera_count") + F.col("biometric_device_count") + F.col("perimeter_security_rating")
    base = wh.raw.exam_center.select(F.col("exam_center_id").alias("center_id"), t.alias("infra_total"))
    top = base.select(F.max("infra_total")).scalar()
    idx = F.lit(100.0) * (F.lit(1.0) - safe_ratio(F.col("infra_total"), top))
    return base.withColumn("infra_risk_index", idx)


def center_finding_counts(wh: Warehouse) -> DataFrame:
    """Distinct findings per audited center; findings of unknown audits ignored."""
    audits = wh.raw.audit.select("audit_id", F.col("exam_center_id").alias("center_id")).dropDuplicates(["audit_id"])
    findings = wh.raw.audit_finding.select("audit_finding_id", "audit_id")
    return (findings.join(audits, "audit_id", "inner")
            .groupBy("center_id").agg(F.count_distinct("audit_finding_id").alias("finding_count")))


def historical_risk_index(wh: Warehouse, corrected: bool = False) -> DataFrame:
    """100 * percent rank of finding count, most findings first (so most gets 0).

    ``corrected`` ranks ascending, so the center with most findings gets 100.
    """
    ranked = percent_rank(center_finding_counts(wh), "finding_count", "_pr", descending=not corrected)
    return ranked.select("center_id", "finding_count",
                         (F.lit(100.0) * F.col("_pr")).alias("historical_risk_index"))


def risk_indices(wh: Warehouse) -> DataFrame:
    """Every center of the dimension with its six unrounded indices, missing as 0."""
    base = wh.dim_center.select("center_id", "center_name", "state_name", "is_synthetic_anomalous_center")
    parts = [
        score_anomaly_index(wh).select("center_id", "score_anomaly_index"),
        complaint_index(wh).select("center_id", "complaint_index"),
        attendance_index(wh).select("center_id", "attendance_index"),
        capacity_index(wh),
        infra_risk_index(wh).select("center_id", "infra_risk_index"),
        historical_risk_index(wh).select("center_id", "historical_risk_index"),
    ]
    out = base
    for p in parts:
        out = out.join(p, "center_id", "left")
    return out.fillna(0.0, subset=list(INDEX_COLUMNS))


def with_composite(df: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS,
                   out: str = "composite_integrity_risk_score") -> DataFrame:
    total = None
    for name, w in weights.items():
        term = F.lit(float(w)) * F.col(name)
        total = term if total is None else total + term
    return df.withColumn(out, total)


def composite_scores(wh: Warehouse, weights: Mapping[str, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """All centers with unrounded indices and composite."""
    return with_composite(risk_indices(wh), weights)


def rounded_indices(df: DataFrame) -> DataFrame:
    cols = list(INDEX_COLUMNS) + ["composite_integrity_risk_score"]
    return df.select(*[round_half_up(c, 1).alias(c) if c in cols else F.col(c) for c in df.columns])


def composite_risk_score(wh: Warehouse, n: int = 20,
                         weights: Mapping[str, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """The n centers with the highest composite, ties to the lower id; outputs rounded."""
    scored = composite_scores(wh, weights)
    top = top_k(scored, [F.col("composite_integrity_risk_score").desc(), F.col("center_id").asc()], n)
    return rounded_indices(top).select(
        "center_id", "center_name", "state_name", "is_synthetic_anomalous_center",
        *INDEX_COLUMNS, "composite_integrity_risk_score")


def high_risk_centers(wh: Warehouse, anomaly_above: float = 60.0, complaint_above: float = 80.0) -> DataFrame:
    """Centers above either threshold with quick score 0.55 anomaly + 0.45 complaint."""
    base = wh.dim_center.select("center_id", "center_name", "state_name", "is_synthetic_anomalous_center")
    a = score_anomaly_index(wh).select("center_id", "score_anomaly_index")
    c = complaint_index(wh).select("center_id", "complaint_index")
    df = (base.join(a, "center_id", "left").join(c, "center_id", "left")
          .fillna(0.0, subset=["score_anomaly_index", "complaint_index"]))
    kept = df.where((F.col("score_anomaly_index") > anomaly_above) | (F.col("complaint_index") > complaint_above))
    quick = F.lit(0.55) * F.col("score_anomaly_index") + F.lit(0.45) * F.col("complaint_index")
    return (kept.withColumn("quick_risk_score", quick)
            .orderBy(F.col("quick_risk_score").desc(), F.col("center_id").asc())
            .select("center_id", "center_name", "state_name", "is_synthetic_anomalous_center",
                    round_half_up("score_anomaly_index").alias("score_anomaly_index"),
                    round_half_up("complaint_index").alias("complaint_index"),
                    round_half_up("quick_risk_score").alias("quick_risk_score")))


def center_ranking(wh: Warehouse, n: int = 20) -> DataFrame:
    """Top centers by mean total score of present candidates, national and state ranks."""
    means = (wh.present.where(F.col("total_score").isNotNull() & F.col("center_id").isNotNull())
             .groupBy("center_id").agg(F.avg("total_score").alias("_mean")))
    means = checkpointed(means)  # ranks are joined on the mean, which must not be worked out twice
    names = wh.dim_center.select("center_id", "center_name", "state_name")
    df = means.join(names, "center_id", "left")
    national = competition_rank(df, "_mean", "national_rank")
    both = competition_rank(national, "_mean", "state_rank", group_cols=["state_name"])
    n_ranked = means.select(F.count(F.lit(1))).scalar()
    pct = F.when(n_ranked <= 1, F.lit(0.0)).otherwise(
        (F.col("national_rank") - 1).cast("double") / (n_ranked - 1).cast("double"))
    out = both.select("center_id", "center_name", "state_name",
                      round_half_up("_mean").alias("avg_score"),
                      F.col("national_rank").cast("int").alias("national_rank"),
                      F.col("state_rank").cast("int").alias("state_rank"),
                      pct.alias("national_percentile"))
    return top_k(out, [F.col("national_rank").asc(), F.col("center_id").asc()], n)


def center_performance_summary(wh: Warehouse) -> DataFrame:
    """Per center of the dimension: allocation, attendance, score and event counts.

    The fact is scanned once with conditional aggregates.
    """
    fact = (wh.fact_performance.where(F.col("center_id").isNotNull()).groupBy("center_id")
            .agg(F.count(F.lit(1)).alias("candidates_allocated"),
                 F.count_if(F.col("attendance_status") == "present").alias("candidates_present"),
                 F.avg("total_score").alias("_avg"), F.stddev_samp("total_score").alias("_sd")))
    complaints = (wh.complaints.where(F.col("center_id").isNotNull()).groupBy("center_id")
                  .agg(F.count_distinct("complaint_id").alias("complaint_count")))
    incidents = (wh.incidents.where(F.col("center_id").isNotNull()).groupBy("center_id")
                 .agg(F.count_distinct("incident_id").alias("incident_count")))
    base = wh.dim_center.select("center_id", "center_name", "state_name", "district_name",
                                "is_synthetic_anomalous_center")
    df = (base.join(fact, "center_id", "left").join(complaints, "center_id", "left")
          .join(incidents, "center_id", "left"))
    zero = F.lit(0).cast("bigint")
    allocated = F.coalesce(F.col("candidates_allocated"), zero)
    present = F.coalesce(F.col("candidates_present"), zero)
    return df.select(
        "center_id", "center_name", "state_name", "district_name",
        allocated.alias("candidates_allocated"), present.alias("candidates_present"),
        round_half_up(F.lit(100.0) * safe_ratio(present, allocated)).alias("attendance_rate_pct"),
        round_half_up("_avg").alias("avg_total_score"),
        round_half_up("_sd").alias("score_stddev"),
        F.coalesce(F.col("complaint_count"), zero).alias("complaint_count"),
        F.coalesce(F.col("incident_count"), zero).alias("incident_count"),
        "is_synthetic_anomalous_center")
