"""Center risk learned from what audits found, for data in which nobody marked the bad centers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalise_label
from ..operators.neighbours import checkpointed
from ..sources.schemas import FEATURES
from . import ml

SERIOUS = ("high", "critical")


def audit_outcomes(audit: DataFrame, audit_finding: DataFrame) -> DataFrame:
    """Per audited center, whether any of its audits has a serious finding."""
    serious = audit_finding.where(normalise_label("severity").isin(*SERIOUS)).select("audit_id", F.lit(True).alias("serious")).distinct()
    return (audit.where("exam_center_id is not null").join(serious, "audit_id", "left")
            .groupBy(F.col("exam_center_id").alias("center_id")).agg(F.coalesce(F.bool_or("serious"), F.lit(False)).alias("audit_outcome")))


def retrain_from_audits(features: DataFrame, outcomes: DataFrame, model_dir: str, seed: int = 42) -> DataFrame:
    """Learn the outcome of audits from the features of the audited centers, and score all centers.

    Three in ten audited centers of each outcome are held out. The model, the order of its
    features and its quality on those centers are stored under ``model_dir``. Without both
    outcomes nothing is learned or stored, and every probability is null.
    """
    spark = features.sparkSession
    centers = checkpointed(features.select("center_id", *FEATURES).join(outcomes, "center_id", "left"))
    known = centers.where("audit_outcome is not null").withColumnRenamed("audit_outcome", ml.LABEL)
    if known.select(ml.LABEL).distinct().count() < 2:
        return centers.select("center_id", "audit_outcome", F.lit(None).cast("double").alias("risk_probability"))
    split = checkpointed(ml.stratified_split(known, seed=seed))
    model = ml.fit_risk_model(known, split, seed=seed)
    ml.store_risk_model(model, model_dir, spark)
    report, auc = ml.held_out_report(known, split, ml.boosted_risk_model(known, split, model))
    report.write.mode("overwrite").parquet(os.path.join(model_dir, "held-out-report"))
    auc.write.mode("overwrite").parquet(os.path.join(model_dir, "held-out-auc"))
    scored = ml.boosted_risk_model(centers, split, model)
    return centers.select("center_id", "audit_outcome").join(scored.select("center_id", "risk_probability"), "center_id")
