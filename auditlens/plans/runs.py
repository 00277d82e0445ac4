"""Whole jobs: publishing, fairness audit, complaint forecast and the end-to-end run.

Each job reads the warehouse lazily, writes its outputs (Parquet tables and
header CSV exports) under the folders it is given, and returns its main
result read back from storage, so a retried or resumed run sees exactly what
was written.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.forecast import MIN_HISTORY, trend_weekly_forecast
from ..sources.sinks import write_csv
from . import eda, etl, fairness, history, ml, publish
from .stored import StoredWarehouse
from .warehouse import Warehouse

PUBLISH_COLUMNS = ("center_id", "sql_score", "ml_score", "final_score", "risk_band", "confidence",
                   "segment_label", "top_factor_1", "top_factor_2", "top_factor_3", ml.LABEL, "scored_at")


def ensure_rule_snapshot(wh: Warehouse, warehouse_dir: str, rule_time: dt.datetime) -> DataFrame:
    """Newest rule score per center, scoring a first run when the history is empty."""
    hist = history.read_history(wh.spark, warehouse_dir)
    if hist is None:
        history.monthly_integrity_report(wh, warehouse_dir, rule_time)
        hist = history.read_history(wh.spark, warehouse_dir)
    return history.latest_risk_snapshot(hist)


def publish_final_scores(wh: Warehouse, warehouse_dir: str, out_dir: str, at: dt.datetime,
                         rule_time: dt.datetime, seed: int = 42, scores: DataFrame | None = None) -> DataFrame:
    """Blend the latest rule score with the trained model and publish the audit list.

    Writes the final snapshot to the history, the top-20 audit list as CSV
    and the top-10 recovery table; returns the appended final rows.
    """
    spark = wh.spark
    latest = ensure_rule_snapshot(wh, warehouse_dir, rule_time).persist(StorageLevel.MEMORY_AND_DISK)
    if scores is None:
        feats = ml.center_features(wh).persist(StorageLevel.MEMORY_AND_DISK)
        scores = ml.ml_scoring_run(spark, feats, os.path.join(out_dir, "ml"), seed)
    blend = publish.blend_risk_scores(
        scores.select("center_id", F.col("risk_probability").alias("p")),
        scores.select("center_id", F.col("ensemble_anomaly_votes").alias("votes")),
        latest, wh.dim_center).persist(StorageLevel.MEMORY_AND_DISK)
    segments = scores.select("center_id", F.col("kmeans_segment").alias("segment"), "segment_label")
    snapshot = publish.final_risk_snapshot(blend, segments, scores, warehouse_dir, at)
    publish.export_audit_list(publish.audit_priority_report(snapshot), os.path.join(out_dir, "audit_priority"))
    publish.topk_recovery(blend).coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "topk_recovery"))
    return snapshot.select(*PUBLISH_COLUMNS)


def fairness_audit_run(wh: Warehouse, out_dir: str, seed: int = 42, scores: DataFrame | None = None) -> DataFrame:
    """State correlation, flag-by-state test and infrastructure proxy check of the model.

    Writes each check's table under ``out_dir`` and returns one summary row
    per check: check, statistic, p_value, verdict.
    """
    spark = wh.spark
    feats = ml.center_features(wh).persist(StorageLevel.MEMORY_AND_DISK)
    if scores is None:
        scores = ml.ml_scoring_run(spark, feats, os.path.join(out_dir, "ml"), seed)
    p = scores.select("center_id", F.coalesce(F.col("risk_probability"), F.lit(0.0)).alias("p"))
    corr = fairness.group_correlation(feats.select("center_id", "state_name").join(p, "center_id"))
    flags = (scores.select("center_id", F.col("ensemble_flag").alias("flag"))
             .join(wh.dim_center.select("center_id", "state_name"), "center_id"))
    indep = fairness.flag_independence(flags)
    normal = feats.where(F.col(ml.LABEL) == F.lit(False)).select("center_id", "internet_reliability_score")
    proxy = fairness.proxy_check(normal.join(p, "center_id"))
    for name, df in (("state_correlation", corr), ("flag_independence", indep), ("infrastructure_proxy", proxy)):
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, name))
    corr = spark.read.parquet(os.path.join(out_dir, "state_correlation"))
    indep = spark.read.parquet(os.path.join(out_dir, "flag_independence"))
    proxy = spark.read.parquet(os.path.join(out_dir, "infrastructure_proxy"))
    worst = corr.where("is_largest").select(
        F.lit("state_correlation").alias("check"), F.col("r").alias("statistic"),
        F.lit(None).cast("double").alias("p_value"),
        F.when(F.col("needs_review"), F.concat(F.lit("review: "), F.col("state_name")))
        .otherwise(F.lit("acceptable")).alias("verdict"))
    test = indep.select(F.lit("flag_independence").alias("check"), F.col("chi2").alias("statistic"), "p_value",
                        F.when(F.col("concern"), F.lit("concern")).otherwise(F.lit("acceptable")).alias("verdict"))
    prox = proxy.select(F.lit("infrastructure_proxy").alias("check"), F.col("r").alias("statistic"),
                        F.lit(None).cast("double").alias("p_value"), "verdict")
    return worst.unionByName(test).unionByName(prox)


def complaint_forecast(wh: Warehouse, out_dir: str | None = None, horizon: int = 30) -> DataFrame:
    """30-day complaint forecast; with ``out_dir`` also the CSV export and a summary.

    The summary records the history length and the mean forecast over the
    horizon, or that the forecast was skipped for a short history.
    """
    spark = wh.spark
    daily = eda.daily_complaint_counts(wh)
    fc = trend_weekly_forecast(daily, horizon)
    if out_dir is None:
        return fc
    table = os.path.join(out_dir, "forecast_table")
    fc.write.mode("overwrite").parquet(table)
    fc = spark.read.parquet(table)
    write_csv(fc.orderBy("ds"), os.path.join(out_dir, "forecast"), single_file=True)
    days = daily.count()
    mean = fc.where("is_future").agg(F.avg("yhat")).first()[0]
    status = "skipped: fewer than 10 days of history" if mean is None else "forecast"
    spark.createDataFrame([(days, mean, status)], "history_days bigint, mean_daily_forecast double, status string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "forecast_summary"))
    return fc


def complaint_forecast_by_state(wh: Warehouse, out_dir: str, horizon: int = 30) -> DataFrame:
    """The complaint forecast of every state by itself, all in one job.

    Writes the forecast as CSV and the states whose history is too short, with their days, to ``skipped``.
    """
    spark, states = wh.spark, wh.dim_center.where("state_name is not null").select("center_id", "state_name")
    daily = os.path.join(out_dir, "daily")
    (wh.complaints.where("complaint_date is not null").join(states, "center_id").groupBy("state_name", F.col("complaint_date").alias("ds"))
     .agg(F.count_distinct("complaint_id").alias("y")).write.mode("overwrite").parquet(daily))
    history = spark.read.parquet(daily)
    found = trend_weekly_forecast(history, horizon, ["state_name"]).join(history, ["state_name", "ds"], "left")
    table = os.path.join(out_dir, "forecast_table")
    found.select("state_name", "ds", "is_future", "y", "yhat", "yhat_lower", "yhat_upper").write.mode("overwrite").parquet(table)
    write_csv(spark.read.parquet(table), os.path.join(out_dir, "forecast"))
    (history.groupBy("state_name").agg(F.count("*").alias("history_days")).where(F.col("history_days") < MIN_HISTORY)
     .write.mode("overwrite").parquet(os.path.join(out_dir, "skipped")))
    return spark.read.parquet(table)


def forecast_accuracy(daily: DataFrame, held_out: int = 14, out_dir: str | None = None) -> DataFrame:
    """Forecast and error for the last ``held_out`` rows of ``daily`` (ds, y), fitted on all earlier rows.

    No rows if too few are left to fit on; with ``out_dir`` a table there records whether that was so.
    """
    last = daily.orderBy(F.desc("ds")).limit(held_out)
    span = last.agg(F.min("ds").alias("first"), F.max("ds").alias("last")).first()
    before = daily.where(F.col("ds") < F.lit(span["first"]))
    end = before.agg(F.max("ds")).first()[0]
    days = (span["last"] - end).days if end else held_out
    if out_dir:
        enough = before.count() >= MIN_HISTORY
        status = "checked" if enough else f"skipped: fewer than {MIN_HISTORY} days before the held-out ones"
        daily.sparkSession.createDataFrame([(status,)], "status string").coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "accuracy_status"))
    found = trend_weekly_forecast(before, days).drop("is_future").join(last.select("ds", "y"), "ds")
    error = F.abs(F.col("y") - F.col("yhat"))
    mean = found.agg(F.avg(error)).scalar()
    return found.select("ds", F.col("y").cast("bigint").alias("y"), "yhat", "yhat_lower", "yhat_upper",
                        error.alias("abs_error"), mean.alias("mean_abs_error"))


def integrity_run_end_to_end(wh: Warehouse, warehouse_dir: str, out_dir: str, at: dt.datetime,
                             rule_time: dt.datetime, seed: int = 42) -> DataFrame:
    """Validate, load, score rules, screen, learn, blend and publish; returns the audit list.

    The load stores the validation report with the star schema. All later steps read the stored star.
    """
    spark = wh.spark
    etl.etl_star_schema(wh, warehouse_dir, "load", False)
    wh = StoredWarehouse(spark, warehouse_dir, "load")
    history.monthly_integrity_report(wh, warehouse_dir, rule_time)
    eda.eda_statistics_run(wh, os.path.join(out_dir, "eda"))
    feats = ml.center_features(wh).persist(StorageLevel.MEMORY_AND_DISK)
    scores = ml.ml_scoring_run(spark, feats, os.path.join(out_dir, "ml"), seed)
    publish_final_scores(wh, warehouse_dir, os.path.join(out_dir, "publish"), at, rule_time, seed, scores)
    fairness_audit_run(wh, os.path.join(out_dir, "fairness"), seed, scores)
    complaint_forecast(wh, os.path.join(out_dir, "forecast"))
    return spark.read.option("header", True).option("inferSchema", True).csv(
        os.path.join(out_dir, "publish", "audit_priority"))
