"""One entry point per published query: ``job(spark, raw_dir) -> DataFrame``.

``raw_dir`` is the folder holding the raw exam tables as ``<table>.parquet``.
Each job builds the warehouse lazily from those tables and returns the
query's result without collecting it. Jobs that keep history write it under
a new folder of the session's shared checkpoint folder unless given one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from .operators.neighbours import checkpointed
from .plans import audit_model, catalog, coordination, dashboard, eda, etl, exam_ops, fairness, history, ml, quality, risk, rules, runs, staffing, views
from .plans.stored import StoredWarehouse
from .plans.warehouse import Warehouse
from .session import scratch_path
from .sources.sinks import write_csv


def _wh(spark: SparkSession, raw_dir: str) -> Warehouse:
    return Warehouse.from_raw(spark, raw_dir)


# --- rule-based risk -------------------------------------------------------

def composite_risk_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 centers to audit first by the weighted composite of six sub-indices."""
    return risk.composite_risk_score(_wh(spark, raw_dir))


def score_anomaly_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per center, 0-100 index of suspiciously uniform answering behaviour."""
    return risk.score_anomaly_index(_wh(spark, raw_dir))


def complaint_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per center, 100 x ascending percent rank of its complaint count."""
    return risk.complaint_index(_wh(spark, raw_dir))


def attendance_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per center, attendance rate and closeness to the expected 95.5 percent."""
    return risk.attendance_index(_wh(spark, raw_dir))


def capacity_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per center, 100 minus internet reliability."""
    return risk.capacity_index(_wh(spark, raw_dir))


def infra_risk_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per center, infrastructure weakness relative to the best-equipped center."""
    return risk.infra_risk_index(_wh(spark, raw_dir))


def historical_risk_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per audited center, 100 x descending percent rank of its finding count."""
    return risk.historical_risk_index(_wh(spark, raw_dir))


def high_risk_centers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Centers above the anomaly or complaint threshold, by quick score."""
    return risk.high_risk_centers(_wh(spark, raw_dir))


def center_ranking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 20 centers by mean score, with national and state ranks."""
    return risk.center_ranking(_wh(spark, raw_dir))


def complaint_percentile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top 20 centers by percent rank of complaint count."""
    return risk.complaint_percentile(_wh(spark, raw_dir))


def center_performance_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per center: allocation, attendance, score statistics, complaints and incidents; also a named view for SQL."""
    summary = risk.center_performance_summary(_wh(spark, raw_dir))
    summary.createOrReplaceTempView(views.PERFORMANCE_VIEW)
    return summary


# --- star schema -----------------------------------------------------------

def build_dim_center(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One denormalised row per center: geography names and infrastructure survey."""
    return _wh(spark, raw_dir).dim_center


def build_dim_session(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per examination session."""
    return _wh(spark, raw_dir).dim_session


def build_dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One calendar row per date seen in sessions, complaints, incidents or audits."""
    return _wh(spark, raw_dir).dim_date


def build_fact_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per allocated sitting, with latest capture and latest score sheet."""
    return _wh(spark, raw_dir).fact_performance


def build_event_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Complaint, incident, audit and finding facts, one row per distinct event."""
    return _wh(spark, raw_dir).event_facts


# --- statistical screening ---------------------------------------------------

def score_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """National count, mean, median and sample deviation of present total scores."""
    return eda.score_summary(_wh(spark, raw_dir))


def score_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact, linearly interpolated quantiles of present total scores."""
    return eda.score_quantiles(_wh(spark, raw_dir))


def approx_score_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-pass quantiles of present total scores with a bounded rank error."""
    return eda.approx_score_quantiles(_wh(spark, raw_dir))


def score_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forty equal-width bins of present total scores, empty bins included."""
    return eda.score_histogram(_wh(spark, raw_dir))


def attendance_rate_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Twenty-five equal-width bins of center attendance percentages."""
    return eda.attendance_rate_histogram(_wh(spark, raw_dir))


def score_density_by_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score density at planted versus normal centers, thirty bins each."""
    return eda.score_density_by_flag(_wh(spark, raw_dir))


def state_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Score mean, deviation and count per state, best mean first."""
    return eda.state_performance(_wh(spark, raw_dir))


def daily_complaint_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct complaints per complaint date."""
    return eda.daily_complaint_counts(_wh(spark, raw_dir))


def complaint_crosstab(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Complaints by state and category, zero cells included."""
    return eda.complaint_crosstab(_wh(spark, raw_dir))


def chi_square_category_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chi-square independence test of complaint category and state."""
    return eda.chi_square_category_state(_wh(spark, raw_dir))


def chi_square_planted_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chi-square test of planted centers across states."""
    return eda.chi_square_planted_state(_wh(spark, raw_dir))


def anova_cctv_tiers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One-way ANOVA of present total scores across CCTV tiers."""
    return eda.anova_cctv_tiers(_wh(spark, raw_dir))


def _exported(df: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """``df``, computed once and also written as CSV with a header."""
    df = checkpointed(df)
    write_csv(df, path, single_file)
    return df


def infrastructure_correlation(spark: SparkSession, raw_dir: str, export_path: str | None = None) -> DataFrame:
    """Pearson matrix of four infrastructure measures and complaint count, also exported as CSV."""
    return _exported(eda.infrastructure_correlation(_wh(spark, raw_dir)), export_path or scratch_path(spark, "correlation"), single_file=True)


def zscore_outliers(spark: SparkSession, raw_dir: str, export_path: str | None = None) -> DataFrame:
    """Every center, flagged if its mean score is over two population deviations out; also exported as CSV."""
    return _exported(eda.zscore_outliers(_wh(spark, raw_dir)), export_path or scratch_path(spark, "outliers"))


def iqr_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Centers whose mean score lies outside the 1.5 IQR fences."""
    return eda.iqr_outliers(_wh(spark, raw_dir))


def outlier_flag_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Precision, recall and F1 of the z-score and IQR screens."""
    return eda.outlier_flag_metrics(_wh(spark, raw_dir))


def qualify_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Present candidates qualified when the total reaches the national median."""
    return eda.qualify_results(_wh(spark, raw_dir))


def pass_rate_ci(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per center pass rate with its unclipped Wald 95 percent interval."""
    return eda.pass_rate_ci(_wh(spark, raw_dir))


def small_sample_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Centers under 50 present candidates and their mean interval width."""
    return eda.small_sample_summary(_wh(spark, raw_dir))


def classification_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of the z-score screen against the planted flag."""
    return eda.zscore_classification_report(_wh(spark, raw_dir))


def roc_auc(spark: SparkSession, raw_dir: str) -> DataFrame:
    """ROC AUC of the composite risk score against the planted flag."""
    return eda.composite_roc_auc(_wh(spark, raw_dir))


def eda_statistics_run(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole screening job: exports its tables and returns headline findings."""
    wh = _wh(spark, raw_dir).materialize()
    return eda.eda_statistics_run(wh, out_dir or scratch_path(spark, "eda"))


# --- exam operations ---------------------------------------------------------

def candidate_score_percentile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """National percentile of each present candidate's total, ties at average rank."""
    return exam_ops.candidate_score_percentile(_wh(spark, raw_dir))


def candidate_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    """National competition rank of each present candidate, highest total first."""
    return exam_ops.candidate_rank(_wh(spark, raw_dir))


def pseudonymize_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Candidates' contact details replaced by SHA-256 hashes."""
    return exam_ops.pseudonymize_candidates(_wh(spark, raw_dir).raw.candidate)


def expand_seats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per seat of every room, with row, column and label."""
    return exam_ops.expand_seats(_wh(spark, raw_dir).raw.room)


def allocate_seats(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Seat candidates in id order on a seeded shuffle of their center's seats."""
    raw = _wh(spark, raw_dir).raw
    return exam_ops.allocate_seats(raw.candidate, raw.room, seed)


def build_fact_invigilator(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Who served at which center in which session, and whether they came."""
    raw = _wh(spark, raw_dir).raw
    return staffing.build_fact_invigilator(raw.invigilator_duty, raw.room)


def invigilator_assignment(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """An available invigilator of the center for every room and session, evenly shared."""
    raw = _wh(spark, raw_dir).raw
    return staffing.assign_invigilators(raw.room, raw.invigilator, raw.exam_session, seed)


def invigilator_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where too few invigilators were on duty for the candidates seated."""
    return staffing.invigilator_coverage(_wh(spark, raw_dir))


def inject_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Plant a labelled cheating signature at 5 percent of centers to test detectors."""
    return exam_ops.inject_anomalies(_wh(spark, raw_dir))


def assign_surrogate_keys(spark: SparkSession, raw_dir: str, last_id: int = 0) -> DataFrame:
    """Performance ids continuing after the highest id already loaded."""
    return exam_ops.assign_surrogate_keys(_wh(spark, raw_dir).raw.allocation, last_id)


# --- data quality and loading ---------------------------------------------------

def validation_report(spark: SparkSession, raw_dir: str, report_path: str | None = None, strict: bool = False) -> DataFrame:
    """One row per issue found in the raw tables, stored as Parquet; with ``strict``, any issue then raises."""
    path = report_path or scratch_path(spark, "validation")
    quality.validation_report(_wh(spark, raw_dir).raw).write.parquet(path)
    report = spark.read.parquet(path)
    if strict and not report.isEmpty():
        raise quality.ValidationError(f"the raw tables have issues; see {path}")
    return report


def orphan_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each distinct reference value that names no parent row."""
    return quality.orphan_keys(_wh(spark, raw_dir).raw)


def duplicate_key_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key values held by several rows, exact repeats told from conflicts."""
    return quality.duplicate_key_report(_wh(spark, raw_dir).raw)


def etl_star_schema(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
                    run_id: str = "load", strict: bool = False) -> DataFrame:
    """Validate and load the star schema as one all-or-nothing run; rows per table."""
    return etl.etl_star_schema(_wh(spark, raw_dir), warehouse_dir or scratch_path(spark, "warehouse"),
                               run_id, strict)


def publish_sql_catalog(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, database: str = "default") -> DataFrame:
    """Load the star schema and offer its tables and two dashboard views by name to every SQL session."""
    folder = warehouse_dir or scratch_path(spark, "warehouse")
    etl.etl_star_schema(_wh(spark, raw_dir), folder, "load")
    return catalog.publish_sql_catalog(spark, folder, database=database)


def executive_dashboard(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Headline figures for the nation, states and districts, from the stored star schema; it is loaded first if no folder is given."""
    folder = warehouse_dir or scratch_path(spark, "warehouse")
    if warehouse_dir is None:
        etl.etl_star_schema(_wh(spark, raw_dir), folder, "load")
    return dashboard.executive_dashboard(StoredWarehouse(spark, folder))


def candidate_dashboard(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """How groups of candidates fare, from the stored star schema; it is loaded first if no folder is given."""
    folder = warehouse_dir or scratch_path(spark, "warehouse")
    if warehouse_dir is None:
        etl.etl_star_schema(_wh(spark, raw_dir), folder, "load")
    return dashboard.candidate_dashboard(StoredWarehouse(spark, folder))


def exam_day_operations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How every center ran in every session, and where attendance and scores are heading."""
    return dashboard.exam_day_operations(_wh(spark, raw_dir))


def build_small_dimensions(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Invigilators and question paper sets as dimensions of the star schema."""
    return staffing.build_small_dimensions(_wh(spark, raw_dir), warehouse_dir or scratch_path(spark, "warehouse"))


# --- score history ---------------------------------------------------------------

DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)


def monthly_integrity_report(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
                             at: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Score every center and append the indices to the risk history under one time."""
    return history.monthly_integrity_report(_wh(spark, raw_dir), warehouse_dir or scratch_path(spark, "warehouse"), at)


DEFAULT_MONTHS = ((2026, 4), (2026, 5), (2026, 6))


def risk_trend(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, months: Sequence[tuple[int, int]] = DEFAULT_MONTHS) -> DataFrame:
    """The risk history as each month's end knew it, and how every center's score and rank moved."""
    return history.risk_trend(_wh(spark, raw_dir), warehouse_dir or scratch_path(spark, "warehouse"), months)


def latest_rule_scores(spark: SparkSession, warehouse_dir: str) -> DataFrame | None:
    """Newest rule-based score per center from a warehouse's history, if it has one."""
    hist = history.read_history(spark, warehouse_dir)
    return None if hist is None else history.latest_risk_snapshot(hist)


# --- learning on centers ------------------------------------------------------------

def _features(spark: SparkSession, raw_dir: str) -> DataFrame:
    return ml.center_features(_wh(spark, raw_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def center_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One model-ready row of ten features per center with present candidates."""
    return ml.center_features(_wh(spark, raw_dir))


def standardize_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten features scaled to mean 0 and population deviation 1."""
    return ml.standardize_features(_features(spark, raw_dir))


def isolation_forest_scores(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Isolation-forest score and flag per center, about 5 percent flagged."""
    return ml.isolation_forest_scores(ml.standardize_features(_features(spark, raw_dir)), seed=seed)


def local_outlier_factor(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Local outlier factor with 15 neighbours; the top 5 percent flagged."""
    return ml.local_outlier_factor(ml.standardize_features(_features(spark, raw_dir)))


def dbscan_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Density clusters of centers; noise centers flagged."""
    return ml.dbscan_clusters(ml.standardize_features(_features(spark, raw_dir)))


def detector_flag_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Precision, recall and F1 of the neighbour and density detectors."""
    feats = _features(spark, raw_dir)
    scaled = ml.standardize_features(feats).persist(StorageLevel.MEMORY_AND_DISK)
    return ml.detector_flag_metrics(feats, {
        "lof": (ml.local_outlier_factor(scaled), "lof_anomaly"),
        "dbscan": (ml.dbscan_clusters(scaled), "dbscan_anomaly")})


def detector_flag_metrics_all(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Precision, recall and F1 of all three detectors and their vote, all from one run of the detectors."""
    votes = checkpointed(ensemble_vote(spark, raw_dir, seed))
    flags = {"isolation_forest": "isolation_forest_anomaly", "lof": "lof_anomaly", "dbscan": "dbscan_anomaly", "ensemble": "ensemble_flag"}
    return ml.detector_flag_metrics(_features(spark, raw_dir), {method: (votes, flag) for method, flag in flags.items()})


def ensemble_vote(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Votes of forest, LOF and DBSCAN per center; flagged when two or more agree."""
    feats = _features(spark, raw_dir)
    scaled = ml.standardize_features(feats).persist(StorageLevel.MEMORY_AND_DISK)
    return ml.ensemble_vote(feats, ml.isolation_forest_scores(scaled, seed=seed),
                            ml.local_outlier_factor(scaled), ml.dbscan_clusters(scaled))


def kmeans_segments(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Four k-means segments of centers, best of ten seeded restarts."""
    return ml.kmeans_segments(ml.standardize_features(_features(spark, raw_dir)), seed=seed)


def segment_profiles(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Raw feature means, size and planted share per k-means segment."""
    feats = _features(spark, raw_dir)
    return ml.segment_profiles(feats, ml.kmeans_segments(ml.standardize_features(feats), seed=seed))


def segment_labels(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Every center with its k-means segment and the segment's name."""
    feats = _features(spark, raw_dir)
    return ml.segment_labels(feats, ml.kmeans_segments(ml.standardize_features(feats), seed=seed))


def stratified_split(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """70/30 train/test split of centers keeping the planted share, by seed."""
    return ml.stratified_split(ml.center_features(_wh(spark, raw_dir)), seed=seed)


def _fitted(spark: SparkSession, raw_dir: str, seed: int = 42):
    feats = _features(spark, raw_dir)
    split = ml.stratified_split(feats, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    return feats, split, ml.fit_risk_model(feats, split, seed=seed)


def boosted_risk_model(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Gradient-boosted risk probability for every center, trained on the train split."""
    feats, split, model = _fitted(spark, raw_dir, seed)
    return ml.boosted_risk_model(feats, split, model)


def train_and_store_risk_model(spark: SparkSession, raw_dir: str, model_dir: str | None = None,
                               seed: int = 42) -> DataFrame:
    """Train, evaluate and store the classifier, reload it, and score centers with both."""
    feats, split, model = _fitted(spark, raw_dir, seed)
    return ml.train_and_store(spark, feats, split, model, model_dir or scratch_path(spark, "risk-model"))


def retrain_from_audits(spark: SparkSession, raw_dir: str, model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Risk of every center, learned from the findings of past audits instead of known bad centers."""
    wh = _wh(spark, raw_dir)
    return audit_model.retrain_from_audits(ml.center_features(wh), audit_model.audit_outcomes(wh.raw.audit, wh.raw.audit_finding),
                                           model_dir or scratch_path(spark, "audit-model"), seed)


def tree_shap(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Exact tree Shapley contributions per center and feature to the risk log-odds."""
    feats, _, model = _fitted(spark, raw_dir, seed)
    return ml.model_shap(spark, model, feats, scratch_path(spark, "risk-model"))


def top_factors(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Each center's three strongest risk contributions as readable reasons."""
    return ml.top_factors(tree_shap(spark, raw_dir, seed))


def shap_importance(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Features ranked by mean absolute contribution to the risk log-odds."""
    return ml.shap_importance(tree_shap(spark, raw_dir, seed))


def ml_scoring_run(spark: SparkSession, raw_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Features, detectors, vote, risk probability, reasons and segment per center."""
    return ml.ml_scoring_run(spark, _features(spark, raw_dir), out_dir or scratch_path(spark, "ml-run"), seed)


# --- publishing, fairness, forecast ---------------------------------------------------

DEFAULT_PUBLISH_TIME = dt.datetime(2026, 7, 15, 0, 0, 0)


def publish_final_scores(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
                         out_dir: str | None = None, at: dt.datetime = DEFAULT_PUBLISH_TIME,
                         seed: int = 42) -> DataFrame:
    """Blend the latest rule score with the model, snapshot every center, export the audit list."""
    return runs.publish_final_scores(_wh(spark, raw_dir), warehouse_dir or scratch_path(spark, "warehouse"),
                                     out_dir or scratch_path(spark, "publish"), at, DEFAULT_RUN_TIME, seed)


def fairness_audit_run(spark: SparkSession, raw_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Fairness audit of the risk model: one summary row per check with its verdict."""
    return runs.fairness_audit_run(_wh(spark, raw_dir), out_dir or scratch_path(spark, "fairness"), seed)


def fairness_controlled_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Correlation of the risk score with states and building types beyond what operational features explain."""
    return fairness.fairness_controlled_correlation(_wh(spark, raw_dir))


def complaint_forecast(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily complaints fitted and forecast 30 days ahead with an 80 percent interval."""
    return runs.complaint_forecast(_wh(spark, raw_dir), out_dir or scratch_path(spark, "forecast"))


def complaint_forecast_accuracy(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Error of the complaint forecast on the last 14 observed days, which the fit never sees."""
    return runs.forecast_accuracy(eda.daily_complaint_counts(_wh(spark, raw_dir)), out_dir=out_dir or scratch_path(spark, "forecast"))


def complaint_forecast_by_state(spark: SparkSession, raw_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily complaints of every state, fitted and forecast 30 days ahead."""
    return runs.complaint_forecast_by_state(_wh(spark, raw_dir), out_dir or scratch_path(spark, "forecast"))


def integrity_run_end_to_end(spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None,
                             out_dir: str | None = None, at: dt.datetime = DEFAULT_PUBLISH_TIME,
                             seed: int = 42) -> DataFrame:
    """The whole integrity run, from raw tables to the prioritised audit list."""
    return runs.integrity_run_end_to_end(_wh(spark, raw_dir), warehouse_dir or scratch_path(spark, "warehouse"),
                                         out_dir or scratch_path(spark, "run"), at, DEFAULT_RUN_TIME, seed)


def exam_rule_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shared seats, double sittings, overfull centers and answer sheets of absent candidates."""
    return rules.exam_rule_violations(_wh(spark, raw_dir).raw)


def coordinated_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Groups at one center and session who answered alike and unlike the rest of the country."""
    return coordination.coordinated_candidates(_wh(spark, raw_dir))


def typed_load_rejections(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Values present in the raw files that do not fit their declared type."""
    return quality.typed_load_rejections(_wh(spark, raw_dir).raw)


def register_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the star tables and the two reporting views for SQL clients."""
    return views.register_views(_wh(spark, raw_dir))
