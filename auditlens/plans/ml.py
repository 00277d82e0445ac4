"""Learning on centers: features, scaling, detectors, risk model, explanations, segments.

Inputs are center-grain tables built by aggregates over the performance
fact. Every step is a DataFrame job; only model parameters (trees, k-means
centers, scaling moments) ever reach the driver, and their size depends on
the model, not on the data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import factor_label, round_half_even, seeded_uniform_key
from ..operators import boosting, clustering, forest, neighbours
from ..operators.ranking import attach_ranks
from ..operators.statistics import classification_report, flag_metrics, roc_auc
from ..sources.schemas import FEATURES
from .warehouse import Warehouse

LABEL = "is_synthetic_anomalous_center"


def center_features(wh: Warehouse) -> DataFrame:
    """One row per center with a present row: the ten features, nulls as 0.

    present_count, state_name and the planted label ride along; the label is
    never a feature.
    """
    per = (wh.present.where(F.col("center_id").isNotNull()).groupBy("center_id")
           .agg(F.avg("total_score").alias("avg_score"), F.stddev_samp("total_score").alias("score_std"),
                F.avg("response_time_variance").alias("avg_response_time_variance"),
                F.avg("changed_answer_correct_rate").alias("avg_changed_answer_rate"),
                F.count(F.lit(1)).alias("present_count")))
    complaints = (wh.complaints.where(F.col("center_id").isNotNull()).groupBy("center_id")
                  .agg(F.count_distinct("complaint_id").alias("complaint_count")))
    incidents = (wh.incidents.where(F.col("center_id").isNotNull()).groupBy("center_id")
                 .agg(F.count_distinct("incident_id").alias("incident_count")))
    dim = wh.dim_center.select("center_id", "cctv_camera_count", "biometric_device_count",
                               "perimeter_security_rating", "internet_reliability_score", "state_name", LABEL)
    df = (per.join(complaints, "center_id", "left").join(incidents, "center_id", "left")
          .join(dim, "center_id", "left"))
    return df.select("center_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
                     F.col("present_count").cast("bigint"), "state_name", LABEL)


@dataclass
class Scaler:
    """Population mean and deviation per feature; a constant column scales to 0."""
    means: dict[str, float]
    stds: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, cols=FEATURES) -> "Scaler":
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        return cls({c: float(row[f"m_{c}"] or 0.0) for c in cols},
                   {c: float(row[f"s_{c}"] or 0.0) for c in cols})

    def transform(self, df: DataFrame) -> DataFrame:
        cols = []
        for c in df.columns:
            if c in self.means:
                s = self.stds[c]
                z = (F.col(c) - F.lit(self.means[c])) / F.lit(s) if s > 0 else F.lit(0.0)
                cols.append(z.alias(c))
            else:
                cols.append(F.col(c))
        return df.select(*cols)

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame([(c, self.means[c], self.stds[c]) for c in self.means],
                                     "feature string, mean double, std double")

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        rows = df.collect()
        return cls({r.feature: r.mean for r in rows}, {r.feature: r.std for r in rows})


def standardize_features(features: DataFrame) -> DataFrame:
    scaler = Scaler.fit(features)
    return scaler.transform(features.select("center_id", *FEATURES))


def stratified_split(features: DataFrame, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Exactly floor(test_fraction * n + 0.5) rows of each label value go to test.

    Rows are ordered within their label by a seeded hash of the center id, so
    the split does not depend on row order or partitioning.
    """
    rows = features.select("center_id", F.coalesce(F.col(LABEL), F.lit(False)).alias("label"),
                           seeded_uniform_key(seed, "center_id").alias("_h"))
    ranked = attach_ranks(rows, ["_h", "center_id"], ["label"])
    n_test = F.floor(F.lit(test_fraction) * F.col("n_group") + F.lit(0.5))
    split = F.when(F.col("n_before") < n_test, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select("center_id", "label", split.alias("split"))


@dataclass
class RiskModel:
    model: object
    scaler: Scaler
    features: tuple[str, ...] = FEATURES


def fit_risk_model(features: DataFrame, split: DataFrame, rounds: int = 150, seed: int = 42) -> RiskModel:
    train = (features.join(split.where(F.col("split") == "train").select("center_id"), "center_id")
             .withColumn("_y", F.coalesce(F.col(LABEL), F.lit(False))))
    model = boosting.fit_gbt(train, FEATURES, "_y", rounds=rounds, seed=seed)
    return RiskModel(model, Scaler.fit(features))


def boosted_risk_model(features: DataFrame, split: DataFrame, model: RiskModel) -> DataFrame:
    scored = boosting.score_gbt(model.model, features, FEATURES)
    return (scored.join(split.select("center_id", "split"), "center_id", "left")
            .select("center_id", "split", "risk_probability", (F.col("risk_probability") >= 0.5).alias("predicted")))


def store_risk_model(model: RiskModel, path: str, spark) -> None:
    """Persist the classifier, the ordered feature list and the scaler."""
    boosting.save_gbt(model.model, os.path.join(path, "classifier"))
    spark.createDataFrame([(i, f) for i, f in enumerate(model.features)], "position int, feature string") \
        .coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "features"))
    model.scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "scaler"))


def load_risk_model(path: str, spark) -> RiskModel:
    clf = boosting.load_gbt(os.path.join(path, "classifier"))
    feats = tuple(r.feature for r in spark.read.parquet(os.path.join(path, "features")).orderBy("position").collect())
    scaler = Scaler.from_frame(spark.read.parquet(os.path.join(path, "scaler")))
    return RiskModel(clf, scaler, feats)


def held_out_report(features: DataFrame, split: DataFrame, scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    test = (scored.where(F.col("split") == "test")
            .join(features.select("center_id", F.coalesce(F.col(LABEL), F.lit(False)).alias("_y")), "center_id"))
    return classification_report(test, "_y", "predicted"), roc_auc(test, "_y", "risk_probability")


def model_shap(spark, model: RiskModel, features: DataFrame, path: str) -> DataFrame:
    """Exact tree Shapley values per center and feature (log-odds), from the saved model."""
    clf_path = os.path.join(path, "classifier")
    boosting.save_gbt(model.model, clf_path)
    nodes = boosting.tree_nodes(spark, clf_path)
    return boosting.tree_shap(features, "center_id", model.features, nodes, list(model.model.treeWeights))


def top_factors(contributions: DataFrame, k: int = 3) -> DataFrame:
    """The k largest absolute contributions per center as 'name (+0.000)'.

    Equal absolute values put the later feature first. Each center holds ten rows.
    """
    order = F.create_map(*[x for i, f in enumerate(FEATURES) for x in (F.lit(f), F.lit(i))])
    rows = contributions.select("center_id", "feature", "shap_value",
                                F.abs("shap_value").alias("_abs"), order[F.col("feature")].alias("_pos"))
    largest = Window.partitionBy("center_id").orderBy(F.desc("_abs"), F.desc("_pos"))
    top = rows.withColumn("_k", F.row_number().over(largest)).where(F.col("_k") <= k).select(
        "center_id", "_k", factor_label("feature", "shap_value").alias("_label"))
    return (top.groupBy("center_id").pivot("_k", list(range(1, k + 1))).agg(F.first("_label"))
            .select("center_id", *[F.col(str(i)).alias(f"top_factor_{i}") for i in range(1, k + 1)]))


def shap_importance(contributions: DataFrame) -> DataFrame:
    """Features by mean absolute contribution; equal values share a rank."""
    means = contributions.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs"))
    return means.withColumn("importance_rank", F.rank().over(Window.orderBy(F.desc("mean_abs"))))  # one row per feature


# --- unsupervised detectors ----------------------------------------------------

def isolation_forest_scores(scaled: DataFrame, trees: int = 200, seed: int = 42) -> DataFrame:
    """Isolation-forest score minus its 95th percentile; flagged above 0."""
    return forest.isolation_forest(scaled, "center_id", FEATURES, trees=trees, seed=seed)


def local_outlier_factor(scaled: DataFrame, k: int = 15) -> DataFrame:
    """LOF with 15 neighbours; the top 5 percent are flagged."""
    return neighbours.local_outlier_factor(scaled, "center_id", FEATURES, k)


def dbscan_clusters(scaled: DataFrame, eps: float = 1.8, min_samples: int = 4) -> DataFrame:
    """Density clusters; centers in no dense region are noise and flagged."""
    return neighbours.dbscan(scaled, "center_id", FEATURES, eps, min_samples)


def detector_flag_metrics(features: DataFrame, flags: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per detector: precision, recall, F1 and flagged count against the label."""
    truth = features.select("center_id", F.coalesce(F.col(LABEL), F.lit(False)).alias("_y"))
    out = None
    for method, (df, flag) in flags.items():
        rows = truth.join(df.select("center_id", flag), "center_id", "left").withColumn(
            flag, F.coalesce(F.col(flag), F.lit(False)))
        m = flag_metrics(rows, flag, "_y", method)
        out = m if out is None else out.unionByName(m)
    return out


def ensemble_vote(features: DataFrame, forest_flags: DataFrame, lof: DataFrame, db: DataFrame) -> DataFrame:
    """Votes of the three detectors per center; flagged when at least two agree."""
    flags = ["isolation_forest_anomaly", "lof_anomaly", "dbscan_anomaly"]
    df = (features.select("center_id")
          .join(forest_flags.select("center_id", flags[0]), "center_id", "left")
          .join(lof.select("center_id", flags[1]), "center_id", "left")
          .join(db.select("center_id", flags[2]), "center_id", "left"))
    df = df.select("center_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in flags])
    votes = sum(F.col(f).cast("int") for f in flags)
    return df.select("*", votes.cast("int").alias("ensemble_anomaly_votes"),
                     (votes >= 2).alias("ensemble_flag"))


# --- segments --------------------------------------------------------------------

HIGH_RISK_SEGMENT = "High-Risk Operational Profile"
CONSTRAINED_SEGMENT = "Resource-Constrained"
WELL_RESOURCED_SEGMENT = "High-Performing / Well-Resourced"


def kmeans_segments(scaled: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Four k-means segments, best of ten seeded restarts, with distance to the segment mean."""
    return clustering.kmeans_segments(scaled, "center_id", FEATURES, k, restarts, seed)


def segment_profiles(features: DataFrame, segments: DataFrame, segment_col: str = "kmeans_segment") -> DataFrame:
    """Per segment: raw feature means and the share of planted centers (1 decimal)."""
    df = features.join(segments.select("center_id", F.col(segment_col).cast("int").alias("segment")), "center_id")
    planted = F.avg(F.when(F.col(LABEL), F.lit(1.0)).otherwise(F.lit(0.0)))
    return df.groupBy("segment").agg(
        *[round_half_even(F.avg(c), 1).alias(c) for c in FEATURES],
        F.count(F.lit(1)).cast("bigint").alias("n_centers"),
        round_half_even(F.lit(100.0) * planted, 1).alias("pct_anomalous"))


def segment_names(profiles: DataFrame) -> DataFrame:
    """Segment names from profiles: planted share over 50, else CCTV under the median.

    The median is over the segments' (rounded) CCTV means, one value per
    segment, so it is a small aggregate whatever the number of centers.
    """
    m = profiles.agg(F.median("cctv_camera_count")).first()[0]
    below = F.col("cctv_camera_count") < F.lit(m) if m is not None else F.lit(False)
    name = (F.when(F.col("pct_anomalous") > 50, F.lit(HIGH_RISK_SEGMENT))
            .when(below, F.lit(CONSTRAINED_SEGMENT))
            .otherwise(F.lit(WELL_RESOURCED_SEGMENT)))
    return profiles.select("segment", name.alias("segment_label"))


def segment_labels(features: DataFrame, segments: DataFrame, segment_col: str = "kmeans_segment") -> DataFrame:
    """Every center with its segment and the segment's name."""
    names = segment_names(segment_profiles(features, segments, segment_col))
    seg = segments.select("center_id", F.col(segment_col).cast("int").alias("segment"))
    return features.select("center_id").join(seg, "center_id", "left").join(names, "segment", "left").select(
        "center_id", "segment", "segment_label")



def contributions_long(wide: DataFrame, value: str = "shap_value") -> DataFrame:
    """(center_id, feature, value) rows from one column per feature."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias(value))
                                  for c in FEATURES]))
    return wide.select("center_id", stacked.alias("_c")).select("center_id", "_c.feature", f"_c.{value}")


def train_and_store(spark, features: DataFrame, split: DataFrame, model: RiskModel, model_dir: str) -> DataFrame:
    """Store model, feature order and scaler with the held-out report; reload and rescore.

    Returns one row per center with the in-memory and reloaded probabilities.
    """
    store_risk_model(model, model_dir, spark)
    scored = boosted_risk_model(features, split, model).persist(StorageLevel.MEMORY_AND_DISK)
    report, auc = held_out_report(features, split, scored)
    report.coalesce(1).write.mode("overwrite").parquet(os.path.join(model_dir, "held_out_report"))
    auc.coalesce(1).write.mode("overwrite").parquet(os.path.join(model_dir, "held_out_auc"))
    reloaded = load_risk_model(model_dir, spark)
    again = boosting.score_gbt(reloaded.model, features, reloaded.features, out="reloaded_probability")
    return (scored.select("center_id", F.col("risk_probability").alias("probability"))
            .join(again.select("center_id", "reloaded_probability"), "center_id"))


ML_RUN_COLUMNS = ("center_id", "state_name", LABEL, "isolation_forest_score", "isolation_forest_anomaly",
                  "lof_score", "lof_anomaly", "dbscan_cluster", "dbscan_anomaly", "ensemble_anomaly_votes",
                  "ensemble_flag", "split", "risk_probability", "predicted", "top_factor_1", "top_factor_2",
                  "top_factor_3", "kmeans_segment", "segment_label")


def ml_scoring_run(spark, features: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Every learned output per center, written to ``out_dir/center_scores`` and read back.

    Detectors and k-means use the standardised features; the classifier and
    its explanations use the raw features; the model is stored under
    ``out_dir/model`` with its held-out report.
    """
    scaled = standardize_features(features).persist(StorageLevel.MEMORY_AND_DISK)
    iso = isolation_forest_scores(scaled, seed=seed)
    lof = local_outlier_factor(scaled)
    db = dbscan_clusters(scaled)
    votes = ensemble_vote(features, iso, lof, db)
    split = stratified_split(features, seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_risk_model(features, split, seed=seed)
    model_dir = os.path.join(out_dir, "model")
    train_and_store(spark, features, split, model, model_dir).write.mode("overwrite").parquet(
        os.path.join(out_dir, "reload_check"))
    scored = boosted_risk_model(features, split, model)
    reasons = top_factors(model_shap(spark, model, features, model_dir))
    segments = kmeans_segments(scaled, seed=seed)
    labels = segment_labels(features, segments)
    df = (features.select("center_id", "state_name", LABEL)
          .join(iso, "center_id", "left")
          .join(lof, "center_id", "left")
          .join(db.select("center_id", "dbscan_cluster", "dbscan_anomaly"), "center_id", "left")
          .join(votes.select("center_id", "ensemble_anomaly_votes", "ensemble_flag"), "center_id", "left")
          .join(scored, "center_id", "left")
          .join(reasons, "center_id", "left")
          .join(segments.select("center_id", "kmeans_segment"), "center_id", "left")
          .join(labels.select("center_id", "segment_label"), "center_id", "left"))
    path = os.path.join(out_dir, "center_scores")
    df.select(*ML_RUN_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
