"""Reference SQL (DuckDB dialect) for the center feature table and its scaling.

Over the raw tables registered as views under their own names, each
constant states what the matching Spark job returns; tests compare them.
"""

from ..sources.schemas import FEATURES
from .warehouse_sql import with_ctes

_INFRA = ("cctv_camera_count", "biometric_device_count", "perimeter_security_rating", "internet_reliability_score")

_FEATURE_BODY = """
per AS (
  SELECT center_id, avg(total_score) AS avg_score, stddev_samp(total_score) AS score_std,
         avg(response_time_variance) AS avg_response_time_variance,
         avg(changed_answer_correct_rate) AS avg_changed_answer_rate, count(*) AS present_count
  FROM present WHERE center_id IS NOT NULL GROUP BY center_id
),
cc AS (SELECT center_id, count(DISTINCT complaint_id) AS complaint_count
       FROM complaints WHERE center_id IS NOT NULL GROUP BY center_id),
ic AS (SELECT center_id, count(DISTINCT incident_id) AS incident_count
       FROM incidents WHERE center_id IS NOT NULL GROUP BY center_id),
features AS (
  SELECT p.center_id, {features}, CAST(p.present_count AS BIGINT) AS present_count, d.state_name,
         d.is_synthetic_anomalous_center
  FROM per p LEFT JOIN cc ON cc.center_id = p.center_id LEFT JOIN ic ON ic.center_id = p.center_id
  LEFT JOIN dim_center d ON d.center_id = p.center_id
)
"""


def _source(c: str) -> str:
    if c in _INFRA:
        return f"d.{c}"
    if c == "complaint_count":
        return "cc.complaint_count"
    if c == "incident_count":
        return "ic.incident_count"
    return f"p.{c}"


_FEATURES_CTE = _FEATURE_BODY.format(
    features=", ".join(f"coalesce(CAST({_source(c)} AS DOUBLE), 0.0) AS {c}" for c in FEATURES))

CENTER_FEATURES_SQL = with_ctes(_FEATURES_CTE + "SELECT * FROM features")

STANDARDIZE_FEATURES_SQL = with_ctes(
    _FEATURES_CTE
    + ", moments AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)
    + " FROM features)\nSELECT center_id, "
    + ", ".join(f"CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END AS {c}" for c in FEATURES)
    + " FROM features, moments")
