"""Reference SQL (DuckDB dialect) for the statistical screening queries."""

from .warehouse_sql import with_ctes

_PROBS = "[0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]"

_SCORES = """
s AS (SELECT allocation_id, candidate_id, center_id, total_score FROM present WHERE total_score IS NOT NULL)
"""


def _scores(body: str) -> str:
    return with_ctes(_SCORES.strip() + ",\n" + body.strip())


SCORE_SUMMARY_SQL = _scores("""
x AS (SELECT 1)
SELECT count(*) AS n, avg(total_score) AS mean_score, median(total_score) AS median_score,
       stddev_samp(total_score) AS stddev_score
FROM s
""")

SCORE_QUANTILES_SQL = _scores(f"""
q AS (SELECT quantile_cont(total_score, {_PROBS}) AS qs FROM s)
SELECT unnest({_PROBS}::DOUBLE[]) AS p, unnest(qs) AS quantile FROM q
""")


def _histogram(values_cte: str, bins: int) -> str:
    return f"""
{values_cte},
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo0,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi0 FROM v),
c AS (SELECT least({bins}, 1 + CAST(floor({bins} * (x - lo0) / (hi0 - lo0)) AS INTEGER)) AS bin, count(*) AS n
      FROM v, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo0 + (g.bin - 1) * (hi0 - lo0) / {bins} AS lo,
       lo0 + g.bin * (hi0 - lo0) / {bins} AS hi, coalesce(c.n, 0) AS n
FROM b, (SELECT unnest(range(1, {bins + 1})) AS bin) g LEFT JOIN c ON c.bin = g.bin
"""


SCORE_HISTOGRAM_SQL = _scores(_histogram("v AS (SELECT CAST(total_score AS DOUBLE) AS x FROM s)", 40))

STATE_PERFORMANCE_SQL = _scores("""
x AS (SELECT 1)
SELECT d.state_name, avg(s.total_score) AS mean_score, stddev_samp(s.total_score) AS stddev_score,
       count(*) AS n_candidates
FROM s JOIN dim_center d USING (center_id) WHERE d.state_name IS NOT NULL
GROUP BY d.state_name ORDER BY mean_score DESC, state_name
""")

DAILY_COMPLAINT_COUNTS_SQL = with_ctes("""
x AS (SELECT 1)
SELECT complaint_date AS ds, count(DISTINCT complaint_id) AS y FROM complaints
WHERE complaint_date IS NOT NULL GROUP BY 1
""")

_CROSSTAB = """
cs AS (SELECT d.state_name, c.category FROM complaints c JOIN dim_center d ON d.center_id = c.center_id
       WHERE d.state_name IS NOT NULL AND c.category IS NOT NULL),
cells AS (
  SELECT st.state_name, ca.category AS complaint_category,
         (SELECT count(*) FROM cs WHERE cs.state_name = st.state_name AND cs.category = ca.category) AS n
  FROM (SELECT DISTINCT state_name FROM cs) st, (SELECT DISTINCT category FROM cs) ca
)
"""

COMPLAINT_CROSSTAB_SQL = with_ctes(_CROSSTAB.strip() + "\nSELECT * FROM cells")


def _chi_square(cells: str, row: str, col: str) -> str:
    return f"""
{cells},
r AS (SELECT {row}, sum(n) AS rt FROM cells GROUP BY 1),
k AS (SELECT {col}, sum(n) AS ct FROM cells GROUP BY 1),
meta AS (SELECT (SELECT count(*) FROM r) - 1 AS a, (SELECT count(*) FROM k) - 1 AS b,
                (SELECT sum(n) FROM cells) AS t),
e AS (SELECT cells.n, r.rt * k.ct / meta.t AS ex, meta.a * meta.b AS dof
      FROM cells JOIN r USING ({row}) JOIN k USING ({col}), meta)
SELECT CASE WHEN max(dof) <= 0 THEN 0.0 ELSE
         sum(power(greatest(abs(n - ex) - CASE WHEN dof = 1 THEN 0.5 ELSE 0 END, 0), 2) / ex) END AS chi2,
       CAST(max(dof) AS INTEGER) AS dof
FROM e
"""


# p-values are checked separately; the reference compares statistic and dof.
CHI_SQUARE_CATEGORY_STATE_SQL = with_ctes(_chi_square(_CROSSTAB.strip(), "state_name", "complaint_category"))

CHI_SQUARE_PLANTED_STATE_SQL = with_ctes(_chi_square("""
pc AS (SELECT state_name, is_synthetic_anomalous_center AS flag FROM dim_center WHERE state_name IS NOT NULL),
cells AS (
  SELECT st.state_name, fl.flag, (SELECT count(*) FROM pc WHERE pc.state_name = st.state_name
                                  AND pc.flag = fl.flag) AS n
  FROM (SELECT DISTINCT state_name FROM pc) st, (SELECT DISTINCT flag FROM pc) fl
)""".strip(), "state_name", "flag"))

ANOVA_CCTV_TIERS_SQL = _scores("""
t AS (
  SELECT s.total_score AS x,
         CASE WHEN d.cctv_camera_count > -1 AND d.cctv_camera_count <= 2 THEN 'low'
              WHEN d.cctv_camera_count > 2 AND d.cctv_camera_count <= 5 THEN 'medium'
              WHEN d.cctv_camera_count > 5 AND d.cctv_camera_count <= 100 THEN 'high' END AS tier
  FROM s LEFT JOIN dim_center d USING (center_id)
),
v AS (SELECT * FROM t WHERE tier IS NOT NULL),
g AS (SELECT tier, count(*) AS n, avg(x) AS m FROM v GROUP BY tier),
sums AS (
  SELECT (SELECT count(*) FROM g) AS k, (SELECT count(*) FROM v) AS nn,
         (SELECT sum(g.n * power(g.m - (SELECT avg(x) FROM v), 2)) FROM g) AS ssb,
         (SELECT sum(power(v.x - g.m, 2)) FROM v JOIN g USING (tier)) AS ssw
)
SELECT CASE WHEN k >= 2 AND ssw > 0 THEN (ssb / (k - 1)) / (ssw / (nn - k)) END AS f_stat,
       CAST(k - 1 AS INTEGER) AS df1, CAST(nn - k AS BIGINT) AS df2
FROM sums
""")

_CENTER_MEANS = """
cm AS (
  SELECT s.center_id, avg(s.total_score) AS avg_score, d.is_synthetic_anomalous_center AS is_anomalous
  FROM s LEFT JOIN dim_center d USING (center_id) WHERE s.center_id IS NOT NULL
  GROUP BY s.center_id, d.is_synthetic_anomalous_center
)
"""

ZSCORE_OUTLIERS_SQL = _scores(_CENTER_MEANS.strip() + """,
z AS (SELECT *, (avg_score - (SELECT avg(avg_score) FROM cm))
                / nullif((SELECT stddev_pop(avg_score) FROM cm), 0) AS z_score FROM cm)
SELECT center_id, avg_score, is_anomalous, z_score, coalesce(abs(z_score) > 2, false) AS is_outlier FROM z
""")

IQR_OUTLIERS_SQL = _scores(_CENTER_MEANS.strip() + """,
q AS (SELECT quantile_cont(avg_score, 0.25) AS q1, quantile_cont(avg_score, 0.75) AS q3 FROM cm)
SELECT center_id, avg_score, is_anomalous, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       avg_score < q1 - 1.5 * (q3 - q1) OR avg_score > q3 + 1.5 * (q3 - q1) AS is_outlier
FROM cm, q
""")

QUALIFY_RESULTS_SQL = _scores("""
m AS (SELECT median(total_score) AS med FROM s)
SELECT allocation_id, candidate_id, total_score,
       CASE WHEN total_score IS NULL THEN NULL WHEN total_score >= med THEN 'qualified'
            ELSE 'not_qualified' END AS qualification_status
FROM present, m
""")

PASS_RATE_CI_SQL = _scores("""
m AS (SELECT median(total_score) AS med FROM s),
p AS (SELECT center_id, count(*) AS n_candidates,
             avg(CASE WHEN total_score >= med THEN 1.0 ELSE 0.0 END) AS pass_rate
      FROM present, m WHERE center_id IS NOT NULL GROUP BY center_id)
SELECT center_id, n_candidates, pass_rate,
       pass_rate - 1.96 * sqrt(pass_rate * (1 - pass_rate) / n_candidates) AS ci_low,
       pass_rate + 1.96 * sqrt(pass_rate * (1 - pass_rate) / n_candidates) AS ci_high,
       2 * 1.96 * sqrt(pass_rate * (1 - pass_rate) / n_candidates) AS ci_width
FROM p
""")

INFRASTRUCTURE_CORRELATION_SQL = """
WITH cc AS (
  SELECT e.exam_center_id, e.cctv_camera_count, e.biometric_device_count, e.perimeter_security_rating,
         e.internet_reliability_score,
         (SELECT count(DISTINCT c.complaint_id) FROM complaint c WHERE c.exam_center_id = e.exam_center_id)
           AS complaint_count
  FROM exam_center e
),
l AS (
  SELECT exam_center_id, k, v FROM cc UNPIVOT INCLUDE NULLS (v FOR k IN (
    cctv_camera_count, biometric_device_count, perimeter_security_rating,
    internet_reliability_score, complaint_count))
)
SELECT a.k AS a, b.k AS b,
       CASE WHEN stddev_samp(a.v) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) > 0
             AND stddev_samp(b.v) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) > 0
            THEN corr(a.v, b.v) END AS r
FROM l a JOIN l b USING (exam_center_id) GROUP BY a.k, b.k
"""
