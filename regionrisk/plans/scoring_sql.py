"""DuckDB SQL equivalents of the model scoring queries."""

from regionrisk.plans import common_sql as sql
from regionrisk.plans.labels_sql import LOAD_DISTRICT_RISKS
from regionrisk.plans.modelling_sql import FEATURE_STATISTICS
from regionrisk.plans.preparation_sql import PREPARE_FEATURES_WIDE
from regionrisk.plans.trends_sql import DISTRICT_YEAR_PANEL

_MEAN_TEMPLATE = "(SELECT mean FROM model_scaler WHERE feature = '{c}')"
_STD_TEMPLATE = "(SELECT std FROM model_scaler WHERE feature = '{c}')"

RANK_MODEL_TIERS = f"""
SELECT cluster_id, {sql.TOTAL} AS coordinate_sum,
       row_number() OVER (ORDER BY coordinate_sum DESC, cluster_id)::INTEGER AS position,
       CASE position WHEN 1 THEN 'High Risk' WHEN 2 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level,
       {sql.render_per_column(f"{{c}} * {_STD_TEMPLATE} + {_MEAN_TEMPLATE} AS {{c}}")}
FROM model_centres"""


def score_rows(features_sql: str, key_columns: str = "state, district") -> str:
    """Return SQL that standardises the features and assigns each row to the nearest stored centroid."""
    return f"""
SELECT scaled.*, cluster_id, tiers.risk_level,
       sqrt({sql.render_per_column("(z_{c} - centre.{c}) * (z_{c} - centre.{c})", separator=" + ")}) AS distance
FROM (SELECT *, {sql.render_per_column(f"coalesce(({{c}} - {_MEAN_TEMPLATE}) / nullif({_STD_TEMPLATE}, 0), 0) AS z_{{c}}")} FROM ({features_sql})) scaled,
     model_centres centre JOIN ({RANK_MODEL_TIERS}) tiers USING (cluster_id)
QUALIFY row_number() OVER (PARTITION BY {key_columns} ORDER BY distance, cluster_id) = 1"""


def score_by_reporting_key(matrix_sql: str) -> str:
    """The scored rows of a training matrix under their reporting keys."""
    scored_sql = f"SELECT *, state AS written_state, district AS written_district FROM ({score_rows(matrix_sql)})"
    return f"""
SELECT state, district, last(risk_level ORDER BY written_state, written_district) AS risk_level,
       sum({sql.TOTAL}) AS total
FROM ({sql.with_canonical_names(scored_sql)}) GROUP BY state, district"""


_SCORED_DISTRICTS = score_rows(PREPARE_FEATURES_WIDE)

SCORE_DISTRICTS = f"SELECT state, district, cluster_id, risk_level, distance FROM ({_SCORED_DISTRICTS})"

EXPORT_DISTRICT_RISKS = f"""
SELECT state || '|' || district AS risk_key, risk_level, cluster_id
FROM ({_SCORED_DISTRICTS}) QUALIFY state = max(state) OVER (PARTITION BY risk_key)"""

TIER_PROFILES = f"""
SELECT risk_level, count(*) AS districts, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share_pct,
       {sql.render_per_column("avg({c}) AS mean_{c}")},
       min({sql.TOTAL}) AS min_total, median({sql.TOTAL}) AS median_total, max({sql.TOTAL}) AS max_total,
       avg(distance) AS mean_distance
FROM ({_SCORED_DISTRICTS}) GROUP BY risk_level"""

TIER_SILHOUETTE = f"""
WITH points AS MATERIALIZED ({_SCORED_DISTRICTS}),
means AS (
    SELECT p.state, p.district, p.cluster_id, q.cluster_id AS other,
           avg({sql.render_per_column("(p.z_{c} - q.z_{c}) ^ 2", separator=" + ")})
               FILTER (p.state <> q.state OR p.district <> q.district) AS mean_distance
    FROM points p, points q GROUP BY 1, 2, 3, 4
), sides AS (
    SELECT state, district, cluster_id,
           min(mean_distance) FILTER (other = cluster_id) AS a, min(mean_distance) FILTER (other <> cluster_id) AS b,
           first(other ORDER BY mean_distance, other) FILTER (other <> cluster_id) AS next_cluster_id
    FROM means GROUP BY 1, 2, 3
)
SELECT state, district, cluster_id, next_cluster_id,
       CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS silhouette
FROM sides"""

TIER_CHANGES_SINCE_RELEASE = f"""
SELECT state,
       CASE WHEN entry_no IS NULL THEN 'absent' WHEN {sql.score("published.risk_level")} = 0 THEN 'unknown'
            ELSE published.risk_level END AS old_level,
       coalesce(present.risk_level, 'absent') AS new_level, count(*) AS districts
FROM ({LOAD_DISTRICT_RISKS}) published
FULL JOIN ({score_by_reporting_key(PREPARE_FEATURES_WIDE)}) present USING (state, district)
GROUP BY 1, 2, 3"""

_EXTRAPOLATED_YEARS = f"SELECT state, district, year, {sql.render_per_column('13 * {c} AS {c}')} FROM ({DISTRICT_YEAR_PANEL})"

YEARLY_TIER_TRANSITIONS = f"""
WITH yearly AS MATERIALIZED ({score_rows(_EXTRAPOLATED_YEARS, "state, district, year")})
SELECT b.year, a.risk_level AS from_level, b.risk_level AS to_level, count(*) AS districts,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY b.year, a.risk_level) AS share_pct
FROM yearly a JOIN yearly b ON a.state = b.state AND a.district = b.district AND b.year = a.year + 1
GROUP BY 1, 2, 3"""

_DISTRICTS_WITH_GAPS = f"""
SELECT state, district, count(*)::INTEGER AS years_filed, {sql.FEATURE_SUMS}
FROM ({DISTRICT_YEAR_PANEL}) GROUP BY state, district HAVING count(*) < 13"""
_GAP_ADJUSTED_FEATURES = f"SELECT state, district, {sql.render_per_column('13 * {c} / years_filed AS {c}')} FROM ({_DISTRICTS_WITH_GAPS})"

GAP_ADJUSTED_TIERS = f"""
WITH filed AS ({score_rows(_DISTRICTS_WITH_GAPS)}), filled AS ({score_rows(_GAP_ADJUSTED_FEATURES)})
SELECT state, district, years_filed, filed.risk_level AS filed_level, filled.risk_level AS adjusted_level
FROM filed JOIN filled USING (state, district)"""

MODEL_DRIFT = f"""
SELECT feature, fitted.mean AS stored_mean, present.mean,
       (present.mean - fitted.mean) / nullif(fitted.std, 0) AS mean_shift,
       fitted.std AS stored_std, present.std, present.std / nullif(fitted.std, 0) AS std_ratio
FROM model_scaler fitted JOIN ({FEATURE_STATISTICS}) present USING (feature)"""
