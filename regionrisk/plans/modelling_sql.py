"""The measurements of the training matrix in DuckDB SQL."""

from regionrisk.plans import common_sql as sql
from regionrisk.plans.preparation_sql import PREPARE_FEATURES_WIDE

_FEATURE_POSITIONS = f"SELECT unnest([{sql.render_per_column("'{c}'")}]) AS feature, unnest([1, 2, 3, 4, 5]) AS position"
_UNPIVOTED_FEATURES = f"""
SELECT state, district, unnest([1, 2, 3, 4, 5]) AS position, unnest([{sql.FEATURES}]) AS cases
FROM ({PREPARE_FEATURES_WIDE})"""

FEATURE_STATISTICS = f"""
SELECT feature, position, districts, mean, sqrt(variance) AS std, variance
FROM (SELECT feature, position, count(cases) AS districts, avg(cases) AS mean,
             CASE WHEN count(cases) = 1 THEN 0 ELSE var_samp(cases) END AS variance
      FROM ({_FEATURE_POSITIONS}) LEFT JOIN ({_UNPIVOTED_FEATURES}) USING (position) GROUP BY feature, position)"""

STANDARDISE_FEATURES = f"""
SELECT state, district,
       {sql.render_per_column("coalesce(({c} - avg({c}) OVER ()) / nullif(stddev_samp({c}) OVER (), 0), 0) AS z_{c}")}
FROM ({PREPARE_FEATURES_WIDE})"""

FEATURE_CORRELATIONS = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, rank() OVER (PARTITION BY position ORDER BY cases)
              + (count(*) OVER (PARTITION BY position, cases) - 1) / 2 AS mean_rank
    FROM ({_UNPIVOTED_FEATURES})
), measured AS (
    SELECT a.position AS first_place, b.position AS second_place,
           corr(a.cases, b.cases) AS pearson, corr(a.mean_rank, b.mean_rank) AS spearman
    FROM ranked a JOIN ranked b USING (state, district) GROUP BY 1, 2
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       nullif(pearson, 'NaN'::DOUBLE) AS pearson, nullif(spearman, 'NaN'::DOUBLE) AS spearman
FROM ({_FEATURE_POSITIONS}) a JOIN ({_FEATURE_POSITIONS}) b ON a.position < b.position
LEFT JOIN measured ON first_place = a.position AND second_place = b.position"""
