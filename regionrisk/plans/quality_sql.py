"""DuckDB SQL equivalents of the data quality checks."""

from regionrisk.plans import common_sql as sql
from regionrisk.plans.trends_sql import DISTRICT_YEAR_PANEL

_ALL_ROWS = f"""
SELECT 'wide' AS source, state, district, true AS wanted, {sql.render_per_column("coalesce({c}, 0)", separator=" + ")} AS cases
FROM crimes_wide
UNION ALL
SELECT 'long', state, district, {sql.IS_FEATURE_ENTRY}, crime_count FROM crimes_long"""

PREPARATION_ROW_AUDIT = f"""
SELECT source, state,
       CASE WHEN coalesce(district, '') = '' THEN 'no_district'
            WHEN NOT {sql.IS_DETAIL} THEN 'subtotal'
            WHEN wanted IS NOT true THEN 'other_type'
            WHEN state NOT IN (SELECT state FROM state_registry) THEN 'unregistered'
            ELSE 'kept' END AS fate,
       count(*) AS row_count, coalesce(sum(cases), 0)::BIGINT AS cases
FROM ({sql.with_canonical_state(sql.with_canonical_state(_ALL_ROWS))}) GROUP BY 1, 2, 3"""

NAME_RULE_MISFIRES = rf"""
SELECT state, district, CASE WHEN {sql.IS_DETAIL} THEN {sql.canonical_district()} END AS folded_into,
       count(*) AS row_count, sum({sql.render_per_column("coalesce({c}, 0)", separator=" + ")})::BIGINT AS total
FROM ({sql.with_canonical_state("SELECT *, replace(upper(district), '.', '') AS undotted FROM crimes_wide")})
WHERE CASE WHEN upper(district) LIKE '%TOTAL%'
           THEN NOT list_contains(regexp_extract_all(upper(district), '\pL+'), 'TOTAL')
           ELSE regexp_matches(undotted, 'GRP|RLY|CAW|EOW|STF')
                AND NOT list_has_any(regexp_extract_all(undotted, '\pL+'), ['GRP', 'RLY', 'CAW', 'EOW', 'STF']) END
GROUP BY state, district"""

SUBTOTAL_RECONCILIATION = f"""
WITH cells AS (
    SELECT row_id, sheet_id, district, unnest([{sql.render_per_column("'{c}'", sql.MEASURES)}]) AS measure,
           unnest([{sql.MEASURES}]) AS cases
    FROM (SELECT DISTINCT * FROM crimes_wide)
)
SELECT sheet_id, measure, last(cases ORDER BY row_id) FILTER (upper(district) LIKE '%TOTAL%') AS stated,
       coalesce(sum(cases) FILTER ({sql.IS_DETAIL}), 0)::BIGINT AS summed, stated - summed AS difference
FROM cells GROUP BY sheet_id, measure HAVING stated <> summed"""

VALIDATE_YEARLY_RETURNS = f"""
SELECT * FROM (
    SELECT row_id, sheet_id, unnest([
        CASE WHEN state = '' THEN 'missing_state' END,
        CASE WHEN year IS NULL OR year < 2001 OR year > 2013 THEN 'bad_year' END,
        CASE WHEN {sql.render_per_column("{c} IS NULL", sql.MEASURES, " OR ")} THEN 'missing_count' END,
        CASE WHEN {sql.render_per_column("{c} < 0", sql.MEASURES, " OR ")} THEN 'negative_count' END,
        CASE WHEN theft <> other_theft + auto_theft THEN 'theft_mismatch' END,
        CASE WHEN total_ipc < murder + rape + dowry_deaths + theft + hurt + burglary THEN 'total_too_small' END
    ]) AS rule
    FROM (SELECT DISTINCT * FROM ({sql.with_canonical_state(sql.DETAIL_RETURNS)}))
) WHERE rule IS NOT NULL"""

LAYOUT_RECONCILIATION = f"""
WITH tallied AS (
    SELECT state, district, year, coalesce(sum(crime_count), 0)::BIGINT AS long_total
    FROM (SELECT DISTINCT * FROM ({sql.REPORTED_ENTRIES}))
    WHERE {sql.IS_FEATURE_ENTRY} AND year BETWEEN 2001 AND 2013 GROUP BY ALL
)
SELECT state, district, year, total AS wide_total, long_total, total - long_total AS difference,
       CASE WHEN total = long_total THEN 'equal' WHEN total <> long_total THEN 'differs'
            WHEN total IS NULL THEN 'long_only' ELSE 'wide_only' END AS status
FROM ({DISTRICT_YEAR_PANEL}) FULL JOIN tallied USING (state, district, year)"""

TOP_CRIME_TYPES = f"""
SELECT *, 100.0::DOUBLE * cases / nullif(sum(cases) OVER (), 0) AS share_pct,
       row_number() OVER (ORDER BY cases DESC, crime_type) AS position, position <= 5 AS selected
FROM (SELECT {sql.CRIME_TYPE} AS crime_type, coalesce(sum(crime_count), 0)::BIGINT AS cases
      FROM ({sql.DETAIL_ENTRIES}) GROUP BY 1)
WHERE crime_type <> ''"""
