"""DuckDB SQL equivalents of the latest returns, district-year panel and trend queries."""

from regionrisk.plans import common_sql as sql

UPSERT_LATEST_RETURNS = f"""
SELECT state, district, year, row_id, {sql.MEASURES}, received_at
FROM ({sql.with_canonical_state(sql.DETAIL_RETURNS)}) WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, district, year ORDER BY received_at DESC, row_id DESC) = 1"""

DISTRICT_YEAR_PANEL = f"""
SELECT state, district, year, {sql.FEATURES}, {sql.TOTAL} AS total, total_ipc
FROM (SELECT state, district, year, {sql.FEATURE_SUMS}, coalesce(sum(total_ipc), 0)::BIGINT AS total_ipc
      FROM ({sql.with_canonical_names(UPSERT_LATEST_RETURNS)}) WHERE year BETWEEN 2001 AND 2013 GROUP BY ALL)"""

DISTRICT_YEAR_COVERAGE = f"""
SELECT state, district, years[1] AS first_year, years[-1] AS last_year, len(years)::INTEGER AS years_filed,
       list_filter(range(2001, 2014)::INTEGER[], lambda y: NOT list_contains(years, y)) AS missing_years
FROM (SELECT state, district, list(year ORDER BY year) AS years FROM ({DISTRICT_YEAR_PANEL}) GROUP BY ALL)"""

STATE_YEAR_TRENDS = f"""
WITH totals AS MATERIALIZED (
    SELECT state, year, sum(total_ipc)::BIGINT AS total_ipc FROM ({DISTRICT_YEAR_PANEL}) GROUP BY ALL
)
SELECT t.*, p.total_ipc AS previous,
       100.0::DOUBLE * (t.total_ipc - p.total_ipc) / nullif(p.total_ipc, 0) AS change_pct,
       (SELECT avg(total_ipc) FROM totals WHERE state = t.state AND year BETWEEN t.year - 2 AND t.year) AS moving_mean,
       100.0::DOUBLE * t.total_ipc / nullif(sum(t.total_ipc) OVER (PARTITION BY t.year), 0) AS share_pct
FROM totals t LEFT JOIN totals p ON p.state = t.state AND p.year = t.year - 1"""

GEOGRAPHY_YEAR_TOTALS = f"""
SELECT CASE WHEN state IS NULL AND year IS NULL THEN 'nation' WHEN state IS NULL THEN 'year'
            WHEN year IS NULL THEN 'state' ELSE 'state_year' END AS grain,
       state, year, count(DISTINCT (state, district)) AS districts, {sql.FEATURE_SUMS},
       sum(total_ipc)::BIGINT AS total_ipc
FROM ({DISTRICT_YEAR_PANEL}) GROUP BY CUBE (state, year) HAVING count(*) > 0"""

PERSISTENT_HOTSPOTS = f"""
WITH hot AS MATERIALIZED (
    SELECT state, district, year, row_number() OVER (PARTITION BY year ORDER BY total DESC, state, district) AS place
    FROM ({DISTRICT_YEAR_PANEL}) QUALIFY place <= 20
), runs AS (
    SELECT *, list_position(list_transform(range(14), lambda n: list_contains(years, year + n)), false) - 1 AS run
    FROM (SELECT *, list(year) OVER (PARTITION BY state, district) AS years FROM hot)
)
SELECT state, district, count(*)::INTEGER AS hot_years, min(place)::INTEGER AS best_position,
       max(run)::INTEGER AS longest_run, first(year ORDER BY run DESC, year) AS run_start
FROM runs GROUP BY state, district"""

DISTRICT_SPIKES = f"""
SELECT state, district, year, total, median(total) OVER own AS usual_total, total / usual_total AS ratio
FROM ({DISTRICT_YEAR_PANEL}) WINDOW own AS (PARTITION BY state, district)
QUALIFY count(*) OVER own >= 5 AND usual_total > 0 AND total >= 2 * usual_total"""

DISTRICT_TREND_FORECAST = f"""
SELECT state, district, count(*)::INTEGER AS years, regr_slope(total, year) AS slope,
       greatest(avg(total) + slope * (2014 - avg(year)), 0) AS forecast,
       CASE WHEN count(DISTINCT total) > 1 THEN regr_r2(total, year) END AS r_squared
FROM ({DISTRICT_YEAR_PANEL}) GROUP BY state, district HAVING count(*) >= 3"""
