"""DuckDB reference SQL for the district queries."""

from regionrisk.plans import common_sql as sql
from regionrisk.plans.labels_sql import LOAD_DISTRICT_RISKS, LOAD_REPORTING_STORE
from regionrisk.plans.preparation_sql import MERGE_DISTRICT_FEATURES

_DISTRICT_TOTALS = (
    f"SELECT state, district, {sql.TOTAL} AS total FROM ({MERGE_DISTRICT_FEATURES})"
)
PROFILES = f"SELECT * FROM ({MERGE_DISTRICT_FEATURES}) JOIN ({LOAD_DISTRICT_RISKS}) USING (state, district)"

DISTRICT_INTENSITY = sql.top_districts_by_total(_DISTRICT_TOTALS, 20)

DISTRICT_HOTSPOTS = sql.hotspots(_DISTRICT_TOTALS)

TOP_DISTRICTS_PER_STATE = f"""
SELECT state, district, row_number() OVER (PARTITION BY state ORDER BY total DESC, district)::INTEGER AS position,
       total, 100.0::DOUBLE * total / nullif(sum(total) OVER (PARTITION BY state), 0) AS share_pct, risk_level
FROM ({_DISTRICT_TOTALS}) LEFT JOIN ({LOAD_DISTRICT_RISKS}) USING (state, district) QUALIFY position <= 3"""

DISTRICT_NATIONAL_RANKS = f"""
SELECT *, rank() OVER (ORDER BY total DESC) AS national_rank,
       rank() OVER (PARTITION BY state ORDER BY total DESC) AS state_rank,
       100.0::DOUBLE * sum(total) OVER (ORDER BY total DESC) / nullif(sum(total) OVER (), 0) AS cumulative_pct,
       {sql.BAND_EXPR} AS band
FROM ({_DISTRICT_TOTALS})"""

STATE_DISTRICT_HIERARCHY = f"""
SELECT state, list(district ORDER BY district) AS districts, count(*) AS district_count
FROM ({_DISTRICT_TOTALS}) GROUP BY state"""

STATE_DISTRICT_PAGES = f"""
SELECT state, page, list(district ORDER BY district) AS districts
FROM (SELECT *, (row_number() OVER (PARTITION BY state ORDER BY district) + 99) // 100 AS page FROM ({_DISTRICT_TOTALS}))
GROUP BY state, page"""

DISTRICT_PROFILES = f"""
SELECT request_id, state, district, risk_level, {sql.render_per_column("{c}::DOUBLE AS {c}")}
FROM ({sql.with_canonical_names("SELECT DISTINCT * FROM profile_requests")}) JOIN ({PROFILES}) USING (state, district)"""

UNANSWERED_LOOKUPS = f"""
WITH known AS MATERIALIZED ({LOAD_REPORTING_STORE}),
asked AS (
    SELECT state, district, count(DISTINCT request_id) AS requests
    FROM ({sql.with_canonical_names("SELECT * FROM profile_requests")}) GROUP BY ALL
), homes AS (SELECT district, list(state) AS states FROM known WHERE has_features AND has_label GROUP BY district)
SELECT state, district, requests,
       CASE WHEN NOT has_label THEN 'no_label' WHEN NOT has_features THEN 'no_features'
            WHEN len(states) > 0 THEN 'wrong_state' ELSE 'unknown_district' END AS reason,
       CASE WHEN reason = 'wrong_state' AND len(states) = 1 THEN states[1] END AS suggested_state
FROM asked LEFT JOIN known USING (state, district) LEFT JOIN homes USING (district)
WHERE (has_features AND has_label) IS NOT true"""

PROFILE_FEATURE_LINES = f"""
SELECT state, district, unnest({sql.FEATURE_HEADERS}) AS crime_type, unnest([1, 2, 3, 4, 5]) AS position,
       unnest([{sql.FEATURES}]) AS cases, risk_level
FROM ({PROFILES})"""

DISTRICT_SPELLING_GROUPS = f"""
WITH RECURSIVE totals AS MATERIALIZED ({_DISTRICT_TOTALS}),
patterns AS MATERIALIZED (
    SELECT state, district, left(district, place) AS head, substr(district, place + 1 + skipped) AS tail
    FROM (SELECT *, unnest(range(length(district) + 1)) AS place FROM totals WHERE length(district) >= 5),
         unnest([0, 1]) AS widths(skipped)
), links AS MATERIALIZED (
    SELECT DISTINCT state, a.district AS member, b.district AS linked
    FROM patterns a JOIN patterns b USING (state, head, tail)
), reached AS (
    SELECT state, district, district AS member FROM totals
    UNION
    SELECT state, district, linked FROM reached JOIN links USING (state, member)
)
SELECT reached.state, reached.district, first(member ORDER BY total DESC, member) AS group_name,
       count(*) AS group_size, sum(total)::BIGINT AS group_total
FROM reached JOIN totals ON totals.state = reached.state AND totals.district = member
GROUP BY ALL"""
