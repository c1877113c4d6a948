"""DuckDB SQL equivalents of each streaming job's output after the final micro-batch."""

from regionrisk.plans import common_sql as sql
from regionrisk.plans.districts_sql import DISTRICT_PROFILES
from regionrisk.plans.preparation_sql import PREPARE_FEATURES_LONG
from regionrisk.plans.scoring_sql import score_by_reporting_key

STREAM_FEATURE_MATRIX = PREPARE_FEATURES_LONG

STREAM_HOTSPOTS = sql.hotspots(f"""
SELECT state, district, coalesce(sum(crime_count), 0)::BIGINT AS total
FROM ({sql.REPORTED_ENTRIES}) WHERE {sql.IS_FEATURE_ENTRY} GROUP BY ALL""")

STREAM_MONTHLY_STATE_COUNTS = f"""
SELECT state, date_trunc('month', make_timestamp(epoch_us(reported_at)))::DATE AS month, count(*) AS entries,
       coalesce(sum(crime_count), 0)::BIGINT AS cases,
       count(*) FILTER (epoch_us(received_at) - epoch_us(reported_at) > 168 * 3600000000) AS late_entries
FROM (SELECT DISTINCT * FROM ({sql.REPORTED_ENTRIES})) WHERE reported_at IS NOT NULL GROUP BY 1, 2"""

STREAM_BAND_ALERTS = f"""
WITH running AS (
    SELECT *, sum(crime_count) OVER (PARTITION BY state, district ORDER BY received_at, entry_id)::BIGINT AS total
    FROM (SELECT DISTINCT * FROM ({sql.REPORTED_ENTRIES})) WHERE {sql.IS_FEATURE_ENTRY}
)
SELECT state, district, band, entry_id, received_at, total AS running_total
FROM running JOIN (VALUES (2, 8000), (3, 15000)) bands(band, lower_bound) ON total > lower_bound
QUALIFY row_number() OVER (PARTITION BY state, district, band ORDER BY received_at, entry_id) = 1"""

STREAM_STATE_RISK = sql.with_inherited_state(f"""
SELECT state, count(*) AS districts, sum(total)::BIGINT AS total_crimes,
       sum({sql.score("merged.risk_level")})::DOUBLE / count(*) AS mean_score, {sql.state_level()} AS risk_level
FROM ({score_by_reporting_key(PREPARE_FEATURES_LONG)}) merged
WHERE state IN (SELECT state FROM state_registry) GROUP BY state""")

STREAM_PROFILE_REQUESTS = f"""
SELECT asked.*, answer.request_id IS NOT NULL AS found, risk_level, {sql.FEATURES}
FROM ({sql.with_canonical_names("SELECT DISTINCT * FROM profile_requests")}) asked
LEFT JOIN ({DISTRICT_PROFILES}) answer ON answer.request_id = asked.request_id"""
