"""DuckDB SQL equivalents of the state-level queries."""

from regionrisk.plans import common_sql as sql
from regionrisk.plans.labels_sql import LOAD_DISTRICT_RISKS
from regionrisk.plans.preparation_sql import MERGE_DISTRICT_FEATURES

STATE_FEATURE_TOTALS = f"""
SELECT state, count(*) AS districts, {sql.FEATURE_SUMS}, sum({sql.TOTAL})::BIGINT AS total_crimes
FROM ({MERGE_DISTRICT_FEATURES}) WHERE state IN (SELECT state FROM state_registry) GROUP BY state"""

_MEAN_SCORES = f"""
SELECT state, sum({sql.score()})::DOUBLE / count(*) AS mean_score
FROM ({LOAD_DISTRICT_RISKS}) WHERE state IN (SELECT state FROM state_registry) GROUP BY state"""

STATE_RISK_REPORT = sql.with_inherited_state(f"""
SELECT state, mean_score, {sql.IS_FORCED} AS forced, {sql.state_level()} AS risk_level, {sql.score()} AS risk_score,
       {sql.FEATURES}, coalesce(total_crimes, 0) AS total_crimes
FROM ({_MEAN_SCORES}) LEFT JOIN ({STATE_FEATURE_TOTALS}) USING (state)""")

STATE_RISK_MAP = f"""
SELECT region_id, region_name, outline, coalesce(risk_score, 0) AS risk_score, risk_level, total_crimes
FROM map_regions LEFT JOIN ({STATE_RISK_REPORT}) ON state = region_name"""

STATE_RISK_SENSITIVITY = f"""
SELECT state, scenario, mean_score,
       CASE scenario WHEN 'current' THEN {sql.state_level()}
                     WHEN 'documented' THEN {sql.state_level(f"{sql.IS_FORCED} AND state <> 'Bihar'", 1.6, 1.08)}
                     ELSE {sql.state_level("false")} END AS risk_level,
       risk_level <> {sql.state_level()} AS changed
FROM ({_MEAN_SCORES}), unnest(['current', 'documented', 'unforced']) AS scenarios(scenario)"""
