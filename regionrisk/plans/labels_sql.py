"""DuckDB reference SQL for the queries on the published risk file."""

from regionrisk.plans import common_sql as sql
from regionrisk.plans.preparation_sql import MERGE_DISTRICT_FEATURES

_CANONICAL_ENTRIES = sql.with_canonical_names("""
SELECT split_part(risk_key, '|', 1) AS state, split_part(risk_key, '|', 2) AS district, entry_no, risk_level, cluster_id
FROM published_risks WHERE contains(risk_key, '|')""")

LOAD_DISTRICT_RISKS = f"""
SELECT * FROM ({_CANONICAL_ENTRIES}) QUALIFY entry_no = max(entry_no) OVER (PARTITION BY state, district)"""

LABEL_COLLISION_AUDIT = f"""
SELECT state, district, count(*) AS entries, list_sort(list_distinct(list(risk_level))) AS levels,
       last(risk_level ORDER BY entry_no) AS kept_level,
       max({sql.score()}) > last({sql.score()} ORDER BY entry_no) AS understated
FROM ({_CANONICAL_ENTRIES}) GROUP BY state, district HAVING count(*) > 1"""

LOAD_REPORTING_STORE = f"""
SELECT state, district, {sql.FEATURES}, risk_level, cluster_id,
       merged_rows IS NOT NULL AS has_features, entry_no IS NOT NULL AS has_label
FROM ({MERGE_DISTRICT_FEATURES}) FULL JOIN ({LOAD_DISTRICT_RISKS}) USING (state, district)"""
