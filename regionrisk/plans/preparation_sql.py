"""DuckDB SQL equivalents of the data preparation queries."""

from regionrisk.plans import common_sql as sql

CANONICAL_STATE_NAMES = f"""
SELECT raw_state, {sql.canonical_state("raw_state")} AS state, count(*) AS row_count
FROM (SELECT state AS raw_state FROM crimes_wide UNION ALL SELECT state FROM crimes_long)
GROUP BY raw_state"""

CANONICAL_DISTRICT_NAMES = f"""
SELECT raw_district, {sql.canonical_district("raw_district")} AS district, count(*) AS row_count
FROM (SELECT district AS raw_district FROM crimes_wide)
GROUP BY raw_district"""

PREPARE_FEATURES_WIDE = f"""
SELECT state, district, {sql.FEATURE_SUMS} FROM ({sql.with_canonical_state(sql.DETAIL_RETURNS)}) GROUP BY ALL"""


def pivot_long_counts(entries_sql: str) -> str:
    """The training matrix of long counts."""
    sum_template = (
        f"sum(crime_count) FILTER ({sql.CRIME_TYPE} = {sql.FEATURE_HEADERS}[{{i}}])"
    )
    return f"""
SELECT state, district, {sql.render_per_column(f"coalesce({sum_template}, 0)::BIGINT AS {{c}}")}
FROM ({sql.with_canonical_state(entries_sql)})
WHERE {sql.IS_DETAIL} AND {sql.IS_FEATURE_ENTRY}
GROUP BY state, district"""


PREPARE_FEATURES_LONG = pivot_long_counts("SELECT * FROM crimes_long")

MERGE_DISTRICT_FEATURES = f"""
SELECT state, district, {sql.FEATURE_SUMS}, count(*) AS merged_rows
FROM ({sql.with_canonical_names(PREPARE_FEATURES_WIDE)}) GROUP BY ALL"""

INCREMENTAL_MATRIX_REFRESH = f"""
SELECT state, district, {sql.FEATURE_SUMS},
       CASE WHEN min(received_at) >= TIMESTAMPTZ '2013-01-01 00:00:00+00' THEN 'added'
            WHEN max(received_at) < TIMESTAMPTZ '2013-01-01 00:00:00+00' THEN 'kept'
            ELSE 'updated' END AS change
FROM ({sql.with_canonical_state(sql.DETAIL_RETURNS)}) GROUP BY state, district"""
