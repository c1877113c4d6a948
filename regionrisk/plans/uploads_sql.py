"""DuckDB SQL equivalents of the CSV upload queries."""

from regionrisk.plans import common_sql as sql
from regionrisk.plans.preparation_sql import pivot_long_counts
from regionrisk.plans.trends_sql import DISTRICT_YEAR_PANEL

_CELL_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_MEASURE_HEADERS = f"['MURDER', 'RAPE', 'DOWRY DEATHS'] || {sql.FEATURE_HEADERS} || ['TOTAL IPC CRIMES']"

_VALIDATED_LINES = f"""
WITH texts AS (
    SELECT *, CASE WHEN line_no = 1 AND line[1] = chr(65279) THEN line[2:] ELSE line END AS record FROM csv_lines
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(record, '{_CELL_PATTERN}(,{_CELL_PATTERN})*') THEN list_transform(
        regexp_extract_all(record || ',', '{_CELL_PATTERN},'),
        lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-3], '""', '"') ELSE left(cell, -1) END) END AS cells
    FROM texts
), described AS (
    SELECT body.*, head.cells AS header_cells,
           CASE WHEN list_has_all(head.cells, ['STATE/UT', 'DISTRICT', 'crime_type', 'crime_count']) THEN 'long'
                WHEN list_has_all(head.cells, ['STATE/UT', 'DISTRICT'] || {sql.FEATURE_HEADERS}) THEN 'wide'
                ELSE 'rejected' END AS layout
    FROM parsed body LEFT JOIN (SELECT * FROM parsed WHERE line_no = 1) head USING (file_id)
)
SELECT *, CASE WHEN line_no = 1 THEN 'header'
               WHEN coalesce(line, '') = '' THEN 'blank'
               WHEN layout = 'rejected' OR cells IS NULL OR len(cells) > len(header_cells) OR cells = header_cells
               THEN 'bad' ELSE 'good' END AS status
FROM described"""

VALIDATE_CSV_FILES = f"""
SELECT file_id, layout, {sql.render_per_column("count(*) FILTER (status = '{c}') AS {c}_lines", "good, bad, blank")}
FROM ({_VALIDATED_LINES}) GROUP BY file_id, layout"""


def _cell_by_header(header_expr: str) -> str:
    return (
        f"nullif(nullif(cells[list_position(header_cells, {header_expr})], ''), 'NA')"
    )


def _parse_number(cell_expr: str) -> str:
    return rf"try_cast(regexp_extract({cell_expr}, '^ *(-?[0-9]{{1,9}})(\.0)? *$', 1) AS BIGINT)"


INGEST_CSV_COUNTS = f"""
WITH good AS MATERIALIZED (SELECT * FROM ({_VALIDATED_LINES}) WHERE status = 'good'),
counts AS (
    SELECT *, {sql.strip_whitespace(f"upper({_cell_by_header("'crime_type'")})")} AS crime_type, 'crime_count' AS count_header
    FROM good WHERE layout = 'long'
    UNION ALL
    SELECT good.*, measure, measure FROM good, unnest({_MEASURE_HEADERS}) AS measures(measure)
    WHERE layout = 'wide' AND list_contains(header_cells, measure)
)
SELECT file_id, line_no, {_cell_by_header("'STATE/UT'")} AS state, {_cell_by_header("'DISTRICT'")} AS district,
       {_parse_number("year_cell")}::INTEGER AS year, crime_type, {_parse_number("count_cell")} AS crime_count,
       (year_cell IS NOT NULL AND year IS NULL) OR (count_cell IS NOT NULL AND crime_count IS NULL) AS unreadable
FROM (SELECT *, {_cell_by_header("'YEAR'")} AS year_cell, {_cell_by_header("count_header")} AS count_cell FROM counts)"""

PREPARE_FEATURES_FROM_CSV = pivot_long_counts(INGEST_CSV_COUNTS)

SOURCE_CRIMES_VIEW = f"""
WITH good AS MATERIALIZED (SELECT *, {_cell_by_header("'DISTRICT'")} AS district FROM ({_VALIDATED_LINES}) WHERE status = 'good'),
named AS (SELECT *, unnest(list_distinct(header_cells)) AS header FROM good WHERE {sql.IS_DETAIL})
SELECT * FROM (
    SELECT file_id, line_no, header,
           CASE WHEN list_contains(['YEAR', 'crime_count'] || {_MEASURE_HEADERS}, header)
                THEN {_parse_number(_cell_by_header("header"))}::VARCHAR ELSE {_cell_by_header("header")} END AS value
    FROM named WHERE header <> ''
) WHERE value IS NOT NULL"""


def _sum_by_year(entries_sql: str) -> str:
    sum_template = f"coalesce(sum(crime_count) FILTER ({sql.CRIME_TYPE} = {sql.FEATURE_HEADERS}[{{i}}]), 0)::BIGINT AS {{c}}"
    feature_entries_sql = f"SELECT * FROM ({entries_sql}) WHERE {sql.IS_DETAIL} AND {sql.IS_FEATURE_ENTRY}"
    return f"""
SELECT state, district, year, file_id, {sql.render_per_column(sum_template)}
FROM ({sql.with_canonical_names(sql.with_canonical_state(feature_entries_sql))}) WHERE year BETWEEN 2001 AND 2013 GROUP BY ALL"""


CONSOLIDATE_CRIME_SOURCES = f"""
SELECT state, district, year, source, {sql.FEATURES} FROM (
    SELECT *, 'wide' AS source FROM ({DISTRICT_YEAR_PANEL})
    UNION ALL BY NAME
    SELECT *, 'long' AS source FROM ({_sum_by_year("SELECT DISTINCT *, 0 AS file_id FROM crimes_long")})
    UNION ALL BY NAME
    SELECT *, 'csv' AS source FROM ({_sum_by_year(INGEST_CSV_COUNTS)})
) QUALIFY row_number() OVER (
    PARTITION BY state, district, year ORDER BY list_position(['wide', 'long', 'csv'], source), file_id DESC) = 1"""
