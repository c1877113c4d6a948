"""DuckDB SQL equivalents of the `crimes` view and its standard reports."""

from regionrisk.plans import common_sql as sql

PUBLISH_CRIMES_TABLE = (
    f"SELECT state, district, year, {sql.MEASURES} FROM ({sql.DETAIL_RETURNS})"
)

YEARLY_TOP_STATES = f"""
WITH totals AS (SELECT year, state, sum(total_ipc)::BIGINT AS total FROM ({sql.DETAIL_RETURNS}) GROUP BY ALL)
SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST)::INTEGER AS place
FROM totals QUALIFY place <= 3"""

YEARLY_AVERAGE_CRIME = f"""
SELECT year, (sign(cases) * ((200 * abs(cases) + n) // nullif(2 * n, 0)))::DOUBLE / 100 AS average_total
FROM (SELECT year, sum(total_ipc) AS cases, count(total_ipc) AS n FROM ({sql.DETAIL_RETURNS}) GROUP BY ALL)"""

MURDER_VS_THEFT = f"""
SELECT state, sum(murder)::BIGINT AS murders, sum(theft)::BIGINT AS thefts FROM ({sql.DETAIL_RETURNS}) GROUP BY ALL"""

DANGER_ZONES = sql.top_districts_by_total(
    f"SELECT state, district, sum(total_ipc)::BIGINT AS total FROM ({sql.DETAIL_RETURNS}) GROUP BY ALL",
    15,
)

WOMEN_SAFETY = f"SELECT state, sum(rape + dowry_deaths)::BIGINT AS total FROM ({sql.DETAIL_RETURNS}) GROUP BY ALL"

YEARLY_CRIME_TOTALS = f"SELECT year, sum(total_ipc)::BIGINT AS total FROM ({sql.DETAIL_RETURNS}) GROUP BY ALL"
