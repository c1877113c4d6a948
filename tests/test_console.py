import json

import duckdb
import pytest

from regionrisk.jobs.console import register_crimes_view, run_statement, run_statements
from regionrisk.operators.crime_reports import crimes
from regionrisk.plans.reports import sql_console
from regionrisk.plans.reports_sql import PUBLISH_CRIMES_TABLE
from tests.helpers import make_wide_row, connect_duckdb, collect_sorted_rows, table


@pytest.fixture
def returns(spark):
    crimes_df = crimes(
        table(
            spark,
            "crimes_wide",
            [make_wide_row("Goa", "D", theft=n, total_ipc=1) for n in range(60)],
        )
    )
    register_crimes_view(crimes_df)
    return crimes_df


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "DROP VIEW crimes",
        "WITH a AS (SELECT 1) SELECT * FROM a",
        "-- note\nSELECT 1",
        "(SELECT 1)",
    ],
)
def test_statement_not_starting_with_select_is_rejected_without_running(
    spark, returns, text
):
    assert run_statement(spark, text)[:3] == ("refused", None, None)
    assert spark.catalog.tableExists("crimes")


def test_result_preserves_order_and_nulls_and_is_limited_to_fifty_rows(spark, returns):
    result = run_statement(
        spark, "\n select theft, hurt FROM crimes ORDER BY theft DESC"
    )
    assert (result.status, result.row_count, result.message) == ("ok", 50, None)
    assert json.loads(result.records) == [
        {"theft": n, "hurt": None} for n in range(59, 9, -1)
    ]


def test_failed_statement_does_not_affect_others(spark, returns, tmp_path):
    failing_sql = [
        "SELECT (",
        "SELECT nothing FROM crimes",
        "SELECT raise_error(state) FROM crimes",
        "SELECT 1; SELECT 2",
    ]
    statements = [
        {"statement_id": n, "sql_text": text}
        for n, text in enumerate([*failing_sql, "SELECT 1"])
    ]
    results = run_statements(table(spark, "sql_requests", statements), tmp_path)
    assert collect_sorted_rows(results, "statement_id", "status") == [
        *[(n, "error") for n in range(4)],
        (4, "ok"),
    ]
    assert all(row.message for row in results.filter("status = 'error'").collect())


def test_view_supports_source_headers(spark, returns):
    register_crimes_view(returns, source_headers=True)
    result = run_statement(
        spark, "SELECT `STATE/UT`, SUM(`TOTAL IPC CRIMES`) AS n FROM crimes GROUP BY 1"
    )
    assert json.loads(result.records) == [{"STATE/UT": "Goa", "n": 60}]


def test_logged_statement_results_match_duckdb(spark, tables):
    connection = connect_duckdb(tables)
    connection.execute(f"CREATE VIEW crimes AS {PUBLISH_CRIMES_TABLE}")
    sql_by_id = dict(connection.sql("FROM sql_requests").fetchall())
    results = sql_console(spark, tables).collect()
    assert sorted(result.statement_id for result in results) == sorted(sql_by_id)
    for result in results:
        sql_text = sql_by_id[result.statement_id] or ""
        assert (result.status != "refused") == sql_text.strip().upper().startswith(
            "SELECT"
        )
        if result.status == "error":
            with pytest.raises(duckdb.Error):
                connection.execute(sql_text)
        elif result.status == "ok":
            expected, records = connection.sql(
                sql_text
            ).to_arrow_table().to_pylist(), json.loads(result.records)
            assert result.row_count == len(records) == min(len(expected), 50)
            assert all(record in expected for record in records)


def test_duplicate_column_names_get_unique_suffixes(spark):
    result = run_statement(spark, "SELECT 1 AS a, 2 AS a, 3 AS a_2, 4 AS A")
    assert json.loads(result.records) == [{"a": 1, "a_3": 2, "a_2": 3, "A": 4}]
