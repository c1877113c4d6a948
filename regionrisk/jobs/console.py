"""Ad-hoc SQL on the `crimes` view, for trusted callers.

Allowing only SELECT prevents accidental writes. It is not a sandbox: a SELECT can read any file
and call any function available to the session.
"""

from functools import partial
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.schema import make_names_unique, with_source_headers
from regionrisk.session import run_concurrently
from regionrisk.sources import files
from regionrisk.sources.inputs import create_local_dataframe
from regionrisk.sources.json_files import KEEP_NULLS_OPTIONS
from regionrisk.sources.versions import VersionStore

VIEW = "crimes"
ROW_LIMIT = 50

# Predefined reports. These require the view to use the source headers as column names.
REPORT_STATEMENTS = {
    "yearly_top_states": """
        SELECT * FROM (
            SELECT *, dense_rank() OVER (PARTITION BY `YEAR` ORDER BY total DESC) AS place
            FROM (SELECT `YEAR`, `STATE/UT`, sum(`TOTAL IPC CRIMES`) AS total FROM crimes GROUP BY ALL)
        ) WHERE place <= 3 ORDER BY `YEAR` DESC, place, `STATE/UT`""",
    "yearly_average_crime": """
        SELECT `YEAR`, round(avg(`TOTAL IPC CRIMES`), 2) AS average_total FROM crimes GROUP BY ALL ORDER BY `YEAR`""",
    "murder_vs_theft": """
        SELECT `STATE/UT`, sum(`MURDER`) AS murders, sum(`THEFT`) AS thefts
        FROM crimes GROUP BY ALL ORDER BY murders DESC, `STATE/UT`""",
    "danger_zones": """
        SELECT `STATE/UT`, `DISTRICT`, sum(`TOTAL IPC CRIMES`) AS total
        FROM crimes GROUP BY ALL ORDER BY total DESC, `STATE/UT`, `DISTRICT` LIMIT 15""",
    "women_safety": """
        SELECT `STATE/UT`, sum(`RAPE` + `DOWRY DEATHS`) AS total
        FROM crimes GROUP BY ALL ORDER BY total DESC, `STATE/UT`""",
    "yearly_crime_totals": "SELECT `YEAR`, sum(`TOTAL IPC CRIMES`) AS total FROM crimes GROUP BY ALL ORDER BY `YEAR`",
}

_STATEMENT_RESULT_SCHEMA = (
    "statement_id bigint, status string, row_count int, records string, message string"
)
_STATEMENT_PAGE_SIZE = 256


class StatementResult(NamedTuple):
    """The result of a statement: `ok` with its records as a JSON array, or `refused` or `error` with a message."""

    status: str
    row_count: int | None = None
    records: str | None = None
    message: str | None = None


def register_crimes_view(df: DataFrame, source_headers: bool = False) -> DataFrame:
    """Register `df` as the temp view `crimes`. With `source_headers`, use source column names such as `STATE/UT`."""
    (with_source_headers(df) if source_headers else df).createOrReplaceTempView(VIEW)
    return df.sparkSession.table(VIEW)


def run_statement(
    spark: SparkSession, text: str | None, row_limit: int = ROW_LIMIT
) -> StatementResult:
    """Run a statement if it starts with SELECT and return up to `row_limit` rows, numbering duplicate column names."""
    if not (text or "").lstrip().upper().startswith("SELECT"):
        return StatementResult(
            "refused", message="only statements that start with SELECT are run"
        )
    try:
        result_df = spark.sql(text).limit(row_limit)
        renamed_df = result_df.toDF(*make_names_unique(result_df.columns, fold=str))
        rows = renamed_df.select(F.to_json(F.struct("*"), KEEP_NULLS_OPTIONS)).collect()
    except PySparkException as error:
        return StatementResult("error", message=str(error).strip().partition("\n")[0])
    except Py4JJavaError as error:
        return StatementResult(
            "error", message=error.java_exception.toString().partition("\n")[0]
        )
    return StatementResult("ok", len(rows), f"[{','.join(row[0] for row in rows)}]")


def run_statements(
    statements_df: DataFrame, output_path: str, row_limit: int = ROW_LIMIT
) -> DataFrame:
    """Run each (`statement_id`, `sql_text`) row, write the results to `output_path` and return them.

    Statements are fetched one page at a time and run as concurrent Spark jobs.
    """
    spark = statements_df.sparkSession
    with VersionStore(spark, output_path).create() as version_dir:
        files.make_folder(spark, version_dir)
        for page in batched(
            statements_df.select("statement_id", "sql_text").toLocalIterator(),
            _STATEMENT_PAGE_SIZE,
        ):
            results = run_concurrently(
                spark,
                [partial(run_statement, spark, text, row_limit) for _, text in page],
            )
            rows = [
                (statement_id, *result)
                for (statement_id, _), result in zip(page, results)
            ]
            create_local_dataframe(spark, rows, _STATEMENT_RESULT_SCHEMA).write.mode(
                "append"
            ).parquet(version_dir)
    return spark.read.schema(_STATEMENT_RESULT_SCHEMA).parquet(version_dir)
