import random

import pytest

from regionrisk.errors import InvalidInputError
from regionrisk.llm import queries, queries_sql
from regionrisk.llm.line_dedup import (
    LineIndex,
    drop_lines,
    hash_lines,
    remove_common_lines,
)
from tests.helpers import (
    assert_tables_equal,
    connect_duckdb,
    get_final_plan,
    collect_sorted_rows,
    stopped_before_publishing,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    has_python_udf,
    with_conflicting_columns,
)


def collect_dedup_results(df) -> list[tuple]:
    return [(row.text, row.n_lines, row.n_dropped) for row in collect_sorted_by_id(df)]


def test_line_keys_normalize_only_ascii_case_and_whitespace(spark):
    texts = [
        "Menu\nÉté\n\nown\nMENU",
        " menu\t\x0b\x0c\r\nété\n \n",
        "menu\u00a0\nalone\nalone\nÉTé",
        None,
        "",
    ]
    assert collect_dedup_results(
        remove_common_lines(documents(spark, texts), min_documents=2)
    ) == [
        ("\nown", 5, 3),
        ("été\n \n", 4, 1),
        ("menu\u00a0\nalone\nalone", 4, 1),
        ("", 1, 0),
        ("", 1, 0),
    ]


@pytest.mark.parametrize("batches", [1, 7])
def test_result_is_independent_of_batch_count(spark, batches):
    rng = random.Random(1)
    doc_lines = [
        [f"line {int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 9))]
        for _ in range(200)
    ]
    expected_lines = [
        [
            line
            for line in lines
            if sum(line in other_lines for other_lines in doc_lines) < 10
        ]
        for lines in doc_lines
    ]
    result_df = remove_common_lines(
        documents(spark, list(map("\n".join, doc_lines))), batches=batches
    )
    assert collect_dedup_results(result_df) == [
        ("\n".join(retained), len(original), len(original) - len(retained))
        for original, retained in zip(doc_lines, expected_lines)
    ]


def test_handles_edge_case_inputs(spark):
    long_text = "\n".join(map(str, range(100_000)))
    texts = [
        "twice\nshared",
        "twice\nshared",
        "shared\nb",
        "shared\nc",
        f"{long_text}\nshared",
    ]
    docs_df = documents(spark, texts, [1, 1, 1, None, None])
    result_df = remove_common_lines(
        with_conflicting_columns(docs_df, "n_lines"), min_documents=2, batches=1
    )
    assert collect_sorted_rows(result_df, "text", "n_dropped") == [
        (long_text, 1),
        ("b", 1),
        ("c", 1),
        ("twice", 1),
        ("twice", 1),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert remove_common_lines(docs_df.limit(0)).collect() == []


def test_index_compacts_runs_and_stops_storing_frequent_lines(spark, tmp_path):
    def make_batch(batch_id: int):
        return documents(
            spark,
            [f"footer\nown {batch_id} {i}" for i in range(2)],
            [2 * batch_id, 2 * batch_id + 1],
        )

    assert LineIndex(spark, tmp_path, 2).frequent().count() == 0
    levels = []
    for batch_id in range(5):
        index = LineIndex(spark, tmp_path, min_documents=2, fanout=2, buckets=2)
        index.add(hash_lines(make_batch(batch_id)), f"day {batch_id}")
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert spark.read.parquet(str(tmp_path / index.runs[-1].folder)).count() == 2
    for part_file in (tmp_path / index.runs[0].folder).glob("part-*"):
        hashes = spark.read.parquet(str(part_file)).collect()
        assert hashes == sorted(hashes)

    assert "Exchange" not in get_final_plan(index.frequent())
    cleaned_df = drop_lines(make_batch(9), hash_lines(make_batch(9)), index.frequent())
    assert collect_sorted_rows(cleaned_df, "text") == [("own 9 0",), ("own 9 1",)]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(InvalidInputError, match="up to 2"):
        LineIndex(spark, tmp_path, min_documents=3)


def test_adding_batch_is_idempotent_across_failures_and_retries(spark, tmp_path):
    line_hashes_df = hash_lines(documents(spark, ["once"]))
    with stopped_before_publishing():
        LineIndex(spark, tmp_path, 2).add(line_hashes_df, "first")
    for _ in range(2):
        LineIndex(spark, tmp_path, 2).add(line_hashes_df, "first")
    assert LineIndex(spark, tmp_path, 2).frequent().count() == 0
    LineIndex(spark, tmp_path, 2).add(line_hashes_df, "second")
    assert LineIndex(spark, tmp_path, 2).frequent().count() == 1


def test_query_matches_reference_sql_without_python_udfs(spark, tables):
    connection = connect_duckdb(tables)
    connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
    result_df = queries.common_lines_removed(spark, tables)
    assert_tables_equal(
        result_df.toArrow(),
        connection.sql(queries_sql.COMMON_LINES_REMOVED).to_arrow_table(),
    )
    assert not has_python_udf(get_final_plan(result_df))
