"""Tests for CSV parsing and ingestion. The test files are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regionrisk.functions.csv_records import decimal_number, parse_exact_integer
from regionrisk.jobs.console import REPORT_STATEMENTS, run_statement
from regionrisk.jobs.prepare import prepare
from regionrisk.jobs.uploads import (
    QUARANTINE,
    UNREADABLE,
    publish_source_view,
    read_ingested,
    store_records,
    validate_uploads,
)
from regionrisk.operators.records import read_records
from regionrisk.operators.uploads import unpivot_source_rows
from regionrisk.plans.uploads import read_csv_records, source_crimes_view
from regionrisk.schema import TABLE_SCHEMAS
from regionrisk.sources.counts import QUARANTINE_FOLDER
from regionrisk.sources.inputs import create_local_dataframe
from regionrisk.sources.matrix_csv import read_matrix
from regionrisk.sources.tables import read_parquet
from regionrisk.sources.versions import require_path
from tests.helpers import collect_sorted_rows

WIDE_HEADER = (
    "STATE/UT,DISTRICT,THEFT,HURT/GREVIOUS HURT,OTHER THEFT,AUTO THEFT,BURGLARY"
)
LONG_HEADER = "STATE/UT,DISTRICT,crime_type,crime_count"


def parse_with_stdlib(lines: list[tuple]) -> list[tuple]:
    """Parse records with the stdlib `csv` module, appending a sentinel line to each file to detect unclosed quotes."""
    lines_by_file, records = defaultdict(list), []
    for file_id, _, line in sorted(lines):
        lines_by_file[file_id].append(line or "")
    for file_id, file_lines in lines_by_file.items():
        physical_lines = io.StringIO(
            "\n".join([*file_lines, "the end"]).removeprefix("\ufeff"), newline=""
        ).readlines()
        reader = csv.reader(physical_lines)
        *complete_records, last_record = [
            cells
            for cells in reader
            if physical_lines[reader.line_num - 1].strip(" \t\r\n")
        ]
        for record_no, cells in enumerate(complete_records, 1):
            status = (
                "header"
                if record_no == 1
                else "overlong" if len(cells) > len(complete_records[0]) else "ok"
            )
            records.append((file_id, record_no, status, cells))
        if last_record != ["the end"]:
            records.append((file_id, len(complete_records) + 1, "unclosed", None))
    return records


def faults(spark, output_dir: Path) -> list[tuple]:
    rows = read_parquet(
        spark, require_path(spark, output_dir, "faults", QUARANTINE_FOLDER)
    ).collect()
    return sorted(
        (unquote(Path(row.file_id).name), row.record_no or 0, row.reason, row.text)
        for row in rows
    )


@pytest.mark.parametrize("lines_per_block", [1, 3, 4096])
def test_random_files_match_stdlib_parser_for_any_block_size(spark, lines_per_block):
    rng = random.Random(5)
    lines = [
        (
            file_id,
            line_no,
            "".join(rng.choices('""",,,ab \t\r\n\ufeff\x85', k=rng.randrange(6)))
            or None,
        )
        for file_id in range(400)
        for line_no in rng.sample(range(1, 20), rng.randint(1, 12))
    ]
    records = read_records(
        create_local_dataframe(spark, lines, TABLE_SCHEMAS["csv_lines"]),
        lines_per_block,
    ).filter("part = 0")
    assert collect_sorted_rows(
        records, "file_id", "record_no", "status", "cells"
    ) == parse_with_stdlib(lines)


def test_sample_uploads_match_stdlib_parser(spark, tables):
    lines = [
        tuple(row.values())
        for row in pq.read_table(f"{tables}/csv_lines.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        read_csv_records(spark, tables).drop("numbers")
    ) == parse_with_stdlib(lines)


def test_unclosed_record_text_is_preserved_across_parts(spark):
    lines = [
        (1, 1, "a"),
        (1, 2, '"open'),
        *[(1, line_no, f"line {line_no}") for line_no in range(3, 30)],
    ]
    records = read_records(
        create_local_dataframe(spark, lines, TABLE_SCHEMAS["csv_lines"]), 10
    ).filter("status = 'unclosed'")
    parts = [text for _, text in collect_sorted_rows(records, "part", "text")]
    assert len(parts) == 3 and "".join(parts) == "".join(
        f"{line}\n" for *_, line in lines[1:]
    )


def test_parses_decimals_and_exact_integers(spark):
    integer_cases = {
        "+5": 5,
        " 12.00 ": 12,
        "1000000000": 10**9,
        "1e3": 1000,
        "5.": 5,
        "-120E-1": -12,
        "0.0e-9": 0,
    }
    cases = [(cell, float(value), value) for cell, value in integer_cases.items()]
    cases += [
        ("9007199254740993.0", 2.0**53, 2**53 + 1),
        ("1." + "0" * 50 + "1", 1.0, None),
    ]
    cases += [
        ("7.5", 7.5, None),
        (".5", 0.5, None),
        ("1e19", 1e19, None),
        ("1e-99999999999", 0.0, None),
    ]
    cases += [
        (cell, None, None)
        for cell in (
            "",
            ".",
            "NA",
            "NaN",
            "1e999999999",
            "1,024",
            "5d",
            "\t5",
            "5\n",
            "५",
        )
    ]
    cells_df = create_local_dataframe(
        spark, [case[:1] for case in cases], "cell string"
    )
    parsed_df = cells_df.select(
        "cell", decimal_number(F.col("cell")), parse_exact_integer(F.col("cell"))
    )
    assert [tuple(row) for row in parsed_df.collect()] == cases


def test_prepare_aggregates_valid_data_and_quarantines_errors(spark, tmp_path, caplog):
    source_path = tmp_path / "returns.txt"
    output_dir = tmp_path / "matrix"
    source_path.write_text(
        f'{WIDE_HEADER}\nGoa,A,999999999,1000000000,+5,12.00,7.5\nGoa,"two\nlines",1,2,3,4,5\nGoa,B,1,1,1,1,1,1\nGoa,"C,1\n'
    )
    assert prepare(spark, source_path, output_dir) == 2
    assert collect_sorted_rows(read_matrix(spark, output_dir)) == [
        ("Goa", "A", 999_999_999, 10**9, 5, 12, 0),
        ("Goa", "two\nlines", 1, 2, 3, 4, 5),
    ]
    assert faults(spark, output_dir) == [
        ("returns.txt", 2, "unusable_number", "burglary: 7.5"),
        ("returns.txt", 4, "overlong", "Goa,B,1,1,1,1,1,1\n"),
        ("returns.txt", 5, "unclosed", 'Goa,"C,1\n'),
    ]
    assert "1 x unusable_number" in caplog.text


def test_prepare_accepts_dataframe_of_numbered_lines(spark, tmp_path):
    lines_df = create_local_dataframe(
        spark,
        [(1, 1, LONG_HEADER), (1, 2, 'Goa,"a'), (1, 3, 'b",THEFT,1e3')],
        TABLE_SCHEMAS["csv_lines"],
    )
    prepare(spark, lines_df, tmp_path)
    assert collect_sorted_rows(read_matrix(spark, tmp_path), "district", "theft") == [
        ("a\nb", 1000)
    ]


def test_every_csv_file_in_directory_is_ingested_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "any näme"
    contents = {
        "a +%.csv": f"{WIDE_HEADER}\nGoa,A,1,2,3,4,5\n".encode(),
        "b.Csv": f"{LONG_HEADER}\nGoa,A,THEFT,10\n".encode(),
        "parts.csv/c.csv.gz": gzip.compress(
            f"{LONG_HEADER}\nGoa,A,THEFT,100\n".encode()
        ),
        "_d.csv": LONG_HEADER.encode(),
        ".work/e.csv": LONG_HEADER.encode(),
        "empty é.csv": b"",
        "other.csv": b"x",
        "notes.txt": b"not an upload",
    }
    for name, content in contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)

    prepare(spark, input_dir, tmp_path / "matrix")
    assert collect_sorted_rows(read_matrix(spark, tmp_path / "matrix")) == [
        ("Goa", "A", 111, 2, 3, 4, 5)
    ]
    assert faults(spark, tmp_path / "matrix") == [
        ("_d.csv", 0, "hidden_file", None),
        ("e.csv", 0, "hidden_file", None),
        ("empty é.csv", 0, "empty_file", None),
        ("other.csv", 1, "rejected_file", '["x"]'),
    ]
    report = validate_uploads(spark, input_dir, tmp_path / "checked").collect()
    assert sorted(
        unquote(row.file_id).partition("näme/")[2] for row in report
    ) == sorted(list(contents)[:-1])
    assert store_records(spark, input_dir / "_d.csv", tmp_path / "records").isEmpty()
    assert collect_sorted_rows(
        read_ingested(spark, tmp_path / "records", QUARANTINE), "reason"
    ) == [("hidden_file",)]


def test_source_view_exposes_columns_under_source_headers(spark, tmp_path):
    header = f"{LONG_HEADER},NO. OF `POSTS`,District,file_id,"
    (tmp_path / "a.csv").write_text(
        f"{header}\nGoa,A,THEFT,nil, 12.0,x,y,z\nGoa,Total\n"
    )
    source_df = publish_source_view(spark, tmp_path / "a.csv", tmp_path / "view")
    assert spark.table("crimes").first().asDict() == {
        **dict(zip(LONG_HEADER.split(","), ["Goa", "A", "THEFT", None])),
        **{"District_2": "x", "NO. OF `POSTS`": " 12.0", "file_id_2": "y"},
    }
    assert {("District", "x"), ("file_id", "y")} < set(
        collect_sorted_rows(unpivot_source_rows(source_df), "header", "value")
    )
    assert collect_sorted_rows(
        read_ingested(spark, tmp_path / "view", UNREADABLE).drop("file_id")
    ) == [(2, "crime_count", "nil")]


def test_standard_reports_run_on_sample_uploads(spark, tables):
    source_crimes_view(spark, tables)
    assert all(
        run_statement(spark, statement).row_count
        for statement in REPORT_STATEMENTS.values()
    )
