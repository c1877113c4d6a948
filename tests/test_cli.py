import json

from regionrisk.cli import main
from regionrisk.sources.tables import SnapshotTable
from regionrisk.streaming.matrix import MatrixStream
from tests.helpers import make_long_row, read_json_documents, collect_sorted_rows, table

COUNTS_CSV = """STATE/UT,DISTRICT,YEAR,THEFT,HURT/GREVIOUS HURT,OTHER THEFT,AUTO THEFT,BURGLARY
GOA,North,2001,100,50,10,5,1
GOA,South,2001,1000,500,100,50,10
KERALA,Coast,2001,5000,2500,1000,250,100
KERALA,TOTAL,2001,5000,2500,1000,250,100
"""


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_csv_to_dashboard_end_to_end(spark, tmp_path, capsys):
    csv_path, matrix_dir, tiers_dir, store_dir = (
        tmp_path / name for name in ("counts.csv", "matrix", "tiers", "store")
    )
    csv_path.write_text(COUNTS_CSV)
    assert run("prepare", csv_path, matrix_dir) == 0
    assert capsys.readouterr().out == "3 districts written\n"
    assert run("train", matrix_dir, tiers_dir) == 0
    assert (
        run(
            "load",
            store_dir,
            "--matrix",
            matrix_dir,
            "--risk-file",
            tiers_dir,
            "--model",
            tiers_dir,
        )
        == 0
    )
    assert run("dashboard", store_dir, tmp_path / "site") == 0
    (report,) = read_json_documents(spark, tmp_path / "site" / "state_risk")
    assert {state: row["mean_score"] for state, row in report.items()} == {
        "Goa": 1.5,
        "Kerala": 3.0,
    }

    assert run("profile", store_dir, "kerala", "coast") == 0
    assert json.loads(capsys.readouterr().out)["risk_level"] == "High Risk"
    assert run("profile", store_dir, "kerala", "north") == 1
    assert "not found" in capsys.readouterr().err

    assert (
        run(
            "sql",
            csv_path,
            "SELECT sum(`AUTO THEFT`) AS n FROM crimes",
            "--source-headers",
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out) == [{"n": 305}]


def test_stream_once_processes_available_data_and_exits(spark, tmp_path):
    table(spark, "crimes_long", [make_long_row("GOA", "A", "THEFT", 4)]).write.parquet(
        str(tmp_path / "inbox")
    )
    assert run("stream", "matrix", tmp_path / "inbox", tmp_path / "live", "--once") == 0
    assert collect_sorted_rows(
        MatrixStream(spark, tmp_path / "live").result(), "state", "theft"
    ) == [("Goa", 4)]


def test_query_command_saves_result_and_rejects_unknown_query(
    spark, tables, tmp_path, capsys
):
    assert run("query", "danger_zones", tables, "--save", tmp_path) == 0
    assert SnapshotTable(spark, tmp_path).read().count() == 15
    assert run("query", "nothing", tables) == 1
    assert "danger_zones" in capsys.readouterr().err
