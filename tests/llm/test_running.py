"""Tests for running the queries from the CLI and recovering from lost shuffle files."""

import pytest

from regionrisk.llm import queries
from regionrisk.llm.__main__ import main
from regionrisk.sources.tables import SnapshotTable
from tests.helpers import collect_sorted_rows
from tests.test_lost_work import losing_work


@pytest.mark.parametrize(
    "query", [queries.document_shards, queries.near_duplicate_classes]
)
def test_recomputation_after_shuffle_loss_is_deterministic(
    spark, tables, tmp_path, query
):
    main([query.__name__, tables, "--save", str(tmp_path)])
    with losing_work(spark):
        recomputed_rows = collect_sorted_rows(query(spark, tables))
    assert recomputed_rows == collect_sorted_rows(SnapshotTable(spark, tmp_path).read())
