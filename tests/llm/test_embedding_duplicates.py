import math
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from regionrisk.llm import embedding_duplicates, queries
from regionrisk.llm.embedding_duplicates import (
    CosineDedupConfig,
    LshParams,
    mark_similar_vectors,
)
from regionrisk.sources.inputs import create_local_dataframe
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    find_connected_components,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_embeddings_df(spark, vectors: np.ndarray, labels):
    return create_local_dataframe(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), SCHEMA
    ).repartition(3)


def collect_dedup_results(df) -> list[tuple]:
    return [
        (row.n_links, row.component_id, row.kept)
        for row in collect_sorted_by_id(df, "vec_id")
    ]


def brute_force_dedup(vectors: np.ndarray, labels) -> list[tuple]:
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    component_ids = find_connected_components(
        len(unit_vectors), zip(*np.nonzero(adjacency))
    )
    return [
        (num_matches - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, num_matches in enumerate(adjacency.sum(axis=1))
    ]


def cloud(rng, num_vectors: int, spread: float) -> np.ndarray:
    noise = (
        rng.normal(size=(num_vectors, 64))
        * rng.uniform(0.3, 1, (num_vectors, 1))
        * spread
    )
    return (rng.normal(size=64) + noise) * rng.uniform(0.1, 10, (num_vectors, 1))


def test_link_counts_and_components_match_brute_force_in_dense_clusters(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [cloud(rng, 250, 0.18), *(cloud(rng, 3, 0.2) for _ in range(40))]
    )
    vectors = np.vstack([vectors, vectors[::9], vectors[::9]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int).tolist()
    result_df = mark_similar_vectors(
        make_embeddings_df(spark, vectors, labels),
        CosineDedupConfig(miss=1e-6, block_vectors=48),
    )
    assert collect_dedup_results(result_df) == brute_force_dedup(vectors, labels)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    planes = np.linalg.qr(np.random.default_rng(1).normal(size=(800, 64, 2)))[0]
    cosines = np.repeat([0.9801, 0.9799], 400)[:, None]
    vectors = np.vstack(
        [
            planes[..., 0],
            planes[..., 0] * cosines + planes[..., 1] * np.sqrt(1 - cosines**2),
        ]
    )
    link_counts = [
        row[0]
        for row in collect_dedup_results(
            mark_similar_vectors(make_embeddings_df(spark, vectors, [0] * 1600))
        )
    ]
    assert np.mean(link_counts[:400]) >= 0.99 and not any(link_counts[400:800])


@pytest.mark.parametrize("population", [10, 10**5, 10**10])
def test_lsh_tables_maintain_recall_at_any_dataset_size(population):
    base_vectors, orthogonal_vectors = np.linalg.qr(
        np.random.default_rng(3).normal(size=(2000, 64, 2))
    )[0].transpose(2, 0, 1)
    lsh_params = LshParams(CosineDedupConfig(), population)
    base_buckets, similar_buckets, unrelated_buckets = map(
        lsh_params.cells_of_units,
        (
            base_vectors,
            0.98 * base_vectors + math.sqrt(1 - 0.98**2) * orthogonal_vectors,
            orthogonal_vectors,
        ),
    )
    assert (base_buckets == similar_buckets).any(axis=1).mean() >= 0.99
    assert (base_buckets == unrelated_buckets).mean() * population < 0.05


def test_tight_cluster_is_counted_without_pairwise_comparisons(spark):
    embeddings_df = make_embeddings_df(
        spark, cloud(np.random.default_rng(2), 3000, 0.05), [0] * 3000
    )
    with mock.patch.object(
        embedding_duplicates, "_check", wraps=embedding_duplicates._check
    ) as check_spy:
        assert collect_dedup_results(mark_similar_vectors(embeddings_df)) == [
            (2999, 0, vec_id == 0) for vec_id in range(3000)
        ]
    assert check_spy.call_args.args[0].count() == 0


def test_vectors_colliding_in_every_lsh_table_are_checked_once(spark):
    directions = np.random.default_rng(4).normal(size=(20, 64))
    embeddings_df = make_embeddings_df(
        spark, np.vstack([directions, 2 * directions]), [*range(20)] * 2
    )
    with mock.patch.object(
        embedding_duplicates, "_check", wraps=embedding_duplicates._check
    ) as check_spy:
        assert collect_dedup_results(mark_similar_vectors(embeddings_df)) == [
            (1, vec_id % 20, vec_id < 20) for vec_id in range(40)
        ]
    assert check_spy.call_args.args[0].count() == 40


def test_handles_edge_case_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0] * 20_000, 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e30, 2e30], 1),
        (None, [1e-30, 2e-30], 1),
    ]
    embeddings_df = create_local_dataframe(spark, rows, SCHEMA)
    result_df = mark_similar_vectors(with_conflicting_columns(embeddings_df, "kept"))
    singletons = [(0, row[0], True) for row in rows[:-4]]
    assert collect_dedup_results(result_df) == [
        *singletons,
        (3, 30, True),
        (3, 30, True),
        (3, 30, False),
        (3, 30, False),
    ]
    assert_conflicting_columns_preserved(result_df)
    assert collect_dedup_results(mark_similar_vectors(embeddings_df, within=None))[
        -1
    ] == (5, 20, False)
    assert mark_similar_vectors(embeddings_df.limit(0)).collect() == []


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_query_matches_brute_force_on_sample_embeddings(
    spark, tables, set_conf, batch_rows
):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    embeddings_table = pq.read_table(f"{tables}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_dedup(
        np.array(embeddings_table["embedding"].to_pylist()),
        embeddings_table["label"].to_pylist(),
    )
    assert (
        collect_dedup_results(queries.embedding_components(spark, tables)) == expected
    )
