import numpy as np
import pandas as pd
import pytest

from regionrisk.operators.kdtree import KdTree, find_k_nearest
from regionrisk.operators.neighbours import find_nearest_districts
from regionrisk.plans.modelling import similar_districts
from regionrisk.plans.modelling_sql import STANDARDISE_FEATURES
from regionrisk.sources.inputs import create_local_dataframe
from tests.helpers import connect_duckdb

RNG = np.random.default_rng(3)
POINT_CLOUDS = {
    "none": np.zeros((0, 3)),
    "one": np.zeros((1, 3)),
    "fewer than wanted": RNG.normal(size=(4, 3)),
    "all equal": np.ones((50, 3)),
    "heavy tails and a crowd": np.vstack(
        [RNG.standard_cauchy((1500, 3)), np.zeros((800, 3))]
    ),
    "ties on a grid": RNG.integers(0, 9, (1500, 3)).astype(float),
}


def assert_exact_neighbours(result: pd.DataFrame, districts: pd.DataFrame) -> None:
    points = districts.iloc[:, 2:].to_numpy(float)
    index_by_key = {
        key: index
        for index, key in enumerate(zip(districts["state"], districts["district"]))
    }
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    query_indices = [
        index_by_key[key] for key in zip(result["state"], result["district"])
    ]
    peer_indices = [
        index_by_key[key] for key in zip(result["peer_state"], result["peer_district"])
    ]

    assert len(result) == len(points) * max(min(5, len(points) - 1), 0)
    assert (
        len(set(zip(query_indices, peer_indices)))
        == len(set(zip(query_indices, result["position"])))
        == len(result)
    )
    assert np.allclose(result["distance"], distances[query_indices, peer_indices])
    assert np.allclose(
        result["distance"],
        np.sort(distances, axis=1)[query_indices, result["position"] - 1],
    )


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_neighbours_match_brute_force(spark, cloud):
    rows = [
        ("Goa", str(index), *point)
        for index, point in enumerate(POINT_CLOUDS[cloud].tolist())
    ]
    districts_df = create_local_dataframe(
        spark, rows, "state string, district string, x double, y double, z double"
    )
    result_df = find_nearest_districts(
        districts_df, ["x", "y", "z"], points_per_cell=40
    )
    assert_exact_neighbours(result_df.toPandas(), districts_df.toPandas())


def test_similar_districts_returns_exact_neighbours(spark, tables):
    assert_exact_neighbours(
        similar_districts(spark, tables).toPandas(),
        connect_duckdb(tables).sql(STANDARDISE_FEATURES).df(),
    )


def test_find_k_nearest_respects_search_radius():
    points = RNG.normal(size=(3000, 5))
    queries = RNG.normal(size=(300, 5))
    radii = RNG.choice([0.3, np.inf], len(queries))
    distances, indices = find_k_nearest(queries, radii, points, 6)
    expected = np.sort(((queries[:, None] - points) ** 2).sum(axis=2), axis=1)[:, :6]
    assert np.allclose(distances, np.minimum(expected, radii[:, None]))
    assert ((indices >= 0) == (expected < radii[:, None])).all()


def test_leaf_size_is_bounded_when_most_points_share_a_coordinate():
    points = np.column_stack(
        [np.where(np.arange(5000) < 4900, 0, 1e6), RNG.random(5000)]
    )
    assert max(map(len, KdTree(points, 100).leaves)) <= 100
