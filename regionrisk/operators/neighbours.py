"""Find the exact k nearest neighbours of every district without a cross join.

1. Districts with identical features are deduplicated to one point, keeping a few as representatives.
2. A sample of the points partitions space into balanced cells, like range partitioning in several dimensions.
3. Each point is first searched in its own cell, which gives an upper bound on the distance to its neighbours.
4. It is then replicated only to the other cells that lie within that bound.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.operators import kdtree
from regionrisk.operators.kdtree import KdTree, find_k_nearest
from regionrisk.operators.skew import lookup, top_n_per_key
from regionrisk.schema import KEYS, columns_to_ddl
from regionrisk.sources.scratch import checkpoint

# Serialize the kdtree module with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

POINTS_PER_CELL = 500_000

# Cells are hash-partitioned across tasks, so several per core are needed to balance the load.
_CELLS_PER_CORE = 3
_SAMPLE_PER_CELL = 64
_MAX_SAMPLE_SIZE = 4_000_000


def find_nearest_districts(
    districts: DataFrame,
    coordinates: Sequence[str],
    count: int = 5,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each district's `count` nearest neighbours in `coordinates`, ranked from 1 by distance."""
    # Search for one extra neighbour, because each district matches itself.
    k = count + 1
    districts = districts.select(*KEYS, *coordinates)
    tree = _build_balanced_kd_tree(districts.select(*coordinates), points_per_cell)
    index_columns = {
        "peer": F.monotonically_increasing_id(),
        "cell": _assign_cell(tree, coordinates),
    }
    peers = checkpoint(
        top_n_per_key(districts, coordinates, KEYS, k).withColumns(index_columns)
    )

    queries = peers.where(F.col("position") == 1).withColumn(
        "squared_radius", F.lit(float("inf"))
    )
    same_cell_matches = checkpoint(
        _find_neighbours_in_cells(queries, peers, coordinates, k)
    )
    other_cells = F.array_remove(_cells_within_radius(tree, coordinates), F.col("cell"))
    cross_cell_queries = same_cell_matches.where(F.col("place") == 0).withColumn(
        "cell", F.explode(other_cells)
    )
    matches = same_cell_matches.union(
        _find_neighbours_in_cells(cross_cell_queries, peers, coordinates, k)
    )
    matches = lookup(
        matches,
        peers.select("peer", *KEYS).toDF("peer", "peer_state", "peer_district"),
        ["peer"],
    )

    match_struct = F.struct("distance", "peer_state", "peer_district")
    top_k = matches.groupBy(*coordinates).agg(
        F.slice(F.sort_array(F.collect_list(match_struct)), 1, k).alias("hits")
    )
    non_self_matches = F.filter(
        "hits",
        lambda x: (x.peer_state != F.col("state"))
        | (x.peer_district != F.col("district")),
    )
    ranked = lookup(districts, top_k, coordinates).select(
        *KEYS, F.posexplode(F.slice(non_self_matches, 1, count))
    )
    return ranked.select(
        *KEYS,
        (F.col("pos") + 1).alias("position"),
        "col.peer_state",
        "col.peer_district",
        "col.distance",
    )


def _build_balanced_kd_tree(points: DataFrame, points_per_cell: int) -> KdTree:
    num_points = points.count()
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_cells = max(
        ceil(num_points / points_per_cell),
        min(_CELLS_PER_CORE * num_cores, num_points // _SAMPLE_PER_CELL),
        1,
    )
    sample_fraction = min(num_cells * _SAMPLE_PER_CELL, _MAX_SAMPLE_SIZE) / max(
        num_points, 1
    )
    sample = (
        points.sample(fraction=min(sample_fraction, 1.0), seed=0)
        .toArrow()
        .to_pandas()
        .to_numpy(dtype=float)
    )
    return KdTree(sample, ceil(len(sample) / num_cells))


def _assign_cell(tree: KdTree, coordinates: Sequence[str]) -> Column:
    @F.pandas_udf("int")
    def locate_cell(points: pd.DataFrame) -> pd.Series:
        return pd.Series(tree.locate(points.to_numpy()))

    return locate_cell(F.struct(*coordinates))


def _cells_within_radius(tree: KdTree, coordinates: Sequence[str]) -> Column:
    @F.arrow_udf("array<int>")
    def find_cells_in_range(points: pa.Array, squared_radii: pa.Array) -> pa.Array:
        leaves, queries_per_leaf = zip(
            *tree.reach(np.column_stack(points.flatten()), squared_radii.to_numpy())
        )
        query_ids = np.concatenate(queries_per_leaf)
        cell_ids = np.repeat(leaves, list(map(len, queries_per_leaf)))
        order = np.argsort(query_ids, kind="stable")
        offsets = np.searchsorted(query_ids[order], np.arange(len(points) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), cell_ids[order].astype(np.int32)
        )

    return find_cells_in_range(F.struct(*coordinates), "squared_radius")


def _find_neighbours_in_cells(
    queries: DataFrame, peers: DataFrame, coordinates: Sequence[str], count: int
) -> DataFrame:
    """Return one row per query point and neighbour in its `cell`, with `squared_radius` updated to the new bound."""
    axes = list(coordinates)

    def search_cell(query_pdf: pd.DataFrame, peer_pdf: pd.DataFrame) -> pd.DataFrame:
        peer_points = peer_pdf[[f"peer_{axis}" for axis in axes]].to_numpy()
        distances, indexes = find_k_nearest(
            query_pdf[axes].to_numpy(),
            query_pdf["squared_radius"].to_numpy(),
            peer_points,
            count,
        )
        rows, ranks = np.nonzero(indexes >= 0)
        return query_pdf.iloc[rows].assign(
            squared_radius=distances[rows, -1],
            place=ranks,
            distance=np.sqrt(distances[rows, ranks]),
            peer=peer_pdf["peer"].to_numpy()[indexes[rows, ranks]],
        )

    schema = f"cell int, {columns_to_ddl(axes, 'double')}, squared_radius double, place int, distance double, peer bigint"
    query_df = queries.select("cell", *axes, "squared_radius")
    peer_df = peers.select(
        "peer", *[F.col(column).alias(f"peer_{column}") for column in ("cell", *axes)]
    )
    return (
        query_df.groupBy("cell")
        .cogroup(peer_df.groupBy("peer_cell"))
        .applyInPandas(search_cell, schema)
    )
