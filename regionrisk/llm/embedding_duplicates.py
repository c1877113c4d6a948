"""Detect near-duplicate embeddings using p-stable LSH with exact cosine verification.

For unit vectors, high cosine similarity is equivalent to small Euclidean distance. Each hash table quantises a set of
random projections of a vector (Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions",
SoCG 2004), and vectors that share a bucket in any table are compared.

Candidate pairs are never materialised as rows. Identical vectors collapse into one weighted node, buckets are split
into tiles that are verified by matrix multiplication, and each tile emits one link count and one root per node. Vectors
within half the threshold angle of their centroid form a clique, so their links are counted without pairwise comparison.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    label_components,
    concat_ranges,
    run_bounds,
)
from regionrisk.llm.frames import kernel_column, kernel_rows, let, join_results
from regionrisk.llm.linking import (
    TILE_COLUMNS,
    find_component_roots,
    assign_tiles,
    with_roots,
)
from regionrisk.operators.skew import lookup
from regionrisk.sources.scratch import checkpoint

# Expected number of unrelated vectors that collide with a given vector in one hash table.
_STRANGERS_PER_CELL = 0.01
_ROUNDING = 1e-9
_MEMBERSHIP_SCHEMA = "node long, table int, bucket long, salt int, shared boolean"


@dataclass(frozen=True)
class CosineDedupConfig:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    `miss` is the maximum false negative rate for a pair exactly at the threshold; closer pairs are missed less often.
    `width` is the bucket width as a multiple of the threshold distance. `block_vectors` only affects tile size.
    """

    threshold: float = 0.98
    miss: float = 0.002
    width: float = 8.0
    seed: int = 0
    block_vectors: int = 512


class LshParams:
    """LSH with enough projections to limit false positives among `num_vectors`, and enough tables to preserve recall."""

    def __init__(self, config: CosineDedupConfig, num_vectors: int):
        distance = math.sqrt(max(2 - 2 * config.threshold, _ROUNDING))
        self._cell_width = config.width * distance
        self._seed = config.seed
        self._drawn = {}
        p_near = _collision_probability(config.width)
        p_unrelated = _collision_probability(self._cell_width / math.sqrt(2))
        self.projections = math.ceil(
            math.log(_STRANGERS_PER_CELL / max(num_vectors, 1), p_unrelated)
        )
        self.tables = math.ceil(
            math.log(config.miss) / math.log1p(-(p_near**self.projections))
        )

    def cells(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's bucket key in every hash table."""
        dimensions = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), self.tables), dtype=np.int64)
        for dimension in np.unique(dimensions):
            values = vectors.filter(dimensions == dimension).flatten().to_numpy()
            keys[dimensions == dimension] = self.cells_of_units(
                _l2_normalize_rows(values.reshape(-1, dimension))
            )
        return keys

    def cells_of_units(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key in every hash table for each row of an L2-normalised matrix."""
        dimension = unit_vectors.shape[1]
        shape = (self.tables, self.projections)
        if dimension not in self._drawn:
            rng = np.random.default_rng([self._seed, dimension])
            projection_matrix = (
                rng.standard_normal((dimension, math.prod(shape))) / self._cell_width
            )
            hash_coefficients = (
                rng.integers(2**63, size=(self.tables, self.projections + 1)) | 1
            )
            self._drawn[dimension] = (
                projection_matrix,
                rng.random(shape),
                hash_coefficients,
            )
        projection_matrix, offsets, hash_coefficients = self._drawn[dimension]
        bins = np.floor(
            (unit_vectors @ projection_matrix).reshape(-1, *shape) + offsets
        ).astype(np.int64)
        return (bins * hash_coefficients[:, 1:]).sum(axis=2) + hash_coefficients[:, 0]


def mark_similar_vectors(
    vectors: DataFrame,
    config: CosineDedupConfig = CosineDedupConfig(),
    within: str | None = "label",
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to a DataFrame with an integer `vec_id` and an `embedding`.

    `n_links` is the number of other rows directly linked to a row, `component_id` is the minimum ID in its connected
    component, and `kept` flags the rows with that ID. Only rows with the same value in the `within` column are
    compared; pass None to compare all rows. A row has no links if that value is null, or if its vector is null, empty
    or zero or contains a null or non-finite element. Vectors of different dimensions never link. Duplicate rows link
    to each other. A row with a null ID links normally, but is kept only if every ID in its component is null.
    """
    embedding = F.col("embedding")
    scope = F.lit(0) if within is None else F.col(within)
    is_finite = F.forall(
        embedding, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        scope.isNotNull() & is_finite & F.exists(embedding, lambda value: value != 0)
    )
    node_id = F.xxhash64(scope, embedding)

    valid_df = vectors.filter(is_valid).select(
        node_id.alias("node"), scope.alias("scope"), "embedding", "vec_id"
    )
    nodes = valid_df.groupBy("node", "scope").agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("weight"),
        F.min("vec_id").alias("first"),
    )
    nodes = checkpoint(nodes)
    hashing = LshParams(
        config, nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    buckets = _deduplicate_buckets(_non_singleton_memberships(nodes, hashing))

    cliques = _find_cliques(buckets, nodes, config)
    members = with_roots(
        buckets.select(F.col("bucket").alias("group"), "table", "node"),
        cliques.drop("links"),
    )
    tile_assignments = assign_tiles(checkpoint(members), F.lit(1), config.block_vectors)
    links = checkpoint(
        _check(tile_assignments, nodes, hashing, config.threshold)
    ).unionByName(cliques)

    exact_duplicate_links = nodes.select(
        "node", (F.col("weight") - 1).alias("links"), "first"
    )
    partial_stats = exact_duplicate_links.unionByName(
        links.drop("root"), allowMissingColumns=True
    )
    partial_stats = partial_stats.unionByName(
        find_component_roots(links), allowMissingColumns=True
    )
    node_stats = partial_stats.groupBy("node").agg(
        F.sum("links").alias("links"),
        F.min("first").alias("first"),
        F.coalesce(F.min("root"), "node").alias("root"),
    )
    linked_nodes = checkpoint(node_stats.filter(F.col("links") > 0))
    component_ids = linked_nodes.groupBy("root").agg(F.min("first").alias("least"))
    results_df = lookup(linked_nodes, component_ids, ["root"]).select(
        "node", "links", "least"
    )

    def build_output(match: Column) -> Column:
        component_id = F.coalesce(match["least"], F.col("vec_id")).cast("long")
        return F.struct(
            F.coalesce(match["links"], F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    return join_results(
        vectors, {"node": F.when(is_valid, node_id)}, results_df, build_output
    )


def _non_singleton_memberships(nodes: DataFrame, hashing: LshParams) -> DataFrame:
    """Return a (`node`, `table`, `bucket`) row for each member of every bucket that has more than one node.

    Most buckets are singletons, whose rows are shuffled only once. `salt` is a node's index within its bucket and
    batch, so each batch adds at most one row to a (bucket, salt) group, and each batch's first member gets salt 0.
    """

    def assign_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets = (
            hashing.cells(batch["embedding"]) + batch["scope"].to_numpy()[:, None]
        ).ravel()
        order = np.argsort(buckets, kind="stable")
        bucket_sizes = np.diff(run_bounds(buckets[order]))
        salts = np.empty(len(order), dtype=np.int32)
        is_shared = np.empty(len(order), dtype=bool)
        salts[order], is_shared[order] = concat_ranges(0, bucket_sizes), np.repeat(
            bucket_sizes > 1, bucket_sizes
        )
        row_indices, tables = np.divmod(
            np.arange(len(order), dtype=np.int32), hashing.tables
        )
        return pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "table": tables,
                "bucket": buckets,
                "salt": salts,
                "shared": is_shared,
            }
        )

    scoped_nodes = nodes.select("node", F.xxhash64("scope").alias("scope"), "embedding")
    memberships = kernel_rows(
        scoped_nodes, lambda: assign_buckets, _MEMBERSHIP_SCHEMA, 1 << 17
    )
    is_shared = F.col("shared") | (
        F.count("*").over(Window.partitionBy("bucket", "salt")) > 1
    )
    return checkpoint(
        memberships.withColumn("shared", is_shared)
        .filter("shared")
        .select("node", "table", "bucket")
    )


def _deduplicate_buckets(memberships: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical members, keeping the first table's. Add `size` and `leader` (minimum node).

    Similar vectors collide in most tables, and would otherwise be shuffled to a tile once per table.
    """
    buckets = memberships.groupBy("bucket", "table").agg(
        F.count("*").alias("size"),
        F.min("node").alias("leader"),
        F.bit_xor("node").alias("digest"),
    )
    unique_buckets = buckets.groupBy("size", "leader", "digest").agg(
        F.min_by("bucket", "table").alias("bucket")
    )
    return checkpoint(lookup(memberships, unique_buckets.drop("digest"), ["bucket"]))


def _find_cliques(
    buckets: DataFrame, nodes: DataFrame, config: CosineDedupConfig
) -> DataFrame:
    """Find guaranteed cliques in oversized buckets, and return each member's clique `root` and number of `links`."""
    large_buckets = buckets.filter(F.col("size") > config.block_vectors)
    if large_buckets.isEmpty():
        return nodes.sparkSession.range(0).select(
            *[F.col("id").alias(name) for name in ("node", "root", "links")]
        )
    candidates = (
        large_buckets.groupBy("node")
        .agg(F.min("leader").alias("leader"))
        .join(nodes, "node")
    )
    candidates = checkpoint(
        candidates.select(
            "node", "leader", "weight", _l2_normalize(F.col("embedding")).alias("unit")
        )
    )
    sums = (
        candidates.select("leader", F.posexplode("unit"))
        .groupBy("leader", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("leader").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("mean")
    )

    half_angle_cosine = math.sqrt((1 + config.threshold) / 2)
    with_centroids = lookup(
        candidates,
        centroids.withColumn("mean", _l2_normalize(F.col("mean"))),
        ["leader"],
    )
    members = with_centroids.filter(
        _dot(F.col("unit"), F.col("mean")) >= half_angle_cosine + _ROUNDING
    )
    members = checkpoint(members.select("node", "leader", "weight"))
    totals = members.groupBy("leader").agg(
        F.min("node").alias("root"), F.sum("weight").alias("total")
    )
    link_count = F.col("total") - F.col("weight")
    return checkpoint(
        lookup(members, totals, ["leader"]).select(
            "node", "root", link_count.alias("links")
        )
    )


def _check(
    seats: DataFrame, nodes: DataFrame, hashing: LshParams, threshold: float
) -> DataFrame:
    """Verify each tile's candidate pairs, and return every linked node's weighted `links` count and tile-local `root`."""

    def build_adjacency(
        unit_vectors: np.ndarray, roots: np.ndarray, sides: np.ndarray, table: int
    ) -> np.ndarray:
        adjacency = (
            np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)
            & (roots[:, None] != roots)
            & (sides[:, None] == -sides)
        )
        if adjacency.any():
            # Count a pair only in the first table where it collides.
            for earlier_keys in hashing.cells_of_units(unit_vectors).T[:table]:
                adjacency &= earlier_keys[:, None] != earlier_keys
        return adjacency

    def verify_tiles(batch: pa.Array) -> pa.Array:
        *columns, vectors = batch.flatten().flatten()
        ids, roots, sides, tables, weights = (column.to_numpy() for column in columns)
        values = vectors.flatten().to_numpy()
        value_bounds = lengths_to_bounds(vectors.value_lengths().to_numpy())
        bounds = lengths_to_bounds(batch.value_lengths().to_numpy())
        link_counts = np.zeros(len(ids), dtype=np.int64)
        local_roots = ids.copy()
        for start, end in pairwise(bounds):
            tile = slice(start, end)
            unit_vectors = _l2_normalize_rows(
                values[value_bounds[start] : value_bounds[end]].reshape(end - start, -1)
            )
            if (
                adjacency := build_adjacency(
                    unit_vectors, roots[tile], sides[tile], tables[start]
                )
            ).any():
                link_counts[tile] = (adjacency | adjacency.T) @ weights[tile]
                local_roots[tile] = ids[tile][
                    label_components(end - start, *np.nonzero(adjacency))
                ]
        results = pa.StructArray.from_arrays(
            [ids, local_roots, link_counts], ["node", "root", "links"]
        )
        return to_list_array(
            lengths_to_bounds(link_counts > 0)[bounds], results.filter(link_counts > 0)
        )

    # 1 and -1 for the two blocks of a tile, or 0 for a single-block tile.
    side = (
        F.signum(2 * F.col("block") - F.col("upper") - F.col("lower"))
        .cast("int")
        .alias("side")
    )
    by_tile = lookup(
        seats, nodes.select("node", "embedding", "weight"), ["node"]
    ).groupBy(*TILE_COLUMNS)
    tiles = by_tile.agg(
        F.collect_list(
            F.struct("node", "root", side, "table", "weight", "embedding")
        ).alias("seats")
    )
    tile_links = kernel_column(
        F.col("seats"),
        lambda: verify_tiles,
        "array<struct<node long, root long, links long>>",
    )
    return tiles.select(F.inline(tile_links))


def _collision_probability(width_ratio: float) -> float:
    """Return the probability that two vectors collide in one projection, given bucket width divided by their distance."""
    return (
        math.erf(width_ratio / math.sqrt(2))
        + math.sqrt(2 / math.pi) * math.expm1(-(width_ratio**2) / 2) / width_ratio
    )


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    norm_expr = F.aggregate(vector, F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    return let(
        norm_expr, lambda norm: F.transform(vector, lambda x: F.try_divide(x, norm))
    )
