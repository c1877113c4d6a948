"""Helpers shared by both near-duplicate searches: bucket filtering, bounded-size tiling and connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.arrays import label_components
from regionrisk.operators.components import connected_components
from regionrisk.operators.skew import lookup
from regionrisk.sources.scratch import checkpoint

LINKS_PER_TASK = 500_000

TILE_COLUMNS = ("group", "upper", "lower")


def filter_non_singleton_buckets(memberships: DataFrame) -> DataFrame:
    """Keep (`node`, `bucket`) rows in multi-node buckets, adding the bucket's `size` and minimum node as `leader`."""
    bucket_stats = memberships.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("node").alias("leader")
    )
    return checkpoint(
        lookup(memberships, bucket_stats.filter(F.col("size") > 1), ["bucket"])
    )


def assign_tiles(members: DataFrame, load: Column, block_load: int) -> DataFrame:
    """Replicate each `node` of a `group` into tiles, so any pair with different `root`s is compared in exactly one.

    A group is partitioned into blocks of about `block_load`, and a tile is a pair of blocks, `upper` and `lower`.
    A tile covers the pairs across its two blocks, or within the block if both are the same; `block` identifies a
    row's side. Nodes in the group's largest component by load get negative block ids, which are never paired with
    each other. The cost of a large, already connected component is therefore proportional to the number of nodes
    outside it, and zero if there are none.
    """
    load_by_root = members.groupBy("group", "root").agg(F.sum(load).alias("load"))
    layout = load_by_root.groupBy("group").agg(
        F.max(F.struct("load", "root"))["root"].alias("main_root"),
        F.ceil(F.max("load") / block_load).alias("inner"),
        F.ceil((F.sum("load") - F.max("load")) / block_load).alias("outer"),
        (F.sum("load") <= block_load).alias("single"),
    )
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block = F.col("block")
    other_block = F.col("other")
    layout = layout.filter(num_outer > 0).withColumn(
        "inner", F.when(F.col("single"), 0).otherwise(num_inner)
    )

    node_hash = F.xxhash64("node")
    in_main_component = (num_inner > 0) & (F.col("root") == F.col("main_root"))
    assigned_block = F.when(
        in_main_component, -1 - F.pmod(node_hash, num_inner)
    ).otherwise(F.pmod(node_hash, num_outer))
    with_blocks = lookup(members, layout, ["group"]).withColumn("block", assigned_block)
    replicated = with_blocks.withColumn(
        "other",
        F.explode(
            F.sequence(F.when(block < 0, 0).otherwise(-num_inner), num_outer - 1)
        ),
    )
    block_pair = F.greatest(block, other_block).alias("upper"), F.least(
        block, other_block
    ).alias("lower")
    return replicated.select(*members.columns, "block", *block_pair)


def find_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each node in the (`node`, `root`) edges to its component's minimum node, omitting the roots themselves.

    Each task first contracts its own edges into star graphs, `links_per_task` at a time. If at most that many edges
    remain, one more contraction in a single task completes the result. Otherwise the stars are merged with joins.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            if buffered and sum(map(len, buffered)) + len(batch) > links_per_task:
                yield _reduce_to_stars(buffered)
                buffered = []
            buffered.append(batch)
        if buffered:
            yield _reduce_to_stars(buffered)

    schema = "node long, root long"
    star_edges = checkpoint(
        edges.select("node", "root").mapInArrow(contract_edges, schema)
    )
    if star_edges.count() <= links_per_task:
        return checkpoint(star_edges.coalesce(1).mapInArrow(contract_edges, schema))
    return connected_components(star_edges.toDF("a", "b")).toDF("node", "root")


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`. A node missing from `roots` is its own root."""
    return lookup(df, roots, ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _reduce_to_stars(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [
            batch[column].to_numpy()
            for column in ("node", "root")
            for batch in edge_batches
        ]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_components(len(nodes), *np.split(node_indices, 2))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
