"""Cluster exact and near-duplicate documents with ProbMinHash and locality-sensitive hashing (LSH).

1. Identical texts collapse into one node, identified by the 64-bit hash of the text.
2. Each node's signature is split into bands. Nodes that match on a whole band share a bucket and are candidates.
3. Candidates are verified by exact similarity, in tiles that receive each text once and return only edges.
4. Clusters are the connected components of those edges.

A small bucket is a single tile. A large bucket holds either many near duplicates or unrelated texts that share a
passage, and neither case should be compared pairwise. Its nodes are first grouped by their rarest shingles (prefix
filtering), which separates unrelated texts, and each group is split into the parts that buckets connect. A large
group is then compared against a pivot, its most typical member. The resulting cluster is compared only with outside
nodes that could reach the threshold, then removed, and the process repeats on the rest of the group. None of these
steps loses an edge between candidates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.llm import probminhash
from regionrisk.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    mix64,
    lengths_to_row_indices,
)
from regionrisk.llm.frames import (
    DOC_KEY_COLUMNS,
    Kernel,
    doc_id_from_key,
    select_with_doc_key,
    doc_key_columns,
    kernel_column,
    kernel_rows,
    unique_column_name,
    sanitized_text,
    join_results,
)
from regionrisk.llm.linking import (
    TILE_COLUMNS,
    find_component_roots,
    filter_non_singleton_buckets,
    assign_tiles,
    with_roots,
)
from regionrisk.llm.probminhash import Shingles
from regionrisk.llm.words import CaseFolder, split_words
from regionrisk.operators.skew import lookup, top_n_per_key
from regionrisk.schema import columns_to_ddl
from regionrisk.sources.scratch import checkpoint, checkpoint_with_size_stats

_SMALL_BUCKET = 4
# Each text adds one unit of load to its block, plus one more per this many bytes.
_BYTES_PER_LOAD = 16_384
# Blocks that only need comparing with a pivot are smaller by this factor, since few of their internal pairs matter.
_PIVOT_SPLIT = 4
# Each pass either removes at least this fraction of a group or is its last, which bounds the number of passes.
_MAIN_SHARE = 0.1
# Replicating a group for this many blocks outside its main cluster costs about as much as shuffling its shingles.
_FEW_BLOCKS = 8
_MEMBER = ("group", "node", "load", "typicality")
_ROUNDING = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their `shingle_words`-word shingles is at least
    `threshold`. A pair with similarity s becomes a candidate with probability `1 - (1 - s ** band_rows) ** bands`.
    With the defaults, one pair in 20,000 is missed at 0.8 and one in two million at 0.85. `block_texts` only
    controls tile size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    block_texts: int = 256

    def shingles(self, texts: pa.Array, fold: CaseFolder) -> Shingles:
        """Compute the weighted shingles of `texts`."""
        return probminhash.weighted_shingles(
            split_words(texts.to_pylist(), fold), self.shingle_words
        )


def mark_near_duplicates(
    docs: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Add `class_id` (the id of the cluster's first document), `class_size` (its document count) and `kept`.

    `kept` is true for that first document, including any duplicate rows of it. Case, punctuation and whitespace are
    ignored. A text shorter than a shingle is treated as one shingle. A text without words matches only its exact
    duplicates, and null is treated as empty. `class_id` is null if no document in the cluster has an id.
    """
    doc_key = doc_key_columns()

    def build_result(match: Column) -> Column:
        return F.struct(
            doc_id_from_key(F.coalesce(match["first"], doc_key["doc"])).alias(
                "class_id"
            ),
            F.coalesce(match["size"], F.lit(1)).alias("class_size"),
            F.coalesce(match["kept"], F.lit(True)).alias("kept"),
        )

    return join_results(
        docs, doc_key, _find_duplicate_clusters(docs, rules), build_result
    )


def drop_near_duplicates(
    docs: DataFrame, rules: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one unchanged row per `mark_near_duplicates` cluster: an arbitrary row of its first document."""
    row_col = unique_column_name(docs, "key")
    keys_to_drop = (
        _find_duplicate_clusters(docs, rules)
        .filter(~F.col("kept"))
        .select(*DOC_KEY_COLUMNS)
    )
    keyed_rows = select_with_doc_key(docs, F.struct("*").alias(row_col))
    return (
        top_n_per_key(keyed_rows, DOC_KEY_COLUMNS, DOC_KEY_COLUMNS, 1)
        .join(keys_to_drop, list(DOC_KEY_COLUMNS), "left_anti")
        .select(f"{row_col}.*")
    )


def _find_duplicate_clusters(docs: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Return the documents that have a duplicate, with their cluster's `first` document and `size`, and `kept`."""
    hashed_docs = checkpoint(
        select_with_doc_key(docs, _band_keys(rules).alias("keys")).withColumn(
            "node", F.col("content")
        )
    )
    buckets = filter_non_singleton_buckets(
        hashed_docs.dropDuplicates(["node"]).select(
            "node", F.explode("keys").alias("bucket")
        )
    )
    candidates = buckets.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"),
        (F.max("size") > _SMALL_BUCKET).alias("crowded"),
    )
    texts = docs.select(
        doc_key_columns()["content"].alias("node"), sanitized_text().alias("text")
    ).dropDuplicates(["node"])
    roots = _verified_roots(buckets, checkpoint(texts.join(candidates, "node")), rules)

    members = with_roots(hashed_docs.select(*DOC_KEY_COLUMNS, "node").distinct(), roots)
    clusters = members.groupBy("root").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"), F.count("*").alias("size")
    )
    duplicates = lookup(members, clusters.filter(F.col("size") > 1), ["root"])
    is_first = F.col("first") == F.struct(*DOC_KEY_COLUMNS)
    return duplicates.select(
        *DOC_KEY_COLUMNS,
        F.col("first.doc").alias("first"),
        "size",
        is_first.alias("kept"),
    )


def _band_keys(rules: NearDedupConfig) -> Column:
    def make_kernel() -> Kernel:
        case_folder = CaseFolder()

        def kernel(texts: pa.Array) -> pa.Array:
            shingles = rules.shingles(texts, case_folder)
            has_words = np.diff(shingles.bounds) > 0
            signatures = probminhash.compute_signatures(
                shingles, rules.bands * rules.band_rows
            )[has_words]
            keys = np.arange(rules.bands, dtype=np.uint64)
            for band_row in np.hsplit(signatures, rules.band_rows):
                keys = mix64(keys + band_row)
            return to_list_array(
                lengths_to_bounds(has_words * rules.bands), keys.ravel().view(np.int64)
            )

        return kernel

    return kernel_column(sanitized_text(), make_kernel, "array<long>", 1 << 18)


def _verified_roots(
    buckets: DataFrame, texts: DataFrame, rules: NearDedupConfig
) -> DataFrame:
    """Return the component root of every node that verified edges connect to a smaller node id."""
    small_buckets = buckets.filter(F.col("size") <= _SMALL_BUCKET).groupBy("bucket")
    node_sets = (
        small_buckets.agg(F.sort_array(F.collect_list("node")).alias("tile"))
        .select("tile")
        .distinct()
    )
    tile_assignments = node_sets.select(
        "tile", F.explode("tile").alias("node")
    ).withColumn("root", F.col("node"))
    large_buckets = buckets.filter(F.col("size") > _SMALL_BUCKET)
    members = _split_by_buckets(
        _find_candidate_groups(texts.filter("crowded"), rules), large_buckets
    ).withColumn("root", F.col("node"))
    roots = members.select("node", "root").limit(0)
    while True:
        members = _with_pivots(members, rules)
        roots = find_component_roots(
            _verify(
                tile_assignments.union(_assign_pivot_blocks(members)), texts, rules
            ).union(roots)
        )
        multi_block_members = members.filter(F.col("blocks") > 1).select(*_MEMBER)
        if multi_block_members.isEmpty():
            return roots
        to_compare, members = _settle_main_classes(
            checkpoint_with_size_stats(with_roots(multi_block_members, roots)),
            texts,
            rules,
        )
        tile_assignments = assign_tiles(
            to_compare, F.col("load"), rules.block_texts
        ).select(F.array(*TILE_COLUMNS).alias("tile"), "node", "root")


def _with_pivots(members: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Add each group's most typical node as `pivot`, and its number of `blocks` (1 if the group fits in one tile)."""
    total_load = F.sum("load")
    group_stats = members.groupBy("group").agg(
        F.when(total_load <= rules.block_texts, 1)
        .otherwise(F.ceil(total_load * _PIVOT_SPLIT / rules.block_texts))
        .alias("blocks"),
        F.max(F.struct("typicality", "node"))["node"].alias("pivot"),
        F.count("*").alias("size"),
    )
    return checkpoint(
        lookup(
            members.select(*_MEMBER, "root"),
            group_stats.filter(F.col("size") > 1),
            ["group"],
        )
    )


def _assign_pivot_blocks(members: DataFrame) -> DataFrame:
    """Assign each node to one block of its group, and replicate the pivot to every block."""
    hashed_block = F.array(F.pmod(F.xxhash64("node"), "blocks"))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(hashed_block)
    return members.withColumn("block", F.explode(blocks)).select(
        F.array("group", "block"), "node", "root"
    )


def _settle_main_classes(
    members: DataFrame, texts: DataFrame, rules: NearDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes to compare to finalize each group's largest cluster, and the nodes left for the next pass.

    The similarity of two texts is at most the sum, over shingles, of the smaller of their two weights. A node outside
    the cluster can therefore be pruned if it misses the threshold even against the cluster's maximum weights. If few
    nodes are outside, or no cluster is large enough to justify its own pass, the whole group is compared and finalized.
    """
    cluster_loads = members.groupBy("group", "root").agg(F.sum("load").alias("load"))
    max_load = F.max("load")
    total_load = F.sum("load")
    should_prune = (max_load >= _MAIN_SHARE * total_load) & (
        total_load - max_load > _FEW_BLOCKS * rules.block_texts
    )
    main_root = F.when(should_prune, F.max(F.struct("load", "root"))["root"]).alias(
        "main"
    )
    main_clusters = checkpoint(
        cluster_loads.groupBy("group").agg(main_root).filter("main IS NOT NULL")
    )
    if main_clusters.isEmpty():
        return members, members.limit(0)
    members = checkpoint(
        lookup(members, main_clusters, ["group"], "left").join(
            texts.select("node", "text"), "node"
        )
    )
    main_members, other_members = (
        members.filter(condition) for condition in ("root = main", "root != main")
    )

    max_weights = (
        _explode_shingles(main_members, rules, "group")
        .groupBy("group", "shingle")
        .agg(F.max("share").alias("most"))
    )
    shared_shingles = lookup(
        _explode_shingles(other_members, rules, "group", "node"),
        max_weights,
        ["group", "shingle"],
    )
    upper_bounds = shared_shingles.groupBy("node").agg(
        F.sum(F.least("share", "most")).alias("bound")
    )
    candidates = other_members.join(
        upper_bounds.filter(F.col("bound") >= rules.threshold - _ROUNDING),
        "node",
        "left_semi",
    )
    to_compare = members.filter("main IS NULL OR root = main").unionByName(candidates)
    return checkpoint(to_compare.select(*_MEMBER, "root")), other_members


def _explode_shingles(texts: DataFrame, rules: NearDedupConfig, *ids: str) -> DataFrame:
    """Return one row per text and distinct `shingle`, with its weight in `share` and the text's `ids` columns."""
    case_folder = CaseFolder()

    def explode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, weights, bounds = rules.shingles(batch["text"], case_folder)
        id_columns = {
            name: batch[name].take(lengths_to_row_indices(np.diff(bounds)))
            for name in ids
        }
        return pa.record_batch(
            {**id_columns, "shingle": hashes.view(np.int64), "share": weights}
        )

    schema = f"{columns_to_ddl(ids, 'long')}, shingle long, share double"
    return kernel_rows(texts.select(*ids, "text"), lambda: explode_batch, schema)


def _find_candidate_groups(texts: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Partition nodes into `group`s by prefix filtering, so that no pair across groups can reach the threshold.

    Matching texts share at least `threshold` of each text's weight. With shingles ordered globally from rare to
    common, their first shared shingle must start within the first `1 - threshold` of both. It is therefore enough to
    connect each node to the minimum node containing each such shingle. `typicality` measures how common a node's
    shingles are.
    """
    shingles = _explode_shingles(texts, rules, "node")
    shingle_stats = shingles.groupBy("shingle").agg(
        F.ceil(F.log2(F.count("*"))).alias("level"), F.min("node").alias("root")
    )
    shared_shingles = lookup(
        shingles, shingle_stats.filter(F.col("level") > 0), ["shingle"]
    )
    edge_weights = shared_shingles.groupBy("node", "level", "root").agg(
        F.sum("share").alias("share")
    )

    node_window = Window.partitionBy("node")
    scored_edges = edge_weights.withColumns(
        {
            "from_here": F.sum("share").over(
                node_window.orderBy(F.desc("level"), F.desc("root"))
            ),
            "typicality": F.sum(F.col("share") * F.col("level")).over(node_window),
        }
    )
    prefix_edges = checkpoint(
        scored_edges.filter(F.col("from_here") >= rules.threshold - _ROUNDING)
    )
    loads = texts.select(
        "node", (1 + F.floor(F.octet_length("text") / _BYTES_PER_LOAD)).alias("load")
    )
    nodes = (
        prefix_edges.groupBy("node")
        .agg(F.max("typicality").alias("typicality"))
        .join(loads, "node")
    )
    return checkpoint(
        with_roots(nodes, find_component_roots(prefix_edges)).withColumnRenamed(
            "root", "group"
        )
    )


def _split_by_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split each `group` into the components that `buckets` connect. Nodes in different components share no bucket.

    In a large corpus, rare shingles that unrelated texts share by chance chain many groups into one. Left unsplit,
    that group would need one pass per large cluster, followed by a pairwise comparison of all remaining nodes.
    """
    memberships = buckets.select("node", "bucket").join(
        members.select("node", "group"), "node"
    )
    bucket_roots = memberships.groupBy("group", "bucket").agg(
        F.min("node").alias("root")
    )
    edges = (
        lookup(memberships, bucket_roots, ["group", "bucket"])
        .select("node", "root")
        .distinct()
    )
    return checkpoint(
        with_roots(
            members.drop("group"), find_component_roots(edges)
        ).withColumnRenamed("root", "group")
    )


def _verify(seats: DataFrame, texts: DataFrame, rules: NearDedupConfig) -> DataFrame:
    """Return edges connecting the similar candidates in each `tile`, skipping pairs that already share a `root`."""
    case_folder = CaseFolder()
    min_similarity = rules.threshold - _ROUNDING

    def verify_tile(tile: pa.Table) -> pa.Table:
        shingles = rules.shingles(tile["text"], case_folder)
        buckets = tile["buckets"].combine_chunks()
        keys = buckets.flatten().to_numpy()
        shared_bands = probminhash.pairwise_overlaps(
            Shingles(
                keys,
                np.ones(len(keys)),
                lengths_to_bounds(buckets.value_lengths().to_numpy()),
            )
        )
        is_candidate = np.triu(
            (shared_bands > 0)
            & (probminhash.similarity_upper_bounds(shingles) >= min_similarity),
            1,
        )

        roots = tile["root"].to_numpy().copy()
        for left in np.flatnonzero(is_candidate.any(axis=1)):
            for right in np.flatnonzero(is_candidate[left] & (roots != roots[left])):
                if (
                    roots[left] != roots[right]
                    and probminhash.probability_jaccard(shingles, left, right)
                    >= min_similarity
                ):
                    roots[roots == roots[right]] = roots[left]
        return pa.table({"node": tile["node"], "root": roots}).filter(
            roots != tile["root"].to_numpy()
        )

    # Force a sort-merge join: Spark's size estimate for the tile assignments ignores that nodes are replicated
    # across many tiles, so it might broadcast them.
    tiled_texts = lookup(
        seats.hint("merge"), texts.select("node", "text", "buckets"), ["node"]
    )
    return checkpoint(
        tiled_texts.groupBy("tile").applyInArrow(verify_tile, "node long, root long")
    )
