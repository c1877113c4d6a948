import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError
from regionrisk.llm import queries
from regionrisk.llm.sharding import (
    read_manifest,
    read_shards,
    assign_shard,
    write_shards,
)
from tests.helpers import get_final_plan, collect_sorted_rows, stopped_before_publishing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    has_python_udf,
    with_conflicting_columns,
)

NUM_KEYS = 20_000


def count_shard_moves(spark, old_shards, new_shards) -> Counter:
    assignments = spark.range(NUM_KEYS).select(
        assign_shard(F.col("id"), old_shards).alias("a"),
        assign_shard(F.col("id"), new_shards).alias("b"),
    )
    return Counter(collect_sorted_rows(assignments.filter("a != b")))


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1, 7: 2.5, 11: 0.5}
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(assign_shard(F.col("id"), weights))
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {shard: NUM_KEYS * weight / 4 for shard, weight in weights.items()}, rel=0.06
    )


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    moves = count_shard_moves(spark, 10, 11)
    assert {target for _, target in moves} == {10} and moves.total() == pytest.approx(
        NUM_KEYS / 11, rel=0.08
    )
    assert {source for source, _ in count_shard_moves(spark, 3, {0: 1, 2: 1})} == {1}
    assert {
        target for _, target in count_shard_moves(spark, 3, {0: 1, 1: 2, 2: 1})
    } == {1}


def test_shard_assignment_is_independent_of_key_type(spark):
    long_key_shard = assign_shard(F.col("id"), 40)
    int_key_shard = assign_shard(F.col("id").cast("int"), 40)
    assert spark.range(100).filter(long_key_shard != int_key_shard).count() == 0


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: float("nan")}])
def test_rejects_shards_without_positive_weight(spark, shards):
    with pytest.raises(InvalidInputError):
        assign_shard(F.col("id"), shards)


def test_slots_are_independent_of_partitioning(spark, tmp_path, set_conf):
    results = []
    for num_partitions in (2, 13):
        set_conf(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            }
        )
        write_shards(
            spark.range(1000).repartition(num_partitions), tmp_path, 3, key="id"
        )
        results.append(collect_sorted_by_id(read_shards(spark, tmp_path), "id"))
    assert results[0] == results[1]
    assert_contiguous_slots(results[1])


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    write_shards(
        spark.range(6000).select(F.greatest("id", F.lit(3000)).alias("doc_id")),
        tmp_path,
        4,
    )
    assert max(file.rows for file in read_manifest(spark, tmp_path).collect()) < 900
    assert_contiguous_slots(read_shards(spark, tmp_path).collect())


def test_duplicate_key_placement_is_independent_of_row_order(spark, tmp_path):
    results = []
    for xor_mask in (0, 63):
        payload = F.col("id").bitwiseXOR(xor_mask).alias("payload")
        df = spark.range(256, numPartitions=4).select(F.lit(1).alias("doc_id"), payload)
        write_shards(
            df.withColumn("tags", F.create_map("payload", "payload")), tmp_path, 3
        )
        results.append(collect_sorted_by_id(read_shards(spark, tmp_path), "payload"))
    assert results[0] == results[1]


def test_handles_edge_case_inputs(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "long " * 500_000]
    docs = documents(spark, texts, [*[None] * len(EDGE_CASE_TEXTS), 1, 1, 2])
    write_shards(with_conflicting_columns(docs, "shard", "slot"), tmp_path, 5)
    with stopped_before_publishing():
        write_shards(docs.limit(1), tmp_path, 5)
    stored_df = read_shards(spark, tmp_path)
    assert collect_sorted_rows(stored_df, "doc_id", "text") == collect_sorted_rows(docs)
    assert_contiguous_slots(stored_df.collect())
    assert_conflicting_columns_preserved(stored_df)

    write_shards(docs.limit(0), tmp_path, 5)
    assert (
        collect_sorted_rows(
            read_shards(spark, tmp_path), "doc_id", "text", "shard", "slot"
        )
        == []
    )


def test_query_shards_sample_corpus_without_python_udfs(spark, tables):
    result = queries.document_shards(spark, tables)
    rows = collect_sorted_by_id(result)
    docs = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id").to_pylist()
    assert [(row.doc_id, row.size, row.text_crc32) for row in rows] == [
        (
            doc["doc_id"],
            len(doc["text"].encode()) + 16,
            zlib.crc32(doc["text"].encode()),
        )
        for doc in docs
    ]
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(rows)
    assert not has_python_udf(get_final_plan(result))
