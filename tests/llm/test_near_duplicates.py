import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regionrisk.llm import near_duplicates, probminhash, queries
from regionrisk.llm.linking import find_component_roots, assign_tiles
from regionrisk.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from regionrisk.llm.words import CaseFolder
from regionrisk.sources.inputs import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)

BASE_TEXT = generate_text(0, 300)


def shingle_counts(text: str) -> Counter:
    words = tokenize_words(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    kinds = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count / sum(times * max(xj / xi, yj / yi) for (xj, yj), times in kinds.items())
        for (xi, yi), count in kinds.items()
        if xi and yi
    )


def brute_force_classes(texts: list[str]) -> list[int]:
    counts = list(map(shingle_counts, texts))
    holders = defaultdict(list)
    for number, own in enumerate(counts):
        for shingle in [*own, texts[number]]:
            holders[shingle].append(number)
    pairs = {
        pair
        for numbers in set(map(tuple, holders.values()))
        for pair in combinations(numbers, 2)
    }
    sets = list(map(set, counts))
    totals = [own.total() for own in counts]

    def linked(a: int, b: int) -> bool:
        shares_enough = (
            sum(counts[a][shingle] for shingle in sets[a] & sets[b]) >= totals[a] / 2
        )
        return (
            texts[a] == texts[b]
            or shares_enough
            and reference_probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-9
        )

    return find_connected_components(
        len(texts), [pair for pair in pairs if linked(*pair)]
    )


def collect_class_ids(frame) -> list[int]:
    return [row.class_id for row in collect_sorted_by_id(frame)]


def test_signatures_estimate_the_exact_weighted_similarity():
    refrain = f" {generate_text(1, 7)}"
    texts = [
        BASE_TEXT + refrain * 40,
        BASE_TEXT + refrain * 2,
        replace_random_words(BASE_TEXT, 1, 20) + refrain * 25,
        generate_text(2, 50),
        "two words",
    ]
    shingles = NearDedupConfig().shingles(pa.array(texts), CaseFolder())
    registers = probminhash.compute_signatures(shingles, 4000)
    bounds = probminhash.similarity_upper_bounds(shingles)
    for a, b in combinations(range(len(texts)), 2):
        exact = reference_probability_jaccard(
            shingle_counts(texts[a]), shingle_counts(texts[b])
        )
        assert probminhash.probability_jaccard(shingles, a, b) == pytest.approx(exact)
        assert np.mean(registers[a] == registers[b]) == pytest.approx(exact, abs=0.03)
        assert bounds[a, b] >= exact - 1e-12


def test_a_signature_does_not_depend_on_the_rest_of_its_batch():
    def signature(*texts: str) -> list[int]:
        return probminhash.compute_signatures(
            NearDedupConfig().shingles(pa.array(texts), CaseFolder()), 125
        )[-1].tolist()

    assert signature(BASE_TEXT) == signature(
        "", "one", generate_text(3, 5000), BASE_TEXT
    )


@pytest.mark.parametrize("few_blocks", [1, 100], ids=["class by class", "all at once"])
def test_classes_match_brute_force_around_the_threshold(spark, monkeypatch, few_blocks):
    monkeypatch.setattr(near_duplicates, "_FEW_BLOCKS", few_blocks)
    draw = random.Random(0)
    crowd = [
        replace_random_words(BASE_TEXT, seed, draw.randint(1, 9)) for seed in range(120)
    ]
    chain = [generate_text(1, 200)]
    for seed in range(200, 215):
        chain.append(replace_random_words(chain[-1], seed, 4))
    pairs = [
        replace_random_words(
            generate_text(10 + seed // 2, 120), seed, seed % 2 * draw.randint(1, 5)
        )
        for seed in range(300, 380)
    ]
    templated = [
        f"{generate_text(2, 100)} {generate_text(seed, draw.randint(5, 40), 'de')}"
        for seed in range(80)
    ]
    texts = [*crowd, *chain, *pairs, *templated, *crowd[:5]]
    draw.shuffle(texts)
    result = mark_near_duplicates(
        documents(spark, texts), NearDedupConfig(block_texts=16)
    )
    assert collect_class_ids(result) == brute_force_classes(texts)


def test_the_threshold_itself_links(spark):
    words = BASE_TEXT.split()
    texts = [
        " ".join(words[:104]),
        " ".join(words[:84]),
        " ".join(words[150:254]),
        " ".join(words[150:233]),
    ]
    assert collect_class_ids(mark_near_duplicates(documents(spark, texts))) == [
        0,
        0,
        2,
        3,
    ]


def test_crowds_are_verified_in_proportion_to_their_size(spark):
    originals = [f"{BASE_TEXT} {generate_text(3, 130)}"] * 900 + [BASE_TEXT] * 600
    crowd = [
        replace_random_words(original, seed, 0 if seed in (0, 900) else 5)
        for seed, original in enumerate(originals)
    ]
    templated = [
        f"{generate_text(2, 75)} {generate_text(seed, 25, 'de')}"
        for seed in range(1500)
    ]
    with mock.patch.object(
        near_duplicates, "_verify", wraps=near_duplicates._verify
    ) as verify:
        result = mark_near_duplicates(
            documents(spark, crowd + templated), NearDedupConfig(block_texts=32)
        )
    assert collect_class_ids(result) == [0] * 900 + [900] * 600 + list(
        range(1500, 3000)
    )
    sizes = [
        size
        for call in verify.call_args_list
        for _, size in call.args[0].groupBy("tile").count().collect()
    ]
    assert sum(sizes) < 2 * len(crowd) and max(sizes) < 4 * 32


def test_size_estimates_do_not_compound_from_pass_to_pass(spark):
    texts = [
        f"{BASE_TEXT} {generate_text(10 + kind, 50)} {generate_text(100 + copy, 5)}"
        for kind in range(3)
        for copy in range(40)
    ]
    settle = mock.Mock(wraps=near_duplicates._settle_main_classes)
    save = mock.Mock(wraps=near_duplicates.checkpoint)
    with mock.patch.multiple(
        near_duplicates, _settle_main_classes=settle, checkpoint=save
    ):
        result = mark_near_duplicates(
            documents(spark, texts), NearDedupConfig(block_texts=4)
        )
    assert collect_class_ids(result) == [0] * 40 + [40] * 40 + [80] * 40

    passes = [
        call.args[0]._jdf.queryExecution().optimizedPlan()
        for call in settle.call_args_list
    ]
    assert len(passes) == 3
    assert max(plan.stats().sizeInBytes() for plan in passes) < 1 << 20
    plans = [
        call.args[0]._jdf.queryExecution().executedPlan().toString()
        for call in save.call_args_list
    ]
    seatings = {
        re.search(r"\w+Join", plan)[0]
        for plan in plans
        if "FlatMapGroupsInArrow" in plan
    }
    assert seatings == {"SortMergeJoin"}


def test_unrelated_classes_with_a_rare_phrase_in_common_do_not_meet(spark):
    texts = [
        f"{generate_text(10 + kind, 150)} {generate_text(100 + kind + copy, 5)}"
        for kind in range(40)
        for copy in range(10)
    ]
    with mock.patch.object(
        near_duplicates, "_verify", wraps=near_duplicates._verify
    ) as verify:
        result = mark_near_duplicates(
            documents(spark, texts), NearDedupConfig(block_texts=32)
        )
    assert collect_class_ids(result) == brute_force_classes(texts)
    assert sum(call.args[0].count() for call in verify.call_args_list) < 2 * len(texts)


def test_odd_tables(spark):
    long = generate_text(5, 200_000)
    texts = [
        None,
        "",
        "?!",
        "?!",
        "...",
        "Two words",
        "two, WORDS",
        BASE_TEXT,
        BASE_TEXT,
        BASE_TEXT,
        long,
        replace_random_words(long, 1, 50),
        "x",
    ]
    docs = documents(spark, texts, [0, 1, 2, 3, 4, 5, 6, 7, 7, None, 8, 9, None])
    result = mark_near_duplicates(with_conflicting_columns(docs, "kept"))
    firsts = [
        (None, None, 1),
        (0, 0, 2),
        (2, 2, 2),
        (4, 4, 1),
        (5, 5, 2),
        (7, 7, 2),
        (7, 7, 2),
        (8, 8, 2),
    ]
    assert (
        collect_sorted_rows(result.filter("kept"), "doc_id", "class_id", "class_size")
        == firsts
    )
    assert collect_sorted_rows(result.filter("NOT kept"), "doc_id", "class_id") == [
        (None, 7),
        (1, 0),
        (3, 2),
        (6, 5),
        (9, 8),
    ]
    assert_conflicting_columns_preserved(result)

    kept = drop_near_duplicates(with_conflicting_columns(docs))
    assert [row.doc_id for row in collect_sorted_by_id(kept)] == [
        0,
        2,
        4,
        5,
        7,
        8,
        None,
    ]
    assert_conflicting_columns_preserved(kept)
    assert mark_near_duplicates(docs.limit(0)).collect() == []


def test_the_query_matches_brute_force_on_the_sample_corpus(spark, tables):
    texts = (
        pq.read_table(f"{tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert collect_class_ids(
        queries.near_duplicate_classes(spark, tables)
    ) == brute_force_classes(texts)


def test_nodes_with_different_roots_meet_in_exactly_one_tile(spark):
    roots = {node: 0 if node < 40 else node // 2 for node in range(70)}
    members = create_local_dataframe(
        spark,
        [(1, *pair) for pair in roots.items()],
        "group long, node long, root long",
    )
    seated = defaultdict(list)
    for seat in collect_sorted_by_id(assign_tiles(members, F.lit(1), 8), "node"):
        seated[seat.upper, seat.lower].append(seat)
    meetings = [
        (a.node, b.node)
        for (upper, lower), seats in seated.items()
        for a, b in combinations(seats, 2)
        if a.root != b.root and (upper == lower or a.block != b.block)
    ]
    assert sorted(meetings) == [
        (a, b) for a, b in combinations(roots, 2) if roots[a] != roots[b]
    ]


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_roots_are_the_same_within_a_task_and_across_many(spark, links_per_task):
    draw = random.Random(0)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)]
    roots = find_component_roots(
        create_local_dataframe(spark, links, "node long, root long").repartition(5),
        links_per_task,
    )
    assert collect_sorted_rows(roots) == [
        (node, root)
        for node, root in enumerate(find_connected_components(300, links))
        if node != root
    ]
