import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from regionrisk.llm import queries
from regionrisk.llm.bm25 import Bm25Index
from regionrisk.llm.decontamination import (
    ContaminationConfig,
    parse_benchmark_items,
    drop_contaminated,
    find_leaks,
)
from regionrisk.sources.inputs import create_local_dataframe
from tests.helpers import get_final_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(item_id, 15 + item_id), generate_text(500 + item_id, 6))
    for item_id in range(40)
]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return create_local_dataframe(
        spark, rows, "item_id int, question string, answer string"
    )


def collect_leaked_item_ids(df) -> list[list[int]]:
    return [[leak.item_id for leak in row.leaks] for row in collect_sorted_by_id(df)]


def surround_with_filler(seed: int, passage: str) -> str:
    return f"{generate_text(1000 + seed, 50 + 7 * seed)} {passage} {generate_text(2000 + seed, 90)}"


@pytest.mark.parametrize("threshold", [0.2, 0.55, 1.0])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, rng.integers(1, 25)).astype(np.uint64) for _ in range(150)]
    token_stream = np.concatenate(
        [rng.zipf(1.3, 4000).astype(np.uint64), *entries[:20]]
    )
    starts = np.arange(0, len(token_stream) - 40, 9)

    doc_freqs = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    query_term_sets = [set(token_stream[start : start + 40]) for start in starts]
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        impacts = {
            term: math.log(1 + (150 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * term_freq
            * 2.2
            / (term_freq + length_norm)
            for term, term_freq in Counter(entry).items()
        }
        for query_id, query_terms in enumerate(query_term_sets):
            score = sum(
                impact for term, impact in impacts.items() if term in query_terms
            ) / sum(impacts.values())
            if score >= threshold - 1e-9:
                expected[query_id, entry_id] = score

    index = Bm25Index(np.concatenate(entries), np.array(list(map(len, entries))))
    hits = [
        hit
        for batch in index.search(
            index.terms_of(token_stream), starts, starts + 40, threshold
        )
        for hit in zip(*batch)
    ]
    assert len(hits) == len(expected) > 0
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_finds_every_item_at_any_position(spark, index_bytes):
    texts = [
        surround_with_filler(item_id, f"{question}? {answer}")
        for item_id, question, answer in BENCHMARK_ITEMS
    ]
    docs_df = documents(
        spark, [*texts, *(generate_text(3000 + i, 400) for i in range(20))]
    )
    rows = collect_sorted_by_id(
        find_leaks(docs_df, make_benchmark_df(spark), index_bytes=index_bytes)
    )
    assert [row.contaminated for row in rows] == [True] * 40 + [False] * 20
    for row, (item_id, question, answer) in zip(rows, BENCHMARK_ITEMS):
        (leak,) = row.leaks
        assert (
            leak[:4] == (item_id, 1, 1, 1)
            and row.text[leak.start : leak.end] == f"{question}? {answer}"
        )


@pytest.mark.parametrize(("count", "index_bytes"), [(40, 4000), (1, 300)])
def test_scores_are_independent_of_index_size(spark, count, index_bytes):
    rows = [
        *BENCHMARK_ITEMS[:count],
        (40, generate_text(40, 150), generate_text(540, 6)),
    ]
    texts = [
        surround_with_filler(
            item_id, f"{replace_random_words(question, item_id, 2)} {answer}"
        )
        for item_id, question, answer in rows
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, [*rows, (41, "word", ""), (42, None, None)])
    expected = collect_sorted_by_id(find_leaks(docs_df, benchmark_df))
    assert any(leak.score < 1 for row in expected for leak in row.leaks)
    assert (
        collect_sorted_by_id(find_leaks(docs_df, benchmark_df, index_bytes=index_bytes))
        == expected
    )


def test_verification_rejects_false_positives(spark):
    _, question, answer = BENCHMARK_ITEMS[30]
    passages = [
        f"{question} {answer}".upper().replace(" ", ",\n"),
        f"{replace_random_words(question, 1, 3)} The answer is: {answer}",
        " ".join(sorted(f"{question} {answer}".split())),
        question,
        answer,
    ]
    docs_df = documents(
        spark,
        [surround_with_filler(seed, passage) for seed, passage in enumerate(passages)],
    )
    assert collect_leaked_item_ids(find_leaks(docs_df, make_benchmark_df(spark))) == [
        [30],
        [30],
        [],
        [],
        [],
    ]
    assert collect_leaked_item_ids(
        find_leaks(
            docs_df, make_benchmark_df(spark), ContaminationConfig(min_answer_overlap=0)
        )
    ) == [[30], [30], [], [30], []]


@pytest.mark.parametrize("length", [64, 128, 150])
def test_finds_fifty_word_excerpt_of_long_item_at_every_offset(spark, length):
    words = generate_text(60, length).split()
    excerpts = [words[start : start + 50] for start in range(length - 49)]
    # Repeat the middle words in other items so that their low IDF contributes almost nothing to the item's score.
    common_words = " ".join(sorted(excerpts[len(excerpts) // 2]))
    benchmark_df = make_benchmark_df(
        spark,
        [
            (0, " ".join(words), ""),
            *((item_id, common_words, "") for item_id in range(1, 30)),
        ],
    )
    docs_df = documents(
        spark,
        [
            surround_with_filler(seed, " ".join(excerpt))
            for seed, excerpt in enumerate(excerpts)
        ],
    )
    assert collect_leaked_item_ids(find_leaks(docs_df, benchmark_df)) == [[0]] * len(
        excerpts
    )


def test_handles_edge_case_benchmark_items(spark):
    long_text = generate_text(77, 700)
    cjk_text = "富士山の高さは何メートルですか"
    rows = [
        (1, long_text, None),
        (1, long_text, None),
        (None, None, generate_text(78, 9)),
        (3, "word", ""),
        (4, None, None),
    ]
    docs_df = documents(
        spark,
        [
            surround_with_filler(1, long_text),
            surround_with_filler(2, generate_text(78, 9)),
            "word",
            f"問題。{cjk_text}答えよ",
            long_text[:900],
        ],
    )
    assert collect_leaked_item_ids(
        find_leaks(docs_df, make_benchmark_df(spark, [*rows, (5, cjk_text, "")]))
    ) == [[1], [None], [], [5], [1]]
    assert (
        collect_leaked_item_ids(find_leaks(docs_df, make_benchmark_df(spark, [])))
        == [[]] * 5
    )


def test_splits_benchmark_text_after_last_question_mark(spark):
    benchmark_df = create_local_dataframe(
        spark,
        enumerate(["Why? How? So.", "No mark.", None]),
        "item_id int, text string",
    )
    assert collect_sorted_rows(parse_benchmark_items(benchmark_df)) == [
        (0, "Why? How?", " So."),
        (1, "No mark.", ""),
        (2, "", ""),
    ]


def test_handles_edge_case_inputs(spark):
    leaked_text = " ".join(BENCHMARK_ITEMS[3][1:])
    texts = [
        *EDGE_CASE_TEXTS,
        leaked_text,
        leaked_text,
        f"{generate_text(99, 300_000)} {leaked_text}",
    ]
    docs_df = documents(spark, texts, [*[1] * len(EDGE_CASE_TEXTS), 2, 2, None])
    result_df = find_leaks(
        with_conflicting_columns(docs_df, "leaks"), make_benchmark_df(spark)
    )
    assert collect_leaked_item_ids(result_df) == [[]] * len(EDGE_CASE_TEXTS) + [[3]] * 3
    assert_conflicting_columns_preserved(result_df)
    assert collect_sorted_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark))
    ) == collect_sorted_rows(docs_df.filter("doc_id = 1"))
    assert find_leaks(docs_df.limit(0), make_benchmark_df(spark)).collect() == []


def test_filter_runs_in_single_pass_without_shuffle(spark, tables):
    plan = get_final_plan(
        drop_contaminated(
            spark.read.parquet(f"{tables}/documents.parquet"), make_benchmark_df(spark)
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_finds_leaks_in_sample_corpus(spark, tables):
    texts = (
        pq.read_table(f"{tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    items = pq.read_table(f"{tables}/benchmark.parquet").sort_by("item_id").to_pylist()
    expected = [
        [item["item_id"] for item in items if item["text"] in text] for text in texts
    ]
    assert (
        any(expected)
        and collect_leaked_item_ids(queries.benchmark_leaks(spark, tables)) == expected
    )
