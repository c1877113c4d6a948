import random
from itertools import groupby
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError
from regionrisk.llm import queries, repeats
from regionrisk.llm.frames import kernel_rows
from regionrisk.llm.repeats import remove_repeats
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)

PASSAGE = generate_text(0, 60)


def remove_spans(text: str, spans) -> str:
    for span in reversed(spans):
        text = text[: span.start] + text[span.end :]
    return text


def test_line_deduplication_matches_sequential_reference(spark):
    rng = random.Random(0)
    formatters = [
        str,
        str.upper,
        lambda line: f"  «{line}»!",
        lambda line: line.replace(" ", ",  "),
    ]
    texts = [
        [
            rng.choice(formatters)(generate_text(rng.randrange(150), 6, "es"))
            for _ in range(5)
        ]
        for _ in range(60)
    ]
    seen, expected = set(), []
    for lines in texts:
        deduplicated_lines = []
        for line in lines:
            deduplicated_lines.append(
                "" if tuple(tokenize_words(line)) in seen else line
            )
            seen.add(tuple(tokenize_words(line)))
        expected.append("\n".join(line for line, _ in groupby(deduplicated_lines)))
    result = remove_repeats(
        documents(spark, list(map("\n".join, texts))), piece_words=None, min_words=1
    )
    assert [row.text for row in collect_sorted_by_id(result)] == expected


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    docs = documents(
        spark, ["one two\nthree\n\nfour", "😀 five\n \nOne\ntwo three.\n\nfour six"]
    )
    row = collect_sorted_by_id(remove_repeats(docs, "paragraph", None, 1))[1]
    assert (row.text, row.removed_spans, row.removed_chars) == (
        "😀 five\n \n\n\nfour six",
        [(9, 23)],
        14,
    )


def test_detects_every_duplicate_fifty_word_passage_within_a_line(spark):
    passages = [generate_text(100 + i, 50) for i in range(150)]
    doc_parts = [
        (
            generate_text(1000 + n, 1 + n % 40, "de"),
            passages[n % 150],
            generate_text(2000 + n, 30, "de"),
        )
        for n in range(300)
    ]
    rows = collect_sorted_by_id(
        remove_repeats(
            documents(
                spark,
                [f"{a} a{n} {b} z{n} {c}" for n, (a, b, c) in enumerate(doc_parts)],
            )
        )
    )
    assert not any(row.removed_spans for row in rows[:150])
    for row, (before, passage, after) in zip(rows[150:], doc_parts[150:]):
        (span,) = row.removed_spans
        prefix = f"{before} a{row.doc_id} "
        assert row.text.startswith(prefix) and row.text.endswith(
            f"z{row.doc_id} {after}"
        )
        assert (
            len(passage[: span.start - len(prefix)].split()) < 12
            and len(passage[span.end - len(prefix) :].split()) < 12
        )


def test_keeps_short_duplicates_and_removes_duplicates_within_a_document(spark):
    short_passage = generate_text(1, 20)
    texts = [
        f"{short_passage}\n{PASSAGE}\nmiddle\n{PASSAGE}",
        f"other\n{short_passage}",
    ]
    rows = collect_sorted_by_id(remove_repeats(documents(spark, texts)))
    assert [row.text for row in rows] == [
        f"{short_passage}\n{PASSAGE}\nmiddle\n",
        texts[1],
    ]


@pytest.mark.parametrize("piece_words", [12, None])
def test_every_unit_removes_duplicate_lines_but_keeps_phrases_within_lines(
    spark, piece_words
):
    lines = [
        generate_text(10 + num_words, num_words) for num_words in (1, 9, 11, 12, 13, 27)
    ]
    extended_lines = [f"{line} end{i}" for i, line in enumerate(lines)]
    texts = [
        *extended_lines,
        *lines,
        PASSAGE,
        *(
            f"a{n}\n{line}!\nz{n}"
            for n, line in enumerate([*lines, *extended_lines, PASSAGE])
        ),
    ]
    rows = collect_sorted_by_id(
        remove_repeats(
            documents(spark, texts), piece_words=piece_words, every_unit=True
        )
    )
    assert [row.text for row in rows] == [
        *texts[:13],
        *(f"a{n}\n\nz{n}" for n in range(13)),
    ]


def test_query_removes_all_duplicate_lines(spark, tables):
    texts = (
        pq.read_table(f"{tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    seen, removed_flags = set(), []
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.repeated_passages_removed(spark, tables)),
        strict=True,
    ):
        start = 0
        for line in text.split("\n"):
            if (words := tuple(tokenize_words(line))) and words in seen:
                removed_flags.append(
                    any(
                        span.start <= start and start + len(line) <= span.end
                        for span in row.removed_spans
                    )
                )
            seen.add(words)
            start += len(line) + 1
    assert removed_flags and all(removed_flags)


def test_rank_takes_precedence_over_doc_id(spark):
    docs = documents(spark, [PASSAGE] * 4)
    result = remove_repeats(
        docs, rank=F.when(F.col("doc_id") >= 2, 1).when(F.col("doc_id") == 1, 5)
    )
    assert [row.text for row in collect_sorted_by_id(result)] == ["", "", PASSAGE, ""]


def test_salts_are_independent_of_row_order(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    units = []
    for xor_mask in (0, 5):
        doc_id = F.col("id").bitwiseXOR(xor_mask).alias("doc_id")
        with mock.patch.object(repeats, "kernel_rows", wraps=kernel_rows) as kernel_spy:
            remove_repeats(
                spark.range(8, numPartitions=1).select(
                    doc_id, F.lit("same line").alias("text")
                )
            )
        units.append(collect_sorted_rows(kernel_rows(*kernel_spy.call_args.args)))
    assert units[0] == units[1]


def test_handles_edge_case_inputs(spark):
    long_text = generate_text(5, 300_000)
    docs = documents(
        spark, [PASSAGE, PASSAGE, PASSAGE, f"{long_text}\n{PASSAGE}"], [7, 7, None, 8]
    )
    result = remove_repeats(with_conflicting_columns(docs, "removed_chars"))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, ""),
        (7, PASSAGE),
        (7, PASSAGE),
        (8, f"{long_text}\n"),
    ]
    assert_conflicting_columns_preserved(result)
    assert [
        row.text
        for row in collect_sorted_by_id(
            remove_repeats(documents(spark, EDGE_CASE_TEXTS))
        )
    ] == [t or "" for t in EDGE_CASE_TEXTS]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, [None, "?"])), "text"
    ) == [("",), ("?",)]
    assert remove_repeats(docs.limit(0)).collect() == []
    with pytest.raises(InvalidInputError):
        remove_repeats(docs, unit="page")


def test_query_reports_original_offsets_and_empties_duplicate_documents(spark, tables):
    texts = (
        pq.read_table(f"{tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_by_id(queries.repeated_passages_removed(spark, tables))
    assert [row.text for row in rows] == [
        remove_spans(text, row.removed_spans) for text, row in zip(texts, rows)
    ]
    duplicates = [
        row
        for n, row in enumerate(rows)
        if texts.index(texts[n]) < n and len(tokenize_words(texts[n])) >= 50
    ]
    assert duplicates and not any(tokenize_words(row.text) for row in duplicates)
