import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regionrisk.llm import queries
from regionrisk.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from regionrisk.sources.inputs import create_local_dataframe
from tests.helpers import get_final_plan, collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

GREEK_TEXT = "αυτό το κείμενο είναι γραμμένο σε άγνωστη γλώσσα"


def labelled(spark, rows):
    return create_local_dataframe(spark, rows, "text string, lang string")


def predict_languages(spark, model, texts) -> list[str]:
    return [
        row.lang_pred
        for row in collect_sorted_by_id(
            identify_languages(documents(spark, texts), model)
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 5 + 4 * seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    rows += [rows[0]] * 300 + [(None, "xx"), ("123", "yy"), (GREEK_TEXT, None)]
    return train_language_model(
        with_conflicting_columns(labelled(spark, rows)), per_language=40, landmarks=64
    )


def test_identifies_unseen_short_texts(spark, model):
    labels = [lang for lang in SYLLABLES for _ in range(100)]
    predictions = predict_languages(
        spark,
        model,
        [generate_text(1000 + seed, 6, lang) for seed, lang in enumerate(labels)],
    )
    assert (
        model.languages == tuple(sorted(SYLLABLES))
        and np.mean(np.equal(predictions, labels)) >= 0.99
    )


def test_predicts_dominant_language_of_long_text(spark, model):
    text = "\n".join(
        [
            generate_text(1, 3000, "de"),
            generate_text(1, 3000, "ru"),
            generate_text(1, 200_000, "es"),
            generate_text(1, 3000, "en"),
        ]
    )
    assert predict_languages(
        spark, model, [text, "1 " * 50_000 + generate_text(2, 20, "de")]
    ) == ["es", "de"]


def test_filters_out_unknown_and_unselected_languages(spark, model):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                generate_text(70, 30),
                generate_text(70, 30, "de"),
                GREEK_TEXT,
                "42",
                None,
            ],
        ),
        "score",
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, model)
    ) == collect_sorted_rows(docs_df.filter("doc_id < 2"))
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, ["de"]), "doc_id"
    ) == [(1,)]
    assert (
        get_final_plan(filter_by_language(docs_df, model)).count("ArrowEvalPython") == 1
    )


def test_handles_edge_case_inputs(spark, model):
    docs_df = documents(
        spark,
        [None, "", " 12 ?!", "\u0301", *[generate_text(80, 40)] * 3],
        [1, 2, 3, 4, 5, 5, None],
    )
    result_df = identify_languages(with_conflicting_columns(docs_df, "score"), model)
    rows = collect_sorted_by_id(result_df)
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert all(row.lang_pred == "en" and 0.9 < row.score <= 1 for row in rows[4:])
    assert_conflicting_columns_preserved(result_df)
    assert identify_languages(docs_df.limit(0), model).collect() == []


def test_handles_empty_and_tiny_training_sets(spark):
    assert predict_languages(
        spark, train_language_model(labelled(spark, [])), ["text"]
    ) == ["und"]
    assert predict_languages(
        spark, train_language_model(labelled(spark, [("a", "en")])), ["text"]
    ) == ["en"]
    tied_model = train_language_model(labelled(spark, [("same", "fr"), ("same", "de")]))
    assert predict_languages(spark, tied_model, ["same"]) == ["de"]


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, tables, tmp_path
):
    docs_table = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id")
    docs = docs_table.to_pylist()
    held_out_mask = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs]
    masked_docs = [
        {**doc, "lang": "hidden"} if is_held_out else doc
        for doc, is_held_out in zip(docs, held_out_mask)
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_docs, docs_table.schema),
        tmp_path / "documents.parquet",
    )

    rows = collect_sorted_by_id(queries.language_predictions(spark, str(tmp_path)))
    assert [row.held_out for row in rows] == held_out_mask and all(
        row.lang_pred != "hidden" for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == doc["lang"]
                for row, doc in zip(rows, docs)
                if row.held_out
            ]
        )
        >= 0.97
    )
