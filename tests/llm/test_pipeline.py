import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regionrisk.sources.inputs import create_local_dataframe
from regionrisk.sources.versions import VersionStore, resolve_path
from tests.helpers import stopped_before_publishing
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(900, 30)
FOOTER = "All rights reserved."
ORIGINAL = generate_text(901, 200)
LONG = generate_text(904, 100_000)


def store(spark, tables_dir, records: list[tuple]) -> str:
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in records
    ]
    with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "n_dropped"
    ).write.parquet(f"{tables_dir}/documents.parquet")
    create_local_dataframe(
        spark, [(1, ITEM)], "item_id long, text string"
    ).write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_applies_every_stage_and_resumes_after_failure(spark, tmp_path):
    clean_records = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(["en", "de", "es"] * 4)
    ]
    records = [
        (doc_id, f"{text}\n{FOOTER}", lang) for doc_id, text, lang in clean_records
    ]
    records += [(20, None, "en"), (21, "", None), (22, "404", "en"), (23, FOOTER, "en")]
    records += [
        (30, ORIGINAL, "en"),
        (30, ORIGINAL, "en"),
        (31, ORIGINAL, None),
        (32, replace_random_words(ORIGINAL, 1, 2), "en"),
    ]
    records += [
        (40, f"{generate_text(902, 70)} {ITEM} {generate_text(903, 70)}", "en"),
        (None, LONG, None),
    ]
    tables_dir = store(spark, tmp_path / "tables", records)
    output_dir = tmp_path / "output"

    with stopped_before_publishing("line_dedup"):
        corpus_pipeline.run(spark, tables_dir, str(output_dir))
    rows = collect_sorted_by_id(corpus_pipeline.run(spark, tables_dir, str(output_dir)))
    assert [row.text for row in rows] == [
        *(text for _, text, _ in clean_records),
        ORIGINAL,
        LONG,
    ]
    assert all(
        row.round_trip
        and row.n_tokens == len(row.token_ids)
        and row.n_chars == len(row.text)
        for row in rows
    )
    assert len(VersionStore(spark, output_dir / "language_id").finished()) == 1

    docs_df, dropped_ids_per_stage = (
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        [],
    )
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output_df = spark.read.parquet(
            resolve_path(spark, output_dir / stage_name)
        )
        assert stage_output_df.schema == docs_df.schema
        dropped_ids_per_stage.append(
            sorted(
                row[0]
                for row in docs_df.select("doc_id")
                .exceptAll(stage_output_df.select("doc_id"))
                .collect()
            )
        )
        docs_df = stage_output_df
    assert dropped_ids_per_stage == [[20, 21, 22], [23], [30, 31, 32], [40]]
    assert_conflicting_columns_preserved(docs_df)
    assert docs_df.filter(F.col("n_dropped") != "n_dropped").isEmpty()


@pytest.mark.parametrize("texts", [[], [(1, ORIGINAL, None)]])
def test_empty_or_unlabelled_corpus_passes_through(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, store(spark, tmp_path, texts)).count() == len(
        texts
    )
