"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the
last preserve the `documents` schema. Run it with `python corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.llm import bpe
from regionrisk.llm.decontamination import parse_benchmark_items, drop_contaminated
from regionrisk.llm.frames import sanitized_text
from regionrisk.llm.inputs import limit_arrow_batch_size, read_documents, read_table
from regionrisk.llm.language import has_letter, filter_by_language, train_language_model
from regionrisk.llm.line_dedup import remove_common_lines
from regionrisk.llm.near_duplicates import drop_near_duplicates
from regionrisk.llm.pretokens import resolve_tokenizer_path
from regionrisk.llm.queries import ENCODING_FILE
from regionrisk.session import build_session
from regionrisk.sources import files
from regionrisk.sources.scratch import new_scratch_path
from regionrisk.sources.versions import VersionStore


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents and keep documents classified as one of its languages.

    Texts that are null, empty or contain no letters are dropped. Without labels, only that filter is applied.
    """
    limit_arrow_batch_size(spark)
    model = train_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(has_letter())
    )


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and drop documents that become blank as a result.

    `n_chars` is recomputed. Documents with no removed lines pass through unchanged, even if null or empty.
    """
    cleaned_df = remove_common_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("n_dropped") == 0
    row = F.col("row")
    updated_row = row.withField("text", F.col("text")).withField(
        "n_chars", F.length("text").cast("long")
    )
    output_row = F.when(is_unchanged, row).when(F.col("text").rlike(r"\S"), updated_row)
    # Avoid a filter here: predicate pushdown would evaluate the cleaning expression twice.
    return cleaned_df.select(F.inline(F.array_compact(F.array(output_row))))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near duplicates, keeping the lowest id in each cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts are kept."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(
        docs, parse_benchmark_items(read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the text). Treat null text as empty."""
    limit_arrow_batch_size(spark)
    decoded_df = bpe.round_trip(
        docs, bpe.read_ranks(resolve_tokenizer_path(ENCODING_FILE))
    )
    metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded_text") == sanitized_text(),
    }
    return decoded_df.withColumns(metrics).drop("decoded_bytes", "decoded_text")


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_common_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet, and return the final result.

    Results are written under `output_path`, or a new folder in the session's checkpoint directory by default.
    Completed stages are skipped, so an interrupted run resumes. Use a new `output_path` for new input tables.
    """
    output_path = output_path or new_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_store = VersionStore(spark, files.join(output_path, name))
        if stage_store.current() is None:
            with stage_store.create() as version_dir:
                stage(spark, docs, sf_dir).write.parquet(version_dir)
        docs = spark.read.parquet(stage_store.current().path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.tables, arguments.output)
    tokens.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()
