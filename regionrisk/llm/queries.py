"""Predefined corpus queries. Each takes a SparkSession and the tables directory, and returns one row per input row.

Where an operator produces long texts or token lists, the query returns their hashes instead, so that two runs or
two implementations can be compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.llm import bpe
from regionrisk.llm.decontamination import parse_benchmark_items, find_leaks
from regionrisk.llm.embedding_duplicates import mark_similar_vectors
from regionrisk.llm.frames import sanitized_text
from regionrisk.llm.inputs import limit_arrow_batch_size, read_documents, read_table
from regionrisk.llm.language import identify_languages, train_language_model
from regionrisk.llm.line_dedup import remove_common_lines
from regionrisk.llm.near_duplicates import mark_near_duplicates
from regionrisk.llm.pretokens import resolve_tokenizer_path
from regionrisk.llm.repeats import remove_repeats
from regionrisk.llm.sharding import read_shards, assign_shard, write_shards
from regionrisk.llm.token_counts import count_tokens, read_merges
from regionrisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from regionrisk.sources.scratch import new_scratch_path

ENCODING_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_FILE = "byte_bpe_50k.json"

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

FOLDS, HELD_OUT_FOLD = 4, 2


def token_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of the token ids and decoded bytes."""
    vocabulary = bpe.read_ranks(resolve_tokenizer_path(ENCODING_FILE, tokenizers))
    return bpe.round_trip(read_documents(spark, tables), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def common_lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, returning line counts and a hash of the remaining text."""
    cleaned = remove_common_lines(read_documents(spark, tables))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def document_shards(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 40 shards, returning each one's location and its shard if one more were added."""
    output = output or new_scratch_path(spark, "shards")
    write_shards(read_table(spark, tables, "documents"), output, SHARDS)
    return read_shards(spark, output).select(
        "doc_id",
        (F.octet_length(sanitized_text()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(sanitized_text().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen lines and long passages from each document, and report the removed spans."""
    cleaned = remove_repeats(read_documents(spark, tables), every_unit=True)
    has_repeats = (F.col("removed_chars") > 0).alias("has_repeats")
    return cleaned.select(
        "doc_id", has_repeats, "removed_chars", "removed_spans", "text"
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page as allowed or blocked. URLs labeled by the rules train the model that classifies the rest."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    model = train_url_model(apply_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and report which items occur and where."""
    flagged = find_leaks(
        read_documents(spark, tables),
        parse_benchmark_items(read_table(spark, tables, "benchmark")),
    )
    return flagged.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_items"), "leaks"
    )


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep per cluster."""
    return mark_near_duplicates(read_documents(spark, tables)).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. The `held_out` quarter is excluded from training for use in evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read_documents(spark, tables).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    merges = read_merges(resolve_tokenizer_path(COUNTING_FILE, tokenizers))
    return count_tokens(read_documents(spark, tables), merges).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's edge count and connected component, linking same-label vectors with cosine similarity >= 0.98."""
    limit_arrow_batch_size(spark)
    marked = mark_similar_vectors(read_table(spark, tables, "embeddings"))
    return marked.select("vec_id", "n_links", "component_id", "kept")
