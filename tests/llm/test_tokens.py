import base64
import hashlib
import random
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regionrisk.errors import ConfigurationError, InvalidInputError, MissingInputError
from regionrisk.llm import bpe, queries
from regionrisk.llm.pretokens import (
    SPLIT_PATTERN,
    split_pretokens,
    resolve_tokenizer_path,
)
from regionrisk.llm.token_counts import MergeTable, count_tokens, read_merges
from regionrisk.sources.inputs import create_local_dataframe
from tests.helpers import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

LONG_WORD = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyzé", k=20_000))
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a" * 1001,
    " " * 300,
    "=" * 129 + "0" * 77,
    LONG_WORD,
    generate_text(1, 150_000),
    generate_text(2, 300, "ru"),
]

edge_case_text_strategy = st.lists(
    st.text(
        " \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u3000'stredmlva0.-é€日😀¡", max_size=30
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_ranks(resolve_tokenizer_path(queries.ENCODING_FILE))


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(queries.ENCODING_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def merges():
    return read_merges(resolve_tokenizer_path(queries.COUNTING_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_FILE))


@settings(deadline=None, database=None, max_examples=400)
@given(edge_case_text_strategy)
def test_pretokens_match_regex_findall(texts):
    pretokens = split_pretokens(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        pretokens.distinct.take(pretokens.indexes[start:end]).to_pylist()
        for start, end in zip(pretokens.bounds, pretokens.bounds[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(texts=edge_case_text_strategy)
def test_merge_table_counts_match_huggingface(merges, library, texts):
    assert merges.count(pa.array(texts, pa.string())).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_long_word_is_merged_in_short_chunks(merges, library):
    with mock.patch.object(
        MergeTable, "_survivors", wraps=merges._survivors
    ) as survivors_spy:
        assert merges.count(pa.array([LONG_WORD])).to_pylist() == [
            len(library.encode(LONG_WORD))
        ]
    assert survivors_spy.call_args.args[1].max() < len(LONG_WORD) // 100


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, by_ranks):
    rows = collect_sorted_by_id(
        bpe.decode(bpe.encode(documents(spark, TEXTS), vocabulary), vocabulary)
    )
    assert [row.token_ids for row in rows] == [by_ranks(text or "") for text in TEXTS]
    assert [row.decoded_text for row in rows] == [text or "" for text in TEXTS]
    assert [row.decoded_bytes for row in rows] == [
        (text or "").encode() for text in TEXTS
    ]
    assert (
        collect_sorted_by_id(bpe.round_trip(documents(spark, TEXTS), vocabulary))
        == rows
    )


def test_offsets_match_huggingface(spark, library):
    matching_vocabulary = bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    texts = [text for text in EDGE_CASE_TEXTS if "<|" not in (text or "")]
    for row in bpe.encode(
        documents(spark, texts), matching_vocabulary, offsets=True
    ).collect():
        expected = library.encode(row.text or "")
        assert (row.token_ids, list(zip(row.token_starts, row.token_ends))) == (
            expected.ids,
            expected.offsets,
        )


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, vocabulary, by_ranks
):
    rare_char_ids = by_ranks("𝔘")
    letter_ids = by_ranks("a")
    assert len(rare_char_ids) > 1
    id_lists = [
        rare_char_ids,
        letter_ids + rare_char_ids[:-1],
        [*letter_ids, None, -1, 10**6],
        [],
        None,
    ]
    rows = collect_sorted_by_id(
        bpe.decode(
            create_local_dataframe(
                spark, enumerate(id_lists), "doc_id int, ids array<int>"
            ),
            vocabulary,
            "ids",
        )
    )
    assert [row.decoded_text for row in rows] == [
        "𝔘",
        "a\ufffd",
        "a\ufffd\ufffd\ufffd",
        "",
        "",
    ]
    assert "a𝔘".encode().startswith(rows[1].decoded_bytes)


def test_token_counts_match_huggingface(spark, merges, library):
    rows = collect_sorted_by_id(count_tokens(documents(spark, TEXTS), merges))
    assert [(row.n_bytes, row.n_tokens) for row in rows] == [
        (len((text or "").encode()), len(library.encode(text or ""))) for text in TEXTS
    ]


def test_token_limit_is_inclusive(spark, merges):
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, [" a" * 512, " a" * 513]), merges)
    )
    assert [(row.n_tokens, row.over_limit) for row in rows] == [
        (512, False),
        (513, True),
    ]


def test_invalid_utf8_is_read_as_replacement_characters(spark, merges):
    # Synthetic text, deliberately corrupted for this test.
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert count_tokens(invalid_utf8_df, merges).select("n_bytes").first()[0] == len(
        "a\ufffd".encode()
    )


def test_handles_edge_case_inputs(spark, vocabulary, merges):
    def round_trip_and_count(df):
        return count_tokens(bpe.decode(bpe.encode(df, vocabulary), vocabulary), merges)

    docs = documents(spark, ["one two"] * 3, [1, 1, None])
    result = round_trip_and_count(
        with_conflicting_columns(docs, "token_ids", "decoded_text", "n_tokens")
    )
    assert [(row.decoded_text, row.n_tokens) for row in result.collect()] == [
        ("one two", 2)
    ] * 3
    assert_conflicting_columns_preserved(result)
    assert round_trip_and_count(docs.limit(0)).collect() == []
    assert "Exchange" not in get_final_plan(
        round_trip_and_count(create_local_dataframe(spark, [("a",)], "text string"))
    )


def test_rejects_invalid_or_missing_tokenizers(tmp_path, monkeypatch):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(InvalidInputError, match="every byte"):
        bpe.read_ranks(str(tmp_path / "short.tiktoken"))
    with pytest.raises(InvalidInputError, match="byte-level"):
        read_merges(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(MissingInputError):
        read_merges(resolve_tokenizer_path("absent.json"))
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError):
        resolve_tokenizer_path("any.json")


def test_queries_match_reference_tokenizers_on_sample_corpus(
    spark, tables, by_ranks, library
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id").to_pylist()
    assert list(
        map(tuple, collect_sorted_by_id(queries.token_round_trip(spark, tables)))
    ) == [
        (
            doc["doc_id"],
            len(ids := by_ranks(doc["text"])),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(doc["text"]),
        )
        for doc in docs
    ]
    assert list(
        map(tuple, collect_sorted_by_id(queries.document_token_counts(spark, tables)))
    ) == [
        (
            doc["doc_id"],
            len(doc["text"].encode()),
            count := len(library.encode(doc["text"])),
            count > 512,
        )
        for doc in docs
    ]
