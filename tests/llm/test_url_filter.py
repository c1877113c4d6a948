"""Tests for URL filtering. All hostnames are fictitious."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError
from regionrisk.llm import queries
from regionrisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from regionrisk.sources.inputs import create_local_dataframe
from tests.helpers import get_final_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_sorted_by_id,
    generate_text,
    has_python_udf,
    with_conflicting_columns,
)

CASES = [
    ("https://Shop.COM/a?b/c#d", "shop.com", "/a", "com/", ALLOW),
    (
        "http://a.b.example.com/en/x",
        "a.b.example.com",
        "/en/x",
        "example.com/en/",
        BLOCK,
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("x://net/fr/\n1?to=http://a.com/", "net", "/fr/\n1", "net/fr/", BLOCK),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("://ÉX.org#/", "Éx.org", "", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def pages(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id int, url string")


def labelled(spark, seeds: range):
    """Generate one labelled URL per seed.

    Blocked URLs have `casino` in the host or `promo` in the path. Allowed URLs may have `promo` in the host or
    `casino` in the path.
    """

    def make_example(seed: int) -> tuple[str, str]:
        rng, (site, folder, page) = random.Random(seed), generate_text(seed, 3).split()
        if rng.random() < 0.3:
            return (
                rng.choice(
                    [
                        f"http://{site}casino.test/{page}",
                        f"http://{site}.test/promo/{page}",
                    ]
                ),
                BLOCK,
            )
        return (
            f"http://{rng.choice([site, site, 'promo'])}.test/{rng.choice([folder, 'casino'])}/{page}",
            ALLOW,
        )

    return create_local_dataframe(
        spark, map(make_example, seeds), "url string, verdict string"
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(labelled(spark, range(600)), per_verdict=200)


def test_applies_longest_matching_rule(spark):
    rows = collect_sorted_by_id(
        apply_rules(pages(spark, [case[0] for case in CASES]), queries.URL_RULES),
        "page_id",
    )
    assert [tuple(row)[1:] for row in rows] == CASES


def test_breaks_ties_between_equal_length_rules(spark):
    rules = [
        UrlRule(BLOCK, "org", "/abc"),
        UrlRule(ALLOW, "X.org", "/a"),
        UrlRule(ALLOW, "net", ""),
        UrlRule(BLOCK, "net", ""),
    ]
    result = apply_rules(pages(spark, ["http://x.org/abc", "http://x.net"]), rules)
    assert collect_sorted_rows(result, "rule", "verdict") == [
        ("net", BLOCK),
        ("x.org/a", ALLOW),
    ]
    with pytest.raises(InvalidInputError):
        apply_rules(result, [UrlRule("maybe", "org", "/")])


def test_model_generalizes_to_unseen_urls(spark, model):
    predictions = classify_urls(
        labelled(spark, range(1000, 2000)).withColumn("truth", F.col("verdict")),
        [],
        model,
    )
    assert np.mean([row.verdict == row.truth for row in predictions.collect()]) >= 0.98


def test_rule_overrides_model(spark, model):
    urls = pages(
        spark, ["http://bigcasino.test/promo/1", "http://ourcasino.test/promo/1"]
    )
    rows = collect_sorted_by_id(
        classify_urls(urls, [UrlRule(ALLOW, "ourcasino.test", "/")], model), "page_id"
    )
    assert [row.verdict for row in rows] == [BLOCK, ALLOW] and rows[
        1
    ].block_probability > 0.5


def test_defaults_to_allow_without_valid_training_examples(spark):
    invalid_examples = create_local_dataframe(
        spark, [("http://a.test/", None), (None, "maybe")], "url string, verdict string"
    )
    predictions = classify_urls(
        pages(spark, ["http://a.test/"]), [], train_url_model(invalid_examples, steps=1)
    )
    assert collect_sorted_rows(predictions, "verdict", "block_probability") == [
        (ALLOW, 0.5)
    ]


def test_handles_edge_case_inputs(spark, model):
    urls = pages(spark, [None, "", "http://a.com/" + "😀x" * 100_000])
    result = classify_urls(
        with_conflicting_columns(urls.union(urls), "host", "verdict"),
        queries.URL_RULES,
        model,
    )
    assert collect_sorted_rows(result.select("page_id", F.length("path"))) == sorted(
        [(0, 0), (1, 0), (2, 200_001)] * 2
    )
    assert all(row.verdict in (ALLOW, BLOCK) for row in result.collect())
    assert_conflicting_columns_preserved(result)
    assert classify_urls(urls.limit(0), queries.URL_RULES, model).collect() == []


def test_query_runs_without_python_udfs_or_shuffle(spark, tables):
    result = queries.url_verdicts(spark, tables)
    rows = result.collect()
    plan = get_final_plan(result)
    assert len(rows) == spark.read.parquet(f"{tables}/pages.parquet").count()
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == BLOCK)
                for row in rows
                if row.rule
            ]
        )
        > 0.97
    )
    assert not has_python_udf(plan) and "Exchange" not in plan
