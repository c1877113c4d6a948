"""Allow or block URLs using rules, with logistic regression as the fallback. Runs entirely in the JVM.

The model's features are hashed character n-grams of the host and path. Its weights are embedded in the query plan
as a literal, so inference needs no join or shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError
from regionrisk.llm.frames import constant_array, let, with_struct_fields
from regionrisk.llm.line_dedup import ascii_lower
from regionrisk.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

NGRAM_SIZES = (3, 4, 5)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule that matches `host` and its subdomains on paths starting with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket, followed by the intercept."""

    weights: tuple[float, ...]

    def block_probability(self, features: Column) -> Column:
        """Return the sigmoid of the summed weights of `features`."""

        def margin(weights: Column) -> Column:
            return F.aggregate(
                features, F.lit(0.0), lambda acc, feature: acc + F.get(weights, feature)
            )

        return 1 / (1 + F.exp(-let(constant_array(self.weights, "double"), margin)))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the matching `rule` and its `verdict` (both null if none matches).

    The host extends from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path extends from
    there to the next `?` or `#`. Both are empty if the URL is null or has no `://`. The longest rule takes
    precedence, with ties broken by the longer host and then in favour of `block`.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise InvalidInputError(f"the verdict of a rule must be {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_structs = [
        F.struct(F.lit(rule.verdict), ascii_lower(F.lit(rule.host)), F.lit(rule.path))
        for rule in sorted_rules
    ]
    host, path = F.col("host"), F.col("path")

    def matches_rule(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return path.startswith(rule["path"]) & host_matches

    candidates = F.array(*rule_structs).cast(
        "array<struct<verdict string, host string, path string>>"
    )
    best_match = F.get(F.filter(candidates, matches_rule), 0)
    decision = F.struct(
        F.concat(best_match["host"], best_match["path"]).alias("rule"),
        best_match["verdict"].alias("verdict"),
    )
    return with_struct_fields(_with_host_and_path(pages), decision)


def train_url_model(
    labelled_df: DataFrame,
    per_verdict: int = 1000,
    num_buckets: int = 4096,
    l2_penalty: float = 1e-3,
    steps: int = 25,
) -> UrlModel:
    """Fit a model to `url` and `verdict` columns using accelerated gradient descent on the L2-regularized log loss.

    At most `per_verdict` distinct URLs per class are sampled by hash, and the two classes are weighted equally.
    Rows with a null or unrecognized verdict are ignored. Empty input produces all-zero weights.
    """
    parsed_df = _with_host_and_path(
        labelled_df.select("url", "verdict").filter(F.col("verdict").isin(ALLOW, BLOCK))
    )
    distinct_df = parsed_df.select("host", "path", "verdict").distinct()
    allowed_df, blocked_df = (
        distinct_df.filter(F.col("verdict") == verdict)
        .orderBy(F.xxhash64("host", "path"))
        .limit(per_verdict)
        for verdict in (ALLOW, BLOCK)
    )
    # The sample size is bounded, so coalesce to one partition and aggregate without a shuffle.
    sample_df = checkpoint(allowed_df.union(blocked_df)).coalesce(1)
    train_df = sample_df.select(
        _hashed_ngram_features(num_buckets).alias("features"),
        (F.col("verdict") == BLOCK).cast("double").alias("target"),
        (0.5 / F.count("*").over(Window.partitionBy("verdict"))).alias("share"),
    )
    train_df = checkpoint(train_df).coalesce(1)

    def weighted_sum_by_feature(value: Column) -> np.ndarray:
        exploded_df = train_df.withColumn("amount", value * F.col("share")).select(
            F.explode("features"), "amount"
        )
        sums = np.zeros(num_buckets + 1)
        for feature, total in exploded_df.groupBy("col").sum("amount").collect():
            sums[feature] = total
        return sums

    # A diagonal upper bound on the Hessian gives each feature a step size that cannot overshoot.
    curvature = weighted_sum_by_feature(F.size("features") / 4) + l2_penalty
    weights = lookahead = np.zeros(num_buckets + 1)
    for step in range(steps):
        residual = _to_rounded_model(lookahead).block_probability(
            F.col("features")
        ) - F.col("target")
        prev_weights = weights
        weights = (
            lookahead
            - (weighted_sum_by_feature(residual) + l2_penalty * lookahead) / curvature
        )
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return _to_rounded_model(weights)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the model's `block_probability`.

    If no rule matches, a URL is blocked only when its probability is strictly above `threshold`. Null or malformed
    URLs are scored with an empty host and path. Long URLs are not truncated, and rows are processed independently.
    """
    probability = model.block_probability(
        _hashed_ngram_features(len(model.weights) - 1)
    )
    scored_df = apply_rules(pages, rules).withColumn("block_probability", probability)
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    return pages.withColumns({"host": host, "path": path}).withColumn(
        "host", ascii_lower(F.col("host"))
    )


def _hashed_ngram_features(num_buckets: int) -> Column:
    """Return the distinct n-gram buckets of `host` and `path`, padded with boundary markers, plus the intercept index."""

    def hash_ngrams(col_name: str, size: int) -> Column:
        padded = F.concat(F.lit("^"), col_name, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(
                F.xxhash64(F.lit(col_name), ngram), F.lit(num_buckets)
            ).cast("int"),
        )

    bucket_arrays = [
        hash_ngrams(col_name, size)
        for col_name in ("host", "path")
        for size in NGRAM_SIZES
    ]
    return F.array_distinct(F.concat(*bucket_arrays, F.array(F.lit(num_buckets))))


def _to_rounded_model(weights: np.ndarray) -> UrlModel:
    """Round weights to six decimals to keep query plans small and mask floating-point noise from summation order."""
    return UrlModel(tuple(weights.round(6).tolist()))
