"""Pairwise correlations between features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.operators.running import build_descending_histogram
from regionrisk.operators.skew import lookup
from regionrisk.schema import FEATURES
from regionrisk.sources.scratch import checkpoint


def feature_correlations(
    matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of integer features; null if either is constant."""
    pairs = [
        F.struct(
            F.lit(a),
            F.lit(b),
            _correlation(a, b),
            _correlation(f"rank_{a}", f"rank_{b}"),
        )
        for a, b in combinations(features, 2)
    ]
    correlations = _with_ranks(checkpoint(matrix.select(*features)), features).agg(
        F.array(*pairs).alias("pairs")
    )
    return correlations.select(
        F.inline("pairs").alias("feature_a", "feature_b", "pearson", "spearman")
    )


def _with_ranks(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a rank column per feature, using the average rank for ties. Only distinct values are sorted."""
    long_df = df.unpivot([], list(features), "feature", "value")
    mean_rank = F.col("at_least") - (F.col("tied") - 1) / 2
    histogram = build_descending_histogram(long_df, ["feature"], "value")
    ranks = checkpoint(histogram.select("feature", "value", mean_rank.alias("rank")))
    for feature in features:
        feature_ranks = (
            ranks.filter(F.col("feature") == feature)
            .drop("feature")
            .toDF(feature, f"rank_{feature}")
        )
        df = lookup(df, feature_ranks, [feature])
    return df


def _correlation(a: str, b: str) -> Column:
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(both_vary, F.covar_pop(a, b) / (F.stddev_pop(a) * F.stddev_pop(b)))
