"""Risk tier profiles, and diagnostics for cluster quality and stability."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.errors import TooFewDistrictsError
from regionrisk.functions.geometry import Point, value_at_argmin, squared_distance
from regionrisk.functions.measures import added, feature_total, percent, sum_columns
from regionrisk.operators.running import compute_medians
from regionrisk.operators.scaling import Scaling
from regionrisk.operators.tiers import TierModel
from regionrisk.operators.training import cached_vectors, iter_candidate_models
from regionrisk.rules import HIGH, LOW, MEDIUM, YEARS
from regionrisk.schema import FEATURES, KEYS, columns_to_ddl
from regionrisk.session import run_concurrently
from regionrisk.sources.inputs import create_local_dataframe
from regionrisk.sources.scratch import checkpoint

_VOTE_COLUMN_LEVELS = {"high_votes": HIGH, "medium_votes": MEDIUM, "low_votes": LOW}


@dataclass(frozen=True)
class ClusterSummary:
    """Summary statistics for one cluster. `spread` is the mean squared distance of its rows to their `mean`."""

    cluster_id: int
    size: int
    mean: Point
    spread: float
    cost: float


def summarise_clusters(assigned: DataFrame, scaling: Scaling) -> list[ClusterSummary]:
    """Return a summary of each non-empty cluster, sorted by cluster id."""
    cluster_stats = assigned.groupBy("cluster_id").agg(
        F.count("*"),
        F.array(*map(F.avg, scaling.coordinates)),
        added(map(F.var_pop, scaling.coordinates)),
        F.sum("squared_distance"),
    )
    return [ClusterSummary(*row) for row in sorted(cluster_stats.collect())]


def describe_fit(scaled: DataFrame, model: TierModel) -> DataFrame:
    """Return each cluster's centre in scaled units, row count, sum of squared distances and risk level."""
    cluster_stats = {
        cluster.cluster_id: (cluster.size, cluster.cost)
        for cluster in summarise_clusters(model.assign(scaled), model.scaling)
    }
    return create_local_dataframe(
        scaled.sparkSession,
        [
            (
                cluster_id,
                *model.centres[cluster_id],
                *cluster_stats.get(cluster_id, (0, 0.0)),
                level,
            )
            for cluster_id, level in model.levels.items()
        ],
        f"cluster_id bigint, {columns_to_ddl(model.scaling.features, 'double')}, districts bigint, cost double, "
        "risk_level string",
    )


def add_silhouette_scores(
    assigned: DataFrame, scaling: Scaling, clusters: Sequence[ClusterSummary]
) -> DataFrame:
    """Add each row's `silhouette`, using squared distances, and its nearest other cluster as `next_cluster_id`.

    The mean squared distance to all rows of a cluster equals the squared distance to their mean plus
    the cluster's `spread`, so no pairwise comparison is needed.
    """
    if len(clusters) < 2:
        null = F.lit(None)
        return assigned.withColumns(
            {"next_cluster_id": null.cast("bigint"), "silhouette": null.cast("double")}
        )
    intra_distances, inter_distances = [], []
    for cluster in clusters:
        is_member = F.col("cluster_id") == cluster.cluster_id
        mean_distance = (
            squared_distance(scaling.coordinates, cluster.mean) + cluster.spread
        )
        intra_distances.append(
            F.when(
                is_member,
                F.try_divide(mean_distance * cluster.size, F.lit(cluster.size - 1)),
            )
        )
        inter_distances.append(F.when(~is_member, mean_distance))
    with_distances = assigned.withColumns(
        {"within": F.coalesce(*intra_distances), "between": F.array(*inter_distances)}
    )
    cohesion = F.col("within")
    separation = F.array_min("between")
    return with_distances.withColumns(
        {
            "next_cluster_id": value_at_argmin(
                F.col("between"), [cluster.cluster_id for cluster in clusters]
            ).cast("bigint"),
            "silhouette": F.coalesce(
                F.try_divide(separation - cohesion, F.greatest(separation, cohesion)),
                F.lit(0.0),
            ),
        }
    ).drop("within", "between")


def compare_cluster_counts(
    scaled: DataFrame, scaling: Scaling, k_values: Iterable[int] = range(2, 7)
) -> DataFrame:
    """Fit a model for each k that has enough districts; `best` flags the highest mean silhouette."""

    def evaluate_k(vectors: DataFrame, k: int) -> tuple | None:
        try:
            for model in iter_candidate_models(vectors, scaling, k):
                assigned = model.assign(vectors)
                if len(clusters := summarise_clusters(assigned, scaling)) == k:
                    break
        except TooFewDistrictsError:
            return None
        silhouette = (
            add_silhouette_scores(assigned, scaling, clusters)
            .agg(F.avg("silhouette"))
            .first()[0]
        )
        sizes = [cluster.size for cluster in clusters]
        cost = sum(cluster.cost for cluster in clusters)
        return k, list(model.centres.values()), sizes, cost, silhouette

    spark = scaled.sparkSession
    with cached_vectors(scaled, scaling) as vectors:
        fits = list(
            filter(
                None,
                run_concurrently(
                    spark, [partial(evaluate_k, vectors, k) for k in sorted(k_values)]
                ),
            )
        )
    best_fit = max(fits, key=lambda fit: fit[-1], default=None)
    return create_local_dataframe(
        spark,
        [(*fit, fit is best_fit) for fit in fits],
        "k int, centres array<array<double>>, sizes array<bigint>, cost double, silhouette double, best boolean",
    )


def compute_tier_votes(scaled: DataFrame, models: Sequence[TierModel]) -> DataFrame:
    """Label each district by plurality vote across the models, breaking ties in favour of the higher risk."""
    predictions = scaled.select(
        *KEYS, F.array(*[model.nearest_level() for model in models]).alias("levels")
    )
    votes = predictions.select(
        *KEYS,
        *[
            (len(models) - F.size(F.array_remove("levels", level))).alias(name)
            for name, level in _VOTE_COLUMN_LEVELS.items()
        ],
    )
    max_votes = F.greatest(*_VOTE_COLUMN_LEVELS)
    winning_level = F.coalesce(
        *[
            F.when(F.col(name) == max_votes, level)
            for name, level in _VOTE_COLUMN_LEVELS.items()
        ]
    )
    return votes.withColumns(
        {"risk_level": winning_level, "stability": max_votes / len(models)}
    )


def compute_tier_profiles(
    scored: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Profile each risk level: size, feature means, min, median and max total, and mean distance to the centre."""
    totals = checkpoint(
        scored.select(
            "risk_level", *features, "distance", feature_total(features).alias("total")
        )
    )
    tier_stats = totals.groupBy("risk_level").agg(
        F.count("*").alias("districts"),
        *[F.avg(feature).alias(f"mean_{feature}") for feature in features],
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.avg("distance").alias("mean_distance"),
    )
    return tier_stats.join(
        compute_medians(totals, ["risk_level"], "total"), "risk_level"
    ).select(
        "risk_level",
        "districts",
        percent("districts", F.sum("districts").over(Window.partitionBy())).alias(
            "share_pct"
        ),
        *[f"mean_{feature}" for feature in features],
        "min_total",
        F.col("median").alias("median_total"),
        "max_total",
        "mean_distance",
    )


def count_tier_transitions(panel: DataFrame, model: TierModel) -> DataFrame:
    """Count districts for each year-over-year transition between risk levels.

    The model expects sums over all covered years, so each year's counts are extrapolated to the full period.
    """
    extrapolated = panel.withColumns(
        {feature: F.col(feature) * len(YEARS) for feature in model.scaling.features}
    )
    district_window = Window.partitionBy(*KEYS).orderBy("year")
    previous_level = F.when(
        F.lag("year").over(district_window) == F.col("year") - 1,
        F.lag("risk_level").over(district_window),
    )
    transitions = model.score(extrapolated).select(
        "year",
        previous_level.alias("from_level"),
        F.col("risk_level").alias("to_level"),
    )
    counts = (
        transitions.filter(F.isnotnull("from_level"))
        .groupBy("year", "from_level", "to_level")
        .agg(F.count("*").alias("districts"))
    )
    from_level_total = F.sum("districts").over(Window.partitionBy("year", "from_level"))
    return counts.withColumn("share_pct", percent("districts", from_level_total))


def compute_gap_adjusted_levels(panel: DataFrame, model: TierModel) -> DataFrame:
    """Score districts with missing years on both their filed sums and those sums extrapolated to all years."""
    features = model.scaling.features
    filed_totals = panel.groupBy(*KEYS).agg(
        F.count("*").cast("int").alias("years_filed"), *sum_columns(features)
    )
    with_gaps = model.with_level(
        filed_totals.filter(F.col("years_filed") < len(YEARS)), "filed_level"
    )
    extrapolated_features = {
        feature: F.col(feature) * len(YEARS) / F.col("years_filed")
        for feature in features
    }
    return model.with_level(
        with_gaps.withColumns(extrapolated_features), "adjusted_level"
    ).drop(*features)
