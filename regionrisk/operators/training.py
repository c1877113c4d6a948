"""Train risk tier models with k-means.

Each fit scans its input many times, so callers should pass a checkpointed or materialised table.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import accumulate, count, cycle, groupby, islice
from math import dist, exp, factorial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.errors import RegionRiskError, TooFewDistrictsError
from regionrisk.functions.geometry import value_at_argmin
from regionrisk.operators.scaling import Scaling, compute_feature_statistics
from regionrisk.operators.tiers import TierModel
from regionrisk.rules import LEVELS
from regionrisk.schema import FEATURES, feature_columns
from regionrisk.session import run_concurrently

NUM_TIERS = len(LEVELS)
SEED = 42
MAX_ITERATIONS = 20
TOLERANCE = 1e-4

_MAX_FIT_ATTEMPTS = 10
_DISTINCT_CHECK_ROWS = 100
# The probability of a larger weight is below double precision.
_MAX_POISSON_WEIGHT = 18


def fit_tiers(matrix: DataFrame) -> TierModel:
    """Fit the three-tier model, using every non-key column of the matrix as a feature."""
    scaling = Scaling.fit(matrix, feature_columns(matrix))
    return fit_clusters(scaling.apply(matrix), scaling)


def fit_clusters(
    scaled: DataFrame, scaling: Scaling, clusters: int = NUM_TIERS
) -> TierModel:
    """Fit k-means to scaled rows. No cluster is empty, and cluster ids are ordered from highest to lowest risk."""
    with cached_vectors(scaled, scaling) as vectors:
        candidates = iter_candidate_models(vectors, scaling, clusters)
        return next(
            model
            for model in candidates
            if vectors.agg(_count_non_empty_clusters(model)).first()[0] == clusters
        )


@contextmanager
def cached_vectors(
    scaled: DataFrame, scaling: Scaling, *more: Column
) -> Iterator[DataFrame]:
    """Cache the scaled features, their `vector` column and the extra `more` columns for all fits in the `with` block.

    MLlib caches its own copy for every fit unless it is passed this exact DataFrame.
    """
    vectors = _with_feature_vector(
        scaled.select(*scaling.coordinates, *more), scaling
    ).persist()
    try:
        yield vectors
    finally:
        vectors.unpersist()


def iter_candidate_models(
    vectors: DataFrame, scaling: Scaling, clusters: int
) -> Iterator[TierModel]:
    """Yield one fitted model per attempt. Callers should stop at the first model with no empty cluster."""
    require_distinct_rows(vectors, scaling, clusters)
    for attempt in range(_MAX_FIT_ATTEMPTS):
        yield _fit_kmeans(vectors, scaling, clusters, attempt)
    raise RegionRiskError(
        f"k-means left one of {clusters} clusters empty in each of {_MAX_FIT_ATTEMPTS} attempts"
    )


def _fit_kmeans(
    vectors: DataFrame, scaling: Scaling, clusters: int, attempt: int, **settings
) -> TierModel:
    # Initialisation can miss a rare point among many duplicates, so each retry uses a new seed and more init steps.
    settings = {"seed": SEED + attempt, "initSteps": 2 + attempt * clusters, **settings}
    kmeans_model = KMeans(
        featuresCol="vector",
        k=clusters,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        **settings,
    ).fit(vectors)
    centres = sorted(
        (tuple(centre.tolist()) for centre in kmeans_model.clusterCenters()),
        key=sum,
        reverse=True,
    )
    return TierModel(scaling, dict(enumerate(centres)))


def _with_feature_vector(scaled: DataFrame, scaling: Scaling) -> DataFrame:
    return scaled.withColumn("vector", array_to_vector(F.array(*scaling.coordinates)))


def _count_non_empty_clusters(
    model: TierModel, condition: Column | None = None
) -> Column:
    """Return an aggregate that counts the clusters assigned at least one scaled row, optionally filtered by `condition`."""
    nearest_cluster = value_at_argmin(model.distances(), model.cluster_ids)
    return F.size(
        F.collect_set(
            nearest_cluster if condition is None else F.when(condition, nearest_cluster)
        )
    )


def require_distinct_rows(scaled: DataFrame, scaling: Scaling, min_rows: int) -> None:
    """Raise if there are fewer than `min_rows` distinct points. Checking the first rows usually avoids a shuffle."""
    points = scaled.select(*scaling.coordinates)
    if (
        len(set(points.take(_DISTINCT_CHECK_ROWS))) < min_rows
        and (found := len(points.distinct().take(min_rows))) < min_rows
    ):
        raise TooFewDistrictsError(
            f"fitting {min_rows} clusters needs {min_rows} distinct feature rows, found {found}"
        )


def refit(
    scaled: DataFrame, model: TierModel, max_iterations: int = MAX_ITERATIONS
) -> TierModel:
    """Warm-start k-means from the model's centres, which MLlib's estimator does not support.

    Cluster ids, scaling and the centres of empty clusters are preserved. Each iteration is a single
    aggregation that returns one row per cluster.
    """
    means = F.array(*map(F.avg, model.scaling.coordinates))
    for _ in range(max_iterations):
        assignments = scaled.withColumn(
            "cluster_id", value_at_argmin(model.distances(), model.cluster_ids)
        )
        new_centres = {
            cluster_id: tuple(mean)
            for cluster_id, mean in assignments.groupBy("cluster_id")
            .agg(means)
            .collect()
        }
        converged = all(
            dist(centre, model.centres[cluster_id]) <= TOLERANCE
            for cluster_id, centre in new_centres.items()
        )
        model = TierModel(model.scaling, {**model.centres, **new_centres})
        if converged:
            break
    return model


def fit_bootstrap_models(
    scaled: DataFrame, scaling: Scaling, num_resamples: int = 10
) -> list[TierModel]:
    """Fit a tier model to each bootstrap resample, redrawing any resample that leaves a tier empty.

    Each resample is a column of Poisson weights, so all fits share one cached table and are validated in one pass.
    """
    require_distinct_rows(scaled, scaling, NUM_TIERS)
    models, draw_ids = [], count()
    for attempt in cycle(range(_MAX_FIT_ATTEMPTS)):
        # Spark adds the partition index to the seed, so the seeds of different resamples must be far apart.
        seeds = {
            f"weight_{draw_id}": SEED + (draw_id << 32)
            for draw_id in islice(draw_ids, num_resamples - len(models))
        }
        if not seeds:
            return models
        with cached_vectors(
            scaled,
            scaling,
            *[_poisson_weight(seed).alias(name) for name, seed in seeds.items()],
        ) as vectors:
            fit = partial(_fit_kmeans, vectors, scaling, NUM_TIERS, attempt)
            candidates = run_concurrently(
                scaled.sparkSession,
                [partial(fit, weightCol=name, seed=seeds[name]) for name in seeds],
            )
            cluster_counts = vectors.agg(
                *[
                    _count_non_empty_clusters(model, F.col(name) > 0)
                    for model, name in zip(candidates, seeds)
                ]
            )
            models += [
                model
                for model, clusters in zip(candidates, cluster_counts.first())
                if clusters == NUM_TIERS
            ]


def _poisson_weight(seed: int) -> Column:
    """Draw a Poisson(1) bootstrap weight for each row by inverse transform sampling."""
    cdf = F.lit(
        list(accumulate(exp(-1) / factorial(k) for k in range(_MAX_POISSON_WEIGHT)))
    )
    return F.transform(
        F.array(F.rand(seed)),
        lambda uniform: F.size(F.filter(cdf, lambda p: p < uniform)),
    )[0]


def fit_yearly_models(
    panel: DataFrame, features: Sequence[str] = FEATURES
) -> dict[int, TierModel]:
    """Scale and fit a separate model for each year of the panel, skipping years with too few distinct rows.

    Each fit caches only its own year. All models are validated in one pass, and years with an empty tier are refitted.
    """
    statistics = compute_feature_statistics(panel, features, by=["year"]).collect()
    scalings = {
        year: Scaling.of(rows)
        for year, rows in groupby(statistics, key=lambda row: row["year"])
    }

    def scale_year(year: int) -> DataFrame:
        return scalings[year].apply(panel.filter(F.col("year") == year))

    def fit_first_candidate(year: int) -> TierModel | None:
        try:
            return next(
                iter_candidate_models(
                    _with_feature_vector(scale_year(year), scalings[year]),
                    scalings[year],
                    NUM_TIERS,
                )
            )
        except TooFewDistrictsError:
            return None

    candidates = run_concurrently(
        panel.sparkSession, [partial(fit_first_candidate, year) for year in scalings]
    )
    models = {year: model for year, model in zip(scalings, candidates) if model}
    for year, levels in (
        score_with_yearly_models(panel, models)
        .groupBy("year")
        .agg(F.collect_set("risk_level"))
        .collect()
    ):
        if 0 < len(levels) < NUM_TIERS:
            models[year] = fit_clusters(scale_year(year), scalings[year])
    return models


def score_with_yearly_models(
    panel: DataFrame, models: dict[int, TierModel]
) -> DataFrame:
    """Add the `risk_level` predicted by the model for each row's year, or null if that year has no model."""
    year_col = F.col("year")
    unscored = panel.filter(~year_col.isin(list(models))).withColumn(
        "risk_level", F.lit(None).cast("string")
    )
    scored = [
        model.with_level(panel.filter(year_col == year))
        for year, model in models.items()
    ]
    return reduce(DataFrame.union, scored, unscored)
