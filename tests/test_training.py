"""Training tests. Fitted models have no unique expected output, so these check invariants recomputed with NumPy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError, MissingInputError, TooFewDistrictsError
from regionrisk.jobs.train import (
    label,
    read_labels,
    refit_model,
    train,
    train_yearly_models,
)
from regionrisk.operators.scaling import Scaling
from regionrisk.operators.tier_analysis import (
    compare_cluster_counts,
    add_silhouette_scores,
    summarise_clusters,
    compute_tier_votes,
)
from regionrisk.operators.tiers import TierModel
from regionrisk.operators.training import fit_bootstrap_models, fit_tiers
from regionrisk.plans import modelling
from regionrisk.plans.common_sql import with_canonical_names
from regionrisk.plans.preparation_sql import PREPARE_FEATURES_WIDE
from regionrisk.plans.trends_sql import DISTRICT_YEAR_PANEL
from regionrisk.plans.uploads import csv_to_state_risk
from regionrisk.plans.uploads_sql import PREPARE_FEATURES_FROM_CSV
from regionrisk.rules import HIGH, LEVELS, LOW, MEDIUM
from regionrisk.schema import FEATURES, KEYS
from regionrisk.sources.models import read_model
from regionrisk.sources.risk_file import RISK_FOLDER
from regionrisk.sources.versions import resolve_path
from tests.helpers import (
    assert_tables_equal,
    connect_duckdb,
    read_json_documents,
    make_training_matrix,
    collect_sorted_rows,
)

THREE_POINTS = [
    (100, 50, 10, 5, 1),
    (1000, 500, 100, 50, 10),
    (5000, 2500, 1000, 250, 100),
]
IDENTITY_SCALING = Scaling(FEATURES, (0.0,) * 5, (1.0,) * 5)


@pytest.fixture(scope="module")
def matrix(tables) -> pd.DataFrame:
    return connect_duckdb(tables).sql(PREPARE_FEATURES_WIDE).df()


def z_scores(pdf: pd.DataFrame) -> np.ndarray:
    values = pdf[list(FEATURES)].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)


def squared_distances(points: np.ndarray, centres) -> np.ndarray:
    return ((points[:, None, :] - np.asarray(centres)) ** 2).sum(axis=2)


def within_cluster_sum_of_squares(clusters) -> float:
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def assert_valid_tiers(pdf: pd.DataFrame) -> None:
    points = z_scores(pdf)
    tiers = pdf["risk_level"].map(LEVELS.index).to_numpy()
    clusters = [points[tiers == tier] for tier in range(3)]
    means = np.array([cluster.mean(axis=0) for cluster in clusters])
    assert set(tiers) == {0, 1, 2}
    assert (np.diff(means.sum(axis=1)) < 0).all()
    assert (squared_distances(points, means).argmin(axis=1) == tiers).mean() >= 0.95
    assert within_cluster_sum_of_squares(clusters) <= within_cluster_sum_of_squares(
        np.array_split(points[points.sum(axis=1).argsort()], 3)
    )
    assert (pdf.groupby(list(FEATURES))["risk_level"].nunique() == 1).all()


def test_three_districts_get_distinct_tiers(spark):
    districts_df = make_training_matrix(spark, THREE_POINTS)
    labelled_df = label(districts_df, fit_tiers(districts_df))
    assert collect_sorted_rows(labelled_df, "theft", "risk_level") == [
        (100, LOW),
        (1000, MEDIUM),
        (5000, HIGH),
    ]


@pytest.mark.parametrize("points", [[], THREE_POINTS[:2] * 200])
def test_fit_raises_on_too_few_distinct_rows(spark, points):
    districts_df = make_training_matrix(spark, points)
    with pytest.raises(TooFewDistrictsError):
        fit_tiers(districts_df)
    with pytest.raises(TooFewDistrictsError):
        fit_bootstrap_models(IDENTITY_SCALING.apply(districts_df), IDENTITY_SCALING)


def test_rare_points_among_duplicates_form_singleton_clusters(spark):
    districts_df = make_training_matrix(
        spark, [(0,) * 5] * 3000 + [(10**power,) * 5 for power in (0, 3, 6, 9)]
    )
    fits = (
        compare_cluster_counts(IDENTITY_SCALING.apply(districts_df), IDENTITY_SCALING)
        .orderBy("k")
        .collect()
    )
    assert [fit.k for fit in fits] == [2, 3, 4, 5]
    assert fits[-1].sizes == [1, 1, 1, 1, 3000]


def test_training_persists_valid_tiers_reproduced_by_reloaded_model(
    spark, tables, tmp_path
):
    labelled_df = modelling.train_district_tiers(spark, tables, tmp_path)
    districts_df = labelled_df.select(*KEYS, *FEATURES)
    labelled_pdf = labelled_df.toPandas()
    assert_valid_tiers(labelled_pdf)
    assert_tables_equal(
        districts_df.toArrow(),
        connect_duckdb(tables).sql(PREPARE_FEATURES_WIDE).to_arrow_table(),
    )
    assert collect_sorted_rows(
        label(districts_df, read_model(spark, tmp_path / "tiers"))
    ) == collect_sorted_rows(labelled_df)
    documents = read_json_documents(spark, tmp_path / "tiers", RISK_FOLDER)
    assert {
        key: value for document in documents for key, value in document.items()
    } == {
        f"{row.state}|{row.district}": {
            "risk_level": row.risk_level,
            "cluster_id": row.cluster_id,
        }
        for row in labelled_pdf.itertuples()
    }


def test_training_uses_all_non_key_columns_and_overwrites_previous_run(spark, tmp_path):
    input_path = tmp_path / "matrix.csv"
    output_path = tmp_path / "tiers"
    with pytest.raises(MissingInputError, match="training matrix"):
        train(spark, input_path, output_path)
    for rates, high_risk_district in [((0.1, 0.5, 9.5), "C"), ((9.5, 0.5, 0.1), "A")]:
        lines = [f"Goa,{name},7,{rate}" for name, rate in zip("ABC", rates)]
        input_path.write_text("\n".join(["STATE/UT,DISTRICT,THEFT,Riot rate", *lines]))
        train(spark, input_path, output_path)
        assert read_model(spark, output_path).scaling.features == ("theft", "riot_rate")
        assert collect_sorted_rows(
            read_labels(spark, output_path).where(F.col("risk_level") == HIGH),
            "district",
        ) == [(high_risk_district,)]


def test_scoring_raises_on_missing_feature(spark, tables):
    with pytest.raises(InvalidInputError, match="burglary"):
        read_model(spark, tables).score(
            make_training_matrix(spark, THREE_POINTS).drop("burglary")
        )


def test_scoring_breaks_ties_by_lowest_cluster_id(spark):
    model = TierModel(IDENTITY_SCALING, {8: (0.0,) * 5, 4: (2.0,) * 5})
    assert collect_sorted_rows(
        model.score(make_training_matrix(spark, [(1,) * 5])), "cluster_id", "risk_level"
    ) == [(4, HIGH)]


@pytest.mark.parametrize(
    ("values", "expected"),
    [((0, 1), [(None, None)] * 2), ((0, 9), [(0, 0.0), (1, 0.0)])],
)
def test_silhouette_is_null_for_single_cluster_and_zero_for_singletons(
    spark, values, expected
):
    scored_df = TierModel(IDENTITY_SCALING, {0: (0.0,) * 5, 1: (9.0,) * 5}).score(
        make_training_matrix(spark, [(v,) * 5 for v in values])
    )
    silhouette_df = add_silhouette_scores(
        scored_df, IDENTITY_SCALING, summarise_clusters(scored_df, IDENTITY_SCALING)
    )
    assert (
        collect_sorted_rows(silhouette_df, "next_cluster_id", "silhouette") == expected
    )


def test_refit_matches_lloyds_algorithm(spark, tables, matrix, tmp_path):
    stored_model = read_model(spark, tables)
    points = (
        matrix[list(FEATURES)].to_numpy(float) - stored_model.scaling.means
    ) / stored_model.scaling.stds
    centres = np.array(
        [stored_model.centres[cluster] for cluster in stored_model.cluster_ids]
    )
    for _ in range(20):
        assignments = squared_distances(points, centres).argmin(axis=1)
        centres, previous_centres = (
            np.array(
                [points[assignments == cluster].mean(axis=0) for cluster in range(3)]
            ),
            centres,
        )
        if np.linalg.norm(centres - previous_centres, axis=1).max() <= 1e-4:
            break
    distances = squared_distances(points, centres)

    result_pdf = (
        modelling.refit_tiers_from_stored_model(spark, tables, tmp_path)
        .orderBy("cluster_id")
        .toPandas()
    )
    assert result_pdf[list(FEATURES)].to_numpy() == pytest.approx(centres, abs=1e-10)
    assert (
        result_pdf["districts"].tolist()
        == np.bincount(distances.argmin(axis=1)).tolist()
    )
    assert result_pdf["cost"].to_numpy() == pytest.approx(
        np.bincount(distances.argmin(axis=1), distances.min(axis=1))
    )
    assert read_model(spark, tmp_path).scaling == stored_model.scaling


def test_refit_preserves_centre_of_empty_cluster(spark, tmp_path):
    model = TierModel(IDENTITY_SCALING, {5: (0.0,) * 5, 7: (99.0,) * 5})
    result_df = refit_model(
        make_training_matrix(spark, [(1,) * 5, (3,) * 5]), model, tmp_path
    )
    assert collect_sorted_rows(
        result_df, "cluster_id", "theft", "districts", "cost"
    ) == [(5, 2.0, 2, 10.0), (7, 99.0, 0, 0.0)]


def test_cluster_count_metrics_match_values_recomputed_from_centres(
    spark, tables, matrix
):
    points = z_scores(matrix)
    fits = modelling.choose_cluster_count(spark, tables).orderBy("k").collect()
    pairwise_distances = squared_distances(points, points)
    row_indices = np.arange(len(points))
    assert [fit.k for fit in fits] == [2, 3, 4, 5, 6]
    assert [fit.best for fit in fits] == [
        fit is max(fits, key=lambda candidate: candidate.silhouette) for fit in fits
    ]
    for fit in fits:
        distances = squared_distances(points, fit.centres)
        assignments, sizes = distances.argmin(axis=1), np.array(fit.sizes)
        distance_sums = np.stack(
            [
                pairwise_distances[:, assignments == cluster].sum(axis=1)
                for cluster in range(fit.k)
            ],
            axis=1,
        )
        a = distance_sums[row_indices, assignments] / np.maximum(
            sizes[assignments] - 1, 1
        )
        b = np.where(
            np.arange(fit.k) == assignments[:, None], np.inf, distance_sums / sizes
        ).min(axis=1)
        means = [
            points[assignments == cluster].mean(axis=0) for cluster in range(fit.k)
        ]
        assert fit.sizes == np.bincount(assignments).tolist() and sizes.min() > 0
        assert fit.centres == sorted(fit.centres, key=sum, reverse=True)
        assert fit.cost == pytest.approx(distances.min(axis=1).sum())
        assert fit.silhouette == pytest.approx(
            np.where(sizes[assignments] > 1, (b - a) / np.maximum(a, b), 0).mean()
        )
        assert (
            squared_distances(points, means).argmin(axis=1) == assignments
        ).mean() >= 0.95


def test_bootstrap_votes_are_consistent(spark, tables, matrix):
    stability_pdf = matrix.merge(
        modelling.tier_stability(spark, tables).toPandas(),
        on=list(KEYS),
        validate="1:1",
    )
    votes = stability_pdf[["high_votes", "medium_votes", "low_votes"]].to_numpy()
    assert len(stability_pdf) == len(matrix)
    assert (votes.sum(axis=1) == 10).all() and (votes.sum(axis=0) >= 10).all()
    assert stability_pdf["risk_level"].tolist() == [
        LEVELS[tier] for tier in votes.argmax(axis=1)
    ]
    assert stability_pdf["stability"].tolist() == (votes.max(axis=1) / 10).tolist()
    assert (
        np.diff(z_scores(stability_pdf).sum(axis=1) @ votes / votes.sum(axis=0)) < 0
    ).all()
    assert (
        stability_pdf["stability"].min() < 1
    ), "the resamples should not all give the same model"


def test_bootstrap_redraws_samples_with_too_few_districts(spark):
    scaled_df = IDENTITY_SCALING.apply(make_training_matrix(spark, THREE_POINTS))
    votes_df = compute_tier_votes(
        scaled_df, fit_bootstrap_models(scaled_df, IDENTITY_SCALING)
    )
    assert collect_sorted_rows(votes_df, "district", "risk_level", "stability") == [
        ("D00000", LOW, 1.0),
        ("D00001", MEDIUM, 1.0),
        ("D00002", HIGH, 1.0),
    ]


def test_yearly_training_produces_valid_tiers_and_persists_models(
    spark, tables, tmp_path
):
    panel_pdf = connect_duckdb(tables).sql(DISTRICT_YEAR_PANEL).df()
    labelled_pdf = panel_pdf.merge(
        modelling.train_tiers_per_year(spark, tables, tmp_path).toPandas(),
        validate="1:1",
    )
    assert len(labelled_pdf) == len(panel_pdf)
    for year, year_pdf in labelled_pdf.groupby("year"):
        assert_valid_tiers(year_pdf)
        model = read_model(spark, f"{resolve_path(spark, tmp_path)}/{year}")
        assignments = squared_distances(
            z_scores(year_pdf),
            [model.centres[cluster_id] for cluster_id in model.cluster_ids],
        ).argmin(axis=1)
        assert [model.levels[cluster] for cluster in assignments] == year_pdf[
            "risk_level"
        ].tolist()


def test_year_with_too_few_distinct_rows_has_null_risk_levels(spark, tmp_path):
    sufficient_df = make_training_matrix(spark, THREE_POINTS).withColumn(
        "year", F.lit(2001)
    )
    insufficient_df = make_training_matrix(spark, THREE_POINTS[:2] * 2).withColumn(
        "year", F.lit(2002)
    )
    labelled_df = train_yearly_models(sufficient_df.union(insufficient_df), tmp_path)
    assert (
        collect_sorted_rows(labelled_df, "year", "risk_level")
        == [(2001, level) for level in sorted(LEVELS)] + [(2002, None)] * 4
    )


def test_csv_state_risk_report_matches_stored_labels(spark, tables, tmp_path):
    report_df = csv_to_state_risk(spark, tables, tmp_path)
    labelled_df = read_labels(spark, tmp_path / "tiers")
    connection = connect_duckdb(tables)
    assert_valid_tiers(labelled_df.toPandas())
    expected_features = connection.sql(PREPARE_FEATURES_FROM_CSV).to_arrow_table()
    assert_tables_equal(
        labelled_df.select(*KEYS, *FEATURES).toArrow(), expected_features
    )

    connection.register("labelled", labelled_df.toArrow())
    expected = connection.sql(
        f"""
        SELECT state, count(*) AS districts, count(*) FILTER (level = 'High Risk') AS high,
               count(*) FILTER (level = 'Medium Risk') AS medium, count(*) FILTER (level = 'Low Risk') AS low,
               sum(total)::BIGINT AS total_crimes, (3 * high + 2 * medium + low) / districts AS mean_score
        FROM (SELECT state, last(risk_level ORDER BY written) AS level, sum({" + ".join(FEATURES)}) AS total
              FROM ({with_canonical_names("SELECT *, [state, district] AS written FROM labelled")}) GROUP BY state, district)
        WHERE state IN (SELECT state FROM state_registry) GROUP BY state"""
    ).to_arrow_table()
    assert_tables_equal(
        report_df.where("inherited_from IS NULL")
        .select(*expected.column_names)
        .toArrow(),
        expected,
    )
    (document,) = read_json_documents(spark, tmp_path / "report")
    exported_levels = [(state, row["risk_level"]) for state, row in document.items()]
    assert sorted(exported_levels) == collect_sorted_rows(
        report_df, "state", "risk_level"
    )
