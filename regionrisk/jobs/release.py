"""Service startup: one leader builds and publishes a release, and any number of followers read it.

Each build and each release is a single version directory, so a matrix is never paired with another run's model
and readers never see a partially written release.
"""

import logging
import time
import uuid
from dataclasses import dataclass
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.errors import InvalidInputError, MissingInputError
from regionrisk.functions.measures import feature_total, sum_or_zero
from regionrisk.functions.risk import level_counts
from regionrisk.jobs.prepare import require_delivery_id, apply_delivery
from regionrisk.jobs.reporting import ReportingStore, load_store
from regionrisk.jobs.train import (
    LABELS_FOLDER,
    label,
    read_labels,
    train_into,
    write_training_artifacts,
)
from regionrisk.operators.features import is_long_format, training_matrix
from regionrisk.operators.training import fit_tiers
from regionrisk.schema import KEYS
from regionrisk.session import run_concurrently
from regionrisk.sources import files
from regionrisk.sources.counts import QUARANTINE_FOLDER, read_counts
from regionrisk.sources.matrix_csv import (
    CHANGE_COLUMN,
    MATRIX_FOLDER,
    read_matrix,
    write_matrix,
)
from regionrisk.sources.models import MODEL_FILE, read_model, write_model
from regionrisk.sources.risk_file import RISK_FOLDER
from regionrisk.sources.scratch import checkpoint
from regionrisk.sources.tables import read_parquet, write_parquet
from regionrisk.sources.versions import Version, VersionStore

log = logging.getLogger(__name__)

LEAD, FOLLOWER = ROLES = ("lead", "follower")

RETURNS_FOLDER = "returns"

# A DataFrame of raw counts, or the path to read them from.
Source = DataFrame | str

_BUILD_ARTIFACTS = {MATRIX_FOLDER, MODEL_FILE}
_RELEASE_ARTIFACTS = {*_BUILD_ARTIFACTS, LABELS_FOLDER, RISK_FOLDER, RETURNS_FOLDER}

# Separates the build tag from the latest delivery ID in a release tag.
_DELIVERY_TAG_SEPARATOR = "+"


@dataclass(frozen=True)
class Release:
    """A published directory containing the matrix, model, labels, risk file and raw returns."""

    spark: SparkSession
    folder: str

    def summary(self) -> DataFrame:
        """Return each state's district count, feature total and number of districts per risk level."""
        features = read_model(self.spark, self.folder).scaling.features
        return (
            self.labels()
            .groupBy("state")
            .agg(
                F.count("*").alias("districts"),
                sum_or_zero(feature_total(features)).alias("feature_total"),
                *level_counts(F.col("risk_level")),
            )
        )

    def labels(self) -> DataFrame:
        """Return the matrix with each row's cluster ID and risk level."""
        return read_labels(self.spark, self.folder)

    def returns(self) -> DataFrame:
        """Read all raw returns that the matrix was built from."""
        return read_parquet(self.spark, files.join(self.folder, RETURNS_FOLDER))

    def load(self, output_path: str, source_headers: bool = False) -> ReportingStore:
        """Load the release into a reporting store and register its returns as the `crimes` view."""
        artifact_paths = dict.fromkeys(("matrix", "risk_file", "model"), self.folder)
        returns_path = files.join(self.folder, RETURNS_FOLDER)
        return load_store(
            self.spark,
            output_path,
            **artifact_paths,
            returns=returns_path,
            source_headers=source_headers,
        )


def start(
    spark: SparkSession,
    role: str,
    releases_path: str,
    source: Source | None = None,
    builds: str | None = None,
    wait_seconds: float = 600.0,
) -> Release:
    """Start in the given role and return the current release in the shared `releases_path` directory.

    The leader prepares and trains from `source` unless `builds` already contains a matrix and its model. It labels
    and publishes that build unless the current release is complete and derives from it, with or without later
    deliveries. A follower only waits for a release.
    """
    if role not in ROLES:
        raise InvalidInputError(
            f"the role must be one of {', '.join(ROLES)}, not {role}"
        )
    release_store = VersionStore(spark, releases_path)
    if role == LEAD:
        if source is None or not builds:
            raise InvalidInputError(
                "the lead needs a source and a folder for its builds"
            )
        build = _get_current_if_complete(
            VersionStore(spark, builds), _BUILD_ARTIFACTS
        ) or _ensure_build(VersionStore(spark, builds), source)
        log.info("serving the build at %s", build.path)
        current_release = _get_current_if_complete(release_store, _RELEASE_ARTIFACTS)
        if current_release is None or _get_build_tag(current_release) != build.tag:
            _publish(release_store, build, source)
    return Release(spark, _await_release(release_store, wait_seconds).path)


def republish(
    releases_path: str, delivery_df: DataFrame, delivery_id: str
) -> tuple[Release, Release]:
    """Apply a delivery to the current release's matrix, retrain, and publish the result as the next release.

    Returns the releases before and after the delivery. Followers see the previous release until the new one is
    complete, and keep seeing it if a step fails. Idempotent: a `delivery_id` already included in the current
    release is not applied again.
    """
    spark = delivery_df.sparkSession
    require_delivery_id(delivery_id)
    release_store = VersionStore(spark, releases_path)
    current = _await_release(release_store, wait_seconds=0)
    tag = f"{_get_build_tag(current)}{_DELIVERY_TAG_SEPARATOR}{delivery_id}"
    version_pairs = takewhile(
        lambda pair: _DELIVERY_TAG_SEPARATOR in pair[0].tag,
        pairwise(reversed(release_store.finished())),
    )
    for after, before in version_pairs:
        if after.tag == tag:
            log.info("delivery %s is already part of %s", delivery_id, current.path)
            return Release(spark, before.path), Release(spark, after.path)

    previous_release = Release(spark, current.path)
    if is_long_format(delivery_df) != is_long_format(previous_release.returns()):
        raise InvalidInputError(
            "a delivery must have the layout of the release's returns"
        )
    returns_df = previous_release.returns().unionByName(
        delivery_df, allowMissingColumns=True
    )
    matrix_df = apply_delivery(
        read_matrix(spark, previous_release.folder), delivery_df
    ).drop(CHANGE_COLUMN)
    with release_store.create(tag) as version_dir:

        def retrain() -> None:
            write_matrix(matrix_df, files.join(version_dir, MATRIX_FOLDER))
            train_into(spark, version_dir, version_dir)

        run_concurrently(
            spark,
            [
                retrain,
                lambda: write_parquet(
                    returns_df, files.join(version_dir, RETURNS_FOLDER)
                ),
            ],
        )
    log.info("published delivery %s as %s", delivery_id, version_dir)
    return previous_release, Release(spark, version_dir)


def level_changes(before: Release, after: Release) -> DataFrame:
    """Return the newer release's matrix with `risk_level` and `old_level`, which is null for new districts."""
    old_df = before.labels().select(*KEYS, F.col("risk_level").alias("old_level"))
    new_df = after.labels().drop("cluster_id")
    return new_df.join(old_df, list(KEYS), "left").select(
        *new_df.drop("risk_level").columns, "old_level", "risk_level"
    )


def _get_current_if_complete(
    store: VersionStore, required_artifacts: set[str]
) -> Version | None:
    """Return the current build or release, or None if there is none or a required artifact is missing."""
    current = store.current()
    return (
        current
        if current
        and required_artifacts <= set(files.list_names(store.spark, current.path))
        else None
    )


def _get_build_tag(release: Version) -> str:
    return release.tag.partition(_DELIVERY_TAG_SEPARATOR)[0]


def _load_counts(spark: SparkSession, source: Source, version_dir: str) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    return read_counts(spark, source, files.join(version_dir, QUARANTINE_FOLDER))


def _ensure_build(builds: VersionStore, source: Source) -> Version:
    spark = builds.spark
    with builds.create(tag=f"build-{uuid.uuid4().hex}") as version_dir:
        write_matrix(
            training_matrix(_load_counts(spark, source, version_dir)),
            files.join(version_dir, MATRIX_FOLDER),
        )
        write_model(
            spark, fit_tiers(checkpoint(read_matrix(spark, version_dir))), version_dir
        )
    return builds.current()


def _publish(release_store: VersionStore, build: Version, source: Source) -> None:
    spark = release_store.spark
    model = read_model(spark, build.path)
    matrix_df = checkpoint(read_matrix(spark, build.path))
    with release_store.create(tag=build.tag) as version_dir:
        run_concurrently(
            spark,
            [
                lambda: write_training_artifacts(
                    model, label(matrix_df, model), version_dir
                ),
                lambda: write_matrix(matrix_df, files.join(version_dir, MATRIX_FOLDER)),
                lambda: write_parquet(
                    _load_counts(spark, source, version_dir),
                    files.join(version_dir, RETURNS_FOLDER),
                ),
            ],
        )
    log.info("published %s as %s", build.tag, version_dir)


def _await_release(release_store: VersionStore, wait_seconds: float) -> Version:
    deadline = time.monotonic() + wait_seconds
    while (
        release := _get_current_if_complete(release_store, _RELEASE_ARTIFACTS)
    ) is None:
        remaining = deadline - time.monotonic()
        if remaining <= 0:
            raise MissingInputError(
                f"no release appeared at {release_store.location} within {wait_seconds:g} seconds"
            )
        time.sleep(min(remaining, 2.0))
    return release
