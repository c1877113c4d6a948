"""Risk levels, their scores, and intensity bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionrisk.rules import (
    BAND_THRESHOLDS,
    HIGH,
    LEVEL_SCORES,
    LOW,
    MEDIUM,
    RiskPolicy,
)

LEVEL_COLUMNS = {"high": HIGH, "medium": MEDIUM, "low": LOW}


def level_score(level: Column) -> Column:
    """Map a risk level to its score. Return 0 for null or any value that does not exactly match a level."""
    return F.coalesce(
        *[F.when(level == name, score) for name, score in LEVEL_SCORES.items()],
        F.lit(0)
    )


def level_counts(level: Column) -> list[Column]:
    """Return the aggregates `high`, `medium` and `low`, which count a group's rows at each risk level."""
    return [
        F.count_if(level == name).alias(column)
        for column, name in LEVEL_COLUMNS.items()
    ]


def is_forced_high_risk(state: Column, policy: RiskPolicy) -> Column:
    """Check whether the policy overrides the state's level to High regardless of its district scores."""
    return state.isin(*policy.forced_high) if policy.forced_high else F.lit(False)


def state_level(state: Column, mean_score: Column, policy: RiskPolicy) -> Column:
    """Return a state's risk level from its mean score and any policy override. Thresholds are inclusive."""
    return (
        F.when(
            is_forced_high_risk(state, policy) | (mean_score >= policy.high_from), HIGH
        )
        .when(mean_score >= policy.medium_from, MEDIUM)
        .otherwise(LOW)
    )


def intensity_band(
    total: Column, thresholds: Mapping[int, int] = BAND_THRESHOLDS
) -> Column:
    """Return the highest band whose threshold the total strictly exceeds, defaulting to 1."""
    return F.greatest(
        F.lit(1),
        *[F.when(total > threshold, band) for band, threshold in thresholds.items()]
    )
