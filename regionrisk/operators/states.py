"""State-level rollups of district data: totals, risk levels and the risk map.

Every function aggregates by state before joining, so join inputs have one row per state.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.measures import (
    added,
    feature_total,
    null_to_zero,
    sum_or_zero,
    sum_columns,
)
from regionrisk.functions.risk import (
    LEVEL_COLUMNS,
    is_forced_high_risk,
    level_counts,
    level_score,
    state_level,
)
from regionrisk.operators.skew import top_n_per_key
from regionrisk.rules import (
    CURRENT_POLICY,
    LEVEL_SCORES,
    PARENT_STATES,
    POLICY_SCENARIOS,
    RiskPolicy,
)
from regionrisk.schema import FEATURES


def filter_registered_states(states: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep only the states in the registry, which must have one row per state."""
    # An inner join stays above the aggregation, whereas a semi join would be pushed down to the raw rows.
    return states.join(registry.select("state"), "state")


def compute_state_totals(
    matrix: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Aggregate the reporting matrix by state into a district count, per-feature sums and their total."""
    totals = matrix.groupBy("state").agg(
        F.count("*").alias("districts"), *sum_columns(features)
    )
    return totals.withColumn("total_crimes", feature_total(features))


def compute_mean_scores(labels: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the unweighted `mean_score` of each registered state's district labels."""
    mean_score = F.avg(level_score(F.col("risk_level"))).alias("mean_score")
    return filter_registered_states(labels.groupBy("state").agg(mean_score), registry)


def with_state_levels(
    scores: DataFrame, policy: RiskPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add `forced` and `risk_level` to the states' mean scores."""
    state = F.col("state")
    return scores.withColumns(
        {
            "forced": is_forced_high_risk(state, policy),
            "risk_level": state_level(state, F.col("mean_score"), policy),
        }
    )


def with_inherited_states(
    report: DataFrame, parent_states: Mapping[str, str] = PARENT_STATES
) -> DataFrame:
    """Fill in each missing child state with a copy of its parent's row; `inherited_from` marks the copies."""
    state = F.col("state")
    target_states = F.array_compact(
        F.array(
            state,
            *[
                F.when(state == parent, child)
                for child, parent in parent_states.items()
            ],
        )
    )
    candidates = report.withColumn("heir", F.explode(target_states)).withColumns(
        {
            "state": F.col("heir"),
            "inherited_from": F.when(F.col("heir") != state, state),
        }
    )
    return top_n_per_key(
        candidates, ["state"], [F.asc_nulls_first("inherited_from")], 1
    ).drop("heir", "position")


def state_risk(
    labels: DataFrame,
    case_counts: DataFrame,
    registry: DataFrame,
    features: Sequence[str] = FEATURES,
    policy: RiskPolicy = CURRENT_POLICY,
    parent_states: Mapping[str, str] = PARENT_STATES,
) -> DataFrame:
    """Return the risk level and case counts of each registered state that has labels.

    `case_counts` is the reporting matrix, or any DataFrame with the same per-state sums; a state missing from it
    gets a total of 0. `risk_score` is the score of the final level, not the mean score.
    """
    levels = with_state_levels(compute_mean_scores(labels, registry), policy)
    report = levels.join(
        compute_state_totals(case_counts, features), "state", "left"
    ).select(
        *levels.columns,
        level_score(F.col("risk_level")).alias("risk_score"),
        *features,
        null_to_zero("total_crimes").alias("total_crimes"),
    )
    return with_inherited_states(report, parent_states)


def aggregate_districts_by_state(districts: DataFrame) -> DataFrame:
    """Count each state's districts, overall and by `risk_level`, and sum their `total` cases."""
    return districts.groupBy("state").agg(
        F.count("*").alias("districts"),
        *level_counts(F.col("risk_level")),
        sum_or_zero("total").alias("total_crimes"),
    )


def rate_state_aggregates(
    aggregates: DataFrame,
    registry: DataFrame,
    policy: RiskPolicy = CURRENT_POLICY,
    parent_states: Mapping[str, str] = PARENT_STATES,
) -> DataFrame:
    """Derive each registered state's risk level from its aggregates, keeping the aggregate columns."""
    total_score = added(
        F.col(column) * LEVEL_SCORES[level] for column, level in LEVEL_COLUMNS.items()
    )
    scores = filter_registered_states(aggregates, registry).withColumn(
        "mean_score", total_score / F.col("districts")
    )
    return with_inherited_states(with_state_levels(scores, policy), parent_states)


def build_risk_map(regions: DataFrame, report: DataFrame) -> DataFrame:
    """Join state risk to map regions by exact name match. Unmatched regions get a `risk_score` of 0."""
    risks = report.select(
        F.col("state").alias("region_name"), "risk_score", "risk_level", "total_crimes"
    )
    return regions.join(risks, "region_name", "left").select(
        *regions.columns,
        null_to_zero("risk_score").alias("risk_score"),
        "risk_level",
        "total_crimes",
    )


def compute_policy_sensitivity(
    labels: DataFrame,
    registry: DataFrame,
    scenarios: Mapping[str, RiskPolicy] = POLICY_SCENARIOS,
    baseline: RiskPolicy = CURRENT_POLICY,
) -> DataFrame:
    """Compute each state's risk level under every scenario, flagging those that differ from `baseline`."""
    state = F.col("state")
    mean_score = F.col("mean_score")
    outcomes = [
        F.struct(
            F.lit(name).alias("scenario"),
            mean_score,
            state_level(state, mean_score, policy).alias("risk_level"),
        )
        for name, policy in scenarios.items()
    ]
    levels = compute_mean_scores(labels, registry).select(
        "state", F.inline(F.array(*outcomes))
    )
    return levels.withColumn(
        "changed", F.col("risk_level") != state_level(state, mean_score, baseline)
    )
