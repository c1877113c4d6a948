"""Data quality checks on the raw counts: dropped rows, reconciliation of totals and crime type frequencies."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.measures import (
    added,
    feature_total,
    percent,
    sum_or_zero,
    sum_columns,
)
from regionrisk.functions.names import (
    canonical_crime_type,
    clean_district_name,
    has_district_name,
    is_subtotal,
    resolve_district_alias,
)
from regionrisk.functions.text import null_to_empty, strip
from regionrisk.operators.features import (
    filter_detail_rows,
    filter_feature_entries,
    is_feature_entry,
    is_long_format,
    with_canonical_state,
    with_reporting_keys,
    with_reporting_state,
)
from regionrisk.operators.returns import is_covered_year
from regionrisk.operators.running import add_row_numbers
from regionrisk.rules import DISTRICT_ALIASES, SUBTOTAL_MARKER
from regionrisk.schema import FEATURES, KEYS, MEASURES

# These measures do not overlap, so total_ipc must be at least their sum.
_DISJOINT_MEASURES = ("murder", "rape", "dowry_deaths", "theft", "hurt", "burglary")


def audit_row_outcomes(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Count raw rows and cases by reporting state and outcome (`fate`): kept for the state report, or why dropped."""
    drop_reason = F.when(~has_district_name(), "no_district").when(
        is_subtotal(), "subtotal"
    )
    if is_long_format(counts):
        source = "long"
        cases = F.col("crime_count")
        drop_reason = drop_reason.when(
            _is_false_or_null(is_feature_entry()), "other_type"
        )
    else:
        source, cases = "wide", feature_total()
    by_raw_state = counts.groupBy("state", drop_reason.alias("fate")).agg(
        F.count("*").alias("row_count"), F.sum(cases).alias("cases")
    )
    canonicalized = with_reporting_state(by_raw_state)
    joined = canonicalized.join(
        registry.select("state", F.lit("kept").alias("kept")), "state", "left"
    )
    outcome = F.coalesce("fate", "kept", F.lit("unregistered")).alias("fate")
    outcome_counts = joined.groupBy("state", outcome).agg(
        *sum_columns(["row_count", "cases"])
    )
    return outcome_counts.select(F.lit(source).alias("source"), "*")


def find_name_rule_false_positives(counts: DataFrame) -> DataFrame:
    """Find raw district names that match a name rule only on a substring of a longer word, such as `CAWNPORE`.

    `folded_into` is the unit that their cases are merged into, or null if they are dropped as a subtotal.
    """

    def matches_substring_only(text: Column, markers: Iterable[str]) -> Column:
        pattern = "|".join(map(re.escape, markers))
        return text.rlike(pattern) & ~text.rlike(
            rf"(?<!\p{{L}})(?:{pattern})(?!\p{{L}})"
        )

    cleaned_name = clean_district_name()
    is_dropped = matches_substring_only(F.upper("district"), [SUBTOTAL_MARKER])
    is_merged = ~is_subtotal() & matches_substring_only(
        cleaned_name, [marker for marker, _ in DISTRICT_ALIASES]
    )
    raw_totals = counts.groupBy(*KEYS).agg(
        F.count("*").alias("row_count"), F.sum(feature_total()).alias("total")
    )
    false_positives = with_canonical_state(raw_totals.filter(is_dropped | is_merged))
    merge_target = F.when(~is_subtotal(), resolve_district_alias(cleaned_name)).alias(
        "folded_into"
    )
    return false_positives.groupBy(*KEYS, merge_target).agg(
        *sum_columns(["row_count", "total"])
    )


def find_subtotal_mismatches(returns: DataFrame) -> DataFrame:
    """Return each sheet and measure whose last subtotal row differs from the sum of the sheet's detail rows."""
    rows = (
        returns.filter(has_district_name())
        .select("row_id", "sheet_id", is_subtotal().alias("subtotal"), *MEASURES)
        .distinct()
    )
    subtotal_id = F.when(F.col("subtotal"), F.col("row_id"))
    is_detail_row = ~F.col("subtotal")
    checks = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.max_by(measure, subtotal_id).alias("stated"),
            sum_or_zero(F.when(is_detail_row, F.col(measure))).alias("summed"),
        )
        for measure in MEASURES
    ]
    sheet_totals = (
        rows.groupBy("sheet_id")
        .agg(F.array(*checks).alias("checks"))
        .select("sheet_id", F.inline("checks"))
    )
    return sheet_totals.withColumn(
        "difference", F.col("stated") - F.col("summed")
    ).filter(F.col("difference") != 0)


def checked_returns(returns: DataFrame) -> DataFrame:
    """Deduplicate the detail rows and list failed validations in `broken_rules`. A rule that evaluates to null passes."""
    rules = {
        "missing_state": strip(null_to_empty("state")) == "",
        "bad_year": _is_false_or_null(is_covered_year()),
        "missing_count": F.greatest(*map(F.isnull, MEASURES)),
        "negative_count": F.least(*MEASURES) < 0,
        "theft_mismatch": F.col("theft") != F.col("other_theft") + F.col("auto_theft"),
        "total_too_small": F.col("total_ipc") < added(map(F.col, _DISJOINT_MEASURES)),
    }
    violations = F.array_compact(
        F.array(*[F.when(is_violated, name) for name, is_violated in rules.items()])
    )
    return filter_detail_rows(returns).distinct().withColumn("broken_rules", violations)


def compare_layouts(panel: DataFrame, entries: DataFrame) -> DataFrame:
    """Reconcile each district's yearly feature total between the panel and the long-format feed."""
    keys = [*KEYS, "year"]
    deduped_entries = (
        filter_feature_entries(entries)
        .filter(is_covered_year())
        .select("entry_id", *keys, "crime_count")
        .distinct()
    )
    raw_totals = deduped_entries.groupBy(*keys).agg(
        F.sum("crime_count").alias("long_total")
    )
    long_totals = (
        with_reporting_keys(raw_totals).groupBy(*keys).agg(*sum_columns(["long_total"]))
    )
    joined = panel.select(*keys, F.col("total").alias("wide_total")).join(
        long_totals, keys, "full"
    )
    difference = F.col("wide_total") - F.col("long_total")
    status = (
        F.when(F.isnull("long_total"), "wide_only")
        .when(F.isnull("wide_total"), "long_only")
        .when(difference == 0, "equal")
        .otherwise("differs")
    )
    return joined.withColumns({"difference": difference, "status": status})


def rank_crime_types(entries: DataFrame, top_n: int = len(FEATURES)) -> DataFrame:
    """Rank all crime types by national count and flag the first `top_n` as feature candidates.

    Crime types are free text with unbounded cardinality, so row numbers are assigned in blocks.
    """
    raw_totals = (
        filter_detail_rows(entries)
        .groupBy("crime_type")
        .agg(F.sum("crime_count").alias("cases"))
    )
    type_totals = raw_totals.groupBy(canonical_crime_type().alias("crime_type")).agg(
        *sum_columns(["cases"])
    )
    ranked = add_row_numbers(
        type_totals.filter(F.col("crime_type") != ""),
        [F.desc("cases"), "crime_type"],
        "position",
    )
    share = percent("cases", ranked.select(F.sum("cases")).scalar())
    return ranked.select(
        "crime_type",
        "cases",
        share.alias("share_pct"),
        "position",
        (F.col("position") <= top_n).alias("selected"),
    )


def _is_false_or_null(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)
