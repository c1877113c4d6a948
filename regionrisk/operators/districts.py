"""District rankings, profiles and listings derived from the reporting matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.functions.measures import percent, sum_columns
from regionrisk.functions.risk import intensity_band
from regionrisk.operators.features import with_canonical_names
from regionrisk.operators.running import build_descending_histogram, add_running_totals
from regionrisk.operators.skew import lookup, top_n_per_key, top_n_rows
from regionrisk.schema import FEATURES, KEYS, SOURCE_HEADERS
from regionrisk.sources.scratch import checkpoint


def top_districts_by_total(totals: DataFrame, limit: int = 20) -> DataFrame:
    """Return the districts with the highest `total`, breaking ties by name in ascending order."""
    return top_n_rows(totals.select(*KEYS, "total"), [F.desc("total"), *KEYS], limit)


def hotspots(totals: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top districts by total, with their percentage of the maximum and their intensity band."""
    total = F.col("total")
    max_total = F.max(total).over(Window.partitionBy())
    return top_districts_by_total(totals, limit).withColumns(
        {"pct_of_max": percent(total, max_total), "band": intensity_band(total)}
    )


def worst_per_state(totals: DataFrame, labels: DataFrame, limit: int = 3) -> DataFrame:
    """Return each state's top districts by total, with their share of the state's cases and their label, if any."""
    top_districts = top_n_per_key(
        totals, ["state"], [F.desc("total"), "district"], limit
    )
    state_totals = totals.groupBy("state").agg(F.sum("total").alias("state_total"))
    return (
        top_districts.join(state_totals, "state")
        .join(labels.select(*KEYS, "risk_level"), list(KEYS), "left")
        .select(
            *KEYS,
            "position",
            "total",
            percent("total", "state_total").alias("share_pct"),
            "risk_level",
        )
    )


def national_ranks(totals: DataFrame) -> DataFrame:
    """Rank all districts nationally and within their state. Ties share a rank and leave a gap, as in SQL `RANK`.

    `cumulative_pct` is the share of all cases in districts with an equal or higher total. Ranks are
    computed per distinct total and joined back, which avoids sorting the district rows.
    """
    totals = checkpoint(totals)
    rank = F.col("at_least") - F.col("tied") + 1
    grand_total = totals.select(F.sum("total")).scalar()
    national_ranks_df = build_descending_histogram(totals, [], "total").select(
        "total",
        rank.alias("national_rank"),
        percent("sum_at_least", grand_total).alias("cumulative_pct"),
    )
    state_ranks_df = build_descending_histogram(totals, ["state"], "total").select(
        "state", "total", rank.alias("state_rank")
    )
    ranked_df = lookup(
        totals, state_ranks_df.join(national_ranks_df, "total"), ["state", "total"]
    )
    band = intensity_band(F.col("total")).alias("band")
    return ranked_df.select(
        *KEYS, "total", "national_rank", "state_rank", "cumulative_pct", band
    )


def hierarchy(matrix: DataFrame) -> DataFrame:
    """Return one row per state with a sorted array of its districts.

    Each array must fit in a single row. Use `paginate_districts` for the same listing with bounded row sizes.
    """
    districts_by_state = matrix.groupBy("state").agg(
        F.sort_array(F.collect_list("district")).alias("districts")
    )
    return districts_by_state.withColumn(
        "district_count", F.size("districts").cast("bigint")
    )


def paginate_districts(matrix: DataFrame, page_size: int = 100) -> DataFrame:
    """Split each state's sorted districts into pages numbered from 1."""
    numbered_df = add_running_totals(
        matrix.select(*KEYS), ["state"], ["district"], {"number": F.lit(1)}
    )
    pages = numbered_df.groupBy(
        "state", F.ceil(F.col("number") / page_size).alias("page")
    )
    return pages.agg(F.sort_array(F.collect_list("district")).alias("districts"))


def profiles(
    matrix: DataFrame, labels: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the districts that have both features and a label."""
    return matrix.join(labels, list(KEYS)).select(*KEYS, "risk_level", *features)


def lookup_profiles(requests: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Left-join requests to `profiles_df` on canonicalized state and district names.

    Unmatched requests have `found` set to false and nulls for the risk level and features.
    """
    features = [
        column for column in profiles_df.columns if column not in (*KEYS, "risk_level")
    ]
    joined_df = lookup(
        with_canonical_names(requests),
        profiles_df.withColumn("found", F.lit(True)),
        KEYS,
        "left",
    )
    return joined_df.select(
        *requests.columns,
        F.isnotnull("found").alias("found"),
        "risk_level",
        *[F.col(feature).cast("double") for feature in features],
    )


def unpivot_profiles(
    profiles_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot each profile into one row per feature, identified by its source CSV header."""
    headers = F.lit([SOURCE_HEADERS.get(feature, feature) for feature in features])
    exploded_df = profiles_df.select(
        *KEYS, "risk_level", F.posexplode(F.array(*features)).alias("index", "cases")
    )
    position = (F.col("index") + 1).alias("position")
    return exploded_df.select(
        *KEYS,
        F.get(headers, "index").alias("crime_type"),
        position,
        "cases",
        "risk_level",
    )


def store_coverage(
    matrix: DataFrame, labels: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return every district that has features or a label, with `has_features` and `has_label` flags."""
    present = F.lit(True)
    joined_df = matrix.withColumn("has_features", present).join(
        labels.withColumn("has_label", present), list(KEYS), "full"
    )
    flags = [F.isnotnull(flag).alias(flag) for flag in ("has_features", "has_label")]
    return joined_df.select(*KEYS, *features, "risk_level", "cluster_id", *flags)


def find_unmatched_requests(requests: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the requested districts that have no profile, with their request count and a `reason`.

    The reason is `wrong_state` if the district is unknown in the requested state but has a profile in another.
    If exactly one other state matches, it is returned as `suggested_state`.
    """
    raw_counts = (
        requests.select("request_id", *KEYS)
        .distinct()
        .groupBy(*KEYS)
        .agg(F.count("*").alias("requests"))
    )
    request_counts = (
        with_canonical_names(raw_counts).groupBy(*KEYS).agg(*sum_columns(["requests"]))
    )
    has_profile = F.col("has_features") & F.col("has_label")
    by_district = coverage.filter(has_profile).groupBy("district")
    candidate_states = by_district.agg(
        F.min("state").alias("home"), F.count("*").alias("homes")
    )
    unmatched_df = request_counts.join(coverage, list(KEYS), "left").filter(
        ~has_profile.eqNullSafe(True)
    )
    reason = (
        F.when(F.col("has_features"), "no_label")
        .when(F.col("has_label"), "no_features")
        .when(F.isnotnull("home"), "wrong_state")
        .otherwise("unknown_district")
    )
    suggestion = F.when(
        (reason == "wrong_state") & (F.col("homes") == 1), F.col("home")
    ).alias("suggested_state")
    return lookup(unmatched_df, candidate_states, ["district"], "left").select(
        *KEYS, "requests", reason.alias("reason"), suggestion
    )
