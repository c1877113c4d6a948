"""Infer the predecessor of each new district and the history that it inherits.

The returns do not record lineage. Equi-joins generate a few candidate predecessors per new district:

- `respelled`: a district whose name is one edit away stopped filing shortly before.
- `renamed`: a district stopped filing shortly before, and the new one took its position on the yearly sheet.
- `split`: the district directly above it on the sheet continues to file, but with significantly fewer cases.

A candidate is accepted only if the case counts are consistent: for each crime type, the predecessor's count
before the change must match the combined count of the predecessor and the new district afterwards.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.errors import TooFewDistrictsError
from regionrisk.functions.measures import (
    added,
    feature_total,
    null_to_zero,
    sum_columns,
)
from regionrisk.functions.names import canonical_district
from regionrisk.operators.features import filter_detail_rows, with_reporting_keys
from regionrisk.operators.returns import is_covered_year
from regionrisk.operators.running import add_row_numbers
from regionrisk.operators.skew import lookup, top_n_per_key
from regionrisk.operators.spelling import generate_deletion_variants, with_stable_ids
from regionrisk.operators.tiers import TierModel
from regionrisk.operators.training import fit_tiers
from regionrisk.rules import FIRST_YEAR, LAST_YEAR
from regionrisk.schema import FEATURES, KEYS
from regionrisk.session import run_concurrently
from regionrisk.sources.scratch import checkpoint

# Maximum years between a predecessor's last return and its successor's first, since either may skip a year.
MAX_HANDOVER_YEARS = 2
# Baselines cover this many years on each side of the change, so that a single outlier does not dominate.
LEVEL_YEARS = 3
# Maximum dissimilarity per relation. Respellings get more tolerance because a near-identical name is strong evidence.
MAX_MISMATCH = {"respelled": 0.5, "renamed": 0.2, "split": 0.15}
# Minimum fraction of its cases that a district must lose in a split.
MIN_SPLIT_LOSS = 0.15
# Among closed districts whose names differ from a new district's at the same position, this many of the next
# larger and the next smaller are scored first.
RIVALS = 3
# The remaining candidates are scored in blocks of this size. Neither setting affects the result.
BLOCK_RIVALS = 128

_COMPARED = (*FEATURES, "total_ipc")
_FORM = ("form_hash", "form", "first_year")
_RIVALRY = (*_FORM, "gap")


def build_district_lineage(returns: DataFrame, panel: DataFrame) -> DataFrame:
    """Return every district with a predecessor, classified by a tier model fitted on all districts' own returns."""
    panel = checkpoint(panel)
    own_sums = checkpoint(panel.groupBy(*KEYS).agg(*sum_columns(FEATURES)))
    links, model = run_concurrently(
        panel.sparkSession,
        [
            lambda: checkpoint(find_predecessors(returns, panel)),
            lambda: _try_fit_tiers(own_sums),
        ],
    )
    return compute_inherited_risk_levels(links, panel, own_sums, model)


def _try_fit_tiers(matrix: DataFrame) -> TierModel | None:
    try:
        return fit_tiers(matrix)
    except TooFewDistrictsError:
        return None


def find_predecessors(returns: DataFrame, panel: DataFrame) -> DataFrame:
    """Return one row per successor district, with its `predecessor` and the `relation` between them.

    `share` is the fraction of the predecessor's cases that the district took over, and `mismatch` is the
    dissimilarity of their counts, from 0 to 1. The panel is read several times and should be checkpointed.
    """
    respelled, neighbours = run_concurrently(
        panel.sparkSession,
        [
            lambda: checkpoint(find_respelling_candidates(panel)),
            lambda: checkpoint(_find_sheet_neighbours(returns)),
        ],
    )
    candidates = (
        respelled.union(_find_rename_candidates(neighbours))
        .union(_find_split_candidates(neighbours))
        .distinct()
    )
    scored = _score_candidates(candidates, panel)
    order_by = [
        F.col("relation") != "respelled",
        "mismatch",
        "predecessor",
        "district",
        "relation",
    ]
    best_matches = top_n_per_key(scored, KEYS, order_by, 1)
    # A district can be split many times, but can have only one renamed or respelled successor.
    links = best_matches.withColumn(
        "part", F.when(F.col("relation") == "split", F.col("district"))
    )
    return top_n_per_key(links, ["state", "predecessor", "part"], order_by, 1).drop(
        "part", "position"
    )


def _candidate_columns(relation: str, predecessor_col: str) -> list[Column | str]:
    return [
        *KEYS,
        "first_year",
        F.col(predecessor_col).alias("predecessor"),
        F.lit(relation).alias("relation"),
    ]


def _is_within_handover_window(last_year_col: str) -> Column:
    return (F.col("first_year") - F.col(last_year_col)).between(1, MAX_HANDOVER_YEARS)


def find_respelling_candidates(panel: DataFrame) -> DataFrame:
    """Pair each new district with its best match among recently closed districts whose names are one edit away.

    Names that all differ at the same position, such as numbered zones, cannot identify the predecessor.
    Among such candidates, the closest in size are scored first, then all others whose size allows an equal or
    better score. Ties are broken by name.
    """
    endpoints = with_stable_ids(_handover_levels(panel))
    is_opening = F.col("opens")
    variant_window = Window.partitionBy(*_RIVALRY)
    variants = generate_deletion_variants(
        endpoints, keep=["first_year", "size", "opens"]
    ).withColumns(
        {
            "rank": F.count_if(~is_opening).over(
                variant_window.orderBy("size", "letter", "opens")
            ),
            "closed": F.count_if(~is_opening).over(variant_window),
        }
    )
    variants = checkpoint(variants)
    initial_matches = checkpoint(
        _select_best_matches(_score_nearest_candidates(variants, endpoints))
    )
    best_matches = _select_best_matches(
        initial_matches.union(
            _score_remaining_candidates(variants, endpoints, initial_matches)
        )
    )
    return best_matches.join(endpoints, "id").select(
        *_candidate_columns("respelled", "fit.old_name")
    )


def _handover_levels(panel: DataFrame) -> DataFrame:
    """Return a district's baseline `levels` and their sum for each `first_year` in which it `opens` or a successor could."""
    year_ranges = panel.groupBy(*KEYS).agg(
        F.min("year").alias("first"), F.max("year").alias("last")
    )

    def build_endpoint(year_col: str, offset: int) -> Column:
        return F.struct(
            (F.col(year_col) + offset).alias("first_year"),
            F.lit(offset == 0).alias("opens"),
        )

    handovers = F.array(
        build_endpoint("first", 0),
        *[build_endpoint("last", offset + 1) for offset in range(MAX_HANDOVER_YEARS)],
    )
    endpoints = year_ranges.select(*KEYS, F.inline(handovers)).filter(
        F.col("first_year").between(FIRST_YEAR + 1, LAST_YEAR)
    )
    baselines = [_trimmed_mean(F.col(measure)) for measure in _COMPARED]
    yearly_counts = endpoints.join(panel, list(KEYS)).filter(_is_in_baseline_window())
    return yearly_counts.groupBy(*endpoints.columns).agg(
        F.array(*baselines).alias("levels"), added(baselines).alias("size")
    )


def _score_nearest_candidates(variants: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Score each new district against its closest candidates, as `fit`.

    These are all candidates with a longer or shorter name, and the `RIVALS` next larger and next smaller
    districts whose names differ at the same position.
    """
    is_opening, gap = F.col("opens"), F.col("gap")

    def build_join_key(position: Column, rank: Column) -> Column:
        return F.struct(position.alias("place"), rank.cast("bigint").alias("rank"))

    # At position 0, a full name joins the longer names on the other side. Other positions join by size rank.
    length_key = build_join_key(F.lit(0), is_opening == (gap == 0))
    rank_keys = [
        build_join_key(gap, F.col("rank") + offset)
        for offset in range(1 - RIVALS, RIVALS + 1)
    ]
    join_keys = F.when(is_opening, F.array(length_key, *rank_keys)).otherwise(
        F.array(length_key, build_join_key(gap, F.col("rank")))
    )
    keyed = variants.withColumn(
        "meeting", F.explode(F.when(gap == 0, F.array(length_key)).otherwise(join_keys))
    )
    closed_districts = keyed.filter(~is_opening).select(
        *_FORM, "meeting", F.col("id").alias("old_id")
    )
    pairs = (
        keyed.filter(is_opening)
        .join(closed_districts, [*_FORM, "meeting"])
        .select("id", "old_id")
    )

    predecessors = endpoints.select("id", F.struct("district", "levels")).toDF(
        "old_id", "old"
    )
    return (
        pairs.join(endpoints, "id")
        .join(predecessors, "old_id")
        .select("id", _respelling_score(F.col("old")).alias("fit"))
    )


def _score_remaining_candidates(
    variants: DataFrame, endpoints: DataFrame, initial_matches: DataFrame
) -> DataFrame:
    """Return each new district's best `fit` in every candidate block that could equal or beat its initial match.

    Baselines that sum to A and B have a mismatch of at least |A - B| / (A + B). This lower bound prunes the other blocks.
    """
    large_groups = variants.filter((F.col("gap") > 0) & (F.col("closed") > RIVALS))
    large_groups = large_groups.join(endpoints.select("id", "district", "levels"), "id")
    blocks = (
        large_groups.filter(~F.col("opens"))
        .groupBy(*_RIVALRY, F.ceil(F.col("rank") / BLOCK_RIVALS).alias("block"))
        .agg(
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
            F.collect_list(F.struct("district", "levels")).alias("rivals"),
        )
    )
    size = F.col("size")
    closest_size = F.greatest("smallest", F.least("size", "largest"))
    lower_bound = _round_for_comparison(
        _safe_ratio(F.abs(size - closest_size), size + closest_size)
    )
    threshold = F.coalesce("fit.mismatch", F.lit(MAX_MISMATCH["respelled"]))
    new_districts = large_groups.filter("opens").join(initial_matches, "id", "left")
    candidate_blocks = lookup(new_districts, blocks.drop("rivals"), _RIVALRY).filter(
        lower_bound <= threshold
    )
    candidates = lookup(
        candidate_blocks, blocks.drop("smallest", "largest"), [*_RIVALRY, "block"]
    )
    return candidates.select(
        "id", F.array_min(F.transform("rivals", _respelling_score)).alias("fit")
    )


def _respelling_score(old: Column) -> Column:
    """Return the mismatch that `_score_candidates` gives a respelling of `old`, and the old name; null above the threshold."""
    pairs = [(old["levels"][i], F.col("levels")[i]) for i in range(len(_COMPARED))]
    mismatch = _safe_ratio(
        added(F.abs(a - b) for a, b in pairs), added(a + b for a, b in pairs)
    )
    score = F.struct(
        _round_for_comparison(mismatch).alias("mismatch"),
        old["district"].alias("old_name"),
    )
    return F.when(mismatch <= MAX_MISMATCH["respelled"], score)


def _select_best_matches(scores: DataFrame) -> DataFrame:
    return (
        scores.groupBy("id")
        .agg(F.min("fit").alias("fit"))
        .filter(F.col("fit").isNotNull())
    )


def _find_sheet_neighbours(returns: DataFrame) -> DataFrame:
    """Find the districts within two rows of each district on its sheet, in the `year` that it `opens` or closes."""
    sheet_rows = (
        filter_detail_rows(returns)
        .filter(is_covered_year())
        .select("sheet_id", "row_id", *KEYS, "year")
    )
    # If a year has several rows, use the first received, since an amendment arrives on a separate sheet.
    raw_endpoints = sheet_rows.groupBy("district", "state").agg(
        F.min(
            F.struct(F.col("year").alias("rank"), "row_id", "sheet_id", "year")
        ).alias("first"),
        F.min(
            F.struct(F.negative("year").alias("rank"), "row_id", "sheet_id", "year")
        ).alias("last"),
    )
    endpoints = (
        with_reporting_keys(raw_endpoints)
        .groupBy(*KEYS)
        .agg(F.min("first").alias("first"), F.min("last").alias("last"))
        .unpivot(list(KEYS), ["first", "last"], "end", "spot")
    )
    endpoints = endpoints.select(
        *KEYS,
        (F.col("end") == "first").alias("opens"),
        "spot.row_id",
        "spot.sheet_id",
        "spot.year",
    )
    endpoints = checkpoint(
        endpoints.filter(
            F.col("year") != F.when(F.col("opens"), FIRST_YEAR).otherwise(LAST_YEAR)
        )
    )

    endpoint_sheet_rows = (
        sheet_rows.drop("state")
        .join(endpoints.select("sheet_id"), "sheet_id", "semi")
        .distinct()
    )
    sheet_rows = add_row_numbers(endpoint_sheet_rows, ["sheet_id", "row_id"], "line")
    neighbour_positions = (
        endpoints.join(sheet_rows.select("row_id", "line"), "row_id")
        .withColumn("offset", F.explode(F.lit([-2, -1, 1, 2])))
        .withColumn("line", F.col("line") + F.col("offset"))
    )
    join_keys = ["line", "sheet_id", "year"]
    pairs = neighbour_positions.join(
        sheet_rows.select(*join_keys, F.col("district").alias("neighbour")), join_keys
    )
    return pairs.select(
        *KEYS,
        "year",
        "opens",
        "offset",
        canonical_district("neighbour").alias("neighbour"),
    )


def _find_rename_candidates(neighbours: DataFrame) -> DataFrame:
    join_keys = ["state", "neighbour", "side"]
    with_side = neighbours.withColumn("side", F.col("offset") > 0)
    # A neighbour that appears on many sheets, such as the merged railway units, does not identify a unique position.
    vacated_positions = (
        with_side.filter(~F.col("opens"))
        .groupBy(*join_keys, "offset", F.col("year").alias("vacated_in"))
        .agg(F.min("district").alias("old_name"), F.count("*").alias("claimants"))
        .filter(F.col("claimants") == 1)
        .drop("offset")
    )
    pairs = lookup(_filter_new_districts(with_side), vacated_positions, join_keys)
    return pairs.filter(_is_within_handover_window("vacated_in")).select(
        *_candidate_columns("renamed", "old_name")
    )


def _filter_new_districts(neighbours: DataFrame) -> DataFrame:
    return neighbours.filter("opens").withColumnRenamed("year", "first_year")


def _find_split_candidates(neighbours: DataFrame) -> DataFrame:
    return (
        _filter_new_districts(neighbours)
        .filter(F.col("offset") == -1)
        .select(*_candidate_columns("split", "neighbour"))
    )


def _score_candidates(candidates: DataFrame, panel: DataFrame) -> DataFrame:
    """Keep the candidates whose case counts are consistent across the change, and add `share` and `mismatch`.

    The mismatch is the Bray-Curtis dissimilarity between the predecessor's baselines `before` the change and
    the sum of its baselines afterwards (`kept`) and those of the new district (`taken`).
    """
    members = candidates.withColumn(
        "member", F.explode(F.array("district", "predecessor"))
    )
    yearly_counts = lookup(
        members, panel.withColumnRenamed("district", "member"), ["state", "member"]
    )
    year_offset = F.col("year") - F.col("first_year")
    is_successor = F.col("member") == F.col("district")
    counts = yearly_counts.filter(_is_in_baseline_window()).select(
        *candidates.columns,
        F.when(is_successor, "taken")
        .when(year_offset < 0, "before")
        .otherwise("kept")
        .alias("period"),
        F.posexplode(F.array(*_COMPARED)).alias("measure", "cases"),
    )
    periods = ("before", "kept", "taken")
    before, kept, taken = map(F.col, periods)
    scores = (
        counts.groupBy(*candidates.columns, "measure")
        .agg(*map(_period_baseline, periods))
        .groupBy(*candidates.columns)
        .agg(
            *sum_columns(periods),
            _bray_curtis_dissimilarity(before, kept + taken).alias("mismatch"),
            _bray_curtis_dissimilarity(before, kept).alias("mismatch_alone"),
        )
    )

    is_split = F.col("relation") == "split"
    mismatch = F.col("mismatch")
    threshold = F.coalesce(
        *[
            F.when(F.col("relation") == relation, value)
            for relation, value in MAX_MISMATCH.items()
        ]
    )
    is_valid_split = (
        (kept > 0)
        & (kept <= (1 - MIN_SPLIT_LOSS) * before)
        & (mismatch < F.col("mismatch_alone"))
    )
    share = F.when(is_split, F.try_divide(taken, kept + taken)).otherwise(1.0)
    accepted = scores.filter((mismatch <= threshold) & (~is_split | is_valid_split))
    return accepted.select(
        *candidates.columns,
        _round_for_comparison(share).alias("share"),
        _round_for_comparison(mismatch).alias("mismatch"),
    )


def _round_for_comparison(value: Column) -> Column:
    """Round so that floating-point summation order across tasks cannot affect tie-breaking."""
    return F.round(value, 9)


def _is_in_baseline_window() -> Column:
    return (F.col("year") - F.col("first_year")).between(-LEVEL_YEARS, LEVEL_YEARS - 1)


def _period_baseline(period: str) -> Column:
    return _trimmed_mean(F.when(F.col("period") == period, F.col("cases"))).alias(
        period
    )


def _trimmed_mean(yearly_count: Column) -> Column:
    """Average the yearly counts excluding the highest and lowest, or take the minimum if there are fewer than three.

    Zeros are ignored because they may represent missing values.
    """
    cases = F.when(yearly_count > 0, yearly_count)
    trimmed = F.try_divide(
        F.sum(cases) - F.min(cases) - F.max(cases), F.count(cases) - 2
    )
    return null_to_zero(F.when(F.count(cases) > 2, trimmed).otherwise(F.min(cases)))


def _bray_curtis_dissimilarity(a: Column, b: Column) -> Column:
    return _safe_ratio(F.sum(F.abs(a - b)), F.sum(a + b))


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / F.greatest(denominator, F.lit(1.0))


def build_inherited_history(links: DataFrame, panel: DataFrame) -> DataFrame:
    """Return each linked district's share of its ancestors' earlier yearly counts; `source` names the ancestor.

    Every link points to an earlier first year, so the traversal depth is bounded by the number of covered years.
    """
    parents = links.select(*KEYS, "predecessor", "first_year", "share").toDF(
        *KEYS, "source", "until", "share"
    )
    edges = parents.toDF("state", "source", "next_source", "next_until", "next_share")
    generations = [parents]
    while not generations[-1].isEmpty():
        next_ancestors = generations[-1].join(edges, ["state", "source"])
        next_ancestors = next_ancestors.select(
            *KEYS, "next_source", "next_until", F.col("share") * F.col("next_share")
        )
        generations.append(checkpoint(next_ancestors.toDF(*parents.columns)))
    ancestors = reduce(DataFrame.union, generations)
    yearly_counts = lookup(
        ancestors, panel.withColumnRenamed("district", "source"), ["state", "source"]
    )
    weighted_features = [
        (F.col(feature) * F.col("share")).alias(feature) for feature in FEATURES
    ]
    return yearly_counts.filter(F.col("year") < F.col("until")).select(
        *KEYS, "year", "source", *weighted_features
    )


def compute_inherited_risk_levels(
    links: DataFrame, panel: DataFrame, own_sums: DataFrame, model: TierModel | None
) -> DataFrame:
    """Add the earliest ancestor (`origin`), the inherited totals and the risk levels to each link.

    `own_level` is based on the district's own returns, and `risk_level` also includes its inherited counts. Both
    are null without a model.
    """

    def with_risk_level(df: DataFrame, column: str) -> DataFrame:
        return (
            model.with_level(df, column)
            if model
            else df.withColumn(column, F.lit(None).cast("string"))
        )

    inherited = (
        build_inherited_history(links, panel)
        .groupBy(*KEYS)
        .agg(
            F.min_by("source", "year").alias("origin"),
            F.count("*").cast("int").alias("inherited_years"),
            F.round(F.round(F.sum(feature_total()), 4))
            .cast("bigint")
            .alias("inherited_total"),
            F.struct(*sum_columns(FEATURES)).alias("inherited"),
        )
    )
    successors = (
        links.join(inherited, list(KEYS))
        .join(own_sums, list(KEYS))
        .withColumn("own_total", feature_total())
    )
    combined_features = {
        feature: F.col(feature) + F.col(f"inherited.{feature}") for feature in FEATURES
    }
    return with_risk_level(
        with_risk_level(successors, "own_level").withColumns(combined_features),
        "risk_level",
    ).drop("inherited", *FEATURES)
