"""Convert district risk labels to keyed risk file entries, and resolve those entries to canonical names.

Models label districts by their raw names. When several spellings map to one district, their features are
summed. Labels cannot be summed, so the last one is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionrisk.functions.measures import sum_columns
from regionrisk.functions.names import is_risk_key, risk_key, split_risk_key
from regionrisk.functions.risk import level_score
from regionrisk.operators.features import with_canonical_names
from regionrisk.operators.skew import latest_per_key
from regionrisk.rules import LEVELS
from regionrisk.schema import KEYS

LABEL_COLUMNS = ("risk_level", "cluster_id")


def risk_entries(labelled: DataFrame) -> DataFrame:
    """Return one entry per `risk_key`. If separators in names make keys collide, keep the state that sorts last."""
    keyed = labelled.select(risk_key().alias("risk_key"), *KEYS, *LABEL_COLUMNS)
    return latest_per_key(keyed, ["risk_key"], ["state"])


def malformed_entries(entries: DataFrame) -> DataFrame:
    """Return the risk file entries whose key cannot be split into a state and a district."""
    return entries.filter(~is_risk_key())


def canonicalize_entries(entries: DataFrame) -> DataFrame:
    """Parse each well-formed key into a canonical state and district, dropping malformed entries."""
    state, district = split_risk_key()
    parsed = entries.filter(is_risk_key()).select(
        state.alias("state"), district.alias("district"), "entry_no", *LABEL_COLUMNS
    )
    return with_canonical_names(parsed)


def district_labels(entries: DataFrame) -> DataFrame:
    """Return the last risk file entry for each canonical district."""
    return latest_per_key(canonicalize_entries(entries), KEYS, ["entry_no"])


def merge_labelled(labelled: DataFrame, measures: tuple[str, ...] = ()) -> DataFrame:
    """Give labelled rows of a training matrix their reporting keys.

    The `amounts` of colliding rows add up. The level is that of the greatest state and district, the
    entry that would come last in the risk file.
    """
    canonicalized = with_canonical_names(
        labelled.withColumn("written", F.struct(*KEYS))
    )
    return canonicalized.groupBy(*KEYS).agg(
        F.max_by("risk_level", "written").alias("risk_level"), *sum_columns(measures)
    )


def label_collisions(entries: DataFrame) -> DataFrame:
    """Return the districts with multiple entries, flagging those whose kept label is not the highest risk level."""
    districts = (
        canonicalize_entries(entries)
        .groupBy(*KEYS)
        .agg(
            F.count("*").alias("entries"),
            F.sort_array(F.collect_set("risk_level")).alias("levels"),
            F.max_by("risk_level", "entry_no").alias("kept_level"),
            F.max(level_score(F.col("risk_level"))).alias("worst_score"),
        )
    )
    is_understated = F.col("worst_score") > level_score(F.col("kept_level"))
    return (
        districts.filter(F.col("entries") > 1)
        .withColumn("understated", is_understated)
        .drop("worst_score")
    )


def level_changes(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Count the districts in each state for every transition from an old risk level to a new one."""
    level = F.col("risk_level")
    normalized_level = F.when(level.isin(*LEVELS), level).otherwise("unknown")
    joined = old_labels.select(*KEYS, normalized_level.alias("old_level")).join(
        new_labels.select(*KEYS, normalized_level.alias("new_level")),
        list(KEYS),
        "full",
    )
    transitions = joined.fillna("absent", ["old_level", "new_level"])
    return transitions.groupBy("state", "old_level", "new_level").agg(
        F.count("*").alias("districts")
    )
