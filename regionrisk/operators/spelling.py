"""Fuzzy matching of district names at edit distance 1, without pairwise comparison.

Each name is expanded into itself and all its single-character deletion variants. Two names are one edit apart
if and only if one is a deletion variant of the other, or deleting the same position from both gives the same text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionrisk.operators.components import connected_components
from regionrisk.operators.skew import lookup
from regionrisk.schema import KEYS
from regionrisk.sources.scratch import checkpoint

MIN_NAME_LENGTH = 5

# Long names are processed in chunks, with the rest of the name hashed, so variants never exceed this length.
_CHUNK_LENGTH = 64


def with_stable_ids(districts: DataFrame) -> DataFrame:
    """Add a unique `id` to each row, checkpointed so that it is stable across task retries."""
    return checkpoint(districts.withColumn("id", F.monotonically_increasing_id()))


def find_spelling_edges(
    districts: DataFrame, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Return id pairs (`a`, `b`) of same-state districts whose names are one insertion, deletion or substitution apart.

    Names that differ at the same position are all linked to one hub rather than pairwise, which yields
    the same connected components with far fewer edges.
    """
    variant_window = Window.partitionBy("form_hash", "form")
    shared_variants = (
        generate_deletion_variants(districts, min_length)
        .withColumns(
            {
                "names": F.count("*").over(variant_window),
                "unshortened": F.max(F.when(F.col("gap") == 0, F.col("id"))).over(
                    variant_window
                ),
            }
        )
        .filter(F.col("names") > 1)
    )
    hub_id = F.coalesce(
        "unshortened", F.min("id").over(Window.partitionBy("form_hash", "form", "gap"))
    )
    return shared_variants.select(F.col("id").alias("a"), hub_id.alias("b")).filter(
        F.col("a") != F.col("b")
    )


def generate_deletion_variants(
    districts: DataFrame, min_length: int = MIN_NAME_LENGTH, keep: Sequence[str] = ()
) -> DataFrame:
    """Generate the single-character deletion variants of each chunk of every name of at least `min_length`.

    `gap` is the 1-based position of the deleted `letter` within the chunk; gap 0 is the unmodified chunk.
    """
    districts = districts.filter(F.length("district") >= min_length)
    start, deletion_pos = F.col("start"), F.col("gap")

    def hash_context(chunk_length: int):
        return F.xxhash64(
            "state",
            F.left("district", start),
            F.substr("district", start + chunk_length + 1),
        )

    chunk_starts = districts.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.length("district"), F.lit(_CHUNK_LENGTH))),
    )
    chunks = chunk_starts.select(
        "id",
        *keep,
        F.substr("district", start + 1, F.lit(_CHUNK_LENGTH + 1)).alias("piece"),
        hash_context(_CHUNK_LENGTH).alias("around_whole"),
        hash_context(_CHUNK_LENGTH + 1).alias("around_shortened"),
    )
    deletions = chunks.withColumn(
        "gap",
        F.explode(
            F.sequence(F.lit(0), F.least(F.length("piece"), F.lit(_CHUNK_LENGTH)))
        ),
    )
    variant = F.when(
        deletion_pos == 0, F.left("piece", F.lit(_CHUNK_LENGTH))
    ).otherwise(F.overlay("piece", F.lit(""), deletion_pos, 1))
    context_hash = F.when(deletion_pos == 0, F.col("around_whole")).otherwise(
        F.col("around_shortened")
    )
    deleted_char = F.substr("piece", deletion_pos, F.lit(1)).alias("letter")
    return deletions.select(
        "id",
        *keep,
        "gap",
        deleted_char,
        variant.alias("form"),
        F.xxhash64(context_hash, variant).alias("form_hash"),
    )


def group_spelling_variants(
    totals: DataFrame, min_length: int = MIN_NAME_LENGTH
) -> DataFrame:
    """Group spelling variants into connected components, each named after its member with the highest `total`."""
    districts = with_stable_ids(totals)
    components = connected_components(find_spelling_edges(districts, min_length))
    members = districts.join(components, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )
    groups = members.groupBy("root").agg(
        F.min_by("district", F.struct(F.negative("total"), "district")).alias(
            "group_name"
        ),
        F.count("*").alias("group_size"),
        F.sum("total").alias("group_total"),
    )
    return lookup(members, groups, ["root"]).select(
        *KEYS, "group_name", "group_size", "group_total"
    )
