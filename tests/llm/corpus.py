"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionrisk.sources.inputs import create_local_dataframe

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti ing ble".split(),
    "de": "sch ein ung ge ber keit ach ver zu pf tz ü ö ä ß lich heit".split(),
    "es": "ción os as ñ ado que mente rr ll ez ja ga bo í ó ue".split(),
    "ru": "ст но то на ен ов ни ра во ко ы ж щи ют".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "42",
    "word",
    "It's  two\u00a0 spaces \u2003wide,\ttabbed \r\n and   padded  ",
    "naïve café ☕ 𝔘𝔫𝔦 👩‍👩‍👧 日本語のテキスト हिन्दी İstanbul",
    "nul\x00 and \x1c \x85 controls <|endoftext|> in a text<|endoftext|><|endoftext|>",
]

# Intermediate column names used internally by the operators.
INTERNAL_COLUMN_NAMES = (
    "doc content node root bucket keys rank first words place size row record key finding position batch "
    "_key _record _finding _leaks _place _serial _file _first _metadata draw prediction weight cells scope features"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate a single line of synthetic words."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list:
    """Collect the rows sorted by ID, nulls last."""
    return sorted(df.collect(), key=lambda row: (row[id_col] is None, row[id_col] or 0))


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add the internal column names, a name that needs quoting and `output_columns`, each set to its own name."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*INTERNAL_COLUMN_NAMES, "a.b c", *output_columns)
        }
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == name for row in rows for name in (*INTERNAL_COLUMN_NAMES, "a.b c")
    )


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return, for each node, the smallest node ID in its connected component."""
    component_ids = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((component_ids[left], component_ids[right]))
        if low != high:
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def has_python_udf(plan: str) -> bool:
    return re.search("Python|Pandas|Arrow", plan) is not None
