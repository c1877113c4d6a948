"""Language identification with a string kernel.

The similarity of two text windows is the cosine of their binary character n-gram vectors (n = 1 to 4): the
blended-spectrum presence kernel, on hashed n-grams. Binary features saturate in long texts, where one foreign line
would weigh as much as all the rest, so a text is represented by the mean of its windows, weighted by letter count.

The classifier is one-vs-rest kernel ridge regression. With the Nystroem approximation, the solution is a linear
combination of a few landmark windows, so tasks only sum small matrices and scoring is a matrix product.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionrisk.llm.arrays import (
    lengths_to_bounds,
    lengths_to_row_indices,
    concat_ranges,
)
from regionrisk.llm.frames import (
    Kernel,
    split_batch,
    kernel_column,
    sanitized_text,
    with_struct_fields,
)
from regionrisk.llm.words import LETTERS_PATTERN, CaseFolder
from regionrisk.sources.inputs import collect_bounded
from regionrisk.sources.scratch import checkpoint

UNDETERMINED = "und"

MAX_LANGUAGES = 256
MAX_NGRAM_SIZE = 4
WINDOW_CHARACTERS = 1024

_SAMPLE_HASH_RANGE = 1 << 62
_MAX_TRAINING_TASKS = 64
_BUCKET_BITS = 15
_WINDOW_BATCH_SIZE = 32
# Knuth's multiplier for hashing 32-bit words.
_HASH_MULTIPLIER = 2654435761
# Softmax inverse temperature. Regression targets are one-hot, and a margin of 0.25 gives odds of about 7 to 1.
_SHARPNESS = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifier with one column of `weights` per language: the landmark basis times its coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray


def train_language_model(
    labelled_df: DataFrame,
    per_language: int = 500,
    landmarks: int = 256,
    ridge: float = 1e-4,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `per_language` documents per language, sampled by hash.

    The `landmarks` are split evenly across languages, and all languages are weighted equally. Rows with a null
    language or no letters are ignored; if no rows remain, the model has no languages.
    """
    candidates, hashes_by_lang = _sample_by_language(labelled_df, per_language)
    sample_sizes = {lang: len(hashes) for lang, hashes in hashes_by_lang.items()}
    languages = tuple(sorted(sample_sizes))
    if not languages:
        return LanguageModel((), np.zeros((1 << _BUCKET_BITS, 0), dtype=np.float32))

    def take_per_language(count: int) -> DataFrame:
        return _filter_by_hash_cutoff(
            candidates,
            {lang: hashes[:count][-1] for lang, hashes in hashes_by_lang.items()},
        )

    window_start = F.greatest(
        (F.length("text") - WINDOW_CHARACTERS) / 2, F.lit(1)
    ).cast("int")
    landmarks_df = take_per_language(max(landmarks // len(languages), 1))
    windows = sorted(
        {
            row[0]
            for row in landmarks_df.select(
                F.substring("text", window_start, WINDOW_CHARACTERS - 1)
            ).collect()
        }
    )

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fold = CaseFolder(LETTERS_PATTERN)
        basis = _landmark_basis(windows)
        sums = np.zeros((len(windows), len(windows) + len(languages)))
        for batch in batches:
            for chunk in split_batch(batch):
                langs = chunk["lang"].to_pylist()
                kernel_matrix = _mean_over_windows(
                    chunk["text"].to_pylist(), fold, basis
                )
                sample_weights = np.array(
                    [1 / sample_sizes[lang] / len(sample_sizes) for lang in langs]
                )
                targets = np.eye(len(languages))[list(map(languages.index, langs))]
                sums += (kernel_matrix.T * sample_weights) @ np.hstack(
                    [kernel_matrix, targets]
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = take_per_language(per_language).mapInArrow(
        accumulate_normal_equations, "cell long, value double"
    )
    cell_totals = partial_sums.groupBy("cell").sum("value").toArrow()
    gram, moments = np.hsplit(
        cell_totals.sort_by("cell")[1].to_numpy().reshape(len(windows), -1),
        [len(windows)],
    )
    basis = _landmark_basis(windows)
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis.T @ basis), moments, rcond=1e-10
    )[0]
    return LanguageModel(languages, basis @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, both computed solely from the full `text`.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
    Text that resembles no known language scores about 1 / number of languages, and ties are broken alphabetically.
    Rows are scored independently, so IDs may be null or duplicated.
    """
    return with_struct_fields(docs, _prediction_column(model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Return, unchanged, the rows classified as one of `languages` (default: any known) with at least `min_score`."""
    predictions_df = docs.select(
        F.struct("*").alias("row"), _prediction_column(model).alias("prediction")
    )
    is_target_lang = F.col("prediction.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions_df.filter(
        is_target_lang & (F.col("prediction.score") >= min_score)
    ).select("row.*")


def has_letter() -> Column:
    """Return whether `text` contains at least one Unicode letter."""
    return sanitized_text().rlike(r"\p{L}")


def _prediction_column(model: LanguageModel) -> Column:
    def create_kernel() -> Kernel:
        fold = CaseFolder(LETTERS_PATTERN)
        labels = pa.array(model.languages)

        def predict(texts: pa.Array) -> pa.Array:
            outputs = _mean_over_windows(texts.to_pylist(), fold, model.weights)
            scores = 1 / np.exp(
                _SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [labels.take(outputs.argmax(axis=1)), scores], ["lang_pred", "score"]
            )

        return predict

    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined
    prediction = kernel_column(
        sanitized_text(), create_kernel, "lang_pred string, score double"
    )
    return F.when(has_letter(), prediction).otherwise(undetermined)


def _sample_by_language(
    labelled_df: DataFrame, per_language: int
) -> tuple[DataFrame, dict[str, list[int]]]:
    """Return a deduplicated sample of each language's texts, and its `per_language` smallest hashes in ascending order.

    A first pass estimates a hash cutoff per language, so that only slightly more texts than needed are shuffled.
    """
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & has_letter())
    sample_hash = F.pmod(F.xxhash64("text"), F.lit(_SAMPLE_HASH_RANGE)).alias("draw")
    hashed_df = valid_df.select(
        F.col("lang").cast("string"), sanitized_text().alias("text"), sample_hash
    )
    counts = hashed_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    oversampled_range = _SAMPLE_HASH_RANGE * (per_language * 3 // 2 + 50)
    cutoffs = {
        lang: min(oversampled_range // num_texts, _SAMPLE_HASH_RANGE)
        for lang, num_texts in collect_bounded(
            counts, MAX_LANGUAGES, "the list of languages"
        )
    }
    num_partitions = min(
        labelled_df.sparkSession.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS
    )
    candidates = checkpoint(
        _filter_by_hash_cutoff(hashed_df, cutoffs)
        .dropDuplicates(["lang", "draw"])
        .repartition(num_partitions)
    )
    hashes_by_lang = defaultdict(list)
    for lang, hash_value in sorted(candidates.select("lang", "draw").collect()):
        hashes_by_lang[lang].append(hash_value)
    return candidates, {
        lang: hashes[:per_language] for lang, hashes in hashes_by_lang.items()
    }


def _filter_by_hash_cutoff(
    hashed_df: DataFrame, cutoffs: Mapping[str, int]
) -> DataFrame:
    cutoff_exprs = [
        F.when(F.col("lang") == lang, cutoff) for lang, cutoff in cutoffs.items()
    ]
    return hashed_df.filter(F.col("draw") <= F.coalesce(*cutoff_exprs, F.lit(-1)))


def _window_ngram_vectors(
    texts: Sequence[str], fold: CaseFolder
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of windows as (text indices, letter counts, binary n-gram matrix with one row per window)."""
    padding = " " * (MAX_NGRAM_SIZE - 1)
    code_points = fold("".join(f" {text}{padding}" for text in texts))
    lengths = np.array([len(text) + 1 for text in texts])
    window_counts = -(-lengths // WINDOW_CHARACTERS)
    text_indices = lengths_to_row_indices(window_counts)
    window_indices = concat_ranges(0, window_counts)
    text_starts = lengths_to_bounds(lengths + len(padding))[text_indices]
    starts, ends = (
        text_starts + lengths[text_indices] * i // window_counts[text_indices]
        for i in (window_indices, window_indices + 1)
    )

    for batch_start in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        sizes = ends[batch] - starts[batch]
        positions = concat_ranges(starts[batch], sizes)
        row_offsets = lengths_to_row_indices(sizes) << _BUCKET_BITS
        presence = np.zeros(len(sizes) << _BUCKET_BITS, dtype=np.float32)
        ngram_hashes = np.ones(len(positions), dtype=np.uint32)
        for offset in range(MAX_NGRAM_SIZE):
            ngram_hashes = (
                (ngram_hashes ^ (ngram_hashes >> 15))
                + code_points[offset:].take(positions)
            ) * np.uint32(_HASH_MULTIPLIER)
            presence[row_offsets + (ngram_hashes >> (32 - _BUCKET_BITS))] = 1
        letter_counts = np.add.reduceat(
            code_points.take(positions) != 0,
            lengths_to_bounds(sizes)[:-1],
            dtype=np.int32,
        )
        yield text_indices[batch], letter_counts, presence.reshape(len(sizes), -1)


def _mean_over_windows(
    texts: Sequence[str], fold: CaseFolder, matrix: np.ndarray
) -> np.ndarray:
    """Return each text's mean L2-normalised window vector, weighted by letter count and multiplied by `matrix`."""
    weighted_sums = np.zeros((len(texts), matrix.shape[1]))
    total_letters = np.zeros(len(texts))
    ones = np.ones(len(matrix), dtype=np.float32)
    for text_indices, letter_counts, presence in _window_ngram_vectors(texts, fold):
        np.add.at(
            weighted_sums,
            text_indices,
            (presence @ matrix) * (letter_counts / np.sqrt(presence @ ones))[:, None],
        )
        np.add.at(total_letters, text_indices, letter_counts)
    return weighted_sums / np.maximum(total_letters, 1)[:, None]


def _landmark_basis(windows: Sequence[str]) -> np.ndarray:
    """Return a matrix whose columns are the L2-normalised n-gram vectors of the landmark windows."""
    basis = np.empty((len(windows), 1 << _BUCKET_BITS), dtype=np.float32)
    for landmark_indices, _, presence in _window_ngram_vectors(
        windows, CaseFolder(LETTERS_PATTERN)
    ):
        basis[landmark_indices] = presence / np.sqrt(
            presence.sum(axis=1, keepdims=True)
        )
    return basis.T
