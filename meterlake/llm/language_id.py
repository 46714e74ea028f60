"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts n-grams in a single pass, with each task accumulating into a fixed-size matrix.
Prediction broadcasts the log-probabilities and multiplies them by each batch's sparse counts, so
it needs no shuffle.
"""

from __future__ import annotations

import dataclasses
import sys
from collections.abc import Collection
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm import arrays, batches, corpus

UNDETERMINED = "und"
# Caps the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 3
_BUCKET_BITS = 17
_UNKNOWN_PRIOR = 1e-3
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclasses.dataclass(frozen=True)
class Model:
    """Log priors and per-bucket log-likelihoods for each language, sorted by language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit(docs: DataFrame, smoothing: float = 0.1) -> Model:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are counted each time, and null or empty texts contribute only to the priors.
    If there are no labelled rows, the model has no languages. Raises ``ValueError`` if there are
    more than :data:`MAX_LANGUAGES` distinct languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), corpus.text().alias("text")
    ).dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages = tuple(doc_counts)

    def accumulate_counts(counts: np.ndarray, partition: batches.Batches) -> None:
        for batch in batches.slice_batches(partition):
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            offsets, buckets, frequencies = _ngram_counts(batch["text"])
            flat_indices = np.repeat(labels << _BUCKET_BITS, np.diff(offsets)) + buckets
            np.add.at(counts.ravel(), flat_indices, frequencies)

    counts = batches.total(
        labelled, accumulate_counts, (len(languages), 1 << _BUCKET_BITS)
    )
    # Smooth over observed buckets only, to avoid penalising languages with little training data.
    totals = counts.sum(axis=1, keepdims=True) + smoothing * (
        counts.any(axis=0).sum() + 1
    )
    log_likelihoods = np.log((counts + smoothing) / totals).astype(np.float32)
    return Model(
        languages,
        np.log([n / sum(doc_counts.values()) for n in doc_counts.values()]),
        log_likelihoods,
    )


def identify_language(docs: DataFrame, model: Model) -> DataFrame:
    """Add the predicted language, ``lang_pred``, and its posterior probability, ``score``.

    Prediction uses the full ``text`` and no other column. The posterior includes an
    unknown-language class with a uniform n-gram distribution, so text in an unseen script is
    assigned the closest trained language with a score near 0.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. All rows and other columns are
    preserved; existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return batches.with_computed_columns(
        docs, corpus.text(), lambda x: _predict(broadcast_model.value, x), schema
    )


def filter_by_language(
    docs: DataFrame,
    model: Model,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all languages in the model. Texts
    that are null or contain no letters are always dropped. If the model has no languages, it cannot
    classify anything, so all other rows are kept.
    """
    if not model.languages:
        return docs.filter(corpus.text().rlike(r"\p{L}"))
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = F.col("lang_pred").isin(sorted(allowed_languages)) & (
        F.col("score") >= min_score
    )
    return predictions.filter(is_accepted).select("row.*")


def _predict(model: Model, texts: pa.Array) -> batches.Columns:
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    offsets, buckets, counts = _ngram_counts(texts)
    log_likelihoods = [
        arrays.row_sums(row[buckets] * counts, offsets) for row in model.log_likelihoods
    ]
    # Each letter is counted once per n-gram length, so rescale to avoid overconfident scores.
    log_joint = np.column_stack(log_likelihoods) / _LONGEST_NGRAM + model.log_priors
    unknown_log_likelihood = (
        arrays.row_sums(counts, offsets) * -np.log(1 << _BUCKET_BITS) / _LONGEST_NGRAM
    )
    all_log_joint = np.column_stack(
        [log_joint, unknown_log_likelihood + np.log(_UNKNOWN_PRIOR)]
    )
    posterior = np.exp(
        log_joint.max(axis=1) - np.logaddexp.reduce(all_log_joint, axis=1)
    )
    has_letter = np.diff(offsets) > 0
    predicted_labels = np.where(
        has_letter, log_joint.argmax(axis=1), len(model.languages)
    )
    return (
        pa.array([*model.languages, UNDETERMINED]).take(predicted_labels),
        posterior * has_letter,
    )


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-by-bucket count matrix in CSR form: row offsets, column indices and counts."""
    letters, row_ids = _extract_letters(texts)
    hashes = np.zeros(len(letters) + 1, np.uint32)
    flat_indices = []
    for shift in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + letters[shift:] + np.uint32(1)) * _MULTIPLIER
        hashes ^= hashes >> 15
        is_ngram = row_ids[:-shift] == row_ids[shift:] if shift else letters > 0
        flat_indices.append(
            (row_ids[shift:] << _BUCKET_BITS | hashes >> 32 - _BUCKET_BITS)[is_ngram]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    offsets = flat_indices.searchsorted(
        np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return (
        offsets,
        (flat_indices & (1 << _BUCKET_BITS) - 1).astype(np.intp),
        counts.astype(float),
    )


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased letter code points, with 0 marking word boundaries, and their row indices."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    encoded = arrays.from_string_array(padded)[0].tobytes().decode().encode("utf-32-le")
    code_points = np.frombuffer(encoded, np.uint32)
    lengths = pc.utf8_length(padded).to_numpy()
    is_letter = _letter_table()[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[arrays.lengths_to_offsets(lengths)[:-1]] = True
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    return (code_points * is_letter)[keep_mask], row_ids[keep_mask]


@cache
def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("<U1"))
