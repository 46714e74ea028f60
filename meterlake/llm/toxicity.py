"""Toxicity scoring with a convolutional text classifier and per-language thresholds.

The model is trained on a bounded sample of the labelled documents. Scoring and calibration cover
all documents and all labels, and neither shuffles any text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm import batches, corpus, text_cnn
from meterlake.llm.corpus import KEY_COLUMNS
from meterlake.sources import workspace

DEFAULT_THRESHOLD = 0.7
# Training sample limits: the number of distinct texts and their total size in bytes.
SAMPLE_TEXTS = 20_000
SAMPLE_BYTES = 32 << 20

_THRESHOLD_STEPS = 100


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
) -> text_cnn.TextCNN:
    """Train a classifier on full texts, joining ``toxic`` from ``labels`` on ``doc_id``.

    Distinct texts are sampled in hash order up to ``sample_texts`` or ``sample_bytes``; any single
    text over the byte limit is skipped. Null ids and labels are ignored. Conflicting labels for an
    id or text resolve to toxic. Unless the sample contains both classes, the model always predicts
    the smoothed positive rate, which is 0.5 when there are no labels.
    """
    texts = docs.select("doc_id", *corpus.key_columns(), corpus.text().alias("text"))
    eligible = texts.withColumn("bytes", F.octet_length("text")).filter(
        F.col("bytes") <= sample_bytes
    )
    sample_keys = (
        eligible.join(_aggregate_labels(labels), "doc_id")
        .groupBy("key_hash", "bytes")
        .agg(F.min("key_id").alias("key_id"), F.max("toxic").alias("toxic"))
        .orderBy("key_hash")
        .limit(sample_texts)
        .toArrow()
    )
    sample_keys = sample_keys.filter(
        sample_keys["bytes"].to_numpy().cumsum() <= sample_bytes
    )
    broadcast_keys = F.broadcast(docs.sparkSession.createDataFrame(sample_keys))
    sample = (
        texts.join(broadcast_keys, KEY_COLUMNS)
        .select("key_hash", "text", "toxic")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by("key_hash")
    encoded = text_cnn.EncodedTexts.of(sample["text"].combine_chunks())
    return text_cnn.train(encoded, sample["toxic"].to_numpy().astype(np.intp))


def score(docs: DataFrame, model: text_cnn.TextCNN) -> DataFrame:
    """Add a ``score`` column between 0 and 1 that depends only on the full ``text``.

    A null text is scored as an empty string. All rows and other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> batches.Columns:
        return [broadcast_model.value.predict(text_cnn.EncodedTexts.of(texts))]

    return batches.with_computed_columns(
        docs, corpus.text(), predict, "score double", batches.SLICE_SIZE // 4
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    min_examples: int = 5,
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that maximises F1 on labelled rows, in steps of 0.01.

    Ties are broken by distance to ``default``, then by the lower threshold. Null languages and
    those with fewer than ``min_examples`` of either class are omitted.
    """
    grid = F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))
    meets_threshold = F.col("bin") >= F.col("step")
    positives = F.sum("toxic")
    true_positives, flagged = (
        F.sum(F.when(meets_threshold, F.col(n)).otherwise(0)) for n in ("toxic", "rows")
    )
    candidates = (
        scored.select(
            "doc_id", "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("bin")
        )
        .dropna()
        .join(_aggregate_labels(labels), "doc_id")
        .groupBy("lang", "bin")
        .agg(F.count("*").alias("rows"), positives.alias("toxic"))
        .withColumn("step", F.explode(grid))
        .groupBy("lang", (F.col("step") / _THRESHOLD_STEPS).alias("threshold"))
        .agg(
            F.try_divide(2 * true_positives, flagged + positives).alias("f1"),
            F.least(positives, F.sum("rows") - positives).alias("examples"),
        )
        .filter(F.col("examples") >= min_examples)
    )
    distance = F.round(F.abs(F.col("threshold") - default), 6)
    window = Window.partitionBy("lang").orderBy(F.desc("f1"), distance, "threshold")
    ranked = candidates.withColumn("place", F.row_number().over(window))
    return ranked.filter(F.col("place") == 1).select("lang", "threshold", "f1")


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the ``threshold`` for each row's ``lang``, or the default, and a ``flagged`` column.

    Scores at or above the threshold are flagged. Existing columns with these names are replaced.
    """
    packed = scored.select("lang", "score", F.struct("*").alias("row"))
    # Stage the thresholds so that Spark knows the table's size and broadcasts it if it is small.
    packed = packed.join(
        workspace.stage(thresholds.select("lang", "threshold")), "lang", "left"
    )
    threshold = F.coalesce("threshold", F.lit(default))
    return corpus.unpack_row(
        packed, {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
