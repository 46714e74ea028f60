"""Queries that run each operator on its full table, given a Spark session and a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    lm_scoring,
    sentence_pieces,
    substring_dedup,
    top_k,
    toxicity,
    warc,
)
from meterlake.llm.capture_index import CaptureIndex
from meterlake.queries.inputs import table
from meterlake.sources import files, workspace


def load_tokenizer(model_dir: str | None = None) -> sentence_pieces.Tokenizer:
    """Load the 32,000-piece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(model_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.Tokenizer.load(path)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute context-mixing and unigram log probabilities per document, holding out a seventh."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=7))
    return lm_scoring.score(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences; return word counts and a digest of the remaining text."""
    cleaned = substring_dedup.remove_repeated_substrings(
        table(spark, data_dir, "documents"), min_words=35
    )
    # The pattern skips single spaces, so most of the text needs no replacement.
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and read its records back."""
    pages = table(spark, data_dir, "pages")
    scratch_dir = workspace.create_scratch_dir(spark)
    captures = warc.write(pages, files.join(scratch_dir, "archives"))
    index = CaptureIndex.build(captures, files.join(scratch_dir, "index"))
    digests = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    records = warc.read(index.lookup(pages)).withColumns(digests).drop("payload", "url")
    resolved = warc.resolve_revisits(records, list(digests))
    return resolved.select("page_id", *digests, "record_type", "refers_to")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching item ids."""
    docs, benchmark = (
        table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "overlap", "item_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantised inner product."""
    quantised = top_k.quantise(F.col("embedding"), steps=256).alias("vector")
    vectors = table(spark, data_dir, "embeddings").select("vec_id", quantised)
    return top_k.search(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text decoded from them."""
    docs = table(spark, data_dir, "documents")
    return sentence_pieces.encode_and_decode(docs, load_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity against the 0.7 and per-language thresholds, holding out a third."""
    held_out = _in_fold(1, of=3)
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    scored = workspace.stage(scored.select("doc_id", "lang", "score"))
    return toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored, labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "flagged",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 over word trigrams."""
    docs = table(spark, data_dir, "documents")
    return jaccard_join.cluster_near_duplicates(docs, shingle_words=3, threshold=0.9)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    scanned = licenses.scan(table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "category", "similarity", "matches")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding out a third."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", _in_fold(1, of=3))
    model = language_id.fit(docs.filter(~F.col("held_out")))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` assigns a document to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
