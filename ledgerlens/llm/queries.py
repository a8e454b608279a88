"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    alignment,
    credentials,
    decontamination,
    fingerprints,
    jaccard,
    lattice,
    mixing,
    quality,
    repeats,
    sharding,
    simhash,
    toxicity,
    whitening,
)
from ledgerlens.session import stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of a half-rewritten form of each,
    with their likeness to that form and to an unrelated neighbour."""
    docs = _table(spark, data_dir, "documents")
    return fingerprints.edit_likeness(docs, _shuffle_partitions(spark))


# Words in a shingle and differing bits of near duplicates.
SIMHASH_WORDS = 4
SIMHASH_BITS = 4


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest id."""
    found = simhash.near_duplicates(
        _table(spark, data_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS
    )
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


SHARDS = 24


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a shuffle of all documents into training shards puts each one."""
    placed = sharding.shuffle_into_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("bigint").alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def linked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets found in each document, by kind and place."""
    found = credentials.find_credentials(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda span: span["kind"].isin(*credentials.BASE_PATTERNS))

    def count(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint")

    def written(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in credentials.BASE_PATTERNS],
        F.sha2(written(base), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    measured = mixing.measured(_table(spark, data_dir, "documents"))
    sizes = stored(measured.select("record.doc_id", "source", "size", "place"), "document-sizes")
    mixed = mixing.with_copies(sizes, mixing.plan_mix(sizes, mixing.cyclic_weights(sizes)))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document's labels or words are kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def _labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _table(spark, data_dir, "labels").select("doc_id", F.col(name).alias("label"))


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.FactorizationMachine:
    """A model learnt from the labelled documents among ``docs``, without the
    fifth that is held out."""
    return toxicity.train(docs, _labels(spark, data_dir, "toxic"), ~_held_out(5, 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt on four fifths of the labels."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_documents(docs, toxicity_model(spark, docs, data_dir).score)
    return scored.select(
        "doc_id",
        _held_out(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learnt on three quarters of the labels."""
    scored = quality.score_quality(
        _table(spark, data_dir, "documents"), _labels(spark, data_dir, "quality"), ~_held_out(4, 2)
    )
    return scored.select(
        "doc_id",
        _held_out(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a subword lattice and under
    word counts, learnt on six sevenths of the documents.  ``TOKENIZER_DIR``
    names the folder of the vocabulary."""
    pieces = lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, data_dir, "documents")
    scored = lattice.score_documents(docs, ~_held_out(7, 2), pieces)
    return scored.withColumn("held_out", _held_out(7, 2))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items found in each document."""
    return decontamination.find_leaks(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses and keeps when repeated passages go."""
    cleaned = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    lengths = F.transform("spans", lambda span: (span["stop"] - span["start"]).cast("bigint"))
    removed = F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_bytes") - removed).alias("n_kept"),
    )


# Words in a shingle, and the percentage of shared shingles that links documents.
JACCARD_WORDS = 4
JACCARD_PERCENT = 85


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents with mostly the same word shingles that each one is in."""
    docs = _table(spark, data_dir, "documents")
    return jaccard.similar_groups(docs, JACCARD_WORDS, JACCARD_PERCENT)


# Steps of an embedding's entries and the number that zero becomes; components kept.
ENTRY_STEPS = 64
ENTRY_OFFSET = 1_000_000
COMPONENTS = 16


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading uncorrelated components of every embedding."""
    embeddings = _table(spark, data_dir, "embeddings")
    return whitening.whiten(whitening.encode(embeddings, ENTRY_STEPS, ENTRY_OFFSET), COMPONENTS)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document.  ``TOKENIZER_DIR`` names the folder
    of their files."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    return alignment.align_documents(
        _table(spark, data_dir, "documents"),
        (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        (folder / "piece_bpe_32k.model").read_bytes(),
    )
