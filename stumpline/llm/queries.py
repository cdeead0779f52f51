"""Queries that run the corpus operators on a directory of tables, hashing large output values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from stumpline.llm.entropy_mixing import cyclic_weights, plan_mix
from stumpline.llm.jaccard_join import near_duplicate_groups
from stumpline.llm.lempel_ziv import remove_repeated_passages
from stumpline.llm.neighbour_search import build_index
from stumpline.llm.packing import pack
from stumpline.llm.rule_ensemble import fit_quality_rules
from stumpline.llm.suffix_arrays import remove_repeated_bytes
from stumpline.llm.suffix_tree_model import train_suffix_tree
from stumpline.llm.tokens import token_pieces

SOURCE_WEIGHTS = (3, 1, 2)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. Null ids match every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding itself, of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return build_index(embeddings).search(embeddings.where(col("vec_id") % 20 == 0))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 3, 1, 2."""
    plan = plan_mix(
        read_table(spark, corpus_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    taken = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", taken, "source", "rate", "copies"
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree trained on 90% of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(0, 10)
    model = train_suffix_tree(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passage_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word passages and hash the remaining text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    single_spaced = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, training on two thirds of the labels."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    held_out = in_fold(1, 3)
    model = fit_quality_rules(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position and checksum."""
    pieces = token_pieces(read_table(spark, corpus_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity of five-word shingles."""
    return near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def repeated_byte_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings and hash the remaining bytes."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
