"""Corpus pipeline from raw documents to packed token ids: filter, deduplicate, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory
containing ``documents.parquet`` and ``labels.parquet``. Every stage but the last
returns documents with the input columns. Executors are reused across stages,
so each stage configures the session to send small batches to Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from stumpline.llm import frames
from stumpline.llm.entropy_mixing import cyclic_weights, mix_sources
from stumpline.llm.jaccard_join import drop_near_duplicates
from stumpline.llm.lempel_ziv import remove_repeated_passages
from stumpline.llm.packing import pack
from stumpline.llm.queries import SOURCE_WEIGHTS, read_table
from stumpline.llm.rule_ensemble import fit_quality_rules
from stumpline.llm.tokens import token_pieces
from stumpline.operators.stages import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules fitted on the labels. Keep all if there are no labels.

    Null text is treated as empty, and duplicate rows get the same prediction.
    """
    frames.use_small_batches(spark)
    return fit_quality_rules(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (75% similarity on five-word shingles).

    Documents with no words are not clustered and are kept. Duplicate rows are kept once.
    """
    frames.use_small_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 35 words and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified documents. All other documents are
    unchanged, including those with null or empty text.
    """
    frames.use_small_batches(spark)
    input_without_text = col("stowed").withField("text", lit(""))
    nested_df = frames.nest_input_columns(docs, "doc_id", "text").withColumn(
        "stowed", input_without_text
    )
    deduped_df = remove_repeated_passages(nested_df).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_columns = {"text": col("kept_text")}
    if "n_chars" in docs.columns:
        new_length = length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = coalesce(
            when(col("n_removed") > 0, new_length), "stowed.n_chars"
        )
    return frames.restore_input_columns(deduped_df, **updated_columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to 150% of the word count, with source weights 3, 1, 2, ...

    A document appears at most twice and keeps its id. Null is treated as its own source.
    """
    frames.use_small_batches(spark)
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ``ids`` and its position in a sequence of at most 2048 tokens.

    Every row is packed, including duplicate documents. Null text is treated as empty.
    """
    frames.use_small_batches(spark)
    return pack(token_pieces(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, writing each result as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
