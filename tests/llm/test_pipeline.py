"""Test the pipeline end to end on a synthetic corpus with junk, duplicates and a shared passage."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, random_text, split_words

PASSAGE = random_text(500, 60)
CLEAN_DOCS = {n: random_text(n + 10, 150 + n) for n in range(60)}
JUNK_DOCS = {n: "$$$ " * n for n in range(100, 112)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: f"{CLEAN_DOCS[2]} and a few words more"}
SHARED_PASSAGE_DOCS = {
    n: f"{random_text(n, 90)}\n{PASSAGE}\n{random_text(n + 50, 90)}" for n in (300, 301)
}


def write_corpus(spark, corpus_dir, rows, label_rows) -> None:
    docs = documents(
        spark, rows, "lang", "score", "copies", "kept_text", "stowed", "length"
    )
    source = expr("nullif(string(doc_id % 3), '2')")
    docs.withColumn("source", source).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    labels.write.parquet(str(corpus_dir / "labels.parquet"))


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rows = [
        *(
            CLEAN_DOCS
            | JUNK_DOCS
            | DUPLICATE_DOCS
            | SHARED_PASSAGE_DOCS
            | {302: PASSAGE}
        ).items(),
        *edge_case_rows(),
    ]
    write_corpus(
        spark,
        tmp_path,
        rows,
        [(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | JUNK_DOCS if n % 2],
    )
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda *_: str(tmp_path))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    names = ["documents.parquet", *(name for name, _ in corpus_pipeline.STAGES[:-1])]
    stage_dfs = [spark.read.parquet(str(tmp_path / name)) for name in names]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    _, filtered, deduplicated, trimmed, mixed = (
        [row[:2] for row in df.collect()] for df in stage_dfs
    )

    def exclude_edge_cases(stage_rows: list) -> dict:
        return {
            doc_id: text
            for doc_id, text in stage_rows
            if doc_id is not None and doc_id < 9000
        }

    assert exclude_edge_cases(
        filtered
    ) == CLEAN_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS | {302: PASSAGE}
    assert exclude_edge_cases(deduplicated) == CLEAN_DOCS | SHARED_PASSAGE_DOCS | {
        302: PASSAGE
    }
    assert exclude_edge_cases(trimmed) == CLEAN_DOCS | {
        n: SHARED_PASSAGE_DOCS[n].replace(f"{PASSAGE}\n", "")
        for n in SHARED_PASSAGE_DOCS
    }
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    trimmed_sizes, mixed_sizes = (
        [len(split_words(text)) for _, text in stage_rows]
        for stage_rows in (trimmed, mixed)
    )
    assert sum(mixed_sizes) == pytest.approx(
        1.5 * sum(trimmed_sizes), abs=max(trimmed_sizes)
    )
    assert Counter(row.doc_id for row in packed if not row.piece) == Counter(
        doc_id for doc_id, _ in mixed
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_passage_removal_preserves_null_and_empty_texts(spark):
    rows = edge_case_rows()[1:]
    trimmed_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), "unused"
    )
    assert Counter(map(tuple, trimmed_df.collect())) == Counter(rows)
