"""Tests for the corpus jobs on the sample tables and the end-to-end pipeline on synthetic data."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from starfold.llm import bpe, jobs, jobs_sql
from starfold.llm.jobs import read_corpus_table
from starfold.llm.quality import QualityClassifier
from starfold.llm.toxicity import DERIVED_CATEGORIES
from starfold.sources.storage import create_local_df
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, run_duckdb_query

SQL_BY_JOB = {
    jobs.archived_pages: jobs_sql.ARCHIVED_PAGES,
    jobs.exact_duplicate_documents: jobs_sql.EXACT_DUPLICATES,
    jobs.near_duplicate_documents: jobs_sql.NEAR_DUPLICATES,
    jobs.ranked_documents: jobs_sql.RANKED_DOCUMENTS,
}


def _join_with_corpus_table(result_df, spark, data_dir, table):
    return result_df.toPandas().merge(
        read_corpus_table(spark, data_dir, table).toPandas(), on=result_df.columns[0]
    )


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small_dir, job):
    assert_same_rows(
        job(spark, small_dir),
        run_duckdb_query(
            small_dir, SQL_BY_JOB[job], ["documents", "pages", "benchmark"]
        ),
    )


def test_licence_mentions_match_reference_sql_and_keep_base_labels(spark, medium_dir):
    actual = jobs.document_licences(spark, medium_dir).toArrow()
    expected = run_duckdb_query(medium_dir, jobs_sql.LICENCE_MENTIONS, ["documents"])
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (0 < row["score"] <= 1) == bool(row["labels"])


def test_reports_first_longest_run_on_tie(spark):
    docs = create_local_df(
        spark,
        [(1, "x " + "a b " * 6 + "y " + "c " * 12), (2, None)],
        "doc_id long, text string",
    )
    digests = [
        hashlib.sha256(text).hexdigest()
        for text in (b"1,12,2\n14,12,1\n", b"x a b y c", b"", b"")
    ]
    assert_same_rows(
        jobs.summarise_periodic_runs(docs),
        [(1, 2, 1, 12, 2, 6_000, *digests[:2]), (2, 0, *[None] * 4, *digests[2:])],
    )


def test_main_text_excludes_footer(spark, small_dir):
    rows = jobs.page_main_texts(spark, small_dir).collect()
    assert rows and all(
        0 < row.n_chars == len(row.text) and "·" not in row.text for row in rows
    )


def test_near_duplicate_vectors_returns_one_row_per_vector(spark, small_dir):
    result_df = jobs.near_duplicate_vectors(spark, small_dir)
    assert_same_rows(
        result_df.select("vec_id"),
        read_corpus_table(spark, small_dir, "embeddings").select("vec_id"),
    )


def test_quality_accuracy_on_held_out_documents(spark, medium_dir):
    scored = _join_with_corpus_table(
        jobs.quality_scores(spark, medium_dir), spark, medium_dir, "labels"
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    assert (scored.predicted == scored.quality)[scored.held_out].mean() >= 0.97


def test_toxicity_has_high_recall_and_low_false_positive_rate(spark, medium_dir):
    scored = _join_with_corpus_table(
        jobs.toxicity_scores(spark, medium_dir), spark, medium_dir, "labels"
    )
    assert (
        scored.toxic_x[scored.toxic_y == 1].mean() > 0.8
        and scored.toxic_x[scored.toxic_y == 0].mean() < 0.01
    )


def test_detects_held_out_toxicity_in_every_category_and_language(
    spark, medium_dir, tmp_path
):
    large_dir = Path(medium_dir).with_name("sf0.1")
    (tmp_path / "documents.parquet").symlink_to(large_dir / "documents.parquet")
    labels = read_corpus_table(spark, large_dir, "labels")
    labels.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    scored = _join_with_corpus_table(
        jobs.toxicity_scores(spark, str(tmp_path)), spark, large_dir, "documents"
    )
    held_out = scored.merge(
        labels.where("doc_id % 3 = 0")
        .select("doc_id", col("toxic").alias("label"))
        .toPandas()
    )
    assert (
        held_out.toxic[held_out.label == 0].mean() < 0.005
        and held_out.toxic[held_out.label == 1].mean() > 0.9
    )
    by_language = held_out[held_out.label == 1].groupby("lang")
    assert by_language.ngroups == 4 and by_language.toxic.mean().min() >= 0.7
    assert (
        by_language[[f"{category}_score" for category in DERIVED_CATEGORIES]]
        .max()
        .min(axis=None)
        > 0.5
    )


def test_quality_threshold_is_inclusive(spark, small_dir, monkeypatch):
    monkeypatch.setattr(
        QualityClassifier, "score", lambda _, docs: docs.withColumn("score", lit(0.3))
    )
    assert {
        row.predicted for row in jobs.quality_scores(spark, small_dir).collect()
    } == {1}


def test_tokenization_round_trips(spark, small_dir):
    joined = _join_with_corpus_table(
        jobs.token_round_trips(spark, small_dir), spark, small_dir, "documents"
    )
    assert joined.decoded_sha256.tolist() == [
        hashlib.sha256(text.encode()).hexdigest() for text in joined.text
    ]


def test_source_mix_is_within_tolerance_of_targets(spark, small_dir):
    mix = jobs.source_mix(spark, small_dir).toPandas()
    by_source = mix.groupby("source").agg({"target": "max", "taken": "sum"})
    assert (
        by_source.target.sum() == pytest.approx(1.5 * mix["size"].sum())
        and (mix.taken <= 2 * mix["size"]).all()
    )
    assert by_source.taken.tolist() == pytest.approx(
        by_source.target.tolist(), rel=0.01
    )


def test_shards_have_balanced_document_counts(spark, small_dir):
    sharded = _join_with_corpus_table(
        jobs.document_shards(spark, small_dir), spark, small_dir, "documents"
    )
    assert sharded.groupby("shard").size().to_dict() == pytest.approx(
        dict.fromkeys(range(8), len(sharded) / 8), abs=0.9
    )
    expected = [
        (len(text.encode()) + 1, zlib.crc32(text.encode())) for text in sharded.text
    ]
    assert list(zip(sharded["size"], sharded.text_crc32, strict=True)) == expected


def test_sharding_uses_full_size_of_null_and_very_long_texts(spark, tmp_path):
    texts = [None, "", "é" * 3_000_000]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    docs = documents(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [(0, 1, 0), (1, 1, 0), (2, 6_000_001, zlib.crc32(texts[2].encode()))]
    assert_same_rows(
        jobs.document_shards(spark, str(tmp_path)).select(
            "doc_id", "size", "text_crc32"
        ),
        expected,
    )


def test_pipeline_removes_duplicate_and_toxic_documents_and_encodes_the_rest(
    spark, tmp_path
):
    clean = {doc_id: generate_text(doc_id, 100) for doc_id in range(100, 200)}
    # The abusive text is synthetic test data.
    toxic = {
        doc_id: f"{generate_text(doc_id, 100)} you worthless idiot"
        for doc_id in range(200, 230)
    }
    duplicates = {
        1: clean[100].replace("a", "A"),
        2: clean[100],
        300: f"{clean[101]} postscript",
    }
    rows = [
        (doc_id, text, "en", f"src{doc_id % 2}", len(text))
        for doc_id, text in (clean | toxic | duplicates).items()
    ]
    docs = create_local_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = create_local_df(
        spark,
        [(doc_id, int(doc_id in toxic)) for doc_id in range(120, 220)],
        "doc_id long, toxic int",
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    decoded_rows = bpe.decode(
        corpus_pipeline.run(spark, str(tmp_path)), bpe.Vocabulary.load()
    ).collect()
    assert {row.doc_id: row.decoded.decode() for row in decoded_rows} == clean
    assert Counter(row.doc_id for row in decoded_rows) == {
        doc_id: 2 - doc_id % 2 for doc_id in clean
    }
