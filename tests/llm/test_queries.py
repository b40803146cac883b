"""Test the queries and the corpus pipeline on the sample tables."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from blobpack.llm import queries
from blobpack.session import checkpoint
from tests.llm.support import make_edge_case_rows, table, remove_duplicate_spans
from tests.support.compare import assert_matches_sql, assert_rows_equal, read_table_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def test_jaccard_components_and_line_dedup_match_reference_sql(spark, folder):
    components_df = queries.jaccard_components(spark, folder)
    assert_matches_sql(components_df, queries.JACCARD_COMPONENTS_SQL, folder)
    assert_matches_sql(
        queries.line_dedup(spark, folder), queries.LINE_DEDUP_SQL, folder
    )


def test_language_id_is_accurate_on_held_out_rows(spark, folder):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_table_rows(folder, "documents")
    }
    rows = queries.language_id(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_quality_model_is_accurate_on_held_out_rows(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    scored_df = (
        queries.quality_scores(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row.predicted == row.quality for row in scored_df.collect()]) > 0.95


def test_substring_dedup_matches_reference(spark, folder):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")
    ]
    expected = [
        (i, len(kept_bytes), n_spans)
        for i, (kept_bytes, n_spans) in remove_duplicate_spans(rows, 100).items()
    ]
    result_df = queries.substring_dedup(spark, folder)
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_bytes - n_removed", "n_spans"), expected
    )


def test_each_pipeline_stage_applies_its_transformation(spark, folder):
    sample = read_table_rows(folder, "documents")[:300]
    rows = [(row["doc_id"], row["text"]) for row in sample]
    langs_df = queries.read_table(spark, folder, "documents").select("doc_id", "lang")
    docs = table(
        spark, [*rows, *rows[:5], *make_edge_case_rows(5000), (None, rows[1][1])]
    )
    docs = docs.join(langs_df, "doc_id", "left").withColumn("n_chars", F.length("text"))
    outputs, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        outputs.append((docs := checkpoint(stage(spark, docs, folder))).collect())
    lang_filtered, line_deduped, doc_deduped, decontaminated, encoded = outputs

    assert len(lang_filtered) >= 300 and all(
        any(map(str.isalpha, row.text)) for row in lang_filtered
    )
    assert len(line_deduped) == len(lang_filtered)
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sum(row.n_chars for row in line_deduped) < sum(
        row.n_chars for row in lang_filtered
    )
    texts = [row.text for row in doc_deduped if row.text and row.doc_id is not None]
    assert len(set(texts)) == len(texts) > 250
    items = [row["text"].lower() for row in read_table_rows(folder, "benchmark")]
    leak_ids = {
        row.doc_id
        for row in doc_deduped
        if any(item in row.text.lower() for item in items)
    }
    assert (
        leak_ids
        and {row.doc_id for row in decontaminated}
        == {row.doc_id for row in doc_deduped} - leak_ids
    )
    processor = SentencePieceProcessor(queries.tokenizer_file(queries.PIECE_MODEL))
    expected = {row.doc_id: processor.encode(row.text) for row in decontaminated}
    assert {row.doc_id: row.ids for row in encoded} == expected


def test_pipeline_handles_empty_table(spark, folder, tmp_path):
    for table_name, n_rows in {"documents": 0, "benchmark": 5}.items():
        df = queries.read_table(spark, folder, table_name).limit(n_rows)
        df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
