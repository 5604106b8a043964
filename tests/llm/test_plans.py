"""End-to-end tests for the corpus plans and pipeline, run on complete corpus directories."""

from collections import Counter
from importlib.resources import files
from pathlib import Path
from zlib import crc32

import duckdb
import pytest

import corpus_pipeline
from dimkit.llm import plans
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower
from tests.llm.test_jaccard_join import brute_force as jaccard_by_brute_force
from tests.support import assert_same_rows, read_rows, write_parquet

DOCUMENTS_LAYOUT = {"doc_id": "bigint", "text": "string", "source": "string"}
LABELS_LAYOUT = {"doc_id": "bigint", "toxic": "bigint"}
SQL_STATEMENTS = {
    path.stem: path.read_text() for path in sorted(files("dimkit.llm").glob("*.sql"))
}


def write_corpus(corpus_dir, documents, labels):
    write_parquet(Path(corpus_dir) / "documents.parquet", DOCUMENTS_LAYOUT, documents)
    write_parquet(Path(corpus_dir) / "labels.parquet", LABELS_LAYOUT, labels)
    return str(corpus_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_reference_sql(spark, medium_data, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(SQL_STATEMENTS[name]).to_arrow_table()
    actual = getattr(plans, name)(spark, medium_data).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(
        *((row.values() for row in table.to_pylist()) for table in (actual, expected))
    )


@pytest.mark.parametrize(
    "plan", [*plans.PLANS, corpus_pipeline.run], ids=lambda plan: plan.__name__
)
def test_empty_corpus_returns_empty_result(spark, tmp_path, plan):
    result_df = plan(spark, write_corpus(tmp_path, [], []))
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


def test_toxicity_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium_data, "labels")}
    held_out_ids = {doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 3 == 1}
    scores = sorted(plans.toxicity_scores(spark, medium_data).collect())
    assert {
        row.doc_id for row in scores if row.held_out and row.doc_id in labels
    } == held_out_ids
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.doc_id in held_out_ids
    )
    assert (
        confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )

    documents = [
        tuple(map(row.get, DOCUMENTS_LAYOUT))
        for row in read_rows(medium_data, "documents")
    ]
    flipped_labels = [
        (doc_id, toxic ^ (doc_id in held_out_ids)) for doc_id, toxic in labels.items()
    ]
    assert (
        sorted(
            plans.toxicity_scores(
                spark, write_corpus(tmp_path, documents, flipped_labels)
            ).collect()
        )
        == scores
    )


def test_held_out_texts_do_not_leak_into_language_model(spark, tmp_path):
    def compute_training_scores(subdir, held_out_text):
        rows = [
            (
                doc_id,
                (
                    held_out_text
                    if crc32(str(doc_id).encode()) % 5 == 1
                    else f"text {doc_id}"
                ),
            )
            for doc_id in range(30)
        ] + EDGE_CASE_ROWS
        scores_df = plans.language_model_scores(
            spark, write_corpus(tmp_path / subdir, [(*row, None) for row in rows], [])
        )
        return Counter(scores_df.filter("NOT held_out").collect())

    assert compute_training_scores("one", "one secret") == compute_training_scores(
        "other", "text 1 and quite another secret"
    )


def test_pipeline_applies_every_stage(spark, small_data, tmp_path):
    documents = [
        tuple(map(row.get, DOCUMENTS_LAYOUT))
        for row in read_rows(small_data, "documents")
    ]
    # Repeat a synthetic toxic term often enough to be learned from this small corpus.
    toxic_docs = [
        (1000 + doc_id, f"grok {text[:200]} grok grok", "abuse")
        for doc_id, text, _ in documents[:60]
    ]
    labels = [(row[0], int(row in toxic_docs)) for row in documents + toxic_docs]
    corpus_dir = write_corpus(
        tmp_path,
        [*documents, *toxic_docs, *((*row, None) for row in EDGE_CASE_ROWS)],
        labels,
    )
    result = corpus_pipeline.run(spark, corpus_dir).collect()

    distinct_docs = list(
        {
            ascii_lower(text): (doc_id, text) for doc_id, text, _ in sorted(documents)
        }.values()
    )
    deduplicated_ids = {
        component for _, _, component, _ in jaccard_by_brute_force(distinct_docs)
    }
    usage_counts = Counter(row.doc_id for row in result if row.source is not None)
    assert len(deduplicated_ids) < len(distinct_docs) < len(documents)
    assert (
        len(deduplicated_ids) / 2 < len(usage_counts)
        and set(usage_counts) <= deduplicated_ids
        and set(usage_counts.values()) == {1, 2}
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in result
    )
