"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from spinledger.llm.corpus import read_table
from spinledger.toolkit.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, stored, with_conflicting_columns
from tests.llm.test_near_dedup import brute_force_duplicate_groups
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(spark, test_data, tmp_path_factory):
    """Write the smallest sample plus edge cases, duplicates and potentially conflicting columns."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    sample_dir = str(test_data / "sf0.001")
    docs = with_conflicting_columns(read_table(spark, sample_dir, "documents"))
    edge_cases = [
        (1000 + doc_id, text, source) for doc_id, text, source in EDGE_CASE_ROWS
    ] + [(None, "No id.")]
    near_duplicates_df = docs.filter("n_chars > 2000").selectExpr(
        "doc_id + 2000 AS doc_id", "text || ' x' AS text"
    )
    for extra_df in (
        docs.filter("doc_id < 20"),
        near_duplicates_df,
        documents(spark, edge_cases),
    ):
        docs = docs.unionByName(extra_df, allowMissingColumns=True)
    docs.coalesce(2).write.parquet(str(output_dir / "documents.parquet"))
    read_table(spark, sample_dir, "labels").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return output_dir


def test_each_stage_processes_full_output_of_previous_stage(
    spark, data_dir, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == read_table(spark, sf_dir, "documents").dtypes
            stage_inputs.append(collect_sorted_rows(docs, "doc_id", "text"))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, str(data_dir)), "doc_id", "round_trip"
    )
    _, filtered, exact_deduped, near_deduped, mixed = stage_inputs

    labels = stored(data_dir, "labels", "doc_id", "quality")
    assert sum(
        quality == (doc_id in dict(filtered)) for doc_id, quality in labels
    ) >= 0.95 * len(labels)
    last_row_by_text = {
        (text or "").encode().lower(): (doc_id, text) for doc_id, text in filtered
    }
    assert Counter(exact_deduped) == Counter(last_row_by_text.values()) and len(
        exact_deduped
    ) < len(filtered)
    groups = brute_force_duplicate_groups(
        [row for row in exact_deduped if row[0] is not None], 5
    )
    dropped_ids = {doc_id for doc_id, _, _, is_kept in groups if not is_kept}
    assert dropped_ids and near_deduped == [
        row for row in exact_deduped if row[0] not in dropped_ids
    ]
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert encoded == [(doc_id, True) for doc_id, _ in mixed]


def test_every_stage_handles_empty_input(spark, data_dir):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(data_dir)))
        assert docs.isEmpty()
