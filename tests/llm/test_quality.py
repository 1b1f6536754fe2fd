"""Tests for the kernel-based quality classifier."""

import zlib

import numpy as np
import pytest

from spinledger.llm import queries
from spinledger.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    fit_isotonic_curve,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, stored

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    scale = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(scale, 20_000, seed=0)(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / scale) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.04
    )


def test_isotonic_calibration_pools_non_monotonic_bins():
    scores, positive_rates = fit_isotonic_curve(
        [(0.0, 4, 0), (0.4, 1, 1), (0.8, 3, 1), (1.0, 5, 5)]
    )
    assert list(scores) == pytest.approx([0, 0.7, 1]) and list(positive_rates) == [
        0,
        0.5,
        1,
    ]


def test_distributed_fit_solves_global_ridge_regression(spark):
    # Simulate low-quality documents with uppercase text and exclamation marks.
    rows = [
        (n, generate_text(n).upper().replace(" ", "!! ") if n % 3 else generate_text(n))
        for n in range(10, 70)
    ]
    label_rows = [(n, int(n % 3 == 0)) for n, _ in rows]
    labels_df = spark.createDataFrame(
        label_rows * 2 + [(None, 1), (0, None), (1, 7), (999, 1)], LABELS_SCHEMA
    )
    docs = documents(spark, rows + EDGE_CASE_ROWS + [(None, "no id")] * 2)
    model = fit_quality_model(docs, labels_df, n_features=32, penalty=0.5)

    features = model.features(
        np.array([document_statistics(text.encode()) for _, text in rows])
    )
    residuals = features @ model.weights - [label for _, label in label_rows]
    assert (features.T @ residuals + 0.5 * model.weights)[:-1] == pytest.approx(
        0, abs=1e-8
    )
    scored = docs.select("doc_id", model.score()).collect()
    assert len(scored) == 72 and all(0 <= score <= 1 for _, score in scored)
    assert set(label_rows) <= {(doc_id, int(score >= 0.5)) for doc_id, score in scored}


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    scores = documents(spark, EDGE_CASE_ROWS).select(model.score()).collect()
    assert {score for (score,) in scores} == {0.5}


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(stored(sample_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, str(sample_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    is_correct = [row.predicted == labels[row.doc_id] for row in held_out_rows]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.98
