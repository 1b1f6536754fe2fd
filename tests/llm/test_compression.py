"""Tests for quality filtering by compression ratio bands. All low-quality text is synthetic."""

import base64
import random

from spinledger.llm import queries, queries_sql
from spinledger.llm.compression import CompressionBands, classify_by_compression
from tests.llm.corpus import documents, generate_text, run_sql, stored
from tests.support import assert_tables_equal, collect_sorted_rows


def random_text(num_words):
    rng = random.Random(num_words)
    return " ".join(
        base64.b64encode(rng.randbytes(18)).decode() for _ in range(num_words)
    )


def repetitive_text(num_words):
    return " ".join(
        f"the-same-long-catalogue-entry-once-more-{i}" for i in range(num_words)
    )


def test_word_counts_match_reference_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.WORD_COUNTS, corpus_dir)
    actual = queries.compression_quality(spark, str(corpus_dir)).toArrow()
    assert_tables_equal(actual.select(range(7)), expected)
    assert not any(row["kept"] and row["base_failed"] for row in actual.to_pylist())


def test_bands_do_not_reject_high_quality_samples(spark, sample_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in stored(sample_dir, "labels", "doc_id", "quality")
        if quality
    }
    result_df = queries.compression_quality(spark, str(sample_dir))
    assert high_quality_ids.isdisjoint(
        row.doc_id for row in result_df.filter("NOT (kept OR base_failed)").collect()
    )


def test_assigns_expected_rejection_reasons(spark):
    cases = [
        *[
            (generate_text(num_words, num_words), None)
            for num_words in (50, 300, 50_000)
        ],
        (None, "too_short"),
        (generate_text(1, 30) + " " + generate_text(1, 30), "repeated_words"),
        (repetitive_text(200), "repetitive"),
        (random_text(200), "incompressible"),
        (repetitive_text(200) + " " + random_text(300), "bad_chunks"),
    ]
    result_df = classify_by_compression(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = [(n, reason, reason is None) for n, (_, reason) in enumerate(cases)]
    assert collect_sorted_rows(result_df, "doc_id", "reason", "kept") == expected


def test_corpus_band_rejects_noisy_text_that_passes_base_rules(spark):
    def generate_noisy_text(seed, num_words):
        rng = random.Random(seed)
        return " ".join(
            word + 3 * rng.choice("#$%")
            for word in generate_text(seed, num_words).split()
        )

    clean_rows = [(n, generate_text(n, 200 + 4 * n)) for n in range(400)]
    duplicate_rows = [(n, generate_text(0, 700)) for n in range(400, 900)]
    noisy_rows = [
        (-num_words, generate_noisy_text(num_words, num_words))
        for num_words in (300, 700, 1200)
    ]
    result_df = classify_by_compression(
        documents(spark, clean_rows + duplicate_rows + noisy_rows)
    )
    rejected = result_df.filter("NOT kept").collect()
    assert {row.doc_id: row.reason for row in rejected} == {
        n: "repetitive" for n, _ in noisy_rows
    }
    assert all(row.n_repetitive_chunks == row.n_chunks > 0 for row in rejected)


def test_limits_decrease_with_length_then_plateau():
    limits = [CompressionBands().limits(4**power) for power in range(12)]
    assert limits == sorted(limits, reverse=True) and limits[-1] == limits[-2]


def test_handles_empty_input_null_ids_and_duplicates(spark):
    assert classify_by_compression(documents(spark, [])).collect() == []
    result_df = classify_by_compression(documents(spark, [(None, "")] * 2))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "ratio", "kept")
        == [(None, 0, None, False)] * 2
    )
