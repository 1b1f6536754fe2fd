"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from spinledger.llm import near_dedup, queries
from spinledger.llm.near_dedup import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import documents, generate_text, stored
from tests.support import collect_sorted_rows


def brute_force_duplicate_groups(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size, 0) + 1)
        return {tuple(words[start : start + shingle_size]) for start in starts} - {()}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in shingles}
    for (a, first), (b, second) in itertools.combinations(shingles.items(), 2):
        if first and 0.8 <= len(second) / len(first) <= 1.25 and group[a] != group[b]:
            overlap = len(first & second)
            if 100 * overlap >= 80 * (len(first) + len(second) - overlap):
                low, high = sorted((group[a], group[b]))
                group = {
                    doc_id: low if label == high else label
                    for doc_id, label in group.items()
                }
    return sorted((n, len(shingles[n]), group[n], group[n] == n) for n in shingles)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.random()}"
    return " ".join(words)


def test_sample_groups_match_brute_force(spark, corpus_dir):
    expected = brute_force_duplicate_groups(
        stored(corpus_dir, "documents", "doc_id", "text"), 4
    )
    assert (
        collect_sorted_rows(queries.near_duplicates(spark, str(corpus_dir))) == expected
    )


@pytest.mark.parametrize("crowd_tiles", [2, 1000])
def test_skewed_buckets_near_threshold_match_brute_force(spark, crowd_tiles):
    rng = random.Random(0)
    base_text = generate_text(1, 100)
    texts = [
        apply_random_edits(base_text, rng.choice([1, 2, 2, 3]), rng) for _ in range(150)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=generate_text(2),
    )
    texts += [
        f"{generate_text(3, 70)} {generate_text(100 + n, 5 + n)}" for n in range(40)
    ] + [generate_text(4)] * 30
    # A Jaccard similarity of 8/10 is exactly at the threshold; 8/11 is below it.
    texts += [
        " ".join(f"{x}{n}" for n in range(length))
        for x, length in zip("aabb", (12, 14, 12, 15))
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))

    minhash = MinHash(tile_documents=16, crowd_tiles=crowd_tiles)
    groups_df = find_near_duplicate_groups(documents(spark, rows), minhash)
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(rows, 5)


def test_skips_pairwise_comparison_for_texts_sharing_only_a_passage(spark, monkeypatch):
    def remaining_pairs_spy(tiled_df, *args, original=near_dedup._remaining_pairs):
        assert tiled_df.isEmpty()
        return original(tiled_df, *args)

    # Two texts match if together they add at most 25 words to the passage's 100 shingles.
    passage = " ".join(f"common{i}" for i in range(104))
    suffixes = [" ".join(f"own{n}x{i}" for i in range(44 - n % 40)) for n in range(400)]
    rows = [(n, f"{passage} {suffix}") for n, suffix in enumerate(suffixes)]
    monkeypatch.setattr(near_dedup, "_remaining_pairs", remaining_pairs_spy)
    actual = collect_sorted_rows(
        find_near_duplicate_groups(documents(spark, rows), MinHash(crowd_tiles=0))
    )
    assert actual == brute_force_duplicate_groups(rows, 5)
    assert sum(not is_kept for *_, is_kept in actual) == 16 * 10 - 1


def test_batches_prune_dissimilar_pairs_early_and_keep_pairs_at_threshold():
    minhash = MinHash(shingle_words=1)
    words = [str(number) for number in range(100_000)]

    def get_unpruned_match_counts(overlap):
        starts = [(first, first + 90 - overlap) for first in range(0, 99_000, 200)]
        texts = [
            " ".join(words[start : start + 90]) for pair in starts for start in pair
        ]
        signatures = np.array(
            [list(minhash.sketch(text.encode())[2]) for text in texts]
        )
        return minhash.survivors(signatures, np.arange(len(texts)).reshape(-1, 2))[1]

    match_counts = get_unpruned_match_counts(80)
    assert len(match_counts) == 495 and match_counts.mean() / 252 == pytest.approx(
        0.8, abs=0.01
    )
    assert match_counts.std() == pytest.approx((252 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert (
        len(get_unpruned_match_counts(50)) == 0
        and minhash.least_matches[0] > 0.35 * minhash.batch_size
    )


def test_keeps_blank_texts_and_null_ids_and_filters_by_doc_id(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (2, text_b),
        (3, text_b + " more"),
    ]
    docs = documents(spark, [*rows, (None, text_a), (7, None), (8, ""), (9, " ")])
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        docs.filter("(doc_id IN (2, 3)) IS NOT TRUE")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
