"""Tests for secret scanning. All credentials are fake and come from a seeded generator."""

import hashlib
import random
import re
import string

from spinledger.llm import queries
from spinledger.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, stored, write_documents

BASELINE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def made_up(seed, length=36):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_baseline_spans(text):
    spans = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, pattern, group, min_length in BASELINE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, span in sorted(spans, key=lambda item: item[0])]


def test_baseline_spans_match_regex_search_and_are_always_reported(
    spark, corpus_dir, tmp_path
):
    fragments = [
        "TOKEN",
        "api_key",
        "ſecret",
        "secret",
        "=",
        ": ",
        "'",
        "AKIA",
        "0" * 9,
        "ab12" * 4,
        "🌙",
        " ",
    ]
    rng = random.Random(0)
    rows = stored(corpus_dir, "documents", "doc_id", "text")
    rows += [
        (-number, "".join(rng.choices(fragments, k=60))) for number in range(10, 400)
    ]
    texts = dict(rows)

    actual = queries.secret_scan(spark, str(write_documents(tmp_path, rows))).collect()
    assert len(actual) == len(rows)
    for row in actual:
        spans = find_baseline_spans(texts[row.doc_id])
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASELINE_RULES
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
        assert row.doc_id < 0 or row.spans == ",".join(spans)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_text = f"token={made_up(1)} ghp_{made_up(2)}"
    live_text = f"token={made_up(3)} ghp_{made_up(4)}"
    rows = [
        (doc_id, example_text, owner) for doc_id, owner in enumerate(["a", "b", None])
    ]
    rows += [(doc_id, live_text, "a") for doc_id in range(10, 40)]
    rows += [
        (50, f"password=changeme {made_up(5)} ThisIsJustAVeryLongClassName2", "b")
    ] * 2
    actual = sorted(scan_secrets(documents(spark, rows)).collect())

    def summarize_findings(row):
        return [(f.kind, f.verdict, f.repositories, f.owners) for f in row.findings]

    assert len(actual) == len(rows) and actual[-1] == actual[-2]
    assert summarize_findings(actual[0]) == [("assign", "example", 3, 3)]
    assert summarize_findings(actual[3]) == [
        ("assign", "live", 30, 1),
        ("vendor", "live", 30, 1),
    ]
    assert summarize_findings(actual[-1]) == [
        ("assign", "weak", 1, 1),
        ("random", "live", 1, 1),
    ]


def test_empty_input_and_edge_case_rows_have_no_findings(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
    actual = scan_secrets(documents(spark, [*EDGE_CASE_ROWS, (None, None)])).collect()
    assert [row.findings for row in actual] == [[]] * 11
