"""Secret scanning that classifies candidates by how widely they occur across the corpus.

Regex detectors find candidate values, which are hashed before leaving the task. Distinct
repositories and owners are then counted per hash. A value shared by many owners is treated as a
copied example. A high-entropy value confined to one owner, in any number of repositories, is
probably a live credential.
"""

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from spinledger.llm.corpus import apply_row_udf, utf8_bytes
from spinledger.toolkit.joins import lookup_join
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import materialize


class Detector(NamedTuple):
    """A secret regex and the minimum length of its value (the capture group, or the full match)."""

    kind: str
    pattern: str
    min_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
)
# Published token formats, passwords in URLs, and finally a catch-all for long token-like strings.
EXTRA_DETECTORS = (
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\w\s+/=]+)-----END [A-Z ]+-----",
    ),
    Detector("web_token", r"eyJ(?<![\w-]...)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Detector("vendor", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Detector("vendor", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Detector("vendor", r"sk_live_[A-Za-z0-9]{16,}"),
    Detector("vendor", r"AIza[\w-]{35}"),
    Detector("bearer", r"Bearer ([\w.~+/-]{16,}=*)"),
    Detector("address", r"://[^\s:/@]+:([^\s:/@]+)@", 8),
    Detector("random", r"(?<![\w+/-])[\w+/-]{24,}={0,2}"),
)
_BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]
_COMPILED_DETECTORS = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, pattern, min_length in BASE_DETECTORS + EXTRA_DETECTORS
]
_PLACEHOLDER = re.compile(
    r"(?i)example|sample|dummy|change_?me|your[_-]|password|xxxx|12345|abcde"
)
_CHARACTER_RUN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_CANDIDATES_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, digest: BINARY, looks_live: BOOLEAN>>"


def scan_secrets(
    docs: DataFrame,
    owner: Column | str = "source",
    repository: Column | str = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 20,
) -> DataFrame:
    """Return each row's `doc_id` and its `findings`, sorted by start offset, then detector order.

    A finding is `(kind, start, end, verdict, repositories, owners)`. Its span covers the full match
    in zero-based code points, end exclusive. The verdict is `example` if the value has at least
    `min_example_owners` owners, or multiple owners and at least `min_example_repos` repositories.
    Otherwise it is `live` for a high-entropy, non-placeholder value and `weak` for the rest. Base
    detector matches are always reported; extra detector matches are reported only if live.

    Null or empty text has no findings. Nulls count as one owner, and as one repository per owner.
    Duplicate rows each get their findings but do not inflate the counts. Other columns are ignored.
    """
    df = docs.select("doc_id", "text", owner, repository).toDF(
        "doc_id", "text", "owner", "repo"
    )
    scanned = materialize(
        spread(df).select(
            monotonically_increasing_id().alias("row_no"),
            "doc_id",
            "owner",
            "repo",
            apply_row_udf(find_candidates, _CANDIDATES_TYPE, utf8_bytes()).alias(
                "candidates"
            ),
        )
    )
    candidates = scanned.select("*", posexplode("candidates")).select(
        "row_no", "owner", "repo", "pos", "col.*"
    )
    n_owners = col("owners")
    n_repos = col("repositories")
    is_example = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (n_repos >= min_example_repos)
    )
    verdict = (
        when(is_example, "example").when(col("looks_live"), "live").otherwise("weak")
    )
    finding = struct("kind", "start", "end", "verdict", n_repos, n_owners).alias(
        "finding"
    )
    findings = (
        lookup_join(candidates, count_repositories_and_owners(candidates), "digest")
        .withColumn("verdict", verdict)
        .filter(col("kind").isin(_BASE_KINDS) | (col("verdict") == "live"))
        .groupBy("row_no")
        .agg(sort_array(collect_list(struct("pos", finding))).finding.alias("findings"))
    )
    return scanned.join(findings, "row_no", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Return `(digest, repositories, owners)`, aggregating in stages to avoid skew on hot keys."""
    return (
        candidates.select("digest", "owner", "repo")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
    )


def find_candidates(content: bytes) -> list[tuple]:
    """Return candidates by start offset. Extra detectors skip spans overlapping earlier matches."""
    text = content.decode(errors="replace")
    candidates, match_mask = [], bytearray(len(text))
    for kind, pattern, min_length in _COMPILED_DETECTORS:
        for match in pattern.finditer(text):
            value, (start, end) = match[pattern.groups], match.span()
            if len(value) < min_length or (
                kind == "random" and not _looks_random(value)
            ):
                continue
            if kind in _BASE_KINDS or match_mask.find(1, start, end) < 0:
                match_mask[start:end] = b"\1" * (end - start)
                digest = hashlib.blake2b(value.encode(), digest_size=16).digest()
                candidates.append((kind, start, end, digest, _looks_live(value)))
    return sorted(candidates, key=lambda candidate: candidate[1])


def _looks_random(value: str) -> bool:
    """Return whether uppercase, lowercase and digits alternate more than in names and paths."""
    is_mixed = (
        value != value.lower()
        and value != value.upper()
        and any(map(str.isdigit, value))
    )
    return is_mixed and len(_CHARACTER_RUN.findall(value)) * 3 >= len(value)


def _looks_live(value: str) -> bool:
    """Return whether a value has high Shannon entropy for its length and is not a placeholder."""
    char_freqs = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(freq * math.log2(freq) for freq in char_freqs)
    return entropy >= 0.75 * min(math.log2(len(value)), 4) and not _PLACEHOLDER.search(
        value
    )
