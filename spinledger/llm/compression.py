"""Quality filtering that flags documents with compression ratios outside the range of normal prose.

The compression ratio is the Zstandard size divided by the UTF-8 size. Repetition lowers it, and
noise such as encoded binary data raises it. Longer prose compresses better, so the accepted band
depends on document length. Fixed-size chunks are also checked, to catch documents whose repetitive
and random sections would average out to a normal ratio.

Bands are fitted to the corpus: each is centred on the median ratio for its length, with a width
based on the median absolute deviation (MAD). Both statistics are robust to low-quality documents
as long as those are a minority.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, log, log2, when, xxhash64

from spinledger.llm.corpus import apply_row_udf, utf8_bytes
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import materialize, release

SYMBOLS = b"#*$%&|<>"

# (length in bytes, min ratio, max ratio) for prose at compression level 3.
# Fitted bands are clipped to these, which are also the fallback for a corpus too small to fit.
PROSE_BANDS = (
    (64, 0.50, 1.25),
    (256, 0.36, 1.00),
    (1024, 0.26, 0.77),
    (4096, 0.21, 0.70),
    (16384, 0.18, 0.64),
    (65536, 0.16, 0.60),
)

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, n_bytes BIGINT, ratio DOUBLE, chunk_ratios ARRAY<DOUBLE>"
)
# Bucket lengths and ratios so the histogram size is independent of the document count.
_STEPS_PER_DOUBLING, _RATIO_DIGITS = 4, 3
# The spread is the MAD scaled to estimate the standard deviation of a normal distribution.
_SPREAD_PER_DEVIATION = 1.4826
_LEAST_SPREAD = 0.005


@dataclass(frozen=True)
class CompressionBands:
    """Filter thresholds. Ratio limits are interpolated between `bands` entries by log length.

    A fitted band extends `spreads_below` and `spreads_above` scaled MADs from its median, which is
    computed over at least `min_texts` documents. The upper margin is wider because names, numbers
    and rare words raise the ratio of good prose.
    """

    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1024
    max_bad_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50
    spreads_below: float = 3.5
    spreads_above: float = 7.0
    min_texts: int = 50

    def limits(self, length: int) -> tuple[float, float]:
        """Return the minimum and maximum acceptable ratios for a text of `length` bytes."""
        lengths, lower, upper = zip(*self.bands)
        log_len = np.log(max(length, 1))
        knots = np.log(lengths)
        return float(np.interp(log_len, knots, lower)), float(
            np.interp(log_len, knots, upper)
        )


def classify_by_compression(
    docs: DataFrame, rules: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return each row's `doc_id`, word counts, compression ratio and filter result.

    `base_failed` flags documents with too few words, or too many words in repeated trigrams.
    `reason` is the first failed rule, or null if the document is `kept`. Null or empty text has
    zero counts and a null ratio, and fails as too short. Bands are fitted to all distinct texts
    that are not `base_failed`. Every row is classified regardless of its ID, and other columns are
    ignored. The text column is never shuffled.
    """

    def compute_metrics(text: bytes) -> tuple:
        return *_compute_word_stats(text), *_compute_compression_ratios(text, rules)

    metrics_df = materialize(
        spread(docs.select("doc_id", "text"))
        .select(
            "doc_id",
            xxhash64("text"),
            apply_row_udf(compute_metrics, _METRICS_SCHEMA, utf8_bytes()),
        )
        .toDF("doc_id", "digest", "measures")
        .select("doc_id", "digest", "measures.*")
    )
    is_short = col("n_words") < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    fitted_rules, (lower, upper) = _fit_limits(
        metrics_df.filter(~(is_short | is_repetitive)), rules
    )
    evaluated_df = metrics_df.withColumns(
        {
            "lowest_ratio": _limit_by_length(fitted_rules, 1),
            "highest_ratio": _limit_by_length(fitted_rules, 2),
            "n_chunks": F.size("chunk_ratios").cast("bigint"),
            "n_repetitive_chunks": _count_chunks(lambda ratio: ratio < lower),
            "n_incompressible_chunks": _count_chunks(lambda ratio: ratio > upper),
        }
    )
    n_bad_chunks = col("n_repetitive_chunks") + col("n_incompressible_chunks")
    reason = (
        when(is_short, "too_short")
        .when(is_repetitive, "repeated_words")
        .when(col("ratio") < col("lowest_ratio"), "repetitive")
        .when(col("ratio") > col("highest_ratio"), "incompressible")
        .when(n_bad_chunks > rules.max_bad_chunk_share * col("n_chunks"), "bad_chunks")
    )
    return evaluated_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (is_short | is_repetitive).alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "ratio",
        "n_chunks",
        "n_repetitive_chunks",
        "n_incompressible_chunks",
    )


def _fit_limits(
    metrics_df: DataFrame, rules: CompressionBands
) -> tuple[CompressionBands, tuple[float, float]]:
    """Fit the document-level bands and the lower and upper ratio limits for chunks."""
    df = materialize(
        metrics_df.select("digest", "n_bytes", "ratio", "chunk_ratios").distinct()
    )
    bucket = F.round(log2("n_bytes") * _STEPS_PER_DOUBLING)
    doc_hist = _histogram(
        df.filter("n_bytes > 0").select(bucket, F.round("ratio", _RATIO_DIGITS))
    )
    chunk_hist = _histogram(df.select(explode("chunk_ratios")))
    n_chunked_docs = df.filter(col("n_bytes") >= rules.chunk_bytes).count()
    release(df)
    chunk_limits = rules.limits(rules.chunk_bytes)
    if n_chunked_docs >= rules.min_texts:
        ratios, counts = chunk_hist
        median = _weighted_median(ratios, counts)
        mad = _weighted_median(abs(ratios - median), counts)
        chunk_limits = _compute_band_limits(rules.chunk_bytes, median, mad, rules)
    if doc_hist[-1].sum() < rules.min_texts:
        return rules, chunk_limits
    return replace(rules, bands=_fit_bands(*doc_hist, rules)), chunk_limits


def _histogram(df: DataFrame) -> np.ndarray:
    """Collect the distinct rows and their counts as an array of columns, with the counts last."""
    col_names = [f"value{i}" for i in range(len(df.columns))]
    value_counts = df.toDF(*col_names).groupBy(col_names).count().collect()
    return np.array(value_counts, float).reshape(-1, len(col_names) + 1).T


def _fit_bands(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray, rules: CompressionBands
) -> tuple[tuple[int, float, float], ...]:
    """Merge adjacent length buckets into bins of at least `min_texts` and fit a band per bin."""
    bin_masks, bin_start = [], buckets.min()
    for bucket in np.unique(buckets):
        mask = (bin_start <= buckets) & (buckets <= bucket)
        if min(counts[mask].sum(), counts[buckets > bucket].sum()) >= rules.min_texts:
            bin_masks.append(mask)
            bin_start = bucket + 1
    bin_masks.append(bin_start <= buckets)

    def compute_bin_medians(values: np.ndarray) -> list[float]:
        return [_weighted_median(values[mask], counts[mask]) for mask in bin_masks]

    bin_centres = compute_bin_medians(buckets)
    medians = _median_filter(np.pad(compute_bin_medians(ratios), 1, "edge"))
    raw_mads = compute_bin_medians(
        abs(ratios - np.interp(buckets, bin_centres, medians))
    )
    mads = np.maximum(raw_mads, _median_filter(np.pad(raw_mads, 1, "reflect")))
    lengths = [round(2 ** (centre / _STEPS_PER_DOUBLING)) for centre in bin_centres]
    bands = [
        (n, *_compute_band_limits(n, *stats, rules))
        for n, *stats in zip(lengths, medians, mads)
    ]

    def extrapolate(
        band: tuple[int, float, float], length: int
    ) -> tuple[int, float, float]:
        """Extend a band beyond the observed lengths, widening it with the configured limits."""
        lower_scale, upper_scale = np.divide(
            rules.limits(length), np.maximum(rules.limits(band[0]), 1e-9)
        )
        limits = np.clip(
            [band[1] * min(lower_scale, 1), band[2] * max(upper_scale, 1)],
            *rules.limits(length),
        )
        return length, *limits.tolist()

    shorter = [
        extrapolate(bands[0], length)
        for length, *_ in rules.bands
        if length < lengths[0]
    ]
    longer = [
        extrapolate(bands[-1], length)
        for length, *_ in rules.bands
        if length > lengths[-1]
    ]
    return *shorter, *bands, *longer


def _compute_band_limits(
    length: int, median: float, mad: float, rules: CompressionBands
) -> tuple[float, float]:
    scaled_mad = max(_SPREAD_PER_DEVIATION * mad, _LEAST_SPREAD)
    limits = (
        median - rules.spreads_below * scaled_mad,
        median + rules.spreads_above * scaled_mad,
    )
    return tuple(np.clip(limits, *rules.limits(length)).tolist())


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


def _median_filter(values: np.ndarray) -> np.ndarray:
    """Apply a three-point median filter to smooth out a bin dominated by near-duplicates."""
    return np.median([values[:-2], values[1:-1], values[2:]], axis=0)


def _limit_by_length(rules: CompressionBands, limit_idx: int) -> Column:
    """Express `rules.limits(n_bytes)` as a column. `limit_idx` is 1 for lower and 2 for upper."""
    length = col("n_bytes")
    limit = when(length <= rules.bands[0][0], rules.bands[0][limit_idx])
    for left, right in zip(rules.bands, rules.bands[1:]):
        slope = float((right[limit_idx] - left[limit_idx]) / np.log(right[0] / left[0]))
        limit = limit.when(
            length <= right[0], left[limit_idx] + slope * log(length / left[0])
        )
    return limit.otherwise(rules.bands[-1][limit_idx])


def _count_chunks(predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter("chunk_ratios", predicate)).cast("bigint")


def _compute_word_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    word_bytes = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(word_bytes.decode(errors="replace")),
        len(word_bytes) - len(word_bytes.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_trigrams(words),
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _compute_compression_ratios(text: bytes, rules: CompressionBands) -> tuple:
    """Return the byte length, overall compression ratio and per-chunk ratios.

    The last chunk may overlap the previous one so that all chunks are the same size.
    """
    compress = zstandard.ZstdCompressor(
        level=rules.level, write_content_size=False
    ).compress
    size = rules.chunk_bytes
    offsets = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) >= size
        else []
    )
    chunk_ratios = [
        len(compress(text[offset : offset + size])) / size for offset in offsets
    ]
    return len(text), len(compress(text)) / len(text) if text else None, chunk_ratios
