"""A quality classifier: Gaussian-kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, "Random Features for Large-Scale Kernel Machines", 2007)
approximate the kernel with a fixed number of cosines. Each partition computes partial sums of the
normal equations, and the driver solves the aggregated system, whose size is independent of the
data. Isotonic regression on the leave-one-out scores calibrates ridge scores into probabilities.
"""

import math
import operator
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, stddev_pop

from spinledger.llm.corpus import sample_labelled_examples, apply_row_udf, utf8_bytes
from spinledger.toolkit.scratch import release

STATISTICS = (
    "log_words",
    "log_word_bytes",
    "byte_entropy",
    "distinct_word_share",
    "echoed_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in charset for byte in range(256)]
        for charset in (
            string.ascii_uppercase,
            string.digits,
            ".,;:?'\"()-",
            "!#$%&*+/<=>@\\^_|~",
        )
    ],
    dtype=float,
)
# Floor the standard deviation so that low-variance statistics do not amplify small differences.
_MIN_SPREAD = 0.1
_CALIBRATION_STEP = 0.01


def document_statistics(text: bytes) -> list[float]:
    """Compute `STATISTICS` over the full text. Return all zeros if it has no words."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return [
        math.log(len(words)),
        math.log(len(text) / len(words)),
        float(-nonzero_freqs @ np.log2(nonzero_freqs)),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (len(words) - 1 - len(set(zip(words, words[1:])))) / len(words),
        1 - len(set(lines)) / len(lines),
        *(_BYTE_CLASSES @ byte_freqs).tolist(),
    ]


@dataclass(frozen=True)
class FourierFeatures:
    """Random features for the kernel exp(-d^2 / 2), where d is the distance in units of `scale`."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, scale: np.ndarray, n_features: int, seed: int) -> "FourierFeatures":
        """Sample `n_features` features for a kernel with one length scale per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = rng.standard_normal((len(scale), n_features)) / scale[:, None]
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into features, appending a 1 for the intercept."""
        cosines = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier: feature map, ridge weights and calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Predict the probability of label 1. Null or empty text uses all-zero statistics."""

        @arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            statistics = np.array([document_statistics(text.as_py()) for text in texts])
            raw_scores = (
                self.features(statistics.reshape(-1, len(STATISTICS))) @ self.weights
            )
            return pa.array(
                np.interp(raw_scores, self.ridge_scores, self.probabilities)
            )

        return predict_probability(utf8_bytes(text))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    n_features: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on up to `max_examples` documents with a `(doc_id, label)` row in `labels`.

    `bandwidth` is the kernel's length scale, in standard deviations of each statistic. Null ids and
    labels are ignored, and rows are not deduplicated. With no examples, every text scores 0.5.
    """
    statistics = apply_row_udf(document_statistics, "ARRAY<DOUBLE>", utf8_bytes())
    examples = sample_labelled_examples(docs, labels, statistics, max_examples)
    stddev_exprs = [
        stddev_pop(col("features")[index]) for index in range(len(STATISTICS))
    ]
    stddevs = [
        max(value or 0.0, _MIN_SPREAD)
        for value in examples.select(stddev_exprs).first()
    ]
    features = FourierFeatures.draw(bandwidth * np.array(stddevs), n_features, seed)
    gram, moments = _compute_normal_equations(examples, features)
    # Regularise the intercept just enough to keep the system solvable with no examples.
    # Avoid LU solvers: OpenBLAS can deadlock in them once the process has launched Spark.
    eigvals, eigvecs = np.linalg.eigh(
        gram + np.diag([penalty] * n_features + [penalty * 1e-3])
    )
    inverse = (eigvecs / eigvals) @ eigvecs.T
    weights = inverse @ moments
    curve = fit_isotonic_curve(
        _compute_leave_one_out_histogram(examples, features, weights, inverse)
    )
    release(examples)
    return QualityModel(features, weights, *curve)


def fit_isotonic_curve(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to `(score, examples, positives)` bins by pooling adjacent violators.

    Returns each pool's mean score and positive rate, for use as interpolation points.
    """
    pools = []
    for score, n_examples, n_positives in sorted(bins):
        pool = np.array([score * n_examples, n_positives, n_examples], float)
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, n_positives, n_examples = np.array(pools or [[0.0, 0.5, 1.0]]).T
    return score_sums / n_examples, n_positives / n_examples


def _to_statistics_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, ...]:
    """Compute `Z.T @ Z` and `Z.T @ y` by summing one partial matrix per partition element-wise."""
    size = len(features.phases) + 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            rows = np.column_stack(
                [features(_to_statistics_matrix(batch["features"])), batch["label"]]
            )
            sums += rows.T @ rows
        cells = np.flatnonzero(np.triu(sums))
        yield pa.record_batch({"cell": cells, "value": sums.ravel()[cells]})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "cell BIGINT, value DOUBLE"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    total = upper + np.triu(upper, 1).T
    return total[:-1, :-1], total[:-1, -1]


def _compute_leave_one_out_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Return a histogram of leave-one-out scores as `(score, examples, positives)` bins."""

    @arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        rows = features(_to_statistics_matrix(statistics))
        leverage = ((rows @ inverse) * rows).sum(axis=1)
        scores = (rows @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(
            np.round(scores.clip(-1, 2) / _CALIBRATION_STEP) * _CALIBRATION_STEP
        )

    scored = examples.select(
        score_leave_one_out("features", "label").alias("score"), "label"
    )
    return list(
        map(tuple, scored.groupBy("score").agg(count("*"), F.sum("label")).collect())
    )
