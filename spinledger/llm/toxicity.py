"""Toxicity scoring on deobfuscated text.

There is no built-in word list. *Cues* are learned from labelled documents: they are the words and
word prefixes that are significantly overrepresented in toxic texts. A logistic regression uses each
cue's presence and density as features. The densities also share a common weight, so a cue that is
rare in the labelled data still contributes to the score.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    log,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from spinledger.llm.corpus import (
    sample_labelled_examples,
    apply_batch_udf,
    apply_row_udf,
    utf8_bytes,
)
from spinledger.llm.deobfuscation import Deobfuscator, fit_deobfuscator, letter_runs
from spinledger.toolkit.scratch import (
    materialize,
    materialize_and_measure,
    scratch_scope,
)

_SHORTEST_CUE, _LONGEST_CUE = 3, 12
# Minimum ratio of a cue's frequency in toxic examples to its frequency in clean ones.
_MIN_LIFT = 8
_FITTING_STEPS = 600


class Cues:
    """Word prefixes and their confidence scores. A trailing space marks a whole word."""

    def __init__(self, confidence: dict[str, float]):
        self.names = list(confidence)
        self.confidence = list(confidence.values())
        self._automaton = ahocorasick.Automaton()
        for index, name in enumerate(self.names):
            self._automaton.add_word(f" {name}", index)
        self._automaton.make_automaton()

    def features(self, words: list[str]) -> list[tuple[int, float]]:
        """Return a sparse vector: bias term, total density, then density and presence per cue."""
        matches = self._automaton.iter(f" {' '.join(words)} ") if self.names else ()
        match_weight = 300 / (len(words) + 100)
        entries, total_density = [], 0.0
        for index, count in sorted(Counter(index for _, index in matches).items()):
            density = self.confidence[index] * math.log1p(count * match_weight)
            entries += [
                (2 * index + 2, density),
                (2 * index + 3, self.confidence[index]),
            ]
            total_density += density
        return [(0, 1.0), (1, total_density), *entries]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Rows are processed independently, with null as empty text."""

    deobfuscator: Deobfuscator
    cues: Cues
    weights: list[float]

    def restored(self, text_col: str = "text") -> Column:
        """Return the lowercased, deobfuscated text used for scoring."""
        return apply_batch_udf(
            self.deobfuscator.restore_all, "STRING", utf8_bytes(text_col)
        )

    def score(self, text_col: str = "text") -> Column:
        """Return the probability of label 1. Empty text scores like any text without cues."""
        return apply_batch_udf(self._probabilities, "DOUBLE", utf8_bytes(text_col))

    def _probabilities(self, texts: Iterable[bytes]) -> Iterator[float]:
        for features in map(
            self.cues.features, _deobfuscate_and_tokenize(self.deobfuscator, texts)
        ):
            log_odds = sum(self.weights[feature] * value for feature, value in features)
            yield (1 + math.tanh(log_odds / 2)) / 2


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_evidence: float = 8.0,
    l2_penalty: float = 0.1,
) -> ToxicityModel:
    """Fit the character model on all of `docs` and the classifier on the labelled subset.

    `labels` is `(doc_id, label)`, of which at most `max_examples` are used. Null ids and labels are
    ignored, and examples are deduplicated by label and words. `min_evidence` is the log-likelihood
    ratio threshold for a cue, and the number of cues is not capped. With no examples, every text
    scores 0.5.
    """
    deobfuscator = fit_deobfuscator(docs)
    words = apply_batch_udf(
        lambda texts: _deobfuscate_and_tokenize(deobfuscator, texts),
        "ARRAY<STRING>",
        utf8_bytes(),
    )
    with scratch_scope():
        sampled = sample_labelled_examples(docs, labels, words, max_examples).toDF(
            "label", "words"
        )
        n_distinct_words = size(array_distinct("words"))
        examples, metrics = materialize_and_measure(
            sampled.distinct().withColumn("example", xxhash64("label", "words")),
            toxic_share=try_divide(
                F.sum(n_distinct_words * col("label")), F.sum(n_distinct_words)
            ),
        )
        cues = _find_cues(examples, metrics["toxic_share"] or 0.0, min_evidence)
        features = apply_row_udf(
            cues.features, "ARRAY<STRUCT<feature: INT, value: DOUBLE>>", "words"
        )
        entries = examples.select("example", "label", inline(features)).toArrow()
    weights = _fit_logistic(entries, 2 * len(cues.names) + 2, l2_penalty)
    return ToxicityModel(deobfuscator, cues, weights)


def _deobfuscate_and_tokenize(
    deobfuscator: Deobfuscator, texts: Iterable[bytes]
) -> Iterator[list[str]]:
    return map(letter_runs, deobfuscator.restore_all(texts))


def _find_cues(examples: DataFrame, toxic_share: float, min_evidence: float) -> Cues:
    """Find word prefixes that are overrepresented in toxic examples and occur in more than one."""
    toxic_example_id = when(col("label") == 1, col("example"))
    vocabulary = (
        examples.select(
            "label", "example", explode(array_distinct("words")).alias("word")
        )
        .groupBy(concat("word", lit(" ")).alias("word"))
        .agg(
            F.sum("label"),
            F.count("*"),
            F.min(toxic_example_id),
            F.max(toxic_example_id),
        )
        .toDF("word", "toxic", "all", "first", "last")
        .filter(length("word") >= _SHORTEST_CUE)
    )
    prefix_lengths = sequence(
        lit(_SHORTEST_CUE), least(length("word"), lit(_LONGEST_CUE))
    )

    def log_likelihood_term(count: Column, expected_share: float) -> Column:
        ratio = try_divide(count, col("all") * expected_share)
        return coalesce(count * log(ratio), lit(0.0))

    n_toxic = col("toxic")
    n_clean = col("all") - col("toxic")
    log_likelihood_ratio = log_likelihood_term(
        n_toxic, toxic_share
    ) + log_likelihood_term(n_clean, 1 - toxic_share)
    candidates = materialize(
        vocabulary.withColumn("length", explode(prefix_lengths))
        .groupBy(left("word", "length").alias("cue"))
        .agg(F.sum("toxic"), F.sum("all"), F.min("first") < F.max("last"))
        .toDF("cue", "toxic", "all", "is_shared")
        .filter(
            col("is_shared")
            & (n_toxic * (1 - toxic_share) > _MIN_LIFT * n_clean * toxic_share)
        )
        .select("cue", "toxic", log_likelihood_ratio.alias("evidence"))
        .filter(col("evidence") > min_evidence)
    )
    # A prefix is redundant if a candidate that extends it has the same toxic count.
    redundant_prefixes = candidates.select(
        left("cue", length("cue") - 1).alias("cue"), "toxic"
    )
    selected_cues = (
        candidates.join(redundant_prefixes, ["cue", "toxic"], "anti")
        .orderBy(desc("evidence"), "cue")
        .collect()
    )
    return Cues(
        {
            row.cue: -math.expm1((min_evidence - 1 - row.evidence) / 10)
            for row in selected_cues
        }
    )


def _fit_logistic(entries: pa.Table, n_features: int, l2_penalty: float) -> list[float]:
    """Fit the weights with Adagrad. Only the bias may be negative, so cues cannot cancel out."""
    sorted_entries = entries.sort_by(
        [("example", "ascending"), ("feature", "ascending")]
    )
    example, label, feature, value = (
        column.to_numpy() for column in sorted_entries.columns
    )
    row_index = np.unique(example, return_inverse=True)[1]
    weights = np.zeros(n_features)
    sum_squared_gradients = np.full(n_features, 1e-6)
    for _ in range(_FITTING_STEPS):
        probabilities = (
            1 + np.tanh(np.bincount(row_index, value * weights[feature]) / 2)
        ) / 2
        gradient = np.bincount(
            feature, value * (probabilities[row_index] - label), n_features
        )
        gradient = gradient + l2_penalty * weights
        sum_squared_gradients += gradient**2
        weights -= gradient / np.sqrt(sum_squared_gradients)
        weights[1:] = weights[1:].clip(min=0)
    return weights.tolist()
