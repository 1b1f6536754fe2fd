"""Deobfuscation of words such as `1d10t`, `i d i o t` or `idiooot` with a noisy channel model.

The channel corrupts the intended text by substituting look-alike glyphs, inserting separators or
repeating letters. Each candidate correction is a path through a lattice, and Viterbi decoding
finds the best one under a character language model fitted on the whole corpus. The model
interpolates character 4-grams, which cover any spelling, with unigram probabilities of the most
frequent words.

Doubled letters and spaces, as in `iddiiot` or `id iot`, are common in clean text too. These covert
cases are decoded in a second pass, which adds a per-word penalty for assuming obfuscation.
"""

import math
import re
import string
import sys
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lower, make_valid_utf8, split

from spinledger.llm.corpus import text_or_empty
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import materialize, release

# The letters that each glyph may stand for.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Cyrillic and Greek homoglyphs, and the Latin letters they map to within a Latin word.
_FOREIGN_TWINS = "аекорсухѕіјαικνορυ"
_LATIN_TWINS = "aekopcyxsijaikvopu"
# Channel log-probabilities. `_STRAY` applies to a literal digit or sign adjacent to a word.
_SWAPPED = -1.5
_INSERTED = -1.0
_REPEATED = -1.0
_STRAY = -6.0
# Prior log-odds that a word is obfuscated when the only evidence is doubled letters or spaces.
_COVERT_LOG_ODDS = -3.0

# The model's symbols are a word boundary, a to z, and any other letter.
_SYMBOLS, _ORDER = 28, 4
_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
_RUNS = _SYMBOLS**_ORDER
_SYMBOL_OF_BYTE = bytes(
    string.ascii_lowercase.find(chr(byte).lower()) + 1 if byte < 128 else _SYMBOLS - 1
    for byte in range(256)
)
_SYMBOL_OF_LETTER = bytes(symbol or _SYMBOLS - 1 for symbol in _SYMBOL_OF_BYTE)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_LETTER = r"[^\W\d]"
_GLYPH = r"[\w@$!|+€]"
_JOINER = r"[-.*­​-‍]"
_OBFUSCATED_PATTERN = re.compile(
    rf"(?<!{_GLYPH})(?={_GLYPH})(?:{_GLYPH}(?:[-.*/~ ]{{1,3}}{_GLYPH}(?!{_GLYPH})){{2,}}"
    rf"|(?=[^\W\d]*+{_JOINER}*+{_GLYPH}|\w*?(\w)\1(?:\1|(\w)\2(\w)\3))"
    rf"{_GLYPH}++(?:{_JOINER}++{_GLYPH}++)*)"
)
_BLANK, _TAB = b" \t"
# Matches glyphs that may have several decodings: anything but a Latin letter, and repeated letters.
_AMBIGUOUS_GLYPH_PATTERN = re.compile(r"([^a-zß-öø-ÿ]|(?<=(.))\2)")
_END_ARCS = (("", 0, 0.0),)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)(?=\1)")
_HOMOGLYPH_CLASS = f"[{_FOREIGN_TWINS}]"
_MIXED_SCRIPT_PATTERN = re.compile(
    rf"{_HOMOGLYPH_CLASS}(?:(?<=[a-z].){_HOMOGLYPH_CLASS}*|(?<!{_HOMOGLYPH_CLASS}.){_HOMOGLYPH_CLASS}*+(?=[a-z]))"
)
_TO_LATIN = str.maketrans(_FOREIGN_TWINS, _LATIN_TWINS)
# Longer words are scored by 4-grams only, which bounds the size of the model.
_MAX_KNOWN_WORD_LENGTH = 24
_UNKNOWN = (0.0, 0.0)
_SPAN_CACHE_SIZE = 100_000
# Whole texts are buffered until they reach this many characters, then searched as one batch.
_SEARCH_BATCH_SIZE = 1 << 18
# Safe as a delimiter: it never occurs in normalised text, and no span crosses it.
_TEXT_SEPARATOR = "\N{NO-BREAK SPACE}"
_CHECKSUM_BITS = 20
_SCRAMBLER = np.uint32(0x9E3779B9)
_PACKED_MASKS = np.array([256**length - 1 for length in range(9)] + [0], np.uint64)


class _LetterBuffer:
    """A contiguous buffer of letters with vectorised operations on `[start, end)` slices."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self._text = codes.tobytes().decode("utf-32-le")
        hashed = codes * _SCRAMBLER
        self._sums = np.zeros(len(codes) + 1, np.uint32)
        np.cumsum(hashed ^ (hashed >> 15), dtype=np.uint32, out=self._sums[1:])
        padded = codes.clip(max=255).astype(np.uint8).tobytes() + bytes(8)
        self._next_eight = np.ndarray(len(codes), "<u8", padded, strides=(1,))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        return [
            self._text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def checksums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) >> (32 - _CHECKSUM_BITS)

    def packed(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack each slice into a uint64 (0 if over eight letters), clipping code points to 255."""
        return self._next_eight[starts] & _PACKED_MASKS.take(ends - starts, mode="clip")


class _Lexicon:
    """A word-to-score table with exact, vectorised lookup of buffer slices.

    Most slices never become strings: they are rejected by checksum or matched by packed key.
    """

    def __init__(self, scores: dict[str, float]):
        self._by_word = scores
        letters = _LetterBuffer(_to_code_points("".join(scores)))
        offsets = np.cumsum([0, *map(len, scores)])
        self._has_checksum = np.zeros(1 << _CHECKSUM_BITS, bool)
        self._has_checksum[letters.checksums(offsets[:-1], offsets[1:])] = True
        # NaN marks a packed key that may collide, which forces a fallback to string lookup.
        by_packed = {
            packed: scores[word] if packed and max(word) < "\xff" else math.nan
            for word, packed in zip(
                scores, letters.packed(offsets[:-1], offsets[1:]).tolist()
            )
        }
        self._packed = pd.Index(np.array(list(by_packed), np.uint64))
        self._numbers = np.array(list(by_packed.values()))

    def find(
        self, letters: _LetterBuffer, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the score of each slice, or NaN if it is not in the lexicon."""
        scores = np.full(len(starts), math.nan)
        indices = self._has_checksum.take(letters.checksums(starts, ends)).nonzero()[0]
        slots = self._packed.get_indexer(letters.packed(starts[indices], ends[indices]))
        indices = indices[slots >= 0]
        scores[indices] = self._numbers[slots[slots >= 0]]
        indices = indices[np.isnan(scores[indices])]
        fallback_words = letters.cut(starts[indices], ends[indices])
        scores[indices] = [self._by_word.get(word, math.nan) for word in fallback_words]
        return scores


class Deobfuscator:
    """Deobfuscates text using character 4-gram counts and a vocabulary of word counts.

    A word's probability is the mean of its 4-gram probability and its relative frequency.
    """

    def __init__(self, ngram_counts: np.ndarray, words: Mapping[str, int]):
        self._log_probabilities = array(
            "f", np.log(_smooth_witten_bell(ngram_counts)).ravel()
        )
        self._decoded: dict[float, dict[str, str]] = {0.0: {}, _COVERT_LOG_ODDS: {}}
        # One state per n-gram context, then one per known word prefix, which has a single incoming
        # (state, symbol) transition. `_rows` holds each state's offset into the log-probabilities.
        self._rows = array("i", range(0, _RUNS, _SYMBOLS))
        prefix_states = {}
        # For each known word's final state: the ratio of its relative frequency to its n-gram
        # probability, using the full count and the leave-one-out count.
        frequency_ratios: dict[int, tuple[float, float]] = {}
        total_words = float(ngram_counts[::_SYMBOLS].sum())
        for word, count in words.items():
            state = ngram_log_prob = 0
            for symbol in _encode_word(word):
                ngram_log_prob += self._log_probabilities[
                    ngram := self._rows[state] + symbol
                ]
                state = prefix_states.setdefault(
                    state * _SYMBOLS + symbol, len(self._rows)
                )
                if state == len(self._rows):
                    self._rows.append(ngram % _CONTEXTS * _SYMBOLS)
            ngram_log_prob += self._log_probabilities[self._rows[state]]
            scale = 1 / total_words / max(math.exp(ngram_log_prob), 1e-300)
            prev_ratio = frequency_ratios.get(state, _UNKNOWN)[0]
            frequency_ratios[state] = (
                prev_ratio + count * scale,
                prev_ratio + (count - 1) * scale,
            )
        self._entrances = np.array(list(prefix_states), int)
        # End-of-word log-probability for each state, under each of the two ratios.
        self._endings = array("d", [0.0]), array("d", [0.0])
        for state, row in enumerate(self._rows[1:], 1):
            for end_log_probs, ratio in zip(
                self._endings, frequency_ratios.get(state, _UNKNOWN)
            ):
                end_log_probs.append(
                    self._log_probabilities[row] + math.log((1 + ratio) / 2)
                )
        # A stem is a word with repeated letters collapsed. Map each stem prefix to the highest
        # log-probability of a known word with exactly that stem, or -inf if there is none.
        stem_scores: dict[str, float] = {}
        for word in words:
            stem = _REPEATED_CHAR_PATTERN.sub("", word)
            log_prob = self._likelihood(word, as_written=False)
            for end in range(1, len(stem)):
                stem_scores.setdefault(stem[:end], -math.inf)
            stem_scores[stem] = max(stem_scores.get(stem, -math.inf), log_prob)
        word_scores = {
            word: self._likelihood(word) for word, count in words.items() if count > 1
        }
        self._stems = _Lexicon(stem_scores)
        self._plain = _Lexicon(word_scores)

    def restore(self, text: bytes) -> str:
        """Return the lowercased text with every obfuscated span decoded."""
        return next(self.restore_all([text]))

    def restore_all(self, texts: Iterable[bytes]) -> Iterator[str]:
        """Deobfuscate each text. Faster than calling `restore` in a loop, as lookups are batched."""
        batch, batch_chars = [], 0
        for text in texts:
            batch.append(self._restore_overt(text))
            batch_chars += len(batch[-1]) + 1
            if batch_chars >= _SEARCH_BATCH_SIZE:
                yield from self._restore_covert(batch)
                batch, batch_chars = [], 0
        if batch:
            yield from self._restore_covert(batch)

    def decode(self, span: str, penalty: float = 0.0) -> str:
        """Return the most likely decoding of a span using the Viterbi algorithm.

        `penalty` applies once per word, however many letters are dropped. It also applies to every
        dropped space, since a long sequence of unknown words would otherwise score better merged.
        """
        transitions = self._following
        rows = self._rows
        log_probs = self._log_probabilities
        # A path's key is 2 * state, plus 1 while the current word's penalty is still pending.
        start_key = int(penalty < 0)
        paths = {start_key: (0.0, None)}
        parts = _AMBIGUOUS_GLYPH_PATTERN.split(span)
        prev_glyph = "\0"
        # Unambiguous letters are scored together, just before the next ambiguous glyph.
        for letters, glyph in zip(parts[::3], [*parts[1::3], ""]):
            arcs = (
                _get_glyph_arcs(letters[-1:] or prev_glyph, glyph)
                if glyph
                else _END_ARCS
            )
            next_paths = {}
            symbols = _encode_word(letters)
            prev_glyph = glyph
            for key, (score, backpointer) in paths.items():
                state = key >> 1
                pending = key & 1
                letters_score = 0.0
                for symbol in symbols:
                    letters_score += log_probs[rows[state] + symbol]
                    state = transitions[state * _SYMBOLS + symbol]
                for output, symbol, channel_score in arcs:
                    if symbol:
                        key = 2 * transitions[state * _SYMBOLS + symbol] + pending
                        step_score = log_probs[rows[state] + symbol]
                    elif symbol is None:
                        key = 2 * state
                        step_score = penalty if pending or not arcs[0][1] else 0.0
                    else:
                        key = start_key
                        step_score = self._endings[pending][state]
                    total = score + letters_score + channel_score + step_score
                    if key not in next_paths or total > next_paths[key][0]:
                        next_paths[key] = (total, (letters + output, backpointer))
            paths = next_paths
        reversed_outputs = []
        backpointer = paths[start_key][1]
        while backpointer:
            output, backpointer = backpointer
            reversed_outputs.append(output)
        return "".join(reversed(reversed_outputs))

    def step(
        self, state: int, symbol: int | None, as_written: bool = False
    ) -> tuple[int, float]:
        """Return the next state and a symbol's log-probability. Repeated boundaries count as one.

        A state represents the word so far, or its last three symbols once it is no longer a prefix
        of a known word. With `as_written`, leave-one-out counts are used so that an obfuscated
        word in the corpus is not evidence for its own spelling.
        """
        if symbol is None:
            return state, 0.0
        if not symbol:
            return 0, self._endings[as_written][state]
        log_prob = self._log_probabilities[self._rows[state] + symbol]
        return self._following[state * _SYMBOLS + symbol], log_prob

    def __getstate__(self) -> dict:
        """Exclude the large transition table from pickling; each task rebuilds it."""
        return {
            name: value for name, value in vars(self).items() if name != "_following"
        }

    @cached_property
    def _following(self) -> array:
        """The transition table, mapping each state and letter to the next state."""
        transitions = array("i", [0]) * (len(self._rows) * _SYMBOLS)
        table = np.asarray(transitions).reshape(-1, _SYMBOLS)
        np.add.outer(
            np.asarray(self._rows) % _CONTEXTS,
            np.arange(_SYMBOLS, dtype="i"),
            out=table,
        )
        table.put(self._entrances, np.arange(_CONTEXTS, len(self._rows), dtype="i"))
        return transitions

    def _likelihood(self, word: str, as_written: bool = True) -> float:
        state, log_prob = 0, 0.0
        for symbol in _encode_word(word):
            log_prob += self._log_probabilities[self._rows[state] + symbol]
            state = self._following[state * _SYMBOLS + symbol]
        return log_prob + self._endings[as_written][state]

    def _restore_overt(self, text: bytes) -> str:
        normalized = unicodedata.normalize(
            "NFKC", text.decode(errors="replace")
        ).lower()
        normalized = _MIXED_SCRIPT_PATTERN.sub(
            lambda m: m[0].translate(_TO_LATIN), normalized
        )
        normalized = normalized.replace("_", "-")
        return self._restore_spans(normalized, _find_obfuscated_spans(normalized), 0.0)

    def _restore_covert(self, texts: list[str]) -> list[str]:
        text = _TEXT_SEPARATOR.join(texts)
        return self._restore_spans(
            text, self._doubtful_spans(text), _COVERT_LOG_ODDS
        ).split(_TEXT_SEPARATOR)

    def _doubtful_spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the start and end offsets of each candidate span for the second pass.

        Candidates are words with a repeated letter, unknown words separated only by spaces or tabs,
        and fragments, known or not, that would be more likely if merged into one known word.
        """
        codes = _to_code_points(f".{text}.")
        letters = _build_letter_table().take(codes)
        is_letter = letters != _BLANK
        boundaries = (is_letter[1:] != is_letter[:-1]).nonzero()[0]
        starts, ends = boundaries[::2], boundaries[1::2]
        is_repeat = is_letter[1:] & (codes[1:] == codes[:-1])
        # Gap n precedes word n, and is blank if it contains only spaces or tabs.
        is_blank_gap = np.ones(len(starts) + 1, bool)
        is_blank_gap[
            starts.searchsorted(((codes != letters) & (codes != _TAB)).nonzero()[0])
        ] = False

        words = _LetterBuffer(codes[is_letter])
        offsets = np.append(0, (ends - starts).cumsum())
        word_scores = self._plain.find(words, offsets[:-1], offsets[1:])
        is_linked = is_blank_gap.copy()
        is_linked[1:-1] &= np.isnan(word_scores[1:]) & np.isnan(word_scores[:-1])
        for first, last in self._likely_joins(
            words, offsets, word_scores, is_blank_gap
        ):
            is_linked[first + 1 : last + 1] = True

        is_candidate = is_linked[:-1] | is_linked[1:]
        is_candidate[ends.searchsorted(is_repeat.nonzero()[0])] = True
        is_first = is_candidate & ~is_linked[:-1]
        is_last = is_candidate & ~is_linked[1:]
        return zip(starts[is_first].tolist(), ends[is_last].tolist())

    def _likely_joins(
        self,
        words: _LetterBuffer,
        offsets: np.ndarray,
        word_scores: np.ndarray,
        is_blank_gap: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield the first and last index of each fragment sequence that scores higher when merged.

        All candidates are extended together, one fragment at a time, while they match a prefix of
        a known stem. `word_scores` holds log-likelihoods for known words and NaN for the rest.
        """

        def score_fragments(indices: np.ndarray) -> np.ndarray:
            scores = word_scores[indices]
            is_unknown = np.isnan(scores)
            unknown = words.cut(
                offsets[indices[is_unknown]], offsets[indices[is_unknown] + 1]
            )
            scores[is_unknown] = list(map(self._likelihood, unknown))
            return scores

        # With gaps and repeats removed from the text, the stem of any merge is a slice of it.
        is_new = np.diff(words.codes, prepend=np.uint32(0)) != 0
        stems = _LetterBuffer(words.codes[is_new])
        positions = is_new.cumsum()
        starts = positions[offsets[:-1]] - 1
        ends = positions[offsets[1:] - 1]

        last_indices = np.arange(len(word_scores))
        split_scores = np.zeros(len(word_scores))
        num_gaps = 0
        while (can_extend := is_blank_gap[last_indices + 1]).any():
            last_indices = last_indices[can_extend] + 1
            split_scores = split_scores[can_extend]
            num_gaps = num_gaps + 1
            merged_scores = self._stems.find(
                stems, starts[last_indices - num_gaps], ends[last_indices]
            )
            matched = (~np.isnan(merged_scores)).nonzero()[0]
            last_indices = last_indices[matched]
            split_scores = split_scores[matched] + score_fragments(last_indices - 1)
            gain = (
                merged_scores[matched]
                + num_gaps * (_COVERT_LOG_ODDS + _INSERTED)
                - split_scores
                - score_fragments(last_indices)
            )
            for last in last_indices[gain > 0].tolist():
                yield last - num_gaps, last

    def _restore_spans(
        self, text: str, spans: Iterable[tuple[int, int]], penalty: float
    ) -> str:
        span_cache = self._decoded[penalty]
        parts = []
        cursor = 0
        for start, end in spans:
            span = text[start:end]
            if (restored := span_cache.get(span)) is None:
                if len(span_cache) >= _SPAN_CACHE_SIZE:
                    span_cache.clear()
                has_letter = any(map(str.isalpha, span))
                restored = span_cache[span] = (
                    self.decode(span, penalty) if has_letter else span
                )
            if restored != span:
                parts += text[cursor:start], restored
                cursor = end
        return "".join(parts) + text[cursor:]


def _find_obfuscated_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of every `_OBFUSCATED_PATTERN` match, using a vectorised prefilter.

    Every match has a marker before its first space, so searches skip ahead to the next marker:
    three isolated glyphs in a row, a glyph that is not a letter or follows a joiner, or a glyph
    that is tripled or begins three doubled pairs.
    """
    codes = _to_code_points(f" {text}     ")
    is_glyph, is_letter, is_joiner = (
        _build_char_class_mask(kind).take(codes) for kind in (_GLYPH, _LETTER, _JOINER)
    )
    equals_next = codes[1:] == codes[:-1]
    is_marker = ~is_letter
    is_marker[1:] |= is_joiner[:-1]
    is_marker[:-5] |= equals_next[:-4] & (
        equals_next[1:-3] | equals_next[2:-2] & equals_next[4:]
    )
    boundaries = (is_glyph[1:] != is_glyph[:-1]).nonzero()[0]
    is_isolated = boundaries[1::2] - boundaries[::2] == 1
    is_marker[
        boundaries[1:-4:2][is_isolated[:-2] & is_isolated[1:-1] & is_isolated[2:]]
    ] = True
    cursor = 0
    for marker in (is_marker & is_glyph)[1:].nonzero()[0].tolist():
        if marker >= cursor:
            if not (
                match := _OBFUSCATED_PATTERN.search(
                    text, max(text.rfind(" ", cursor, marker), cursor)
                )
            ):
                return
            yield match.span()
            cursor = match.end()


def build_lattice(span: str) -> Iterator[tuple[tuple[str, int | None, float], ...]]:
    """Return each glyph's arcs as `(output, symbol or None, channel log-odds)` tuples."""
    return map(_get_glyph_arcs, "\0" + span, span)


@lru_cache(maxsize=_SPAN_CACHE_SIZE)
def _get_glyph_arcs(
    before: str, glyph: str
) -> tuple[tuple[str, int | None, float], ...]:
    if glyph.isalpha():
        arcs = [(glyph, _encode_letter(glyph), 0.0)]
    else:
        is_digit_or_sign = glyph.isdigit() or glyph in "@$€"
        arcs = [(glyph, 0, _STRAY if is_digit_or_sign else 0.0)]
        arcs += [
            (letter, _encode_letter(letter), _SWAPPED)
            for letter in LEET_SUBSTITUTIONS.get(glyph, "")
        ]
        arcs += [] if is_digit_or_sign else [("", None, _INSERTED)]
    return (*arcs, ("", None, _REPEATED)) if glyph == before else tuple(arcs)


def fit_deobfuscator(docs: DataFrame, vocab_size: int = 30_000) -> Deobfuscator:
    """Fit the character model on the full text of every document.

    All words contribute n-grams, and the `vocab_size` most frequent are also stored whole, so the
    model's size is bounded regardless of corpus size.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SYMBOLS**_ORDER, np.int64)
        for batch in batches:
            ngrams, word_indices = _encode_ngrams(batch["word"].to_pylist())
            np.add.at(counts, ngrams, batch["count"].to_numpy()[word_indices])
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"run": ngrams, "count": counts[ngrams]})

    word = explode(split(make_valid_utf8(text_or_empty()), r"\P{L}+")).alias("word")
    words = spread(docs.select("text")).select(word).where(col("word") != "")
    vocabulary = materialize(words.groupBy(lower("word").alias("word")).count())
    eligible_words = vocabulary.where(F.length("word") <= _MAX_KNOWN_WORD_LENGTH)
    top_words = dict(eligible_words.orderBy(desc("count"), "word").take(vocab_size))
    partial_counts = vocabulary.mapInArrow(
        count_partition_ngrams, "run BIGINT, count BIGINT"
    )
    totals = partial_counts.groupBy("run").agg(F.sum("count").alias("count")).toArrow()
    release(vocabulary)
    counts = np.zeros(_SYMBOLS**_ORDER)
    counts[totals["run"].to_numpy()] = totals["count"].to_numpy()
    return Deobfuscator(counts, top_words)


def letter_runs(text: str) -> list[str]:
    """Split a text into words, defined as runs of consecutive letters."""
    return _decode_words(_build_letter_table().take(_to_code_points(text)))


@cache
def _build_char_class_mask(kind: str) -> np.ndarray:
    """Build a boolean mask of the code points in the regex character class `kind`."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    mask = np.zeros(len(codes), bool)
    for match in re.finditer(
        f"{kind}+", codes.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        mask[match.start() : match.end()] = True
    return mask


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letters to themselves and other code points to a space."""
    return np.where(
        _build_char_class_mask(_LETTER), np.arange(sys.maxunicode + 1), _BLANK
    ).astype("<u4")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _decode_words(codes: np.ndarray) -> list[str]:
    return codes.tobytes().decode("utf-32-le").split()


def _encode_letter(letter: str) -> int:
    return _SYMBOL_OF_BYTE[min(ord(letter), 255)]


def _encode_word(word: str) -> bytes:
    return word.encode("ascii", "replace").translate(_SYMBOL_OF_LETTER)


def _encode_ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer-encoded n-gram ending at each letter or word end, and its word index."""
    padded = (" " * (_ORDER - 1)).join([*words, ""]).encode()
    symbols = np.frombuffer(
        padded.translate(_SYMBOL_OF_BYTE, _CONTINUATION_BYTES), np.uint8
    )
    ngrams = np.convolve(symbols, _SYMBOLS ** np.arange(_ORDER))
    ngrams = ngrams[ngrams % _SYMBOLS**2 > 0]
    is_end = ngrams % _SYMBOLS == 0
    return ngrams, np.cumsum(is_end) - is_end


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell probabilities; contexts with many distinct successors back off more."""
    probabilities = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, _ORDER + 1):
        observed = counts.reshape(-1, *[_SYMBOLS] * order).sum(axis=0)
        num_types = np.maximum(np.count_nonzero(observed, axis=-1, keepdims=True), 1)
        probabilities = (observed + num_types * probabilities) / (
            observed.sum(axis=-1, keepdims=True) + num_types
        )
    return probabilities
