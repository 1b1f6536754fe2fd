"""SentencePiece encoding and decoding, using a suffix array to match vocabulary pieces.

Each task concatenates the distinct words of a batch and builds a suffix array. Two binary searches
per piece find its occurrences, which form the edges of a lattice. The edges are sorted by position
and relaxed, vectorised across all words.

For a unigram model, each edge is weighted by its piece's score and the result is the Viterbi path.
For a BPE model, an edge is valid only if its piece is compatible with the previous one, meaning
that BPE encodes their concatenation as the same two pieces. A sequence is the BPE encoding if and
only if all adjacent pairs are compatible (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023), so exactly one path remains.

The `sentencepiece` library is only used to load the model file and apply its normalisation.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from spinledger.llm.corpus import text_or_empty

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Per-task memory limits: how much text is split into words, and how much is indexed, at a time.
_BATCH_BYTES = 2 << 20
_INDEX_CHARACTERS = 1 << 18
# Per-worker cache limits: token ids by word, and BPE compatibility by pair of pieces.
_KNOWN_WORD_BYTES = 24 << 20
_MEMO_SLOTS = 4_194_301


class PieceCodec:
    """Column expressions for a SentencePiece model, loaded from `TOKENIZER_DIR` by default.

    Nulls propagate, empty text encodes to an empty array, and long texts are never truncated. Each
    value is processed independently, so other columns and duplicate rows do not affect the result.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        broadcast = spark.sparkContext.broadcast({"file": path.read_bytes()})

        def get_model() -> PieceModel:
            """Lazily load the model into the broadcast value, so its caches outlive each task."""
            if "model" not in broadcast.value:
                broadcast.value["model"] = PieceModel(broadcast.value["file"])
            return broadcast.value["model"]

        self._model = get_model

    def encode(self, text: Column) -> Column:
        """Encode text as token ids. Control strings such as `<s>` are treated as ordinary text."""
        get_model = self._model

        @arrow_udf("ARRAY<INT>")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(get_model().encode, _split_batches(batches))

        return encode_udf(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids, dropping control pieces and treating null or invalid ids as unknown."""
        get_model = self._model

        @arrow_udf("STRING")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return get_model().decode(ids)

        return decode_udf(ids)

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of token `ids` and `round_trip`, true if they decode back to the text."""
        get_model = self._model

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = get_model().encode(texts)
            round_trip = pc.equal(get_model().decode(ids), texts).fill_null(True)
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        @arrow_udf("ids ARRAY<INT>, round_trip BOOLEAN")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(encode_and_verify, _split_batches(batches))

        return encode_udf(make_valid_utf8(text))


def encode_documents(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Return `(doc_id, ids, round_trip, n_tokens)` per row, in order. Null text counts as empty."""
    encoded = docs.select(
        "doc_id", codec.encode_checked(text_or_empty()).alias("encoded")
    )
    n_tokens = F.size("encoded.ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "encoded.*", n_tokens)


class PieceModel:
    """Worker-side SentencePiece vocabulary with batch encoding and decoding."""

    def __init__(self, model_proto: bytes):
        self.processor = model = SentencePieceProcessor(model_proto=model_proto)
        self.unknown = model.unk_id()
        self.start = len(model)
        pieces = [model.id_to_piece(index) for index in range(len(model))]
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self.ids = np.array(
            sorted(
                (
                    i
                    for i in range(len(model))
                    if not any(check(i) for check in special_checks)
                ),
                key=pieces.__getitem__,
            ),
            np.int32,
        )
        self.score_of = {
            pieces[index]: model.get_score(index) for index in self.ids.tolist()
        }
        self.names = [piece if piece in self.score_of else "" for piece in pieces] + [
            ""
        ]
        self.lengths = np.array([len(piece) or 1 for piece in self.names], np.int32)
        min_score = min(self.score_of.values())
        self.scores = np.array(
            [self.score_of.get(piece, min_score - 10) for piece in self.names]
        )
        self.lowest = np.array(list(self.score_of))
        self.highest = np.strings.ljust(self.lowest, self.lengths.max(), chr(0x10FFFF))
        self.spans_words = any(SPACE in piece.lstrip(SPACE) for piece in self.score_of)
        self.is_bpe = not _supports_nbest(model)

        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_ids = (
            None if self.unknown in byte_ids else np.array(byte_ids, np.int32)
        )
        surfaces = [piece.replace(SPACE, " ").encode() for piece in self.names]
        for byte, index in enumerate(byte_ids):
            surfaces[index] = bytes([byte])
        surfaces[self.unknown] = model.decode([self.unknown]).encode()
        self.surfaces = pa.array(surfaces)
        adds_space = model.normalize("a").startswith(SPACE)
        self.opens_with_space = [
            adds_space and piece.startswith(SPACE) for piece in self.names
        ]
        self._memo = np.full(_MEMO_SLOTS, -1)
        self._known_words = pa.array([], "str")
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalized = pa.array(
            [self.processor.normalize(text.as_py() or "") for text in texts], "str"
        )
        if not self.spans_words:
            delimited = pc.replace_substring(normalized, SPACE, f" {SPACE}")
            normalized = pc.replace_substring(delimited, f"{SPACE} ", SPACE)
        words = pc.split_pattern(normalized, " ")
        distinct = words.flatten().dictionary_encode()
        encoded = self._ids_of(distinct.dictionary).take(distinct.indices)
        offsets = encoded.offsets.take(words.offsets)
        return pa.ListArray.from_arrays(offsets, encoded.values, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added by normalisation."""
        tokens = ids.flatten().fill_null(self.unknown).to_numpy()
        tokens = np.where((tokens >= 0) & (tokens < self.start), tokens, self.unknown)
        offsets = _offsets(ids.value_lengths().fill_null(0).to_numpy())
        surfaces = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(tokens), mask=ids.is_null()
        )

        def to_str(joined: bytes | None, offset: int) -> str | None:
            if not joined:
                return None if joined is None else ""
            while not self.surfaces[tokens[offset]].as_py():
                offset += 1
            return joined[self.opens_with_space[tokens[offset]] :].decode(
                errors="replace"
            )

        return pa.array(
            map(to_str, pc.binary_join(surfaces, b"").to_pylist(), offsets), pa.string()
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding only those missing from the cache."""
        # Build the hash table from the batch's words, since they are the smaller side.
        batch_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(batch_indices >= 0)
        is_new = indices < 0
        new_words = words.filter(is_new)
        chunks = _slice_by_size(new_words, pc.utf8_length(new_words), _INDEX_CHARACTERS)
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_words, chunks)])
        indices = np.where(
            is_new, len(self._known_ids) + np.cumsum(is_new) - 1, indices
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _KNOWN_WORD_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one space-delimited text. Delimiters match no piece and are dropped."""
        joined = " ".join([*words.to_pylist(), ""])
        text = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        path = self._relax(len(text), *self._edges(text))
        ends = np.flatnonzero((path >= 0) & (text != ord(" ")))
        ends, ids = self._spell_out_unknown(text, ends, path[ends])
        word_starts = _offsets(pc.utf8_length(words).to_numpy() + 1)
        return pa.ListArray.from_arrays(np.searchsorted(ends, word_starts), ids)

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and token id of every piece match and unknown character."""
        depth = int(self.lengths.max())
        order = build_suffix_array(text, depth)
        padded = np.append(text, np.zeros(depth, np.uint32))
        suffixes = np.ndarray(len(text), f"U{depth}", padded, strides=padded.strides)[
            order
        ]
        first = np.searchsorted(suffixes, self.lowest)
        counts = np.searchsorted(suffixes, self.highest, "right") - first
        ids = np.repeat(self.ids, counts)
        starts = order[
            np.arange(len(ids)) + np.repeat(first - _offsets(counts)[:-1], counts)
        ]

        is_unknown = np.ones(len(text), bool)
        is_unknown[starts[self.lengths[ids] == 1]] = False
        unknown = np.flatnonzero(is_unknown)
        return np.append(starts, unknown), np.append(
            ids, np.full(len(unknown), self.unknown, "i4")
        )

    def _relax(self, size: int, starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the id of the best-path piece ending at each character, or -1 if there is none.

        The text is split into segments at positions that no edge crosses. Edges are sorted by their
        start offset within the segment, so each step relaxes all segments at once.
        """
        ends = starts + self.lengths[ids]
        max_ends = np.arange(size + 1)
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == np.arange(size + 1)
        boundaries = np.flatnonzero(is_boundary)
        depths = (np.arange(size) - np.repeat(boundaries[:-1], np.diff(boundaries)))[
            starts
        ]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )

        best_scores = np.full(size + 1, -np.inf)
        best_ids = np.full(size + 1, self.start, np.int32)
        for depth, edges in enumerate(
            np.split(order, np.cumsum(np.bincount(depths))[:-1])
        ):
            start = starts[edges]
            end = ends[edges]
            piece = ids[edges]
            if self.is_bpe:
                is_best = self._stay_apart(
                    best_ids[start] if depth else self.start, piece
                )
            else:
                path_scores = self.scores[piece] + (best_scores[start] if depth else 0)
                is_best = path_scores > best_scores[end]
                best_scores[end[is_best]] = path_scores[is_best]
            best_ids[end[is_best]] = piece[is_best]

        path = np.full(size, -1, np.int32)
        positions = boundaries[1:]
        while len(positions):
            path[positions - 1] = best_ids[positions]
            positions = positions - self.lengths[best_ids[positions]]
            positions = positions[~is_boundary[positions]]
        return path

    def _stay_apart(
        self, left_ids: np.ndarray | int, right_ids: np.ndarray
    ) -> np.ndarray:
        """Check each pair of pieces for BPE compatibility, using a fixed-size cache."""
        pairs = np.multiply(left_ids, len(self.names), dtype=np.int64) + right_ids
        entries = self._memo[pairs % _MEMO_SLOTS]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            valid = [
                self._merges_to(*divmod(pair, len(self.names)))
                for pair in new_pairs.tolist()
            ]
            new_entries = 2 * new_pairs + valid
            self._memo[new_pairs % _MEMO_SLOTS], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return (entries & 1).astype(bool)

    def _merges_to(self, left_id: int, right_id: int) -> bool:
        if right_id == self.unknown:
            return True
        expected = [
            piece for piece in (self.names[left_id], self.names[right_id]) if piece
        ]
        symbols = list("".join(expected))
        while len(symbols) >= max(len(expected), 2):
            scores = [
                self.score_of.get(a + b, -np.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(scores)) == -np.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == expected

    def _spell_out_unknown(
        self, text: np.ndarray, ends: np.ndarray, ids: np.ndarray
    ) -> tuple:
        """Apply byte fallback to unknown characters, or collapse each run if it is unsupported."""
        is_unknown = ids == self.unknown
        if self.byte_ids is None:
            continues_run = (
                is_unknown & np.roll(is_unknown, 1) & (np.diff(ends, prepend=-2) == 1)
            )
            return ends[~continues_run], ids[~continues_run]
        code_points = text[ends[is_unknown]]
        counts = np.ones(len(ids), int)
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        byte_values = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, counts)
        ids[np.repeat(is_unknown, counts)] = self.byte_ids[byte_values]
        return np.repeat(ends, counts), ids


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first `depth` characters.

    Each pass packs as many ranks from the previous pass as fit into one integer sort key.
    """
    ranks = np.cumsum(np.bincount(text) > 0)[text]
    prefix_length = 1
    while True:
        bits = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = min(63 // bits, -(-depth // prefix_length))
        keys = np.zeros(len(text), np.int64)
        for index in range(ranks_per_key):
            shifted_ranks = ranks[index * prefix_length :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)


def _supports_nbest(model: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        return bool(model.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


def _slice_by_size(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Split into one or more slices. Each may exceed `limit` by less than its last value's size."""
    slice_numbers = _offsets(sizes.fill_null(0).to_numpy())[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_numbers)) + 1), len(values)]
    return (values[start:end] for start, end in zip(boundaries, boundaries[1:]))


def _split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield from _slice_by_size(texts, pc.binary_length(texts), _BATCH_BYTES)
