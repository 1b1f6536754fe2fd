"""Near-duplicate detection using MinHash LSH with sequential Bayesian candidate verification.

Documents whose signatures match in any band form a candidate pair. Their signatures are compared
in batches, and the pair is pruned once the posterior probability of reaching the threshold falls
below the configured miss probability (Satuluri and Parthasarathy, "Bayesian Locality Sensitive
Hashing for Fast Similarity Search", 2012). Remaining pairs are verified on their full shingle sets.

The algorithm never materializes all pairs of a bucket:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is verified against the most similar leader of its buckets. This connects
   most of a near-duplicate cluster of any size with one verification per member.
3. A passage shared by many texts creates hot buckets whose members overlap but are not connected.
   There, each member's shared shingles are counted, and members with too few to match are pruned.
   The rest are verified against the member that overlaps most with the others.
4. Buckets that still span several components are searched in bounded tiles for edges between
   those components. The bucket's largest component is not compared with itself.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from spinledger.llm.corpus import apply_row_udf, utf8_bytes
from spinledger.toolkit.graphs import connected_components
from spinledger.toolkit.joins import broadcast_if_small, lookup_join
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import (
    materialize,
    materialize_and_measure,
    scratch_folder,
    scratch_scope,
)

# Size of one id in a join's hash table.
_ID_BYTES = 32
# Odd multipliers derived from the golden ratio, for 64-bit and 32-bit hash mixing.
_MIX_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_32 = np.uint32(0x9E3779B1)
_SHINGLES_PER_STEP = 256
_LINKS_PER_TASK = 1_000_000
_LINKS = pa.schema({"source": pa.int64(), "target": pa.int64()})
_MEMBER = ["bucket", "node", "n_shingles"]
_CELL = ["bucket", "tile_a", "tile_b"]
_CELL_SCHEMA = "bucket BIGINT, tile_a BIGINT, tile_b BIGINT"


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH search parameters.

    A signature stores one byte per min-hash. With the defaults, a pair exactly at the threshold
    shares no band with probability 3e-6, and far less for more similar pairs. A bucket is *hot* if
    it has more than `crowd_tiles` tiles outside its largest component. Tiles only partition the
    work.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 42
    band_size: int = 6
    batch_size: int = 36
    miss_probability: float = 1e-6
    tile_documents: int = 512
    tile_shingles: int = 400_000
    crowd_tiles: int = 2
    seed: int = 0

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the ASCII-lowercased word n-grams. A text shorter than n words is one shingle."""
        words = text.lower().split()
        shifted = [
            words[start:] for start in range(min(self.shingle_words, len(words)))
        ]
        return set(map(b" ".join, zip(*shifted)))

    def are_similar(self, a: set[bytes], b: set[bytes]) -> bool:
        """Return whether the Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= self.threshold_percent * (
            len(a) + len(b) - overlap
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's `shingles`."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for start in range(width):
            hashes = (
                hashes ^ (hashes >> 29) ^ word_hashes[start : start + len(hashes)]
            ) * _MIX_64
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketch(self, text: bytes) -> tuple[int, bytes | None, bytes | None]:
        """Return a text's shingle count, a digest of its shingle set, and its MinHash signature."""
        if not len(hashes := self.hashes(text)):
            return 0, None, None
        keys, (multipliers, offsets) = (hashes >> 32).astype(
            np.uint32
        ), self._permutations
        min_hashes = [
            (
                keys[start : start + _SHINGLES_PER_STEP, None] * multipliers + offsets
            ).min(axis=0)
            for start in range(0, len(keys), _SHINGLES_PER_STEP)
        ]
        signature = ((np.minimum.reduce(min_hashes) * _MIX_32) >> 24).astype(np.uint8)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            signature.tobytes(),
        )

    def survivors(
        self, signatures: np.ndarray, pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned `pairs` of `signatures` row indices and their matching byte counts."""
        matches = np.zeros(len(pairs), np.int64)
        for batch_index, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, batch_index * self.batch_size : (batch_index + 1) * self.batch_size
            ]
            matches += np.count_nonzero(
                batch[pairs[:, 0]] == batch[pairs[:, 1]], axis=1
            )
            pairs = pairs[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(pairs):
                break
        return pairs, matches

    def first_met_in(
        self, band: int, signatures: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        """Return the unpruned pairs that collide in no earlier band, so each is verified once."""
        pairs, _ = self.survivors(signatures, pairs)
        band_keys = signatures.reshape(
            -1, self.bands, self.band_size
        ) @ 257 ** np.arange(self.band_size)
        for earlier_keys in band_keys.T[:band]:
            if not len(pairs):
                break
            pairs = pairs[earlier_keys[pairs[:, 0]] != earlier_keys[pairs[:, 1]]]
        return pairs

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative number of matching bytes a pair needs to pass each batch.

        Bytes match at the rate s + (1 - s) / 256 for similarity s. After m matches in n bytes, a
        uniform prior gives that rate a Beta(m + 1, n - m + 1) posterior, whose mass above t is
        P(Binomial(n + 1, t) <= m). The miss probability is split evenly across batches.
        """
        rate = min((1 + 255 * self.threshold_percent / 100) / 256, 1 - 1e-12)
        signature_length = self.bands * self.band_size
        prefix_lengths = [
            *range(self.batch_size, signature_length, self.batch_size),
            signature_length,
        ]

        def compute_posterior(n: int) -> np.ndarray:
            m = np.arange(n + 1)
            log_comb = np.array([math.log(math.comb(n + 1, k)) for k in range(n + 1)])
            return np.exp(
                log_comb + m * math.log(rate) + (n + 1 - m) * math.log1p(-rate)
            ).cumsum()

        batch_miss_probability = self.miss_probability / len(prefix_lengths)
        return [
            min(int(np.searchsorted(compute_posterior(n), batch_miss_probability)), n)
            for n in prefix_lengths
        ]

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.bands * self.band_size)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype="u4"
        )
        return multipliers | 1, offsets


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicates and return `(doc_id, n_shingles, component_id, kept)` for each row.

    `component_id` is the smallest id in the connected component, and that document is `kept`. A
    text that is null or has no words matches nothing. A row with a null id also matches nothing
    and is kept. Rows with the same id are treated as one document, which matches anything similar
    to any of its texts. Other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    sketch = apply_row_udf(
        method.sketch,
        "n_shingles BIGINT, digest BINARY, signature BINARY",
        utf8_bytes(),
    )
    destination = scratch_folder(docs.sparkSession, "near-duplicates") / "groups"
    with scratch_scope():
        sketched = spread(docs).select("doc_id", sketch.alias("sketch"))
        sketches = materialize(sketched.select("doc_id", "sketch.*"))
        nodes, duplicate_edges = _select_representatives(sketches.dropna())
        members = materialize(_find_candidate_buckets(nodes, method))
        texts = _fetch_member_texts(docs, members)
        partial_components = _find_connected_components(
            _verify_candidate_pairs(
                _select_best_leaders(members, nodes, method), texts, method
            )
        )
        is_hot_bucket = col("outside_tiles") > method.crowd_tiles
        tiled, metrics = materialize_and_measure(
            _assign_tiles(members, partial_components, method),
            crowded=count_if(is_hot_bucket),
        )
        if metrics["crowded"]:
            eligible_members = materialize(
                _prune_bucket_members(tiled.filter(is_hot_bucket), texts, method)
            )
            leader_pairs = _select_best_leaders(
                eligible_members.filter("is_apart"), nodes, method
            )
            partial_components = _find_connected_components(
                _verify_candidate_pairs(leader_pairs, texts, method).union(
                    partial_components
                )
            )
            members = (
                tiled.filter(~is_hot_bucket)
                .select(_MEMBER)
                .union(eligible_members.select(_MEMBER))
            )
            tiled = _assign_tiles(members, partial_components, method)
        remaining_edges = _verify_candidate_pairs(
            _remaining_pairs(tiled, nodes, method), texts, method
        )
        components = _find_connected_components(
            duplicate_edges.union(partial_components).union(remaining_edges)
        )

        component = coalesce("component", "doc_id")
        groups = lookup_join(
            sketches, components.toDF("doc_id", "component"), "doc_id"
        ).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(groups, destination.path)


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` keeps, with all their columns."""
    duplicates = find_near_duplicate_groups(docs, method).filter(~col("kept"))
    duplicate_ids = _build_id_lookup(duplicates, "doc_id")
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


def _build_id_lookup(rows: DataFrame, *columns: str) -> DataFrame:
    ids, metrics = materialize_and_measure(
        rows.select(*columns).distinct(), count=count("*")
    )
    return broadcast_if_small(ids, metrics["count"] * len(columns) * _ID_BYTES)


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components, first running union-find on bounded partitions to save passes."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}
        for batch in batches:
            for edge in zip(*batch.to_pydict().values()):
                target, source = sorted(
                    _find_root(parents, endpoint) for endpoint in edge
                )
                if source != target:
                    parents[source] = target
        yield pa.record_batch(
            [list(parents), [_find_root(parents, node) for node in parents]], _LINKS
        )

    edges, metrics = materialize_and_measure(edges, count=count("*"))
    partitioned = edges.repartition(1 + metrics["count"] // _LINKS_PER_TASK)
    return connected_components(
        partitioned.mapInArrow(contract_edges, edges.schema.toNullable())
    )


def _find_root(parents: dict[int, int], node: int) -> int:
    """Return a node's union-find root, applying path halving."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _select_representatives(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one `node` per distinct shingle set, and the edges from its duplicates to it."""
    nodes = materialize(
        sketches.groupBy("digest", "n_shingles", "signature").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    duplicated_nodes = nodes.filter(col("copies") > 1).select("digest", "node")
    edges = lookup_join(sketches, duplicated_nodes, "digest", "inner").select(
        "doc_id", "node"
    )
    return nodes, edges.toDF("source", "target")


def _find_candidate_buckets(nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return the members and `leader` of non-singleton buckets. `bucket % bands` is the band."""
    band, band_size = col("band"), method.band_size
    band_hash = shiftrightunsigned(
        xxhash64(substring("signature", band * band_size + 1, band_size)), 12
    )
    banded = nodes.withColumn("band", explode(lit(list(range(method.bands))))).select(
        (band_hash * method.bands + band).alias("bucket"), "node", "n_shingles"
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    return lookup_join(
        banded, buckets.filter(col("n") > 1).drop("n"), "bucket", "inner"
    )


def _fetch_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    texts = docs.select(col("doc_id").alias("node"), utf8_bytes().alias("text"))
    return materialize(
        texts.join(_build_id_lookup(members, "node"), "node", "semi").distinct()
    )


def _select_best_leaders(
    members: DataFrame, nodes: DataFrame, method: MinHash
) -> DataFrame:
    """Pair each node with its most similar unpruned leader, if any, in a cell of its own."""

    @arrow_udf("bigint")
    def count_matches(
        node_signatures: pa.Array, leader_signatures: pa.Array
    ) -> pa.Array:
        signatures = np.vstack(
            [
                _to_signature_matrix(node_signatures, method),
                _to_signature_matrix(leader_signatures, method),
            ]
        )
        pairs, matches = method.survivors(
            signatures, np.arange(2 * len(node_signatures)).reshape(2, -1).T
        )
        return pa.array(
            np.bincount(pairs[:, 0], matches, len(node_signatures)).astype(np.int64)
        )

    signatures = nodes.select("node", "signature")
    pairs = (
        members.filter(col("node") != col("leader")).select("node", "leader").distinct()
    )
    pairs = lookup_join(
        lookup_join(pairs, signatures, "node"),
        signatures.toDF("leader", "leading"),
        "leader",
    )
    best_pairs = (
        pairs.select(
            "node", "leader", count_matches("signature", "leading").alias("matches")
        )
        .groupBy("node")
        .agg(F.max(struct("matches", "leader")).alias("best"))
        .filter(col("best.matches") > 0)
    )
    leader = col("best.leader")
    node_row = struct("node", array(leader).alias("partners"))
    leader_row = struct(leader.alias("node"), array().alias("partners"))
    cells = best_pairs.select(
        "node", "node", "node", inline(array(node_row, leader_row))
    )
    return cells.toDF(*_CELL, "node", "partners").withColumn("component", col("node"))


def _prune_bucket_members(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return the members that could match another component in their bucket, with its `leader`.

    Sets of sizes a and b reach the threshold t if they share t (a + b) / (1 + t) shingles. A set's
    overlap with all other components combined thus gives an upper bound (`reach`) on the size of
    any match. A match must also have at least t * a shingles, so pruning never loses an edge.
    """
    size = col("n_shingles")
    max_match_size = col("reach")
    threshold_percent = method.threshold_percent
    candidates = (
        lookup_join(
            members, _count_shared_shingles(members, texts, method), "node", "inner"
        )
        .filter(100 * col("shared") >= threshold_percent * size)
        .withColumn(
            "reach",
            (100 + threshold_percent) * col("shared") / threshold_percent - size,
        )
    )
    bucket_stats = candidates.groupBy("bucket").agg(
        F.min(size).alias("smallest"),
        F.max(struct(max_match_size, "node", "component")).alias("centre"),
    )
    in_other_component = (col("component") != col("centre.component")).alias("is_apart")
    return (
        lookup_join(candidates, bucket_stats, "bucket")
        .filter(max_match_size >= col("smallest"))
        .select(*_MEMBER, col("centre.node").alias("leader"), in_other_component)
    )


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Count each member's shingles that also occur in another component, as `(node, shared)`."""
    hashes = apply_row_udf(
        lambda text: method.hashes(text).view(np.int64), "ARRAY<BIGINT>", "text"
    )
    shingles = texts.join(
        _build_id_lookup(members, "node", "component"), "node"
    ).select("node", "component", explode(hashes).alias("shingle"))
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared_shingles = _build_id_lookup(
        shingles.groupBy("shingle").agg(is_shared).filter("is_shared"), "shingle"
    )
    counts = shingles.join(shared_shingles, "shingle", "semi").groupBy("node").count()
    return materialize(counts.toDF("node", "shared"))


def _remaining_pairs(tiled: DataFrame, nodes: DataFrame, method: MinHash) -> DataFrame:
    """Return the unpruned pairs that share a bucket but not a component, by cell (tile pair)."""

    def find_candidates(cell: pa.Table) -> pa.Table:
        bucket, tile_a, tile_b = (cell[name][0].as_py() for name in _CELL)
        node, component, tile, size = (
            cell[name].to_numpy()
            for name in ("node", "component", "tile", "n_shingles")
        )
        a = np.flatnonzero(tile == tile_a)[:, None]
        b = np.flatnonzero(tile == tile_b)
        min_size = np.minimum(size[a], size[b])
        max_size = np.maximum(size[a], size[b])
        rows, columns = np.nonzero(
            (component[a] != component[b])
            & ((tile_a != tile_b) | (a < b))
            & (100 * min_size >= method.threshold_percent * max_size)
        )
        signatures = _to_signature_matrix(cell["signature"], method)
        pairs = np.column_stack([a[rows, 0], b[columns]])
        pairs = method.first_met_in(bucket % method.bands, signatures, pairs)
        paired_indices = np.unique(pairs)
        offsets = np.append(np.searchsorted(pairs[:, 0], paired_indices), len(pairs))
        partners = pa.ListArray.from_arrays(offsets, node[pairs[:, 1]])
        candidates = cell.select([*_CELL, "node", "component"]).take(paired_indices)
        return candidates.append_column("partners", partners)

    tile = col("tile")
    other_tile = col("other_tile")
    first_tile = when(tile < 0, 0).otherwise(-col("inside_tiles"))
    return (
        lookup_join(tiled, nodes.select("node", "signature"), "node")
        .withColumn(
            "other_tile", explode(sequence(first_tile, col("outside_tiles") - 1))
        )
        .withColumns(
            {"tile_a": least(tile, other_tile), "tile_b": greatest(tile, other_tile)}
        )
        .select(*_CELL, "node", "component", "tile", "n_shingles", "signature")
        .groupBy(*_CELL)
        .applyInArrow(
            find_candidates,
            f"{_CELL_SCHEMA}, node BIGINT, component BIGINT, partners ARRAY<BIGINT>",
        )
    )


def _assign_tiles(
    members: DataFrame, components: DataFrame, method: MinHash
) -> DataFrame:
    """Assign each member of a multi-component bucket to a `tile` with bounded load.

    Tiles of a bucket's largest component are numbered down from -1, and the others up from 0.
    """
    component = coalesce("component", "node").alias("component")
    members = lookup_join(members, components, "node").select(*_MEMBER, component)
    min_doc_load = method.tile_shingles // method.tile_documents

    def count_tiles(load: Column) -> Column:
        return ceil(load / method.tile_shingles)

    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum(greatest("n_shingles", lit(min_doc_load))).alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "component")).alias("largest"),
            F.sum("load").alias("load"),
        )
        .filter(col("load") > col("largest.load"))
        .select(
            "bucket",
            col("largest.component").alias("inside"),
            count_tiles(col("largest.load")).alias("inside_tiles"),
            count_tiles(col("load") - col("largest.load")).alias("outside_tiles"),
        )
    )
    inside_tile = -1 - pmod(xxhash64("node"), "inside_tiles")
    outside_tile = pmod(xxhash64("node"), "outside_tiles")
    tile = when(col("component") == col("inside"), inside_tile).otherwise(outside_tile)
    return lookup_join(members, unresolved_buckets, "bucket", "inner").withColumn(
        "tile", tile
    )


def _verify_candidate_pairs(
    cells: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return a forest of `(source, target)` edges.

    Pairs already connected by earlier edges in the same cell are skipped.
    """

    def generate_edges(cell: list[dict]) -> Iterator[dict]:
        shingle_sets = defaultdict(list)
        component_by_node = {}
        parents = {}
        for row in cell:
            shingle_sets[row["node"]].append(method.shingles(row["text"]))
            component_by_node[row["node"]] = row["component"]

        for row in cell:
            for partner in row["partners"]:
                edge = component_by_node[row["node"]], component_by_node[partner]
                target, source = sorted(
                    _find_root(parents, endpoint) for endpoint in edge
                )
                if source != target and any(
                    method.are_similar(a, b)
                    for a in shingle_sets[row["node"]]
                    for b in shingle_sets[partner]
                ):
                    parents[source] = target
                    yield {"source": source, "target": target}

    def verify_cell(cell: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(generate_edges(cell.to_pylist())), _LINKS)

    cells_with_text = lookup_join(cells, texts, "node")
    return cells_with_text.groupBy(*_CELL).applyInArrow(
        verify_cell, "source BIGINT, target BIGINT"
    )


def _to_signature_matrix(signatures: pa.Array, method: MinHash) -> np.ndarray:
    flattened = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8)
    return flattened.reshape(-1, method.bands * method.band_size)
