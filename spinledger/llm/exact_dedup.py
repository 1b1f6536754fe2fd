"""Incremental exact deduplication of a document folder using stateful streaming.

One stream records each row's digest and *locator* (file path and row index). A second keeps each
digest's row count and the id and locator of the retained row in RocksDB, with no state expiry.
Text is never stored in the state. To guard against hash collisions, rows that share a digest are
fetched by locator and compared byte for byte.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from spinledger.llm.corpus import packed, text_or_empty
from spinledger.session import fallback_settings
from spinledger.sources.tables import empty_table
from spinledger.toolkit.folders import UNLIMITED_FILE_AGE, Folder
from spinledger.toolkit.joins import broadcast_if_small, lookup_join
from spinledger.toolkit.scratch import materialize_and_measure

_LOCATOR_TYPE = "STRUCT<file: STRING, position: BIGINT>"
_OCCURRENCE_SCHEMA = f"doc_id BIGINT, locator {_LOCATOR_TYPE}, digest BINARY"
_STATE_SCHEMA = f"digest BINARY, keeper STRUCT<doc_id: BIGINT, locator: {_LOCATOR_TYPE}>, group_size BIGINT"
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every state store preallocates megabytes of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z only, using the much faster `lower` when the text is all ASCII."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return unhex(sha2(text, 256))


class DuplicateIndex:
    """An index of duplicate groups among the Parquet documents at `source`, stored in `folder`.

    Texts are duplicates if they are identical after `normalize`, with null treated as empty. Each
    group retains the row with the largest `doc_id`; null ids sort lowest, and ties go to the last
    row in storage order. Files may be added to `source` at any time but must not be modified.
    A new instance on the same `folder` resumes from the existing checkpoints.
    """

    def __init__(
        self,
        source: str,
        folder: Folder,
        normalize: Callable[[Column], Column] = ascii_lower,
        digest: Callable[[Column], Column] = sha256,
        batch_bytes_per_core: int = 1 << 30,
    ):
        self.spark = folder.spark
        self.source = source
        self.folder = folder
        self.schema = self.spark.read.parquet(source).schema
        self._content = normalize(text_or_empty())
        self._digest = digest(self._content)
        self._batch_bytes = (
            batch_bytes_per_core * self.spark.sparkContext.defaultParallelism
        )

    def catch_up(self) -> None:
        """Ingest new files exactly once, in size-limited micro-batches."""
        # A streaming source cannot be a single file, but can be a glob matching only that file.
        parent, slash, name = self.source.rstrip("/").rpartition("/")
        docs = self._follow(f"{parent}{slash}{{{name}}}", self.schema)
        occurrences = docs.select(
            col("doc_id").cast("bigint"), _locator(docs), self._digest.alias("digest")
        )
        self._run(
            occurrences.writeStream.option("path", self._path("sightings")), "sightings"
        )

        state = (
            self._follow(self._path("sightings"), _OCCURRENCE_SCHEMA)
            .groupBy("digest")
            .agg(*_dedup_aggregates())
        )
        with fallback_settings(self.spark, _ROCKSDB_STATE_CONFIG):
            self._run(
                state.writeStream.outputMode("update").foreachBatch(self._store),
                "state",
            )

    def decisions(self) -> DataFrame:
        """Return `(doc_id, keep_id, group_size, kept, digest, locator)` for every ingested row."""
        latest_groups = (
            self._read("groups", _STATE_SCHEMA, recursiveFileLookup=True)
            .groupBy("digest")
            .agg(
                F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size")
            )
        )
        candidates = lookup_join(
            self._read("sightings", _OCCURRENCE_SCHEMA), latest_groups, "digest"
        )
        return self._confirmed(candidates).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the source documents with all columns, dropping duplicates among ingested rows."""
        duplicates, metrics = materialize_and_measure(
            self.decisions().filter(~col("kept")).select("locator"),
            size=F.sum(_estimate_row_bytes()),
        )
        docs = self._documents()
        packed_docs = packed(docs, locator=_locator(docs))
        deduped = packed_docs.join(
            broadcast_if_small(duplicates, metrics["size"]), "locator", "anti"
        )
        return deduped.select("row.*")

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Verify digest matches byte for byte, and regroup rows affected by hash collisions.

        Map-side aggregation means a heavily duplicated text is shuffled only once per task.
        """
        shares_digest = col("group_size") > 1
        candidates, match_metrics = materialize_and_measure(
            candidates,
            count=count_if(shares_digest),
            size=F.sum(when(shares_digest, _estimate_row_bytes())),
        )
        docs = self._documents()
        contents = (
            docs.select(_locator(docs), "text")
            .join(
                broadcast_if_small(
                    candidates.filter(shares_digest), match_metrics["size"]
                ),
                "locator",
            )
            .select(
                "doc_id",
                "locator",
                "digest",
                self._content.alias("content"),
                "group_size",
            )
            .withColumnRenamed("group_size", "claimed_size")
        )
        is_collision = col("group_size") != col("claimed_size")
        content_groups, content_metrics = materialize_and_measure(
            contents.groupBy("digest", "claimed_size", "content")
            .agg(*_dedup_aggregates())
            .withColumn("content", when(is_collision, col("content"))),
            count=coalesce(F.sum("group_size"), lit(0)),
            collisions=count_if(is_collision),
        )
        if content_metrics["count"] != match_metrics["count"]:
            raise RuntimeError(
                f"files of {self.source} changed after they were taken in"
            )
        if not content_metrics["collisions"]:
            return candidates
        collisions = content_groups.filter(is_collision).drop("claimed_size")
        regrouped = lookup_join(contents, collisions, ["digest", "content"], "inner")
        unaffected = lookup_join(
            candidates, collisions.select("digest"), "digest", "anti"
        )
        return unaffected.unionByName(regrouped.select(candidates.columns))

    def _documents(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _path(self, table: str) -> str:
        return (self.folder / table).path

    def _read(self, table: str, schema: str, **options) -> DataFrame:
        if not (self.folder / table).exists():
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._path(table), **options)

    def _follow(self, path: str, schema) -> DataFrame:
        options = {
            "maxFileAge": UNLIMITED_FILE_AGE,
            "maxBytesPerTrigger": self._batch_bytes,
        }
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def _run(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option("checkpointLocation", self._path(f"checkpoints/{name}"))
        writer.trigger(availableNow=True).start().awaitTermination()

    def _store(self, updated_groups: DataFrame, batch_id: int) -> None:
        """Append updated groups. Replaying a batch is safe, as both aggregates are monotonic."""
        updated_groups.write.mode("append").parquet(self._path(f"groups/{batch_id}"))


def _locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    file = metadata.file_path.alias("file")
    position = metadata.row_index.alias("position")
    return struct(file, position).alias("locator")


def _estimate_row_bytes() -> Column:
    """Estimate a row's size in a join hash table as its locator path plus a fixed overhead."""
    return octet_length("locator.file") + 128


def _dedup_aggregates() -> list[Column]:
    return [
        F.max(struct("doc_id", "locator")).alias("keeper"),
        count("*").alias("group_size"),
    ]
