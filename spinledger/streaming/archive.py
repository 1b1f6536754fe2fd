"""Archive topic messages to tables so they remain available past the broker's retention period."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from spinledger.functions.times import utc_date
from spinledger.sources.tables import empty_table
from spinledger.sources.topics import WIDE_SEQ_TYPE, MESSAGE_SCHEMA
from spinledger.streaming.job import StreamJob
from spinledger.toolkit.folders import Folder


class TopicFileSink(StreamJob):
    """Writes `transform(messages)` with exactly-once semantics using Spark's built-in file sink."""

    def __init__(
        self,
        folder: Folder,
        transform: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(folder)
        self._shape = transform
        self._partition_by = partition_by
        self.output = folder / "messages"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self._shape(stream).writeStream.format("parquet")
        return writer.partitionBy(list(self._partition_by)).option(
            "path", self.output.path
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        empty_messages = empty_table(self.spark, MESSAGE_SCHEMA)
        empty_df = self._shape(
            empty_messages.withColumn("seq", col("seq").cast(WIDE_SEQ_TYPE))
        )
        if not self.output.names():
            return empty_df
        return self.spark.read.schema(empty_df.schema).parquet(self.output.path)


class RawArchive(TopicFileSink):
    """Archives the raw bytes of every message, valid or not, partitioned by UTC arrival date."""

    def __init__(self, folder: Folder):
        super().__init__(
            folder,
            lambda messages: messages.withColumn(
                "arrival_date", utc_date(col("arrived_at"))
            ),
            partition_by=["arrival_date"],
        )
