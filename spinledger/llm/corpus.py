"""Corpus table access and text helpers shared by all operators.

A *word* is a sequence of characters other than ASCII whitespace, matching `bytes.split`. Null text
is treated as an empty string.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spinledger.sources.tables import table_path
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from Parquet.

    Tables are `documents` (doc_id, text, source, ...), `labels` (doc_id, ...) and
    `pages` (page_id, ...).
    """
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(text_col), lit(""))


def utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to binary so UDFs can read it even if it contains invalid UTF-8."""
    return text_or_empty(text_col).cast("binary")


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column."""
    return regexp_count(text_or_empty(text_col), lit(WORD_PATTERN)).cast("bigint")


def apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply `func` to each row's values using an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_rows(*batches: pa.Array) -> pa.Array:
        results = [func(*(value.as_py() for value in row)) for row in zip(*batches)]
        return pa.array(results, arrow_type)

    return map_rows(*columns)


def apply_batch_udf(func: Callable, return_type: str, column: Column | str) -> Column:
    """Apply `func` to an iterator over each Arrow batch. It must produce one result per value."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array(list(func(value.as_py() for value in batch)), arrow_type)

    return map_batch(column)


def packed(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `extra_cols`."""
    return df.select(
        struct("*").alias("row"), *[c.alias(n) for n, c in extra_cols.items()]
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, features: Column, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled documents into a `(label, features)` scratch table.

    `labels` has columns `(doc_id, label)`. Labels other than 0 and 1 are ignored, and conflicts
    resolve to the higher label. Sampling by ID hash keeps reruns deterministic. Capping the sample
    size allows the labels to be broadcast, which avoids shuffling the text.
    """
    sampled_df = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples_df = spread(docs.select("doc_id", "text")).join(
        broadcast(sampled_df), "doc_id"
    )
    return materialize(examples_df.select("label", features.alias("features")))
