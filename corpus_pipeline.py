"""Corpus pipeline from raw documents to shuffled token IDs: filter, deduplicate, mix and tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the `documents` and `labels` tables,
and processes the full output of the previous stage. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinledger.llm.corpus import packed, read_table
from spinledger.llm.exact_dedup import DuplicateIndex
from spinledger.llm.mixing import cycling_weights, plan_mix
from spinledger.llm.near_dedup import drop_near_duplicates
from spinledger.llm.pieces import PieceCodec, encode_documents
from spinledger.llm.queries import POSITIVE_THRESHOLD, SOURCE_WEIGHTS, quality_model
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import materialize, release, scratch_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    scored_df = packed(spread(docs), score=quality_model(spark, sf_dir).score())
    return scored_df.filter(col("score") >= POSITIVE_THRESHOLD).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest ID per group.

    Null and empty texts are treated as duplicates of each other.
    """
    folder = scratch_folder(spark, "duplicates")
    staging_path = (folder / "documents").path
    docs.write.parquet(staging_path, compression="zstd")
    index = DuplicateIndex(staging_path, folder / "index")
    index.catch_up()
    return index.kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by 80% five-word shingle overlap and keep each cluster's smallest ID.

    Rows with no words or a null ID are retained. Rows sharing an ID are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows by source weight into shuffled shards, using each row at most three times.

    A null source is treated as its own source. Rows with no words are never sampled.
    """
    return plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)).shards().select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows to `(doc_id, ids, round_trip, n_tokens)`. Null or empty text has no tokens."""
    return encode_documents(docs, PieceCodec(spark))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_df)
    return docs
