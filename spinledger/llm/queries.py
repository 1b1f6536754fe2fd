"""Named queries that run each corpus operator over a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from spinledger.llm.compression import classify_by_compression
from spinledger.llm.corpus import read_table
from spinledger.llm.exact_dedup import DuplicateIndex
from spinledger.llm.licenses import scan_licenses
from spinledger.llm.mixing import cycling_weights, plan_mix
from spinledger.llm.near_dedup import MinHash, find_near_duplicate_groups
from spinledger.llm.pieces import PieceCodec, encode_documents
from spinledger.llm.quality import QualityModel, fit_quality_model
from spinledger.llm.secret_scan import BASE_DETECTORS, scan_secrets
from spinledger.llm.templates import extract_main_text
from spinledger.llm.toxicity import fit_toxicity_model
from spinledger.sources.tables import table_path
from spinledger.toolkit.parallelism import spread
from spinledger.toolkit.scratch import scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
POSITIVE_THRESHOLD = 0.5


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and whether it compresses like prose of its length."""
    return classify_by_compression(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, even if obfuscated, with a 20% holdout."""
    held_out = _assign_fold(5) == 0
    labels = _read_training_labels(spark, data_dir, "toxic", held_out)
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    return _score_documents(spark, data_dir, model.score(), held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing its host's template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, weighting the sources 1, 2, 3, 1, 2, ... in order."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)).report()


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "quality", _is_quality_holdout())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality. A third is held out from training."""
    return _score_documents(
        spark, data_dir, quality_model(spark, data_dir).score(), _is_quality_holdout()
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the ids of the matching sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "family",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and the id to keep."""
    index = DuplicateIndex(
        table_path(data_dir, "documents"), scratch_folder(spark, "duplicates")
    )
    index.catch_up()
    return index.decisions().select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each source as an owner and each document as a repository."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column | str) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_findings("kind", kind) for kind in base_kinds],
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% similarity over four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    return encode_documents(
        spread(read_table(spark, data_dir, "documents")), PieceCodec(spark)
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_quality_holdout() -> Column:
    return _assign_fold(3) == 1


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def _score_documents(
    spark: SparkSession, data_dir: str, score: Column, held_out: Column
) -> DataFrame:
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn(
        "predicted", (col("score") >= POSITIVE_THRESHOLD).cast("int")
    )
