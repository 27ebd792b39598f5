"""Queries that run each corpus operator on the full tables in a data directory and summarize the result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from kerbstone.llm.decontamination import find_contamination
from kerbstone.llm.jaccard_join import SimilarityConfig, cluster_similar_docs
from kerbstone.llm.language_id import predict_language, train_language_model
from kerbstone.llm.license_scan import extract_labels, scan_licenses
from kerbstone.llm.packing import split_into_pieces, pack_pieces
from kerbstone.llm.quality import fit_log_ratios, evaluate_quality
from kerbstone.llm.secret_scan import scan_secrets
from kerbstone.llm.tables import read_table
from kerbstone.llm.token_archive import read_token_archive, write_token_archive
from kerbstone.llm.token_counts import count_tokens
from kerbstone.llm.tokenizer import Tokenizer
from kerbstone.llm.warc import list_captures, read_warc, write_warc
from kerbstone.workspace import new_scratch_path

SEQUENCE_LENGTH = 2048
LONG_DOCUMENT_TOKENS = 1024
LANGUAGE_FOLDS = 5
# Secret kinds and license notices that the reports count separately.
BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and list the captures."""
    archive_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return list_captures(read_warc(spark, archive_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as `kind:start:end`, with counts and a digest for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(
        read_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(F.filter("spans", lambda span: span["linked"]))
        .cast("bigint")
        .alias("n_linked"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is `held_out` of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS).eqNullSafe(0)
    prediction = predict_language(spark, train_language_model(docs.filter(~held_out)))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions_df.select("doc_id", "held_out", "prediction.*")


def archive_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token archive, then read back each document's offset, token count and checksum."""
    archive_dir = new_scratch_path(spark, "tokens")
    write_token_archive(
        read_table(spark, data_dir, "documents"), archive_dir, Tokenizer(), end_id=0
    )
    return read_token_archive(spark, archive_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality, using documents labeled good and not toxic as the trusted set."""
    docs = read_table(spark, data_dir, "documents")
    trusted_df = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return evaluate_quality(docs, fit_log_ratios(docs, trusted_df))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and restrictiveness score, with word positions of the base notices."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("bigint").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        array_join(extract_labels(base_findings), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"),
        Tokenizer(),
        end_id=1,
        capacity=SEQUENCE_LENGTH,
    )
    checksummed_df = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed_df, SEQUENCE_LENGTH)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose 3-word shingles have Jaccard similarity of at least 0.9."""
    return cluster_similar_docs(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(width=3, threshold=0.9),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, starting from an empty token count cache."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Tokenizer(),
        new_scratch_path(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > LONG_DOCUMENT_TOKENS)
