"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. Its result
is materialized as Parquet, so losing an executor requires recomputing at most the current stage.
All stages except the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kerbstone.llm.decontamination import drop_contaminated
from kerbstone.llm.frames import lean_steps
from kerbstone.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from kerbstone.llm.language_id import filter_by_language_score, train_language_model
from kerbstone.llm.packing import split_into_pieces, pack_pieces
from kerbstone.llm.secret_scan import redact_secrets
from kerbstone.llm.tables import read_table
from kerbstone.llm.tokenizer import Tokenizer
from kerbstone.workspace import delete_materialized, materialize

NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(width=5, threshold=0.8)
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on documents labelled with `lang`, then keep those whose top language probability exceeds 0.5.

    Null texts and texts without letters are dropped. If no document has a `lang`, the result is empty.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest `doc_id` in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` from the redacted text. No documents are dropped."""
    return redact_secrets(docs).withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, `sequence_id` and `offset` in that sequence."""
    return pack_pieces(
        split_into_pieces(docs, Tokenizer(), EOS_TOKEN_ID, SEQUENCE_LENGTH),
        SEQUENCE_LENGTH,
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir`, which must also contain the `benchmark` table."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    with lean_steps(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
            delete_materialized(*previous_outputs)
            previous_outputs = [docs]
    return docs
