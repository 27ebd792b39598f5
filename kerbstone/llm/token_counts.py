"""Count tokens with a persistent cache, so that the same tokenizer never encodes a text twice.

The cache is a folder of Parquet files with the columns `tokenizer_digest`, `content_digest` and
`n_tokens`. It is append-only: each run atomically commits its new counts as one subfolder.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, sha2, struct, unhex

from kerbstone.filesystem import list_names, published
from kerbstone.llm.batches import limit_batch_size
from kerbstone.llm.frames import lean_steps, share, texts
from kerbstone.llm.tokenizer import Tokenizer
from kerbstone.operators.joins import skew_safe_join
from kerbstone.workspace import delete_materialized, materialize, read_parquet_folders

CACHE_SCHEMA = "tokenizer_digest string, content_digest binary, n_tokens bigint"


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_folder: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for every row of `docs`, tokenizing only cache misses.

    Sizes, digests and token counts are computed on the full text, with null treated as empty, after
    applying `normalise` if given. No other normalisation is applied, since it could change a count.
    Duplicate rows each get a result, `doc_id` may be null or non-unique, and other columns are
    ignored. A run with no cache misses, including one on empty input, leaves the cache unchanged.
    """
    spark = docs.sparkSession
    text = coalesce(normalise(col("text")), lit("")) if normalise else col("text")
    hashed_docs = (
        texts(docs)
        .withColumn("text", text)
        .withColumn("content_digest", unhex(sha2("text", 256)))
    )
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    with lean_steps(spark):
        digests = materialize(
            hashed_docs.select("doc_id", n_bytes, "content_digest"), "digests"
        )
        # Pick one representative row per uncached text. Including its id in the join key avoids skew from duplicates.
        cache_misses = digests.groupBy("content_digest").agg(
            F.min(struct("doc_id")).alias("row")
        )
        cache_misses = cache_misses.join(
            read_cached_counts(spark, cache_folder, tokenizer),
            "content_digest",
            "left_anti",
        )
        cache_misses = materialize(cache_misses, "misses")
        if not cache_misses.isEmpty():
            uncached_docs = hashed_docs.withColumn("row", struct("doc_id")).join(
                cache_misses, ["row", "content_digest"], "left_semi"
            )
            count_fn = partial(_count_batch_tokens, tokenizer=share(spark, tokenizer))
            counts = uncached_docs.select("content_digest", "text").mapInArrow(
                count_fn, "content_digest binary, n_tokens bigint"
            )
            with published(spark, f"{cache_folder}/{uuid.uuid4().hex}") as staging_dir:
                counts.select(
                    lit(tokenizer.digest).alias("tokenizer_digest"), "*"
                ).write.parquet(staging_dir)
    delete_materialized(cache_misses)
    # Deduplicate, since concurrent runs may have cached the same count.
    counts = read_cached_counts(spark, cache_folder, tokenizer).distinct()
    return skew_safe_join(digests, counts, "content_digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def read_cached_counts(
    spark: SparkSession, cache_folder: str, tokenizer: Tokenizer
) -> DataFrame:
    """Return the `(content_digest, n_tokens)` rows currently cached for `tokenizer`. A missing folder is an empty cache."""
    cached_counts = read_parquet_folders(
        spark,
        [f"{cache_folder}/{name}" for name in list_names(spark, cache_folder)],
        CACHE_SCHEMA,
    )
    return cached_counts.filter(col("tokenizer_digest") == tokenizer.digest).drop(
        "tokenizer_digest"
    )


def _count_batch_tokens(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches, "text"):
        _, offsets = tokenizer.value.encode(batch["text"])
        yield pa.record_batch(
            {"content_digest": batch["content_digest"], "n_tokens": np.diff(offsets)}
        )
