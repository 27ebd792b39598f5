"""Word-based language identification with backoff to progressively shorter character n-grams.

The cost of an in-vocabulary word is its negative log frequency in each language. The cost of an
out-of-vocabulary word is the mean over its known n-grams, at the longest length that has any. The
lowest-cost language is predicted (Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff
Method for Language Identification"). Words are lowercased runs of letters and combining marks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_distinct

from kerbstone.llm import batches
from kerbstone.llm.frames import lean_steps, share, text_or_empty
from kerbstone.operators.joins import skew_safe_join
from kerbstone.parallelism import repartition_by_keys
from kerbstone.workspace import delete_materialized, materialize

UNDETERMINED_LANGUAGE = "und"
MAX_MODEL_BYTES = 256 << 20

# Sentinel n-gram length under which whole words are stored.
_WORD_TABLE_INDEX = 0
# Smoothing: a feature missing from a language is assigned this fraction of the minimum retained frequency.
_UNSEEN_DISCOUNT = 0.05


class FeatureCostTable(NamedTuple):
    """The known features of one length, with a row of per-language costs for each."""

    features: pa.Array
    by_language: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Holds `languages` by descending training word count, and cost `tables` for words (0) and each n-gram length."""

    languages: list[str]
    tables: list[FeatureCostTable]

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return `(lang_pred, score)` for each text in a batch."""
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = _extract_words(texts)
            costs = batches.segment_sum(
                self._word_costs(words.vocabulary).take(words.codes, axis=0),
                words.offsets,
            )
            # Words are not independent, so assume the evidence grows with the square root of the word count.
            temperature = np.sqrt(np.maximum(np.diff(words.offsets), 1))[:, None]
            odds = np.exp((costs.min(axis=1, keepdims=True) - costs) / temperature)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels[has_letter] = np.array(self.languages, object)[costs.argmin(axis=1)][
                has_letter
            ]
            scores[has_letter] = 1 / odds.sum(axis=1)[has_letter]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _word_costs(self, words: pa.Array) -> np.ndarray:
        costs = np.zeros((len(words), len(self.languages)))
        indices = batches.lookup_indices(
            words.cast(pa.binary()), self.tables[_WORD_TABLE_INDEX].features
        )
        costs[indices >= 0] = self.tables[_WORD_TABLE_INDEX].by_language[
            indices[indices >= 0]
        ]
        unseen = np.flatnonzero(indices < 0)
        for length in reversed(range(1, len(self.tables))):
            ngrams, offsets = _extract_ngrams(words.take(unseen), length)
            indices = batches.lookup_indices(ngrams, self.tables[length].features)
            offsets = batches.lengths_to_offsets(indices >= 0)[offsets]
            totals = batches.segment_sum(
                self.tables[length].by_language.take(indices[indices >= 0], axis=0),
                offsets,
            )
            costs[unseen] = totals / np.maximum(np.diff(offsets), 1)[:, None]
            unseen = unseen[np.diff(offsets) == 0]
        return costs


def train_language_model(
    docs: DataFrame, max_ngram_length: int = 4, min_share: float = 5e-6
) -> LanguageModel:
    """Train a model on the full `text` of each row of `docs` with a non-null `lang`. Duplicate rows all count.

    Each language retains the features with a relative frequency of at least `min_share` among its
    words, or among its n-grams of the same length. This limits the model to 1 / `min_share` features
    per language and length, regardless of corpus size. Raises `ValueError` if the estimated model
    size exceeds `MAX_MODEL_BYTES`.
    """
    labelled = (
        docs.select(col("lang").cast("string"), text_or_empty())
        .toDF("lang", "text")
        .dropna()
    )
    word_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, n bigint"
    )
    # Repartition on the grouping keys so that the aggregation and the repartition share one shuffle.
    word_counts = repartition_by_keys(
        word_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "lang", "word"
    )
    with lean_steps(docs.sparkSession):
        word_counts = materialize(word_counts, "language-words")
        counts = word_counts.mapInArrow(
            partial(_count_features, longest=max_ngram_length),
            "lang string, length int, feature binary, n bigint",
        )
        counts = materialize(
            counts.groupBy("lang", "length", "feature").agg(F.sum("n").alias("n")),
            "language-counts",
        )
    # One row per language and length. Materialize it so it is known to be small before any features are shuffled.
    totals = materialize(
        counts.groupBy("lang", "length").agg(F.sum("n").alias("total")),
        "language-totals",
    )
    word_features = word_counts.selectExpr(
        "lang", f"{_WORD_TABLE_INDEX} AS length", "CAST(word AS binary) AS feature", "n"
    )
    features = word_features.unionByName(
        counts.filter(col("length") != _WORD_TABLE_INDEX)
    )
    frequent = skew_safe_join(features, totals, ["lang", "length"]).filter(
        col("n") >= col("total") * min_share
    )
    frequent = materialize(frequent, "language-model")

    model_bytes = (
        frequent.agg(
            F.sum(F.length("feature")) + 8 * count("*") * count_distinct("lang")
        ).first()[0]
        or 0
    )
    if model_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"the language model could take {model_bytes} bytes; raise min_share"
        )
    model = _build_model(
        frequent.toArrow(), max_ngram_length, -np.log(min_share * _UNSEEN_DISCOUNT)
    )
    delete_materialized(word_counts, counts, totals, frequent)
    return model


def predict_language(
    spark: SparkSession, model: LanguageModel, text: str = "text"
) -> Column:
    """Return a `(lang_pred, score)` struct column, computed only from the full text in the column named by `text`.

    `score` is the predicted language's normalized likelihood, at most 1. A text that is null or has no
    letters gets `und` and 0, as does every text if the model was trained on no words. Ties, such as a
    text in an unknown script, are broken by the most training words and then by language name.
    """
    broadcast_model = share(spark, model)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def classify(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            chunks = batches.limit_batch_size(
                [pa.record_batch({"text": texts})], "text"
            )
            yield pa.concat_arrays(
                [broadcast_model.value.classify(chunk["text"]) for chunk in chunks]
            )

    return classify(text_or_empty(text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs` whose predicted language scores above `min_score`, preserving all columns."""
    return docs.filter(predict_language(docs.sparkSession, model)["score"] > min_score)


def _extract_words(texts: pa.Array) -> batches.EncodedWords:
    letters_or_ascii = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " "
    )
    return batches.split_words(letters_or_ascii, batches.NON_ALPHABETIC)


def _extract_ngrams(words: pa.Array, length: int) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the UTF-32 n-grams of `words` and per-word offsets. Words are space-padded, except for unigrams."""
    padding = " " if length > 1 else ""
    padded = pc.binary_join_element_wise(padding, words.cast(pa.string()), padding, "")
    code_points = np.frombuffer(
        batches.get_bytes_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"),
        np.uint32,
    )
    padded_lengths = pc.utf8_length(padded).to_numpy()
    counts = np.maximum(padded_lengths - length + 1, 0)
    starts = batches.concat_ranges(
        batches.lengths_to_offsets(padded_lengths)[:-1], counts
    )
    ngrams = np.stack(
        [code_points[shift:].take(starts) for shift in range(length)], axis=1
    )
    return batches.to_binary_array(
        ngrams.ravel(), np.arange(len(starts) + 1) * length
    ), batches.lengths_to_offsets(counts)


def _split_by_language(
    rows: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches.limit_batch_size(rows, column):
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _count_words(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(rows, "text"):
        vocabulary, codes, _ = _extract_words(batch["text"])
        words = vocabulary.cast(pa.string())
        counts = pa.record_batch(
            {
                "lang": pa.repeat(lang, len(words)),
                "word": words,
                "n": np.bincount(codes),
            }
        )
        # Sort by word length: adjacent rows of equal size compress better, which reduces the shuffle size.
        yield counts.take(pc.sort_indices(pc.binary_length(words)))


def _count_features(
    rows: Iterator[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Derive n-gram counts from word counts. The word counts are already aggregated, so only their sum is emitted."""

    def make_count_batch(
        lang: pa.Scalar, length: int, features: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        lengths = np.full(len(features), length, np.int32)
        return pa.record_batch(
            {
                "lang": pa.repeat(lang, len(features)),
                "length": lengths,
                "feature": features,
                "n": counts,
            }
        )

    for lang, batch in _split_by_language(rows, "word"):
        word_counts = batch["n"].to_numpy()
        yield make_count_batch(
            lang,
            _WORD_TABLE_INDEX,
            pa.nulls(1, pa.binary()),
            word_counts.sum(keepdims=True),
        )
        for length in range(1, longest + 1):
            ngrams, offsets = _extract_ngrams(batch["word"], length)
            ngrams = ngrams.dictionary_encode()
            ngram_counts = np.bincount(
                ngrams.indices.to_numpy(), np.repeat(word_counts, np.diff(offsets))
            )
            yield make_count_batch(
                lang, length, ngrams.dictionary, ngram_counts.astype(np.int64)
            )


def _build_model(counts: pa.Table, longest: int, unseen_cost: float) -> LanguageModel:
    sorted_counts = counts.sort_by(
        [("length", "ascending"), ("total", "descending"), ("lang", "ascending")]
    )
    languages = sorted_counts["lang"].unique()
    tables = []
    for length in range(longest + 1):
        rows = counts.filter(pc.equal(counts["length"], length))
        features = rows["feature"].unique()
        costs = np.full((len(features), len(languages)), unseen_cost)
        indices = batches.lookup_indices(
            rows["feature"], features
        ), batches.lookup_indices(rows["lang"], languages)
        costs[indices] = np.log(rows["total"].to_numpy() / rows["n"].to_numpy())
        tables.append(FeatureCostTable(features, costs))
    return LanguageModel(languages.to_pylist(), tables)
