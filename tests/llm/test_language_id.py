"""Test the word-to-character-n-gram backoff model against a reference implementation and on edge cases."""

import math
from collections import Counter

import pyarrow as pa
import pytest
import regex

from kerbstone.llm import language_id
from kerbstone.llm.language_id import (
    filter_by_language_score,
    predict_language,
    train_language_model,
)
from kerbstone.workspace import materialize
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text, table

SYLLABLES = {
    "aa": "ba de ki lo mu na pe ri so tu",
    "bb": "ba de schö ung ßi Äu",
    "cc": "жи ра по ki",
}
TRAINING_ROWS = [
    (lang, generate_text(seed, 90 - 20 * n, SYLLABLES[lang]))
    for n, lang in enumerate(SYLLABLES)
    for seed in range(5)
]
MIN_SHARE = 0.004


def make_labelled_df(spark, rows):
    return table(
        spark, {"lang": [lang for lang, _ in rows], "text": [text for _, text in rows]}
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_ROWS, (None, "zzz zzz"), ("dd", None), ("dd", "123")]
    return train_language_model(make_labelled_df(spark, rows), min_share=MIN_SHARE)


def words(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def features(word, length):
    padded = f" {word} " if length > 1 else word
    return (
        [padded[start : start + length] for start in range(len(padded) - length + 1)]
        if length
        else [word]
    )


def reference_prediction(text):
    costs = {}
    for lang in SYLLABLES:
        for length in range(5):
            counts = Counter(
                f
                for label, t in TRAINING_ROWS
                if label == lang
                for w in words(t)
                for f in features(w, length)
            )
            for feature, count in counts.items():
                if count >= counts.total() * MIN_SHARE:
                    costs.setdefault((length, feature), {})[lang] = math.log(
                        counts.total() / count
                    )
    totals = dict.fromkeys(SYLLABLES, 0.0)
    for word in words(text):
        costs_by_length = (
            [costs[n, f] for f in features(word, n) if (n, f) in costs]
            for n in (0, 4, 3, 2, 1)
        )
        matched_costs = next(filter(None, costs_by_length), [])
        for lang in totals:
            totals[lang] += sum(
                lang_costs.get(lang, -math.log(MIN_SHARE / 20)) / len(matched_costs)
                for lang_costs in matched_costs
            )
    best_lang = min(totals, key=totals.get)
    return best_lang, 1 / sum(
        math.exp((totals[best_lang] - total) / len(words(text)) ** 0.5)
        for total in totals.values()
    )


def test_scores_match_reference_backoff(model):
    texts = [
        generate_text(seed, 3, syllables)
        for syllables in SYLLABLES.values()
        for seed in range(100, 110)
    ]
    texts += ["BA—de", "xkix", "ö", "zzz", "ba1de_ki"]
    for text, prediction in zip(
        texts, model.classify(pa.array(texts)).to_pylist(), strict=True
    ):
        lang, score = reference_prediction(text)
        assert prediction == {"lang_pred": lang, "score": pytest.approx(score)}


def test_predicts_and_filters_edge_case_texts(spark, model):
    mixed_language_text = generate_text(1, 2000, SYLLABLES["bb"]) + " " + LONG_TEXT
    expected = {text: ("und", 0.0) for text in EDGE_CASE_TEXTS[:4]} | {
        "漢字": ("aa", 1 / 3),
        mixed_language_text: ("aa", 1.0),
    }
    docs_df = documents(spark, [(None, text) for text in expected] * 2)
    predictions = docs_df.select("text", predict_language(spark, model)).collect()
    assert Counter(
        (text, tuple(prediction)) for text, prediction in predictions
    ) == Counter([*expected.items()] * 2)
    assert [row.text for row in filter_by_language_score(docs_df, model).collect()] == [
        mixed_language_text
    ] * 2


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_costs_match_reference_with_edge_case_and_duplicate_rows(
    spark, spark_settings, broadcast_limit
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        *TRAINING_ROWS,
        *TRAINING_ROWS[:7],
        (None, "zzz"),
        ("aa", None),
        ("aa", ""),
        ("dd", "123"),
        ("", "ba ba de"),
    ]
    model = train_language_model(make_labelled_df(spark, rows), min_share=MIN_SHARE)
    assert model.languages == ["aa", "bb", "cc", ""]
    for length, (vocabulary, costs) in enumerate(model.tables):
        vocabulary = [
            feature.decode("utf-32-le" if length else "utf-8")
            for feature in vocabulary.to_pylist()
        ]
        for lang, actual_costs in zip(model.languages, costs.T, strict=True):
            counts = Counter(
                f
                for label, t in rows
                if label == lang
                for w in words(t or "")
                for f in features(w, length)
            )
            expected = dict.fromkeys(vocabulary, -math.log(MIN_SHARE / 20))
            expected |= {
                f: math.log(counts.total() / n)
                for f, n in counts.items()
                if n >= counts.total() * MIN_SHARE
            }
            assert dict(zip(vocabulary, actual_costs, strict=True)) == pytest.approx(
                expected
            )


def test_words_are_shuffled_only_once(spark, monkeypatch, capsys):
    plans, word_count_rows = {}, []

    def spy_materialize(rows, label):
        rows.explain()
        plans[label] = capsys.readouterr().out
        if label == "language-counts":
            word_count_rows.extend(
                rows.filter("length = 0 AND feature IS NOT NULL").collect()
            )
        return materialize(rows, label)

    monkeypatch.setattr(language_id, "materialize", spy_materialize)
    train_language_model(make_labelled_df(spark, TRAINING_ROWS))
    assert (
        len(
            regex.findall(
                r"Exchange hashpartitioning\(.*word#", "".join(plans.values())
            )
        )
        == 1
    )
    assert not word_count_rows
    assert "hashpartitioning" not in plans["language-model"]


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_labelled_df(spark, []))
    assert model.classify(pa.array(["text"])).to_pylist() == [
        {"lang_pred": "und", "score": 0.0}
    ]


def test_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="raise min_share"):
        train_language_model(make_labelled_df(spark, TRAINING_ROWS))
