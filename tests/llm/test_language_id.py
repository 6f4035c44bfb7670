import math
import random
from collections import Counter

import pytest

from curbside.llm import language_id
from tests.llm.corpus import create_df, make_edge_case_documents, with_clashing_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ["ka", "mo", "ti", "ra"],
    "bb": ["schü", "ber", "ti", "ung"],
    "cc": ["жи", "ло", "ра"],
}


def generate_language_text(rng, lang, num_words, syllable_counts):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice(syllable_counts)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def lessons():
    rng = random.Random(1)
    return [
        (doc_id, generate_language_text(rng, lang, 40, [1, 2, 3]), lang)
        for doc_id in range(10)
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark, lessons):
    edge_cases = [(1, None, "aa"), (2, "", "zz"), (None, "unlabelled words", None)]
    return language_id.train(
        with_clashing_columns(create_df(spark, lessons + edge_cases, LABELLED_SCHEMA))
    )


def reference_predict(training_rows, text):
    def extract_features(word, order):
        padded = f" {word} " if order > 1 else word
        return (
            [padded[i : i + order] for i in range(len(padded) - order + 1)]
            if order
            else [word]
        )

    log_scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in text.split():
        for order in (0, 4, 3, 2, 1):
            counts_by_lang = {
                lang: Counter(
                    f
                    for _, t, label in training_rows
                    if label == lang
                    for w in t.split()
                    for f in extract_features(w, order)
                )
                for lang in SYLLABLES
            }
            if known_features := [
                f
                for f in extract_features(word, order)
                if any(f in counts for counts in counts_by_lang.values())
            ]:
                unseen_prob = 0.2 / max(
                    counts.total() for counts in counts_by_lang.values()
                )
                for lang, counts in counts_by_lang.items():
                    log_scores[lang] += sum(
                        math.log(counts[f] / counts.total() or unseen_prob)
                        for f in known_features
                    ) / len(known_features)
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, 1 / sum(
        math.exp((score - log_scores[best_lang]) / math.sqrt(len(text.split())))
        for score in log_scores.values()
    )


def test_scores_match_reference_ngram_backoff(spark, lessons, model):
    texts = ["ti", "titi ka", "tititititi", "xtix", "xrx", "xxx", "ber kamotirakamo qq"]
    actual = sorted(
        language_id.identify_languages(
            create_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    for row, text in zip(actual, texts, strict=True):
        lang, score = reference_predict(lessons, text)
        assert (row.lang_pred, row.score) == (lang, pytest.approx(score, abs=1e-5))


def test_identifies_language_of_out_of_vocabulary_words(spark, model):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 20
    rows = [
        (doc_id, generate_language_text(rng, lang, 3, [5, 6]).upper() + "!")
        for doc_id, lang in enumerate(langs)
    ]
    actual = sorted(
        language_id.identify_languages(create_df(spark, rows), model).collect()
    )
    assert [row.lang_pred for row in actual] == langs


def test_scores_long_text_without_truncation(spark, model):
    text = "kamo " * 200_000 + "schüber " * 500_000
    assert (
        language_id.identify_languages(create_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "bb"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*make_edge_case_documents(), (1, "12 + 3 = ́ 😀")]
    actual = language_id.identify_languages(create_df(spark, rows), model).collect()
    assert len(actual) == len(rows) and all(0 <= row.score <= 1 for row in actual)
    undetermined = {row.doc_id: row.score for row in actual if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([-1, -2, -3, None, 1], 0)


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = with_clashing_columns(
        create_df(
            spark, [(1, "kamo ra"), (2, "жило"), (3, "中文"), (4, None), (5, "42")]
        )
    )
    assert [
        row.doc_id
        for row in sorted(language_id.filter_by_language(docs_df, model).collect())
    ] == [1, 2]
    assert (
        language_id.filter_by_language(docs_df, model, ["cc"]).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_model_size_respects_max_cells(spark, lessons):
    small_model = language_id.train(
        create_df(spark, lessons, LABELLED_SCHEMA), max_cells=90
    )
    assert 0 < sum(values.size for values in small_model.log_frequencies.values()) <= 90


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = language_id.train(create_df(spark, [], LABELLED_SCHEMA))
    assert language_id.identify_languages(
        create_df(spark, [(1, "words")]), empty_model
    ).collect() == [(1, "und", 0)]
    assert (
        language_id.identify_languages(create_df(spark, []), empty_model).collect()
        == []
    )
