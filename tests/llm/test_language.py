from collections import Counter
from math import log10

import pytest
import regex

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from wattloom.llm.language import fit_language_profiles, identify_language
from wattloom.session import create_small_dataframe

SYLLABLES = {
    "en": "th an er on re in ed",
    "fr": "eau oi que é re on an",
    "ru": "ов на то ен ко ст",
    "de": "sch ung er ü en an",
}
TRAINING_ROWS = [
    (lang, generate_text(seed, 200 - 20 * i, SYLLABLES[lang]))
    for i, lang in enumerate(SYLLABLES)
    for seed in range(3)
]


def fit_profiles(spark, rows, **kwargs):
    training_df = create_small_dataframe(
        spark,
        ({"lang": lang, "text": text} for lang, text in rows),
        "lang string, text string",
    )
    return fit_language_profiles(training_df, **kwargs)


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())


def char_ngrams(word: str, order: int) -> list[str]:
    return (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def reference_scores(text: str, min_frequency: float) -> dict[str, float]:
    weights_by_order = [{} for _ in range(6)]
    for lang in SYLLABLES:
        for order, ngram_weights in enumerate(weights_by_order):
            counts = Counter(
                g
                for label, t in TRAINING_ROWS
                if label == lang
                for word in tokenize(t)
                for g in char_ngrams(word, order)
            )
            for ngram, count in counts.items():
                if (frequency := count / counts.total()) >= min_frequency:
                    ngram_weights.setdefault(ngram, {})[lang] = log10(
                        frequency / min_frequency * 10
                    )
    scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in tokenize(text):
        backoff_levels = (
            [
                weights_by_order[order][g]
                for g in char_ngrams(word, order)
                if g in weights_by_order[order]
            ]
            for order in (0, 5, 4, 3, 2, 1)
        )
        matched_weights = next(filter(None, backoff_levels), [])
        for lang in scores:
            scores[lang] += sum(
                weights.get(lang, 0) / len(matched_weights)
                for weights in matched_weights
            )
    return scores


@pytest.fixture(scope="module")
def model(spark):
    return fit_profiles(
        spark, [*TRAINING_ROWS, (None, "no language"), ("en", None), ("xx", "123")]
    )


@pytest.mark.parametrize("max_entries", [8_000_000, 2000])
def test_scores_match_reference_backoff(spark, max_entries):
    model = fit_profiles(spark, TRAINING_ROWS, max_entries=max_entries)
    assert len(model.keys) <= max_entries
    texts = [
        "An",
        "re, ON",
        "anreonanreon",
        "erenanx",
        "queth",
        "zzé",
        "w",
        "an-ко 7er",
    ]
    for row in identify_language(documents(spark, enumerate(texts)), model).collect():
        scores = reference_scores(row.text, 24 / max_entries)
        best_lang = max(scores, key=scores.get)
        assert row.language == best_lang
        assert row.confidence == pytest.approx(
            1 / sum(10 ** (score - scores[best_lang]) for score in scores.values()),
            1e-5,
        )


def test_identifies_language_of_unseen_texts(spark, model):
    expected = [
        (lang, generate_text(seed, 12, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(50, 70)
    ]
    expected.append(
        (
            "fr",
            generate_text(1, 100, SYLLABLES["de"])
            + " "
            + generate_text(2, 300_000, SYLLABLES["fr"]),
        )
    )
    predictions_df = identify_language(
        documents(spark, ((None, text) for _, text in expected)), model
    )
    assert sorted(predictions_df.select("language", "text").collect()) == sorted(
        expected
    )
    assert_columns_preserved(predictions_df)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == list(SYLLABLES)
    for row in identify_language(
        documents(spark, enumerate([*EDGE_CASE_TEXTS, "\u0301 ½"] * 2)), model
    ).collect():
        assert (
            (row.language == "und") == (not tokenize(row.text)) == (row.confidence == 0)
        )
        assert 0 <= row.confidence <= 1


def test_model_fit_on_empty_corpus_returns_undetermined(spark):
    model = fit_profiles(spark, [])
    assert (
        identify_language(documents(spark, [(0, "words")]), model).first().language
        == "und"
    )
    assert identify_language(documents(spark, []), model).isEmpty()
