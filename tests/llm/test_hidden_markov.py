from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from wattloom.llm.hidden_markov import END, fit_hidden_markov, score_likelihood

SYLLABLES = ("th an er", "eau oi que", "ов на то")
TRAINING_TEXTS = [
    *(generate_text(seed, 20 + 7 * seed, SYLLABLES[seed % 3]) for seed in range(60)),
    generate_text(0, 900),
    *EDGE_CASE_TEXTS,
]


def reference_tokenize(text: str | None) -> list[str]:
    return [*(word.decode() for word in (text or "").encode().lower().split()), END]


def reference_score(model, counts: Counter, text: str | None) -> float:
    """Compute the log10 likelihood with the forward algorithm in log space, one token at a time."""
    symbol_by_token = {
        token: 256 + index
        for index, token in enumerate(
            model.lexicon.tokens[: model.lexicon.own].to_pylist()
        )
    }
    bucket_counts = Counter()
    for token in counts.keys() - symbol_by_token.keys():
        bucket_counts[token.encode()[-1]] += counts[token] + 1
    log_prior = np.log(model.parameters.start)
    for token in reference_tokenize(text):
        symbol = symbol_by_token.get(token, token.encode()[-1])
        p_token_given_symbol = (
            1
            if token in symbol_by_token
            else (counts[token] + 1) / (bucket_counts[symbol] + 1)
        )
        log_joint = log_prior + np.log(
            model.parameters.emission[:, symbol] * p_token_given_symbol
        )
        log_prior = np.logaddexp.reduce(
            log_joint[:, None] + np.log(model.parameters.transition)
        )
    return np.logaddexp.reduce(log_joint) / np.log(10)


@pytest.fixture(scope="module")
def training(spark):
    return documents(spark, enumerate(TRAINING_TEXTS))


@pytest.fixture(scope="module")
def model(training):
    return fit_hidden_markov(training, max_listed=100)


def test_scores_match_reference_forward_algorithm_with_exact_counts(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(model.lexicon.tokens) < len(counts)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 5000),
        *(generate_text(seed, 30, SYLLABLES[seed % 3]) for seed in range(100, 106)),
    ]
    rows = score_likelihood(
        documents(spark, [*enumerate(texts), (3, texts[3]), (None, None)]), model
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = texts[row.doc_id or 0]
        token_counts = [counts[token] for token in reference_tokenize(text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.unigram_score == pytest.approx(
            sum(
                log10((n + 1) / (counts.total() + len(counts) + 1))
                for n in token_counts
            )
        )
        assert row.score == pytest.approx(
            reference_score(model, counts, text), rel=1e-9
        )


def test_scores_every_occurrence_of_rare_and_unknown_tokens(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    rare_token = min(counts.keys() - set(model.lexicon.tokens.to_pylist()))
    text = f"{rare_token} never-seen " * 1000
    row = score_likelihood(documents(spark, [(0, text)]), model).first()
    assert (row.n_tokens, row.n_known) == (2001, 1001)
    assert row.score == pytest.approx(reference_score(model, counts, text), rel=1e-9)


def test_iterations_increase_likelihood_regardless_of_partitioning(training, model):
    baseline_model, repartitioned_model = (
        fit_hidden_markov(training.repartition(num_partitions), iterations=1)
        for num_partitions in (1, 5)
    )
    assert baseline_model.parameters.emission == pytest.approx(
        repartitioned_model.parameters.emission
    )
    baseline_score, final_score = (
        score_likelihood(training, fitted).groupBy().sum("score").first()[0]
        for fitted in (baseline_model, model)
    )
    assert baseline_score < final_score


def test_hmm_captures_word_order_unlike_unigram_model(spark, model):
    words_by_language = [
        generate_text(200 + seed, 60, syllables).split()
        for seed, syllables in enumerate(SYLLABLES)
    ]
    texts = [
        " ".join(word for group in groups for word in group)
        for groups in (words_by_language, zip(*words_by_language))
    ]
    ordered, interleaved = (
        score_likelihood(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.unigram_score == pytest.approx(interleaved.unigram_score)
    assert interleaved.score < ordered.unigram_score < ordered.score - 40


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_hidden_markov(documents(spark, []), iterations=1)
    row = score_likelihood(documents(spark, [(0, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (
        3,
        0,
        0,
    ) and -9 < row.score < 0
    assert score_likelihood(documents(spark, []), model).isEmpty()
