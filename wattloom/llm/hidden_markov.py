"""A hidden Markov language model, trained with distributed Baum-Welch and scored with the forward algorithm.

Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. The states emit symbols.
Each frequent token has a dedicated symbol. Other tokens are bucketed by their last byte into 256 shared symbols,
and weighted within a bucket by their add-one smoothed counts. The model therefore covers the full corpus vocabulary,
which is stored in a table, while the part that tasks hold in memory has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    substring,
)

from wattloom.llm.batches import (
    TokenizedTexts,
    slice_by_bytes,
    flatten_bytes,
    build_list_array,
    map_texts,
    lengths_to_parent_indices,
    split_words,
    build_string_array,
    sum_over_batches,
)
from wattloom.llm.chains import ChainBatch
from wattloom.llm.frames import sanitized_text
from wattloom.session import set_arrow_byte_limit
from wattloom.sources.scratch import materialize, working_tables

# Words never contain whitespace, so the end token cannot collide with one.
END = "\n"

_SHARED_SYMBOLS = 256
_MAX_DEDICATED_SYMBOLS = (1 << 16) - _SHARED_SYMBOLS
_MIN_DEDICATED_COUNT = 3
_TRAINING_SEQUENCE_LENGTH = 256
_TRAINING_BATCH_BYTES = 1 << 19
# Total pseudocount used to smooth each state's emissions towards the corpus frequencies.
_PRIOR_TOKENS = 200


def tokenize(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)
    ids = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([END])]),
        ids,
        words.bounds + np.arange(len(texts) + 1),
    )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens and their counts, in descending order. The first ``own`` have dedicated symbols.

    ``shared_mass`` is the sum of count + 1 over the tokens of each shared symbol, plus 1 for an unknown token.
    """

    tokens: pa.Array
    counts: np.ndarray
    own: int
    shared_mass: np.ndarray

    def look_up(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens outside the lexicon."""
        lexicon_idx = (
            pc.index_in(vocabulary, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        data, offsets = flatten_bytes(vocabulary)
        symbols = np.where(
            lexicon_idx < self.own,
            lexicon_idx + _SHARED_SYMBOLS,
            np.frombuffer(data, np.uint8)[offsets[1:] - 1],
        )
        return symbols, np.append(self.counts, 0)[lexicon_idx]

    def encode(self, texts: pa.Array) -> dict:
        tokens = tokenize(texts)
        symbols = self.look_up(tokens.vocabulary)[0].astype(np.uint16)[tokens.ids]
        return {
            "symbols": build_string_array(symbols.tobytes(), 2 * tokens.bounds).view(
                pa.binary()
            )
        }


@dataclass(frozen=True)
class Parameters:
    """The initial state probabilities, and the transition and emission matrices with one row per state."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def log10_steps(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols in its sequence."""
        chains = ChainBatch(lengths)
        _, scale = chains.forward(
            self.start,
            self.transition,
            self.emission.take(symbols[chains.order], axis=1),
        )
        return np.log10(scale[chains.place])

    def expected_counts(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each state's expected start, transition and emission counts for an encoded batch, as a flat array."""
        n_states, n_symbols = self.emission.shape
        counts = np.zeros((n_states, 1 + n_states + n_symbols))
        for rows in slice_by_bytes(batch["symbols"], _TRAINING_BATCH_BYTES):
            data, offsets = flatten_bytes(batch["symbols"][rows])
            n_full_sequences, remainder = np.divmod(
                np.diff(offsets) // 2 - 1, _TRAINING_SEQUENCE_LENGTH
            )
            lengths = np.insert(
                np.full(n_full_sequences.sum(), _TRAINING_SEQUENCE_LENGTH),
                np.cumsum(n_full_sequences),
                remainder + 1,
            )
            chains = ChainBatch(lengths)
            symbols = np.frombuffer(data, np.uint16)[chains.order].astype(np.intp)
            posteriors = chains.posteriors(
                self.start, self.transition, self.emission.take(symbols, axis=1)
            )
            emission_counts = np.array(
                [
                    np.bincount(symbols, weights, n_symbols)
                    for weights in posteriors.states
                ]
            )
            counts += np.column_stack(
                [
                    posteriors.states[:, : len(lengths)].sum(axis=1),
                    posteriors.transitions,
                    emission_counts,
                ]
            )
        return counts.ravel()


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A fitted model. ``counts`` (``token``, ``n``) is a working table, which lasts until the application ends."""

    parameters: Parameters
    lexicon: Lexicon
    counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            tokens = tokenize(batch["text"][rows])
            yield pa.record_batch(
                {"token": tokens.vocabulary, "n": np.bincount(tokens.ids)}
            )


def _build_lexicon(
    counts: DataFrame, total_tokens: int, max_listed: int
) -> tuple[Lexicon, np.ndarray]:
    """Build the lexicon and compute the symbol frequencies.

    The lexicon size is bounded because at most k tokens can each account for 1/k of the total count.
    """
    dedicated_threshold = max(
        total_tokens / _MAX_DEDICATED_SYMBOLS, _MIN_DEDICATED_COUNT
    )
    top_tokens = counts.filter(
        col("n") >= min(total_tokens / max_listed, dedicated_threshold)
    ).toArrow()
    top_tokens = top_tokens.sort_by([("n", "descending"), ("token", "ascending")])
    top_counts = top_tokens["n"].to_numpy()
    dedicated_counts = top_counts[top_counts >= dedicated_threshold]

    last_byte = substring(col("token").cast("binary"), -1, 1)
    shared_counts, shared_vocab_sizes = np.zeros((2, _SHARED_SYMBOLS))
    for byte, *totals in (
        counts.filter(col("n") < dedicated_threshold)
        .groupBy(last_byte)
        .agg(F.sum("n"), count("*"))
        .collect()
    ):
        shared_counts[byte[0]], shared_vocab_sizes[byte[0]] = totals
    lexicon = Lexicon(
        top_tokens["token"].combine_chunks(),
        top_counts,
        len(dedicated_counts),
        shared_counts + shared_vocab_sizes + 1,
    )
    return lexicon, _normalize(np.concatenate([shared_counts + 1, dedicated_counts]))


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _baum_welch(
    encoded: DataFrame,
    frequencies: np.ndarray,
    n_states: int,
    iterations: int,
    seed: int,
) -> Parameters:
    """Estimate the model parameters with Baum-Welch.

    States are initialised with randomly perturbed emissions and a high self-transition probability, so that a few
    iterations are enough to distinguish different types of text.
    """
    emission_noise = np.random.default_rng(seed).lognormal(
        sigma=1.0, size=(n_states, len(frequencies))
    )
    uniform = np.full(n_states, 1 / n_states)
    parameters = Parameters(
        uniform,
        0.05 * uniform + 0.95 * np.eye(n_states),
        _normalize(frequencies * emission_noise),
    )
    for _ in range(iterations):
        counts = sum_over_batches(
            encoded,
            parameters.expected_counts,
            n_states * (1 + n_states + len(frequencies)),
        )
        start, transition, emission = np.split(
            counts.reshape(n_states, -1), [1, 1 + n_states], axis=1
        )
        smoothed = (
            start[:, 0] + 1,
            transition + 1,
            emission + _PRIOR_TOKENS * frequencies,
        )
        parameters = Parameters(*map(_normalize, smoothed))
    return parameters


def fit_hidden_markov(
    documents: DataFrame,
    *,
    states: int = 8,
    iterations: int = 6,
    max_listed: int = 4_000_000,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Count tokens and fit a hidden Markov model on all rows. A null text contributes only the end token.

    Each iteration is one pass over the symbols (two bytes per token), split into sequences of 256 so that long
    documents cost no more per token than short ones. ``max_listed`` limits how many token counts are sent to tasks.
    The remaining counts are joined in, so it does not affect scores. A model fitted on empty input treats all tokens
    as unknown.
    """
    texts = documents.select(sanitized_text().alias("text"))
    set_arrow_byte_limit(texts.sparkSession)
    counts = (
        texts.mapInArrow(_count_tokens, "token string, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    counts = materialize(counts, "token-counts")
    total_tokens, distinct_tokens = counts.agg(
        coalesce(F.sum("n"), lit(0)), count("*")
    ).first()
    lexicon, frequencies = _build_lexicon(counts, total_tokens, max_listed)
    with working_tables():
        symbols = map_texts(lexicon.encode, "symbols binary")["symbols"]
        encoded = materialize(documents.select(symbols.alias("symbols")), "symbols")
        parameters = _baum_welch(encoded, frequencies, states, iterations, seed)
    return HiddenMarkovModel(parameters, lexicon, counts, total_tokens, distinct_tokens)


def _count_tokens_per_text(tokens: TokenizedTexts, vocab_mask: np.ndarray) -> pa.Array:
    """Count the tokens selected by ``vocab_mask``, returning a list of (``token``, ``uses``) structs per text."""
    vocab_size = len(tokens.vocabulary)
    token_mask = vocab_mask[tokens.ids]
    pair_keys, counts = np.unique(
        lengths_to_parent_indices(tokens.lengths)[token_mask] * vocab_size
        + tokens.ids[token_mask],
        return_counts=True,
    )
    records = pa.record_batch(
        {"token": tokens.vocabulary.take(pair_keys % vocab_size), "uses": counts}
    ).to_struct_array()
    return build_list_array(
        records, np.searchsorted(pair_keys, np.arange(len(tokens.bounds)) * vocab_size)
    )


def _score_with_lexicon(
    texts: pa.Array, parameters: Parameters, lexicon: Lexicon
) -> dict:
    """Score texts, treating tokens outside the lexicon as unknown.

    Those tokens are returned in ``unlisted`` so that the caller can adjust the scores with their corpus counts.
    """
    tokens = tokenize(texts)
    symbols, counts = lexicon.look_up(tokens.vocabulary)
    log_counts = np.log10(counts + 1.0)
    within_symbol_log_probs = (symbols < _SHARED_SYMBOLS) * (
        log_counts - np.log10(lexicon.shared_mass.take(symbols, mode="clip"))
    )
    symbol_log_probs = parameters.log10_steps(symbols[tokens.ids], tokens.lengths)
    return {
        "n_tokens": tokens.lengths,
        "n_listed": tokens.sum((counts > 0)[tokens.ids]),
        "log_counts": tokens.sum(log_counts[tokens.ids]),
        "score": tokens.sum(symbol_log_probs + within_symbol_log_probs[tokens.ids]),
        "unlisted": _count_tokens_per_text(tokens, counts == 0),
    }


def score_likelihood(documents: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity`` per input row.

    ``score`` is the exact log10 probability of the full text under the model, and ``unigram_score`` is the same for
    an add-one smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text is
    scored as a single end token. Ids may be null or duplicated. A token outside the lexicon is looked up once per
    document, regardless of how often it occurs.
    """
    lexicon_scores = map_texts(
        partial(
            _score_with_lexicon, parameters=model.parameters, lexicon=model.lexicon
        ),
        "n_tokens long, n_listed long, log_counts double, score double, "
        "unlisted array<struct<token: string, uses: long>>",
    )
    # The generated row ids are non-deterministic, so materialise them before using them as a join key.
    partial_scores = documents.select("doc_id", lexicon_scores.alias("listed")).select(
        "doc_id", "listed.*"
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id()), "likelihoods"
    )
    rare_token_stats = (
        partial_scores.select("row", inline("unlisted"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.sum("uses").alias("rare_known"),
            F.sum(col("uses") * log10(col("n") + 1)).alias("rare_log_counts"),
        )
    )
    log_normalizer = log10(lit(model.train_tokens + model.distinct_tokens + 1))
    scored = partial_scores.join(rare_token_stats, "row", "left").fillna(
        0, ["rare_known", "rare_log_counts"]
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        (col("n_listed") + col("rare_known")).alias("n_known"),
        (
            col("log_counts")
            + col("rare_log_counts")
            - col("n_tokens") * log_normalizer
        ).alias("unigram_score"),
        (col("score") + col("rare_log_counts")).alias("score"),
    ).withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
