"""Byte-pair encoding and decoding, with merges vectorised across words in NumPy.

The symbols of all uncached words in a batch are stored in one flat array. Each pass looks up the ranks of the changed
pairs by binary search over the sorted pair keys, then merges the lowest-ranked pairs in every word. The vocabulary is
loaded from a ``tokenizers`` JSON file. That library is only used to normalise and pre-tokenize text that a task has
not seen yet, so that Unicode handling exactly matches other consumers of the file.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wattloom.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    build_list_array,
    map_texts,
    lengths_to_parent_indices,
    build_string_array,
)
from wattloom.llm.frames import with_struct_fields
from wattloom.session import set_arrow_byte_limit

_REMEMBERED_BYTES = 8 << 20

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to U+0100 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}


@dataclass(frozen=True)
class MergeTable:
    """Sorted pair keys, their ranks and each rank's merged token id. The last key is a sentinel for unknown pairs."""

    keys: np.ndarray
    ranks: np.ndarray
    made: np.ndarray

    @staticmethod
    def of(rules: np.ndarray) -> MergeTable:
        """Build the table from (left, right, merged) token id rows in rank order."""
        left, right, merged = rules.T
        rank_by_token = np.full(rules.max(initial=0) + 1, -1)
        rank_by_token[merged] = np.arange(len(merged))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merged))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        return MergeTable(np.sort(keys), np.argsort(keys), merged)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all possible merges to concatenated words of the given lengths. Return token ids and new lengths."""
        no_merge_rank = len(self.made)
        symbols = symbols.astype(np.int64)
        word_idx = lengths_to_parent_indices(lengths)
        rank = np.full(len(symbols), no_merge_rank)
        stale = np.ones(len(symbols), bool)
        finished = [(word_idx[:0], symbols[:0])]
        while len(symbols):
            is_word_end = np.diff(word_idx, append=-1) != 0
            pair_idx = np.flatnonzero(stale & ~is_word_end)
            keys = symbols[pair_idx] << 32 | symbols[pair_idx + 1]
            slots = np.searchsorted(self.keys, keys)
            rank[is_word_end] = no_merge_rank
            rank[pair_idx] = np.where(
                self.keys[slots] == keys, self.ranks[slots], no_merge_rank
            )

            word_lengths = np.diff(np.flatnonzero(is_word_end), prepend=-1)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, lengths_to_offsets(word_lengths)[:-1]),
                word_lengths,
            )
            active = min_rank < no_merge_rank
            finished.append((word_idx[~active], symbols[~active]))

            # Identical pairs overlap in a run such as "aaaaa", so merge every other pair, starting from the left.
            merge_idx = np.flatnonzero(active & (rank == min_rank))
            run_start = np.maximum.accumulate(
                merge_idx * (np.diff(merge_idx, prepend=-2) > 1)
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            symbols[merge_idx], active[merge_idx + 1] = (
                self.made[rank[merge_idx]],
                False,
            )
            stale = np.zeros(len(symbols), bool)
            stale[merge_idx] = stale[merge_idx - 1] = True
            symbols = symbols[active]
            word_idx = word_idx[active]
            rank = rank[active]
            stale = stale[active]
        word_idx, symbols = map(np.concatenate, zip(*finished))
        return symbols[np.argsort(word_idx, kind="stable")].astype(
            np.int32
        ), np.bincount(word_idx, minlength=len(lengths))


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks that no token can cross. Return the chunks and each text's offsets into them.

    Splits occur before each space that follows a visible character. Visible means printable ASCII or U+00C0 to
    U+07FF, as determined from the two preceding UTF-8 bytes.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.frombuffer(b"  " + data, np.uint8)
    second_prev_byte = padded[:-2]
    prev_byte = padded[1:-1]
    current_byte = padded[2:]
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (
        second_prev_byte >= 0xC3
    ) & (second_prev_byte <= 0xDF)
    is_boundary = np.append((current_byte == 0x20) & follows_visible, True)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return build_string_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, offsets
    )


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. Unsupported features raise ``ValueError``."""

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = tokenizers.Tokenizer.from_str(config_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder_type = config["decoder"] and config["decoder"]["type"]
        if (
            model["type"] != "BPE"
            or decoder_type not in (None, "ByteLevel")
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
            or any(" " in token["content"] for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable.of(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
            ).reshape(-1, 3)
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = {token["content"]: token["id"] for token in added_tokens}
        special_regex = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({special_regex or '(?!)'})")
        self._letters = np.zeros((2, 512), np.int64)
        for char in _CHAR_TO_BYTE:
            self._letters[:, ord(char)] = vocab[char], vocab[char + word_suffix]

        # Without a decoder, decoding joins the raw token strings with spaces.
        id_to_bytes = {
            vocab[token]: (
                bytes(map(_CHAR_TO_BYTE.get, token)) if decoder_type else token.encode()
            )
            for token in vocab
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self._joiner = b"" if decoder_type else b" "

    def encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Return the token ids of each chunk. Special tokens become single-symbol words, so they are never merged."""
        words, special_ids, offsets = [], {}, [0]
        for chunk in chunks:
            for part in self._special_pattern.split(chunk):
                if part in self._special:
                    special_ids[len(words)] = self._special[part]
                    words.append("?")
                elif part:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    words += [
                        word for word, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64)
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word_ends = np.cumsum(lengths) - 1
        symbols = self._letters[0, code_points]
        symbols[word_ends] = self._letters[1, code_points[word_ends]]
        symbols[word_ends[list(special_ids)]] = list(special_ids.values())
        token_ids, lengths = self._merges.apply(symbols, lengths)
        return build_list_array(token_ids, lengths_to_offsets(lengths)[offsets])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        token_bytes = build_list_array(
            self._spellings.take(token_ids.flatten()),
            lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
        )
        joined = pc.binary_join(token_bytes, self._joiner).to_pylist()
        return pa.array(
            [
                None if text is None else text.decode(errors="replace")
                for text in joined
            ],
            pa.string(),
        )


class _Encoder:
    """Encodes batches of texts, caching up to 8 MB of chunks so that a task encodes each common word only once."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._chunks = pa.array([], pa.string())
        self._tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> dict:
        while self._chunks.nbytes > _REMEMBERED_BYTES:
            self._chunks = self._chunks[: len(self._chunks) // 2]
        n_cached, (chunks, offsets) = len(self._chunks), _split_before_spaces(texts)
        dict_encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        self._chunks = dict_encoded.dictionary
        new_token_ids = self._vocabulary.encode_chunks(
            self._chunks[n_cached:].to_pylist()
        )
        self._tokens = pa.concat_arrays([self._tokens[:n_cached], new_token_ids])
        token_ids = self._tokens.take(dict_encoded.indices[n_cached:])
        return {
            "token_ids": build_list_array(
                token_ids.flatten(),
                lengths_to_offsets(token_ids.value_lengths().to_numpy())[offsets],
            )
        }

    def round_trip(self, texts: pa.Array) -> dict:
        encoded = self.encode(texts)
        return encoded | {"decoded": self._vocabulary.decode(encoded["token_ids"])}


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for the full text (empty if null). Special tokens are recognised but never inserted."""
    return with_struct_fields(
        documents, map_texts(_Encoder(vocabulary).encode, "token_ids array<int>")
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column.

    A null list yields an empty string, a null id yields null, and an unknown id raises an error.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return vocabulary.decode(token_ids)

    set_arrow_byte_limit(rows.sparkSession)
    return rows.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in a single Python worker to show the text as a model receives it."""
    return with_struct_fields(
        documents,
        map_texts(
            _Encoder(vocabulary).round_trip, "token_ids array<int>, decoded string"
        ),
    )
