import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from wattloom.llm import bpe
from wattloom.llm.bpe import MergeTable, Vocabulary, decode, encode, encode_and_decode

# Fragments of synthetic text that exercise every normalization, pre-tokenization and merge rule.
TEXT_FRAGMENTS = [
    *"a A aa é e\u0301 \u0301 Σ İ ß 's 'LL ' 7 ½ ! ... - 日本 🙂 the ing".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <|".split(),
    *" \n\t\r\x00\x1c\x85\xa0\u180e\u2003\u200b\u3000\ufeff",
    *[" "] * 8,
]


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 1 << 16)
    rng = random.Random(0)
    fragment_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(3000)
    ]
    unicode_text = "".join(
        chr(rng.choice([32, rng.randrange(0x800), rng.randrange(0xD800)]))
        for _ in range(30_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 400_000),
        generate_text(1, 3000).replace(" ", "").replace(".", ""),
        unicode_text,
        *fragment_texts,
    ]
    docs = documents(spark, enumerate(texts)).coalesce(1).sortWithinPartitions("doc_id")
    actual = encode_and_decode(docs, Vocabulary(vocabulary_file(name))).toArrow()

    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert actual["token_ids"].to_pylist() == expected
    assert actual["decoded"].to_pylist() == [
        reference_tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = Vocabulary(vocabulary_file("byte_bpe_50k.json"))
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).selectExpr(
        "*", "'old' AS token_ids"
    )
    decoded_df = decode(encode(docs, vocabulary), vocabulary)
    assert decoded_df.filter("decoded = coalesce(text, '')").count() == 2 * len(
        EDGE_CASE_TEXTS
    )
    assert_columns_preserved(decoded_df)
    assert encode(documents(spark, []), vocabulary).isEmpty()
    edge_case_df = spark.sql(
        "VALUES (0, NULL), (1, array(64, NULL)), (2, array(127)) AS t(key, token_ids)"
    )
    assert [
        row.decoded for row in decode(edge_case_df, vocabulary).orderBy("key").collect()
    ] == ["", None, "�"]


def test_merges_apply_lowest_rank_first_then_left_to_right():
    merges = MergeTable.of(np.array([[1, 2, 3], [0, 0, 4], [0, 1, 5], [4, 4, 6]]))
    tokens, lengths = merges.apply(
        np.array([0, 1, 2, *[0] * 7, 1, 0, 1]), np.array([3, 7, 1, 2])
    )
    assert (list(tokens), list(lengths)) == ([0, 3, 6, 4, 0, 1, 5], [2, 3, 1, 1])


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(
        vocabulary_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        Vocabulary(tmp_path / "dropout.json")
    with pytest.raises(ValueError, match="later merge"):
        MergeTable.of(np.array([[2, 0, 3], [0, 1, 2]]))
