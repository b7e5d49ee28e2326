"""Secret scanning tests. All credentials in this file are fake, and most are randomly generated."""

import random
import re
import string
import uuid

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_hashed_before_exploding,
    assert_native_plan,
    documents,
)
from wattloom.llm.secret_scan import (
    common_words,
    find_candidates,
    fit_secret_forest,
    label_by_heuristics,
    longest_word_pattern,
    scan_secrets,
    score_candidates,
)
from wattloom.session import create_small_dataframe

WORDS = "default client handler factory request storage manager service account number".split()
FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def generate_findings(seed: int, count: int) -> list[dict]:
    """Generate labelled secrets and false positives that differ only in word content, context or file path."""
    rng, findings = random.Random(seed), []
    for _ in range(count):
        alphabet = rng.choice(
            [string.ascii_letters + string.digits, "0123456789abcdef"]
        )
        key = "".join(rng.choices(alphabet, k=rng.randint(18, 44)))
        identifier = "".join(word.capitalize() for word in rng.sample(WORDS, 4))
        secret_prefix = rng.choice(
            ['api_key = "', "password=", "Authorization: Bearer ", "token: "]
        )
        value, before, path, is_secret = rng.choice(
            [
                (key, secret_prefix, "deploy/prod.env", True),
                (key, secret_prefix, "src/app.py", True),
                (key, secret_prefix, "tests/fixtures/app.py", False),
                (
                    key,
                    rng.choice(["fixed in commit ", "sha256: "]),
                    "src/app.py",
                    False,
                ),
                (identifier, secret_prefix, "src/app.py", False),
                (
                    str(uuid.UUID(int=rng.getrandbits(128))),
                    "request id=",
                    "deploy/prod.env",
                    False,
                ),
            ]
        )
        findings.append(
            {
                "value": value,
                "before": before,
                "after": "\n",
                "path": path,
                "is_secret": is_secret,
            }
        )
    return findings


@pytest.fixture(scope="module")
def forest(spark):
    invalid_rows = [{"value": None, "is_secret": False}, {"value": "no verdict"}]
    return fit_secret_forest(
        create_small_dataframe(
            spark, generate_findings(0, 600) + invalid_rows, FINDING_SCHEMA
        ),
        WORDS,
        trees=20,
    )


def test_forest_separates_secrets_from_false_positives_on_held_out_data(spark, forest):
    held_out_df = create_small_dataframe(
        spark, generate_findings(1, 400), FINDING_SCHEMA
    ).selectExpr("*", "is_secret AS truth")
    scored_df = score_candidates(held_out_df, forest).toArrow().to_pandas()
    assert (
        scored_df.is_secret[scored_df.truth].mean() > 0.98
        and scored_df.is_secret[~scored_df.truth].mean() < 0.02
    )
    assert scored_df.score.between(0, 1).all()


def test_scan_locates_secrets_at_any_offset(spark, forest):
    secret = "q7Hs82KdLm04ZxPw91TbVc5R"
    digest = "3f9a1c07be52d8846a0e7c1b95d2f3a4c6e80b17"
    text = f'é🙂\x00 token: {secret}\nsee commit {digest} {"filler " * 50_000} api_key = "{digest}"'
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, text), (None, text)]
    ).selectExpr("*", "'src/app.py' AS source")
    findings_df = scan_secrets(docs_df, forest)
    assert sorted(findings_df.select("start", "value").collect()) == [
        (text.index(secret), secret),
        (text.rindex(digest), digest),
    ]
    assert_native_plan(findings_df)


def test_heuristics_label_only_unambiguous_candidates(spark):
    expected_labels = {
        "see AKIA" + "Q7HS82KDLM04ZXPW now": True,
        "db_password=hunter2x9": True,
        "api_key: YOUR_KEY_GOES_HERE_1": False,
        "an incomprehensibilities word": False,
        "commit 3f9a1c07be52d8846a0e7c1b": False,
        "lonely q7Hs82KdLm04ZxPw91Tb==": None,
    }
    candidates_df = find_candidates(
        documents(spark, enumerate(expected_labels)).selectExpr(
            "*", "string(NULL) AS source"
        )
    )
    assert candidates_df.count() == len(expected_labels)
    actual_labels = dict(
        label_by_heuristics(candidates_df).select("doc_id", "is_secret").collect()
    )
    assert [
        actual_labels.get(doc_id) for doc_id in range(len(expected_labels))
    ] == list(expected_labels.values())


def test_common_words_are_ranked_by_document_frequency(spark):
    docs_df = documents(
        spark,
        enumerate(["cat cat cat dog, emu", "dog emu. ox", "bee x-ray ant9", None]),
    )
    assert common_words(docs_df, 3) == ["dog", "emu", "bee"]


def test_keeps_all_candidates_without_training_data(spark):
    forest = fit_secret_forest(
        create_small_dataframe(spark, [], FINDING_SCHEMA),
        common_words(documents(spark, [])),
    )
    assert (
        scan_secrets(
            documents(spark, [(0, "incomprehensibilities")]), forest, path="key"
        ).count()
        == 1
    )
    assert scan_secrets(documents(spark, []), forest, path="key").isEmpty()


@pytest.mark.parametrize("size", [0, 1, 5, 40])
def test_nested_pattern_matches_longest_first_alternation(size):
    rng = random.Random(size)
    words = ["".join(rng.choices("ab.", k=rng.randint(1, 5))) for _ in range(size)]
    reference_pattern = (
        "|".join(map(re.escape, sorted(words, key=len, reverse=True))) or "(?!)"
    )
    text = "".join(rng.choices("ab.c", k=2000))
    assert re.findall(longest_word_pattern(words), text) == re.findall(
        reference_pattern, text
    )


def test_text_is_hashed_once_before_exploding_candidates(spark):
    assert_hashed_before_exploding(
        find_candidates(documents(spark, [(1, "text")]), path="place")
    )
