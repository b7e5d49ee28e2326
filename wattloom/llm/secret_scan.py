"""Detect credentials in text and filter false positives with a random forest, using only DataFrame functions.

A high-recall regex extracts candidates. Their features cover length, character transitions, dictionary word coverage,
document path and surrounding keywords. The forest is trained on labelled findings and then compiled to a single SQL
expression, so scanning needs no Python UDFs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wattloom.llm.frames import document_key, let, union_all, sanitized_text

_CONTEXT_CHARS = 40
_MARKER = "\x00"

# Matches a value of at least six characters after "=" or ":", or any long run of base64 or base64url characters.
_CANDIDATE_PATTERN = (
    r"""([=:][ \t]{0,3}["']?)(?!//)([^\s"'=:,;@][^\s"',;@]{5,}+)"""
    r"|(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![^\s\"',;]))?)"
)

# Access key formats documented by their providers.
_PROVIDER_KEY_PATTERN = (
    r"^(?:A[KS]IA[A-Z0-9]{16}|gh[pousr]_\w{36,}|glpat-[\w-]{20,}"
    r"|xox[abprs]-[\w-]{10,}|[sr]k_live_\w{16,}|AIza[\w-]{35})$"
)
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|redacted|your[_-]|x{5}|\*{5}|^[$<{%]"
)
_UUID_PATTERN = r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$"

# Keywords that indicate a credential or a benign identifier, and path fragments that indicate config or sample files.
_CREDENTIAL_WORD_PATTERN = r"(?i)(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?|auth|bearer)(?![a-z])"
_IDENTIFIER_WORD_PATTERN = r"(?i)(?<![a-z])(?:commit|checksum|digest|hash|sha\d*|md5|etag|uuid|id|version|revision)(?![a-z])"
_CONFIG_PATH_PATTERN = (
    r"(?i)conf|setting|secret|credential|deploy|\.(?:env|ini|properties|toml|ya?ml)"
)
_SAMPLE_PATH_PATTERN = r"(?i)test|example|sample|fixture|mock|docs?/|\.(?:lock|md|rst)"


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate secret: ``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path``.

    ``start`` is a zero-based character offset. ``before`` and ``after`` hold up to 40 characters of context, truncated
    at adjacent candidates. Null text yields no candidates, a null path becomes an empty string, and rows with the same
    id, text and path are deduplicated.
    """
    marked_text = regexp_replace(
        replace(sanitized_text(), lit(_MARKER), lit(" ")),
        _CANDIDATE_PATTERN,
        f"$1{_MARKER}$2$3{_MARKER}",
    )

    def extract_candidates(parts: Column) -> Column:
        def build_candidate(index: Column) -> Column:
            return struct(
                index.alias("at"),
                F.length(parts[index - 1]).alias("gap"),
                parts[index].alias("value"),
                F.right(parts[index - 1], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(parts[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        return when(
            size(parts) > 1,
            transform(sequence(lit(1), size(parts) - 2, lit(2)), build_candidate),
        )

    # Compute the key in a separate select from inline() to avoid rehashing the full text for every candidate.
    keyed_documents = documents.select(
        document_key().alias("document"),
        coalesce(col(path).cast("string"), lit("")).alias("path"),
        "text",
    )
    candidates = keyed_documents.select(
        "document",
        "path",
        inline(let(F.split(marked_text, _MARKER), extract_candidates)),
    )
    end = F.sum(col("gap") + F.length("value")).over(
        Window.partitionBy("document", "path").orderBy("at")
    )
    start = (end - F.length("value")).alias("start")
    return candidates.distinct().select(
        "document.doc_id", start, "value", "before", "after", "path"
    )


def common_words(documents: DataFrame, max_words: int = 2000) -> list[str]:
    """Return the words of 3 to 20 lowercase ASCII letters with the highest document frequency in the full corpus."""
    words = array_distinct(
        regexp_extract_all(sanitized_text(), lit(r"(?<!\S)[a-z]{3,20}+(?![^\s.,])"), 0)
    )
    counts = documents.select(explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(desc("count"), "word").limit(max_words).collect()
    ]


def longest_word_pattern(words: Sequence[str]) -> str:
    """Build a regex that matches the longest of ``words``, structured as a trie to avoid trying each word in turn."""
    by_initial = groupby(sorted(filter(None, words)), itemgetter(0))
    branches = [
        re.escape(initial) + longest_word_pattern([word[1:] for word in group])
        for initial, group in by_initial
    ]
    if not branches:
        return "" if words else "(?!)"
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}"


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, before, after, path = (
        coalesce(name, lit("")) for name in ("value", "before", "after", "path")
    )
    length = greatest(F.length(value), lit(1))
    word_pattern = longest_word_pattern(dictionary)

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "value_length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^A-Za-z0-9]"),
        "digit_transitions": match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": match_ratio(
            "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": 1
        - F.length(regexp_replace(lower(value), word_pattern, "")) / length,
        "placeholder_word": value.rlike(_PLACEHOLDER_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "assigned": before.rlike(r"[=:]\W*$"),
        "credential_before": before.rlike(_CREDENTIAL_WORD_PATTERN),
        "credential_after": after.rlike(_CREDENTIAL_WORD_PATTERN),
        "identifier_before": before.rlike(_IDENTIFIER_WORD_PATTERN),
        "identifier_after": after.rlike(_IDENTIFIER_WORD_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def label_by_heuristics(candidates: DataFrame) -> DataFrame:
    """Assign weak labels to unambiguous candidates and drop the rest, for corpora without reviewed findings.

    Positives are provider key formats, and values with both letters and digits assigned to a credential keyword.
    Negatives are placeholders and, unless preceded by a credential keyword, words, numbers, UUIDs and values that
    follow an identifier keyword.
    """
    value, before = col("value"), col("before")
    is_assigned_credential = (
        before.rlike(rf"{_CREDENTIAL_WORD_PATTERN}\W*[=:]\W*$")
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
    )
    has_benign_format = value.rlike(
        rf"^(?:\p{{Lu}}?[\p{{Ll}}/._-]+|[\p{{Lu}}_-]+|[\d.+-]+)$|{_UUID_PATTERN}"
    )
    is_benign = ~before.rlike(_CREDENTIAL_WORD_PATTERN) & (
        has_benign_format | before.rlike(rf"{_IDENTIFIER_WORD_PATTERN}\W*$")
    )
    is_secret = value.rlike(_PROVIDER_KEY_PATTERN) | is_assigned_credential
    label = (
        when(value.rlike(_PLACEHOLDER_PATTERN), False)
        .when(is_secret, True)
        .when(is_benign, False)
    )
    return candidates.withColumn("is_secret", label).filter(isnotnull("is_secret"))


@dataclass(frozen=True)
class SecretForest:
    """A fitted random forest: the word dictionary and one SQL expression per tree over the feature columns."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Recursively convert the next subtree in an MLlib tree's debug string to a SQL expression."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _tree_to_sql(lines, feature_names)
        _ = next(lines)
        right = _tree_to_sql(lines, feature_names)
        return f"IF({feature_names[int(split[1])]} <= {split[2]}D, {left}, {right})"
    return f"{float(line.removeprefix('Predict:'))}D"


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    sample_size: int = 20_000,
    trees: int = 40,
    max_depth: int = 7,
    seed: int = 0,
) -> SecretForest:
    """Fit the random forest on findings with the columns of :func:`find_candidates` and a boolean ``is_secret``.

    Samples up to ``sample_size`` distinct findings, half per class. Sampling is hash-based, so the result does not
    depend on partitioning. Null labels are ignored. With no training data, every candidate is classified as a secret.
    """
    input_cols = ["value", "before", "after", "path"]
    distinct_findings = (
        findings.select(*input_cols, "is_secret")
        .distinct()
        .withColumn("draw", xxhash64(*input_cols))
    )
    class_dfs = (
        distinct_findings.filter(col("is_secret") == label) for label in (True, False)
    )
    sample_df = union_all(
        df.orderBy("draw").limit(sample_size // 2) for df in class_dfs
    )
    features = _build_features(dictionary)
    train_df = sample_df.withColumns(
        features | {"label": col("is_secret").cast("double")}
    )
    # MLlib's bootstrap sampling depends on partitioning and row order, so sort the bounded sample in one partition.
    train_df = train_df.repartition(1).sortWithinPartitions("draw", "label")
    train_df = (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(train_df)
        .persist()
    )
    try:
        if train_df.isEmpty():
            return SecretForest(tuple(dictionary), ("1D",))
        # With 0/1 labels, variance is equivalent to Gini impurity, and a leaf's mean is its fraction of secrets.
        regressor = RandomForestRegressor(
            numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=seed
        )
        forest = regressor.fit(train_df)
    finally:
        train_df.unpersist()
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretForest(
        tuple(dictionary),
        tuple(_tree_to_sql(lines, list(features)) for lines in tree_dumps),
    )


def score_candidates(
    candidates: DataFrame, forest: SecretForest, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (the mean predicted probability across trees) and ``is_secret`` (``score >= threshold``)."""
    features = (
        feature.alias(name)
        for name, feature in _build_features(forest.dictionary).items()
    )
    features_df = candidates.drop("score", "is_secret").select(
        struct("*").alias("candidate"), *features
    )
    tree_predictions = expr(f"array({', '.join(forest.trees)})")
    score = aggregate(tree_predictions, lit(0.0), lambda acc, x: acc + x) / len(
        forest.trees
    )
    return features_df.select("candidate.*", score.alias("score")).withColumn(
        "is_secret", col("score") >= threshold
    )


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    *,
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the candidates from :func:`find_candidates` that are classified as secrets, with their ``score``."""
    return (
        score_candidates(find_candidates(documents, path), forest, threshold)
        .filter("is_secret")
        .drop("is_secret")
    )
