import re
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from wattloom.llm.components import connected_components
from wattloom.llm.pigeonhole import (
    allocate_radii,
    group_correlated_bits,
    hamming_links,
    plan_layout,
)
from wattloom.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from wattloom.session import create_small_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(
    fingerprints: np.ndarray, labels: np.ndarray, distance: int
) -> np.ndarray:
    """Return the minimum label in each fingerprint's connected component, using all-pairs Hamming distances."""
    adjacency = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    while (
        (propagated := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = propagated
    return labels


def skewed_fingerprints() -> np.ndarray:
    """Generate fingerprints from few-bit random walks and a dense cluster, with a third sharing their upper 32 bits."""
    rng = np.random.default_rng(0)
    steps = np.bitwise_xor.reduce(
        rng.integers(0, 2, (40, 12, 4)) << rng.integers(0, 64, (40, 12, 4)), axis=2
    )
    walks = np.bitwise_xor.accumulate(steps, axis=1) ^ rng.integers(
        -(2**63), 2**63, (40, 1)
    )
    return np.unique(
        [
            *walks.ravel(),
            *(-1 ^ rng.integers(0, 2**14, 200) << 20),
            *(walks.ravel() & 2**32 - 1)[:350],
        ]
    )


@pytest.mark.parametrize(
    ("distance", "parts", "bucket_size"),
    [(2, None, 4096), (2, None, 32), (2, 2, 64), (3, 3, 4096), (0, None, 4096)],
)
def test_hamming_link_components_match_brute_force(spark, distance, parts, bucket_size):
    values = skewed_fingerprints()
    fingerprints_df = create_small_dataframe(
        spark, ({"fingerprint": value} for value in values), "fingerprint long"
    )
    components_df = connected_components(
        hamming_links(fingerprints_df, distance, parts=parts, bucket_size=bucket_size)
    )
    expected = {
        node: root
        for node, root in zip(values, brute_force_components(values, values, distance))
        if node != root
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_skips_skewed_fingerprint_parts_without_losing_links(spark):
    rng = np.random.default_rng(3)
    skewed = rng.integers(0, 2**42, 900)
    flip_masks = np.bitwise_xor.reduce(1 << rng.integers(0, 64, (900, 2)), axis=1)
    values = np.unique(
        [*skewed, *(skewed ^ flip_masks), *rng.integers(-(2**63), 2**63, 1200)]
    )
    fingerprints_df = create_small_dataframe(
        spark, ({"fingerprint": value} for value in values), "fingerprint long"
    )
    radii = plan_layout(fingerprints_df, 2).radii(values)
    assert (
        (radii.sum(axis=0) == 0).all()
        and (radii == 0).all(axis=0).any()
        and (radii == -1).any()
    )
    expected = {
        node: root
        for node, root in zip(values, brute_force_components(values, values, 2))
        if node != root
    }
    assert (
        dict(connected_components(hamming_links(fingerprints_df, 2)).collect())
        == expected
    )


def test_radius_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((3, 5, 50)).cumsum(axis=1)
    candidate_costs = [
        sum(costs[part, share] for part, share in enumerate(s))
        for s in product(range(5), repeat=3)
        if sum(s) == 4
    ]
    actual_costs = np.take_along_axis(
        costs, allocate_radii(costs)[:, None] + 1, axis=1
    ).sum(axis=(0, 1))
    assert actual_costs == pytest.approx(np.min(candidate_costs, axis=0))


def test_correlated_bits_are_grouped_together():
    group_ids = np.arange(12) % 3
    groups = group_correlated_bits(
        np.where(group_ids[:, None] == group_ids, -0.8, 0.1), 3
    )
    assert sorted(sorted(group) for group in groups) == [
        [0, 3, 6, 9],
        [1, 4, 7, 10],
        [2, 5, 8, 11],
    ]


def test_path_and_star_graphs_each_form_one_component(spark):
    path = np.random.default_rng(2).permutation(60)
    edges = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(100, 400))]
    edges_df = create_small_dataframe(
        spark,
        ({"node": max(edge), "parent": min(edge)} for edge in edges),
        "node long, parent long",
    )
    assert sorted(connected_components(edges_df).groupBy("root").count().collect()) == [
        (0, 59),
        (100, 300),
    ]


def test_near_duplicate_groups_match_reference(spark):
    base = generate_text(0, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        base.upper(),
        *(f"{base} {generate_text(k, k)}" for k in range(30)),
        *(generate_text(k, 40) for k in range(30)),
    ]
    fingerprints = np.array(
        [reference_fingerprint(text) for text in texts], np.uint64
    ).view(np.int64)
    expected = brute_force_components(fingerprints, np.arange(len(texts)), 2)
    assert len(set(expected)) < len(set(fingerprints))
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert sorted(groups_df.collect()) == list(
        zip(range(len(texts)), fingerprints, expected)
    )


def test_simhash_of_single_shingle_equals_its_xxhash64(spark):
    assert (
        documents(spark, [(0, " Ab\tÉ ")])
        .select(simhash() == xxhash64(lit("ab É")))
        .first()[0]
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [
        (5, a),
        (3, a),
        (3, a),
        (4, a.upper()),
        (7, b),
        (7, c),
        (None, d),
        (1, d),
        (8, None),
        (9, ""),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    expected = [(3, a), (7, b), (7, c), (None, d), (8, None)]
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)
    assert_columns_preserved(deduped_df)


def test_empty_input_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
