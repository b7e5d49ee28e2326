import numpy as np
import pytest

from wattloom.llm.neighbours import LSHForest, compute_hash_codes, nearest_neighbours
from wattloom.session import create_small_dataframe


def embeddings(spark, rows):
    records = (
        {"vec_id": vec_id, "embedding": vector, "shard": "mine"}
        for vec_id, vector in rows
    )
    return create_small_dataframe(
        spark, records, "vec_id long, embedding array<float>, shard string"
    )


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(3000, 24))
    return {
        "even": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "clustered": 50
        + rng.normal(size=(30, 24))[rng.integers(0, 30, 3000)]
        + noise / 5,
        "unequal lengths": noise * rng.lognormal(size=(3000, 1)),
        "a third copies": np.where(np.arange(3000)[:, None] % 3, noise, noise[0]),
    }[kind].astype(np.float32)


@pytest.mark.parametrize(
    ("kind", "task_bytes"),
    [
        ("even", 1 << 25),
        ("clustered", 1 << 21),
        ("clustered", 1 << 17),
        ("unequal lengths", 1 << 21),
        ("a third copies", 1 << 16),
    ],
)
def test_recall_against_brute_force(spark, kind, task_bytes):
    vectors = generate_vectors(kind)
    df = embeddings(spark, enumerate(vectors))
    neighbours_pdf = (
        nearest_neighbours(df, df.where("vec_id % 50 = 0"), task_bytes=task_bytes)
        .toArrow()
        .to_pandas()
    )
    hits = 0
    for query_id, rows in neighbours_pdf.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert list(rows["rank"]) == list(range(1, 11))
        assert list(rows.distance) == pytest.approx(distances[rows.vec_id], 1e-12)
        assert list(zip(rows.distance, rows.vec_id)) == sorted(
            zip(rows.distance, rows.vec_id)
        )
        hits += len(set(rows.vec_id) & set(np.argsort(distances, kind="stable")[:10]))
    assert hits / 600 >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 1.0]),
        (9, [1.0, 1.0]),
        (5, [1.0, -1.0]),
        (7, [-2.0, 0.0]),
        (8, [1.0, 0.0, 0.0]),
    ]
    df = embeddings(
        spark, [*enumerate(invalid_vectors, 100), *valid_rows, (None, [1.0, 0.0])]
    )
    neighbours_df = nearest_neighbours(
        df, df.where("vec_id IN (0, 8) OR vec_id >= 100")
    )
    assert neighbours_df.orderBy("rank").collect() == [
        (0, 1, 5, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 7, 3.0),
    ]
    assert nearest_neighbours(df.where("false"), df).isEmpty()
    assert nearest_neighbours(df, df.where("false")).isEmpty()


def test_radius_from_other_shards_prunes_search_in_shard_without_neighbours():
    vectors = generate_vectors("even").astype(float)
    hyperplanes = np.random.default_rng(1).standard_normal((96, 24, 48), np.float32)
    forest = LSHForest(np.arange(3000), vectors, hyperplanes)
    hash_codes = compute_hash_codes(vectors[:1], hyperplanes)[:, 0]
    unbounded, bounded = (
        forest.search(0, vectors[0], hash_codes, 10, 0.97, radius)
        for radius in (np.inf, 0.3)
    )
    assert len(unbounded.ids) == 10 and unbounded.distances.min() > 0.3
    assert len(bounded.ids) == 0 and 10 <= bounded.measured < unbounded.measured / 20
