"""Clustering against a plain version in whole numbers; all vectors are made up."""

import hashlib
import math

import numpy as np
import pytest

from aistrail.llm import clusters

SCHEMA = "vec_id long, embedding array<float>, Cluster string"


def plain(rows, count, rounds):
    rows = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows]
    drawn = sorted(rows, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())[:count]
    centroids = [vector for _, vector in drawn]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        held = [[] for _ in centroids]
        for _, vector in rows:
            held[nearest(vector)[1]].append(vector)
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else old for own, old in zip(held, centroids)]
    return {vec_id: nearest(vector)[::-1] for vec_id, vector in rows}, centroids


def test_clusters_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BLOCK_ROWS", 7)
    monkeypatch.setattr(clusters, "BLOCK_COLUMNS", 3)
    draw = np.random.default_rng(1)
    vectors = [(n, draw.normal(n % 4, 0.3, 8).astype(np.float32).tolist()) for n in range(60)]
    vectors += [(100 + n, vectors[0][1]) for n in range(20)]  # a group of copies
    odd = [(200, None), (201, [1.0]), (202, [None] * 8), (203, [float("nan")] * 8), (204, [float("inf")] * 8), (205, [])]
    table = spark.createDataFrame([(*row, None) for row in vectors + odd], SCHEMA)
    found = clusters.cluster_vectors(table, clusters=5, rounds=4, dimensions=8).collect()
    expected, centroids = plain(vectors, 5, 4)
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in found} == expected
    for row in found:
        assert row["inertia"] == sum(distance for _, distance in expected.values())
        assert row["cluster_inertia"] == sum(d for cluster, d in expected.values() if cluster == row["cluster"])
        assert row["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[row["cluster"]])).encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(1, [0.5] * 64, None)]])
def test_fewer_vectors_than_clusters(spark, rows):
    found = clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(row["vec_id"], row["cluster"], row["distance"]) for row in found] == [(1, 0, 0)][: len(rows)]
