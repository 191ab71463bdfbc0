"""Tests that validate nearest-neighbour search and clustering against brute-force results."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ferrocast.modelling import neighbours
from ferrocast.modelling.kmeans import refine_clusters
from ferrocast.modelling.outlooks import cluster_country_outlooks, similar_countries
from ferrocast.storage.layers import GOLD
from ferrocast.storage.tables import Warehouse
from tests.compare import run_sql_definition


def exact_outlooks(data_dir):
    tons_by_country = defaultdict(dict)
    for row in run_sql_definition(data_dir, "country_year_facts").to_pylist():
        if (
            row["year"] >= 2023
            and row["crude_steel_tons_thousands"] > 0
            and row["forecast_method"] != "swip_fallback"
        ):
            tons_by_country[row["country"]][row["year"]] = float(
                row["crude_steel_tons_thousands"]
            )
    return {
        country: np.clip(
            np.log(
                [tons_by_year[year] / tons_by_year[2023] for year in range(2024, 2034)]
            ),
            -1,
            1,
        )
        for country, tons_by_year in tons_by_country.items()
        if len(tons_by_year) == 11
    }


def recall(rows, vectors, k, every=1):
    """Check ranks and distances, then return the fraction of results among the true ``k`` nearest neighbours."""
    peers_by_id = defaultdict(list)
    matrix = np.array(list(vectors.values()))
    for row in sorted(rows, key=lambda row: row.place):
        peers_by_id[row[0]].append(row)
    hits = []
    for point_id in list(vectors)[::every]:
        top_k_distances = np.sort(np.linalg.norm(matrix - vectors[point_id], axis=1))[
            1 : k + 1
        ]
        distances = [
            np.linalg.norm(vectors[point_id] - vectors[row.peer])
            for row in peers_by_id[point_id]
        ]
        assert [row.place for row in peers_by_id[point_id]] == list(
            range(1, len(top_k_distances) + 1)
        )
        assert len({row.peer for row in peers_by_id[point_id]} - {point_id}) == len(
            top_k_distances
        )
        assert [row.distance for row in peers_by_id[point_id]] == pytest.approx(
            sorted(distances), abs=1e-12
        )
        hits += [distance <= top_k_distances[-1] + 1e-9 for distance in distances]
    return np.mean(hits)


def test_similar_countries_match_exact_nearest_neighbours(spark, sample_dir):
    assert (
        recall(
            similar_countries(spark, sample_dir).collect(),
            exact_outlooks(sample_dir),
            5,
        )
        == 1
    )


@pytest.mark.parametrize("size", [4, 3000, 30_000])
def test_candidates_per_point_stay_bounded_and_recall_stays_high_with_duplicates(
    spark, size
):
    matrix = np.random.default_rng(0).normal(0, 0.1, (size, 10)).cumsum(axis=1).round(2)
    matrix[::3] = matrix[0]
    matrix[1] = 50
    vectors = {f"point {i}": vector for i, vector in enumerate(matrix)}
    points_df = spark.createDataFrame(
        pa.table({"id": list(vectors), "vector": matrix.tolist()})
    )
    block_sizes = dict(
        neighbours.assign_blocks(points_df, curves=8, block_size=1000)
        .groupBy("block")
        .count()
        .collect()
    )
    assert sum(num_rows**2 for num_rows in block_sizes.values()) / size == 8 * min(
        size, 1000
    )
    neighbour_rows = neighbours.find_nearest_neighbours(
        points_df, 5, block_size=1000
    ).collect()
    assert recall(neighbour_rows, vectors, 5, every=1 + size // 500) >= 0.9


def test_clustering_raises_when_not_converged(spark):
    table = pa.table(
        {"vector": [[float(i)] for i in range(20)], "cluster": [0] + [1] * 19}
    )
    with pytest.raises(ArithmeticError, match="not converged"):
        refine_clusters(spark.createDataFrame(table), 2, width=1, most_steps=1)


def test_clusters_are_stable_deterministic_and_tighter_than_quantile_bands(
    spark, sample_dir, tmp_path, configure
):
    outlooks = exact_outlooks(sample_dir)
    rows = (
        cluster_country_outlooks(spark, sample_dir, str(tmp_path))
        .orderBy("log_growth", "country")
        .collect()
    )
    assert sorted(row.country for row in rows) == sorted(outlooks)
    matrix = np.array([outlooks[row.country] for row in rows])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == set(range(5))

    centroids = np.array([matrix[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert [row.log_growth for row in rows] == pytest.approx(matrix[:, -1], abs=1e-12)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (assigned_distances**2).sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(matrix, 5)
    )
    stored_clusters = sorted(
        Warehouse(spark, str(tmp_path)).scan_model(GOLD, "outlook_clusters").collect()
    )
    assert np.allclose([row.mean_outlook for row in stored_clusters], centroids)

    configure(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert {
        row[:2] for row in cluster_country_outlooks(spark, sample_dir).collect()
    } == {row[:2] for row in rows}


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.1] * 20, 1),
        ([0.1] * 18 + [0.3, 0.7], 3),
        ([0.1] * 15 + [1, 2, 3, 4, 5], 5),
        ([0.1, 0.2], 2),
    ],
)
def test_no_empty_clusters_with_few_distinct_vectors(spark, values, expected):
    initial_labels = [
        label for label, chunk in enumerate(np.array_split(values, 5)) for _ in chunk
    ]
    table = pa.table(
        {"vector": [[float(value), 0.3] for value in values], "cluster": initial_labels}
    )
    clustered_df, centroids = refine_clusters(spark.createDataFrame(table), 5, width=2)
    assert (
        {row.cluster for row in clustered_df.collect()}
        == set(range(expected))
        == set(range(len(centroids)))
    )


@pytest.mark.parametrize("job", [similar_countries, cluster_country_outlooks])
def test_empty_inputs_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
