"""Approximate Euclidean nearest neighbours using an inverted file (IVF) index and a dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are split into cells of
bounded size, stored one per row. A query first searches its nearest lists to get a search radius,
then probes additional lists. The number of probes is calibrated against a brute-force search.
"""

from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldstore.llm.corpus import read_embeddings
from coldstore.llm.dimension_scan import DimensionScan, squared_distances
from coldstore.llm.storage import materialize_parquet
from coldstore.llm.texts import to_list_array
from coldstore.llm.workers import Batches, map_batches

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_ROUTED_SCHEMA = "list long, cell long, query_id array<long>, queries array<double>, radii array<double>"

_ROWS_PER_BLOCK = 1024
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. `sample_size` caps the centroid training sample; all vectors are indexed."""

    sample_size: int = 20_000
    cell_size: int = 1024
    target_recall: float = 0.98
    trial_queries: int = 256
    significance: float = 0.002


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int = 10,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query.

    Returns `query_id`, `rank`, `vec_id` and an exact `score`. Both inputs need `vec_id` and
    `embedding`; other columns are ignored. A query never matches its own id, and returns all other
    vectors if there are fewer than `count`. Ties are broken by the smaller id. Rows with a null id
    are excluded, as are vectors that are null, zero, non-finite or not of the most common
    dimension. Duplicate ids resolve to the lexicographically smallest vector.
    """
    vectors = materialize_parquet(_filter_valid_vectors(vectors))
    dimension_counts = vectors.groupBy(F.size("vector").alias("dimensions")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "dimensions").first()
    if most_common is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    has_expected_dim = F.size("vector") == most_common["dimensions"]
    index = VectorIndex(
        vectors.filter(has_expected_dim), most_common["count"], settings
    )
    return index.search(
        materialize_parquet(_filter_valid_vectors(queries).filter(has_expected_dim)),
        count,
    )


class VectorIndex:
    """IVF index over `size` rows, each with a unique `vec_id` and a finite, fixed-size `vector`."""

    def __init__(self, vectors: DataFrame, size: int, settings: IndexSettings):
        self._settings = settings
        sc = vectors.sparkSession.sparkContext
        sample_key = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 52)) / (1 << 52)
        oversampled = vectors.filter(
            sample_key <= 2 * settings.sample_size / size
        ).orderBy(sample_key, "vec_id")
        sample = oversampled.limit(settings.sample_size).toArrow()
        self._sample = _to_matrix(sample["vector"].combine_chunks())
        num_lists = max(min(isqrt(size), len(self._sample) // 8), 1)
        self._centroids = sc.broadcast(_fit_centroids(self._sample, num_lists))
        scan = DimensionScan.create(self._sample.shape[1], settings.significance)
        self._scan = sc.broadcast(scan)
        schema = "vec_id long, vector array<double>, list long"
        assignments = materialize_parquet(
            map_batches(
                vectors, partial(_assign_inverted_lists, self._centroids), schema
            )
        )
        self._sizes = np.zeros(num_lists, np.int64)
        for list_id, row_count in assignments.groupBy("list").count().collect():
            self._sizes[list_id] = row_count
        num_cells = F.lit((-(-self._sizes // settings.cell_size)).tolist())[
            F.col("list").cast("int")
        ]
        self._cells = materialize_parquet(
            assignments.groupBy(
                "list", F.pmod(F.hash("vec_id"), num_cells).alias("cell")
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows")
            )
            .select(
                "list", "cell", "rows.vec_id", F.flatten("rows.vector").alias("vectors")
            )
        )

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """Return the ranked nearest neighbours for each row of `queries`."""
        unbounded_queries = queries.withColumn("radius", F.lit(float("inf")))
        initial_top_k = materialize_parquet(
            _select_top_k(self._probe(unbounded_queries, count, None), count)
        )
        radii = initial_top_k.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.max("score").alias("radius")
        )
        extra_candidates = self._probe(
            queries.join(radii, "vec_id"), count, self.needed_probes(count)
        )
        return _select_top_k(
            initial_top_k.drop("rank").unionByName(extra_candidates), count
        )

    def needed_probes(self, count: int) -> int:
        """Estimate from sample queries how many lists to probe to reach the target recall."""
        trials = self._sample[: self._settings.trial_queries]
        schema = "trial long, list long, distance double"
        candidates = map_batches(
            self._cells, partial(_search_brute_force, trials, count + 1), schema
        )
        rank = F.row_number().over(
            Window.partitionBy("trial").orderBy("distance", "list")
        )
        ground_truth = (
            candidates.withColumn("rank", rank)
            .filter(F.col("rank") <= count + 1)
            .toArrow()
        )
        list_ranks = (
            np.argsort(_rank_lists_by_distance(trials, self._centroids.value), axis=1)
            + 1
        )
        required_probes = list_ranks[ground_truth["trial"], ground_truth["list"]][
            ground_truth["rank"].to_numpy() > 1
        ]
        return int(
            np.quantile(
                np.append(required_probes, 1),
                self._settings.target_recall,
                method="higher",
            )
        )

    def _probe(self, queries: DataFrame, count: int, probes: int | None) -> DataFrame:
        """Return candidate neighbours from the probed lists.

        If `probes` is None, scan just enough of the nearest lists to return `count` results.
        Otherwise, scan the rest of the `probes` nearest lists.
        """
        cell_size = self._settings.cell_size
        route = partial(
            _route_queries, self._centroids, self._sizes, cell_size, count, probes
        )
        # Force a sort-merge join: the planner underestimates and would broadcast routed queries.
        cells = self._cells.hint("merge")
        pairs = map_batches(queries, route, _ROUTED_SCHEMA).join(
            cells, ["list", "cell"]
        )
        schema = "query_id long, vec_id long, score double"
        return map_batches(pairs, partial(_scan_candidates, self._scan, count), schema)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return (
        df.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists(vector, lambda value: value != 0)
        )
        .groupBy("vec_id")
        .agg(F.min(vector).alias("vector"))
    )


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BLOCK):
            yield batch.slice(start, _ROWS_PER_BLOCK)


def _rank_lists_by_distance(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argsort(squared_distances(vectors, centroids), axis=1, kind="stable")


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Run k-means (Lloyd's algorithm), seeded with the last rows of the randomly ordered sample."""
    centroids = sample[-count:].copy()
    blocks = np.split(sample, range(_ROWS_PER_BLOCK, len(sample), _ROWS_PER_BLOCK))
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [squared_distances(block, centroids).argmin(1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=count)
        np.add.at(sums, nearest, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _assign_inverted_lists(centroids: Broadcast, batches: Batches) -> Batches:
    for batch in _split_batches(batches):
        nearest = squared_distances(
            _to_matrix(batch["vector"]), centroids.value
        ).argmin(axis=1)
        yield batch.append_column("list", pa.array(nearest))


def _search_brute_force(trials: np.ndarray, count: int, batches: Batches) -> Batches:
    """Yield a partition's `count` smallest squared distances per trial query, with list ids."""
    distances, list_ids = np.empty((len(trials), 0)), np.empty(
        (len(trials), 0), np.int64
    )
    for batch in batches:
        for list_id, vectors in zip(
            batch["list"].to_pylist(), batch["vectors"], strict=True
        ):
            cell_distances = squared_distances(
                trials, vectors.values.to_numpy().reshape(-1, trials.shape[1])
            )
            distances = np.hstack([distances, cell_distances])
            list_ids = np.hstack([list_ids, np.full(cell_distances.shape, list_id)])
            top_k = np.argpartition(distances, min(count, distances.shape[1]) - 1)[
                :, :count
            ]
            distances, list_ids = (
                np.take_along_axis(array, top_k, 1) for array in (distances, list_ids)
            )
    trial_ids = np.repeat(np.arange(len(trials)), list_ids.shape[1])
    yield pa.record_batch(
        {"trial": trial_ids, "list": list_ids.ravel(), "distance": distances.ravel()}
    )


def _route_queries(
    centroids: Broadcast,
    sizes: np.ndarray,
    cell_size: int,
    count: int,
    probes: int | None,
    batches: Batches,
) -> Batches:
    """Yield one row per query block and probed cell, containing the queries routed to that cell."""
    for batch in _split_batches(batches):
        vectors = _to_matrix(batch["vector"])
        list_order = _rank_lists_by_distance(vectors, centroids.value)
        in_first_pass = (
            np.cumsum(sizes[list_order], axis=1) - sizes[list_order] <= count
        )
        in_current_pass = (
            in_first_pass
            if probes is None
            else ~in_first_pass & (np.arange(len(sizes)) < probes)
        )
        probe_mask = np.zeros(list_order.shape, bool)
        np.put_along_axis(probe_mask, list_order, in_current_pass, axis=1)
        ids = batch["vec_id"].to_numpy()
        radii = batch["radius"].to_numpy()
        query_columns = {"query_id": ids, "queries": vectors, "radii": radii}
        for list_id in np.flatnonzero(probe_mask.any(axis=0)):
            routed = {
                name: values[probe_mask[:, list_id]].ravel()
                for name, values in query_columns.items()
            }
            block = {
                name: to_list_array(flat, [0, len(flat)])
                for name, flat in routed.items()
            }
            for cell in range(-(-sizes[list_id] // cell_size)):
                yield pa.record_batch({"list": [list_id], "cell": [cell], **block})


def _scan_candidates(scan: Broadcast, count: int, batches: Batches) -> Batches:
    for batch in batches:
        columns = batch.select(
            ["query_id", "queries", "radii", "vec_id", "vectors"]
        ).columns
        for row in zip(*columns, strict=True):
            query_ids, queries, radii, vector_ids, vectors = (
                field.values.to_numpy() for field in row
            )
            query_idx, vector_idx, scores = scan.value.nearest(
                queries.reshape(len(query_ids), -1),
                vectors.reshape(len(vector_ids), -1),
                radii,
                count + 1,
            )
            candidates = {
                "query_id": query_ids[query_idx],
                "vec_id": vector_ids[vector_idx],
                "score": scores,
            }
            yield pa.record_batch(candidates).filter(
                pa.array(query_ids[query_idx] != vector_ids[vector_idx])
            )


def embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )
