"""Approximate maximum inner product search with an inverted multi-index (Babenko and Lempitsky 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell. A query
uses a heap to probe cells in order of summed distance until it has enough candidates, which are then reranked on their
original vectors. Cells are packed into equal-sized shards, so an oversized cell is split across several tasks.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    pmod,
    xxhash64,
)

from pollscope.functions import alias_columns
from pollscope.llm.batches import to_list_array, make_batch_udf, lengths_to_offsets
from pollscope.llm.corpus import with_struct_fields
from pollscope.operators.joins import broadcast_if_small
from pollscope.operators.ranking import top_n_per_group
from pollscope.operators.sampling import sample_per_group
from pollscope.session import materialize, task_count

# Limits on the codebook training sample: the number of distinct vectors and the total number of values.
SAMPLE_VECTORS, SAMPLE_VALUES = 20_000, 2**22
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97
SHARD_VALUES = 2**20
QUERIES_PER_TASK = 4_096

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 512
_KMEANS_ITERATIONS = 12
_MAX_SCORES_PER_BATCH = 2**22


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``dimensions`` columns."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Filter to finite, non-zero vectors and deduplicate to one ``vector`` per non-null ``id``."""
    return (
        rows.select(
            *alias_columns(
                id=col(id_column).cast("bigint"),
                vector=col(vector_column).cast("array<double>"),
            )
        )
        .filter(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Run k-means, initialising the centroids from the first points of a shuffled sample."""
    centroids = points[:size].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


@dataclass(frozen=True)
class ProductQuantiser:
    """A product quantiser with two codebooks. Centroids ``a`` and ``b`` map to cell id ``a * len(second) + b``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_half, self.second)

    def distances(self, query: np.ndarray) -> list[np.ndarray]:
        """Return the distances (negated inner products) from each half of a query to that half's centroids."""
        first_half, second_half = np.array_split(query, 2)
        return [-(self.first @ first_half), -(self.second @ second_half)]

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in ascending order of summed centroid distance (the multi-sequence algorithm)."""
        distances = self.distances(query)
        orders = [np.argsort(half, kind="stable") for half in distances]
        row_distances, column_distances = (
            half[order].tolist() for half, order in zip(distances, orders, strict=True)
        )
        row_offsets = (orders[0] * len(self.second)).tolist()
        column_offsets = orders[1].tolist()
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield row_offsets[row] + column_offsets[column]
            # Each pair is pushed by exactly one predecessor, whose distance is no greater than its own.
            if column + 1 < len(column_distances):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(row_distances):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def _rerank(
    entries: pa.Table, probes: pa.Table, k: int, dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` entries from the cells it probes in this shard. Null ``cells`` probes all cells."""
    entries = entries.sort_by([("cell", "ascending"), ("id", "ascending")])
    vectors = _to_padded_matrix(entries["vector"], dimensions)
    # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can be in any query's top k.
    vector_groups = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
    group_order = np.argsort(vector_groups, kind="stable")
    candidate_indices = np.sort(
        group_order[_rank_within_groups(vector_groups[group_order]) <= k]
    )
    vectors, ids, cells = (
        vectors[candidate_indices],
        entries["id"].to_numpy()[candidate_indices],
        entries["cell"].to_numpy()[candidate_indices],
    )

    for batch in probes.to_batches(max(_MAX_SCORES_PER_BATCH // len(ids), 1)):
        queries, query_ids = (
            _to_padded_matrix(batch["vector"], dimensions),
            batch["query_id"].to_numpy(),
        )
        scores = np.full((len(batch), len(ids)), -np.inf)
        is_full_scan = batch["cells"].is_null().to_numpy(zero_copy_only=False)
        scores[is_full_scan] = queries[is_full_scan] @ vectors.T
        probed_cells = batch["cells"].flatten().to_numpy()
        query_rows_by_cell = np.arange(len(batch)).repeat(
            batch["cells"].value_lengths().fill_null(0)
        )[np.argsort(probed_cells)]
        unique_cells, counts = np.unique(probed_cells, return_counts=True)
        cell_ranges = zip(
            np.searchsorted(cells, unique_cells),
            np.searchsorted(cells, unique_cells, "right"),
            strict=True,
        )
        for (start, end), rows in zip(
            cell_ranges, np.split(query_rows_by_cell, counts.cumsum()), strict=False
        ):
            scores[rows, start:end] = queries[rows] @ vectors[start:end].T
        scores[query_ids[:, None] == ids] = -np.inf

        # Matrix multiplication rounds differently across rows, so rescore the top candidates one dimension at a time.
        kth_index = max(len(ids) - k, 0)
        tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
        query_rows, entry_rows = np.nonzero(
            scores
            > np.nextafter(
                np.partition(scores, kth_index)[:, kth_index] - tolerance, -np.inf
            )[:, None]
        )
        exact_scores = sum(
            queries[query_rows, dim] * vectors[entry_rows, dim]
            for dim in range(dimensions)
        )
        order = np.lexsort((ids[entry_rows], -exact_scores, query_rows))
        top_k = order[_rank_within_groups(query_rows[order]) < k]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_rows[top_k]],
                "id": ids[entry_rows[top_k]],
                "score": exact_scores[top_k],
                "cell": cells[entry_rows[top_k]],
            }
        )


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


@dataclass(frozen=True)
class MultiIndex:
    """An index of ``entries`` by shard and cell, with each cell's distinct vector count and first and last shard."""

    quantiser: ProductQuantiser
    entries: DataFrame
    cell_sizes: np.ndarray
    cell_shards: np.ndarray

    def _probes(self, queries_df: DataFrame, num_candidates: int) -> DataFrame:
        """Return one row per query and shard, listing the cells to probe in that shard."""
        quantiser = self.quantiser
        cell_sizes = self.cell_sizes
        cell_shards = self.cell_shards

        def iter_probed_cells(query: np.ndarray, sizes: list[int]) -> Iterator[int]:
            remaining = num_candidates
            for cell in filter(sizes.__getitem__, quantiser.walk(query)):
                yield cell
                if (remaining := remaining - sizes[cell]) <= 0:
                    return

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sizes = cell_sizes.tolist()
            for batch in batches:
                for row_index, query in enumerate(
                    _to_padded_matrix(batch["vector"], quantiser.dimensions)
                ):
                    cells = np.sort(
                        np.fromiter(iter_probed_cells(query, sizes), np.int32)
                    )
                    cells = cells.repeat(
                        cell_shards[cells, 1] - cell_shards[cells, 0] + 1
                    )
                    shards, counts = np.unique(
                        cell_shards[cells, 0] + _rank_within_groups(cells),
                        return_counts=True,
                    )
                    probe_batch = batch.take(
                        np.full(len(shards), row_index)
                    ).append_column("shard", pa.array(shards))
                    yield probe_batch.append_column(
                        "cells",
                        to_list_array(pa.array(cells), lengths_to_offsets(counts)),
                    )

        return queries_df.mapInArrow(
            generate_probes,
            "query_id bigint, vector array<double>, shard bigint, cells array<int>",
        )

    def _best(
        self, queries_df: DataFrame, k: int, num_candidates: int | None
    ) -> DataFrame:
        if num_candidates is None:
            all_shards_expr = (
                f"explode(sequence(0L, {self.cell_shards.max()}L)) AS shard"
            )
            probes_df = queries_df.selectExpr(
                "*", all_shards_expr, "CAST(NULL AS array<int>) AS cells"
            )
        else:
            repartitioned_df = queries_df.repartition(
                task_count(queries_df.sparkSession), "query_id"
            )
            probes_df = materialize(self._probes(repartitioned_df, num_candidates))
        # Salt the probes and replicate hot shards to limit the number of queries per task.
        salt_counts_df = broadcast_if_small(
            probes_df.groupBy("shard").agg(
                ceil(count("*") / QUERIES_PER_TASK).alias("lanes")
            )
        )
        salted_probes_df = probes_df.join(salt_counts_df, "shard").withColumn(
            "lane", pmod(xxhash64("query_id"), "lanes")
        )
        replicated_entries_df = self.entries.join(salt_counts_df, "shard").withColumn(
            "lane", expr("explode(sequence(0L, lanes - 1))")
        )
        dimensions = self.quantiser.dimensions
        schema = pa.schema(
            {
                "query_id": pa.int64(),
                "id": pa.int64(),
                "score": pa.float64(),
                "cell": pa.int32(),
            }
        )

        def rerank_shard(entries: pa.Table, shard_probes: pa.Table) -> pa.Table:
            batches = (
                _rerank(entries, shard_probes, k, dimensions)
                if len(entries) and len(shard_probes)
                else []
            )
            return pa.Table.from_batches(batches, schema)

        cogrouped = replicated_entries_df.groupBy("shard", "lane").cogroup(
            salted_probes_df.groupBy("shard", "lane")
        )
        shard_top_k_df = cogrouped.applyInArrow(
            rerank_shard, "query_id bigint, id bigint, score double, cell int"
        )
        return top_n_per_group(shard_top_k_df, ["query_id"], [desc("score"), "id"], k)

    def _candidates_for(self, queries_df: DataFrame, k: int, recall: float) -> int:
        """Estimate the number of candidates needed to reach ``recall``, using exact search on a query sample."""
        sample_df = materialize(
            sample_per_group(
                queries_df, "query_id", CALIBRATION_QUERIES, seed=0
            ).select(*queries_df.columns)
        )
        ground_truth = (
            self._best(sample_df, k, None).select("query_id", "cell").toArrow()
        )
        query_ids = ground_truth["query_id"].to_numpy()
        true_cells = ground_truth["cell"].to_numpy()
        candidate_counts = []
        sample_table = sample_df.toArrow()
        vectors = _to_padded_matrix(sample_table["vector"], self.quantiser.dimensions)
        for query_id, query in zip(
            sample_table["query_id"].to_pylist(), vectors, strict=True
        ):
            cell_distances = np.add.outer(*self.quantiser.distances(query)).ravel()
            candidate_counts += [
                self.cell_sizes[cell_distances <= cell_distances[cell]].sum()
                for cell in true_cells[query_ids == query_id]
            ]
        return max(math.ceil(np.quantile(candidate_counts or [0], recall)), k + 1)

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's ``k`` approximate nearest neighbours: ``query_id``, ``rank``, the entry id and ``score``.

        The candidate count is calibrated to reach ``recall`` by brute-force search on ``CALIBRATION_QUERIES`` sampled
        queries; a recall of 1 uses brute force for all queries. An entry with the query's own id is excluded, and ties
        are broken by the smaller id. Queries are validated and deduplicated as in ``build_multi_index``.
        """
        valid_queries_df = materialize(
            _select_valid_vectors(queries_df, id_column, vector_column).toDF(
                "query_id", "vector"
            )
        )
        neighbours_df = self._best(
            valid_queries_df,
            k,
            self._candidates_for(valid_queries_df, k, recall) if recall < 1 else None,
        )
        return neighbours_df.select(
            "query_id", "rank", col("id").alias(id_column), "score"
        )


def _fit_quantiser(
    vectors_df: DataFrame, max_sample_size: int, seed: int
) -> ProductQuantiser:
    """Fit the codebooks on a sample of deduplicated vectors. Codebook size grows with the number of vectors."""
    num_vectors, dimensions = vectors_df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 2)"
    ).first()
    distinct_df = materialize(vectors_df.groupBy("kind").agg(F.min("id").alias("id")))
    sampled_ids_df = sample_per_group(
        distinct_df,
        "kind",
        max(min(max_sample_size, SAMPLE_VALUES // dimensions), 1),
        seed,
    )
    sample_table = (
        vectors_df.join(broadcast(sampled_ids_df.select("id", "draw")), "id")
        .toArrow()
        .sort_by("draw")
    )
    points = (
        _to_padded_matrix(sample_table["vector"], dimensions)
        if num_vectors
        else np.zeros((1, dimensions))
    )
    num_centroids = min(
        math.isqrt(num_vectors // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS
    )
    return ProductQuantiser(
        *(
            _fit_codebook(half, num_centroids)
            for half in np.array_split(points, 2, axis=1)
        )
    )


def build_multi_index(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_sample_size: int = SAMPLE_VECTORS,
    shard_values: int = SHARD_VALUES,
    seed: int = 0,
) -> MultiIndex:
    """Index every row that has a non-null id and a finite, non-zero vector.

    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. Other columns are
    ignored, and searching an empty index returns no results. Sampling is used only to fit the codebooks, on at most
    ``max_sample_size`` vectors.
    """
    spark = rows.sparkSession
    vectors_df = materialize(
        _select_valid_vectors(rows, id_column, vector_column).withColumn(
            "kind", xxhash64("vector")
        )
    )
    quantiser = _fit_quantiser(vectors_df, max_sample_size, seed)

    def quantise(vectors: pa.Array) -> list[np.ndarray]:
        return [quantiser.cells(_to_padded_matrix(vectors, quantiser.dimensions))]

    quantised_df = materialize(
        with_struct_fields(
            vectors_df, make_batch_udf(lambda: quantise, "cell int")(col("vector"))
        )
    )
    vector_counts_df = quantised_df.groupBy("cell", "kind").count()
    cell_stats = (
        vector_counts_df.groupBy("cell")
        .agg(*alias_columns(held="sum(count)", kinds="count(*)"))
        .toArrow()
    )
    cells, (entry_counts, distinct_counts) = cell_stats["cell"].to_numpy(), np.zeros(
        (2, len(quantiser.first) * len(quantiser.second)), int
    )
    entry_counts[cells], distinct_counts[cells] = (
        cell_stats["held"].to_numpy(),
        cell_stats["kinds"].to_numpy(),
    )

    # Give the cells contiguous offsets and range-partition them into shards. Entries are hashed within their cell.
    rows_per_core = math.ceil(
        entry_counts.sum() / spark.sparkContext.defaultParallelism
    )
    rows_per_shard = max(min(shard_values // quantiser.dimensions, rows_per_core), 1)
    cell_offsets = lengths_to_offsets(entry_counts)[:-1]
    layout_df = spark.createDataFrame(
        cell_stats.append_column("start", pa.array(cell_offsets[cells]))
    )
    shard_expr = f"(start + pmod(xxhash64(id), held)) div {rows_per_shard} AS shard"
    entries = quantised_df.join(broadcast(layout_df), "cell").selectExpr(
        shard_expr, "cell", "id", "vector"
    )
    return MultiIndex(
        quantiser,
        entries,
        distinct_counts,
        np.column_stack([cell_offsets, cell_offsets + (entry_counts - 1).clip(0)])
        // rows_per_shard,
    )
