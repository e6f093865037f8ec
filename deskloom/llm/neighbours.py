"""Approximate nearest neighbour search over a k-means tree with leaves distributed across the cluster.

The tree is fitted on a bounded sample and every row is assigned to a leaf. Adjacent leaves are
packed into blocks of bounded size. Each query selects its closest leaves, is shuffled once to each
block that contains any of them, and is compared only with the rows in those leaves. The number of
leaves to visit is calibrated against a brute-force search.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from deskloom.llm.batches import (
    ModelBroadcast,
    limit_arrow_batch_size,
    list_lengths,
    iter_sorted_groups,
)
from deskloom.llm.kmeans_tree import KMeansForest, KMeansTree
from deskloom.llm.rows import deterministic_uniform
from deskloom.llm.vectors import to_matrix, squared_norms, valid_vectors_by_dimension
from deskloom.operators.ordering import top_n_per_group
from deskloom.sources.scratch import materialize, stage

SAMPLE_ROWS = 32_768
CALIBRATION_QUERIES = 500
# A task keeps one block in memory at a time. A leaf with more rows than this is split across blocks.
BLOCK_ROWS = 32_768

_MIN_LEAF_POINTS = 4
_COMPARISON_BATCH_SIZE = 256
# Rounding error bound for a squared distance computed by matrix product, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree index. `rows` holds the `vec_id`, `embedding` and `leaf` of every valid vector."""

    tree: ModelBroadcast[KMeansForest]
    rows: DataFrame
    leaf_rows: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        branching: int = 16,
        target_leaf_size: int = 32,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 42,
    ) -> TreeIndex:
        """Index all rows using a tree fitted on at most `sample_rows` rows, which also bounds the tree size.

        A separate tree is fitted per vector dimension. A row is skipped if its id is null, or its vector is null,
        zero, or has a null or non-finite component. Columns other than `vec_id` and `embedding` are ignored.
        """
        spark = embeddings.sparkSession
        limit_arrow_batch_size(spark)
        vectors_df = _select_vectors_with_ids(embeddings)
        # Safe to collect: n distinct dimensions require about n * n / 2 components, so n stays small.
        counts_by_dim = dict(
            vectors_df.groupBy(array_size("embedding").alias("length"))
            .count()
            .filter("length > 0")
            .collect()
        )
        sample = _sample(vectors_df, sum(counts_by_dim.values()), sample_rows, seed)
        leaf_points = max(
            math.ceil(
                target_leaf_size * len(sample) / max(sum(counts_by_dim.values()), 1)
            ),
            _MIN_LEAF_POINTS,
        )
        fit_tree = partial(
            KMeansTree.fit, branching=branching, leaf_points=leaf_points, seed=seed
        )
        trees = {
            points.shape[1]: fit_tree(points)
            for _, points in valid_vectors_by_dimension(
                sample["embedding"].combine_chunks()
            )
        }
        tree = ModelBroadcast(spark, KMeansForest(sorted(counts_by_dim), trees))
        indexed_df = stage(_assign_leaves(vectors_df, tree))
        return cls(
            tree,
            indexed_df,
            _count_rows_per_leaf(indexed_df, max(tree.value.n_leaves, 1)),
        )

    def usable_queries(self, queries: DataFrame) -> DataFrame:
        """Drop invalid queries and deduplicate by `vec_id`, keeping the lexicographically smallest vector."""
        valid_df = _assign_leaves(_select_vectors_with_ids(queries), self.tree)
        return materialize(
            valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        trials: int = CALIBRATION_QUERIES,
        seed: int = 42,
    ) -> tuple[int, float]:
        """Return the leaf visits needed to reach `recall` on up to `trials` valid queries, and the measured recall."""
        spark = queries.sparkSession
        query_sample = spark.sparkContext.broadcast(
            _sample(queries, queries.count(), trials, seed + 1)
        )
        ground_truth_df = _rank_top_k(
            self.rows.mapInArrow(
                partial(_scan_all, asked=query_sample, k=k), TopKNeighbours.SCHEMA
            ),
            k,
        )
        true_leaves_df = ground_truth_df.groupBy(col("query_id").alias("vec_id")).agg(
            collect_list("leaf").alias("leaves")
        )
        count_visits = partial(_walk_to_leaves, tree=self.tree, asked=query_sample)
        required_visits = (
            _repartition_queries(true_leaves_df)
            .mapInArrow(count_visits, "visits bigint")
            .toArrow()["visits"]
            .to_pylist()
        )
        visits = 1
        required_visits = np.array(required_visits or [1])
        while (measured_recall := float(np.mean(required_visits <= visits))) < recall:
            visits = math.ceil(1.05 * visits)
        return visits, measured_recall

    def search(
        self, queries: DataFrame, k: int, visits: int, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Find the `k` nearest rows in each valid query's closest `visits` leaves, visiting more if needed to get `k`."""
        spark = self.rows.sparkSession
        candidates_df, leaf_sizes = self._contenders(k, block_rows)
        rows_per_core = math.ceil(
            (leaf_sizes.sum() + 1) / spark.sparkContext.defaultParallelism
        )
        first_blocks, block_counts = _pack_leaves(
            leaf_sizes, min(block_rows, rows_per_core)
        )
        # Small enough to broadcast: one row per leaf, and there are fewer leaves than sampled rows.
        leaf_blocks = pa.table(
            {
                "leaf": np.arange(len(first_blocks), dtype=np.int32),
                "first": first_blocks,
                "count": block_counts,
            }
        )
        block = (col("first") + pmod(xxhash64("vec_id"), col("count"))).alias("block")
        indexed_df = candidates_df.join(
            broadcast(spark.createDataFrame(leaf_blocks)), "leaf"
        )

        layout = spark.sparkContext.broadcast(
            np.column_stack([leaf_sizes, first_blocks, block_counts]).tolist()
        )
        route = partial(
            _route_queries, tree=self.tree, layout=layout, visits=visits, k=k
        )
        routed_df = _repartition_queries(queries).mapInArrow(
            route, f"{queries.schema.toDDL()}, block bigint, leaves array<int>"
        )
        neighbours_df = (
            indexed_df.select("vec_id", "embedding", "leaf", block)
            .unionByName(routed_df, allowMissingColumns=True)
            .repartition(int(first_blocks[-1] + block_counts[-1]), "block")
            .sortWithinPartitions("block", asc_nulls_last("leaf"))
            .mapInArrow(partial(_scan_blocks, k=k), TopKNeighbours.SCHEMA)
        )
        return _rank_top_k(neighbours_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _contenders(self, k: int, block_rows: int) -> tuple[DataFrame, np.ndarray]:
        """Return the candidate rows for a top-`k` search, and the candidate count per leaf.

        Ties go to the smaller id, so oversized leaves only need the first `k` + 1 ids of each duplicated vector.
        """
        oversized_leaves = np.flatnonzero(self.leaf_rows > block_rows).tolist()
        if not oversized_leaves:
            return self.rows, self.leaf_rows
        is_oversized = col("leaf").isin(oversized_leaves)
        pruned_df = materialize(
            top_n_per_group(
                self.rows.filter(is_oversized).distinct(),
                k + 1,
                ["vec_id"],
                ["embedding"],
            )
        )
        candidates_df = self.rows.filter(~is_oversized).unionByName(
            pruned_df.drop("position")
        )
        return candidates_df, _count_rows_per_leaf(candidates_df, len(self.leaf_rows))


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    sample_rows: int = SAMPLE_ROWS,
    calibration_queries: int = CALIBRATION_QUERIES,
    seed: int = 42,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`, and a query never matches its own id. Scores are exact Euclidean
    distances in double precision, and ties go to the smaller id. The search is widened until it reaches `recall`
    on up to `calibration_queries` sampled queries; the `measured_recall` column reports the recall on that sample.

    A query is compared with vectors of the same dimension, however rare that dimension is. Rows that
    `TreeIndex.build` would skip are excluded from both inputs. Queries are deduplicated by id, but a
    duplicate candidate can be returned twice. If there are fewer than `k` candidates, all are returned,
    and an empty input produces no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1 and the recall in (0, 1]")
    index = TreeIndex.build(embeddings, sample_rows=sample_rows, seed=seed)
    queries = index.usable_queries(queries)
    visits, measured_recall = index.calibrate(
        queries, k, recall, calibration_queries, seed
    )
    return index.search(queries, k, visits).withColumn(
        "measured_recall", lit(measured_recall)
    )


class TopKNeighbours:
    """Tracks the running top `k` nearest neighbours for each query in a batch."""

    SCHEMA = "query_id bigint, score double, vec_id bigint, leaf int"
    ENTRY = np.dtype([("score", "f8"), ("vec_id", "i8"), ("leaf", "i4")])

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.best = np.zeros((len(ids), k), self.ENTRY)
        self.best["score"] = np.inf

    def meet(self, query_indices: np.ndarray, candidates: pa.RecordBatch) -> None:
        """Compare the queries at `query_indices` with `candidates` and update their top `k`."""
        batch_starts = (
            range(0, len(side), _COMPARISON_BATCH_SIZE)
            for side in (query_indices, candidates)
        )
        for query_start, candidate_start in product(*batch_starts):
            self._meet(
                query_indices[query_start : query_start + _COMPARISON_BATCH_SIZE],
                candidates.slice(candidate_start, _COMPARISON_BATCH_SIZE),
            )

    def found(self) -> pa.RecordBatch:
        is_filled = np.isfinite(self.best["score"])
        fields = {
            name: np.ascontiguousarray(self.best[is_filled][name])
            for name in self.ENTRY.names
        }
        return pa.record_batch(
            {"query_id": self.ids[np.nonzero(is_filled)[0]], **fields}
        )

    def _meet(self, query_indices: np.ndarray, candidates: pa.RecordBatch) -> None:
        """Prune most candidates with a matrix product, then merge the rest into the top `k` by exact distance."""
        ids = candidates["vec_id"].to_numpy()
        queries = self.vectors[query_indices]
        vectors = to_matrix(candidates["embedding"], queries.shape[1])
        sq_norm_sums = squared_norms(queries)[:, None] + squared_norms(vectors)
        is_not_self = self.ids[query_indices, None] != ids
        approx_sq_dists = np.where(
            is_not_self, sq_norm_sums - 2 * queries @ vectors.T, np.inf
        )
        upper_bounds = np.hstack(
            [
                self.best["score"][query_indices] ** 2,
                approx_sq_dists + _ROUNDING_TOLERANCE * sq_norm_sums,
            ]
        )
        thresholds = np.partition(upper_bounds, self.k - 1, axis=1)[:, self.k - 1, None]
        query_pos, candidate_pos = np.nonzero(
            is_not_self
            & (approx_sq_dists - _ROUNDING_TOLERANCE * sq_norm_sums <= thresholds)
        )

        entries = np.empty(len(candidate_pos), self.ENTRY)
        entries["score"] = np.sqrt(
            squared_norms(queries[query_pos] - vectors[candidate_pos])
        )
        entries["vec_id"], entries["leaf"] = (
            ids[candidate_pos],
            candidates["leaf"].to_numpy()[candidate_pos],
        )
        updated_queries = np.unique(query_indices[query_pos])
        entry_queries = np.concatenate(
            [np.repeat(updated_queries, self.k), query_indices[query_pos]]
        )
        entries = np.concatenate([self.best[updated_queries].ravel(), entries])
        order = np.lexsort((entries["vec_id"], entries["score"], entry_queries))
        group_starts = np.searchsorted(entry_queries[order], updated_queries)
        self.best[updated_queries] = entries[
            order[group_starts[:, None] + np.arange(self.k)]
        ]


def _select_vectors_with_ids(df: DataFrame) -> DataFrame:
    return df.select(col("vec_id").cast("bigint"), "embedding").filter(
        isnotnull("vec_id")
    )


def _sample(df: DataFrame, row_count: int, limit: int, seed: int) -> pa.Table:
    """Sample at most `limit` of `row_count` rows. The result does not depend on partitioning."""
    sample_key = deterministic_uniform(seed, "vec_id", "embedding")
    return (
        df.filter(sample_key * row_count < 2 * limit)
        .orderBy(sample_key)
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _repartition_queries(queries: DataFrame) -> DataFrame:
    """Repartition queries across all cores, since tree traversal costs far more than their byte size suggests."""
    return queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism, "vec_id"
    )


def _iter_vectors(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
    return (
        vector.values.to_numpy().astype(np.float64) for vector in batch["embedding"]
    )


def _assign_leaves(df: DataFrame, tree: ModelBroadcast[KMeansForest]) -> DataFrame:
    """Return the valid rows with their assigned `leaf`."""

    def add_leaf_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for positions, points in valid_vectors_by_dimension(batch["embedding"]):
                if tree.value.has(points.shape[1]):
                    yield batch.take(positions).append_column(
                        "leaf", pa.array(tree.value.leaf_of(points))
                    )

    return df.mapInArrow(add_leaf_column, f"{df.schema.toDDL()}, leaf int")


def _walk_to_leaves(
    batches: Iterator[pa.RecordBatch],
    tree: ModelBroadcast[KMeansForest],
    asked: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Yield the number of visits a query needs to reach each of its `leaves`, stopping once all are reached."""
    queries = dict(zip(asked.value["vec_id"].to_pylist(), _iter_vectors(asked.value)))
    for row in (row for batch in batches for row in batch.to_pylist()):
        required_visits = []
        for n_visited, leaf in enumerate(
            tree.value.best_bins_first(queries[row["vec_id"]]), start=1
        ):
            required_visits += [n_visited] * row["leaves"].count(leaf)
            if len(required_visits) == len(row["leaves"]):
                break
        yield pa.record_batch({"visits": required_visits})


def _count_rows_per_leaf(df: DataFrame, n_leaves: int) -> np.ndarray:
    sizes = np.zeros(n_leaves, np.int64)
    for leaf, size in df.groupBy("leaf").count().collect():
        sizes[leaf] = size
    return sizes


def _pack_leaves(
    leaf_sizes: np.ndarray, block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack leaves into blocks and return each leaf's first block and block count."""
    block_counts = np.maximum(-(-leaf_sizes // block_rows), 1)
    first_blocks = np.zeros_like(block_counts)
    block = 0
    rows_in_block = 0
    for leaf, leaf_size in enumerate(leaf_sizes):
        if rows_in_block and rows_in_block + leaf_size > block_rows:
            block, rows_in_block = block + 1, 0
        first_blocks[leaf] = block
        block = block + block_counts[leaf] - 1
        rows_in_block = rows_in_block + leaf_size
    return first_blocks, block_counts


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    tree: ModelBroadcast[KMeansForest],
    layout: Broadcast,
    visits: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Replicate each query once per block it visits, with the `leaves` to search in that block."""
    leaf_layout = layout.value
    for batch in batches:
        for row_idx, query in enumerate(_iter_vectors(batch)):
            leaves_by_block, rows_seen = defaultdict(list), 0
            for n_visited, leaf in enumerate(
                tree.value.best_bins_first(query), start=1
            ):
                leaf_size, first_block, block_count = leaf_layout[leaf]
                for block in range(first_block, first_block + block_count):
                    leaves_by_block[block].append(leaf)
                rows_seen += leaf_size
                if n_visited >= visits and rows_seen > k:
                    break
            replicas = batch.take(np.full(len(leaves_by_block), row_idx))
            replicas = replicas.append_column(
                "block", pa.array(list(leaves_by_block), pa.int64())
            )
            yield replicas.append_column(
                "leaves", pa.array(list(leaves_by_block.values()), pa.list_(pa.int32()))
            )


def _scan_all(
    batches: Iterator[pa.RecordBatch], asked: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    ids = asked.value["vec_id"].to_numpy()
    queries = asked.value["embedding"].combine_chunks()
    top_k_by_dim = {
        vectors.shape[1]: TopKNeighbours(ids[positions], vectors, k)
        for positions, vectors in valid_vectors_by_dimension(queries)
    }
    for batch in batches:
        for dim, top_k in top_k_by_dim.items():
            top_k.meet(
                np.arange(len(top_k.ids)),
                batch.filter(list_lengths(batch["embedding"]) == dim),
            )
    yield from (top_k.found() for top_k in top_k_by_dim.values())


def _scan_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Buffer each block's index rows, which sort first, then stream its queries against them."""
    for _, block_batches in iter_sorted_groups(batches, "block"):
        buffered = []
        for batch in block_batches:
            is_query = pc.is_null(batch["leaf"])
            for leaf, leaf_batches in iter_sorted_groups(
                [batch.filter(pc.invert(is_query))], "leaf"
            ):
                buffered += [(leaf, candidates) for candidates in leaf_batches]
            query_batch = batch.filter(is_query)
            for positions, vectors in valid_vectors_by_dimension(
                query_batch["embedding"]
            ):
                queries = query_batch.take(positions)
                top_k = TopKNeighbours(queries["vec_id"].to_numpy(), vectors, k)
                leaves = queries["leaves"].flatten().to_numpy().astype(np.int64)
                order = np.argsort(leaves, kind="stable")
                query_indices = np.repeat(
                    np.arange(len(queries)), list_lengths(queries["leaves"])
                )[order]
                leaves = leaves[order]
                for leaf, candidates in buffered:
                    top_k.meet(
                        query_indices[
                            slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
                        ],
                        candidates,
                    )
                yield top_k.found()


def _rank_top_k(neighbours_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_n_per_group(
        neighbours_df, k, ["score", "vec_id"], ["query_id"], "rank"
    )
    return ranked_df.withColumn("rank", col("rank").cast("int"))
