"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Each vector is assigned to its most probable partition. A query probes its most probable partitions, and
the candidates in them are reranked exactly. The number of probes needed depends on how clustered the
vectors are, so it is calibrated against a brute-force search.

A row is ignored if its id is null, or if its vector is null, all zeros, has a null or non-finite
component, or does not have the most common dimension. Rows are deduplicated by id, keeping the vector
that sorts highest.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm.columns import deterministic_uniform
from parcelbook.llm.routing import Router, RouterTree
from parcelbook.llm.workers import make_batch_udf
from parcelbook.operators.latest import deduplicate_by_key
from parcelbook.storage.files import Folder, VersionedDocument
from parcelbook.storage.scratch import materialize, scratch_path

_CELL_KEY = ["part", "row_block", "query_block"]
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "probe": pa.int32(),
    }
)
_MAX_SCORES_PER_BATCH = 1 << 21
_SAMPLES_PER_PARTITION = 64
# Well above the rounding error of a matrix product of unit vectors.
_SCORE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PartitionIndex:
    """A vector index holding all valid ``rows`` (``id``, ``vector``, ``part``) and the row count per partition."""

    router: RouterTree
    rows: DataFrame
    sizes: np.ndarray
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        location: str | None = None,
        parts: int | None = None,
        sample_rows: int = 16_384,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PartitionIndex:
        """Train an index with about ``parts`` partitions and write it to a new ``location``.

        ``parts`` defaults to half the square root of the row count. Each router is trained in one task on
        at most ``sample_rows`` vectors and has at most ``sample_rows / 64`` classes. The tree sent to the
        executors therefore has at most ``(sample_rows / 64) ** 2`` partitions, with one weight vector each,
        regardless of the row count. Without a location, the index lasts as long as the application.
        """
        spark = vectors.sparkSession
        location = location or scratch_path(spark, "index")
        dim_counts = (
            _filter_valid_vectors(vectors, id_column, vector_column)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = dim_counts.orderBy(F.desc("count"), "length").first()
        dim, row_count = most_common or (1, 0)
        rows = materialize(_usable(vectors, id_column, vector_column, dim))
        router = _train_router_tree(
            rows, row_count, parts or math.isqrt(row_count) // 2, sample_rows, dim
        )

        _assign_partitions(rows, router, dim).sortWithinPartitions(
            "part"
        ).write.parquet(f"{location}/rows")
        sizes = _count_partition_rows(
            spark.read.parquet(f"{location}/rows"), router.parts
        )
        router_dir = Folder(spark, f"{location}/routers")
        for name, node in [("top", router.top), *enumerate(router.regions)]:
            router_dir.publish(f"{name}.npz", node.to_bytes())
        VersionedDocument(spark, f"{location}/state").write(
            {"sizes": sizes.tolist(), "columns": [id_column, vector_column]}
        )
        return cls.load(spark, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> PartitionIndex:
        router_dir = Folder(spark, f"{location}/routers")
        state = VersionedDocument(spark, f"{location}/state").read()
        top = Router.from_bytes(router_dir.read("top.npz"))
        tree = RouterTree(
            top,
            [
                Router.from_bytes(router_dir.read(f"{region}.npz"))
                for region in range(top.parts)
            ],
        )
        return cls(
            tree,
            spark.read.parquet(f"{location}/rows"),
            np.array(state["sizes"]),
            *state["columns"],
        )

    def search(
        self, queries: DataFrame, k: int, probes: int, block_rows: int = 32_768
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its top ``probes`` partitions, excluding its own id.

        Returns ``query_id``, a 1-based ``rank`` with ties broken by smaller id, ``vec_id``, the double-precision
        cosine similarity as ``score``, and the ``probe`` that found the row. A query probes more partitions if
        the first ones hold too few rows. Large partitions are split into blocks, so that a task compares at
        most about ``block_rows`` rows against as many queries.
        """
        return self._search(self._usable(queries), k, probes, block_rows)

    def recall_by_probes(
        self, queries: DataFrame, k: int, sample_queries: int = 512
    ) -> np.ndarray:
        """Estimate recall at 1, 2, ... probes from a brute-force search for at most ``sample_queries`` queries."""
        queries = materialize(self._usable(queries))
        ground_truth = self._search(
            _sample(queries, queries.count(), sample_queries), k, self.router.parts
        )
        hits = _count_partition_rows(
            ground_truth.select((F.col("probe") - 1).alias("part")), self.router.parts
        )
        return hits.cumsum() / hits.sum() if hits.any() else np.ones(len(hits))

    def probes_for(self, queries: DataFrame, k: int, recall: float = 0.95) -> int:
        """Return the minimum number of probes whose measured recall reaches ``recall``."""
        return int(np.searchsorted(self.recall_by_probes(queries, k), recall)) + 1

    def _usable(self, queries: DataFrame) -> DataFrame:
        return _usable(
            queries, self.id_column, self.vector_column, self.router.vector_length
        )

    def _search(
        self, queries: DataFrame, k: int, probes: int, block_rows: int = 32_768
    ) -> DataFrame:
        router = self.router
        sizes = self.sizes
        dim = self.router.vector_length

        def select_probe_partitions(vectors: pa.Array) -> pa.Array:
            ranking = np.argsort(
                -router.log_chances(_normalize_rows(_to_scaled_matrix(vectors, dim))),
                axis=1,
                kind="stable",
            )
            min_probes = (sizes[ranking].cumsum(axis=1) <= k).sum(axis=1) + 1
            probe_counts = np.clip(min_probes, min(probes, router.parts), router.parts)
            partition_ids = ranking[
                np.arange(router.parts) < probe_counts[:, None]
            ].astype(np.int32)
            return pa.ListArray.from_arrays(
                np.append(0, probe_counts.cumsum()), partition_ids
            )

        def rerank(rows: pa.Table, queries: pa.Table) -> pa.Table:
            return (
                _rerank(rows, queries, k, dim)
                if len(rows) and len(queries)
                else _RESULT_SCHEMA.empty_table()
            )

        queries_per_batch = _MAX_SCORES_PER_BATCH // max(router.parts, dim)
        route_udf = make_batch_udf(
            queries.sparkSession,
            select_probe_partitions,
            "array<int>",
            4 * dim * queries_per_batch,
        )
        routed_queries = materialize(queries.withColumn("parts", route_udf("vector")))
        query_probes = routed_queries.select(
            "id", "vector", F.posexplode("parts").alias("probe", "part")
        )
        query_counts = _count_partition_rows(query_probes, router.parts)
        probed_rows = self.rows.where(
            f"part IN ({', '.join(map(str, np.flatnonzero(query_counts))) or 'NULL'})"
        )

        # Split skewed partitions (e.g. from duplicate vectors) even if they would fit in one task.
        row_blocks = _block_count(sizes, min(block_rows, 2 * sizes.mean() + 1))
        query_blocks = _block_count(query_counts, block_rows)
        rows = _replicate_to_cells(
            probed_rows, "row_block", row_blocks, "query_block", query_blocks
        )
        query_probes = _replicate_to_cells(
            query_probes, "query_block", query_blocks, "row_block", row_blocks
        )
        cells = rows.groupBy(_CELL_KEY).cogroup(query_probes.groupBy(_CELL_KEY))
        candidates = cells.applyInArrow(
            rerank, "query_id bigint, vec_id bigint, score double, probe int"
        )

        rank = F.expr(
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "probe"
        ).where(F.col("rank") <= k)


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    return df.where(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )


def _usable(
    vectors: DataFrame, id_column: str, vector_column: str, dim: int
) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    return deduplicate_by_key(
        valid_df.where(F.size("vector") == dim), ["id"], ["vector"]
    )


def _sample(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` of about ``row_count`` rows. The prefilter stops each task emitting ``max_rows``."""
    return (
        df.where(deterministic_uniform("id") * row_count < 1.25 * max_rows)
        .orderBy(deterministic_uniform("id"))
        .limit(max_rows)
    )


def _assign_partitions(
    df: DataFrame, router: Router | RouterTree, dim: int
) -> DataFrame:
    def predict_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(
            router.best(_normalize_rows(_to_scaled_matrix(vectors, dim))), pa.int32()
        )

    return df.withColumn(
        "part", make_batch_udf(df.sparkSession, predict_partition, "int")("vector")
    )


def _train_subrouters(
    df: DataFrame,
    sizes: np.ndarray,
    split_counts: np.ndarray,
    sample_rows: int,
    dim: int,
) -> list[Router]:
    """Train a router per ``part`` that splits it ``split_counts[part]`` ways, each in one task on a sample of its rows."""

    def train_router(sample: pa.Table) -> pa.Table:
        partition_id = sample["part"][0].as_py()
        vectors = sample.sort_by("draw")["vector"][:sample_rows]
        router = Router.learn(
            _normalize_rows(_to_scaled_matrix(vectors, dim)),
            int(split_counts[partition_id]),
        )
        return pa.table({"part": [partition_id], "router": [router.to_bytes()]})

    routers = [Router.learn(np.zeros((0, dim)), 1)] * len(sizes)
    fractions = np.where(split_counts > 1, 1.25 * sample_rows / np.maximum(sizes, 1), 0)
    if fractions.any():
        sampled = df.withColumn("draw", deterministic_uniform("id")).where(
            F.col("draw") < _lookup_by_partition(fractions, "double")
        )
        for partition_id, router_bytes in (
            sampled.groupBy("part")
            .applyInArrow(train_router, "part bigint, router binary")
            .collect()
        ):
            routers[partition_id] = Router.from_bytes(router_bytes)
    return routers


def _train_router_tree(
    df: DataFrame, row_count: int, parts: int, sample_rows: int, dim: int
) -> RouterTree:
    """Train a tree with the fewest regions that fit ``parts`` partitions, allocated in proportion to region size."""
    fan_out = max(sample_rows // _SAMPLES_PER_PARTITION, 1)
    num_regions = min(math.ceil(parts / fan_out), fan_out)
    [top] = _train_subrouters(
        df.withColumn("part", F.lit(0)),
        np.array([row_count]),
        np.array([num_regions]),
        sample_rows,
        dim,
    )
    assigned_df = _assign_partitions(df, top, dim)
    sizes = _count_partition_rows(assigned_df, top.parts)
    split_counts = np.rint(parts * sizes / max(sizes.sum(), 1)).clip(1, fan_out)
    return RouterTree(
        top, _train_subrouters(assigned_df, sizes, split_counts, sample_rows, dim)
    )


def _count_partition_rows(df: DataFrame, parts: int) -> np.ndarray:
    sizes = np.zeros(parts, np.int64)
    for partition_id, count in df.groupBy("part").count().collect():
        sizes[partition_id] = count
    return sizes


def _block_count(sizes: np.ndarray, max_block_size: float) -> Column:
    """Return the number of blocks that a row's partition is split into."""
    return _lookup_by_partition(
        np.maximum(np.ceil(sizes / max_block_size), 1).astype(int), "int"
    )


def _lookup_by_partition(values: np.ndarray, sql_type: str) -> Column:
    return F.get(
        F.from_json(F.lit(json.dumps(values.tolist())), f"array<{sql_type}>"), "part"
    )


def _replicate_to_cells(
    df: DataFrame,
    block_column: str,
    num_blocks: Column,
    other_column: str,
    num_other_blocks: Column,
) -> DataFrame:
    """Hash each row into one block on its side of the cogroup, and replicate it to every block of the other side."""
    bucketed_df = df.withColumn(block_column, F.pmod(F.hash("id"), num_blocks))
    return bucketed_df.withColumn(
        other_column, F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert to float64 and scale each vector by a power of two, which is exact and keeps squares from overflowing."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(matrix).sum(axis=1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _row_norms(matrix)[:, None]


def _first_n_per_group_mask(groups: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the first ``n`` entries of each group. ``groups`` must be sorted in ascending order."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < n


def _rerank(rows: pa.Table, queries: pa.Table, k: int, dim: int) -> pa.Table:
    """Return the top ``k`` rows for each query within one cell.

    Rounding in a matrix product depends on row position, so the product is only used to select candidates.
    These are then rescored pairwise, so that identical vectors get identical scores in every cell.
    """
    ids, vectors = rows["id"].to_numpy(), _to_scaled_matrix(rows["vector"], dim)
    # Among duplicate vectors only the k smallest ids can rank; keep one extra in case the query is one of them.
    duplicate_groups = np.unique(
        vectors.view(f"V{8 * dim}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort([ids, duplicate_groups])
    candidates = order[_first_n_per_group_mask(duplicate_groups[order], k + 1)]
    ids, vectors = ids[candidates], vectors[candidates]
    norms = _row_norms(vectors)
    unit_vectors = _normalize_rows(vectors)

    results = []
    for batch in queries.combine_chunks().to_batches(
        max(1, _MAX_SCORES_PER_BATCH // len(ids))
    ):
        query_ids, query_vectors = batch["id"].to_numpy(), _to_scaled_matrix(
            batch["vector"], dim
        )
        approx_scores = _normalize_rows(query_vectors) @ unit_vectors.T
        cutoff_idx = max(len(ids) - k - 1, 0)
        threshold = (
            np.partition(approx_scores, cutoff_idx, axis=1)[:, [cutoff_idx]]
            - _SCORE_TOLERANCE
        )
        query_idx, row_idx = np.nonzero(
            (approx_scores >= threshold) & (query_ids[:, None] != ids)
        )

        chunks = np.array_split(
            np.arange(len(row_idx)), 1 + len(row_idx) * dim // _MAX_SCORES_PER_BATCH
        )
        dots = np.concatenate(
            [
                (query_vectors[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(axis=1)
                for chunk in chunks
            ]
        )
        scores = dots / (_row_norms(query_vectors)[query_idx] * norms[row_idx])
        order = np.lexsort([ids[row_idx], -scores, query_idx])
        top_k = order[_first_n_per_group_mask(query_idx[order], k)]
        probes = batch["probe"].to_numpy()[query_idx[top_k]] + 1
        results.append(
            pa.record_batch(
                [
                    query_ids[query_idx[top_k]],
                    ids[row_idx[top_k]],
                    scores[top_k],
                    probes,
                ],
                schema=_RESULT_SCHEMA,
            )
        )
    return pa.Table.from_batches(results)
