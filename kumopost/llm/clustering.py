"""K-means in integer arithmetic, which produces the same clusters regardless of partitioning.

Vectors are packed into blocks and partitioned once, then never reshuffled. Each iteration shuffles and
checkpoints only their bounds (see `drift_bounds`), and aggregates only the vectors that changed cluster.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import to_list_array
from kumopost.llm.batches import Batches, map_batches
from kumopost.llm.drift_bounds import (
    BOUNDS,
    CentroidUpdate,
    distances_to_assigned_centroids,
    compute_centroid_update,
    reassign,
    init_bounds,
)
from kumopost.llm.embeddings import magnitude, to_matrix, sums_by_cluster
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import cached, materialize, scratch_tables

register_modules_by_value(__name__)

# Centroids are serialized with every task, so cap their total number of components.
MAX_CENTROID_VALUES = 1 << 23
_TASK_BYTES = 64 << 20
_BLOCKS_DDL = "ids array<bigint>, width int, vectors binary"
# Each iteration writes one bounds row per block, and one totals row per cluster seen by each task. The totals are,
# in order: the deltas of the cluster's sums and size, the number of its vectors scanned, and its radius.
_TOTALS_DDL = "cluster bigint, totals array<bigint>"
_ROUND_DDL = f"block bigint, bounds binary, {_TOTALS_DDL}"
_ROUND_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bounds": pa.binary(),
        "cluster": pa.int64(),
        "totals": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class KMeansConfig:
    """Parameters for k-means clustering."""

    n_clusters: int = 8
    n_rounds: int = 10
    dimensions: int = 64
    # Each component x is quantized to the integer floor(scale * x).
    scale: int = 1024
    # The initial centroids are the vectors with the lowest SHA-256 of `<seed>:<id>`.
    seed: int = 3

    def __post_init__(self) -> None:
        if min(self.n_clusters, self.dimensions, self.scale) < 1 or self.n_rounds < 0:
            raise ValueError(
                "clusters, dimensions and scale must be positive, and the rounds not negative"
            )
        if self.n_clusters * self.dimensions > MAX_CENTROID_VALUES:
            raise ValueError(
                f"the centroids may have at most {MAX_CENTROID_VALUES} components in all"
            )


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments (`vec_id`, `cluster`, squared `distance`), centroids, and vectors scanned per iteration."""

    members: DataFrame
    centroids: np.ndarray
    n_scanned: tuple[int, ...]


def cluster_embeddings(
    embeddings: DataFrame,
    config: KMeansConfig = KMeansConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> ClusteringResult:
    """Cluster the vectors that have exactly `dimensions` finite components. All others, including nulls, are dropped.

    Each iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and updates each
    centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final pass reassigns all vectors.

    Duplicate rows are counted and returned individually. Rows with null ids are clustered but rank last for centroid
    initialization; ties on id go to the smaller vector. With fewer vectors than clusters there is one centroid per
    vector, so empty input gives none. Other columns are ignored. A vector is rejected with an error if its norm could
    overflow a 64-bit distance: by default, a norm above 1.48 million.
    """
    spark = embeddings.sparkSession
    vector = F.col("vector")
    vectors_df = embeddings.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector")
    )
    vectors_df = vectors_df.filter(
        (F.size(vector) == config.dimensions) & magnitude(vector).isNotNull()
    )
    centroids = _init_centroids(vectors_df, config)
    if not len(centroids):
        return ClusteringResult(
            vectors_df.selectExpr("vec_id", "0 AS cluster", "0L AS distance").limit(0),
            centroids,
            (),
        )
    with scratch_tables(spark) as checkpoint, cached(
        _blocks(vectors_df, config, checkpoint)
    ) as blocks, ExitStack() as previous_scope:
        move, n_scanned = (
            compute_centroid_update(centroids, centroids, np.zeros(len(centroids))),
            [],
        )
        sums = np.zeros((len(centroids), config.dimensions + 1), np.int64)
        state = blocks.withColumn("bounds", F.lit(None).cast("binary"))
        for _ in range(config.n_rounds):
            with ExitStack() as current_scope:
                checkpoint_iteration = current_scope.enter_context(
                    scratch_tables(spark)
                )
                iteration_df = checkpoint_iteration(
                    map_batches(
                        state.drop("ids"), partial(_run_iteration, move), _ROUND_DDL
                    )
                )
                previous_scope.close()
                previous_scope.push(current_scope.pop_all())
            state = blocks.join(
                iteration_df.select("block", "bounds").hint("shuffle_hash"), "block"
            )
            deltas, radii, scan_count = _collect_totals(iteration_df, *centroids.shape)
            sums += deltas
            n_scanned.append(scan_count)
            means = np.where(
                sums[:, -1:] > 0,
                sums[:, :-1] // np.maximum(sums[:, -1:], 1),
                move.centroids,
            )
            move = compute_centroid_update(move.centroids, means, radii)
            if not move.drift.any():
                break
        assignments = map_batches(
            state,
            partial(_assign_clusters, move),
            "vec_id bigint, cluster int, distance bigint",
        )
        return ClusteringResult(
            materialize(assignments), move.centroids, tuple(n_scanned)
        )


def _quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Quantize vectors to the smallest signed integer type that fits the scaled values."""
    # Two vectors are at most 2 * max_norm apart, and flooring a mean shifts it by less than 1 per component.
    values = np.floor(scale * vectors)
    max_norm = isqrt(2**63 - 1) // 2 - vectors.shape[1]
    max_abs = np.abs(values).max(initial=0)
    if (
        max_abs > max_norm
        or np.einsum("ij,ij->i", values, values).max(initial=0) > max_norm**2
    ):
        raise OverflowError(
            f"a vector's norm must stay within {max_norm // scale} for distances to fit in 64 bits"
        )
    return values.astype(np.min_scalar_type(-int(max_abs) - 1))


def _init_centroids(vectors_df: DataFrame, config: KMeansConfig) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    sampled_rows = (
        vectors_df.select(sample_key.alias("lot"), "vector")
        .orderBy(F.asc_nulls_last("lot"), "vector")
        .take(config.n_clusters)
    )
    vectors = np.array([row.vector for row in sampled_rows], np.float64).reshape(
        -1, config.dimensions
    )
    return _quantize(vectors, config.scale).astype(np.int64)


def _blocks(
    vectors_df: DataFrame,
    config: KMeansConfig,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pack and checkpoint the vectors, partitioned by `block` so that joining their bounds doesn't shuffle them."""

    def pack_blocks(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            vectors = _quantize(to_matrix(batch["vector"]), config.scale)
            ids = to_list_array(batch["vec_id"], [0, len(batch)])
            width = pa.array([vectors.itemsize], pa.int32())
            yield pa.record_batch(
                {"ids": ids, "width": width, "vectors": [vectors.tobytes()]}
            )

    blocks = map_batches(vectors_df, pack_blocks, _BLOCKS_DDL)
    blocks = checkpoint(
        blocks.withColumns(
            {"block": F.monotonically_increasing_id(), "n_bytes": F.length("vectors")}
        )
    )
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.sum("n_bytes")).first()
    n_partitions = max(
        n_bytes // _TASK_BYTES,
        min(n_blocks, vectors_df.sparkSession.sparkContext.defaultParallelism),
    )
    return blocks.drop("n_bytes").repartition(n_partitions, "block")


def _unpack_block(block: dict, move: CentroidUpdate) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(block["vectors"], f"i{block['width']}").reshape(
        -1, move.centroids.shape[1]
    )
    return vectors, (
        np.frombuffer(block["bounds"], BOUNDS)
        if block["bounds"]
        else init_bounds(len(vectors))
    )


def _run_iteration(move: CentroidUpdate, batches: Batches) -> Batches:
    n_clusters, dimensions = move.centroids.shape
    totals = np.zeros((n_clusters, dimensions + 3), np.int64)
    deltas = totals[:, :-2]
    scan_counts = totals[:, -2]
    radii = totals[:, -1]
    for block in (block for batch in batches for block in batch.to_pylist()):
        vectors, old_bounds = _unpack_block(block, move)
        new_bounds, scanned = reassign(vectors, old_bounds, move)
        reassigned = (
            new_bounds["cluster"] != old_bounds["cluster"]
            if block["bounds"]
            else slice(None)
        )
        reassigned_vectors = vectors[reassigned].astype(np.int64)
        deltas += sums_by_cluster(
            reassigned_vectors, new_bounds["cluster"][reassigned], n_clusters
        )
        if block["bounds"]:
            deltas -= sums_by_cluster(
                reassigned_vectors, old_bounds["cluster"][reassigned], n_clusters
            )
        scan_counts += np.bincount(new_bounds["cluster"][scanned], minlength=n_clusters)
        np.maximum.at(
            radii, new_bounds["cluster"], new_bounds["upper"].astype(np.int64) + 1
        )
        yield pa.RecordBatch.from_pylist(
            [{"block": block["block"], "bounds": new_bounds.tobytes()}], _ROUND_SCHEMA
        )
    # A cluster that lost all of its vectors in this task has zero radius here, but its deltas must still be emitted.
    totals_rows = [
        {"cluster": cluster, "totals": totals[cluster]}
        for cluster in np.flatnonzero(totals.any(axis=1))
    ]
    yield pa.RecordBatch.from_pylist(totals_rows, _ROUND_SCHEMA)


def _collect_totals(
    iteration_df: DataFrame, n_clusters: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Aggregate deltas, cluster radii and the scan count across tasks. Only one row per cluster is collected."""
    totals = np.zeros((n_clusters, dimensions + 3), np.int64)
    subtotals = iteration_df.select("cluster", "totals").dropna().repartition("cluster")
    for cluster, combined in map_batches(
        subtotals, _combine_totals, _TOTALS_DDL
    ).collect():
        totals[cluster] = combined
    return totals[:, :-2], totals[:, -1], int(totals[:, -2].sum())


def _combine_totals(batches: Batches) -> Batches:
    combined = {}
    for batch in filter(len, batches):
        subtotals = batch["totals"].flatten().to_numpy().reshape(len(batch), -1)
        for cluster, subtotal in zip(batch["cluster"].to_pylist(), subtotals):
            acc = combined.get(cluster, np.zeros_like(subtotal))
            combined[cluster] = np.append(
                acc[:-1] + subtotal[:-1], max(acc[-1], subtotal[-1])
            )
    if combined:
        yield pa.record_batch(
            {"cluster": list(combined), "totals": list(combined.values())}
        )


def _assign_clusters(move: CentroidUpdate, batches: Batches) -> Batches:
    for batch in batches:
        for ids, block in zip(batch["ids"], batch.drop_columns("ids").to_pylist()):
            vectors, bounds = _unpack_block(block, move)
            clusters = reassign(vectors, bounds, move)[0]["cluster"].copy()
            distances = distances_to_assigned_centroids(
                vectors, move.centroids, clusters
            )
            yield pa.record_batch(
                {"vec_id": ids.values, "cluster": clusters, "distance": distances}
            )
