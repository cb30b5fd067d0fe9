"""Group near-duplicate documents: SuperMinHash signatures, LSH banding, exact verification and union-find.

Texts that share an LSH bucket are candidates, but candidate pairs are never materialized as rows. Candidates are
partitioned into blocks of bounded size by the smallest id that they share a bucket with. A task compares a block's
texts (the build side) with each other and with texts from other blocks (the probe side) on their full shingle sets,
and returns only a spanning forest.

In the first pass, each bucket's smallest member (its pivot) probes the bucket's other blocks, which connects even a
huge group of duplicates in linear work. If a bucket still spans several groups, the members outside its largest group
probe its other blocks in a second pass. In skewed buckets, those members are pruned with `overlap_bounds`, and the
blocks are merged into a few larger ones, so that each text is shuffled only a few times. After that every candidate
pair has been compared, is known to be connected, or is proven to be below the threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import to_list_array, lengths_to_offsets
from kumopost.llm.batches import (
    group_batches_by_key,
    map_batches,
    utf8,
    with_computed_columns,
)
from kumopost.llm.overlap_bounds import overlap_bounds
from kumopost.llm.superminhash import (
    compute_band_keys,
    shingle_sets,
    compute_signatures,
)
from kumopost.operators.graph import component_roots, connected_components
from kumopost.operators.joins import (
    broadcast_if_small,
    skew_join,
    broadcast_or_skew_join,
)
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import materialize, scratch_tables

register_modules_by_value(__name__)

# Fixed overhead added to each text's size when filling a block. It bounds the size of the block's overlap matrix.
_SEAT_BYTES = 4096
_BLOCKS_PER_BATCH = 256
# Once a bucket's probe side exceeds this many blocks, computing overlap bounds shuffles less data than probing.
_CROWD_BLOCKS = 4
# Buckets whose probe side exceeds this fraction of a block have their blocks merged, into at most `_HALLS` merged blocks
# unless that would put more than `_HALL_BLOCKS` in one. `_HALL_BLOCKS` also caps the probe side of a task, in blocks.
_BUSY_SHARE, _HALLS, _HALL_BLOCKS = 1 / 8, 8, 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection."""

    shingle_words: int = 5
    # Minimum Jaccard similarity for two shingle sets to match.
    threshold: float = 0.8
    # The defaults miss about one in 100,000 pairs at exactly 0.8, and one in a billion at 0.85. A lower threshold
    # needs more and smaller bands. Their product, the signature length, must be a power of two.
    n_bands: int = 64
    band_size: int = 8
    # Approximate size of each side of a comparison, including per-text overhead. It does not affect the result.
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a ratio of small integers, so that comparisons neither round nor overflow."""
        return Fraction(self.threshold).limit_denominator(10**9)


def near_duplicate_groups(
    df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and `kept` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased, and a text with fewer words than a shingle counts
    as one shingle. Null and blank texts match nothing, not even each other. Rows that share an id are treated
    as one document with several texts. A row with a null id is excluded from matching and kept, with a null
    `component_id`. The threshold is inclusive. Texts are never truncated, and time and memory are linear in
    their length. Other columns are ignored, and empty input gives empty output.
    """
    docs = df.select(
        F.col(id_col).cast("bigint").alias("node"), utf8(text_col).alias("text")
    )
    hashed = with_computed_columns(
        docs,
        F.col("text"),
        partial(_compute_lsh_keys, similarity),
        "n_shingles bigint, bands array<bigint>",
    )
    metadata_cols = F.unhex(F.sha2("text", 256)).alias("digest"), (
        F.length("text") + _SEAT_BYTES
    ).alias("weight")
    with scratch_tables(df.sparkSession) as checkpoint:
        hashed = checkpoint(
            hashed.select("node", "n_shingles", "bands", *metadata_cols)
        )
        eligible = hashed.filter("node IS NOT NULL AND n_shingles > 0")
        dedup_aggs = [
            F.min("node").alias("node"),
            F.first("weight").alias("weight"),
            F.first("bands").alias("bands"),
        ]
        unique_docs = checkpoint(eligible.groupBy("digest").agg(*dedup_aggs))
        exact_matches = skew_join(
            eligible.select("node", "digest"),
            unique_docs.selectExpr("digest", "node AS other"),
            "digest",
        )
        components = _find_components(
            docs,
            unique_docs,
            exact_matches.select("node", "other"),
            similarity,
            checkpoint,
        )
        result = skew_join(
            hashed.select("node", "n_shingles"), components, "node", "left"
        )
        return materialize(
            result.selectExpr(
                "node AS doc_id", "n_shingles", "nvl(component, node) AS component_id"
            ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def drop_near_duplicates(
    df: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` keeps, with all columns, deduplicated on id and text."""
    groups = near_duplicate_groups(df, similarity, id_col=id_col, text_col=text_col)
    n_dropped, n_rows, n_ids = groups.agg(
        F.count_if(~F.col("kept")), F.count("*"), F.count_distinct("doc_id")
    ).first()
    duplicate_ids = broadcast_if_small(
        groups.filter("NOT kept").select("doc_id"), n_dropped
    )
    deduplicated = df.join(
        duplicate_ids, df[id_col] == duplicate_ids["doc_id"], "left_anti"
    )
    return (
        deduplicated
        if n_rows == n_ids
        else deduplicated.dropDuplicates([id_col, text_col])
    )


def _compute_lsh_keys(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    shingles = shingle_sets(texts, similarity.shingle_words)
    keys = compute_band_keys(
        compute_signatures(shingles, similarity.n_bands * similarity.band_size),
        similarity.n_bands,
    )
    return np.diff(shingles.offsets), to_list_array(
        keys.ravel(), lengths_to_offsets(np.full(len(keys), similarity.n_bands))
    )


def _find_components(
    docs: DataFrame,
    unique_docs: DataFrame,
    exact_matches: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the `component` of every `node` connected to a smaller one through exact or verified near duplicates."""
    bucket_entries = unique_docs.select(
        "node", "weight", F.explode("bands").alias("bucket")
    )
    pivots = bucket_entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    members = checkpoint(
        skew_join(bucket_entries, pivots.filter("pivot < last").drop("last"), "bucket")
    )
    block_assignments = checkpoint(_assign_blocks(members, similarity.block_bytes))
    n_assignments = block_assignments.count()
    members = broadcast_or_skew_join(members, block_assignments, "node", n_assignments)
    block_texts = checkpoint(
        broadcast_or_skew_join(
            docs, block_assignments, "node", n_assignments
        ).distinct()
    )

    edges = _verified(
        block_texts,
        block_texts,
        members.selectExpr("pivot AS node", "block"),
        similarity,
    )
    components = component_roots(edges.union(exact_matches))
    labeled = skew_join(members.filter("node != pivot"), components, "node", "left")
    labeled = checkpoint(
        labeled.selectExpr(
            "bucket", "node", "weight", "block", "nvl(component, node) AS group"
        )
    )
    unresolved = checkpoint(
        _filter_multi_group_buckets(labeled, similarity.block_bytes)
    )
    candidates = _with_merged_blocks(
        _prune_by_overlap_bounds(unresolved, block_texts, similarity, checkpoint),
        similarity.block_bytes,
        checkpoint,
    )
    probes = checkpoint(_find_remaining_probes(candidates))
    if probes.isEmpty():
        return components
    build_side, probes = _batch_probes(
        candidates.select("node", "hall").distinct(), probes, similarity.block_bytes
    )
    build_side = skew_join(build_side, block_texts.drop("block"), "node")
    return component_roots(
        _verified(build_side, block_texts, probes, similarity).union(components)
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each candidate a `block`: group by smallest pivot, then hash into blocks of about `block_bytes`."""
    min_pivots = members.groupBy("node").agg(
        F.min("pivot").alias("home"), F.max("weight").alias("weight")
    )
    block_counts = min_pivots.groupBy("home").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("n_blocks")
    )
    return skew_join(min_pivots, block_counts, "home").selectExpr(
        "node", "xxhash64(home, pmod(xxhash64(node), n_blocks)) AS block"
    )


def _filter_multi_group_buckets(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the members of buckets that span several groups, with probe and skew flags.

    A member is an `outsider` unless its group is the largest and holds at least half of the bucket's weight.
    `busy` and `crowded` flag moderate and heavy skew, measured by the weight outside the largest group.
    """
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = group_weights.groupBy("bucket").agg(
        F.expr("max(struct(weight, group)) AS largest"),
        F.expr("sum(weight) - max(weight) AS outside"),
    )
    flag_exprs = (
        "group != largest.group OR outside > largest.weight AS outsider",
        f"outside > {_BUSY_SHARE * block_bytes} AS busy",
        f"outside > {_CROWD_BLOCKS * block_bytes} AS crowded",
    )
    unresolved = skew_join(members, bucket_stats.filter("outside > 0"), "bucket")
    return unresolved.selectExpr(
        "bucket", "node", "weight", "block", "group", *flag_exprs
    )


def _prune_by_overlap_bounds(
    members: DataFrame,
    residents: DataFrame,
    similarity: SimilarityConfig,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the members that could match another group in their bucket, with their `n_private` and `tolerance`.

    Bounds are computed only for members of `crowded` buckets. If any member of a bucket lacks bounds, both
    columns are 0 for the whole bucket, which disables pruning.
    """
    bound_cols = ("n_private", "tolerance")
    skewed_members = members.filter("crowded")
    if skewed_members.isEmpty():
        return members.withColumns(dict.fromkeys(bound_cols, F.lit(0)))
    texts = skew_join(
        residents, skewed_members.select("node", "group").distinct(), "node"
    )
    bounds = overlap_bounds(
        texts, similarity.shingle_words, similarity.exact_threshold, checkpoint
    )
    members = checkpoint(skew_join(members, checkpoint(bounds), "node", "left"))
    all_have_bounds = F.expr("count(n_private) = count(*) AS measured")
    bucket_stats = members.groupBy("bucket").agg(
        all_have_bounds, F.min("n_private").alias("fewest")
    )
    candidates = skew_join(members, bucket_stats, "bucket").filter(
        "NOT measured OR tolerance >= fewest"
    )
    candidates = candidates.withColumns(
        {name: F.expr(f"IF(measured, {name}, 0)") for name in bound_cols}
    )
    return checkpoint(candidates.drop("measured", "fewest"))


def _with_merged_blocks(
    members: DataFrame, block_bytes: int, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add `hall`: a merged block id for blocks connected by `busy` buckets, otherwise the member's own block."""
    bucket_blocks = members.filter("busy").selectExpr("bucket", "block AS node")
    if bucket_blocks.isEmpty():
        return members.withColumn("hall", F.col("block"))
    edges = skew_join(
        bucket_blocks.distinct(),
        bucket_blocks.groupBy("bucket").agg(F.min("node").alias("other")),
        "bucket",
    )
    block_weights = (
        members.select("node", "block", "weight")
        .distinct()
        .groupBy("block")
        .agg(F.sum("weight").alias("weight"))
    )
    block_components = checkpoint(
        connected_components(bucket_blocks.select("node").distinct(), edges).toDF(
            "block", "crowd"
        )
    )
    n_blocks_sql = f"ceil(sum(weight) / {block_bytes})"
    n_merged_blocks = F.expr(
        f"greatest(least({n_blocks_sql}, {_HALLS}), ceil({n_blocks_sql} / {_HALL_BLOCKS})) AS n_halls"
    )
    merged_counts = (
        block_components.join(block_weights, "block")
        .groupBy("crowd")
        .agg(n_merged_blocks)
    )
    merged_blocks = skew_join(block_components, merged_counts, "crowd").selectExpr(
        "block", "xxhash64(crowd, pmod(block, n_halls)) AS hall"
    )
    return skew_join(members, checkpoint(merged_blocks), "block", "left").withColumn(
        "hall", F.coalesce("hall", "block")
    )


def _find_remaining_probes(members: DataFrame) -> DataFrame:
    """Pair the `node` and `weight` of each `outsider` with every `hall` holding a possible match from its bucket.

    When both sides would probe each other, only the one with the lower `hall` needs to. Members of the same
    block have already been compared.
    """
    agg_exprs = [
        f"IF(min({name}) = max({name}), min({name}), NULL) AS only_{name}"
        for name in ("group", "block")
    ]
    agg_exprs += ["min(n_private) AS fewest", "bool_and(outsider) AS all_visit"]
    build_stats = members.groupBy("bucket", "hall").agg(*map(F.expr, agg_exprs))
    probe_side = members.filter("outsider").withColumnRenamed("hall", "own_hall")
    needs_probe = """only_block IS DISTINCT FROM block AND only_group IS DISTINCT FROM group AND tolerance >= fewest
                    AND (hall >= own_hall OR NOT all_visit)"""
    return (
        skew_join(probe_side, build_stats, "bucket")
        .filter(needs_probe)
        .select("node", "weight", "hall")
        .distinct()
    )


def _batch_probes(
    hosts: DataFrame, visits: DataFrame, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt probes into bounded batches and replicate the build side per batch. Return both as `node` and `block`."""
    batch_counts = visits.groupBy("hall").agg(
        F.ceil(F.sum("weight") / (_HALL_BLOCKS * block_bytes)).alias("n_shifts")
    )
    hosts = skew_join(hosts, batch_counts, "hall").selectExpr(
        "*", "explode(sequence(0, n_shifts - 1)) AS shift"
    )
    visits = skew_join(visits, batch_counts, "hall").selectExpr(
        "*", "pmod(xxhash64(node, hall), n_shifts) AS shift"
    )
    return tuple(
        side.selectExpr("node", "xxhash64(hall, shift) AS block")
        for side in (hosts, visits)
    )


def _verified(
    hosts: DataFrame,
    residents: DataFrame,
    visits: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges from `node` to `other` that connect the similar texts among each block's build and probe rows."""
    probe_side = skew_join(
        visits.distinct(), residents.withColumnRenamed("block", "seat"), "node"
    ).filter("block != seat")
    rows = hosts.selectExpr("block", "false AS visiting", "node", "text")
    rows = rows.union(probe_side.selectExpr("block", "true", "node", "text"))
    partitioned = rows.repartition("block").sortWithinPartitions("block", "visiting")
    return map_batches(
        partitioned, partial(_link_blocks, similarity), "node bigint, other bigint"
    )


def _link_blocks(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = chain.from_iterable(
        _link_block(similarity, block)
        for block in group_batches_by_key(batches, "block")
    )
    while edge_arrays := list(islice(edges, _BLOCKS_PER_BATCH)):
        nodes, roots = np.concatenate(edge_arrays, axis=1)
        yield pa.record_batch({"node": nodes, "other": roots})


def _link_block(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Buffer a block's build batches, which are sorted first, and compare every batch with those buffered so far.

    Each comparison also covers the pairs within the buffered batch. If no batch follows the last build batch,
    it is compared with itself.
    """
    build_batches = []
    for is_probe, nodes, texts in _iter_text_batches(batches, similarity.block_bytes):
        for build_nodes, build_texts in build_batches:
            yield _find_spanning_edges(
                np.array(build_nodes + nodes),
                build_texts + texts,
                len(build_nodes),
                similarity,
            )
        if not is_probe:
            build_batches.append((nodes, texts))
    if not is_probe:
        yield _find_spanning_edges(np.array(nodes), texts, len(nodes), similarity)


def _iter_text_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[bool, list[int], list[bytes]]]:
    """Yield `(is_probe, nodes, texts)` batches of about `block_bytes`, keeping build and probe rows separate."""
    columns = (
        batch.select(["visiting", "node", "text"]).to_pydict().values()
        for batch in batches
    )
    rows = chain.from_iterable(zip(*values) for values in columns)
    for is_probe, side_rows in groupby(rows, itemgetter(0)):
        nodes, texts, batch_bytes = [], [], 0
        for _, node, text in side_rows:
            if batch_bytes >= block_bytes:
                yield is_probe, nodes, texts
                nodes, texts, batch_bytes = [], [], 0
            nodes.append(node)
            texts.append(text)
            batch_bytes += len(text) + _SEAT_BYTES
        yield is_probe, nodes, texts


def _find_spanning_edges(
    nodes: np.ndarray, texts: list[bytes], n_own: int, similarity: SimilarityConfig
) -> np.ndarray:
    shingles = shingle_sets(
        pa.array(texts, pa.large_binary()), similarity.shingle_words
    )
    sizes = np.diff(shingles.offsets)
    overlaps = shingles.overlaps(n_own)
    threshold = similarity.exact_threshold
    left, right = np.nonzero(
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes[:n_own] - overlaps) * threshold.numerator
    )
    ids, node_indices = np.unique(nodes, return_inverse=True)
    roots = ids[union_find(len(ids), node_indices[left], node_indices[right])]
    return np.stack((ids, roots))[:, ids != roots]


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest element in each element's component, using union by minimum root and path compression."""
    parents = np.arange(size)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        left, right = parents[left], parents[right]
    return parents
