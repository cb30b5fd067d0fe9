"""Group near-duplicate embeddings, using an inverted multi-index for candidates and exact cosine similarity to verify.

Each vector is a resident of its nearest cell (its `home`) and probes other nearby cells. It only probes cells with a
higher id, so each pair is compared once. Adjacent cells form a tile, and a vector is replicated once per tile,
regardless of how many of its cells it probes. A tile's residents are split into blocks of bounded size. Each task
streams the probes against one block and returns a link count and a representative per vector. Pairs are never
materialized as rows.

A hot cell, such as one holding a large group of duplicates, gets its own tile. Vectors within half the threshold
angle of its mean are `central`. Any two of those are guaranteed to be linked, so they are counted without comparison.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kumopost.llm.arrays import (
    to_list_array,
    slice_by_weight,
    row_ids_to_offsets,
    offsets_to_row_ids,
    run_start_mask,
)
from kumopost.llm.batches import Batches, group_batches_by_key, map_batches
from kumopost.llm.embeddings import magnitude, to_matrix, normalize_rows
from kumopost.llm.multi_index import (
    DISTANCES_PER_BATCH,
    MultiIndex,
    fit_multi_index,
    single_cell_index,
)
from kumopost.llm.near_duplicates import union_find
from kumopost.operators.graph import component_roots
from kumopost.operators.joins import skew_join
from kumopost.session import limit_arrow_batch_size
from kumopost.shipping import register_modules_by_value
from kumopost.sources.workspace import materialize, scratch_tables

register_modules_by_value(__name__)

# Vectors can only be linked if they match on both columns.
_GROUP = ["label", "dimensions"]
_TILE = [*_GROUP, "tile"]
_LINKS = "row bigint, n_links bigint, node bigint, other bigint"
_MIN_CODEWORDS = 4
_MIN_SAMPLE = 2048
_SAMPLE_PER_CODEWORD = 16
# Skew thresholds: a cell is hot above this multiple of `cell_rows`, and probes are split above this multiple of `block_rows`.
_CROWD, _VISITORS_PER_RESIDENT = 16, 16

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CosineSearchConfig:
    """Cosine similarity threshold and tuning parameters for the near-duplicate search."""

    threshold: float = 0.93
    # Target recall for pairs exactly at the threshold. More similar pairs are missed far less often.
    target_recall: float = 0.99
    # Target number of vectors per cell for the largest label, used to size the grid.
    cell_rows: int = 32
    # Maximum values in the codebook training sample: 131,072 vectors of 64 dimensions. All rows are still indexed.
    sample_values: int = 1 << 23
    # Approximate number of vectors a task holds in memory. Does not affect the result.
    block_rows: int = 8192

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "the threshold and the target recall must lie between 0 and 1"
            )
        if min(self.cell_rows, self.sample_values, self.block_rows) < 1:
            raise ValueError("the sizes of cells, sample and blocks must be positive")


@dataclass(frozen=True)
class Recall:
    """Found and ground-truth link counts for a set of query vectors."""

    n_found: int
    n_true: int

    @property
    def share(self) -> float:
        """The fraction of true links that were found, or 1 if there are none."""
        return self.n_found / self.n_true if self.n_true else 1.0


def embedding_duplicate_groups(
    embeddings: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and `kept` for each row.

    Two rows are linked if they have the same label, the index selects them as a candidate pair, and their
    double-precision cosine similarity is at least the threshold. If `label_col` is None, all rows share one label.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite component.
    Vectors may have any length, but those of different lengths are never linked. Duplicate rows are linked to each
    other, and rows with the same id belong to the same component. A row with a null id is excluded from the search
    and kept with a null `component_id`. Other columns are ignored, and empty input gives empty output.
    """
    rows = _rows(embeddings, id_col, vector_col, label_col)
    with scratch_tables(embeddings.sparkSession) as checkpoint:
        sizes = checkpoint(
            rows.filter("dimensions > 0")
            .groupBy(*_GROUP)
            .agg(F.count("*").alias("n_rows"))
        )
        indexes = _fit_indexes(rows, sizes, config)
        indexed = checkpoint(
            _with_cells(rows, indexes).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        links = checkpoint(
            _find_edges(
                indexed.filter("dimensions > 0"), sizes, indexes, config, checkpoint
            )
        )
        link_counts = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
        with_counts = indexed.select("row", "node").join(link_counts, "row", "left")
        components = skew_join(
            with_counts, component_roots(links.select("node", "other")), "node", "left"
        ).selectExpr(
            "node AS vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component, node) AS component_id",
        )
        return materialize(
            components.withColumn(
                "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
            )
        )


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    config: CosineSearchConfig = CosineSearchConfig(),
    *,
    every: int = 50,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> Recall:
    """Measure the recall of `groups` against a brute-force search of the embeddings.

    The index traversal is tuned on calibration pairs, so this checks it on real ones. Rows whose id is divisible by
    `every` are the queries. Each block of queries is compared with all rows of its label, so increase `every` for
    larger tables. Invalid and duplicate rows are handled as in `embedding_duplicate_groups`.
    """
    if every < 1:
        raise ValueError("the step between the queries' ids must be positive")
    rows = _rows(embeddings, id_col, vector_col, label_col).filter("dimensions > 0")
    is_query = f"node % {every} = 0"
    single_cell_exprs = (
        "node AS row",
        "0L AS tile",
        "array(0L) AS cells",
        f"{is_query} AS resident",
        "false AS central",
    )
    total = F.expr("nvl(sum(n_links), 0)")
    with scratch_tables(embeddings.sparkSession) as checkpoint:
        n_true = (
            _find_edges_by_comparison(
                rows.selectExpr("*", *single_cell_exprs), config, checkpoint
            )
            .filter(is_query)
            .agg(total)
            .first()[0]
        )
    return Recall(groups.filter(f"vec_id % {every} = 0").agg(total).first()[0], n_true)


def _rows(
    embeddings: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Select `node`, `label`, `vector` and `dimensions`. The last two are null for rows that can't be linked."""
    rows = embeddings.select(
        F.col(id_col).cast("bigint").alias("node"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    is_valid = (
        F.col("node").isNotNull()
        & F.col("label").isNotNull()
        & (magnitude(F.col("vector")) > 0)
    )
    return rows.withColumn("vector", F.when(is_valid, F.col("vector"))).withColumn(
        "dimensions", F.array_size("vector")
    )


def _fit_indexes(
    rows: DataFrame, sizes: DataFrame, config: CosineSearchConfig
) -> dict[int, MultiIndex]:
    """Fit one index per vector length found in a deterministic, hash-based sample."""
    n_rows, n_values, max_group_size = sizes.selectExpr(
        "sum(n_rows)", "sum(n_rows * dimensions)", "max(n_rows)"
    ).first()
    if not n_rows:
        return {}
    n_codewords = max(_MIN_CODEWORDS, isqrt(max_group_size // config.cell_rows))
    sample_size = min(
        max(_MIN_SAMPLE, _SAMPLE_PER_CODEWORD * n_codewords),
        config.sample_values * n_rows // n_values,
    )
    bucket = F.pmod(F.xxhash64("node", "vector"), F.lit(n_rows)).alias("lot")
    candidates = rows.select(bucket, "node", "dimensions", "vector").filter(
        f"dimensions > 0 AND lot < {sample_size}"
    )
    # Keep one vector per hash bucket, so the sample stays bounded however often a row is duplicated.
    deduplicated = candidates.groupBy("lot").agg(
        F.expr("min(struct(node, dimensions, vector)) AS winner")
    )
    sample = deduplicated.select("lot", "winner.*").toArrow().sort_by("lot")
    indexes = {}
    for dimensions in sample["dimensions"].unique().to_pylist():
        vectors = normalize_rows(
            to_matrix(
                sample.filter(pc.field("dimensions") == dimensions)[
                    "vector"
                ].combine_chunks()
            )
        )
        codebook_size = min(n_codewords, 1 + len(vectors) // 4)
        indexes[dimensions] = fit_multi_index(
            vectors, codebook_size, config.threshold, config.target_recall
        )
    return indexes


def _with_cells(rows: DataFrame, indexes: Mapping[int, MultiIndex]) -> DataFrame:
    """Add `cells`: each vector's `home` cell, then the cells it probes. Lengths missing from the sample use one cell."""

    @F.arrow_udf("array<bigint>")
    def find_cells(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        row_cell_pairs = [np.zeros((2, 0), np.int64)]
        for dimensions in np.unique(lengths[lengths > 0]).tolist():
            index = indexes.get(dimensions) or single_cell_index(dimensions)
            positions = np.flatnonzero(lengths == dimensions)
            for batch in slice_by_weight(
                np.full(len(positions), len(index.codebooks[0])), DISTANCES_PER_BATCH
            ):
                cells, offsets = index.nearest_cells(
                    normalize_rows(to_matrix(vectors.take(positions[batch])))
                )
                row_ids = offsets_to_row_ids(offsets)
                row_cell_pairs.append(
                    np.stack((positions[batch][row_ids], cells))[
                        :, cells >= cells[offsets[row_ids]]
                    ]
                )
        row_ids, cells = np.concatenate(row_cell_pairs, axis=1)
        order = np.argsort(row_ids, kind="stable")
        return to_list_array(
            cells[order], row_ids_to_offsets(row_ids[order], len(vectors))
        )

    limit_arrow_batch_size(rows.sparkSession)
    return rows.withColumn("cells", find_cells("vector")).withColumn(
        "home", F.get("cells", 0)
    )


def _find_edges(
    indexed: DataFrame,
    sizes: DataFrame,
    indexes: Mapping[int, MultiIndex],
    config: CosineSearchConfig,
    checkpoint: Materializer,
) -> DataFrame:
    """Return partial `n_links` counts per `row`, with `node`-to-`other` edges that span each connected component."""
    n_cells = max((index.n_cells for index in indexes.values()), default=1)
    tile_spans = sizes.selectExpr(
        *_GROUP, f"ceil({n_cells} / ceil(n_rows / {config.block_rows})) AS span"
    )
    indexed = skew_join(indexed, tile_spans, _GROUP)
    hot_cells = (
        indexed.groupBy(*_GROUP, "home")
        .count()
        .filter(F.col("count") > _CROWD * config.cell_rows)
    )
    if (
        hot_cells := checkpoint(
            hot_cells.selectExpr(*_GROUP, "home", "true AS crowded")
        )
    ).isEmpty():
        return _find_edges_by_comparison(
            _assign_tiles(indexed.withColumn("crowded", F.lit(False))),
            config,
            checkpoint,
        )
    indexed = skew_join(indexed, hot_cells, [*_GROUP, "home"], "left").fillna(
        {"crowded": False}
    )
    hot_rows = checkpoint(
        _assign_hot_cell_tiles(
            indexed,
            checkpoint(_mean_directions(indexed.filter("crowded"))),
            config.threshold,
        )
    )
    return _find_edges_by_comparison(
        _assign_tiles(indexed).unionByName(hot_rows), config, checkpoint
    ).union(_find_guaranteed_edges(hot_rows))


def _assign_tiles(indexed: DataFrame) -> DataFrame:
    """Emit each vector once per tile (of `span` cells) that it belongs to or probes, with its `cells` in that tile."""
    tile_rows = indexed.selectExpr(
        "*", "explode(array_distinct(transform(cells, cell -> cell DIV span))) AS tile"
    )
    return tile_rows.selectExpr(
        *_TILE,
        "row",
        "node",
        "vector",
        "filter(cells, cell -> cell DIV span = tile) AS cells",
        "NOT crowded AND home DIV span = tile AS resident",
        "false AS central",
    )


def _mean_directions(residents: DataFrame) -> DataFrame:
    """Compute a `center` per `cell`. Any direction gives correct results, so integer sums are used for determinism."""
    with_magnitude = residents.select(
        *_GROUP, "home", magnitude(F.col("vector")).alias("magnitude"), "vector"
    )
    components = with_magnitude.selectExpr(
        *_GROUP, "home AS cell", "magnitude", "posexplode(vector)"
    )
    sums = components.groupBy(*_GROUP, "cell", "pos").agg(
        F.expr("double(sum(bigint(col / magnitude * 4096))) AS total")
    )
    return sums.groupBy(*_GROUP, "cell").agg(
        F.expr("sort_array(collect_list(struct(pos, total))).total AS center")
    )


def _assign_hot_cell_tiles(
    indexed: DataFrame, centers: DataFrame, threshold: float
) -> DataFrame:
    """Emit each vector once per hot cell that it belongs to or probes. Hot-cell tiles have negative ids."""
    half_angle_cosine = sqrt((1 + threshold) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_central(vectors: pa.Array, means: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        cosines = np.zeros(len(vectors))
        for mask in (lengths == dimensions for dimensions in np.unique(lengths)):
            unit_vectors, unit_means = (
                normalize_rows(to_matrix(column.filter(mask)))
                for column in (vectors, means)
            )
            cosines[mask] = (unit_vectors * unit_means).sum(axis=1)
        return pa.array(cosines >= half_angle_cosine)

    assignments = skew_join(
        indexed.select(*_GROUP, "row", F.explode("cells").alias("cell")),
        centers,
        [*_GROUP, "cell"],
    )
    tile_rows = indexed.join(assignments.drop(*_GROUP), "row").withColumn(
        "central", is_central("vector", "center")
    )
    tile_exprs = "-1 - cell AS tile", "array(cell) AS cells", "cell = home AS resident"
    return tile_rows.selectExpr(
        *_GROUP, "row", "node", "vector", "central", *tile_exprs
    )


def _find_guaranteed_edges(tile_rows: DataFrame) -> DataFrame:
    """Link each hot cell's central residents to each other and to its central probes, without comparing them."""
    central = tile_rows.filter("central").select(*_TILE, "row", "node", "resident")
    agg_exprs = (
        "count(*) AS n_central",
        "count_if(resident) AS n_residents",
        "min(IF(resident, node, NULL)) AS other",
    )
    tile_stats = (
        central.groupBy(*_TILE).agg(*map(F.expr, agg_exprs)).filter("n_residents > 0")
    )
    n_links = "IF(resident, n_central - 1, n_residents) AS n_links"
    return skew_join(central, tile_stats, _TILE).selectExpr(
        "row", n_links, "node", "other"
    )


def _find_edges_by_comparison(
    tile_rows: DataFrame, config: CosineSearchConfig, checkpoint: Materializer
) -> DataFrame:
    """Find the links that require a comparison. A tile's central residents (its `core`) go in separate blocks.

    Each resident also probes the other blocks of its tile. It skips its home cell in earlier blocks, because those
    residents probe its block instead. A block with too many probes is salted into several groups, keyed by `shift`.
    """
    count_exprs = (
        "count_if(resident AND central) AS n_core",
        "count_if(resident) AS n",
        "count_if(central) AS n_central",
    )
    tile_stats = tile_rows.groupBy(*_TILE).agg(
        *map(F.expr, count_exprs), F.count("*").alias("n_stops")
    )
    unpivot_expr = "stack(2, false, n - n_core, n_stops, true, n_core, n_stops - n_central) AS (core, n_hosts, n_guests)"
    block_plan = (
        tile_stats.selectExpr(*_TILE, unpivot_expr)
        .filter("n_hosts > 0 AND n_guests > 0")
        .selectExpr(
            *_TILE,
            "core",
            f"ceil(n_hosts / {config.block_rows}) AS n_blocks",
            f"ceil(n_guests / {_VISITORS_PER_RESIDENT * config.block_rows}) AS n_shifts",
        )
    )
    block_rows = (
        skew_join(tile_rows, checkpoint(block_plan), _TILE)
        .filter("IF(core, resident OR NOT central, NOT (resident AND central))")
        .selectExpr(
            "*",
            "IF(resident AND central = core, pmod(xxhash64(row), n_blocks), NULL) AS seat",
        )
        .selectExpr("*", "IF(size(cells) > 1, 0, nvl(seat, 0)) AS first_block")
        .selectExpr(
            "*",
            "explode(sequence(first_block, IF(core AND central, seat, n_blocks - 1))) AS block",
        )
        .withColumn(
            "cells", F.expr("IF(block < seat, slice(cells, 2, size(cells)), cells)")
        )
        .selectExpr(
            "*",
            "NOT block <=> seat AS visiting",
            "pmod(xxhash64(row, block), n_shifts) AS turn",
        )
        .selectExpr(
            "*",
            "explode(IF(visiting, array(turn), sequence(0, n_shifts - 1))) AS shift",
        )
    )
    # Use a digest as the partition key, since a key collision could link vectors with different labels.
    partition_key = F.unhex(
        F.md5(F.to_json(F.struct(*_TILE, "core", "block", "shift")))
    ).alias("meeting")
    block_rows = block_rows.select(
        partition_key,
        "visiting",
        F.expr("shift = 0 AND NOT core AS mingles"),
        "row",
        "node",
        "vector",
        "cells",
    )
    block_rows = block_rows.repartition("meeting").sortWithinPartitions(
        "meeting", "visiting"
    )
    keyed_rows = block_rows.withColumn("meeting", F.xxhash64("meeting"))
    return map_batches(keyed_rows, partial(_link_blocks, config.threshold), _LINKS)


def _link_blocks(threshold: float, batches: Batches) -> Batches:
    for group in group_batches_by_key(batches, "meeting"):
        parts = (
            batch.filter(pc.field("visiting") == flag)
            for batch in group
            for flag in (False, True)
        )
        sides = groupby(filter(len, parts), lambda part: part["visiting"][0].as_py())
        is_probe, residents = next(sides)
        if not is_probe:
            block = _Block(pa.concat_batches(list(residents)), threshold)
            yield from map(
                block.receive, chain.from_iterable(probes for _, probes in sides)
            )
            yield block.report()


class _Block:
    """A block's resident vectors sorted by cell, with their running link counts and a union-find forest."""

    def __init__(self, residents: pa.RecordBatch, threshold: float) -> None:
        home_cells = pc.list_element(residents["cells"], 0).to_numpy()
        order = np.lexsort((residents["node"].to_numpy(), home_cells))
        self._residents = residents.take(order)
        self._homes = home_cells[order]
        self._threshold = threshold
        self._vectors = normalize_rows(to_matrix(self._residents["vector"]))
        self._nodes, self._roots = np.unique(
            self._residents["node"].to_numpy(), return_inverse=True
        )
        self._counts = np.zeros(len(order), np.int64)
        if residents["mingles"][0].as_py():
            counts, neighbors = self._compare(self._residents, at_home=True)
            self._counts += counts
            self._unite(np.flatnonzero(counts), neighbors[counts > 0])

    def receive(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Compare a batch of probes with the residents of the probed cells, and return the probes' links."""
        return self._linked(probes, *self._compare(probes, at_home=False))

    def report(self) -> pa.RecordBatch:
        """Return the links accumulated for the resident vectors."""
        return self._linked(self._residents, self._counts, np.arange(len(self._counts)))

    def _linked(
        self, rows: pa.RecordBatch, counts: np.ndarray, neighbors: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "row": rows["row"],
            "n_links": counts,
            "node": rows["node"],
            "other": self._nodes[self._roots[neighbors]],
        }
        return pa.record_batch(columns).filter(counts > 0)

    def _compare(
        self, probes: pa.RecordBatch, at_home: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's link count and one matching resident, and merge all its matches into one component."""
        vectors = (
            self._vectors if at_home else normalize_rows(to_matrix(probes["vector"]))
        )
        counts, neighbors = np.zeros((2, len(probes)), np.int64)
        for rows, candidates in self._encounters(probes["cells"]):
            linked = vectors[rows] @ self._vectors[candidates].T >= self._threshold
            if at_home:
                linked &= rows[:, None] < candidates
            if (has_match := linked.any(axis=1)).any():
                rows, linked = rows[has_match], linked[has_match]
                counts[rows] += linked.sum(axis=1)
                self._counts[candidates] += linked.sum(axis=0)
                neighbors[rows] = np.where(
                    counts[rows] > linked.sum(axis=1),
                    neighbors[rows],
                    candidates[linked.argmax(axis=1)],
                )
                left, right = np.nonzero(
                    linked
                    & (self._roots[neighbors[rows], None] != self._roots[candidates])
                )
                self._unite(neighbors[rows[left]], candidates[right])
        return counts, neighbors

    def _encounters(self, cells: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each non-empty probed cell, yield batches of probe indices paired with the cell's resident indices."""
        order = np.argsort(cell_ids := cells.flatten().to_numpy())
        probe_rows = offsets_to_row_ids(cells.offsets.to_numpy())[order]
        cell_ids = cell_ids[order]
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(cell_ids)).tolist(), len(cell_ids)]
        ):
            if len(
                candidates := np.arange(
                    *np.searchsorted(
                        self._homes, [cell_ids[start], cell_ids[start] + 1]
                    )
                )
            ):
                batch_size = max(1, DISTANCES_PER_BATCH // len(candidates))
                yield from (
                    (probe_rows[i : min(i + batch_size, end)], candidates)
                    for i in range(start, end, batch_size)
                )

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        if len(left):
            self._roots = union_find(
                len(self._nodes), self._roots[left], self._roots[right]
            )[self._roots]
