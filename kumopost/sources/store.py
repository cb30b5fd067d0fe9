"""Parquet output that can be overwritten or upserted safely without a table format.

Each write is staged in a new directory and becomes visible when a small JSON manifest that points to it
is committed. A failure at any point therefore leaves the previous version readable, and no file is ever
overwritten or deleted. Concurrent writes to different partitions don't conflict.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.operators.joins import bloom_prefilter
from kumopost.session import get_shuffle_partitions, temporary_setting
from kumopost.sources.files import Files
from kumopost.sources.tables import create_empty_df
from kumopost.sources.workspace import cached

# With fewer buckets, several partitions would often hash to the same task while other tasks stay idle.
_MIN_HASH_BUCKETS = 256
_VERSION_PATH_TEMPLATE = "_versions/{:012d}.json"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed to the same partitions first. Nothing was changed, and the job can be retried."""


class Versions:
    """A directory's commit log. Each version is a manifest that maps names to data subdirectories."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.files = Files(spark, folder)

    def latest(self) -> tuple[int, dict[str, str]]:
        """Return the latest version number and manifest, or 0 and an empty manifest if there is none.

        Version numbers are contiguous, so the latest is found by binary search instead of a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not self.files.exists(_VERSION_PATH_TEMPLATE.format(version))

        upper_bound = next(filter(is_missing, (1 << bit for bit in count())))
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return version, (
            json.loads(self.files.read_text(_VERSION_PATH_TEMPLATE.format(version)))
            if version
            else {}
        )

    def current(self) -> dict[str, str]:
        """Return the latest manifest."""
        return self.latest()[1]

    def path(self, subdir: str) -> str:
        """Return the full path of a subdirectory."""
        return f"{self.files.folder}/{subdir}"

    def current_path(self, name: str) -> str:
        """Return the full path that the latest manifest maps `name` to."""
        manifest = self.current()
        if name not in manifest:
            raise FileNotFoundError(f"no {name} published in {self.files.folder}")
        return self.path(manifest[name])

    def unused_paths(self) -> list[str]:
        """List data directories not referenced by the latest version: superseded, orphaned or still being written."""
        referenced_dirs = {subdir.split("/")[0] for subdir in self.current().values()}
        return [
            self.path(name)
            for name in self.files.names("data-*")
            if name not in referenced_dirs
        ]

    def stage(self, write_fn: Callable[[str], None]) -> str:
        """Call `write_fn` with the path of a new subdirectory and return its name. It is not yet visible to readers."""
        subdir = f"data-{uuid.uuid4().hex}"
        write_fn(self.path(subdir))
        return subdir

    def publish(
        self, manifest: dict[str, str], base_version: int | None = None
    ) -> None:
        """Commit `manifest` as the version after `base_version`, which defaults to the latest version."""
        version = (self.latest()[0] if base_version is None else base_version) + 1
        self.files.create_text(
            _VERSION_PATH_TEMPLATE.format(version),
            json.dumps(manifest, indent=1, sort_keys=True),
        )


class StoredTable:
    """A partitioned Parquet table with atomic multi-partition overwrites.

    `partition_expr` is the SQL expression for a row's partition and must have low cardinality, such as days or months.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, partition_expr: str
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.versions = Versions(spark, folder)
        self.partition = F.expr(f"nvl(string({partition_expr}), 'none')")

    def partitions(self) -> list[str]:
        """Return the sorted names of the non-empty partitions."""
        return sorted(self.versions.current())

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        return {name for (name,) in df.select(self.partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later writes don't affect the result."""
        manifest = self.versions.current()
        return self._read(manifest, manifest if partitions is None else partitions)

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with `df` and return the written rows."""
        base_manifest = self.versions.current()
        return self._write(df, base_manifest, base_manifest)

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> DataFrame:
        """Overwrite the partitions present in `df` and return the written rows.

        The given `partitions` are also overwritten, so they end up empty if `df` has no rows for them.
        """
        return self._write(df, partitions, self.versions.current())

    def update(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        moving_key: Sequence[str] = (),
    ) -> None:
        """Upsert `changes`, rewriting only the affected partitions as `merge_fn(existing rows, changes)`.

        No other partition is read by default. If a change can move a row between partitions, pass the key
        as `moving_key`, and all partitions are scanned for the changed keys.
        """
        self._upsert(self.versions.current(), changes, merge_fn, moving_key)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        moving_key: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert like `update` and return the full table. Columns added by `merge_fn` are null in other partitions."""
        base_manifest = self.versions.current()
        written_df, affected = self._upsert(
            base_manifest, changes, merge_fn, moving_key
        )
        unaffected = base_manifest.keys() - affected
        return (
            written_df.unionByName(
                self._read(base_manifest, unaffected), allowMissingColumns=True
            )
            if unaffected
            else written_df
        )

    def _upsert(
        self,
        manifest: dict[str, str],
        changes: DataFrame,
        merge_fn: MergeFunction,
        moving_key: Sequence[str],
    ) -> tuple[DataFrame, set[str]]:
        if not manifest:
            return (
                self._write(merge_fn(self._read(manifest, ()), changes), (), manifest),
                set(),
            )
        with cached(changes):
            affected = self.partitions_of(changes)
            if not affected:
                return merge_fn(self._read(manifest, ()), changes).limit(0), affected
            if moving_key:
                keys = changes.select(*moving_key).distinct()
                matched_df = bloom_prefilter(
                    self._read(manifest, manifest), keys, moving_key
                ).join(keys, list(moving_key), "left_semi")
                affected |= self.partitions_of(matched_df)
            return (
                self._write(
                    merge_fn(self._read(manifest, affected), changes),
                    affected,
                    manifest,
                ),
                affected,
            )

    def _read(self, manifest: dict[str, str], partitions: Collection[str]) -> DataFrame:
        paths = [
            self.versions.path(manifest[name])
            for name in partitions
            if name in manifest
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _write(
        self, df: DataFrame, replaced: Collection[str], base_manifest: dict[str, str]
    ) -> DataFrame:
        # Rebalancing splits a large partition across many tasks and writes a small one as a single file.
        n_buckets = max(get_shuffle_partitions(self.spark), _MIN_HASH_BUCKETS)
        rebalanced_df = df.withColumn("part", self.partition).hint(
            "rebalance", n_buckets, "part"
        )
        # Opening files is the main cost of many small partitions, so keep AQE from coalescing them into one task.
        with temporary_setting(
            self.spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
        ):
            subdir = self.versions.stage(
                rebalanced_df.write.partitionBy("part").parquet
            )
        staged = {
            unquote(name.removeprefix("part=")): f"{subdir}/{name}"
            for name in self.versions.files.names(f"{subdir}/part=*")
        }

        version, manifest = self.versions.latest()
        if any(
            manifest.get(name) != base_manifest.get(name)
            for name in {*replaced, *staged}
        ):
            raise ConcurrentWriteError(self.versions.files.folder)
        self.versions.publish(
            {name: manifest[name] for name in manifest.keys() - set(replaced)} | staged,
            version,
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.versions.path(subdir))
            .select(*df.columns)
        )
