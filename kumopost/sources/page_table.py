"""Page storage: the fetch log deduplicated to the latest fetch per URL and local date, and clustered by URL.

New fetches touch URLs across the table, so rewriting the affected files would rewrite everything. Instead, as in
an LSM tree, each batch becomes a new layer and is compacted with layers of smaller or similar size. This keeps the
layer count and write amplification low. Each layer is plain Parquet, bucketed and sorted by URL hash. A URL
lookup opens one file per layer, and the Parquet page index narrows the scan to a few rows.
"""

from collections.abc import Sequence
from contextlib import suppress
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kumopost.functions.dates import LOCAL_UTC_OFFSET_HOURS, to_local_date
from kumopost.functions.web import SUCCEEDED
from kumopost.operators.joins import bloom_prefilter
from kumopost.operators.rows import distinct_union, latest_per_key
from kumopost.sources.outputs import output_table
from kumopost.sources.store import ConcurrentWriteError, Versions
from kumopost.sources.tables import (
    FILE_IDENTITY_COLUMNS,
    create_empty_df,
    read_table_files,
    list_table_files,
)
from kumopost.sources.workspace import cached

_COLUMNS = ("url", "status", "fetched_at", "html")
_SCHEMA = "url_hash bigint, url string, fetch_day int, status int, fetched_at timestamp, html string"
_KEY = ("url_hash", "url", "fetch_day")
# Maps each supported lookup column to the expression that derives its stored key.
_ADDRESS = {
    "url": "xxhash64(url) AS url_hash",
    "fetched_at": f"unix_date({to_local_date('fetched_at', LOCAL_UTC_OFFSET_HOURS)}) AS fetch_day",
}
_ROW_BYTES = "octet_length(url) + nvl(octet_length(html), 0) + 24"

# The size ratio between adjacent layers always exceeds this factor.
_GROWTH = 4
# Within these bucket size bounds, bucket count and size both scale with the square root of the layer size.
_SMALLEST_BUCKET = 64 << 10
_LARGEST_BUCKET = 128 << 20
# Maximum number of lookup keys to push down as a scan predicate. Affects performance only.
_MAX_NAMED_ROWS = 200
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "16",
    "parquet.page.size.row.check.min": "16",
    "parquet.statistics.truncate.length": "64",
}


class _Layer(NamedTuple):
    n_bytes: int
    n_buckets: int
    last_day: int
    subfolder: str


class PageTable:
    """The `pages` table in an output directory. An interrupted write leaves the previous version readable.

    Writers use optimistic concurrency: a writer retries its merge if it detects that another has committed first.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self.versions = Versions(spark, f"{out_dir}/pages")
        self._taken_files = output_table(spark, out_dir, "page_log_files")

    def catch_up(self, data_dir: str) -> None:
        """Incrementally ingest the fetch log, reading only new or modified files."""
        log_files = list_table_files(self.spark, data_dir, "snapshots")
        with cached(log_files.subtract(self._taken_files.read())) as new_files:
            if paths := [path for (path,) in new_files.select("file_path").collect()]:
                self.upsert(read_table_files(self.spark, data_dir, "snapshots", paths))
                self._note_files(new_files)

    def take_batch(self, fetches: DataFrame) -> None:
        """Ingest complete log files, given as rows with `FILE_IDENTITY_COLUMNS`, unless all were already ingested."""
        with cached(
            fetches.select(*FILE_IDENTITY_COLUMNS)
            .distinct()
            .subtract(self._taken_files.read())
        ) as new_files:
            if not new_files.isEmpty():
                self.upsert(fetches)
                self._note_files(new_files)

    def upsert(self, fetches: DataFrame) -> None:
        """Upsert fetches. Ordering and duplicates, within or across calls, do not affect the result."""
        html_expr = f"IF({SUCCEEDED}, nvl(html, ''), NULL) AS html"
        updates = fetches.selectExpr(
            *_ADDRESS.values(), "url", "status", "fetched_at", html_expr
        )
        with cached(latest_per_key(updates, _KEY, ["fetched_at"])) as updates:
            n_bytes, last_day = updates.selectExpr(
                f"sum({_ROW_BYTES})", "max(fetch_day)"
            ).first()
            done = n_bytes is None
            while not done:
                done = self._add_layer(updates, n_bytes, last_day)

    def current(self, urls: DataFrame | None = None) -> DataFrame:
        """Return the latest fetch per `url`, optionally limited to `urls`. `html` is null iff the fetch failed."""
        if urls is None:
            pages = self._read([layer.subfolder for layer in self._layers()[1]]).select(
                *_COLUMNS
            )
        else:
            pages = bloom_prefilter(
                self.rows_around(urls.select("url")), urls, ["url"]
            ).join(urls, "url", "left_semi")
        return latest_per_key(pages, ["url"], ["fetched_at"])

    def rows_around(self, lookups: DataFrame) -> DataFrame:
        """Return a superset of the stored rows matching `lookups` on `url`, or on `url` and `fetched_at`.

        Reads only the buckets for those URLs, skipping layers that end before the requested dates.
        """
        layers = self._layers()[1]
        lookup_keys = lookups.selectExpr(*(_ADDRESS[name] for name in lookups.columns))
        collected_keys = lookup_keys.take(_MAX_NAMED_ROWS + 1) if layers else []
        pages = self._read(
            self._buckets_of(lookup_keys, layers) if collected_keys else []
        )
        if 0 < len(collected_keys) <= _MAX_NAMED_ROWS:
            predicates = [
                " AND ".join(
                    f"{name} = {value}" for name, value in row.asDict().items()
                )
                for row in collected_keys
            ]
            pages = pages.filter(" OR ".join(predicates))
        return pages.select(*_COLUMNS)

    def _note_files(self, files: DataFrame) -> None:
        # Write conflicts are safe to ignore: files not recorded as ingested are simply read again.
        with suppress(ConcurrentWriteError, FileExistsError):
            self._taken_files.update(files, distinct_union)

    def _add_layer(self, pages: DataFrame, n_bytes: int, last_day: int) -> bool:
        """Compact `pages` with smaller or similar-sized layers and commit. Return False if the version has changed."""
        version, layers = self._layers()
        while layers and layers[0].n_bytes <= _GROWTH * n_bytes:
            smallest_layer = layers.pop(0)
            pages = pages.unionByName(self._read([smallest_layer.subfolder]))
            n_bytes = n_bytes + smallest_layer.n_bytes
            last_day = max(last_day, smallest_layer.last_day)
        n_buckets = max(
            1, isqrt(n_bytes // _SMALLEST_BUCKET), n_bytes // _LARGEST_BUCKET
        )
        layers.append(
            _Layer(n_bytes, n_buckets, last_day, self._stage(pages, n_buckets))
        )
        if version_unchanged := self.versions.latest()[0] == version:
            self.versions.publish(
                {
                    " ".join(map(str, metadata)): subfolder
                    for *metadata, subfolder in layers
                },
                version,
            )
        return version_unchanged

    def _layers(self) -> tuple[int, list[_Layer]]:
        """Return the latest version number and its layers in ascending order of size."""
        version, manifest = self.versions.latest()
        return version, sorted(
            _Layer(*map(int, metadata.split()), subfolder)
            for metadata, subfolder in manifest.items()
        )

    def _buckets_of(
        self, lookup_keys: DataFrame, layers: Sequence[_Layer]
    ) -> list[str]:
        """Return the bucket directories that may contain these keys. Collects at most one row per bucket."""
        day_filter_template = (
            "fetch_day <= {}" if "fetch_day" in lookup_keys.columns else "true"
        )
        bucket_exprs = (
            f"IF({day_filter_template.format(layer.last_day)}, pmod(url_hash, {layer.n_buckets}), NULL)"
            for layer in layers
        )
        layer_buckets = (
            lookup_keys.selectExpr(f"posexplode(array({', '.join(bucket_exprs)}))")
            .dropna()
            .distinct()
            .collect()
        )
        bucket_dirs = (
            f"{layers[layer_index].subfolder}/bucket={bucket}"
            for layer_index, bucket in layer_buckets
        )
        return list(filter(self.versions.files.exists, bucket_dirs))

    def _read(self, subfolders: Sequence[str]) -> DataFrame:
        if not subfolders:
            return create_empty_df(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(
            *map(self.versions.path, subfolders), recursiveFileLookup=True
        )

    def _stage(self, pages: DataFrame, n_buckets: int) -> str:
        """Write one file per bucket. Each URL has at most one row per day and layer, which avoids bucket skew."""
        bucket_expr = f"int(pmod(url_hash, {n_buckets})) AS bucket"
        bucketed = pages.selectExpr("*", bucket_expr).repartitionById(
            n_buckets, "bucket"
        )
        deduplicated = latest_per_key(
            bucketed, ["bucket", *_KEY], ["fetched_at"]
        ).sortWithinPartitions("bucket", *_KEY)
        return self.versions.stage(
            deduplicated.write.options(**_PARQUET_OPTIONS).partitionBy("bucket").parquet
        )
