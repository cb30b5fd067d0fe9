"""Read and write sharded WARC archives of web pages. Output is byte-for-byte reproducible.

Pages are range-partitioned by id into shards of roughly equal size. Each task writes its shard's data files
and then the shard manifest, using temporary names and renaming on completion. The archive is committed by
writing `manifest.json` last, which lists the shard manifests. Readers only open files listed in the
manifests, so orphan files from failed or retried tasks are ignored.
"""

import hashlib
import json
import string
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kumopost.llm.batches import BATCH_BYTES, utf8
from kumopost.llm.ranges import compute_range_boundaries, find_range_index
from kumopost.llm.task_files import Draft, Folder, arrow_uri
from kumopost.llm.warc_records import serialize_record, iter_records
from kumopost.operators.joins import skew_join
from kumopost.shipping import register_modules_by_value
from kumopost.sources.files import Files
from kumopost.sources.workspace import scratch_tables

register_modules_by_value(__name__)

MANIFEST = "manifest.json"
RECORDS_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, payload binary, payload_digest string, "
    "refers_to bigint, refers_to_record string, file string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HEADER_BYTES = 512
_BATCH_ROWS = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive layout settings. The same pages and layout always produce identical files."""

    # Target uncompressed bytes per shard. Each shard is written by one task.
    shard_bytes: int = 32 << 20
    # Roll over to a new file before exceeding this compressed size. A larger record gets its own file.
    file_bytes: int = 8 << 20
    # Smaller payloads are stored in full rather than deduplicated with revisit records.
    min_revisit_bytes: int = 100
    compression_level: int = 6
    # The WARC-Date of every record. The system clock is never used.
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=timezone.utc)


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per page to `folder`, which must be accessible to all executors and not contain an archive.

    Among pages with identical payloads, the one with the smallest id is a response and the rest are revisits.
    Duplicate rows each get a record, and all rows tied for the smallest id are responses. Null HTML becomes an
    empty payload, a null or empty URL becomes `about:blank`, and pages with a null id are responses that
    sort first. Pages are never split across records, so a file may exceed its size limit by one page. Empty input
    produces an empty archive. Other columns are ignored. The HTML is shuffled once.
    """
    files = Files(pages.sparkSession, folder)
    if files.exists(MANIFEST):
        raise FileExistsError(f"{folder} already holds an archive")
    writer = _ShardWriter(arrow_uri(files), layout)
    payloads_df = pages.select(
        F.col(id_col).cast("bigint").alias("id"),
        utf8(url_col).alias("url"),
        utf8(html_col).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    with scratch_tables(pages.sparkSession) as materialize:
        index_df = materialize(
            payloads_df.select(
                "id", "url", "digest", F.length("payload").cast("bigint").alias("size")
            )
        )
        boundaries = compute_range_boundaries(
            index_df.withColumn("size", F.col("size") + _HEADER_BYTES),
            "id",
            "size",
            layout.shard_bytes,
        )
        # Union each revisit reference as a separate row that sorts just before its page, to avoid joining the HTML.
        shard_manifests = (
            payloads_df.unionByName(
                _find_revisits(index_df, layout.min_revisit_bytes),
                allowMissingColumns=True,
            )
            .withColumn("shard", find_range_index(F.col("id"), boundaries))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions(
                "shard", "id", "digest", F.col("url").asc_nulls_first()
            )
            .mapInArrow(writer.write, "shard int, manifest string")
            .collect()
        )
    files.create_text(
        MANIFEST,
        json.dumps({"shards": [name for _, name in sorted(shard_manifests)]}, indent=1),
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive as `RECORDS_SCHEMA` rows. Revisits have a null payload and the original's digest.

    Digests and record counts are validated, so a corrupt or truncated file fails the job.
    """
    files = Files(spark, folder)
    if not files.exists(MANIFEST):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    shard_manifests = json.loads(files.read_text(MANIFEST))["shards"]
    uri = arrow_uri(files)
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for manifest in chain.from_iterable(
            batch["manifest"].to_pylist() for batch in batches
        ):
            for record in _read_shard_records(Folder(uri), manifest):
                records.append(record)
                buffered_bytes += len(record["payload"] or b"") + _HEADER_BYTES
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Use a list, which has no size estimate. With a range, Spark would assume the archive is small and broadcast it.
    manifests_df = spark.createDataFrame(
        list(enumerate(shard_manifests)), "shard int, manifest string"
    ).coalesce(1)
    return manifests_df.repartitionById(
        max(1, len(shard_manifests)), "shard"
    ).mapInArrow(read_shards, RECORDS_SCHEMA)


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each `id` and `digest` that duplicates an earlier payload, with the original's `first_id` and `first_url`."""
    eligible_df = index_df.where(F.col("id").isNotNull() & (F.col("size") >= min_bytes))
    originals_df = (
        eligible_df.groupBy("digest")
        .agg(F.min(F.struct("id", "url")).alias("first"), F.max("id").alias("last_id"))
        .where("first.id < last_id")
        .selectExpr("digest", "first.id AS first_id", "first.url AS first_url")
    )
    return skew_join(eligible_df.select("id", "digest"), originals_df, "digest").where(
        "id > first_id"
    )


def _escape_target_uri(url: bytes) -> str:
    """Percent-encode spaces, control characters and non-ASCII bytes so the URL can't break the header."""
    return quote(url, safe=string.punctuation) or "about:blank"


def _record_id(page_id: int | None, digest: bytes, occurrence: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest.hex()}/{occurrence}').urn}>"


def _publish(folder: Folder, temp_file: Draft, stem: str, extension: str) -> str:
    """Publish a file under a content-addressed name. An existing file from an earlier attempt is identical and is kept."""
    name = f"{stem}-{temp_file.digest.hexdigest()[:16]}{extension}"
    if not folder.holds(name):
        temp_file.publish(name)
    return name


@dataclass(frozen=True)
class _ShardWriter:
    uri: str
    layout: ArchiveLayout

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(self.uri)
        chunks = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = list(self._rolled_files(folder, shard, self._records(shard_rows)))
            with Draft(folder) as manifest:
                manifest.write(json.dumps(entries, indent=1).encode())
                name = _publish(folder, manifest, f"shard-{shard:06}", ".json")
            yield pa.record_batch(
                {"shard": pa.array([shard], pa.int32()), "manifest": [name]}
            )

    def _rolled_files(
        self, folder: Folder, shard: int, records: Iterator[bytes]
    ) -> Iterator[dict]:
        record, file_index = next(records), 0
        while record:
            with Draft(folder) as temp_file:
                n_records = 0
                while record and (
                    not n_records
                    or temp_file.size + len(record) <= self.layout.file_bytes
                ):
                    temp_file.write(record)
                    record, n_records = next(records, None), n_records + 1
                name = _publish(
                    folder, temp_file, f"shard-{shard:06}-{file_index:05}", ".warc.gz"
                )
            yield {
                "file": name,
                "records": n_records,
                "bytes": temp_file.size,
                "sha256": temp_file.digest.hexdigest(),
            }
            file_index += 1

    def _records(self, rows: Iterable[dict]) -> Iterator[bytes]:
        date = self.layout.captured_at.astimezone(timezone.utc).strftime(
            "%Y-%m-%dT%H:%M:%SZ"
        )
        for (page_id, digest), page_rows in groupby(rows, itemgetter("id", "digest")):
            revisit_fields, occurrence = {}, 0
            for row in page_rows:
                if row["first_id"] is not None:
                    revisit_fields = {
                        "WARC-Profile": _REVISIT_PROFILE,
                        "WARC-Refers-To": _record_id(row["first_id"], digest, 0),
                        "WARC-Refers-To-Target-URI": _escape_target_uri(
                            row["first_url"]
                        ),
                        "WARC-Refers-To-Date": date,
                        "Refers-To-Page-ID": row["first_id"],
                    }
                    continue
                fields = {
                    "WARC-Type": "revisit" if revisit_fields else "response",
                    "WARC-Record-ID": _record_id(page_id, digest, occurrence),
                    "WARC-Date": date,
                    "WARC-Target-URI": _escape_target_uri(row["url"]),
                    "Page-ID": page_id,
                    **revisit_fields,
                    "WARC-Payload-Digest": f"sha256:{digest.hex()}",
                    "Content-Type": "application/http; msgtype=response",
                }
                block = _HTTP_HEAD % len(row["payload"]) + (
                    b"" if revisit_fields else row["payload"]
                )
                yield serialize_record(fields, block, self.layout.compression_level)
                occurrence += 1


def _read_shard_records(folder: Folder, manifest: str) -> Iterator[dict]:
    with folder.open(manifest) as stream:
        expected_counts = {
            entry["file"]: entry["records"] for entry in json.load(stream)
        }
    actual_counts = Counter()
    for name in expected_counts:
        with folder.open(name) as stream:
            for fields, block in iter_records(stream):
                actual_counts[name] += 1
                yield _record_to_row(fields, block, name)
    if actual_counts != expected_counts:
        raise ValueError(
            f"the files of {manifest} do not hold the records that it lists"
        )


def _record_to_row(fields: dict[str, str], block: bytes, file_name: str) -> dict:
    payload = (
        block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "payload": payload,
        "payload_digest": digest,
        "refers_to": refers_to,
        "refers_to_record": fields.get("WARC-Refers-To"),
        "file": file_name,
    }
