"""Test the WARC writer: round trips, file format, determinism and the commit protocol."""

import gzip
import hashlib
import json
import random
import re

import pytest
from pyspark.errors import PythonException

from kumopost.llm.warc import MANIFEST, ArchiveLayout, read_warc, write_warc
from tests.llm.support import collect_sorted, generate_text, with_conflicting_columns
from tests.support.mounts import mount_with_viewfs

PAGE_SCHEMA = "page_id bigint, url string, html string"
SMALL_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=8_000)


def sample_pages():
    rng = random.Random(2)
    shared_html = generate_text(rng, 40)
    return [
        (
            3 * n,
            f"https://example.org/{n}",
            shared_html if n % 3 == 1 else generate_text(rng, 60),
        )
        for n in range(200)
    ]


def read_archive_files(archive_dir):
    return {
        path.name: path.read_bytes()
        for path in archive_dir.iterdir()
        if not path.name.startswith(".")
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "with space"
    write_warc(
        spark.createDataFrame(sample_pages(), PAGE_SCHEMA),
        str(archive_dir),
        SMALL_LAYOUT,
    )
    return archive_dir


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = "é" * 50
    long_html = generate_text(random.Random(0), 200_000)
    # The last page is synthetic and mimics WARC record delimiters and header lines.
    pages = [
        (None, "a", duplicate_html),
        (1, None, None),
        (2, "", ""),
        (3, "c", "x" * 99),
        (4, "d", "x" * 99),
        (5, "e", duplicate_html),
    ]
    pages += [
        (5, "e", duplicate_html),
        (6, "f", duplicate_html),
        (6, "f", duplicate_html),
        (7, "g", long_html),
        (8, "h\r\nPage-ID: 1 é", "\r\n\r\nWARC/1.1\r\n"),
    ]
    write_warc(
        with_conflicting_columns(
            spark.createDataFrame(pages, PAGE_SCHEMA), "id", "digest", "shard"
        ),
        str(tmp_path),
        SMALL_LAYOUT,
    )
    records_df = read_warc(spark, str(tmp_path))
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", None, 5) if page_id == 6 else ("response", payload, None)
        )
        expected.append((page_id, hashlib.sha256(payload).hexdigest(), *record_fields))
    assert (
        collect_sorted(
            records_df,
            "page_id",
            "payload_digest",
            "record_type",
            "payload",
            "refers_to",
        )
        == expected
    )
    urls = dict(collect_sorted(records_df, "page_id", "url"))
    assert (urls[1], urls[2], urls[8]) == (
        "about:blank",
        "about:blank",
        "h%0D%0APage-ID:%201%20%C3%A9",
    )
    assert records_df.select("record_id").distinct().count() == len(pages)


def test_files_are_standard_sorted_warc_rolled_by_compressed_size(archive):
    shards = json.loads((archive / MANIFEST).read_text())["shards"]
    entries = [
        entry for shard in shards for entry in json.loads((archive / shard).read_text())
    ]
    assert len(entries) > len(shards) > 1
    page_ids, response_ids = [], set()
    for entry in entries:
        compressed = (archive / entry["file"]).read_bytes()
        assert len(compressed) == entry["bytes"] <= SMALL_LAYOUT.file_bytes
        assert hashlib.sha256(compressed).hexdigest() == entry["sha256"]
        remaining = gzip.decompress(compressed)
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
            length = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            assert (
                fields["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(remaining[:length]).hexdigest()}"
            )
            if fields["WARC-Type"] == "response":
                response_ids.add(fields["WARC-Record-ID"])
            else:
                assert fields["WARC-Refers-To"] in response_ids
            page_ids.append(int(fields["Page-ID"]))
            remaining = remaining[length + 4 :]
    assert page_ids == [page[0] for page in sample_pages()]
    assert len(response_ids) == len({page[2] for page in sample_pages()})


def test_output_is_byte_identical_regardless_of_input_order(spark, archive, tmp_path):
    write_warc(
        spark.createDataFrame(sample_pages()[::-1], PAGE_SCHEMA).repartition(5),
        str(tmp_path),
        SMALL_LAYOUT,
    )
    assert read_archive_files(tmp_path) == read_archive_files(archive)


def test_interrupted_write_is_unreadable_until_rerun(spark, archive, tmp_path):
    for name, content in list(read_archive_files(archive).items())[::2]:
        if name != MANIFEST:
            (tmp_path / name).write_bytes(content)
    (tmp_path / "_draft-of-a-lost-task").write_bytes(b"half a file")
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(
        spark.createDataFrame(sample_pages(), PAGE_SCHEMA), str(tmp_path), SMALL_LAYOUT
    )
    assert read_warc(spark, str(tmp_path)).count() == len(sample_pages())
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))


def test_read_fails_on_corrupted_file(spark, tmp_path):
    write_warc(
        spark.createDataFrame([(1, "u", "some words")], PAGE_SCHEMA), str(tmp_path)
    )
    (warc_path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the payload.
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(b"some", b"same"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new"))
    assert read_warc(spark, str(tmp_path / "new")).collect() == []


def test_viewfs_archive_matches_local_archive(spark, archive, tmp_path):
    archive_uri = f"{mount_with_viewfs(spark, tmp_path)}/warc"
    write_warc(
        spark.createDataFrame(sample_pages(), PAGE_SCHEMA), archive_uri, SMALL_LAYOUT
    )
    assert read_archive_files(tmp_path / "warc") == read_archive_files(archive)
    assert read_warc(spark, archive_uri).count() == len(sample_pages())


def test_rejects_unsupported_file_system_before_reading_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "kumopost.sources.files.Files.uri", lambda _: "made-up://host/warc"
    )
    unreadable_df = spark.range(1).selectExpr(
        "id AS page_id", "'' AS url", "string(raise_error('read')) AS html"
    )
    with pytest.raises(ValueError, match="file systems"):
        write_warc(unreadable_df, str(tmp_path))
