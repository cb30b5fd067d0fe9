"""Tests for ledger JSON import, export and upserts. The files are synthetic, and many are deliberately corrupted."""

import json
from datetime import date, datetime, timezone
from pathlib import Path
from random import Random

import pytest
from py4j.java_gateway import JavaMember
from py4j.protocol import Py4JJavaError

from kumopost.plans import ledger
from kumopost.sources.files import Files
from kumopost.sources.ledger_files import ledger_entries, write_documents
from kumopost.sources.outputs import output_table
from tests.support.mounts import mount_with_viewfs
from tests.support.plain_jobs import parse_file_entries
from tests.support.tables import add_file, assert_same_rows, at, write_tables

DAY = date(2025, 1, 5)


def test_import_matches_strict_json_parser(spark):
    valid_json = r'{"a\/\"": {"date": "가", "timestamp": "2025-01-05T01:02:03.456Z"}, '
    valid_json += '"b": [1.5, null], "b": {"date": "~"}}'
    rng = Random(1)
    bodies = [
        valid_json,
        '{}],"x":[1',
        '{},{"end":""}]}',
        "{} // note",
        '{"a": 01}',
        '{"a": Infinity}',
        '\ufeff{"a": 1}',
    ]
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *"{}[]\",:\\'1 \n"])
        n_removed = rng.choice((0, 1, 1, 9))
        bodies.append(valid_json[:start] + inserted + valid_json[start + n_removed :])
    entries_df = ledger_entries(
        spark.createDataFrame(list(enumerate(bodies)), "file_id bigint, body string")
    )
    assert_same_rows(
        entries_df,
        [
            (file_id, *entry)
            for file_id, body in enumerate(bodies)
            for entry in parse_file_entries(body)
        ],
    )


def test_import_handles_oversized_keys_and_values_and_deep_nesting(spark):
    oversized_members = [
        '"%s": 1' % ("k" * 60_000),
        '"n": {"size": %s.5e-%s}' % ("9" * 1201, "1" * 1201),
    ]
    oversized_members += [
        '"d": %s' % ('[{"a":' * 5000 + "1" + "}]" * 5000),
        '"s": {"date": "%s"}' % ("\\n" + "x" * 21_000_000),
    ]
    bodies = ['{"u": {"date": "1월 5일"}, %s}' % member for member in oversized_members]
    entries_df = ledger_entries(
        spark.createDataFrame(list(enumerate(bodies)), "file_id bigint, body string")
    )
    expected = [
        (0, 60_000, None),
        (1, 1, None),
        (2, 1, None),
        (3, 1, 21_000_001),
        *((file_id, 1, 5) for file_id in range(4)),
    ]
    assert_same_rows(
        entries_df.selectExpr("file_id", "length(url)", "length(date_label)"), expected
    )


def test_export_matches_json_dumps_and_round_trips(spark, tmp_path):
    special_chars_url = (
        "https://s.example/" + "".join(map(chr, range(0x20))) + '"\\\x7f\u2028😀'
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    entries = [
        (special_chars_url, "1월 5일", at(DAY, 1)),
        ("https://s.example/z", None, None),
        ("https://s.example/y", "", before_epoch),
    ]
    documents_df = ledger.ledger_export(
        spark, write_tables(tmp_path / "in", ledger=entries), out_dir=tmp_path
    )
    expected = {
        "https://s.example/z": {"date": None, "timestamp": None},
        "https://s.example/y": {"date": "", "timestamp": "1969-12-31T23:59:59.999Z"},
        special_chars_url: {"date": "1월 5일", "timestamp": "2025-01-05T01:00:00.000Z"},
    }
    assert_same_rows(
        documents_df,
        [("https://s.example", 3, json.dumps(expected, indent=2, ensure_ascii=False))],
    )
    imported_df = ledger_entries(documents_df.selectExpr("0 AS file_id", "body")).drop(
        "file_id"
    )
    assert_same_rows(
        imported_df,
        [
            *entries[:2],
            ("https://s.example/y", "", before_epoch.replace(microsecond=999_000)),
        ],
    )


def test_second_export_overwrites_documents(spark, odd_dir, tmp_path):
    def read_exported_documents():
        return sorted(
            file.read_bytes().decode()
            for file in (tmp_path / "ledger_documents").iterdir()
        )

    for _ in range(2):
        documents = ledger.ledger_export(spark, odd_dir, out_dir=tmp_path).collect()
        assert read_exported_documents() == sorted(
            document.body for document in documents
        )
    single_entry_dir = write_tables(
        tmp_path / "in", ledger=[("../" + "x" * 400, None, None)]
    )
    (new_document,) = ledger.ledger_export(
        spark, single_entry_dir, out_dir=tmp_path
    ).collect()
    assert read_exported_documents() == [new_document.body, *["{}"] * len(documents)]


def test_documents_are_written_and_overwritten_on_viewfs(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", ledger=[("s://a/1", None, None)])
    out_dir = mount_with_viewfs(spark, tmp_path)
    (document,) = ledger.ledger_export(spark, data_dir, out_dir=out_dir).collect()
    (file,) = (tmp_path / "ledger_documents").iterdir()
    assert file.read_text() == document.body
    add_file(data_dir, "ledger", [("s://a/2", None, None)])
    entries = ledger.sender_state_sync(spark, data_dir, out_dir=out_dir).collect()
    assert {tmp_path / entry.path for entry in entries} == {file}
    assert list(json.loads(file.read_text())) == ["s://a/1", "s://a/2"]


def make_empty_documents(spark, n_sites):
    return spark.range(n_sites).selectExpr("string(id) AS site", "'{}' AS body")


def test_local_documents_are_written_without_checksum_files(
    spark, tmp_path, monkeypatch
):
    staged_files = []
    monkeypatch.setattr(
        Files,
        "move_in",
        lambda _, staging_dir: staged_files.extend(Path(staging_dir).glob("name=*/*")),
    )
    write_documents(make_empty_documents(spark, 3), tmp_path)
    assert [file.suffix for file in staged_files] == [".txt"] * 3
    spark.range(1).write.parquet(f"{tmp_path}/other")
    assert list(tmp_path.glob("other/.part-*.crc"))


def test_jvm_call_count_does_not_grow_with_local_document_count(
    spark, tmp_path, monkeypatch
):
    calls, original_call = [], JavaMember.__call__
    monkeypatch.setattr(
        JavaMember,
        "__call__",
        lambda method, *args: calls.append(method.name) or original_call(method, *args),
    )

    def count_jvm_calls(n_sites):
        calls.clear()
        write_documents(make_empty_documents(spark, n_sites), tmp_path)
        return len(calls)

    assert count_jvm_calls(2) >= count_jvm_calls(40)
    assert [file.read_text() for file in (tmp_path / "ledger_documents").iterdir()] == [
        "{}"
    ] * 40


def test_state_sync_handles_nulls_duplicates_empty_values_and_special_path_characters(
    spark, tmp_path
):
    files = [
        (1, "s://a", at(DAY), '{"s://a/1": null, "": {"date": "x"}}'),
        (2, "s://b", at(DAY), None),
    ] * 2
    data_dir = write_tables(
        tmp_path / "in", ledger=[("s://b=%/1", None, at(DAY))], ledger_files=files
    )
    out_dir = tmp_path / "out %20=#"
    for _ in range(2):
        entries_df = ledger.sender_state_sync(spark, data_dir, out_dir=out_dir)
        assert_same_rows(
            entries_df.select("url", "date_label", "change"),
            [
                ("s://a/1", None, "same"),
                ("", "x", "added"),
                ("s://b=%/1", None, "added"),
            ],
        )
        urls_by_file = {
            file: list(json.loads(file.read_text()))
            for file in (out_dir / "ledger_documents").iterdir()
        }
        assert urls_by_file == {
            out_dir / entry.path: [entry.url] for entry in entries_df.collect()
        }


@pytest.mark.parametrize("job", [ledger.ledger_upsert, ledger.ledger_consolidate])
def test_ledger_merge_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_df, second_run_df = (
        job(spark, odd_dir, out_dir=tmp_path)["url", "date_label", "processed_at"]
        for _ in range(2)
    )
    assert_same_rows(second_run_df, first_run_df)
    assert_same_rows(output_table(spark, tmp_path, "ledger").read(), first_run_df)


def test_redelivery_in_a_later_month_does_not_duplicate_entry(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", ledger=[("u", "old", at(DAY)), ("v", "old", None)]
    )
    ledger.ledger_upsert(spark, data_dir, out_dir=tmp_path)
    redelivered_at = at(date(2025, 3, 1))
    add_file(data_dir, "outbox_log", [(1, "m", "quiz", "u", "new", redelivered_at)])
    add_file(data_dir, "receipts", [(1, "m", 200, redelivered_at)])
    assert_same_rows(
        ledger.ledger_upsert(spark, data_dir, out_dir=tmp_path),
        [("u", "new", redelivered_at, "updated"), ("v", "old", None, "kept")],
    )


def test_export_includes_upserted_entries(spark, odd_dir, tmp_path):
    entries = ledger.ledger_upsert(spark, odd_dir, out_dir=tmp_path).collect()
    documents = ledger.ledger_export(spark, odd_dir, out_dir=tmp_path).collect()
    assert "inserted" in {entry.action for entry in entries}
    assert {url for document in documents for url in json.loads(document.body)} == {
        entry.url for entry in entries
    }


def test_missing_ledger_is_treated_as_empty_but_corrupt_ledger_raises(spark, tmp_path):
    add_file(tmp_path, "outbox_log", [(1, "m", "quiz", "u", None, at(DAY))])
    add_file(tmp_path, "receipts", [(1, "m", 200, at(DAY))])
    assert_same_rows(
        ledger.ledger_upsert(spark, tmp_path), [("u", None, at(DAY), "inserted")]
    )
    (tmp_path / "ledger.parquet").write_text("not a Parquet file")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        ledger.ledger_upsert(spark, tmp_path)


def test_imports_standalone_state_file(spark, tmp_path):
    state = {"u": {"date": "1월 5일", "timestamp": "2025-01-05T01:00:00.000Z"}}
    (tmp_path / "state.json").write_text(json.dumps(state, indent=2))
    entries_df = ledger.ledger_import(spark, tmp_path, files=f"{tmp_path}/*.json")
    assert_same_rows(entries_df.drop("file_id"), [("u", "1월 5일", at(DAY, 1))])
