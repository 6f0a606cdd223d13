"""Tests for WARC archives: round trips, file contents, and reading incomplete or corrupt output."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from coatcast.llm.queries import archived_pages
from coatcast.llm.warc import read_warc, write_warc
from coatcast.sources.runs import latest_run
from tests.llm.corpora import (
    by_id,
    make_dataframe,
    make_edge_case_documents,
    sort_rows,
    collect_sorted_tuples,
)
from tests.support import read_rows

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_edge_case_pages() -> list[tuple]:
    # The URLs are synthetic; the extra pages include attempts to inject WARC headers and records.
    pages = [
        (doc_id, source and f"https://{source}.example/", text)
        for doc_id, text, source in make_edge_case_documents()
    ]
    return [
        *pages,
        (13, "http://x.example/ é\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (14, None, "one id"),
    ]


def expected_records(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    responses, expected = {}, []
    for page_id, _, html in sorted(pages, key=by_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", responses[payload], None)
            if payload in responses
            else ("response", None, payload)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
        if len(payload) >= min_revisit_bytes:
            responses.setdefault(payload, page_id)
    return sort_rows(expected)


def archives(folder: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(folder.glob("run-*/*.warc.gz"))
    }


@pytest.mark.parametrize("min_revisit_bytes", [0, 14])
def test_edge_case_pages_round_trip_as_responses_and_revisits(
    spark, tmp_path, either_plan, min_revisit_bytes
):
    write_warc(
        make_dataframe(spark, make_edge_case_pages(), PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes,
        shard_bytes=9000,
    )
    actual_df = read_warc(spark, str(tmp_path)).selectExpr(
        "page_id",
        "payload_bytes",
        "substring(payload_digest, 6)",
        "record_type",
        "refers_to",
        "payload",
    )
    assert collect_sorted_tuples(actual_df) == expected_records(
        make_edge_case_pages(), min_revisit_bytes
    )


def test_files_roll_over_by_size_and_are_independent_of_row_order(spark, tmp_path):
    for name, pages in {
        "a": make_edge_case_pages(),
        "b": make_edge_case_pages()[::-1],
    }.items():
        write_warc(
            make_dataframe(spark, pages, PAGES_SCHEMA),
            str(tmp_path / name),
            file_bytes=3000,
            shard_bytes=9000,
        )
    files = archives(tmp_path / "a")
    assert files == archives(tmp_path / "b") and not list(tmp_path.rglob("*.open"))
    manifest = collect_sorted_tuples(
        latest_run(spark, str(tmp_path / "a")).read_table("files")
    )
    assert [name for name, *_ in manifest] == list(files) and any(
        name.endswith("00002.warc.gz") for name in files
    )
    for name, n_records, size, checksum in manifest:
        assert (size, checksum) == (
            len(files[name]),
            hashlib.sha256(files[name]).hexdigest(),
        )
        assert size <= 3000 or n_records == 1
        assert gzip.decompress(files[name]).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )

    def get_header_values(header: bytes) -> list[bytes]:
        return re.findall(
            rb"\r\n" + header + rb": (\S+)", gzip.decompress(b"".join(files.values()))
        )

    assert list(map(int, get_header_values(b"WARC-Page-ID"))) == sorted(
        row[0] for row in make_edge_case_pages() if row[0] is not None
    )
    record_types = dict(
        zip(
            get_header_values(b"WARC-Record-ID"),
            get_header_values(b"WARC-Type"),
            strict=True,
        )
    )
    assert len(record_types) == len(make_edge_case_pages()) + len(files)
    assert {
        record_types[original_id]
        for original_id in get_header_values(b"WARC-Refers-To")
    } == {b"response"}


def test_reader_ignores_incomplete_runs_and_detects_corruption(spark, tmp_path):
    write_warc(
        make_dataframe(spark, [(1, None, "<p>first</p>")], PAGES_SCHEMA), str(tmp_path)
    )
    (tmp_path / "run-000002").mkdir()
    assert collect_sorted_tuples(read_warc(spark, str(tmp_path)), "url", "payload") == [
        ("urn:page:1", b"<p>first</p>")
    ]
    # Modify the payload to simulate corruption.
    (path,) = tmp_path.glob("run-000001/*.warc.gz")
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"first", b"other"))
    )
    with pytest.raises(PythonException, match="cut or altered"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_no_archives(spark):
    assert read_warc(
        spark, write_warc(make_dataframe(spark, [], PAGES_SCHEMA), None)
    ).isEmpty()


def test_report_matches_reference_on_full_table(spark, data_folder):
    pages = [tuple(row.values()) for row in read_rows(data_folder / "sf0.01", "pages")]
    actual_df = archived_pages(spark, str(data_folder / "sf0.01")).drop("file")
    assert collect_sorted_tuples(actual_df) == sort_rows(
        record[:5] for record in expected_records(pages)
    )
