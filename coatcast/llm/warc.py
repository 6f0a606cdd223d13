"""Write and read web pages as byte-for-byte reproducible WARC archives.

Pages are sorted into id ranges whose boundaries depend only on the data. One task streams each range
into files, which roll over at a compressed size limit. All headers and digests are derived from the rows.
A file gets its final name only once complete, and a run is committed only when its manifest is published,
so retried or failed tasks never expose partial output to readers.
"""

import gzip
import hashlib
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from coatcast.llm import warc_records
from coatcast.llm.batches import BATCH_BYTES, ROW_BYTES
from coatcast.llm.documents import whole_text
from coatcast.llm.ordering import IdRanges
from coatcast.llm.warc_records import compress_record, build_record_id, build_target_uri
from coatcast.operators.checkpoints import cut
from coatcast.operators.frames import union_all
from coatcast.operators.partitioning import skew_aware_join, repartition_for_compute
from coatcast.session import output_folder
from coatcast.sources.binary_files import create_in_task, open_in_task
from coatcast.sources.files import Files
from coatcast.sources.runs import Run, latest_run

# Payload bytes per task, and the maximum compressed file size.
SHARD_BYTES, FILE_BYTES = 1 << 30, 128 << 20

# Pages have no capture timestamp, and using the current time would make the output nondeterministic.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_GZIP_LEVEL = 4

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output: str | None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    date: str = UNKNOWN_DATE,
) -> str:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) and return the output folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    is written as a response record and the rest as revisit records that refer to it. The run's ``files``
    table lists each archive's size, record count and SHA-256.

    Null html becomes an empty payload, and a null or empty URL becomes ``urn:page:<id>``. Null ids are
    written last, without a page id header. Ties on id are broken by the smaller URL, and a duplicate row
    becomes a revisit of its first occurrence. A record larger than ``file_bytes`` gets its own file.
    Other columns are ignored, and empty input produces a run with no archives.
    """
    spark = pages.sparkSession
    output = Files(spark).qualified(output_folder(spark, output))
    payload = whole_text("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        unhex(sha2(payload, 256)).alias("content"),
        whole_text("url").alias("url"),
        payload.alias("payload"),
    )
    metadata = cut(
        rows.withColumn("size", length("payload")).drop("payload"), columnar=True
    )
    # Add each revisit reference as a separate row that sorts just before its page, so payloads are shuffled only once.
    annotated = union_all(
        [rows, _find_revisits(metadata.where(col("size") >= min_revisit_bytes))]
    )
    shards = IdRanges(metadata, "page_id", col("size"), shard_bytes).sort(
        annotated, "content", "url"
    )

    with Run.start(spark, output) as run:
        folder = run.path

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, shard_rows in groupby(
                chain.from_iterable(batch.to_pylist() for batch in batches),
                itemgetter("shard"),
            ):
                records = _build_page_records(shard_rows, min_revisit_bytes, date)
                for entry in _write_rolling_files(
                    records, folder, shard, file_bytes, date
                ):
                    yield pa.RecordBatch.from_pylist([entry])

        files = shards.mapInArrow(
            write_shard, "name string, n_records bigint, n_bytes bigint, sha256 string"
        )
        run.report("archives", run.write_table("files", files))
    return output


def read_warc(spark: SparkSession, output: str) -> DataFrame:
    """Read the page records of the latest completed run, streaming each file and verifying record digests.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's response),
    ``payload_bytes`` and ``payload_digest`` of the full payload, ``payload`` (null for a revisit), ``file``.
    """
    if (run := latest_run(spark, Files(spark).qualified(output))) is None:
        raise FileNotFoundError(f"{output} holds no finished archives.")
    folder = run.path

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for page in _read_file(folder, entry["name"], entry["n_records"]):
                buffer.append(page)
                if (
                    buffer_bytes := buffer_bytes + page["payload_bytes"] + 8 * ROW_BYTES
                ) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    return repartition_for_compute(run.read_table("files"), "name").mapInArrow(
        read_files, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(metadata: DataFrame) -> DataFrame:
    """Return ``page_id``, ``content`` and ``original`` for pages that duplicate an original with a different id."""
    sort_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    groups = metadata.groupBy("content").agg(
        F.min(sort_key).alias("original"), F.count("*").alias("pages")
    )
    duplicates = skew_aware_join(
        metadata, groups.where("pages > 1"), ["content"], spread_by="page_id"
    )
    return (
        duplicates.where("NOT page_id <=> original.page_id")
        .select("page_id", "content", "original")
        .distinct()
    )


def _build_page_records(
    rows: Iterator[dict], min_revisit_bytes: int, date: str
) -> Iterator[bytes]:
    for (page_id, content_hash), group in groupby(
        rows, itemgetter("page_id", "content")
    ):
        original = None
        for row_idx, row in enumerate(group):
            if (payload := row["payload"]) is None:
                original = row["original"]
                continue
            fields = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": build_record_id(page_id, content_hash, row_idx),
                "WARC-Date": date,
                "WARC-Target-URI": build_target_uri(row["url"], page_id),
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": warc_records.digest(payload),
                "Content-Type": "application/http; msgtype=response",
            }
            block = warc_records.build_http_header(payload)
            if original:
                fields |= {
                    "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
                    "WARC-Refers-To": build_record_id(
                        original["page_id"], content_hash, 0
                    ),
                    "WARC-Refers-To-Target-URI": build_target_uri(
                        original["url"], original["page_id"]
                    ),
                    "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Page-ID": original["page_id"],
                    "WARC-Truncated": "length",
                }
            else:
                block = block + payload
                original = row if len(payload) >= min_revisit_bytes else None
            yield compress_record(fields, block, _GZIP_LEVEL)


def _write_rolling_files(
    records: Iterator[bytes], folder: str, shard: int, file_bytes: int, date: str
) -> Iterator[dict]:
    """Write compressed records to a shard's numbered files and yield a manifest entry for each file."""
    record = next(records, None)
    file_counter = count()
    while record:
        name = f"pages-{shard:06d}-{next(file_counter):05d}.warc.gz"
        warcinfo = _build_warcinfo_record(name, date)
        checksum = hashlib.sha256(warcinfo)
        size = len(warcinfo)
        n_records = 0
        with create_in_task(f"{folder}/{name}") as file:
            file.write(warcinfo)
            while record and (not n_records or size + len(record) <= file_bytes):
                checksum.update(record)
                size, n_records, record = (
                    size + file.write(record),
                    n_records + 1,
                    next(records, None),
                )
        yield {
            "name": name,
            "n_records": n_records,
            "n_bytes": size,
            "sha256": checksum.hexdigest(),
        }


def _build_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": build_record_id(name),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return compress_record(
        fields, b"software: coatcast\r\nformat: WARC File Format 1.1\r\n", _GZIP_LEVEL
    )


def _read_file(folder: str, name: str, expected_records: int) -> Iterator[dict]:
    n_records = 0
    with open_in_task(f"{folder}/{name}") as file, gzip.open(file) as stream:
        for fields, block in warc_records.parse_records(stream):
            if (record_type := fields["warc-type"]) not in ("response", "revisit"):
                continue
            (http_headers, payload), n_records = (
                warc_records.parse_response(block),
                n_records + 1,
            )
            page_id, refers_to = (
                fields.get(field)
                for field in ("warc-page-id", "warc-refers-to-page-id")
            )
            yield {
                "page_id": page_id and int(page_id),
                "url": fields["warc-target-uri"],
                "record_type": record_type,
                "refers_to": refers_to and int(refers_to),
                "payload_bytes": (
                    len(payload)
                    if record_type == "response"
                    else int(http_headers["content-length"])
                ),
                "payload_digest": fields["warc-payload-digest"],
                "payload": payload if record_type == "response" else None,
                "file": name,
            }
    if n_records != expected_records:
        raise ValueError(
            f"{name} holds {n_records} records, but its manifest says {expected_records}."
        )
