"""Read and write web pages as Zstandard-compressed WARC archives."""

import io
from base64 import b32encode
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm import warc_format
from tillhouse.llm.arrays import byte_view, iter_bounded_slices
from tillhouse.llm.files import create_file, create_output_folder, open_file
from tillhouse.llm.tasks import BLOCK_BYTES, Batches, map_batches
from tillhouse.operators.skew import skew_aware_join
from tillhouse.sources.folders import Folder, Location, escape_glob
from tillhouse.sources.scratch import ScratchFolder

FILE_EXTENSION = ".warc.zst"
ARCHIVE_BYTES = 1 << 30
# An extension field, which other readers ignore.
PAGE_ID_FIELD = "WARC-Page-ID"

_DICTIONARY_BYTES = 64 << 10
_TRAINING_BYTES = 2 << 20
_RECORD_SCHEMA = """
    archive string, offset long, length long, damage string,
    fields map<string, string>, http_head string, payload binary
"""


def read_warc(spark: SparkSession, location: Location) -> DataFrame:
    """Recursively read the ``.warc.zst`` files in a folder, returning one row per record.

    ``archive``, ``offset`` and ``length`` locate the record's frame. ``fields`` holds the WARC
    headers by lowercase name, and the main ones are also exposed as columns. ``payload`` is the
    content block after any ``http_head``. Each file is streamed by one task and can be any size.

    Corrupt data never fails the job or hides later records. It produces a row with only a location
    and an error code in ``damage``: ``bad_dictionary``, ``bad_frame``, ``truncated``,
    ``too_large``, ``bad_version``, ``bad_field``, ``missing_field``, ``bad_length`` or
    ``bad_digest``. An empty file or folder produces no rows.
    """
    archive_files = spark.read.load(
        escape_glob(Folder(spark, location).path),
        "binaryFile",
        pathGlobFilter=f"*{FILE_EXTENSION}",
        recursiveFileLookup=True,
    )
    read_partition = partial(_read_archives, StructType.fromDDL(_RECORD_SCHEMA).names)
    fields = F.col("fields")
    return map_batches(
        archive_files.select("path"), read_partition, _RECORD_SCHEMA
    ).withColumns(
        {
            "record_type": fields["warc-type"],
            "record_id": fields["warc-record-id"],
            "refers_to": fields["warc-refers-to"],
            "url": fields["warc-target-uri"],
            "payload_digest": fields["warc-payload-digest"],
            "page_id": fields[PAGE_ID_FIELD.lower()].try_cast("long"),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that each revisit refers to.

    The struct is null for unmatched revisits and all other records. ``records`` is scanned
    several times, so it should be materialized first.
    """
    referenced_ids = records.select(F.col("refers_to").alias("record_id")).distinct()
    originals = (
        records.filter(F.col("record_type") == "response")
        .join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.first(F.struct(*columns)).alias("original"))
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved_revisits = skew_aware_join(
        records.filter(is_revisit).drop("original"), originals, ["refers_to"], "left"
    )
    non_revisits = records.filter(~is_revisit).drop("original")
    return non_revisits.unionByName(resolved_revisits, allowMissingColumns=True)


def write_warc(
    pages: DataFrame,
    output: Location,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and its duplicates as revisits without a payload. Duplicates are found
    by grouping digests rather than payloads. ``output`` must be new or empty. Each task streams
    its own archives of about ``archive_bytes``, training each archive's compression dictionary
    on its first records.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. When choosing the response, null ids sort last and ties are
    broken by URL. Duplicate rows produce duplicate records, and other columns are ignored.
    """
    folder = create_output_folder(pages.sparkSession, output)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    page = F.struct(
        F.col("page_id").isNull().alias("has_no_id"),
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url"),
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        page.alias("page"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    with ScratchFolder(pages.sparkSession) as scratch:
        pages_with_originals = skew_aware_join(
            hashed_pages, scratch.keep(originals), ["sha1"], "left"
        )
        write_partition = partial(_write_archives, folder.path, date, archive_bytes)
        return (
            map_batches(pages_with_originals, write_partition, "records long")
            .agg(F.sum("records"))
            .first()[0]
            or 0
        )


def _read_archives(columns: list[str], batches: Batches) -> Iterator[dict]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            frames = warc_format.read_frames(
                io.BufferedReader(file, 1 << 20), file.size()
            )
            while frame_batch := _take_until_size(
                frames, BLOCK_BYTES, lambda frame: len(frame.content or path)
            ):
                rows = [
                    (path, frame.offset, frame.length, *_parse_frame(frame))
                    for frame in frame_batch
                ]
                yield dict(zip(columns, zip(*rows, strict=True), strict=True))


def _parse_frame(frame: warc_format.Frame) -> tuple:
    if frame.damage:
        return frame.damage, None, None, None
    try:
        return None, *warc_format.parse_record(frame.content)
    except warc_format.CorruptRecordError as error:
        return str(error), None, None, None


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Batches
) -> Iterator[dict]:
    records = (
        _format_page_record(date, **row)
        for batch in batches
        for row_slice in iter_bounded_slices(
            byte_view(batch["payload"])[1], BLOCK_BYTES
        )
        for row in batch[row_slice].to_pylist()
    )
    for archive_index in count():
        if not (
            training_records := _take_until_size(
                records, min(_TRAINING_BYTES, archive_bytes), len
            )
        ):
            return
        file_name = f"pages-{TaskContext.get().partitionId():06d}-{archive_index:04d}{FILE_EXTENSION}"
        dictionary = _train_dictionary(training_records)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, write_checksum=True
        ).compress
        with create_file(f"{folder}/{file_name}") as archive:
            bytes_written = archive.write(
                warc_format.build_dictionary_frame(dictionary) if dictionary else b""
            )
            for records_written, record in enumerate(
                chain(training_records, records), 1
            ):
                bytes_written += archive.write(compress(record))
                if bytes_written >= archive_bytes and records_written >= len(
                    training_records
                ):
                    break
        yield dict(records=[records_written])


def _format_page_record(
    date: str, page: dict, payload: bytes, sha1: str, original: dict | None
) -> bytes:
    def build_record_id(page: dict) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{page["url"]} {page["page_id"]} {date} {sha1}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], punctuation),
        PAGE_ID_FIELD: page["page_id"],
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, page):
        return warc_format.format_record(fields, http_head + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": quote(original["url"], punctuation),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(fields, http_head)


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the format's optional compression dictionary, or return None given too few records."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, records, k=512, d=8)
    except zstandard.ZstdError:
        return None


def _take_until_size[T](
    items: Iterator[T], size_budget: int, size_of: Callable[[T], int]
) -> list[T]:
    """Take items up to and including the one that brings their total size to ``size_budget``."""
    batch = []
    for item in items:
        batch.append(item)
        if (size_budget := size_budget - size_of(item)) <= 0:
            break
    return batch
