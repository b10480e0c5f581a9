"""Parse and serialize WARC records (ISO 28500) and the ``.warc.zst`` Zstandard container.

A file starts with a skippable frame holding a compression dictionary, followed by one frame per
record. Records can be read independently, while the shared dictionary keeps compression effective.
"""

import hashlib
import re
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

_SKIPPABLE = struct.Struct("<II")
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_READ_CHUNK_BYTES = 1 << 13
# Spark cannot hold a 2 GB value, and a frame expanding to half that is likely a decompression bomb.
_MAX_RECORD_BYTES = 1 << 30

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_LINE_FOLD = re.compile(r"\r\n[ \t]+")
_LENGTH = re.compile(r"[0-9]{1,18}")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")


class CorruptRecordError(Exception):
    """Raised when a frame or record is invalid. The message is the error code."""


class Frame(NamedTuple):
    """A byte range of an archive: a decompressed frame, or a corrupt region and its error code."""

    offset: int
    length: int
    content: bytes | None
    damage: str | None = None


class Record(NamedTuple):
    """A parsed record: WARC headers by lowercase name, the HTTP head (if any) and the payload."""

    fields: dict[str, str]
    http_head: str | None
    payload: bytes


def digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block's digest and length."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}" for name, value in all_fields.items() if value is not None
    ]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def parse_record(content: bytes) -> Record:
    """Parse exactly one record, validating its fields, length and any declared digests."""
    header, _, remainder = content.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    if remainder[length:] != _BLANK_LINE:
        raise CorruptRecordError("bad_length")

    block = payload = remainder[:length]
    http_head = None
    if fields.get("content-type", "").startswith("application/http"):
        http_head, *body = _HTTP_HEAD_END.split(block, 1)
        http_head = http_head.decode("latin-1")
        payload = b"".join(body)
    _check_digest(fields.get("warc-block-digest"), block)
    is_partial = "warc-truncated" in fields or "warc-segment-number" in fields
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields.get("warc-payload-digest"), payload)
    return Record(fields, http_head, payload)


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return _SKIPPABLE.pack(_DICTIONARY_MAGIC, len(compressed)) + compressed


def read_frames(archive: BinaryIO, archive_size: int) -> Iterator[Frame]:
    """Decode an archive frame by frame, resuming at the next frame after corrupt data."""
    try:
        decoder = _load_decoder(archive)
    except (CorruptRecordError, zstandard.ZstdError):
        yield Frame(0, archive_size, None, "bad_dictionary")
        return
    offset = 0
    while offset < archive_size:
        magic, skippable_end = _peek_frame_header(archive, offset)
        if magic in _SKIPPABLE_MAGICS and skippable_end <= archive_size:
            offset = skippable_end
            continue
        try:
            frame = _decode_frame(decoder, archive, offset)
        except CorruptRecordError as error:
            next_offset = _find_next_frame(archive, offset + 1, archive_size)
            frame = Frame(offset, next_offset - offset, None, str(error))
        yield frame
        offset += frame.length


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = _LINE_FOLD.sub(" ", header.decode(errors="replace")).split("\r\n")
    if version not in _VERSIONS:
        raise CorruptRecordError("bad_version")
    fields: dict[str, str] = {}
    for line in lines:
        if not (field_match := _FIELD.fullmatch(line)):
            raise CorruptRecordError("bad_field")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not all(map(fields.get, _REQUIRED_FIELDS)):
        raise CorruptRecordError("missing_field")
    if not (
        _LENGTH.fullmatch(fields["content-length"])
        and _DATE.fullmatch(fields["warc-date"])
    ):
        raise CorruptRecordError("bad_field")
    return fields


def _check_digest(declared_digest: str | None, content: bytes) -> None:
    algorithm, _, expected = (declared_digest or "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise CorruptRecordError("bad_digest")


def _peek_frame_header(archive: BinaryIO, offset: int) -> tuple[int, int]:
    """Return the magic number at ``offset`` and the frame's end offset, assuming it is skippable."""
    archive.seek(offset)
    magic, length = _SKIPPABLE.unpack(
        archive.read(_SKIPPABLE.size).ljust(_SKIPPABLE.size, b"\0")
    )
    return magic, offset + _SKIPPABLE.size + length


def _load_decoder(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decoder from the archive's dictionary, which may be absent, raw or compressed."""
    default_decoder = zstandard.ZstdDecompressor()
    magic, frame_end = _peek_frame_header(archive, 0)
    if magic != _DICTIONARY_MAGIC:
        return default_decoder
    content = archive.read(min(frame_end - _SKIPPABLE.size, _MAX_RECORD_BYTES))
    if archive.tell() < frame_end:
        raise CorruptRecordError("truncated")
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decode_frame(default_decoder, archive, _SKIPPABLE.size).content
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _decode_frame(
    decoder: zstandard.ZstdDecompressor, archive: BinaryIO, offset: int
) -> Frame:
    archive.seek(offset)
    decompressor = decoder.decompressobj()
    content = bytearray()
    while not decompressor.eof:
        if not (compressed := archive.read(_READ_CHUNK_BYTES)):
            raise CorruptRecordError("truncated")
        try:
            content += decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptRecordError("bad_frame") from error
        if len(content) > _MAX_RECORD_BYTES:
            raise CorruptRecordError("too_large")
    return Frame(
        offset, archive.tell() - len(decompressor.unused_data) - offset, bytes(content)
    )


def _find_next_frame(archive: BinaryIO, start: int, archive_size: int) -> int:
    for offset in range(
        start, archive_size, _READ_CHUNK_BYTES - len(zstandard.FRAME_HEADER)
    ):
        archive.seek(offset)
        if (
            header_index := archive.read(_READ_CHUNK_BYTES).find(zstandard.FRAME_HEADER)
        ) >= 0:
            return offset + header_index
    return archive_size
