"""Test that WARC archives round-trip and corruption is reported without losing other records.

All pages and records are synthetic, and the malformed ones are corrupted intentionally.
"""

import struct
from collections import Counter

import pytest
import zstandard

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
)
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"


def make_record(body, length=None, more=b"", version=b"WARC/1.0"):
    length = b"%d" % len(body) if length is None else length
    return (
        b"%s\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\n%s"
        b"WARC-Date: 2025-01-02T03:04:05Z\r\nContent-Length: %s\r\n\r\n%s\r\n\r\n"
    ) % (version, more, length, body)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def test_round_trip_with_revisits_and_edge_cases(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (n, f"http://example.com/{n}", f"<p>{generate_text(n, 300)}</p>")
        for n in range(300)
    ]
    rows += [(900 - n, "http://example.com/copy", "<p>copied</p>") for n in range(200)]
    rows += [(doc_id, None, text) for doc_id, text in make_edge_case_documents()]
    rows += [
        (950, "http://example.com/é a\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n")
    ]
    output_dir = tmp_path / "odd name %20"
    assert write_warc(
        create_documents_df(spark, rows, PAGES_SCHEMA), output_dir, archive_bytes=30_000
    ) == len(rows)
    records_df = resolve_revisits(read_warc(spark, output_dir), "page_id", "payload")

    def build_expected_record(page_id, _, html):
        matching_ids = [
            row[0]
            for row in rows
            if (row[2] or "") == (html or "") and row[0] is not None
        ]
        original_id = min(matching_ids, default=None)
        payload = (html or "").encode()
        if page_id == original_id:
            return page_id, None, "response", payload, None
        return page_id, None, "revisit", b"", (original_id, payload)

    assert collect_row_counts(
        records_df, "page_id", "damage", "record_type", "payload", "original"
    ) == Counter(build_expected_record(*row) for row in rows)
    [(url,)] = collect_row_counts(records_df.filter("page_id = 950"), "url")
    assert url == "http://example.com/%C3%A9%20a%0D%0AWARC-Type:%20x"
    assert any(output_dir.glob("*-0001.warc.zst"))


def test_each_frame_decompresses_independently_with_embedded_dictionary(
    spark, tmp_path
):
    rows = [
        (n, "http://example.com", generate_text(n % 199, n % 199)) for n in range(210)
    ]
    write_warc(
        create_documents_df(spark, rows, PAGES_SCHEMA).coalesce(1),
        tmp_path,
        min_revisit_bytes=1,
    )
    [content] = [path.read_bytes() for path in tmp_path.iterdir()]
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    records = read_warc(spark, tmp_path).collect()

    assert magic == 0x184D2A5D
    assert [row.page_id for row in records if row.record_type == "revisit"] == list(
        range(200, 210)
    )
    for row in records:
        frame = content[row.offset : row.offset + row.length]
        assert zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id()
        decoded = zstandard.ZstdDecompressor(dictionary).decompress(
            frame, allow_extra_data=False
        )
        assert decoded.startswith(b"WARC/1.1\r\n") and decoded.endswith(
            row.payload + b"\r\n\r\n"
        )


@pytest.mark.parametrize("stored", ["absent", "plain", "compressed"])
def test_reports_corruption_in_third_party_archives(spark, tmp_path, stored):
    trained_dict = zstandard.train_dictionary(
        2000, [make_record(generate_text(n).encode()) for n in range(200)]
    )
    dict_frame = {
        "absent": b"",
        "plain": make_skippable_frame(0x184D2A5D, trained_dict.as_bytes()),
        "compressed": make_skippable_frame(
            0x184D2A5D, zstandard.compress(trained_dict.as_bytes())
        ),
    }[stored]
    compression_dict = trained_dict if dict_frame else None
    compress = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    ).compress
    valid_frame = compress(make_record(b"fine", more=b"X-Note: folded\r\n\tline\r\n"))
    frames = [
        (valid_frame + make_skippable_frame(0x184D2A50, b"an extension"), None),
        (compress(make_record(b"fine", b"3")), "bad_length"),
        (compress(make_record(b"fine", b"5")), "bad_length"),
        (compress(make_record(b"one") + make_record(b"two")), "bad_length"),
        (compress(make_record(b"fine", b"-4")), "bad_field"),
        (compress(make_record(b"fine", more=b"no colon\r\n")), "bad_field"),
        (compress(make_record(b"fine", more=b"Content-Length: 4\r\n")), "bad_field"),
        (compress(make_record(b"fine", b"")), "missing_field"),
        (compress(make_record(b"fine", version=b"HTTP/1.1")), "bad_version"),
        (
            compress(make_record(b"fine", more=b"WARC-Block-Digest: sha1:AAAA\r\n")),
            "bad_digest",
        ),
        (
            compress(make_record(b"fine", more=b"WARC-Payload-Digest: sha256:00\r\n")),
            "bad_digest",
        ),
        (valid_frame[:-4] + bytes(20_000), "bad_frame"),
        (valid_frame, None),
        (valid_frame[:-6], "truncated"),
    ]
    (tmp_path / "a.warc.zst").write_bytes(
        dict_frame + b"".join(frame for frame, _ in frames)
    )
    (tmp_path / "b.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A5D, trained_dict.as_bytes())[:-9]
    )
    (tmp_path / "c.warc.zst").write_bytes(b"")
    (tmp_path / "notes.txt").write_text("not an archive")

    rows = read_warc(spark, tmp_path).orderBy("archive", "offset").collect()
    assert [row.damage for row in rows] == [
        *(error_code for _, error_code in frames),
        "bad_dictionary",
    ]
    assert [(row.payload, row.fields["x-note"]) for row in rows if not row.damage] == [
        (b"fine", "folded line")
    ] * 2
