import hashlib
import struct
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from feedweir.llm.queries import warc_round_trip
from feedweir.llm.warc import read_records, read_warc, write_warc
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def page(number: int) -> tuple:
    html = f"<html><nav>{generate_text(0, 40)}</nav><p>{generate_text(number, 30)}</p></html>"
    return number, f"https://example.org/{number}", html


def test_pages_round_trip_with_large_duplicates_as_revisit_records(spark, tmp_path):
    rows = [
        *map(page, range(1, 60)),
        *((n, None, page(7)[2]) for n in [*range(100, 130), -3, -3, None]),
        *((n, "https://example.org/é", "é" * 50) for n in (200, 201)),
        *((n, "", "x" * 99) for n in (300, 301)),
        # Synthetic URL and payload that mimic WARC headers and record delimiters.
        (400, "https://example.org/\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
        *((n, "https://example.org/odd", text) for n, text in make_edge_case_rows()),
    ]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            (n for n, _, other_html in rows if other_html == html and n is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    assert to_multiset(warc_round_trip(spark, str(tmp_path))) == to_multiset(expected)


def test_file_starts_with_dictionary_and_records_decompress_independently(
    spark, tmp_path
):
    pages_df = pages(spark, list(map(page, range(1, 300)))).coalesce(1)
    (entry,) = write_warc(
        pages_df, str(tmp_path), datetime(2024, 3, 1, tzinfo=UTC)
    ).collect()
    data = (tmp_path / entry.file).read_bytes()
    magic, size = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    (offset,) = (
        read_warc(spark, str(tmp_path)).filter("page_id = 42").select("offset").first()
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(data[offset:])
    header, _, block = record.partition(b"\r\n\r\n")

    assert (magic, entry.n_records, entry.n_bytes) == (0x184D2A5D, 299, len(data))
    assert zstandard.get_frame_parameters(data[offset:]).dict_id == dictionary.dict_id()
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2024-03-01T00:00:00Z\r\n" in header
    assert header.endswith(b"\r\nContent-Length: %d" % (len(block) - 4))
    assert block.endswith(b"\r\n\r\n" + page(42)[2].encode() + b"\r\n\r\n")
    assert next(read_records(pa.BufferReader(data), offset)) == (offset, record)
    size_without_dict = sum(
        len(zstandard.compress(rec)) for _, rec in read_records(pa.BufferReader(data))
    )
    assert len(data) < 0.6 * size_without_dict
    with pytest.raises(EOFError):
        list(read_records(pa.BufferReader(data[:-5])))


@pytest.mark.parametrize("count", [0, 1])
def test_round_trip_with_too_few_pages_to_train_dictionary(spark, tmp_path, count):
    rows = list(map(page, range(count)))
    write_warc(pages(spark, rows), str(tmp_path))
    stored = read_warc(spark, str(tmp_path)).selectExpr(
        "page_id", "url", "string(payload)"
    )
    assert to_multiset(stored) == to_multiset(rows)
