"""Read and write WARC 1.1 archives, compressed per record with a shared Zstandard dictionary.

Follows the IIPC's "Zstandard Compression for WARC Files": each file starts with its dictionary in a
skippable frame, and each record is a separate frame, which allows random access by offset.
"""

import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedweir.llm.columns import clean_text
from feedweir.llm.sampling import sample_training_rows
from feedweir.llm.shards import ShardFolder, split_into_files
from feedweir.llm.tasks import Batches, map_batches
from feedweir.operators.relational import join_skewed
from feedweir.scratch import materialize

RECORD_SCHEMA = (
    "file string, offset long, record_id string, record_type string, page_id long, url string,"
    " payload_digest string, refers_to_record string, payload binary"
)

# Format constants: the dictionary frame's magic number and header layout, and the revisit profile.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_SAMPLE_RECORD_BYTES = 16 << 10
_READ_BYTES = 16 << 10
_BATCH_BYTES = 4 << 20


def _prepare_captures(pages: DataFrame) -> DataFrame:
    """Return each page with its payload, payload digest, header-safe URL and record ID."""
    url = coalesce(nullif(clean_text("url"), lit("")), lit("about:blank"))
    for unsafe_char in "\r\n\t ":
        url = replace(url, lit(unsafe_char), lit(f"%{ord(unsafe_char):02X}"))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    name_hash = md5(concat_ws(" ", "digest", "url", "page_id"))
    uuid = regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return captures.withColumn("record_id", concat(lit("<urn:uuid:"), uuid, lit(">")))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block terminated by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _build_record(original: Column, captured_at: datetime) -> Column:
    """Serialize a capture as a revisit record if ``original`` is set, or else as a response."""
    is_revisit = original.isNotNull()
    warc_date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return concat(
        _build_header("WARC/1.1", fields), http_header, body, lit(_BLANK_LINE)
    ).alias("record")


def _train_dictionary(sample: DataFrame, captured_at: datetime, size: int) -> bytes:
    """Train a Zstandard dictionary on sampled pages. Return empty bytes if there are too few."""
    response = _build_record(
        lit(None).cast("struct<record_id: string, url: string>"), captured_at
    )
    prefixes = _prepare_captures(sample).select(
        substring(response, 1, _SAMPLE_RECORD_BYTES)
    )
    records = [bytes(prefix) for (prefix,) in prefixes.collect()]
    size = min(size, sum(map(len, records)) // 10)
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_bytes: int = 112_640,
    dictionary_records: int = 2000,
    level: int = 3,
    record_bytes_per_file: int = 4 << 30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is
    written as a response and the others as revisits. The dictionary is trained on the first 16 kB
    of up to ``dictionary_records`` records, and omitted if there are too few pages to train it.
    Raises an error if the folder already has a manifest.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Rows tied for the
    lowest ID are all responses, and identical rows share a record ID. A page with a null ID is never
    the target of a revisit. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    captured_at = captured_at or datetime.now(UTC)
    folder = ShardFolder.at(spark, path)
    captures = _prepare_captures(pages)
    sample = sample_training_rows(
        pages.select("page_id", "url", "html"), dictionary_records, "page_id", "url"
    )
    dictionary = _train_dictionary(sample, captured_at, dictionary_bytes)

    record_ref = when(isnotnull("page_id"), F.struct("page_id", "record_id", "url"))
    by_digest = captures.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min(record_ref).alias("first"), F.count("*").alias("pages")
    )
    duplicates = materialize(
        duplicates.where(col("pages") > 1).drop("pages"), "repeated-payloads"
    )
    original = when(~col("page_id").eqNullSafe(col("first.page_id")), col("first"))
    records = join_skewed(captures, duplicates, ["digest"], "left")

    def write_partition(batches: Batches) -> Batches:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(
            level, dict_data=zstd_dict, write_checksum=True
        )
        for name, file_batches in split_into_files(
            batches, record_bytes_per_file, ".warc.zst"
        ):
            count = 0
            with folder.create(name) as sink:
                if dictionary:
                    compressed = zstandard.compress(dictionary)
                    sink.write(
                        struct.pack(_FRAME_HEADER, _DICTIONARY_MAGIC, len(compressed))
                        + compressed
                    )
                for batch in file_batches:
                    sink.write(
                        b"".join(map(compressor.compress, batch["record"].to_pylist()))
                    )
                    count += len(batch)
                size = sink.tell()
            yield pa.RecordBatch.from_pylist(
                [{"file": name, "n_records": count, "n_bytes": size}]
            )

    schema = "file string, n_records long, n_bytes long"
    manifest = map_batches(
        records.select(_build_record(original, captured_at)), write_partition, schema
    )
    manifest.write.parquet(folder.manifest_path)
    return spark.read.schema(schema).parquet(folder.manifest_path)


def _read_dictionary(source: pa.NativeFile) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor for the archive and the offset of its first record."""
    header_bytes = struct.calcsize(_FRAME_HEADER)
    magic, size = struct.unpack(_FRAME_HEADER, source.read_at(header_bytes, 0))
    if magic != _DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor(), 0
    data = source.read_at(size, header_bytes)
    dictionary = (
        zstandard.decompress(data) if data.startswith(zstandard.FRAME_HEADER) else data
    )
    return (
        zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)),
        header_bytes + size,
    )


def read_records(source: pa.NativeFile, offset: int = 0) -> Iterator[tuple[int, bytes]]:
    """Yield each record's offset and bytes from ``offset`` on. Raise on corrupt or truncated frames."""
    decompressor, first_offset = _read_dictionary(source)
    offset, remainder = max(offset, first_offset), b""
    stream = pa.BufferedInputStream(
        source.get_stream(offset, source.size() - offset), 1 << 20
    )
    while offset < source.size():
        frame = decompressor.decompressobj()
        parts = []
        start = offset
        while not frame.eof:
            chunk = remainder or stream.read(_READ_BYTES)
            if not chunk:
                raise EOFError(f"The archive ends inside the record at byte {start}")
            parts.append(frame.decompress(chunk))
            remainder = frame.unused_data
            offset += len(chunk) - len(remainder)
        yield start, b"".join(parts)


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to_record": fields.get("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a folder written by ``write_warc``, using ``RECORD_SCHEMA``.

    Revisits have a null payload. Their ``refers_to_record`` is the original's ``record_id``.
    """
    folder = ShardFolder.at(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(name: str) -> Batches:
        rows, buffered_bytes = [], 0
        with folder.open(name) as source:
            for offset, record in read_records(source):
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
                rows.append({"file": name, "offset": offset, **_parse_record(record)})
                buffered_bytes += len(record)
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for name in batch["file"].to_pylist():
                yield from read_file(name)

    return map_batches(
        folder.files(spark).select("file"), read_partition, RECORD_SCHEMA
    )
