"""Read WARC records (ISO 28500) into DataFrames and parse their headers."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat_ws,
    instr,
    least,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from epiloom.llm.batches import CHUNK_BYTES
from epiloom.session import ship_library

_HEADER_TERMINATOR = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?i)\ncontent-length:[ \t]*([0-9]{1,10})\s")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of up to 2 GB each into a binary ``record`` column.

    Each task holds one raw file in memory at a time and decompresses it record by record. Data between
    records is skipped, as are records that have no Content-Length or are truncated by the end of the file.
    """
    ship_library(spark)

    def split_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            for record in _iter_records(
                gzip.open(stream) if stream.peek(2).startswith(_GZIP_MAGIC) else stream
            ):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.record_batch({"record": records})
                    records, buffered_bytes = [], 0
        yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(split_records, "record binary")
    )


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    try:
        while head := stream.readline():
            if not head.startswith(b"WARC/"):
                continue
            while (line := stream.readline()).strip():
                head += line
            if (length_match := _CONTENT_LENGTH_PATTERN.search(head)) and len(
                block := stream.read(int(length_match[1]))
            ) == int(length_match[1]):
                yield head + line + block
    except EOFError:
        return


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column using built-in Spark functions. Missing fields are null.

    Returns record_id, record_type, url, date, profile, refers_to, payload_digest, truncated, http_status,
    http_head (the status line and headers as text), payload and ``record_key``, which is shared
    only by identical records. Other columns are ignored.
    """

    def extract_head(content_column: str) -> Column:
        return substring_index(
            col(content_column).cast("string"), _HEADER_TERMINATOR, 1
        )

    def extract_body(head_column: str, content_column: str, length: Column) -> Column:
        return substring(
            content_column,
            octet_length(head_column) + len(_HEADER_TERMINATOR) + 1,
            length,
        )

    def get_warc_header(name: str) -> Column:
        return get_header_value(col("warc_head"), name)

    parsed = records.select(col("record").cast("binary"))
    parsed = parsed.withColumn("warc_head", extract_head("record"))
    block_length = least(
        get_warc_header("Content-Length").try_cast("int"), octet_length("record")
    )
    parsed = parsed.withColumn(
        "block", extract_body("warc_head", "record", block_length)
    ).withColumn("head", extract_head("block"))
    is_http = col("head").startswith("HTTP/")
    return parsed.select(
        concat_ws(
            " ", get_warc_header("WARC-Record-ID"), F.hex(xxhash64("record"))
        ).alias("record_key"),
        get_warc_header("WARC-Record-ID").alias("record_id"),
        lower(get_warc_header("WARC-Type")).alias("record_type"),
        btrim(get_warc_header("WARC-Target-URI"), lit("<>")).alias("url"),
        get_warc_header("WARC-Date").try_cast("timestamp").alias("date"),
        get_warc_header("WARC-Profile").alias("profile"),
        get_warc_header("WARC-Refers-To").alias("refers_to"),
        get_warc_header("WARC-Payload-Digest").alias("payload_digest"),
        get_warc_header("WARC-Truncated").isNotNull().alias("truncated"),
        regexp_extract("head", r"^HTTP/\S+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        when(is_http, make_valid_utf8("head")).alias("http_head"),
        when(is_http, extract_body("head", "block", octet_length("block")))
        .otherwise(col("block"))
        .alias("payload"),
    )


def get_header_value(head: Column, name: str) -> Column:
    """Return the first value of the header ``name`` (case-insensitive), or null if it is missing or empty."""
    return nullif(
        regexp_extract(head, rf"\n(?i:{name}):[ \t]*([^\r\n]*\S)", 1), lit("")
    )


def parse_headers(head: Column) -> Column:
    """Parse all headers, in order, into structs of lowercase ``name`` and ``value``, joining folded lines."""

    def parse_header_line(line: Column) -> Column:
        name = lower(substring_index(line, ":", 1))
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    unfolded = regexp_replace(head, r"\r\n[ \t]+", " ")
    return transform(
        regexp_extract_all(unfolded, lit(r"\n([^\s:]+:[^\r\n]*)"), 1), parse_header_line
    )
