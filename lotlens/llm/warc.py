"""Derive a metadata record and a plain-text record from each response in a web archive (WARC, ISO 28500).

Both reference their response in ``WARC-Refers-To`` and keep its target URI and date. The metadata record
also keeps all WARC and HTTP headers and the digests of the response, and reports whether those digests match.
Record ids are derived from the response's id, so a retried task writes identical bytes. Nothing in this
module triggers a shuffle.
"""

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lotlens.llm.batches import CHUNK_BYTES, SMALL_BATCH_CONF
from lotlens.llm.frames import restore_columns, stash_columns
from lotlens.llm.html_text import ParsedPage, parse_html
from lotlens.sources import filesystem
from lotlens.sources.folders import arrow_reaches, open_root
from lotlens.workspace import map_concurrently, session_settings

Headers = Sequence[tuple[str, str]]
Item = TypeVar("Item")

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
# Bodies are decompressed in chunks of this size, each of which expands to about 4 MiB at most.
_DECOMPRESS_CHUNK_BYTES = 4 << 10
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 6

_TEXT_FIELDS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "block_digest",
    "payload_digest",
    "problem",
)
_DERIVED_SCHEMA = pa.schema(
    {**dict.fromkeys(_TEXT_FIELDS, pa.string()), "record": pa.binary()}
)


def _parse_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or an HTTP message into its start line, ordered headers and body."""
    head, *body = _BLANK_LINE.split(message, maxsplit=1)
    start_line, *lines = re.sub(
        r"\r?\n[ \t]++", " ", head.decode(errors="replace")
    ).split("\n")
    headers = [
        (name.strip(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    return start_line.strip(), headers, b"".join(body)


def _headers_to_dict(headers: Headers) -> dict[str, str]:
    return {name.lower(): value for name, value in reversed(headers)}


def _content_length(fields: dict[str, str]) -> int | None:
    return (
        int(fields["content-length"])
        if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
        else None
    )


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _verify_digest(expected: str | None, content: bytes) -> bool | None:
    """Return whether a base32 or hex digest matches ``content``, or None if it is missing or unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        offset = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(
    body: bytes, max_expansion: int | None
) -> tuple[bytes | None, str | None]:
    """Decompress a zlib stream or all gzip members, returning ``(content, None)`` or ``(None, error_code)``."""
    buffer, offset = io.BytesIO(), 0
    while not offset or body.startswith(_GZIP_MAGIC, offset):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        while not decompressor.eof and (
            chunk := body[offset : offset + _DECOMPRESS_CHUNK_BYTES]
        ):
            try:
                buffer.write(decompressor.decompress(chunk))
            except zlib.error:
                return None, "bad_encoding"
            if max_expansion and buffer.tell() > max_expansion * len(body):
                return None, "over_limit"
            offset += len(chunk) - len(decompressor.unused_data)
        if not decompressor.eof:
            return None, "bad_encoding"
    return buffer.getvalue(), None


def _parse_payload(
    payload: bytes, http_fields: dict[str, str], max_expansion: int | None
) -> tuple[ParsedPage | None, str | None]:
    """Extract the text of a payload, returning ``(page, None)`` or ``(None, error_code)``."""
    media_type = (
        http_fields.get("content-type", "text/html").partition(";")[0].strip().lower()
    )
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, "not_text"
    if http_fields.get("content-encoding", "").lower() not in ("", "identity"):
        payload, problem = _decompress(payload, max_expansion)
        if problem:
            return None, problem
    charset_match = _CHARSET.search(
        http_fields.get("content-type", "").encode()
    ) or _CHARSET.search(payload, 0, 1024)
    charset = (
        "utf-16"
        if payload.startswith((b"\xff\xfe", b"\xfe\xff"))
        else charset_match and charset_match[1].decode()
    )
    try:
        text = payload.decode(charset or "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = payload.decode(errors="replace")
    text = text.removeprefix("\ufeff")
    return parse_html(text) if media_type in _HTML_TYPES else ParsedPage(text), None


def _derive(record: bytes | None, max_expansion: int | None) -> list[dict]:
    version, warc_headers, remainder = _parse_message(record or b"")
    warc_fields = _headers_to_dict(warc_headers)
    length = _content_length(warc_fields)
    source_id = warc_fields.get("warc-record-id")
    target_uri = warc_fields.get("warc-target-uri")
    if not version.startswith("WARC/") or length is None or not source_id:
        return [{"problem": "not_a_record"}]
    if warc_fields.get("warc-type") != "response":
        return []

    block = remainder[:length]
    status, http_headers, body = (
        _parse_message(block) if block.startswith(b"HTTP/") else (None, [], block)
    )
    http_fields = _headers_to_dict(http_headers) if status else warc_fields
    payload = (
        _decode_chunked(body)
        if "chunked" in http_fields.get("transfer-encoding", "").lower()
        else body
    )
    page, problem = _parse_payload(payload, http_fields, max_expansion)
    expected_digest = warc_fields.get("warc-payload-digest")
    digest_checks = {
        "block": _verify_digest(warc_fields.get("warc-block-digest"), block),
        "payload": _verify_digest(expected_digest, payload)
        or _verify_digest(expected_digest, body),
    }
    if problem != "over_limit":
        problem = (
            "cut_off"
            if len(block) < length
            else "wrong_digest" if False in digest_checks.values() else problem
        )
    source_fields = {
        "refers_to": source_id,
        "target_uri": target_uri,
        "payload_digest": expected_digest or _digest(payload),
    }
    record_ids = {
        warc_type: f"<{uuid.uuid5(uuid.NAMESPACE_URL, source_id + warc_type).urn}>"
        for warc_type in ("metadata", "conversion")
    }

    def build_record(
        warc_type: str, content_type: str, content: str, concurrent_to: str | None
    ) -> dict:
        encoded = content.encode(errors="replace")
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_ids[warc_type],
            "WARC-Date": warc_fields.get("warc-date"),
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": _digest(encoded),
            "Content-Type": content_type,
            "Content-Length": str(len(encoded)),
        }
        header = "WARC/1.1\r\n" + "".join(
            f"{name}: {value}\r\n" for name, value in fields.items() if value
        )
        record_fields = {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "block_digest": fields["WARC-Block-Digest"],
        }
        return {
            **source_fields,
            **record_fields,
            "problem": problem,
            "record": b"".join([header.encode(), b"\r\n", encoded, b"\r\n\r\n"]),
        }

    metadata = {
        "warc_headers": warc_headers,
        "http_status": status,
        "http_headers": http_headers,
    }
    metadata |= {
        "payload_length": len(payload),
        "payload_digest": source_fields["payload_digest"],
    }
    metadata |= {"digests_verified": digest_checks, "problem": problem}
    if page is None:
        return [
            build_record("metadata", "application/json", json.dumps(metadata), None)
        ]
    metadata |= {"title": page.title, "links": page.links}
    return [
        build_record(
            "metadata",
            "application/json",
            json.dumps(metadata),
            record_ids["conversion"],
        ),
        build_record("conversion", "text/plain; charset=utf-8", page.text, None),
    ]


def derive_records(records: DataFrame, max_expansion: int | None = None) -> DataFrame:
    """Replace each response in the binary column ``record`` with its metadata and conversion records.

    Each output row has its ``warc_type``, ``record_id``, ``refers_to``, ``target_uri`` and ``block_digest``,
    plus the response's ``payload_digest``. Records of other types are dropped. ``problem`` is null
    or one of:

    - ``cut_off``, ``wrong_digest``: the response is truncated or corrupt, and is converted as far as possible.
    - ``not_text``, ``bad_encoding``: only a metadata record is emitted.
    - ``over_limit``: the body decompresses to more than ``max_expansion`` times its size, whether corrupt or
      not. Only a metadata record is emitted, and the response can be reprocessed without the limit.
    - ``not_a_record``: the bytes are null, empty or not a WARC record. One row is emitted, with all
      other derived columns null.

    By default there is no limit: a compressed body is fully decompressed in task memory, where it can
    expand to about 1,000 times its size. Results are flushed every few megabytes, so a task holds only
    one large body at a time. ``max_expansion`` guards against a decompression bomb exhausting that memory.

    An empty page produces an empty conversion record, duplicate responses produce duplicate derived
    records, and an empty input produces an empty result.
    """
    if max_expansion is not None and max_expansion < 1:
        raise ValueError("max_expansion must be at least 1, or None for no limit")

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = enumerate(response.as_py() for response in batch["response"])
            derived = (
                (row_index, fields)
                for row_index, response in responses
                for fields in _derive(response, max_expansion)
            )
            for chunk in _batch_by_size(derived, lambda pair: pair[1].get("record")):
                source_indices, fields = zip(*chunk)
                passthrough = batch.drop_columns("response").take(list(source_indices))
                derived_batch = pa.RecordBatch.from_pylist(
                    list(fields), _DERIVED_SCHEMA
                )
                yield pa.record_batch(
                    passthrough.columns + derived_batch.columns,
                    passthrough.schema.names + _DERIVED_SCHEMA.names,
                )

    record_col_index = [name.lower() for name in records.columns].index("record")
    input_df = stash_columns(records, response=F.col("record").cast("binary")).drop(
        f"_input_{record_col_index}"
    )
    schema = StructType(
        [*input_df.drop("response").schema, *from_arrow_schema(_DERIVED_SCHEMA)]
    )
    return restore_columns(
        input_df.mapInArrow(derive_partition, schema), records, *_DERIVED_SCHEMA.names
    )


def _batch_by_size(
    items: Iterable[Item], get_content: Callable[[Item], bytes | None]
) -> Iterator[list[Item]]:
    """Group ``items`` into batches, yielding each as soon as its total content size reaches ``CHUNK_BYTES``."""
    batch, n_bytes = [], 0
    for item in items:
        batch.append(item)
        n_bytes += len(get_content(item) or b"")
        if n_bytes >= CHUNK_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def _read_chunks(stream: io.BufferedIOBase, length: int) -> Iterator[bytes]:
    """Yield up to ``length`` bytes in chunks. A single read would allocate all of ``length``, even if it is wrong."""
    while chunk := stream.read(min(length, CHUNK_BYTES)):
        length -= len(chunk)
        yield chunk


def _iter_records(raw_stream: io.BufferedReader) -> Iterator[bytes | None]:
    stream = (
        gzip.GzipFile(fileobj=raw_stream)
        if raw_stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        else raw_stream
    )
    header_lines, is_resyncing = [], False
    try:
        for line in stream:
            if header_lines and not line.strip():
                header_lines.append(line)
                length = (
                    _content_length(
                        _headers_to_dict(_parse_message(b"".join(header_lines))[1])
                    )
                    or 0
                )
                yield b"".join(
                    [*header_lines, *_read_chunks(stream, length), b"\r\n\r\n"]
                )
                header_lines, is_resyncing = [], False
            elif header_lines or line.startswith(b"WARC/"):
                header_lines.append(line)
            elif line.strip() and not is_resyncing:
                is_resyncing = True
                yield None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
    else:
        yield from [None] * bool(header_lines)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``record`` from the plain or gzipped WARC files at ``path``, with its ``file_path``.

    Each task streams its files and buffers only a few complete records at a time. On a file system
    that Arrow cannot open, Spark loads the whole file instead, which must then be under 2 GB.
    Each malformed section, or the point where a file is truncated, produces one null record.
    """

    def open_file(path: str, content: bytes | None = None) -> io.BufferedReader:
        if content is not None:
            return io.BufferedReader(io.BytesIO(content))
        fs, fs_path = open_root(path)
        return io.BufferedReader(
            fs.open_input_stream(fs_path, compression=None), CHUNK_BYTES
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with open_file(**file) as stream:
                for records in _batch_by_size(
                    _iter_records(stream), lambda record: record
                ):
                    paths = [file["path"]] * len(records)
                    yield pa.record_batch(
                        {"file_path": paths, "record": pa.array(records, pa.binary())}
                    )

    files_df = spark.read.format("binaryFile").load(path)
    can_stream = all(
        arrow_reaches(file.path) for file in files_df.select("path").take(1)
    )
    files_df = (
        files_df.select("path") if can_stream else files_df.select("path", "content")
    )
    return files_df.mapInArrow(read_partition, "file_path string, record binary")


def _gzip_record(record: bytes) -> bytes:
    """Gzip ``record`` so the output ends in a zero byte. At 16 MiB or more, this may need an extra empty member."""
    member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write all non-null, non-empty ``record`` values to a new ``path``, as one WARC file per task.

    ``compression`` is ``gzip`` or ``none``. Each record is a separate gzip member, so that an
    index can store its offset and a reader can seek to it.
    """
    if compression not in ("gzip", "none"):
        raise ValueError(
            f"archives are compressed with 'gzip' or 'none', not {compression!r}"
        )

    def compress(batch: pa.Array) -> pa.Array:
        return pa.array([_gzip_record(record.as_py()) for record in batch], pa.binary())

    output_df, last_byte, suffix = (
        records.where("length(record) > 0").select("record"),
        "\n",
        ".warc",
    )
    if compression == "gzip":
        output_df = output_df.select(
            F.arrow_udf(compress, "binary")("record").alias("record")
        )
        last_byte, suffix = "\0", ".warc.gz"
    # The text writer passes bytes through unchanged, and restores each record's last byte as the line separator.
    spark = records.sparkSession
    with session_settings(spark, SMALL_BATCH_CONF):
        output_df.selectExpr(
            "string(substring(record, 1, length(record) - 1))"
        ).write.text(path, lineSep=last_byte)
    part_files = [name for name, *_ in filesystem.list_entry_stats(spark, path, ".txt")]
    map_concurrently(
        spark,
        lambda name: filesystem.move(spark, name, name.removesuffix(".txt") + suffix),
        part_files,
    )
