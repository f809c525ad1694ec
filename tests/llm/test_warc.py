"""Tests for derived WARC records and archive I/O. All responses, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from html.parser import HTMLParser

import pytest

from lotlens.llm.html_text import ParsedPage, parse_html
from lotlens.llm.warc import derive_records, read_archives, write_archives
from lotlens.operators.columns import literal_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE = b"""<!DOCTYPE html><title>A &amp; B</title><script>var t = "</p>";</script><!-- <p>hidden -->
<h1>Caf&eacute;</h1><p title="a > b">one <b>two</b>\n three<br>1 < 2 <A HREF='/next?a=1&amp;b=2'>more</a>"""


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(body, *http_headers, kind="response", digest=None):
    block = (
        "\r\n".join(
            ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"]), "", ""]
        ).encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{sha1(block)}>\r\n"
        f"WARC-Date: 2020-02-03T04:05:06Z\r\nWARC-Target-URI: https://example.org/é\r\nX-Note: folded\r\n\tline\r\n"
        f"WARC-Block-Digest: {digest or sha1(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def parse_record(record):
    warc_header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
    headers = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
        len(block),
        sha1(block),
    )
    return headers, block.decode()


def run_derive_records(spark, records):
    return derive_records(
        with_conflicting_columns(
            literal_table(spark, enumerate(records), "number int, record binary")
        )
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    source = response(
        PAGE, "Content-Type: text/html", "Set-Cookie: a=1", "Set-Cookie: b=2"
    )
    rows = run_derive_records(spark, [source, source]).collect()
    (metadata_headers, metadata), (conversion_headers, text) = parse_record(
        rows[0].record
    ), parse_record(rows[1].record)
    assert [row.record for row in rows[:2]] == [
        row.record for row in rows[2:]
    ] and rows[0].derived == "mine"
    assert text == "Café\none two three\n1 < 2 more"
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )

    metadata = json.loads(metadata)
    source_headers = dict(metadata["warc_headers"])
    assert (
        metadata_headers["WARC-Refers-To"]
        == conversion_headers["WARC-Refers-To"]
        == source_headers["WARC-Record-ID"]
    )
    assert (conversion_headers["WARC-Date"], conversion_headers["WARC-Target-URI"]) == (
        "2020-02-03T04:05:06Z",
        "https://example.org/é",
    )
    assert (
        source_headers["X-Note"] == "folded line"
        and source_headers["WARC-Block-Digest"].encode() in source
    )
    assert metadata["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2"],
    ]
    assert (metadata["payload_digest"], metadata["digests_verified"]["block"]) == (
        sha1(PAGE),
        True,
    )
    assert (metadata["title"], metadata["links"]) == ("A & B", ["/next?a=1&b=2"])


def test_handles_encodings_corrupt_records_and_edge_cases(spark):
    long_text = generate_text(0, 400_000)
    cases = [
        (
            response(b"caf\xe9", "Content-Type: text/html; charset=ISO-8859-1"),
            None,
            ["café"],
        ),
        (response("<meta charset=hex>é".encode()), None, ["é"]),
        (response("水".encode("utf-16")), None, ["水"]),
        (
            response(b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            None,
            ["abc"],
        ),
        (
            response(gzip.compress(b"packed"), "Content-Encoding: gzip"),
            None,
            ["packed"],
        ),
        (response(long_text.encode(), "Content-Type: text/plain"), None, [long_text]),
        (response(b""), None, [""]),
        (response(b"abc", digest=sha1(b"other")), "wrong_digest", ["abc"]),
        (response(b"abcdef")[:-7], "cut_off", ["abc"]),
        (response(b"not packed", "Content-Encoding: gzip"), "bad_encoding", []),
        (response(b"\x89PNG", "Content-Type: image/png"), "not_text", []),
        (None, "not_a_record", []),
        (b"\xff junk", "not_a_record", []),
    ]
    rows = run_derive_records(
        spark, [*(case[0] for case in cases), response(b"", kind="request")]
    ).collect()
    assert {row.number: row.problem for row in rows} == {
        index: case[1] for index, case in enumerate(cases)
    }
    texts = [
        (row.number, parse_record(row.record)[1])
        for row in rows
        if row.warc_type == "conversion"
    ]
    assert texts == [
        (index, text) for index, case in enumerate(cases) for text in case[2]
    ]
    assert run_derive_records(spark, []).collect() == []


def test_compressed_body_is_converted_without_truncation(spark):
    text = "a" * 3_000_000 + " end"
    compressed = gzip.compress(text.encode())
    assert len(text) > 900 * len(compressed)
    bodies = [
        compressed,
        zlib.compress(text.encode()),
        compressed + b"\r\n",
        compressed + gzip.compress(b" and more"),
    ]
    rows = run_derive_records(
        spark, [response(body, "Content-Encoding: gzip") for body in bodies]
    ).collect()
    assert [row.problem for row in rows] == [None] * 8
    assert [parse_record(row.record)[1] for row in rows[1::2]] == [
        text,
        text,
        text,
        text + " and more",
    ]


def test_distinguishes_bodies_over_max_expansion_from_corrupt_bodies(spark):
    compressed = gzip.compress(b"a" * 1_000)
    cases = [
        (compressed.ljust(100), None, None, ["metadata", "conversion"]),
        (compressed.ljust(99), None, "over_limit", ["metadata"]),
        (compressed, sha1(b"other"), "over_limit", ["metadata"]),
        (gzip.compress(b"abc")[:-4], None, "bad_encoding", ["metadata"]),
        (b"", None, "bad_encoding", ["metadata"]),
    ]
    responses = [
        response(body, "Content-Encoding: gzip", digest=digest)
        for body, digest, *_ in cases
    ]
    records_df = literal_table(spark, enumerate(responses), "number int, record binary")
    actual = [
        (row.number, row.problem, row.warc_type)
        for row in derive_records(records_df, max_expansion=10).collect()
    ]
    assert actual == [
        (index, case[2], warc_type)
        for index, case in enumerate(cases)
        for warc_type in case[3]
    ]
    retried_rows = (
        derive_records(records_df.filter("number IN (1, 2)"))
        .filter("warc_type = 'conversion'")
        .collect()
    )
    assert [row.problem for row in retried_rows] == [None, "wrong_digest"]
    assert {parse_record(row.record)[1] for row in retried_rows} == {"a" * 1_000}
    with pytest.raises(ValueError, match="at least 1"):
        derive_records(records_df, max_expansion=0)


@pytest.mark.parametrize("unit", ["<!--", "<script>", '<a b="', "<a ", "<", "&#1"])
def test_unclosed_markup_parses_in_linear_time(unit):
    assert parse_html(f"seen<p>{unit * 100_000}").text.startswith("seen")
    assert parse_html("&#" + "9" * 5_000) == ParsedPage("\ufffd")


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip_byte_for_byte(spark, tmp_path, compression):
    records = [
        response(bytes(range(256))),
        response(response(b"an archive in an archive")),
        response(b""),
    ]
    write_archives(
        literal_table(spark, zip([*records, None]), "record binary"),
        str(tmp_path / "out"),
        compression,
    )
    (tmp_path / "out" / "broken.warc.gz").write_bytes(
        gzip.compress(records[0]) + gzip.compress(records[1])[:40]
    )
    actual = collect_sorted_rows(read_archives(spark, str(tmp_path / "out")), "record")
    assert actual == [*zip(sorted([*records, records[0]])), (None,)]


def test_highly_compressed_record_is_read_without_truncation(spark, tmp_path):
    records = [response(b"a" * 5_000_000), response(b"next")]
    archive = b"".join(map(gzip.compress, records))
    assert len(records[0]) > 800 * len(archive)
    (tmp_path / "dense.warc.gz").write_bytes(archive)
    actual = [row.record for row in read_archives(spark, str(tmp_path)).collect()]
    assert [sha1(record or b"") for record in actual] == [*map(sha1, records)]


def test_archive_is_streamed_when_supported_with_fallback_for_other_filesystems(
    spark, tmp_path, configure
):
    (tmp_path / "a 50%.warc").write_bytes(response(b"one") + response(b"two"))
    expected = sorted(zip([response(b"one"), response(b"two")]))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./mount", tmp_path.as_uri()
    )
    assert (
        collect_sorted_rows(read_archives(spark, "viewfs://archives/mount"), "record")
        == expected
    )
    configure({"spark.sql.sources.binaryFile.maxLength": "1"})
    assert (
        collect_sorted_rows(read_archives(spark, str(tmp_path)), "record") == expected
    )


def test_batch_of_highly_compressed_bodies_is_fully_converted_and_stays_row_aligned(
    spark,
):
    headers = ("Content-Type: text/plain", "Content-Encoding: gzip")
    rows = [
        (size, response(gzip.compress(b"a" * size), *headers))
        for size in range(1_000_000, 3_000_000, 50_000)
    ]
    derived_df = derive_records(
        literal_table(spark, rows, "size int, record binary").coalesce(1)
    )
    actual = collect_sorted_rows(
        derived_df.filter("warc_type = 'conversion'").select("size", "block_digest")
    )
    assert actual == [(size, sha1(b"a" * size)) for size, _ in rows]


def test_extracted_words_match_stdlib_parser_on_random_pages(spark):
    class WordExtractor(HTMLParser):
        def __init__(self, page):
            super().__init__()
            self.words = []
            self.feed(page)

        def handle_data(self, data):
            self.words += [] if self.cdata_elem else data.split()

    rng = random.Random(0)
    templates = [
        "<p>{}</p>",
        "<script>{}<p></script>",
        "<!-- {} -->",
        '<a title="a>b">{} &lt; &#233;</a>',
        "<li>{}<br>",
    ]
    pages = [
        " ".join(
            template.format(generate_text(n, 5))
            for template in rng.choices(templates, k=n % 9)
        )
        for n in range(100)
    ]
    records_df = literal_table(
        spark,
        [(page, response(page.encode())) for page in pages],
        "page string, record binary",
    )
    derived_rows = derive_records(records_df).collect()
    assert len(derived_rows) == 2 * len(pages)
    for row in derived_rows:
        headers, content = parse_record(row.record)
        assert headers["WARC-Refers-To"].encode() in response(row.page.encode())
        assert row.payload_digest == sha1(row.page.encode())
        assert (
            row.warc_type == "metadata"
            or content.split() == WordExtractor(row.page).words
        )


def test_content_length_past_eof_returns_available_bytes(spark, tmp_path):
    record = b"WARC/1.1\r\nContent-Length: " + b"9" * 18 + b"\r\n\r\nshort"
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(record))
    assert collect_sorted_rows(read_archives(spark, str(tmp_path)), "record") == [
        (record + b"\r\n\r\n",)
    ]


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    sizes = [1, 300, 17 << 20, 2]
    records_df = literal_table(spark, zip(sizes), "size int").selectExpr(
        "binary(repeat('x', size)) AS record"
    )
    write_archives(records_df.coalesce(1), str(tmp_path / "out"))
    [archive] = (tmp_path / "out").glob("part-*.warc.gz")
    remaining, members = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert [member.count(b"x") for member in members if member] == sizes
    assert sum(map(len, members)) == sum(sizes)


def test_empty_records_write_empty_archive_and_unsupported_codec_raises(
    spark, tmp_path
):
    records_df = literal_table(spark, [(None,), (b"",)], "record binary")
    write_archives(records_df, str(tmp_path / "out"))
    assert collect_sorted_rows(read_archives(spark, str(tmp_path / "out"))) == []
    with pytest.raises(ValueError, match="not 'lz4'"):
        write_archives(records_df, str(tmp_path / "other"), "lz4")
