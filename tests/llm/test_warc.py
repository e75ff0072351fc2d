"""Test derived WARC records and archive read/write round trips.

The pages and crawl records are synthetic, and some are intentionally corrupted.
"""

import base64
import gzip
import hashlib
import json
import random

import pytest

from marketlens.llm.html_text import parse_html
from marketlens.llm.warc import derive_records, read_archives, write_archives
from marketlens.llm.warc_records import format_record, parse_record, split_archive
from marketlens.sources.tables import create_local_df
from tests.llm.corpora import (
    check_and_collect_rows,
    generate_words,
    add_conflicting_columns,
)

PAGE_HTML = (
    '<html><head><meta name=robots content="a>b"><title>Caf&eacute; menu</title>'
    '<script src="app.js">var p = "</p>";</script><style>p {}</style></head>'
    "<body><!-- <p>hidden --><h1>Soup  of\nthe <b>day</b></h1><p>1 < 2 &amp; crème<BR>"
    "<A HREF='/next?a=1&amp;b=2'>Next</A>"
)
EXPECTED_TEXT = "Café menu\nSoup of the day\n1 < 2 & crème\nNext"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_response_record(payload: bytes, *headers: str, **fields: str) -> bytes:
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload
    default_fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "<urn:uuid:00000000-0000-0000-0000-000000000001>",
        "WARC-Date": "2020-01-02T03:04:05Z",
        "WARC-Target-URI": "https://example.org/menu",
        "WARC-Payload-Digest": sha1(payload),
        "WARC-Block-Digest": sha1(block),
    }
    return format_record(
        default_fields
        | {name.replace("_", "-"): value for name, value in fields.items()},
        block,
    )


def make_records_df(spark, records):
    return create_local_df(spark, enumerate(records), "number int, record binary")


def test_derived_records_reference_source_response_and_preserve_headers(spark):
    source = make_response_record(
        PAGE_HTML.encode(),
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        WARC_IP_Address="192.0.2.1",
    )
    rows = derive_records(make_records_df(spark, [source])).collect()
    original, (metadata, conversion) = parse_record(source), (
        parse_record(row.record) for row in rows
    )

    for derived, warc_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert derived.get("WARC-Type") == warc_type
        assert derived.get("WARC-Refers-To") == original.get("WARC-Record-ID")
        assert derived.get("WARC-Target-URI") == "https://example.org/menu"
        assert derived.get("WARC-Block-Digest") == sha1(derived.body)
    assert (
        conversion.get("WARC-Concurrent-To") == rows[0].record_id != rows[1].record_id
    )
    assert conversion.body.decode() == EXPECTED_TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == original.fields
    assert http_metadata["Headers"] == {"Content-Type": "text/html", "Vary": ["a", "b"]}
    assert (
        http_metadata["Entity-Digest"]
        == rows[0].source_digest
        == sha1(PAGE_HTML.encode())
    )
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café menu", "Metas": [{"name": "robots", "content": "a>b"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "app.js"},
            {"path": "A@/href", "url": "/next?a=1&b=2", "text": "Next"},
        ],
    }


def test_decodes_chunking_compression_and_charsets(spark):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunked = b"".join(
        b"%x\r\n%s\r\n" % (len(chunk), chunk)
        for chunk in (compressed[:30], compressed[30:], b"")
    )
    sources = [
        make_response_record(
            chunked, "transfer-encoding: chunked", "Content-Encoding: gzip"
        ),
        make_response_record(
            PAGE_HTML.encode("latin-1"),
            "Content-Type: text/html;\r\n charset=ISO-8859-1",
        ),
        make_response_record(b"<meta charset='cp1252'>" + PAGE_HTML.encode("cp1252")),
        make_response_record(
            PAGE_HTML.encode("utf-16"), "Content-Type: text/html; charset=utf-8"
        ),
        make_response_record(
            EXPECTED_TEXT.encode(), "Content-Type: text/plain; charset=no-such"
        ),
    ]
    derived_df = derive_records(make_records_df(spark, sources))
    conversions = derived_df.filter("warc_type = 'conversion'").collect()
    assert [parse_record(row.record).body.decode() for row in conversions] == [
        EXPECTED_TEXT
    ] * len(sources)


def test_edge_case_records(spark):
    sources = [
        None,
        make_response_record(b"cut")[:-6],
        make_response_record(b"", WARC_Type="request"),
        make_response_record(b"\x89PNG", "Content-Type: image/png"),
        make_response_record(b"plain", "Content-Encoding: gzip"),
        make_response_record(
            b"", WARC_Payload_Digest=sha1(b"other"), WARC_Target_URI=""
        ),
    ]
    derived_df = derive_records(
        add_conflicting_columns(make_records_df(spark, sources), "problem")
    )
    assert check_and_collect_rows(
        derived_df, "number", "warc_type", "digest_ok", "problem"
    ) == [
        (0, None, None, "not a WARC record"),
        (1, None, None, "the block is cut short"),
        (3, "metadata", True, None),
        (4, "metadata", True, "the compressed payload is damaged or too large"),
        (5, "conversion", False, None),
        (5, "metadata", False, None),
    ]
    assert derive_records(make_records_df(spark, [])).collect() == []


def test_archives_round_trip(spark, tmp_path):
    large_record = make_response_record(
        b"<pre>\r\n\r\nWARC/1.1\r\n" + b"long " * 300_000
    )
    sources = [make_response_record(PAGE_HTML.encode())] * 2 + [large_record]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, sources)))
    (tmp_path / "b.warc").write_bytes(b"".join(sources))
    records_df = read_archives(spark, f"{tmp_path}/*.warc*")
    assert [
        row.record for row in records_df.orderBy("path", "position").collect()
    ] == sources * 2

    derived_df = derive_records(records_df)
    write_archives(derived_df, f"{tmp_path}/out")
    written = sorted(
        row.record for row in read_archives(spark, f"{tmp_path}/out").collect()
    )
    assert written == sorted(row.record for row in derived_df.collect())
    assert (len(written), len(set(written))) == (12, 4)


def test_reading_resumes_after_corrupt_data():
    valid = make_response_record(b"fine")
    assert list(split_archive(valid + b"noise\r\n" + valid)) == [
        valid,
        b"noise\r\n",
        valid,
    ]
    assert list(split_archive(gzip.compress(valid) + gzip.compress(valid)[:12])) == [
        valid,
        b"",
    ]


@pytest.mark.parametrize("damaged", [0, 2, 99])
def test_corrupt_byte_in_gzip_member_affects_only_its_record(damaged):
    sources = [make_response_record(b"page %d" % i) for i in range(100)]
    members = list(map(gzip.compress, sources))
    before = b"".join(members[:damaged])
    after = b"".join(members[damaged + 1 :])
    expected_with_loss = [*sources[:damaged], b"", *sources[damaged + 1 :]]
    for offset in range(len(members[damaged])):
        member = bytearray(members[damaged])
        member[offset] ^= 0x55
        assert list(split_archive(before + member + after + b"\0" * 9)) in (
            expected_with_loss,
            sources,
        )


def test_large_truncated_and_split_gzip_members():
    valid = make_response_record(b"fine")
    large = make_response_record(random.Random(1).randbytes(300_000))
    corrupted = bytearray(gzip.compress(large))
    corrupted[1000] ^= 1
    first, last = split_archive(bytes(corrupted) + gzip.compress(valid))
    assert len(first) < len(large) and last == valid
    assert list(split_archive(gzip.compress(valid * 3)[:-9])) == [valid, valid, b""]
    assert list(
        split_archive(gzip.compress(large[:999]) + gzip.compress(large[999:]))
    ) == [large]


def test_extracts_text_links_and_repeated_headers_from_random_pages(spark):
    rng, pages = random.Random(2), []
    for _ in range(60):
        lines = [" ".join(generate_words(rng, 5)) for _ in range(rng.randrange(1, 6))]
        body = "".join(
            f'<p><a href="/{line[:3]}">{line}</a><script>x<y</script>' for line in lines
        )
        cookies = [
            f"{word}=1; Expires=Wed, 21 Oct 2015" for word in generate_words(rng, 3)
        ]
        headers = [
            "Content-Encoding: gzip",
            *(f"Set-Cookie: {cookie}" for cookie in cookies),
        ]
        pages.append(
            (
                lines,
                cookies,
                make_response_record(gzip.compress(body.encode()), *headers),
            )
        )
    rows = derive_records(
        make_records_df(spark, [source for *_, source in pages])
    ).collect()
    bodies = {
        (row.number, row.warc_type): parse_record(row.record).body for row in rows
    }
    for i, (lines, cookies, _) in enumerate(pages):
        payload_metadata = json.loads(bodies[i, "metadata"])["Envelope"][
            "Payload-Metadata"
        ]
        http_metadata = payload_metadata["HTTP-Response-Metadata"]
        assert bodies[i, "conversion"].decode() == "\n".join(lines)
        assert http_metadata["Headers"]["Set-Cookie"] == cookies
        assert len(http_metadata["HTML-Metadata"]["Links"]) == len(lines)


@pytest.mark.parametrize(("largest", "derived"), [(None, 2), (5000, 2), (4999, 1)])
def test_rejects_payload_only_above_size_limit(spark, largest, derived):
    source = make_response_record(gzip.compress(b"a" * 5000), "Content-Encoding: gzip")
    assert derive_records(make_records_df(spark, [source]), largest).count() == derived


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<!--", "<script>", "<", "<title "]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    assert "start" in parse_html("start" + opening * 100_000).text
