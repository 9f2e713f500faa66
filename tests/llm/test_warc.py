"""Tests that parse and validate derived WARC records. The archive is synthetic, with deliberately malformed records."""

import base64
import gzip
import hashlib
import json
import time
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartway.llm.html_text import parse_page
from cartway.llm.warc import derive_records, read_warc, write_warc
from cartway.llm.warc_records import digest, format_record, parse_record

HTML_PAGE = """<!DOCTYPE html><html><head><title>Caf&eacute; menu</title><meta name="author" content='A > B'>
<style>p{margin:0}</style><script>var t="</p>";</script></head><body><!-- <p>hidden</p> -->
<h1>Thé &amp; more</h1><p>One <b>bo</b>ld
   word<br>1 < 2<p><a href=/next?a=1&amp;b=2 title="x>y">Next</a><img src="cup.png"></body></html>"""
EXPECTED_TEXT = "Café menu\nThé & more\nOne bold word\n1 < 2\nNext"


def response(name, body, *headers, **overrides):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Target-URI": f"https://example.com/{name}",
        "WARC-Date": "2020-02-02T02:02:02Z",
        "WARC-Block-Digest": digest(block),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
    }
    return format_record(fields | overrides, block)


HTML_CONTENT_TYPE = "Content-Type: text/html"
GZIPPED_PAGE = gzip.compress(HTML_PAGE.encode())
WARC_RECORDS = {
    "plain": response(
        "plain",
        HTML_PAGE.encode(),
        HTML_CONTENT_TYPE,
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
    ),
    "latin": response(
        "latin", HTML_PAGE.encode("latin-1"), f"{HTML_CONTENT_TYPE}; charset=ISO-8859-1"
    ),
    "packed": response(
        "packed",
        b"a\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n"
        % (GZIPPED_PAGE[:10], len(GZIPPED_PAGE) - 10, GZIPPED_PAGE[10:]),
        HTML_CONTENT_TYPE,
        "Transfer-Encoding: chunked",
        "Content-Encoding: gzip",
    ),
    "tampered": response(
        "tampered", HTML_PAGE.encode(), f"{HTML_CONTENT_TYPE}; charset=nonsense"
    ).replace(b"cup.png", b"mug.png"),
    "empty": response(
        "empty",
        b"",
        HTML_CONTENT_TYPE,
        **{"WARC-Block-Digest": None, "WARC-Payload-Digest": None},
    ),
    "long": response("long", b"<p>word</p>" * 200_000, HTML_CONTENT_TYPE),
    "nested": response(
        "nested", b"a\r\n\r\nWARC/1.0\r\nb\r\n\r\nWARC/1.1", "Content-Type: text/plain"
    ),
    "image": response("image", bytes(range(256)), "Content-Type: image/png"),
    "corrupt": response(
        "corrupt", b"\xff not zipped", HTML_CONTENT_TYPE, "Content-Encoding: gzip"
    ),
    "request": response("request", b"", **{"WARC-Type": "request"}),
}
MALFORMED_RECORDS = {
    "cut": WARC_RECORDS["plain"][:-40],
    "noise": b"\x00\x01",
    "blank": b"",
    "null": None,
}


def make_warc_df(spark, records):
    return spark.createDataFrame(
        [(*row, "extra") for row in records],
        "name string, record binary, problem string",
    )


@pytest.fixture(scope="module")
def derived(spark):
    rows = [
        *WARC_RECORDS.items(),
        *MALFORMED_RECORDS.items(),
        (None, WARC_RECORDS["plain"]),
    ]
    by_source = defaultdict(list)
    for row in derive_records(make_warc_df(spark, rows), keep=["name"]).collect():
        by_source[row.name].append(row)
    return by_source


def test_derived_records_reference_source_and_have_valid_digests(derived):
    for name, raw in WARC_RECORDS.items():
        source_fields = parse_record(raw).by_name()
        for row in derived[name]:
            record = parse_record(row.record)
            fields = record.by_name()
            assert format_record(dict(record.fields[:-1]), record.body) == row.record
            assert (
                fields["warc-refers-to"]
                == row.refers_to
                == source_fields["warc-record-id"]
                != row.record_id
            )
            assert (fields["warc-target-uri"], fields["warc-date"]) == (
                source_fields["warc-target-uri"],
                source_fields["warc-date"],
            )
            assert fields["warc-source-payload-digest"] == source_fields.get(
                "warc-payload-digest", digest(b"")
            )
            assert (
                base64.b32decode(fields["warc-block-digest"][5:])
                == hashlib.sha1(record.body).digest()
            )


def test_metadata_preserves_headers_and_references_conversion_record(derived):
    metadata, conversion = derived["plain"]
    envelope = json.loads(parse_record(metadata.record).body)["Envelope"]
    assert (
        envelope["Conversion-Record-ID"] == conversion.record_id != metadata.record_id
    )
    assert (
        list(map(tuple, envelope["WARC-Header-Metadata"]["Headers"]))
        == parse_record(WARC_RECORDS["plain"]).fields
    )
    assert envelope["HTTP-Response-Metadata"]["Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert envelope["HTML-Metadata"] == {
        "Title": "Café menu",
        "Metas": [{"name": "author", "content": "A > B"}],
        "Links": [
            {"path": "A@/href", "url": "/next?a=1&b=2"},
            {"path": "IMG@/src", "url": "cup.png"},
        ],
    }


def test_extracts_text_and_handles_edge_case_records(derived):
    texts = {
        name: parse_record(rows[1].record).body.decode()
        for name, rows in derived.items()
        if len(rows) == 2
    }
    assert texts == {
        **dict.fromkeys(["plain", "latin", "packed", "tampered", None], EXPECTED_TEXT),
        "empty": "",
        "long": "\n".join(["word"] * 200_000),
        "nested": "a\r\n\r\nWARC/1.0\r\nb\r\n\r\nWARC/1.1",
    }
    assert [
        derived[name][0].source_intact for name in ("plain", "tampered", "empty")
    ] == [True, False, None]
    assert [row.record for row in derived[None]] == [
        row.record for row in derived["plain"]
    ]
    assert [
        (row.warc_type, row.problem)
        for name in ("image", "corrupt", "request")
        for row in derived[name]
    ] == [
        ("metadata", None),
        ("metadata", "body is not valid gzip"),
    ]
    assert all(
        len(derived[name]) == 1
        and derived[name][0].problem
        and not derived[name][0].record
        for name in MALFORMED_RECORDS
    )


def test_handles_empty_input_and_rejects_column_name_collisions(spark):
    assert derive_records(make_warc_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="problem"):
        derive_records(make_warc_df(spark, []), keep=["problem"])


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_files_round_trip_byte_for_byte(spark, tmp_path, compression):
    write_warc(
        make_warc_df(spark, [*WARC_RECORDS.items(), ("null", None)]).repartition(2),
        str(tmp_path / "out"),
        compression,
    )
    assert Counter(
        row.record for row in read_warc(spark, str(tmp_path / "out")).collect()
    ) == Counter(WARC_RECORDS.values())


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "<a ",
                "href=",
                '"',
                "<!--",
                "<script",
                "</",
                "&#",
                "9",
                "p",
                " ",
            ]
        )
    )
)
def test_parse_page_handles_arbitrary_markup(fragments):
    assert len(parse_page("".join(fragments)).text) <= len("".join(fragments))


@pytest.mark.parametrize(
    "unclosed", ["<a ", "<!--", "<script>", '<a b="', "<a b= ", "<", "&#" + "9" * 5000]
)
def test_unclosed_markup_parses_in_linear_time(unclosed):
    start = time.process_time()
    parse_page(unclosed * (300_000 // len(unclosed)))
    assert time.process_time() - start < 5
