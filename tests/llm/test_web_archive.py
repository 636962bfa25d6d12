"""Derived archive records. All responses are made up."""

import base64
import gzip
import hashlib
import random
import zlib
from html.parser import HTMLParser

from ledgerline.llm.web_archive import derived_records, page_text, response_text, split_response

SCHEMA = "record_id string, target_uri string, date string, payload_digest string, block binary, text string"
HTML = "<html><head><title>T &amp; t</title><style>p{}</style></head><body><p>Gr&uuml;n<br>x&#8364;<script>var a='<p>';</script><b>b</b></p>"


def test_records_point_to_their_source(spark):
    body = HTML.encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Note:  kept \r\n\r\n" + body
    rows = [("<urn:a>", "http://a/", "2024-01-01T00:00:00Z", None, bytearray(block), "x"), ("<urn:b>", None, None, "sha1:GIVEN", None, None),
            (None, "http://c/", None, None, bytearray(b"x"), None)]
    records = {(r["refers_to"], r["record_type"]): r for r in derived_records(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(records) == 4
    text, about = records["<urn:a>", "conversion"], records["<urn:a>", "metadata"]
    assert text["text"] == "T & t\nGrün\nx€b"
    assert text["source_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode() == about["source_digest"]
    head, _, rest = bytes(text["record"]).partition(b"\r\n\r\n")
    assert rest == text["text"].encode() + b"\r\n\r\n" and b"WARC-Refers-To: <urn:a>" in head
    assert f"Content-Length: {len(text['text'].encode())}".encode() in head
    assert b"source-header-X-Note: kept" in bytes(about["record"]) and text["record_id"].encode() in bytes(about["record"])
    assert records["<urn:b>", "conversion"]["text"] == "" and records["<urn:b>", "metadata"]["source_digest"] == "sha1:GIVEN"
    assert derived_records(spark.createDataFrame([], SCHEMA)).collect() == []


def test_broken_markup():
    assert page_text("a<!-- no end <p>b") == "a"
    assert page_text("a < b <i>c</i> <script>x") == "a < b c"
    assert page_text("<" * 200_000 + "a" * 200_000) is not None
    assert split_response(b"plain") == ("", [], b"plain")


def test_text_beside_empty_drawings_and_bare_signs():
    assert page_text('a <svg width="1"/>b<svg><text>hidden</text></svg> c <SVG /> d') == "a b c d"
    assert page_text("x < 5 and y > 3, <b>z</b> <3 >") == "x < 5 and y > 3, z <3 >"
    assert page_text("a<script src='x'/>hidden</script>b<!DOCTYPE html><?xml?></ p>c") == "abc"


class Visible(HTMLParser):
    """Text outside scripts and styles, by the standard library's parser."""

    def __init__(self, html):
        super().__init__()
        self.parts, self.hidden = [], False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        self.hidden |= tag in ("script", "style")

    def handle_endtag(self, tag):
        self.hidden &= tag not in ("script", "style")

    def handle_data(self, data):
        self.parts += [] if self.hidden else [data]


def test_page_text_equals_the_html_parser():
    rng = random.Random(2)
    parts = ["word ", "x &lt; y ", "caf&eacute; ", '<img alt="x > y" src=1>', "<a title='x<y' href=1>link</a> ", "<p class=a=b>", "<br/>", "it's ",
             "<script>if (a<b) c('</p>')</script>", "<!-- no > text -->", '<a href="?a=1&b=2" it\'s>', "</a>", "<style>p > a {}</style>", "<td data-x = '>' >"]
    for _ in range(400):
        html = "".join(rng.choice(parts) for _ in range(rng.randrange(20)))
        assert "".join(page_text(html).split()) == "".join("".join(Visible(html).parts).split()), html


def test_bodies_as_sent():
    page = "<p>Grüße</p> <b>one</b> two".encode()
    chunked = lambda data: b"".join(b"%x;note=1\r\n%b\r\n" % (len(data[i:i + 7]), data[i:i + 7]) for i in range(0, len(data), 7)) + b"0\r\n\r\n"
    packed = gzip.compress(page[:9]) + gzip.compress(page[9:])
    raw = zlib.compressobj(wbits=-15)
    html = ("Content-Type", "text/html; charset=utf-8")
    expected = "Grüße\none two"
    for fields, body in [([], page), ([html], page), ([("Transfer-Encoding", "chunked")], chunked(page)), ([("Transfer-Encoding", "chunked")], page),
                         ([html, ("Content-Encoding", "gzip")], packed), ([("content-encoding", "gzip")], page),
                         ([("Content-Encoding", "deflate")], zlib.compress(page)), ([("Content-Encoding", "deflate")], raw.compress(page) + raw.flush()),
                         ([("Content-Encoding", "gzip"), ("Transfer-Encoding", "chunked")], chunked(packed))]:
        assert response_text(fields, body) == expected, fields
    assert response_text([("Content-Type", "text/plain")], b"a  <b>\r\n\r\nc") == "a <b>\nc"
    assert response_text([("Content-Type", "application/json")], b'{"a": "<p>"}') == '{"a": "<p>"}'
    assert response_text([("Content-Type", "image/png")], page) == "" and response_text([("Content-Encoding", "br")], page) == ""
    assert response_text([("Content-Encoding", "gzip")], gzip.compress(page * 50)[:60]).startswith("Grüße")
