"""Derived records for web archives: from each stored response, its metadata and its plain text.

Both records point back to the response by its identifier, and carry its address, date and digest, so a text
can be traced to the exact bytes it was made from.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import text_slices

#: Elements whose content is no text of the page, and those that begin a new line.
_HIDDEN = ("script", "style", "noscript", "template", "svg", "iframe")
_BREAKS = frozenset(
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html li main nav ol option p pre section table td th title tr ul".split())

# A tag ends at the first > outside the quoted values of its attributes.
_MARKUP = re.compile(r"""<!--|<(?=[A-Za-z/!?])[!?/]?([A-Za-z][A-Za-z0-9]*)?+(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+>""")
_END = {name: re.compile(f"</{name}", re.IGNORECASE) for name in _HIDDEN}
_MARKED_UP = re.compile(r"text/html|[^;]*\bxml\b", re.IGNORECASE)
_PLAIN = re.compile(r"text/|application/(?:[^;]*\+)?json\b", re.IGNORECASE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9A-Fa-f]+)[^\r\n]*\r?\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9._:-]+)", re.IGNORECASE)


def page_text(html: str) -> str:
    """Visible text of a page, one line per block. Comments and elements that never close hide the rest."""
    parts, at = [], 0
    while match := _MARKUP.search(html, at):
        parts.append(html[at:match.start()])
        at = match.end()
        name = (match[1] or "").lower()
        if match[0] == "<!--":
            end = html.find("-->", at)
            at = len(html) if end < 0 else end + 3
        elif name == "svg" and match[0].endswith("/>"):
            continue  # a drawing without content; the other hidden elements cannot close themselves
        elif name in _END and match[0][1] != "/":
            end = _END[name].search(html, at)
            at = end.start() if end else len(html)
        elif name in _BREAKS:
            parts.append("\n")
    return _tidy(unescape("".join([*parts, html[at:]])))


def _tidy(text: str) -> str:
    """Lines that have a word, with single blanks between words."""
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.replace("\r", "\n").split("\n"))))


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, header fields in their order, and body of an HTTP response. A block that does not begin
    like one is all body."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = [line.split(":", 1) for line in lines if ":" in line]
    return status, [(name.strip(), value.strip()) for name, value in fields], body


def _without_chunks(body: bytes) -> bytes:
    """The data of a chunked body; a body that isn't chunked after all stays as it is."""
    parts, at = [], 0
    while size := _CHUNK_SIZE.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
    return b"".join(parts) if parts and at >= len(body) else body


def _inflated(body: bytes, encoding: str) -> bytes:
    """The uncompressed body. Archives often store it uncompressed already, though the header is still there; a body
    that was cut off gives its beginning. Encodings that Python cannot undo give nothing."""
    if encoding in ("gzip", "x-gzip", "deflate"):
        # Window sizes for a header of either kind, and for none.
        for window in (47, -15) if encoding == "deflate" or body[:2] == b"\x1f\x8b" else ():
            parts, rest = [], body
            try:
                while rest:
                    member = zlib.decompressobj(window)
                    parts.append(member.decompress(rest))
                    rest = member.unused_data
            except zlib.error:
                if not parts:
                    continue
            return b"".join(parts)
        return body
    return b"" if encoding in ("br", "zstd", "compress") else body


def response_text(fields: list[tuple[str, str]], body: bytes) -> str:
    """Text of a response: the visible text of a page, or the lines of plain text. Empty for images and other types."""
    header = {name.lower(): value for name, value in reversed(fields)}
    content_type = header.get("content-type", "")
    marked_up = not content_type or _MARKED_UP.match(content_type)
    if not marked_up and not _PLAIN.match(content_type):
        return ""
    if "chunked" in header.get("transfer-encoding", "").lower():
        body = _without_chunks(body)
    for encoding in reversed(header.get("content-encoding", "").lower().split(",")):
        body = _inflated(body, encoding.strip())
    text = _decoded(body, content_type)
    return page_text(text) if marked_up else _tidy(text)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _decoded(body: bytes, content_type: str) -> str:
    charset = _CHARSET.search(content_type)
    try:
        return body.decode(charset[1] if charset else "utf-8", errors="replace")
    except (LookupError, ValueError):
        return body.decode("utf-8", errors="replace")


def _record(kind: str, source: dict, content_type: str, block: bytes) -> dict:
    """A complete record. Its identifier follows from the source's, so a repeated run gives the same one."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']}')}>"
    own = digest(block)
    fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source["record_id"]),
              ("WARC-Target-URI", source["target_uri"]), ("WARC-Date", source["date"]), ("WARC-Block-Digest", own),
              ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in fields if value is not None)
    return {"record_type": kind, "record_id": record_id, "refers_to": source["record_id"], "target_uri": source["target_uri"],
            "date": source["date"], "source_digest": source["payload_digest"], "block_digest": own,
            "record": b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"}


def _one_line(value: str) -> str:
    return re.sub(r"\s*[\r\n]+\s*", " ", value) if "\n" in value or "\r" in value else value


def derive(source: dict) -> list[dict]:
    """The metadata record and the conversion record of one response."""
    status, fields, body = split_response(source["block"] or b"")
    source = source | {"payload_digest": source["payload_digest"] or digest(body)}
    text = response_text(fields, body)
    conversion = _record("conversion", source, "text/plain; charset=utf-8", text.encode())
    about = [("source-payload-digest", source["payload_digest"]), ("source-status", status or None),
             *((f"source-header-{name}", value) for name, value in fields), ("conversion-record", conversion["record_id"]),
             ("conversion-block-digest", conversion["block_digest"])]
    block = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in about if value is not None)
    metadata = _record("metadata", source, "application/warc-fields", block.encode())
    return [metadata | {"source_headers": fields, "text": None}, conversion | {"source_headers": fields, "text": text}]


DERIVED_SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, date string, source_digest string, "
                  "source_headers array<struct<name: string, value: string>>, block_digest string, text string, record binary")
_SOURCE = {"record_id": "string", "target_uri": "string", "date": "string", "payload_digest": "string", "block": "binary"}


def derived_records(responses: DataFrame) -> DataFrame:
    """Two rows per response: ``metadata`` and ``conversion``, each with its fields as columns and as the complete
    record in ``record``, ready to be appended to an archive file.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` (text), ``payload_digest`` (computed when NULL) and
    ``block``, the HTTP response as stored, chunked and compressed bodies included. A NULL or empty block, an image and the like
    give an empty text. Rows without a ``record_id`` have
    nothing to refer to and are left out; repeated rows give repeated records. Other columns are ignored.
    """
    columns = ["record_type", "record_id", "refers_to", "target_uri", "date", "source_digest", "source_headers", "block_digest",
               "text", "record"]
    pair = pa.struct([("name", pa.string()), ("value", pa.string())])
    types = {"record": pa.binary(), "source_headers": pa.list_(pair)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(4)):
                rows = [r for source in batch.slice(start, end - start).to_pylist() for r in derive(source)]
                for row in rows:
                    row["source_headers"] = [{"name": n, "value": v} for n, v in row["source_headers"]]
                yield pa.record_batch([pa.array([r[c] for r in rows], types.get(c, pa.string())) for c in columns], names=columns)

    return responses.select(*(F.col(n).cast(t).alias(n) for n, t in _SOURCE.items())).filter("record_id is not null").mapInArrow(
        build, DERIVED_SCHEMA)
