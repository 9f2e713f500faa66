"""Parse and serialise individual WARC records (ISO 28500) and the HTTP responses they contain."""

import base64
import codecs
import hashlib
import re
import zlib
from dataclasses import dataclass

BLANK_LINE = b"\r\n\r\n"
MAX_BODY_BYTES = 1 << 27
_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_RE = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}


class MalformedRecordError(ValueError):
    """Raised when a WARC record or its HTTP response cannot be parsed or decoded."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response: start line, header fields in original case and order, and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_message(raw: bytes, protocol: str) -> Message:
    """Parse a message of the given protocol, splitting headers from body at the first blank line."""
    header_end = _HEADER_END_RE.search(raw)
    if not header_end or not raw.startswith(f"{protocol}/".encode()):
        raise MalformedRecordError(f"no {protocol} header")
    first_line, *lines = _HEADER_FOLD_RE.sub(
        " ", raw[: header_end.start()].decode(errors="backslashreplace")
    ).split("\n")
    headers = [
        (name.strip(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    return Message(first_line.strip(), headers, raw[header_end.end() :])


def parse_record(raw: bytes) -> Message:
    """Parse a WARC record, truncating its body (the content block) to the declared Content-Length."""
    record = parse_message(raw, "WARC")
    length = declared_length(record)
    if len(record.body) < length:
        raise MalformedRecordError("block shorter than its Content-Length")
    return Message(record.first_line, record.fields, record.body[:length])


def declared_length(record: Message) -> int:
    """Return the block length from a WARC record's Content-Length header."""
    length = record.by_name().get("content-length", "")
    if not length.isdecimal() or len(length) > 18:
        raise MalformedRecordError("no Content-Length")
    return int(length)


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers without a value and adding Content-Length."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(declared_digest: str | None, data: bytes) -> bool | None:
    """Verify a hex or Base32 digest; return ``None`` if it is missing or its algorithm is unsupported."""
    algorithm, _, expected = (
        (declared_digest or "").lower().replace("-", "").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(response: Message) -> str:
    """Decode an HTTP response body to text, handling chunked encoding, compression and charset."""
    headers, body = response.by_name(), response.body
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    compression = headers.get("content-encoding", "").lower()
    if compression not in ("", "identity"):
        body = _decompress(body, compression)
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if body.startswith(bom):
            return body.decode(encoding, "replace")
    charset_match = _CHARSET_RE.search(
        headers.get("content-type", "").encode()
    ) or _CHARSET_RE.search(body, 0, 1024)
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers de-chunk the body but keep the header; such a body is returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE_RE.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress(body: bytes, compression: str) -> bytes:
    if compression not in ("gzip", "x-gzip", "deflate"):
        raise MalformedRecordError(f"unsupported Content-Encoding {compression}")
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(
                body, MAX_BODY_BYTES + 1
            )
        except zlib.error:
            continue
        if len(decompressed) > MAX_BODY_BYTES:
            raise MalformedRecordError(f"body inflates to over {MAX_BODY_BYTES} bytes")
        return decompressed
    raise MalformedRecordError(f"body is not valid {compression}")
