"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_COPY_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_GZIP = 16 + zlib.MAX_WBITS


class WarcError(ValueError):
    """Raised when the input is not a valid WARC record."""


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting header fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next header's raw bytes and its fields keyed by lower-case name, or None at EOF."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcError("A record doesn't start with a WARC version.")
    header, fields, name = bytearray(line), {}, ""
    while line.strip():
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line.endswith(b"\n") or len(header) > _MAX_HEADER_BYTES:
            raise WarcError("A header doesn't end.")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
        elif ":" in text:
            name, value = text.split(":", 1)
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise WarcError("A record has no Content-Length.")
    return bytes(header), fields


def members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) for each record of an uncompressed stream, buffering one member at a time."""
    while parsed_header := read_header(stream):
        header, fields = parsed_header
        compressor = zlib.compressobj(compression_level, wbits=_GZIP)
        remaining_bytes = int(fields["content-length"])
        compressed_chunks = [compressor.compress(header)]
        while remaining_bytes:
            chunk = stream.read(min(remaining_bytes, _COPY_BYTES))
            if not chunk:
                raise WarcError("A record is cut off.")
            compressed_chunks.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [*compressed_chunks, compressor.compress(_BLANK_LINE), compressor.flush()]
        )


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Return the body if the block is an HTTP message, otherwise the whole block."""
    return (
        block.partition(_BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )
