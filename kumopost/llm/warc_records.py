"""Serialize and parse WARC 1.1 records stored as gzip members."""

import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from kumopost.shipping import register_modules_by_value

register_modules_by_value(__name__)

_VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_GZIP_WBITS = 31


def serialize_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member with no timestamp, adding its length and block digest and omitting null fields."""
    computed_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}"
        for name, value in {**fields, **computed_fields}.items()
        if value is not None
    )
    return zlib.compress(
        b"".join((_VERSION, header.encode(), _END, block, _END)),
        compression_level,
        _GZIP_WBITS,
    )


def iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block. Raise ValueError on a corrupt record."""
    with gzip.open(stream) as reader:
        while version := reader.readline():
            fields = {}
            while line := reader.readline().rstrip(b"\r\n"):
                name, _, fields[name] = line.decode().partition(": ")
            block = reader.read(int(fields.get("Content-Length", 0)))
            digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
            if (
                version != _VERSION
                or reader.read(len(_END)) != _END
                or fields.get("WARC-Block-Digest") != digest
            ):
                raise ValueError(f"damaged WARC record {fields.get('WARC-Record-ID')}")
            yield fields, block
