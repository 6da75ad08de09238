"""Serialization and parsing of the ``.warc.zst`` file format.

A file starts with a skippable Zstandard frame that holds a dictionary. Each record follows as one
frame compressed with that dictionary, which allows random access by offset while compressing about
as well as a solid archive.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1

import zstandard

ARCHIVE_SUFFIX = ".warc.zst"
# Matches archives that Spark has committed but the writer has not yet renamed.
PART_FILE_GLOB = "part-*.txt"
# Zstandard reserves sixteen magic numbers for skippable frames; WARC uses one for the dictionary.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
# Extension headers that preserve the page ids of the source table.
PAGE_ID_HEADER = "WARC-Page-ID"
REFERS_TO_PAGE_ID_HEADER = "WARC-Refers-To-Page-ID"

_FRAME_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap ``content`` in a Zstandard frame that decompressors skip."""
    return _FRAME_HEADER.pack(magic, len(content)) + content


def digest(data: bytes) -> str:
    """Return the digest of ``data`` in WARC header format, ``sha1:<base32>``."""
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def build_message_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the header of a WARC record or HTTP message, omitting fields that are None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the length and digest of its content block."""
    block_fields = {"WARC-Block-Digest": digest(block), "Content-Length": len(block)}
    return (
        build_message_header("WARC/1.1", {**fields, **block_fields})
        + block
        + _BLANK_LINE
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and content block."""
    fields, body = split_message(record)
    size = int(fields.get("content-length", -1))
    if not record.startswith(b"WARC/") or size < 0 or body[size:] != _BLANK_LINE:
        raise ValueError("a frame does not hold exactly one WARC record")
    return fields, body[:size]


def iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each record's frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        if len(archive) - offset < _FRAME_HEADER.size:
            raise ValueError(f"the frame at offset {offset} is cut short")
        start, (magic, size) = offset, _FRAME_HEADER.unpack_from(archive, offset)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            offset += _FRAME_HEADER.size + size
            if offset > len(archive):
                raise ValueError(f"the frame at offset {start} is cut short")
            if magic == DICTIONARY_MAGIC:
                decompressor = _create_decompressor(
                    bytes(archive[offset - size : offset])
                )
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not len(chunk := archive[offset : offset + _READ_BYTES]):
                raise ValueError(f"the frame at offset {start} is cut short")
            parts.append(frame.decompress(chunk))
            offset += len(chunk)
        offset -= len(frame.unused_data)
        yield start, offset - start, b"".join(parts)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )
