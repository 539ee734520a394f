"""Binary file format for token datasets. All numbers are little-endian.

Record file: ``TOKREC2\\n`` and then blocks, with a ``SYNC`` marker after the header and each block. A block
contains its own ``uint64`` file offset and complete records, so a reader can start at any marker.
A record is framed as::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload

and its payload is ``int64 doc_id | bool has_id | uint8 bytes per token | the token ids``.

Index file: ``TOKIDX2\\n``, a ``uint64`` offset and length per framed record, and the sync marker.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

RECORDS_MAGIC = b"TOKREC2\n"
INDEX_MAGIC = b"TOKIDX2\n"

# Token ids cannot collide with this marker: two-byte ids are below 0xFFFF, and four-byte ids have a small high byte.
SYNC = bytes.fromhex("f1 e2 f3 e4 f5 e6 ff ff ff e7 f8 e9 fa eb fc ed")
BLOCK_BYTES = 128 << 10

_OFFSET = "<Q"
_LENGTH = "<Q"
_CHECKSUM = "<I"
_DOCUMENT = "<q?B"
_INDEX_ENTRY = "<QQ"
_HEADER_BYTES = struct.calcsize("<QI")
_FOOTER_BYTES = struct.calcsize(_CHECKSUM)
_MASK_DELTA = 0xA282EAD8


class CorruptFileError(ValueError):
    """Raised when a record or index file is truncated or corrupt."""


def masked_checksum(data: bytes) -> bytes:
    """Return a CRC-32 masked by a rotation and offset. A plain CRC is weak on data that contains checksums."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a record, using two bytes per token if all ids fit and four otherwise."""
    width = 2 if token_ids.max(initial=0) < 0xFFFF else 4
    payload = (
        struct.pack(_DOCUMENT, doc_id or 0, doc_id is not None, width)
        + token_ids.astype(f"<u{width}").tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def iter_file_segments(
    records: Iterable[bytes], target_file_bytes: int
) -> Iterator[tuple[int, str, int, bytes]]:
    """Split framed records into files, yielding the file number, kind, offset and bytes of each segment.

    Segments exclude their trailing sync marker. A file is closed after the block that brings it to
    at least ``target_file_bytes``.
    """
    file_number = 0
    offset = 0
    index = bytearray(INDEX_MAGIC)
    for block_records in _iter_record_blocks(
        records, min(BLOCK_BYTES, target_file_bytes)
    ):
        if not offset:
            yield file_number, "records", 0, RECORDS_MAGIC
            offset = len(RECORDS_MAGIC + SYNC)
        block = bytearray(struct.pack(_OFFSET, offset))
        for record in block_records:
            index += struct.pack(_INDEX_ENTRY, offset + len(block), len(record))
            block += record
        yield file_number, "records", offset, bytes(block)
        offset += len(block) + len(SYNC)
        if offset >= target_file_bytes:
            yield file_number, "index", 0, bytes(index)
            file_number = file_number + 1
            offset = 0
            index = bytearray(INDEX_MAGIC)
    if offset:
        yield file_number, "index", 0, bytes(index)


def read_record(content: bytes, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Return the doc id, token ids and framed length of the record at ``offset``. ``content`` may be a memory map."""
    header = content[offset : offset + _HEADER_BYTES]
    if len(header) < _HEADER_BYTES or header[-_FOOTER_BYTES:] != masked_checksum(
        header[:-_FOOTER_BYTES]
    ):
        raise CorruptFileError(
            f"The length of the record at offset {offset} fails its checksum"
        )
    end = offset + _HEADER_BYTES + struct.unpack_from(_LENGTH, header)[0]
    payload = content[offset + _HEADER_BYTES : end]
    if content[end : end + _FOOTER_BYTES] != masked_checksum(payload):
        raise CorruptFileError(
            f"The payload of the record at offset {offset} fails its checksum"
        )
    doc_id, has_id, width = struct.unpack_from(_DOCUMENT, payload)
    token_ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_DOCUMENT))
    return doc_id if has_id else None, token_ids, end + _FOOTER_BYTES - offset


def scan_block(block: bytes) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Yield the file offset, doc id and token ids of each record in a block, using only the length prefixes."""
    position = struct.calcsize(_OFFSET)
    if len(block) <= position:
        raise CorruptFileError("A block has no records")
    [block_offset] = struct.unpack_from(_OFFSET, block)
    while position < len(block):
        doc_id, token_ids, length = read_record(block, position)
        yield block_offset + position, doc_id, token_ids
        position += length


def scan_records(content: bytes) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Yield the offset, doc id and token ids of each record in a file. ``content`` may be a memory map."""
    _validate_header_and_footer(content, RECORDS_MAGIC + SYNC)
    offset = len(RECORDS_MAGIC + SYNC)
    while offset < len(content):
        block = content[offset : content.find(SYNC, offset)]
        if not block.startswith(struct.pack(_OFFSET, offset)):
            raise CorruptFileError(
                f"The block at offset {offset} does not belong there"
            )
        yield from scan_block(block)
        offset += len(block) + len(SYNC)


def read_index_entries(content: bytes) -> np.ndarray:
    """Parse an index file into one (offset, length) row per record."""
    _validate_header_and_footer(content, INDEX_MAGIC)
    return np.frombuffer(content[len(INDEX_MAGIC) : -len(SYNC)], "<i8").reshape(-1, 2)


def shuffled_records(
    content: bytes, index: bytes, seed: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each record's doc id and token ids in a seeded random order, using the index for random access."""
    for offset in (
        np.random.default_rng(seed)
        .permutation(read_index_entries(index)[:, 0])
        .tolist()
    ):
        yield read_record(content, offset)[:2]


def _iter_record_blocks(
    records: Iterable[bytes], block_bytes: int
) -> Iterator[list[bytes]]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += len(record)
        if buffered_bytes >= block_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _validate_header_and_footer(content: bytes, expected_header: bytes) -> None:
    if (
        content[: len(expected_header)] != expected_header
        or content[-len(SYNC) :] != SYNC
    ):
        raise CorruptFileError("The file is incomplete or of another kind")
