"""Parsing of ARC and WARC web archives into records.

Both formats are a sequence of records, each with a header that declares the length of the block
that follows. They are stored uncompressed or as gzip members. Input rows have ``path`` and
``content`` columns, as produced by Spark's ``binaryFile`` source. Each file is parsed by one task,
which holds the whole file and a few records at a time in memory.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame

from stockloom.llm.batches import map_rows

# ARC record header patterns, by version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.*)"
)
_ARC_V2_FIELDS = rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\S+) (?P<file>\S+)"
_ARC_HEADER_SUFFIX = rb" (?P<length>\d{1,10})\r?\n"
_ARC_HEADER_PATTERNS = {
    b"1": re.compile(_ARC_HEADER_PREFIX + _ARC_HEADER_SUFFIX),
    b"2": re.compile(_ARC_HEADER_PREFIX + _ARC_V2_FIELDS + _ARC_HEADER_SUFFIX),
}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_PADDING = re.compile(rb"\0*")
_GZIP_CHUNK_BYTES = 4096

_RECORD_SCHEMA = (
    "path string, offset long, headers map<string, string>, "
    "http_headers binary, payload binary, error string"
)

# (offset in the decompressed file, headers, block, error message)
Record = tuple[int, dict[str, str] | None, bytes | None, str | None]
Parser = Callable[[BinaryIO], Iterator[Record]]


def read_arc(files: DataFrame) -> DataFrame:
    """Parse ARC version 1 or 2 files into one row per record, including version blocks.

    ``headers`` contains ``version``, ``url``, ``ip``, ``date``, ``content_type`` and ``length``.
    Version 2 adds ``status``, ``checksum``, ``location``, ``offset`` and ``file``. The block is
    split into ``http_headers`` (empty if there are none) and ``payload``.

    Corrupt data never fails the job and is never silently skipped: it produces a row with only
    ``path``, ``offset`` and ``error``, and parsing resumes at the next valid header or gzip member.
    Data that could not be decompressed counts as one byte in subsequent offsets. Null and empty
    files produce no records.
    """
    return map_rows(
        files.select("path", "content"),
        partial(_parse_files, _ArcParser),
        _RECORD_SCHEMA,
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Parse WARC files in the same way as :func:`read_arc`. Keys in ``headers`` are lowercased."""
    parse_partition = partial(_parse_files, lambda: _parse_warc_records)
    return map_rows(files.select("path", "content"), parse_partition, _RECORD_SCHEMA)


def _parse_files(
    new_parser: Callable[[], Parser], files: Iterator[tuple]
) -> Iterator[tuple]:
    for path, content in files:
        parse, error_reported = new_parser(), False
        is_gzipped = content and content.startswith(_GZIP_MAGIC)
        records = (
            _read_gzip_records(parse, content)
            if is_gzipped
            else parse(io.BytesIO(content))
        )
        for offset, headers, block, error in records:
            if error is None:
                yield path, offset, headers, *_split_http(block), None
            elif not error_reported:
                yield path, offset, None, None, None, error
            error_reported = error is not None


def _read_gzip_records(parse: Parser, content: bytes) -> Iterator[Record]:
    """Yield records from concatenated gzip members, with an error in place of each corrupt member.

    A member's checksum follows its data, so each record is buffered until the next one is read.
    """
    start, base_offset = 0, 0
    while start >= 0:
        compressed = io.BytesIO(content)
        compressed.seek(start)
        stream, pending = gzip.GzipFile(fileobj=compressed), []
        try:
            for offset, headers, block, error in parse(stream):
                if error is None:
                    yield from pending
                    pending = []
                # Only the first of several consecutive errors is reported.
                if len(pending) < 2:
                    pending.append((base_offset + offset, headers, block, error))
        except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
            valid_bytes, start = _skip_corrupt_member(content, start)
            is_truncated = isinstance(exc, EOFError) and start < 0
            yield from [
                record
                for record in pending
                if is_truncated or record[0] < base_offset + valid_bytes
            ]
            yield base_offset + stream.tell(), None, None, "damaged gzip data"
            base_offset += stream.tell() + 1
        else:
            yield from pending
            return


def _skip_corrupt_member(content: bytes, start: int) -> tuple[int, int]:
    """Scan from ``start`` past the first corrupt gzip member.

    Return the decompressed size of the valid members before it, and the offset of the next
    candidate member, or -1 if there is none.
    """
    valid_bytes = 0
    with suppress(zlib.error):
        while True:
            decompressor, pos, size = zlib.decompressobj(zlib.MAX_WBITS | 16), start, 0
            while not decompressor.eof and (
                chunk := content[pos : pos + _GZIP_CHUNK_BYTES]
            ):
                pos, size = pos + len(chunk), size + len(decompressor.decompress(chunk))
            if not decompressor.eof:
                break
            start = _GZIP_PADDING.match(
                content, pos - len(decompressor.unused_data)
            ).end()
            valid_bytes += size
    return valid_bytes, content.find(_GZIP_MAGIC, start + 1)


class _ArcParser:
    """Parser for one ARC file. Retains the version so parsing can resume after corrupt data."""

    def __init__(self):
        self._version = None

    def __call__(self, stream: BinaryIO) -> Iterator[Record]:
        for offset, line in _iter_header_lines(stream):
            is_file_header = line.startswith(b"filedesc://")
            # The version is unknown until the first block is read, but both header formats end
            # with the length.
            pattern = _ARC_HEADER_PATTERNS.get(
                b"1" if is_file_header else self._version
            )
            if not (match := pattern and pattern.fullmatch(line)):
                yield offset, None, None, (
                    "malformed header" if pattern else "no known ARC version"
                )
                continue
            block = stream.read(int(match["length"]))
            if is_file_header:
                self._version = block.partition(b" ")[0]
                match = (
                    _ARC_HEADER_PATTERNS.get(self._version, pattern).fullmatch(line)
                    or match
                )
            fields = {"version": self._version, **match.groupdict()}
            headers = {
                name: value.decode(errors="replace") for name, value in fields.items()
            }
            yield offset, headers, block, _check_truncation(block, headers["length"])


def _parse_warc_records(stream: BinaryIO) -> Iterator[Record]:
    for offset, line in _iter_header_lines(stream):
        headers, name = {}, ""
        while line.startswith(b"WARC/") and (
            field := stream.readline().rstrip(b"\r\n")
        ):
            text = field.decode(errors="replace")
            if name and text[0] in " \t":
                headers[name] += f" {text.strip()}"
            else:
                name = text.partition(":")[0].lower()
                headers[name] = text.partition(":")[2].strip()
        length = headers.get("content-length", "")
        if re.fullmatch("[0-9]{1,10}", length):
            block = stream.read(int(length))
            yield offset, headers, block, _check_truncation(block, length)
        else:
            yield offset, None, None, "malformed header"


def _iter_header_lines(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, line)`` for non-blank lines. The caller consumes the blocks in between."""
    while line := stream.readline():
        if not line.isspace():
            yield stream.tell() - len(line), line


def _check_truncation(block: bytes, declared_length: str) -> str | None:
    return "block shorter than declared" if len(block) < int(declared_length) else None


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )
