"""Compute record-aligned splits for CSV files of any size."""

import re
from typing import BinaryIO, NamedTuple

from orderlake.functions.csv_text import RECORD_PATTERN

# A record must fit in a single column value. A record this long indicates an unclosed quote.
MAX_RECORD_BYTES = 2**29

_RECORD_PATTERN = re.compile(RECORD_PATTERN.encode())


class FileSplit(NamedTuple):
    """A byte range. Readers prepend the file's first ``header_bytes`` to all but the first split."""

    start: int | None
    end: int | None
    header_bytes: int = 0
    records_before: int = 0


def compute_splits(stream: BinaryIO, split_bytes: int) -> list[FileSplit]:
    """Compute a file's splits in a single pass with bounded memory.

    The scan must start at the beginning of the file to tell which line breaks are inside quotes.
    For invalid UTF-8, return only the split that fails to decode. For an oversized record, return
    a single split with no byte range.
    """
    splits, start, record_count, header_bytes, buffer = [], 0, 0, 0, b""
    while True:
        if len(buffer) > MAX_RECORD_BYTES:
            return [FileSplit(None, None)]
        block = stream.read(max(split_bytes, len(buffer)))
        buffer += block
        record_offsets = [match.start() for match in _RECORD_PATTERN.finditer(buffer)]
        # The last record may continue in the next block.
        boundary = record_offsets.pop() if block and record_offsets else len(buffer)
        if boundary:
            split = FileSplit(
                start, start + boundary, header_bytes, max(record_count - 1, 0)
            )
            try:
                buffer[:boundary].decode()
            except UnicodeDecodeError:
                return [split]
            if not start and (header := _RECORD_PATTERN.match(buffer)):
                header_bytes = header.end()
            splits.append(split)
            start, record_count, buffer = (
                start + boundary,
                record_count + len(record_offsets),
                buffer[boundary:],
            )
        if not block:
            return splits
