"""Executor-side helpers for locating JSON records in a byte range of a file.

Spark's parsers do not expose byte offsets, so they cannot report record boundaries. These helpers only locate
records. Their contents are parsed later, in the JVM.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyarrow import NativeFile

from ridelake.operators.logs import FAILURE_MARKER

# Record kinds. TORN marks the unparseable remainder of a file; GAP marks corrupt bytes after which scanning resumes.
OBJECT = "object"
OTHER_VALUE = "value"
MARKER = "marker"
TORN = "torn"
GAP = "gap"

MAX_RECORD_BYTES = 1 << 30

_READ_BYTES = 1 << 20
# If parsing stops within this many bytes of the buffer's end, it may have hit a partially buffered literal or number.
_LOOKAHEAD = 16
_NO_END = sys.maxsize

_IS_STRUCTURAL = bytes(chr(byte) in '"[]{},' for byte in range(256))
_DEPTH_STEPS = np.array(
    [(chr(byte) in "[{") - (chr(byte) in "]}") for byte in range(256)], np.int8
)


class Record(NamedTuple):
    """A record starting at a byte ``offset`` in a file.

    ``keys`` is an object's key count, including duplicates. A gap has no ``data``, only a ``skipped`` byte count.
    """

    kind: str
    offset: int
    data: bytes = b""
    keys: int = 0
    skipped: int = 0


class StructuralIndex:
    """An index of the quotes, brackets and commas in a byte range that may or may not start inside a string."""

    def __init__(self, file: NativeFile, start: int, end: int) -> None:
        escape = b"\\" * _is_escaped(file, start)
        data = (
            (escape + file.read_at(end - start, start))
            .replace(b"\\\\", b"  ")
            .replace(b'\\"', b"  ")
        )
        positions = np.flatnonzero(np.frombuffer(data.translate(_IS_STRUCTURAL), bool))
        self._marks = np.frombuffer(data, np.uint8)[positions]
        self._offsets = positions + (start - len(escape))
        self._after_odd_quotes = np.logical_xor.accumulate(self._marks == ord('"'))

    def quotes(self) -> int:
        """Count the quotes that open or close a string."""
        return int(np.count_nonzero(self._marks == ord('"')))

    def depth_change(self, in_string: bool) -> int:
        """Return the net change in nesting depth, given whether the range starts inside a string."""
        return int(_DEPTH_STEPS[self._marks[self._after_odd_quotes == in_string]].sum())

    def first_boundary(
        self, layout: RecordLayout, in_string: bool, depth: int
    ) -> int | None:
        """Return the first boundary's offset given the initial state, or ``None`` if one record spans the range."""
        unquoted = self._after_odd_quotes == in_string
        deltas = _DEPTH_STEPS[self._marks[unquoted]]
        is_boundary = (self._marks[unquoted] == ord(layout.boundary)) & (
            depth + deltas.cumsum() - deltas == layout.depth
        )
        return next(map(int, self._offsets[unquoted][is_boundary]), None)


def _is_escaped(file: NativeFile, offset: int) -> bool:
    start = offset
    while start and file.read_at(1, start - 1) == b"\\":
        chunk = file.read_at(size := min(start, _READ_BYTES), start - size)
        start -= size - len(chunk.rstrip(b"\\"))
    return (offset - start) % 2 == 1


class Cursor:
    """Reads a file forward from ``offset`` up to byte ``size``, buffering little more than one record."""

    def __init__(self, file: NativeFile, offset: int, size: int, blanks: str) -> None:
        self.offset = offset
        self._file = file
        self._size = size
        # Decoding as Latin-1 maps each byte to one character without affecting JSON validity.
        self._text, self._text_offset = "", offset
        self._blanks = re.compile(f"[{blanks}]*")
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them.
        self._decoder = json.JSONDecoder(
            object_pairs_hook=len, parse_int=len, parse_constant=int
        )

    def peek(self, length: int = 1) -> str:
        """Skip whitespace and return the next ``length`` characters without consuming them."""
        while True:
            pos = self._blanks.match(self._text, self.offset - self._text_offset).end()
            self.offset = self._text_offset + pos
            if pos + length <= len(self._text) or not self._read_on():
                return self._text[pos : pos + length]

    def take(self, token: str) -> bool:
        """Consume ``token`` if it comes next, and return whether it matched."""
        matched = self.peek(len(token)) == token
        self.offset += len(token) * matched
        return matched

    def skip_to(self, char: str, end: int) -> bool:
        """Advance to the next occurrence of ``char``, and return whether it was found before ``end``."""
        while (pos := self._text.find(char, self.offset - self._text_offset)) < 0:
            self.offset = self._text_offset + len(self._text)
            if self.offset >= end or not self._read_on():
                return False
        self.offset = self._text_offset + pos
        return self.offset < end

    def value(self) -> Record | None:
        """Consume and return the next JSON value, or return ``None`` if it is incomplete or malformed."""
        is_object = self.peek() == "{"
        while True:
            pos = self.offset - self._text_offset
            try:
                key_count, end = self._decoder.raw_decode(self._text, pos)
            except json.JSONDecodeError as error:
                may_be_incomplete = error.pos + _LOOKAHEAD > len(
                    self._text
                ) or error.msg.startswith("Unterminated")
                if may_be_incomplete and self._read_on():
                    continue
                return None
            except (ValueError, RecursionError):
                return None
            if end + _LOOKAHEAD <= len(self._text) or not self._read_on():
                offset, data, self.offset = (
                    self.offset,
                    self._text[pos:end].encode("latin-1"),
                    self._text_offset + end,
                )
                return (
                    Record(OBJECT, offset, data, key_count)
                    if is_object
                    else Record(OTHER_VALUE, offset, data)
                )

    def _read_on(self) -> bool:
        buffer_end = self._text_offset + len(self._text)
        if buffer_end >= self._size:
            return False
        unread = self._text[self.offset - self._text_offset :]
        if len(unread) >= MAX_RECORD_BYTES:
            raise OverflowError(
                f"the record at byte {self.offset} is too long for one row"
            )
        if not (
            chunk := self._file.read_at(
                min(max(len(unread), _READ_BYTES), self._size - buffer_end), buffer_end
            )
        ):
            raise OSError(f"a file of {self._size} bytes has shrunk while it was read")
        self._text, self._text_offset = unread + chunk.decode("latin-1"), self.offset
        return True


def _iter_array_elements(cursor: Cursor, is_first: bool, end: int) -> Iterator[Record]:
    if not is_first and cursor.peek() == "," and cursor.offset >= end:
        return
    in_array = not is_first or cursor.take("[")
    expects_element = cursor.peek() != "]" if is_first else cursor.take(",")
    while in_array and expects_element and (element := cursor.value()):
        yield element
        if cursor.peek() == "," and cursor.offset >= end:
            return
        expects_element = cursor.take(",")
    if expects_element or not (in_array and cursor.take("]")) or cursor.peek():
        yield Record(TORN, cursor.offset)


def _iter_log_entries(cursor: Cursor, is_first: bool, end: int) -> Iterator[Record]:
    while (next_char := cursor.peek()) and not (
        next_char == "{" and cursor.offset >= end
    ):
        offset = cursor.offset
        if cursor.take(FAILURE_MARKER):
            yield Record(MARKER, offset, FAILURE_MARKER.encode())
        elif next_char == "{" and (page := cursor.value()):
            yield page
        else:
            yield Record(TORN, offset)
            return


def _iter_log_entries_and_gaps(
    cursor: Cursor, is_first: bool, end: int
) -> Iterator[Record]:
    while entry := next(_iter_log_entries(cursor, is_first, _NO_END), None):
        if entry.offset >= end and _has_trips_array(entry):
            cursor.offset = entry.offset
            return
        is_gap = entry.kind == TORN and _seek_page(cursor, _NO_END)
        yield (
            Record(GAP, entry.offset, skipped=cursor.offset - entry.offset)
            if is_gap
            else entry
        )


def _seek_page(cursor: Cursor, end: int) -> bool:
    """Advance to the next complete page with a ``trips`` array, and return whether one starts before ``end``."""
    while cursor.skip_to("{", end):
        start = cursor.offset
        if _has_trips_array(cursor.value()):
            cursor.offset = start
            return True
        cursor.offset = start + 1
    return False


def _has_trips_array(entry: Record | None) -> bool:
    if entry is None or b'"trips"' not in entry.data:
        return False
    return isinstance(
        json.loads(entry.data.decode("latin-1"), parse_int=len).get("trips"), list
    )


class RecordLayout(NamedTuple):
    """Describes how records are delimited. Byte ranges are split at a ``boundary`` character at nesting ``depth``.

    ``records`` reads from the start of a file or between two records, up to the first boundary at or past an end
    offset. Quote and bracket counts are unreliable after corrupt data, so a layout that recovers from corruption
    provides ``seek`` to find a record by its content alone, and splits only at such records.
    """

    records: Callable[[Cursor, bool, int], Iterator[Record]]
    boundary: str
    depth: int
    blanks: str
    seek: Callable[[Cursor, int], bool] | None = None


# A dump is a single JSON array; a response log concatenates objects and failure markers without separators.
JSON_LIST = RecordLayout(_iter_array_elements, boundary=",", depth=1, blanks=" \t\n\r")
RESPONSE_LOG = RecordLayout(
    _iter_log_entries, boundary="{", depth=0, blanks=" \t\n\r\f\v"
)
# A response log that a collector resumed appending to after being killed in the middle of a page.
INTERRUPTED_LOG = RESPONSE_LOG._replace(
    records=_iter_log_entries_and_gaps, seek=_seek_page
)
