"""Sequential, in-memory dump and log parsers used as reference implementations for the parallel readers."""

from __future__ import annotations

import json


def _read_json_value(content: bytes, offset: int) -> bytes | None:
    try:
        return content[
            offset : json.JSONDecoder(parse_constant=int).raw_decode(
                content.decode("latin-1"), offset
            )[1]
        ]
    except ValueError:
        return None


def _skip_chars(content: bytes, offset: int, chars: bytes | None = b" \t\r\n") -> int:
    return len(content) - len(content[offset:].lstrip(chars))


def parse_dump_elements(content: bytes) -> tuple[list[tuple[int, bytes]], bool]:
    """Return each element's (offset, text) up to the first parse error, and whether the dump is a valid JSON array."""
    elements = []
    offset = _skip_chars(content, 0)
    separator = b"["
    is_valid_array = content.startswith(b"[", offset) and _read_json_value(
        content, offset
    ) == content.strip(b" \t\r\n")
    while content.startswith(separator, offset):
        offset = _skip_chars(content, offset + 1)
        if not (text := _read_json_value(content, offset)):
            break
        elements.append((offset, text))
        offset = _skip_chars(content, offset + len(text))
        separator = b","
    return elements, is_valid_array


def _find_next_page(content: bytes, offset: int) -> int | None:
    for start in range(offset, len(content)):
        text = content.startswith(b"{", start) and _read_json_value(content, start)
        if text and isinstance(json.loads(text.decode("latin-1")).get("trips"), list):
            return start
    return None


def log_records(
    content: bytes, skip_damage: bool = False
) -> list[tuple[str, int, bytes]]:
    """Return (kind, offset, text) for each record, including skipped corrupt ranges and any unparsed tail."""
    records, offset = [], 0
    while (offset := _skip_chars(content, offset, None)) < len(content):
        if content.startswith(b"ValueError", offset):
            records.append(("marker", offset, b"ValueError"))
        elif content.startswith(b"{", offset) and (
            text := _read_json_value(content, offset)
        ):
            records.append(("page", offset, text))
        elif skip_damage and (resume_offset := _find_next_page(content, offset)):
            records.append(("gap", offset, content[offset:resume_offset]))
        else:
            records.append(("torn", offset, content[offset:]))
        offset += len(records[-1][-1])
    return records
