"""A plain sequential CSV reader used by the tests as a brute-force reference.

It walks each file's lines in offset order, one character at a time, with
the same field rules as the Spark record rebuild.
"""

from __future__ import annotations

WS = "".join(chr(c) for c in range(0x21))


def read_file(lines: list[tuple[int, str]], header: str | None):
    """Records of one file: list of (first_offset, fields, first_line)."""
    out = []
    seen = set()
    inside = False
    fields: list[str] = []
    cur = ""
    start = None
    first_line = None
    for off, value in sorted(lines):
        if off in seen:
            continue
        seen.add(off)
        i = 0
        n = len(value)
        if not inside:
            if value.strip(WS) == "" or (header is not None and value.removeprefix("﻿") == header):
                continue
            start, first_line, fields, cur = off, value, [], ""
            quoted = False
            at_field_start = True
        else:
            cur += "\n"
            quoted = True
            at_field_start = False
        while True:
            if at_field_start:
                if i < n and value[i] == '"':
                    quoted, cur, at_field_start = True, "", False
                    i += 1
                    continue
                j = value.find(",", i)
                if j < 0:
                    fields.append(value[i:])
                    inside = False
                    break
                fields.append(value[i:j])
                i = j + 1
                continue
            # inside a quoted field
            if i >= n:
                inside = True
                break
            ch = value[i]
            if ch == '"':
                nxt = value[i + 1] if i + 1 < n else None
                if nxt == '"':
                    cur += '"'
                    i += 2
                elif nxt == ",":
                    fields.append(cur)
                    i += 2
                    at_field_start = True
                elif nxt is None:
                    fields.append(cur)
                    inside = False
                    break
                else:
                    cur += '"'
                    i += 1
            else:
                cur += ch
                i += 1
        if not inside:
            out.append((start, fields, first_line))
    if inside:
        fields.append(cur)
        out.append((start, fields, first_line))
    return out


def read_table_rows(rows, header: str | None):
    """Records of a line table given as (file_name, byte_offset, value) tuples."""
    by_file: dict[str, list[tuple[int, str]]] = {}
    for f, off, v in rows:
        by_file.setdefault(f, []).append((off, v))
    result = {}
    for f, lines in by_file.items():
        for start, fields, first in read_file(lines, header):
            result[(f, start)] = (fields, first)
    return result
