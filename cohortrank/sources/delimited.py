"""Line parser for ';'-separated Latin-1 filing files (a per-line helper run inside Spark tasks).

Rules: line 1 is the header; lines end in CRLF or LF; blank lines are skipped.  A field
may be enclosed in double quotes, inside which ';' is literal and '""' is a quote.  A
line is dropped when a closing quote is followed by anything but ';' or the line end
(``bad_quote``), when a field exceeds 131,072 characters (``field_too_long``) or when
it has more fields than the header (``too_many_fields``), checked in that order.
Shorter lines are padded with null.  Missing-value markers become null; every other
field is kept exactly as written.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

MAX_FIELD_CHARS = 131_072

# Field texts read as missing values.
NULL_MARKERS = frozenset(
    [
        "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "#N/A", "#N/A N/A",
        "#NA", "<NA>", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
    ]
)

BAD_QUOTE = "bad_quote"
FIELD_TOO_LONG = "field_too_long"
TOO_MANY_FIELDS = "too_many_fields"


def split_fields(line: str) -> tuple[list[str] | None, str | None]:
    """Split one line into raw fields, or return (None, 'bad_quote')."""
    if '"' not in line:
        return line.split(";"), None
    fields: list[str] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            parts = []
            while True:
                k = line.find('"', j)
                if k < 0:
                    parts.append(line[j:])
                    i = n
                    break
                if k + 1 < n and line[k + 1] == '"':
                    parts.append(line[j : k + 1])
                    j = k + 2
                    continue
                parts.append(line[j:k])
                i = k + 1
                break
            fields.append("".join(parts))
            if i >= n:
                return fields, None
            if line[i] != ";":
                return None, BAD_QUOTE
            i += 1
        else:
            k = line.find(";", i)
            if k < 0:
                fields.append(line[i:])
                return fields, None
            fields.append(line[i:k])
            i = k + 1


def physical_lines(raw_lines: Iterable[bytes]) -> Iterator[tuple[int, str]]:
    """(line number, text) for each physical line, CRLF or LF removed, decoded as Latin-1."""
    for no, raw in enumerate(raw_lines, start=1):
        if raw.endswith(b"\n"):
            raw = raw[:-1]
        if raw.endswith(b"\r"):
            raw = raw[:-1]
        yield no, raw.decode("latin-1")


def _is_blank(fields: list[str]) -> bool:
    return len(fields) == 1 and not fields[0].strip()


def parse_lines(raw_lines: Iterable[bytes]) -> Iterator[tuple[str, int, object]]:
    """Parse a whole file.

    Yields ``("header", 1, names)`` first, then ``("row", line_no, values)`` for each
    surviving line (values padded to the header width, markers as None) and
    ``("drop", line_no, reason)`` for each dropped one.
    """
    header: list[str] | None = None
    for no, text in physical_lines(raw_lines):
        if header is None:
            fields, _ = split_fields(text)
            header = fields if fields is not None else text.split(";")
            yield "header", no, header
            continue
        if not text:
            continue
        fields, reason = split_fields(text)
        if reason is None and _is_blank(fields):
            continue
        if reason is None and any(len(f) > MAX_FIELD_CHARS for f in fields):
            reason = FIELD_TOO_LONG
        if reason is None and len(fields) > len(header):
            reason = TOO_MANY_FIELDS
        if reason is not None:
            yield "drop", no, reason
            continue
        values = [None if f in NULL_MARKERS else f for f in fields]
        values.extend([None] * (len(header) - len(values)))
        yield "row", no, values
