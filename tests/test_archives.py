"""Line parsing rules and archive decoding on made-up archives built in the test."""

import datetime as dt
import io
import zipfile

from cohortrank.sources.archives import archive_status, decode_archives, landed_dataset, malformed_lines, merge_headers, parsed_lines
from cohortrank.sources.delimited import parse_lines, split_fields


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            z.writestr(name, data)
    return buf.getvalue()


def test_parsing_rules():
    # Made-up Latin-1 file: a null marker, a short line, an extra field, a bad quote, an empty last field.
    text = "a;b;c\r\n1;Debêntures;NA\r\n2;short\r\n3;x;y;extra\r\n4;\"q\"z;w\r\n\r\n5;ok;\r\n6;\"x;y\";\"he said \"\"hi\"\"\"\n"
    out = list(parse_lines(io.BytesIO(text.encode("latin-1"))))
    rows = {no: v for kind, no, v in out if kind == "row"}
    drops = {no: v for kind, no, v in out if kind == "drop"}
    assert out[0] == ("header", 1, ["a", "b", "c"])
    assert rows == {2: ["1", "Debêntures", None], 3: ["2", "short", None], 7: ["5", "ok", None], 8: ["6", "x;y", 'he said "hi"']}
    assert drops == {4: "too_many_fields", 5: "bad_quote"}


def test_long_field_and_reason_order():
    long = "x" * 131_073
    text = f"a;b\n{long};1\n\"q\"z;{long}\n{long};1;2\nok;{'y' * 131_072}\n"
    out = list(parse_lines(io.BytesIO(text.encode("latin-1"))))
    assert [(k, n, v if k == "drop" else None) for k, n, v in out[1:]] == [
        ("drop", 2, "field_too_long"), ("drop", 3, "bad_quote"), ("drop", 4, "field_too_long"), ("row", 5, None)
    ]


def test_split_fields_keeps_blanks_and_quotes_inside():
    assert split_fields(" a ; b ;") == ([" a ", " b ", ""], None)
    assert split_fields('"a""b";c') == (['a"b', "c"], None)
    assert split_fields('"a" ;c') == (None, "bad_quote")


def test_merge_headers_keeps_relative_order():
    assert merge_headers([["A", "B", "C"], ["A", "B", "X", "C"], ["Z", "A"]]) == ["Z", "A", "B", "X", "C"]


def test_decode_statuses_and_landing(spark):
    good = "X;Y\r\n1;2\r\n3;4;5\r\n".encode("latin-1")
    later = "X;W;Y\r\n6;w;7\r\n".encode("latin-1")
    # Made-up archives: good, a second layout, two CSVs (first is read), no CSV, an HTML page, empty, truncated.
    archives = [
        (1, "cda", "202501", "a.zip", _zip([("LEIAME.txt", b"x"), ("data.CSV", good), ("other.csv", later)])),
        (2, "cda", "202507", "b.zip", _zip([("data.csv", later)])),
        (3, "cda", "202502", "c.zip", _zip([("notes.txt", b"x")])),
        (4, "cda", "202503", "d.zip", b"<html>error</html>"),
        (5, "cotas", "202501", "e.zip", b""),
        (6, "cda", "202504", "f.zip", _zip([("data.csv", good)])[:40]),
    ]
    rows = [(i, d, p, f, dt.datetime(2025, 1, 1), c) for i, d, p, f, c in archives]
    df = spark.createDataFrame(rows, "archive_id long, dataset string, period string, file_name string, fetched_at timestamp, content binary")
    decoded = decode_archives(df)
    st = {r["archive_id"]: r for r in archive_status(decoded).collect()}
    assert [st[i]["status"] for i in range(1, 7)] == ["ok", "ok", "no_csv", "unreadable", "unreadable", "unreadable"]
    assert (st[1]["member_name"], st[1]["member_bytes"], st[1]["n_lines"]) == ("data.CSV", len(good), 1)
    assert st[3]["readable"] and not st[4]["readable"]
    assert [(r["archive_id"], r["line_no"], r["reason"]) for r in malformed_lines(decoded).collect()] == [(1, 3, "too_many_fields")]
    landed = landed_dataset(decoded, "cda", "2026-01-12")
    assert landed.columns == ["X", "W", "Y", "period", "reference_date"]
    assert sorted(map(tuple, landed.collect())) == [("1", None, "2", "202501", "2026-01-12"), ("6", "w", "7", "202507", "2026-01-12")]
    lines = parsed_lines(decoded, "cda")
    assert sorted((r["archive_id"], r["line_no"]) for r in lines.collect()) == [(1, 2), (2, 2)]


def test_damaged_and_encrypted_archives_do_not_stop_the_others(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", "X;Y\n" + "".join(f"{i};{i * i}\n" for i in range(2000)))
    # Deliberately corrupted for the test: bytes in the compressed data, and the flag for encryption.
    damaged = bytearray(buf.getvalue())
    damaged[60:90] = b"\xff" * 30
    locked = bytearray(_zip([("a.csv", "X;Y\n1;2\n")]))
    locked[6] |= 1
    locked[locked.index(b"PK\x01\x02") + 8] |= 1
    rows = [(1, bytes(damaged)), (2, bytes(locked)), (3, _zip([("a.csv", "X;Y\n1;2\n")]))]
    table = spark.createDataFrame([(i, "cda", "202501", f"{i}.zip", dt.datetime(2025, 2, 1), c) for i, c in rows],
                                  "archive_id bigint, dataset string, period string, file_name string, fetched_at timestamp, content binary")
    assert {r["archive_id"]: r["status"] for r in archive_status(decode_archives(table)).collect()} == {1: "unreadable", 2: "unreadable", 3: "ok"}
