"""The line-based CSV parser against Python's csv module on made-up files."""

import csv
import io
import os

# Made-up landed files: quoted commas and line breaks, doubled quotes,
# CRLF ends, a byte-order mark, short and long records, empty fields.
FILES = {
    "a.csv": ['\ufeffname,age,note', 'Ada,41,"hello, world"', 'Bo,,"line one', 'line two"',
              '"Cy ""the"" Third",7', 'Di,8,x,extra', ',,'],
    "b.csv": ['"x","y"\r', '"1","2"\r', '"multi\r', 'line","z"\r', '"",""\r'],
    "c.csv": ['k'] + [f'"v{i}' if i % 3 == 0 else (f'w{i}"' if i % 3 == 1 else f"u{i}") for i in range(30)],
}


def brute_force(files):
    out = {}
    for name, lines in files.items():
        records = list(csv.reader(io.StringIO("\n".join(lines), newline="")))
        header = [h.removeprefix("\ufeff").removesuffix("\r") for h in records[0]]
        for i, rec in enumerate(records[1:], start=1):
            if rec and rec[-1].endswith("\r"):
                rec[-1] = rec[-1][:-1]
            for j, col in enumerate(header):
                value = rec[j] if j < len(rec) else None
                out[(name, i, j + 1)] = (col, value if value != "" else None)
    return out


def lines_frame(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_landed_files_match_python_csv(spark, medium):
    import duckdb

    from conform.plans.landing import read_landed_csv

    rows = duckdb.sql(f"select file_name, line from '{medium}/csv_lines.parquet' order by file_name, line_no").fetchall()
    files = {}
    for f, line in rows:
        files.setdefault(f, []).append(line)
    got = {(r.file_name, r.record_no, r.column_pos): (r.column_name, r.value)
           for r in read_landed_csv(spark, medium).collect()}
    assert got == brute_force(files)
