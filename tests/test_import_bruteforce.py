"""The CSV import against a line-by-line Python version built on the csv module."""

import csv
import math
import os
import re

import pytest

from fleetpulse.sources import csv_import
from fleetpulse.sources.tables import read_table

COLS = ("timestamp", "pressure", "temperature", "flow_rate", "vibration", "humidity", "compressor_status")
NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _split(text):
    return next(csv.reader([text], quotechar='"', doublequote=True, strict=False)) if text else [""]


def brute_force(rows):
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    accepted, rejected = {}, {}
    for f, lines in files.items():
        header = None
        for n, line in sorted(lines):
            t = line[1:] if line.startswith("﻿") else line
            t = t[:-1] if t.endswith("\r") else t
            if n == 1:
                header = [h.strip() for h in _split(t)]
                continue
            if t == "":
                continue
            if header is None or not all(c in header for c in COLS):
                rejected[(f, n)] = "header"
                continue
            fields = _split(t)
            if len(fields) != len(header):
                rejected[(f, n)] = "fields"
                continue
            values, ok = {}, True
            for c in COLS[1:6]:
                v = fields[header.index(c)].strip()
                if v == "" or v.lower() == "nan":
                    values[c] = None
                elif NUM.match(v):
                    values[c] = float(v)
                else:
                    ok = False
            v = fields[header.index("compressor_status")].strip()
            if v == "":
                values["compressor_status"] = None
            elif NUM.match(v) and float(v) == math.floor(float(v)):
                values["compressor_status"] = int(float(v))
            else:
                ok = False
            if ok:
                accepted[(f, n)] = values
            else:
                rejected[(f, n)] = "value"
    return accepted, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_import_matches_brute_force(spark, data_dir, folder):
    lines = read_table(spark, os.path.join(data_dir, folder), "import_lines")
    rows = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    want_acc, want_rej = brute_force(rows)
    got_rej = {(r.file_name, r.line_no): r.reason for r in csv_import.import_rejects(lines).collect()}
    assert got_rej == want_rej
    got = {(r.file_name, r.line_no): r for r in csv_import.import_readings(lines, 0).collect()}
    assert set(got) == set(want_acc)
    for k, values in want_acc.items():
        for c, v in values.items():
            g = got[k][c]
            assert (g is None and v is None) or (g is not None and v is not None and math.isclose(g, v)), (k, c, g, v)
    # ids follow file, then line order, densely from 1
    order = sorted(got)
    assert [got[k].id for k in order] == list(range(1, len(order) + 1))
