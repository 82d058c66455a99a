"""The CSV snapshot reader and the first load, against Python's csv module."""

import csv
import datetime as dt
import math
import re
import struct
from collections import Counter

import pytest

from flatlake.plans import loads
from flatlake.schemas import RESALE_RAW_COLUMNS
from tests.compare import _norm


def _num(text):
    if text is None:
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


def _whole(text):
    v = _num(text)
    if v is None or math.isnan(v) or v != math.floor(v):
        return None
    return int(v)


def brute_scan(lines):
    by_snap: dict = {}
    for sid, no, text in lines:
        by_snap.setdefault(sid, {})[no] = text
    out = []
    for sid, rows in by_snap.items():
        header = rows[0].rstrip("\r").lstrip("﻿").split(",")
        for no, text in rows.items():
            if no == 0:
                continue
            text = text[:-1] if text.endswith("\r") else text
            if text == "":
                continue
            fields = next(csv.reader([text]))
            rec = {name: (fields[i] if i < len(fields) and fields[i] != "" else None)
                   for i, name in enumerate(header)}
            row = []
            for c in RESALE_RAW_COLUMNS:
                v = rec.get(c)
                if c in ("floor_area_sqm", "resale_price"):
                    v = _num(v)
                elif c == "lease_commence_date":
                    v = _whole(v)
                row.append(v)
            out.append((sid, no, *row))
    return out


@pytest.fixture(scope="module")
def lines(duck):
    return duck.execute("SELECT snapshot_id, line_no, text FROM snapshot_lines").fetchall()


def test_csv_snapshot_scan_matches_csv_module(spark, sf_dir, lines):
    got = Counter(tuple(_norm(v) for v in r) for r in loads.csv_snapshot_scan(spark, sf_dir).collect())
    expected = Counter(tuple(_norm(v) for v in r) for r in brute_scan(lines))
    assert got == expected


def _f32(x):
    return None if x is None else struct.unpack("f", struct.pack("f", x))[0]


def test_first_load_keeps_closed_months(spark, sf_dir, lines, duck, tmp_path):
    towns = {t: (m, r) for t, m, r in duck.execute("SELECT * FROM town_classes").fetchall()}
    expected = []
    for _, _, month, town, ft, blk, st, sr, area, fm, lcd, rl, price in brute_scan(lines):
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", month or "")
        if not m or not 1 <= int(m.group(2)) <= 12:
            continue
        d = dt.date(int(m.group(1)), int(m.group(2)), 1)
        if d >= dt.date(2027, 1, 1):
            continue
        mat, reg = towns.get(town, ("Uncategorized", "Uncategorized"))
        expected.append((d, town, ft, blk, st, sr, _f32(area), fm, lcd, rl, _f32(price), mat, reg))
    got = loads.resale_first_load(spark, sf_dir, lake_root=str(tmp_path / "lake")).collect()
    assert Counter(tuple(_norm(v) for v in r) for r in got) == \
        Counter(tuple(_norm(v) for v in r) for r in expected)
    assert (tmp_path / "lake" / "resale" / "commits").exists()
    assert (tmp_path / "lake" / "resale" / "quarantine").exists()
