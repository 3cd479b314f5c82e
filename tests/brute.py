"""Plain-Python versions of the upload parsers, used to check the Spark jobs on small tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re

MEAS_COLS = ["eining_heiti", "tegund_maelingar", "sendandi_maelingar", "timi", "gildi_kwh", "notandi_heiti"]
STRICT_TIME = re.compile(r"\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?")
STRICT_DEC = re.compile(r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?")
ISO = re.compile(
    r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:[.,]\d+)?)?)?)?)?"
)


def file_lines(lines):
    """{file_id: [(line_no, text)]} of non-empty lines without trailing CR, in order."""
    out = {}
    seen = set()
    for fid, no, line in lines:
        if (fid, no) in seen:
            continue
        seen.add((fid, no))
        text = line[:-1] if line.endswith("\r") else line
        if text != "":
            out.setdefault(fid, []).append((no, text))
    for v in out.values():
        v.sort()
    return out


def csv_fields(text):
    return next(csv.reader(io.StringIO(text)))


def check_files(files, lines):
    fl = file_lines(lines)
    res = {}
    for fid, name, endpoint, mode, _ in files:
        if endpoint != "insert_measurements":
            continue
        ls = fl.get(fid, [])
        records = max(len(ls) - 1, 0)
        if mode not in ("single", "bulk", "fallback"):
            v = "bad_mode"
        elif not name.lower().endswith(".csv"):
            v = "bad_extension"
        else:
            names = sorted(ls[0][1].split(",")) if ls else None
            ok = names in (sorted(MEAS_COLS), sorted(MEAS_COLS[:5]))
            v = "accepted" if ok else "bad_header"
        res[fid] = (v, records)
    return res


def strict_time(cell):
    if cell is None or not STRICT_TIME.fullmatch(cell):
        return None
    t = cell.replace("T", " ")
    if len(t) == 10:
        t += " 00:00:00"
    elif len(t) == 16:
        t += ":00"
    m = re.match(r"(.*\.\d{6})\d+$", t)
    if m:
        t = m.group(1)
    try:
        return dt.datetime.fromisoformat(t)
    except ValueError:
        return None


def strict_decimal(cell):
    if cell is None:
        return None
    t = cell.strip(" \t\r\n")
    if not STRICT_DEC.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def parse_measurements(files, lines):
    checks = check_files(files, lines)
    fl = file_lines(lines)
    out = {}
    for fid, (verdict, _) in checks.items():
        if verdict != "accepted":
            continue
        ls = fl[fid]
        header = ls[0][1].split(",")
        for no, text in ls[1:]:
            f = csv_fields(text)
            if len(f) != len(header):
                out[(fid, no)] = ("bad_fields", None, None, None, None, None, None)
                continue
            cell = {h: (v if v != "" else None) for h, v in zip(header, f)}
            ts, kwh = strict_time(cell.get("timi")), strict_decimal(cell.get("gildi_kwh"))
            parse = "ok" if ts is not None and kwh is not None else "bad_cell"
            out[(fid, no)] = (
                parse,
                cell.get("eining_heiti"),
                cell.get("tegund_maelingar"),
                cell.get("sendandi_maelingar"),
                ts if parse == "ok" else None,
                kwh if parse == "ok" else None,
                cell.get("notandi_heiti"),
            )
    return out


def iso_time(cell):
    if cell is None:
        return None
    m = ISO.fullmatch(cell)
    if not m:
        return None
    d, hh, mi, ss, fr = m.groups()
    frac = (fr or "0")[:6].ljust(6, "0")
    try:
        return dt.datetime.fromisoformat(f"{d} {hh or '00'}:{mi or '00'}:{ss or '00'}.{frac}")
    except ValueError:
        return None


def py_float(cell):
    if cell is None:
        return None
    try:
        return float(cell)
    except ValueError:
        return None


def parse_tests(files, lines):
    fl = file_lines(lines)
    out = {}
    for fid, name, endpoint, mode, _ in files:
        if endpoint != "test-measurement-data":
            continue
        ls = fl.get(fid, [])
        if not ls:
            continue
        reader = csv.DictReader(io.StringIO("\n".join(t for _, t in ls)))
        for i, rec in enumerate(reader, start=1):
            t, v = rec.get("timi"), rec.get("value")
            ts, fv = iso_time(t), py_float(v)
            if ts is not None and fv is not None:
                out[(fid, i)] = (ts, fv)
    return out


def directory(units, users):
    """Accepted station per name (smallest id, its kind) and owner names, by the migration rules."""
    owners = {o for o in [u[4] for u in units] + [c[3] for c in users] if o is not None and len(o) <= 100}
    stations = {}
    for uid, name, kind, skind, owner, y, m, d, x, yy, link in units:
        if len(name) > 100 or skind is None or len(skind) > 100 or owner not in owners:
            continue
        if y is None or not 1 <= y <= 9999 or x is None or yy is None:
            continue
        try:
            dt.date(y, m or 1, d or 1)
        except ValueError:
            continue
        if name not in stations or uid < stations[name][0]:
            stations[name] = (uid, kind)
    return stations, owners


def resolve(parsed, stations, owners):
    out = {}
    for key, (parse, plant, kind, sender, ts, kwh, customer) in parsed.items():
        p = stations.get(plant) if plant is not None else None
        s = stations.get(sender) if sender is not None else None
        if parse == "bad_fields":
            st = "malformed"
        elif p is None:
            st = "no_plant"
        elif parse == "bad_cell":
            st = "malformed"
        elif p[1] != "virkjun":
            st = "constraint"
        elif kind == "Úttekt":
            if customer is None:
                st = "no_customer_name"
            elif customer not in owners:
                st = "unknown_customer"
            elif s is None:
                st = "unknown_sender"
            elif s[1] != "stod":
                st = "constraint"
            else:
                st = "ok"
        elif kind == "Innmötun":
            st = "unknown_sender" if s is None else ("constraint" if s[1] != "stod" else "ok")
        elif kind == "Framleiðsla":
            st = "ok" if sender in owners else "unknown_sender"
        else:
            st = "unknown_type"
        out[key] = st
    return out


def responses(files, checks, statuses):
    per = {}
    for (fid, _), st in statuses.items():
        n, ok, bad = per.get(fid, (0, 0, 0))
        per[fid] = (n + 1, ok + (st == "ok"), bad + (st in ("malformed", "constraint")))
    out = {}
    modes = {f[0]: f[3] for f in files}
    for fid, (verdict, _) in checks.items():
        mode = modes[fid]
        n, ok, bad = per.get(fid, (0, 0, 0))
        if verdict == "bad_mode":
            out[fid] = (mode, 422, None)
        elif verdict == "bad_extension":
            out[fid] = (mode, 400, None)
        elif mode == "single" and bad:
            out[fid] = (mode, 500, None)
        else:
            out[fid] = (mode, 200, n - bad if mode == "fallback" else ok)
    return out
