"""Plain-Python restatements of the text parsers, used as test oracles.

They walk the lines one by one, the obvious way, so that the distributed
Spark versions can be checked against them on the same input.
"""

from __future__ import annotations

import datetime
import math
import re

CSV_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume"]
_DATE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
_DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_INT = re.compile(r"[+-]?[0-9]+")


def _clean(line: str) -> str:
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _fields(line: str) -> list[str]:
    return [f.strip(" ") for f in _clean(line).split(",")]


def parse_csv(rows: list[tuple[str, int, str]]):
    """(scanned rows, rejected rows) from (file_name, line_no, line) tuples."""
    files: dict[str, dict[int, str]] = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    scanned, rejected = [], []
    for f, lines in files.items():
        header = _fields(lines[1]) if 1 in lines else []
        ok_header = (len(header) == 7 and len(set(header)) == 7
                     and all(c in header for c in CSV_COLUMNS))
        at = {c: header.index(c) for c in CSV_COLUMNS} if ok_header else None
        symbol = f.split("/")[-1].split("_")[0]
        for n, line in sorted(lines.items()):
            if n == 1:
                continue
            if _clean(line).strip(" ") == "":
                continue
            row = _parse_row(_fields(line), at)
            if row is None:
                rejected.append((f, n, line))
            else:
                scanned.append((f, n, symbol) + row)
    return scanned, rejected


def _parse_row(fields: list[str], at):
    if at is None or len(fields) != 7:
        return None
    d = fields[at["Date"]]
    if not _DATE.fullmatch(d):
        return None
    y, m, dd = (int(x) for x in d.split("-"))
    try:
        date = datetime.date(y, m, dd)
    except ValueError:
        return None
    out = [date]
    for c in CSV_COLUMNS[1:]:
        t = fields[at[c]]
        if t == "":
            out.append(None)
        elif c == "Volume":
            if not _INT.fullmatch(t) or not -2**63 <= int(t) < 2**63:
                return None
            out.append(int(t))
        else:
            if not _DEC.fullmatch(t):
                return None
            out.append(float(t))
    return tuple(out)


_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:nan|inf)"
_START = re.compile(r"Epoch ([0-9]+):")
_COST = re.compile(rf"Cost=({_NUM}).*?, LearningRate=({_NUM})")


def _num(t: str) -> float:
    return float(t)


def parse_logs(rows: list[tuple[str, int, str]]):
    """Counted records (log_file, epoch, cost, learning_rate) of (log_file, line_no, line)."""
    return [record for record, _ in parse_log_texts(rows)]


def parse_log_texts(rows: list[tuple[str, int, str]]):
    """Counted records as ``parse_logs`` returns them, each with its joined text."""
    files: dict[str, list[tuple[int, str]]] = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    out = []
    for f, lines in files.items():
        lines.sort()
        i = 0
        while i < len(lines):
            line = lines[i][1]
            m = _START.match(line)
            if not m:
                i += 1
                continue
            parts = [line]
            j = i + 1
            while j < len(lines) and lines[j][1].startswith(" "):
                parts.append(lines[j][1])
                j += 1
            text = " ".join(parts)
            c = _COST.search(text)
            if c:
                out.append(((f, int(m.group(1)), _num(c.group(1)), _num(c.group(2))), text))
            i = j
    return out


def last_models(rows: list[tuple[str, int, str]]):
    """(log_file, epoch, weights, bias, last_cost) per run, by replaying its steps one by one."""
    runs: dict[str, list] = {}
    for (f, epoch, cost, _), text in parse_log_texts(rows):
        w, b = re.search(r"w=\[([^\]]+)\]", text), re.search(rf", b=({_NUM})", text)
        if w and b:
            runs.setdefault(f, []).append((epoch, [float(x) for x in w.group(1).split()], float(b.group(1)), cost))
    out = []
    for f, steps in runs.items():
        if not all(math.isfinite(s[3]) for s in steps):
            continue
        model, before = (None, [0.0] * len(steps[-1][1]), 0.0), -math.inf
        for epoch, w, b, cost in steps:
            if cost <= before:
                model = (epoch, w, b)
            before = cost
        out.append((f, *model, steps[-1][3]))
    return out
