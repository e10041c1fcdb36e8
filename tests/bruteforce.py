"""Plain-Python reference implementations used to check the Spark jobs.

They read whole tables into memory and are only meant for small test data.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation


def split_records(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """(first line_no, record text) for the lines of one file, header included."""
    out, cur, start, in_q = [], [], None, False
    for no, line in sorted(lines):
        if line.endswith("\r"):
            line = line[:-1]
        if start is None:
            start = no
        cur.append(line)
        in_q ^= line.count('"') % 2 == 1
        if not in_q:
            out.append((start, "\n".join(cur)))
            cur, start = [], None
    if cur:
        out.append((start, "\n".join(cur)))
    return out


def _terminated(record: str, i: int) -> bool:
    """Whether the quoted field opening at i has its closing quote."""
    j = i + 1
    while j < len(record):
        if record[j] == '"':
            if j + 1 < len(record) and record[j + 1] == '"':
                j += 2
                continue
            return True
        j += 1
    return False


def split_fields(record: str) -> list[str | None]:
    """Fields with quotes removed; unquoted empty -> None, quoted empty -> ''.

    A quoted field with no closing quote is kept as raw text.
    """
    """Fields with quotes removed; unquoted empty -> None, quoted empty -> ''."""
    fields, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"' and _terminated(record, i):
            j, buf = i + 1, []
            while j < n:
                if record[j] == '"':
                    if j + 1 < n and record[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(record[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            while i < n and record[i] != ",":
                i += 1
        else:
            j = record.find(",", i)
            j = n if j < 0 else j
            fields.append(record[i:j] or None)
            i = j
        if i >= n:
            return fields
        i += 1


def as_int(f):
    if f is None or f == "":
        return True, None
    if not re.fullmatch(r"[+-]?[0-9]+", f):
        return False, None
    v = int(f)
    return (-(2**63) <= v < 2**63), (v if -(2**63) <= v < 2**63 else None)


def as_date(f):
    if f is None or f == "":
        return True, None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f):
        return False, None
    try:
        return True, dt.date.fromisoformat(f)
    except ValueError:
        return False, None


def as_money(f):
    if f is None or f == "":
        return True, None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f):
        return False, None
    try:
        v = Decimal(f).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False, None
    return (abs(v) < Decimal("100000000")), v


KINDS = {"int64": as_int, "date": as_date, "money": as_money, "text": lambda f: (True, f)}
SALES = ["int64", "int64", "int64", "date", "int64", "money"]
DIM = ["int64", "text", "text"]


def type_record(fields, kinds):
    """(valid, typed values) of a record's fields under a list of kinds."""
    if len(fields) != len(kinds):
        return False, None
    vals = []
    for f, k in zip(fields, kinds):
        ok, v = KINDS[k](f)
        if not ok:
            return False, None
        vals.append(v)
    return True, vals
