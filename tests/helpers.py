"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def _key(row, digits):
    return repr(tuple(float(f"{x:.{digits}g}") if isinstance(x, float) else norm(x) for x in row))


def close_rows(a, b) -> bool:
    """Equal as multisets, floats compared with a relative tolerance."""
    if len(a) != len(b):
        return False
    for digits in (12, 6, 3):
        ra = sorted(a, key=lambda r: _key(r, digits))
        rb = sorted(b, key=lambda r: _key(r, digits))
        ok = True
        for x_row, y_row in zip(ra, rb):
            for x, y in zip(x_row, y_row):
                if isinstance(x, float) and isinstance(y, float):
                    if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                        ok = False
                elif norm(x) != norm(y):
                    ok = False
        if ok:
            return True
    return False
