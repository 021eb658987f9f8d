"""Plain-Python statements of the rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

WS = " \t\r\n"
LIMITS = {"transaction_id": 20, "product_id": 20, "product_category": 100, "payment_method": 50, "shipping_country": 50}
INT_RE = re.compile(r"[+-]?[0-9]+")
DEC_RE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def strip(v):
    return None if v is None else v.strip(WS)


def blank(v):
    return v is None or strip(v) == ""


def to_int(v):
    s = strip(v)
    if s is None or not INT_RE.fullmatch(s):
        return None
    n = int(s)
    return n if -(2**31) <= n < 2**31 else None


def to_double(v):
    s = strip(v)
    return float(s) if s is not None and DEC_RE.fullmatch(s) else None


def money(x):
    """Half away from zero from the shortest decimal text of the double."""
    if x is None:
        return None
    d = Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal("100000000") else None


def to_date(v):
    s = strip(v)
    if s is None:
        return None
    try:
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
            return dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", s)
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
    except ValueError:
        return None
    return None


def staged_line_rules(line: dict) -> set[tuple[str, str]]:
    """Violations of one staged line that need no other line."""
    out = set()
    if blank(line["transaction_id"]):
        out.add(("transaction_id", "missing_key"))
    for c in ("user_id", "quantity", "price_per_unit", "transaction_date"):
        if blank(line[c]):
            out.add((c, "required"))
    for c, conv in (("user_id", to_int), ("quantity", to_int), ("price_per_unit", to_double)):
        if not blank(line[c]) and conv(line[c]) is None:
            out.add((c, "bad_number"))
    if not blank(line["transaction_date"]) and to_date(line["transaction_date"]) is None:
        out.add(("transaction_date", "bad_date"))
    for c, n in LIMITS.items():
        if line[c] is not None and len(strip(line[c])) > n:
            out.add((c, "too_long"))
    price, qty = to_double(line["price_per_unit"]), to_int(line["quantity"])
    if price is not None and money(price) is None:
        out.add(("price_per_unit", "out_of_range"))
    if price is not None and qty is not None and money(float(repr(round_half_up(price * qty)))) is None:
        out.add(("total_price", "out_of_range"))
    return out


def round_half_up(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def staged_violations(lines: list[dict]) -> set[tuple]:
    """(file_name, row_no, column_name, rule) for every violation of distinct lines."""
    distinct = {(r["file_name"], r["row_no"]): r for r in lines}
    keys: dict[tuple, int] = {}
    for (f, _), r in distinct.items():
        k = strip(r["transaction_id"])
        if k:
            keys[(f, k)] = keys.get((f, k), 0) + 1
    out = set()
    for (f, n), r in distinct.items():
        for c, rule in staged_line_rules(r):
            out.add((f, n, c, rule))
        k = strip(r["transaction_id"])
        if k and keys[(f, k)] > 1:
            out.add((f, n, "transaction_id", "duplicate_key"))
    return out


INT_FIELDS = {"user_id", "quantity"}
DOUBLE_FIELDS = {"price_per_unit", "total_price"}
BOOL_FIELDS = {"is_returned"}
FIELDS = [
    "transaction_id", "user_id", "product_id", "product_category", "quantity", "price_per_unit",
    "payment_method", "transaction_date", "shipping_country", "is_returned", "total_price",
]


def field_value(name, v):
    if v is None:
        return None
    if name in INT_FIELDS:
        return v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
    if name in DOUBLE_FIELDS:
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    if name in BOOL_FIELDS:
        return v if isinstance(v, bool) else None
    if isinstance(v, (bool, dict, list)):
        return None
    return str(v)


def page_records(body):
    """Records of a page, or None when the page is corrupt."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list) or not all(isinstance(x, dict) for x in value):
        return None
    return [{f: field_value(f, rec.get(f)) for f in FIELDS} for rec in value]


def record_rules(rec: dict) -> set[tuple[str, str]]:
    """Violations of one parsed record that need no other record."""
    out = set()
    if blank(rec["transaction_id"]):
        out.add(("transaction_id", "missing_key"))
    for c in ("user_id", "quantity", "price_per_unit"):
        if rec[c] is None:
            out.add((c, "required"))
    if blank(rec["transaction_date"]):
        out.add(("transaction_date", "required"))
    elif to_date(rec["transaction_date"]) is None:
        out.add(("transaction_date", "bad_date"))
    for c, n in LIMITS.items():
        if rec[c] is not None and len(strip(rec[c])) > n:
            out.add((c, "too_long"))
    price, qty = rec["price_per_unit"], rec["quantity"]
    if price is not None and money(price) is None:
        out.add(("price_per_unit", "out_of_range"))
    if price is not None and qty is not None and money(round_half_up(price * qty)) is None:
        out.add(("total_price", "out_of_range"))
    return out


def batch_violations(requests: dict, pages: list) -> set[tuple]:
    """(request_id, attempt, record_index, column_name, rule) for each run date's chosen pages.

    ``requests`` maps request_id to run date; ``pages`` are payload rows.
    """
    best = {}
    for p in pages:
        if p.request_id in requests and p.status is not None and 200 <= p.status <= 299:
            if p.request_id not in best or p.attempt > best[p.request_id].attempt:
                best[p.request_id] = p
    out, keys = set(), {}
    records = []
    for rid, p in best.items():
        recs = page_records(p.body)
        if recs is None:
            out.add((rid, p.attempt, None, None, "corrupt_payload"))
            continue
        for i, rec in enumerate(recs):
            records.append((rid, p.attempt, i, rec))
            k = strip(rec["transaction_id"])
            if k:
                keys[(requests[rid], k)] = keys.get((requests[rid], k), 0) + 1
    for rid, attempt, i, rec in records:
        for c, rule in record_rules(rec):
            out.add((rid, attempt, i, c, rule))
        k = strip(rec["transaction_id"])
        if k and keys[(requests[rid], k)] > 1:
            out.add((rid, attempt, i, "transaction_id", "duplicate_key"))
    return out
