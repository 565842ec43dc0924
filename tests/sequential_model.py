"""A plain sequential model of the store's rules, used as the test oracle.

It handles one request at a time with Python dicts, exactly as a clerk
typing the requests would, so it shares no code or plan with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd

KEYS = {"book": ["isbn"], "book_author": ["isbn", "author_name"],
        "customer_account": ["customer_id"], "book_order": ["order_id"],
        "order_line": ["order_id", "isbn"]}


def none_if_na(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, np.integer):
        return int(v)
    return v


def records(df: pd.DataFrame) -> list[dict]:
    return [{k: none_if_na(v) for k, v in r.items()} for r in df.to_dict("records")]


def clean(df: pd.DataFrame, key: list[str]) -> list[dict]:
    """Store rule: identical rows once; keys with differing rows dropped."""
    rows = records(df)
    seen: dict[tuple, set] = {}
    first: dict[tuple, dict] = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        seen.setdefault(k, set()).add(tuple(sorted((c, repr(v)) for c, v in r.items())))
        first.setdefault(k, r)
    return [first[k] for k, variants in seen.items() if len(variants) == 1]


def admit(cart_line: pd.DataFrame, books: list[dict], customers: list[dict],
          strict: bool = False) -> dict[tuple, tuple]:
    """(cart_seq, line_no) -> (outcome, stock_before) for every cart line."""
    stock = {b["isbn"]: b["no_of_copies"] for b in books}
    known_customers = {c["customer_id"] for c in customers}
    lines: dict[tuple, dict] = {}
    for r in records(cart_line):
        lines.setdefault((r["cart_seq"], r["line_no"]), r)
    carts: dict[int, list[dict]] = {}
    for (seq, _), r in sorted(lines.items()):
        carts.setdefault(seq, []).append(r)
    result = {}
    for seq in sorted(carts):
        cart = sorted(carts[seq], key=lambda r: r["line_no"])
        customer = cart[0]["customer_id"]
        before = dict(stock)
        taken: dict[str, int] = {}
        for r in cart:
            key = (seq, r["line_no"])
            isbn, q = r["isbn"], r["quantity"]
            if customer not in known_customers:
                result[key] = ("unknown_customer", None)
            elif isbn not in stock:
                result[key] = ("unknown_book", None)
            elif strict and q <= 0:
                result[key] = ("bad_quantity", stock[isbn])
            else:
                basis = stock[isbn] if strict else before[isbn]
                if q > (basis if basis is not None else 0):
                    result[key] = ("insufficient_stock", basis)
                else:
                    result[key] = ("applied", basis)
                    if strict:
                        if stock[isbn] is not None:
                            stock[isbn] -= q
                    else:
                        taken[isbn] = taken.get(isbn, 0) + q
        for isbn, q in taken.items():
            if stock[isbn] is not None:
                stock[isbn] -= q
    return result


def alter(requests: pd.DataFrame, books: list[dict], orders: list[dict], lines: list[dict],
          as_of: dt.date, strict: bool = False) -> dict[int, tuple]:
    """seq -> (outcome, line after, stock after, charge after, date after)."""
    book = {b["isbn"]: dict(b) for b in books}
    order = {o["order_id"]: dict(o) for o in orders}
    line = {(l["order_id"], l["isbn"]): l["quantity"] for l in lines}
    result = {}
    for r in sorted(records(requests), key=lambda r: r["seq"]):
        oid, isbn, q = r["order_id"], r["isbn"], r["quantity"]
        act = r["action"].lower() if r["action"] is not None else None
        o = order.get(oid)
        b = book.get(isbn)
        if o is None or o["shipping_status"] != "N":
            outcome = "not_open"
        elif (oid, isbn) not in line:
            outcome = "unknown_line"
        elif act not in ("add", "remove"):
            outcome = "bad_action"
        elif q is None or (strict and q <= 0):
            outcome = "bad_quantity"
        elif act == "add":
            have = b["no_of_copies"] if b is not None and b["no_of_copies"] is not None else 0
            outcome = "insufficient_stock" if q > have else "applied"
        else:
            cur = line[(oid, isbn)]
            outcome = "insufficient_quantity" if q > (cur if cur is not None else 0) else "applied"
        if outcome == "applied":
            sign = 1 if act == "add" else -1
            if line[(oid, isbn)] is not None:
                line[(oid, isbn)] += sign * q
            if b is not None and b["no_of_copies"] is not None:
                b["no_of_copies"] -= sign * q
            price = b["unit_price"] if b is not None and b["unit_price"] is not None else Decimal(0)
            if o["charge"] is not None:
                o["charge"] = o["charge"] + sign * q * price
            o["order_date"] = as_of
        result[r["seq"]] = (
            outcome,
            line.get((oid, isbn)),
            b["no_of_copies"] if b is not None else None,
            o["charge"] if o is not None else None,
            o["order_date"] if o is not None else None,
        )
    return result


def ship(requests: pd.DataFrame, orders: list[dict], lines: list[dict]) -> dict[int, tuple]:
    """seq -> (outcome, status after)."""
    import re
    status = {o["order_id"]: o["shipping_status"] for o in orders}
    has_copy = {l["order_id"] for l in lines if l["quantity"] is not None and l["quantity"] >= 1}
    result = {}
    for r in sorted(records(requests), key=lambda r: r["seq"]):
        oid, confirm = r["order_id"], r["confirm"]
        if not re.fullmatch(r"[A-Za-z0-9]{8}", oid):
            result[r["seq"]] = ("bad_order_id", None)
            continue
        if oid not in status:
            result[r["seq"]] = ("not_found", None)
            continue
        if status[oid] == "Y":
            outcome = "already_shipped"
        elif confirm is None or confirm.lower() not in ("y", "yes"):
            outcome = "cancelled"
        elif status[oid] != "N" or oid not in has_copy:
            outcome = "not_updated"
        else:
            outcome = "applied"
            status[oid] = "Y"
        result[r["seq"]] = (outcome, status[oid])
    return result


# ------------------------------------------------------------------ feed loading

FEED = [  # file, table, fields (name, kind, width)
    ("book.txt", "book", [("isbn", "text", 13), ("title", "text", 100),
                          ("unit_price", "money", None), ("no_of_copies", "count", None)]),
    ("book_author.txt", "book_author", [("isbn", "text", 13), ("author_name", "text", 50)]),
    ("customer.txt", "customer_account", [("customer_id", "text", 10), ("name", "text", 50),
                                          ("shipping_address", "text", 200),
                                          ("credit_card_no", "text", 19)]),
    ("orders.txt", "book_order", [("order_id", "text", 8), ("order_date", "date", None),
                                  ("shipping_status", "text", 1), ("charge", "money", None),
                                  ("customer_id", "text", 10)]),
    ("ordering.txt", "order_line", [("order_id", "text", 8), ("isbn", "text", 13),
                                    ("quantity", "count", None)]),
]
FEED_KEY = {"book.txt": ("isbn",), "book_author.txt": ("isbn", "author_name"),
            "customer.txt": ("customer_id",), "orders.txt": ("order_id",),
            "ordering.txt": ("order_id", "isbn")}
FEED_PARENT = {"book_author.txt": [("isbn", "book.txt")],
               "orders.txt": [("customer_id", "customer.txt")],
               "ordering.txt": [("order_id", "orders.txt"), ("isbn", "book.txt")]}
_EDGE = "".join(chr(i) for i in range(33))


def split_line(line: str) -> list:
    parts = line.split("|")
    while parts and parts[-1] == "":
        parts.pop()
    if line == "":
        parts = [""]
    return [p.strip(_EDGE) or None for p in parts]


def _ascii_digits(s: str) -> bool:
    return s != "" and all("0" <= c <= "9" for c in s)


def _value_ok(kind: str, v: str) -> bool:
    import re
    if kind == "count":
        body = v[1:] if v[:1] in "+-" else v
        return _ascii_digits(body) and -2**63 <= int(v) < 2**63
    if kind == "money":
        body = v[1:] if v[:1] in "+-" else v
        whole, dot, frac = body.partition(".")
        if not (whole or frac):
            return False
        if (whole and not _ascii_digits(whole)) or (frac and not _ascii_digits(frac)):
            return False
        if dot and not whole and not frac:
            return False
        return len(frac) <= 2 and len(whole.lstrip("0")) <= 16
    if kind == "date":
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", v)
        if not m:
            return False
        try:
            dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            return False
        return True
    return True


def load_feed(feed_line: pd.DataFrame, stored: dict[str, pd.DataFrame], mode: str) -> dict:
    """(batch_id, file, line_no) -> (outcome, reason), loading one line at a time."""
    keys = {}
    for file, table, _ in FEED:
        keys[file] = {tuple(r[c] for c in FEED_KEY[file]) for r in records(stored[table])}
    lines = records(feed_line)
    result = {}
    for batch in sorted({r["batch_id"] for r in lines}):
        for file, _, fields in FEED:
            stopped = False
            for r in sorted((r for r in lines if r["batch_id"] == batch and r["file"] == file),
                            key=lambda r: r["line_no"]):
                ident = (batch, file, r["line_no"])
                if stopped:
                    result[ident] = ("skipped", None)
                    continue
                vals = split_line(r["line"])
                reason = None
                if len(vals) != len(fields):
                    reason = "field_count"
                else:
                    row = dict(zip([f[0] for f in fields], vals))
                    if any(v is not None and not _value_ok(k, v) for (_, k, _), v in zip(fields, vals)):
                        reason = "bad_value"
                    elif any(v is not None and w is not None and len(v) > w
                             for (_, _, w), v in zip(fields, vals)):
                        reason = "too_long"
                    elif any(v is None and not (file == "orders.txt" and n == "customer_id")
                             for (n, _, _), v in zip(fields, vals)):
                        reason = "missing_value"
                    elif tuple(row[c] for c in FEED_KEY[file]) in keys[file]:
                        reason = "duplicate_key"
                    elif any(row[c] is not None and (row[c],) not in keys[p]
                             for c, p in FEED_PARENT.get(file, [])):
                        reason = "missing_parent"
                if reason is None:
                    keys[file].add(tuple(row[c] for c in FEED_KEY[file]))
                    result[ident] = ("loaded", None)
                elif mode == "stop_file":
                    result[ident] = ("rejected", reason)
                    stopped = True
                else:
                    result[ident] = ("quarantined", reason)
    return result
