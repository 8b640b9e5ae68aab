"""Plain-Python versions of the store rules, written independently of the library, for tests."""

from __future__ import annotations

import json
import os
import unicodedata
from decimal import Decimal

import pandas as pd

REQUIRED = {
    "users": ["id", "email", "password", "name", "last_name", "role", "active", "created_at", "updated_at"],
    "address": ["id", "user_id", "street", "number", "city", "is_default", "created_at"],
    "category": ["id", "name", "active", "created_at"],
    "subcategory": ["id", "category_id", "name", "active", "created_at"],
    "product": ["id", "subcategory_id", "name", "price", "stock", "active", "created_at", "updated_at"],
    "orders": ["id", "user_id", "address_id", "order_date", "status", "total", "updated_at"],
    "order_item": ["id", "order_id", "product_id", "quantity", "unit_price"],
    "payment": ["id", "order_id", "amount", "method", "status", "created_at"],
    "shipment": ["id", "order_id", "shipping_method", "status", "created_at"],
    "bill": ["id", "order_id", "reference", "total", "created_at"],
}
KEYS = {
    "users": [("id",), ("email",)], "address": [("id",)], "category": [("id",), ("name",)],
    "subcategory": [("id",), ("category_id", "name")], "product": [("id",)], "orders": [("id",)],
    "order_item": [("id",), ("order_id", "product_id")], "payment": [("id",)], "shipment": [("id",)],
    "bill": [("id",), ("reference",)],
}
ENUMS = {
    ("users", "role"): ["ADMIN", "MANAGER", "CLIENT"],
    ("orders", "status"): ["CART", "PENDING", "CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED"],
    ("payment", "status"): ["PENDING", "COMPLETED", "FAILED", "REFUNDED"],
    ("shipment", "status"): ["PENDING", "SHIPPED", "IN_TRANSIT", "DELIVERED", "RETURNED"],
}
LENGTHS = {
    "users": {"email": 150, "password": 255, "name": 100, "last_name": 100},
    "address": {"street": 200, "number": 20, "city": 100, "postal_code": 20},
    "category": {"name": 100, "description": 255}, "subcategory": {"name": 100, "description": 255},
    "product": {"name": 150, "size": 50, "brand": 100}, "payment": {"method": 50},
    "shipment": {"tracking_number": 100, "shipping_method": 50}, "bill": {"reference": 50},
}
FKS = [("address", "user_id", "users"), ("orders", "user_id", "users"), ("orders", "address_id", "address"),
       ("subcategory", "category_id", "category"), ("product", "subcategory_id", "subcategory"),
       ("order_item", "order_id", "orders"), ("payment", "order_id", "orders"),
       ("shipment", "order_id", "orders"), ("bill", "order_id", "orders"), ("order_item", "product_id", "product")]


def fold(s):
    if s is None or (isinstance(s, float) and s != s):
        return None
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return s.lower().rstrip(" ")


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT


def load(root: str) -> dict[str, pd.DataFrame]:
    out = {t: pd.read_parquet(os.path.join(root, f"shop_{t}.parquet")) for t in REQUIRED}
    o = out["orders"].sort_values("updated_at", kind="stable")
    out["orders"] = o.drop_duplicates("id", keep="last").reset_index(drop=True)
    return out


def violations(root: str) -> set[tuple]:
    """Every (table_name, rule, column_name, row_id) the declared rules produce."""
    st = load(root)
    out = set()
    for t, df in st.items():
        recs = df.to_dict("records")
        for r in recs:
            for c in REQUIRED[t]:
                if isnull(r[c]):
                    out.add((f"shop_{t}", "not_null", c, r["id"]))
            for c, n in LENGTHS.get(t, {}).items():
                if not isnull(r[c]) and len(r[c]) > n:
                    out.add((f"shop_{t}", "bounds", c, r["id"]))
            for (tt, c), vals in ENUMS.items():
                if tt == t and not isnull(r[c]) and fold(r[c]) not in [fold(v) for v in vals]:
                    out.add((f"shop_{t}", "enum", c, r["id"]))
        checks = {"product": [("price", lambda v: v >= 0), ("stock", lambda v: v >= 0)],
                  "order_item": [("quantity", lambda v: v > 0)], "payment": [("amount", lambda v: v > 0)]}
        for c, ok in checks.get(t, []):
            for r in recs:
                if not isnull(r[c]) and not ok(r[c]):
                    out.add((f"shop_{t}", "check", c, r["id"]))
        if t == "order_item":
            for r in recs:
                if not isnull(r["quantity"]) and not isnull(r["unit_price"]):
                    if abs(Decimal(int(r["quantity"])) * Decimal(r["unit_price"])) >= Decimal(10) ** 10:
                        out.add(("shop_order_item", "bounds", "subtotal", r["id"]))
        for key in KEYS[t]:
            groups: dict[tuple, list] = {}
            for r in recs:
                parts = tuple(fold(r[k]) if isinstance(r[k], str) else r[k] for k in key)
                if any(isnull(p) for p in parts):
                    continue
                groups.setdefault(parts, []).append(r["id"])
            for ids in groups.values():
                if len(ids) > 1:
                    for i in ids:
                        out.add((f"shop_{t}", "unique", ",".join(key), i))
    for t, c, parent in FKS:
        ids = set(st[parent]["id"].dropna().tolist())
        for r in st[t].to_dict("records"):
            if not isnull(r[c]) and r[c] not in ids:
                out.add((f"shop_{t}", "foreign_key", c, r["id"]))
    return {tuple(None if isnull(x) else x for x in v) for v in out}


STORE_TABLES = ["users", "address", "category", "subcategory", "product",
                "orders", "order_item", "payment", "shipment", "bill"]


def export_rows(lines: pd.DataFrame) -> list[tuple]:
    """(file_name, line_no, table_name, cells) by walking each file's lines in order."""
    out = []
    for fname, g in lines.groupby("file_name"):
        g = g.sort_values("line_no")
        records = []  # (table name or None, has_data, [(line_no, cells)])
        depth_rows = None
        for ln, line in zip(g["line_no"], g["line"]):
            s = line.strip()
            if s in ("[", "]", "}", ""):
                if s == "]" and depth_rows is not None:
                    depth_rows = None
                continue
            body = s[1:] if s.startswith(",") else s
            if depth_rows is not None and not s.startswith(","):
                body = body[:-1] if body.endswith(",") else body
                depth_rows.append((ln, json.loads(body)))
                continue
            if body.rstrip().endswith('"data":'):
                head = json.loads(body.rstrip()[: -len('"data":')].rstrip().rstrip(",") + "}")
                depth_rows = []
                records.append((head, True, depth_rows))
            else:
                head = json.loads(body)
                records.append((head, "data" in head, []))
        last = {}
        for head, has_data, rows in records:
            if head.get("type") == "table" and head.get("name") in STORE_TABLES:
                last[head["name"]] = rows if has_data else []
        for name, rows in last.items():
            for ln, cells in rows:
                out.append((fname, int(ln), name, {k: (None if v is None else str(v)) for k, v in cells.items()}))
    return out
