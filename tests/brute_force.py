"""Plain-Python statements of the custom-value rules, used as test oracles.

They follow the written rules value by value, with Python's json module, so
they share no code with the Spark expressions under test.
"""

import datetime
import decimal
import json
import math
import re

NEG = "2011-11-11"


def kind_of(raw):
    if raw is None:
        return "null", None
    try:
        v = json.loads(raw)
    except ValueError:
        return "string", raw
    if v is None:
        return "null", None
    if isinstance(v, bool):
        return "boolean", v
    if isinstance(v, int):
        return "integer", v
    if isinstance(v, float):
        return "decimal", v
    if isinstance(v, str):
        return "string", v
    if isinstance(v, list):
        return "array", v
    return "object", v


def is_empty(raw):
    k, v = kind_of(raw)
    return k == "null" or (k == "string" and v == "") or (k in ("integer", "decimal") and v == 0) or (
        k == "boolean" and v is False) or (k in ("array", "object") and len(v) == 0)


def is_phone(name, code):
    up = (name or "").upper() + "|" + (code or "").upper()
    return "PHONE" in up or "ТЕЛЕФОН" in up


def digits(kind, value, raw, enum_id):
    if kind == "string":
        return "".join(ch for ch in value if ch.isdecimal())
    if enum_id:
        return None
    return raw


def business_date_text(kind, text):
    if kind == "decimal":
        text = str(math.floor(decimal.Decimal(text)))
    if text is None or not re.fullmatch(r"\s*[+-]?\d{1,18}\s*", text):
        return None
    s = int(text)
    if s < 0:
        return NEG
    if s > 253402300799:
        return None
    return (datetime.date(1970, 1, 1) + datetime.timedelta(days=(s + 10800) // 86400)).isoformat()


def as_text(kind, value, raw):
    if kind == "string":
        return value
    if kind == "boolean":
        return "True" if value else "False"
    return shortest(decimal.Decimal(raw.strip())) if kind in ("integer", "decimal") else raw.strip()


def shortest(d):
    s = format(d, "f")
    if "." in s:
        s = s.rstrip("0").rstrip(".")
    return s


def decimal_of_text(text):
    t = text.strip()
    if not re.fullmatch(r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?)", t):
        return None
    return decimal.Decimal(t)


def int_text(kind, value):
    if kind == "integer":
        return str(value)
    if kind == "decimal":
        return str(int(value))
    if kind == "boolean":
        return "1" if value else "0"
    return None


def cell(values, ftype, fname):
    """values: list of (ckind, cvalue, ctext) in order."""
    first = values[0]
    t = ftype
    n = fname.upper()
    all_text = all(v[0] == "string" for v in values)
    joined = ", ".join(v[2] for v in values)
    if t in ("SELECT", "MULTISELECT") and all_text:
        return joined
    if t in ("TEXT", "TEXTAREA"):
        return first[2]
    if t in ("DATE", "DATE_TIME"):
        return business_date_text(first[0], first[2])
    if t == "NUMERIC":
        if first[0] in ("integer", "decimal", "boolean"):
            return int_text(first[0], first[1])
        d = decimal_of_text(first[2]) if first[0] == "string" else None
        if d is not None:
            return shortest(d)
    if t == "CHECKBOX":
        return "True"
    if "ДАТА" in n:
        out = ", ".join(business_date_text(v[0], v[2]) or "" for v in values)
        return out or None
    if "СУММА" in n:
        if first[0] == "string":
            d = decimal_of_text(first[2])
            return shortest(d) if d is not None else None
        if first[0] in ("integer", "decimal"):
            return first[2]
        if first[0] == "boolean":
            return "1" if first[1] else "0"
        return None
    if "ТЕЛЕФОН" in n or "PHONE" in n:
        return first[2]
    if first[0] in ("integer", "decimal", "boolean"):
        return int_text(first[0], first[1])
    return joined


def record_cells(cfv, catalogue):
    """catalogue: {field_id: (name, upper type)}. Returns {field_id: cell}."""
    groups = {}
    for entry in cfv or []:
        fid = entry["field_id"]
        if fid not in catalogue:
            continue
        phone = is_phone(entry["field_name"], entry["field_code"])
        for v in entry["values"] or []:
            if v is None:
                continue
            raw = v["value"]
            if is_empty(raw):
                continue
            kind, value = kind_of(raw)
            text = as_text(kind, value, raw)
            if phone:
                dg = digits(kind, value, raw, v["enum_id"])
                if kind == "string" or v["enum_id"]:
                    kind, value, text = "string", dg or "", dg or ""
            groups.setdefault(fid, []).append((kind, value, text))
    return {fid: cell(vals, catalogue[fid][1], catalogue[fid][0]) for fid, vals in groups.items()}
