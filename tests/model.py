"""A brute-force, single-process model of the document rules, used to check the Spark jobs.

It parses each document with Python's json module (duplicate keys, NaN and trailing text
rejected; numbers kept as written) and applies the rules one document at a time, in seq order.
"""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

MISSING = object()


class Num:
    """A JSON number with its text as written."""

    def __init__(self, text: str):
        self.text = text
        self.value = Decimal(text)
        self.integer_literal = re.fullmatch(r"-?[0-9]+", text) is not None

    def __repr__(self):
        return f"Num({self.text})"


class DuplicateKey(ValueError):
    pass


class Obj(list):
    """A JSON object: its (key, value) pairs in document order."""


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey("duplicate key")
    return Obj(pairs)


def _no_constant(name):
    raise ValueError(f"not JSON: {name}")


def parse(text):
    """The parsed value, or MISSING when the text is not strict JSON."""
    if text is None:
        return MISSING
    try:
        return json.loads(text, object_pairs_hook=_pairs, parse_int=Num, parse_float=Num,
                          parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return MISSING


def kind(v):
    if v is MISSING:
        return "missing"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, Num):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, Obj):
        return "object"
    return "array"


def get(obj, key):
    if kind(obj) != "object":
        return MISSING
    for k, v in obj:
        if k == key:
            return v
    return MISSING


def to_plain(v):
    """Convert to ordinary Python values (for comparing JSON texts as parsed values)."""
    if isinstance(v, Num):
        return v.value
    if kind(v) == "object":
        return {k: to_plain(x) for k, x in v}
    if isinstance(v, list):
        return [to_plain(x) for x in v]
    return v


def scalar_text(v):
    k = kind(v)
    if k == "string":
        return v
    if k == "number":
        return v.text
    if k == "boolean":
        return "true" if v else "false"
    return None


def falsy(v):
    k = kind(v)
    if k in ("missing", "null"):
        return True
    if k == "boolean":
        return not v
    if k == "number":
        return v.value == 0
    if k in ("string", "array", "object"):
        return len(v) == 0
    return False


def raw_key(v):
    k = kind(v)
    if k in ("missing", "null"):
        return ("z",)
    if k == "string":
        return ("s", v)
    if k == "number":
        return ("n", v.value.normalize())
    if k == "boolean":
        return ("b", v)
    return None


def valid_key(v):
    k = kind(v)
    if k == "string":
        return re.fullmatch(r"[0-9]+", v) is not None and "\n" not in v
    if k == "number":
        return v.integer_literal and v.value > 0
    return False


def digits(v):
    return v if isinstance(v, str) else v.text


def classify(rows):
    """rows: iterable of (seq, raw).  Returns per-seq dicts with parsed doc, reject, warnings."""
    out = []
    seen = {}
    parsed = []
    for seq, raw in sorted(rows):
        v = parse(raw.strip(" \t\n\r") if raw is not None else None)
        parsed.append((seq, raw, v))
        if kind(v) == "object":
            c = get(v, "ccn3")
            if kind(c) not in ("array", "object"):
                key = raw_key(c)
                seen.setdefault(key, seq)
    winners = set(seen.values())
    for seq, raw, v in parsed:
        reject = None
        warnings = []
        k = kind(v)
        if v is MISSING:
            reject = "malformed"
        elif k != "object":
            reject = "not_object"
        else:
            c = get(v, "ccn3")
            gini, cap = get(v, "gini"), get(v, "capital")
            name, flags = get(v, "name"), get(v, "flags")
            if kind(c) in ("array", "object"):
                reject = "bad_key"
            elif seq not in winners:
                reject = "duplicate"
            elif not valid_key(c):
                reject = "invalid_key"
            elif not falsy(gini) and kind(gini) != "object":
                reject = "bad_gini"
            elif not falsy(cap) and kind(cap) not in ("array", "string"):
                reject = "bad_capital"
            elif name is not MISSING and kind(name) != "object":
                reject = "bad_name"
            elif flags is not MISSING and kind(flags) != "object":
                reject = "bad_flags"
            else:
                cur, lang = get(v, "currencies"), get(v, "languages")
                if kind(cap) == "string" and cap != "":
                    warnings.append("capital_string")
                cur_ok = kind(cur) in ("missing", "object")
                if not cur_ok:
                    warnings.append("bad_currencies")
                if cur_ok and lang is not MISSING and kind(lang) != "object":
                    warnings.append("bad_languages")
        out.append({"seq": seq, "raw": raw, "doc": v, "reject": reject, "warnings": warnings,
                    "winner": seq in winners})
    return out


def accepted(classified):
    return [r for r in classified if r["reject"] is None]


def flatten(doc):
    name, flags = get(doc, "name"), get(doc, "flags")
    cap = get(doc, "capital")
    gini = get(doc, "gini")
    c = get(doc, "ccn3")
    d = digits(c)
    return {
        "country_code": int(d) if len(d.lstrip("0") or "0") <= 38 else None,
        "country_name": scalar_text(get(name, "common")),
        "official_country_name": scalar_text(get(name, "official")),
        "capital": scalar_text(cap[0]) if kind(cap) == "array" and cap else None,
        "region": scalar_text(get(doc, "region")),
        "flag_url": scalar_text(get(flags, "png")),
        "area": scalar_text(get(doc, "area")),
        "population": scalar_text(get(doc, "population")),
        "gini": scalar_text(gini[0][1]) if kind(gini) == "object" and gini else None,
        "digits": d,
    }


NUMERIC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def conform_value(text, dtype):
    """(value, rule) following the declared-type rules."""
    if text is None:
        return None, None
    m = re.fullmatch(r"varchar\((\d+)\)", dtype)
    if m:
        n = int(m.group(1))
        return text[:n], ("length" if len(text.rstrip(" ")) > n else None)
    if dtype == "string":
        return text, None
    if re.fullmatch(r"[+-]?nan", text, re.IGNORECASE):
        return None, None
    if not NUMERIC.fullmatch(text):
        return None, "type"
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None, "type"
    if dtype in ("int", "bigint"):
        if d != d.to_integral_value():
            return None, "type"
        bits = 31 if dtype == "int" else 63
        if not -(2 ** bits) <= d <= 2 ** bits - 1:
            return None, "overflow"
        return int(d), None
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", dtype)
    p, s = int(m.group(1)), int(m.group(2))
    q = d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** (p - s):
        return None, "overflow"
    return q, None


COUNTRY_TYPES = [("country_code", "int"), ("country_name", "varchar(100)"),
                 ("official_country_name", "string"), ("capital", "varchar(100)"),
                 ("region", "varchar(50)"), ("flag_url", "string"), ("area", "decimal(12,2)"),
                 ("population", "bigint"), ("gini", "decimal(4,2)")]


def conform_country(flat):
    row, rules = {}, []
    for col, dtype in COUNTRY_TYPES:
        text = flat["digits"] if col == "country_code" else flat[col]
        value, rule = conform_value(text, dtype)
        row[col] = value
        if rule:
            rules.append((col, rule))
    return row, rules


def entries(doc, field):
    v = get(doc, field)
    return list(v) if kind(v) == "object" else []


def star(rows):
    """The five tables (lists of dicts) plus diagnostics, from (seq, raw) rows."""
    cl = classify(rows)
    acc = accepted(cl)
    countries, cur_entries, lang_entries = [], [], []
    for r in acc:
        doc = r["doc"]
        flat = flatten(doc)
        row, _ = conform_country(flat)
        countries.append(dict(row, seq=r["seq"]))
        code = flat["country_code"]
        code32 = code if code is not None and code <= 2147483647 else None
        cur = get(doc, "currencies")
        for pos, (k, v) in enumerate(entries(doc, "currencies")):
            cur_entries.append((r["seq"], code32, pos, k, v))
        if kind(cur) in ("missing", "object"):
            for pos, (k, v) in enumerate(entries(doc, "languages")):
                lang_entries.append((r["seq"], code32, pos, k, v))
    currencies, languages = {}, {}
    cc, cl_links = [], []
    for seq, code, pos, k, v in sorted(cur_entries):
        if kind(v) == "object":
            currencies.setdefault(k, (scalar_text(get(v, "name")), scalar_text(get(v, "symbol"))))
            cc.append((code, k))
    for seq, code, pos, k, v in sorted(lang_entries):
        if kind(v) == "string":
            languages.setdefault(k, v)
            cl_links.append((code, k))
    cur_rows = [{"currency_code": k[:3], "currency_name": n[:50] if n else n,
                 "currency_symbol": s[:15] if s else s} for k, (n, s) in currencies.items()]
    lang_rows = [{"language_code": k[:3], "language_name": n[:50]} for k, n in languages.items()]
    return {"classified": cl, "countries": countries, "currencies": cur_rows,
            "languages": lang_rows, "countries_currencies": cc, "countries_languages": cl_links,
            "currency_entries": cur_entries, "language_entries": lang_entries}


ATTRS = ["country_name", "official_country_name", "capital", "region", "area", "population",
         "gini", "flag_url"]


def summary(s):
    """countries_summary rows as tuples."""
    cur_name, lang_name = {}, {}
    for r in s["currencies"]:
        cur_name.setdefault(r["currency_code"], []).append(r["currency_name"])
    for r in s["languages"]:
        lang_name.setdefault(r["language_code"], []).append(r["language_name"])
    cur_by_code, lang_by_code = {}, {}
    for code, k in s["countries_currencies"]:
        if code is not None:
            cur_by_code.setdefault(code, []).extend(cur_name.get(k, []))
    for code, k in s["countries_languages"]:
        if code is not None:
            lang_by_code.setdefault(code, []).extend(lang_name.get(k, []))
    groups = {}
    for c in s["countries"]:
        key = tuple(c[a] for a in ATTRS)
        g = groups.setdefault(key, (set(), set()))
        if c["country_code"] is not None:
            g[0].update(n for n in cur_by_code.get(c["country_code"], []) if n is not None)
            g[1].update(n for n in lang_by_code.get(c["country_code"], []) if n is not None)
    out = []
    for key, (cn, ln) in groups.items():
        d = dict(zip(ATTRS, key))
        out.append((d["country_name"], d["official_country_name"],
                    d["capital"] if d["capital"] is not None else "N/A", d["region"], d["area"],
                    d["population"], d["gini"], d["flag_url"],
                    ", ".join(sorted(cn)) if cn else "N/A",
                    ", ".join(sorted(ln)) if ln else "N/A"))
    return out
